import glob
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.context import load_context, stage_context
from strata.operators.graph import connected_components, star_edges
from strata.plans import hospital, replay, retail, steps
from strata.plans.entities import CHARGES, ORDERS
from strata.sources.store import PublishInterrupted, TableStore

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "strata", "plans")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def duck(small_dir):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(small_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def canon(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "as_tuple") or isinstance(v, float):
                vals.append(f"{float(v):.4f}")
            else:
                vals.append(str(v) if v is not None else None)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple("" if x is None else x for x in t))


def test_failed_publish_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.createDataFrame([(1,)], "x int"), "raw", "t", "0001")

    def stop(event, layer, name, tag):
        raise PublishInterrupted("stop")

    store.hooks.append(stop)
    with pytest.raises(PublishInterrupted):
        store.publish(spark.createDataFrame([(2,)], "x int"), "raw", "t", "0002")
    store.hooks.clear()
    assert [r.x for r in store.read("raw", "t").collect()] == [1]
    assert [c.tag for c in TableStore(spark, scratch).commits("raw", "t")] == ["0001"]


def test_raw_load_failure_keeps_old_contents(spark, scratch):
    store = TableStore(spark, scratch)
    cols = [f.name for f in ORDERS.business_fields]
    # Made-up order lines for the test; the second batch has a quantity that is not a number.
    good = spark.createDataFrame([("o1", "p1", "c1", "2024-03-01 10:00:00", "2", "1.005", "2.01", "PLACED", "card", "web", "valid")], cols)
    bad = spark.createDataFrame([("o2", "p1", "c1", "2024-03-02 10:00:00", "two", "1.00", "2.00", "PLACED", "card", "web", "valid")], cols)
    ok, n, _ = steps.publish_raw(store, "orders", steps.retail_raw_frame(good, ORDERS, load_context(date(2024, 3, 1))), load_context(date(2024, 3, 1)))
    assert ok and n == 1
    ok, n, detail = steps.publish_raw(store, "orders", steps.retail_raw_frame(bad, ORDERS, load_context(date(2024, 3, 2))), load_context(date(2024, 3, 2)))
    assert not ok and "quantity" in detail
    rows = store.read("raw", "orders").collect()
    assert [(r.order_id, str(r.unit_price), r.batch_id) for r in rows] == [("o1", "1.01", "batch-2024-03-01")]


def test_daily_run_logs_every_entity_and_day(spark, small):
    log = retail.retail_daily_run(spark, small).collect()
    days = {r.extract_date for r in log}
    assert len(log) == 6 * len(days) == 84
    assert {r.outcome for r in log} <= {"merged", "rejected", "empty"}
    stage = retail.retail_stage_orders(spark, small).count()
    last = max((r for r in log if r.table_name == "orders"), key=lambda r: r.extract_date)
    assert last.stage_rows == stage


def test_rerun_changes_nothing(spark, small):
    store = replay.store_for(spark, small, "retail")
    replay.replay_retail(spark, small, store)
    before = [c.name for c in store.commits("stage", "orders")]
    last = max(replay.retail_days(spark, small))
    # A stage run repeated with no new load selects nothing and writes nothing.
    result = steps.retail_stage_run(store, ORDERS, stage_context(last), last)
    assert result.outcome == "empty" and result.batch_rows == 0
    assert [c.name for c in store.commits("stage", "orders")] == before


@pytest.mark.parametrize("point", ["load", "between", "stage_write"])
def test_retail_restart_equals_uninterrupted(spark, small, point):
    restarted = retail.retail_restart_after_stop(spark, small, date(2024, 3, 4), point)
    clean = retail.retail_stage_orders(spark, small)
    assert canon(restarted.collect()) == canon(clean.collect())


@pytest.mark.parametrize("point", ["stage_write", "snapshot_write"])
def test_hospital_restart_equals_uninterrupted(spark, small, point):
    restarted = hospital.hospital_restart_after_stop(spark, small, date(2024, 3, 4), point)
    clean = hospital.hospital_transaction_history(spark, small)
    assert canon(restarted.collect()) == canon(clean.collect())
    open_per_key = clean.where(F.col("valid_to").isNull()).groupBy("transaction_id").count()
    assert open_per_key.where("count > 1").count() == 0


def test_hospital_stage_keys_are_clean(spark, small):
    checks = hospital.hospital_stage_checks(spark, small).collect()
    assert len(checks) == 8 and all(r.status == "pass" for r in checks)


def test_connected_components_against_union_find(spark):
    # Made-up links: two chains joined through a shared value, a singleton, a self group.
    members = [("a", "e1"), ("b", "e1"), ("b", "p1"), ("c", "p1"), ("d", "p2"), ("e", "e3"), ("d", "e3"), ("f", None)]
    df = spark.createDataFrame(members, "customer_id string, link string")
    nodes = df.select(F.col("customer_id").alias("node")).distinct()
    labels = {r.node: r.component for r in connected_components(nodes, star_edges(df, "customer_id", "link")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    groups = {}
    for n, g in members:
        find(n)
        if g is not None:
            groups.setdefault(g, []).append(n)
    for ms in groups.values():
        for m in ms[1:]:
            ra, rb = find(ms[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    assert labels == {n: find(n) for n in parent}


def test_branch_reads_other_store_without_copying(spark, scratch):
    base = TableStore(spark, os.path.join(scratch, "base"))
    base.publish(spark.createDataFrame([(1,)], "x int"), "stage", "t", "0001")
    base.publish(spark.createDataFrame([(2,)], "x int"), "stage", "t", "0002")
    branch = TableStore(spark, os.path.join(scratch, "branch"))
    assert branch.branch_from(base, "stage", "t", as_of="0001")
    branch.publish(spark.createDataFrame([(3,)], "x int"), "stage", "t", "0003")
    assert [r.x for r in branch.read("stage", "t", as_of="0001").collect()] == [1]
    assert [r.x for r in branch.read("stage", "t").collect()] == [3]
    assert [r.x for r in base.read("stage", "t").collect()] == [2]
    assert not os.path.exists(os.path.join(scratch, "branch", "stage", "t", "data", "0001"))


def test_full_refresh_holds_exactly_the_day_batch(spark, small):
    day = date(2024, 3, 14)
    refreshed = retail.retail_stage_full_refresh(spark, small, day)
    log = {(r.table_name, r.extract_date): r for r in retail.retail_daily_run(spark, small).collect()}
    day_rec = log[("orders", day)]
    if day_rec.outcome == "merged":
        raw = retail.retail_raw_orders(spark, small, day)
        assert refreshed.count() == raw.count()
        stamps = refreshed.select("dw_created_date", "dw_modified_date", "run_id").distinct().collect()
        one = datetime(2024, 3, 14, 1)
        assert [tuple(r) for r in stamps] == [(one, one, "stage-2024-03-14")]
    else:
        before = retail.retail_stage_as_of(spark, small, date(2024, 3, 13))
        assert canon(refreshed.collect()) == canon(before.collect())


def test_multi_day_load_equals_single_day_loads(spark, scratch):
    cols = [f.name for f in ORDERS.business_fields]
    # Made-up order lines over three days; the second day has a quantity that is not a number.
    rows = [
        ("o1", "p1", "c1", "2024-03-01 10:00:00", "2", "1.005", "NA", "PLACED", "card", "web", "valid", date(2024, 3, 1)),
        ("o2", "p1", "c1", "2024-03-02 10:00:00", "two", "1.00", "2.00", "PLACED", "card", "web", "valid", date(2024, 3, 2)),
        ("o3", "p2", None, "2024-03-03 11:00:00", "1", "3", "3", "SHIPPED", None, "app", "Valid", date(2024, 3, 3)),
    ]
    lines = spark.createDataFrame(rows, cols + ["extract_date"])
    days = [date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 3)]
    many = TableStore(spark, os.path.join(scratch, "many"))
    results = steps.load_days(many, ORDERS, lines, days)
    assert [results[d]["load_ok"] for d in days] == [True, False, True]
    one = TableStore(spark, os.path.join(scratch, "one"))
    for d in days:
        day_lines = lines.where(F.col("extract_date") == d).drop("extract_date")
        steps.publish_raw(one, "orders", steps.retail_raw_frame(day_lines, ORDERS, load_context(d)), load_context(d))
    for d in days:
        tag = load_context(d).tag
        assert canon(many.read("raw", "orders", as_of=tag).collect()) == canon(one.read("raw", "orders", as_of=tag).collect())
    assert [r.order_id for r in many.read("raw", "orders", as_of=load_context(days[1]).tag).collect()] == ["o1"]


@pytest.mark.parametrize("domain", ["retail", "hospital"])
def test_incremental_snapshots_equal_full_comparison(spark, small, domain):
    from strata.context import snapshot_context
    from strata.plans.entities import CHARGES as charges, ORDERS as orders

    if domain == "retail":
        store = replay.store_for(spark, small, "retail")
        replay.replay_retail(spark, small, store)
        entity, checks, mark = orders, list(orders.history_checks), steps.retail_watermark()
    else:
        store = replay.store_for(spark, small, "hospital")
        replay.replay_hospital(spark, small, store)
        entity, checks, mark = charges, list(charges.history_checks), steps.hospital_watermark()
    days = getattr(replay, f"{domain}_days")(spark, small)
    for name, wm in ((f"{entity.name}_check_full", None), (f"{entity.name}_check_incr", mark)):
        for day in days:
            steps.snapshot_run(store, entity.name, name, entity.key, checks, snapshot_context(day),
                               stage_as_of=stage_context(day).tag, watermark=wm)
    full = steps.read_history(store, f"{entity.name}_check_full")
    incr = steps.read_history(store, f"{entity.name}_check_incr")
    assert canon(full.collect()) == canon(incr.collect())
    assert full.where("valid_to IS NULL").groupBy(entity.key).count().where("count > 1").count() == 0
