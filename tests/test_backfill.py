"""Tables built over many days at once against day-by-day runs over the same files."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans import backfill, replay, steps
from strata.plans.entities import CHARGES, CUSTOMERS
from strata.sources.store import TableStore

CUSTOMER_FIELDS = [f.name for f in CUSTOMERS.business_fields]


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def write_days(spark, folder, entity, columns, days):
    """Made-up daily files: ``days`` maps a day of March 2024 to lists of values by column, the rest null."""
    data = [tuple(line.get(c) for c in columns) + (date(2024, 3, d),) for d, lines in days.items() for line in lines]
    schema = ", ".join(f"{c} string" for c in columns) + ", extract_date date"
    spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/{entity.source}.parquet")


def customer(key, status, kind="new", **more):
    return {"customer_id": key, "status": status, "customer_type": kind, **more}


# A, B, A again, changes to and from null, untracked changes, a key that only a refused day holds, an empty day.
CUSTOMER_DAYS = {
    1: [customer("a", "on"), customer("b", None), customer("c", "on", first_name="x" * 99 + "  ")],
    2: [customer("a", "off"), customer("b", "on"), customer("c", "on", first_name="Cy")],
    3: [customer("a", "on"), customer("b", None), customer("late", "on"), customer(None, "on")],
    4: [customer("a", "on"), customer("b", None)],
    6: [customer("a", "on"), customer("d", "on"), customer("a2", "on", date_of_birth="soon")],
    7: [customer("a", "on", None), customer("d", "on"), customer("b", "on")],
    8: [customer("a", "on"), customer("d", "off", gender="NA")],
}


def daily(spark, folder, root, entity, run, stage_name, history):
    store = TableStore(spark, root)
    run(spark, folder, store, entities=(entity,))
    if history:
        replay.replay_retail_history(store, entity, replay.retail_days(spark, folder))
    name = f"{entity.name}_history" if history else replay.HOSPITAL_HISTORY
    return store.read(steps.STAGE, stage_name), steps.read_history(store, name)


def test_customers_equal_daily_runs_however_the_days_arrive(spark, scratch):
    for e in replay.RETAIL[1:]:
        write_days(spark, scratch, e, [f.name for f in e.business_fields], {1: []})
    for last in (2, 7, 8):
        write_days(spark, scratch, CUSTOMERS, CUSTOMER_FIELDS, {d: lines for d, lines in CUSTOMER_DAYS.items() if d <= last})
        stage, history = daily(spark, scratch, f"{scratch}/daily-{last}", CUSTOMERS, replay.replay_retail, "customers", True)
        assert rows(backfill.stage_table(spark, scratch, CUSTOMERS)) == rows(stage)
        assert rows(backfill.history_table(spark, scratch, CUSTOMERS)) == rows(history)
    store = replay.store_for(spark, scratch, "backfill")
    assert [c.mode for c in store.commits("history", "retail_customers_closed")] == ["replace", "append", "append"]
    changed = {**CUSTOMER_DAYS, 2: [customer("a", "gone")]}
    write_days(spark, scratch, CUSTOMERS, CUSTOMER_FIELDS, changed)
    stage, history = daily(spark, scratch, f"{scratch}/daily-changed", CUSTOMERS, replay.replay_retail, "customers", True)
    assert rows(backfill.stage_table(spark, scratch, CUSTOMERS)) == rows(stage)
    assert rows(backfill.history_table(spark, scratch, CUSTOMERS)) == rows(history)


def test_charges_equal_daily_runs(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    stage, history = daily(spark, folder, f"{scratch}/daily", CHARGES, replay.replay_hospital, "transactions", False)
    assert rows(backfill.stage_table(spark, folder, CHARGES)) == rows(stage)
    assert rows(backfill.history_table(spark, folder, CHARGES)) == rows(history)


def test_changes_rebuild_the_stage_table(spark, scratch):
    write_days(spark, scratch, CUSTOMERS, CUSTOMER_FIELDS, CUSTOMER_DAYS)
    lines = spark.read.parquet(f"{scratch}/{CUSTOMERS.source}.parquet")
    merged = backfill.merged_rows(lines, CUSTOMERS)
    held = {}
    for r in sorted(merged.collect(), key=lambda r: r.extract_date):
        held.setdefault(r.customer_id, {k: None if v is None else str(v) for k, v in r.asDict().items() if k != "extract_date"})
    feed = backfill.changes(merged, CUSTOMERS).collect()
    assert len({(r.extract_date, r.key_value, r.column_name) for r in feed}) == len(feed)
    for r in sorted(feed, key=lambda r: r.extract_date):
        if r.column_name != "customer_id":
            assert held[r.key_value][r.column_name] == r.old_value != r.new_value
            held[r.key_value][r.column_name] = r.new_value
    final = backfill.newest_rows(merged, CUSTOMERS).select(CUSTOMER_FIELDS).collect()
    assert {r.customer_id: {k: None if v is None else str(v) for k, v in r.asDict().items()} for r in final} == held


def test_fingerprints_follow_values_and_not_their_order(spark):
    code = lambda lines: backfill.fingerprints(spark.createDataFrame(lines, "a string, b string").withColumn("extract_date", F.lit(date(2024, 3, 1))))
    assert code([("x", "y"), ("z", None)]) == code([("z", None), ("x", "y")])
    assert len({str(code(c)) for c in ([("x", None)], [(None, "x")], [("x", None)] * 2, [("x", "")])}) == 4


@pytest.mark.parametrize("entity, fields", [(CUSTOMERS, CUSTOMER_FIELDS), (CHARGES, CHARGES.columns)])
def test_a_small_batch_leaves_the_files_of_other_parts(spark, scratch, entity, fields):
    key = fields[0]
    write_days(spark, scratch, entity, fields, {1: [{key: f"k{i}", "status": "on"} for i in range(200)]})
    assert backfill.stage_table(spark, scratch, entity).count() == 200
    write_days(spark, scratch, entity, fields, {1: [{key: f"k{i}", "status": "on"} for i in range(200)], 2: [{key: "k7", "status": "off"}]})
    found = {r[0]: r[1] for r in backfill.stage_table(spark, scratch, entity).select(key, "status").collect()}
    assert found == {f"k{i}": "off" if i == 7 else "on" for i in range(200)}
    first, second = replay.store_for(spark, scratch, "backfill").commits("stage", f"{'retail' if entity is CUSTOMERS else 'hospital'}_{entity.name}")
    assert len(first.parts) == len(second.parts) == backfill.LEAST_PARTS
    assert sum(first.parts[k] != second.parts[k] for k in first.parts) == 1


def test_parts_grow_with_the_source():
    assert [backfill.parts_for(size) for size in (0, 1 << 30, 100 << 30)] == [8, 8, 512]
