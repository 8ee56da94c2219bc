"""Streams, restarts and the quarantine write a stage table once for all the days that wait."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans import quarantine, replay, retail
from strata.plans.entities import CHARGES, ORDERS, RETAIL
from strata.sources.fs import Files
from strata.sources.store import TableStore
from strata.streaming import daily_files

FIELDS = [f.name for f in ORDERS.business_fields]
# Made-up order lines: order, status and day of March 2024.
LINES = [("o1", "PLACED", 1), ("o2", "PLACED", 1), ("o1", "SHIPPED", 2), ("o2", "PLACED", 2), ("o3", "PLACED", 3)]


@pytest.fixture()
def source(spark, scratch):
    given = spark.createDataFrame(LINES, "order_id string, order_status string, day int")
    day = F.make_date(F.lit(2024), F.lit(3), "day").alias("extract_date")
    other = {"customer_id": F.lit("c"), "product_id": F.lit("p")}
    lines = given.select(*[F.col(c) if c in given.columns else other.get(c, F.lit(None).cast("string")).alias(c) for c in FIELDS], day)
    for e in RETAIL:
        frame = lines if e is ORDERS else spark.createDataFrame([], ", ".join(f"{f.name} string" for f in e.business_fields) + ", extract_date date")
        frame.write.parquet(f"{scratch}/{e.source}.parquet")
    return scratch


def writes(store):
    return len({c.path for c in store.commits("stage", ORDERS.name)})


def land(spark, source, days):
    lines = spark.read.parquet(f"{source}/{ORDERS.source}.parquet")
    for d in days:
        day = date(2024, 3, d)
        lines.where(F.col("extract_date") == F.lit(day)).drop("extract_date").write.parquet(f"{source}/landing/extract_date={day}")
        daily_files.complete_day(Files(spark), f"{source}/complete", day)


def test_streamed_days_are_merged_at_once_and_counted_each(spark, source):
    land(spark, source, (1, 2, 3))
    store = TableStore(spark, f"{source}/stream")
    stage = daily_files.stream_orders_stage(spark, f"{source}/landing", f"{source}/complete", store, f"{source}/checkpoint")
    assert {r.order_id: r.order_status for r in stage.collect()} == {"o1": "SHIPPED", "o2": "PLACED", "o3": "PLACED"}
    assert writes(store) == 1
    counts = [dict(map(tuple, store.read("quality", "orders_status_counts", c.tag).collect())) for c in store.commits("quality", "orders_status_counts")]
    assert counts == [{"PLACED": 2}, {"PLACED": 1, "SHIPPED": 1}, {"PLACED": 2, "SHIPPED": 1}]


def test_distinct_lines_compare_waiting_days_with_the_state_once(spark, source):
    store = TableStore(spark, f"{source}/distinct")
    for days in ((2, 3), (1,)):
        land(spark, source, days)
        found = daily_files.stream_dedup(spark, f"{source}/landing", f"{source}/complete", FIELDS, store, f"{source}/checkpoint", "lines")
    assert len(store.commits("stream", "lines")) == 2
    assert sorted((r.order_id, r.order_status, r.first_seen.day) for r in found.collect()) == [
        ("o1", "PLACED", 1), ("o1", "SHIPPED", 2), ("o2", "PLACED", 2), ("o3", "PLACED", 3)]


def test_a_restart_writes_stage_once_more(spark, source):
    assert retail.retail_restart_after_stop(spark, source, date(2024, 3, 2)).count() == 3
    assert writes(replay.store_for(spark, source, "retail-restart-2024-03-02-stage_write")) == 2


def test_the_quarantine_merges_all_days_at_once(spark, source):
    assert quarantine.quarantine_stage(spark, source).count() == 3
    assert writes(replay.store_for(spark, source, "retail-quarantine")) == 1


def test_the_hospital_replay_merges_all_days_at_once(spark, data_dir, scratch):
    store = TableStore(spark, scratch)
    replay.replay_hospital(spark, f"{data_dir}/sf0.001", store, entities=(CHARGES,), snapshot=False)
    commits = store.commits("stage", CHARGES.name)
    assert len(commits) > 1 and len({c.path for c in commits}) == 1
