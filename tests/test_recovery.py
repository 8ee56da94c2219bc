"""New days, failed loads, streamed days in several files, and long chains of links."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.plans import replay, steps
from strata.plans.entities import ORDERS, PRODUCTS, RETAIL
from strata.sources.fs import Files
from strata.sources.store import TableStore
from strata.streaming import daily_files


@pytest.fixture()
def extracts(spark, data_dir, scratch):
    """A writable copy of the first two days of the retail extracts."""
    for e in RETAIL:
        source = spark.read.parquet(f"{data_dir}/sf0.001/{e.source}.parquet")
        source.where("extract_date <= DATE'2024-03-02'").write.parquet(f"{scratch}/{e.source}.parquet")
    return scratch


def test_a_new_day_is_loaded_on_the_next_run(spark, extracts):
    store = TableStore(spark, f"{extracts}/warehouse")
    replay.replay_retail(spark, extracts, store, entities=(ORDERS,), source_checks=False)
    before = store.read(steps.STAGE, "orders").count()
    lines = spark.read.parquet(f"{extracts}/{ORDERS.source}.parquet").where("extract_date = DATE'2024-03-02'").limit(1)
    lines.withColumns({"order_id": F.lit("made-up-order"), "extract_date": F.lit(date(2024, 3, 3))}).write.mode("append").parquet(f"{extracts}/{ORDERS.source}.parquet")
    log = replay.replay_retail(spark, extracts, store, entities=(ORDERS,), source_checks=False)
    assert len(log) == 3
    assert store.read(steps.STAGE, "orders").count() == before + 1


def test_one_entity_fails_alone(spark, extracts):
    path = f"{extracts}/{PRODUCTS.source}.parquet"
    odd = spark.read.parquet(path).withColumn("colour", F.lit("red"))
    odd.write.parquet(f"{extracts}/odd/{PRODUCTS.source}.parquet")
    for e in RETAIL:
        if e is not PRODUCTS:
            spark.read.parquet(f"{extracts}/{e.source}.parquet").write.parquet(f"{extracts}/odd/{e.source}.parquet")
    store = TableStore(spark, f"{extracts}/warehouse")
    log = replay.replay_retail(spark, f"{extracts}/odd", store, source_checks=False)
    failed = {r["table_name"] for r in log if not r["load_ok"]}
    assert failed == {"products"}
    assert all(store.read(steps.STAGE, e.name) is not None for e in RETAIL if e is not PRODUCTS)


def test_a_streamed_day_in_many_files_is_whole_and_comes_once(spark, extracts):
    landing, markers, day = f"{extracts}/landing", f"{extracts}/landing-complete", date(2024, 3, 1)
    lines = spark.read.parquet(f"{extracts}/{ORDERS.source}.parquet").where(F.col("extract_date") == F.lit(day)).drop("extract_date")
    lines.repartition(5).write.parquet(f"{landing}/extract_date={day}")
    daily_files.complete_day(Files(spark), markers, day)
    store = TableStore(spark, f"{extracts}/stream")
    stage = daily_files.stream_orders_stage(spark, landing, markers, store, f"{extracts}/checkpoint")
    assert stage.count() == lines.select("order_id").distinct().count()
    daily_files.complete_day(Files(spark), markers, day, "2")
    with pytest.raises(Exception, match="again"):
        daily_files.stream_orders_stage(spark, landing, markers, store, f"{extracts}/checkpoint")


def test_a_long_chain_settles(spark):
    edges = spark.range(10_000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(edges.select(F.col("dst").alias("node")), edges)
    assert [tuple(r) for r in found.groupBy("component").count().collect()] == [(0, 10_000)]
