from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import RunContext
from strata.operators import contracts as C
from strata.operators.incremental import (
    BatchSize,
    delete_insert_upsert,
    incremental_filter_floor,
    incremental_filter_strict,
    merge_upsert,
    upsert_schema_guard,
)
from strata.operators.quality import Check, run_checks, source_freshness

S = T.StringType()


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def target_and_batch(spark):
    schema = "k string, v string, created string, modified string"
    target = spark.createDataFrame([("a", "1", "c1", "m1"), ("b", "2", None, "m1"), ("c", "3", "c1", "m1")], schema)
    batch = spark.createDataFrame([("b", None, "c2", "m2"), ("d", "4", "c2", "m2")], schema)
    return target, batch


@pytest.mark.parametrize("size", [None, BatchSize(2, 100)])
def test_merge_updates_inserts_and_preserves_creation(spark, size):
    target, batch = target_and_batch(spark)
    out = merge_upsert(target, batch, ["k"], preserve=("created",), size=size)
    # b takes the batch's NULL value, keeps its NULL creation; d is inserted with the batch's.
    assert rows(out, ["k"]) == [("a", "1", "c1", "m1"), ("b", None, None, "m2"), ("c", "3", "c1", "m1"), ("d", "4", "c2", "m2")]


def test_merge_with_broadcast_avoids_shuffling_target(spark):
    target, batch = target_and_batch(spark)
    out = merge_upsert(target, batch, ["k"], preserve=("created",), size=BatchSize(2, 100))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("size", [None, BatchSize(2, 100)])
def test_delete_insert_replaces_whole_rows(spark, size):
    target, batch = target_and_batch(spark)
    out = delete_insert_upsert(target, batch, ["k"], size=size)
    assert rows(out, ["k"]) == [("a", "1", "c1", "m1"), ("b", None, "c2", "m2"), ("c", "3", "c1", "m1"), ("d", "4", "c2", "m2")]


def test_incremental_filters(spark):
    schema = "k string, t timestamp_ntz"
    src = spark.createDataFrame(
        [("before", datetime(2024, 1, 1)), ("at", datetime(2024, 1, 2)), ("after", datetime(2024, 1, 3)), ("null", None)],
        schema,
    )
    mark = F.lit("2024-01-02 00:00:00").cast("timestamp_ntz")
    assert [r.k for r in incremental_filter_strict(src, mark, "t", True).collect()] == ["after"]
    assert incremental_filter_strict(src, None, "t", True).count() == 0
    assert incremental_filter_strict(src, None, "t", False).count() == 4
    floor = F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")
    assert sorted(r.k for r in incremental_filter_floor(src, None, "t", True, floor).collect()) == ["after", "at", "before"]


def test_schema_guard_policies(spark):
    target = spark.createDataFrame([("a", "1")], "k string, v string")
    added = spark.createDataFrame([("a", "1", "x")], "k string, v string, note string")
    removed = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(C.SchemaDrift):
        upsert_schema_guard(target, added, "fail")
    with pytest.raises(C.SchemaDrift):
        upsert_schema_guard(target, removed, "fail")
    assert upsert_schema_guard(target, added, "ignore").columns == ["k", "v"]
    with pytest.raises(C.SchemaDrift):
        upsert_schema_guard(target, removed, "ignore")


def contract():
    return C.Contract(
        "t",
        (C.Field("k", S, 10, True), C.Field("name", S, 10), C.Field("amount", T.DecimalType(10, 2))),
        ("k",),
    )


def test_contract_lengths_trailing_spaces_and_order(spark):
    batch = spark.createDataFrame([("b", "abcdefghij ", None), ("a", "x", None)], "name string, k string, amount decimal(12,2)")
    batch = batch.select("k", "name", "amount")
    out, counts = C.contract_enforce(batch.selectExpr("name AS k", "k AS name", "amount"), contract())
    assert out.columns == ["k", "name", "amount"]
    assert sorted(r.name for r in out.collect()) == ["abcdefghij", "x"]


@pytest.mark.parametrize(
    "data,problem",
    [
        ([("abcdefghijk", "x", None)], "too_long"),
        ([(None, "x", None)], "null_key"),
        ([("a", "x", None), ("a", "y", None)], "repeated_key"),
    ],
)
def test_contract_rejects_bad_batches(spark, data, problem):
    batch = spark.createDataFrame(data, "k string, name string, amount decimal(12,2)")
    with pytest.raises(C.ContractViolation) as err:
        C.contract_enforce(batch, contract())
    assert problem in err.value.problems


def test_contract_rejects_decimal_overflow_and_schema_drift(spark):
    batch = spark.createDataFrame([("a", "x", 99999999.995)], "k string, name string, amount double")
    with pytest.raises(C.ContractViolation):
        C.contract_enforce(batch.withColumn("amount", F.col("amount").cast("decimal(14,3)")), contract())
    with pytest.raises(C.ContractViolation) as err:
        C.contract_enforce(batch.withColumn("extra", F.lit(1)), contract())
    assert any("extra" in p for p in err.value.problems)


def test_checks_count_rows_for_not_null_and_values_for_others(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", None, None]], "c string")
    out = {(r.check_name): (r.failures, r.status) for r in run_checks("t", df, [Check("c", "unique"), Check("c", "not_null")]).collect()}
    assert out == {"unique": (1, "fail"), "not_null": (2, "fail")}
    flags = spark.createDataFrame([(v,) for v in ["valid", "invalid", "Valid", "Valid", None]], "c string")
    got = run_checks("t", flags, [Check("c", "accepted_values", ("valid", "invalid", "duplicate"))]).collect()
    assert [(r.failures, r.status) for r in got] == [(1, "fail")]


def test_freshness_thresholds(spark):
    at = datetime(2024, 3, 3, 0, 0, 0)
    def table(ts):
        return spark.createDataFrame([(ts,)], "m timestamp_ntz")
    empty = spark.createDataFrame([], "m timestamp_ntz")
    tables = [
        ("a", table(datetime(2024, 3, 2))),
        ("b", table(datetime(2024, 3, 1, 23, 59, 59))),
        ("c", table(datetime(2024, 3, 1))),
        ("d", table(datetime(2024, 2, 29, 23, 59, 59))),
        ("e", empty),
    ]
    out = {r.table_name: r.status for r in source_freshness(spark, tables, "m", at).collect()}
    assert out == {"a": "pass", "b": "warn", "c": "warn", "d": "error", "e": "error"}
