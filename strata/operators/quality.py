"""Data-quality checks that report and change nothing.

A check passes when it finds no offending rows. ``failures`` counts NULL rows
for not-null checks, but distinct offending values for unique and
accepted-values checks. NULL passes both of those, and matching is exact.

The row-returning checks mirror what a reviewer would inspect; the suite
runners evaluate every check on a table in a single aggregation so a table is
scanned once however many checks it has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside ``values`` with their counts."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).groupBy(column).count()


@dataclass(frozen=True)
class Check:
    column: str
    name: str  # "not_null", "unique" or "accepted_values"
    values: tuple[str, ...] = ()


def _status(failures: Column) -> Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def run_checks(table_name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """All checks of one table as rows of (table, column, check, failures, status).

    Not-null and accepted-values checks share one aggregation; each unique check
    adds a grouped count of its column.
    """
    simple = [c for c in checks if c.name in ("not_null", "accepted_values")]
    aggs = []
    for i, c in enumerate(simple):
        col = F.col(c.column)
        if c.name == "not_null":
            aggs.append(F.count_if(col.isNull()).alias(f"c{i}"))
        else:
            aggs.append(
                F.count_distinct(F.when(col.isNotNull() & ~col.isin(*c.values), col)).alias(f"c{i}")
            )
    parts: list[DataFrame] = []
    if aggs:
        wide = df.agg(*aggs)
        stack = ", ".join(
            f"'{c.column}', '{c.name}', CAST(c{i} AS BIGINT)" for i, c in enumerate(simple)
        )
        parts.append(
            wide.selectExpr(f"stack({len(simple)}, {stack}) AS (column_name, check_name, failures)")
        )
    for c in checks:
        if c.name == "unique":
            n = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(F.lit(c.column).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        _status(F.col("failures")).alias("status"),
    )


def source_freshness(
    spark: SparkSession,
    tables: list[tuple[str, DataFrame | None]],
    column: str,
    at,
    warn_after_seconds: int = 24 * 3600,
    error_after_seconds: int = 48 * 3600,
) -> DataFrame:
    """Grade each table by the age of its newest ``column`` value at instant ``at``.

    ``error`` when the table is empty or older than the error threshold, ``warn``
    when older than the warn threshold, else ``pass``; ages equal to a
    threshold fall on the milder side.
    """
    parts = []
    at_col = F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    for name, df in tables:
        if df is None:
            newest = spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("max_loaded_at"))
        else:
            newest = df.agg(F.max(F.col(column).cast("timestamp_ntz")).alias("max_loaded_at"))
        parts.append(newest.select(F.lit(name).alias("table_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(at_col.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp"))) / 1_000_000
    age = F.floor(age).cast("long")
    status = (
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_seconds") > error_after_seconds, "error")
        .when(F.col("age_seconds") > warn_after_seconds, "warn")
        .otherwise("pass")
    )
    return out.withColumn("age_seconds", age).withColumn("status", status).select(
        "table_name", "max_loaded_at", "age_seconds", "status"
    )
