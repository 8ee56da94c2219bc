"""Approximate and statistical summaries of the order extracts.

Distinct counts use HyperLogLog++ and quantiles a mergeable quantile summary,
both computed with partial aggregation per file day, so memory per group stays
fixed however many lines a day holds. Heavy customers are counted exactly: a
grouped count with map-side combining is as cheap as a sketch here and needs no
error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.convert import convert_sql
from strata.functions.missing import null_tokens_sql, quote
from strata.plans.entities import HOSPITAL, ORDERS, RETAIL
from strata.sources.extracts import DAY, read_source


def approx_distinct_customers_per_day(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers ordering per file day (relative error ``rsd``), with exact line counts."""
    orders = read_source(spark, source_dir, ORDERS.source)
    return orders.groupBy(DAY).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def approx_order_amount_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of order line amounts per file day, read as the raw load reads them."""
    orders = read_source(spark, source_dir, ORDERS.source)
    amount = F.expr(convert_sql(null_tokens_sql(quote("total_amount")), T.DecimalType(10, 2)).value)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], accuracy)
    return (
        orders.select(DAY, amount.alias("amount"))
        .where(F.col("amount").isNotNull())
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
        .select(DAY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_heavy_customers(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all order lines, with their shares."""
    orders = read_source(spark, source_dir, ORDERS.source).where(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    total = orders.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return per_customer.select(
            "customer_id", F.col("lines").cast("double"), F.lit(0.0).alias("share")
        ).where(F.lit(False))
    return per_customer.where(F.col("lines") >= F.lit(min_share * total)).select(
        "customer_id",
        F.col("lines").cast("double").alias("lines"),
        (F.col("lines") / F.lit(float(total))).alias("share"),
    )


def daily_volume_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.5) -> DataFrame:
    """Daily line volume per source table against its typical volume.

    The typical volume is the table's median daily count and its spread the
    median absolute deviation; a day is anomalous when its robust z-score
    exceeds ``threshold``. Days within the span with no lines count as zero.
    """
    parts = []
    for source in [e.source for e in RETAIL] + [e.source for e in HOSPITAL]:
        df = read_source(spark, source_dir, source)
        parts.append(df.groupBy(DAY).agg(F.count(F.lit(1)).alias("lines")).select(F.lit(source).alias("table_name"), DAY, "lines"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    span = counts.agg(F.min(DAY).alias("a"), F.max(DAY).alias("b")).first()
    if span["a"] is None:
        return counts.select("table_name", DAY, "lines").where(F.lit(False))
    # Every table gets every day of the span (a day without lines has volume 0).
    names = [e.source for e in RETAIL] + [e.source for e in HOSPITAL]
    grid = spark.createDataFrame([(n,) for n in names], "table_name string").select(
        "table_name", F.explode(F.sequence(F.lit(span["a"]), F.lit(span["b"]))).alias(DAY)
    )
    full = grid.join(counts, ["table_name", DAY], "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("long"))
    med = full.groupBy("table_name").agg(F.median("lines").alias("expected"))
    with_med = full.join(med, "table_name")
    mad = with_med.groupBy("table_name").agg(F.median(F.abs(F.col("lines") - F.col("expected"))).alias("mad"))
    scored = with_med.join(mad, "table_name")
    scale = F.greatest(F.col("mad") * 1.4826, F.lit(1.0))
    z = (F.col("lines") - F.col("expected")) / scale
    return scored.select(
        "table_name",
        DAY,
        "lines",
        F.col("expected").cast("double").alias("expected"),
        z.cast("double").alias("robust_z"),
        (F.abs(z) > threshold).alias("anomaly"),
    )
