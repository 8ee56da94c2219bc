"""What later layers build on: the order fact, the feed of changes, and keys that never made it to stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import configure_session
from strata.functions.missing import empty_to_null, null_tokens
from strata.operators.history import as_of_join
from strata.plans.backfill import changes, history_table, merged_days, merged_rows, stage_table
from strata.plans.entities import CUSTOMERS, HOSPITAL, ORDERS, PRODUCTS, RETAIL, RetailEntity
from strata.plans.replay import store_for
from strata.sources.extracts import DAY, read_source

CORE = "core"


def order_fact(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per staged order, with its product and the customer as it was when the order was first staged.

    ``customers`` is the customers' history. Later changes of a customer alter nothing; the
    product's category and brand are those of today.
    """
    facts = orders.select(
        "order_id", "customer_id", "product_id", "order_date", "order_status", "quantity", "total_amount", F.to_date("dw_created_date").alias("loaded_on")
    )
    loaded = F.col("loaded_on").cast("timestamp_ntz") + F.expr("INTERVAL 2 HOURS")
    facts = as_of_join(facts, customers, "customer_id", loaded, {"customer_type": "customer_type", "status": "customer_status"})
    return facts.join(products.select("product_id", "category", "brand"), "product_id", "left").select(*facts.columns, "category", "brand")


def retail_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact of the core layer, written anew from the current stage tables and customer history."""
    fact = order_fact(stage_table(spark, source_dir, ORDERS), stage_table(spark, source_dir, PRODUCTS), history_table(spark, source_dir, CUSTOMERS))
    store = store_for(spark, source_dir, "backfill")
    store.publish(fact, CORE, "order_fact", f"{len(store.commits(CORE, 'order_fact')) + 1:08d}", metrics={"rows": F.count(F.lit(1))})
    return store.read(CORE, "order_fact")


def retail_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value that the daily merges changed in the six retail stage tables, by table, day, key and column."""
    configure_session(spark)
    feeds = [
        changes(merged_rows(read_source(spark, source_dir, e.source), e), e).select(F.lit(e.name).alias("table_name"), "*") for e in RETAIL
    ]
    return reduce(DataFrame.unionByName, feeds)


def unmerged_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose newest file was refused as a whole: ``missing`` if stage never held them, else ``stale``."""
    configure_session(spark)
    parts = []
    for e in (*RETAIL, *HOSPITAL):
        lines = read_source(spark, source_dir, e.source)
        key = (null_tokens if isinstance(e, RetailEntity) else empty_to_null)(e.key)
        merged = F.when(F.col(DAY).isin(merged_days(lines, e)), F.col(DAY))
        seen = lines.select(key.alias("key_value"), DAY, merged.alias("merged")).where("key_value IS NOT NULL")
        parts.append(seen.groupBy("key_value").agg(F.max(DAY).alias("last_seen"), F.max("merged").alias("last_merged")).select(F.lit(e.source).alias("table_name"), "*"))
    found = reduce(DataFrame.unionByName, parts).where("last_merged IS NULL OR last_merged < last_seen")
    return found.withColumn("status", F.when(F.col("last_merged").isNull(), "missing").otherwise("stale"))
