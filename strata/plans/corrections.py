"""Order files that the source sends again, corrected, for past days.

A redelivered file stands in for the whole file of its day. Every file, first or later, is judged
by the rules of the load and of stage; for each day the newest good one counts. The orders stage is
then built from the files that count and compared with the one built from the first files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import configure_session
from strata.operators.contracts import rejection_reasons
from strata.plans import steps
from strata.plans.backfill import merged_rows, newest_rows, stage_table
from strata.plans.entities import ORDERS
from strata.plans.replay import store_for
from strata.sources.extracts import DAY, read_source

#: Day and delivery of a file as one text that sorts by both; a day's first file has no delivery.
FILE = "file"
RECEIPTS = "order_redeliveries"


def _files(first: DataFrame, again: DataFrame) -> DataFrame:
    """The lines of all files with their day and the file that they stand in."""
    columns = [f.name for f in ORDERS.business_fields]
    parts = [(first, F.lit("")), (again, F.date_format("delivered_on", "yyyy-MM-dd"))]
    first, again = (df.select(*columns, DAY, F.concat_ws("/", F.date_format(DAY, "yyyy-MM-dd"), sent).alias(FILE)) for df, sent in parts)
    return first.unionByName(again)


def judged_files(lines: DataFrame) -> dict[str, str]:
    """Each file as ``used``, ``replaced`` by a newer good one, or ``refused`` by the rules."""
    counts = steps.day_counts(lines.drop(DAY), ORDERS, FILE)
    good = {r[FILE] for r in counts if not r["bad"] and not rejection_reasons({k: int(r[k]) for k in steps.RULE_COUNTS})}
    newest = {name.split("/")[0]: name for name in sorted(good)}
    return {r[FILE]: "refused" if r[FILE] not in good else "used" if newest[r[FILE].split("/")[0]] == r[FILE] else "replaced" for r in counts}


def corrected_orders(first: DataFrame, again: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The orders stage built from the files that count, and what became of every file."""
    lines = _files(first, again)
    outcomes = judged_files(lines)
    used = lines.where(F.col(FILE).isin([name for name, outcome in outcomes.items() if outcome == "used"])).drop(FILE)
    return newest_rows(merged_rows(used, ORDERS), ORDERS), outcomes


def stage_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders that only one stage holds or whose business columns differ (null equals only null)."""
    columns = [f.name for f in ORDERS.business_fields]
    side = lambda df, name: df.select("order_id", F.struct(*columns).alias(name))
    both = side(before, "before").join(side(after, "after"), "order_id", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    effect = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.select(
        "order_id", effect.alias("effect"), F.col("before.order_status").alias("status_before"), F.col("after.order_status").alias("status_after"),
        F.col("before.total_amount").alias("amount_before"), F.col("after.total_amount").alias("amount_after"),
    )


def retail_order_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order that redelivered files add to the final orders stage, remove from it or change in it.

    Writes the corrected stage, and a receipt for each redelivered file.
    """
    configure_session(spark)
    store = store_for(spark, source_dir, "backfill")
    after, outcomes = corrected_orders(read_source(spark, source_dir, ORDERS.source), read_source(spark, source_dir, "retail_order_redelivery"))
    tag = f"{len(store.commits(steps.STAGE, 'retail_orders_corrected')) + 1:08d}"
    store.publish(after, steps.STAGE, "retail_orders_corrected", tag)
    receipts = [(*name.split("/"), outcome) for name, outcome in sorted(outcomes.items()) if not name.endswith("/")]
    receipts = spark.createDataFrame(receipts, "extract_date string, delivered_on string, outcome string")
    store.publish(receipts.select(F.to_date("extract_date").alias(DAY), F.to_date("delivered_on").alias("delivered_on"), "outcome"), "quality", RECEIPTS, tag)
    return stage_differences(stage_table(spark, source_dir, ORDERS), store.read(steps.STAGE, "retail_orders_corrected"))
