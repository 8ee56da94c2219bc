"""Line-level quarantine and schema-drift trials for stage runs.

Quarantine is the lenient variant of the daily orders run: instead of rejecting
a day whose file breaks a rule, the offending lines are set aside with the
first rule they break and the remaining lines load and merge as usual.

A drift trial runs one stage run with a batch whose columns differ from the
target's, to show how each domain's schema policy reacts: retail fails on any
change, hospital drops added columns and fails on removed ones.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import load_context, stage_context
from strata.plans import replay, steps
from strata.plans.entities import CHARGES, ORDERS, RETAIL, RetailEntity
from strata.plans.profiling import line_rule_flags
from strata.sources.extracts import DAY, read_source

QUARANTINE_REASONS = ("null_required", "repeated_key", "too_long", "bad_type", "overflow")
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)


def first_reason() -> F.Column:
    """The first rule a flagged line breaks, in rule order, or NULL for a clean line."""
    reason = F.lit(None).cast("string")
    for flag, name in reversed(list(zip(("not_null", "repeated_key", "too_long", "bad_type", "overflow"), QUARANTINE_REASONS))):
        reason = F.when(F.col(flag), F.lit(name)).otherwise(reason)
    return reason


def quarantine_split(spark: SparkSession, source_dir: str, store, entity: RetailEntity, day: date) -> None:
    """Set aside the day's offending lines and load the rest as that day's raw batch."""
    ctx = load_context(day)
    lines = read_source(spark, source_dir, entity.source).where(F.col(DAY) == F.lit(day))
    flagged = line_rule_flags(lines, entity).withColumn("reason", first_reason())
    name = f"{entity.name}_quarantine"
    if not store.has_tag("quality", name, ctx.tag):
        store.publish(
            flagged.where(F.col("reason").isNotNull()).select(
                F.col(entity.key).alias(entity.key), DAY, "reason"
            ),
            "quality",
            name,
            ctx.tag,
            mode="append",
            metrics={"rows": F.count(F.lit(1))},
        )
    clean = flagged.where(F.col("reason").isNull()).select(*[f.name for f in entity.business_fields])
    if not store.has_tag(steps.RAW, entity.name, ctx.tag):
        # Clean lines already carry NULLs for tokens and convert without failure.
        steps.publish_raw(store, entity.name, steps.retail_raw_frame(clean, entity, ctx), ctx)


def retail_orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders staged line by line: the set-aside lines with the reason for each.

    Each day's split depends only on its own file, so all days are split
    concurrently; the stage runs of all days then follow in one pass. The merged
    stage table is a side output in the same warehouse.
    """
    store = replay.store_for(spark, source_dir, "retail-quarantine")
    progress = replay.progress_for(store, "quarantine")
    days = replay.retail_days(spark, source_dir)

    def split(day: date) -> None:
        key = f"{day}_{ORDERS.name}_split"
        if progress.get(key) is None:
            quarantine_split(spark, source_dir, store, ORDERS, day)
            progress.put(key, {"day": day.isoformat()})

    pending = [d for d in days if progress.get(f"{d}_{ORDERS.name}") is None]
    replay.run_parallel(split, pending, True)
    if pending:
        for result in steps.stage_days(store, ORDERS, pending):
            progress.put(f"{result.extract_date}_{ORDERS.name}", result.as_dict())
    df = store.read("quality", f"{ORDERS.name}_quarantine")
    return df if df is not None else spark.createDataFrame([], QUARANTINE_SCHEMA)


def quarantine_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders stage built by the quarantine run."""
    retail_orders_quarantine(spark, source_dir)
    df = replay.store_for(spark, source_dir, "retail-quarantine").read(steps.STAGE, ORDERS.name)
    return df if df is not None else spark.createDataFrame([], ORDERS.contract.schema)


# -- schema drift trials -------------------------------------------------------

DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("stage_rows", T.LongType()),
    ]
)


def drift_trial(
    spark: SparkSession,
    source_dir: str,
    domain: str,
    variant: str,
    alter: Callable[[DataFrame], DataFrame],
    day: date,
) -> tuple[str, str, str, int]:
    """Run ``day``'s stage run with its raw batch passed through ``alter``.

    Each trial branches from the shared warehouse as it stood before the day's
    stage run (no data is copied), so every trial starts from the same state.
    Returns (domain, variant, outcome, stage rows afterwards), the outcome being
    ``applied`` or ``failed``.
    """
    base = replay.store_for(spark, source_dir, domain)
    store = replay.store_for(spark, source_dir, f"drift-{domain}-{variant}-{day}")
    before_day = load_context(day).tag
    if domain == "retail":
        entity = ORDERS
        replay.replay_retail(spark, source_dir, base, through=day)
    elif domain == "hospital":
        entity = CHARGES
        replay.replay_hospital(spark, source_dir, base, through=day)
    else:
        raise ValueError(f"unknown domain {domain!r}")
    # Start from the shared warehouse as it stood before the day's stage run.
    store.branch_from(base, steps.STAGE, entity.name, as_of=before_day)
    store.branch_from(base, steps.RAW, entity.name, as_of=before_day)
    done = [c for c in store.commits(steps.STAGE, entity.name) if c.tag == stage_context(day).tag]
    if done:
        ok = True
    else:
        batch = alter(store.read(steps.RAW, entity.name))
        if domain == "retail":
            ok = steps.retail_stage_run(store, entity, stage_context(day), day, batch=batch).outcome == "merged"
        else:
            ok = steps.hospital_stage_run(store, entity, stage_context(day), day, batch=batch).outcome == "replaced"
    rows = store.row_count(steps.STAGE, entity.name) or 0
    return domain, variant, "applied" if ok else "failed", int(rows)


def drift_report(spark: SparkSession, trials: list[tuple[str, str, str, int]]) -> DataFrame:
    """Trial outcomes as a DataFrame (one row per domain and variant)."""
    return spark.createDataFrame(trials, DRIFT_SCHEMA)
