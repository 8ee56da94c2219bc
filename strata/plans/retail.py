"""Retail jobs: raw loads, stage merges, history, checks and run logs.

Every job takes the Spark session and the folder of source extract tables. Jobs
over the same sources share one warehouse (under the session's checkpoint
folder) and resume its daily runs, so the stage tables are built once and
then read by every report. Scenarios that change how a day runs (a full
refresh, an interrupted run, drifted batches) use a warehouse of their own.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import load_context, stage_context
from strata.operators.quality import source_freshness
from strata.plans import replay, steps
from strata.plans.backfill import history_table, stage_table
from strata.plans.entities import CUSTOMERS, ORDERS, RETAIL, RetailEntity, retail_entity
from strata.sources.store import PublishInterrupted, TableStore

SHARED = "retail"


def _last_day(spark: SparkSession, source_dir: str, store: TableStore) -> date:
    return replay.retail_days(spark, source_dir)[-1]


# -- raw loads ---------------------------------------------------------------

def retail_raw(spark: SparkSession, source_dir: str, entity: str, day: date | None = None) -> DataFrame:
    """The retail raw table of ``entity`` as loaded for ``day`` (default: the last file day).

    When that day's load failed, the previous raw contents remain and are returned.
    """
    e = retail_entity(entity)
    store = replay.store_for(spark, source_dir, SHARED)
    df = replay.load_raw(spark, source_dir, store, "retail", e, replay.retail_load_step, day or _last_day(spark, source_dir, store))
    return df if df is not None else spark.createDataFrame([], e.contract.schema)


def retail_raw_customers(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily customers extract into the raw layer with declared types and audit columns."""
    return retail_raw(spark, source_dir, "customers", day)


def retail_raw_contact(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily contact extract into the raw layer with declared types and audit columns."""
    return retail_raw(spark, source_dir, "contact", day)


def retail_raw_address(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily address extract into the raw layer with declared types and audit columns."""
    return retail_raw(spark, source_dir, "address", day)


def retail_raw_products(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily products extract into the raw layer with declared types and audit columns."""
    return retail_raw(spark, source_dir, "products", day)


def retail_raw_orders(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily orders extract into the raw layer with declared types and audit columns."""
    return retail_raw(spark, source_dir, "orders", day)


def retail_raw_transactions(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily payments extract into the raw layer with declared types and audit columns."""
    return retail_raw(spark, source_dir, "transactions", day)


# -- stage tables ------------------------------------------------------------

def retail_stage(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The final stage table of ``entity``, as loading and merging every daily file leaves it."""
    return stage_table(spark, source_dir, retail_entity(entity))


def retail_stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers stage: every daily extract replayed through raw load, contract check and merge."""
    return retail_stage(spark, source_dir, "customers")


def retail_stage_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact stage: every daily extract replayed through raw load, contract check and merge."""
    return retail_stage(spark, source_dir, "contact")


def retail_stage_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address stage: every daily extract replayed through raw load, contract check and merge."""
    return retail_stage(spark, source_dir, "address")


def retail_stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products stage: every daily extract replayed through raw load, contract check and merge."""
    return retail_stage(spark, source_dir, "products")


def retail_stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders stage: every daily extract replayed through raw load, contract check and merge."""
    return retail_stage(spark, source_dir, "orders")


def retail_stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments stage: every daily extract replayed through raw load, contract check and merge."""
    return retail_stage(spark, source_dir, "transactions")


def retail_stage_as_of(spark: SparkSession, source_dir: str, day: date = date(2024, 3, 7)) -> DataFrame:
    """The orders stage table exactly as it stood after ``day``'s stage run."""
    store = replay.store_for(spark, source_dir, SHARED)
    replay.replay_retail(spark, source_dir, store, through=day)
    df = store.read(steps.STAGE, ORDERS.name, as_of=stage_context(day).tag)
    return df if df is not None else spark.createDataFrame([], ORDERS.contract.schema)


def retail_stage_full_refresh(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Orders stage rebuilt from ``day``'s raw batch alone (after the replay of earlier days).

    The scenario branches from the shared warehouse (the stage as it stood
    before ``day`` and the raw table as loaded on ``day``) without copying data,
    then runs that day's stage run as a full refresh. The same contract and key
    rules apply; a failing batch leaves the previous stage, which is returned.
    """
    base = replay.store_for(spark, source_dir, SHARED)
    day = day or _last_day(spark, source_dir, base)
    replay.replay_retail(spark, source_dir, base, through=day)
    store = replay.store_for(spark, source_dir, f"retail-full-refresh-{day}")
    before_day = load_context(day).tag
    store.branch_from(base, steps.STAGE, ORDERS.name, as_of=before_day)
    store.branch_from(base, steps.RAW, ORDERS.name, as_of=before_day)
    replay.retail_stage_step(store, ORDERS, day, full_refresh=True)
    df = store.read(steps.STAGE, ORDERS.name)
    return df if df is not None else spark.createDataFrame([], ORDERS.contract.schema)


# -- history -----------------------------------------------------------------

def retail_history(spark: SparkSession, source_dir: str, entity: RetailEntity) -> DataFrame:
    """Type-2 history of a retail stage table, as snapshots at 02:00 after each day's stage run leave it."""
    return history_table(spark, source_dir, entity)


def retail_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order versions, a new one whenever ``order_status`` changes."""
    return retail_history(spark, source_dir, ORDERS)


def retail_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions, a new one whenever ``status`` or ``customer_type`` changes."""
    return retail_history(spark, source_dir, CUSTOMERS)


# -- run logs and checks -----------------------------------------------------

def retail_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per entity and day: lines loaded, rows selected, outcome and stage size."""
    store = replay.store_for(spark, source_dir, SHARED)
    records = replay.replay_retail(spark, source_dir, store)
    return replay.run_log(spark, records)


def retail_load_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded per successful retail raw load, with the load's batch id."""
    store = replay.store_for(spark, source_dir, SHARED)
    records = replay.replay_retail(spark, source_dir, store)
    log = replay.run_log(spark, [r for r in records if r.get("load_ok")])
    return log.select(
        "table_name",
        "extract_date",
        "rows_loaded",
        F.concat(F.lit("batch-"), F.date_format("extract_date", "yyyy-MM-dd")).alias("batch_id"),
    )


def retail_source_checks(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """The seventeen not-null and accepted-value checks on the raw tables after ``day``'s loads."""
    store = replay.store_for(spark, source_dir, SHARED)
    day = day or _last_day(spark, source_dir, store)
    replay.replay_retail(spark, source_dir, store, through=day)
    checks = store.read("quality", "retail_source_checks")
    return checks.where(F.col("extract_date") == F.lit(day)).drop("extract_date")


def retail_source_freshness(
    spark: SparkSession, source_dir: str, day: date | None = None, at: datetime | None = None
) -> DataFrame:
    """Grade each raw table by the age of its newest load stamp at ``at`` (default ``day`` 12:00)."""
    store = replay.store_for(spark, source_dir, SHARED)
    day = day or _last_day(spark, source_dir, store)
    replay.replay_retail(spark, source_dir, store, through=day)
    at = at or datetime.combine(day, time(12))
    tag = load_context(day).tag
    tables = [(e.name, store.read(steps.RAW, e.name, as_of=tag)) for e in RETAIL]
    return source_freshness(spark, tables, "dw_modified_date", at)


# -- interrupted runs --------------------------------------------------------

STOP_POINTS = ("load", "between", "stage_write")


def retail_restart_after_stop(
    spark: SparkSession, source_dir: str, stop_day: date = date(2024, 3, 6), stop_point: str = "stage_write"
) -> DataFrame:
    """Orders stage after a replay stopped once at ``stop_point`` of ``stop_day`` and restarted.

    ``load`` stops after the raw files are written but before they are
    published; ``between`` stops after the raw load is published; ``stage_write``
    stops after the stage files are written but before they are published. The
    restart reruns that day's steps with the same clock and ids and continues.
    """
    if stop_point not in STOP_POINTS:
        raise ValueError(f"stop_point must be one of {STOP_POINTS}")
    store = replay.store_for(spark, source_dir, f"retail-restart-{stop_day}-{stop_point}")
    fired = []
    layer, event = {"load": ("raw", "written"), "between": ("raw", "committed"), "stage_write": ("stage", "written")}[stop_point]
    stop_tag = (load_context(stop_day) if layer == "raw" else stage_context(stop_day)).tag

    def hook(ev: str, lay: str, name: str, tag: str) -> None:
        if not fired and ev == event and lay == layer and name == ORDERS.name and tag == stop_tag:
            fired.append(tag)
            raise PublishInterrupted(f"stopped at {stop_point} of {stop_day}")

    store.hooks.append(hook)
    try:
        replay.replay_retail(spark, source_dir, store, entities=(ORDERS,))
    except PublishInterrupted:
        pass
    store.hooks.remove(hook)
    restarted = replay.store_for(spark, source_dir, f"retail-restart-{stop_day}-{stop_point}")
    replay.replay_retail(spark, source_dir, restarted, entities=(ORDERS,))
    df = restarted.read(steps.STAGE, ORDERS.name)
    return df if df is not None else spark.createDataFrame([], ORDERS.contract.schema)

