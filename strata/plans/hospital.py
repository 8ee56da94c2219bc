"""Hospital jobs: raw loads, stage replacement by key, charge history and checks.

Hospital files stay text: only empty strings become NULL and day-first dates
are rewritten as ISO text. Stage runs replace whole rows by key and are guarded
by a primary-key check; the charge stage is tracked as type-2 history after
every daily run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.context import load_context, snapshot_context, stage_context
from strata.operators.history import history_as_of
from strata.operators.quality import Check, run_checks
from strata.plans import replay, steps
from strata.plans.backfill import history_table, stage_table
from strata.plans.entities import CHARGES, HOSPITAL, hospital_entity
from strata.sources.store import PublishInterrupted, TableStore

SHARED = "hospital"


def _last_day(spark: SparkSession, source_dir: str, store: TableStore) -> date:
    return replay.hospital_days(spark, source_dir)[-1]


# -- raw loads ---------------------------------------------------------------

def hospital_raw(spark: SparkSession, source_dir: str, entity: str, day: date | None = None) -> DataFrame:
    """The hospital raw table of ``entity`` as loaded for ``day`` (default: the last file day)."""
    e = hospital_entity(entity)
    store = replay.store_for(spark, source_dir, SHARED)
    df = replay.load_raw(spark, source_dir, store, "hospital", e, replay.hospital_load_step, day or _last_day(spark, source_dir, store))
    return df if df is not None else spark.createDataFrame([], e.raw_schema)


def hospital_raw_doctors(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily doctors file into the raw layer as text with a load timestamp."""
    return hospital_raw(spark, source_dir, "doctors", day)


def hospital_raw_employees(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily employees file into the raw layer, hire dates normalised."""
    return hospital_raw(spark, source_dir, "employees", day)


def hospital_raw_patients(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily patients file into the raw layer, birth, admission and discharge dates normalised."""
    return hospital_raw(spark, source_dir, "patients", day)


def hospital_raw_transactions(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Load one daily charges file into the raw layer, transaction dates normalised."""
    return hospital_raw(spark, source_dir, "transactions", day)


# -- stage tables ------------------------------------------------------------

def hospital_stage(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The final stage table of ``entity``, as loading every daily file and replacing its rows leaves it."""
    return stage_table(spark, source_dir, hospital_entity(entity))


def hospital_stage_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doctors stage: daily files replayed, rows replaced by key under a primary key."""
    return hospital_stage(spark, source_dir, "doctors")


def hospital_stage_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees stage: daily files replayed, rows replaced by key under a primary key."""
    return hospital_stage(spark, source_dir, "employees")


def hospital_stage_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients stage: daily files replayed, rows replaced by key under a primary key."""
    return hospital_stage(spark, source_dir, "patients")


def hospital_stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges stage: daily files replayed, rows replaced by key under a primary key."""
    return hospital_stage(spark, source_dir, "transactions")


def hospital_stage_full_refresh(spark: SparkSession, source_dir: str, day: date | None = None) -> DataFrame:
    """Charges stage rebuilt from ``day``'s raw batch alone; a bad key keeps the previous stage.

    Branches from the shared warehouse as it stood before ``day`` (no data is
    copied) and runs that day's stage run as a full refresh.
    """
    base = replay.store_for(spark, source_dir, SHARED)
    day = day or _last_day(spark, source_dir, base)
    replay.replay_hospital(spark, source_dir, base, through=day)
    store = replay.store_for(spark, source_dir, f"hospital-full-refresh-{day}")
    before_day = load_context(day).tag
    store.branch_from(base, steps.STAGE, CHARGES.name, as_of=before_day)
    store.branch_from(base, steps.RAW, CHARGES.name, as_of=before_day)
    replay.hospital_stage_step(store, CHARGES, day, full_refresh=True)
    df = store.read(steps.STAGE, CHARGES.name)
    return df if df is not None else spark.createDataFrame([], CHARGES.raw_schema)


# -- history -----------------------------------------------------------------

def hospital_transaction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every charge, versioned on status, payment method and amount."""
    return history_table(spark, source_dir, CHARGES)


def hospital_history_as_of(
    spark: SparkSession, source_dir: str, at: datetime = datetime(2024, 3, 8, 12)
) -> DataFrame:
    """Charges as known at instant ``at``: the version of each charge valid then."""
    history = hospital_transaction_history(spark, source_dir)
    at_col = F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return history_as_of(history, at_col)


def hospital_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How charges move between statuses from one history version to the next.

    Versions of one charge are few (at most one per day), so ordering them
    within the charge's partition is cheap and never gathers a large group.
    """
    history = hospital_transaction_history(spark, source_dir)
    w = Window.partitionBy("transaction_id").orderBy("valid_from")
    pairs = history.select(
        "transaction_id",
        F.col("status").alias("from_status"),
        F.lead("status").over(w).alias("to_status"),
        F.lead("valid_from").over(w).alias("next_from"),
    ).where(F.col("next_from").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("transaction_id").alias("charges")
    )


# -- run logs and checks -----------------------------------------------------

def hospital_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per entity and day (lines, selected rows, outcome, stage size) plus the snapshot rows."""
    store = replay.store_for(spark, source_dir, SHARED)
    records = replay.replay_hospital(spark, source_dir, store)
    return replay.run_log(spark, records)


def hospital_load_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded per hospital raw load, blank and repeated lines included."""
    store = replay.store_for(spark, source_dir, SHARED)
    records = replay.replay_hospital(spark, source_dir, store)
    log = replay.run_log(spark, [r for r in records if r["table_name"] != replay.HOSPITAL_HISTORY and r.get("load_ok")])
    return log.select("table_name", "extract_date", "rows_loaded")


def hospital_stage_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique and not-null checks on the four hospital stage keys."""
    parts = []
    for e in HOSPITAL:
        stage = stage_table(spark, source_dir, e)
        parts.append(run_checks(e.name, stage, [Check(e.key, "unique"), Check(e.key, "not_null")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- interrupted runs --------------------------------------------------------

STOP_POINTS = ("load", "stage_write", "snapshot_write")


def hospital_restart_after_stop(
    spark: SparkSession, source_dir: str, stop_day: date = date(2024, 3, 6), stop_point: str = "snapshot_write"
) -> DataFrame:
    """Charge history after a replay stopped once at ``stop_point`` of ``stop_day`` and restarted.

    ``snapshot_write`` stops after the closed versions of the day are published
    and before the open versions are, the point where a naive rerun would
    double or lose versions.
    """
    if stop_point not in STOP_POINTS:
        raise ValueError(f"stop_point must be one of {STOP_POINTS}")
    scenario = f"hospital-restart-{stop_day}-{stop_point}"
    store = replay.store_for(spark, source_dir, scenario)
    fired = []
    if stop_point == "load":
        layer, event, name, tag = "raw", "written", CHARGES.name, load_context(stop_day).tag
    elif stop_point == "stage_write":
        layer, event, name, tag = "stage", "written", CHARGES.name, stage_context(stop_day).tag
    else:
        layer, event, name, tag = "history", "written", f"{replay.HOSPITAL_HISTORY}_open", snapshot_context(stop_day).tag

    def hook(ev: str, lay: str, nm: str, tg: str) -> None:
        if not fired and (ev, lay, nm, tg) == (event, layer, name, tag):
            fired.append(tg)
            raise PublishInterrupted(f"stopped at {stop_point} of {stop_day}")

    store.hooks.append(hook)
    try:
        replay.replay_hospital(spark, source_dir, store, entities=(CHARGES,), parallel=False)
    except PublishInterrupted:
        pass
    store.hooks.remove(hook)
    restarted = replay.store_for(spark, source_dir, scenario)
    replay.replay_hospital(spark, source_dir, restarted, entities=(CHARGES,))
    return steps.read_history(restarted, replay.HOSPITAL_HISTORY, stage_schema=CHARGES.raw_schema)
