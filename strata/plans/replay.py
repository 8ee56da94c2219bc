"""Daily runs of the retail and hospital domains, resumable at any point.

Each day runs the raw loads, the stage runs and (hospital) the history
snapshot, with the run clock and ids of that day. Every finished step leaves a
small progress record; a rerun skips steps already recorded and repeats the
rest. Because a step publishes its table only after the write is complete,
and a repeated step with the same clock finds its own commit, a job stopped
anywhere and started again reaches exactly the state of an uninterrupted run.

Entities of one domain are independent, so their steps for a day are submitted
concurrently; Spark runs the small jobs side by side instead of one at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import configure_session, load_context, snapshot_context, stage_context, warehouse_root
from strata.operators.contracts import ContractViolation
from strata.operators.quality import Check, run_checks
from strata.plans import steps
from strata.plans.entities import (
    ACCEPTED_DQ_FLAGS,
    CHARGES,
    HOSPITAL,
    RETAIL,
    RETAIL_SOURCE_NOT_NULL,
    HospitalEntity,
    RetailEntity,
)
from strata.sources.extracts import DAY, day_lines, extract_span, read_source
from strata.sources.store import TableStore

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("batch_rows", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("stage_rows", T.LongType()),
    ]
)


class Progress:
    """Records of finished steps, one small file per step."""

    def __init__(self, store: TableStore, domain: str):
        self.store = store
        self.path = f"{store.root}/_progress/{domain}"
        self._lock = threading.Lock()
        self._records: dict[str, dict] = {}
        for name in store.files.list_names(self.path):
            if name.endswith(".json") and not name.startswith("."):
                self._records[name[: -len(".json")]] = json.loads(store.files.read_text(f"{self.path}/{name}"))

    def get(self, step: str) -> dict | None:
        with self._lock:
            return self._records.get(step)

    def put(self, step: str, record: dict) -> None:
        record = json.loads(json.dumps(record, default=str))
        self.store.files.write_text(f"{self.path}/{step}.json", json.dumps(record))
        with self._lock:
            self._records[step] = record

    def records(self, prefix: str = "") -> list[dict]:
        with self._lock:
            return [r for k, r in sorted(self._records.items()) if k.startswith(prefix)]


_PROGRESS: dict[tuple[str, str], Progress] = {}
_PROGRESS_LOCK = threading.Lock()


def progress_for(store: TableStore, domain: str) -> Progress:
    """The progress records of a warehouse, read once per process."""
    with _PROGRESS_LOCK:
        key = (store.root, domain)
        if key not in _PROGRESS:
            _PROGRESS[key] = Progress(store, domain)
        return _PROGRESS[key]


def retail_days(spark: SparkSession, source_dir: str) -> list[date]:
    """The days of the retail extracts as they are now."""
    return extract_span(spark, source_dir, [e.source for e in RETAIL])


def hospital_days(spark: SparkSession, source_dir: str) -> list[date]:
    """The days of the hospital files as they are now."""
    return extract_span(spark, source_dir, [e.source for e in HOSPITAL])


def run_parallel(fn: Callable, items: Iterable, parallel: bool, workers: int = 8) -> list:
    """Apply ``fn`` to independent items, submitting their Spark jobs concurrently."""
    items = list(items)
    if not parallel or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def load_raw(
    spark: SparkSession, source_dir: str, store: TableStore, domain: str, entity, load_step: Callable, day: date
) -> DataFrame | None:
    """The raw table of one entity as loaded for ``day``, loading no other entity and no stage.

    After a failed load the table still holds the batch before it, so earlier days are loaded
    only until one succeeds.
    """
    configure_session(spark)
    with replay_lock(store, domain):
        progress = progress_for(store, domain)
        days = retail_days(spark, source_dir) if domain == "retail" else hospital_days(spark, source_dir)
        for d in reversed([d for d in days if d <= day]):
            key = f"{d}_{entity.name}_load"
            if progress.get(key) is None:
                progress.put(key, load_step(spark, source_dir, store, entity, d))
            if progress.get(key)["load_ok"]:
                break
        return store.read(steps.RAW, entity.name, as_of=load_context(day).tag)


# -- retail ------------------------------------------------------------------

def retail_load_step(spark: SparkSession, source_dir: str, store: TableStore, entity: RetailEntity, day: date) -> dict:
    """Raw load of one retail entity for one day; returns the load's record."""
    ctx = load_context(day)
    lines = day_lines(read_source(spark, source_dir, entity.source), day)
    if store.has_tag(steps.RAW, entity.name, ctx.tag):
        commit = [c for c in store.commits(steps.RAW, entity.name) if c.tag == ctx.tag][0]
        return {"load_ok": True, "rows_loaded": int(commit.stats["rows"])}
    return _load_record(store, entity, lines, ctx, steps.retail_raw_frame)


def _load_record(store: TableStore, entity, lines: DataFrame, ctx, raw_frame: Callable) -> dict:
    """Publishes one day's lines; a load that breaks the contract is recorded and leaves the raw table as it was."""
    try:
        ok, rows, detail = steps.publish_raw(store, entity.name, raw_frame(lines, entity, ctx), ctx)
    except ContractViolation as problem:
        ok, rows, detail = False, 0, str(problem)
    return {"load_ok": ok, "rows_loaded": rows if ok else lines.count(), "detail": detail}


def retail_stage_step(store: TableStore, entity: RetailEntity, day: date, full_refresh: bool = False) -> steps.StepResult:
    ctx = stage_context(day)
    done = [c for c in store.commits(steps.STAGE, entity.name) if c.tag == ctx.tag]
    if done:
        return steps.StepResult(
            entity.name, day, batch_rows=int(done[0].stats.get("batch_rows", 0)), outcome="merged",
            stage_rows=int(done[0].stats["rows"]),
        )
    return steps.retail_stage_run(store, entity, ctx, day, full_refresh=full_refresh)


def retail_source_check_frame(store: TableStore, as_of: str | None = None) -> DataFrame:
    """The not-null and accepted-value checks on the six retail raw tables."""
    parts = []
    for e in RETAIL:
        raw = store.read(steps.RAW, e.name, as_of)
        if raw is None:
            raw = store.spark.createDataFrame([], e.contract.schema)
        checks = [Check(c, "not_null") for c in RETAIL_SOURCE_NOT_NULL[e.name]]
        checks.append(Check("dq_flag", "accepted_values", ACCEPTED_DQ_FLAGS))
        parts.append(run_checks(e.name, raw, checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_retail(spark: SparkSession, source_dir: str, store: TableStore, **options) -> list[dict]:
    """Run (or resume) the retail daily runs; see ``_replay_retail`` for the options."""
    with replay_lock(store, "retail"):
        return _replay_retail(spark, source_dir, store, **options)


def _replay_retail(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    entities: tuple[RetailEntity, ...] = RETAIL,
    through: date | None = None,
    source_checks: bool = True,
    parallel: bool = True,
    full_refresh_day: date | None = None,
) -> list[dict]:
    """Run (or resume) the retail daily runs up to and including ``through``."""
    configure_session(spark)
    progress = progress_for(store, "retail")
    days = retail_days(spark, source_dir)
    days = [d for d in days if through is None or d <= through]
    all_entities = set(entities) == set(RETAIL)

    # Raw loads depend on nothing but their own file, and each raw version is
    # kept under its day's tag, so pending loads of every day run concurrently
    # up front; each stage run below reads the raw table as loaded on its day.
    def load(item: tuple[date, RetailEntity]) -> None:
        day, e = item
        key = f"{day}_{e.name}_load"
        if progress.get(key) is None:
            progress.put(key, retail_load_step(spark, source_dir, store, e, day))

    pending = [
        (d, e) for d in days for e in entities
        if progress.get(f"{d}_{e.name}") is None and progress.get(f"{d}_{e.name}_load") is None
    ]
    load_pending(spark, source_dir, store, progress, pending, load, parallel)

    def checks(day: date) -> None:
        tag = load_context(day).tag
        if not store.has_tag("quality", "retail_source_checks", tag):
            frame = retail_source_check_frame(store, as_of=tag).withColumn("extract_date", F.lit(day))
            store.publish(frame, "quality", "retail_source_checks", tag, mode="append")
        progress.put(f"{day}_checks", {"day": day.isoformat()})

    # Entities do not wait for each other, and the checks (which read only the
    # raw versions) run alongside.
    tasks = [lambda e=e: stage_pending(store, progress, e, days, retail_stage_step, parallel, full_refresh_day) for e in entities]
    if source_checks and all_entities:
        tasks.append(_day_chain(checks, [d for d in days if progress.get(f"{d}_checks") is None]))
    run_parallel(lambda task: task(), tasks, parallel)
    return [r for r in progress.records() if "outcome" in r]


def load_pending(spark, source_dir, store, progress, pending, load_one, parallel: bool) -> None:
    """Raw loads of pending (day, entity) pairs.

    An entity with several pending days loads them in one pass (one scan and
    one write, one version per day); a single day, or a serial run, loads day
    by day. Entities load concurrently.
    """
    by_entity: dict = {}
    for d, e in pending:
        by_entity.setdefault(e, []).append(d)

    def run(item) -> None:
        e, days = item
        if parallel and len(days) > 1:
            for already in [d for d in days if store.has_tag(steps.RAW, e.name, load_context(d).tag)]:
                load_one((already, e))
            todo = [d for d in days if progress.get(f"{d}_{e.name}_load") is None]
            if todo:
                source = read_source(spark, source_dir, e.source)
                try:
                    results = steps.load_days(store, e, source, todo)
                except ContractViolation as problem:
                    counts = {r[0]: r[1] for r in source.groupBy(DAY).count().collect()}
                    results = {d: {"load_ok": False, "rows_loaded": counts.get(d, 0), "detail": str(problem)} for d in todo}
                for d in todo:
                    progress.put(f"{d}_{e.name}_load", results[d])
        else:
            for d in days:
                load_one((d, e))

    run_parallel(run, list(by_entity.items()), parallel, workers=16)


def stage_pending(store, progress, entity, days, stage_one, parallel: bool, full_refresh_day: date | None = None) -> None:
    """Stage runs of an entity's pending days, recorded in day order.

    As with loads, several pending days are merged in one pass; a single day, a
    full refresh or a serial run goes day by day.
    """

    def record(day: date, result: steps.StepResult) -> None:
        load = progress.get(f"{day}_{entity.name}_load")
        result.rows_loaded, result.load_ok = load["rows_loaded"], load["load_ok"]
        progress.put(f"{day}_{entity.name}", result.as_dict())

    pending = [d for d in days if progress.get(f"{d}_{entity.name}") is None]
    if parallel and len(pending) > 1 and full_refresh_day not in pending:
        for day, result in zip(pending, steps.stage_days(store, entity, pending)):
            record(day, result)
    else:
        for day in pending:
            record(day, stage_one(store, entity, day, full_refresh=(day == full_refresh_day)))


def _day_chain(step: Callable[[date], None], days: list[date]) -> Callable[[], None]:
    """A task applying ``step`` to each day in order."""

    def run() -> None:
        for day in days:
            step(day)

    return run


# -- hospital ----------------------------------------------------------------

def hospital_load_step(spark: SparkSession, source_dir: str, store: TableStore, entity: HospitalEntity, day: date) -> dict:
    ctx = load_context(day)
    if store.has_tag(steps.RAW, entity.name, ctx.tag):
        commit = [c for c in store.commits(steps.RAW, entity.name) if c.tag == ctx.tag][0]
        return {"load_ok": True, "rows_loaded": int(commit.stats["rows"])}
    lines = day_lines(read_source(spark, source_dir, entity.source), day)
    return _load_record(store, entity, lines, ctx, steps.hospital_raw_frame)


def hospital_stage_step(store: TableStore, entity: HospitalEntity, day: date, full_refresh: bool = False) -> steps.StepResult:
    ctx = stage_context(day)
    done = [c for c in store.commits(steps.STAGE, entity.name) if c.tag == ctx.tag]
    if done:
        return steps.StepResult(
            entity.name, day, batch_rows=int(done[0].stats.get("batch_rows", 0)), outcome="replaced",
            stage_rows=int(done[0].stats["rows"]),
        )
    return steps.hospital_stage_run(store, entity, ctx, day, full_refresh=full_refresh)


HOSPITAL_HISTORY = "transaction_history"


def replay_hospital(spark: SparkSession, source_dir: str, store: TableStore, **options) -> list[dict]:
    """Run (or resume) the hospital daily runs and snapshots; see ``_replay_hospital``."""
    with replay_lock(store, "hospital"):
        return _replay_hospital(spark, source_dir, store, **options)


def _replay_hospital(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    entities: tuple[HospitalEntity, ...] = HOSPITAL,
    through: date | None = None,
    snapshot: bool = True,
    parallel: bool = True,
    full_refresh_day: date | None = None,
) -> list[dict]:
    """Run (or resume) the hospital daily runs and charge snapshots up to ``through``."""
    configure_session(spark)
    progress = progress_for(store, "hospital")
    days = hospital_days(spark, source_dir)
    days = [d for d in days if through is None or d <= through]

    def load(item: tuple[date, HospitalEntity]) -> None:
        day, e = item
        key = f"{day}_{e.name}_load"
        if progress.get(key) is None:
            progress.put(key, hospital_load_step(spark, source_dir, store, e, day))

    # Loads of every pending day first (see replay_retail); stage runs follow in day order.
    pending = [
        (d, e) for d in days for e in entities
        if progress.get(f"{d}_{e.name}") is None and progress.get(f"{d}_{e.name}_load") is None
    ]
    load_pending(spark, source_dir, store, progress, pending, load, parallel)

    def snapshots_of(some: list[date]) -> None:
        waiting = [d for d in some if progress.get(f"{d}_{HOSPITAL_HISTORY}") is None]
        for day, versions in zip(waiting, hospital_snapshots(store, waiting)):
            progress.put(
                f"{day}_{HOSPITAL_HISTORY}",
                {
                    "table_name": HOSPITAL_HISTORY, "extract_date": day.isoformat(), "rows_loaded": None,
                    "batch_rows": None, "outcome": "snapshot", "stage_rows": versions,
                },
            )

    # Entities do not wait for each other. The charge snapshots read the stage
    # table as each day left it, so they may follow the stage runs of many days.
    def stage(e: HospitalEntity) -> None:
        for some in [days] if parallel else [[d] for d in days]:
            stage_pending(store, progress, e, some, hospital_stage_step, parallel, full_refresh_day)
            if e == CHARGES and snapshot:
                snapshots_of(some)

    tasks = [lambda e=e: stage(e) for e in entities]
    run_parallel(lambda task: task(), tasks, parallel)
    return [r for r in progress.records() if "outcome" in r]


def hospital_snapshots(store: TableStore, days: list[date]) -> list[int | None]:
    """The charge snapshots of several days in order; returns the number of versions after each.

    Days whose stage runs were merged in one pass are compared in one pass too. The first
    snapshot of all, and those that follow a stage run of a single day, are taken alone.
    """
    open_name = f"{HOSPITAL_HISTORY}_open"
    runs = {c.tag: c for c in store.commits(steps.STAGE, CHARGES.name)}
    todo = [d for d in days if stage_context(d).tag in runs and not store.has_tag(steps.HISTORY, open_name, snapshot_context(d).tag)]
    while todo and (
        len(todo) == 1
        or not store.exists(steps.HISTORY, open_name)
        or any("held_at" not in runs[stage_context(d).tag].stats for d in todo)
    ):
        hospital_snapshot_step(store, todo.pop(0))
    if todo:
        after = {stage_context(d).tag: snapshot_context(d) for d in todo}
        steps.snapshot_days(store, CHARGES.name, HOSPITAL_HISTORY, CHARGES.key, list(CHARGES.history_checks), after)
    return [steps._history_rows(store, HOSPITAL_HISTORY, snapshot_context(d).tag) for d in days]


def hospital_snapshot_step(store: TableStore, day: date) -> int | None:
    ctx = snapshot_context(day)
    if store.has_tag(steps.HISTORY, f"{HOSPITAL_HISTORY}_open", ctx.tag):
        return steps._history_rows(store, HOSPITAL_HISTORY)
    return steps.snapshot_run(
        store, CHARGES.name, HOSPITAL_HISTORY, CHARGES.key, list(CHARGES.history_checks), ctx,
        stage_as_of=stage_context(day).tag, watermark=steps.hospital_watermark(),
    )


# -- retail history ----------------------------------------------------------

def replay_retail_history(store: TableStore, entity: RetailEntity, days: list[date]) -> None:
    """Snapshot a retail stage table after each day's stage run, from its retained versions."""
    with replay_lock(store, "retail"):
        _replay_retail_history(store, entity, days)


def _replay_retail_history(store: TableStore, entity: RetailEntity, days: list[date]) -> None:
    progress = progress_for(store, "retail")
    name = f"{entity.name}_history"
    for day in days:
        key = f"{day}_{name}"
        if progress.get(key) is not None:
            continue
        ctx = snapshot_context(day)
        if not store.has_tag(steps.HISTORY, f"{name}_open", ctx.tag):
            steps.snapshot_run(
                store, entity.name, name, entity.key, list(entity.history_checks), ctx,
                stage_as_of=stage_context(day).tag, watermark=steps.retail_watermark(),
            )
        progress.put(key, {"table_name": name, "extract_date": day.isoformat()})


# -- shared environments -----------------------------------------------------

_STORES: dict[str, TableStore] = {}
_REPLAY_LOCKS: dict[tuple[str, str], threading.RLock] = {}


def replay_lock(store: TableStore, domain: str) -> threading.RLock:
    """One lock per warehouse and domain: concurrent callers replay one at a time."""
    with _PROGRESS_LOCK:
        return _REPLAY_LOCKS.setdefault((store.root, domain), threading.RLock())


def store_for(spark: SparkSession, source_dir: str, scenario: str) -> TableStore:
    """The warehouse of one scenario over ``source_dir``; one instance per process and root."""
    root = warehouse_root(spark, source_dir, scenario)
    with _PROGRESS_LOCK:
        store = _STORES.get(root)
        if store is None or store.spark is not spark:
            store = _STORES[root] = TableStore(spark, root)
        return store


def run_log(spark: SparkSession, records: list[dict]) -> DataFrame:
    """The run log as a DataFrame: one row per entity and day (a few hundred rows at most)."""
    rows = [
        (
            r["table_name"],
            date.fromisoformat(r["extract_date"]),
            r.get("rows_loaded"),
            r.get("batch_rows"),
            r.get("outcome"),
            r.get("stage_rows"),
        )
        for r in records
    ]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)
