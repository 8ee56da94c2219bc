"""One run of one entity: a raw load, a stage run or a history snapshot.

Each step reads published tables, computes the next state lazily and publishes
it as a new version; nothing is modified in place, so a failed or stopped step
leaves the previous version as the table. A step returns a ``StepResult`` for
the run log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import RunContext, load_context, stage_context
from strata.functions.convert import convert_sql
from strata.functions.dates import normalize_day_first_sql
from strata.functions.missing import empty_to_null_sql, null_tokens_sql, quote, sql_string
from strata.operators import contracts as C
from strata.operators.audit import CREATION_COLUMNS, restamp_stage_audit, stamp_ingest_audit, stamp_load_ts
from strata.operators.history import scd2_check_snapshot
from strata.operators.incremental import (
    batch_size,
    delete_insert_upsert,
    incremental_filter_floor,
    incremental_filter_strict,
    merge_upsert,
    upsert_schema_guard,
)
from strata.plans.entities import HospitalEntity, RetailEntity
from strata.sources.store import SINCE, UNTIL, TableStore

RAW, STAGE, HISTORY = "raw", "stage", "history"
LOAD_FAILURE = "strata-load-failure"


@dataclass
class StepResult:
    table_name: str
    extract_date: date | None
    rows_loaded: int | None = None
    load_ok: bool | None = None
    batch_rows: int | None = None
    outcome: str | None = None
    stage_rows: int | None = None
    detail: str | None = None

    def as_dict(self) -> dict:
        d = asdict(self)
        d["extract_date"] = self.extract_date.isoformat() if self.extract_date else None
        return d


# -- raw loads ---------------------------------------------------------------

def _fail_on_sql(flag: str, value: str, message: str, text: str) -> str:
    msg = sql_string(f"{LOAD_FAILURE}: {message} ")
    return f"(CASE WHEN {flag} THEN raise_error(concat({msg}, coalesce({text}, ''))) ELSE {value} END)"


def retail_raw_frame(
    lines: DataFrame, entity: RetailEntity, ctx: RunContext | None, day_source: DataFrame | None = None
) -> DataFrame:
    """Typed raw rows of one batch of retail extract lines.

    Columns match by name: missing-value tokens become NULL, each column
    converts to its declared type, and a value that does not convert makes the
    write fail (the check runs inside the same pass that writes). Omitted
    columns are NULL; columns outside the contract are an error. The six audit
    columns replace any input columns of those names.
    """
    known = {f.name for f in entity.contract.fields}
    if day_source is not None:
        # Several days at once: audit values come from each line's own day.
        lines = day_source
        known = known | {"extract_date"}
    unknown = [c for c in lines.columns if c not in known]
    if unknown:
        raise C.ContractViolation(entity.name, [f"unknown column {c}" for c in unknown])
    exprs = []
    for f in entity.business_fields:
        if f.name not in lines.columns:
            exprs.append(f"CAST(NULL AS {f.dtype.simpleString()}) AS {quote(f.name)}")
            continue
        text = null_tokens_sql(quote(f.name))
        conv = convert_sql(text, f.dtype)
        value = conv.value if conv.failed == "false" else _fail_on_sql(
            conv.failed, conv.value, f"{entity.name}.{f.name} cannot convert", text
        )
        exprs.append(f"{value} AS {quote(f.name)}")
    if day_source is not None:
        typed = lines.selectExpr(*exprs, "extract_date").withColumns(_day_audit(F.col("extract_date"), "ingest", "load", "batch"))
        return typed.select(*entity.contract.columns, _tag_of("extract_date").alias(TAG_COLUMN))
    return stamp_ingest_audit(lines.selectExpr(*exprs), ctx).select(*entity.contract.columns)


def hospital_raw_frame(
    lines: DataFrame, entity: HospitalEntity, ctx: RunContext | None, day_source: DataFrame | None = None
) -> DataFrame:
    """Raw rows of one hospital file: text kept, empty strings NULL, dates ISO, a load stamp.

    Columns match by name; an unknown one is an error.
    """
    if day_source is not None:
        lines = day_source
    unknown = [c for c in lines.columns if c not in entity.columns and not (day_source is not None and c == "extract_date")]
    if unknown:
        raise C.ContractViolation(entity.name, [f"unknown column {c}" for c in unknown])
    exprs = []
    for c in entity.columns:
        v = empty_to_null_sql(quote(c)) if c in lines.columns else "CAST(NULL AS string)"
        if c in entity.date_columns:
            v = normalize_day_first_sql(v)
        exprs.append(f"{v} AS {quote(c)}")
    if day_source is not None:
        # Several days at once: each line's load stamp is its own day's midnight, UTC.
        stamp = F.concat(F.date_format("extract_date", "yyyy-MM-dd"), F.lit("T00:00:00Z")).cast("timestamp")
        return lines.selectExpr(*exprs, "extract_date").select(
            *entity.columns, stamp.alias("load_ts"), _tag_of("extract_date").alias(TAG_COLUMN)
        )
    return stamp_load_ts(lines.selectExpr(*exprs), ctx)


def _day_audit(day: Column, actor: str, run: str, batch: str, hour: int = 0) -> dict:
    """Audit columns derived from each row's day (same values as a run of that day alone)."""
    day_text = F.date_format(day, "yyyy-MM-dd")
    when = day.cast("timestamp_ntz") + F.expr(f"INTERVAL {hour} HOURS")
    return {
        "dw_created_date": when,
        "dw_modified_date": when,
        "dw_created_by": F.lit(actor),
        "dw_modified_by": F.lit(actor),
        "run_id": F.concat(F.lit(f"{run}-"), day_text),
        "batch_id": F.concat(F.lit(f"{batch}-"), day_text),
    }


TAG_COLUMN = "__tag"


def _tag_of(day_col: str) -> Column:
    return F.date_format(F.col(day_col), "yyyyMMdd'T'000000")


def load_days(store: TableStore, entity, lines: DataFrame, days: list[date], day_col: str = "extract_date") -> dict[date, dict]:
    """Raw loads of several days of one entity in one pass, each published as its own version.

    A grouped count first finds each day's lines and (retail) values that do not
    convert; days with such values fail as a whole and keep nothing. The other
    days are written in a single job partitioned by their load tag, and each day
    gets its own commit record, as if loaded alone at its midnight run.
    """
    lines = lines.where(F.col(day_col).isin(*days))
    retail = isinstance(entity, RetailEntity)
    per_day = day_counts(lines, entity, day_col)
    counts = {r[day_col]: (int(r["n"]), int(r["bad"])) for r in per_day}
    names = RULE_COUNTS if retail else KEY_COUNTS
    rules = {r[day_col]: {k: int(r[k]) for k in names} for r in per_day}
    good = [d for d in days if counts.get(d, (0, 0))[1] == 0]
    out = {}
    for d in days:
        if d not in good:
            out[d] = {"load_ok": False, "rows_loaded": counts[d][0], "detail": f"{counts[d][1]} lines with values that do not convert"}
    if good:
        kept = lines.where(F.col(day_col).isin(*good))
        if retail:
            frame = retail_raw_frame(kept.drop(day_col), entity, None, day_source=kept)
        else:
            frame = hospital_raw_frame(kept.drop(day_col), entity, None, day_source=kept)
        tags = {load_context(d).tag: d for d in good}
        stats = {
            t: {"rows": counts.get(d, (0, 0))[0], "batch_id": load_context(d).batch_id,
                "violations": rules.get(d, {k: 0 for k in names})}
            for t, d in tags.items()
        }
        store.publish_many(frame, RAW, entity.name, TAG_COLUMN, list(tags), stats)
        for t, d in tags.items():
            out[d] = {"load_ok": True, "rows_loaded": counts.get(d, (0, 0))[0]}
    return out


def day_counts(lines: DataFrame, entity, day_col: str = "extract_date") -> list:
    """Per file day: lines (``n``), lines that do not convert (``bad``) and what breaks the rules of stage."""
    if not isinstance(entity, RetailEntity):
        return _day_key_counts(lines, entity.key, day_col)
    flags = [convert_sql(null_tokens_sql(quote(f.name)), f.dtype).failed for f in entity.business_fields if f.name in lines.columns]
    flags = [flag for flag in flags if flag != "false"]
    return _day_rule_counts(lines, entity, F.expr(" OR ".join(flags)) if flags else F.lit(False), day_col)


RULE_COUNTS = ("rows", "key_bytes", "null_key", "repeated_key", "null_required", "too_long", "overflow")


KEY_COUNTS = ("rows", "null_key", "repeated_key", "key_bytes")


def _day_key_counts(lines: DataFrame, key: str, day_col: str) -> list:
    """Per file day: lines, NULL keys and keys on several lines (one grouped job).

    Keys are read as the raw layer stores them: an empty string is NULL.
    """
    keyed = lines.select(day_col, F.expr(empty_to_null_sql(quote(key))).alias(key))
    per_key = keyed.groupBy(day_col, key).agg(F.count(F.lit(1)).alias("n"))
    key_null = F.col(key).isNull()
    return per_key.groupBy(day_col).agg(
        F.sum("n").alias("n"),
        F.lit(0).alias("bad"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(key_null, F.col("n"))), F.lit(0)).alias("null_key"),
        F.count_if(~key_null & (F.col("n") > 1)).alias("repeated_key"),
        F.coalesce(F.sum(F.octet_length(F.col(key))), F.lit(0)).alias("key_bytes"),
    ).collect()


def _day_rule_counts(lines: DataFrame, entity: RetailEntity, failed: Column, day_col: str) -> list:
    """Per file day: lines, lines that do not convert, and the stage contract's rule counts.

    Grouping first by (day, key) with partial aggregation, then by day, gives
    in one job what a stage run of that day would otherwise count again.
    Rules are evaluated on the token-nulled text, which is what the typed raw
    columns hold for every text column.
    """
    key = entity.key
    texts = [f"{null_tokens_sql(quote(f.name))} AS {quote(f.name)}" for f in entity.business_fields if f.name in lines.columns]
    nulled = lines.select(day_col, failed.alias("__bad"), *[c for c in lines.columns if c != day_col]).selectExpr(
        day_col, "__bad", *texts
    )
    text_contract = C.Contract(entity.contract.name, entity.business_fields, entity.contract.key)
    flags = C.rule_flags_sql(text_contract)
    per_key = nulled.selectExpr(
        day_col, quote(key), "CASE WHEN __bad THEN 1 ELSE 0 END AS bad",
        *[f"CASE WHEN {v} THEN 1 ELSE 0 END AS {k}" for k, v in flags.items() if k != "overflow"],
    ).groupBy(day_col, key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"),
        F.sum("null_required").alias("null_required"), F.sum("too_long").alias("too_long"),
    )
    key_null = F.col(key).isNull()
    return per_key.groupBy(day_col).agg(
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.col(key))), F.lit(0)).alias("key_bytes"),
        F.coalesce(F.sum(F.when(key_null, F.col("n"))), F.lit(0)).alias("null_key"),
        F.count_if(~key_null & (F.col("n") > 1)).alias("repeated_key"),
        F.sum("null_required").alias("null_required"),
        F.sum("too_long").alias("too_long"),
        F.lit(0).alias("overflow"),
    ).collect()


def _is_load_failure(exc: BaseException) -> bool:
    return LOAD_FAILURE in str(exc)


def publish_raw(store: TableStore, name: str, frame: DataFrame, ctx: RunContext) -> tuple[bool, int | None, str | None]:
    """Replace the raw table with ``frame``; a conversion failure keeps the old contents."""
    try:
        commit = store.publish(
            frame, RAW, name, ctx.tag, metrics={"rows": F.count(F.lit(1))}, extra={"batch_id": ctx.batch_id}
        )
    except Exception as exc:  # conversion failures surface as a failed Spark job
        if _is_load_failure(exc):
            return False, None, _first_line(str(exc))
        raise
    return True, int(commit.stats["rows"]), None


def _first_line(text: str) -> str:
    for line in text.splitlines():
        if LOAD_FAILURE in line:
            return line.strip()[:300]
    return text.splitlines()[0][:300] if text else ""


# -- stage runs --------------------------------------------------------------

def _load_tag(day: date | None) -> str | None:
    """The raw version a stage run of ``day`` reads: as loaded that day (or the latest)."""
    if day is None:
        return None
    return load_context(day).tag


def _mark(store: TableStore, layer: str, name: str, expr: Column, as_of: str | None = None):
    """Newest watermark of a table, from its commit records when recorded."""
    commits = store.current(layer, name, as_of)
    if not commits:
        return None
    if all("mark" in c.stats for c in commits):
        marks = [c.stats["mark"] for c in commits if c.stats["mark"] is not None]
        return max(marks) if marks else None
    df = store.read(layer, name, as_of)
    return df.agg(expr.alias("m")).first()["m"]


# Watermarks as recorded in commit records: wall-clock text for retail stage
# (``timestamp_ntz``), epoch microseconds for the hospital ``load_ts`` instant.
def retail_mark() -> Column:
    return F.max("dw_modified_date").cast("string")


def hospital_mark() -> Column:
    return F.unix_micros(F.max("load_ts"))


def _table_bytes(store: TableStore, layer: str, name: str) -> int | None:
    parts = store.current(layer, name)
    if not parts:
        return None
    total = 0
    for c in parts:
        total += store.files.size(c.path)
    return total


def _whole_version_counts(version, mark, take_all: bool) -> dict | None:
    """Rule counts recorded with a raw version, when the batch is that whole version.

    A raw version written by a load carries one stamp (its load instant), so
    the incremental filter keeps all of it or none of it; the recorded counts
    then describe the batch exactly and need not be computed again.
    """
    if version is None or "violations" not in version.stats or len(version.tag) != 15:
        return None
    stamp = f"{version.tag[0:4]}-{version.tag[4:6]}-{version.tag[6:8]} {version.tag[9:11]}:{version.tag[11:13]}:{version.tag[13:15]}"
    if take_all or (mark is not None and stamp > str(mark)):
        return dict(version.stats["violations"])
    return {k: 0 for k in version.stats["violations"]}


def _whole_version_keys(version, mark, take_all: bool) -> dict | None:
    """Key counts recorded with a hospital raw version, when the batch is that whole version.

    Every row of a loaded version carries the load instant, so a floor or a
    watermark below it keeps the whole version (the floor of an empty stage is
    1900-01-01, below any load) and one at or above it keeps nothing.
    """
    if version is None or "violations" not in version.stats or len(version.tag) != 15:
        return None
    t = version.tag
    instant = datetime(int(t[0:4]), int(t[4:6]), int(t[6:8]), int(t[9:11]), int(t[11:13]), int(t[13:15]), tzinfo=timezone.utc)
    micros = int(instant.timestamp()) * 1_000_000
    if take_all or mark is None or micros > int(mark):
        return dict(version.stats["violations"])
    return {k: 0 for k in version.stats["violations"]}


def retail_stage_run(
    store: TableStore,
    entity: RetailEntity,
    ctx: RunContext,
    day: date | None = None,
    full_refresh: bool = False,
    batch: DataFrame | None = None,
) -> StepResult:
    """Merge the raw rows newer than stage into stage under the entity's contract.

    The batch is rows whose raw ``dw_modified_date`` is later than the newest in
    stage (all rows on a first run or a full refresh), selected before
    restamping. A batch that breaks the contract, has a NULL or repeated key, or
    is empty writes nothing. Otherwise matched keys take every business column
    from the batch and keep their creation audit values; new keys are inserted.
    """
    result = StepResult(entity.name, day)
    target_exists = store.exists(STAGE, entity.name)
    precomputed = None
    if batch is None:
        raw = store.read(RAW, entity.name, as_of=_load_tag(day))
        if raw is None:
            result.outcome, result.batch_rows = "empty", 0
            result.stage_rows = store.row_count(STAGE, entity.name) or 0
            return result
        raw_version = store.latest(RAW, entity.name, as_of=_load_tag(day))
        mark = None if (full_refresh or not target_exists) else _mark(store, STAGE, entity.name, retail_mark())
        if full_refresh or not target_exists:
            batch = raw
        else:
            mark_col = None if mark is None else F.lit(mark).cast("timestamp_ntz")
            batch = incremental_filter_strict(raw, mark_col, "dw_modified_date", True)
        precomputed = _whole_version_counts(raw_version, mark, full_refresh or not target_exists)
    problems = C.schema_problems(batch, entity.contract)
    if problems:
        result.outcome, result.detail = "rejected", "; ".join(problems)
        result.stage_rows = store.row_count(STAGE, entity.name) or 0
        return result
    counts = precomputed if precomputed is not None else C.batch_violations(batch, entity.contract)
    result.batch_rows = counts["rows"]
    reasons = C.rejection_reasons(counts)
    if counts["rows"] == 0:
        result.outcome = "empty"
    elif reasons:
        result.outcome, result.detail = "rejected", str(reasons)
    if result.outcome:
        result.stage_rows = store.row_count(STAGE, entity.name) or 0
        return result
    stamped = C.conform(restamp_stage_audit(batch, ctx), entity.contract)
    target = None if full_refresh else store.read(STAGE, entity.name)
    size = batch_size(counts["rows"], counts.get("key_bytes", 0))
    merged = merge_upsert(
        target,
        stamped,
        [entity.key],
        preserve=CREATION_COLUMNS,
        size=size,
        target_bytes=None if target is None else _table_bytes(store, STAGE, entity.name),
    )
    commit = store.publish(
        merged,
        STAGE,
        entity.name,
        ctx.tag,
        metrics={"rows": F.count(F.lit(1)), "mark": retail_mark()},
        extra={"run_id": ctx.run_id, "batch_rows": counts["rows"]},
    )
    result.outcome = "merged"
    result.stage_rows = int(commit.stats["rows"])
    return result


def hospital_stage_run(
    store: TableStore,
    entity: HospitalEntity,
    ctx: RunContext,
    day: date | None = None,
    full_refresh: bool = False,
    batch: DataFrame | None = None,
) -> StepResult:
    """Replace stage rows by key with the raw rows newer than stage.

    The batch is raw rows whose ``load_ts`` is later than the newest in stage
    (1900-01-01 when stage is empty, everything when it does not exist). Added
    columns are dropped; a missing column fails. The result must have unique,
    non-NULL keys: the stage already does, so checking the batch suffices.
    """
    result = StepResult(entity.name, day)
    target = None if full_refresh else store.read(STAGE, entity.name)
    precomputed = None
    if batch is None:
        raw = store.read(RAW, entity.name, as_of=_load_tag(day))
        if raw is None:
            result.outcome, result.batch_rows = "replaced", 0
            result.stage_rows = store.row_count(STAGE, entity.name) or 0
            return result
        raw_version = store.latest(RAW, entity.name, as_of=_load_tag(day))
        if target is None:
            batch = raw
            precomputed = _whole_version_keys(raw_version, None, True)
        else:
            mark = _mark(store, STAGE, entity.name, hospital_mark())
            mark_col = None if mark is None else F.timestamp_micros(F.lit(int(mark)))
            floor = F.lit("1900-01-01T00:00:00Z").cast("timestamp")
            batch = incremental_filter_floor(raw, mark_col, "load_ts", True, floor)
            precomputed = _whole_version_keys(raw_version, mark, False)
    try:
        reference = target if target is not None else store.spark.createDataFrame([], entity.raw_schema)
        batch = upsert_schema_guard(reference, batch, "ignore")
    except C.SchemaDrift as exc:
        result.outcome, result.detail = "rejected", str(exc)
        result.stage_rows = store.row_count(STAGE, entity.name) or 0
        return result
    if precomputed is not None and set(batch.columns) != set(entity.raw_schema.fieldNames()):
        precomputed = None
    counts = precomputed if precomputed is not None else C.key_problems(batch, [entity.key])
    result.batch_rows = counts["rows"]
    if counts["null_key"] or counts["repeated_key"]:
        result.outcome, result.detail = "rejected", str({k: v for k, v in counts.items() if k != "rows" and v})
        result.stage_rows = store.row_count(STAGE, entity.name) or 0
        return result
    result.outcome = "replaced"
    if counts["rows"] == 0 and not full_refresh and target is not None:
        result.stage_rows = store.row_count(STAGE, entity.name) or 0
        return result
    size = batch_size(counts["rows"], counts.get("key_bytes", counts["rows"] * 16))
    replaced = delete_insert_upsert(
        target,
        batch,
        [entity.key],
        size=size,
        target_bytes=None if target is None else _table_bytes(store, STAGE, entity.name),
    )
    commit = store.publish(
        replaced,
        STAGE,
        entity.name,
        ctx.tag,
        metrics={"rows": F.count(F.lit(1)), "mark": hospital_mark()},
        extra={"run_id": ctx.run_id, "batch_rows": counts["rows"]},
    )
    result.stage_rows = int(commit.stats["rows"])
    return result


def stage_days(store: TableStore, entity: RetailEntity | HospitalEntity, days: list[date]) -> list[StepResult]:
    """The stage runs of several days in one pass, each published as its own version.

    Whether a day's batch is merged depends on its counts and on what was merged before it, so
    the outcome of every day is known before any row is. A key has at most one row in a batch;
    its rows in day order are then all that stage holds for it, each until the next one comes.
    Stage is read and written once however many days there are, and every version, row stamps
    included, equals that of the day's own run. Days whose version is already published keep it.
    """
    retail = isinstance(entity, RetailEntity)
    before = load_context(days[0]).tag
    exists = store.exists(STAGE, entity.name, before)
    mark = _mark(store, STAGE, entity.name, retail_mark() if retail else hospital_mark(), before) if exists else None
    published = {c.tag for c in store.commits(STAGE, entity.name)}
    results, stats, versions = [], {}, {}
    for day in days:
        ctx, version = stage_context(day), store.latest(RAW, entity.name, as_of=_load_tag(day))
        result = StepResult(entity.name, day, batch_rows=0, outcome="empty" if retail else "replaced")
        results.append(result)
        if version is None:
            continue
        counts = (_whole_version_counts if retail else _whole_version_keys)(version, mark, not exists)
        if counts is None:
            raw = store.read(RAW, entity.name, as_of=_load_tag(day))
            counts = C.batch_violations(raw, entity.contract) if retail else C.key_problems(raw, [entity.key])
            version = replace(version, stats={**version.stats, "violations": counts})
            counts = (_whole_version_counts if retail else _whole_version_keys)(version, mark, not exists)
        result.batch_rows = counts["rows"]
        reasons = C.rejection_reasons(counts)
        if reasons:
            result.outcome, result.detail = "rejected", str(reasons)
        elif counts["rows"] or not (retail or exists):
            result.outcome = "merged" if retail else "replaced"
            loaded = datetime.strptime(version.tag, "%Y%m%dT%H%M%S")
            if counts["rows"]:
                mark = str(ctx.now) if retail else int(loaded.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
            exists = True
            stats[ctx.tag] = {"mark": mark, "run_id": ctx.run_id, "batch_rows": counts["rows"]}
            versions[ctx.tag] = version
    todo = {tag: s for tag, s in stats.items() if tag not in published}
    if todo:
        rows = _stage_rows(store, entity, {versions[tag].tag: tag for tag in todo}, [versions[tag].path for tag in todo])
        target = store.read(STAGE, entity.name, as_of=min(todo))
        if target is not None:
            rows = target.withColumn(SINCE, F.lit("")).unionByName(rows)
        successive = Window.partitionBy(entity.key).orderBy(SINCE)
        first = {c: F.first(c).over(successive) for c in CREATION_COLUMNS if retail}
        store.publish_successive(rows.withColumns({**first, UNTIL: F.lead(SINCE).over(successive)}), STAGE, entity.name, todo)
    for result in results:
        result.stage_rows = store.row_count(STAGE, entity.name, as_of=stage_context(result.extract_date).tag) or 0
    return results


def _stage_rows(store: TableStore, entity: RetailEntity | HospitalEntity, runs: dict[str, str], paths: list[str]) -> DataFrame:
    """Rows of several raw versions as stage takes them, each with the tag of its stage run.

    ``runs`` maps the versions' tags, which their rows carry as a stamp, to the stage runs.
    """
    retail = isinstance(entity, RetailEntity)
    raw = store.spark.read.schema(entity.contract.schema if retail else entity.raw_schema).parquet(*paths)
    loaded = F.date_format("dw_modified_date" if retail else "load_ts", "yyyyMMdd'T'HHmmss")
    rows = raw.withColumn(SINCE, F.create_map(*[F.lit(tag) for run in runs.items() for tag in run])[loaded])
    if not retail:
        return rows
    stamped = rows.withColumns(_day_audit(F.to_date(F.substring(SINCE, 1, 8), "yyyyMMdd"), "stage", "stage", "stage", 1))
    contract = C.Contract(entity.name, (*entity.contract.fields, C.Field(SINCE, T.StringType())), entity.contract.key)
    return C.conform(stamped, contract)


# -- history -----------------------------------------------------------------

@dataclass(frozen=True)
class Watermark:
    """How a stage table marks the rows each run wrote: a column and how its recorded mark reads back."""

    column: str
    literal: Callable[[object], Column]


def retail_watermark() -> Watermark:
    return Watermark("dw_modified_date", lambda m: F.lit(m).cast("timestamp_ntz"))


def hospital_watermark() -> Watermark:
    return Watermark("load_ts", lambda m: F.timestamp_micros(F.lit(int(m))))


def snapshot_run(
    store: TableStore,
    stage_name: str,
    history_name: str,
    key: str,
    check_cols: list[str],
    ctx: RunContext,
    stage_as_of: str | None = None,
    watermark: Watermark | None = None,
    broadcast_rows: int = 2_000_000,
) -> int | None:
    """Take a type-2 snapshot of a stage table; returns the number of versions after it.

    Closed versions are appended first, under the run's tag, then the open
    versions are replaced. A rerun with the same context finds the closed rows
    already committed and does not append them again.

    After a snapshot the open versions hold the tracked values of every stage
    row, so only stage rows written since then can differ. With ``watermark``
    each open set records the stage watermark it reflects; the next snapshot
    compares just the newer stage rows, keeps all other open versions through
    an anti join (broadcast when the newer rows number at most
    ``broadcast_rows``), and writes nothing when the stage has not moved.
    """
    stage = store.read(STAGE, stage_name, stage_as_of)
    if stage is None:
        return _history_rows(store, history_name)
    open_name, closed_name = f"{history_name}_open", f"{history_name}_closed"
    stage_version = store.latest(STAGE, stage_name, stage_as_of)
    stage_mark = stage_version.stats.get("mark") if stage_version is not None else None
    open_commit = store.latest(HISTORY, open_name)
    open_versions = store.read(HISTORY, open_name)
    seen_mark = open_commit.stats.get("stage_mark") if open_commit is not None else None
    extra = {"stage_mark": stage_mark} if watermark is not None and stage_mark is not None else None
    if watermark is not None and open_versions is not None and seen_mark is not None and stage_mark is not None:
        if stage_mark == seen_mark:
            return _history_rows(store, history_name)
        newer = stage.where(F.col(watermark.column) > watermark.literal(seen_mark))
        bound = _rows_written_since(store, stage_name, stage_as_of, seen_mark)
        keys = newer.select(key)
        if bound is not None and bound <= broadcast_rows:
            keys = F.broadcast(keys)
        touched = open_versions.join(keys, key, "left_semi")
        snap = scd2_check_snapshot(touched, newer, key, check_cols, ctx)
        untouched = open_versions.join(keys, key, "left_anti")
        opened = untouched.unionByName(snap.opened)
        closed = snap.closed
    else:
        snap = scd2_check_snapshot(open_versions, stage, key, check_cols, ctx)
        opened, closed = snap.opened, snap.closed
    if closed is not None and not store.has_tag(HISTORY, closed_name, ctx.tag):
        store.publish(closed, HISTORY, closed_name, ctx.tag, mode="append", metrics={"rows": F.count(F.lit(1))})
    store.publish(opened, HISTORY, open_name, ctx.tag, metrics={"rows": F.count(F.lit(1))}, extra=extra)
    return _history_rows(store, history_name)


def snapshot_days(
    store: TableStore, stage_name: str, history_name: str, key: str, check_cols: list[str], runs: dict[str, RunContext]
) -> None:
    """The snapshots after several stage runs in one pass, each published as its own version.

    ``runs`` maps the tags of stage runs, which must share their files, to the snapshots that
    follow them; an earlier snapshot must exist. The rows that the runs brought in are lined up
    by key behind the open versions, and one that differs in a tracked column from the row before
    it ends that version and starts another. The open versions are thus read and written once
    however many snapshots there are. As in a single snapshot, closed versions are published first.
    """
    open_name, closed_name = f"{history_name}_open", f"{history_name}_closed"
    opened = store.read(HISTORY, open_name)
    marks = {c.tag: c.stats["mark"] for c in store.commits(STAGE, stage_name) if c.tag in runs}
    tags = {run: ctx.tag for run, ctx in runs.items()}
    at = F.to_timestamp_ntz(F.col(SINCE), F.lit("yyyyMMdd'T'HHmmss"))
    rows = store.read_brought_in(STAGE, stage_name, runs).where(F.col(key).isNotNull())
    rows = rows.withColumn(SINCE, F.create_map(*[F.lit(tag) for pair in tags.items() for tag in pair])[F.col(SINCE)]).withColumns({
        "scd_id": F.md5(F.concat(F.col(key).cast("string"), F.lit("|"), F.date_format(at, "yyyy-MM-dd HH:mm:ss"))),
        "updated_at": at, "valid_from": at, "valid_to": F.lit(None).cast("timestamp_ntz"),
    })
    successive, tracked = Window.partitionBy(key).orderBy(SINCE), F.struct(*check_cols)
    lined_up = opened.withColumn(SINCE, F.lit("")).unionByName(rows).withColumn("__before", F.lag(tracked).over(successive))
    versions = lined_up.where(~tracked.eqNullSafe(F.col("__before"))).drop("__before").withColumn(UNTIL, F.lead(SINCE).over(successive))
    # Written once, so that the two tables do not each line up all rows.
    work = store.publish(versions, "work", history_name, max(tags.values()))
    versions = store.spark.read.schema(work.schema).parquet(work.path)
    closed = versions.where(F.col(UNTIL).isNotNull())
    missing = [tag for tag in tags.values() if not store.has_tag(HISTORY, closed_name, tag)]
    if missing:
        counts = dict(map(tuple, closed.groupBy(UNTIL).count().collect()))
        ended = closed.where(F.col(UNTIL).isin(missing)).withColumn("valid_to", F.to_timestamp_ntz(F.col(UNTIL), F.lit("yyyyMMdd'T'HHmmss")))
        ended = ended.drop(SINCE).withColumnRenamed(UNTIL, TAG_COLUMN)
        store.publish_many(ended, HISTORY, closed_name, TAG_COLUMN, missing, {tag: {"rows": counts.get(tag, 0)} for tag in missing}, mode="append")
    store.publish_successive(versions, HISTORY, open_name, {tag: {"stage_mark": marks[run]} for run, tag in tags.items()})


def _rows_written_since(store: TableStore, stage_name: str, as_of: str | None, seen_mark) -> int | None:
    """Upper bound on stage rows newer than ``seen_mark``: batch sizes of the later stage runs."""
    total = 0
    for c in store.commits(STAGE, stage_name):
        if as_of is not None and c.tag > as_of:
            continue
        mark = c.stats.get("mark")
        if mark is None or "batch_rows" not in c.stats:
            return None
        if _mark_after(mark, seen_mark):
            total += int(c.stats["batch_rows"])
    return total


def _mark_after(mark, seen) -> bool:
    if isinstance(mark, (int, float)) or isinstance(seen, (int, float)):
        return int(mark) > int(seen)
    return str(mark) > str(seen)


def _history_rows(store: TableStore, history_name: str, as_of: str | None = None) -> int | None:
    o = store.row_count(HISTORY, f"{history_name}_open", as_of)
    c = store.row_count(HISTORY, f"{history_name}_closed", as_of)
    if o is None and c is None:
        return None
    return (o or 0) + (c or 0)


def history_schema(stage_schema: T.StructType) -> T.StructType:
    """A history table's columns: the stage columns, then version id, update time and validity."""
    fields = list(stage_schema.fields) + [
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
    return T.StructType(fields)


def read_history(
    store: TableStore, history_name: str, as_of: str | None = None, stage_schema: T.StructType | None = None
) -> DataFrame | None:
    """All versions of a history table: closed ones plus the open set.

    Empty (with ``stage_schema``'s history columns) when no snapshot has run.
    """
    o = store.read(HISTORY, f"{history_name}_open", as_of)
    c = store.read(HISTORY, f"{history_name}_closed", as_of)
    if o is None and c is None and stage_schema is not None:
        return store.spark.createDataFrame([], history_schema(stage_schema))
    if o is None:
        return c
    if c is None:
        return o
    return c.unionByName(o)

