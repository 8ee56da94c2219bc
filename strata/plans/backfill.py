"""Stage tables, histories and changes over all daily files in one pass.

Running fourteen or four hundred days one after another merges every batch into a table that
grows. The outcome can be had at once. Whether a day's batch is merged depends on that
batch alone, so one grouped count finds the days that are; a key then has at most one row a
day, and its rows in day order are all that stage ever held for it. The newest is the stage
row, the first gives the creation stamps, and neighbours differ where something changed.
All values, audit columns included, equal those of the daily runs.

Tables are published with a fingerprint of each day they came from. Days that arrive later are
merged into them, again in one pass however many they are; only when a day that is already in
has changed are they built anew.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from strata.context import configure_session
from strata.operators.audit import CREATION_COLUMNS
from strata.operators.contracts import Contract, ContractViolation, Field, conform, rejection_reasons
from strata.operators.incremental import delete_insert_upsert, merge_upsert
from strata.plans import steps
from strata.plans.entities import HospitalEntity, RetailEntity
from strata.plans.replay import replay_lock, store_for
from strata.sources.extracts import DAY, extract_span, read_source
from strata.sources.store import Commit, TableStore

Entity = RetailEntity | HospitalEntity
PART = "part"
#: Bytes of source files for each part of a stage table, and the parts of a small one.
PART_BYTES = 256 << 20
LEAST_PARTS = 8


def fingerprints(lines: DataFrame) -> dict[str, str]:
    """A sum over the lines of each day that depends on every value but not on their order."""
    values = [F.col(c) for c in sorted(lines.columns) if c != DAY]
    code = F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(20,0)")
    return {str(r[0]): f"{r[1]}/{r[2]}" for r in lines.groupBy(DAY).agg(F.count("*"), F.sum(code)).collect()}


def merged_days(lines: DataFrame, entity: Entity) -> list[date]:
    """Days whose file converts and keeps the rules of the stage table, and which thus are merged."""
    try:
        counts = steps.day_counts(lines, entity)
    except ContractViolation:
        return []
    names = steps.RULE_COUNTS if isinstance(entity, RetailEntity) else steps.KEY_COUNTS
    return sorted(r[DAY] for r in counts if not r["bad"] and not rejection_reasons({k: int(r[k]) for k in names}))


def merged_rows(lines: DataFrame, entity: Entity) -> DataFrame:
    """The rows of every merged day as stage takes them, without audit columns but with their ``extract_date``."""
    kept = lines.where(F.col(DAY).isin(merged_days(lines, entity)))
    day = F.to_date(F.substring(steps.TAG_COLUMN, 1, 8), "yyyyMMdd").alias(DAY)
    if isinstance(entity, HospitalEntity):
        return steps.hospital_raw_frame(kept.drop(DAY), entity, None, day_source=kept).select(*entity.columns, day)
    typed = steps.retail_raw_frame(kept.drop(DAY), entity, None, day_source=kept)
    return conform(typed.withColumn(DAY, day), Contract(entity.name, (*entity.business_fields, Field(DAY, DateType())), (entity.key,)))


def _at(day: Column, hour: int) -> Column:
    """A clock time on a day, as the run of that hour stamps it."""
    return day.cast("timestamp_ntz") + F.expr(f"INTERVAL {hour} HOURS")


def stage_audit(entity: Entity, day: Column, first: Column) -> list[Column]:
    """Audit columns of a stage row last written on ``day`` for a key first written on ``first``."""
    if isinstance(entity, HospitalEntity):
        return [F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00Z")).cast("timestamp").alias("load_ts")]
    run = F.concat(F.lit("stage-"), F.date_format(day, "yyyy-MM-dd"))
    stage = F.lit("stage")
    values = {"dw_created_date": _at(first, 1), "dw_modified_date": _at(day, 1), "dw_created_by": stage, "dw_modified_by": stage, "run_id": run, "batch_id": run}
    return [v.alias(k) for k, v in values.items()]


def newest_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """The stage table: each key's newest row, with the creation stamps of its first."""
    columns = [c for c in rows.columns if c != DAY]
    newest = rows.groupBy(entity.key).agg(F.max_by(F.struct(*columns), DAY).alias("row"), F.max(DAY).alias("last"), F.min(DAY).alias("first"))
    return newest.select("row.*", *stage_audit(entity, F.col("last"), F.col("first")))


def versions(rows: DataFrame, entity: Entity, known: DataFrame | None = None) -> DataFrame:
    """Type-2 versions that ``rows`` start on the entity's tracked columns, as daily snapshots would find them.

    A version starts with a key's first row and wherever a tracked column differs from the row
    before (null equals only null), and ends where the next one starts. ``known`` holds the
    versions that were open before; a key's first row is compared with them.
    """
    successive = Window.partitionBy(entity.key).orderBy(DAY)
    columns, checks = [c for c in rows.columns if c != DAY], entity.history_checks
    if known is None:
        rows = rows.withColumns({"__open": F.lit(None).cast(rows.select(F.struct(*checks).alias("c")).schema["c"].dataType), "__created": F.lit(None).cast("date")})
    else:
        created = F.to_date("dw_created_date") if "dw_created_date" in known.columns else F.lit(None).cast("date")
        rows = rows.join(known.select(entity.key, F.struct(*checks).alias("__open"), created.alias("__created")), entity.key, "left")
    before = F.coalesce(F.lag(F.struct(*checks)).over(successive), F.col("__open")).alias("__before")
    first = F.coalesce("__created", F.min(DAY).over(Window.partitionBy(entity.key))).alias("__first")
    began = _at(F.col(DAY), 2)
    changed = rows.select(*rows.columns, first, before).where(~F.struct(*checks).eqNullSafe(F.col("__before")))
    return changed.select(
        *columns, *stage_audit(entity, F.col(DAY), F.col("__first")),
        F.md5(F.concat_ws("|", entity.key, F.date_format(began, "yyyy-MM-dd HH:mm:ss"))).alias("scd_id"),
        began.alias("updated_at"), began.alias("valid_from"), F.lead(began).over(successive).alias("valid_to"),
    )


def changes(rows: DataFrame, entity: Entity) -> DataFrame:
    """Every value that the daily merges changed: (extract_date, key_value, column_name, old_value, new_value).

    A key's first row gives one change, of the key column from null. Values are text:
    decimals with their scale, dates and times in ISO form with a space between them.
    """
    successive = Window.partitionBy(entity.key).orderBy(DAY)
    columns = [c for c in rows.columns if c != DAY]
    pairs = rows.select(DAY, F.struct(*columns).alias("new"), F.lag(F.struct(*columns)).over(successive).alias("old"))

    def text(side: str, column: str) -> Column:
        value = F.col(f"{side}.{column}")
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if dict(rows.dtypes)[column] == "timestamp_ntz" else value.cast("string")

    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), text("old", c).alias("old_value"), text("new", c).alias("new_value")) for c in columns])
    differing = F.filter(cells, lambda x: ~x.old_value.eqNullSafe(x.new_value))
    first = F.filter(cells, lambda x: x.column_name == entity.key)
    found = pairs.select(DAY, text("new", entity.key).alias("key_value"), F.explode(F.when(F.col("old").isNull(), first).otherwise(differing)).alias("cell"))
    return found.select(DAY, "key_value", "cell.*")


def _unseen_days(store: TableStore, layer: str, name: str, now: dict[str, str]) -> tuple[bool, list[str]]:
    """Whether the published table can be continued, and the days that it lacks."""
    latest = store.latest(layer, name)
    seen = json.loads(latest.stats["source"]) if latest else {}
    late = [d for d in now if d not in seen and d < max(seen, default="")]
    goes_on = latest is not None and not late and all(now.get(d) == code for d, code in seen.items())
    return goes_on, sorted(d for d in now if not goes_on or d not in seen)


def _domain(entity: Entity) -> str:
    return "retail" if isinstance(entity, RetailEntity) else "hospital"


def _update(spark: SparkSession, source_dir: str, layer: str, name: str, entity: Entity, apply: Callable) -> TableStore:
    """Brings a table up to date: ``apply(store, rows, goes_on, tag, source)`` gets the rows of the days it lacks."""
    configure_session(spark)
    store = store_for(spark, source_dir, "backfill")
    with replay_lock(store, f"{layer}/{name}"):
        extract_span(spark, source_dir, [entity.source])
        lines = read_source(spark, source_dir, entity.source)
        now = fingerprints(lines)
        goes_on, days = _unseen_days(store, layer, name, now)
        if days or not store.exists(layer, name):
            rows = merged_rows(lines.where(F.col(DAY).isin([date.fromisoformat(d) for d in days])), entity)
            apply(store, rows, goes_on, f"{len(store.commits(layer, name)) + 1:08d}", {"source": json.dumps(now)})
    return store


def parts_for(size: int) -> int:
    """Parts of a stage table whose source has ``size`` bytes: a power of two that keeps them near PART_BYTES."""
    return max(LEAST_PARTS, 1 << max(0, size // PART_BYTES).bit_length())


def merge_parts(store: TableStore, name: str, batch: DataFrame, entity: Entity, tag: str, count: int, latest: Commit | None, extra: dict) -> None:
    """Merges a batch into the stage table, which lies in ``count`` parts by a hash of the key.

    Only parts that hold a key of the batch are read and written; the new version points to
    the files of the others. Without ``latest`` the batch is the table.
    """
    part = F.pmod(F.xxhash64(entity.key), F.lit(count)).cast("int")
    keep: dict[str, str] = {}
    if latest:
        hit = {str(r[0]) for r in batch.select(part).distinct().collect()}
        keep = {k: path for k, path in latest.parts.items() if k not in hit}
        old = [path for k, path in latest.parts.items() if k in hit]
        if old:
            target = store.spark.read.schema(latest.schema).parquet(*old)
            if isinstance(entity, RetailEntity):
                batch = merge_upsert(target, batch, [entity.key], preserve=CREATION_COLUMNS)
            else:
                batch = delete_insert_upsert(target, batch, [entity.key])
    dealt = batch.withColumn(PART, part).repartition(PART)
    store.publish_parts(dealt, steps.STAGE, name, tag, PART, keep, {**extra, "part_count": count})


def stage_table(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    """The stage table of one entity after all its daily files; no other entity is read."""
    name = f"{_domain(entity)}_{entity.name}"

    def merge(store: TableStore, rows: DataFrame, goes_on: bool, tag: str, extra: dict) -> None:
        latest = store.latest(steps.STAGE, name) if goes_on else None
        needed = parts_for(store.files.size(f"{source_dir.rstrip('/')}/{entity.source}.parquet"))
        count = latest.stats["part_count"] if latest else needed
        if needed > 4 * count:
            latest, count, rows = None, needed, merged_rows(read_source(spark, source_dir, entity.source), entity)
        merge_parts(store, name, newest_rows(rows, entity), entity, tag, count, latest, extra)

    return _update(spark, source_dir, steps.STAGE, name, entity, merge).read(steps.STAGE, name)


def history_table(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    """All versions of one entity's stage rows after all its daily files.

    Closed versions are only ever appended; open ones are replaced.
    """
    name = f"{_domain(entity)}_{entity.name}"
    opened, closed = f"{name}_open", f"{name}_closed"

    def extend(store: TableStore, rows: DataFrame, goes_on: bool, tag: str, extra: dict) -> None:
        known = store.read(steps.HISTORY, opened) if goes_on else None
        store.publish(versions(rows, entity, known), "work", name, tag)
        found = store.read("work", name)
        ended, still_open = found.where("valid_to IS NOT NULL"), found.where("valid_to IS NULL")
        if known is not None:
            ends = found.groupBy(entity.key).agg(F.min("valid_from").alias("__end"))
            ended = known.join(ends, entity.key).withColumn("valid_to", F.col("__end")).select(found.columns).unionByName(ended)
            still_open = known.join(ends, entity.key, "left_anti").select(found.columns).unionByName(still_open)
        store.publish(ended, steps.HISTORY, closed, tag, mode="append" if goes_on else "replace")
        store.publish(still_open, steps.HISTORY, opened, tag, extra=extra)

    store = _update(spark, source_dir, steps.HISTORY, opened, entity, extend)
    return store.read(steps.HISTORY, closed).unionByName(store.read(steps.HISTORY, opened))
