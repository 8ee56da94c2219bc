"""Daily files arriving as a stream.

A landing folder receives each source's lines of a day in any number of files
(Parquet partitioned by ``extract_date``, or CSV under ``<table>_<yyyy-MM-dd>.csv``),
and then one small marker that the day is complete. A Structured Streaming query
picks up the markers; each day is read whole from its folder and applied, in order,
through the same steps as the batch pipelines.

The query's checkpoint records which markers were consumed, and every step is
idempotent under its day's run clock (a repeated step finds its own commit and
changes nothing), so a micro-batch replayed after a stop is applied exactly
once. Restarting the query with the same checkpoint continues where it stopped.
A second marker for a finished day is an error, as its lines would otherwise be lost.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import configure_session, load_context, stage_context
from strata.plans import replay, steps
from strata.plans.entities import CHARGES, ORDERS, HospitalEntity, RetailEntity
from strata.sources.csv import csv_scan_text
from strata.sources.extracts import DAY
from strata.sources.fs import Files
from strata.sources.store import TableStore

#: Applies complete days, given in order, whose lines the second argument reads.
DaysHandler = Callable[[list[date], Callable[[date], DataFrame]], None]


def text_schema(columns: list[str], with_day: bool = True) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in columns]
    if with_day:
        fields.append(T.StructField(DAY, T.DateType()))
    return T.StructType(fields)


def complete_day(files: Files, markers: str, day: date, delivery: str = "1") -> None:
    """Leaves the marker that all lines of ``day`` have landed."""
    files.write_text(f"{markers}/{day.isoformat()}-{delivery}.txt", day.isoformat())


def run_day_stream(
    store: TableStore,
    markers: str,
    checkpoint: str,
    read_day: Callable[[date], DataFrame],
    on_days: DaysHandler,
    stop_after_day: date | None = None,
) -> None:
    """Drain the folder ``markers``, handing the days that are complete to ``on_days``, in order.

    ``stop_after_day`` stops the query right after that day is applied, before
    its micro-batch is committed, as an operator stopping the job would.
    """

    spark = store.spark
    delivered = replay.progress_for(store, "deliveries")

    def process(batch: DataFrame, batch_id: int) -> None:
        ready: list[date] = []
        for text, marker in sorted(map(tuple, batch.collect())):  # a line for each day
            day, key = date.fromisoformat(text.strip()), f"{markers.rsplit('/', 1)[-1]}_{text.strip()}"
            first = delivered.get(key)
            if first is not None and first["marker"] != marker:
                on_days(ready, read_day)
                raise ValueError(f"{day} was delivered by {first['marker']} and again by {marker}")
            delivered.put(key, {"marker": marker})
            ready.append(day)
            if day == stop_after_day:
                on_days(ready, read_day)
                raise StreamStopped(f"stopped after {day}")
        on_days(ready, read_day)

    query = (
        spark.readStream.text(markers).select("value", F.col("_metadata.file_name"))
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if "StreamStopped" in str(exc) or isinstance(exc, StreamStopped):
            raise StreamStopped(str(exc)) from None
        raise


class StreamStopped(RuntimeError):
    """The stream was stopped on request."""


def parquet_day(spark: SparkSession, landing: str, columns: list[str]) -> Callable[[date], DataFrame]:
    """Reads all lines of a day under ``landing`` (partitioned by ``extract_date``), all columns text."""
    return lambda day: spark.read.schema(text_schema(columns, False)).parquet(f"{landing}/{DAY}={day.isoformat()}")


# -- retail orders -----------------------------------------------------------

def _applied(progress: replay.Progress, entity: RetailEntity | HospitalEntity) -> Callable[[date], bool]:
    return lambda day: progress.get(f"{day}_{entity.name}") is not None


def retail_days_handler(store: TableStore, entity: RetailEntity, after: Callable[[date], None] | None = None) -> DaysHandler:
    """Apply the lines of each day: raw load at 00:00, stage run at 01:00, each once."""
    progress = replay.progress_for(store, "stream")

    def on_days(days: list[date], read_day: Callable[[date], DataFrame]) -> None:
        days = list(filterfalse(_applied(progress, entity), days))
        for day in days:
            ctx = load_context(day)
            if not store.has_tag(steps.RAW, entity.name, ctx.tag):
                steps.publish_raw(store, entity.name, steps.retail_raw_frame(read_day(day), entity, ctx), ctx)
        for result in steps.stage_days(store, entity, days) if days else []:
            if after is not None:
                after(result.extract_date)
            progress.put(f"{result.extract_date}_{entity.name}", result.as_dict())

    return on_days


def publish_status_counts(store: TableStore, day: date) -> None:
    """Replace the live per-status counts by those of the orders stage after ``day``."""
    tag = stage_context(day).tag
    stage = store.read(steps.STAGE, ORDERS.name, as_of=tag)
    if stage is None or store.has_tag("quality", "orders_status_counts", tag):
        return
    counts = stage.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    store.publish(counts, "quality", "orders_status_counts", tag)


def stream_orders_stage(
    spark: SparkSession, landing: str, markers: str, store: TableStore, checkpoint: str, stop_after_day: date | None = None
) -> DataFrame:
    """Keep the orders stage current from the days that complete in ``landing``."""
    configure_session(spark)
    handler = retail_days_handler(store, ORDERS, after=lambda d: publish_status_counts(store, d))
    read_day = parquet_day(spark, landing, [f.name for f in ORDERS.business_fields])
    run_day_stream(store, markers, checkpoint, read_day, handler, stop_after_day)
    df = store.read(steps.STAGE, ORDERS.name)
    return df if df is not None else spark.createDataFrame([], ORDERS.contract.schema)


def status_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    df = store.read("quality", "orders_status_counts")
    return df if df is not None else spark.createDataFrame([], "order_status string, orders long")


# -- hospital charges --------------------------------------------------------

def hospital_days_handler(store: TableStore, entity: HospitalEntity = CHARGES) -> DaysHandler:
    """Apply the charge lines of each day: raw load, stage replacement, then the history snapshot."""
    progress = replay.progress_for(store, "stream")

    def on_days(days: list[date], read_day: Callable[[date], DataFrame]) -> None:
        days = list(filterfalse(_applied(progress, entity), days))
        for day in days:
            ctx = load_context(day)
            if not store.has_tag(steps.RAW, entity.name, ctx.tag):
                steps.publish_raw(store, entity.name, steps.hospital_raw_frame(read_day(day), entity, ctx), ctx)
        results = steps.stage_days(store, entity, days) if days else []
        replay.hospital_snapshots(store, days)
        for result in results:
            progress.put(f"{result.extract_date}_{entity.name}", result.as_dict())

    return on_days


def stream_charges_history(
    spark: SparkSession, landing: str, markers: str, store: TableStore, checkpoint: str, stop_after_day: date | None = None
) -> DataFrame:
    """Keep the charge stage and its type-2 history current from the days that complete in ``landing``."""
    configure_session(spark)
    read_day = parquet_day(spark, landing, list(CHARGES.columns))
    run_day_stream(store, markers, checkpoint, read_day, hospital_days_handler(store), stop_after_day)
    return steps.read_history(store, replay.HOSPITAL_HISTORY, stage_schema=CHARGES.raw_schema)


# -- de-duplication ------------------------------------------------------------

def line_identity(columns: list[str]) -> F.Column:
    """A fixed-size identity of a line; JSON keeps NULL apart from any text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def dedup_handler(store: TableStore, columns: list[str], name: str) -> DaysHandler:
    """Keep each distinct line once, with its first day; state is one row per distinct line.

    All days that are ready are compared with the state at once, so it is read once for them.
    """

    def on_days(days: list[date], read_day: Callable[[date], DataFrame]) -> None:
        if not days or store.has_tag("stream", name, load_context(days[-1]).tag):
            return
        lines = reduce(DataFrame.unionByName, [read_day(d).withColumn(DAY, F.lit(d)) for d in days])
        firsts = (
            lines.withColumn("line_id", line_identity(columns))
            .groupBy("line_id")
            .agg(F.min(DAY).alias("first_seen"), *[F.first(c).alias(c) for c in columns])
        )
        seen = store.read("stream", name)
        if seen is not None:
            firsts = firsts.join(seen.select("line_id"), "line_id", "left_anti")
        store.publish(firsts.select("line_id", *columns, "first_seen"), "stream", name, load_context(days[-1]).tag, mode="append")

    return on_days


def stream_dedup(spark: SparkSession, landing: str, markers: str, columns: list[str], store: TableStore, checkpoint: str, name: str) -> DataFrame:
    """Distinct lines of the days that complete in ``landing``, with the day each was first seen."""
    run_day_stream(store, markers, checkpoint, parquet_day(spark, landing, columns), dedup_handler(store, columns, name))
    df = store.read("stream", name)
    if df is None:
        return spark.createDataFrame([], text_schema(columns, False).add("first_seen", T.DateType()))
    return df.drop("line_id")


# -- raw ingestion of landed CSV files -----------------------------------------

def ingest_handler(store: TableStore, entity) -> DaysHandler:
    """Load each landed file into the raw layer, once."""
    raw_frame = steps.retail_raw_frame if isinstance(entity, RetailEntity) else steps.hospital_raw_frame

    def on_days(days: list[date], read_day: Callable[[date], DataFrame]) -> None:
        for ctx, day in [(load_context(d), d) for d in days]:
            if not store.has_tag(steps.RAW, entity.name, ctx.tag):
                steps.publish_raw(store, entity.name, raw_frame(read_day(day), entity, ctx), ctx)

    return on_days


def ingest_receipts(spark: SparkSession, store: TableStore, entities) -> DataFrame:
    """Rows loaded per entity and file day by the stream ingestion."""
    rows = []
    for e in entities:
        for c in store.commits(steps.RAW, e.name):
            day = date(int(c.tag[0:4]), int(c.tag[4:6]), int(c.tag[6:8]))
            rows.append((e.name, day, int(c.stats.get("rows", 0)), c.stats.get("batch_id")))
    return spark.createDataFrame(rows, "table_name string, extract_date date, rows_loaded long, batch_id string")


def stream_raw_ingest(spark: SparkSession, landing: str, markers: str, entities, store: TableStore, checkpoint_root: str) -> DataFrame:
    """Load the CSV files landed under ``landing/<source table>/`` into the raw layer as their days complete."""
    configure_session(spark)
    for e in entities:
        read_day = lambda day, e=e: csv_scan_text(spark, f"{landing}/{e.source}/{e.source}_{day.isoformat()}.csv")
        run_day_stream(store, f"{markers}/{e.source}", f"{checkpoint_root}/{e.source}", read_day, ingest_handler(store, e))
    return ingest_receipts(spark, store, entities)

