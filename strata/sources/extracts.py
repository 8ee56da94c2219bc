"""Daily source extracts.

The source tables hold every line of every daily file as text, plus the
``extract_date`` of the file. Selecting one day is a filter on that column,
which Parquet pushes down to the scan (row-group skipping, or partition pruning
when the table is partitioned by day).
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import day_range

DAY = "extract_date"


_SOURCES: dict[tuple[int, str], DataFrame] = {}


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table by name from a folder of ``<table>.parquet`` datasets.

    The lazy DataFrame is kept per session and path, so the many daily steps
    over one source resolve its files and schema once.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    key = (id(spark), path)
    df = _SOURCES.get(key)
    if df is None or df.sparkSession is not spark:
        df = _SOURCES[key] = spark.read.parquet(path)
    return df


def day_lines(extract: DataFrame, day: date) -> DataFrame:
    """The lines of one day's file, without the ``extract_date`` column."""
    return extract.where(F.col(DAY) == F.lit(day)).drop(DAY)


def extract_span(spark: SparkSession, source_dir: str, tables: list[str]) -> list[date]:
    """Every day from the first to the last file day over ``tables``.

    Days inside the span with no lines are included: such a day's file was
    empty, and loading it still replaces the raw table. The folder is listed anew,
    so files that have arrived since the last call count.
    """
    spans = []
    for t in tables:
        _SOURCES.pop((id(spark), f"{source_dir.rstrip('/')}/{t}.parquet"), None)
        spans.append(read_source(spark, source_dir, t).agg(F.min(DAY).alias("a"), F.max(DAY).alias("b")))
    first, last = reduce(DataFrame.unionByName, spans).agg(F.min("a"), F.max("b")).first()
    return day_range(first, last) if first is not None else []
