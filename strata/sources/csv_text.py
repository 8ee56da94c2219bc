"""Whole CSV files held in a column: records, fields and what is wrong with them.

Files that arrive as one value each (a delivery table, a binary file source) cannot go
through Spark's CSV reader. They are split here by two patterns, one for records and one for
fields, inside Spark's own functions: fields are separated by commas and may stand in double
quotes, where a doubled quote is one quote and commas and line breaks are content. Lines end
in LF or CRLF, and completely empty ones are skipped. Every file is split by itself, so
many files are split in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive, so that the length of a field never adds to the matcher's stack.
QUOTED = '"(?:[^"]++|"")*+"'
FIELD = f"(?:{QUOTED}[^,\\n]*+|[^,\\n]*+)"
RECORD = f"{FIELD}(?:,{FIELD})*+(?:\\n|\\z)"
OPENED = f"(?s)({QUOTED})(.*)"


def _records(content: Column) -> Column:
    """The lines of a file without their ends; a line goes on while a quote is open."""
    lines = F.transform(F.regexp_extract_all(content, F.lit(RECORD), 0), lambda r: F.regexp_replace(r, "\\r?\\n\\z", ""))
    return F.filter(lines, lambda r: r != "")


def _fields(record: Column) -> Column:
    """The fields of a record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1)


def _is_open(field: Column) -> Column:
    """Whether a field starts with a quote that is never closed."""
    return field.startswith('"') & ~field.rlike(f"^{QUOTED}")


def _text(field: Column) -> Column:
    """A field's content: what stands in quotes, then anything that follows them."""
    quoted = F.regexp_extract(field, OPENED, 1)
    inner = F.replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & ~_is_open(field), F.concat(inner, F.regexp_extract(field, OPENED, 2))).otherwise(field)


def read_csv_text(files: DataFrame, content: str, columns: list[str], drop_empty_lines: bool = False) -> DataFrame:
    """The lines of whole CSV files by column name, as text: a row for each line.

    ``files`` has one file a row, with its text in ``content``; its other columns are repeated
    for each line. The first line names the columns, in any order. The result adds ``line``
    (from 1; null for a file without lines), every name of ``columns``, and ``problem``: null, or
    what keeps the file from being read as written (no header, an unknown or repeated name, an
    unclosed quote, more fields than names). An absent column and missing trailing fields are
    null; an empty field is an empty string.

    ``drop_empty_lines`` leaves out lines whose fields are all empty, however many they are; a
    field of spaces is not empty. By default they are kept.
    """
    others = [c for c in files.columns if c != content]
    split = files.select(*others, _records(F.coalesce(F.col(content), F.lit(""))).alias("_records"))
    split = split.select(*others, F.transform(_fields(F.get("_records", F.lit(0))), _text).alias("_names"),
                         F.exists(_fields(F.get("_records", F.lit(0))), _is_open).alias("_open"), F.slice("_records", F.lit(2), F.size("_records")).alias("_records"))
    if drop_empty_lines:
        split = split.withColumn("_records", F.filter("_records", lambda r: ~r.rlike('^(?:"")?(?:,(?:"")?)*+\\z')))
    header = (
        F.when(F.col("_names").isNull(), "no header")
        .when(F.col("_open"), "unclosed quote")
        .when(F.size(F.array_except("_names", F.array(*map(F.lit, columns)))) > 0, "unknown column")
        .when(F.size(F.array_distinct("_names")) < F.size("_names"), "repeated column")
    )
    lines = split.select(*others, "_names", header.alias("_header"), F.posexplode_outer("_records").alias("_at", "_record"))
    lines = lines.withColumn("_fields", _fields(F.col("_record")))
    line = F.when(F.exists("_fields", _is_open), "unclosed quote").when(F.size("_fields") > F.size("_names"), "surplus fields")
    named = [_text(F.get("_fields", F.array_position("_names", F.lit(c)).cast("int") - 1)).alias(c) for c in columns]
    return lines.select(*others, (F.col("_at") + 1).alias("line"), *named, F.coalesce("_header", line).alias("problem"))
