"""Strict text-to-type conversions for declared schemas.

Each conversion yields the converted value and flags that are true when a
non-NULL input does not convert (``failed``) or is a well-formed number too
large for its decimal type (``overflow``), so a loader can fail the batch or
count the line instead of silently storing NULL. Patterns are deliberately
narrow: a plain number has no spaces, thousands separators or type suffixes,
and only ``true`` and ``false`` are booleans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text for SQL string literals; \\z ends a value where $ would still allow a line break.
INTEGER = r"^[+-]?[0-9]+\\z"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


@dataclass(frozen=True)
class ConvertedSql:
    value: str
    failed: str
    overflow: str


@dataclass(frozen=True)
class Converted:
    value: Column
    failed: Column
    overflow: Column


def convert_sql(expr: str, dtype: T.DataType) -> ConvertedSql:
    """SQL text converting text ``expr`` to ``dtype``, with failure flags."""
    present = f"({expr} IS NOT NULL)"
    no = "false"
    t = dtype.simpleString()
    if isinstance(dtype, T.StringType):
        return ConvertedSql(expr, no, no)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        value = f"(CASE WHEN {expr} RLIKE '{INTEGER}' THEN try_cast({expr} AS {t}) END)"
        return ConvertedSql(value, f"({present} AND {value} IS NULL)", no)
    if isinstance(dtype, T.DecimalType):
        shaped = f"({expr} RLIKE '{DECIMAL}')"
        value = f"(CASE WHEN {shaped} THEN try_cast({expr} AS {t}) END)"
        wide = f"try_cast({expr} AS decimal(38,{dtype.scale}))"
        overflow = f"({present} AND {shaped} AND {value} IS NULL AND {wide} IS NOT NULL)"
        return ConvertedSql(value, f"({present} AND {value} IS NULL)", overflow)
    if isinstance(dtype, T.DoubleType):
        value = f"(CASE WHEN {expr} RLIKE '{DECIMAL}' THEN try_cast({expr} AS double) END)"
        return ConvertedSql(value, f"({present} AND {value} IS NULL)", no)
    if isinstance(dtype, T.BooleanType):
        value = f"(CASE WHEN {expr} = 'true' THEN true WHEN {expr} = 'false' THEN false END)"
        return ConvertedSql(value, f"({present} AND {value} IS NULL)", no)
    if isinstance(dtype, T.TimestampNTZType):
        # Built from the written fields, so no time zone can shift the value.
        parts = ", ".join(
            f"cast(substring({expr}, {a}, {b}) AS int)" for a, b in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
        )
        value = (
            f"(CASE WHEN {expr} RLIKE '{TIMESTAMP}' THEN try_make_timestamp_ntz({parts}, "
            f"cast(substring({expr}, 18, 2) AS decimal(8,6))) END)"
        )
        return ConvertedSql(value, f"({present} AND {value} IS NULL)", no)
    if isinstance(dtype, T.DateType):
        value = f"(CASE WHEN {expr} RLIKE '{DATE}' THEN try_to_date({expr}, 'yyyy-MM-dd') END)"
        return ConvertedSql(value, f"({present} AND {value} IS NULL)", no)
    raise TypeError(f"no text conversion to {t}")


def convert(expr: str, dtype: T.DataType) -> Converted:
    """Column form of ``convert_sql``; ``expr`` is SQL text (a quoted column name, say)."""
    c = convert_sql(expr, dtype)
    return Converted(F.expr(c.value), F.expr(c.failed), F.expr(c.overflow))
