"""Day-first date parsing for the hospital files.

Values are matched against a fixed list of layouts so the result never depends
on which value a partition happens to see first: ``d-M-yyyy``, ``d/M/yyyy``,
``d.M.yyyy`` (one- or two-digit day and month) and ISO ``yyyy-MM-dd``. A value
counts only when it is a real calendar date; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.missing import quote

DAY_FIRST = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\\2([0-9]{4})\\z"
ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\\z"


def parse_day_first_sql(expr: str) -> str:
    """SQL for the date written in ``expr``, NULL unless a real date in a known layout."""
    dmy = f"regexp_extract({expr}, '{DAY_FIRST}', 0) <> ''"
    iso = f"regexp_extract({expr}, '{ISO}', 0) <> ''"
    dmy_text = (
        f"concat(regexp_extract({expr}, '{DAY_FIRST}', 4), '-', "
        f"lpad(regexp_extract({expr}, '{DAY_FIRST}', 3), 2, '0'), '-', "
        f"lpad(regexp_extract({expr}, '{DAY_FIRST}', 1), 2, '0'))"
    )
    return (
        f"(CASE WHEN {dmy} THEN try_to_date({dmy_text}, 'yyyy-MM-dd') "
        f"WHEN {iso} THEN try_to_date({expr}, 'yyyy-MM-dd') END)"
    )


def normalize_day_first_sql(expr: str) -> str:
    return f"date_format({parse_day_first_sql(expr)}, 'yyyy-MM-dd')"


def parse_day_first(name: str) -> Column:
    """The date in column ``name``, or NULL when it is not a real date in a known layout."""
    return F.expr(parse_day_first_sql(quote(name)))


def normalize_day_first(name: str) -> Column:
    """Day-first date text of column ``name`` rewritten as ``yyyy-MM-dd``; NULL when not a real date."""
    return F.expr(normalize_day_first_sql(quote(name)))
