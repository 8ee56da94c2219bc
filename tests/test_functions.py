from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.convert import convert
from strata.functions.dates import normalize_day_first
from strata.functions.missing import MISSING_TOKENS, empty_to_null, null_tokens


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def test_null_tokens_turns_every_token_and_empty_into_null(spark):
    df = one_col(spark, list(MISSING_TOKENS) + ["", "007", " ", "NA ", "na"])
    out = [r[0] for r in df.select(null_tokens("v")).collect()]
    assert out[: len(MISSING_TOKENS) + 1] == [None] * (len(MISSING_TOKENS) + 1)
    assert out[len(MISSING_TOKENS) + 1 :] == ["007", " ", "NA ", "na"]


def test_empty_to_null_keeps_tokens(spark):
    out = [r[0] for r in one_col(spark, ["NA", "", " ", None]).select(empty_to_null("v")).collect()]
    assert out == ["NA", None, " ", None]


def test_decimal_rounds_half_away_from_zero_and_flags_overflow(spark):
    df = one_col(spark, ["1.005", "-1.005", "126.545", "99999999.995", "12F", " 1", None])
    c = convert("v", T.DecimalType(10, 2))
    rows = df.select(c.value.alias("x"), c.failed.alias("f"), c.overflow.alias("o")).collect()
    assert [r.x for r in rows] == [Decimal("1.01"), Decimal("-1.01"), Decimal("126.55"), None, None, None, None]
    assert [r.f for r in rows] == [False, False, False, True, True, True, False]
    assert [r.o for r in rows] == [False, False, False, True, False, False, False]


def test_integer_boolean_timestamp_and_date_are_strict(spark):
    ints = one_col(spark, ["7", "+3", "5.0", "2147483648"]).select(convert("v", T.IntegerType()).value).collect()
    assert [r[0] for r in ints] == [7, 3, None, None]
    bools = one_col(spark, ["true", "false", "True", "1"]).select(convert("v", T.BooleanType()).value).collect()
    assert [r[0] for r in bools] == [True, False, None, None]
    ts = one_col(spark, ["2024-03-10 02:30:00", "2024-02-30 10:00:00", "2024-03-01T10:00:00"]).select(
        convert("v", T.TimestampNTZType()).value
    ).collect()
    assert [r[0] for r in ts] == [datetime(2024, 3, 10, 2, 30), None, None]
    ds = one_col(spark, ["2024-03-01", "2024-3-1", "2023-02-29"]).select(convert("v", T.DateType()).value).collect()
    assert [r[0] for r in ds] == [date(2024, 3, 1), None, None]


def test_day_first_dates(spark):
    good = ["03-04-2021", "3-4-2021", "3/4/2021", "03.04.2021", "2021-04-03"]
    bad = ["31-02-2021", "04-25-2021", "soon", "TBD", "00-00-0000", "", None, "3-4/2021"]
    out = [r[0] for r in one_col(spark, good + bad).select(normalize_day_first("v")).collect()]
    assert out == ["2021-04-03"] * len(good) + [None] * len(bad)


def test_dates_before_1970_and_leap_days(spark):
    out = [r[0] for r in one_col(spark, ["05-11-1948", "29-02-2024", "29-02-2023"]).select(normalize_day_first("v")).collect()]
    assert out == ["1948-11-05", "2024-02-29", None]
