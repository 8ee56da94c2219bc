import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from strata.operators import contracts as C
from strata.operators.audit import column_default
from strata.operators.incremental import high_water_mark
from strata.operators.quality import check_accepted_values, check_not_null, check_unique
from strata.sources.csv import csv_scan_inferred, csv_scan_text, infer_types


def write(scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_text_scan_keeps_tokens_and_leading_zeros(spark, scratch):
    path = write(scratch, "a.csv", 'code,note\nNA,"x ""y"", z"\n007, \n,\n')
    rows = [tuple(r) for r in csv_scan_text(spark, path).collect()]
    assert rows == [("NA", 'x "y", z'), ("007", " "), (None, None)]


def test_inferred_scan(spark, scratch):
    path = write(scratch, "b.csv", "n,x,b,s\n1,1.5,true,007\nNA,2,false,a\n3,NaN,,b\n")
    df = csv_scan_inferred(spark, path)
    assert dict(df.dtypes) == {"n": "bigint", "x": "double", "b": "boolean", "s": "string"}
    assert [r.n for r in df.collect()] == [1, None, 3]
    assert infer_types(csv_scan_text(spark, path)) == {"n": "long", "x": "double", "b": "boolean", "s": "string"}


def test_column_default_only_fills_absent_columns(spark):
    absent = column_default(spark.createDataFrame([("a",)], "k string"), {"dq_flag": "valid"})
    present = column_default(spark.createDataFrame([("a", None)], "k string, dq_flag string"), {"dq_flag": "valid"})
    assert absent.first().dq_flag == "valid" and present.first().dq_flag is None


def test_primary_key_and_row_checks(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "b", None]], "k string")
    with pytest.raises(C.ContractViolation):
        C.primary_key_enforce(df, ["k"])
    assert C.primary_key_enforce(df.where("k = 'b'"), ["k"])["rows"] == 1
    assert check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in check_unique(df, "k").collect()] == [("a", 2)]
    flags = spark.createDataFrame([(v,) for v in ["valid", "Valid", "Valid", None]], "f string")
    assert [tuple(r) for r in check_accepted_values(flags, "f", ["valid"]).collect()] == [("Valid", 2)]


def test_high_water_mark(spark):
    empty = spark.createDataFrame([], T.StructType([T.StructField("t", T.TimestampNTZType())]))
    assert high_water_mark(None, "t") is None and high_water_mark(empty, "t") is None
    df = spark.createDataFrame([(datetime(2024, 3, 1),), (datetime(2024, 3, 2),)], "t timestamp_ntz")
    assert high_water_mark(df, "t") == datetime(2024, 3, 2)
