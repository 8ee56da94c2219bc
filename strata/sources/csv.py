"""CSV scans.

Files are read with a header and every column as text; a doubled quote inside a
quoted field is an escaped quote. Reading as text and selecting columns by name
avoids Spark binding an explicit schema by position. Rows are kept splittable
(``multiLine`` off) so large files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.missing import null_tokens

INTEGER = r"^[+-]?\d+$"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def csv_scan_text(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Every column as text; tokens such as ``NA`` stay text, empty fields are NULL."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", mode)
        .csv(path)
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Type of each text column after dropping missing-value tokens.

    ``long`` when every value is an optional sign and digits fitting 64 bits,
    else ``double`` for plain decimal numbers, else ``boolean`` for exactly
    ``true``/``false``, else ``string``; a column without values is ``string``.
    All columns are decided in one aggregation.
    """
    aggs = []
    for c in df.columns:
        v = null_tokens(c)
        present = v.isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & ~(v.rlike(INTEGER) & v.try_cast("long").isNotNull())).alias(f"{c}__l"),
            F.count_if(present & ~v.rlike(NUMBER)).alias(f"{c}__d"),
            F.count_if(present & ~v.isin("true", "false")).alias(f"{c}__b"),
        ]
    row = df.agg(*aggs).first()
    return {c: _decide(row[f"{c}__n"], row[f"{c}__l"], row[f"{c}__d"], row[f"{c}__b"]) for c in df.columns}


def _decide(n: int, not_long: int, not_double: int, not_bool: int) -> str:
    if n == 0:
        return "string"
    if not_long == 0:
        return "long"
    if not_double == 0:
        return "double"
    if not_bool == 0:
        return "boolean"
    return "string"


def csv_scan_inferred(spark: SparkSession, path: str, schema: dict[str, str] | None = None) -> DataFrame:
    """Missing-value tokens become NULL, then numbers and booleans get their types.

    With ``schema`` (column to type name) the types are declared rather than
    inferred, which is what production loads should do.
    """
    text = csv_scan_text(spark, path)
    types = schema or infer_types(text)
    return text.select(*[null_tokens(c).cast(types.get(c, "string")).alias(c) for c in text.columns])
