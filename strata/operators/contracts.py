"""Schema contracts and primary keys.

A contract names every column of a table in order, with its type, an optional
text length limit and NOT NULL rules, plus the key. Enforcement happens in two
parts: the schema comparison needs no data, and the row rules are counted in
one aggregation over the batch so a violating batch is rejected before anything
is written. The key check groups only the key column, with partial aggregation
before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.missing import quote


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, True) for f in self.fields])

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.not_null]


class ContractViolation(ValueError):
    """A batch breaks its contract; nothing was written."""

    def __init__(self, contract: str, problems: dict[str, int] | list[str]):
        self.contract = contract
        self.problems = problems
        super().__init__(f"{contract}: contract violated: {problems}")


class SchemaDrift(ContractViolation):
    """The batch's columns differ from the target's."""


def _family(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dtype, T.DecimalType):
        return "decimal"
    return dtype.typeName()


def schema_problems(df: DataFrame, contract: Contract) -> list[str]:
    """Missing, extra and wrongly typed columns; checked without reading data."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"missing column {c}" for c in contract.columns if c not in have]
    problems += [f"extra column {c}" for c in have if c not in set(contract.columns)]
    for f in contract.fields:
        if f.name in have and _family(have[f.name]) != _family(f.dtype):
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, expected {f.dtype.simpleString()}"
            )
    return problems


def too_long(col: Column, limit: int) -> Column:
    """Text longer than ``limit`` once trailing spaces are dropped."""
    return F.length(F.rtrim(col)) > limit


def fit_length(col: Column, limit: int) -> Column:
    """Cut excess trailing spaces so the text fits ``limit``."""
    return F.when(F.length(col) > limit, F.substring(col, 1, limit)).otherwise(col)


def any_of(conditions: list[Column]) -> Column:
    """True when any condition is true (NULL counts as false)."""
    return F.greatest(*[F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def rule_flags_sql(contract: Contract) -> dict[str, str]:
    """Per-row violation flags of the row rules as SQL, on a frame with the contract's columns."""
    nulls = [f"{quote(c)} IS NULL" for c in contract.required]
    longs = [
        f"coalesce(length(rtrim({quote(f.name)})) > {f.max_length}, false)"
        for f in contract.fields
        if f.max_length is not None
    ]
    decimals = [
        f"({quote(f.name)} IS NOT NULL AND try_cast({quote(f.name)} AS {f.dtype.simpleString()}) IS NULL)"
        for f in contract.fields
        if isinstance(f.dtype, T.DecimalType)
    ]

    def any_sql(conds: list[str]) -> str:
        return "(" + " OR ".join(conds) + ")" if conds else "false"

    return {"null_required": any_sql(nulls), "too_long": any_sql(longs), "overflow": any_sql(decimals)}


def rule_flags(contract: Contract) -> dict[str, Column]:
    """Column form of ``rule_flags_sql``."""
    return {k: F.expr(v) for k, v in rule_flags_sql(contract).items()}


def batch_violations(batch: DataFrame, contract: Contract) -> dict[str, int]:
    """Row-rule and key violations of a batch, counted in one job.

    Rows are grouped by key with partial aggregation, so only one narrow row per
    key and map task crosses the shuffle; NULL keys form their own group.
    """
    flags = rule_flags_sql(contract)
    keys = [F.col(k) for k in contract.key]
    per_key = batch.selectExpr(
        *[quote(k) for k in contract.key], *[f"CASE WHEN {v} THEN 1 ELSE 0 END AS {k}" for k, v in flags.items()]
    ).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(k).alias(k) for k in flags]
    )
    key_null = any_of([F.col(k).isNull() for k in contract.key])
    key_bytes = sum(F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) for k in contract.key)
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(key_bytes), F.lit(0)).alias("key_bytes"),
        F.coalesce(F.sum(F.when(key_null, F.col("n"))), F.lit(0)).alias("null_key"),
        F.count_if(~key_null & (F.col("n") > 1)).alias("repeated_key"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in flags],
    ).first()
    return {k: int(row[k]) for k in row.asDict()}


def rejection_reasons(counts: dict[str, int]) -> dict[str, int]:
    return {k: v for k, v in counts.items() if k not in ("rows", "key_bytes") and v > 0}


def conform(batch: DataFrame, contract: Contract) -> DataFrame:
    """Columns by name in contract order, cast to their types, excess trailing spaces cut."""
    exprs = []
    for f in contract.fields:
        c = quote(f.name)
        if f.max_length is not None:
            c = f"(CASE WHEN length({c}) > {f.max_length} THEN substring({c}, 1, {f.max_length}) ELSE {c} END)"
        exprs.append(f"CAST({c} AS {f.dtype.simpleString()}) AS {quote(f.name)}")
    return batch.selectExpr(*exprs)


def contract_enforce(batch: DataFrame, contract: Contract) -> tuple[DataFrame, dict[str, int]]:
    """Check a batch against its contract and return it conformed, with its counts.

    Raises ``ContractViolation`` for schema problems (before any data is read)
    or for any row or key violation.
    """
    problems = schema_problems(batch, contract)
    if problems:
        raise ContractViolation(contract.name, problems)
    counts = batch_violations(batch, contract)
    reasons = rejection_reasons(counts)
    if reasons:
        raise ContractViolation(contract.name, reasons)
    return conform(batch, contract), counts


def key_problems(df: DataFrame, key: tuple[str, ...] | list[str]) -> dict[str, int]:
    """NULL keys and repeated non-NULL keys of a table (one grouped job)."""
    keys = [F.col(k) for k in key]
    key_null = any_of([F.col(k).isNull() for k in key])
    row = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum(F.when(key_null, F.col("n"))), F.lit(0)).alias("null_key"),
            F.count_if(~key_null & (F.col("n") > 1)).alias("repeated_key"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        )
        .first()
    )
    return {k: int(row[k]) for k in row.asDict()}


def primary_key_enforce(df: DataFrame, key: tuple[str, ...] | list[str], name: str = "table") -> dict[str, int]:
    """Raise ``ContractViolation`` when a key is NULL or repeated; else return the counts."""
    counts = key_problems(df, key)
    reasons = {k: v for k, v in counts.items() if k != "rows" and v > 0}
    if reasons:
        raise ContractViolation(name, reasons)
    return counts
