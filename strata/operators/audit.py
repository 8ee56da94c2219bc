"""Audit columns stamped from a run context.

All values are literals fixed on the driver, so stamping adds no work per row
beyond writing the constant and keeps the whole projection in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.context import RunContext

AUDIT_COLUMNS = (
    "dw_created_date",
    "dw_modified_date",
    "dw_created_by",
    "dw_modified_by",
    "run_id",
    "batch_id",
)
CREATION_COLUMNS = ("dw_created_date", "dw_created_by")


def ntz_literal(ctx: RunContext):
    """The run's wall-clock time as ``timestamp_ntz``, independent of any time zone."""
    return F.lit(ctx.now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def utc_literal(ctx: RunContext):
    """The run's instant as ``timestamp``, read as UTC whatever the session zone."""
    return F.lit(ctx.now.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def audit_values(ctx: RunContext) -> dict:
    when = ntz_literal(ctx)
    return {
        "dw_created_date": when,
        "dw_modified_date": when,
        "dw_created_by": F.lit(ctx.actor),
        "dw_modified_by": F.lit(ctx.actor),
        "run_id": F.lit(ctx.run_id),
        "batch_id": F.lit(ctx.batch_id),
    }


def stamp_ingest_audit(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Add the six audit columns of a raw load, replacing input columns of those names."""
    return df.withColumns(audit_values(ctx))


def restamp_stage_audit(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Replace the six audit values with the stage run's (run id doubles as batch id)."""
    return df.withColumns(audit_values(ctx))


def stamp_load_ts(df: DataFrame, ctx: RunContext, column: str = "load_ts") -> DataFrame:
    """Add one UTC load timestamp to the whole batch."""
    return df.withColumn(column, utc_literal(ctx))


def column_default(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Give absent columns their default; a present column keeps its NULLs."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
