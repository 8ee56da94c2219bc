"""Whole CSV files from sellers and clinics, each accepted or refused as one.

A delivery table holds a file a row. All new files are split, converted and judged in one
pass and the lines are stored; a receipt for each file then says whether it counts and how
many lines it loaded. Which lines stand afterwards follows from the receipts alone (the
newest good file of each seller, the newest good row of each employee), so files may come in
any number of runs, and a run that stopped half-way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.convert import convert_sql
from strata.functions.dates import normalize_day_first_sql
from strata.functions.missing import empty_to_null_sql, null_tokens_sql, quote
from strata.plans.entities import EMPLOYEES, PRODUCTS
from strata.plans.replay import replay_lock, store_for
from strata.plans.steps import RAW, STAGE
from strata.sources.csv_text import read_csv_text
from strata.sources.extracts import read_source
from strata.sources.store import TableStore

ORDER = ("extract_date", "file_name")


def _new_files(store: TableStore, files: DataFrame, name: str) -> DataFrame:
    """Files without a receipt."""
    known = store.read(RAW, f"{name}_receipts")
    return files if known is None else files.join(known.select("file_name"), "file_name", "left_anti")


def _next_tag(store: TableStore, name: str) -> str:
    return f"{len(store.commits(RAW, f'{name}_receipts')) + 1:08d}"


def _receipts(lines: DataFrame, owner: list[str], key: str | None) -> DataFrame:
    """One row per file: its first problem, if any, and the lines it loads.

    With ``key``, a line without one, or two lines with the same one, are problems too.
    """
    file = [*owner, *ORDER]
    rows = F.count("line").alias("n")
    first = F.min(F.when(F.col("problem").isNotNull(), F.struct("line", "problem"))).alias("first")
    if key:
        lines = lines.groupBy(*file, key).agg(rows, first)
        missing = F.col(key).isNull() & (F.col("n") > 0)
        keyless = F.when(missing, f"no {key}").when(F.col("n") > 1, f"repeated {key}")
        rows, first = F.sum("n").alias("n"), F.min("first").alias("first")
        found = lines.withColumn("keyless", keyless).groupBy(*file).agg(rows, first, F.min("keyless").alias("keyless"))
        problem = F.coalesce("first.problem", "keyless")
    else:
        found, problem = lines.groupBy(*file).agg(rows, first), F.col("first.problem")
    return found.select(
        *file, F.when(problem.isNull(), "loaded").otherwise("failed").alias("outcome"),
        F.when(problem.isNull(), F.col("n")).otherwise(0).alias("rows_loaded"), problem.alias("problem"),
    )


def _typed(column: str, dtype) -> tuple[Column, Column]:
    """A text column's value by the retail reading rules, and a problem if it does not convert."""
    found = convert_sql(null_tokens_sql(quote(column)), dtype)
    return F.expr(found.value).alias(column), F.when(F.expr(found.failed), f"{column} does not convert")


def load_seller_files(store: TableStore, files: DataFrame, name: str = "seller_catalogue") -> DataFrame:
    """Loads new catalogue files (file_name, extract_date, seller, content); returns all receipts.

    The raw table holds, for every seller, the lines of the newest file that loaded whole. A
    file with a problem leaves the seller's lines as they were, one with a header alone
    leaves none.
    """
    new, tag = _new_files(store, files, name), _next_tag(store, name)
    if new.isEmpty():
        return _all_receipts(store, name)
    fields = [f for f in PRODUCTS.business_fields]
    text = read_csv_text(new.select("seller", *ORDER, "content"), "content", [f.name for f in fields])
    values, problems = zip(*(_typed(f.name, f.dtype) for f in fields))
    lines = text.select("seller", *ORDER, "line", *values, F.coalesce("problem", *problems).alias("problem"))
    store.publish(lines, RAW, f"{name}_lines", tag)
    lines = store.read(RAW, f"{name}_lines")
    receipts = _receipts(lines, ["seller"], None)
    known = store.read(RAW, f"{name}_receipts")
    good = (receipts if known is None else receipts.unionByName(known)).where("outcome = 'loaded'")
    newest = good.groupBy("seller").agg(F.max(F.struct(*ORDER)).alias("newest")).select("newest.file_name")
    held = lines.where("line IS NOT NULL").select("seller", "file_name", *[f.name for f in fields])
    before = store.read(RAW, name)
    held = held if before is None else held.unionByName(before)
    store.publish(held.join(newest, "file_name", "left_semi").select(held.columns), RAW, name, tag, metrics={"rows": F.count(F.lit(1))})
    store.publish(receipts, RAW, f"{name}_receipts", tag, mode="append")
    return _all_receipts(store, name)


def load_roster_files(store: TableStore, files: DataFrame, name: str = "clinic_roster", drop_empty_lines: bool = True) -> DataFrame:
    """Applies new staff files (file_name, extract_date, content) to the stage; returns all receipts.

    The stage keeps one row per employee, that of the newest file that was accepted. A file
    is refused whole if it cannot be read as written, or if a line has no employee_id or one
    that another line has. Clinics' files end in lines without content, which are dropped
    unless ``drop_empty_lines`` is off; they would otherwise count as lines without an id.
    """
    new, tag = _new_files(store, files, name), _next_tag(store, name)
    if new.isEmpty():
        return _all_receipts(store, name)
    key, columns = EMPLOYEES.key, EMPLOYEES.columns
    text = read_csv_text(new.select(*ORDER, "content"), "content", list(columns), drop_empty_lines)
    values = []
    for c in columns:
        value = empty_to_null_sql(quote(c))
        values.append(F.expr(normalize_day_first_sql(value) if c in EMPLOYEES.date_columns else value).alias(c))
    store.publish(text.select(*ORDER, "line", *values, "problem"), RAW, f"{name}_lines", tag)
    lines = store.read(RAW, f"{name}_lines")
    receipts = _receipts(lines, [], key)
    good = lines.join(receipts.where("outcome = 'loaded'").select("file_name"), "file_name", "left_semi").where("line IS NOT NULL")
    stamp = F.concat(F.date_format("extract_date", "yyyy-MM-dd"), F.lit("T00:00:00Z")).cast("timestamp").alias("load_ts")
    good = good.select(*columns, stamp, "file_name")
    before = store.read(STAGE, name)
    both = good if before is None else good.unionByName(before)
    newest = both.groupBy(key).agg(F.max_by(F.struct(*both.columns), F.struct("load_ts", "file_name")).alias("row")).select("row.*")
    store.publish(newest, STAGE, name, tag, metrics={"rows": F.count(F.lit(1))})
    store.publish(receipts, RAW, f"{name}_receipts", tag, mode="append")
    return _all_receipts(store, name)


def _all_receipts(store: TableStore, name: str) -> DataFrame | None:
    return store.read(RAW, f"{name}_receipts")


def seller_catalogue_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every seller's current catalogue lines, with the file they came in."""
    store = store_for(spark, source_dir, "sellers")
    with replay_lock(store, "sellers"):
        load_seller_files(store, read_source(spark, source_dir, "seller_catalogue_file"))
    return store.read(RAW, "seller_catalogue")


def clinic_roster_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clinics' current staff, one row per employee."""
    store = store_for(spark, source_dir, "clinics")
    with replay_lock(store, "clinics"):
        load_roster_files(store, read_source(spark, source_dir, "clinic_roster_file"))
    return store.read(STAGE, "clinic_roster").drop("file_name")
