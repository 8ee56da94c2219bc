"""What each filter of a cleaning chain removes, in every order that the filters could run in.

Filters overlap: what one removes, another would have removed too. The audit therefore
judges every text by every filter once, counts the texts that fail the same filters, and
plays all orders on those counts. With five filters a part of the corpus has at most 32
sets of failures for each label, so the orders cost the same however many texts there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import Workspace

SPACE = "[ \\t-\\r]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: str) -> dict[str, Column]:
    """Failure conditions on a text column: too few words, repetition, capitals, symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": F.col(text).rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Texts by part, failed filters and label: (part, mask, good, toxic, n).

    Bit k of ``mask`` stands for the k-th filter of ABCDE; E fails a text that a smaller id
    holds too. All copies are first counted as failing E, then the one with the smallest id
    is moved over, so that copies meet in an aggregation and never in a join.
    """
    cell = ["part", "mask", "good", "toxic"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"))
    filters = text_filters("text")
    mask = sum(F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values()))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = texts.select("id", "part", mask.alias("mask"), F.unhex(F.md5("text")).alias("digest")).join(known, "id", "left")
    judged = Workspace(docs.sparkSession, "filters").save(judged.fillna(False, ["good", "toxic"]), "judged")
    first = judged.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *cell)).alias("first")).select("first.*")
    repeated = 1 << len(filters)
    moves = F.explode(F.expr(f"map(0, 1L, {repeated}, -1L)")).alias("more", "n")
    counted = judged.groupBy(*cell).agg(F.count("*").alias("n")).withColumn("mask", F.col("mask") + repeated)
    moved = first.select(*cell, moves).withColumn("mask", F.col("mask") + F.col("more")).drop("more")
    return counted.unionByName(moved).groupBy(*cell).agg(F.sum("n").alias("n")).where("n > 0")


def play_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What every step of every order of ``letters`` does to the counted texts, for each part.

    ``cells`` has (part, mask, good, toxic, n). A cell folds over each order, carrying the
    filters that have run, and yields its weighted counts for all steps; a part's cells,
    which are few, are then added up step by step.
    """
    orders = F.array(*[F.array(*[F.lit(letters.index(c)) for c in order]) for order in permutations(letters)])
    fields = ", ".join(f"{name}: bigint" for name in COUNTS)
    step = """named_struct(
        'kept', if(mask & (past.ran | shiftleft(1, f)) = 0, n, 0L),
        'removed', if(mask & past.ran = 0 AND mask & shiftleft(1, f) <> 0, n, 0L),
        'redundant', if(mask & past.ran <> 0 AND mask & shiftleft(1, f) <> 0, n, 0L),
        'unique_fails', if(mask = shiftleft(1, f), n, 0L),
        'good_lost', if(good AND mask & past.ran = 0 AND mask & shiftleft(1, f) <> 0, n, 0L),
        'toxic_lost', if(toxic AND mask & past.ran = 0 AND mask & shiftleft(1, f) <> 0, n, 0L))"""
    played = F.expr(f"""flatten(transform(orders, o -> aggregate(o,
        named_struct('ran', 0, 'steps', CAST(array() AS array<struct<{fields}>>)),
        (past, f) -> named_struct('ran', past.ran | shiftleft(1, f), 'steps', concat(past.steps, array({step}))),
        past -> past.steps)))""")
    added = ", ".join(f"'{name}', a.{name} + b.{name}" for name in COUNTS)
    summed = F.expr(f"aggregate(slice(cells, 2, size(cells)), cells[0], (x, y) -> zip_with(x, y, (a, b) -> named_struct({added})))")
    steps = cells.withColumn("orders", orders).select("part", played.alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("cells"))
    rows = steps.select("part", F.posexplode(summed).alias("at", "counts"))
    names = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    size = len(letters)
    rows = rows.select(
        "part", names[F.floor(F.col("at") / size).cast("int")].alias("filter_order"), (F.col("at") % size + 1).cast("int").alias("step"), "counts.*"
    )
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(own))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Counts for every value of ``part_col``, order of the five filters and step.

    A null text counts as empty, a null part as the empty string, a document without a label
    as neither good nor toxic. Of equal texts the one with the smallest id passes E; null
    ids come last. Several labels of one id count if any of them does. Other columns are
    ignored, and an empty table gives no rows.
    """
    return play_orders(failure_counts(docs, labels, id_col, text_col, part_col), "ABCDE")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The filter audit of all documents by language: texts kept, removed and failed again at each step of 120 orders."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return audit_filters(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id", "text", "lang")
