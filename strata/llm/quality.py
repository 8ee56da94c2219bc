"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are fitted to labelled texts. Every path from a root to a node is a rule, a
conjunction of bounds on statistics such as the share of repeated words. A logistic regression
with an L1 penalty then gives most rules no weight at all. The few that remain are one constant of
a Spark column expression, so scoring needs no Python and its query plan is small.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import Workspace, remainder, sample, small

#: Labelled texts that a model is trained on at most.
TRAINING_ROWS = 12000
STATISTICS = (
    "log_words", "distinct_words", "distinct_lines", "word_length", "symbols", "capitals", "digits", "inner_symbols", "repeated_neighbours",
)
#: (statistic, whether it exceeds the bound or not, bound)
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> Column:
    """The ``STATISTICS`` of a text as an array of doubles; those of a text without words are 0."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(F.translate(text, "\n\t\r", "   ")), " +")
    n, size = F.size(words), F.greatest(F.length(text), F.lit(1))
    without = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / size
    lines = F.split(text, "\n")
    found = dict(
        log_words=F.log1p(n.cast("double")),
        distinct_words=F.size(F.array_distinct(words)) / F.sqrt(n),
        distinct_lines=F.size(F.array_distinct(lines)) / F.size(lines),
        word_length=F.length(text) / n,
        symbols=without(r"[^\p{L}\p{N}\s]+"),
        capitals=without(r"\p{Lu}+"),
        digits=without(r"[0-9]+"),
        inner_symbols=without(r"[^\p{L}\p{N}\s,.]+"),
        repeated_neighbours=without(r"(?<!\S)(\S+)(?= \1(?!\S))"),
    )
    return F.array(*(found[name] for name in STATISTICS))


def with_statistics(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with a column ``statistics``; as a generated row it is computed once, however many rules use it."""
    return df.select("*", F.explode(F.array(text_statistics(F.col(text_col)))).alias("statistics"))


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """The rules of a fitted tree ensemble, from its printed form: the conditions on the way to each node."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.strip().startswith("Tree"):
            path = []
        elif found := re.match(r"(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (STATISTICS[int(found[3])], found[4] == ">", float(found[5])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


@dataclass
class QualityModel:
    """Rules with their weights, and the score of a text that meets none."""

    bias: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self, statistics: Column) -> Column:
        """The probability of good quality, from an array of statistics."""
        add = lambda total, rule: total + F.when(holds(rule, statistics), rule["weight"]).otherwise(0.0)
        return 1 / (1 + F.exp(-F.aggregate(constant(self.rules), F.lit(self.bias), add)))


def constant(rules: list[tuple[tuple[Condition, ...], float]]) -> Column:
    """Rules and their weights as one value. As an expression for each, they would fill the memory that plans and compiles them."""
    found = [
        {"weight": weight, "conditions": [{"at": STATISTICS.index(name), "above": above, "bound": bound} for name, above, bound in rule]}
        for rule, weight in rules
    ]
    kind = "array<struct<weight: double, conditions: array<struct<at: int, above: boolean, bound: double>>>>"
    return F.from_json(F.lit(json.dumps(found)), kind)


def holds(rule: Column, statistics: Column) -> Column:
    """Whether the statistics meet every condition of a rule of ``constant``."""
    return F.forall(rule["conditions"], lambda c: (statistics[c["at"]] > c["bound"]) == c["above"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learns from about ``rows`` labelled texts at most; rows without a label are left out.

    If the texts found have one label only, every text gets that label's share, smoothed.
    """
    chosen = sample(labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("label")), id_col, rows)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(small(chosen, rows, 16), id_col)
    workspace = Workspace(docs.sparkSession, "quality")
    columns = [F.col("statistics")[k].alias(name) for k, name in enumerate(STATISTICS)]
    known = workspace.save(with_statistics(texts, "text").select("label", *columns).coalesce(4), "statistics")
    known = known.select("label", F.array(*STATISTICS).alias("statistics"))
    n, good = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).head()
    share = (good + 1) / (n + 2)
    if good in (0, n):
        return QualityModel(math.log(share / (1 - share)), [])

    features = known.select("label", array_to_vector("statistics").alias("features"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, maxBins=64, subsamplingRate=0.7, seed=1, minInstancesPerNode=max(2, n // 1000)).fit(features)
    rules = sorted(tree_rules(trees.toDebugString))
    met = F.transform(constant([(rule, 0.0) for rule in rules]), lambda rule: holds(rule, F.col("statistics")).cast("double"))
    table = known.select("label", array_to_vector(met).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.001, standardization=False, maxIter=60).fit(table)
    weights = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return QualityModel(float(lasso.intercept), weights)


def good_documents(spark: SparkSession, sf_dir: str, least: float = 0.7) -> DataFrame:
    """The quality of every document, by rules learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = remainder("doc_id", 4) == 2
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held), "doc_id", "text", "quality")
    known = with_statistics(docs.select("doc_id", "text", held.alias("held_out")), "text")
    scored = known.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
