"""Learning the source quality label of order lines.

Every order line gets numeric features describing what usually makes a source
flag a line: missing-value tokens and NULLs, a total that disagrees with
quantity times price, over-precise money, untidy status text, and copies of the
line or its key within the same file. Lines whose ``dq_flag`` reads (after
trimming and lower-casing) as valid, invalid or duplicate train a multinomial
logistic regression; the other lines are scored. Training and scoring are
Spark ML stages, distributed over the lines; the holdout is chosen by a hash of
the line, so it is the same on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.missing import MISSING_TOKENS
from strata.plans.entities import ACCEPTED_DQ_FLAGS, ORDERS
from strata.sources.extracts import DAY, read_source

TEXT_COLUMNS = [f.name for f in ORDERS.business_fields]
NUMERIC_FEATURES = [
    "missing_values",
    "token_values",
    "amount_gap",
    "amount_unreadable",
    "money_precision",
    "untidy_status",
    "line_copies",
    "key_lines",
    "late_days",
]


def order_line_features(lines: DataFrame) -> DataFrame:
    """Order lines with their label (or NULL) and numeric features, without their other columns.

    Only lines and keys that are repeated are joined back, so the joins move few and narrow rows.
    """
    tokens = list(MISSING_TOKENS)
    missing = sum(F.when(F.col(c).isNull() | (F.col(c) == ""), 1).otherwise(0) for c in TEXT_COLUMNS)
    token_count = sum(F.when(F.col(c).isin(*tokens), 1).otherwise(0) for c in TEXT_COLUMNS)
    qty = F.col("quantity").try_cast("double")
    price = F.col("unit_price").try_cast("double")
    total = F.col("total_amount").try_cast("double")
    expected = qty * price
    gap = F.when(expected > 0, F.abs(total - expected) / expected)
    decimals = F.greatest(
        F.length(F.regexp_extract("unit_price", r"\.([0-9]*)$", 1)),
        F.length(F.regexp_extract("total_amount", r"\.([0-9]*)$", 1)),
    )
    status = F.col("order_status")
    untidy = F.when(status.isNotNull() & (status != F.upper(F.trim(status))), 1.0).otherwise(0.0)
    label = F.lower(F.trim("dq_flag"))
    ordered = F.col("order_date").try_cast("timestamp_ntz")
    base = lines.select(
        "order_id", DAY, "order_date", "total_amount", "dq_flag",
        # A line's identity: JSON keeps NULL apart from any text, so equal hashes mean equal lines.
        F.unhex(F.sha2(F.to_json(F.struct(*lines.columns)), 256)).alias("line_id"),
        F.when(label.isin(*ACCEPTED_DQ_FLAGS), label).alias("label_text"),
        missing.cast("double").alias("missing_values"),
        token_count.cast("double").alias("token_values"),
        F.coalesce(F.least(gap, F.lit(10.0)), F.lit(0.0)).alias("amount_gap"),
        F.when(gap.isNull(), 1.0).otherwise(0.0).alias("amount_unreadable"),
        F.coalesce(decimals, F.lit(0)).cast("double").alias("money_precision"),
        untidy.alias("untidy_status"),
        F.coalesce(F.datediff(F.col(DAY), F.to_date(ordered)), F.lit(0)).cast("double").alias("late_days"),
        F.coalesce("source_system", F.lit("(none)")).alias("source"),
        F.coalesce("payment_method", F.lit("(none)")).alias("payment"),
    )
    copies = base.groupBy("line_id").agg(F.count(F.lit(1)).cast("double").alias("line_copies")).where("line_copies > 1")
    key_lines = base.where(F.col("order_id").isNotNull()).groupBy(DAY, "order_id").agg(
        F.count(F.lit(1)).cast("double").alias("key_lines")
    ).where("key_lines > 1")
    out = base.join(copies, "line_id", "left").join(key_lines, [DAY, "order_id"], "left").drop("line_id")
    once = F.when(F.col("order_id").isNull(), 0.0).otherwise(1.0)
    return out.withColumns({"line_copies": F.coalesce("line_copies", F.lit(1.0)), "key_lines": F.coalesce("key_lines", once)})


def _pipeline() -> Pipeline:
    source_ix = StringIndexer(inputCol="source", outputCol="source_ix", handleInvalid="keep")
    payment_ix = StringIndexer(inputCol="payment", outputCol="payment_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["source_ix", "payment_ix"], outputCols=["source_vec", "payment_vec"])
    assemble = VectorAssembler(
        inputCols=NUMERIC_FEATURES + ["source_vec", "payment_vec"], outputCol="features", handleInvalid="keep"
    )
    label_ix = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01)
    return Pipeline(stages=[source_ix, payment_ix, onehot, assemble, label_ix, lr])


def holdout_flag() -> F.Column:
    """Every fifth line by a hash of its identity is held out from training."""
    return F.pmod(F.xxhash64("order_id", DAY, "order_date", "total_amount"), F.lit(5)) == 0


def train_dq_flag_model(features: DataFrame) -> PipelineModel:
    labelled = features.where(F.col("label_text").isNotNull() & ~holdout_flag())
    return _pipeline().fit(labelled)


def _predicted_text(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[4].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_flag", labels=labels).transform(scored)


def holdout_accuracy(spark: SparkSession, source_dir: str) -> tuple[float, float]:
    """(model accuracy, majority-label accuracy) on the held-out labelled lines."""
    features = order_line_features(read_source(spark, source_dir, ORDERS.source)).cache()
    model = train_dq_flag_model(features)
    held = features.where(F.col("label_text").isNotNull() & holdout_flag())
    scored = _predicted_text(model, model.transform(held.withColumn("label_text", F.col("label_text"))))
    row = scored.agg(
        F.avg((F.col("predicted_flag") == F.col("label_text")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = (
        features.where(F.col("label_text").isNotNull() & ~holdout_flag())
        .groupBy("label_text").count().orderBy(F.col("count").desc()).first()["label_text"]
    )
    base = held.agg(F.avg((F.col("label_text") == F.lit(majority)).cast("double")).alias("b")).first()["b"]
    features.unpersist()
    return float(row["acc"] or 0.0), float(base or 0.0)


def dq_flag_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without a usable label, scored with the predicted label and its probability."""
    features = order_line_features(read_source(spark, source_dir, ORDERS.source)).cache()
    model = train_dq_flag_model(features)
    # The label indexer needs a known value; unlabelled lines are only scored.
    unlabelled = features.where(F.col("label_text").isNull()).withColumn("label_text", F.lit("valid"))
    scored = _predicted_text(model, model.transform(unlabelled))
    return scored.select(
        "order_id",
        DAY,
        "dq_flag",
        "predicted_flag",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
