"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept, as a stored table, and all but the
last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contamination import passage_hits
from strata.llm.overlap import without_near_copies
from strata.llm.packing import pack
from strata.llm.privacy import learn_terms, masked, personal_spans
from strata.llm.quality import fit_quality, with_statistics
from strata.llm.shared import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str, least: float = 0.7) -> DataFrame:
    """Documents that the quality rules accept."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id", "text", "quality")
    return with_statistics(docs, "text").where(model.score(F.col("statistics")) >= least).select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs, "text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    hits = passage_hits(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "item_id", "text")
    return docs.withColumn("_hits", hits(F.col("text"))).where("_hits.n_hit = 0").drop("_hits")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data, and words that disclose it, replaced by their kind."""
    spans = personal_spans(spark, learn_terms(docs, "text", Workspace(spark, "privacy")))
    text = masked(F.col("text"), spans(F.col("text")))
    return docs.withColumn("text", text).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, a row for each piece of a document with its token ids."""
    return pack(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to all documents; each result is stored before the next stage reads it."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
