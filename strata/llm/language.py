"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

Subwords are the runs of three and four bytes of the lower-cased text, spaces included, hashed
into a fixed number of buckets. The model is trained by stochastic gradient descent in numpy on
a bounded sample of labelled texts. Both layers being linear, the trained model is folded into
one score for each bucket and language, and a text's scores are the average over its subwords.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import remainder, sample_each, text_chunks

#: Buckets of hashed subwords, and length of their embeddings.
BUCKETS, WIDTH = 1 << 15, 16
#: Labelled texts that a model is trained on at most.
TRAINING_ROWS = 4000
UNKNOWN = "und"


def subwords(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the run of ``size`` bytes that starts at each byte."""
    code = np.zeros(max(0, len(data) - size + 1), np.uint32)
    for k in range(size):
        code = (code ^ data[k : len(code) + k]) * np.uint32(0x01000193)
    return (code ^ (code >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def averages(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The mean row of ``table`` over the subwords of each text; zeros for texts of under three bytes."""
    out = []
    for data, offsets in text_chunks(pc.utf8_lower(texts)):
        total, number = np.zeros((len(offsets), table.shape[1])), np.zeros(len(offsets))
        for size in (3, 4):
            rows = table[subwords(data, size)]
            for end in offsets[1:-1]:
                rows[max(0, end - size + 1) : end] = 0  # not across two texts
            begins = offsets[:-1][offsets[:-1] < len(rows)]
            if len(rows):
                sums = np.add.reduceat(rows, begins, axis=0, dtype=float)
                sums[np.diff(np.append(begins, len(rows))) == 0] = 0
                total[: len(begins)] += sums
            number[:-1] += np.maximum(np.diff(offsets) - size + 1, 0)
        out.append((total / np.maximum(number, 1)[:, None])[:-1])
    return np.concatenate(out) if out else np.zeros((0, table.shape[1]))


def bucket_shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets and their shares of its subwords."""
    for text in pc.utf8_lower(texts.fill_null("")):
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        buckets, counts = np.unique(np.concatenate([subwords(data, 3), subwords(data, 4)]), return_counts=True)
        yield buckets.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Scores of each bucket for each language, with what calibration found."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = self.sharpness * (means + self.bias)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 6, rate: float = 0.5) -> LanguageModel:
    """Trains on four fifths of the texts and calibrates on the others.

    Calibration picks the sharpness of the softmax with the least log loss, and the lowest
    score from which on 99 % of the predictions are right: less certain ones are rejected.
    """
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    random = np.random.default_rng(0)
    embeddings, weights, bias = random.normal(0, 0.1, (BUCKETS, WIDTH)), random.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    order = random.permutation(len(texts))
    held, learn = (order[: len(order) // 5], order[len(order) // 5 :]) if len(order) >= 50 else (order, order)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(learn):
            buckets, shares = texts[k]
            mean = shares @ embeddings[buckets]
            odds = np.exp((logits := mean @ weights + bias) - logits.max())
            error = odds / odds.sum()
            error[target[k]] -= 1
            change = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            embeddings[buckets] -= step * 20 * shares[:, None] * change
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)
    means = np.array([shares @ model.table[buckets] for buckets, shares in texts])[held]
    losses = {}
    for model.sharpness in np.geomspace(0.25, 8, 16):
        losses[model.sharpness] = -np.log(np.maximum(model.probabilities(means)[np.arange(len(held)), target[held]], 1e-9)).mean()
    model.sharpness = min(losses, key=losses.get)
    found = model.probabilities(means)
    ranked = np.argsort(-found.max(axis=1))
    right = np.cumsum(found.argmax(axis=1)[ranked] == target[held][ranked]) / np.arange(1, len(held) + 1)
    sure = np.flatnonzero(right >= 0.99)
    model.least_score = float(found.max(axis=1)[ranked][sure[-1]]) if len(sure) else 1.0
    return model


def fit_language_model(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Trains on about ``rows`` labelled texts at most, chosen by a hash of the id; whole texts count.
    A rare language gives all its texts before a common one gives more.

    Rows without a text or label are left out. Raises ValueError if none remain.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(id_col, F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a.tobytes(), b.tobytes()) for a, b in bucket_shares(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.binary()), batch.column(1)], ["buckets", "shares", "lang"])

    chosen = sample_each(known, id_col, "lang", rows).select("text", "lang").mapInArrow(features, "buckets binary, shares binary, lang string")
    got = sorted(map(tuple, chosen.collect()))  # at most ``rows`` texts of at most BUCKETS shares
    if not got:
        raise ValueError("no labelled texts to learn languages from")
    return train([(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b, _ in got], [x[2] for x in got])


def language_of(spark: SparkSession, model: LanguageModel):
    """A function of a text column: a struct of lang, score (its probability) and accepted.

    ``lang`` is a learned language, or ``und`` with score 0 for a null text or one without any
    letter. ``accepted`` is false where the score is too low to be relied on.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for texts in batches:
            found = m.probabilities(averages(texts, m.table)) if len(texts) else np.zeros((0, len(m.languages)))
            letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            best, score = found.argmax(axis=1), found.max(axis=1, initial=0)
            yield pa.StructArray.from_arrays(
                [
                    pc.if_else(letters, pa.array(np.array(m.languages, object)[best], pa.string()), UNKNOWN),
                    pc.if_else(letters, pa.array(score), 0.0),
                    pc.and_(letters, pa.array(score >= m.least_score)),
                ],
                ["lang", "score", "accepted"],
            )

    def apply(text: Column) -> Column:
        return predict(text)

    return apply


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = remainder("doc_id", 3) == 1
    model = fit_language_model(docs.where(~held), "doc_id", "text", "lang")
    found = docs.select("doc_id", held.alias("held_out"), language_of(spark, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
