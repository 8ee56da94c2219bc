"""Token counts of whole texts by a given tokenizer.

A text is split at white space, where no token of a tokenizer that drops white space can
reach across, so a text of any length is encoded in small pieces. Every worker keeps the
lengths of the pieces that it has met: a piece is encoded once, in a batch filled up to a
number of bytes rather than rows, and only lengths leave the worker.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text in one call of the tokenizer.
BATCH_BYTES = 1 << 18
#: Bytes that a worker's memory of pieces may take before it starts anew.
MEMORY_BYTES = 96 << 20


def tokenizer_source(path: str) -> str:
    """The tokenizer's definition, which goes to the executors with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_batches(pieces: Iterable[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Lists of pieces of about ``most`` characters each, or one longer piece."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@functools.lru_cache(maxsize=2)
def load_tokenizer(source: str):
    """The tokenizer, on one thread: Spark already runs a task for each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceLengths:
    """Numbers of tokens of the pieces that this worker has met."""

    def __init__(self, source: str):
        self.tokenizer = load_tokenizer(source)
        self.known: dict[bytes, int] = {}
        self.size = 0

    def count(self, texts: list[bytes]) -> list[int]:
        split = [text.split() for text in texts]
        if self.size > MEMORY_BYTES:
            self.known, self.size = {}, 0
        new = sorted(set(chain.from_iterable(split)).difference(self.known))
        for batch in byte_batches(piece.decode("utf-8") for piece in new):
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.known.update((piece.encode("utf-8"), len(ids)) for piece, ids in zip(batch, encoded))
            self.size += sum(map(len, batch)) + 120 * len(batch)
        return [sum(map(self.known.__getitem__, pieces)) for pieces in split]


@functools.lru_cache(maxsize=2)
def known_lengths(source: str) -> PieceLengths:
    """The PieceLengths of this worker, which later tasks go on using."""
    return PieceLengths(source)


def count_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer: str) -> DataFrame:
    """Tokens of every text, for tokenizers that drop white space: (``id_col``, n_bytes, n_tokens).

    ``tokenizer`` is the path of a tokenizer definition. No special tokens are added; special
    strings in a text count as the tokenizer reads them. A null or empty text has 0 bytes and
    0 tokens. Every row of ``docs`` gives one row, repeated ids too; other columns are ignored.
    """
    source = tokenizer_source(tokenizer)

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = known_lengths(source)
        for texts in batches:
            counts: list[int] = []
            for at in range(0, len(texts), 512):
                counts += pieces.count(texts[at : at + 512].cast(pa.binary()).to_pylist())
            yield pa.array(counts, pa.int64())

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), lengths(text).alias("n_tokens"))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed a model's context."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
