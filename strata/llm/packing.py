"""Harmonic packing of tokenized documents into training sequences.

A sequence of capacity C that holds pieces of one size class, C // k tokens, takes exactly k
of them. Documents are cut so that every piece has such a size: whole sequences first, then
the largest class that the rest still fills, and so on, which takes about three cuts. The
place of a piece then follows from its class and its number within the class alone: workers
number their pieces independently, one small table of counts tells each where its numbers
begin, and no token moves between machines. Only the last, incomplete sequence of each class
(a bounded number of pieces, however large the corpus) is packed first-fit by size.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import Workspace, small
from strata.llm.tokens import MEMORY_BYTES, byte_batches, load_tokenizer, tokenizer_source

#: Unicode white space, as the tokenizer's own split pattern knows it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word after it: a byte-level tokenizer never joins tokens across the end of a word,
#: nor from letters or digits to a symbol, so a word is one unit whatever stands behind it.
UNIT = re.compile(rf"[{WHITE}]*(?:[0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af]++(?=[!-&(-/:-@\[-`{{-~])|[^{WHITE}]+)|[{WHITE}]+")
#: Characters of new words that are encoded as one text, which costs less than a text for each.
JOINED = 1 << 14

PIECES = "doc_id long, start long, length long, doc_tokens long, {content}, part int, number long"


class UnitIds:
    """Token ids, as little-endian unsigned 32-bit numbers, of the units that this worker has met.

    When half the memory is full, its units become the earlier ones, of which those that occur
    again are taken over and the others, mostly words met once, are forgotten.
    """

    def __init__(self, source: str):
        self.tokenizer = load_tokenizer(source)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.size = 0
        names = self.tokenizer.get_vocab()  # a character for each byte, but for added tokens
        added = {k: len(token.content.encode()) for k, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.widths = np.zeros(max(names.values(), default=0) + 1, np.int64)
        for name, k in names.items():
            self.widths[k] = added.get(k, len(name))

    def keep(self, unit: str, ids: bytes) -> None:
        self.known[unit] = ids
        self.size += len(unit) + len(ids) + 180

    def learn(self, units: set[str]) -> None:
        """Encodes new units: words with white space before them as one text, which is cut by the bytes of its tokens."""
        words = [unit for unit in units if unit[0] == " " and not unit[-1].isspace()]
        for batch in byte_batches(words, JOINED):
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(batch)], add_special_tokens=False)[0].ids, "<u4")
            reached, ends = np.cumsum(self.widths[ids]), np.cumsum([len(unit.encode()) for unit in batch])
            if np.isin(ends, reached).all():  # else the tokenizer changes texts, and each unit is encoded alone
                cuts = [0, *(4 * np.searchsorted(reached, ends, "right")).tolist()]
                joined = ids.tobytes()
                for unit, start, end in zip(batch, cuts, cuts[1:]):
                    self.keep(unit, joined[start:end])
        for batch in byte_batches(units.difference(self.known)):
            for unit, found in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                self.keep(unit, np.array(found.ids, "<u4").tobytes())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [UNIT.findall(text or "") for text in texts]
        if self.size > MEMORY_BYTES // 2:
            self.earlier, self.known, self.size = self.known, {}, 0
        missing = set().union(*split).difference(self.known)
        again = missing.intersection(self.earlier)
        for unit in again:
            self.keep(unit, self.earlier[unit])
        self.learn(missing - again)
        return [b"".join(map(self.known.__getitem__, units)) for units in split]


@functools.lru_cache(maxsize=2)
def known_units(source: str) -> UnitIds:
    """The UnitIds of this worker, which later tasks go on using."""
    return UnitIds(source)


@functools.lru_cache(maxsize=None)
def harmonic_cuts(tokens: int, capacity: int) -> tuple[int, ...]:
    """Sizes, each a whole fraction of the capacity rounded down, that add up to ``tokens`` < ``capacity``."""
    cuts = []
    while tokens:
        cuts.append(capacity // (capacity // (tokens + 1) + 1))  # the largest class that the rest fills
        tokens -= cuts[-1]
    return tuple(cuts)


def tokenized_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, capacity: int, checksums: bool) -> DataFrame:
    """Documents as pieces of harmonic sizes with their ids; ``number`` counts a task's pieces of each size."""
    name, kind, content = ("ids_crc32", pa.int64(), zlib.crc32) if checksums else ("ids", pa.binary(), bytes)
    source = tokenizer_source(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, seen, part = known_units(source), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out = []
                for key, ids in zip(rows.column(0).to_pylist(), units.encode(rows.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    sizes = [capacity] * (n // capacity) + list(harmonic_cuts(n % capacity, capacity))
                    for start, size in zip(accumulate([0, *sizes]), sizes):
                        out.append((key, start, size, n, content(ids[4 * start : 4 * (start + size)]), part, seen[size]))
                        seen[size] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), kind, pa.int32(), pa.int64()))],
                    ["doc_id", "start", "length", "doc_tokens", name, "part", "number"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES.format(content=f"{name} {'long' if checksums else 'binary'}"))


def place_rest(totals: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """(size, number within the size, sequence, offset) of the pieces that fill no sequence of their own class.

    Fewer than ``capacity // size`` of each size are left; first-fit from the largest size on.
    """
    first = sum(n // (capacity // size) for size, n in totals.items())
    free: list[int] = []
    placed = []
    for size in sorted(totals, reverse=True):
        per, n = capacity // size, totals[size]
        for number in range(n // per * per, n):
            k = next((k for k, room in enumerate(free) if room >= size), len(free))
            if k == len(free):
                free.append(capacity)
            placed.append((size, number, first + k, capacity - free[k]))
            free[k] -= size
    return placed


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int = 0, capacity: int = 1024, checksums: bool = False) -> DataFrame:
    """Packs every text, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Gives a row for each piece: doc_id, start (tokens of its document before it), length,
    doc_tokens, ids (little-endian unsigned 32-bit numbers), sequence_id and offset (place in the
    sequence). With ``checksums`` the CRC-32 of the ids, ids_crc32, takes their place. Sequences are numbered from 0 and have no gaps inside. A null or empty text is
    ``end_id`` alone. Rows with the same id are documents of their own; other columns are
    ignored. No documents give no rows.
    """
    spark = docs.sparkSession
    pieces = Workspace(spark, "packing").save(tokenized_pieces(docs, id_col, text_col, tokenizer, end_id, capacity, checksums), "pieces")
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = Workspace(spark, "packing-counts").save(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "begins")
    totals = {r[0]: r[1] for r in begins.groupBy("length").agg(F.sum("count")).collect()}  # a row for each size class

    sizes = sorted(totals, reverse=True)
    full = [totals[size] // (capacity // size) for size in sizes]
    classes = spark.createDataFrame(list(zip(sizes, accumulate([0, *full]), full)), "length long, first long, full long")
    rest = spark.createDataFrame(place_rest(totals, capacity), "length long, rank long, rest_id long, rest_offset long")
    rank, per = F.col("rank"), F.floor(F.lit(capacity) / F.col("length"))
    return (
        pieces.join(small(begins.drop("count"), begins.count(), 20), ["length", "part"])
        .withColumn("rank", F.col("number") + F.col("before"))
        .join(F.broadcast(classes), "length")
        .join(F.broadcast(rest), ["length", "rank"], "left")
        .select(
            "doc_id", "start", "length", "ids_crc32" if checksums else "ids", "doc_tokens",
            F.coalesce("rest_id", F.col("first") + F.floor(rank / per)).alias("sequence_id"),
            F.coalesce("rest_offset", rank % per * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), checksums=True)
