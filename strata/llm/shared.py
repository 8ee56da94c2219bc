"""Helpers of the text operators: intermediate tables, size-checked joins, text buffers as arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import checkpoint_dir

#: Largest table, in bytes of its columns, that an operator sends whole to every executor.
BROADCAST_BYTES = 32 << 20
#: Bytes of text that numpy code works on at a time.
CHUNK_BYTES = 2 << 20


class Workspace:
    """Parquet tables of one operator call, in the folder that all executors share.

    A table that is written and read again is computed once, cuts the lineage and
    survives the loss of executors. ``drop`` removes a table that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, operator: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{operator}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", codec).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """``df`` with a broadcast hint if ``rows`` of ``row_bytes`` are few bytes; a shuffled join otherwise."""
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def remainder(column: str, parts: int) -> Column:
    """CRC-32 of an id's text modulo ``parts``: the fold of a row, alike in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df`` at most, the same ones in every run, chosen by a hash of ``key``."""
    share = min(1.0, limit / max(1, df.count()))
    return df if share == 1.0 else df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def sample_each(df: DataFrame, key: str, group: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df`` at most, as evenly from the few values of ``group`` as their rows allow."""
    sizes = sorted((n, value) for value, n in df.groupBy(group).count().collect())
    shares = []
    for k, (n, value) in enumerate(sizes):
        part = min(n, limit / (len(sizes) - k))
        limit -= part
        shares += F.lit(value), F.lit(int(part / n * (1 << 30)))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.create_map(*shares)[F.col(group)]) if shares else df


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row offsets of runs of rows, each about ``most`` bytes or one row; null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles the bits of unsigned 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 256), 0x5851F42D4C957F2D, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of a chunk, and the number of the first word of every row and of the end.

    A word is a longest run, within a row, of bytes that ``inside`` (256 booleans) holds;
    With ``fold`` A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = inside[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = word[rows]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = np.where((data >= 65) & (data <= 90), data | 32, data) if fold else data
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[~word] = 0
    codes = _BYTE_CODES[lower] * _power_table(int(place.max()) + 1)[place]
    codes[~word] = 0
    return mix(np.add.reduceat(codes, starts)), np.searchsorted(starts, offsets)
