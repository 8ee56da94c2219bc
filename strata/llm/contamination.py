"""Finds passages of test items in training texts with a distributed positional inverted index.

Every worker indexes the texts that it reads: for each word that occurs in a test item, the
sorted list of its positions. The index thus spreads over the cluster with the texts, and
nothing is shuffled. A phrase is looked up from its rarest word, by that worker's own list
lengths: the word's positions, less its offset in the phrase, are the candidate places, and the
lists of the next rarer words, adjusted alike, are intersected with them until one is empty or
all words have matched. With ``slop`` a word may stand that many places off, which finds
phrases with inserted, dropped or swapped words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import text_chunks, word_hashes

#: Most bytes of test items in one call; they go to every executor.
ITEM_BYTES = 64 << 20
#: Bytes of words: digits, letters and everything beyond ASCII.
WORD = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b > 127 for b in range(256)])

HITS = "struct<n_words: long, n_hit: long, item_ids: array<long>, hits: array<struct<first: long, last: long>>>"


@dataclass
class Phrases:
    """Phrases of test items: their words as numbers into ``terms``, -1 behind the last one."""

    terms: np.ndarray
    words: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str | None]], window: int) -> Phrases:
        found, owner = [], []
        for item, text in items:
            for data, offsets in text_chunks(pa.array([text or ""]), 1 << 40):
                words, _ = word_hashes(data, offsets, WORD)
                for at in range(max(1, len(words) - window + 1) if len(words) else 0):
                    found.append(words[at : at + window])
                    owner.append(item)
        terms = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        phrases = np.full((len(found), window), -1, np.int64)
        for row, words in zip(phrases, found):
            row[: len(words)] = np.searchsorted(terms, words)
        return cls(terms, phrases, np.array(owner, np.int64))


class Index:
    """Positions of the words of ``terms`` in a chunk of texts."""

    def __init__(self, words: np.ndarray, terms: np.ndarray):
        self.n = len(words) + 1
        number = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        at = np.flatnonzero(terms[number] == words)
        self.counts = np.bincount(number[at], minlength=len(terms))
        self.begins = np.concatenate([[0], np.cumsum(self.counts)])
        #: Term and position in one sorted number: a list for each term, one behind the other.
        self.postings = np.append(np.sort(number[at] * self.n + at), np.iinfo(np.int64).max)

    def nearest(self, terms: np.ndarray, places: np.ndarray, slop: int) -> np.ndarray:
        """The first position of each term from ``slop`` before its place to ``slop`` after it, or -1."""
        low = terms * self.n + np.maximum(places - slop, 0)
        found = self.postings[np.searchsorted(self.postings, low)]
        return np.where((places + slop >= 0) & (found <= terms * self.n + np.minimum(places + slop, self.n - 1)), found - terms * self.n, -1)

    def matches(self, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, first and last position of every occurrence."""
        lengths = np.where(phrases.words >= 0, self.counts[phrases.words], np.iinfo(np.int64).max)
        possible = np.flatnonzero(lengths.min(axis=1) > 0)
        rarest = np.argsort(lengths[possible], axis=1, kind="stable")
        term = phrases.words[possible, rarest[:, 0]]
        each = self.counts[term]
        row = np.repeat(np.arange(len(possible)), each)
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        place = self.postings[np.repeat(self.begins[term], each) + within] - term[row] * self.n
        start, first, last = place - rarest[row, 0], place, place.copy()
        for column in range(1, phrases.words.shape[1]):
            offset = rarest[row, column]
            term = phrases.words[possible[row], offset]
            at = np.where(term >= 0, self.nearest(term, start + offset, slop), first)
            keep = at >= 0
            row, start, first, last, at = row[keep], start[keep], first[keep], last[keep], at[keep]
            first, last = np.minimum(first, at), np.maximum(last, at)
        return possible[row], first, last


def find_phrases(texts: pa.Array, phrases: Phrases, slop: int) -> list[tuple]:
    """For every text: its words, those hit, the items with matches, and the runs of hit words."""
    out = []
    for data, offsets in text_chunks(texts):
        words, rows = word_hashes(data, offsets, WORD)
        n_words = np.diff(rows)
        if not len(words) or not len(phrases.items):
            out += [(int(n), 0, [], []) for n in n_words]
            continue
        phrase, first, last = Index(words, phrases.terms).matches(phrases, slop)
        row = np.searchsorted(rows, first, "right") - 1
        whole = last < rows[row + 1]  # not across two texts
        phrase, first, last, row = phrase[whole], first[whole], last[whole], row[whole]
        edges = np.bincount(first, minlength=len(words) + 1) - np.bincount(last + 1, minlength=len(words) + 1)
        hit = np.cumsum(edges)[:-1] > 0
        hits = np.concatenate([[0], np.cumsum(hit)])
        for k, n in enumerate(n_words):
            n_hit = int(hits[rows[k + 1]] - hits[rows[k]])
            if not n_hit:
                out.append((int(n), 0, [], []))
                continue
            turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[rows[k] : rows[k + 1]], [False]]).astype(np.int8)))
            spans = [{"first": int(a), "last": int(b) - 1} for a, b in turns.reshape(-1, 2)]
            out.append((int(n), n_hit, np.unique(phrases.items[phrase[row == k]]).tolist(), spans))
    return out


def passage_hits(items: DataFrame, item_id: str, item_text: str, window: int = 10, slop: int = 0):
    """A function of a text column that finds the passages of ``items`` in it.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; case of ASCII
    letters does not count. A phrase is every run of ``window`` words of an item, or all words of
    a shorter one. The result is a struct: n_words, n_hit (words inside a match), item_ids (of
    items that matched, sorted) and hits (runs of hit words by number). Null and empty texts
    have no words and no hits; items without words or id match nothing, and repeated items
    count once. Raises ValueError if the items exceed 64 MB: pass them in parts.
    """
    items = items.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull())
    size = items.agg(F.sum(F.octet_length(item_text))).head()[0] or 0
    if size > ITEM_BYTES:
        raise ValueError(f"test items hold {size} bytes, more than {ITEM_BYTES}; pass them in parts")
    phrases = Phrases.of([tuple(r) for r in items.select(item_id, item_text).distinct().collect()], window)
    shared = items.sparkSession.sparkContext.broadcast(phrases)

    @F.arrow_udf(HITS)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.int64())), ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])
        for texts in batches:
            found = find_phrases(texts, shared.value, slop)
            yield pa.array([dict(zip(("n_words", "n_hit", "item_ids", "hits"), x)) for x in found], kind)

    def apply(text: Column) -> Column:
        return hits(text)

    return apply


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which."""
    hits = passage_hits(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "item_id", "text")
    found = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", hits(F.col("text")).alias("found"))
    names = F.array_join(F.array_sort(F.transform("found.item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
