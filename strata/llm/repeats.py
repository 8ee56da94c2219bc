"""Removes passages that stand earlier in the corpus, word by word.

Texts are recompressed: rounds replace runs of one symbol, then pairs of symbols, by new
symbols whose names follow from their content alone, so equal passages get equal symbols
wherever they stand, but for the few at their ends. The names are hashes and thus the same
in all tasks. They serve twice:

* Small symbols (about three words) tell which windows can occur twice at all. Every window
  picks one of the symbols that its own words fix, so equal windows pick equal symbols; where
  a window's symbol occurs once, so does the window.
* Large symbols reveal long repeats at once: where one occurs in an earlier document, all
  its words are repeated there.

What is left, the windows at the ends of long repeats and the first copies, is compared by
128-bit codes of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import Workspace, mix, text_chunks, word_hashes

#: Rounds after which symbols are small enough to lie in every window.
SMALL = 5
#: Rounds after which the symbols found count as long repeats: about 35, 150 and 600 words.
LARGE = (13, 18, 23)
INSIDE = np.ones(256, bool)
INSIDE[[32, *range(9, 14)]] = False
DOC = ["doc", "code"]
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Symbols:
    """The symbols of some texts after a round, as arrays over places of words.

    A symbol stands for the words from ``at`` to ``end`` and is fixed by those from ``low`` to ``high``.
    """

    name: np.ndarray
    at: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray  # whether a text starts with it

    def joined(self, joins: np.ndarray, needs_left: np.ndarray, needs_right: np.ndarray, times: bool) -> Symbols:
        """Symbols after each one i with ``joins[i]`` was joined to the next.

        A border that was decided by looking at the neighbour too depends on the neighbour's
        words. At the edge of a text it depends on there being none, so no window fixes it.
        """
        head = np.flatnonzero(np.append(True, ~joins))
        tail = np.append(head[1:], len(self.name)) - 1
        more = self.name[tail] if not times else (tail - head).astype(np.uint64)
        name = np.where(tail > head, mix(self.name[head] * np.uint64(5) + mix(more + _ODD)), self.name[head])
        before = np.where(self.first[head], self.at[head] - 1, self.low[head - 1])
        after = np.where(np.append(self.first, True)[tail + 1], self.end[tail] + 1, np.append(self.high, 0)[tail + 1])
        low = np.where(needs_left[head], before, self.low[head])
        high = np.where(needs_right[tail], after, self.high[tail])
        return Symbols(name, self.at[head], self.end[tail], low, high, self.first[head])


def recompress(words: np.ndarray, first: np.ndarray) -> Iterator[Symbols]:
    """The symbols of texts after each round; ``first`` marks the first word of each text."""
    place = np.arange(len(words))
    now = Symbols(mix(words), place, place + 1, place, place + 1, first)
    always = np.ones(len(words), bool)
    for k in range(max(LARGE) + 1):
        together = ~now.first[1:]
        if k in (0, SMALL):
            every = always[: len(now.name)]
            now = now.joined(together & (now.name[1:] == now.name[:-1]), every, every, True)
        else:
            opens = (mix(now.name + np.uint64(k)) >> np.uint64(40)) & np.uint64(1) == 0
            now = now.joined(together & opens[:-1] & ~opens[1:], ~opens, opens, False)
        yield now


def window_symbols(small: Symbols, starts: np.ndarray, width: int) -> np.ndarray:
    """The symbol that each window picks: the least by code of those its words fix, or -1."""
    begin, stop = np.searchsorted(small.low, starts), np.searchsorted(small.high, starts + width, "right")
    rank = mix(small.name + _ODD)
    found = np.full(len(starts), -1)
    known = np.flatnonzero(stop > begin)
    level = np.frexp((stop - begin)[known])[1] - 1
    least, size = np.arange(len(rank)), 1
    for k in range(int(level.max(initial=-1)) + 1):
        here = known[level == k]
        a, b = least[begin[here]], least[stop[here] - size]
        found[here] = np.where(rank[b] < rank[a], b, a)
        later = least[np.minimum(np.arange(len(rank)) + size, len(rank) - 1)]
        least, size = np.where(rank[later] < rank[least], later, least), size * 2
    return found


def window_codes(words: np.ndarray, starts: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A 64-bit code of the ``width`` words from each start, joined from codes of 1, 2, 4, ... words."""
    code, size = mix(words + np.uint64(seed)), 1
    out, at, left = np.zeros(len(starts), np.uint64), starts, width
    while left:
        if left & size:
            out, at, left = mix(out * np.uint64(3) + code[at]), at + size, left - size
        code, size = mix(code[:-size] * np.uint64(5) + code[size:]) if len(code) > size else code[:0], size * 2
    return out


@dataclass
class Chunk:
    """The words of a run of texts: their codes, the first word of each text, the starts of whole windows."""

    rows: slice
    words: np.ndarray
    begins: np.ndarray
    starts: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins))

    def small(self) -> Symbols:
        for k, symbols in enumerate(self.rounds()):
            if k == SMALL - 1:
                return symbols

    def rounds(self) -> Iterator[Symbols]:
        first = np.zeros(len(self.words) + 1, bool)
        first[self.begins[:-1]] = True
        return recompress(self.words, first[:-1])


def chunks(texts: pa.Array, width: int) -> Iterator[Chunk]:
    row = 0
    for data, offsets in text_chunks(texts):
        words, begins = word_hashes(data, offsets, INSIDE, fold=False)
        rows, row = slice(row, row + len(offsets) - 1), row + len(offsets) - 1
        whole = np.arange(len(words)) + width <= np.repeat(begins[1:], np.diff(begins))
        yield Chunk(rows, words, begins, np.flatnonzero(whole))


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def _symbol_rows(width: int):
    """Maps texts to the symbols that their windows pick (size 0) and to large symbols (their words)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column("text"), width):
                if not len(c.starts):
                    continue
                text_of, total = c.text_of, np.append(np.uint64(0), np.cumsum(mix(c.words + _ODD)))
                for k, now in enumerate(c.rounds()):
                    if k == SMALL - 1:
                        picked = np.unique(window_symbols(now, c.starts, width))
                        picked = picked[picked >= 0]
                        name = mix(now.name[picked] + total[now.high[picked]] - total[now.low[picked]])
                        parts = [(name, np.zeros(len(picked), np.uint64), now.at[picked], np.zeros(len(picked), np.int64))]
                    elif k in LARGE:
                        big = np.flatnonzero(now.end - now.at >= width)
                        parts.append((now.name[big], total[now.end[big]] - total[now.at[big]], now.at[big], (now.end - now.at)[big]))
                name, check, at, size = map(np.concatenate, zip(*parts))
                row = text_of[at]
                ids = [batch.column(c_).slice(c.rows.start).take(pa.array(row)) for c_ in DOC]
                yield pa.RecordBatch.from_arrays(
                    [_signed(name), _signed(check), *ids, pa.array((at - c.begins[row]).astype(np.int32)), pa.array(size.astype(np.int32))],
                    ["name", "check", *DOC, "at", "size"],
                )

    return rows


def _marks(batch: pa.RecordBatch, rows: slice, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and sizes of the marks of some texts, counted in words from the first of them."""
    lists = batch.column("marks").slice(rows.start, rows.stop - rows.start)
    counts = np.asarray(lists.value_lengths().fill_null(0))
    flat = lists.flatten()
    at = np.asarray(flat.field("at")).astype(np.int64) + np.repeat(begins[:-1], counts)
    return at, np.asarray(flat.field("size")).astype(np.int64)


def _covered(n: int, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in one of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _again(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which windows stand earlier in the same text, among windows given in order."""
    order = np.lexsort((b, a, text))
    same = (text[order][1:] == text[order][:-1]) & (a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])
    again = np.zeros(len(a), bool)
    again[order[1:]] = same
    return again


def _spans(starts: np.ndarray, text_of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The spans of words that windows from successive starts cover together."""
    head = np.flatnonzero(np.append(True, (np.diff(starts) > 1) | (np.diff(text_of[starts]) > 0))[: len(starts)])
    tail = np.append(head[1:], len(starts))[: len(head)] - 1
    return starts[head], starts[tail] - starts[head] + width


def _window_rows(width: int):
    """Maps texts with marks to the windows that only a comparison can decide (size 0) and to repeats within a text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column("text"), width):
                if not len(c.starts):
                    continue
                at, size = _marks(batch, c.rows, c.begins)
                shared, small = np.zeros(len(c.words) + 1, bool), c.small()
                shared[at[size == 0]] = True
                picked = window_symbols(small, c.starts, width)
                open_ = (picked < 0) | shared[small.at[picked]]
                known = np.zeros(len(c.words), np.int64)
                for a, n in zip(at[size > 0], size[size > 0]):
                    known[a : a + n - width + 1] = 1
                starts = c.starts[open_ & (known[c.starts] == 0)]
                a, b = (window_codes(c.words, starts, width, seed) for seed in (1, 2))
                again = _again(c.text_of[starts], a, b)
                at, size = _spans(starts[again], c.text_of, width)
                at, size = np.append(starts[~again], at), np.append(np.zeros(np.count_nonzero(~again), np.int64), size)
                row = c.text_of[at]
                ids = [batch.column(c_).slice(c.rows.start).take(pa.array(row)) for c_ in DOC]
                codes = [_signed(np.append(x[~again], np.zeros(len(at) - np.count_nonzero(~again), np.uint64))) for x in (a, b)]
                yield pa.RecordBatch.from_arrays(
                    [*codes, *ids, pa.array((at - c.begins[row]).astype(np.int32)), pa.array(size.astype(np.int32))], ["a", "b", *DOC, "at", "size"]
                )

    return rows


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maps texts with marks, spans of words to remove, to what is left of them."""
    for batch in batches:
        row = 0
        for data, offsets in text_chunks(batch.column("text")):
            letters = INSIDE[data]
            fresh = letters.copy()
            fresh[1:] &= ~letters[:-1]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            fresh[heads] = letters[heads]
            place = np.flatnonzero(fresh)
            begins = np.searchsorted(place, offsets)
            text_of = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
            gone = _covered(len(place), *_marks(batch, slice(row, row + len(offsets) - 1), begins))
            stay = letters.copy()
            stay[letters] = ~gone[np.cumsum(fresh)[letters] - 1]
            kept, texts = place[~gone], text_of[~gone]
            spaces = kept[1:][texts[1:] == texts[:-1]] - 1
            joined = data.copy()
            joined[spaces], stay[spaces] = 32, True
            ends = np.append(0, np.cumsum(stay))[offsets].astype(np.int64)
            left = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(joined[stay].tobytes())])
            removed = np.bincount(text_of[gone], minlength=len(ends) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(row, len(left)), left.cast(pa.string()), pa.array(np.diff(begins)), pa.array(removed)],
                ["id", "kept", "n_words", "n_removed"],
            )
            row += len(left)


def _again_elsewhere(rows: DataFrame, *key: str) -> DataFrame:
    """The keys of several rows, each with the smallest document that has it."""
    return rows.groupBy(*key).agg(F.count("*").alias("n"), F.min("doc").alias("earliest")).where("n > 1").drop("n")


def without_repeats(docs: DataFrame, id_col: str, text_col: str, width: int = 20) -> DataFrame:
    """Every text without the words that lie in a repeated window: (``id_col``, kept, n_words, n_removed).

    A window is ``width`` consecutive words, longest runs without white space. It is repeated
    if the same words start earlier: in a text of smaller id, or in the same text before it.
    All windows are judged on the given texts. ``kept`` joins the words that stay by single
    spaces.

    A null or empty text has no words. A null id comes after all others. Texts that share an id
    are none of them earlier than the other. Every row gives one row; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.hash(text_col).alias("code"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marks = F.collect_list(F.struct("at", "size")).alias("marks")

    # Names and codes that occur again are stored first: a join with them can then split the rows of a frequent one.
    found = texts.mapInArrow(_symbol_rows(width), "name long, check long, doc long, code int, at int, size int")
    found = work.save(found, "symbols")
    names = work.save(_again_elsewhere(found, "name", "check"), "names")
    shared = work.save(found.join(names, ["name", "check"]).where("size = 0 OR doc > earliest").select(*DOC, "at", "size"), "shared")
    work.drop("symbols")

    marked = texts.join(shared.groupBy(*DOC).agg(marks), DOC, "left")
    windows = marked.select("text", *DOC, "marks").mapInArrow(_window_rows(width), "a long, b long, doc long, code int, at int, size int")
    windows = work.save(windows, "windows")
    single = windows.where("size = 0")
    codes = work.save(_again_elsewhere(single, "a", "b"), "codes")
    repeated = single.join(codes, ["a", "b"]).where("doc > earliest").select(*DOC, "at", F.lit(width).alias("size"))
    for spans in (shared, windows):
        repeated = repeated.unionByName(spans.where("size > 0").select(*DOC, "at", "size"))
    repeated = work.save(repeated, "repeated")
    work.drop("windows")

    final = texts.join(repeated.groupBy(*DOC).agg(marks), DOC, "left").select("id", "text", "marks")
    kind = docs.schema[id_col].dataType.simpleString()
    return final.mapInArrow(_kept_rows, f"id {kind}, kept string, n_words long, n_removed long").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, how many of them repeat a passage of twenty words, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
