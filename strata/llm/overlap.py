"""Exact joins of texts by the overlap of their word n-grams, through a token-group matrix.

Two texts link when the Jaccard similarity of their n-gram sets reaches a threshold. Equal sets
are one set from the start. For the others the n-grams are dealt into parts by hash, a few more
parts than two linked sets of that size can differ in, so linked sets have equal parts. A part's
content is a token:

1. A matrix holds the tokens that several sets share. A set that has fewer of them than it must
   have in common with any linked set is done; most sets are, also those that share a passage only.
2. Similar sets are partitioned into groups: each set is compared with the two sets that share
   most tokens with it, among the one richest in shared tokens for each token, and linked sets
   form a group.
3. From here on a set's tokens are its rarest n-grams, one more than it may lack in a linked set,
   and a group's tokens are united. The place of a common token bounds the overlap: the rarer
   n-grams before it are not shared. A set opens only the groups where sizes and places leave
   enough for a link, and is compared with the members for which they do. Thus a text that has
   enough words of its own is not compared because of a passage that very many texts repeat.

Every link between two groups is thus found, while links within a group, of which a large group
of near copies has very many, need not be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import Workspace, mix, small, text_chunks, word_hashes
from strata.operators.graph import connected_components

#: Bytes of words: all but white space.
WORD = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
#: Bits of a set's sketch.
BITS = 1024
#: Buckets in which n-grams are counted to tell rare from common ones.
BUCKETS = 1 << 16


def ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the distinct n-grams of runs of texts, sorted within each text, and where each text begins.

    A text of fewer words has all its words as one n-gram.
    """
    for data, offsets in text_chunks(texts):
        words, rows = word_hashes(data, offsets, WORD)
        grams = np.zeros(len(words), np.uint64)
        row_end = np.repeat(rows[1:], np.diff(rows))
        for k in range(n):
            inside = np.arange(len(words)) + k < row_end
            factor = mix(np.full(1, k + 1, np.uint64))[0] | np.uint64(1)
            grams[inside] += words[np.flatnonzero(inside) + k] * factor
        grams = mix(grams)
        first = np.arange(len(words)) == np.repeat(rows[:-1], np.diff(rows))
        keep = first | (np.arange(len(words)) + n <= row_end)
        begins = np.concatenate([[0], np.cumsum(keep)])[rows]
        grams = grams[keep]
        for a, b in zip(begins[:-1], begins[1:]):
            grams[a:b].sort()
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        new[begins[:-1][begins[:-1] < len(grams)]] = True
        yield grams[new], np.concatenate([[0], np.cumsum(new)])[begins]


def set_ids(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set: equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x9E3779B97F4A7C15)))])[begins]
    return mix(sums[1:] - sums[:-1] + np.diff(begins).astype(np.uint64)).view(np.int64)


class Bands:
    """Sizes of sets in bands, such that linked sets are in the same or neighbouring bands.

    The sets of a pair are compared by the parts of the larger one's band.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        starts = [1]
        while starts[-1] < largest:
            starts.append(starts[-1] * 100 // percent + 1)
        self.starts = np.array(starts)
        differ = (100 - percent) * 2 * (self.starts[1:] - 1) // (100 + percent)
        empty = (differ + 2) * np.exp(-self.starts[:-1] * percent / 100 / (differ + 2))  # in the smallest sets, as a rule
        #: Equal parts that linked sets have at least, more than a set has empty ones as a rule; and all parts.
        self.equal = 2 + np.minimum(np.ceil(empty + 3 * np.sqrt(empty)), differ // 4 + 1).astype(np.int64)
        self.parts = differ + self.equal

    def dealt(self, grams: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The sets' parts in their own, then in the next larger band.

        (band of each set, first part of each set and the end, n-grams, part of each n-gram,
        whether a part is filled, equal parts that a set has with a linked one less its empty parts)
        """
        sizes = np.diff(begins)
        own = np.searchsorted(self.starts, sizes, "right") - 1
        for band, rows in ((own, np.flatnonzero(sizes)), (own + 1, np.flatnonzero((sizes > 0) & (sizes * 100 // self.percent >= self.starts[own + 1])))):
            parts = np.zeros(len(sizes), np.int64)
            parts[rows] = self.parts[band[rows]]
            base = np.concatenate([[0], np.cumsum(parts)])
            row_of = np.repeat(np.arange(len(sizes)), sizes)
            taken = parts[row_of] > 0
            mine, row_of = grams[taken], row_of[taken]
            place = base[row_of] + ((mine >> np.uint64(24)) % parts[row_of].astype(np.uint64)).astype(np.int64)
            filled = np.bincount(place, minlength=base[-1]) > 0
            empty = parts - np.diff(np.concatenate([[0], np.cumsum(filled)])[base])
            equal = np.zeros(len(sizes), np.int64)
            equal[rows] = self.equal[band[rows]]
            yield band, base, mine, place, filled, equal - empty

    def tokens(self, grams: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, token) for the sets' own and next larger band; the last bit of a token is that of its band.

        Empty parts are alike everywhere and make no tokens, but for a set with so many of them
        that it might have no other part in common with a linked set.
        """
        for band, base, mine, place, filled, sure in self.dealt(grams, begins):
            low, high = (np.bincount(place, x.astype(float), base[-1]).astype(np.uint64) for x in (mine & np.uint64(0xFFFFFFFF), mine >> np.uint64(32)))
            row = np.repeat(np.arange(len(band)), np.diff(base))
            number = (np.arange(base[-1]) - base[row]).astype(np.uint64)
            token = mix(mix(low + (high << np.uint64(21))) + mix(high) + mix(number * np.uint64(4096) + band[row].astype(np.uint64)))
            token = token & ~np.uint64(1) | (band[row] & 1).astype(np.uint64)
            keep = filled | (sure[row] <= 0)
            yield row[keep], token[keep].view(np.int64)

    def needs(self, grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Tokens that a set has in common with a linked one at least: for tokens of even bands, then of odd ones."""
        out = np.ones((2, len(begins) - 1), np.int64)
        for band, base, *_, sure in self.dealt(grams, begins):
            rows = np.flatnonzero(np.diff(base))
            out[band[rows] & 1, rows] = np.maximum(sure[rows], 1)
        return out


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def described(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, even, odd) of every text; set_id is null without words.

    ``even`` and ``odd`` are the tokens of such bands that the set shares with a linked one at least.
    """
    names = ["doc_id", "n_shingles", "set_id", "even", "odd"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for grams, begins in ngram_sets(batch.column(1), n):
                found.append(np.vstack([np.diff(begins), set_ids(grams, begins), bands.needs(grams, begins)]))
            size, ids, even, odd = np.hstack(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(ids, mask=size == 0), pa.array(even), pa.array(odd)], names)

    return texts.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(describe, "doc_id long, n_shingles long, set_id long, even long, odd long")


def tokenized(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(set_id, token) of every set; a task gives equal sets once."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), np.zeros(0, np.int64)
        for batch in batches:
            for grams, begins in ngram_sets(batch.column(0), n):
                ids = set_ids(grams, begins)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= ~np.isin(ids, seen)
                seen = np.concatenate([seen, ids[new]])
                for row, token in bands.tokens(grams, begins):
                    keep = new[row]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row[keep]]), pa.array(token[keep])], ["set_id", "token"])

    return texts.select("text").mapInArrow(tokens, "set_id long, token long")


def parities(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set ``BITS`` bits: whether an odd number of its n-grams fall on each.

    Two sets differ in at least as many n-grams as their bits differ.
    """
    out = []
    for at in range(0, len(begins) - 1, 1024):
        part = begins[at : at + 1025]
        own = np.repeat(np.arange(len(part) - 1), np.diff(part)) * BITS + (grams[part[0] : part[-1]] % np.uint64(BITS)).astype(np.int64)
        out.append(np.packbits((np.bincount(own, minlength=(len(part) - 1) * BITS) & 1).astype(bool)).view(np.int64))
    return np.concatenate([np.zeros(0, np.int64), *out])


def gram_arrays(texts: DataFrame, n: int) -> DataFrame:
    """(set_id, size, bits, grams) of every text."""
    names = ["set_id", "size", "bits", "grams"]

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, begins in ngram_sets(batch.column(0), n):
                bits = pa.ListArray.from_arrays(pa.array(np.arange(len(begins), dtype=np.int32) * (BITS // 64)), pa.array(parities(grams, begins)))
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(grams, begins)), pa.array(np.diff(begins)), bits, lists], names)

    return texts.select("text").mapInArrow(grams_of, "set_id long, size long, bits array<long>, grams array<long>")


def linked(work: Workspace, name: str, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Stores those of the pairs (src, dst) whose sets reach the similarity.

    Their bits rule most others out, so few pairs, and only their sets, are compared in whole.
    """
    of = lambda sets, end, column, size: small(sets.select(F.col("set_id").alias(end), F.col(column).alias(f"{end}_{column}"), F.col("size").alias(f"{end}_size")), size, 8)
    bits = sets.count() * (BITS // 64 + 4)
    differ = F.aggregate(F.zip_with("src_bits", "dst_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    either = F.col("src_size") + F.col("dst_size")
    possible = pairs.join(of(sets, "src", "bits", bits), "src").join(of(sets, "dst", "bits", bits), "dst")
    possible = work.save(possible.where(differ * (100 + percent) <= either * (100 - percent)).select("src", "dst"), f"{name}-possible")
    needed = possible.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    whole = sets.join(small(needed, needed.count(), 8), "set_id", "left_semi")
    grams = whole.agg(F.coalesce(F.sum(F.col("size") + 4), F.lit(0))).head()[0]
    both = F.size(F.array_intersect("src_grams", "dst_grams"))
    compared = possible.join(of(whole, "src", "grams", grams), "src").join(of(whole, "dst", "grams", grams), "dst")
    return work.save(compared.where(both * 100 >= (either - both) * percent).select("src", "dst"), name)


def token_rich(matrix: DataFrame, known: DataFrame) -> DataFrame:
    """(set_id, doc_id) of the sets with as many tokens in the matrix as a link needs, and the first text of each."""
    of_band = lambda odd: F.count_if(F.col("token").bitwiseAND(F.lit(1)) == odd)
    held = matrix.groupBy("set_id").agg(of_band(0).alias("n_even"), of_band(1).alias("n_odd"))
    return known.join(held, "set_id").where("n_even >= even OR n_odd >= odd").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))


def likely_pairs(matrix: DataFrame) -> DataFrame:
    """For each set up to two others that share most tokens with it, among the richest set of each token.

    The set with most tokens that others share is the one that most near copies are closest to.
    """
    rich = matrix.withColumn("tokens", F.count("*").over(Window.partitionBy("set_id")))
    drawn = rich.groupBy("token").agg(F.max_by("set_id", F.struct("tokens", "set_id")).alias("dst"))
    shared = matrix.join(drawn, "token").where("set_id <> dst").groupBy("set_id", "dst").agg(F.count("*").alias("shared"))
    best = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("shared"), "dst"))
    return shared.withColumn("best", best).where("best <= 2").select(F.col("set_id").alias("src"), "dst")


def bucket_counts(sets: DataFrame) -> np.ndarray:
    """How many n-grams of all sets fall in each of ``BUCKETS`` buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy() & (BUCKETS - 1), minlength=BUCKETS)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in sets.select("grams").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, size, tokens): the n-grams of each set in the rarest buckets, rarest first.

    All sets order their n-grams alike. Before the first one that two linked sets share, a set has
    only n-grams that the other lacks, at most 100 - ``percent`` % of its own. So that many and one
    more are enough.
    """
    counts = bucket_counts(sets)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for grams in batch.column(2):
                own = grams.values.to_numpy()
                chosen.append(own[np.lexsort((own, counts[own & (BUCKETS - 1)]))[: len(own) * (100 - percent) // 100 + 1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(chosen, pa.list_(pa.int64()))], ["set_id", "size", "tokens"])

    return sets.select("set_id", "size", "grams").mapInArrow(choose, "set_id long, size long, tokens array<long>")


def in_groups(rare: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(set_id, size, group, weight, room, token): a row for each token of a set, with the set's group and its number of sets.

    ``groups`` has (node, component); a set without one is a group of its own. If a token is the
    first that a set shares with another, they have in common at most the set's n-grams from there
    on. That is enough for a link only if ``percent`` times the other's size is at most ``room``.
    """
    weights = groups.groupBy("component").agg(F.count("*").alias("weight"))
    of_set = groups.join(weights, "component").select(F.col("node").alias("set_id"), "component", "weight")
    known = rare.join(of_set, "set_id", "left")
    tokens = known.select("set_id", "size", F.coalesce("component", "set_id").alias("group"), F.coalesce("weight", F.lit(1)).alias("weight"), F.posexplode("tokens").alias("place", "token"))
    return tokens.withColumn("room", (F.col("size") - F.col("place")) * (100 + percent) - F.col("size") * percent).drop("place")


def qualifying_pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different groups with a common token, where its place in both and their sizes allow a link."""
    unions = grouped.groupBy("token", F.col("group").alias("opened"), F.col("weight").alias("opened_weight")).agg(F.min("size").alias("least"), F.max("room").alias("most_room"))
    smaller = (F.col("weight") < F.col("opened_weight")) | ((F.col("weight") == F.col("opened_weight")) & (F.col("group") < F.col("opened")))
    fits = (F.col("least") * percent <= F.col("room")) & (F.col("size") * percent <= F.col("most_room"))
    queries = grouped.join(unions, "token").where(smaller & fits).select("token", "opened", F.col("set_id").alias("src"), F.col("size").alias("src_size"), F.col("room").alias("src_room"))
    members = grouped.select("token", F.col("group").alias("opened"), F.col("set_id").alias("dst"), "size", "room")
    fit = (F.col("size") * percent <= F.col("src_room")) & (F.col("src_size") * percent <= F.col("room"))
    return queries.join(members, ["token", "opened"]).where(fit).select("src", "dst").distinct()


def similar_groups(docs: DataFrame, id_col: str, text_col: str, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts that links connect: (doc_id, n_shingles, component_id).

    Words are runs of anything but ASCII white space, with A-Z as a-z; a text's set holds its
    distinct runs of ``n`` words, or all words as one if there are fewer. Two texts link when their
    common n-grams are at least ``percent`` % of all n-grams of both. ``component_id`` is the
    smallest id that links reach. Null texts and texts without words have no n-grams and stay alone.
    Rows may repeat an id: each counts as a text of its own. Other columns are ignored. N-grams are
    compared by 64-bit hashes.
    """
    work = Workspace(docs.sparkSession, "overlap")
    texts = _texts(docs, id_col, text_col)
    known = work.save(described(texts, n, percent), "documents")

    by_token = Window.partitionBy("token")
    several = tokenized(texts, n, percent).withColumns({"low": F.min("set_id").over(by_token), "high": F.max("set_id").over(by_token)}).where("low <> high")
    matrix = work.save(several.select("token", "set_id").distinct(), "matrix")
    compared = work.save(token_rich(matrix, known), "compared")
    one_each = compared.count()
    wanted = small(compared.select("doc_id"), one_each, 8)
    sets = gram_arrays(texts.join(wanted, "doc_id", "left_semi"), n)
    if known.join(wanted, "doc_id", "left_semi").count() > one_each:  # some ids stand for several texts
        sets = sets.groupBy("set_id").agg(*[F.first(c).alias(c) for c in ("size", "bits", "grams")])
    sets = work.save(sets, "sets")

    likely = linked(work, "likely", likely_pairs(matrix.join(small(compared.select("set_id"), one_each, 8), "set_id", "left_semi")), sets, percent)
    work.drop("matrix")
    groups = connected_components(likely.select(F.explode(F.array("src", "dst")).alias("node")), likely)
    grouped = work.save(in_groups(rarest(sets, percent), groups, percent), "groups")
    between = linked(work, "between", qualifying_pairs(grouped, percent), sets, percent)
    edges = likely.unionByName(between)

    roots = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
    rooted = work.save(known.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("component", "set_id")).select("doc_id", "n_shingles", "root"), "rooted")
    first = work.save(rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first")
    return rooted.join(small(first, first.count(), 16), "root", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, text_col: str, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first row of each group of linked texts; texts without words all stay."""
    rows = Workspace(docs.sparkSession, "near-copies").save(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    copies = similar_groups(rows, "_row", text_col, n, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    copies = Workspace(docs.sparkSession, "near-copies").save(copies, "copies")
    return rows.join(small(copies, copies.count(), 8), "_row", "left_anti").drop("_row")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies: 85 % of four-word runs in common."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", n=4, percent=85)
