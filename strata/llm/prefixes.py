"""The trie of conversation prefixes: what conversations share from their first turn on.

A node is a distinct sequence of first turns. It is known by its depth and a 128-bit code,
the exclusive or of one code for each (depth, turn), so a conversation's prefixes are
running sums and a node's parent is found from the node's own last turn.

Totals over subtrees are rolled up by bands of depth. Inside a band every node adds to its
ancestors in that band, of which there are fewer than the band is high. The band's roots
form a trie themselves, that many times lower, which is rolled up in the same way; its
finished totals then go down to the nodes of the band above each root. The rounds are as
many as the logarithm of the greatest depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import Workspace

#: Depths in a band.
BAND = 8
#: Ids, at most, whose decimal text one row holds before a node's text is hashed.
ENDS_IN_ROW = 1024
NODE = ["depth", "high", "low"]
TOTALS = ["leaves", "saved"]


def _paths(turns: DataFrame, work: Workspace) -> DataFrame:
    """Each turn as the node it leads to: (conv, depth, high, low, own_high, own_low, bytes, last).

    Turns are dealt by ranges of (conversation, order), so a very long conversation lies in
    several parts; what comes before a part is added to it from the parts' own sums.
    """
    order = ["turn", "a", "b"]
    coded = turns.select("conv", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                         F.octet_length("text").cast("long").alias("bytes"), F.monotonically_increasing_id().alias("row"))
    dealt = work.save(coded.repartitionByRange("conv", *order, "row").select("conv", *order, "bytes", F.spark_partition_id().alias("part")), "turns")
    inside = Window.partitionBy("part", "conv")
    parts = Window.partitionBy("conv").orderBy("part")
    so_far, before = inside.orderBy("depth"), parts.rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("part", "conv").agg(F.count("*").alias("n")).select(
        "part", "conv", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip"), F.sum("n").over(Window.partitionBy("conv")).alias("length")
    )
    placed = dealt.withColumn("at", F.row_number().over(inside.orderBy(*order))).join(sizes, ["part", "conv"])
    placed = placed.withColumn("depth", F.col("skip") + F.col("at"))
    placed = placed.select("part", "conv", "depth", "bytes", (F.col("depth") == F.col("length")).alias("last"),
                           F.xxhash64("depth", "a", "b").alias("own_high"), F.xxhash64("b", "depth", "a").alias("own_low"))
    codes = ("high", "low")
    sums = placed.groupBy("part", "conv").agg(*[F.bit_xor(f"own_{c}").alias(c) for c in codes]).select(
        "part", "conv", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in codes]
    )
    running = placed.withColumns({c: F.bit_xor(f"own_{c}").over(so_far) for c in codes}).join(sums, ["part", "conv"])
    return running.select("conv", "depth", *[F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in codes], "own_high", "own_low", "bytes", "last")


def _band(depth: str, height: int):
    return F.floor(F.col(depth) / height)


def subtree_totals(nodes: DataFrame, paths: DataFrame, deepest: int, height: int = BAND) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree, itself included.

    ``nodes`` has (conv, depth, high, low, leaves, saved), with ``conv`` the node's smallest
    member; ``paths`` has (conv, depth, high, low) for every member and depth, the root's too.
    """
    sums = [F.sum(c).alias(c) for c in TOTALS]
    steps = paths.select("conv", *NODE, _band("depth", height).alias("band"))
    below = nodes.select("conv", F.col("depth").alias("from_depth"), *TOTALS, _band("depth", height).alias("band"))
    inside = below.join(steps, ["conv", "band"]).where("depth <= from_depth").groupBy(*NODE).agg(F.min("conv").alias("conv"), *sums)
    if deepest < height:
        return inside.select("conv", *NODE, *TOTALS)
    is_root = F.col("depth") % height == 0
    lower = lambda df: df.where(is_root).withColumn("depth", _band("depth", height))
    roots = subtree_totals(lower(inside), lower(paths), deepest // height, height).withColumn("depth", F.col("depth") * height)
    passed = roots.where("depth > 0").select("conv", (_band("depth", height) - 1).alias("band"), *TOTALS)
    passed = passed.join(steps.where(~is_root), ["conv", "band"]).select("conv", *NODE, *TOTALS)
    rest = inside.where(~is_root).select("conv", *NODE, *TOTALS).unionByName(passed).groupBy(*NODE).agg(F.min("conv").alias("conv"), *sums)
    return rest.select("conv", *NODE, *TOTALS).unionByName(roots.select("conv", *NODE, *TOTALS))


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order, of the conversations that end at a node.

    Ids are joined to text in rows of bounded size; a node's rows are then hashed one after
    another, so that no task holds all of them.
    """
    few = paths.where("last").groupBy(*NODE, F.floor(F.col("conv") / ENDS_IN_ROW).alias("block"))
    few = few.agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _digest_batch(done)
        if node:
            yield _digest_batch([(*node, state.hexdigest())])

    dealt = few.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return dealt.mapInArrow(digests, "depth long, high long, low long, ends string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"depth": pa.int64(), "high": pa.int64(), "low": pa.int64(), "ends": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], list(types))


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    A node is named by its smallest member and its depth: (conv_id, depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens, ends_sha256). ``n_leaves`` counts the
    childless nodes of its subtree and ``saved_tokens`` adds up, over the subtree, the bytes
    of each node's last text that its members repeat. ``ends_sha256`` hashes the ids, in
    order and joined by commas, of the conversations that are over at the node.

    Turns follow ``turn_col``, null first; turns of equal number follow a code of their role
    and text. A null role or text is empty, repeated rows are repeated turns, rows without
    an id are left out. ``conversations`` may name, in ``conv_col``, conversations without any
    turn, which belong to the root alone. Without a conversation there is no row. Other
    columns are ignored.
    """
    work = Workspace(turns.sparkSession, "prefixes")
    conv = F.col(conv_col).cast("long").alias("conv")
    said = turns.select(conv, F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    paths = work.save(_paths(said.where("conv IS NOT NULL"), work), "paths")
    zero = [F.lit(0).cast("long").alias(c) for c in (*NODE, "own_high", "own_low", "bytes")]
    roots = paths.where("depth = 1").select("conv", *zero, F.lit(False).alias("last"))
    if conversations is not None:
        silent = conversations.select(conv).where("conv IS NOT NULL").distinct().join(roots, "conv", "left_anti")
        roots = roots.unionByName(silent.select("conv", *zero, F.lit(True).alias("last")))
    paths = paths.unionByName(roots)

    nodes = paths.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("own_high", "own_low", "bytes")])
    above = [(F.col("depth") - 1).alias("depth"), *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(c) for c in ("high", "low")]]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = work.save(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.select("conv", *NODE, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    deepest = nodes.agg(F.max("depth")).head()[0] or 0
    totals = subtree_totals(own, paths.select("conv", *NODE), deepest).drop("conv")
    parents = nodes.select(*[F.col(c).alias(f"up_{c}") for c in NODE], F.col("conv").alias("parent_conv_id"))
    full = nodes.join(totals, NODE).join(_end_digests(paths), NODE, "left").select("*", *[c.alias(f"up_{n}") for c, n in zip(above, NODE)])
    return full.join(parents, [f"up_{c}" for c in NODE], "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
