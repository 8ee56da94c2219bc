"""Shards of equal size by a k-d tree over the metadata of the rows.

The rows are split in two at a weighted median along the dimension in which they spread
widest, and each half again, until every leaf is one shard. All cells of a level are
split at once: Spark adds up the bytes in equal steps along each cell's dimension, and only
those sums, a bounded number, reach the driver; where the step that holds the median is too
heavy it is divided further. Rows with equal metadata are ordered by a hash of their content,
so equal texts stay in one shard unless there are so many that they must be divided.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import Workspace, small

#: Bits of a place along a dimension: its value, the content's hash, the row's hash.
VALUE_BITS, CONTENT_BITS, ROW_BITS = 12, 30, 10
#: Bits that one pass adds to the place of a median; they end where the hashes begin.
STEP_BITS = (12, 10, 10, 10, 10)
#: Part of a shard's size by which a cut may miss.
TOLERANCE = 0.002
#: Rows that are numbered together.
NUMBERED_ROWS = 100_000


@dataclass
class Cell:
    """A cell of the tree: its shards and, once it is split, the cut along a dimension."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    parts: tuple[Cell, Cell] | None = None

    def find(self, places: list[Column], leaf) -> Column:
        """An expression over the rows: what ``leaf`` gives for the cell that a row lies in."""
        if self.parts is None:
            return F.lit(leaf(self))
        low, high = self.parts
        return F.when(places[self.dimension] < self.cut, low.find(places, leaf)).otherwise(high.find(places, leaf))


def _cuts(rows: DataFrame, places: list[Column], root: Cell, cells: list[Cell], weights: dict[int, float]) -> None:
    """Sets the cut of each cell where the bytes below it match its lower half of the shards."""
    total = VALUE_BITS + CONTENT_BITS + ROW_BITS
    at = {c.first: (0, 0.0) for c in cells}  # what lies below the step that holds the median: places and bytes
    bits = 0
    for step in STEP_BITS:
        if not at:
            return
        bits += step
        width, before = 1 << (total - bits), 1 << (total - bits + step)
        cell = root.find(places, lambda c: c.first)
        place = F.element_at(F.array(*places), root.find(places, lambda c: c.dimension + 1))
        low = F.element_at(F.create_map(*[F.lit(x) for k, v in at.items() for x in (k, v[0])]), F.col("cell"))
        steps = (
            rows.select(cell.alias("cell"), place.alias("place"), "weight").where(F.col("cell").isin(list(at)))
            .withColumn("low", low).where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + before))
            .groupBy("cell", F.floor((F.col("place") - F.col("low")) / width).alias("step")).agg(F.sum("weight")).collect()
        )
        sums = defaultdict(list)
        for key, number, weight in sorted(map(tuple, steps)):
            sums[key].append((number, weight))
        for c in cells:
            if c.first not in at:
                continue
            start, below = at.pop(c.first)
            target = weights[c.first] * (c.shards // 2) / c.shards
            for number, weight in sums[c.first]:
                if below + weight >= target:
                    break
                below += weight
            c.cut = start + number * width + (width if below + weight - target < target - below else 0)
            if min(target - below, below + weight - target) > TOLERANCE * weights[c.first] / c.shards:
                at[c.first] = (start + number * width, below)


def grow_tree(rows: DataFrame, places: list[Column], shards: int) -> Cell:
    """Splits ``rows`` (with ``weight``) until each cell is one shard."""
    root = Cell(0, shards)
    while True:
        cell = root.find(places, lambda c: c.first)
        spread = [F.max(F.shiftright(p, CONTENT_BITS + ROW_BITS)) - F.min(F.shiftright(p, CONTENT_BITS + ROW_BITS)) for p in places]
        found = {r[0]: r for r in rows.groupBy(cell.alias("cell")).agg(F.sum("weight"), F.array(*spread)).collect()}
        cells, queue = [], [root]
        while queue:
            c = queue.pop()
            if c.parts:
                queue += c.parts
            elif c.shards > 1 and c.first in found:
                c.dimension = max(range(len(places)), key=lambda d: (found[c.first][2][d], -d))
                cells.append(c)
        if not cells:
            return root
        _cuts(rows, places, root, cells, {c.first: float(found[c.first][1]) for c in cells})
        for c in cells:
            half = c.shards // 2
            c.parts = (Cell(c.first, half), Cell(c.first + half, c.shards - half))


def kd_shards(df: DataFrame, dimensions: list[str], content: str, row: str, weight: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, a gapless number from 0 within the shard.

    ``dimensions`` are numeric columns, ``content`` and ``row`` whole numbers that tell contents
    and rows apart, ``weight`` the bytes of a row. Null dimensions count as 0. Shards get nearly
    equal bytes; with fewer rows than shards some stay empty. ``df`` should be a stored table: it
    is read once for each level of the tree.
    """
    value = [F.coalesce(F.col(d).cast("double"), F.lit(0.0)) for d in dimensions]
    least_most = df.agg(F.count("*"), *[f(v) for v in value for f in (F.min, F.max)]).head()
    n, bounds = least_most[0], least_most[1:]
    if not n:
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    tie = F.pmod(F.xxhash64(content), F.lit(1 << CONTENT_BITS)) * (1 << ROW_BITS) + F.pmod(F.xxhash64(row), F.lit(1 << ROW_BITS))
    scaled = [F.floor((v - low) / ((high - low) or 1.0) * ((1 << VALUE_BITS) - 1)) for v, low, high in zip(value, bounds[::2], bounds[1::2])]
    names = [f"place{k}" for k in range(len(scaled))]
    places = [F.col(name) for name in names]
    rows = df.select(F.col(weight).alias("weight"), *[(s * (1 << (CONTENT_BITS + ROW_BITS)) + tie).alias(name) for s, name in zip(scaled, names)])
    root = grow_tree(rows, places, shards)

    parts = 4 + n // (shards * NUMBERED_ROWS)
    placed = df.withColumns({name: s * (1 << (CONTENT_BITS + ROW_BITS)) + tie for s, name in zip(scaled, names)})
    placed = placed.withColumn("shard", root.find(places, lambda c: c.first)).drop(*names).withColumn("part", F.pmod(F.xxhash64(row, content), F.lit(parts)))
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy(row, content))
    return (
        placed.withColumn("number", number).join(small(begins, shards * parts, 24), ["shard", "part"])
        .withColumn("slot", F.col("before") + F.col("number") - 1).drop("part", "number", "before")
    )


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of equal bytes, by a tree over length, lines and bytes a character."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log1p(F.length(text)).alias("characters"),
        F.log1p(F.length(text) - F.length(F.translate(text, "\n", ""))).alias("lines"),
        (F.octet_length(text) / F.greatest(F.length(text), F.lit(1))).alias("bytes_each"),
    )
    rows = Workspace(spark, "sharding").save(docs, "rows")
    placed = kd_shards(rows, ["characters", "lines", "bytes_each"], "text_crc32", "doc_id", "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
