"""Exact top-k search by inner product in three phases with one cutoff for all workers.

1. Every worker gathers its local list: for each query, the best k scores among its own rows.
2. The k-th best score over all lists is a cutoff that no result can be below. It goes to every
   worker, which collects the rows that may reach it, at most k of its own for each query.
3. The collected rows are resolved: their scores are computed exactly and ranked.

The first two phases use fast single-precision products and allow for their rounding error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries that go to every worker at a time; more are searched block by block.
QUERY_BLOCK = 4096
#: Rows that are scored against a block of queries at once.
ROWS = 2048


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows as (id, vector) with components floor(scale * x); those with a null or non-finite component go."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(F.col(id_col).alias("id"), scaled.alias("vector"))


def matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers; shorter ones end in zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(list(vectors), np.int64).reshape(-1, width)
    return np.array([np.pad(np.asarray(v, np.int64)[:width], (0, max(0, width - len(v)))) for v in vectors])


class Queries:
    """A block of queries with bounds on the error of single-precision scores."""

    def __init__(self, ids: list[int], vectors: list, cutoffs: dict[int, float] | None = None):
        self.ids = np.array(ids, np.int64)
        self.width = max(map(len, vectors), default=0)
        self.exact = matrix(vectors, self.width)
        self.fast = self.exact.T.astype(np.float32)
        self.norm = np.sqrt((self.exact.astype(float) ** 2).sum(axis=1)) * (self.width + 2) * 2.0**-23
        self.cutoff = np.array([(cutoffs or {}).get(i, -np.inf) for i in ids])

    def score(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of rows by queries, minus infinity for a query's own row, and their largest error."""
        scores = (rows.astype(np.float32) @ self.fast).astype(float)
        scores[ids[:, None] == self.ids[None, :]] = -np.inf
        return scores, np.sqrt((rows.astype(float) ** 2).sum(axis=1))[:, None] * self.norm[None, :]


def _slices(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.iloc[at : at + ROWS]
            yield part["id"].to_numpy(), matrix(part["vector"], width)


def search_block(rows: DataFrame, ids: list[int], vectors: list, k: int) -> DataFrame:
    """(query_id, id, score): for each query of a block at most k rows of each worker, the k best among them."""
    sc = rows.sparkSession.sparkContext
    first = sc.broadcast(Queries(ids, vectors))

    def local_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = first.value
        best = np.full((k, len(q.ids)), -np.inf)
        for own, part in _slices(batches, q.width):
            scores, error = q.score(own, part)
            best = np.sort(np.vstack([best, scores - error]), axis=0)[-k:]
        yield pd.DataFrame({"query_id": np.repeat(q.ids, k), "score": best.T.ravel()}).query("score > -inf")

    lists = rows.mapInPandas(local_lists, "query_id long, score double").groupBy("query_id").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    cutoffs = {r[0]: r[1] for r in lists.where(F.size("scores") >= k).select("query_id", F.col("scores")[k - 1]).collect()}
    second = sc.broadcast(Queries(ids, vectors, cutoffs))

    def sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = second.value
        kept = pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
        for own, part in _slices(batches, q.width):
            scores, error = q.score(own, part)
            row, query = np.nonzero((scores + error >= q.cutoff[None, :]) & (scores > -np.inf))
            exact = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", part[row[a : a + 65536]], q.exact[query[a : a + 65536]]) for a in range(0, len(row), 65536))])
            kept = pd.concat([kept, pd.DataFrame({"query_id": q.ids[query], "id": own[row], "score": exact})])
            kept = kept.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)
        yield kept

    return rows.mapInPandas(sufficient, "query_id long, id long, score long")


def top_k(df: DataFrame, id_col: str, vector_col: str, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    Components are scaled and rounded down to whole numbers first. Gives query_id, rank (from
    1), id and score; ties go to the smaller id, and a query gets fewer rows if there are fewer.
    Rows with a query's id are no results for it. Null vectors and those with null or non-finite
    components take no part; a shorter vector counts as ended by zeros, components beyond the
    longest query's count for nothing. A repeated id is one query, by its smallest vector, but
    each of its rows may be a result. Scores are exact below 2**63.
    """
    rows = whole_vectors(df, id_col, vector_col, scale)
    queries = whole_vectors(df.where(is_query), id_col, vector_col, scale).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()  # a bounded block of the queries
        part = search_block(rows, [r[0] for r in own], [r[1] for r in own], k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = df.sparkSession.createDataFrame([], "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest scores for every fiftieth embedding against all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
