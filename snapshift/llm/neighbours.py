"""Approximate nearest neighbours by a forest of sorted hash strings.

Random planes give every vector a long string of bits in each of several trees;
a tree is the sorted array of its strings.  A query descends each tree to the
strings that share its longest prefix, then shortens the prefix in all trees
together until they hold enough candidates, whose inner products are exact.

Vectors are dealt out in blocks, each with a forest of its own, and every block
of queries meets every block of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 32


class Forest:
    """Sorted hash strings of one block of vectors, in ``trees`` trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.vectors = vectors
        self.longest = float(np.sqrt((vectors**2).sum(axis=1).max()))
        # One more component makes all vectors equally long, so that the angle to a query orders them by inner product.
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, trees * BITS)).astype(np.float32)
        hashes = self.strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(hashes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=0)

    def strings(self, extended: np.ndarray) -> np.ndarray:
        bits = np.packbits(extended.astype(np.float32) @ self.planes > 0, axis=1)
        return np.ascontiguousarray(bits).view(">u4").astype(np.int64)

    def matches(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query and tree, the range of strings that share the first ``length`` bits."""
        free = (np.int64(1) << (BITS - length))[:, None]
        low = hashes & ~(free - 1)
        ranges = [np.searchsorted(self.sorted[:, t], np.stack([low[:, t], low[:, t] + free[:, 0]])) for t in range(hashes.shape[1])]
        first, last = np.stack(ranges, axis=-1)
        return first, last

    def candidates(self, queries: np.ndarray, breadth: float, least: int):
        """For each query the positions of its candidates: those under the longest prefix, common to all trees,
        with ``breadth`` times the block's size of matches beside ``least`` in each tree; else all."""
        hashes = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        short, long = np.zeros(len(queries), np.int64), np.full(len(queries), BITS)
        while (short < long).any():
            middle = (short + long + 1) // 2
            first, last = self.matches(hashes, middle)
            enough = (last - first).sum(axis=1) >= breadth * len(self.vectors) + least * self.order.shape[1]
            short, long = np.where(enough, middle, short), np.where(enough, long, middle - 1)
        first, last = self.matches(hashes, short)
        for a, b in zip(first.tolist(), last.tolist()):
            chosen = np.zeros(len(self.vectors), bool)
            for t, (i, j) in enumerate(zip(a, b)):
                chosen[self.order[i:j, t]] = True
            yield np.flatnonzero(chosen)


def best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` ids with the largest inner product, ties to the smaller id, without the query's own."""
    vectors, ids = vectors[ids != own], ids[ids != own]
    rough = vectors @ query
    if len(ids) > k:
        near = rough >= np.partition(rough, len(ids) - k)[len(ids) - k] - 1e-9 * max(1.0, float(np.abs(rough).max()))
        vectors, ids = vectors[near], ids[near]
    exact = (vectors * query).sum(axis=1)  # equal vectors get equal sums, whatever their place
    first = np.lexsort([ids, -exact])[:k]
    return ids[first], exact[first]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding",
    trees: int = 32, breadth: float = 0.7, block_rows: int = 16_384, seed: int = 3,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors and queries that are null, all zero, or hold null or non-finite
    components take no part, and only vectors with as many components as the
    query are compared.  More ``trees`` and ``breadth`` raise the recall.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        """Every row goes to one block of its own kind, and there to all blocks of the other kind."""
        spread = df.withColumn(names[0], F.pmod(F.xxhash64("id"), F.lit(own))).withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1))))
        return spread.withColumn("size", F.size("vector"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if block.num_rows and asked.num_rows:
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            ids, forest, points = block["id"].to_numpy(), Forest(matrix(block), trees, seed), matrix(asked)
            for own, query, chosen in zip(asked["id"].to_pylist(), points, forest.candidates(points, breadth, k + 1)):
                found, score = best(ids[chosen], forest.vectors[chosen], query, own, k)
                out["query_id"].append(np.full(len(found), own))
                out["vec_id"].append(found)
                out["score"].append(score)
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], types[c]) for c, v in out.items()})

    key = ["size", "block", "asked"]
    left = dealt(vectors, blocks, query_blocks, ("block", "asked")).groupBy(*key)
    right = dealt(queries, query_blocks, blocks, ("asked", "block")).groupBy(*key)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
