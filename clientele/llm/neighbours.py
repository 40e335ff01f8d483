"""Approximate nearest neighbours by forests of random-projection trees.

The vectors are dealt at random to blocks that fit in memory, so equal or crowded vectors
spread evenly. Each block grows its own forest over all its vectors. A query walks all trees
of a block through one shared priority queue, nearest split first, and its candidates are
then ranked by exact distance; the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Vectors in a block, about.
BLOCK_ROWS = 20_000
FOUND = "query_id bigint, vec_id bigint, score double"


class Forest:
    """Trees that halve their vectors by random directions until a leaf holds few."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf: int, rng: np.random.Generator):
        self.vectors, self.roots = vectors, []
        self.splits: list[tuple[np.ndarray, float, int, int] | np.ndarray] = []
        for _ in range(trees):
            self.roots.append(self._grow(np.arange(len(vectors)), leaf, rng))

    def _grow(self, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        at = len(self.splits)
        self.splits.append(rows)
        if len(rows) > leaf:
            a, b = self.vectors[rng.choice(rows, 2, replace=False)]
            direction = a - b
            length = np.linalg.norm(direction)
            if length > 0:
                direction = direction / length
                places = self.vectors[rows] @ direction
                middle = float(np.median(places))
                left = places < middle
                if 0 < left.sum() < len(rows):
                    lower, upper = self._grow(rows[left], leaf, rng), self._grow(rows[~left], leaf, rng)
                    self.splits[at] = (direction, middle, lower, upper)
        return at

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Rows of the leaves nearest to the query over all trees, until at least so many are found."""
        queue = [(0.0, root) for root in self.roots]
        heapify(queue)
        found, n = np.zeros(len(self.vectors), bool), 0
        while queue and n < least:
            far, at = heappop(queue)
            split = self.splits[at]
            while isinstance(split, tuple):
                direction, middle, lower, upper = split
                side = float(query @ direction) - middle
                near, other = (upper, lower) if side >= 0 else (lower, upper)
                heappush(queue, (max(far, abs(side)), other))
                split = self.splits[near]
            n += len(split) - int(found[split].sum())
            found[split] = True
        return np.flatnonzero(found)


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `embedding` in double precision of all vectors that have a direction."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select("vec_id", v.alias("embedding")).where(finite & F.exists("embedding", lambda x: x != 0))


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 10, share: float = 0.5, trees: int = 24, leaf: int = 64, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The `k` nearest `vectors` of each query by Euclidean distance, as `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `embedding`. A query never finds its own id; ties go to the
    smaller id. Vectors that are null or zero, or hold null or non-finite numbers, take no part,
    and only vectors of equal length are compared. Repeated rows count once. `share` of each
    block, and at least 200 vectors for each neighbour, is ranked exactly: more finds more true
    neighbours and takes longer.
    """
    rows = usable(vectors)
    blocks = max(1, -(-rows.count() // block_rows))
    scattered = rows.select(F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "*")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "*")

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, ids, held, forests = None, [], [], {}

        def grown(length: int) -> tuple[np.ndarray, Forest] | None:
            """The forest over the block's vectors of one length."""
            if length not in forests:
                own = {i: v for i, v in zip(ids, held, strict=True) if len(v) == length}
                names = np.array(sorted(own), np.int64)
                data = np.array([own[i] for i in names.tolist()], float).reshape(len(names), length)
                forests[length] = (names, Forest(data, trees, leaf, np.random.default_rng(place)))
            return forests[length]

        for batch in batches:
            found = []
            for block, asks, vec_id, vector in batch.itertuples(index=False):
                if block != place:
                    place, ids, held, forests = block, [], [], {}
                if not asks:
                    ids.append(vec_id)
                    held.append(vector)
                    continue
                names, forest = grown(len(vector))
                rows = forest.candidates(vector, max(200 * k, int(share * len(names))))
                rows = rows[names[rows] != vec_id]
                distance = np.sqrt(((forest.vectors[rows] - vector) ** 2).sum(axis=1))
                best = np.lexsort((names[rows], distance))[:k]
                found += [(vec_id, *x) for x in zip(names[rows[best]].tolist(), distance[best].tolist(), strict=True)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = scattered.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
