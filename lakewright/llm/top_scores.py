"""Exact highest inner products between query vectors and all vectors, without random access.

Vectors lie in blocks.  For each component a block keeps its vectors sorted by value,
and a query reads these lists from its best end, some rows at a time.  Values read so
far give every vector a lower and an upper bound on its score; once fewer than all
vectors can still reach the best k lower bounds, only those are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.llm.batches import stored

#: Vectors in a block: at 64 components, 2 MB as 64-bit numbers.
BLOCK_VECTORS = 4096
QUERY_VECTORS = 512
#: Parts of a list read in one step.
STEPS = 8


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    )


def vector_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack rows (``id long, vector array<long>``) into ``ids, vectors binary, width int``, at most ``size`` in each.

    Shorter vectors are filled up with zeros.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.iloc[start : start + size]
                width = max(map(len, part["vector"]))
                packed = np.zeros((len(part), width), np.int64)
                for row, vector in zip(packed, part["vector"]):
                    row[: len(vector)] = vector
                ids = part["id"].to_numpy(np.int64)
                yield pd.DataFrame({"ids": [ids.tobytes()], "vectors": [packed.tobytes()], "width": [width]})

    return vectors.mapInPandas(run, "ids binary, vectors binary, width int")


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the block's ``k`` best vectors: ``query id, vector ids, scores``.  A query's own id is left out."""
    lists = np.sort(vectors, axis=0)  # each component's values; large ones help positive weights, small ones negative
    gain, loss = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids
    waiting = np.arange(len(queries))
    for step in range(1, STEPS + 1):
        depth = math.ceil(len(vectors) * step / STEPS)
        high, low = lists[-depth], lists[depth - 1]
        above, below = vectors >= high, vectors <= low
        # Values not read yet lie between the last one read and the far end of their list.
        upper = gain[waiting] @ np.maximum(vectors, high).T + loss[waiting] @ np.minimum(vectors, low).T
        lower = gain[waiting] @ np.where(above, vectors, lists[0]).T + loss[waiting] @ np.where(below, vectors, lists[-1]).T
        upper[own[waiting]] = lower[own[waiting]] = -np.inf
        kth = np.partition(lower, -k, axis=1)[:, -k] if k <= len(vectors) else np.full(len(waiting), -np.inf)
        open_still = (upper >= kth[:, None]) & ~own[waiting]
        settled = (open_still.sum(axis=1) <= max(4 * k, len(vectors) // 16)) | (step == STEPS)
        for row in np.flatnonzero(settled):
            left = np.flatnonzero(open_still[row])
            scores = vectors[left] @ queries[waiting[row]]
            best = np.lexsort((ids[left], -scores))[:k]
            yield int(query_ids[waiting[row]]), ids[left][best], scores[best].astype(np.int64)
        waiting = waiting[~settled]
        if not len(waiting):
            return


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of every query with all ``vectors``: ``query_id, rank, key, score``.

    Both tables have ``key long`` and ``vector array<long>``, whole numbers whose products stay below 2**53.  Ties go
    to the smaller key; a query gets fewer rows if there are fewer vectors.  Vectors with a query's own key are left
    out for it.  Rows without a key, without a vector or with a null component take no part; vectors of unequal length
    are filled up with zeros.  A repeated query key counts once, with its smallest vector; repeated rows of
    ``vectors`` each take a rank.
    """

    def rows(table: DataFrame) -> DataFrame:
        held = table.select(table[key].cast("long").alias("id"), table[vector].alias("vector"))
        return held.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))

    asked = rows(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    packs = stored(vector_blocks(asked, QUERY_VECTORS), "queries")
    blocks = stored(vector_blocks(rows(vectors), BLOCK_VECTORS), "vectors")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids, query_ids = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.query_ids, np.int64)
                shape = max(pair.width, pair.query_width)
                held, asks = np.zeros((len(ids), shape)), np.zeros((len(query_ids), shape))
                held[:, : pair.width] = np.frombuffer(pair.vectors, np.int64).reshape(len(ids), -1)
                asks[:, : pair.query_width] = np.frombuffer(pair.queries, np.int64).reshape(len(query_ids), -1)
                found = list(best_in_block(asks, query_ids, held, ids, k))
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                        "id": np.concatenate([i for _, i, _ in found]),
                        "score": np.concatenate([s for _, _, s in found]),
                    }
                )

    # Every block meets every pack of queries; both are few, and each is read as a whole.
    pairs = blocks.crossJoin(packs.toDF("query_ids", "queries", "query_width"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.mapInPandas(run, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
