"""Exact top-k search by inner product, reading sorted lists in order.

Within a block of vectors, every dimension has its values in sorted order.  A
query reads all lists from their best end at the same pace.  What it has read
gives each vector a lower and an upper bound; the last values read bound every
vector not met yet.  Reading stops when no such outsider can qualify, and the
few vectors whose upper bound is still high enough get their final score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tteflow.session import write_stage

#: Vectors per block: of the searched table, and of the queries.
BLOCK, QUERY_BLOCK = 16384, 2048
#: Vectors whose lists are read together; what one piece finds sets the bar for the next.
PIECE = 2048


class SortedLists:
    """The vectors of one piece with each dimension's values in sorted order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rising = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.order = np.stack([rising, rising[:, ::-1]])
        self.values = np.take_along_axis(vectors.T[None], self.order, axis=2).astype(np.float64)
        self.reach = np.abs(self.values[0][:, [0, -1]]).max(axis=1)

    def top(self, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows other than ``query_id`` that can be among the ``k`` best, ties included, and their scores.

        Rows that cannot reach a score of ``floor`` are left out.  All bounds come from
        values read in order; vectors are looked up for the final scores only.
        """
        n, dims = self.vectors.shape
        side, lists = (query > 0).astype(int), np.arange(dims)
        weight = query.astype(np.float64)
        last, worst = (self.values[side, lists, end] * weight for end in (0, -1))
        size = float(np.abs(weight) @ self.reach)
        slack = 1e-12 * size  # rounding of the bounds
        other = self.ids != query_id
        # What the values read add to each vector's least possible score.
        raised, depth = np.zeros(n), 0
        while depth < n and last.sum() >= floor - slack:
            end = min(n, depth + max(1, n // 16))
            gains = self.values[side, lists, depth:end] * weight[:, None]
            raised += np.bincount(self.order[side, lists, depth:end].ravel(), (gains - worst[:, None]).ravel(), n)
            last, depth = gains[:, -1], end
            lower = raised[other]
            if len(lower) >= k:
                floor = max(floor, np.partition(lower, -k)[-k] + worst.sum())
        if not depth:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        read = self.order[side, lists, :depth].ravel()
        upper = last.sum() + raised - np.bincount(read, np.repeat(last - worst, depth), n)
        rows = np.flatnonzero(other & (upper >= floor - 4 * slack))
        if size < 2**62:
            return rows, self.vectors[rows] @ query
        longs = np.iinfo(np.int64)
        exact = [sum(int(a) * int(b) for a, b in zip(self.vectors[r], query)) for r in rows]
        return rows, np.array([min(max(e, longs.min), longs.max) for e in exact], np.int64)


def _search(k: int):
    """Function for one pair of blocks: the k best of the searched block per query."""

    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}, dtype="int64")
        ids, vectors = block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy())
        # Long vectors come first: they can have the highest scores.
        order = np.argsort(-np.square(vectors.astype(np.float64)).sum(axis=1), kind="stable")
        asked = [(i, np.asarray(v)) for i, v in zip(queries["vec_id"], queries["vector"])]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for start in range(0, len(order), PIECE):
            piece = order[start:start + PIECE]
            lists = SortedLists(ids[piece], vectors[piece])
            for i, (query_id, query) in enumerate(asked):
                found, scores = best[i]
                rows, new = lists.top(query_id, query, k, scores[-1] if len(scores) == k else -np.inf)
                found, scores = np.append(found, lists.ids[rows]), np.append(scores, new)
                first = np.lexsort((found, ~scores))[:k]
                best[i] = found[first], scores[first]
        sizes = [len(found) for found, _ in best]
        return pd.DataFrame({
            "query_id": np.repeat(queries["vec_id"].to_numpy(), sizes), "query": np.repeat(queries["query"].to_numpy(), sizes),
            "vec_id": np.concatenate([found for found, _ in best]), "score": np.concatenate([s for _, s in best])})

    return run


def quantised(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """``vec_id`` and the integer ``vector``: floor(levels * x) of every component.

    Vectors that are null or empty, or hold a null or non-finite component, and
    rows without an id are left out.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * levels))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & ~bad).select("vec_id", whole.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Both tables have ``vec_id`` and a ``vector`` of long integers; only vectors of equal
    length are compared, and never a vector with its own id.  Ties go to the
    smaller id.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; scores beyond the range of a long are cut to it.  Repeated rows of
    ``vectors`` count each, repeated queries are answered once, and an empty table
    gives an empty result.
    """
    vectors = write_stage(vectors.select("vec_id", "vector", F.size("vector").alias("dims")), "search_vectors")
    queries = queries.select("vec_id", "vector", F.size("vector").alias("dims"), F.xxhash64("vector").alias("query"))
    queries = write_stage(queries.distinct(), "search_queries")
    blocks = max(1, -(-vectors.count() // block))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    # Copies of one id are dealt over all blocks by their place in the table.
    block_of = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    query_block_of = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    asked = queries.withColumns({
        "q": query_block_of, "b": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    searched = vectors.withColumn("b", block_of).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    pairs = asked.groupBy("dims", "q", "b").cogroup(searched.groupBy("dims", "q", "b"))
    found = pairs.applyInPandas(_search(k), "query_id long, query long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
