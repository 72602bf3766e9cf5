"""Exact top-k inner-product search over sorted lists, without random access.

Each block of vectors keeps, for every dimension, its entries sorted by value.
All queries of a batch read the lists at the same pace, from the largest entries
where their own component is positive and from the smallest where it is negative.
What has been read of a vector bounds its score: an unread entry is no worse than
the far end of its list and no better than the entry where reading stands. Reading
stops for a query once few vectors can still reach its k-th best lower bound; only
then are the full scores of those vectors worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = (0.35, 0.5, 0.65, 0.8)  # depths, as shares of a list, at which bounds are compared
BLOCK = 8192
QUERY_BLOCK = 4096
BATCH = 512  # queries whose bounds are held at a time


class SortedLists:
    """A block of whole-number vectors with one list per dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the k best vectors not under its ``own`` id; ties to the smaller id."""
        n, dims = self.vectors.shape
        # Sums of products are whole numbers, which float32 holds exactly up to 2**24.
        largest = dims * np.abs(queries).max(initial=0) * np.abs(self.vectors).max(initial=0)
        real = np.float32 if largest < 1 << 24 else np.float64
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(real)
        columns = np.arange(dims)
        first, last = self.vectors[self.order[0], columns], self.vectors[self.order[-1], columns]
        # What has been read, from the top and from the bottom; unread entries stand at their list's far end.
        low = np.hstack([np.broadcast_to(first, (n, dims)), np.broadcast_to(last, (n, dims))]).astype(real)
        unread = np.ones((n, 2 * dims), bool)
        candidates: list[np.ndarray | None] = [None] * len(queries)
        waiting, begin = np.arange(len(queries)), 0
        few = max(4 * k, n // 50)
        for end in (int(share * n) for share in STEPS):
            if end <= begin or not len(waiting):
                continue
            for at, side in ((self.order[n - end : n - begin], columns), (self.order[begin:end], columns + dims)):
                low[at, side] = self.vectors[at, columns]
                unread[at, side] = False
            begin = end
            frontier = np.hstack([self.vectors[self.order[n - end], columns], self.vectors[self.order[end - 1], columns]])
            high = np.where(unread, frontier.astype(real), low)
            still = []
            for batch in np.array_split(waiting, -(-len(waiting) // BATCH)):
                others = self.ids != own[batch, None]
                floor = np.where(others, weights[batch] @ low.T, -np.inf)
                reached = np.partition(floor, n - k, axis=1)[:, n - k] if n > k else np.full(len(batch), -np.inf)
                possible = others & (weights[batch] @ high.T >= reached[:, None])
                for i, row in zip(batch, possible, strict=True):
                    candidates[i] = np.flatnonzero(row)
                    if len(candidates[i]) > few:
                        still.append(i)
            waiting = np.array(still, int)
        found = []
        for i, query in enumerate(queries):
            at = np.flatnonzero(self.ids != own[i]) if candidates[i] is None else candidates[i]
            scores = self.vectors[at] @ query
            best = np.lexsort((self.ids[at], -scores))[:k]
            found.append((self.ids[at][best], scores[best]))
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a group, all of one length, as doubles; sums of products stay exact below 2**53."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k largest inner products with all vectors but its own.

    Both tables need ``vec_id`` (bigint) and ``vector`` (an array of whole
    numbers); other columns are ignored. Vectors are compared with those of the
    same length. Rows with a null id, a null vector or a null component take no
    part, and repeated rows count once. Returns query_id, rank from 1, vec_id and
    score, ties going to the smaller vec_id; fewer than k rows when there are fewer
    other vectors, and none for an empty table.

    Blocks of queries meet blocks of vectors, each pair in a task of its own; only
    k rows per query leave a pair.
    """
    def usable(df: DataFrame) -> DataFrame:
        ok = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        return df.select("vec_id", "vector").where(ok).distinct().withColumn("dims", F.size("vector"))

    vectors, queries = usable(vectors), usable(queries)
    blocks = -(-vectors.count() // BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    vectors = vectors.withColumns({"block": block(blocks), "query_block": every(query_blocks)})
    queries = queries.withColumns({"query_block": block(query_blocks), "block": every(blocks)})
    keys = ["dims", "block", "query_block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            own = left.column("vec_id").to_numpy()
            lists = SortedLists(right.column("vec_id").to_numpy(), _matrix(right))
            for query, (ids, scores) in zip(own, lists.search(_matrix(left), own, k), strict=True):
                found.append((np.full(len(ids), query), ids, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = (
        queries.groupBy(*keys)
        .cogroup(vectors.groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
