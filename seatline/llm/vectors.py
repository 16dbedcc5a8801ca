"""Exact search for the vectors with the highest inner products, with a KD-tree per shard.

Candidates are dealt out evenly over shards, and every shard gets a tree: median splits of the
widest dimension with tight bounding boxes. A box bounds the inner product of a query with
everything in it. Each query visits nodes in the order of their bounds and stops as soon as no
node can improve its list.

Each block of queries first searches one shard. The k-th score found there goes along to all other
shards, where most of the tree can then be skipped. Queries and candidates meet block by shard, so
a task holds a few thousand of each whatever the size of the tables.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatline.llm.storage import small_text_batches, stored

LEAF = 64
FOUND = "query_id long, vec_id long, score long"


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 256.0,
                       shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` best other vectors for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Components of ``embedding`` are turned into ``floor(scale * x)``; the score is their integer inner
    product, ties go to the smaller ``vec_id``. Vectors that are missing or hold a missing or infinite
    component or NaN take no part. Vectors are compared with those of their own length. Of rows that share a
    ``vec_id``, the one with the smallest components counts. Components must stay below 2**53 when
    scaled, and so must the scores.
    """
    small_text_batches(vectors.sparkSession, rows=10_000)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where("vec_id is not null").where(usable)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("vector"))
            .withColumn("size", F.size("vector")))
    rows = stored(rows.withColumn("is_query", is_query), "vectors")
    counts = rows.agg(F.count("*"), F.sum(F.col("is_query").cast("long"))).first()
    shards, blocks = -(-counts[0] // shard_rows) or 1, -(-(counts[1] or 0) // block_rows) or 1
    dealt = F.xxhash64("vec_id")
    candidates = rows.select("size", "vec_id", "vector", F.pmod(dealt, F.lit(shards)).cast("int").alias("shard"))
    queries = rows.where("is_query").select(
        F.col("size").alias("size"), F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"), F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"))

    # The first shard of a block; blocks start at different ones.
    home = F.pmod("block", F.lit(shards))
    none = queries.withColumns({"kth_score": F.lit(None).cast("long"), "kth_id": F.lit(None).cast("long")})
    first = stored(_search(none.withColumn("shard", home), candidates, blocks, shards, k, first=True), "first-shard")
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min(F.struct("score", (-F.col("vec_id")).alias("order"))).alias("last"))
    known = queries.join(kth, "query_id", "left").select(
        *queries.columns, F.when(F.col("n") >= k, F.col("last.score")).alias("kth_score"),
        F.when(F.col("n") >= k, -F.col("last.order")).alias("kth_id"))
    others = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
    found = first.unionByName(_search(others, candidates, blocks, shards, k, first=False))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(queries: DataFrame, candidates: DataFrame, blocks: int, shards: int, k: int, first: bool) -> DataFrame:
    """Search each query's ``shard`` for up to ``k`` vectors that come before its k-th known one."""
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meeting = candidates.withColumn("block", block)
    same = F.pmod("block", F.lit(shards)) == F.col("shard")
    meeting = meeting.where(same if first else ~same)

    def search(here: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(here) and len(asked):
            tree = Tree(_matrix(here.column("vector")), here.column("vec_id").to_numpy())
            found = tree.search(_matrix(asked.column("vector")), asked.column("query_id").to_pylist(), k,
                                asked.column("kth_score").to_pylist(), asked.column("kth_id").to_pylist())
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    key = ("size", "block", "shard")
    return meeting.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(search, FOUND)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


class Tree:
    """A KD-tree in arrays: node i covers rows start[i] to stop[i]; its children are left[i] and left[i] + 1."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids)
        start, stop, left, low, high, least = [0], [len(ids)], [], [], [], []
        node = 0
        while node < len(start):
            a, b = start[node], stop[node]
            rows = order[a:b]
            here = vectors[rows]
            low.append(here.min(0))
            high.append(here.max(0))
            least.append(ids[rows].min())
            width = high[-1] - low[-1]
            if b - a > LEAF and width.size and width.max() > 0:
                middle = (b - a) // 2
                order[a:b] = rows[np.argpartition(here[:, width.argmax()], middle)]
                left.append(len(start))
                start += (a, a + middle)
                stop += (a + middle, b)
            else:  # few rows or all equal: by id, so that ties keep the smallest
                order[a:b] = rows[np.argsort(ids[rows])]
                left.append(0)
            node += 1
        self.vectors, self.ids = vectors[order], ids[order]
        self.start, self.stop, self.left, self.least = start, stop, left, least
        self.low, self.high = np.array(low), np.array(high)

    def search(self, queries: np.ndarray, query_ids: list[int], k: int, kth_score: list[int | None],
               kth_id: list[int | None]) -> list[tuple[int, int, int]]:
        """(query, id, score) of the up to ``k`` best rows per query that come before the given k-th ones."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for i, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
            # The worst of the list is its first: lowest score, then largest id.
            worst = (-np.inf, 0) if kth_score[i] is None else (kth_score[i], -kth_id[i])
            best: list[tuple[float, int]] = []
            open_nodes = [(-bounds[i, 0], 0)]
            while open_nodes:
                bound, node = heapq.heappop(open_nodes)
                if -bound < worst[0]:
                    break
                if (-bound, -self.least[node]) <= worst:
                    continue
                if child := self.left[node]:
                    for n in (child, child + 1):
                        heapq.heappush(open_nodes, (-bounds[i, n], n))
                    continue
                a, b = self.start[node], self.stop[node]
                scores, ids = self.vectors[a:b] @ query, self.ids[a:b]
                for j in np.flatnonzero(scores >= worst[0]):
                    entry = (scores[j], -int(ids[j]))
                    if entry > worst and ids[j] != own:
                        heapq.heappush(best, entry)
                        if len(best) > k:
                            heapq.heappop(best)
                        if len(best) == k:
                            worst = max(worst, best[0])
            found += ((own, -negative, int(score)) for score, negative in best)
        return found
