"""Exact nearest vectors by inner product, with a KD-tree for each shard of vectors.

Every query first searches the shard it would lie in. The k-th score it finds
there goes along to the other shards, whose trees skip every box that cannot
reach it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored

SHARD_ROWS = 20_000
LEAF_ROWS = 256
#: Below every score.
NOTHING = -(1 << 63)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null for a vector that is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; short ones end with zeros, and components beyond ``width`` are left out."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    found = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found[:, :width]


class KDTree:
    """Median splits of the widest side; every node has the tight box of its rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        low, high = [], []
        waiting = [(np.arange(len(ids)), None, 0)]
        while waiting:
            own, parent, side = waiting.pop()
            node = len(self.rows)
            if parent is not None:
                pair = list(self.children[parent])
                pair[side] = node
                self.children[parent] = tuple(pair)
            some = rows[own]
            low.append(some.min(axis=0))
            high.append(some.max(axis=0))
            self.rows.append(own)
            widest = int(np.argmax(high[-1] - low[-1])) if rows.shape[1] else 0
            if len(own) <= LEAF_ROWS or not rows.shape[1] or high[-1][widest] == low[-1][widest]:
                self.children.append(None)
                continue
            self.children.append((0, 0))
            order = np.argpartition(some[:, widest], len(own) // 2)
            waiting += [(own[order[: len(own) // 2]], node, 0), (own[order[len(own) // 2 :]], node, 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.leaves = {i: (ids[own], rows[own]) for i, own in enumerate(self.rows) if self.children[i] is None}

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of ``least`` or more, ties to the smaller id; the best box comes first."""
        scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < least:
                break
            if self.children[node] is not None:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            leaf_ids, leaf = self.leaves[node]
            found = (leaf.astype(query.dtype, copy=False) @ query).astype(np.int64)
            good = (found >= least) & (leaf_ids != query_id)
            if good.any():
                scores, ids = np.append(scores, found[good]), np.append(ids, leaf_ids[good])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
                if len(scores) == k:
                    least = max(least, int(scores[-1]))
        return scores, ids


def search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best of each query's shard. ``queries`` has shard, id, vector and least."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree, width = None, [], None, 0
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            asked = batch.column("least").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asked.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if shards[a] != shard:
                    shard, held, tree = shards[a], [], None
                if not asked[a]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if tree is None:
                    rows = pa.Table.from_batches(held)
                    own = matrix(rows.column("vector").combine_chunks())
                    width = own.shape[1]
                    # Doubles hold all scores exactly up to 2**53, and multiply faster.
                    small = width * float(np.abs(own).max(initial=0)) ** 2 < 1 << 50
                    tree = KDTree(rows.column("id").to_numpy(), own.astype(np.float64) if small else own)
                asking = matrix(part.column("vector"), width)
                largest = max(float(np.abs(side).max(initial=0)) for side in (tree.low, tree.high))
                exact = asking.astype(np.float64) if float(np.abs(asking).max(initial=0)) * largest * max(width, 1) < 1 << 53 else asking
                low, high = (side.astype(exact.dtype, copy=False) for side in (tree.low, tree.high))
                bounds = np.maximum(exact, 0) @ high.T + np.minimum(exact, 0) @ low.T
                out = []
                for i, (query_id, least) in enumerate(zip(part.column("id").to_pylist(), part.column("least").to_pylist())):
                    scores, ids = tree.search(query_id, exact[i], bounds[i], k, least)
                    out.append((np.full(len(ids), query_id), ids, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[c] for x in out])) for c in range(3)], names=["query_id", "vec_id", "score"])

    rows = vectors.select("shard", "id", "vector", F.lit(None).cast("long").alias("least")).unionByName(queries.select("shard", "id", "vector", "least"))
    ordered = rows.repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("least"))
    return ordered.mapInArrow(searched, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of all other vectors for each query.

    Scores are inner products of floor(scale * x); ties go to the smaller id.
    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part. Short vectors count as ending with zeros. A
    row that repeats an id is found again, but not by a query of that id.
    """
    usable = stored(
        vectors.select(F.col(id_column).cast("long").alias("id"), is_query.alias("query"), whole_numbers(F.col(vector_column), scale).alias("vector")).where("id is not null and vector is not null")
    )
    shards = usable.count() // SHARD_ROWS + 1
    rows = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    asked = rows.where("query").dropDuplicates(["id"])
    near = stored(search_shards(rows, asked.withColumn("least", F.lit(NOTHING)), k))
    found = near
    if shards > 1:
        reached = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
        far = asked.join(reached, asked["id"] == reached["query_id"], "left").select(
            "id", "vector", F.coalesce("kth", F.lit(NOTHING)).alias("least"), F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))).alias("shard")
        )
        found = near.unionByName(search_shards(rows, far, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
