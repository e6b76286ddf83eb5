"""Vectors of a group that lie within an angle of each other, by an exact metric range join.

Angles between vectors are a metric. Some vectors of large groups serve as
pivots, and every vector belongs to the cell of the pivot nearest to it. By the
triangle inequality, a neighbour in another cell lies no further from that
cell's pivot than the cell's radius and the angle allow, so a vector is copied
only to cells that may hold one. Cells are then joined independently, large ones
in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored
from carelake.operators.graph import connected_components

#: Vectors to a pivot, and to a part of a cell: what a task holds at a time.
CELL_ROWS = 8_000
#: About as many pivots as there are at most; beyond, cells grow and are joined in more parts.
MOST_PIVOTS = 4_096
#: Rows compared with a part at a time.
ASKED_ROWS = 512
#: More than rounding can add to an angle.
SLACK = 1e-6

VECTOR = "vector array<double>"


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one width as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def angles(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ others.T, -1, 1))


def runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """From where to where all ``keys`` stay the same."""
    if len(keys[0]):
        cuts = np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys])) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys[0])])


def in_cells(nodes: DataFrame, widest: float, cell_rows: int) -> DataFrame:
    """(grp, cell, node, copies, vector, own) of every vector in its cell, and in each that may hold a neighbour.

    Of two neighbours in different cells, the one in the later cell visits the other.
    """
    spark = nodes.sparkSession
    each = max(cell_rows, nodes.count() // MOST_PIVOTS)
    drawn = nodes.where(F.pmod("node", F.lit(each)) == 0).orderBy("grp", "node").select("grp", "vector").toArrow()
    grp, rows = drawn.column("grp").to_numpy(), drawn.column("vector").combine_chunks()
    pivots = spark.sparkContext.broadcast({int(grp[a]): unit_rows(rows[a:b]) for a, b in runs(grp)})

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grp = batch.column("grp").to_numpy()
            cell, angle = np.zeros(len(grp), np.int32), np.zeros(len(grp))
            for own in np.unique(grp).tolist():
                if own in pivots.value:
                    at = np.flatnonzero(grp == own)
                    apart = angles(unit_rows(batch.column("vector").take(pa.array(at))), pivots.value[own])
                    cell[at], angle[at] = apart.argmin(axis=1), apart.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(angle)], names=[*batch.schema.names, "cell", "angle"])

    homes = stored(nodes.select("grp", "node", "copies", "vector").mapInArrow(assigned, f"grp long, node long, copies long, {VECTOR}, cell int, angle double"))
    if not len(drawn):
        return homes.select("grp", "cell", "node", "copies", "vector", F.lit(True).alias("own"))
    chosen = spark.createDataFrame([(g, c) for g, own in pivots.value.items() for c in range(len(own))], "grp long, cell int")
    reach = {(r["grp"], r["cell"]): r["radius"] for r in homes.join(F.broadcast(chosen), ["grp", "cell"]).groupBy("grp", "cell").agg(F.max("angle").alias("radius")).collect()}
    radii = spark.sparkContext.broadcast({g: np.array([reach.get((g, c), -np.inf) for c in range(len(own))]) for g, own in pivots.value.items()})

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grp, cell, angle = (batch.column(c).to_numpy() for c in ("grp", "cell", "angle"))
            for own in np.unique(grp).tolist():
                if len(pivots.value.get(own, ())) < 2:
                    continue
                at = np.flatnonzero(grp == own)
                apart = angles(unit_rows(batch.column("vector").take(pa.array(at))), pivots.value[own])
                near = (apart <= angle[at, None] + 2 * widest + SLACK) & (apart <= radii.value[own] + widest + SLACK)
                near &= np.arange(apart.shape[1]) < cell[at, None]
                row, target = np.nonzero(near)
                for a in range(0, len(row), 10_000):
                    part = batch.take(pa.array(at[row[a : a + 10_000]]))
                    yield pa.RecordBatch.from_arrays([part.column("grp"), pa.array(target[a : a + 10_000].astype(np.int32)), *(part.column(c) for c in ("node", "copies", "vector"))], names=["grp", "cell", "node", "copies", "vector"])

    visitors = homes.mapInArrow(visiting, f"grp long, cell int, node long, copies long, {VECTOR}")
    return homes.select("grp", "cell", "node", "copies", "vector", F.lit(True).alias("own")).unionByName(visitors.withColumn("own", F.lit(False)))


class Part:
    """Vectors of one part of a cell: how many others each is linked with, and which are linked with each other."""

    def __init__(self, node: np.ndarray, copies: np.ndarray, rows: np.ndarray, cosine: float):
        self.node, self.copies, self.rows, self.cosine = node, copies, rows, cosine
        self.links = np.zeros(len(node), np.int64)
        # For each vector, one that it is linked with through others.
        self.leader = np.arange(len(node))

    def compare(self, node: np.ndarray, copies: np.ndarray, rows: np.ndarray, first: int | None = None) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """The links of some rows, and pairs that join what was apart before; ``first`` is their place if they are in this part."""
        near = rows @ self.rows.T >= self.cosine
        if first is not None:
            near &= np.arange(len(self.node)) < np.arange(first, first + len(rows))[:, None]
        self.links += copies @ near
        joins = []
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            leaders = np.unique(self.leader[near[i]])
            joins += [(int(node[i]), int(self.node[leader])) for leader in leaders]
            if len(leaders) > 1:
                self.leader[np.isin(self.leader, leaders[1:])] = leaders[0]
            if first is not None:
                self.leader[first + i] = leaders[0]
        return near @ self.copies, joins


def linked_in_cells(members: DataFrame, cosine: float, part_rows: int) -> DataFrame:
    """(a, b, n), stored: vector ``a`` has ``n`` more links, or, where ``b`` is given, is linked with it.

    Pairs are not listed one by one: those listed suffice to connect all that are linked.
    """
    large = members.where("own").groupBy("grp", "cell").agg(F.floor(F.count("*") / part_rows).cast("int").alias("more")).where("more > 0")
    placed = members.join(large, ["grp", "cell"], "left").withColumn("parts", F.coalesce("more", F.lit(0)) + 1)
    home = F.when(F.col("own"), F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).otherwise(F.col("parts"))
    # A vector is compared with its own part and all before it, a visitor with all.
    sent = placed.withColumn("home", home).withColumn("part", F.explode(F.sequence(F.lit(0), F.least("home", F.col("parts") - 1))))
    sent = sent.select("grp", "cell", "part", (F.col("part") < F.col("home")).alias("asks"), "node", "copies", "vector")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, part = None, [], None

        def found(a: np.ndarray, n: np.ndarray, joins: list[tuple[int, int]]) -> pa.RecordBatch:
            a, n = a[n > 0], n[n > 0]
            columns = [[*a.tolist(), *(x for x, _ in joins)], [*[None] * len(a), *(y for _, y in joins)], [*n.tolist(), *[0] * len(joins)]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "n"])

        def gathered() -> Iterator[pa.RecordBatch]:
            nonlocal part
            part = Part(*(np.concatenate([h[c] for h in held]) for c in range(3)), cosine)
            for a in range(0, len(part.node), ASKED_ROWS):
                some = slice(a, a + ASKED_ROWS)
                yield found(part.node[some], *part.compare(part.node[some], part.copies[some], part.rows[some], a))

        for batch in batches:
            keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("grp", "cell", "part", "asks")]
            node, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
            for a, b in runs(*keys):
                if key != (own := tuple(k[a] for k in keys[:3])):
                    if held and part is None:
                        yield from gathered()
                    if part is not None:
                        yield found(part.node, part.links, [])
                    key, held, part = own, [], None
                rows = unit_rows(batch.column("vector").slice(a, b - a))
                if not keys[3][a]:
                    held.append((node[a:b], copies[a:b], rows))
                elif held:
                    if part is None:
                        yield from gathered()
                    for c in range(a, b, ASKED_ROWS):
                        some = slice(c, min(c + ASKED_ROWS, b))
                        yield found(node[some], *part.compare(node[some], copies[some], rows[c - a : some.stop - a]))
        if held and part is None:
            yield from gathered()
        if part is not None:
            yield found(part.node, part.links, [])

    keys = ["grp", "cell", "part"]
    return stored(sent.repartition(*keys).sortWithinPartitions(*keys, "asks").mapInArrow(joined, "a long, b long, n long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.98, cell_rows: int = CELL_ROWS, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    Two rows are linked if their groups are equal and the cosine of their
    vectors is ``cosine`` or more; ``component_id`` is the smallest id that
    links reach, and the row that has it is kept. Rows without a group, null and
    zero vectors and those with null or non-finite components are linked with
    nothing, nor are vectors of different lengths. Each repeated row counts.
    Rows without an id are linked like others and have no component_id of their
    own; they are kept if they are linked with no row that has one.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col(group_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.when(usable, F.xxhash64(group_column, F.size(vector))).alias("grp"), vector.alias("vector"))
    rows = stored(rows.select("vec_id", "grp", F.when(F.col("grp").isNotNull(), F.xxhash64("grp", "vector")).alias("node"), "vector"))
    # Equal vectors are compared once.
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.min(F.struct("grp", "vector")).alias("one"))
    nodes = stored(nodes.select("node", "copies", "first", "one.*"))
    found = linked_in_cells(in_cells(nodes, float(np.arccos(cosine)), cell_rows), cosine, cell_rows)
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    labels = stored(connected_components(found.where("b is not null")))
    known = stored(nodes.select("node", "copies", "first").join(counts, "node", "left").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    least = known.groupBy("label").agg(F.min("first").alias("component_id"))
    summary = known.join(least, "label").select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.join(summary, "node").select("vec_id", "n_links", "component_id")
    alone = rows.where("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
