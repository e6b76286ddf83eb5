"""Documents linked by the Jaccard similarity of their word shingles.

PartEnum: sets are put into bands of near-equal size. For each band the domain
of shingles is cut into partitions and these into parts, as many as a set of
that size can differ in and still be similar. Subsets of a partition's parts
are enumerated; the content of each is a signature, and similar sets share one.
Sets that share signatures are compared by parity sketches, which bound their
difference from below, and what the sketches leave is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.anchors import mixed
from carelake.llm.common import binary_array, identified, stored, text_slices
from carelake.llm.words import word_hashes
from carelake.operators.graph import connected_components

#: Parts of a partition, and how many of them may differ between sets that share a signature of the rest.
PARTS, BROKEN = 2, 1
#: Shingles for each part of a partition in the smallest sets of a band; a band's largest sets have twice as many.
FILL = 1.5
SIGNATURES_PER_BUCKET = 1_000_000
#: Earlier groups that are listed with a set, so that a pair is not reported again; a shorter list repeats pairs but loses none.
LISTED = 32


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text end to end, and the number before each text (and in all)."""
    words, before = word_hashes(texts, lower=True)
    if not len(words):
        return words, before
    grams = np.zeros(len(words), np.uint64)
    counts = np.diff(before)
    for k in range(size):
        grams = mixed(grams) + np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))[: len(words)]
    grams = mixed(grams)
    sets = []
    for text, (start, n) in enumerate(zip(before, counts)):
        if n >= size:
            sets.append(np.unique(grams[start : start + n - size + 1]))
        elif n:
            whole = np.array([n], np.uint64)
            for word in words[start : start + n]:
                whole = mixed(whole) + word
            sets.append(mixed(whole))
        else:
            sets.append(words[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def content(sets: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(sets)))
    return np.where(np.diff(before) > 0, mixed(sums[before[1:]] - sums[before[:-1]]), np.uint64(0))


def parity_sketches(sets: np.ndarray, before: np.ndarray) -> pa.Array:
    """For each set the parities of its elements dealt to at least as many bits; a power of two, 64 or more."""
    found = []
    for start, end in zip(before, before[1:]):
        bits = 1 << max(6, int(end - start - 1).bit_length())
        odd = np.bincount((sets[start:end] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        found.append(np.packbits(odd.astype(bool), bitorder="little").tobytes())
    return pa.array(found, pa.binary())


def most_apart(sizes: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """In how many elements two sets of these sizes can differ at most and still be ``percent`` similar."""
    return (sizes + other) * (100 - percent) // (100 + percent)


def signatures(sets: np.ndarray, before: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature): sets that are ``percent`` similar but not equal have a signature in common.

    Signatures of less than two elements are left out where enough others
    remain: each element in which two sets differ spoils a known number of them.
    """
    sizes = np.diff(before)
    largest = sizes * 100 // percent
    apart = most_apart(sizes, largest, percent)
    spoilt = len(list(combinations(range(PARTS - 1), PARTS - BROKEN - 1)))
    own = np.log2(np.maximum(sizes, 1)).astype(np.int64)
    rows, found = [], []
    for band, of in ((own, apart > 0), (own + 1, (apart > 0) & (largest >= 2 << own))):
        chosen = np.flatnonzero(of)
        if not len(chosen):
            continue
        partitions = np.maximum((1 << band[chosen]) / FILL // PARTS, 1).astype(np.int64) + 1
        parts = partitions * PARTS
        first = np.append(0, np.cumsum(parts))
        n = sizes[chosen]
        element = np.arange(n.sum()) + np.repeat(before[:-1][chosen] - (np.cumsum(n) - n), n)
        hashes = sets[element]
        # Hashes are dealt by their upper 32 bits, so a part is a range of them.
        part = np.repeat(first[:-1], n) + ((hashes >> np.uint64(32)) * np.repeat(parts, n).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        count = np.bincount(part, minlength=first[-1])
        sums = np.append(np.uint64(0), np.cumsum(mixed(hashes)))
        ends = np.cumsum(count)
        value = mixed(sums[ends] - sums[ends - count])
        row = np.repeat(np.arange(len(chosen)), partitions)
        place = (np.arange(len(row)) - first[row] // PARTS + 1).astype(np.uint64) + (band[chosen][row].astype(np.uint64) << np.uint64(40))
        options = []
        for k, kept in enumerate(combinations(range(PARTS), PARTS - BROKEN)):
            signature = mixed(place) + np.uint64(k)
            for part in kept:
                signature = mixed(signature) + value[part::PARTS]
            options.append((mixed(signature), sum(count[part::PARTS] for part in kept)))
        heavy = sum(np.bincount(row, weights=held >= 2, minlength=len(chosen)) for _, held in options)
        enough = heavy > apart[chosen] * spoilt
        for signature, held in options:
            take = (held >= 2) | ~enough[row]
            rows.append(chosen[row[take]])
            found.append(signature[take])
    return (np.concatenate(rows), np.concatenate(found)) if rows else (np.empty(0, np.int64), np.empty(0, np.uint64))


def shared_groups(texts: DataFrame, shingle: int, percent: int, total: int) -> DataFrame:
    """(grp, node): the sets that share a signature, each different group of them once.

    Signatures travel in packed blocks, one for each slice of text and bucket;
    a task sends those of equal sets once.
    """
    buckets = max(1, total // 3 // SIGNATURES_PER_BUCKET + 1)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, most=8 << 20):
            sets, before = shingle_sets(batch.column("text"), shingle)
            nodes = content(sets, before)
            new = np.zeros(len(nodes), bool)
            new[np.unique(nodes, return_index=True)[1]] = True
            new &= np.fromiter((n not in seen for n in nodes.tolist()), bool, len(nodes))
            if len(seen) > 1_000_000:
                seen.clear()
            seen.update(nodes[new].tolist())
            row, signature = signatures(sets, before, percent)
            row, signature = row[new[row]], signature[new[row]]
            bucket = (signature >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            pairs = np.empty(len(row), [("signature", "<u4"), ("node", "<u8")])
            pairs["signature"], pairs["node"] = signature[order].astype(np.uint32), nodes[row[order]]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), binary_array(pairs.view(np.uint8), cuts * 12)], names=["bucket", "pairs"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def groups() -> pa.RecordBatch:
            pairs = np.frombuffer(b"".join(held), [("signature", "<u4"), ("node", "<u8")])
            order = np.lexsort((pairs["node"], pairs["signature"]))
            signature, node = pairs["signature"][order], pairs["node"][order]
            new = np.append(True, (signature[1:] != signature[:-1]) | (node[1:] != node[:-1]))
            signature, node = signature[new], node[new]
            first = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
            sizes = np.diff(np.append(first, len(signature)))
            sums = np.append(np.uint64(0), np.cumsum(mixed(node)))
            members = mixed(sums[first + sizes] - sums[first])
            once = np.zeros(len(first), bool)
            once[np.unique(members, return_index=True)[1]] = True
            take = np.repeat(once & (sizes > 1), sizes)
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(members, sizes)[take].view(np.int64)), pa.array(node[take].view(np.int64))], names=["grp", "node"])

        for batch in batches:
            for key, pairs in zip(batch.column("bucket").to_pylist(), batch.column("pairs")):
                if key != bucket and held:
                    yield groups()
                    held = []
                bucket = key
                held.append(pairs.as_py())
        if held:
            yield groups()

    blocks = texts.select("text").mapInArrow(sent, "bucket long, pairs binary").where("length(pairs) > 0")
    # A task for each bucket: dealt by hash, several of them would meet in one.
    return blocks.repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket").mapInArrow(grouped, "grp long, node long").distinct()


def plausible_pairs(groups: DataFrame, percent: int, leaders: bool) -> DataFrame:
    """(a, b) pairs of each group that the sketches leave.

    ``groups`` has grp, node, size, sketch and part. With ``leaders``, each set
    is paired with the ones that lead the group: the first that no leader
    before them may be similar to. Otherwise with all of another ``part``,
    unless ``earlier``, the first of a set's groups before this one, shows
    that both have met already.
    """
    columns = ["grp", "node", "size", "part", "sketch", *([] if leaders else ["earlier"])]

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def pairs() -> Iterator[pa.RecordBatch]:
            node, size, part = (np.array([h[i] for h in held]) for i in range(3))
            sketches = [np.frombuffer(h[3], np.uint64) for h in held]
            widths = np.array([len(s) for s in sketches])
            # Equal widths are compared as one matrix.
            blocks = {w: (np.flatnonzero(widths == w), np.stack([s for s in sketches if len(s) == w])) for w in set(widths.tolist())}
            free = np.ones(len(node), bool)
            if not leaders:
                earlier = np.full((len(node), LISTED), group)
                for row, h in zip(earlier, held):
                    row[: len(h[4])] = h[4]
            for i in range(len(node)):
                if leaders and not free[i]:
                    continue
                near = []
                for width, (rows, matrix) in blocks.items():
                    own = sketches[i]
                    if len(own) > width:
                        own = np.bitwise_xor.reduce(own.reshape(-1, width))
                    elif len(own) < width:
                        matrix = np.bitwise_xor.reduce(matrix.reshape(len(rows), -1, len(own)), axis=1)
                    apart = np.bitwise_count(matrix ^ own).sum(axis=1)
                    fits = apart <= most_apart(size[rows], size[i], percent)
                    fits &= 100 * np.minimum(size[rows], size[i]) >= percent * np.maximum(size[rows], size[i])
                    near.append(rows[fits])
                near = np.concatenate(near)
                near = near[(near != i) & (free[near] | (near > i))] if leaders else near[(near > i) & (part[near] != part[i])]
                if not leaders:
                    near = near[~np.isin(earlier[near], earlier[i][earlier[i] != group]).any(axis=1)]
                free[near] = False
                free[i] = False
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), node[i])), pa.array(node[near])], names=["a", "b"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in columns)):
                if row[0] != group and held:
                    yield from pairs()
                    held = []
                group = row[0]
                held.append(row[1:] if leaders else (*row[1:5], np.array(row[5], np.int64)))
        if held:
            yield from pairs()

    # Stored first: over a join on ``grp`` Spark would leave the repartitioning out and split large groups.
    ordered = stored(groups).repartition("grp").sortWithinPartitions("grp", "node")
    found = ordered.mapInArrow(paired, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) whose sets are ``percent`` similar; each set is sent once to every set it is paired with."""
    partners = pairs.join(sets, pairs["b"] == sets["node"]).select("a", "b", "elements")
    own = pairs.select("a").distinct().join(sets, F.col("a") == sets["node"]).select("a", F.lit(None).cast("long").alias("b"), "elements")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, b, elements in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("elements")):
                elements = np.frombuffer(elements.as_py(), np.uint64)
                if b is None:
                    mine = elements
                    continue
                at = np.searchsorted(mine, elements)
                both = int((mine[np.minimum(at, len(mine) - 1)] == elements).sum())
                if 100 * both >= percent * (len(mine) + len(elements) - both):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return own.unionByName(partners).repartition("a").sortWithinPartitions("a", F.asc_nulls_first("b")).mapInArrow(compared, "a long, b long")


def components(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked if their sets of ``shingle``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    doc_id that links reach. A text of fewer words is one shingle; null, empty
    and blank texts have none and are linked with nothing. Rows without a
    doc_id are linked like others and get the smallest id of their component,
    if it has one. Other columns are dropped.
    """
    texts = identified(docs)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, before = shingle_sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("uid"), batch.column("doc_id"), pa.array(np.diff(before)), pa.array(content(sets, before).view(np.int64)), parity_sketches(sets, before)],
                names=["uid", "doc_id", "size", "node", "sketch"],
            )

    rows = stored(texts.mapInArrow(described, "uid long, doc_id long, size long, node long, sketch binary"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    nodes = rows.where("size > 0").groupBy("node").agg(F.min(F.struct("uid", "size", "sketch")).alias("r")).select("node", "r.*")
    groups = stored(shared_groups(texts, shingle, percent, total))
    known = stored(groups.join(nodes.select("node", "size", "sketch"), "node"))
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, before = shingle_sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("node"), binary_array(sets.view(np.uint8), before * 8)], names=["node", "elements"])

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs)
        near = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = nodes.join(near, "node").select("uid", "node")
        sets = stored(texts.join(wanted, "uid").dropDuplicates(["node"]).select("node", "text").mapInArrow(listed, "node long, elements binary"))
        return stored(verified(pairs, sets, percent))

    def still_split(labels: DataFrame) -> DataFrame:
        parts = known.join(labels, "node", "left").select("grp", "node", "size", "sketch", F.coalesce("label", "node").alias("part"))
        split = parts.groupBy("grp").agg((F.min("part") < F.max("part")).alias("split")).where("split").select("grp")
        return parts.join(split, "grp")

    # Copies meet in many groups. Each set is first compared in one of them, then one set of each part
    # that has formed, and only what is still apart in full.
    one = F.min(F.struct("grp", "size", "sketch")).alias("one")
    links = linked(plausible_pairs(known.groupBy("node").agg(one).select("node", "one.*", F.col("node").alias("part")), percent, leaders=True))
    parts = still_split(stored(connected_components(links)))
    first = parts.groupBy("grp", "part").agg(F.min(F.struct("node", "size", "sketch")).alias("one")).select("grp", "part", "one.*")
    links = links.unionByName(linked(plausible_pairs(first, percent, leaders=True)))
    parts = still_split(stored(connected_components(links)))
    parts = stored(parts)
    met = parts.groupBy("node").agg(F.array_sort(F.collect_list("grp")).alias("met"))
    earlier = F.filter(F.slice("met", 1, LISTED), lambda g: g < F.col("grp"))
    apart = parts.join(met, "node").select(*parts.columns, earlier.alias("earlier"))
    links = links.unionByName(linked(plausible_pairs(apart, percent, leaders=False)))
    labels = stored(connected_components(links))

    marked = stored(rows.join(labels, "node", "left").select("doc_id", "size", F.coalesce("label", "node").alias("label")))
    first = marked.where("size > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    joined = marked.join(first, "label", "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
