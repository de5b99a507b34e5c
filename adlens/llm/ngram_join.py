"""Near-duplicate documents: a Jaccard join of word n-grams by vertical partitioning.

All n-grams stand in one global order, the rare ones first. Two sets that are alike enough share
an n-gram among the first few of both, so only those heads are compared at first. To verify a
pair, the order is cut into fragments: the overlap is counted in each fragment apart and summed
per pair, so that no task ever needs the whole sets of very long documents side by side.

Equal sets are one node from the start. Within a group that shares an n-gram every set is first
compared with the group's most connected one; afterwards only pairs that are still in different
components are compared. Thousands of near copies thus cost a few comparisons each, yet no link
that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import giving_back, text_slices, texts
from adlens.llm.graphs import components
from adlens.session import broadcast_if_small, checkpointed, size_within

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
GRAM_BYTES = 6
CELL_BITS = 20
CELL_SHIFT = np.uint64(8 * GRAM_BYTES - CELL_BITS)
BLOCK = 1 << 14


def to_bytes(grams: np.ndarray) -> bytes:
    """Hashes of 48 bits in six bytes each."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    """The hashes that ``to_bytes`` wrote."""
    own = np.frombuffer(data, np.uint8).reshape(-1, GRAM_BYTES)
    whole = np.zeros((len(own), 8), np.uint8)
    whole[:, :GRAM_BYTES] = own
    return whole.view("<u8").ravel()


def shingle_hashes(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct hashes of each text's word n-grams, in order of value.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer than
    ``size`` words has its whole word sequence as the only n-gram, one without words has none.
    """
    parts = [t.encode().translate(LOWER).split() for t in texts]
    lengths = [len(p) for p in parts]
    words = np.fromiter((h for p in parts for h in map(xxhash.xxh3_64_intdigest, p)), np.uint64, sum(lengths))
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        grams = (grams ^ words[i : i + len(grams)]) * MIX[i % 3]
        grams ^= grams >> np.uint64(29)
    grams >>= np.uint64(64 - 8 * GRAM_BYTES)
    out, start = [], 0
    for part, length in zip(parts, lengths):
        if length >= size:
            own = np.sort(grams[start : start + length - size + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            whole = [xxhash.xxh3_64_intdigest(b" ".join(part), seed=length)] if part else []
            out.append(np.array(whole, np.uint64) >> np.uint64(64 - 8 * GRAM_BYTES))
        start += length
    return out


def shingle_sets(docs: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """One row per document: ``id``, ``n`` (set size), ``node`` (a hash of the set, NULL if it
    is empty), ``grams`` (the set as bytes) and ``row`` (a number of the row).

    Only the first document with a set carries its bytes within a task, so a text with millions
    of copies does not multiply them.
    """

    @giving_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "text"):
            nodes, sizes, grams = [], [], []
            for own in shingle_hashes(texts(batch, "text"), size):
                data = to_bytes(own)
                node = xxhash.xxh3_64_intdigest(data) - (1 << 63) if data else None
                nodes.append(node)
                sizes.append(len(own))
                grams.append(None if node in seen or not data else data)
                seen.add(node)
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(grams, pa.binary())]
            rows = pa.array(np.arange(row, row + len(nodes)))
            row += len(nodes)
            yield pa.RecordBatch.from_arrays([*columns, rows], names=["id", "n", "node", "grams", "row"])

    kind = docs.schema[id_column].dataType.simpleString()
    fields = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return fields.mapInArrow(run, f"id {kind}, n bigint, node bigint, grams binary, row bigint")


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Every set once: ``node``, ``n`` and ``grams``.

    Tasks that met the same set carry it once each. Only the numbers of the surplus rows move.
    """
    carriers = sets.where("grams IS NOT NULL")
    repeated = carriers.groupBy("node").agg(F.min("row").alias("first"), F.count("*").alias("times")).where("times > 1")
    surplus = carriers.select("node", "row").join(repeated, "node").where("row != first").select("row")
    surplus = broadcast_if_small(checkpointed(surplus, "surplus"), 5_000_000)
    return carriers.join(surplus, "row", "left_anti").select("node", "n", "grams")


def gram_order(sets: DataFrame) -> np.ndarray:
    """The place of every hash cell in the global order, cells with few n-grams first.

    Every n-gram of the corpus is counted in one of 2^20 cells by its first bits. The table has
    this size whatever the corpus holds, and is summed over the tasks in two steps.
    """

    @giving_back
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in text_slices(batches, "grams"):
            data = b"".join(batch.column("grams").drop_null().to_pylist())
            cells += np.bincount((from_bytes(data) >> CELL_SHIFT).astype(np.int64), minlength=len(cells))
        blocks = cells.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())],
            names=["block", "counts"],
        )

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for counts in rows.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int64)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    parts = isqrt(max(1, sets.rdd.getNumPartitions()))
    counts = sets.where("grams IS NOT NULL").select("grams").mapInArrow(count, "block int, counts binary")
    counts = counts.withColumn("part", F.spark_partition_id() % parts)
    counts = counts.groupBy("block", "part").applyInArrow(add, "block int, counts binary")
    counts = counts.groupBy("block").applyInArrow(add, "block int, counts binary")
    total = np.zeros((1 << CELL_BITS) // BLOCK * BLOCK, np.int64).reshape(-1, BLOCK)
    for row in counts.collect():
        total[row.block] = np.frombuffer(row.counts, np.int64)
    place = np.empty(total.size, np.uint64)
    place[np.argsort(total.ravel(), kind="stable")] = np.arange(total.size, dtype=np.uint64)
    return place


def in_order(data: bytes, place: np.ndarray) -> np.ndarray:
    """A set's n-grams as numbers whose order is the global order, sorted."""
    grams = from_bytes(data)
    rest = (np.uint64(1) << CELL_SHIFT) - np.uint64(1)
    return np.sort((place[grams >> CELL_SHIFT] << CELL_SHIFT) | (grams & rest))


def heads(sets: DataFrame, place, percent: int) -> DataFrame:
    """The first n-grams of every set: ``gram``, ``node``, ``n`` and ``at`` (place in the set).

    A head is as long as a set can be without sharing any of it with a set alike enough.
    """

    @giving_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "grams"):
            sizes = batch.column("n").to_numpy()
            kept = sizes - -(-percent * sizes // 100) + 1
            grams = [in_order(g, place.value)[:k] for g, k in zip(batch.column("grams").to_pylist(), kept.tolist())]
            ends = np.cumsum(kept)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(grams).view(np.int64)),
                    pa.array(np.repeat(batch.column("node").to_numpy(), kept)),
                    pa.array(np.repeat(sizes, kept)),
                    pa.array(np.arange(ends[-1]) - np.repeat(ends - kept, kept)),
                ],
                names=["gram", "node", "n", "at"],
            )

    return sets.select("node", "n", "grams").mapInArrow(run, "gram bigint, node bigint, n bigint, at bigint")


def fragments(sets: DataFrame, place, count: int) -> DataFrame:
    """The sets cut at ``count`` equal ranges of the global order: ``node``, ``fragment``, ``grams``."""

    @giving_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.uint64((1 << 8 * GRAM_BYTES) // count)
        for batch in text_slices(batches, "grams"):
            nodes, numbers, parts = [], [], []
            for node, data in zip(batch.column("node").to_pylist(), batch.column("grams").to_pylist()):
                grams = in_order(data, place.value)
                number = grams // width
                starts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
                nodes += [node] * len(starts)
                numbers += number[starts].tolist()
                parts += np.split(grams.view(np.int64), starts[1:])
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), np.concatenate(parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(numbers, pa.int32()), lists], names=["node", "fragment", "grams"]
            )

    return sets.select("node", "grams").mapInArrow(run, "node bigint, fragment int, grams array<bigint>")


def enough(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether an overlap makes ``percent`` of the union, for two sets with ``sizes`` in total."""
    return overlap * (100 + percent) >= sizes * percent


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be alike enough if the n-gram they share is their first common one."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return enough(left, F.col(f"{a}.n") + F.col(f"{b}.n"), percent)


def pairs_of(joined: DataFrame, a: str, b: str) -> DataFrame:
    """The distinct node pairs of joined rows, in the order that the rows have them."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    return joined.select(F.col(f"{a}.node").alias("a"), F.col(f"{b}.node").alias("b"), sizes.alias("sizes")).distinct()


def smaller_first(pairs: DataFrame) -> DataFrame:
    """The distinct pairs with the smaller node as ``a``."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "sizes").distinct()


def overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Adds ``overlap``: the common n-grams of each pair, counted per fragment and summed.

    While the stored pairs are few enough to broadcast, only fragments that a pair needs move:
    those of ``a`` once per pair, and those of ``b`` once however many pairs share it.
    """
    few = size_within(pairs.select("a", "b"), 2_000_000)
    ends = F.broadcast(pairs.select("a", "b")) if few else pairs.select("a", "b")
    first = parts.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("grams_a")).join(ends, "a")
    second = parts.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    if few:
        second = second.join(ends, "b", "left_semi")
    shared = first.join(second, ["b", "fragment"])
    counts = shared.select("a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    counts = counts.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"))
    return pairs.join(counts, ["a", "b"], "left").withColumn("overlap", F.coalesce("overlap", F.lit(0)))


def links(pairs: DataFrame, sets: DataFrame, place, percent: int, cuts: int) -> DataFrame:
    """The pairs whose sets are alike enough.

    Overlaps are counted in the first quarter of the fragments, which hold the rare n-grams.
    Most sets that only share common passages differ too much there already; the others are
    counted in the rest.
    """
    nodes = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    wanted = sets.join(broadcast_if_small(nodes, 2_000_000), "node", "left_semi")
    parts = checkpointed(fragments(wanted, place, cuts), "fragments")
    early = F.col("fragment") < max(1, cuts // 4)
    rest = parts.groupBy("node").agg(F.sum(F.when(early, 0).otherwise(F.size("grams"))).alias("rest"))
    begun = overlaps(pairs, parts.where(early)).withColumnRenamed("overlap", "begun")
    begun = begun.join(rest.select(F.col("node").alias("a"), F.col("rest").alias("rest_a")), "a")
    begun = begun.join(rest.select(F.col("node").alias("b"), F.col("rest").alias("rest_b")), "b")
    possible = enough(F.col("begun") + F.least("rest_a", "rest_b"), F.col("sizes"), percent)
    counted = overlaps(checkpointed(begun.where(possible), "possible"), parts.where(~early))
    return counted.where(enough(F.col("begun") + F.col("overlap"), F.col("sizes"), percent)).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    size: int = 5,
    percent: int = 75,
    cuts: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups documents whose sets of word n-grams are alike, directly or through others.

    Two documents link when their sets share at least ``percent`` of their union. Returns one row
    per document: ``id_column``, ``n_shingles`` (set size) and ``component_id``, the smallest id
    that links reach, its own included. NULL and texts without words have no n-grams and link
    with nothing. Repeated rows come back one for one; a NULL id never names a component that
    has another id; other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    sets = checkpointed(shingle_sets(docs, size, id_column, text_column), "sets")
    place = context.broadcast(gram_order(sets))

    distinct = distinct_sets(sets)

    by_gram = "OVER (PARTITION BY gram)"
    rows = heads(distinct, place, percent).selectExpr(
        "*", f"min(node) {by_gram} low", f"max(node) {by_gram} high", f"count(*) {by_gram} df"
    )
    shared = checkpointed(rows.where("low < high").drop("low", "high"), "shared")

    weights = checkpointed(shared.groupBy("node").agg(F.sum("df").alias("weight")), "weights")
    weighted = shared.join(broadcast_if_small(weights, 2_000_000), "node")
    own = weighted.select("gram", F.struct("weight", "node", "n", "at").alias("x"))
    near = own.withColumn("y", F.expr(f"max(x) {by_gram}")).where("x.node != y.node")
    tried = checkpointed(pairs_of(near.where(may_link("x", "y", percent)), "x", "y"), "pairs")
    found = checkpointed(links(tried, distinct, place, percent, cuts), "links")

    labels = broadcast_if_small(components(found), 2_000_000)
    grouped = shared.select("gram", "node", "n", "at").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.selectExpr(
        "*", f"mode(component, true) {by_gram} main", f"min(component) {by_gram} low", f"max(component) {by_gram} high"
    ).where("low < high")
    apart = mixed.where("component != main").alias("x").join(mixed.alias("y"), "gram")
    apart = apart.where("x.component != y.component AND (y.component = x.main OR x.node < y.node)")
    others = smaller_first(pairs_of(apart.where(may_link("x", "y", percent)), "x", "y"))
    others = others.join(smaller_first(tried), ["a", "b"], "left_anti")
    more = links(checkpointed(others, "pairs"), distinct, place, percent, cuts)
    labels = components(found.union(more))

    members = sets.select("id", "n", "node").join(labels, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    firsts = members.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first"))
    firsts = checkpointed(firsts, "firsts")
    return members.join(firsts, "component", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("first", "id").alias("component_id"),
    )
