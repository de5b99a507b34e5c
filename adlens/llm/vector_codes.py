"""Compression of vectors into short codes, with codebooks fitted over metric trees.

Vectors are cut into equal parts, and every part position has a codebook whose entries move to the
means of the parts nearest to them. Each block of vectors keeps one tree of balls per position,
built from the middle out: anchor points far from each other gather the points around them, and
their balls are joined upwards, or split further where they are large. A ball caches how many
points it holds and their sum. A round passes the codebook down the trees; each ball strikes out
the entries that none of its points can be nearest to, and once one is left the cached sum goes to
it as a whole. Entries are whole numbers, so the result does not depend on how rows are spread.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.batches import blocks_of, matrix
from adlens.llm.vectors import shape_of, whole_vectors
from adlens.session import checkpointed

WHOLE = T.DecimalType(38, 0)
# Below it, sums of products over a part stay exact as doubles.
EXACT_BITS = 22
# Balls are compared in floating point; an entry is struck out only beyond this relative margin.
MARGIN = 1e-9


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries; exact for whole numbers in range."""
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(axis=1)


def length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """Spreads up to ``count`` anchors over the points and returns the nearest one of each point.

    The next anchor is the point farthest from its own. By the triangle inequality it can only win
    points that are farther from their anchor than half the way between the two.
    """
    owner, pivots = np.zeros(len(points), np.int64), points[:1]
    away = length(points - pivots[0])
    while len(pivots) < count and away.max() > 0:
        new = points[away.argmax()]
        near = np.flatnonzero(away > (length(pivots - new) / 2)[owner])
        to_new = length(points[near] - new)
        won = to_new < away[near]
        owner[near[won]], away[near[won]] = len(pivots), to_new[won]
        pivots = np.vstack([pivots, new])
    return owner


class Tree:
    """A metric tree over points (rows of whole numbers), stored as arrays with one row per ball.

    Each ball's points lie side by side in ``points``; ``order`` gives their places in the input.
    """

    FIELDS = ("points", "order", "centre", "radius", "total", "first", "end", "children")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = 512) -> Tree:
        places, balls = points.astype(float), []  # A ball: centre, radius, its points, children.

        def join(groups: list[int]) -> int:
            """Joins balls two by two, always those that fit into the smallest ball."""
            groups = np.array(groups)
            centre, radius = np.array([balls[g][0] for g in groups]), np.array([balls[g][1] for g in groups])
            size = lambda i: np.maximum((length(centre - centre[i]) + radius + radius[i]) / 2, np.maximum(radius, radius[i]))
            cost = np.array([size(i) for i in range(len(groups))])
            np.fill_diagonal(cost, np.inf)
            for _ in range(len(groups) - 1):
                i, j = divmod(int(cost.argmin()), len(groups))
                inside = np.concatenate([balls[groups[i]][2], balls[groups[j]][2]])
                middle = (centre[i] * len(balls[groups[i]][2]) + centre[j] * len(balls[groups[j]][2])) / len(inside)
                reach = max(length(centre[i] - middle) + radius[i], length(centre[j] - middle) + radius[j])
                balls.append((middle, reach, inside, (groups[i], groups[j])))
                groups[i], centre[i], radius[i] = len(balls) - 1, middle, reach
                gone = np.isinf(cost[i])
                cost[i] = np.where(gone, np.inf, size(i))
                cost[:, i] = cost[i]
                cost[j], cost[:, j] = np.inf, np.inf
            return len(balls) - 1

        def grow(inside: np.ndarray) -> int:
            own = places[inside]
            middle = own.mean(axis=0)
            reach = length(own - middle).max()
            if len(inside) > leaf and (own != own[0]).any():
                owner = anchors(own, isqrt(len(inside)))
                groups = np.split(inside[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner))[:-1])
                return join([grow(g) for g in groups])
            balls.append((middle, reach, inside, (-1, -1)))
            return len(balls) - 1

        root = grow(np.arange(len(points)))
        first, end, order = np.zeros(len(balls), np.int64), np.zeros(len(balls), np.int64), []
        waiting, at = [root], 0
        while waiting:
            ball = waiting.pop()
            _, _, inside, children = balls[ball]
            first[ball], end[ball] = at, at + len(inside)
            if children[0] < 0:
                order.append(inside)
                at += len(inside)
            else:
                waiting += reversed(children)
        order = np.concatenate(order)
        points = points[order]
        before = np.vstack([points[:1] * 0, np.cumsum(points, axis=0)])
        centre, radius = np.array([b[0] for b in balls]), np.array([b[1] for b in balls])
        return cls(points=points, order=order, centre=centre, radius=radius, total=before[end] - before[first], first=first, end=end, children=np.array([b[3] for b in balls]))

    def to_bytes(self) -> bytes:
        narrow = {"order": np.int32, "first": np.int32, "end": np.int32, "children": np.int32}
        if self.points.dtype != object:
            narrow["points"] = np.int32
        out = io.BytesIO()
        np.savez(out, **{f: getattr(self, f).astype(narrow.get(f, getattr(self, f).dtype)) for f in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        with np.load(io.BytesIO(data), allow_pickle=True) as file:
            tree = cls(**{f: file[f] for f in cls.FIELDS})
        if tree.points.dtype != object:
            tree.points = tree.points.astype(float)
        return tree

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Finds the nearest entry of every point; of equally near ones the first.

        Returns the balls that one entry owns as a whole with that entry, and the remaining points
        with theirs.
        """
        places = entries.astype(float)
        apart = np.sqrt(np.maximum(distances(places, places), 0))
        balls = np.array([len(self.radius) - 1])
        # An entry equal to an earlier one is never the first.
        may = np.array([[not any((entries[i] == e).all() for e in entries[:i]) for i in range(len(entries))]])
        owned, owners, points, nearest = [], [], [], []
        while len(balls):
            away = np.where(may, ((self.centre[balls][:, None] - places) ** 2).sum(axis=2), np.inf)
            best = away.argmin(axis=1)
            least = away[np.arange(len(balls)), best][:, None]
            # How much nearer the best entry is, against the most that the radius can change it.
            change = 2 * self.radius[balls][:, None] * apart[best]
            may = may & (away - least <= change + MARGIN * (away + least + change + 1))
            whole = may.sum(axis=1) == 1
            owned.append(balls[whole])
            owners.append(best[whole])
            leaf = ~whole & (self.children[balls, 0] < 0)
            if leaf.any():
                first, counts = self.first[balls[leaf]], (self.end - self.first)[balls[leaf]]
                inside = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                found = np.where(np.repeat(may[leaf], counts, axis=0), distances(self.points[inside], entries), np.inf)
                points.append(inside)
                nearest.append(found.argmin(axis=1))
            inner = ~whole & ~leaf
            balls, may = self.children[balls[inner]].ravel(), np.repeat(may[inner], 2, axis=0)
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return join(owned), join(owners), join(points), join(nearest)

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points are nearest to each entry, and their sums."""
        balls, owners, points, nearest = self.settle(entries)
        counts = np.bincount(owners, self.end[balls] - self.first[balls], len(entries)) + np.bincount(nearest, minlength=len(entries))
        totals = np.zeros_like(entries)
        np.add.at(totals, owners, self.total[balls])
        np.add.at(totals, nearest, self.points[points])
        return counts, totals

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point and its squared distance, in the order of the input."""
        balls, owners, points, nearest = self.settle(entries)
        found = np.zeros(len(self.points), np.int64)
        found[points] = nearest
        for ball, owner in zip(balls, owners):
            found[self.first[ball] : self.end[ball]] = owner
        away = ((self.points - entries[found]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return found[back], away[back]


def as_numbers(values: np.ndarray | list, exact: bool) -> np.ndarray:
    """Whole numbers as doubles while these are exact, else as Python's own."""
    return np.array(values, np.int64 if len(values) else None).astype(float if exact else object)


def grow_trees(vectors: DataFrame, parts: int, exact: bool, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors: their ``ids``, ``labels`` and one tree per part position."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, rows):
            values = as_numbers(matrix(block.column("whole")), exact)
            trees = [Tree.build(part).to_bytes() for part in np.split(values, parts, axis=1)]
            one = lambda name: pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(name).combine_chunks())
            yield pa.RecordBatch.from_arrays([one("id"), one("label"), pa.array([trees], pa.list_(pa.binary()))], names=["ids", "labels", "trees"])

    kinds = [T.ArrayType(vectors.schema[c].dataType) for c in ("id", "label")]
    return vectors.select("id", "label", "whole").mapInArrow(
        run, T.StructType([T.StructField("ids", kinds[0]), T.StructField("labels", kinds[1]), T.StructField("trees", T.ArrayType(T.BinaryType()))])
    )


def moved(trees: DataFrame, codebooks: list[list[list[int]]], exact: bool) -> list[list[list[int]]]:
    """The codebooks with every entry at the mean of the parts nearest to it, rounded down.

    Tasks send one row per entry. Entries without parts stay.
    """
    width = len(codebooks[0][0])
    names = [f"s{i}" for i in range(width)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [as_numbers(b, exact) for b in codebooks]
        counts = np.zeros((len(books), len(books[0])), np.int64)
        totals = np.zeros((*counts.shape, width), object)
        for block in (b for batch in batches for b in batch.column("trees")):
            for part, data in enumerate(block):
                count, total = Tree.from_bytes(data.as_py()).sums(books[part])
                counts[part] += count.astype(np.int64)
                totals[part] += total.astype(np.int64).astype(object) if exact else total
        part, entry = np.nonzero(counts)
        found = [pa.array(c, pa.decimal128(38, 0)) for c in totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), *found], names=["part", "entry", "n", *names])

    sums = trees.select("trees").mapInArrow(run, "part int, entry int, n bigint, " + ", ".join(f"{s} decimal(38,0)" for s in names))
    new = [[list(e) for e in book] for book in codebooks]
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(s).alias(s) for s in names)).collect():
        new[row.part][row.entry] = [int(row[s]) // row.n for s in names]
    return new


def compress(
    rows: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    factor: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, list[list[list[int]]]]:
    """Encodes vectors by the nearest codebook entry of each part; returns the codes and the codebooks.

    Entries of vectors count as ``floor(factor * entry)``. The codebooks start from the vectors with
    the smallest ids and move ``rounds`` times. The codes have ``id_column``, ``label_column``,
    ``codes`` (an entry number per part) and ``error`` (the squared distances summed over parts).

    Left out are vectors that are NULL or empty, that hold a NULL or non-finite entry, or whose
    length is not the usual one; that length must be a multiple of ``parts``. With fewer vectors
    than ``entries`` the codebooks are as short. Of repeated ids the smaller vector comes first in
    a codebook, and NULL ids come last. Repeated rows are encoded one by one; other columns are not
    read; an empty table gives no rows and no codebooks.
    """
    spark, kinds = rows.sparkSession, rows.schema
    schema = T.StructType([
        T.StructField(id_column, kinds[id_column].dataType), T.StructField(label_column, kinds[label_column].dataType),
        T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", WHOLE),
    ])
    named = rows.select(rows[id_column].alias("id"), rows[label_column].alias("label"), rows[vector_column].alias("vector"))
    whole = whole_vectors(named, "vector", factor).drop("vector")
    shape = shape_of(whole)
    if shape is None:
        return spark.createDataFrame([], schema), []
    if shape.length % parts:
        raise ValueError(f"vectors of {shape.length} entries cannot be cut into {parts} equal parts")
    exact = max(shape.high, -shape.low).bit_length() <= EXACT_BITS and shape.length // parts <= 1 << (52 - 2 * EXACT_BITS - 2)
    whole = whole.where(F.size("whole") == shape.length)
    start = [r.whole for r in whole.orderBy(F.asc_nulls_last("id"), "whole").limit(entries).collect()]
    width = shape.length // parts
    codebooks = [[v[p * width : (p + 1) * width] for v in start] for p in range(parts)]

    trees = checkpointed(grow_trees(whole, parts, exact, max(64, (1 << 20) // shape.length)), "vector-trees")
    for _ in range(rounds):
        codebooks = moved(trees, codebooks, exact)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [as_numbers(b, exact) for b in codebooks]
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch.column(c).slice(i, 1).flatten() for c in ("ids", "labels"))
                found = [Tree.from_bytes(t.as_py()).codes(b) for t, b in zip(batch.column("trees")[i], books)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.int32)
                error = sum(e for _, e in found)
                error = pa.array(error.astype(np.int64)).cast(pa.decimal128(38, 0)) if exact else pa.array(error.tolist(), pa.decimal128(38, 0))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * parts), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([ids, labels, lists, error], names=schema.names)

    return trees.mapInArrow(run, schema), codebooks
