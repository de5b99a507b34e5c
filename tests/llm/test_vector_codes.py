"""Vector codes against a plain version that compares every part with every entry."""

import math
import random

import numpy as np
import pytest

SCHEMA = "vec_id bigint, embedding array<float>, label int, ids string, whole int"


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by brute force over ``(id, whole vector)`` pairs."""
    width = len(vectors[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min(range(len(book)), key=lambda i: (away(x, book[i]), i))
    books = [[cut(v, p) for _, v in sorted(vectors)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for _, v in vectors:
                own.setdefault(nearest(cut(v, p), book), []).append(cut(v, p))
            books[p] = [[sum(c) // len(own[i]) for c in zip(*own[i])] if i in own else e for i, e in enumerate(book)]
    codes = [[nearest(cut(v, p), b) for p, b in enumerate(books)] for _, v in vectors]
    errors = [sum(away(cut(v, p), books[p][c]) for p, c in enumerate(code)) for (_, v), code in zip(vectors, codes)]
    return codes, errors, books


@pytest.mark.parametrize("scale", [1.0, 3e7])
def test_codes_match_brute_force(spark, scale):
    from adlens.llm.vector_codes import compress

    rng = random.Random(5)
    vectors = [(i, [scale * (rng.gauss(0, 0.3) + (i * k) % 3) for k in range(8)]) for i in range(400)]
    vectors += [(1000 + i, vectors[1][1]) for i in range(200)]  # a third of the rows are one vector
    odd = [(2000, None), (2001, [None] * 8), (2002, [math.nan] * 8), (2003, [-math.inf] * 8), (2004, []), (2005, [1.0])]
    rows = spark.createDataFrame([(i, v, i % 3 or None, "x", 1) for i, v in vectors + odd], SCHEMA).repartition(3)
    codes, books = compress(rows, parts=4, entries=7, rounds=3)
    got = {r.vec_id: (r.codes, int(r.error), r.label) for r in codes.collect()}
    whole = [(i, [math.floor(4096 * float(np.float32(c))) for c in v]) for i, v in vectors]
    expected = plain(whole, 4, 7, 3)
    assert books == expected[2]
    assert got == {i: (c, e, i % 3 or None) for (i, _), c, e in zip(vectors, *expected[:2])}


def test_trees_settle_every_point_on_its_first_nearest_entry():
    from adlens.llm.vector_codes import Tree, distances

    rng = np.random.default_rng(6)
    for spread in (1, 3, 1000):
        points = np.floor(rng.normal(0, spread, (3000, 3)) + 20 * spread * rng.integers(0, 4, (3000, 1)))
        entries = points[:9].copy()
        entries[4] = entries[2]
        tree = Tree.from_bytes(Tree.build(points, leaf=20).to_bytes())
        away = distances(points, entries)
        codes, error = tree.codes(entries)
        assert (codes == away.argmin(axis=1)).all() and (error == away.min(axis=1)).all()
        counts, totals = tree.sums(entries)
        assert (counts == np.bincount(codes, minlength=9)).all()
        assert all((totals[i] == points[codes == i].sum(axis=0)).all() for i in range(9))
        balls, *_ = tree.settle(entries)
        assert spread == 1 or len(balls)  # far groups are settled by whole balls


def test_small_tables(spark):
    from adlens.llm.vector_codes import compress

    codes, books = compress(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books == []
    same = spark.createDataFrame([(1, [0.5] * 8, 1, "x", 1)] * 3, SCHEMA)
    codes, books = compress(same)
    assert [(r.codes, int(r.error)) for r in codes.collect()] == [([0] * 8, 0)] * 3
    with pytest.raises(ValueError):
        compress(same, parts=3)
