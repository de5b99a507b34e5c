"""Whitening against plain whole-number and floating sums."""

import math
import random

import numpy as np
import pytest

SCHEMA = "vec_id bigint, embedding array<float>, id int, whole string"


def plain(vectors, factor=256):
    kept = {i: [math.floor(factor * float(np.float32(c))) for c in v] for i, v in vectors if v and None not in v and all(map(math.isfinite, v))}
    fit = list({tuple(v) for v in kept.values()})
    return kept, fit


def test_product_sums_are_exact():
    from adlens.llm.whitening import LIMB, bit_planes, product_sums

    rng = random.Random(3)
    for planes, rows in ((1, 1), (9, 64), (40, 130), (64, 5)):
        values = [[rng.getrandbits(planes) for _ in range(3)] for _ in range(rows)]
        sums, products = product_sums(bit_planes(np.array(values, np.uint64), planes))
        join = lambda limbs: sum(int(v) << LIMB * k for k, v in enumerate(limbs))
        assert [join(s) for s in sums] == [sum(v[i] for v in values) for i in range(3)]
        for i in range(3):
            for j in range(i, 3):
                assert join(products[i, j]) == sum(v[i] * v[j] for v in values)


def test_whitening_matches_a_plain_version(spark):
    from adlens.llm.whitening import whiten

    rng = random.Random(4)
    vectors = [(i, [rng.gauss(k, 0.2 + k) for k in range(6)]) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(150)]  # a third of the rows are one vector
    vectors += [(2000, None), (2001, [None] + [1.0] * 5), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, []), (2005, [1.0]), (0, vectors[0][1])]
    got = whiten(spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(5)).collect()
    kept, fit = plain([v for v in vectors if v[0] != 2005])
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    values, axes = np.linalg.eigh(np.cov(np.array(fit, float).T, bias=True))
    assert len(got) == 4 * 451
    for r in got:
        x = kept[r.vec_id]
        value, axis = values[-r.component], axes[:, -r.component]
        assert (r.n, int(r.deviation)) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)))
        assert abs(r.whitened) == pytest.approx(abs((np.array(x) - np.array(sums) / n) @ axis / value**0.5), abs=1e-9)
        assert r.explained == pytest.approx(value / values.sum())
        assert r.identity_error < 1e-9


def test_vectors_without_variance_or_of_any_size(spark):
    from adlens.llm.whitening import whiten

    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    one = whiten(spark.createDataFrame([(1, [0.5, 2.0], 1, "x")] * 2, SCHEMA)).collect()
    assert [(r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in one] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 2
    huge = [(i, [1e12 * i, -3e11 * i * i], 1, "x") for i in range(5)]
    kept, fit = plain([(i, v) for i, v, *_ in huge])
    sums = [sum(c) for c in zip(*fit)]
    for r in whiten(spark.createDataFrame(huge, SCHEMA)).collect():
        assert int(r.deviation) == sum((5 * a - s) ** 2 for a, s in zip(kept[r.vec_id], sums))
