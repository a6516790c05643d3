"""Hard negatives against a brute-force search, on small vectors made up here."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score string"


def brute_force(rows, positives, wanted):
    found = set()
    for anchor, label, own in rows:
        if anchor % 10:
            continue
        score = {i: int(own @ x) for i, _, x in rows}
        order = sorted((i for i in score if i != anchor), key=lambda i: (-score[i], i))
        labels = {i: own_label for i, own_label, _ in rows}
        for p in [i for i in order if labels[i] == label][:positives]:
            near = [i for i in order if labels[i] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:wanted])}
    return found


def mined(spark, rows, **options):
    table = spark.createDataFrame([(i, None if v is None else [*v], label, "clash", "clash") for i, label, v in rows], SCHEMA)
    return [tuple(r) for r in negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()]


def test_results_equal_brute_force_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    draw = np.random.default_rng(9)
    centres = draw.standard_normal((5, 20))
    vectors = [centres[i % 5] + draw.standard_normal(20) for i in range(300)] + [centres[2]] * 120
    rows = [(i, int(draw.integers(3)), v) for i, v in enumerate(vectors)]
    odd = [(500, 1, None), (510, None, centres[0]), (520, 1, [float("nan")] * 20)]
    got = mined(spark, [(i, label, v if v is None else [float(c) for c in v]) for i, label, v in [*rows, *odd]], positives=4, negatives=6)
    whole = [(i, label, np.floor(256 * v).astype(int)) for i, label, v in rows]
    assert len(got) == len(set(got)) and set(got) == brute_force(whole, 4, 6)


def test_large_components_and_short_vectors_are_exact(spark):
    big = float(2**27)
    rows = [(0, 1, [big, 1.0]), (1, 1, [big]), (2, 2, [big / 2, 3.0]), (3, 2, [big / 2, 2.0])]
    exact = [(i, label, np.array([*map(int, v), 0][:2], dtype=object)) for i, label, v in rows]
    assert set(mined(spark, rows, scale=1)) == brute_force(exact, 5, 10)


def test_bounds_hold_for_every_pair():
    draw = np.random.default_rng(2)
    for size in (1, 5, 16, 40):
        a, b = (np.floor(50 * draw.standard_normal((30, size)) + shift) for shift in (9, -4))
        scores = a @ b.T
        for cut in (-500.0, 0.0, 800.0):
            left, right = negatives.promising(negatives.summaries(a), negatives.summaries(b), np.full(30, cut), np.full(30, cut + 300))
            inside = (scores >= cut) & (scores <= cut + 300)
            assert set(np.flatnonzero(inside.any(axis=1))) <= set(left) and set(np.flatnonzero(inside.any(axis=0))) <= set(right)


def test_empty_tables_and_anchors_without_partners(spark):
    assert mined(spark, []) == [] and mined(spark, [(0, 1, [1.0]), (1, 2, [1.0])]) == []
    assert mined(spark, [(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.5])]) == []
