import random
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import by_text

from marketlens.llm import negatives


@pytest.mark.parametrize("n, d, m", [(1, 1, 1), (70, 65, 67), (130, 64, 33), (40, 200, 90)])
def test_recursive_product_is_exact(n, d, m):
    rng = np.random.default_rng(n)
    for size in (300, 1 << 28, 1 << 62):
        a, b = rng.integers(-size, size, (n, d)), rng.integers(-size, size, (d, m))
        assert (negatives.product(a, b) == a @ b).all()


def mined_directly(rows, scale=256, k=5):
    """Hard negatives by scoring every anchor with every row."""
    whole = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            new = (label, [int(np.floor(x * scale)) for x in v])
            whole[i] = min(whole.get(i, new), new)
    for i, (label, v) in whole.items():
        if i % 4:
            continue
        near = defaultdict(list)
        for j, (other, w) in whole.items():
            if j != i and len(w) == len(v):
                near[other == label].append((-sum(x * y for x, y in zip(v, w)), j))
        for score, j in sorted(near[True])[:k]:
            fits = [(s, n) for s, n in sorted(near[False]) if 80 * -score <= 100 * -s <= 100 * -score]
            for rank, (s, n) in enumerate(fits[:k], 1):
                yield i, j, rank, n, -score, -s


@pytest.mark.parametrize("tile", [(8192, 2048, 512), (9, 17, 4)])
def test_negatives_match_direct_scores(spark, monkeypatch, tile):
    """Also with many small tiles; rows hold ties, copies, nulls, negative scores and vectors of another length."""
    for name, size in zip(("ANCHORS", "CANDIDATES", "STEP"), tile):
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 0.501]) for _ in range(rng.choice([6, 6, 6, 3]))], rng.randrange(3)) for i in range(160)]
    rows += [(i + 200, rows[8][1], i % 3) for i in range(30)]
    rows += [(4, [0.5] * 6, 1), (8, rows[8][1], rows[8][2]), (None, [0.5] * 6, 1), (300, None, 1), (304, [0.5] * 6, None), (308, [], 1),
             (312, [0.5] * 5 + [None], 1), (316, [0.5] * 5 + [float("nan")], 1), (320, [0.5] * 5 + [float("inf")], 1), (324, [0.0] * 6, 2)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, label int, rank int, id string")
    got = negatives.hard_negatives(table, table["vec_id"] % 4 == 0).collect()
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    want = list(mined_directly(rows))
    assert len(want) > 300 and by_text(got) == by_text(want)


def test_tiles_meet_when_tasks_stay_apart(spark, monkeypatch):
    """As on large tables, where the tiles are spread over many tasks."""
    for name, size in zip(("ANCHORS", "CANDIDATES", "STEP"), (9, 17, 4)):
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.25, 0.5, 0.75]) for _ in range(6)], rng.randrange(3)) for i in range(120)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = negatives.hard_negatives(table, table["vec_id"] % 4 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert by_text(got) == by_text(list(mined_directly(rows)))


def test_no_vectors_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(table, table["vec_id"] % 4 == 0).count() == 0
