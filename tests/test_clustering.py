"""The blocked distance pass against all pairs formed at once."""

import numpy as np
import pytest

from marketlens.operators import clustering


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    x[40:60] = x[40]
    return x, np.r_[np.arange(299) % 4, 9]


@pytest.mark.parametrize("block_rows", [1000, 40])
def test_blocks_match_all_pairs(spark, points, block_rows):
    x, c = points
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    table = spark.createDataFrame([(i, int(k), *map(float, p)) for i, (k, p) in enumerate(zip(c, x))], "id long, c int, x double, y double, z double")
    got = clustering.silhouette(table, "id", "c", ["x", "y", "z"], block_rows).collect()
    assert sorted(r["id"] for r in got) == list(range(300))
    for i, k, s in got:
        means = {q: d[i, c == q].sum() / ((c == q).sum() - (q == k) or 1) for q in set(c.tolist())}
        a, b = means.pop(k), min(means.values())
        assert s == pytest.approx((b - a) / max(a, b) if k != 9 else 0, abs=1e-9)
    far = clustering.cluster_max_distances(table, "id", "c", ["x", "y", "z"], block_rows).collect()
    assert len(far) == 25 and all(m == pytest.approx(d[np.ix_(c == a, c == b)].max(), abs=1e-7) for a, b, m in far)


def test_a_point_is_sent_once_per_block(spark):
    """Pairs of blocks are formed once, and blocks are large, so a big table isn't copied hundreds of times."""
    table = spark.range(100_000).selectExpr("id", "int(id % 3) c", "double(id % 1000) x")
    def count(a, b, alike):
        import pandas as pd
        return pd.DataFrame({"n": [len(a[0]) + (0 if alike else len(b[0]))]})

    dealt = clustering._over_block_pairs(table, "id", "c", ["x"], clustering.BLOCK_ROWS, count, "n BIGINT")
    assert dealt.groupBy().sum("n").first()[0] == 4 * 100_000


def test_nearest_rows_match_all_pairs_without_comparing_them(spark, points, monkeypatch):
    from marketlens.operators import classifiers

    x, _ = points
    x = np.r_[x, x + 50, x + 100]
    rows = [(i, i % 3 % 2, *map(float, p)) for i, p in enumerate(x)]
    table = spark.createDataFrame(rows, "id long, y int, x double, y2 double, z double")
    train, test = table.where("id % 4 > 0"), table.where("id % 4 = 0")
    sent, in_cells = [], classifiers._in_cells
    monkeypatch.setattr(classifiers, "_in_cells", lambda a, b, *more: sent.append(a.join(b, "cell").count()) or in_cells(a, b, *more))
    got = {(r["id"], r["k"]): r["score"] for r in classifiers.knn_scores(train, test, ["x", "y2", "z"], "y", "id", (1, 5), block=25).collect()}
    known = [r for r in rows if r[0] % 4]
    for i, _, *p in rows[::4]:
        near = sorted((float(np.sqrt(sum((a - b) ** 2 for a, b in zip(p, r[2:])))), r[0], r[1]) for r in known)
        assert [got[i, k] for k in (1, 5)] == [sum(y for *_, y in near[:k]) / k for k in (1, 5)]
    assert len(got) == 2 * len(rows[::4]) and sum(sent) < 0.4 * len(known) * len(rows[::4])


def test_all_runs_share_each_pass_over_the_rows(spark, points, monkeypatch):
    """Twenty starts for each k take no more passes than the longest of them, and every result is a local optimum."""
    x = points[0] + np.repeat([0, 6, 12], 100)[:, None]
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "id long, x double, y double, z double")
    passes, sums = [], clustering._centre_sums
    monkeypatch.setattr(clustering, "_centre_sums", lambda runs: passes.append(len(runs)) or sums(runs))
    best = clustering.kmeans(table, "id", ["x", "y", "z"], [2, 3])
    assert passes[:2] == [20, 20] and len(passes) <= 200
    for k, found in best.items():
        d = ((x[:, None] - found.at) ** 2).sum(-1)
        assert found.cost == pytest.approx(d.min(1).sum()) and len(found.at) == k
        assert np.allclose([x[d.argmin(1) == c].mean(0) for c in range(k)], found.at)
        got = [r[0] for r in table.orderBy("id").select(found.nearest()).collect()]
        assert got == d.argmin(1).tolist()
    assert set(map(tuple, np.split(np.array(got), 3))) == {(c,) * 100 for c in range(3)}


def test_labellings_share_one_pass_over_the_distances(spark, points, monkeypatch):
    x, c = points
    rows = [(i, int(k), i % 2, *map(float, p)) for i, (k, p) in enumerate(zip(c, x))]
    table = spark.createDataFrame(rows, "id long, c int, e int, x double, y double, z double")
    passes, over = [], clustering._over_block_pairs
    monkeypatch.setattr(clustering, "_over_block_pairs", lambda *a: passes.append(1) or over(*a))
    both = {r["id"]: r for r in clustering.silhouettes(table, "id", ["c", "e"], ["x", "y", "z"], 40).collect()}
    assert len(passes) == 1 and len(both) == len(x)
    for name in ("c", "e"):
        for r in clustering.silhouette(table, "id", name, ["x", "y", "z"]).collect():
            assert r["silhouette"] == pytest.approx(both[r["id"]][f"silhouette_{name}"], abs=1e-9)
