"""Clinical classifiers and metrics against brute-force NumPy on the same rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketlens.operators import sampling as sp
from marketlens.plans import clinical as cp


@pytest.fixture(scope="module")
def rows(spark, sf001):
    t = cp.training_rows(spark, sf001).toPandas().sort_values("patient_id")
    return t, t[cp.FEATURES].to_numpy(), t.chd.to_numpy()


def _gauss_logpdf(x, mu, cov):
    d = x - mu
    inv = np.linalg.inv(cov)
    return -0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", d, inv, d)


def test_lda_matches_numpy(spark, sf001, rows):
    t, x, y = rows
    n = len(y)
    mus = [x[y == c].mean(0) for c in (0, 1)]
    cov = sum((x[y == c] - mus[c]).T @ (x[y == c] - mus[c]) for c in (0, 1)) / (n - 2)
    lp = [_gauss_logpdf(x, mus[c], cov) + np.log((y == c).mean()) for c in (0, 1)]
    want = 1 / (1 + np.exp(lp[0] - lp[1]))
    got = cp.linear_discriminant(spark, sf001).toPandas().set_index("patient_id").loc[t.patient_id, "score"]
    assert np.allclose(got.to_numpy(), want, atol=1e-9)


def test_qda_matches_numpy(spark, sf001, rows):
    t, x, y = rows
    lp = [_gauss_logpdf(x, x[y == c].mean(0), np.cov(x[y == c].T)) + np.log((y == c).mean()) for c in (0, 1)]
    want = 1 / (1 + np.exp(lp[0] - lp[1]))
    got = cp.quadratic_discriminant(spark, sf001).toPandas().set_index("patient_id").loc[t.patient_id, "score"]
    assert np.allclose(got.to_numpy(), want, atol=1e-8)


def test_gaussian_nb_matches_numpy(spark, sf001, rows):
    t, x, y = rows
    eps = 1e-9 * x.var(0).max()
    lp = []
    for c in (0, 1):
        m, v = x[y == c].mean(0), x[y == c].var(0) + eps
        lp.append(np.log((y == c).mean()) - 0.5 * np.sum(np.log(2 * np.pi * v) + (x - m) ** 2 / v, axis=1))
    want = 1 / (1 + np.exp(lp[0] - lp[1]))
    got = cp.gaussian_nb(spark, sf001).toPandas().set_index("patient_id").loc[t.patient_id, "score"]
    assert np.allclose(got.to_numpy(), want, atol=1e-9)


def test_ridge_logistic_optimality(spark, sf001, rows):
    t, x, y = rows
    c = {r["term"]: r["coefficient"] for r in cp.ridge_logistic(spark, sf001).collect()}
    b0, b = c["intercept"], np.array([c[f] for f in cp.FEATURES])
    p = 1 / (1 + np.exp(-(b0 + x @ b)))
    grad = np.concatenate([[np.sum(p - y)], x.T @ (p - y) + b])
    assert np.max(np.abs(grad)) < 1e-4


def test_stratified_split_exact_counts(spark, sf001):
    s = cp.stratified_split(spark, sf001).toPandas()
    n = len(s)
    m = math.ceil(0.3 * n)
    test = s[s.split == "test"]
    assert len(test) == m
    for c, g in s.groupby("chd"):
        assert abs(len(test[test.chd == c]) - len(g) * m / n) < 1
    again = cp.stratified_split(spark, sf001).toPandas()
    assert set(again[again.split == "test"].patient_id) == set(test.patient_id)


def test_folds_are_near_equal_per_class(spark):
    df = spark.range(1, 24).select(F.col("id").alias("pid"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    f = sp.stratified_folds(df, "y", "pid", 5).toPandas()
    for _, g in f.groupby("y"):
        sizes = g.groupby("fold").size().sort_index().to_list()
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        assert list(g.sort_values("pid").fold) == sorted(g.fold)


def test_knn_matches_brute_force(spark, sf001):
    train, test = cp._split_rows(spark, sf001)
    tr, te = train.toPandas(), test.toPandas()
    got = cp.knn_classify(spark, sf001).toPandas().set_index(["patient_id", "k"])
    xt = tr[cp.FEATURES].to_numpy()
    for _, r in te.head(15).iterrows():
        d = np.sqrt(((xt - r[cp.FEATURES].to_numpy(dtype=float)) ** 2).sum(1))
        order = np.lexsort((tr.patient_id.to_numpy(), d))
        for k in (1, 3, 5, 7, 9):
            want = tr.chd.to_numpy()[order[:k]].mean()
            assert abs(got.loc[(r.patient_id, k), "score"] - want) < 1e-12


SQL_CASES = [
    ("encode_famhist", cp.encode_famhist, cp.ENCODE_FAMHIST_SQL, ["patient_id"]),
    ("standard_scale", cp.standard_scale_features, cp.STANDARD_SCALE_FEATURES_SQL, ["patient_id"]),
    ("minmax_scale", cp.minmax_scale_features, cp.MINMAX_SCALE_FEATURES_SQL, ["patient_id"]),
    ("stratified_split", cp.stratified_split, cp.STRATIFIED_SPLIT_SQL, ["patient_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, job, sql, key, which):
    from conftest import assert_frames_match
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), sql, folder, key)


def test_scores_do_not_join_patients_again(spark, sf0001):
    plan = cp.scored_test(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" not in plan and "SortMergeJoin" not in plan


def test_ranking_sends_no_rows_through_the_driver(spark, capsys):
    rows = spark.createDataFrame([(i, i % 2) for i in range(50)], "id long, side int")
    ranked = sp.seeded_rank(rows, ["side"], sp.seeded_key("id", 1))
    ranked.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r["_rank"] for r in ranked.where("side = 1").collect()) == list(range(1, 26))
