"""Sampling sizes, feature choice, transforms and film jobs against NumPy and SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck
from marketlens.plans import films as fm
from marketlens.plans import payments as pm
from marketlens.plans import profile as pr


def test_balanced_and_holdout_sizes(spark, sf001):
    b = pm.balanced_sample(spark, sf001).groupBy("fraud").count().collect()
    assert sorted(r["count"] for r in b) == [200, 200]
    h = pm.holdout_per_class(spark, sf001)
    assert sorted(r["count"] for r in h.where("role = 'test'").groupBy("class").count().collect()) == [50, 50]
    again = pm.holdout_per_class(spark, sf001).where("role = 'test'")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, h.where("role = 'test'").collect()))


def test_select_k_best_matches_numpy(spark, sf001):
    t = pm.transactions(spark, sf001).toPandas()
    y = t["class"].to_numpy()
    got = pm.select_k_best(spark, sf001).toPandas().set_index("feature")
    for c in pm.PCA_FEATURES:
        x = t[c].to_numpy()
        groups = [x[y == k] for k in np.unique(y)]
        ssb = sum(len(g) * (g.mean() - x.mean()) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        f = (ssb / (len(groups) - 1)) / (ssw / (len(x) - len(groups)))
        assert abs(got.loc[c, "f"] - f) <= 1e-6 * f
    assert got.selected.sum() == 10


def test_stratified_undersample_sizes(spark, sf001):
    s = pm.stratified_undersample(spark, sf001).toPandas()
    assert sorted(s.groupby("class").size()) == [200, 200] and s.txn_id.is_unique


def test_log1p_and_skewness_against_sql(spark, sf001):
    got = pm.feature_skewness(spark, sf001).toPandas().set_index(["feature", "label_group"])
    con = duck(sf001)
    for c in pm.SKEWED:
        x = con.execute(f"SELECT {c} FROM (SELECT DISTINCT ON (txn_id) * FROM card_payments) WHERE {c} IS NOT NULL").fetchnumpy()[c]
        d = x - x.mean()
        assert abs(got.loc[(c, "all"), "skewness"] - (d ** 3).mean() / (d ** 2).mean() ** 1.5) < 1e-9
    l = pm.log1p_card_features(spark, sf001).where(F.col("distance_from_home").isNotNull()).first()
    assert l is not None


def test_revenue_imputation_against_sql(spark, sf001):
    con = duck(sf001)
    a, b = con.execute("SELECT regr_intercept(revenue_millions, votes), regr_slope(revenue_millions, votes) "
                       "FROM (SELECT DISTINCT ON (movie_rank) * FROM movies)").fetchone()
    got = fm.regression_impute_revenue(spark, sf001).where("imputed").toPandas()
    assert np.allclose(got.revenue_millions, a + b * got.votes, rtol=1e-9)


def test_pca_loadings_orthonormal(spark, sf001):
    p = fm.pca_components(spark, sf001).toPandas().pivot(index="feature", columns="component", values="loading")
    v = p.to_numpy()
    assert np.allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-9)


def test_profile_counts(spark, sf001):
    prof = pr.table_profile(spark, sf001).toPandas().set_index(["table_name", "column_name"])
    con = duck(sf001)
    n, d, med = con.execute("SELECT count(*), count(DISTINCT ldl), median(ldl) FROM heart_patients").fetchone()
    r = prof.loc[("heart_patients", "ldl")]
    assert (r.n_rows, r.distinct_values) == (n, d) and abs(r["median"] - med) < 1e-12


def test_silhouette_blocked_matches_brute_force(spark):
    from marketlens.operators.clustering import silhouette
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (20, 2)), rng.normal(4, 1, (15, 2)), [[9.0, 9.0]]])
    lab = np.array([0] * 20 + [1] * 15 + [2])
    df = spark.createDataFrame([(i, int(c), float(a), float(b)) for i, (c, (a, b)) in enumerate(zip(lab, x))],
                               "id BIGINT, cl INT, f1 DOUBLE, f2 DOUBLE")
    got = silhouette(df, "id", "cl", ["f1", "f2"], block_rows=7).toPandas().set_index("id").silhouette
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for i in range(len(x)):
        own = (lab == lab[i]) & (np.arange(len(x)) != i)
        if not own.any():
            assert got[i] == 0.0
            continue
        a = d[i, own].mean()
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        assert abs(got[i] - (b - a) / max(a, b)) < 1e-12


SQL_CASES = [
    ("class_balance", pm.class_balance, pm.CLASS_BALANCE_SQL, ["table_name", "label"]),
    ("feature_skewness", pm.feature_skewness, pm.FEATURE_SKEWNESS_SQL, ["feature", "label_group"]),
    ("log1p", pm.log1p_card_features, pm.LOG1P_CARD_FEATURES_SQL, ["txn_id"]),
    ("select_k_best", pm.select_k_best, pm.SELECT_K_BEST_SQL, ["feature"]),
    ("impute", fm.regression_impute_revenue, fm.REGRESSION_IMPUTE_REVENUE_SQL, ["movie_rank"]),
    ("balanced_sample", pm.balanced_sample, pm.BALANCED_SAMPLE_SQL, ["txn_id"]),
    ("holdout_per_class", pm.holdout_per_class, pm.HOLDOUT_PER_CLASS_SQL, ["txn_id"]),
    ("table_profile", pr.table_profile, pr.TABLE_PROFILE_SQL, ["table_name", "column_name"]),
]


@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    from conftest import assert_frames_match
    assert_frames_match(job(spark, sf001), sql, sf001, key)


def test_complete_linkage_pieces_brute_force(spark):
    from marketlens.operators.clustering import cluster_max_distances, complete_linkage_merges, cut_labels
    rng = np.random.default_rng(11)
    x = rng.normal(size=(30, 2))
    g = rng.integers(0, 6, size=30)
    df = spark.createDataFrame([(i, int(c), float(a), float(b)) for i, (c, (a, b)) in enumerate(zip(g, x))],
                               "id BIGINT, g INT, f1 DOUBLE, f2 DOUBLE")
    got = {(r["cluster_a"], r["cluster_b"]): r["d"] for r in
           cluster_max_distances(df, "id", "g", ["f1", "f2"], block_rows=8).collect()}
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for (a, b), v in got.items():
        assert abs(v - d[np.ix_(g == a, g == b)].max()) < 1e-12
    # singleton start groups: compare with a naive complete-linkage agglomeration
    merges, history = complete_linkage_merges(d, np.ones(30))
    clusters = [[i] for i in range(30)]
    for step, _, _, h, size in merges:
        best = min(((d[np.ix_(p, q)].max(), i, j) for i, p in enumerate(clusters)
                    for j, q in enumerate(clusters) if i < j))
        assert abs(best[0] - h) < 1e-12
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
        assert len(clusters[i]) == size
    labels = cut_labels(history, 30, 3)
    assert len(set(labels.values())) == 3


def test_anova_of_a_constant_feature_is_null(spark):
    from marketlens.plans import payments
    df = spark.createDataFrame([(i % 2, float(i), 5.0) for i in range(20)], "class int, a double, b double")
    f = {r["feature"]: r["f"] for r in payments.anova_f(df, ["a", "b"], "class").collect()}
    assert f["a"] is not None and f["b"] is None
