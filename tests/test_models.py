"""Model jobs: invariants, pruning behaviour and nearest-point grids against brute force."""

import copy

import numpy as np
from pyspark.sql import functions as F
from marketlens.plans import models as md
from marketlens.plans import payments as pm


def _in_unit(rows, cols):
    return all(r[c] is None or 0.0 <= r[c] <= 1.0 for r in rows for c in cols)


def test_leaderboard_invariants(spark, sf001):
    rows = md.model_leaderboard(spark, sf001).collect()
    assert len(rows) == 10 and sum(r["chosen"] for r in rows) == 1
    assert _in_unit(rows, ["cv_f1", "accuracy", "precision", "recall", "f1", "roc_auc"])
    best = max(rows, key=lambda r: r["cv_f1"])
    assert best["chosen"]


def test_validation_curves(spark, sf001):
    rows = md.validation_curve(spark, sf001).toPandas()
    assert rows.groupby("parameter").size().to_dict() == {"ccp_alpha": 21, "feature_share": 21, "max_depth": 20, "n_trees": 46}
    assert rows[["train_accuracy", "test_accuracy"]].min().min() >= 0 and rows[["train_accuracy", "test_accuracy"]].max().max() <= 1
    depth = rows[rows.parameter == "max_depth"].sort_values("value").train_accuracy.to_numpy()
    assert (np.diff(depth) >= -1e-12).all()


def test_grid_search_refits_the_best(spark, sf001):
    rows = md.grid_search(spark, sf001, depths=(2, 3), alphas=(0.0, 0.02)).collect()
    best = [r for r in rows if r["best"]]
    assert len(rows) == 4 and len(best) == 1 and best[0]["cv_f1"] == max(r["cv_f1"] for r in rows)
    assert [r["test_f1"] is None for r in rows].count(False) == 1 and 0 <= best[0]["test_f1"] <= 1


def test_decision_grid_nearest_point(spark, sf001):
    g = md.decision_grid(spark, sf001)
    rows = g.collect()
    assert len(rows) == 200 * 200
    from marketlens.operators import classifiers as cl
    from marketlens.operators import sampling as sp
    p = pm.payments(spark, sf001)
    s = sp.balanced_sample(p, "fraud", "txn_id", 200, md.SEED)
    s = cl.standardize(s.withColumn("x", F.log1p("distance_from_home")).withColumn(
        "y", F.col("ratio_to_median_purchase_price")), ["y"], ref=p.withColumn("y", F.col("ratio_to_median_purchase_price")))
    pts = s.where("x IS NOT NULL AND y IS NOT NULL").toPandas()
    xy, ids, f = pts[["x", "y"]].to_numpy(), pts.txn_id.to_numpy(), pts.fraud.to_numpy()
    for r in rows[:: 997]:
        d2 = ((xy - np.array([r["x"], r["y"]])) ** 2).sum(1)
        j = np.lexsort((ids, d2))[0]
        assert r["predicted"] == int(f[j])


def made_up_patients(spark, n=240):
    """Two features and a label that depends on them in a curved way."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 2))
    y = ((x ** 2).sum(1) + rng.normal(scale=0.3, size=n) > 1.2).astype(int)
    return spark.createDataFrame([(i, *map(float, v), int(c)) for i, (v, c) in enumerate(zip(x, y))], "patient_id long, a double, b double, chd int")


def test_equal_scores_go_to_the_family_named_first(spark):
    rows = made_up_patients(spark)
    fit = md.families()["lda"]
    board = md.leaderboard(rows, rows, ["a", "b"], "chd", "patient_id", {"z": fit, "a": fit}, folds=2)[0]
    assert [r["family"] for r in board.where("chosen").collect()] == ["z"]
