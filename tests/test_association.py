"""Weighted quantiles and correlations against SQL over the raw tables and small rows worked out by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from marketlens.functions.frames import running_totals
from marketlens.functions.quantile import weighted_quantiles
from marketlens.operators.correlation import correlations
from marketlens.plans import films, profile

CASES = [
    ("voter_ratings", films.voter_rating_quantiles, films.VOTER_RATING_QUANTILES_SQL, ["genre", "p"]),
    ("correlations", profile.column_correlations, profile.COLUMN_CORRELATIONS_SQL, ["table_name", "column_a", "column_b"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql, key):
    data = request.getfixturevalue(folder)
    assert_frames_match(job(spark, data), sql, data, key)


def test_running_totals_of_a_large_and_an_unnamed_key(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 5 > 0, F.lit("a")).alias("k"), "id", (F.col("id") % 7).alias("x"))
    got = running_totals(rows.repartition(6), ["k"], "id", ["x"]).toPandas().sort_values("id")
    for _, part in got.groupby(got["k"].fillna("none")):
        assert (part["x_to"] == part["x"].cumsum()).all() and (part["x_all"] == part["x"].sum()).all()
    assert len(got) == 5000


def test_weighted_quantiles_ties_and_weights_that_do_not_count(spark):
    rows = [("a", 1.0, 1), ("a", 2.0, 1), ("a", 2.0, 1), ("a", 9.0, 1), ("a", 0.0, 0), ("a", 0.5, None), ("a", None, 7),
            ("a", float("nan"), 7), ("b", 3.0, 2**62), ("b", 4.0, 2**62), (None, 5.0, 3), ("c", 1.0, 0)]
    df = spark.createDataFrame(rows, "k string, v double, w long")
    got = {(r["k"], r["p"]): (r["n_rows"], r["value"]) for r in weighted_quantiles(df, ["k"], "v", "w", [0.25, 0.5, 0.75, 1.0]).collect()}
    assert got == {("a", 0.25): (4, 1.0), ("a", 0.5): (4, 2.0), ("a", 0.75): (4, 2.0), ("a", 1.0): (4, 9.0),
                   ("b", 0.25): (2, 3.0), ("b", 0.5): (2, 3.0), ("b", 0.75): (2, 4.0), ("b", 1.0): (2, 4.0),
                   **{(None, p): (1, 5.0) for p in (0.25, 0.5, 0.75, 1.0)}}
    shares = df.withColumn("w", F.col("w") * 0.1)
    top = weighted_quantiles(shares, ["k"], "v", "w", [1.0]).where("k = 'a'").first()
    assert top["value"] == 9.0 and top["total_weight"] == pytest.approx(0.4)
    assert weighted_quantiles(df.limit(0), ["k"], "v", "w", [0.5]).count() == 0


def test_rank_correlation_ignores_how_values_are_scaled(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, 300).astype(float)
    rows = [(float(a), float(a + b), None if b > 1 else float(b), 4.0) for a, b in zip(x, rng.normal(size=300))]
    df = spark.createDataFrame(rows, "x double, y double, z double, same double")
    plain = {(r["column_a"], r["column_b"]): r for r in correlations(df, df.columns).collect()}
    bent = {(r["column_a"], r["column_b"]): r for r in correlations(df.withColumn("x", F.exp("x")), df.columns).collect()}
    assert len(plain) == 6
    for pair, r in plain.items():
        assert r["n_rows"] == bent[pair]["n_rows"]
        if "same" in pair:
            assert r["pearson"] is None and r["spearman"] is None
        else:
            assert bent[pair]["spearman"] == pytest.approx(r["spearman"])
    assert all(r["n_rows"] == 0 and r["spearman"] is None for r in correlations(df.limit(0), df.columns).collect())
