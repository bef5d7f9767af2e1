"""Distributed order statistics and distribution helpers against NumPy and the standard library."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.dist import chi2_sf, norm_cdf, norm_ppf
from marketlens.functions.quantile import hazen_quantiles_of_column, order_statistics


@pytest.mark.parametrize("few", [0, 100, 1 << 16])
def test_order_statistics_with_hot_value_and_ties(spark, few):
    df = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise((F.col("id") * 7919 % 1000).cast("double")).alias("x"))
    vals = np.sort(np.array([r[0] for r in df.collect()]))
    ranks = [1, 2, 500, 6667, 10000, 19999, 20000]
    n, st = order_statistics(df, "x", ranks, buckets=16, few=few)
    assert n == 20000 and all(st[r] == vals[r - 1] for r in ranks)


def test_hazen_quantiles_match_definition(spark):
    x = np.random.default_rng(5).normal(size=1001)
    df = spark.createDataFrame([(float(v),) for v in x], "x DOUBLE")
    probs = [0.0001, 0.01, 0.25, 0.5, 0.99, 0.9999]
    n, q = hazen_quantiles_of_column(df, "x", probs)
    s = np.sort(x)
    for p in probs:
        h = min(max(n * p + 0.5, 1), n)
        lo = int(np.floor(h))
        want = s[lo - 1] + (h - lo) * (s[min(lo + 1, n) - 1] - s[lo - 1])
        assert abs(q[p] - want) < 1e-15


def test_normal_functions(spark):
    xs = [-8.0, -3.3, -1.0, 0.0, 0.4, 2.5, 7.5]
    ps = [1e-10, 0.001, 0.05, 0.5, 0.9, 0.999999]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    got = [r[0] for r in df.select(norm_cdf("x")).collect()]
    assert all(abs(g - NormalDist().cdf(x)) < 1e-14 for g, x in zip(got, xs))
    dp = spark.createDataFrame([(p,) for p in ps], "p DOUBLE")
    got = [r[0] for r in dp.select(norm_ppf("p")).collect()]
    assert all(abs(g - NormalDist().inv_cdf(p)) < 1e-9 for g, p in zip(got, ps))
    chi = [r[0] for r in df.select(chi2_sf(F.abs("x"), 2)).collect()]
    assert all(abs(c - np.exp(-abs(x) / 2)) < 1e-15 for c, x in zip(chi, xs))
