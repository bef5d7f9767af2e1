"""Bond jobs against brute-force NumPy revaluation and known identities."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import bonds as bd
from marketlens.plans import bonds as bp


def _price(face, cpn, mat, y, h):
    tau = h / 360.0
    t = np.arange(1, mat + 1)
    t = t[t > tau]
    return float(np.sum(face * cpn / (1 + y) ** (t - tau)) + face / (1 + y) ** (mat - tau))


def _hazen(x, p):
    x = np.sort(x)
    n = len(x)
    h = min(max(n * p + 0.5, 1.0), n)
    lo = int(np.floor(h))
    hi = min(lo + 1, n)
    return x[lo - 1] + (h - lo) * (x[hi - 1] - x[lo - 1])


@pytest.fixture(scope="module")
def book(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/bond_book.parquet").toPandas().set_index("bond_id")


def test_yield_reprices_quote(spark, sf0001, book):
    for r in bp.bond_yield(spark, sf0001).collect():
        b = book.loc[r["bond_id"]]
        if r["yield"] is None:
            if b.price == b.price:
                zero = b.face * b.coupon_rate * b.maturity_years + b.face
                assert b.price > zero or b.price < _price(b.face, b.coupon_rate, b.maturity_years, 1.0, 0)
            continue
        assert abs(_price(b.face, b.coupon_rate, b.maturity_years, r["yield"], 0) - b.price) <= 1e-6 * b.price


def test_price_at_horizon_matches_cash_flow_sum(spark, sf0001, book):
    ys = {r["bond_id"]: r["yield"] for r in bp.bond_yield(spark, sf0001).collect()}
    for r in bp.bond_price_at_horizon(spark, sf0001).collect():
        b = book.loc[r["bond_id"]]
        want = _price(b.face, b.coupon_rate, b.maturity_years, ys[r["bond_id"]] + r["shift"], r["horizon_days"])
        assert abs(r["price"] - want) <= 1e-9 * want


def test_scenario_var_and_es_brute_force(spark, sf0001, book):
    z = spark.read.parquet(f"{sf0001}/yield_shocks.parquet").toPandas().z.to_numpy()
    sens = bp.bond_duration_convexity(spark, sf0001).toPandas().set_index("bond_id")
    var = bp.bond_scenario_var(spark, sf0001).toPandas()
    es = bp.bond_expected_shortfall(spark, sf0001).toPandas().set_index(["bond_id", "horizon_days", "method"])
    for _, r in var.sample(n=min(40, len(var)), random_state=1).iterrows():
        b, s = book.loc[r.bond_id], sens.loc[r.bond_id]
        dy = b.daily_yield_sd * np.sqrt(r.horizon_days) * z
        if r.method == "full":
            losses = np.array([b.price - _price(b.face, b.coupon_rate, b.maturity_years, s["yield"] + d,
                                                r.horizon_days) for d in dy])
        elif r.method == "delta":
            losses = -s.delta * dy
        else:
            losses = -s.delta * dy - 0.5 * s.gamma * dy * dy
        v = _hazen(losses, 0.99)
        assert abs(r["var"] - v) <= 1e-9 * max(1.0, abs(v))
        tail = losses[losses >= r["var"]]
        e = es.loc[(r.bond_id, r.horizon_days, r.method)]
        assert e.n_tail == len(tail)
        assert abs(e.es - tail.mean()) <= 1e-9 * max(1.0, abs(tail.mean()))
        assert e.es >= r["var"] - 1e-12


def test_weighted_shocks_give_the_mean_loss_of_the_tail(spark):
    """Equal to the mean over every draw, also for long bonds with volatile yields."""
    rng = np.random.default_rng(2)
    draws = np.sort(rng.normal(size=20000))[-400:]
    tail = spark.createDataFrame([(float(z),) for z in draws], "z double")
    nodes = bd.tail_nodes(tail, float(draws[0]), float(draws[-1]))
    for years, y, s in ((1, 0.01, 0.001), (30, 0.05, 0.02), (30, 0.0, 0.15)):
        def value(z):
            return bd._price_np(np.array([y + s * z]), np.array([90 / 360]), 5.0, 100.0, float(years))[0]
        want = np.mean([100.0 - value(z) for z in draws])
        assert abs(sum(w * (100.0 - value(z)) for z, w in nodes) / want - 1) < 1e-9


def test_barrier_breach_brute_force(spark, sf0001, book):
    shocks = spark.read.parquet(f"{sf0001}/yield_shocks.parquet").toPandas()
    paths = {k: g.sort_values("step").z.to_numpy().cumsum() for k, g in shocks.groupby("scenario_id")}
    sens = bp.bond_duration_convexity(spark, sf0001).toPandas().set_index("bond_id")
    got = bp.bond_barrier_breach_rate(spark, sf0001).toPandas()
    for _, r in got.head(8).iterrows():
        b, y = book.loc[r.bond_id], sens.loc[r.bond_id, "yield"]
        hits = 0
        for cz in paths.values():
            ys = y + b.daily_yield_sd * cz
            if any(_price(b.face, b.coupon_rate, b.maturity_years, ys[s - 1], s) <= 0.9 * b.price
                   for s in range(1, 31)):
                hits += 1
        assert r.paths == len(paths) and r.breaches == hits


def test_var_ordering_flag(spark, sf0001):
    v = bp.bond_var_horizons(spark, sf0001)
    bad = v.where(F.col("ordered") != ((F.col("delta_var") > F.col("exact")) & (F.col("exact") > F.col("dgamma_var"))))
    assert bad.count() == 0


def test_risk_report_written_with_header(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    rep = bp.bond_risk_report(spark, sf0001, out)
    back = spark.read.option("header", True).option("inferSchema", True).csv(out)
    assert back.count() == rep.count() and "scenario_es" in back.columns


SQL_CASES = [
    ("bond_yield", bp.bond_yield, bp.BOND_YIELD_SQL, ["bond_id"]),
    ("price_at_horizon", bp.bond_price_at_horizon, bp.BOND_PRICE_AT_HORIZON_SQL, ["bond_id", "horizon_days", "shift"]),
    ("duration_convexity", bp.bond_duration_convexity, bp.BOND_DURATION_CONVEXITY_SQL, ["bond_id"]),
    ("var_horizons", bp.bond_var_horizons, bp.BOND_VAR_HORIZONS_SQL, ["bond_id", "horizon_days"]),
]


@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    from conftest import assert_frames_match
    assert_frames_match(job(spark, sf001), sql, sf001, key)


def test_decline_probability_from_the_threshold_yield(spark, sf0001, book):
    """The threshold yield prices the bond at 90% on day 30, and the probability is the normal tail beyond it."""
    from statistics import NormalDist
    yields = bp.bond_yield(spark, sf0001).toPandas().set_index("bond_id")["yield"]
    rows = [r for r in bp.bond_decline_probability(spark, sf0001).collect() if r["threshold_yield"] is not None]
    assert rows
    for r in rows:
        b = book.loc[r["bond_id"]]
        assert abs(_price(b.face, b.coupon_rate, b.maturity_years, r["threshold_yield"], 30) - 0.9 * b.price) < 1e-6 * b.price
        z = (r["threshold_yield"] - yields[r["bond_id"]]) / (b.daily_yield_sd * 30 ** 0.5)
        assert abs(r["probability"] - (1 - NormalDist().cdf(z))) < 1e-9


def test_paired_ttest_over_horizons(spark, sf0001):
    v = bp.bond_scenario_var(spark, sf0001).toPandas().pivot(index=["bond_id", "horizon_days"], columns="method", values="var")
    d = (v["delta_gamma"] - v["full"]).groupby("bond_id")
    t = d.mean() / (d.std(ddof=1) / d.count() ** 0.5)
    for r in bp.paired_var_ttest(spark, sf0001).collect():
        assert r["n"] == 10 and abs(r["t"] - t[r["bond_id"]]) < 1e-6 * abs(t[r["bond_id"]])
        assert 0 <= r["p_value"] <= 1 and r["reject"] == (r["p_value"] < 0.05)


def test_tails_around_a_turning_point_take_no_pass_over_all_draws():
    import time

    import numpy as np

    from marketlens.operators.bonds import _parabola_tails

    rng = np.random.default_rng(3)
    z = np.sort(np.round(rng.normal(size=3000), 2))
    b = rng.uniform(0.5, 2, 50)
    a = 2 * b * rng.uniform(-4, 4, 50)
    for k_lo, k_hi, frac in ((31, 30, 0.3), (31, 31, 0.0), (1, 1, 0.0)):
        for i, (var, n, mean) in enumerate(zip(*_parabola_tails(z, a, b, k_lo, k_hi, frac))):
            losses = np.sort(a[i] * z - b[i] * z * z)[::-1]
            want = losses[k_lo - 1] + frac * (losses[k_hi - 1] - losses[k_lo - 1])
            tail = losses[losses >= want]
            assert var == want and n == len(tail) and abs(mean - tail.mean()) < 1e-10
    # Every loss of these would be 200 billion numbers.
    start = time.monotonic()
    _parabola_tails(np.sort(rng.normal(size=1_000_000)), np.tile(a, 4000), np.tile(b, 4000), 10_001, 10_000, 0.5)
    assert time.monotonic() - start < 60


def test_barrier_hits_between_the_lowest_and_highest_threshold():
    rng = np.random.default_rng(3)
    walks, cuts = rng.normal(size=(400, 30)).cumsum(1), 4 + rng.normal(scale=0.5, size=(50, 30))
    cuts[0], cuts[1], cuts[2, :7], cuts[3, 9:] = np.inf, -np.inf, np.inf, -np.inf
    got = bd._breaches(pd.DataFrame({"bond_id": range(50), "cuts": list(cuts)}), pd.DataFrame({"walk": list(walks)}))
    assert got["breaches"].tolist() == (walks[None] >= cuts[:, None]).any(2).sum(1).tolist() and set(got["paths"]) == {400}
