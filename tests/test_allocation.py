"""Allocation weights meet their optimality conditions on the in-sample covariance."""

import datetime

import numpy as np
import pytest
from marketlens.plans import equity as eq


def covariance(rets):
    """Ids and the full covariance matrix, for tables small enough to hold it."""
    rows = sorted((r["asset_id"], r["trade_date"], r["r"]) for r in rets.collect())
    ids = sorted({r[0] for r in rows})
    return ids, np.cov(np.array([r[2] for r in rows]).reshape(len(ids), -1))


@pytest.fixture(scope="module")
def cov(spark, sf001):
    return covariance(eq.in_sample_returns(spark, sf001)[2])


def test_min_variance_kkt(spark, sf001, cov):
    ids, s = cov
    w = {r["asset_id"]: r["weight"] for r in eq.min_variance_weights(spark, sf001).collect()}
    x = np.array([w[a] for a in ids])
    assert (x >= 0).all() and abs(x.sum() - 1) < 1e-9
    g = s @ x
    lam = g[x > 1e-12].mean()
    assert np.allclose(g[x > 1e-12], lam, rtol=1e-6)
    assert (g[x <= 1e-12] >= lam * (1 - 1e-6)).all()


def test_risk_parity_equal_shares(spark, sf001, cov):
    rows = eq.risk_parity_weights(spark, sf001).collect()
    assert all(abs(r["risk_share"] - 1.0 / len(rows)) < 1e-6 for r in rows)
    assert abs(sum(r["weight"] for r in rows) - 1) < 1e-9 and all(r["weight"] > 0 for r in rows)


def test_max_diversification_beats_random_portfolios(spark, sf001, cov):
    ids, s = cov
    rows = eq.max_diversification_weights(spark, sf001).collect()
    ratio = rows[0]["diversification_ratio"]
    sig = np.sqrt(np.diag(s))
    for w in np.random.default_rng(7).dirichlet(np.ones(len(ids)), 5000):
        assert w @ sig / np.sqrt(w @ s @ w) <= ratio * (1 + 1e-6)


def made_up_returns(assets, dates, seed=1):
    """Returns with one common factor; every asset has its own exposure and noise."""
    rng = np.random.default_rng(seed)
    return 0.01 * (rng.normal(1, 0.3, (assets, 1)) * rng.normal(size=dates) + rng.normal(size=(assets, dates)) * rng.uniform(0.5, 2, (assets, 1)))


def assert_optimal(x, weights):
    """First-order conditions, without forming the covariance of all pairs."""
    x = x - x.mean(1, keepdims=True)
    sd = np.sqrt((x * x).sum(1))
    for name, w in weights.items():
        assert (w >= 0).all() and abs(w.sum() - 1) < 1e-9
        if name == "risk_parity":
            assert np.allclose(w * (x @ (w @ x)) / ((w @ x) @ (w @ x)), 1 / len(w), rtol=0, atol=1e-6)
            continue
        rows, v = (x, w) if name == "min_variance" else (x / sd[:, None], w * sd / (w @ sd))
        slope, least = rows @ (v @ rows), (v @ rows) @ (v @ rows)
        assert (slope >= least * (1 - 1e-6)).all() and np.allclose(slope[v > 1e-9], least, rtol=1e-6)
