"""Backtests, comparisons and feature tables against pandas written from their definitions."""

import math

import numpy as np
import pandas as pd
import pytest

from marketlens.operators import var as vr
from marketlens.plans import bonds, equity, factors, payments


def test_worst_days_are_the_lowest_returns(spark, sf0001):
    port = equity.equal_weight_portfolio_returns(spark, sf0001).toPandas().sort_values(["portfolio_return", "trade_date"])
    got = equity.worst_portfolio_days(spark, sf0001).toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(1, 11))
    assert got["trade_date"].tolist() == port["trade_date"].head(10).tolist()
    assert got["n_assets"].tolist() == port["n_assets"].head(10).tolist()


def test_scaling_backtest_counts_breaches(spark, sf0001):
    r = equity.equal_weight_portfolio_returns(spark, sf0001).toPandas().set_index("trade_date")["portfolio_return"]
    got = equity.scenario_scaling_backtest(spark, sf0001).toPandas().set_index(["scaling", "confidence"])
    assert len(got) == 6 and got["days"].nunique() == 1
    for gbm, name in ((False, "plain"), (True, "gbm")):
        v = equity.scenario_var_rolling(spark, sf0001, gbm).toPandas()
        for c, part in v.groupby("confidence"):
            row = got.loc[(name, c)]
            assert (row.days, row.hits) == (len(part), int((r.loc[part.forecast_date].to_numpy() <= -part["var"].to_numpy()).sum()))
            assert row.mean_var == pytest.approx(part["var"].mean())


def test_best_method_is_nearest_to_the_promise(spark, sf001):
    report = equity.calendar_var_backtest_report(spark, sf001).toPandas()
    for row in equity.best_var_method(spark, sf001).collect():
        part = report[report.confidence == row["confidence"]]
        off = {m: abs(h * 100 - d * round(100 * (1 - row["confidence"]))) for m, h, d in zip(part.method, part.hits, part.days)}
        assert row["method"] == min(vr.METHODS, key=lambda m: (off[m], vr.METHODS.index(m)))
        assert row["hit_rate"] == row["hits"] / row["days"]


def test_allocation_limits_use_only_earlier_days(spark, sf0001):
    got = equity.allocation_var_backtest(spark, sf0001).toPandas()
    assert len(got) == 12 and got["days"].nunique() == 1 and (got["hits"] <= got["days"]).all()
    rets, split, weights = equity.allocation_weights(spark, sf0001)
    series = equity.pf.portfolio_series(rets.join(split.where("sample = 'out'"), "trade_date"), weights).toPandas()
    value = next(c for c in series.columns if c not in ("strategy", "trade_date"))
    x = series[series.strategy == "equal_weight"].sort_values("trade_date")[value].to_numpy()
    var = [1.6448536269514722 * x[i - 120:i].std(ddof=1) - x[i - 120:i].mean() for i in range(120, len(x))]
    row = got[(got.strategy == "equal_weight") & (got.method == "gaussian")].iloc[0]
    assert row.days == len(var) and row.hits == int((x[120:] <= -np.array(var)).sum())
    assert row.mean_var == pytest.approx(np.mean(var))


def test_premium_comparison(spark, sf001, tmp_path):
    got = factors.momentum_premium_comparison(spark, sf001, str(tmp_path)).toPandas().set_index(["premium", "sample"])
    a = factors.momentum_fama_macbeth(spark, sf001).toPandas().set_index("week_date")["slope"]
    b = factors.adjusted_momentum_premium(spark, sf001).toPandas().set_index("week_date")["slope"]
    both = a.index.intersection(b.index)
    for (name, sample), x in {("standard", "own"): a, ("adjusted", "own"): b, ("standard", "common"): a[both],
                              ("adjusted", "common"): b[both]}.items():
        row = got.loc[(name, sample)]
        assert (row.n_weeks, row.first_week, row.last_week) == (len(x), x.index.min(), x.index.max())
        assert row.ratio == pytest.approx(x.mean() * 52 / (x.std(ddof=1) * math.sqrt(52)))
    weekly = spark.read.parquet(f"{tmp_path}/cumulative").toPandas().sort_values("week_date")
    assert weekly["week_date"].iloc[0] == b.index.min() and weekly["adjusted"].iloc[-1] == pytest.approx(b.sum())


def test_spread_backtest_of_a_small_panel(spark):
    """Made-up momentum of twelve stocks; one is delisted while it is held, one is not listed and never ranked."""
    from marketlens.operators import factors as fc
    days = pd.date_range("2022-01-07", periods=3, freq="7D").date
    rows = [(s, d, 0 if s == 12 else 1, -1.0 if (s, k) == (11, 1) else 0.01 * s, s == 11 and k > 0, float(s))
            for s in range(1, 13) for k, d in enumerate(days)]
    df = spark.createDataFrame(rows, "stock_id long, week_date date, live int, ret_clean double, delisted boolean, momentum double")
    got = [tuple(r) for r in fc.spread_backtest(df).orderBy("week_date").collect()]
    assert got == [(days[1], 1, -1.0, 0.01, -1.01, pytest.approx(-0.01)),
                   (days[2], 1, 0.1, 0.01, pytest.approx(0.09), pytest.approx(-0.0109))]


def test_velocity_features(spark):
    """Made-up payments: ties in time, a repeated merchant, and gaps of exactly an hour and a day."""
    t0 = pd.Timestamp("2026-01-05 12:00:00", tz="UTC")
    rows = [(1, 1, 0.0, 7), (2, 1, 3600.0, 8), (3, 1, 3600.0, 7), (4, 1, 86400.0, 9), (5, 1, 90000.5, 8), (6, 2, 10.0, 7)]
    df = spark.createDataFrame([(i, c, (t0 + pd.Timedelta(seconds=s)).to_pydatetime(), m) for i, c, s, m in rows],
                               "txn_id long, card_id long, txn_time timestamp, merchant_id long")
    got = {r["txn_id"]: r for r in payments.velocity_features(df).collect()}
    for i, card, s, shop in rows:
        before = [(b, m) for _, c, b, m in rows if c == card and b < s]
        day = [m for b, m in before if s - b <= 86400]
        want = (sum(s - b <= 3600 for b, _ in before), len(day), len(set(day)), s - max(b for b, _ in before) if before else None,
                any(m == shop for _, m in before))
        assert tuple(got[i][c] for c in ("payments_1h", "payments_24h", "merchants_24h", "since_last_s", "known_merchant")) == want


def test_drift_report(spark, sf0001):
    p = payments.payments(spark, sf0001).toPandas()
    cut = pd.Timestamp("2026-03-01")
    if p["txn_time"].dt.tz is not None:
        cut = cut.tz_localize("UTC")
    base = p[p.txn_time < cut]
    got = payments.feature_drift_report(spark, sf0001).toPandas()
    later = p[p.txn_time >= cut]
    week = ((later.txn_time - cut).dt.total_seconds() // (7 * 86400)).astype(int)
    assert len(got) == 7 * week.nunique() and (got.psi >= -1e-12).all()
    for r in got.itertuples():
        x, q = base[r.feature], later[r.feature][week == (pd.Timestamp(r.period_start) - pd.Timestamp("2026-03-01")).days // 7]
        known = np.sort(x.dropna().to_numpy())
        edges = np.unique([known[-(-j * len(known) // 10) - 1] for j in range(1, 10)])

        def shares(v):
            bins = np.where(v.isna(), -1, np.searchsorted(edges, v.fillna(0), side="left"))
            return pd.Series(bins).value_counts(normalize=True)

        a, b = shares(x), shares(q)
        both = a.index.union(b.index)
        a, b = (s.reindex(both).fillna(0).clip(lower=1e-4) for s in (a, b))
        assert r.psi == pytest.approx(float(((b - a) * np.log(b / a)).sum()), abs=1e-9)
        assert r.payments == len(q) and r.missing_share == pytest.approx(q.isna().mean())


def test_risk_report_comes_back_from_csv(spark, sf0001, tmp_path):
    path = str(tmp_path / "report")
    want = sorted(map(tuple, bonds.bond_risk_report(spark, sf0001, path).collect()), key=str)
    for _ in range(2):
        got = bonds.bond_risk_report_csv(spark, sf0001, path)
        assert got.columns == [c.split()[0] for c in bonds.RISK_REPORT.split(", ")]
        assert sorted(map(tuple, got.collect()), key=str) == want
