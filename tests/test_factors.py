"""Factor-research jobs against SQL over the raw tables and brute-force NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from marketlens.operators import factors as fc
from marketlens.plans import factors as fp

CASES = [
    ("ingest_stock_panel", fp.ingest_stock_panel, fp.INGEST_STOCK_PANEL_SQL, ["stock_id", "week_date"]),
    ("clean_delisted", fp.clean_delisted_returns, fp.CLEAN_DELISTED_RETURNS_SQL, ["stock_id", "week_date"]),
    ("momentum", fp.momentum_signal, fp.MOMENTUM_SIGNAL_SQL, ["stock_id", "week_date"]),
    ("zscore", fp.cross_section_zscore, fp.CROSS_SECTION_ZSCORE_SQL, ["stock_id", "week_date"]),
    ("winners_losers", fp.winners_losers, fp.WINNERS_LOSERS_SQL, ["week_date", "leg", "rank"]),
    ("fama_macbeth", fp.momentum_fama_macbeth, fp.MOMENTUM_FAMA_MACBETH_SQL, ["week_date"]),
    ("cumulative_premium", fp.cumulative_premium, fp.CUMULATIVE_PREMIUM_SQL, ["week_date"]),
    ("annualised_stats", fp.annualised_stats, fp.ANNUALISED_STATS_SQL, ["stock_id"]),
    ("pooled_residuals", fp.pooled_factor_residuals, fp.POOLED_FACTOR_RESIDUALS_SQL,
     ["week_date", "leg", "stock_id", "window_week"]),
    ("pairwise_correlation", fp.mean_pairwise_correlation, fp.MEAN_PAIRWISE_CORRELATION_SQL, ["week_date", "leg"]),
    ("comomentum", fp.comomentum_series, fp.COMOMENTUM_SERIES_SQL, ["week_date"]),
    ("adjusted_premium", fp.adjusted_momentum_premium, fp.ADJUSTED_MOMENTUM_PREMIUM_SQL, ["week_date"]),
    ("crowded_returns", fp.crowded_momentum_returns, fp.CROWDED_MOMENTUM_RETURNS_SQL, ["horizon_weeks", "fifth"]),
    ("premium_summary", fp.momentum_premium_summary, fp.MOMENTUM_PREMIUM_SUMMARY_SQL, ["n"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_frames_match(job(spark, sf001), sql, sf001, key)


@pytest.mark.parametrize("name,job,sql,key", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql, key):
    assert_frames_match(job(spark, odd), sql, odd, key)


def test_delisting_rule_on_built_rows(spark):
    rows = [(1, f"2020-01-{d:02d}", r, live) for d, r, live in
            [(3, None, 1), (10, 0.1, 1), (17, float("nan"), 1), (24, 0.2, 0), (31, 0.3, 1)]]
    df = spark.createDataFrame(rows, "stock_id BIGINT, d STRING, ret DOUBLE, live INT").select(
        "stock_id", F.to_date("d").alias("week_date"), "ret", "live")
    out = {r["week_date"].day: (r["ret_clean"], r["delisted"]) for r in fc.clean_returns(df).collect()}
    assert out == {3: (None, False), 10: (0.1, False), 17: (0.1, False), 24: (-1.0, True), 31: (0.0, True)}


def test_pooled_residuals_and_pairwise_correlation_brute_force(spark, sf001):
    res = fp.pooled_factor_residuals(spark, sf001)
    pdf = res.toPandas()
    fac = fp._factors(spark, sf001).toPandas().set_index("week_date")
    mom = fp._momentum(spark, sf001).toPandas().set_index(["stock_id", "week_date"])
    corr = fp.mean_pairwise_correlation(spark, sf001).toPandas().set_index(["week_date", "leg"])
    groups = list(pdf.groupby(["week_date", "leg"]))
    for (wk, leg), g in groups[:: max(1, len(groups) // 25)]:
        y = np.array([mom.loc[(s, w), "ret_clean"] for s, w in zip(g.stock_id, g.window_week)])
        x = fac.loc[g.window_week, ["mkt_rf", "smb", "hml"]].to_numpy()
        a = np.column_stack([np.ones(len(y)), x])
        beta, *_ = np.linalg.lstsq(a, y, rcond=None)
        assert np.allclose(y - a @ beta, g.residual.to_numpy(), atol=1e-9)
        wide = g.pivot(index="window_week", columns="stock_id", values="residual")
        cols = [c for c in wide if wide[c].std(ddof=1) > 0]
        pairs = [np.corrcoef(wide[a_].to_numpy(), wide[b_].to_numpy())[0, 1]
                 for i, a_ in enumerate(cols) for b_ in cols[i + 1:]]
        got = corr.loc[(wk, leg), "mean_corr"]
        if pairs:
            assert abs(np.mean(pairs) - got) < 1e-9
        else:
            assert got is None or np.isnan(got)


def test_pairwise_correlation_with_unequal_weeks(spark):
    """Members that lack weeks or never move; compared with every pair written out."""
    import itertools

    import numpy as np
    import pandas as pd

    from marketlens.operators import factors as fc
    rng = np.random.default_rng(4)
    x = rng.normal(size=(7, 20)) + rng.normal(size=20)
    x[1, 3:9], x[2, 3:9], x[3, 15:], x[5, 1:] = np.nan, np.nan, np.nan, np.nan
    x[4] = 0.25
    want = []
    for a, b in itertools.combinations(x, 2):
        both = ~np.isnan(a) & ~np.isnan(b)
        if both.sum() >= 2 and np.ptp(a[both]) > 0 and np.ptp(b[both]) > 0:
            want.append(np.corrcoef(a[both], b[both])[0, 1])
    days = pd.date_range("2020-01-03", periods=20, freq="7D").date
    rows = [(days[-1], "winner", i, days[t], float(x[i, t])) for i in range(7) for t in range(20) if not np.isnan(x[i, t])]
    rows += [(days[-1], "loser", 1, days[t], float(x[0, t])) for t in range(20)]
    df = spark.createDataFrame(rows, "week_date date, leg string, stock_id long, window_week date, residual double")
    got = {r["leg"]: (r["n_members"], r["mean_corr"]) for r in fc.mean_pairwise_correlation(df).collect()}
    assert got["winner"][0] == 7 and abs(got["winner"][1] - np.mean(want)) < 1e-12
    assert got["loser"] == (1, None)


def test_a_week_without_comomentum_keeps_its_place(spark):
    """The regression uses the signal of the week before; a gap in comomentum must not be bridged."""
    import datetime

    from marketlens.operators import factors as fc
    days = [datetime.date(2021, 1, 1) + datetime.timedelta(7 * k) for k in range(9)]
    mom = [(s, d, 1, 0.01 * s, 0.1 * s + 0.03 * k * s * s) for s in range(1, 6) for k, d in enumerate(days)]
    comom = [(d, None if k == 6 else 0.1 + 0.05 * k) for k, d in enumerate(days)]
    adj = fc.adjusted_momentum(
        spark.createDataFrame(mom, "stock_id long, week_date date, live int, ret_clean double, momentum double"),
        spark.createDataFrame(comom, "week_date date, comom double"))
    assert adj.count() == len(mom)
    nulls = {r["week_date"] for r in adj.where("adjusted IS NULL").collect()}
    assert nulls == {*days[:3], days[6]}
    weeks = {r["week_date"] for r in fc.fama_macbeth(adj, "adjusted").collect()}
    assert weeks == {days[4], days[5], days[6], days[8]}
