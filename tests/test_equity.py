"""Equity jobs against independent SQL over the raw tables, plus invariants."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from marketlens.operators import returns
from marketlens.plans import equity as eq

CASES = [
    ("ingest_equity_closes", eq.ingest_equity_closes, eq.INGEST_EQUITY_CLOSES_SQL, ["asset_id", "trade_date"]),
    ("filter_range", eq.filter_range, eq.FILTER_TRADING_RANGE_SQL, ["asset_id", "trade_date"]),
    ("log_returns", eq.log_returns, eq.LOG_RETURNS_SQL, ["asset_id", "trade_date"]),
    ("simple_returns", eq.simple_returns, eq.SIMPLE_RETURNS_SQL, ["asset_id", "trade_date"]),
    ("equal_weight", eq.equal_weight_portfolio_returns, eq.EQUAL_WEIGHT_PORTFOLIO_RETURNS_SQL, ["trade_date"]),
    ("wealth_index", eq.wealth_index, eq.WEALTH_INDEX_SQL, ["asset_id", "trade_date"]),
    ("time_split", eq.time_split, eq.TIME_SPLIT_SQL, ["trade_date"]),
    ("return_moments", eq.return_moments, eq.RETURN_MOMENTS_SQL, ["asset_id"]),
    ("jarque_bera", eq.jarque_bera_test, eq.JARQUE_BERA_TEST_SQL, ["asset_id"]),
    ("hazen_quantiles", eq.hazen_quantiles, eq.HAZEN_QUANTILES_SQL, ["asset_id", "p"]),
    ("asset_covariance", eq.asset_covariance, eq.ASSET_COVARIANCE_SQL, ["asset_i", "asset_j"]),
    ("empirical_cdf", eq.empirical_cdf, eq.EMPIRICAL_CDF_SQL, ["asset_id", "value"]),
    ("historical_var", eq.historical_var_rolling, eq.HISTORICAL_VAR_ROLLING_SQL, ["forecast_date", "confidence"]),
    ("gaussian_var", eq.gaussian_var_rolling, eq.GAUSSIAN_VAR_ROLLING_SQL, ["forecast_date", "confidence"]),
    ("var_violations", eq.var_violations, eq.VAR_VIOLATIONS_SQL, ["forecast_date", "confidence"]),
    ("equity_var_backtest", eq.equity_var_backtest, eq.EQUITY_VAR_BACKTEST_SQL, ["days"]),
    ("kupiec_test", eq.kupiec_test, eq.KUPIEC_TEST_SQL, ["asset_id", "confidence"]),
    ("portfolio_performance", eq.portfolio_performance, eq.PORTFOLIO_PERFORMANCE_SQL, ["year"]),
    ("christoffersen", eq.christoffersen_test, eq.CHRISTOFFERSEN_TEST_SQL, ["asset_id", "confidence"]),
    ("max_drawdown", eq.max_drawdown, eq.MAX_DRAWDOWN_SQL, ["asset_id"]),
    ("return_histogram", eq.return_histogram, eq.RETURN_HISTOGRAM_SQL, ["asset_id", "bin"]),
    ("left_tail_histogram", eq.left_tail_histogram, eq.LEFT_TAIL_HISTOGRAM_SQL, ["asset_id", "bin"]),
    ("autocorrelation", eq.return_autocorrelation, eq.RETURN_AUTOCORRELATION_SQL, ["asset_id", "series", "lag"]),
    ("ks_normal", eq.ks_normal_test, eq.KS_NORMAL_TEST_SQL, ["asset_id"]),
    ("scenario_var", eq.scenario_var_rolling, eq.SCENARIO_VAR_ROLLING_SQL, ["forecast_date", "confidence"]),
    ("pit_uniformity", eq.pit_uniformity, eq.PIT_UNIFORMITY_SQL, ["asset_id"]),
    ("closes_merge", eq.equity_closes_merge, eq.EQUITY_CLOSES_MERGE_SQL, ["asset_id", "trade_date"]),
    ("age_weighted_var", eq.age_weighted_var_rolling, eq.AGE_WEIGHTED_VAR_ROLLING_SQL, ["forecast_date", "confidence"]),
    ("var_forecast_pivot", eq.var_forecast_pivot, eq.VAR_FORECAST_PIVOT_SQL, ["forecast_date", "confidence"]),
    ("calendar_report", eq.calendar_var_backtest_report, eq.CALENDAR_VAR_BACKTEST_REPORT_SQL, ["method", "confidence"]),
    ("qq_points", eq.qq_points, eq.QQ_POINTS_SQL, ["asset_id", "position"]),
    ("merge_audit", eq.equity_closes_merge_audit, eq.EQUITY_CLOSES_MERGE_AUDIT_SQL, ["action"]),
    ("component_var", eq.component_var, eq.COMPONENT_VAR_SQL, ["asset_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_frames_match(job(spark, sf001), sql, sf001, key)


@pytest.mark.parametrize("name,job,sql,key", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql, key):
    assert_frames_match(job(spark, odd), sql, odd, key)


def test_var_rises_with_confidence(spark, sf001):
    v = eq.historical_var_rolling(spark, sf001)
    p = v.groupBy("forecast_date").pivot("confidence", [0.9, 0.95, 0.99]).agg(F.first("var")).toDF("d", "a", "b", "c")
    assert p.where((F.col("a") > F.col("b")) | (F.col("b") > F.col("c"))).count() == 0


def test_past_forecast_ignores_future_returns(spark, sf001):
    """A window forecast must not change when a later return changes."""
    from marketlens.operators import var as vr
    port = eq.portfolio_returns(spark, sf001)
    cut = port.agg(F.max("trade_date")).first()[0]
    shocked = port.withColumn("portfolio_return", F.when(F.col("trade_date") == cut, F.lit(-5.0))
                              .otherwise(F.col("portfolio_return")))
    a = vr.window_var(vr.trailing_row_windows(port, [], "trade_date", "portfolio_return"), [],
                      ["historical"], [0.95]).where(F.col("forecast_date") < cut)
    b = vr.window_var(vr.trailing_row_windows(shocked, [], "trade_date", "portfolio_return"), [],
                      ["historical"], [0.95]).where(F.col("forecast_date") < cut)
    assert a.exceptAll(b).count() == 0


def test_component_var_sums_to_total(spark, sf001):
    rows = eq.component_var(spark, sf001).collect()
    total = sum(r["component"] for r in rows)
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    assert total > 0


def test_var_surface_fingerprints_match_sql(spark, sf0001):
    """Every surface row enters per-(asset, method, level) count, sum, min and max in both engines."""
    from conftest import duck
    got = (eq.rolling_var_surface(spark, sf0001).groupBy("asset_id", "method", "level")
           .agg(F.count("var").alias("n"), F.sum("var").alias("s"), F.min("var").alias("lo"), F.max("var").alias("hi"))
           .collect())
    con = duck(sf0001)
    want = con.execute("SELECT asset_id, method, level, count(var) AS n, sum(var) AS s, min(var) AS lo, max(var) AS hi "
                       "FROM (" + eq.ROLLING_VAR_SURFACE_SQL + ") GROUP BY ALL").fetchall()
    w = {(a, m, lv): (n, s, lo, hi) for a, m, lv, n, s, lo, hi in want}
    assert len(got) == len(w) == len({(r["asset_id"], r["method"]) for r in got}) * 100
    for r in got:
        n, s, lo, hi = w[(r["asset_id"], r["method"], r["level"])]
        assert r["n"] == n
        assert abs(r["s"] - s) <= 1e-9 * max(1.0, abs(s))
        assert abs(r["lo"] - lo) <= 1e-12 and abs(r["hi"] - hi) <= 1e-12


def test_close_merge_is_stored_and_idempotent(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from marketlens.sources.tables import current_version
    path = str(tmp_path / "closes")
    eq.equity_closes_merge(spark, sf0001, path=path)
    first = sorted(map(tuple, current_version(spark, path)[0].collect()))
    late = spark.read.parquet(f"{sf0001}/equity_closes.parquet").where(F.unix_seconds("loaded_at") >= 1704067200)
    again = eq.merge_close_batch(spark, path, late)
    assert {r["action"] for r in again.select("action").distinct().collect()} <= {"kept", "ignored"}
    assert sorted(map(tuple, current_version(spark, path)[0].collect())) == first


def test_a_large_year_is_written_by_several_tasks(spark, sf001, tmp_path):
    import os
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        n = eq.ingest_equity_closes(spark, sf001, str(tmp_path)).count()
        year = tmp_path / "clean_closes" / "year=2020"
        assert sum(f.endswith(".parquet") for f in os.listdir(year)) > 1
        assert eq.ingest_equity_closes(spark, sf001, str(tmp_path)).count() == n
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_gbm_option_rescales_the_moments(spark, sf0001):
    """Both VaRs are linear in the window's moments, so two levels of the plain one give the other."""
    from marketlens.operators import var as vr
    from marketlens.sources.tables import read_table
    q = vr.scenario_quantiles(read_table(spark, sf0001, "yield_shocks"), (0.90, 0.99))
    plain = eq.scenario_var_rolling(spark, sf0001).toPandas().pivot(index="forecast_date", columns="confidence", values="var")
    scaled = eq.scenario_var_rolling(spark, sf0001, gbm=True).toPandas().pivot(index="forecast_date", columns="confidence", values="var")
    qa, qb = q[1 - 0.90], q[1 - 0.99]
    sd = (plain[0.99] - plain[0.90]) / (qa - qb)
    mu = -plain[0.90] - sd * qa
    t = 120 / 250
    assert (abs(-((mu - sd ** 2 / 2) * t + sd * t ** 0.5 * qb) - scaled[0.99]) < 1e-9).all()


def test_equal_deliveries_keep_the_first_ticker(spark):
    from marketlens.sources.ingest import split_equity_closes
    rows = [(1, t, "1", "2", "2020", x, "2020-01-03 00:00:00") for t, x in (("B", 5.0), ("A", 5.0), ("a", 5.0), ("0", 4.0), ("0", None), (None, 5.0))]
    raw = spark.createDataFrame(rows, "asset_id long, ticker string, month string, day string, year string, adj_close double, at string").select(
        "*", F.to_timestamp("at").alias("loaded_at"))
    assert [(r["ticker"], r["adj_close"]) for r in split_equity_closes(raw)[0].collect()] == [("A", 5.0)]


def test_covariance_is_the_same_in_small_blocks(spark, sf001, monkeypatch):
    monkeypatch.setattr(returns, "PAIR_ASSETS", 2)
    assert_frames_match(eq.asset_covariance(spark, sf001), eq.ASSET_COVARIANCE_SQL, sf001, ["asset_i", "asset_j"])
