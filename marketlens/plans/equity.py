"""Equity market-risk jobs: clean closes, returns, distribution tests, VaR and backtests.

Each job takes (spark, data folder) and returns a DataFrame; jobs that must
persist tables take an output folder as well.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dist import (chi2_sf_sql, norm_cdf_sql, norm_ppf_start_sql, norm_ppf_step_sql,
                                       norm_ppf_value)
from marketlens.functions.quantile import hazen_sql
from marketlens.operators import portfolio as pf
from marketlens.operators import returns as rt
from marketlens.operators import var as vr
from marketlens.operators.allocation import ReturnTable
from marketlens.sources.ingest import (filter_trading_range, latest_closes, merge_equity_closes, merge_audit,
                                       split_equity_closes, write_equity_closes)
from marketlens.session import checkpoint_base, materialize, work_dir
from marketlens.sources.tables import current_version, read_table, write_version

CONF3 = (0.90, 0.95, 0.99)
WINDOW = 120


def clean_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Winning close per asset and trading date (analytics need only the close)."""
    return latest_closes(read_table(spark, sf_dir, "equity_closes"))


def asset_log_returns(spark, sf_dir) -> DataFrame:
    return rt.log_returns(clean_closes(spark, sf_dir))


def portfolio_returns(spark, sf_dir) -> DataFrame:
    return rt.equal_weight_portfolio(asset_log_returns(spark, sf_dir))


def ingest_equity_closes(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean closes written partitioned by year plus a quarantine of rejects; rerunning overwrites.

    ``out_dir`` defaults to a fixed folder under the session's checkpoint folder,
    so a rerun replaces the previous tables rather than adding to them.
    """
    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "tables", "equity_closes")
    clean, quarantine = split_equity_closes(read_table(spark, sf_dir, "equity_closes"))
    clean_path, _ = write_equity_closes(clean, quarantine, out_dir)
    return spark.read.parquet(clean_path).select(
        "asset_id", "trade_date", "ticker", "adj_close", "loaded_at", "n_versions")


def log_returns(spark, sf_dir):
    return asset_log_returns(spark, sf_dir)


def simple_returns(spark, sf_dir):
    return rt.simple_returns(clean_closes(spark, sf_dir))


def filter_range(spark, sf_dir, start="2014-01-01", end="2024-12-31"):
    return filter_trading_range(clean_closes(spark, sf_dir), start, end)


def merge_close_batch(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge raw deliveries into the stored close table at ``path`` and return every pair with its action.

    The merged table is written as the next version, so a reader never sees half
    a merge. Applying a batch again leaves the rows as they are.
    """
    target, version = current_version(spark, path)
    merged = materialize(merge_equity_closes(target, batch))
    write_version(merged.where(~F.col("action").isin("deleted", "ignored"))
                  .select("asset_id", "trade_date", "adj_close", "loaded_at"), path, version + 1)
    return merged


def equity_closes_merge(spark, sf_dir, cutoff_epoch: int = 1704067200, path: str | None = None):
    """Merge deliveries loaded from the cut-off on into the stored table of earlier loads."""
    path = path or work_dir(spark, "close_table")
    raw = read_table(spark, sf_dir, "equity_closes")
    before = F.unix_seconds("loaded_at") < cutoff_epoch
    write_version(split_equity_closes(raw.where(before))[0].select("asset_id", "trade_date", "adj_close", "loaded_at"), path, 0)
    return merge_close_batch(spark, path, raw.where(~before))


def equity_closes_merge_audit(spark, sf_dir):
    return merge_audit(equity_closes_merge(spark, sf_dir))


def equal_weight_portfolio_returns(spark, sf_dir):
    return portfolio_returns(spark, sf_dir)


def return_moments(spark, sf_dir):
    return rt.return_moments(asset_log_returns(spark, sf_dir))


def jarque_bera_test(spark, sf_dir):
    return rt.jarque_bera(asset_log_returns(spark, sf_dir))


def ks_normal_test(spark, sf_dir):
    return rt.ks_normal(asset_log_returns(spark, sf_dir))


def return_histogram(spark, sf_dir):
    return rt.histogram(asset_log_returns(spark, sf_dir), ["asset_id"], "log_return", 50)


def left_tail_histogram(spark, sf_dir):
    return rt.left_tail_histogram(asset_log_returns(spark, sf_dir))


def empirical_cdf(spark, sf_dir):
    return rt.empirical_cdf(asset_log_returns(spark, sf_dir))


def qq_points(spark, sf_dir):
    return rt.qq_points(asset_log_returns(spark, sf_dir))


def pit_uniformity(spark, sf_dir):
    return rt.pit_uniformity(asset_log_returns(spark, sf_dir))


def return_autocorrelation(spark, sf_dir):
    return rt.autocorrelation(asset_log_returns(spark, sf_dir))


def wealth_index(spark, sf_dir):
    return rt.wealth_index(asset_log_returns(spark, sf_dir))


def max_drawdown(spark, sf_dir):
    return rt.max_drawdown(rt.wealth_index(asset_log_returns(spark, sf_dir)), ["asset_id"], "trade_date", "wealth")


HAZEN_PROBS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def hazen_quantiles(spark, sf_dir):
    return rt.hazen_quantiles(asset_log_returns(spark, sf_dir), ["asset_id"], "log_return", HAZEN_PROBS)


def asset_covariance(spark, sf_dir):
    return rt.pair_covariance(simple_returns(spark, sf_dir))


# ---- rolling VaR of the equal-weight portfolio ---------------------------------

def _portfolio_windows(spark, sf_dir):
    """Trailing 120-return windows of the portfolio, checkpointed: every method reads them."""
    return materialize(vr.trailing_row_windows(portfolio_returns(spark, sf_dir), [], "trade_date",
                                               "portfolio_return", WINDOW))


def _rolling(spark, sf_dir, method, levels=CONF3, q=None):
    out = vr.window_var(_portfolio_windows(spark, sf_dir), [], [method], levels, q)
    return out.select("forecast_date", "confidence", "var")


def historical_var_rolling(spark, sf_dir):
    return _rolling(spark, sf_dir, "historical")


def gaussian_var_rolling(spark, sf_dir):
    return _rolling(spark, sf_dir, "gaussian")


def age_weighted_var_rolling(spark, sf_dir):
    return _rolling(spark, sf_dir, "age_weighted")


def scenario_var_rolling(spark, sf_dir, gbm: bool = False):
    """Scenario VaR of the portfolio; ``gbm`` scales each window's moments as a geometric Brownian motion would."""
    q = vr.scenario_quantiles(read_table(spark, sf_dir, "yield_shocks"), CONF3)
    out = vr.window_var(_portfolio_windows(spark, sf_dir), [], ["scenario"], CONF3, q, gbm)
    return out.select("forecast_date", "confidence", "var")


def var_forecast_pivot(spark, sf_dir):
    q = vr.scenario_quantiles(read_table(spark, sf_dir, "yield_shocks"), CONF3)
    allv = vr.window_var(_portfolio_windows(spark, sf_dir), [], list(vr.METHODS), CONF3, q)
    return (allv.groupBy("forecast_date", "confidence").pivot("method", list(vr.METHODS))
            .agg(F.first("var"))
            .select("forecast_date", "confidence", *vr.METHODS))


def var_method_comparison(spark, sf_dir):
    from marketlens.functions.dist import student_t_pvalue

    allv = vr.window_var(_portfolio_windows(spark, sf_dir), [], ["historical", "gaussian"], CONF3)
    p = (allv.groupBy("forecast_date", "confidence").pivot("method", ["historical", "gaussian"])
         .agg(F.first("var")))
    d = p.where(F.col("historical").isNotNull() & F.col("gaussian").isNotNull()).select(
        "confidence", (F.col("historical") - F.col("gaussian")).alias("d"))
    g = d.groupBy("confidence").agg(F.count("d").alias("n"), F.avg("d").alias("mean_diff"),
                                    F.stddev_samp("d").alias("sd"))
    t = F.when(F.col("sd") > 0, F.col("mean_diff") / (F.col("sd") / F.sqrt(F.col("n"))))
    g = g.withColumn("t", t)
    return g.select("confidence", "n", "mean_diff", "t",
                    F.when(F.col("t").isNotNull(), student_t_pvalue(F.col("t"), (F.col("n") - 1).cast("double")))
                    .alias("p_value"))


def var_violations(spark, sf_dir):
    wins = _portfolio_windows(spark, sf_dir)
    fc = vr.window_var(wins, [], ["historical"], CONF3)
    j = wins.select("forecast_date", F.col("r").alias("portfolio_return")).join(fc, "forecast_date")
    j = j.withColumn("hit", F.col("portfolio_return") <= -F.col("var"))
    w = Window.partitionBy("confidence").orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("forecast_date", "confidence", "portfolio_return", "var", "hit",
                    F.sum(F.col("hit").cast("long")).over(w).alias("cum_hits"))


def equity_var_backtest(spark, sf_dir, confidence: float = 0.95):
    """Breaches of the rolling 120-day historical VaR and the Kupiec test, one row."""
    wins = _portfolio_windows(spark, sf_dir)
    fc = vr.window_var(wins, [], ["historical"], [confidence])
    j = wins.select("forecast_date", "r").join(fc, "forecast_date")
    agg = j.agg(F.count(F.lit(1)).alias("days"), F.count_if(F.col("r") <= -F.col("var")).alias("hits"))
    lr, p = vr.kupiec_columns(F.col("days").cast("double"), F.col("hits").cast("double"), F.lit(1.0 - confidence))
    return agg.select("days", "hits", (F.col("hits") / F.col("days")).alias("hit_rate"),
                      lr.alias("lr_uc"), p.alias("p_value")).withColumn("reject", F.col("p_value") < 0.05)


def _asset_hits(spark, sf_dir, levels=(0.95, 0.99)):
    fc = vr.sliding_var(asset_log_returns(spark, sf_dir), "asset_id", "trade_date", "log_return", ["historical"], levels)
    return fc.withColumn("hit", F.col("r") <= -F.col("var"))


def kupiec_test(spark, sf_dir):
    t = vr.coverage_tests(_asset_hits(spark, sf_dir), ["asset_id", "confidence"])
    return t.select("asset_id", "confidence", "days", "hits", "lr_uc", F.col("p_uc").alias("p_value"),
                    (F.col("p_uc") < 0.05).alias("reject"))


def christoffersen_test(spark, sf_dir):
    t = vr.coverage_tests(_asset_hits(spark, sf_dir), ["asset_id", "confidence"])
    return t.select("asset_id", "confidence", "n00", "n01", "n10", "n11", "lr_ind", "lr_cc", "p_cc")


def calendar_var_backtest_report(spark, sf_dir, start: str = "2014-07-02", levels=(0.90, 0.99)):
    """Six-month calendar-window VaR by four methods, scored on every return day from ``start``."""
    port = portfolio_returns(spark, sf_dir)
    wins = materialize(vr.trailing_calendar_windows(port, "trade_date", "portfolio_return", 6, start))
    q = vr.scenario_quantiles(read_table(spark, sf_dir, "yield_shocks"), levels)
    fc = vr.window_var(wins, [], list(vr.METHODS), levels, q)
    days = wins.select("forecast_date", "r")
    grid = days.crossJoin(F.broadcast(spark.createDataFrame(
        [(m, float(c)) for m in vr.METHODS for c in levels], "method STRING, confidence DOUBLE")))
    hits = vr.hits_against(grid, fc.select("forecast_date", "method", "confidence", "var"),
                           ["method", "confidence"])
    t = vr.coverage_tests(hits, ["method", "confidence"])
    return t.select("method", "confidence", "days", "hits", "lr_uc", "p_uc", "lr_ind", "lr_cc", "p_cc")


def rolling_var_surface(spark, sf_dir):
    """Per asset, every 120-day window, four methods and 100 confidence levels."""
    levels = vr.surface_levels()
    q = vr.scenario_quantiles(read_table(spark, sf_dir, "yield_shocks"), levels)
    out = vr.sliding_var(asset_log_returns(spark, sf_dir), "asset_id", "trade_date", "log_return", vr.METHODS, levels, q, WINDOW)
    return out.select("asset_id", "forecast_date", "method", "level", "confidence", "var")


# ---- allocation ------------------------------------------------------------------

def _calendar_returns(spark, sf_dir):
    return pf.calendar_returns(pf.filled_closes(clean_closes(spark, sf_dir)))


def time_split(spark, sf_dir):
    return pf.time_split(clean_closes(spark, sf_dir))


def in_sample_returns(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All calendar returns, the split of the calendar, and the returns of its first half."""
    rets = _calendar_returns(spark, sf_dir)
    split = pf.time_split(clean_closes(spark, sf_dir))
    ins = rets.join(F.broadcast(split.where(F.col("sample") == "in")), "trade_date").select("asset_id", "trade_date", "r")
    return rets, split, ins


def min_variance_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long-only weights with the least variance over the first half of the calendar."""
    return ReturnTable(in_sample_returns(spark, sf_dir)[2]).min_variance()


def risk_parity_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long-only weights that give every asset the same share of risk, with these shares."""
    table = ReturnTable(in_sample_returns(spark, sf_dir)[2])
    return table.risk_shares(table.risk_parity()).select("asset_id", "weight", "risk_share")


def max_diversification_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long-only weights with the highest diversification ratio, and that ratio."""
    table = ReturnTable(in_sample_returns(spark, sf_dir)[2])
    return table.risk_shares(table.max_diversification()).select("asset_id", "weight", "diversification_ratio")


def allocation_weights(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All returns, the split of the calendar, and the weights of every strategy fitted on its first half."""
    rets, split, ins = in_sample_returns(spark, sf_dir)
    table = ReturnTable(ins)
    strategies = {"min_variance": table.min_variance(), "risk_parity": table.risk_parity(),
                  "max_diversification": table.max_diversification(),
                  "equal_weight": table.rows.select("asset_id", F.lit(1.0 / max(table.assets, 1)).alias("weight"))}
    tagged = [w.select(F.lit(k).alias("strategy"), "asset_id", "weight") for k, w in strategies.items()]
    return rets, split, reduce(DataFrame.unionByName, tagged)


def allocation_weight_table(spark, sf_dir):
    """Weights of every strategy and asset fitted on the in-sample half (the allocation step)."""
    return allocation_weights(spark, sf_dir)[2]


def allocation_backtest(spark, sf_dir):
    rets, split, weights = allocation_weights(spark, sf_dir)
    oos = rets.join(F.broadcast(split.where(F.col("sample") == "out")), "trade_date")
    series = pf.portfolio_series(oos, weights)
    perf = pf.performance(series, ["strategy"])
    return perf.select("strategy", "sharpe", "max_drawdown", F.col("breaches").alias("var95_breaches"))


def allocation_var_backtest(spark: SparkSession, sf_dir: str, confidence: float = 0.95) -> DataFrame:
    """Daily VaR limits of each fitted allocation, tested on the half of the history the fit never saw.

    The forecasts per strategy, method and date are written, and the tests read them.
    """
    methods = ["historical", "gaussian", "age_weighted"]
    rets, split, weights = allocation_weights(spark, sf_dir)
    oos = rets.join(F.broadcast(split.where(F.col("sample") == "out")), "trade_date")
    series = pf.portfolio_series(oos, weights)
    value = next(c for c in series.columns if c not in ("strategy", "trade_date"))
    wins = materialize(vr.trailing_row_windows(series, ["strategy"], "trade_date", value, WINDOW))
    fc = vr.window_var(wins, ["strategy"], methods, [confidence])
    path = work_dir(spark, "allocation_forecasts")
    (wins.select("strategy", "forecast_date", "r").join(fc, ["strategy", "forecast_date"])
     .select("strategy", "method", "forecast_date", "r", "var").write.parquet(path))
    return vr.coverage_summary(spark.read.parquet(path), ["strategy", "method"], F.lit(1.0 - confidence))


def scenario_scaling_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coverage of the portfolio's scenario VaR with plain and with geometric Brownian scaling."""
    q = vr.scenario_quantiles(read_table(spark, sf_dir, "yield_shocks"), CONF3)
    wins = _portfolio_windows(spark, sf_dir)
    both = [vr.window_var(wins, [], ["scenario"], CONF3, q, gbm).select(
        F.lit(name).alias("scaling"), "forecast_date", "confidence", "var") for name, gbm in (("plain", False), ("gbm", True))]
    rows = wins.select("forecast_date", "r").join(both[0].unionByName(both[1]), "forecast_date")
    return vr.coverage_summary(rows, ["scaling", "confidence"], F.lit(1.0) - F.col("confidence"))


def best_var_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per confidence level, the method whose share of breaches came closest to the promised one."""
    report = calendar_var_backtest_report(spark, sf_dir)
    promised = F.round((F.lit(1.0) - F.col("confidence")) * 100).cast("long")
    # Whole hundredths of hits, so that rounding decides no tie.
    off = F.abs(F.col("hits") * 100 - F.col("days") * promised)
    place = F.array_position(F.array(*[F.lit(m) for m in vr.METHODS]), F.col("method"))
    best = F.min_by(F.struct("method", "days", "hits"), F.struct(off / F.col("days"), place))
    return report.where("days > 0").groupBy("confidence").agg(best.alias("b")).select(
        "confidence", "b.method", "b.days", "b.hits", (F.col("b.hits") / F.col("b.days")).alias("hit_rate"))


def worst_portfolio_days(spark: SparkSession, sf_dir: str, days: int = 10) -> DataFrame:
    """The dates on which the equal-weight portfolio lost most; of equal returns the earlier date comes first."""
    worst = portfolio_returns(spark, sf_dir).orderBy("portfolio_return", "trade_date").limit(days)
    rank = F.row_number().over(Window.orderBy("portfolio_return", "trade_date"))
    return worst.select(rank.alias("rank"), "trade_date", "portfolio_return", "n_assets")


def component_var(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parametric VaR of the equal-weight portfolio, split into what each asset adds."""
    return pf.component_var(_calendar_returns(spark, sf_dir))


def portfolio_performance(spark, sf_dir):
    port = portfolio_returns(spark, sf_dir).withColumn("year", F.year("trade_date"))
    perf = pf.performance(port, ["year"], value="portfolio_return", growth="log")
    return perf.where(F.col("n") >= 2).select("year", "n", "sharpe", "max_drawdown", "breaches")


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------


# Clean closes, asset log returns and the equal-weight portfolio, shared by the checks below.
CLEAN_CLOSES_CTE = """
dated AS (
  SELECT asset_id, ticker, adj_close, loaded_at,
         try(make_date(try_cast(trim(year) AS INTEGER), try_cast(trim(month) AS INTEGER),
                       try_cast(trim(day) AS INTEGER))) AS trade_date
  FROM equity_closes),
versions AS (
  SELECT asset_id, trade_date, CAST(count(DISTINCT loaded_at) AS INTEGER) AS n_versions
  FROM dated WHERE trade_date IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, trade_date
                            ORDER BY loaded_at DESC, adj_close IS NULL, adj_close DESC, ticker) AS rn
  FROM dated WHERE trade_date IS NOT NULL),
clean AS (
  SELECT r.asset_id, r.trade_date, r.ticker, r.adj_close, r.loaded_at, v.n_versions
  FROM ranked r JOIN versions v USING (asset_id, trade_date)
  WHERE r.rn = 1 AND r.adj_close IS NOT NULL),
rets_all AS (
  SELECT asset_id, trade_date, lag(trade_date) OVER w AS prev_date,
         adj_close / lag(adj_close) OVER w - 1.0 AS simple_return,
         ln(adj_close) - ln(lag(adj_close) OVER w) AS log_return
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY trade_date)),
rets AS (SELECT * FROM rets_all WHERE prev_date IS NOT NULL),
port AS (
  SELECT trade_date, count(*) AS n_assets, avg(log_return) AS portfolio_return
  FROM rets GROUP BY trade_date)
"""

INGEST_EQUITY_CLOSES_SQL = "WITH " + CLEAN_CLOSES_CTE + """
SELECT asset_id, trade_date, ticker, adj_close, loaded_at, n_versions FROM clean"""

FILTER_TRADING_RANGE_SQL = "WITH " + CLEAN_CLOSES_CTE + """
SELECT asset_id, trade_date, adj_close FROM clean
WHERE trade_date BETWEEN DATE '2014-01-01' AND DATE '2024-12-31'"""

LOG_RETURNS_SQL = "WITH " + CLEAN_CLOSES_CTE + "SELECT asset_id, trade_date, prev_date, log_return FROM rets"

SIMPLE_RETURNS_SQL = "WITH " + CLEAN_CLOSES_CTE + "SELECT asset_id, trade_date, simple_return FROM rets"

EQUAL_WEIGHT_PORTFOLIO_RETURNS_SQL = "WITH " + CLEAN_CLOSES_CTE + "SELECT * FROM port"

WEALTH_INDEX_SQL = "WITH " + CLEAN_CLOSES_CTE + """
SELECT asset_id, trade_date,
       exp(sum(log_return) OVER (PARTITION BY asset_id ORDER BY trade_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS wealth
FROM rets"""

TIME_SPLIT_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
cal AS (SELECT DISTINCT trade_date FROM clean),
num AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS i, count(*) OVER () AS t FROM cal)
SELECT trade_date, CASE WHEN i <= floor(t / 2) THEN 'in' ELSE 'out' END AS sample FROM num"""

RETURN_MOMENTS_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
m AS (SELECT asset_id, count(*) AS n, avg(log_return) AS mean FROM rets GROUP BY asset_id),
c AS (
  SELECT r.asset_id, m.n, m.mean, stddev_samp(r.log_return) AS sd, min(r.log_return) AS mn,
         max(r.log_return) AS mx, median(r.log_return) AS med,
         avg(pow(r.log_return - m.mean, 2)) AS m2, avg(pow(r.log_return - m.mean, 3)) AS m3,
         avg(pow(r.log_return - m.mean, 4)) AS m4
  FROM rets r JOIN m USING (asset_id) GROUP BY r.asset_id, m.n, m.mean)
SELECT asset_id, n, mean, sd, mn AS min, mx AS max, med AS median,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3.0 END AS kurtosis
FROM c WHERE n >= 2"""

JARQUE_BERA_TEST_SQL = "WITH mom AS (" + RETURN_MOMENTS_SQL + """),
jb AS (SELECT asset_id, n, n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4.0) AS jb
       FROM mom WHERE skewness IS NOT NULL)
SELECT asset_id, n, jb, exp(-jb / 2.0) AS p_value, exp(-jb / 2.0) < 0.05 AS reject FROM jb"""

HAZEN_QUANTILES_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
arr AS (SELECT asset_id, list_sort(list(log_return)) AS xs, count(*) AS n FROM rets GROUP BY asset_id),
probs AS (SELECT unnest([0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]::DOUBLE[]) AS p)
SELECT asset_id, p, """ + hazen_sql("xs", "n", "p") + """ AS quantile FROM arr, probs"""

ASSET_COVARIANCE_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
pairs AS (
  SELECT a.asset_id AS asset_i, b.asset_id AS asset_j, a.simple_return AS x, b.simple_return AS y
  FROM rets a JOIN rets b USING (trade_date)),
g AS (SELECT asset_i, asset_j, count(*) AS n_common, covar_samp(x, y) AS cov,
             stddev_samp(x) AS sx, stddev_samp(y) AS sy FROM pairs GROUP BY ALL)
SELECT asset_i, asset_j, n_common, CASE WHEN n_common >= 2 THEN cov END AS cov,
       CASE WHEN n_common >= 2 AND sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS corr FROM g"""

EMPIRICAL_CDF_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
st AS (SELECT asset_id, count(*) AS n, avg(log_return) AS mu, stddev_samp(log_return) AS sd FROM rets GROUP BY 1),
byv AS (SELECT asset_id, log_return AS value, count(*) AS c FROM rets GROUP BY 1, 2)
SELECT asset_id, value,
       sum(c) OVER (PARTITION BY asset_id ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / n AS ecdf,
       CASE WHEN sd > 0 THEN """ + norm_cdf_sql("(value - mu) / sd") + """ END AS normal_cdf
FROM byv JOIN st USING (asset_id)"""

PORTFOLIO_WINDOWS_CTE = """,
ordered AS (SELECT trade_date, portfolio_return AS r, row_number() OVER (ORDER BY trade_date) AS i FROM port),
wins AS (
  SELECT trade_date AS forecast_date, r, i,
         list(r) OVER (ORDER BY i ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS win
  FROM ordered),
full_wins AS (SELECT forecast_date, r, list_sort(win) AS xs, 120 AS n,
                     list_avg(win) AS mu, list_stddev_samp(win) AS sd
              FROM wins WHERE i > 120),
levels AS (SELECT unnest([0.90, 0.95, 0.99]::DOUBLE[]) AS confidence)
"""


def _hist_var_sql() -> str:
    return "-" + hazen_sql("xs", "n", "(1.0 - confidence)")


HISTORICAL_VAR_ROLLING_SQL = "WITH " + CLEAN_CLOSES_CTE + PORTFOLIO_WINDOWS_CTE + """
SELECT forecast_date, confidence, """ + _hist_var_sql() + """ AS var FROM full_wins, levels"""

GAUSSIAN_VAR_ROLLING_SQL = "WITH " + CLEAN_CLOSES_CTE + PORTFOLIO_WINDOWS_CTE + """
SELECT forecast_date, confidence,
       -(mu + sd * CASE confidence WHEN 0.90 THEN """ + repr(norm_ppf_value(1.0 - 0.90)) + """
                                   WHEN 0.95 THEN """ + repr(norm_ppf_value(1.0 - 0.95)) + """
                                   ELSE """ + repr(norm_ppf_value(1.0 - 0.99)) + """ END) AS var
FROM full_wins, levels"""

VAR_VIOLATIONS_SQL = "WITH " + CLEAN_CLOSES_CTE + PORTFOLIO_WINDOWS_CTE + """,
fc AS (SELECT forecast_date, confidence, r AS portfolio_return, """ + _hist_var_sql() + """ AS var
       FROM full_wins, levels)
SELECT forecast_date, confidence, portfolio_return, var, portfolio_return <= -var AS hit,
       sum(CASE WHEN portfolio_return <= -var THEN 1 ELSE 0 END)
         OVER (PARTITION BY confidence ORDER BY forecast_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_hits
FROM fc"""


def _kupiec_sql(days: str, hits: str, alpha: str) -> str:
    def xlogy(x, p):
        return f"(CASE WHEN {x} = 0 THEN 0.0 ELSE {x} * ln({p}) END)"
    ph = f"({hits} / {days})"
    l_a = f"{xlogy(hits, alpha)} + {xlogy(f'({days} - {hits})', f'(1.0 - {alpha})')}"
    l_h = f"{xlogy(hits, ph)} + {xlogy(f'({days} - {hits})', f'(1.0 - {ph})')}"
    return f"(-2.0 * (({l_a}) - ({l_h})))"


EQUITY_VAR_BACKTEST_SQL = "WITH " + CLEAN_CLOSES_CTE + PORTFOLIO_WINDOWS_CTE + """,
fc AS (SELECT r, """ + _hist_var_sql() + """ AS var FROM full_wins, (SELECT 0.95 AS confidence)),
agg AS (SELECT count(*) AS days, count_if(r <= -var) AS hits FROM fc),
lr AS (SELECT days, hits, hits / days AS hit_rate,
              """ + _kupiec_sql("CAST(days AS DOUBLE)", "CAST(hits AS DOUBLE)", "(1.0 - 0.95)") + """ AS lr_uc
       FROM agg)
SELECT days, hits, hit_rate, lr_uc, """ + chi2_sf_sql("lr_uc", 1) + """ AS p_value,
       """ + chi2_sf_sql("lr_uc", 1) + """ < 0.05 AS reject FROM lr"""

KUPIEC_TEST_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
ordered AS (SELECT asset_id, trade_date, log_return AS r,
                   row_number() OVER (PARTITION BY asset_id ORDER BY trade_date) AS i FROM rets),
wins AS (SELECT asset_id, r, i, list(r) OVER (PARTITION BY asset_id ORDER BY i
                                              ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS win
         FROM ordered),
full_wins AS (SELECT asset_id, r, list_sort(win) AS xs, 120 AS n FROM wins WHERE i > 120),
levels AS (SELECT unnest([0.95, 0.99]::DOUBLE[]) AS confidence),
fc AS (SELECT asset_id, confidence, r, """ + _hist_var_sql() + """ AS var FROM full_wins, levels),
agg AS (SELECT asset_id, confidence, count(*) AS days, count_if(r <= -var) AS hits FROM fc GROUP BY ALL),
lr AS (SELECT *, """ + _kupiec_sql("CAST(days AS DOUBLE)", "CAST(hits AS DOUBLE)", "(1.0 - confidence)") + """ AS lr_uc
       FROM agg)
SELECT asset_id, confidence, days, hits, lr_uc, """ + chi2_sf_sql("lr_uc", 1) + """ AS p_value,
       """ + chi2_sf_sql("lr_uc", 1) + """ < 0.05 AS reject FROM lr"""

PORTFOLIO_PERFORMANCE_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
y AS (SELECT year(trade_date) AS year, trade_date, portfolio_return AS r FROM port),
w AS (SELECT *, exp(sum(r) OVER (PARTITION BY year ORDER BY trade_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS wealth FROM y),
d AS (SELECT *, (max(wealth) OVER (PARTITION BY year ORDER BY trade_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - wealth)
                / max(wealth) OVER (PARTITION BY year ORDER BY trade_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd,
               stddev_samp(r) OVER (PARTITION BY year) AS sd_all FROM w)
SELECT CAST(year AS INTEGER) AS year, count(*) AS n,
       CASE WHEN stddev_samp(r) > 0 THEN avg(r) / stddev_samp(r) END AS sharpe,
       max(dd) AS max_drawdown, count_if(r <= -1.6448536 * sd_all) AS breaches
FROM d GROUP BY year HAVING count(*) >= 2"""

CHRISTOFFERSEN_TEST_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
ordered AS (SELECT asset_id, trade_date, log_return AS r,
                   row_number() OVER (PARTITION BY asset_id ORDER BY trade_date) AS i FROM rets),
wins AS (SELECT asset_id, trade_date, r, i, list(r) OVER (PARTITION BY asset_id ORDER BY i
                                              ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS win
         FROM ordered),
full_wins AS (SELECT asset_id, trade_date, r, list_sort(win) AS xs, 120 AS n FROM wins WHERE i > 120),
levels AS (SELECT unnest([0.95, 0.99]::DOUBLE[]) AS confidence),
fc AS (SELECT asset_id, confidence, trade_date, CAST(r <= """ + _hist_var_sql() + """ * -1 AS INTEGER) AS h
       FROM full_wins, levels),
tr AS (SELECT *, lag(h) OVER (PARTITION BY asset_id, confidence ORDER BY trade_date) AS p FROM fc),
agg AS (SELECT asset_id, confidence, count(*) AS days, sum(h) AS hits,
               count_if(p = 0 AND h = 0) AS n00, count_if(p = 0 AND h = 1) AS n01,
               count_if(p = 1 AND h = 0) AS n10, count_if(p = 1 AND h = 1) AS n11
        FROM tr GROUP BY ALL),
lr AS (SELECT *, """ + _kupiec_sql("CAST(days AS DOUBLE)", "CAST(hits AS DOUBLE)", "(1.0 - confidence)") + """ AS lr_uc,
              CASE WHEN n00 + n01 > 0 AND n10 + n11 > 0 THEN -2.0 * (
                (CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE (n00 + n10) * ln(1.0 - (n01 + n11) / (n00 + n01 + n10 + n11)) END
                 + CASE WHEN n01 + n11 = 0 THEN 0.0 ELSE (n01 + n11) * ln((n01 + n11) / (n00 + n01 + n10 + n11)) END)
                - (CASE WHEN n00 = 0 THEN 0.0 ELSE n00 * ln(1.0 - n01 / (n00 + n01)) END
                 + CASE WHEN n01 = 0 THEN 0.0 ELSE n01 * ln(n01 / (n00 + n01)) END
                 + CASE WHEN n10 = 0 THEN 0.0 ELSE n10 * ln(1.0 - n11 / (n10 + n11)) END
                 + CASE WHEN n11 = 0 THEN 0.0 ELSE n11 * ln(n11 / (n10 + n11)) END)) END AS lr_ind
       FROM agg)
SELECT asset_id, confidence, n00, n01, n10, n11, lr_ind, lr_uc + lr_ind AS lr_cc,
       """ + chi2_sf_sql("lr_uc + lr_ind", 2) + """ AS p_cc FROM lr"""

MAX_DRAWDOWN_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
w AS (SELECT asset_id, trade_date,
             exp(sum(log_return) OVER (PARTITION BY asset_id ORDER BY trade_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS wealth FROM rets),
pk AS (SELECT *, max(wealth) OVER (PARTITION BY asset_id ORDER BY trade_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM w),
dd AS (SELECT *, (peak - wealth) / peak AS d FROM pk),
trough AS (SELECT asset_id, max(d) AS max_drawdown, arg_min(trade_date, (-d, trade_date)) AS trough_date
           FROM dd GROUP BY asset_id),
peak_at AS (SELECT t.asset_id, t.max_drawdown, t.trough_date,
                   (SELECT min(p.trade_date) FROM dd p WHERE p.asset_id = t.asset_id AND p.trade_date <= t.trough_date
                      AND p.wealth = (SELECT q.peak FROM dd q WHERE q.asset_id = t.asset_id
                                      AND q.trade_date = t.trough_date)) AS peak_date
            FROM trough t)
SELECT asset_id, max_drawdown, peak_date, trough_date FROM peak_at"""

RETURN_HISTOGRAM_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
st AS (SELECT asset_id, count(*) AS n, min(log_return) AS lo, max(log_return) AS hi, avg(log_return) AS mu,
              stddev_samp(log_return) AS sd FROM rets GROUP BY 1 HAVING max(log_return) > min(log_return)),
b AS (SELECT r.asset_id, CAST(least(floor((r.log_return - s.lo) / ((s.hi - s.lo) / 50.0)) + 1, 50) AS INTEGER) AS bin
      FROM rets r JOIN st s USING (asset_id)),
c AS (SELECT asset_id, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT s.*, CAST(unnest(range(1, 51)) AS INTEGER) AS bin, (s.hi - s.lo) / 50.0 AS w FROM st s)
SELECT g.asset_id, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (g.n * g.w) AS density,
       exp(-pow(((g.lo + (g.bin - 1) * g.w + g.lo + g.bin * g.w) / 2.0 - g.mu) / g.sd, 2) / 2.0)
         / (g.sd * sqrt(2 * pi())) AS normal_density
FROM g LEFT JOIN c USING (asset_id, bin)"""

LEFT_TAIL_HISTOGRAM_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
fit AS (SELECT asset_id, avg(log_return) AS mu, stddev_samp(log_return) AS sd FROM rets GROUP BY 1),
tail AS (SELECT r.asset_id, r.log_return AS x FROM rets r JOIN fit f USING (asset_id) WHERE r.log_return < f.mu - 2 * f.sd),
st AS (SELECT asset_id, count(*) AS n, min(x) AS lo, max(x) AS hi FROM tail GROUP BY 1 HAVING max(x) > min(x)),
b AS (SELECT t.asset_id, CAST(least(floor((t.x - s.lo) / ((s.hi - s.lo) / 50.0)) + 1, 50) AS INTEGER) AS bin
      FROM tail t JOIN st s USING (asset_id)),
c AS (SELECT asset_id, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT s.*, CAST(unnest(range(1, 51)) AS INTEGER) AS bin, (s.hi - s.lo) / 50.0 AS w FROM st s)
SELECT g.asset_id, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (g.n * g.w) AS density
FROM g LEFT JOIN c USING (asset_id, bin)"""

RETURN_AUTOCORRELATION_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
s AS (SELECT asset_id, trade_date, 'r' AS series, log_return AS v FROM rets
      UNION ALL SELECT asset_id, trade_date, 'abs', abs(log_return) FROM rets
      UNION ALL SELECT asset_id, trade_date, 'sq', log_return * log_return FROM rets),
d AS (SELECT asset_id, series, trade_date, v - avg(v) OVER (PARTITION BY asset_id, series) AS d,
             count(*) OVER (PARTITION BY asset_id, series) AS n,
             row_number() OVER (PARTITION BY asset_id, series ORDER BY trade_date) AS i FROM s),
lags AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS lag),
den AS (SELECT asset_id, series, sum(d * d) AS den, max(n) AS n FROM d GROUP BY ALL),
num AS (SELECT a.asset_id, a.series, l.lag, sum(a.d * b.d) AS num
        FROM d a CROSS JOIN lags l JOIN d b ON b.asset_id = a.asset_id AND b.series = a.series AND b.i = a.i - l.lag
        GROUP BY ALL)
SELECT n0.asset_id, n0.series, l.lag,
       CASE WHEN n0.den <> 0 AND n0.n > l.lag THEN coalesce(num.num, 0.0) / n0.den END AS acf,
       2.0 / sqrt(n0.n) AS bound
FROM den n0 CROSS JOIN lags l LEFT JOIN num USING (asset_id, series, lag)"""


def _kolmogorov_sql(n: str, d: str, terms: int = 100) -> str:
    t = f"(2.0 * {n} * {d} * {d})"
    series = " + ".join(f"{1.0 if k % 2 else -1.0} * exp(-{float(k * k)} * {t})" for k in range(1, terms + 1))
    return f"(CASE WHEN {d} <= 0 THEN 1.0 ELSE least(greatest(2.0 * ({series}), 0.0), 1.0) END)"


KS_NORMAL_TEST_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
fit AS (SELECT asset_id, count(*) AS n, avg(log_return) AS mu, stddev_samp(log_return) AS sd FROM rets GROUP BY 1),
u AS (SELECT r.asset_id, f.n, """ + norm_cdf_sql("(r.log_return - f.mu) / f.sd") + """ AS f,
             row_number() OVER (PARTITION BY r.asset_id ORDER BY r.log_return) AS i
      FROM rets r JOIN fit f USING (asset_id) WHERE f.n >= 2 AND f.sd > 0),
d AS (SELECT asset_id, max(n) AS n, max(greatest(i / n - f, f - (i - 1) / n)) AS d FROM u GROUP BY 1)
SELECT asset_id, n, d, """ + _kolmogorov_sql("n", "d") + """ AS p_value,
       """ + _kolmogorov_sql("n", "d") + """ < 0.05 AS reject FROM d"""


def _shock_quantile_sql(alpha: str) -> str:
    return ("(SELECT " + hazen_sql("zs", "n", alpha) + " FROM (SELECT list_sort(list(z)) AS zs, count(*) AS n "
            "FROM yield_shocks))")


SCENARIO_VAR_ROLLING_SQL = "WITH " + CLEAN_CLOSES_CTE + PORTFOLIO_WINDOWS_CTE + """,
q AS (SELECT confidence, """ + _shock_quantile_sql("(1.0 - confidence)") + """ AS qz FROM levels)
SELECT forecast_date, confidence, -(mu + sd * qz) AS var FROM full_wins, q"""

PIT_UNIFORMITY_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
fit AS (SELECT asset_id, count(*) AS n, avg(log_return) AS mu, stddev_samp(log_return) AS sd FROM rets GROUP BY 1),
u AS (SELECT r.asset_id, f.n, """ + norm_cdf_sql("(r.log_return - f.mu) / f.sd") + """ AS u
      FROM rets r JOIN fit f USING (asset_id) WHERE f.n >= 2 AND f.sd > 0),
pit_ranked AS (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY u) AS i,
                          CAST(least(floor(u * 10), 9) AS INTEGER) AS b FROM u),
g AS (SELECT asset_id, max(n) AS n, max(greatest(i / n - u, u - (i - 1) / n)) AS d,
             [""" + ", ".join(f"count_if(b = {k})" for k in range(10)) + """] AS bins
      FROM pit_ranked GROUP BY 1)
SELECT asset_id, n, d, """ + _kolmogorov_sql("n", "d") + """ AS p_value, bins AS bin_counts FROM g"""

EQUITY_CLOSES_MERGE_SQL = """
WITH dated AS (
  SELECT asset_id, adj_close, loaded_at,
         try(make_date(try_cast(trim(year) AS INTEGER), try_cast(trim(month) AS INTEGER),
                       try_cast(trim(day) AS INTEGER))) AS trade_date
  FROM equity_closes),
ranked AS (
  SELECT *, loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS early,
         row_number() OVER (PARTITION BY asset_id, trade_date, loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
                            ORDER BY loaded_at DESC, adj_close IS NULL, adj_close DESC) AS rn
  FROM dated WHERE trade_date IS NOT NULL),
t AS (SELECT asset_id, trade_date, adj_close AS t_close, loaded_at AS t_loaded FROM ranked
      WHERE early AND rn = 1 AND adj_close IS NOT NULL),
b AS (SELECT asset_id, trade_date, adj_close AS b_close, loaded_at AS b_loaded FROM ranked WHERE NOT early AND rn = 1),
j AS (SELECT * FROM t FULL OUTER JOIN b USING (asset_id, trade_date)),
a AS (SELECT *, b_loaded IS NOT NULL AND (t_loaded IS NULL OR b_loaded > t_loaded) AS newer FROM j)
SELECT asset_id, trade_date,
       CASE WHEN newer THEN b_close ELSE t_close END AS adj_close,
       CASE WHEN newer AND b_close IS NOT NULL THEN b_loaded WHEN newer THEN NULL ELSE t_loaded END AS loaded_at,
       CASE WHEN NOT newer THEN (CASE WHEN t_loaded IS NOT NULL THEN 'kept' ELSE 'ignored' END)
            WHEN b_close IS NULL THEN (CASE WHEN t_loaded IS NOT NULL THEN 'deleted' ELSE 'ignored' END)
            WHEN t_loaded IS NOT NULL THEN 'updated' ELSE 'inserted' END AS action
FROM a"""

AGE_WEIGHTED_WINDOWS_CTE = """,
aw AS (
  SELECT trade_date AS forecast_date, r, i,
         list(struct_pack(r := r, p := i)) OVER (ORDER BY i ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS win
  FROM ordered),
aw_sorted AS (
  SELECT forecast_date, list_sort(list_transform(win, lambda e: struct_pack(r := e.r, w := pow(0.94, (i - 1) - e.p))))
           AS sw,
         list_sum(list_transform(win, lambda e: pow(0.94, (i - 1) - e.p))) AS tw
  FROM aw WHERE i > 120),
aw_cum AS (
  SELECT forecast_date, sw,
         list_transform(range(1, 121), lambda k: list_sum(list_transform(list_slice(sw, 1, k), lambda e: e.w)) / tw) AS cw
  FROM aw_sorted),
age_weighted AS (
  SELECT forecast_date, confidence,
         -(sw[list_position(list_transform(cw, lambda c: c >= 1.0 - confidence), true)].r) AS var
  FROM aw_cum, levels)
"""

AGE_WEIGHTED_VAR_ROLLING_SQL = ("WITH " + CLEAN_CLOSES_CTE + PORTFOLIO_WINDOWS_CTE + AGE_WEIGHTED_WINDOWS_CTE
                                + "SELECT forecast_date, confidence, var FROM age_weighted")

VAR_FORECAST_PIVOT_SQL = ("WITH " + CLEAN_CLOSES_CTE + PORTFOLIO_WINDOWS_CTE + AGE_WEIGHTED_WINDOWS_CTE + """,
hist AS (SELECT forecast_date, confidence, """ + _hist_var_sql() + """ AS var FROM full_wins, levels),
gauss AS (SELECT forecast_date, confidence,
                 -(mu + sd * CASE confidence WHEN 0.90 THEN """ + repr(norm_ppf_value(1.0 - 0.90)) + """
                                             WHEN 0.95 THEN """ + repr(norm_ppf_value(1.0 - 0.95)) + """
                                             ELSE """ + repr(norm_ppf_value(1.0 - 0.99)) + """ END) AS var
          FROM full_wins, levels),
q AS (SELECT confidence, """ + _shock_quantile_sql("(1.0 - confidence)") + """ AS qz FROM levels),
scen AS (SELECT forecast_date, confidence, -(mu + sd * qz) AS var FROM full_wins, q)
SELECT h.forecast_date, h.confidence, h.var AS historical, g.var AS gaussian, a.var AS age_weighted, s.var AS scenario
FROM hist h JOIN gauss g USING (forecast_date, confidence) JOIN age_weighted a USING (forecast_date, confidence)
JOIN scen s USING (forecast_date, confidence)""")


def _coverage_sql(src: str, keys: str) -> str:
    """Days, hits, Kupiec and Christoffersen statistics per key over (key, date, h) rows of ``src``."""
    return """,
tr AS (SELECT *, lag(h) OVER (PARTITION BY """ + keys + """ ORDER BY forecast_date) AS p FROM """ + src + """),
agg AS (SELECT """ + keys + """, count(*) AS days, sum(h) AS hits,
               count_if(p = 0 AND h = 0) AS n00, count_if(p = 0 AND h = 1) AS n01,
               count_if(p = 1 AND h = 0) AS n10, count_if(p = 1 AND h = 1) AS n11
        FROM tr GROUP BY ALL),
lr AS (SELECT *, """ + _kupiec_sql("CAST(days AS DOUBLE)", "CAST(hits AS DOUBLE)", "(1.0 - confidence)") + """ AS lr_uc,
              CASE WHEN n00 + n01 > 0 AND n10 + n11 > 0 THEN -2.0 * (
                (CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE (n00 + n10) * ln(1.0 - (n01 + n11) / (n00 + n01 + n10 + n11)) END
                 + CASE WHEN n01 + n11 = 0 THEN 0.0 ELSE (n01 + n11) * ln((n01 + n11) / (n00 + n01 + n10 + n11)) END)
                - (CASE WHEN n00 = 0 THEN 0.0 ELSE n00 * ln(1.0 - n01 / (n00 + n01)) END
                 + CASE WHEN n01 = 0 THEN 0.0 ELSE n01 * ln(n01 / (n00 + n01)) END
                 + CASE WHEN n10 = 0 THEN 0.0 ELSE n10 * ln(1.0 - n11 / (n10 + n11)) END
                 + CASE WHEN n11 = 0 THEN 0.0 ELSE n11 * ln(n11 / (n10 + n11)) END)) END AS lr_ind
       FROM agg)
"""


CALENDAR_VAR_BACKTEST_REPORT_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
ordered AS (SELECT trade_date, portfolio_return AS r, row_number() OVER (ORDER BY trade_date) AS i FROM port),
cw AS (SELECT trade_date AS forecast_date, r, i,
              list(struct_pack(r := r, p := i, d := trade_date)) OVER (ORDER BY trade_date
                   RANGE BETWEEN INTERVAL 6 MONTHS PRECEDING AND CURRENT ROW) AS allw
       FROM ordered),
win AS (SELECT forecast_date, r, i, list_filter(allw, lambda e: e.d < forecast_date) AS w
        FROM cw WHERE forecast_date >= DATE '2014-07-02'),
st AS (SELECT forecast_date, r, w, len(w) AS n, list_sort(list_transform(w, lambda e: e.r)) AS xs,
              list_avg(list_transform(w, lambda e: e.r)) AS mu,
              CASE WHEN len(w) > 1 THEN list_stddev_samp(list_transform(w, lambda e: e.r)) ELSE 0.0 END AS sd,
              list_sort(list_transform(w, lambda e: struct_pack(r := e.r, wt := pow(0.94, list_max(list_transform(w, lambda x: x.p)) - e.p)))) AS sw
       FROM win),
cum AS (SELECT *, list_transform(range(1, n + 1), lambda k: list_sum(list_transform(list_slice(sw, 1, k), lambda e: e.wt))
                                                      / list_sum(list_transform(sw, lambda e: e.wt))) AS cwt
        FROM st),
levels AS (SELECT unnest([0.90, 0.99]::DOUBLE[]) AS confidence),
methods AS (SELECT unnest(['historical', 'gaussian', 'age_weighted', 'scenario']) AS method),
q AS (SELECT confidence, """ + _shock_quantile_sql("(1.0 - confidence)") + """ AS qz FROM levels),
fc AS (
  SELECT c.forecast_date, c.r, l.confidence, m.method,
         CASE WHEN c.n = 0 THEN NULL
              WHEN m.method = 'historical' THEN -""" + hazen_sql("c.xs", "c.n", "(1.0 - l.confidence)") + """
              WHEN m.method = 'gaussian' THEN -(c.mu + c.sd * CASE l.confidence WHEN 0.90 THEN """ + repr(
    norm_ppf_value(1.0 - 0.90)) + """ ELSE """ + repr(norm_ppf_value(1.0 - 0.99)) + """ END)
              WHEN m.method = 'scenario' THEN -(c.mu + c.sd * q.qz)
              ELSE -(c.sw[list_position(list_transform(c.cwt, lambda x: x >= 1.0 - l.confidence), true)].r) END AS var
  FROM cum c, levels l, methods m, q WHERE q.confidence = l.confidence),
hits AS (SELECT method, confidence, forecast_date, CAST(coalesce(r <= -var, false) AS INTEGER) AS h FROM fc)
""" + _coverage_sql("hits", "method, confidence") + """
SELECT method, confidence, days, hits, lr_uc, """ + chi2_sf_sql("lr_uc", 1) + """ AS p_uc, lr_ind,
       lr_uc + lr_ind AS lr_cc, """ + chi2_sf_sql("lr_uc + lr_ind", 2) + """ AS p_cc FROM lr"""


def _surface_levels_sql() -> str:
    levels = vr.surface_levels()
    confs = ", ".join(repr(c) for c in levels)
    zs = ", ".join(repr(norm_ppf_value(1.0 - c)) for c in levels)
    return (f"SELECT unnest(range(100)) AS level, unnest([{confs}]::DOUBLE[]) AS confidence, "
            f"unnest([{zs}]::DOUBLE[]) AS z")


ROLLING_VAR_SURFACE_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
ordered AS (SELECT asset_id, trade_date, log_return AS r,
                   row_number() OVER (PARTITION BY asset_id ORDER BY trade_date) AS i FROM rets),
aw AS (SELECT asset_id, trade_date AS forecast_date, i,
              list(struct_pack(r := r, p := i)) OVER (PARTITION BY asset_id ORDER BY i
                                                      ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS win
       FROM ordered),
st AS (SELECT asset_id, forecast_date, 120 AS n, list_sort(list_transform(win, lambda e: e.r)) AS xs,
              list_avg(list_transform(win, lambda e: e.r)) AS mu, list_stddev_samp(list_transform(win, lambda e: e.r)) AS sd,
              list_sort(list_transform(win, lambda e: struct_pack(r := e.r, w := pow(0.94, (i - 1) - e.p)))) AS sw,
              list_sum(list_transform(win, lambda e: pow(0.94, (i - 1) - e.p))) AS tw
       FROM aw WHERE i > 120),
cum AS (SELECT *, list_transform(range(1, 121), lambda k: list_sum(list_transform(list_slice(sw, 1, k), lambda e: e.w)) / tw)
                    AS cw FROM st),
lv AS (""" + _surface_levels_sql() + """),
shocks AS (SELECT list_sort(list(z)) AS zs, count(*) AS nz FROM yield_shocks),
lq AS (SELECT lv.*, """ + hazen_sql("zs", "nz", "(1.0 - confidence)") + """ AS qz FROM lv, shocks)
SELECT asset_id, forecast_date, 'historical' AS method, CAST(level AS INTEGER) AS level, confidence,
       -""" + hazen_sql("xs", "n", "(1.0 - confidence)") + """ AS var FROM cum, lq
UNION ALL SELECT asset_id, forecast_date, 'gaussian', CAST(level AS INTEGER), confidence, -(mu + sd * z) FROM cum, lq
UNION ALL SELECT asset_id, forecast_date, 'scenario', CAST(level AS INTEGER), confidence, -(mu + sd * qz) FROM cum, lq
UNION ALL SELECT asset_id, forecast_date, 'age_weighted', CAST(level AS INTEGER), confidence,
       -(sw[list_position(list_transform(cw, lambda x: x >= 1.0 - confidence), true)].r) FROM cum, lq"""

QQ_POINTS_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
qq AS (SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY log_return) AS position, log_return AS sample,
              count(*) OVER (PARTITION BY asset_id) AS n FROM rets),
pp AS (SELECT *, (position - 0.5) / n AS p FROM qq),
x0 AS (SELECT *, """ + norm_ppf_start_sql("p") + """ AS x FROM pp)
SELECT asset_id, position, sample, """ + norm_ppf_step_sql("x", "p") + """ AS theoretical FROM x0"""

EQUITY_CLOSES_MERGE_AUDIT_SQL = "SELECT action, count(*) AS n_rows FROM (" + EQUITY_CLOSES_MERGE_SQL + ") GROUP BY action"

FILLED_RETURNS_CTE = """,
cal AS (SELECT DISTINCT trade_date FROM clean),
kept AS (SELECT asset_id FROM clean WHERE trade_date = (SELECT min(trade_date) FROM cal)),
grid AS (SELECT k.asset_id, c.trade_date, cl.adj_close
         FROM kept k CROSS JOIN cal c LEFT JOIN clean cl ON cl.asset_id = k.asset_id AND cl.trade_date = c.trade_date),
filled AS (SELECT asset_id, trade_date,
                  last_value(adj_close IGNORE NULLS) OVER (PARTITION BY asset_id ORDER BY trade_date
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px
           FROM grid),
frets AS (SELECT asset_id, trade_date, px / lag(px) OVER (PARTITION BY asset_id ORDER BY trade_date) - 1.0 AS r
          FROM filled QUALIFY lag(trade_date) OVER (PARTITION BY asset_id ORDER BY trade_date) IS NOT NULL)
"""

COMPONENT_VAR_SQL = "WITH " + CLEAN_CLOSES_CTE + FILLED_RETURNS_CTE + """,
cov AS (SELECT a.asset_id AS i, b.asset_id AS j, covar_samp(a.r, b.r) AS c
        FROM frets a JOIN frets b USING (trade_date) GROUP BY ALL),
nn AS (SELECT count(*) AS n FROM kept),
sw AS (SELECT i AS asset_id, sum(c) / (SELECT n FROM nn) AS swi FROM cov GROUP BY i),
tot AS (SELECT sqrt(sum(swi) / (SELECT n FROM nn)) AS sp FROM sw)
SELECT asset_id, 1.0 / (SELECT n FROM nn) AS weight, 1.6448536 * swi / sp AS marginal,
       1.6448536 * swi / sp / (SELECT n FROM nn) AS component,
       (1.6448536 * swi / sp / (SELECT n FROM nn)) / (1.6448536 * sp) AS share
FROM sw, tot"""
