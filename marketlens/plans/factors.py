"""Factor-research jobs on the weekly stock panel: momentum, Fama-MacBeth and comomentum.

Each job takes (spark, data folder) and returns a DataFrame. The panel is
read with declared schemas; weekly factors are a fixed calendar-sized table
and are broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import factors as fc
from marketlens.session import checkpoint_base, materialize, work_dir
from marketlens.sources.tables import read_table


def _panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = read_table(spark, sf_dir, "weekly_returns")
    return raw.select("stock_id", fc.parse_week().alias("week_date"), "ret", "live")


def _factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = read_table(spark, sf_dir, "ff_factors")
    return f.select(fc.parse_week().alias("week_date"), "mkt_rf", "smb", "hml")


def split_stock_panel(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean panel rows with names and factors, and quarantined rows whose live flag is invalid."""
    raw = read_table(spark, sf_dir, "weekly_returns")
    names = read_table(spark, sf_dir, "stock_names").select(
        "stock_id", F.trim(F.col("name")).alias("name"))
    f = read_table(spark, sf_dir, "ff_factors")
    valid = F.col("live").isin(0, 1)
    bad = raw.where(~valid | F.col("live").isNull()).withColumn("reason", F.lit("invalid_live"))
    good = raw.where(valid)
    panel = (good.join(names, "stock_id", "left")
             .join(F.broadcast(f), "week_end", "left")
             .select("stock_id", fc.parse_week().alias("week_date"), fc.nan_to_null("ret").alias("ret"),
                     "live", "name", "mkt_rf", "smb", "hml"))
    return panel, bad


def ingest_stock_panel(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean weekly panel partitioned by year, plus the quarantine; rerunning overwrites."""
    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "tables", "stock_panel")
    panel, bad = split_stock_panel(spark, sf_dir)
    path = f"{out_dir}/panel"
    (panel.withColumn("year", F.year("week_date")).hint("rebalance", "year")
     .write.mode("overwrite").partitionBy("year").parquet(path))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(path).select("stock_id", "week_date", "ret", "live", "name", "mkt_rf", "smb", "hml")


def clean_delisted_returns(spark, sf_dir):
    return fc.clean_returns(_panel(spark, sf_dir))


def _momentum(spark, sf_dir):
    """Clean returns with momentum, checkpointed: several weekly steps read it."""
    return materialize(fc.momentum(fc.clean_returns(_panel(spark, sf_dir))))


def momentum_signal(spark, sf_dir):
    return _momentum(spark, sf_dir).select("stock_id", "week_date", "momentum")


def cross_section_zscore(spark, sf_dir):
    return fc.cross_section_zscore(_momentum(spark, sf_dir), "momentum").select("stock_id", "week_date", "z")


def winners_losers(spark, sf_dir):
    return fc.winners_losers(_momentum(spark, sf_dir))


def momentum_fama_macbeth(spark, sf_dir):
    return fc.fama_macbeth(_momentum(spark, sf_dir), "momentum")


def premium_summary(slopes: DataFrame) -> DataFrame:
    """Single row: annualised mean, volatility and ratio of the weekly premium."""
    return fc.annualised(slopes.withColumn("_all", F.lit(1)), ["_all"], "slope").drop("_all")


def momentum_fama_macbeth_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write weekly slopes and the annualised summary row; return the slopes as written."""
    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "tables", "momentum_fama_macbeth")
    slopes = momentum_fama_macbeth(spark, sf_dir)
    slopes.write.mode("overwrite").parquet(f"{out_dir}/slopes")
    written = spark.read.parquet(f"{out_dir}/slopes")
    premium_summary(written).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return written


def cumulative_premium(spark, sf_dir):
    """Running sum of the weekly premium over every panel week from the first week with a slope."""
    slopes = momentum_fama_macbeth(spark, sf_dir)
    weeks = _panel(spark, sf_dir).select("week_date").distinct()
    first = slopes.agg(F.min("week_date").alias("w0"))
    cal = weeks.join(F.broadcast(first), F.col("week_date") >= F.col("w0")).select("week_date")
    s = cal.join(slopes.select("week_date", "slope"), "week_date", "left")
    w = Window.orderBy("week_date").rowsBetween(Window.unboundedPreceding, 0)
    return s.select("week_date", "slope", F.sum(F.coalesce(F.col("slope"), F.lit(0.0))).over(w).alias("cum_premium"))


def annualised_stats(spark, sf_dir):
    clean = fc.clean_returns(_panel(spark, sf_dir))
    return fc.annualised(clean, ["stock_id"], "ret_clean")


def _residuals(spark, sf_dir, mom=None):
    mom = _momentum(spark, sf_dir) if mom is None else mom
    members = fc.winners_losers(mom).select("week_date", "leg", "stock_id")
    return materialize(fc.pooled_residuals(members, mom, _factors(spark, sf_dir), _panel(spark, sf_dir)))


def pooled_factor_residuals(spark, sf_dir):
    return _residuals(spark, sf_dir)


def mean_pairwise_correlation(spark, sf_dir):
    return fc.mean_pairwise_correlation(_residuals(spark, sf_dir))


def comomentum_from(spark, sf_dir, window: int = 52, mom=None) -> DataFrame:
    corr = fc.mean_pairwise_correlation(_residuals(spark, sf_dir, mom))
    legs = (corr.groupBy("week_date").pivot("leg", ["winner", "loser"]).agg(F.first("mean_corr"))
            .select("week_date", F.col("winner").alias("winners"), F.col("loser").alias("losers")))
    idx = fc.week_index(_panel(spark, sf_dir)).where(F.col("wi") > window).select("week_date")
    out = idx.join(legs, "week_date", "left")
    both = F.col("winners").isNotNull() & F.col("losers").isNotNull()
    return out.select("week_date", "winners", "losers",
                      F.when(both, (F.col("winners") + F.col("losers")) / 2.0).alias("comom"))


def comomentum_series(spark, sf_dir):
    return comomentum_from(spark, sf_dir)


def adjusted_momentum_premium(spark, sf_dir):
    mom = _momentum(spark, sf_dir)
    comom = materialize(comomentum_from(spark, sf_dir, mom=mom))
    adj = fc.adjusted_momentum(mom, comom)
    return fc.fama_macbeth(adj, "adjusted")


def momentum_spread_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wealth of the tradable momentum strategy, delisting losses included."""
    clean = fc.clean_returns(_panel(spark, sf_dir))
    return fc.spread_backtest(materialize(fc.momentum(clean, keep=("delisted",))))


def crowded_momentum_returns(spark: SparkSession, sf_dir: str, horizons=(1, 4, 13, 52)) -> DataFrame:
    """Mean momentum spread of the weeks after a week, by fifths of that week's comomentum (5 is the most crowded).

    Weeks without comomentum, or without a spread in each of the weeks that follow, are left out
    for that horizon. All tables here have one row per week.
    """
    mom = materialize(fc.momentum(fc.clean_returns(_panel(spark, sf_dir)), keep=("delisted",)))
    weeks = materialize(mom.select("week_date").distinct()
                        .join(comomentum_from(spark, sf_dir, mom=mom).select("week_date", "comom"), "week_date", "left")
                        .join(fc.spread_backtest(mom).select("week_date", "spread"), "week_date", "left"))
    order = Window.orderBy("week_date")
    later = [F.struct(F.lit(h).alias("horizon_weeks"), F.when(F.count("spread").over(order.rowsBetween(1, h)) == h,
                                                              F.avg("spread").over(order.rowsBetween(1, h))).alias("later")) for h in horizons]
    left = weeks.select("week_date", "comom", F.array(*later).alias("later")).select("week_date", "comom", F.inline("later")).where(
        "comom IS NOT NULL AND later IS NOT NULL")
    horizon = Window.partitionBy("horizon_weeks")
    rank, n = F.row_number().over(horizon.orderBy("comom", "week_date")), F.count(F.lit(1)).over(horizon)
    return left.withColumn("fifth", F.ceil(5 * rank / n).cast("int")).groupBy("horizon_weeks", "fifth").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("comom").alias("mean_comom"), F.avg("later").alias("mean_spread"),
        F.avg((F.col("later") < 0).cast("double")).alias("loss_share"))


def momentum_premium_comparison(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly return, risk and ratio of the standard and the comomentum-adjusted premium.

    Each over its own weeks and over the weeks both have. Also writes both
    cumulative premia per week, from the first adjusted week on.
    """
    out_dir = out_dir or work_dir(spark, "premium_comparison")
    both = materialize(momentum_fama_macbeth(spark, sf_dir).select("week_date", F.col("slope").alias("standard")).join(
        adjusted_momentum_premium(spark, sf_dir).select("week_date", F.col("slope").alias("adjusted")), "week_date", "full"))
    first = both.where("adjusted IS NOT NULL").agg(F.min("week_date").alias("first"))
    run = Window.orderBy("week_date").rowsBetween(Window.unboundedPreceding, 0)
    (both.join(F.broadcast(first), F.col("week_date") >= F.col("first"))
     .select("week_date", *[F.sum(F.coalesce(c, F.lit(0.0))).over(run).alias(c) for c in ("standard", "adjusted")])
     .write.mode("overwrite").parquet(f"{out_dir}/cumulative"))
    shared = F.col("standard").isNotNull() & F.col("adjusted").isNotNull()
    out = None
    for premium in ("standard", "adjusted"):
        for sample, there in (("own", F.col(premium).isNotNull()), ("common", shared)):
            x, week = F.when(there, F.col(premium)), F.when(there, F.col("week_date"))
            sd = F.when(F.count(x) >= 2, F.stddev_samp(x) * 52 ** 0.5)
            row = both.agg(F.min(week).alias("first_week"), F.max(week).alias("last_week"), F.count(x).alias("n_weeks"),
                           (F.avg(x) * 52).alias("ann_mean"), sd.alias("ann_sd")).select(
                F.lit(premium).alias("premium"), F.lit(sample).alias("sample"), "*",
                F.when(F.col("ann_sd") > 0, F.col("ann_mean") / F.col("ann_sd")).alias("ratio"))
            out = row if out is None else out.unionByName(row)
    return out


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------

# Clean weekly returns and momentum, shared by the checks below.
CLEAN_PANEL_CTE = """
panel AS (
  SELECT stock_id, strptime(CAST(week_end AS VARCHAR), '%Y%m%d')::DATE AS week_date,
         CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret, live
  FROM weekly_returns),
filled AS (
  SELECT *, last_value(ret IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY week_date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f,
         live = 0 AND lag(live) OVER (PARTITION BY stock_id ORDER BY week_date) = 1 AS died
  FROM panel),
death AS (SELECT *, min(CASE WHEN died THEN week_date END) OVER (PARTITION BY stock_id) AS d FROM filled),
clean AS (
  SELECT stock_id, week_date, live,
         CASE WHEN week_date = d THEN -1.0 WHEN week_date > d THEN 0.0 ELSE f END AS ret_clean,
         coalesce(week_date >= d, false) AS delisted
  FROM death),
mom AS (
  SELECT *, CASE WHEN count(ret_clean) OVER w = 48 THEN product(1.0 + ret_clean) OVER w - 1.0 END AS momentum
  FROM clean WINDOW w AS (PARTITION BY stock_id ORDER BY week_date ROWS BETWEEN 52 PRECEDING AND 5 PRECEDING)),
zs AS (
  SELECT *, CASE WHEN count(momentum) OVER (PARTITION BY week_date) >= 2
                  AND stddev_samp(momentum) OVER (PARTITION BY week_date) > 0
                 THEN (momentum - avg(momentum) OVER (PARTITION BY week_date))
                      / stddev_samp(momentum) OVER (PARTITION BY week_date) END AS z
  FROM mom),
fm AS (
  SELECT week_date, ret_clean, live, lag(z) OVER (PARTITION BY stock_id ORDER BY week_date) AS zl FROM zs),
slopes AS (
  SELECT week_date, count(*) AS n_stocks, regr_slope(ret_clean, zl) AS slope,
         regr_intercept(ret_clean, zl) AS intercept
  FROM fm WHERE live = 1 AND ret_clean IS NOT NULL AND zl IS NOT NULL
  GROUP BY week_date HAVING count(*) >= 2 AND var_pop(zl) > 0)
"""

CLEAN_DELISTED_RETURNS_SQL = "WITH " + CLEAN_PANEL_CTE + "SELECT stock_id, week_date, live, ret_clean, delisted FROM clean"

MOMENTUM_SIGNAL_SQL = "WITH " + CLEAN_PANEL_CTE + "SELECT stock_id, week_date, momentum FROM mom"

CROSS_SECTION_ZSCORE_SQL = "WITH " + CLEAN_PANEL_CTE + "SELECT stock_id, week_date, z FROM zs"

WINNERS_LOSERS_SQL = "WITH " + CLEAN_PANEL_CTE + """,
r AS (SELECT week_date, stock_id, count(*) OVER (PARTITION BY week_date) AS n,
             row_number() OVER (PARTITION BY week_date ORDER BY momentum DESC, stock_id) AS rw,
             row_number() OVER (PARTITION BY week_date ORDER BY momentum ASC, stock_id) AS rl
      FROM mom WHERE momentum IS NOT NULL)
SELECT week_date, 'winner' AS leg, CAST(rw AS INTEGER) AS rank, stock_id FROM r
WHERE n >= 10 AND rw <= greatest(floor(n * 0.1), 1)
UNION ALL
SELECT week_date, 'loser' AS leg, CAST(rl AS INTEGER) AS rank, stock_id FROM r
WHERE n >= 10 AND rl <= greatest(floor(n * 0.1), 1)"""

MOMENTUM_FAMA_MACBETH_SQL = "WITH " + CLEAN_PANEL_CTE + "SELECT * FROM slopes"

CUMULATIVE_PREMIUM_SQL = "WITH " + CLEAN_PANEL_CTE + """,
cal AS (SELECT DISTINCT week_date FROM panel WHERE week_date >= (SELECT min(week_date) FROM slopes))
SELECT c.week_date, s.slope,
       sum(coalesce(s.slope, 0.0)) OVER (ORDER BY c.week_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cum_premium
FROM cal c LEFT JOIN slopes s USING (week_date)"""

ANNUALISED_STATS_SQL = "WITH " + CLEAN_PANEL_CTE + """,
g AS (SELECT stock_id, count(ret_clean) AS n, avg(ret_clean) * 52 AS ann_mean,
             CASE WHEN count(ret_clean) >= 2 THEN stddev_samp(ret_clean) * sqrt(52) END AS ann_vol
      FROM clean WHERE ret_clean IS NOT NULL GROUP BY stock_id)
SELECT *, CASE WHEN ann_vol > 0 THEN ann_mean / ann_vol END AS ratio FROM g"""

INGEST_STOCK_PANEL_SQL = """
SELECT w.stock_id, strptime(CAST(w.week_end AS VARCHAR), '%Y%m%d')::DATE AS week_date,
       CASE WHEN isnan(w.ret) THEN NULL ELSE w.ret END AS ret, w.live, trim(n.name) AS name,
       f.mkt_rf, f.smb, f.hml
FROM weekly_returns w LEFT JOIN stock_names n USING (stock_id) LEFT JOIN ff_factors f USING (week_end)
WHERE w.live IN (0, 1)"""


def _det3_sql(a: list[str]) -> str:
    return (f"({a[0]} * ({a[4]} * {a[8]} - {a[5]} * {a[7]}) - {a[1]} * ({a[3]} * {a[8]} - {a[5]} * {a[6]})"
            f" + {a[2]} * ({a[3]} * {a[7]} - {a[4]} * {a[6]}))")


_S = ["c11", "c12", "c13", "c12", "c22", "c23", "c13", "c23", "c33"]
_V = ["c1y", "c2y", "c3y"]


def _replace_column(m: list[str], j: int) -> list[str]:
    out = list(m)
    for i in range(3):
        out[3 * i + j] = _V[i]
    return out


RESIDUALS_CTE = CLEAN_PANEL_CTE + """,
rk AS (SELECT week_date, stock_id, count(*) OVER (PARTITION BY week_date) AS n,
              row_number() OVER (PARTITION BY week_date ORDER BY momentum DESC, stock_id) AS rw,
              row_number() OVER (PARTITION BY week_date ORDER BY momentum ASC, stock_id) AS rl
       FROM mom WHERE momentum IS NOT NULL),
members AS (SELECT week_date, 'winner' AS leg, stock_id FROM rk WHERE n >= 10 AND rw <= greatest(floor(n * 0.1), 1)
            UNION ALL
            SELECT week_date, 'loser' AS leg, stock_id FROM rk WHERE n >= 10 AND rl <= greatest(floor(n * 0.1), 1)),
widx AS (SELECT week_date, row_number() OVER (ORDER BY week_date) AS wi FROM (SELECT DISTINCT week_date FROM panel)),
fx AS (SELECT strptime(CAST(week_end AS VARCHAR), '%Y%m%d')::DATE AS week_date, mkt_rf, smb, hml FROM ff_factors),
obs AS (
  SELECT m.week_date, m.leg, m.stock_id, b.week_date AS window_week, c.ret_clean AS y,
         f.mkt_rf AS x1, f.smb AS x2, f.hml AS x3
  FROM members m JOIN widx a ON a.week_date = m.week_date
  JOIN widx b ON b.wi BETWEEN a.wi - 52 AND a.wi - 1
  JOIN clean c ON c.stock_id = m.stock_id AND c.week_date = b.week_date
  JOIN fx f ON f.week_date = b.week_date
  WHERE c.ret_clean IS NOT NULL),
sums AS (
  SELECT week_date, leg, count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
         covar_pop(x1, x1) AS c11, covar_pop(x1, x2) AS c12, covar_pop(x1, x3) AS c13,
         covar_pop(x2, x2) AS c22, covar_pop(x2, x3) AS c23, covar_pop(x3, x3) AS c33,
         covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, covar_pop(x3, y) AS c3y
  FROM obs GROUP BY week_date, leg),
coef AS (
  SELECT week_date, leg, my, m1, m2, m3,
         """ + _det3_sql(_replace_column(_S, 0)) + " / " + _det3_sql(_S) + """ AS b1,
         """ + _det3_sql(_replace_column(_S, 1)) + " / " + _det3_sql(_S) + """ AS b2,
         """ + _det3_sql(_replace_column(_S, 2)) + " / " + _det3_sql(_S) + """ AS b3
  FROM sums
  WHERE n >= 4 AND c11 * c22 * c33 > 0 AND abs(""" + _det3_sql(_S) + """) > 1e-12 * c11 * c22 * c33),
resid AS (
  SELECT o.week_date, o.leg, o.stock_id, o.window_week,
         o.y - ((k.my - k.b1 * k.m1 - k.b2 * k.m2 - k.b3 * k.m3) + k.b1 * o.x1 + k.b2 * o.x2 + k.b3 * o.x3) AS residual
  FROM obs o JOIN coef k USING (week_date, leg)),
pairs AS (
  SELECT a.week_date, a.leg, a.stock_id AS s1, b.stock_id AS s2, count(*) AS nc,
         stddev_samp(a.residual) AS sa, stddev_samp(b.residual) AS sb, corr(a.residual, b.residual) AS rho
  FROM resid a JOIN resid b ON a.week_date = b.week_date AND a.leg = b.leg AND a.window_week = b.window_week
                            AND a.stock_id < b.stock_id
  GROUP BY ALL),
legcorr AS (
  SELECT r.week_date, r.leg, count(DISTINCT r.stock_id) AS n_members,
         (SELECT avg(p.rho) FROM pairs p WHERE p.week_date = r.week_date AND p.leg = r.leg
            AND p.nc >= 2 AND p.sa > 0 AND p.sb > 0) AS mean_corr
  FROM resid r GROUP BY r.week_date, r.leg)
"""

POOLED_FACTOR_RESIDUALS_SQL = "WITH " + RESIDUALS_CTE + "SELECT week_date, leg, stock_id, window_week, residual FROM resid"

MEAN_PAIRWISE_CORRELATION_SQL = "WITH " + RESIDUALS_CTE + "SELECT week_date, leg, n_members, mean_corr FROM legcorr"

COMOMENTUM_SERIES_SQL = "WITH " + RESIDUALS_CTE + """,
legs AS (SELECT week_date, max(CASE WHEN leg = 'winner' THEN mean_corr END) AS winners,
                max(CASE WHEN leg = 'loser' THEN mean_corr END) AS losers FROM legcorr GROUP BY week_date)
SELECT w.week_date, l.winners, l.losers,
       CASE WHEN l.winners IS NOT NULL AND l.losers IS NOT NULL THEN (l.winners + l.losers) / 2 END AS comom
FROM widx w LEFT JOIN legs l USING (week_date) WHERE w.wi > 52"""

ADJUSTED_MOMENTUM_PREMIUM_SQL = "WITH " + RESIDUALS_CTE + """,
legs AS (SELECT week_date, max(CASE WHEN leg = 'winner' THEN mean_corr END) AS winners,
                max(CASE WHEN leg = 'loser' THEN mean_corr END) AS losers FROM legcorr GROUP BY week_date),
cm AS (SELECT w.week_date, CASE WHEN l.winners IS NOT NULL AND l.losers IS NOT NULL
                                THEN (l.winners + l.losers) / 2 END AS comom
       FROM widx w LEFT JOIN legs l USING (week_date) WHERE w.wi > 52),
common AS (SELECT week_date, comom, lag(comom, 1) OVER w AS c1, lag(comom, 2) OVER w AS c2, lag(comom, 3) OVER w AS c3
           FROM cm WHERE comom IS NOT NULL WINDOW w AS (ORDER BY week_date)),
sm AS (SELECT m.stock_id, m.week_date, m.live, m.ret_clean, m.momentum,
              lag(m.momentum, 1) OVER s AS k1, lag(m.momentum, 2) OVER s AS k2, lag(m.momentum, 3) OVER s AS k3
       FROM mom m SEMI JOIN common c USING (week_date) WINDOW s AS (PARTITION BY m.stock_id ORDER BY m.week_date)),
adjs AS (SELECT sm.stock_id, sm.week_date,
               sign(1 - c.comom) * pow(abs(1 - c.comom), 0.5) * sm.momentum
               + sign(c.comom - c.c1) * pow(abs(c.comom - c.c1), 1.0) * sm.k1
               + sign(c.comom - c.c2) * pow(abs(c.comom - c.c2), 1.5) * sm.k2
               + sign(c.comom - c.c3) * pow(abs(c.comom - c.c3), 2.0) * sm.k3 AS adjusted
        FROM sm JOIN common c USING (week_date)),
adj AS (SELECT m.stock_id, m.week_date, m.live, m.ret_clean, a.adjusted
        FROM mom m LEFT JOIN adjs a USING (stock_id, week_date)),
za AS (SELECT *, CASE WHEN count(adjusted) OVER (PARTITION BY week_date) >= 2
                       AND stddev_samp(adjusted) OVER (PARTITION BY week_date) > 0
                      THEN (adjusted - avg(adjusted) OVER (PARTITION BY week_date))
                           / stddev_samp(adjusted) OVER (PARTITION BY week_date) END AS z
       FROM adj),
fa AS (SELECT week_date, ret_clean, live, lag(z) OVER (PARTITION BY stock_id ORDER BY week_date) AS zl FROM za)
SELECT week_date, count(*) AS n_stocks, regr_slope(ret_clean, zl) AS slope, regr_intercept(ret_clean, zl) AS intercept
FROM fa WHERE live = 1 AND ret_clean IS NOT NULL AND zl IS NOT NULL
GROUP BY week_date HAVING count(*) >= 2 AND var_pop(zl) > 0"""


CROWDED_MOMENTUM_RETURNS_SQL = "WITH " + RESIDUALS_CTE + """,
cm AS (SELECT week_date, (max(CASE WHEN leg = 'winner' THEN mean_corr END) + max(CASE WHEN leg = 'loser' THEN mean_corr END)) / 2 AS comom
       FROM legcorr GROUP BY week_date),
tr AS (SELECT week_date, stock_id, count(*) OVER (PARTITION BY week_date) AS n,
              row_number() OVER (PARTITION BY week_date ORDER BY momentum DESC, stock_id) AS rw,
              row_number() OVER (PARTITION BY week_date ORDER BY momentum ASC, stock_id) AS rl
       FROM mom WHERE momentum IS NOT NULL AND live = 1 AND NOT delisted),
sp AS (SELECT b.week_date, avg(c.ret_clean) FILTER (t.rw <= greatest(floor(t.n * 0.1), 1))
                           - avg(c.ret_clean) FILTER (t.rl <= greatest(floor(t.n * 0.1), 1)) AS spread
       FROM tr t JOIN widx a ON a.week_date = t.week_date JOIN widx b ON b.wi = a.wi + 1
       JOIN clean c ON c.stock_id = t.stock_id AND c.week_date = b.week_date WHERE t.n >= 10 GROUP BY b.week_date),
ahead AS (SELECT h AS horizon_weeks, a.wi, any_value(cm.comom) AS comom, avg(sp.spread) AS later
          FROM widx a JOIN cm ON cm.week_date = a.week_date CROSS JOIN (SELECT unnest([1, 4, 13, 52]) AS h)
          JOIN widx b ON b.wi BETWEEN a.wi + 1 AND a.wi + h JOIN sp ON sp.week_date = b.week_date
          WHERE a.wi > 52 AND cm.comom IS NOT NULL GROUP BY h, a.wi HAVING count(sp.spread) = h),
placed AS (SELECT *, CAST(ceil(5.0 * row_number() OVER (PARTITION BY horizon_weeks ORDER BY comom, wi)
                               / count(*) OVER (PARTITION BY horizon_weeks)) AS INTEGER) AS fifth FROM ahead)
SELECT horizon_weeks, fifth, count(*) AS weeks, avg(comom) AS mean_comom, avg(later) AS mean_spread,
       avg(CASE WHEN later < 0 THEN 1.0 ELSE 0.0 END) AS loss_share
FROM placed GROUP BY ALL"""


def momentum_premium_summary(spark, sf_dir):
    """Annualised mean, volatility and ratio of the weekly momentum premium (one row)."""
    return premium_summary(momentum_fama_macbeth(spark, sf_dir))


MOMENTUM_PREMIUM_SUMMARY_SQL = "WITH " + CLEAN_PANEL_CTE + """
SELECT count(slope) AS n, avg(slope) * 52 AS ann_mean,
       CASE WHEN count(slope) >= 2 THEN stddev_samp(slope) * sqrt(52) END AS ann_vol,
       CASE WHEN stddev_samp(slope) > 0 THEN avg(slope) * 52 / (stddev_samp(slope) * sqrt(52)) END AS ratio
FROM slopes"""
