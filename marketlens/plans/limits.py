"""VaR limits of single assets: daily limits from calendar windows, and what later revisions of closes did to a backtest."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dist import norm_ppf_value
from marketlens.functions.frames import stack
from marketlens.functions.quantile import hazen_sql
from marketlens.operators import var as vr
from marketlens.plans.equity import CLEAN_CLOSES_CTE, asset_log_returns
from marketlens.session import checkpoint_base, materialize
from marketlens.sources.ingest import parse_trade_date
from marketlens.sources.tables import read_table

LIMIT_METHODS = ["historical", "gaussian", "age_weighted"]


def asset_var_limits(spark: SparkSession, sf_dir: str, start: str = "2014-07-01", levels=(0.90, 0.99),
                     out_dir: str | None = None) -> DataFrame:
    """VaR limits of every asset and calendar day from its last six months of returns, by three methods.

    Writes ``limits`` (returned), ``hits`` (the days with a return, and whether it broke the limit)
    and ``coverage`` (Kupiec and Christoffersen tests per asset, method and confidence) to
    ``out_dir``. A rerun replaces them.
    """
    out_dir = out_dir or os.path.join(checkpoint_base(spark), "marketlens", "tables", "asset_var_limits")
    returns = materialize(asset_log_returns(spark, sf_dir).select("asset_id", "trade_date", "log_return"))
    first = datetime.date.fromisoformat(start)
    last = returns.agg(F.max("trade_date")).first()[0] or first
    keys = ["asset_id", "limit_date", "confidence"]
    limits = vr.calendar_var(returns, "asset_id", "trade_date", "log_return", LIMIT_METHODS, levels, first, last)
    limits.select("asset_id", F.col("day").alias("limit_date"), "confidence", F.col("n").alias("n_returns"), *LIMIT_METHODS,
                  F.col("r").alias("log_return")).write.mode("overwrite").parquet(f"{out_dir}/limits")
    written = spark.read.parquet(f"{out_dir}/limits")
    days = stack(written.where("log_return IS NOT NULL"), [*keys, "log_return"], LIMIT_METHODS, "method", "var")
    days.withColumn("hit", F.col("log_return") <= -F.col("var")).write.mode("overwrite").parquet(f"{out_dir}/hits")
    vr.coverage_tests(spark.read.parquet(f"{out_dir}/hits"), ["asset_id", "method", "confidence"], "limit_date").write.mode(
        "overwrite").parquet(f"{out_dir}/coverage")
    return written


def restated_var_breaches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Breaches of each asset's 95% VaR by the closes known at the time, and which of them revisions added or removed."""
    raw = read_table(spark, sf_dir, "equity_closes")
    both = vr.restated_var(raw.select("asset_id", parse_trade_date().alias("trade_date"), "adj_close", "loaded_at"))

    def hit(kind: str):
        return F.coalesce(F.col(f"{kind}_return") <= -F.col(f"{kind}_var"), F.lit(False))

    return both.select("asset_id", "forecast_date", "known_return", "known_var", hit("known").alias("known_hit"), "final_return",
                       "final_var", hit("final").alias("final_hit"), (hit("known") != hit("final")).alias("restated"))


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------

ASSET_VAR_LIMITS_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
days AS (SELECT unnest(generate_series(DATE '2014-07-01', (SELECT max(trade_date) FROM rets), INTERVAL 1 DAY))::DATE AS day),
win AS (SELECT r.asset_id, d.day, r.log_return AS r,
               row_number() OVER (PARTITION BY r.asset_id, d.day ORDER BY r.trade_date DESC) - 1 AS age
        FROM days d JOIN rets r ON r.trade_date < d.day AND r.trade_date >= d.day - INTERVAL 6 MONTHS),
aged AS (SELECT *, sum(pow(0.94, age)) OVER (PARTITION BY asset_id, day ORDER BY r, age DESC ROWS UNBOUNDED PRECEDING)
                   / sum(pow(0.94, age)) OVER (PARTITION BY asset_id, day) AS share FROM win),
levels AS (SELECT * FROM (VALUES (0.90::DOUBLE, """ + repr(norm_ppf_value(1.0 - 0.90)) + """::DOUBLE),
                                 (0.99::DOUBLE, """ + repr(norm_ppf_value(1.0 - 0.99)) + """::DOUBLE)) t(confidence, z)),
stats AS (SELECT asset_id, day, confidence, z, count(*) AS n, list_sort(list(r)) AS xs, avg(r) AS mu,
                 coalesce(stddev_samp(r), 0.0) AS sd, min(r) FILTER (share >= 1.0 - confidence) AS aw
          FROM aged, levels GROUP BY ALL)
SELECT s.asset_id, s.day AS limit_date, s.confidence, s.n AS n_returns,
       -""" + hazen_sql("s.xs", "s.n", "(1.0 - s.confidence)") + """ AS historical, -(s.mu + s.sd * s.z) AS gaussian,
       -s.aw AS age_weighted, r.log_return
FROM stats s LEFT JOIN rets r ON r.asset_id = s.asset_id AND r.trade_date = s.day"""

RESTATED_VAR_BREACHES_SQL = "WITH " + CLEAN_CLOSES_CTE + """,
loads AS (SELECT DISTINCT ON (asset_id, trade_date, load_day) asset_id, trade_date, adj_close, load_day
          FROM (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day FROM dated WHERE trade_date IS NOT NULL)
          ORDER BY asset_id, trade_date, load_day, loaded_at DESC, adj_close IS NULL, adj_close DESC),
valid AS (SELECT *, coalesce(lead(load_day) OVER (PARTITION BY asset_id, trade_date ORDER BY load_day), DATE '9999-12-31') AS until
          FROM loads),
days AS (SELECT asset_id, trade_date AS t, log_return, row_number() OVER w AS i, list(log_return) OVER (w ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS xs
         FROM rets WINDOW w AS (PARTITION BY asset_id ORDER BY trade_date)),
forecasts AS (SELECT asset_id, t, log_return AS final_return, list_sort(xs) AS xs FROM days WHERE i > 120),
known AS (SELECT f.asset_id, f.t, v.trade_date, ln(v.adj_close) AS x FROM forecasts f JOIN valid v ON v.asset_id = f.asset_id
          AND v.trade_date < f.t AND v.load_day < f.t AND v.until >= f.t WHERE v.adj_close IS NOT NULL),
steps AS (SELECT asset_id, t, x - lag(x) OVER w AS r, count(*) OVER (PARTITION BY asset_id, t) - row_number() OVER w AS back
          FROM known WINDOW w AS (PARTITION BY asset_id, t ORDER BY trade_date)),
before AS (SELECT asset_id, t, list_sort(list(r)) AS xs FROM steps WHERE back < 120 AND r IS NOT NULL
           GROUP BY ALL HAVING count(*) = 120),
after AS (SELECT f.asset_id, f.t, max(CASE WHEN v.trade_date = f.t THEN ln(v.adj_close) END)
                 - arg_max(ln(v.adj_close), v.trade_date) FILTER (v.trade_date < f.t) AS r
          FROM forecasts f JOIN valid v ON v.asset_id = f.asset_id AND v.trade_date <= f.t AND v.load_day <= f.t AND v.until > f.t
          WHERE v.adj_close IS NOT NULL GROUP BY ALL),
both_ways AS (SELECT f.asset_id, f.t AS forecast_date, a.r AS known_return, -""" + hazen_sql("b.xs", "120", "0.05") + """ AS known_var,
                     f.final_return, -""" + hazen_sql("f.xs", "120", "0.05") + """ AS final_var
              FROM forecasts f LEFT JOIN before b USING (asset_id, t) LEFT JOIN after a USING (asset_id, t)),
hits AS (SELECT *, coalesce(known_return <= -known_var, false) AS known_hit, coalesce(final_return <= -final_var, false) AS final_hit
         FROM both_ways)
SELECT *, known_hit <> final_hit AS restated FROM hits"""
