"""Fixed-income jobs over the bond book and the yield-shock table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dist import student_t_pvalue
from marketlens.operators import bonds as bd
from marketlens.session import checkpoint_base, materialize, work_dir
from marketlens.sources.files import read_csv, write_csv
from marketlens.sources.tables import read_table

SHIFTS = (-0.01, 0.0, 0.01)
PRICE_HORIZONS = [0, 1] + list(range(10, 100, 10))


def _book(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "bond_book")


def _priced(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(bd.priced_bonds(_book(spark, sf_dir)))


def bond_yield(spark, sf_dir):
    return bd.with_yield(_book(spark, sf_dir)).select("bond_id", "yield")


def bond_duration_convexity(spark, sf_dir):
    return _priced(spark, sf_dir).select("bond_id", "yield", "macaulay", "modified", "convexity", "delta", "gamma")


def bond_price_at_horizon(spark, sf_dir):
    b = bd.with_yield(_book(spark, sf_dir)).where(F.col("yield").isNotNull())
    g = bd.horizon_grid(b, PRICE_HORIZONS).withColumn(
        "shift", F.explode(F.array(*[F.lit(float(s)) for s in SHIFTS])))
    return g.select("bond_id", "horizon_days", "shift",
                    bd.price(F.col("yield") + F.col("shift"), F.col("horizon_days")).alias("price"))


def bond_var_horizons(spark, sf_dir):
    return bd.shift_var(_priced(spark, sf_dir)).select(
        "bond_id", "horizon_days", "exact", "delta_var", "dgamma_var", "ordered")


def bond_decline_probability(spark, sf_dir):
    return bd.decline_probability(_priced(spark, sf_dir)).select("bond_id", "threshold_yield", "probability")


def _scenario(spark, sf_dir, methods=bd.METHODS, shortfall=False):
    return bd.scenario_var_es(_priced(spark, sf_dir), read_table(spark, sf_dir, "yield_shocks"), methods=methods, shortfall=shortfall)


def bond_scenario_var(spark, sf_dir):
    return _scenario(spark, sf_dir).select("bond_id", "horizon_days", "method", "var")


def bond_expected_shortfall(spark, sf_dir):
    return _scenario(spark, sf_dir, shortfall=True).select("bond_id", "horizon_days", "method", "n_tail", "es")


def bond_barrier_breach_rate(spark, sf_dir):
    return bd.barrier_breach_rate(_priced(spark, sf_dir), read_table(spark, sf_dir, "yield_shocks"))


def paired_var_ttest(spark, sf_dir):
    """Per bond, paired t-test of delta-gamma against full-revaluation scenario VaR over the horizons."""
    v = _scenario(spark, sf_dir, ("full", "delta_gamma"))
    p = (v.groupBy("bond_id", "horizon_days").pivot("method", ["full", "delta_gamma"]).agg(F.first("var"))
         .select("bond_id", (F.col("delta_gamma") - F.col("full")).alias("d")))
    g = p.groupBy("bond_id").agg(F.count("d").alias("n"), F.avg("d").alias("mean_diff"),
                                 F.stddev_samp("d").alias("sd"))
    t = F.when(F.col("sd") > 0, F.col("mean_diff") / (F.col("sd") / F.sqrt(F.col("n"))))
    g = g.withColumn("t", t)
    pv = F.when(F.col("t").isNotNull(), student_t_pvalue(F.col("t"), (F.col("n") - 1).cast("double")))
    return g.select("bond_id", "n", "mean_diff", "t", pv.alias("p_value")).withColumn(
        "reject", F.col("p_value") < 0.05)


def bond_risk_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per bond and horizon: yield, analytic and scenario VaR and ES, written as CSV with a header.

    Bonds with a price but no yield in [0, 1] are reported with empty risk columns.
    """
    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "reports", "bond_risk")
    book = _book(spark, sf_dir)
    priced = materialize(bd.priced_bonds(book))
    analytic = bd.shift_var(priced).select("bond_id", "horizon_days", "yield", F.col("exact").alias("exact_var"),
                                           "delta_var", "dgamma_var")
    scen = bd.scenario_var_es(priced, read_table(spark, sf_dir, "yield_shocks"), methods=("full",)).select(
        "bond_id", "horizon_days", F.col("var").alias("scenario_var"), F.col("es").alias("scenario_es"))
    keys = bd.horizon_grid(book.where(F.col("price").isNotNull()).select("bond_id")).select("bond_id", "horizon_days")
    report = (keys.join(analytic, ["bond_id", "horizon_days"], "left")
              .join(scen, ["bond_id", "horizon_days"], "left")
              .select("bond_id", "horizon_days", "yield", "exact_var", "delta_var", "dgamma_var",
                      "scenario_var", "scenario_es"))
    report = materialize(report)
    write_csv(report, out_dir)
    return report


RISK_REPORT = ("bond_id bigint, horizon_days int, yield double, exact_var double, delta_var double, dgamma_var double, "
               "scenario_var double, scenario_es double")


def bond_risk_report_csv(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the risk report and read it back from its CSV files, whose header must be the declared columns."""
    out_dir = out_dir or work_dir(spark, "bond_risk_csv")
    bond_risk_report(spark, sf_dir, out_dir)
    return read_csv(spark, out_dir, RISK_REPORT)


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------


def _price_sql(y: str, days: str) -> str:
    """Full price as an explicit sum over the remaining cash flows."""
    tau = f"(({days}) / 360.0)"
    return (f"(list_sum(list_transform(list_filter(range(1, maturity_years + 1), lambda t: t > {tau}), "
            f"lambda t: face * coupon_rate / pow(1 + ({y}), t - {tau}))) + face / pow(1 + ({y}), maturity_years - {tau}))")


YIELDS_CTE = """
RECURSIVE bis AS (
  SELECT bond_id, 0 AS it, 0.0::DOUBLE AS a, 1.0::DOUBLE AS b FROM bond_book
  UNION ALL
  SELECT s.bond_id, s.it + 1,
         CASE WHEN """ + _price_sql("(s.a + s.b) / 2", "0").replace("face", "k.face").replace(
            "coupon_rate", "k.coupon_rate").replace("maturity_years", "k.maturity_years") + """ > k.price
              THEN (s.a + s.b) / 2 ELSE s.a END,
         CASE WHEN """ + _price_sql("(s.a + s.b) / 2", "0").replace("face", "k.face").replace(
            "coupon_rate", "k.coupon_rate").replace("maturity_years", "k.maturity_years") + """ > k.price
              THEN s.b ELSE (s.a + s.b) / 2 END
  FROM bis s JOIN bond_book k USING (bond_id) WHERE s.it < 60),
ylds AS (
  SELECT k.*, CASE WHEN k.price IS NOT NULL AND k.price <= """ + _price_sql("0.0", "0") + """
                    AND k.price >= """ + _price_sql("1.0", "0") + """ THEN (s.a + s.b) / 2 END AS yield
  FROM bond_book k JOIN bis s ON s.bond_id = k.bond_id AND s.it = 60)
"""

BOND_YIELD_SQL = "WITH " + YIELDS_CTE + "SELECT bond_id, yield FROM ylds"

BOND_PRICE_AT_HORIZON_SQL = "WITH " + YIELDS_CTE + """,
g AS (SELECT *, unnest([0, 1, 10, 20, 30, 40, 50, 60, 70, 80, 90]) AS horizon_days FROM ylds WHERE yield IS NOT NULL),
h AS (SELECT *, unnest([-0.01, 0.0, 0.01]::DOUBLE[]) AS shift FROM g)
SELECT bond_id, CAST(horizon_days AS INTEGER) AS horizon_days, shift, """ + _price_sql("yield + shift", "horizon_days") + """ AS price
FROM h"""

SENS_CTE = """,
sens AS (
  SELECT *,
         list_sum(list_transform(range(1, maturity_years + 1), lambda t: t * (face * coupon_rate + CASE WHEN t = maturity_years THEN face ELSE 0 END)
                                 / pow(1 + yield, t))) / price AS macaulay,
         list_sum(list_transform(range(1, maturity_years + 1), lambda t: t * (t + 1) * (face * coupon_rate + CASE WHEN t = maturity_years THEN face ELSE 0 END)
                                 / pow(1 + yield, t + 2))) / price AS convexity
  FROM ylds WHERE yield IS NOT NULL)
"""

BOND_DURATION_CONVEXITY_SQL = "WITH " + YIELDS_CTE + SENS_CTE + """
SELECT bond_id, yield, macaulay, macaulay / (1 + yield) AS modified, convexity,
       -price * macaulay / (1 + yield) AS delta, price * convexity AS gamma FROM sens"""

BOND_VAR_HORIZONS_SQL = "WITH " + YIELDS_CTE + SENS_CTE + """,
g AS (SELECT *, unnest([1, 10, 20, 30, 40, 50, 60, 70, 80, 90]) AS horizon_days FROM sens),
v AS (SELECT *, 2.326 * daily_yield_sd * sqrt(horizon_days) AS dy FROM g),
w AS (SELECT bond_id, horizon_days, price - """ + _price_sql("yield + dy", "horizon_days") + """ AS exact,
             price * macaulay / (1 + yield) * dy AS delta_var,
             price * macaulay / (1 + yield) * dy - 0.5 * price * convexity * dy * dy AS dgamma_var FROM v)
SELECT bond_id, CAST(horizon_days AS INTEGER) AS horizon_days, exact, delta_var, dgamma_var,
       delta_var > exact AND exact > dgamma_var AS ordered FROM w"""
