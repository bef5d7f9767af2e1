"""Card-payment and anonymised-transaction jobs: balance, skew, transforms, sampling and feature choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.quantile import order_statistics_of
from marketlens.operators import classifiers as cl
from marketlens.operators import sampling as sp
from marketlens.session import materialize, work_dir
from marketlens.sources.tables import dedupe_by_id, read_table

CARD_FEATURES = ["distance_from_home", "distance_from_last_transaction", "ratio_to_median_purchase_price",
                 "repeat_retailer", "used_chip", "used_pin_number", "online_order"]
SKEWED = ["distance_from_home", "distance_from_last_transaction", "ratio_to_median_purchase_price"]
PCA_FEATURES = ["elapsed_s"] + [f"v{i}" for i in range(1, 29)] + ["amount"]
SEED = 42


def payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedupe_by_id(read_table(spark, sf_dir, "card_payments"), "txn_id")


def transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedupe_by_id(read_table(spark, sf_dir, "pca_card_txns"), "txn_id")


def class_balance(spark, sf_dir):
    """Count and share of each label value per labelled table, after collapsing repeated ids."""
    parts = [("card_payments", payments(spark, sf_dir), "fraud"),
             ("pca_card_txns", transactions(spark, sf_dir), "class"),
             ("heart_patients", dedupe_by_id(read_table(spark, sf_dir, "heart_patients"), "patient_id"), "chd")]
    out = None
    for name, df, label in parts:
        g = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
        g = g.select(F.lit(name).alias("table_name"), "label", "n_rows",
                     (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))
                     .alias("share"))
        out = g if out is None else out.unionByName(g)
    return out


def feature_skewness(spark, sf_dir):
    """Biased skewness m3 / m2^1.5 of each skewed feature, overall and per fraud class."""
    p = payments(spark, sf_dir)
    long = p.select(F.col("fraud").cast("int").cast("string").alias("cls"),
                    F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in SKEWED]))
                    .alias("e")).select("cls", "e.feature", "e.x").where(F.col("x").isNotNull())
    both = long.select(F.col("cls").alias("label_group"), "feature", "x").unionByName(
        long.select(F.lit("all").alias("label_group"), "feature", "x"))
    g = both.groupBy("feature", "label_group").agg(F.count("x").alias("n"), F.var_pop("x").alias("m2"),
                                                   F.skewness("x").alias("sk"))
    return g.select("feature", "label_group", "n", F.when(F.col("m2") > 0, F.col("sk")).alias("skewness"))


def log1p_card_features(spark, sf_dir):
    p = payments(spark, sf_dir)
    t = (p.withColumn("distance_from_home", F.log1p("distance_from_home"))
         .withColumn("distance_from_last_transaction", F.log1p("distance_from_last_transaction")))
    t = cl.standardize(t, ["ratio_to_median_purchase_price"])
    return t.select("txn_id", "distance_from_home", "distance_from_last_transaction",
                    "ratio_to_median_purchase_price", "fraud")


def balanced_sample(spark, sf_dir, n: int = 200, seed=SEED):
    return sp.balanced_sample(payments(spark, sf_dir), "fraud", "txn_id", n, seed).select("txn_id", "fraud")


def holdout_per_class(spark, sf_dir, n: int = 50, seed=SEED):
    return sp.holdout_per_class(transactions(spark, sf_dir), "class", "txn_id", n, seed).select(
        "txn_id", "class", "role")


def anova_f(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """One-way ANOVA F of each column against the label: (SSB/(k-1)) / (SSW/(n-k)), all aggregates."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"),
                                *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.var_pop(c).alias(f"v_{c}") for c in cols])
    tot = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"g_{c}") for c in cols])
    j = per.crossJoin(F.broadcast(tot))
    g = j.agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("k"),
              *[F.sum(F.col("n_c") * (F.col(f"m_{c}") - F.col(f"g_{c}")) ** 2).alias(f"b_{c}") for c in cols],
              *[F.sum(F.col("n_c") * F.col(f"v_{c}")).alias(f"w_{c}") for c in cols])
    long = g.select("n", "k", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"b_{c}").alias("ssb"),
                 F.col(f"w_{c}").alias("ssw")) for i, c in enumerate(cols)])).alias("e"))
    # A feature that is constant within every class has no F and ranks last.
    f = F.try_divide(F.try_divide(F.col("e.ssb"), F.col("k") - 1), F.try_divide(F.col("e.ssw"), F.col("n") - F.col("k")))
    return long.select("e.feature", "e.position", f.alias("f"))


def select_k_best(spark, sf_dir, k: int = 10, df: DataFrame | None = None):
    """The k features with the highest ANOVA F against the class, in column order."""
    src = transactions(spark, sf_dir) if df is None else df
    f = anova_f(src, PCA_FEATURES, "class")
    from pyspark.sql import Window
    r = f.withColumn("rank", F.row_number().over(Window.orderBy(F.col("f").desc_nulls_last(), "position")))
    return r.select("feature", F.col("position").cast("int").alias("position"), "f",
                    F.col("rank").cast("int").alias("rank"), (F.col("rank") <= k).alias("selected"))


def selected_features(sel: DataFrame) -> list[str]:
    return [r["feature"] for r in sel.where("selected").orderBy("position").collect()]


def medians(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Exact medians (mean of the two middle values for an even count) by distributed selection."""
    found = order_statistics_of(df, dict.fromkeys(cols, lambda n: {(n + 1) // 2, n // 2 + 1}))
    return {c: (at[(n + 1) // 2] + at[n // 2 + 1]) / 2.0 for c, (n, at) in found.items()}


def with_strata(df: DataFrame, features: list[str], ref: DataFrame | None = None) -> DataFrame:
    med = medians(df if ref is None else ref, features)
    bits = [F.when(F.col(c) >= F.lit(med[c]), F.lit("1")).otherwise(F.lit("0")) for c in features]
    return df.withColumn("stratum", F.concat_ws("_", *bits))


def median_strata(spark, sf_dir):
    t = materialize(transactions(spark, sf_dir))
    feats = selected_features(select_k_best(spark, sf_dir, df=t))
    return with_strata(t, feats).select("txn_id", "stratum", "class")


def stratified_undersample(spark, sf_dir, target: int = 200, seed=SEED):
    t = transactions(spark, sf_dir)
    roles = sp.holdout_per_class(t, "class", "txn_id", 50, seed)
    cand = materialize(roles.where(F.col("role") == "candidate").drop("role"))
    feats = selected_features(select_k_best(spark, sf_dir, df=cand))
    strat = with_strata(cand, feats)
    return sp.stratified_undersample(strat, "class", "stratum", "txn_id", target, seed).select(
        "txn_id", "class", "stratum")


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------

_PAYMENTS = "(SELECT DISTINCT ON (txn_id) * FROM card_payments ORDER BY txn_id)"

CLASS_BALANCE_SQL = """
WITH t AS (
  SELECT 'card_payments' AS table_name, CAST(fraud AS INTEGER) AS label FROM """ + _PAYMENTS + """
  UNION ALL SELECT 'pca_card_txns', class FROM (SELECT DISTINCT ON (txn_id) * FROM pca_card_txns ORDER BY txn_id)
  UNION ALL SELECT 'heart_patients', chd FROM (SELECT DISTINCT ON (patient_id) * FROM heart_patients ORDER BY patient_id))
SELECT table_name, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY table_name) AS share
FROM (SELECT table_name, label, count(*) AS n_rows FROM t GROUP BY table_name, label)"""

FEATURE_SKEWNESS_SQL = "WITH p AS " + _PAYMENTS + """,
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(CAST(fraud AS INTEGER) AS VARCHAR) AS cls, {c} AS x FROM p WHERE {c} IS NOT NULL"
    for c in SKEWED) + """),
grouped AS (SELECT feature, cls AS label_group, x FROM long UNION ALL SELECT feature, 'all', x FROM long),
m AS (SELECT feature, label_group, avg(x) AS mu FROM grouped GROUP BY ALL),
c AS (SELECT b.feature, b.label_group, count(*) AS n, avg(pow(b.x - m.mu, 2)) AS m2, avg(pow(b.x - m.mu, 3)) AS m3
      FROM grouped b JOIN m USING (feature, label_group) GROUP BY ALL)
SELECT feature, label_group, n, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness FROM c"""

LOG1P_CARD_FEATURES_SQL = "WITH p AS " + _PAYMENTS + """,
m AS (SELECT avg(ratio_to_median_purchase_price) AS mu, stddev_pop(ratio_to_median_purchase_price) AS sd FROM p)
SELECT txn_id, ln(1 + distance_from_home) AS distance_from_home,
       ln(1 + distance_from_last_transaction) AS distance_from_last_transaction,
       CASE WHEN sd = 0 THEN 0.0 ELSE (ratio_to_median_purchase_price - mu) / sd END AS ratio_to_median_purchase_price,
       fraud
FROM p, m"""

SELECT_K_BEST_SQL = "WITH t AS (SELECT DISTINCT ON (txn_id) * FROM pca_card_txns ORDER BY txn_id), long AS (" + \
    " UNION ALL ".join(f"SELECT '{c}' AS feature, {i + 1} AS position, class, {c} AS x FROM t"
                       for i, c in enumerate(PCA_FEATURES)) + """),
g AS (SELECT feature, position, avg(x) AS gm, count(*) AS n FROM long GROUP BY ALL),
c AS (SELECT feature, class, count(*) AS nc, avg(x) AS cm, var_pop(x) AS cv FROM long GROUP BY ALL),
f AS (SELECT g.feature, g.position,
             (sum(c.nc * pow(c.cm - g.gm, 2)) / (count(*) - 1)) / (sum(c.nc * c.cv) / (max(g.n) - count(*))) AS f
      FROM g JOIN c USING (feature) GROUP BY g.feature, g.position)
SELECT feature, CAST(position AS INTEGER) AS position, f,
       CAST(row_number() OVER (ORDER BY f DESC NULLS LAST, position) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY f DESC NULLS LAST, position) <= 10 AS selected
FROM f"""

BALANCED_SAMPLE_SQL = "WITH p AS " + _PAYMENTS + """,
r AS (SELECT txn_id, fraud, row_number() OVER (PARTITION BY fraud ORDER BY md5('42:' || CAST(txn_id AS VARCHAR))) AS k
      FROM p)
SELECT txn_id, fraud FROM r WHERE k <= 200"""

HOLDOUT_PER_CLASS_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM pca_card_txns ORDER BY txn_id),
r AS (SELECT txn_id, class, row_number() OVER (PARTITION BY class ORDER BY md5('42:' || CAST(txn_id AS VARCHAR))) AS k
      FROM t)
SELECT txn_id, class, CASE WHEN k <= 50 THEN 'test' ELSE 'candidate' END AS role FROM r"""


def velocity_features(p: DataFrame) -> DataFrame:
    """What a card did before each payment: counts over an hour and a day, merchants, and time since the last one.

    Only payments of the card with a strictly smaller time count, whenever they
    arrived, so later payments never change a row.
    """
    second = 1_000_000
    p = p.select("txn_id", "card_id", "txn_time", "merchant_id", F.unix_micros("txn_time").alias("_t"))
    card = Window.partitionBy("card_id").orderBy("_t")
    shop = Window.partitionBy("card_id", "merchant_id").orderBy("_t")
    ever, hour, day = (card.rangeBetween(a, -1) for a in (Window.unboundedPreceding, -3600 * second, -86400 * second))
    return p.select(
        "txn_id", "card_id", "txn_time", F.count("txn_id").over(hour).alias("payments_1h"),
        F.count("txn_id").over(day).alias("payments_24h"),
        F.size(F.collect_set("merchant_id").over(day)).cast("long").alias("merchants_24h"),
        ((F.col("_t") - F.max("_t").over(ever)) / float(second)).alias("since_last_s"),
        (F.count("txn_id").over(shop.rangeBetween(Window.unboundedPreceding, -1)) > 0).alias("known_merchant"))


def card_velocity_features(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Write the velocity features of every payment as a feature table and return it."""
    path = path or work_dir(spark, "card_velocity")
    velocity_features(payments(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_drift_report(spark: SparkSession, sf_dir: str, cutoff: str = "2026-03-01", days: int = 7) -> DataFrame:
    """Population stability index of each payment feature, per period after the cut-off, against the time before it.

    Bins are cut at the deciles of the earlier payments; nulls are one more bin.
    """
    start = F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00"))
    rows = materialize(payments(spark, sf_dir).select("txn_time", *CARD_FEATURES))
    base = rows.where(F.col("txn_time") < start)
    period = F.floor((F.unix_micros("txn_time") - F.unix_micros(start)) / (days * 86400 * 1_000_000))
    deciles = order_statistics_of(base, dict.fromkeys(CARD_FEATURES, lambda n: {-(-j * n // 10) for j in range(1, 10)}))
    bins = []
    for c in CARD_FEATURES:
        edges = sorted(set(deciles[c][1].values()))
        number = sum((F.when(F.col(c) > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
        bins.append(F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), number).otherwise(-1).alias("bin")))
    cells = (rows.select(F.greatest(period, F.lit(-1)).alias("period"), F.explode(F.array(*bins)).alias("b"))
             .groupBy("period", "b.feature", "b.bin").count())
    cells = materialize(cells.withColumn("all", F.sum("count").over(Window.partitionBy("period", "feature"))))
    later = cells.where("period >= 0")
    periods = later.groupBy("period", "feature").agg(
        F.first("all").alias("payments"), F.sum(F.when(F.col("bin") == -1, F.col("count")).otherwise(0)).alias("missing"))
    before = cells.where("period < 0").select("feature", "bin", (F.col("count") / F.col("all")).alias("p"))
    pairs = periods.select("period", "feature").join(before, "feature").join(
        later.select("period", "feature", "bin", (F.col("count") / F.col("all")).alias("q")), ["period", "feature", "bin"], "full")
    p, q = (F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0001)) for c in ("p", "q"))
    psi = pairs.groupBy("period", "feature").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    return periods.join(psi, ["period", "feature"]).select(
        F.date_add(F.to_date(F.lit(cutoff)), (F.col("period") * days).cast("int")).alias("period_start"), "feature", "payments",
        (F.col("missing") / F.col("payments")).alias("missing_share"), "psi")
