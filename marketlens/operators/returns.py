"""Asset returns, the equal-weight portfolio, and per-asset distribution statistics.

Per-asset series are daily and therefore bounded by the trading calendar
(a few thousand rows per asset however many assets there are). Windows are
partitioned by asset, so they scale out with the number of assets; arrays
collected per asset are calendar-sized, never table-sized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dist import chi2_sf, kolmogorov_pvalue, norm_cdf, norm_pdf, norm_ppf
from marketlens.functions.quantile import hazen_from_sorted
from marketlens.session import materialize


def _by_asset(key: str = "asset_id", order: str = "trade_date"):
    return Window.partitionBy(key).orderBy(order)


def log_returns(clean: DataFrame) -> DataFrame:
    """ln(close) - ln(previous close of the same asset); the first date has no row."""
    w = _by_asset()
    return (clean.select("asset_id", "trade_date", "adj_close",
                         F.lag("adj_close").over(w).alias("prev_close"),
                         F.lag("trade_date").over(w).alias("prev_date"))
            .where(F.col("prev_date").isNotNull())
            .select("asset_id", "trade_date", "prev_date",
                    (F.log(F.col("adj_close")) - F.log(F.col("prev_close"))).alias("log_return")))


def simple_returns(clean: DataFrame) -> DataFrame:
    """close / previous close of the same asset - 1."""
    w = _by_asset()
    return (clean.select("asset_id", "trade_date", "adj_close",
                         F.lag("adj_close").over(w).alias("prev_close"))
            .where(F.col("prev_close").isNotNull())
            .select("asset_id", "trade_date",
                    (F.try_divide(F.col("adj_close"), F.col("prev_close")) - F.lit(1.0)).alias("simple_return")))


def equal_weight_portfolio(returns: DataFrame, value: str = "log_return") -> DataFrame:
    """Mean return per date over the assets that have one (partial aggregation, one shuffle by date)."""
    return (returns.groupBy("trade_date")
            .agg(F.count(F.col(value)).alias("n_assets"), F.avg(value).alias("portfolio_return"))
            .where(F.col("n_assets") > 0))


def _moments(value: str) -> list[Column]:
    return [F.count(value).alias("n"), F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("sd"), F.min(value).alias("min"),
            F.max(value).alias("max"), F.median(value).alias("median")]


def central_moment_skew_kurt(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """n, mean, sample sd, m2, m3, m4 (biased central moments) per key, from two passes."""
    m = df.groupBy(*keys).agg(F.count(value).alias("n"), F.avg(value).alias("mean"))
    d = F.col(value) - F.col("mean")
    return (df.join(m, keys).groupBy(*keys)
            .agg(F.first("n").alias("n"), F.first("mean").alias("mean"),
                 (F.sum(d * d) / F.first("n")).alias("m2"),
                 (F.sum(d * d * d) / F.first("n")).alias("m3"),
                 (F.sum(d * d * d * d) / F.first("n")).alias("m4")))


def return_moments(rets: DataFrame) -> DataFrame:
    """n, mean, sample sd, min, max, median, biased skewness and excess kurtosis per asset."""
    base = rets.groupBy("asset_id").agg(*_moments("log_return"))
    cm = central_moment_skew_kurt(rets, ["asset_id"], "log_return").select("asset_id", "m2", "m3", "m4")
    pos = F.col("m2") > 0
    return (base.join(cm, "asset_id").where(F.col("n") >= 2)
            .select("asset_id", "n", "mean", "sd", "min", "max", "median",
                    F.when(pos, F.col("m3") / F.pow(F.col("m2"), 1.5)).alias("skewness"),
                    F.when(pos, F.col("m4") / (F.col("m2") * F.col("m2")) - F.lit(3.0)).alias("kurtosis")))


def jarque_bera(rets: DataFrame) -> DataFrame:
    """JB = n/6 (S^2 + K^2/4); p from the chi-square(2) tail."""
    m = return_moments(rets).where(F.col("skewness").isNotNull())
    jb = F.col("n") / 6.0 * (F.col("skewness") ** 2 + F.col("kurtosis") ** 2 / 4.0)
    return (m.select("asset_id", "n", jb.alias("jb"))
            .withColumn("p_value", chi2_sf("jb", 2))
            .withColumn("reject", F.col("p_value") < 0.05))


def _with_fit(rets: DataFrame) -> DataFrame:
    st = rets.groupBy("asset_id").agg(F.count("log_return").alias("n"), F.avg("log_return").alias("mu"),
                                      F.stddev_samp("log_return").alias("sd"))
    return rets.join(st, "asset_id")


def ks_normal(rets: DataFrame) -> DataFrame:
    """Two-sided KS distance of each asset's returns from the fitted normal."""
    fx = _with_fit(rets).where((F.col("n") >= 2) & (F.col("sd") > 0))
    w = Window.partitionBy("asset_id").orderBy("log_return")
    f = norm_cdf((F.col("log_return") - F.col("mu")) / F.col("sd"))
    i = F.row_number().over(w).cast("double")
    gap = F.greatest(i / F.col("n") - f, f - (i - 1.0) / F.col("n"))
    d = fx.select("asset_id", "n", gap.alias("g")).groupBy("asset_id").agg(
        F.first("n").alias("n"), F.max("g").alias("d"))
    return (d.withColumn("p_value", kolmogorov_pvalue("n", "d"))
            .withColumn("reject", F.col("p_value") < 0.05))


def pit_uniformity(rets: DataFrame) -> DataFrame:
    """Probability integral transform under the fitted normal, its KS test against U(0,1) and ten-bin counts."""
    fx = _with_fit(rets).where((F.col("n") >= 2) & (F.col("sd") > 0))
    u = norm_cdf((F.col("log_return") - F.col("mu")) / F.col("sd"))
    fx = fx.select("asset_id", "n", u.alias("u"))
    w = Window.partitionBy("asset_id").orderBy("u")
    i = F.row_number().over(w).cast("double")
    gap = F.greatest(i / F.col("n") - F.col("u"), F.col("u") - (i - 1.0) / F.col("n"))
    b = F.least(F.floor(F.col("u") * 10.0), F.lit(9.0)).cast("int")
    agg = fx.select("asset_id", "n", gap.alias("g"), b.alias("b")).groupBy("asset_id").agg(
        F.first("n").alias("n"), F.max("g").alias("d"),
        F.array(*[F.count_if(F.col("b") == k) for k in range(10)]).alias("bin_counts"))
    return agg.select("asset_id", "n", "d", kolmogorov_pvalue("n", "d").alias("p_value"), "bin_counts")


def histogram(df: DataFrame, keys: list[str], value: str, bins: int = 50,
              with_normal: bool = True) -> DataFrame:
    """Equal-width density histogram on [min, max] per key, empty bins included.

    Counts are aggregated per (key, bin) first, so only bins x keys rows meet
    the bin grid, not the raw values.
    """
    st = df.groupBy(*keys).agg(F.count(value).alias("n"), F.min(value).alias("lo"),
                               F.max(value).alias("hi"), F.avg(value).alias("mu"),
                               F.stddev_samp(value).alias("sd")).where(F.col("hi") > F.col("lo"))
    st = st.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.least(F.floor((F.col(value) - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int")
    counts = df.join(st.select(*keys, "lo", "w"), keys).groupBy(*keys, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = st.select(*keys, "n", "lo", "w", "mu", "sd",
                     F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left").fillna(0, subset=["count"])
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("w")
    upper = F.col("lo") + F.col("bin") * F.col("w")
    cols = [*keys, "bin", lower.alias("lower"), upper.alias("upper"), F.col("count").cast("long").alias("count"),
            (F.col("count") / (F.col("n") * F.col("w"))).alias("density")]
    if with_normal:
        cols.append(norm_pdf((lower + upper) / 2.0, F.col("mu"), F.col("sd")).alias("normal_density"))
    return out.select(*cols)


def left_tail_histogram(rets: DataFrame, k: float = 2.0, bins: int = 50) -> DataFrame:
    """Histogram of returns strictly below mean - k*sd, for assets with two or more distinct tail values."""
    fx = _with_fit(rets)
    tail = fx.where(F.col("log_return") < F.col("mu") - F.lit(k) * F.col("sd")).select("asset_id", "log_return")
    return histogram(tail, ["asset_id"], "log_return", bins, with_normal=False)


def empirical_cdf(rets: DataFrame) -> DataFrame:
    """Share of returns <= x at each distinct x, beside the fitted normal CDF."""
    st = rets.groupBy("asset_id").agg(F.count("log_return").alias("n"), F.avg("log_return").alias("mu"),
                                      F.stddev_samp("log_return").alias("sd"))
    byv = rets.groupBy("asset_id", F.col("log_return").alias("value")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("asset_id").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (byv.join(st, "asset_id")
            .select("asset_id", "value", (F.sum("c").over(w) / F.col("n")).alias("ecdf"),
                    F.when(F.col("sd") > 0, norm_cdf((F.col("value") - F.col("mu")) / F.col("sd"))).alias("normal_cdf")))


def qq_points(rets: DataFrame) -> DataFrame:
    """Sorted returns against standard normal quantiles of (i - 0.5)/n."""
    w = Window.partitionBy("asset_id").orderBy("log_return")
    n = F.count(F.lit(1)).over(Window.partitionBy("asset_id"))
    pos = F.row_number().over(w)
    return (rets.select("asset_id", pos.cast("long").alias("position"), n.alias("n"),
                        F.col("log_return").alias("sample"))
            .select("asset_id", "position", "sample",
                    norm_ppf((F.col("position") - 0.5) / F.col("n")).alias("theoretical")))


def autocorrelation(rets: DataFrame, max_lag: int = 20) -> DataFrame:
    """ACF of r, |r| and r^2 at lags 1..max_lag using the whole-series mean and sum of squares."""
    series = rets.select("asset_id", "trade_date", F.col("log_return").alias("r")).select(
        "asset_id", "trade_date",
        F.explode(F.array(
            F.struct(F.lit("r").alias("series"), F.col("r").alias("s")),
            F.struct(F.lit("abs").alias("series"), F.abs("r").alias("s")),
            F.struct(F.lit("sq").alias("series"), (F.col("r") * F.col("r")).alias("s")))).alias("e"))
    series = series.select("asset_id", "trade_date", "e.series", "e.s")
    keys = ["asset_id", "series"]
    whole = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy("trade_date")
    d = F.col("s") - F.avg("s").over(whole)
    dd = series.select(*keys, "trade_date", d.alias("d"), F.count(F.lit(1)).over(whole).alias("n"))
    lags = [F.lag("d", k).over(w).alias(f"l{k}") for k in range(1, max_lag + 1)]
    lagged = dd.select(*keys, "n", "d", *lags)
    sums = lagged.groupBy(*keys).agg(
        F.first("n").alias("n"), F.sum(F.col("d") * F.col("d")).alias("den"),
        *[F.sum(F.col("d") * F.col(f"l{k}")).alias(f"s{k}") for k in range(1, max_lag + 1)])
    long = sums.select(*keys, "n", "den", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("num")) for k in range(1, max_lag + 1)])).alias("e"))
    acf = F.when((F.col("den") != 0) & (F.col("n") > F.col("e.lag")),
                 F.col("e.num") / F.col("den"))
    return long.select("asset_id", "series", F.col("e.lag").alias("lag"), acf.alias("acf"),
                       (F.lit(2.0) / F.sqrt(F.col("n"))).alias("bound"))


def wealth_index(rets: DataFrame) -> DataFrame:
    """exp of the running sum of log returns per asset."""
    w = _by_asset().rowsBetween(Window.unboundedPreceding, 0)
    return rets.select("asset_id", "trade_date", F.exp(F.sum("log_return").over(w)).alias("wealth"))


def max_drawdown(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Largest (running peak - v)/running peak per key, with the peak and trough dates."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(value).over(w)
    # Date of the running peak: earliest date reaching the running maximum.
    peak_date = F.min_by(F.col(order), F.struct(-F.col(value), F.col(order))).over(w)
    dd = df.select(*keys, order, value, ((peak - F.col(value)) / peak).alias("dd"), peak_date.alias("peak_date"))
    best = dd.groupBy(*keys).agg(
        F.max("dd").alias("max_drawdown"),
        F.min_by(F.struct(order, "peak_date"), F.struct(-F.col("dd"), F.col(order))).alias("t"))
    return best.select(*keys, "max_drawdown", F.col("t.peak_date").alias("peak_date"),
                       F.col(f"t.{order}").alias("trough_date"))


def hazen_quantiles(df: DataFrame, keys: list[str], value: str, probs) -> DataFrame:
    """Hazen quantiles per key; the per-key arrays are calendar-sized."""
    arr = df.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias("xs"))
    arr = arr.withColumn("n", F.size("xs"))
    out = arr.select(*keys, "xs", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    return out.select(*keys, "p", hazen_from_sorted(F.col("xs"), F.col("n"), F.col("p")).alias("quantile"))


#: Most assets, and returns, in one of the blocks whose pairs are handled in a task.
PAIR_ASSETS, PAIR_RETURNS = 768, 3_000_000


def pair_moments(rets: DataFrame, value: str) -> DataFrame:
    """Pairwise-complete sums for every ordered asset pair, from products of blocks of assets.

    Each asset is one row with its dates and values. Assets are dealt into
    blocks, and a task gets two of them with all their dates. NumPy forms the
    matrices with a presence mask and gives the sums of every pair (count,
    sum x, sum y, sum x^2, sum y^2, sum xy over dates where both assets have a
    value). A task's memory doesn't grow with the number of assets, and no sums are shuffled.
    """
    import numpy as np
    import pandas as pd

    point = F.struct(F.datediff("trade_date", F.lit("1970-01-01")).alias("d"), F.col(value).cast("double").alias("x"))
    series = rets.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(F.col("asset_id").cast("long").alias("a")).agg(F.collect_list(point).alias("s"))
    series = materialize(series.select("a", F.col("s.d").alias("d"), F.col("s.x").alias("x")))
    assets, longest = series.agg(F.count("*"), F.max(F.size("d"))).first()
    size = max(1, min(PAIR_ASSETS, max(64, assets // 8), PAIR_RETURNS // max(longest or 1, 1)))
    blocks = -(-assets // size) or 1
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("own", F.pmod(F.xxhash64("a"), F.lit(blocks)).cast("int")).withColumn("other", other)
    dealt = dealt.select("a", "d", "x", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        days = np.unique(np.concatenate(rows["d"].to_numpy()))

        def table(block: int):
            some = rows[rows["own"] == block]
            x, m = np.zeros((len(some), len(days))), np.zeros((len(some), len(days)))
            for i, (d, v) in enumerate(zip(some["d"], some["x"])):
                at = np.searchsorted(days, d)
                x[i, at], m[i, at] = v, 1.0
            return some["a"].to_numpy(np.int64), x, m

        ids, x, m = table(low)
        jds, y, k = (ids, x, m) if low == high else table(high)
        n = m @ k.T
        # Pairs within one block are wanted once; the other order follows from them.
        i, j = np.nonzero((n > 0) & (ids[:, None] <= jds)) if low == high else np.nonzero(n > 0)
        sums = {"sx": x @ k.T, "sy": m @ y.T, "sxx": (x * x) @ k.T, "syy": m @ (y * y).T, "sxy": x @ y.T}
        return pd.DataFrame({"asset_i": ids[i], "asset_j": jds[j], "n": n[i, j].astype(np.int64), **{c: v[i, j] for c, v in sums.items()}})

    sums = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    half = dealt.groupBy("low", "high").applyInPandas(run, "asset_i BIGINT, asset_j BIGINT, n BIGINT, sx DOUBLE, sy DOUBLE, sxx DOUBLE, syy DOUBLE, sxy DOUBLE")
    turned = {"asset_i": "asset_j", "asset_j": "asset_i", "sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx"}
    same, swapped = (F.struct(*[F.col(names.get(c, c)).alias(c) for c in ("asset_i", "asset_j", *sums)]) for names in ({}, turned))
    return half.select(F.explode(F.when(F.col("asset_i") == F.col("asset_j"), F.array(same)).otherwise(F.array(same, swapped))).alias("p")).select("p.*")


def pair_covariance(rets: DataFrame, value: str = "simple_return") -> DataFrame:
    """Sample covariance and correlation for every ordered asset pair over common dates."""
    g = pair_moments(rets, value)
    n = F.col("n").cast("double")
    cov = (F.col("sxy") - F.col("sx") * F.col("sy") / n) / (n - 1)
    vx = (F.col("sxx") - F.col("sx") * F.col("sx") / n) / (n - 1)
    vy = (F.col("syy") - F.col("sy") * F.col("sy") / n) / (n - 1)
    ok = F.col("n") >= 2
    corr = F.when(ok & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return g.select("asset_i", "asset_j", F.col("n").alias("n_common"), F.when(ok, cov).alias("cov"), corr.alias("corr"))
