"""Factor research on a long weekly stock panel (stock, week, return, listing flag).

Per-stock steps (forward fill, delisting, momentum, lags) are windows
partitioned by stock; cross-sectional moments and regressions are partial
aggregates by week joined back. Only the ranking of a week's stocks and the
correlations within a leg gather one week's rows in a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_stock(order: str = "week_date"):
    return Window.partitionBy("stock_id").orderBy(order)


def parse_week(col: str = "week_end") -> Column:
    """yyyyMMdd integer as a date."""
    return F.to_date(F.col(col).cast("string"), "yyyyMMdd")


def nan_to_null(col: str) -> Column:
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col))


def clean_returns(panel: DataFrame) -> DataFrame:
    """Forward-filled returns with delisting losses.

    Input: stock_id, week_date, ret, live. NaN counts as missing; a missing
    return takes the stock's last known one (leading gaps stay missing). At
    the first week where ``live`` falls from 1 to 0 the return is -1, and
    every later week of that stock is 0, even after a relisting.
    """
    w = _by_stock()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("stock_id")
    base = panel.select("stock_id", "week_date", "live", nan_to_null("ret").alias("ret"))
    step = base.select(
        "stock_id", "week_date", "live",
        F.last("ret", ignorenulls=True).over(run).alias("filled"),
        ((F.col("live") == 0) & (F.lag("live").over(w) == 1)).alias("died"))
    step = step.withColumn("death", F.min(F.when(F.col("died"), F.col("week_date"))).over(whole))
    after = F.col("death").isNotNull() & (F.col("week_date") >= F.col("death"))
    ret_clean = (F.when(F.col("week_date") == F.col("death"), F.lit(-1.0))
                 .when(after, F.lit(0.0)).otherwise(F.col("filled")))
    return step.select("stock_id", "week_date", "live", ret_clean.alias("ret_clean"),
                       F.coalesce(after, F.lit(False)).alias("delisted"))


def momentum(clean: DataFrame, window: int = 48, skip: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product of (1 + r) over the stock's rows t-(window+skip) .. t-(skip+1), minus 1.

    All ``window`` rows must exist with a return; a -1 return gives exactly -1.
    """
    frame = _by_stock().rowsBetween(-(window + skip), -(skip + 1))
    growth = F.product(F.lit(1.0) + F.col("ret_clean")).over(frame)
    full = F.count("ret_clean").over(frame) == window
    return clean.select("stock_id", "week_date", "live", "ret_clean", *keep,
                        F.when(full, growth - F.lit(1.0)).alias("momentum"))


def cross_section_zscore(df: DataFrame, value: str, out: str = "z") -> DataFrame:
    """Per week, (x - mean) / sample sd over stocks with x; null below 2 values or for sd 0.

    The week moments are a partial aggregate (one row per week) joined back,
    so the panel keeps its stock partitioning.
    """
    st = df.groupBy("week_date").agg(F.count(value).alias("_n"), F.avg(value).alias("_mu"),
                                     F.stddev_samp(value).alias("_sd"))
    ok = (F.col("_n") >= 2) & (F.col("_sd") > 0)
    return (df.join(st, "week_date", "left")
            .withColumn(out, F.when(ok, (F.col(value) - F.col("_mu")) / F.col("_sd")))
            .drop("_n", "_mu", "_sd"))


def winners_losers(mom: DataFrame, value: str = "momentum", frac: float = 0.1,
                   min_stocks: int = 10) -> DataFrame:
    """Per week with at least ``min_stocks`` scores: the top and bottom max(floor(frac*n), 1).

    Ties go to the smaller stock_id. Output: week_date, leg, rank, stock_id.
    """
    scored = mom.where(F.col(value).isNotNull()).select("week_date", "stock_id", value)
    n = F.count(F.lit(1)).over(Window.partitionBy("week_date"))
    desc = Window.partitionBy("week_date").orderBy(F.col(value).desc(), "stock_id")
    asc = Window.partitionBy("week_date").orderBy(F.col(value).asc(), "stock_id")
    r = scored.select("week_date", "stock_id", n.alias("n"),
                      F.row_number().over(desc).alias("rw"), F.row_number().over(asc).alias("rl"))
    k = F.greatest(F.floor(F.col("n") * frac), F.lit(1))
    r = r.where(F.col("n") >= min_stocks)
    win = r.where(F.col("rw") <= k).select("week_date", F.lit("winner").alias("leg"),
                                           F.col("rw").cast("int").alias("rank"), "stock_id")
    lose = r.where(F.col("rl") <= k).select("week_date", F.lit("loser").alias("leg"),
                                            F.col("rl").cast("int").alias("rank"), "stock_id")
    return win.unionByName(lose)


def fama_macbeth(clean: DataFrame, signal: str) -> DataFrame:
    """Weekly OLS of ret_clean(t) on the z-scored signal at the stock's previous row.

    Uses stocks live at t with both values; weeks with fewer than 2 rows or a
    constant regressor are absent. Output: week_date, n_stocks, slope, intercept.
    """
    z = cross_section_zscore(clean, signal, "_z")
    lagged = z.withColumn("_zl", F.lag("_z").over(_by_stock()))
    use = lagged.where((F.col("live") == 1) & F.col("ret_clean").isNotNull() & F.col("_zl").isNotNull())
    g = use.groupBy("week_date").agg(
        F.count(F.lit(1)).alias("n_stocks"), F.var_pop("_zl").alias("vx"),
        F.regr_slope("ret_clean", "_zl").alias("slope"),
        F.regr_intercept("ret_clean", "_zl").alias("intercept"))
    return g.where((F.col("n_stocks") >= 2) & (F.col("vx") > 0)).select(
        "week_date", "n_stocks", "slope", "intercept")


def spread_backtest(panel: DataFrame) -> DataFrame:
    """Weekly return of holding the tradable winners and selling the tradable losers of the week before.

    ``panel`` has clean returns, ``momentum``, ``live`` and ``delisted``. Only stocks
    listed in the formation week are ranked. Both legs are held over the
    panel's next week, so a stock delisted in it counts with its loss.
    """
    weeks = week_index(panel)
    legs = winners_losers(panel.where("live = 1 AND NOT delisted"))
    held = (legs.join(F.broadcast(weeks), "week_date").select("leg", "rank", "stock_id", (F.col("wi") + 1).alias("wi"))
            .join(F.broadcast(weeks), "wi"))
    rets = held.join(panel.select("stock_id", "week_date", "ret_clean"), ["stock_id", "week_date"], "left")
    week = rets.groupBy("week_date").agg(
        F.max("rank").cast("long").alias("k"), F.avg(F.when(F.col("leg") == "winner", F.col("ret_clean"))).alias("winners"),
        F.avg(F.when(F.col("leg") == "loser", F.col("ret_clean"))).alias("losers"))
    week = week.withColumn("spread", F.col("winners") - F.col("losers"))
    return week.withColumn("wealth", F.product(F.lit(1.0) + F.col("spread")).over(
        Window.orderBy("week_date").rowsBetween(Window.unboundedPreceding, 0)))


def annualised(df: DataFrame, keys: list[str], value: str, periods: int = 52) -> DataFrame:
    """n, periods*mean, sample sd*sqrt(periods) and their ratio (null if sd is 0 or n < 2)."""
    g = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("m"), F.stddev_samp(value).alias("s"))
    ann_vol = F.when(F.col("n") >= 2, F.col("s") * F.lit(periods ** 0.5))
    g = g.select(*keys, "n", (F.col("m") * periods).alias("ann_mean"), ann_vol.alias("ann_vol"))
    return g.withColumn("ratio", F.when(F.col("ann_vol") > 0, F.col("ann_mean") / F.col("ann_vol")))


def week_index(weeks: DataFrame) -> DataFrame:
    """Number the distinct panel weeks 1..T in order (the calendar is small and bounded)."""
    d = weeks.select("week_date").distinct()
    return d.select("week_date", F.row_number().over(Window.orderBy("week_date")).alias("wi"))


def _det3(a11, a12, a13, a21, a22, a23, a31, a32, a33) -> Column:
    return (a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31))


def pooled_residuals(members: DataFrame, clean: DataFrame, factors: DataFrame, weeks: DataFrame,
                     window: int = 52) -> DataFrame:
    """Residuals of one pooled OLS per (week, leg) of members' trailing returns on three factors.

    ``members``: week_date, leg, stock_id. Each member is paired with the
    ``window`` panel weeks before t by an equi-join on (stock, week number),
    so only members' rows are expanded. The normal equations are summed per
    (week, leg) and solved in closed form (centred 3x3 system, Cramer's rule).
    Legs with fewer than 4 rows or a singular system give no rows.
    """
    idx = week_index(weeks)
    m = members.join(F.broadcast(idx), "week_date").select(
        "week_date", "leg", "stock_id", "wi",
        F.explode(F.sequence(F.lit(1), F.lit(window))).alias("k"))
    m = m.select("week_date", "leg", "stock_id", (F.col("wi") - F.col("k")).alias("si"))
    r = (clean.where(F.col("ret_clean").isNotNull())
         .join(F.broadcast(idx.withColumnRenamed("week_date", "window_week").withColumnRenamed("wi", "si")),
               F.col("week_date") == F.col("window_week"))
         .select("stock_id", "si", "window_week", F.col("ret_clean").alias("y")))
    fx = factors.select(F.col("week_date").alias("window_week"), "mkt_rf", "smb", "hml")
    rows = (m.join(r, ["stock_id", "si"])
            .join(F.broadcast(fx), "window_week")
            .select("week_date", "leg", "stock_id", "window_week", "y",
                    F.col("mkt_rf").alias("x1"), F.col("smb").alias("x2"), F.col("hml").alias("x3")))
    xs = ["x1", "x2", "x3"]
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my")] + [F.avg(x).alias(f"m{x}") for x in xs]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(xs) for b in xs[i:]]
    aggs += [F.covar_pop(a, "y").alias(f"c_{a}_y") for a in xs]
    g = rows.groupBy("week_date", "leg").agg(*aggs)
    c = {(a, b): F.col(f"c_{a}_{b}") if f"{a}{b}" <= f"{b}{a}" else F.col(f"c_{b}_{a}")
         for a in xs for b in xs}
    s = [[c[(a, b)] for b in xs] for a in xs]
    v = [F.col(f"c_{a}_y") for a in xs]
    det = _det3(*s[0], *s[1], *s[2])
    b1 = _det3(v[0], s[0][1], s[0][2], v[1], s[1][1], s[1][2], v[2], s[2][1], s[2][2]) / det
    b2 = _det3(s[0][0], v[0], s[0][2], s[1][0], v[1], s[1][2], s[2][0], v[2], s[2][2]) / det
    b3 = _det3(s[0][0], s[0][1], v[0], s[1][0], s[1][1], v[1], s[2][0], s[2][1], v[2]) / det
    scale = s[0][0] * s[1][1] * s[2][2]
    ok = (F.col("n") >= 4) & (scale > 0) & (F.abs(det) > F.lit(1e-12) * scale)
    coef = g.where(ok).select(
        "week_date", "leg", b1.alias("b1"), b2.alias("b2"), b3.alias("b3"),
        "my", "mx1", "mx2", "mx3")
    coef = coef.withColumn("b0", F.col("my") - F.col("b1") * F.col("mx1") - F.col("b2") * F.col("mx2")
                           - F.col("b3") * F.col("mx3"))
    fit = F.col("b0") + F.col("b1") * F.col("x1") + F.col("b2") * F.col("x2") + F.col("b3") * F.col("x3")
    return rows.join(coef.select("week_date", "leg", "b0", "b1", "b2", "b3"), ["week_date", "leg"]).select(
        "week_date", "leg", "stock_id", "window_week", (F.col("y") - fit).alias("residual"))


def _pair_correlations(x: np.ndarray) -> tuple[float, int]:
    """Sum of the correlations of all pairs of rows over the columns both have, and the number of such pairs.

    Rows with the same missing columns are taken together. For two such sets
    with T common columns, z-scored there, the sum over pairs is the product of
    the sets' column sums over T - 1, so no pair is formed.
    """
    there = ~np.isnan(x)
    patterns, member = np.unique(there, axis=0, return_inverse=True)
    member = member.ravel()
    total, pairs = 0.0, 0

    def scores(group: int, common: np.ndarray) -> np.ndarray:
        part = x[member == group][:, common]
        part = part[np.ptp(part, axis=1) > 0]
        return (part - part.mean(1, keepdims=True)) / part.std(1, ddof=1, keepdims=True)

    for a in range(len(patterns)):
        for b in range(a, len(patterns)):
            common = patterns[a] & patterns[b]
            t = int(common.sum())
            if t < 2:
                continue
            za = scores(a, common)
            if a == b:
                total += ((za.sum(0) ** 2).sum() / (t - 1) - len(za)) / 2
                pairs += len(za) * (len(za) - 1) // 2
            else:
                zb = scores(b, common)
                total += float(za.sum(0) @ zb.sum(0)) / (t - 1)
                pairs += len(za) * len(zb)
    return total, pairs


def mean_pairwise_correlation(resid: DataFrame) -> DataFrame:
    """Mean Pearson correlation over pairs of members' residual series, per (week, leg).

    Each pair uses the window weeks that both have; pairs with a series that is
    constant there, or with fewer than two common weeks, are skipped. A leg is
    a tenth of one week's stocks over a bounded window, so it fits one task.
    """
    def leg_mean(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows.pivot(index="stock_id", columns="window_week", values="residual").to_numpy(float)
        total, pairs = _pair_correlations(x)
        return pd.DataFrame({"week_date": rows["week_date"].iloc[:1], "leg": rows["leg"].iloc[:1],
                             "n_members": [len(x)], "mean_corr": [total / pairs if pairs else None]})

    return (resid.select("week_date", "leg", "stock_id", "window_week", "residual").groupBy("week_date", "leg")
            .applyInPandas(leg_mean, "week_date date, leg string, n_members long, mean_corr double"))


def signed_power(x: Column, p: float) -> Column:
    """sign(x) * |x|^p."""
    return F.signum(x) * F.pow(F.abs(x), F.lit(float(p)))


def adjusted_momentum(mom: DataFrame, comom: DataFrame, lags: int = 3) -> DataFrame:
    """Momentum adjusted by lagged comomentum over the weeks where both exist.

    adjusted = sp(1 - m0, 1/2) M0 + sum_k sp(m0 - mk, (k+1)/2) Mk for k = 1..lags,
    with sp the signed power, m the comomentum and M the stock's momentum, both
    k common weeks back. Null when any term is null, and in weeks without
    comomentum, which keep their place in the panel.
    """
    common = comom.where(F.col("comom").isNotNull()).select("week_date", "comom")
    cw = Window.orderBy("week_date")
    cl = common.select("week_date", "comom", *[F.lag("comom", k).over(cw).alias(f"comom_lag{k}") for k in range(1, lags + 1)])
    base = mom.join(F.broadcast(cl.select("week_date")), "week_date", "left_semi")
    w = _by_stock()
    lagged = base.select("stock_id", "week_date", "momentum",
                         *[F.lag("momentum", k).over(w).alias(f"mom_lag{k}") for k in range(1, lags + 1)])
    j = lagged.join(F.broadcast(cl), "week_date")
    adj = signed_power(F.lit(1.0) - F.col("comom"), 0.5) * F.col("momentum")
    for k in range(1, lags + 1):
        adj = adj + signed_power(F.col("comom") - F.col(f"comom_lag{k}"), (k + 1) / 2.0) * F.col(f"mom_lag{k}")
    return mom.select("stock_id", "week_date", "live", "ret_clean").join(
        j.select("stock_id", "week_date", adj.alias("adjusted")), ["stock_id", "week_date"], "left")
