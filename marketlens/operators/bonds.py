"""Fixed-coupon bond pricing, yield, sensitivities and VaR over a table of bonds.

Coupons are annual, maturities whole years and a year has 360 days. Prices
use the closed-form annuity, so pricing stays a plain column expression;
root finding is a fixed number of bisection steps inside one ``aggregate``
per row. Scenario VaR exploits that every loss here is an increasing
function of the shock (price falls as the yield rises): the loss quantile is
read from two order statistics of the shock column, found once for all
bonds, instead of revaluing every bond under every draw.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dist import norm_cdf
from marketlens.functions.frames import compare_in_blocks
from marketlens.functions.quantile import hazen_ranks, order_statistics
from marketlens.session import materialize

YEAR_DAYS = 360.0
HORIZONS = [1] + list(range(10, 100, 10))
Z99 = 2.326
METHODS = ("full", "delta", "delta_gamma")


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def price(y, days=0, coupon="coupon_rate", face="face", maturity="maturity_years") -> Column:
    """Full price after ``days`` at annual yield ``y``: coupons due after days/360 plus face."""
    y, face_c, mat = _c(y), _c(face), _c(maturity).cast("double")
    tau = _c(days).cast("double") / YEAR_DAYS
    cpn = _c(coupon) * face_c
    v = F.lit(1.0) / (F.lit(1.0) + y)
    t0 = F.floor(tau) + F.lit(1.0)
    nrem = F.greatest(mat - t0 + F.lit(1.0), F.lit(0.0))
    ann = F.when(F.abs(y) < 1e-12, nrem).otherwise(
        F.pow(v, t0 - tau) * (F.lit(1.0) - F.pow(v, nrem)) / (F.lit(1.0) - v))
    return cpn * ann + face_c * F.pow(v, mat - tau)


def bisect_yield(target: Column, days=0, lo: float = 0.0, hi: float = 1.0, steps: int = 60,
                 **terms) -> Column:
    """Yield in [lo, hi] at which the price after ``days`` equals ``target``; null if not bracketed."""
    p_lo, p_hi = price(F.lit(lo), days, **terms), price(F.lit(hi), days, **terms)
    init = F.struct(F.lit(lo).alias("a"), F.lit(hi).alias("b"))

    def step(acc, _):
        mid = (acc["a"] + acc["b"]) / 2.0
        above = price(mid, days, **terms) > target
        return F.struct(F.when(above, mid).otherwise(acc["a"]).alias("a"),
                        F.when(above, acc["b"]).otherwise(mid).alias("b"))

    root = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: (acc["a"] + acc["b"]) / 2.0)
    ok = target.isNotNull() & (target <= p_lo) & (target >= p_hi)
    return F.when(ok, root)


def with_yield(bonds: DataFrame) -> DataFrame:
    """Bonds with their yield to maturity from the quoted price (null when none in [0, 1])."""
    return bonds.withColumn("yield", bisect_yield(F.col("price")))


def sensitivities(bonds: DataFrame) -> DataFrame:
    """Macaulay and modified duration, convexity, delta and gamma at each bond's yield."""
    y = F.col("yield")

    def add(acc, t):
        t = t.cast("double")
        cf = F.col("coupon_rate") * F.col("face") + F.when(t == F.col("maturity_years").cast("double"),
                                                            F.col("face")).otherwise(F.lit(0.0))
        disc = F.pow(F.lit(1.0) + y, -t)
        return F.struct((acc["d"] + t * cf * disc).alias("d"),
                        (acc["c"] + t * (t + 1.0) * cf * disc / ((F.lit(1.0) + y) * (F.lit(1.0) + y))).alias("c"))

    sums = F.aggregate(F.sequence(F.lit(1), F.col("maturity_years")),
                       F.struct(F.lit(0.0).alias("d"), F.lit(0.0).alias("c")), add)
    out = bonds.withColumn("_s", sums)
    mac = F.col("_s.d") / F.col("price")
    conv = F.col("_s.c") / F.col("price")
    return (out.withColumn("macaulay", mac).withColumn("modified", mac / (F.lit(1.0) + y))
            .withColumn("convexity", conv)
            .withColumn("delta", -F.col("price") * mac / (F.lit(1.0) + y))
            .withColumn("gamma", F.col("price") * conv).drop("_s"))


def priced_bonds(bonds: DataFrame) -> DataFrame:
    """Bonds with a price and a yield in [0, 1], with their sensitivities.

    The yields are checkpointed first: the root-finding expression is costly
    and the optimizer would otherwise evaluate it again in the filter and in
    every sensitivity that reads the yield.
    """
    return sensitivities(materialize(with_yield(bonds)).where(F.col("yield").isNotNull()))


def horizon_grid(df: DataFrame, horizons=HORIZONS) -> DataFrame:
    return df.withColumn("horizon_days", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))


def shift_var(priced: DataFrame, z: float = Z99, horizons=HORIZONS) -> DataFrame:
    """Exact, delta and delta-gamma loss for the yield shift z * sd * sqrt(h), with the ordering check."""
    g = horizon_grid(priced, horizons)
    dy = F.lit(z) * F.col("daily_yield_sd") * F.sqrt(F.col("horizon_days").cast("double"))
    g = g.withColumn("dy", dy)
    exact = F.col("price") - price(F.col("yield") + F.col("dy"), F.col("horizon_days"))
    delta_var = -F.col("delta") * F.col("dy")
    g = g.withColumn("exact", exact).withColumn("delta_var", delta_var)
    g = g.withColumn("dgamma_var", F.col("delta_var") - 0.5 * F.col("gamma") * F.col("dy") * F.col("dy"))
    return g.withColumn("ordered", (F.col("delta_var") > F.col("exact")) & (F.col("exact") > F.col("dgamma_var")))


def loss(method: str, z: Column) -> Column:
    """Loss of a priced bond row (with ``s`` = sd * sqrt(h)) under a standard shock z."""
    dy = F.col("s") * z
    if method == "full":
        return F.col("price") - price(F.col("yield") + dy, F.col("horizon_days"))
    if method == "delta":
        return -F.col("delta") * dy
    if method == "delta_gamma":
        return -F.col("delta") * dy - 0.5 * F.col("gamma") * dy * dy
    raise ValueError(f"unknown method {method}")


def _monotone(method: str, z_max: float) -> Column:
    """True where the method's loss increases over every shock up to ``z_max``."""
    if method == "delta_gamma":
        # -delta*s - gamma*s^2*z > 0 for z below -delta/(gamma*s).
        return (F.col("gamma") <= 0) | (F.lit(z_max) * F.col("gamma") * F.col("s") < -F.col("delta"))
    if method == "full":
        # Prices are defined and fall with the yield while 1 + y + s*z stays positive.
        return F.lit(1.0) + F.col("yield") - F.col("s") * F.lit(z_max) > 0
    return F.lit(True)


def shock_quantile_plan(shocks: DataFrame, confidence: float, col: str = "z") -> dict:
    """n, the two order statistics and weight of the Hazen quantile of every shock, and others that scenario risk needs.

    ``at`` has the values of all ranks in :func:`_turning_ranks`, found in the same search.
    """
    def wanted(n: int) -> set[int]:
        lo, hi, _ = hazen_ranks(n, confidence)
        edges, spans = _turning_ranks(n, lo)
        return {lo, hi, 1, n, *edges, *(r for span in spans for r in span)}

    n, at = order_statistics(shocks, col, wanted)
    lo, hi, frac = hazen_ranks(n, confidence)
    return {"n": n, "lo": lo, "hi": hi, "frac": frac, "z_lo": at[lo], "z_hi": at[hi], "z_min": at[1], "z_max": at[n], "at": at}


def tail_nodes(tail: DataFrame, low: float, high: float, nodes: int = 24) -> list[tuple[float, float]]:
    """Shocks and weights whose weighted losses add up to the mean loss over all draws in ``tail`` (column ``z``).

    A loss is a smooth function of the shock, so a short Chebyshev series on
    [low, high] gives it to the last digits. Its mean over the draws needs the
    means of the Chebyshev polynomials only, which one aggregate finds for all bonds.
    """
    if high <= low:
        return [(low, 1.0)]
    turn = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (2 * F.col("z") - (low + high)) / (high - low))))
    means = np.array([float(v) for v in tail.select(turn.alias("t")).agg(*[F.avg(F.cos(F.lit(k) * F.col("t"))) for k in range(nodes)]).first()])
    angles = np.pi * (np.arange(nodes) + 0.5) / nodes
    means[0] /= 2
    weights = 2 / nodes * np.cos(np.outer(angles, np.arange(nodes))) @ means
    return [(float((low + high + (high - low) * np.cos(a)) / 2), float(w)) for a, w in zip(angles, weights)]


def scenario_var_es(priced: DataFrame, shocks: DataFrame, confidence: float = 0.99, horizons=HORIZONS, methods=METHODS,
                    col: str = "z", shortfall: bool = True) -> DataFrame:
    """Per bond, horizon and method: Hazen VaR of losses over all shocks and the mean loss at or beyond it.

    Where the loss increases with the shock, VaR comes straight from two order
    statistics of the shocks, and the tail is the same set of draws for every
    bond. Its mean loss comes from a few weighted shocks (:func:`tail_nodes`), so bonds
    and draws never meet. Where the delta-gamma loss turns down within the
    shock range, the tail surrounds the turning point; see
    :func:`_parabola_var_es`. No table of shocks leaves the cluster.
    Output: bond_id, horizon_days, method, var and, with ``shortfall``, n_tail and es.
    """
    plan = shock_quantile_plan(shocks, confidence, col)
    g = materialize(horizon_grid(priced, horizons).withColumn(
        "s", F.col("daily_yield_sd") * F.sqrt(F.col("horizon_days").cast("double"))))
    columns = ["bond_id", "horizon_days", "method", "var", *(["n_tail", "es"] if shortfall else [])]
    first = plan["z_lo"] if plan["frac"] == 0 else plan["z_hi"]
    if shortfall:
        tail = materialize(shocks.where(F.col(col) >= F.lit(first)).select(F.col(col).cast("double").alias("z")))
        n_tail, nodes = tail.count(), tail_nodes(tail, first, plan["z_max"])
    parts = []
    for m in methods:
        mono = _monotone(m, max(abs(plan["z_max"]), abs(plan["z_min"])))
        f_lo, f_hi = loss(m, F.lit(plan["z_lo"])), loss(m, F.lit(plan["z_hi"]))
        easy = g.where(mono).withColumn("var", f_lo + F.lit(plan["frac"]) * (f_hi - f_lo)).withColumn("method", F.lit(m))
        if shortfall:
            mean = sum((F.lit(w) * loss(m, F.lit(z)) for z, w in nodes), F.lit(0.0))
            easy = easy.withColumn("n_tail", F.lit(n_tail).cast("long")).withColumn("es", mean)
        parts.append(easy.select(columns))
        hard = g.where(~mono)
        if m == "delta_gamma":
            parts.append(_parabola_var_es(hard, shocks, col, plan).select(columns))
        elif m == "full" and not hard.isEmpty():
            raise ValueError("a shock moves a yield below -100%; full revaluation is undefined")
    return reduce(DataFrame.unionByName, parts)


def decline_probability(priced: DataFrame, drop: float = 0.1, days: int = 30) -> DataFrame:
    """1 - Phi((y* - y) / (sd sqrt(days))), with y* in [0, 1] pricing the bond at (1 - drop) P on that day."""
    target = F.lit(1.0 - drop) * F.col("price")
    out = priced.withColumn("threshold_yield", bisect_yield(target, days))
    zz = (F.col("threshold_yield") - F.col("yield")) / (F.col("daily_yield_sd") * F.lit(float(days) ** 0.5))
    return out.withColumn("probability", F.lit(1.0) - norm_cdf(zz))


def barrier_breach_rate(priced: DataFrame, shocks: DataFrame, drop: float = 0.1, days: int = 30) -> DataFrame:
    """Share of yield paths on which the price reaches (1 - drop) of its quote on any day.

    Price falls as the yield rises, so a path breaches on day s exactly when
    its cumulative shock reaches the bond's day-s threshold (y*_s - y) / sd,
    with y*_s the yield pricing the bond at the barrier on that day (bisection
    on a wide bracket, once per bond). The running shock sums are computed by a
    window per path. Blocks of bonds meet blocks of paths, and each pair of
    blocks gives one count per bond.
    """
    w = Window.partitionBy("scenario_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    walks = materialize(shocks.where(F.col("step").between(1, days))
                        .select("scenario_id", "step", F.sum("z").over(w).alias("cz")).groupBy("scenario_id")
                        .agg(F.transform(F.array_sort(F.collect_list(F.struct("step", "cz"))), lambda e: e["cz"]).alias("walk")))
    book = priced.select("bond_id", "price", "yield", "daily_yield_sd", "coupon_rate", "face", "maturity_years")
    # A given number of partitions keeps Spark from joining small ones, which hold much work.
    limits = materialize(book.repartition(-(-book.count() // 4096) or 1, "bond_id").mapInPandas(_barriers(drop, days), "bond_id bigint, cuts array<double>"))
    # Large blocks keep the copies of rows few, small ones keep all tasks busy.
    blocks = [min(BARRIER_BLOCKS[1], max(BARRIER_BLOCKS[0], df.count() // 6)) for df in (limits, walks)]
    counted = compare_in_blocks(limits, walks, "bond_id", "scenario_id", _breaches, "bond_id bigint, paths bigint, breaches bigint", *blocks)
    out = counted.groupBy("bond_id").agg(F.sum("paths").alias("paths"), F.sum("breaches").alias("breaches"))
    return out.select("bond_id", "paths", "breaches", (F.col("breaches") / F.col("paths")).alias("rate"))


#: Least and most bonds, or yield paths, that a task compares at once.
BARRIER_BLOCKS = (2048, 65536)


def _barriers(drop: float, days: int):
    """Each bond's cumulative shock, per day, from which on its price is at or below the barrier."""
    lo, hi = -0.9, 5.0

    def cuts(bonds: pd.DataFrame) -> np.ndarray:
        price_, y, sd, rate, face, years = (bonds[c].to_numpy(float)[:, None] for c in
                                            ("price", "yield", "daily_yield_sd", "coupon_rate", "face", "maturity_years"))
        target = (1.0 - drop) * price_
        tau = np.broadcast_to(np.arange(1, days + 1, dtype=float)[None, :] / YEAR_DAYS, (len(bonds), days))

        def value(x):
            return _price_np(x, tau, rate * face, face, years)

        a, b = np.full(tau.shape, lo), np.full(tau.shape, hi)
        for _ in range(60):
            mid = (a + b) / 2.0
            above = value(mid) > target
            a, b = np.where(above, mid, a), np.where(above, b, mid)
        cut = ((a + b) / 2.0 - y) / sd
        return np.where(target > value(np.full(tau.shape, lo)), -np.inf, np.where(target < value(np.full(tau.shape, hi)), np.inf, cut))

    def found(batches):
        for bonds in batches:
            for at in range(0, len(bonds), 1024):
                some = bonds.iloc[at:at + 1024]
                yield pd.DataFrame({"bond_id": some["bond_id"], "cuts": list(cuts(some))})

    return found


def _breaches(bonds: pd.DataFrame, paths: pd.DataFrame) -> pd.DataFrame:
    """Number of a block's paths that breach each bond's barrier.

    A path whose peak reaches a bond's highest threshold breaches for certain, and one that stays
    below the lowest never does. Only the few peaks in between are compared day by day.
    """
    walk, cuts = np.stack(paths["walk"].to_numpy()), np.stack(bonds["cuts"].to_numpy())
    peak = walk.max(1)
    order = np.argsort(peak)
    walk, peak = walk[order], peak[order]
    start, end = np.searchsorted(peak, cuts.min(1)), np.searchsorted(peak, cuts.max(1))
    hits = len(walk) - end
    for i in np.flatnonzero(start < end):
        hits[i] += np.count_nonzero((walk[start[i]:end[i]] >= cuts[i]).any(1))
    return pd.DataFrame({"bond_id": bonds["bond_id"], "paths": len(walk), "breaches": hits})


def _price_np(y, tau, cpn, face, mat):
    """NumPy twin of :func:`price` for vectorised work inside tasks."""
    v = 1.0 / (1.0 + y)
    t0 = np.floor(tau) + 1.0
    nrem = np.maximum(mat - t0 + 1.0, 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        ann = np.where(np.abs(y) < 1e-12, nrem, v ** (t0 - tau) * (1.0 - v ** nrem) / (1.0 - v))
    return cpn * ann + face * v ** (mat - tau)


#: Ranges of shocks that turning points are sorted into, and bonds of one range handled in a task.
TURNING_RANGES, TURNING_ROWS = 50, 100_000


def _turning_ranks(n: int, lo: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Ranks that part n shocks into ranges, and the ranks that each range reaches with a tail on either side."""
    edges, k = [round(j * n / TURNING_RANGES) for j in range(TURNING_RANGES + 1)], n - lo + 1
    return [max(e, 1) for e in edges], [(max(1, a - k - 2), min(n, b + k + 2)) for a, b in zip(edges, edges[1:])]


def _first(holds, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each row the first position from ``low`` on where ``holds(positions)`` is true, or ``high``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # Rows that are done ask again for a valid position, whose answer is not used.
        found = holds(np.where(open_, middle, 0))
        low, high = np.where(open_ & ~found, middle + 1, low), np.where(open_ & found, middle, high)
    return low


def _parabola_tails(z: np.ndarray, a: np.ndarray, b: np.ndarray, k_lo: int, k_hi: int, frac: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """VaR between the ``k_lo``-th and ``k_hi``-th highest loss a*z - b*z^2 over sorted draws, and the number and mean of losses from it on.

    The highest losses belong to consecutive draws around the turning point. Their ends are found by
    bisection and their mean from running sums, so a row's work hardly grows with the number of draws.
    """
    def value(at: np.ndarray) -> np.ndarray:
        return a * z[at] - b * z[at] * z[at]

    turn, none = a / (2 * b), np.zeros(len(a), np.int64)

    def highest(k: int) -> np.ndarray:
        start = _first(lambda at: turn - z[at] <= z[np.minimum(at + k, len(z) - 1)] - turn, none, none + len(z) - k)
        return np.minimum(value(start), value(start + k - 1))

    x_lo = highest(k_lo)
    var = x_lo + frac * (highest(k_hi) - x_lo)
    peak = np.searchsorted(z, turn)
    start = _first(lambda at: value(at) >= var, none, peak)
    end = _first(lambda at: value(at) < var, peak, none + len(z))
    centre = z[len(z) // 2]
    u = z - centre
    count = end - start
    one, two = ((total[end] - total[start]) / count for total in (np.r_[0, np.cumsum(u)], np.r_[0, np.cumsum(u * u)]))
    return var, count, a * centre - b * centre * centre + (a - 2 * b * centre) * one - b * two


def _parabola_var_es(hard: DataFrame, shocks: DataFrame, col: str, plan: dict) -> DataFrame:
    """Delta-gamma VaR and ES where the loss a*z - b*z^2 turns down inside the shock range.

    The loss falls with the distance from the turning point a / (2b), so the
    largest losses belong to the draws nearest to it. Rows are sorted into
    ranges of the shocks by their turning point, and each range gets the draws
    that can be in the tail of any of its rows: its own and as many on either
    side as the tail is long. That is a few hundredths of all draws.
    """
    n, at = plan["n"], plan["at"]
    edges, spans = _turning_ranks(n, plan["lo"])
    inner = [at[e] for e in edges[1:-1]]
    rows = hard.select("bond_id", "horizon_days", (-F.col("delta") * F.col("s")).alias("a"),
                       (0.5 * F.col("gamma") * F.col("s") ** 2).alias("b"))
    turn = F.col("a") / (2 * F.col("b"))
    rows = materialize(rows.withColumn("part", sum((F.when(turn > F.lit(v), 1).otherwise(0) for v in inner), F.lit(0))))
    crowd = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / TURNING_ROWS).cast("int").alias("shares"))
    spark = hard.sparkSession
    table = F.broadcast(spark.createDataFrame([(j, float(at[lo]), float(at[hi])) for j, (lo, hi) in enumerate(spans)],
                                              "part int, low double, high double").join(crowd, "part"))
    draws = (shocks.select(F.col(col).cast("double").alias("z")).join(table, F.col("z").between(F.col("low"), F.col("high")))
             .select("z", "part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))
    rows = rows.join(F.broadcast(crowd), "part").withColumn("share", F.pmod(F.xxhash64("bond_id"), F.col("shares")).cast("int"))
    frac, top, next_ = plan["frac"], n - plan["lo"], n - plan["hi"]

    def tails(bonds: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(bonds):
            return pd.DataFrame({c: [] for c in ("bond_id", "horizon_days", "method", "var", "n_tail", "es")})
        var, count, mean = _parabola_tails(np.sort(near["z"].to_numpy(float)), bonds["a"].to_numpy(float), bonds["b"].to_numpy(float),
                                           top + 1, next_ + 1, frac)
        return pd.DataFrame({"bond_id": bonds["bond_id"], "horizon_days": bonds["horizon_days"], "method": "delta_gamma",
                             "var": var, "n_tail": count, "es": mean})

    return rows.groupBy("part", "share").cogroup(draws.groupBy("part", "share")).applyInPandas(
        tails, "bond_id bigint, horizon_days int, method string, var double, n_tail bigint, es double")
