"""Quantiles: Hazen quantiles of sorted arrays and exact distributed order statistics.

The Hazen rule (Hyndman and Fan 1996, type 5) interpolates at the 1-based
position n*p + 0.5 clamped to [1, n]; Spark's ``percentile`` uses a different
rule, so the interpolation is written out here.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.frames import running_totals


def hazen_position(n: Column, p) -> Column:
    p = p if isinstance(p, Column) else F.lit(float(p))
    return F.least(F.greatest(n.cast("double") * p + F.lit(0.5), F.lit(1.0)), n.cast("double"))


def hazen_from_sorted(sorted_arr: Column, n: Column, p) -> Column:
    """Hazen p-quantile of an ascending array with n elements."""
    h = hazen_position(n, p)
    lo = F.floor(h).cast("int")
    frac = h - lo
    x_lo = F.element_at(sorted_arr, lo)
    x_hi = F.element_at(sorted_arr, F.least(lo + 1, n.cast("int")))
    return x_lo + frac * (x_hi - x_lo)


def hazen_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Order-statistic ranks (1-based) and weight used by the Hazen p-quantile of n values."""
    h = min(max(n * p + 0.5, 1.0), float(n))
    lo = math.floor(h)
    return lo, min(lo + 1, n), h - lo


def _counted(spans: dict[int, np.ndarray], buckets: int):
    """Per interval and bucket of it: how many values fall in, the smallest and the largest.

    ``spans`` lists the ends of the open intervals of each column, in order and without overlap.
    """
    def counted(batches):
        for batch in batches:
            for c, v in _inside(batch, spans):
                at = np.searchsorted(spans[c][:, 0], v, "right") - 1
                low, high = spans[c][at].T
                b = at * buckets + np.minimum((v - low) / (high - low) * buckets, buckets - 1).astype(np.int64)
                order = np.lexsort((v, b))
                b, v = b[order], v[order]
                first = np.flatnonzero(np.r_[True, b[1:] != b[:-1]])
                last = np.r_[first[1:], len(b)] - 1
                yield pd.DataFrame({"c": np.int32(c), "b": b[first], "n": last - first + 1, "low": v[first], "high": v[last]})

    return counted


def _inside(batch: pd.DataFrame, spans: dict[int, np.ndarray]):
    """The values of each column that lie in one of its open intervals."""
    columns, values = batch["c"].to_numpy(), batch["v"].to_numpy()
    for c, ends in spans.items():
        v = values[columns == c]
        at = np.searchsorted(ends[:, 0], v, "right") - 1
        v = v[(at >= 0) & (v <= ends[at, 1])]
        if len(v):
            yield c, v


def _listed(spans: dict[int, np.ndarray]):
    """The values inside the open intervals themselves."""
    def listed(batches):
        for batch in batches:
            for c, v in _inside(batch, spans):
                yield pd.DataFrame({"c": np.int32(c), "v": v})

    return listed


def order_statistics_of(df: DataFrame, wanted: dict, buckets: int = 1 << 16, few: int = 1 << 16) -> dict[str, tuple[int, dict[int, float]]]:
    """Exact k-th smallest values of several columns, for 1-based ranks or a function of n giving them.

    The first pass counts. Every further one cuts the intervals that hold wanted ranks
    into ``buckets`` parts altogether, and goes on with the parts that still hold
    some. Once these have at most ``few`` values between them, they are read and sorted. That
    takes three passes for up to some billion values, whatever the number of ranks, and
    neither a task nor the driver ever holds a column. Nulls and NaN do not count.
    Returns {column: (n, {rank: value})}.
    """
    cells = [F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(wanted)]
    base = df.select((F.explode(F.array(*cells)) if len(cells) > 1 else cells[0]).alias("e")).select("e.c", "e.v")
    base = base.where(F.col("v").isNotNull() & ~F.isnan("v"))
    ends = {r["c"]: r for r in base.groupBy("c").agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    names, out = list(wanted), {}
    # Open intervals: column, ends, values below, values inside, ranks wanted.
    ahead = []
    for i, (name, ranks) in enumerate(wanted.items()):
        n = int(ends[i]["n"]) if i in ends else 0
        out[name] = (n, {})
        want = sorted({int(r) for r in (ranks(n) if callable(ranks) else ranks) if 1 <= int(r) <= n})
        if want:
            ahead.append((i, float(ends[i]["lo"]), float(ends[i]["hi"]), 0, n, want))
    while True:
        for i, lo, hi, below, n, want in ahead:
            # The ends of an interval are values themselves.
            out[names[i]][1].update({r: lo if r == below + 1 else hi for r in want if lo == hi or r in (below + 1, below + n)})
        ahead = [(i, lo, hi, below, n, left) for i, lo, hi, below, n, want in ahead if (left := [r for r in want if r not in out[names[i]][1]])]
        if not ahead:
            return out
        spans = {c: np.array([a[1:3] for a in ahead if a[0] == c]) for c in {a[0] for a in ahead}}
        if sum(a[4] for a in ahead) <= few:
            rows = base.mapInPandas(_listed(spans), "c int, v double").collect()
            values = {c: np.sort([r["v"] for r in rows if r["c"] == c]) for c in spans}
            for i, lo, _, below, _, want in ahead:
                first = int(np.searchsorted(values[i], lo)) - below - 1
                out[names[i]][1].update({r: float(values[i][first + r]) for r in want})
            return out
        each = max(16, buckets // len(ahead))
        rows = (base.mapInPandas(_counted(spans, each), "c int, b long, n long, low double, high double").groupBy("c", "b")
                .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).orderBy("c", "b").collect())
        parts: dict[tuple, list] = {}
        for r in rows:
            parts.setdefault((r["c"], r["b"] // each), []).append(r)
        place: dict[int, int] = {}
        further = []
        for i, _, _, below, _, want in ahead:
            at = place[i] = place.get(i, -1) + 1
            for r in parts[i, at]:
                if inside := [k for k in want if below < k <= below + r["n"]]:
                    further.append((i, r["low"], r["high"], below, int(r["n"]), inside))
                below += int(r["n"])
        ahead = further


def order_statistics(df: DataFrame, col: str, ranks, buckets: int = 1 << 16, few: int = 1 << 16) -> tuple[int, dict[int, float]]:
    """(n, {rank: value}) of one column; see :func:`order_statistics_of`."""
    return order_statistics_of(df, {col: ranks}, buckets, few)[col]


def hazen_quantiles_of_column(df: DataFrame, col: str, probs) -> tuple[int, dict[float, float]]:
    """Exact Hazen quantiles of one (possibly huge) column, one value per probability."""
    return hazen_quantiles_of(df, [col], probs)[col]


def hazen_quantiles_of(df: DataFrame, cols: list[str], probs) -> dict[str, tuple[int, dict[float, float]]]:
    """The same for several columns, in as many passes as one takes."""
    def ranks(n: int) -> set[int]:
        return {r for p in probs for r in hazen_ranks(n, p)[:2]}

    out = {}
    for c, (n, at) in order_statistics_of(df, dict.fromkeys(cols, ranks)).items():
        plan = {p: hazen_ranks(n, p) for p in probs} if n else {}
        out[c] = n, {p: at[lo] + f * (at[hi] - at[lo]) for p, (lo, hi, f) in plan.items()} or dict.fromkeys(probs)
    return out


def weighted_quantiles(df: DataFrame, keys: list[str], value: str, weight: str, probs) -> DataFrame:
    """Per key and p, the smallest value up to which its rows hold at least the share p of its weight.

    Nothing is interpolated. Rows without a value or without a weight above zero do not
    count, and keys that have no others give no row. Whole-number weights are compared as exact
    numbers. Equal values are summed before any shuffle and the running sums spread
    over tasks, so a key may have any number of rows.
    Output: keys, p, n_rows, total_weight, value.
    """
    whole = isinstance(df.schema[weight].dataType, T.IntegralType)
    held = F.col(weight).cast("decimal(19,0)" if whole else "double")
    there = F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")) & (held > 0) & ~F.isnan(held.cast("double"))
    by = df.where(there).groupBy(*keys, F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(held).alias("_w"))
    run = running_totals(by, keys, "_value", ["_n", "_w"])

    def reached(p: float) -> Column:
        share = Fraction(str(p))
        if whole:
            return F.col("_w_to") * F.lit(share.denominator) >= F.col("_w_all") * F.lit(share.numerator)
        return F.col("_w_to") >= F.col("_w_all") * F.lit(float(p))

    # Rounded sums of fractional weights may stay just below the whole at the largest value.
    found = [F.struct(F.lit(float(p)).alias("p"), F.coalesce(F.min(F.when(reached(p), F.col("_value"))), F.max("_value")).alias("value"))
             for p in probs]
    rows = run.groupBy(*keys).agg(F.max("_n_all").alias("n_rows"), F.max("_w_all").alias("total_weight"), F.array(*found).alias("_q"))
    return rows.select(*keys, "n_rows", "total_weight", F.explode("_q").alias("_q")).select(
        *keys, "_q.p", "n_rows", "total_weight", "_q.value")


def hazen_sql(xs: str, n: str, p: str) -> str:
    """SQL text of the Hazen p-quantile of a sorted 1-based list ``xs`` of length ``n``."""
    h = f"least(greatest(({n}) * ({p}) + 0.5, 1.0), ({n}))"
    lo = f"CAST(floor({h}) AS INTEGER)"
    return (f"({xs}[{lo}] + ({h} - floor({h})) * "
            f"({xs}[least({lo} + 1, CAST({n} AS INTEGER))] - {xs}[{lo}]))")
