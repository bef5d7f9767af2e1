"""Value at Risk over trailing windows, and VaR backtests.

A trailing window is materialised once per forecast as a calendar-bounded
array of (pos, r) structs, where larger ``pos`` is newer. Every method reads
the same array: historical VaR sorts it once (native ``array_sort``) and reads
all levels from it, Gaussian and scenario VaR need its moments, and
age-weighted VaR sums weights in return order over batches of windows in NumPy.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dist import chi2_sf, norm_ppf_value
from marketlens.functions.quantile import hazen_from_sorted, hazen_quantiles_of_column

METHODS = ("historical", "gaussian", "age_weighted", "scenario")


def surface_levels(count: int = 100, first: float = 0.01, span: float = 0.98) -> list[float]:
    """Confidence grid c_k = first + k*span/(count-1), k = 0..count-1."""
    return [first + k * span / (count - 1) for k in range(count)]


def trailing_row_windows(series: DataFrame, keys: list[str], order: str, value: str,
                         n: int = 120) -> DataFrame:
    """For each row with n earlier rows of its key, the array of those n values.

    Output: keys, forecast_date, r (the value being forecast), win array<struct<pos, r>>.
    """
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(order)
    frame = w.rowsBetween(-n, -1)
    base = series.select(*keys, order, value, F.row_number().over(w).alias("pos"))
    win = base.select(*keys, F.col(order).alias("forecast_date"), F.col(value).alias("r"),
                      F.collect_list(F.struct(F.col("pos"), F.col(value).alias("r"))).over(frame).alias("win"))
    return win.where(F.size("win") == n)


def trailing_calendar_windows(series: DataFrame, order: str, value: str, months: int = 6,
                              start: str | None = None) -> DataFrame:
    """Windows of values dated in [d - months, d) for each date d of a single series.

    The series is one row per date (calendar-bounded), so an unpartitioned
    range frame is fine. Subtracting months clamps to month end. Each element
    keeps its row position, so age weights count observations, newest first.
    """
    frame = (f"OVER (ORDER BY {order} RANGE BETWEEN INTERVAL {int(months)} MONTHS PRECEDING "
             f"AND CURRENT ROW)")
    numbered = series.withColumn("_pos", F.row_number().over(Window.orderBy(order)))
    w = numbered.select(
        F.col(order).alias("forecast_date"), F.col(value).alias("r"),
        F.expr(f"collect_list(struct(_pos AS pos, {value} AS r, {order} AS d)) {frame}").alias("all"))
    w = w.select("forecast_date", "r",
                 F.expr("transform(filter(all, x -> x.d < forecast_date), x -> struct(x.pos AS pos, x.r AS r))").alias("win"))
    if start:
        w = w.where(F.col("forecast_date") >= F.to_date(F.lit(start)))
    return w


def _levels_frame(levels) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(float(c)).alias("confidence"), F.lit(1.0 - float(c)).alias("alpha"),
                 F.lit(norm_ppf_value(1.0 - float(c))).alias("z"), F.lit(k).alias("level"))
        for k, c in enumerate(levels)]))


def window_var(windows: DataFrame, keys: list[str], methods, levels,
               scenario_q: dict[float, float] | None = None, gbm: bool = False) -> DataFrame:
    """VaR per window, method and confidence level (positive for a loss).

    historical: minus the Hazen alpha-quantile; gaussian: -(mean + sd z_alpha)
    with the sample sd (0 for one value); scenario: -(mean + sd q_alpha) with
    q_alpha a quantile of standard normal draws, its moments rescaled by
    :func:`gbm_moments` with ``gbm``; age_weighted: see
    :func:`age_weighted_var`. Empty windows give no VaR rows.
    """
    xs = F.transform("win", lambda e: e["r"])
    n = F.size("win")
    mean = F.aggregate(xs, F.lit(0.0), lambda a, x: a + x) / n
    base = windows.where(n > 0).select(*keys, "forecast_date", "win", F.array_sort(xs).alias("xs"),
                                       n.alias("n"), mean.alias("mu"))
    ss = F.aggregate("xs", F.lit(0.0), lambda a, x: a + (x - F.col("mu")) * (x - F.col("mu")))
    base = base.withColumn("sd", F.when(F.col("n") > 1, F.sqrt(ss / (F.col("n") - 1))).otherwise(F.lit(0.0)))
    parts = []
    array_methods = [m for m in methods if m in ("historical", "gaussian", "scenario")]
    if array_methods:
        lv = base.select(*keys, "forecast_date", "xs", "n", "mu", "sd", _levels_frame(levels).alias("L"))
        q_col = None
        if "scenario" in array_methods:
            if scenario_q is None:
                raise ValueError("scenario VaR needs quantiles of the shock table")
            q_col = F.element_at(F.array(*[F.lit(float(scenario_q[1.0 - float(c)])) for c in levels]),
                                 F.col("L.level") + 1)
        for m in array_methods:
            if m == "historical":
                v = -hazen_from_sorted(F.col("xs"), F.col("n"), F.col("L.alpha"))
            elif m == "gaussian":
                v = -(F.col("mu") + F.col("sd") * F.col("L.z"))
            else:
                mu, sd = gbm_moments(F.col("mu"), F.col("sd")) if gbm else (F.col("mu"), F.col("sd"))
                v = -(mu + sd * q_col)
            parts.append(lv.select(*keys, "forecast_date", F.lit(m).alias("method"),
                                   F.col("L.level").alias("level"), F.col("L.confidence").alias("confidence"),
                                   v.alias("var")))
    if "age_weighted" in methods:
        parts.append(age_weighted_var(windows, keys, levels))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def age_weighted_var(windows: DataFrame, keys: list[str], levels, decay: float = 0.94) -> DataFrame:
    """Minus the smallest return whose normalised cumulative age weight reaches alpha.

    Weights are decay^age with the newest return at age 0. Every window is a
    bounded array already on its row, so this is a row-wise map: each Arrow
    batch of windows is stacked into a matrix, sorted along the rows, and all
    levels are answered from one cumulative-weight matrix. No shuffle, and
    no window is ever split into rows.
    """
    wk = [*keys, "forecast_date"]
    levels = [float(c) for c in levels]
    alphas = np.array([1.0 - c for c in levels])
    src = windows.where(F.size("win") > 0).select(
        *wk, F.transform("win", lambda e: e["r"]).alias("rs"),
        F.transform("win", lambda e: e["pos"].cast("double")).alias("ps"))
    key_fields = [f for f in src.schema.fields if f.name in wk]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            lens = pdf["rs"].map(len).to_numpy()
            parts = []
            for m in np.unique(lens):
                sub = pdf[lens == m]
                r = np.stack(sub["rs"].to_numpy()).astype(float)
                p = np.stack(sub["ps"].to_numpy()).astype(float)
                w = decay ** (p.max(axis=1, keepdims=True) - p)
                w = w / w.sum(axis=1, keepdims=True)
                order = np.argsort(r, axis=1, kind="stable")
                rs = np.take_along_axis(r, order, axis=1)
                cum = np.cumsum(np.take_along_axis(w, order, axis=1), axis=1)
                reach = cum[None, :, :] >= alphas[:, None, None]
                idx = np.where(reach.any(axis=2), reach.argmax(axis=2), m - 1)
                var = -np.take_along_axis(np.broadcast_to(rs, (len(alphas),) + rs.shape), idx[:, :, None], 2)[:, :, 0]
                for k, c in enumerate(levels):
                    part = sub[wk].copy()
                    part["level"] = k
                    part["confidence"] = c
                    part["var"] = var[k]
                    parts.append(part)
            yield pd.concat(parts, ignore_index=True)

    schema = T.StructType(key_fields + [T.StructField("level", T.IntegerType()),
                                        T.StructField("confidence", T.DoubleType()),
                                        T.StructField("var", T.DoubleType())])
    out = src.mapInPandas(run, schema)
    return out.select(*wk, F.lit("age_weighted").alias("method"), "level", "confidence", "var")


def _age_weighted(windows: np.ndarray, alphas: np.ndarray, decay: float) -> np.ndarray:
    """Per window, the smallest value whose share of the age weights, summed from below, reaches each alpha."""
    n = windows.shape[1]
    weights = decay ** np.arange(n - 1, -1, -1.0)
    order = np.argsort(windows, axis=1, kind="stable")
    values, reached = np.take_along_axis(windows, order, 1), np.cumsum((weights / weights.sum())[order], 1)
    out = np.empty((len(windows), len(alphas)))
    for k, alpha in enumerate(alphas):
        enough = reached >= alpha
        at = np.where(enough.any(1), enough.argmax(1), n - 1)
        out[:, k] = values[np.arange(len(values)), at]
    return out


def _window_quantiles(windows: np.ndarray, method: str, alphas: np.ndarray, z: np.ndarray | None, decay: float) -> np.ndarray:
    """The quantile that ``method`` gives each window (row) at each alpha; ``z`` holds the standard quantiles of its draws."""
    n = windows.shape[1]
    if method == "historical":
        rank = np.clip(n * alphas + 0.5, 1, n)
        low = np.floor(rank).astype(int)
        s = np.sort(windows, 1)
        below, above = s[:, low - 1], s[:, np.minimum(low + 1, n) - 1]
        return below + (rank - low) * (above - below)
    if method == "age_weighted":
        return _age_weighted(windows, alphas, decay)
    sd = windows.std(1, ddof=1) if n > 1 else np.zeros(len(windows))
    return windows.mean(1)[:, None] + sd[:, None] * z


def sliding_var(series: DataFrame, key: str, order: str, value: str, methods, levels,
                scenario_q: dict[float, float] | None = None, n: int = 120, decay: float = 0.94) -> DataFrame:
    """VaR of every key's next value from the ``n`` values before it, in one pass over each key's series.

    The windows are views that slide along the series in memory, so they are
    neither stored nor joined back: the value forecast comes along as ``r``.
    Output: key, forecast_date, r, method, level, confidence, var; the methods are those
    of :func:`window_var`.
    """
    levels = [float(c) for c in levels]
    alphas = np.array([1.0 - c for c in levels])
    z = {"gaussian": np.array([norm_ppf_value(a) for a in alphas])}
    if "scenario" in methods:
        z["scenario"] = np.array([scenario_q[1.0 - c] for c in levels])

    def slide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        x = rows[value].to_numpy(float)
        found = []
        if len(x) > n:
            windows = np.lib.stride_tricks.sliding_window_view(x, n)[:-1]
            for m in methods:
                quantile = _window_quantiles(windows, m, alphas, z.get(m), decay)
                found.append(pd.DataFrame({key: rows[key].iloc[0], "forecast_date": rows[order].to_numpy()[n:], "r": x[n:],
                                           "method": m, "vars": [*-quantile]}))
        return pd.concat(found) if found else pd.DataFrame(columns=[key, "forecast_date", "r", "method", "vars"])

    kinds = {f.name: f.dataType.simpleString() for f in series.schema.fields}
    out = series.select(key, order, value).groupBy(key).applyInPandas(
        slide, f"{key} {kinds[key]}, forecast_date {kinds[order]}, r double, method string, vars array<double>")
    confidence = F.element_at(F.array(*[F.lit(c) for c in levels]), F.col("level") + 1)
    return (out.select(key, "forecast_date", "r", "method", F.posexplode("vars").alias("level", "var"))
            .select(key, "forecast_date", "r", "method", "level", confidence.alias("confidence"), "var"))


def _months_before(days: np.ndarray, months: int) -> np.ndarray:
    """The same day of the month ``months`` earlier, or that month's last day where it is shorter."""
    month = days.astype("datetime64[M]")
    earlier = month - months
    length = (earlier + 1).astype("datetime64[D]") - earlier.astype("datetime64[D]")
    return earlier.astype("datetime64[D]") + np.minimum(days - month.astype("datetime64[D]"), length - 1)


def calendar_var(series: DataFrame, key: str, order: str, value: str, methods, levels, first: datetime.date,
                 last: datetime.date, months: int = 6, years: int = 4, decay: float = 0.94) -> DataFrame:
    """VaR of every key for every calendar day from ``first`` to ``last``, from the values of the ``months`` before it.

    The window of day d holds the values dated in [d - months, d); days with an empty one give
    no row. Each series is cut into spans of ``years`` that overlap by one window, so a
    long series spreads over tasks, and a span's days are worked out together.
    Dates are unique within a key; null and NaN values do not count. ``months`` may
    not exceed a span. Output: key, day, confidence, n (values in the window), one column
    per method, r (the value dated d, null if there is none).
    """
    if months > 12 * years:
        raise ValueError("a window must fit into one span")
    levels = [float(c) for c in levels]
    alphas = np.array([1.0 - c for c in levels])
    z = np.array([norm_ppf_value(a) for a in alphas])
    begin, end = np.datetime64(first, "D"), np.datetime64(last, "D")

    def spans(at: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        x, dates = rows[value].to_numpy(float), rows[order].to_numpy().astype("datetime64[D]")
        opening = np.datetime64(f"{int(at[1]) * years:04d}-01-01")
        days = np.arange(max(begin, opening), min(end + 1, np.datetime64(f"{(int(at[1]) + 1) * years:04d}-01-01")))
        low, high = np.searchsorted(dates, _months_before(days, months)), np.searchsorted(dates, days)
        some = high > low
        days, low, high = days[some], low[some], high[some]
        # Days without trade share the window of the next one.
        windows, at_day = np.unique(np.column_stack([low, high]), axis=0, return_inverse=True)
        lengths = windows[:, 1] - windows[:, 0]
        found = np.empty((len(methods), len(windows), len(levels)))
        for n in np.unique(lengths):
            chosen = lengths == n
            held = np.lib.stride_tricks.sliding_window_view(x, n)[windows[chosen, 0]]
            for i, m in enumerate(methods):
                found[i, chosen] = -_window_quantiles(held, m, alphas, z, decay)
        there = np.minimum(high, max(len(x) - 1, 0))
        now = np.where(dates[there] == days, x[there], np.nan)
        return pd.concat([pd.DataFrame({key: rows[key].iloc[0], "day": days.astype("datetime64[s]"), "confidence": c, "n": high - low,
                                        **{m: found[i, at_day.ravel(), k] for i, m in enumerate(methods)}, "r": now})
                          for k, c in enumerate(levels)])

    span = F.floor(F.year(order) / years).cast("int")
    follows = F.col(order) >= F.add_months(F.make_date((span + 1) * years, F.lit(1), F.lit(1)), -months)
    there = F.col(value).isNotNull() & ~F.isnan(value)
    cut = series.where(there).select(key, order, value, F.explode(
        F.when(follows, F.array(span, span + 1)).otherwise(F.array(span))).alias("_span"))
    kind = series.schema[key].dataType.simpleString()
    out = cut.groupBy(key, "_span").applyInPandas(spans, f"{key} {kind}, day date, confidence double, n long, "
                                                  + "".join(f"{m} double, " for m in methods) + "r double")
    return out.withColumn("r", F.nanvl("r", F.lit(None).cast("double")))


def restated_var(deliveries: DataFrame, n: int = 120, alpha: float = 0.05) -> DataFrame:
    """Each asset's historical VaR and return as known at the time, beside those by all deliveries.

    ``deliveries`` has asset_id, trade_date, adj_close and loaded_at. What was known on a date
    are the deliveries loaded before its midnight (UTC), the latest of a trading date
    replacing earlier ones and a latest null close taking the date out. The forecast of
    t uses the last ``n`` returns dated before t that were known on t; the return of t is that known the
    day after. Only the last delivery of a day matters, so an asset's task holds at most
    one row per trading date and loading day. A delivery without loading time was never known.
    Output: asset_id, forecast_date, known_return, known_var, final_return, final_var.
    """
    rank = np.clip(n * alpha + 0.5, 1, n)
    low = int(rank)

    def value_at_risk(logs: np.ndarray) -> float:
        """From n + 1 log closes; NaN if there are fewer."""
        if len(logs) <= n:
            return np.nan
        s = np.sort(np.diff(logs[-n - 1:]))
        return -(s[low - 1] + (rank - low) * (s[min(low, n - 1)] - s[low - 1]))

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("load_day", na_position="first", kind="stable")
        dates, place = np.unique(rows["trade_day"].to_numpy(), return_inverse=True)
        logs, loads = rows["log_close"].to_numpy(float), rows["load_day"].to_numpy(float)
        final, known = np.full(len(dates), np.nan), np.full(len(dates), np.nan)
        # Of several deliveries for a date the last one assigned, the latest, stays.
        for at, x in zip(place, logs):
            final[at] = x
        held = np.flatnonzero(~np.isnan(final))
        arrived, found = int(np.isnan(loads).sum()), []

        def arrive(before: float) -> None:
            nonlocal arrived
            while arrived < len(loads) and loads[arrived] < before:
                known[place[arrived]] = logs[arrived]
                arrived += 1

        for k in range(n + 1, len(held)):
            i = held[k]
            arrive(dates[i])
            earlier = known[:i]
            var = value_at_risk(earlier[~np.isnan(earlier)])
            arrive(dates[i] + 1)
            earlier = known[:i][~np.isnan(known[:i])]
            found.append((dates[i], known[i] - earlier[-1] if len(earlier) else np.nan, var,
                          final[i] - final[held[k - 1]], value_at_risk(final[held[k - n - 1:k]])))
        out = pd.DataFrame(found, columns=["day", "known_return", "known_var", "final_return", "final_var"])
        out.insert(0, "asset_id", rows["asset_id"].iloc[0])
        return out

    latest = F.struct("loaded_at", F.col("adj_close").isNotNull(), "adj_close")
    days = deliveries.where("trade_date IS NOT NULL").groupBy(
        "asset_id", F.unix_date("trade_date").alias("trade_day"), F.floor(F.unix_seconds("loaded_at") / 86400).alias("load_day")).agg(
        F.log(F.max_by("adj_close", latest)).alias("log_close"))
    out = days.groupBy("asset_id").applyInPandas(
        replay, f"asset_id {deliveries.schema['asset_id'].dataType.simpleString()}, day int, known_return double, known_var double, "
                "final_return double, final_var double")
    nothing = F.lit(None).cast("double")
    return out.select("asset_id", F.date_from_unix_date("day").alias("forecast_date"),
                      *[F.nanvl(c, nothing).alias(c) for c in ("known_return", "known_var", "final_return", "final_var")])


def scenario_quantiles(shocks: DataFrame, levels, col: str = "z") -> dict[float, float]:
    """Hazen alpha-quantiles of every draw in a shock table (exact, distributed)."""
    alphas = [1.0 - float(c) for c in levels]
    _, q = hazen_quantiles_of_column(shocks, col, alphas)
    return q


def gbm_moments(mu: Column, sd: Column, horizon: int = 120, year: int = 250) -> tuple[Column, Column]:
    """Drift less half the variance, and volatility, over ``horizon`` days of a ``year``."""
    t = horizon / year
    return (mu - sd * sd / 2.0) * t, sd * F.lit(t ** 0.5)


def _xlogy(x: Column, p: Column) -> Column:
    """x * ln(p) with 0 * ln 0 = 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x * F.log(p))


def kupiec_columns(days: Column, hits: Column, alpha: Column) -> tuple[Column, Column]:
    """Kupiec LR_uc in log space and its chi-square(1) p-value."""
    phat = hits / days
    l_alpha = _xlogy(hits, alpha) + _xlogy(days - hits, F.lit(1.0) - alpha)
    l_hat = _xlogy(hits, phat) + _xlogy(days - hits, F.lit(1.0) - phat)
    lr = F.lit(-2.0) * (l_alpha - l_hat)
    return lr, chi2_sf(lr, 1)


def christoffersen_columns(n00, n01, n10, n11) -> Column:
    """Christoffersen independence LR in log space; NULL unless both prior states occur."""
    n00, n01, n10, n11 = (F.col(c) if isinstance(c, str) else c for c in (n00, n01, n10, n11))
    pi01 = n01 / (n00 + n01)
    pi11 = n11 / (n10 + n11)
    pi = (n01 + n11) / (n00 + n01 + n10 + n11)
    l_pi = _xlogy(n00 + n10, F.lit(1.0) - pi) + _xlogy(n01 + n11, pi)
    l_2 = (_xlogy(n00, F.lit(1.0) - pi01) + _xlogy(n01, pi01)
           + _xlogy(n10, F.lit(1.0) - pi11) + _xlogy(n11, pi11))
    ok = ((n00 + n01) > 0) & ((n10 + n11) > 0)
    return F.when(ok, F.lit(-2.0) * (l_pi - l_2))


def hits_against(returns: DataFrame, forecasts: DataFrame, keys: list[str], order: str = "forecast_date") -> DataFrame:
    """Attach each day's VaR to its return: hit = r <= -VaR; a missing VaR is no hit."""
    return (returns.join(forecasts, keys + [order], "left")
            .withColumn("hit", F.coalesce(F.col("r") <= -F.col("var"), F.lit(False))))


def coverage_tests(hits: DataFrame, keys: list[str], order: str = "forecast_date") -> DataFrame:
    """Per key: days, hits, Kupiec and Christoffersen statistics (key must include confidence)."""
    w = Window.partitionBy(*keys).orderBy(order)
    h = hits.select(*keys, order, F.col("hit").cast("int").alias("h"),
                    F.lag(F.col("hit").cast("int")).over(w).alias("p"))
    agg = h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.sum("h").cast("long").alias("hits"),
        F.count_if((F.col("p") == 0) & (F.col("h") == 0)).alias("n00"),
        F.count_if((F.col("p") == 0) & (F.col("h") == 1)).alias("n01"),
        F.count_if((F.col("p") == 1) & (F.col("h") == 0)).alias("n10"),
        F.count_if((F.col("p") == 1) & (F.col("h") == 1)).alias("n11"))
    lr_uc, p_uc = kupiec_columns(F.col("days").cast("double"), F.col("hits").cast("double"),
                                 F.lit(1.0) - F.col("confidence"))
    lr_ind = christoffersen_columns(*(F.col(c).cast("double") for c in ("n00", "n01", "n10", "n11")))
    return (agg.withColumn("lr_uc", lr_uc).withColumn("p_uc", p_uc)
            .withColumn("lr_ind", lr_ind)
            .withColumn("lr_cc", F.col("lr_uc") + F.col("lr_ind"))
            .withColumn("p_cc", chi2_sf("lr_cc", 2)))


def coverage_summary(forecasts: DataFrame, keys: list[str], alpha: Column) -> DataFrame:
    """Per key: forecast days, hits (r <= -var), their rate, the mean VaR and the Kupiec test against ``alpha``."""
    agg = forecasts.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.count_if(F.col("r") <= -F.col("var")).alias("hits"),
                                       F.avg("var").alias("mean_var"))
    lr, p = kupiec_columns(F.col("days").cast("double"), F.col("hits").cast("double"), alpha)
    return agg.select(*keys, "days", "hits", (F.col("hits") / F.col("days")).alias("hit_rate"), "mean_var",
                      lr.alias("lr_uc"), p.alias("p_value"))
