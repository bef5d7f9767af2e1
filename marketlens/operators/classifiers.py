"""Classifiers fitted from aggregated statistics and scored as column expressions.

Fitting reduces the training table to model-sized results (class counts,
means, p x p scatter matrices) with Spark aggregates; only those are brought
to the driver, inverted with NumPy, and turned back into a scoring
expression. Scoring therefore runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def standardize(df: DataFrame, cols: list[str], ref: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population sd per column, moments from ``ref`` (default ``df``); sd 0 gives 0."""
    ref = df if ref is None else ref
    st = ref.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        z = F.lit(0.0) if (s is None or s == 0) else (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), z).cast("double"))
    return out


def minmax(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min) per column over non-null values; 0 when max = min."""
    st = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = df
    for c in cols:
        lo, hi = st[f"lo_{c}"], st[f"hi_{c}"]
        z = F.lit(0.0) if (lo is None or hi == lo) else (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), z).cast("double"))
    return out


def _class_stats(df: DataFrame, cols: list[str], label: str):
    """Per class: count, means and centred scatter matrix (two passes, all aggregates)."""
    means = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m_{c}") for c in cols])
    j = df.join(F.broadcast(means), label)
    d = {c: F.col(c) - F.col(f"_m_{c}") for c in cols}
    sc = j.groupBy(label).agg(*[F.sum(d[a] * d[b]).alias(f"_s_{i}_{k}")
                                for i, a in enumerate(cols) for k, b in enumerate(cols) if k >= i])
    rows = {r[label]: r for r in means.collect()}
    srows = {r[label]: r for r in sc.collect()}
    p = len(cols)
    out = {}
    for c, r in rows.items():
        s = np.zeros((p, p))
        for i in range(p):
            for k in range(i, p):
                s[i, k] = s[k, i] = srows[c][f"_s_{i}_{k}"]
        out[c] = (int(r["_n"]), np.array([r[f"_m_{x}"] for x in cols], dtype=float), s)
    return out


def _quad(cols: list[str], a: np.ndarray, mu: np.ndarray) -> Column:
    d = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, mu)]
    acc = F.lit(0.0)
    for i in range(len(cols)):
        for k in range(len(cols)):
            if a[i, k] != 0.0:
                acc = acc + F.lit(float(a[i, k])) * d[i] * d[k]
    return acc


def _lin(cols: list[str], w: np.ndarray, b: float) -> Column:
    acc = F.lit(float(b))
    for c, x in zip(cols, w):
        acc = acc + F.lit(float(x)) * F.col(c)
    return acc


@dataclass
class QuadraticScorer:
    """Log-odds of class 1 as a constant, a linear part, and quadratic forms around centres."""

    features: list[str]
    bias: float
    linear: np.ndarray
    centres: list[np.ndarray]
    forms: list[np.ndarray]

    def score(self) -> Column:
        log_odds = _lin(self.features, self.linear, self.bias)
        for centre, form in zip(self.centres, self.forms):
            log_odds = log_odds + _quad(self.features, form, centre)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))

    def transform(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        return df.withColumn("score", self.score()).withColumn(
            "prediction", (F.col("score") > threshold).cast("int"))


def fit_lda(df: DataFrame, cols: list[str], label: str) -> QuadraticScorer:
    """Gaussian classes with one pooled covariance (scatter / (n - classes)) and empirical priors."""
    st = _class_stats(df, cols, label)
    n = sum(v[0] for v in st.values())
    cov = sum(v[2] for v in st.values()) / (n - len(st))
    inv = np.linalg.pinv(cov)
    (n0, m0, _), (n1, m1, _) = st[0], st[1]
    w = inv @ (m1 - m0)
    b = -0.5 * m1 @ inv @ m1 + 0.5 * m0 @ inv @ m0 + np.log(n1 / n) - np.log(n0 / n)
    return QuadraticScorer(cols, float(b), w, [], [])


def fit_qda(df: DataFrame, cols: list[str], label: str) -> QuadraticScorer:
    """Gaussian classes, each with its own covariance (scatter / (n_c - 1)), log-determinants included."""
    st = _class_stats(df, cols, label)
    n = sum(v[0] for v in st.values())
    parts = {}
    for c in (0, 1):
        nc, mu, s = st[c]
        cov = s / (nc - 1)
        sign, logdet = np.linalg.slogdet(cov)
        parts[c] = (-0.5 * logdet + np.log(nc / n), np.linalg.pinv(cov), mu)
    return QuadraticScorer(cols, float(parts[1][0] - parts[0][0]), np.zeros(len(cols)), [parts[1][2], parts[0][2]],
                           [-0.5 * parts[1][1], 0.5 * parts[0][1]])


def fit_gaussian_nb(df: DataFrame, cols: list[str], label: str, var_smoothing: float = 1e-9) -> QuadraticScorer:
    """Independent Gaussian features per class; variances get var_smoothing x the largest feature variance."""
    g = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"m_{c}") for c in cols],
                              *[F.var_pop(c).alias(f"v_{c}") for c in cols]).collect()
    allv = df.agg(*[F.var_pop(c).alias(c) for c in cols]).first()
    eps = var_smoothing * max(float(allv[c]) for c in cols)
    rows = {r[label]: r for r in g}
    n = sum(r["_n"] for r in g)

    mean = {c: np.array([r[f"m_{x}"] for x in cols], float) for c, r in rows.items()}
    var = {c: np.array([r[f"v_{x}"] for x in cols], float) + eps for c, r in rows.items()}
    constant = {c: np.log(r["_n"] / n) - 0.5 * np.log(2 * np.pi * var[c]).sum() for c, r in rows.items()}
    return QuadraticScorer(cols, float(constant[1] - constant[0]), np.zeros(len(cols)), [mean[1], mean[0]],
                           [np.diag(-0.5 / var[1]), np.diag(0.5 / var[0])])


#: Test rows that a task compares at once.
SOME_ROWS = 128


def _nearest_rows(kmax: int):
    """The ``kmax`` nearest training rows of a block for each test row of a block, no farther than its bound."""
    def nearest(test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        ids, labels, x = train["t_id"].to_numpy(), train["t_y"].to_numpy(), np.stack(train["x"].to_numpy())
        points, bounds, sizes, out = np.stack(test["x"].to_numpy()), test["bound"].to_numpy(float), (x * x).sum(1), []
        for at in range(0, len(points), SOME_ROWS):
            some, bound = points[at:at + SOME_ROWS], bounds[at:at + SOME_ROWS]
            own = (some * some).sum(1)
            # Matrix products find the candidates, with room for their rounding; only those are measured exactly.
            rough = own[:, None] + sizes - 2 * (some @ x.T)
            room, limit = 1e-12 * (own.max() + sizes.max()), bound * bound
            if len(x) > kmax and np.isinf(bound).any():
                limit = np.minimum(limit, np.partition(rough, kmax - 1, axis=1)[:, kmax - 1] + room)
            i, j = np.nonzero(rough <= (limit * (1 + 1e-12) + room)[:, None])
            d = np.zeros(len(i))
            for c in range(x.shape[1]):
                d += (some[i, c] - x[j, c]) ** 2
            d = np.sqrt(d)
            order = np.lexsort((ids[j], d, i))
            i, j, d = i[order], j[order], d[order]
            kept = np.arange(len(i)) - np.searchsorted(i, i) < kmax
            out.append(pd.DataFrame({"id": test["id"].to_numpy()[at + i[kept]], "d": d[kept], "t_id": ids[j[kept]], "t_y": labels[j[kept]]}))
        return pd.concat(out, ignore_index=True)

    return nearest


def _in_cells(test: DataFrame, train: DataFrame, kmax: int, block: int, cells: int, schema: str) -> DataFrame:
    """Each test row's nearest training rows of the cell that it names; large cells are shared among tasks."""
    def crowd(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    sizes = F.broadcast(crowd(test, "_tests").join(crowd(train, "_trains"), "cell"))

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        shared = df.join(sizes, "cell").withColumn(own + "_at", F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        # A given number of partitions keeps Spark from joining small ones, which hold much work.
        return (shared.withColumn(other + "_at", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop(own, other)
                .repartition(3 * cells, "cell", "_tests_at", "_trains_at").groupBy("cell", "_tests_at", "_trains_at"))

    nearest = _nearest_rows(kmax)

    def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return nearest(a, b) if len(a) and len(b) else pd.DataFrame({"id": [], "d": [], "t_id": [], "t_y": []})

    return dealt(test, "id", "_tests", "_trains").cogroup(dealt(train, "t_id", "_trains", "_tests")).applyInPandas(both, schema)


def _closest_pivot(pivots: np.ndarray):
    """The cell of a row: the number of the pivot nearest to it."""
    @F.pandas_udf("int")
    def cell(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype="int32")
        x, sizes = np.stack(rows.to_numpy()), (pivots * pivots).sum(1)
        return pd.Series(np.concatenate([(sizes - 2 * (x[at:at + 1024] @ pivots.T)).argmin(1) for at in range(0, len(x), 1024)]).astype("int32"))

    return cell


def _cells_within(pivots: np.ndarray, numbers: np.ndarray, lows: np.ndarray, highs: np.ndarray):
    """The other cells that may hold a row within the bound.

    A cell's rows lie within its box, and nearer to its pivot than to that of the point's own cell.
    """
    @F.pandas_udf("array<int>")
    def reached(rows: pd.Series, own: pd.Series, bounds: pd.Series) -> pd.Series:
        out = []
        for point, mine, bound in zip(rows, own, bounds):
            box = np.maximum(np.maximum(lows - point, point - highs), 0.0)
            to_pivots = ((pivots - point) ** 2).sum(1)
            apart = np.sqrt(((pivots - pivots[mine]) ** 2).sum(1))
            border = (to_pivots - to_pivots[mine])[numbers] / (2 * np.where(apart > 0, apart, np.inf))[numbers]
            least = np.maximum(np.sqrt((box * box).sum(1)), border)
            out.append(numbers[(least <= bound + 1e-9 * (1 + bound)) & (numbers != mine)])
        return pd.Series(out, dtype=object)

    return reached


def knn_scores(train: DataFrame, test: DataFrame, cols: list[str], label: str, id_col: str,
               ks=(1, 3, 5, 7, 9), block: int = 8192) -> DataFrame:
    """Share of class 1 among the k nearest training rows (Euclidean; ties by smaller id).

    Training rows are dealt into cells of about ``block`` rows, each around one
    of them. A test row first searches its own cell. The distance of its
    max(ks)-th nearest row there bounds the search, so that it goes on only to
    cells that can hold a nearer one. The result is exact. No task holds more than about ``block``
    rows of each table, and only nearest rows are shuffled to be ranked.
    """
    kmax = max(ks)
    x = F.array(*[F.col(c).cast("double") for c in cols]).alias("x")
    kind, train_kind = (df.schema[id_col].dataType.simpleString() for df in (test, train))
    schema = f"id {kind}, d double, t_id {train_kind}, t_y int"
    rows = test.select(F.col(id_col).alias("id"), x)
    known = train.select(F.col(id_col).alias("t_id"), F.col(label).cast("int").alias("t_y"), x)
    cells = -(-known.count() // block) or 1
    w = Window.partitionBy("id").orderBy("d", "t_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("r", F.row_number().over(w)).where(F.col("r") <= kmax)

    if cells == 1:
        near = _in_cells(rows.withColumn("cell", F.lit(0)).withColumn("bound", F.lit(float("inf"))), known.withColumn("cell", F.lit(0)),
                         kmax, block, 1, schema)
    else:
        pivots = np.unique([r["x"] for r in known.orderBy(F.xxhash64("t_id"), "t_id").limit(cells).collect()], axis=0)
        cell = _closest_pivot(pivots)
        rows, known = (materialize(df.withColumn("cell", cell("x"))) for df in (rows, known))
        ends = known.groupBy("cell").agg(*[f(F.col("x")[i]) for f in (F.min, F.max) for i in range(len(cols))]).collect()
        edges = np.array([r[1:] for r in ends], float)
        reached = _cells_within(pivots, np.array([r["cell"] for r in ends]), edges[:, :len(cols)], edges[:, len(cols):])
        first = materialize(ranked(_in_cells(rows.withColumn("bound", F.lit(float("inf"))), known, kmax, block, cells, schema)).drop("r"))
        bounds = first.groupBy("id").agg(F.when(F.count(F.lit(1)) >= kmax, F.max("d")).otherwise(float("inf")).alias("bound"))
        # Rows whose cell lost its members to rounding have no bound yet.
        far = rows.join(bounds, "id", "left").fillna(float("inf"), ["bound"])
        far = materialize(far.withColumn("cell", F.explode(reached("x", "cell", "bound"))))
        near = first.unionByName(_in_cells(far, known, kmax, block, cells, schema))
    near = ranked(near).withColumnRenamed("id", id_col)
    kk = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
    per = near.select(id_col, "r", "t_y", kk).where(F.col("r") <= F.col("k"))
    g = per.groupBy(id_col, "k").agg((F.sum("t_y") / F.col("k")).alias("score"))
    return g.select(id_col, F.col("k").cast("int").alias("k"), "score",
                    (F.col("score") > 0.5).cast("int").alias("prediction"))


@dataclass
class KnnModel:
    """The training rows, which are all that a vote of the ``k`` nearest needs."""

    train: DataFrame
    features: list[str]
    label: str
    k: int
    id_col: str = "patient_id"

    def transform(self, df: DataFrame) -> DataFrame:
        s = knn_scores(self.train, df, self.features, self.label, self.id_col, (self.k,)).drop("k")
        return df.join(s, self.id_col)
