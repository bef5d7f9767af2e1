"""Hard negatives for contrastive training: rows of another class that score almost as well as a positive.

Scores are inner products of whole numbers, so they are exact and ties are
real ties. Anchors and candidates meet in tiles, whose products are formed by
Strassen's recursion. Each tile keeps its own short heap per anchor (the best
positives) or per anchor and positive (the best negatives in the positive's
window), and heaps of different tiles merge into the final ones.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import stored

#: Anchors and candidates whose products one task forms, and how many anchors of them at a time.
ANCHORS, CANDIDATES, STEP = 8192, 2048, 512
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32
#: Below this, whole numbers and their sums are exact in double precision too.
EXACT = 1 << 53
ABSENT = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < EXACT:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit whole numbers with seven half-size products in place of eight, padded with zeros to even sides.

    Sums wrap around at 64 bits, which cancels out: a result that fits is exact.
    """
    (n, d), m = a.shape, b.shape[1]
    if min(n, d, m) <= LEAF:
        return _direct(a, b)
    a, b = np.pad(a, ((0, n % 2), (0, d % 2))), np.pad(b, ((0, d % 2), (0, m % 2)))
    i, j, k = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1, m2, m3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    m4, m5 = product(a22, b21 - b11), product(a11 + a12, b22)
    m6, m7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:n, :m]


def first_of_rows(scores: np.ndarray, k: int):
    """Row, column and value of the ``k`` largest entries of each row, the leftmost of equal ones first; uses up ``scores``."""
    every = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(1)
        best = scores[every, at]
        found = best > ABSENT
        if not found.any():
            return
        yield every[found], at[found], best[found]
        scores[every, at] = ABSENT


def _tiles(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Scores of some anchors with all candidates of the task, by smaller id first; an anchor's own row is left out."""
    rows = rows.sort_values("id")
    ids, labels, b = rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vec"]).T
    for at in range(0, len(anchors), STEP):
        some = anchors.iloc[at:at + STEP]
        scores = product(np.stack(some["vec"]), b)
        scores[some["id"].to_numpy()[:, None] == ids] = ABSENT
        yield some, scores, some["label"].to_numpy()[:, None] == labels, ids


def _positives(k: int):
    """The ``k`` best rows of the anchor's own label in a tile."""
    def positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype=np.int64)]
        if len(anchors) and len(rows):
            for some, scores, alike, ids in _tiles(anchors, rows):
                scores[~alike] = ABSENT
                out += [pd.DataFrame({"anchor_id": some["id"].to_numpy()[i], "positive_id": ids[j], "positive_score": s})
                        for i, j, s in first_of_rows(scores, k)]
        return pd.concat(out)

    return positives


def _negatives(k: int, low: int, high: int):
    """The ``k`` best rows of other labels in the window of each of an anchor's positives."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({n: [] for n in names}, dtype=np.int64)]
        if len(anchors) and len(rows):
            for some, scores, alike, ids in _tiles(anchors, rows):
                scores[alike] = ABSENT
                for place in range(max(map(len, some["positives"]))):
                    has = np.flatnonzero([len(p) > place for p in some["positives"]])
                    positive = [some["positives"].iloc[i][place] for i in has]
                    score = np.array([p["positive_score"] for p in positive], np.int64)
                    # Python's whole numbers have no upper end, so the window is exact for any score.
                    least = np.array([-(-low * int(s) // 100) for s in score])[:, None]
                    most = np.array([high * int(s) // 100 for s in score])[:, None]
                    own = scores[has]
                    own[(own < least) | (own > most)] = ABSENT
                    known = np.array([p["positive_id"] for p in positive], np.int64)
                    out += [pd.DataFrame(dict(zip(names, (some["id"].to_numpy()[has][i], known[i], score[i], ids[j], s))))
                            for i, j, s in first_of_rows(own, k)]
        return pd.concat(out)

    return negatives


def _meet(anchors: DataFrame, rows: DataFrame, parts: tuple[int, int], heaps, schema: str) -> DataFrame:
    """Every anchor meets every candidate with as many components, in tiles of bounded size."""
    def dealt(side: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        # Of the same type as the other side's number: whole numbers of 32 and 64 bits are sent to different tasks.
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(names[0])
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1])
        return side.select(F.size("vec").alias("size"), mine, every, *[F.col(c).alias(c) for c in side.columns])

    keys = ["size", "a", "c"]
    return (dealt(anchors, *parts, ("a", "c")).groupBy(*keys).cogroup(dealt(rows, *parts[::-1], ("c", "a")).groupBy(*keys))
            .applyInPandas(heaps, schema))


def _merged(heaps: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """One heap from those of all tiles; each task passes on its own first ``k`` only."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each row that satisfies ``anchors`` and each of its best positives, the best negatives that score nearly as high.

    Components are multiplied by ``scale`` and rounded down. A score is the inner
    product with the anchor; higher comes first, then the smaller id. Positives
    are the first other rows with the anchor's label. Negatives are the first rows
    with another label that score from ``low`` to ``high`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows without an id, a label or a vector, or with a component that is null or not
    finite, take no part, nor do rows whose squared length exceeds 63 bits. Rows
    that repeat an id count once: the one with the smallest label, then vector.
    Vectors of different lengths never meet. An empty table gives an empty result.
    """
    vec = F.col(vector_col).cast("array<double>")
    whole = F.transform("vec", lambda x: F.floor(x * scale))
    length = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x * float(scale) ** 2)
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vec.alias("vec"),
                            F.coalesce(anchors, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vec").isNotNull()
        & ~F.exists("vec", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (length < 2.0 ** 62.9))
    one = F.min(F.struct("label", whole.alias("vec"), "asks")).alias("row")
    rows = stored(usable.groupBy("id").agg(one).select("id", "row.*"), "scaled-vectors")
    asked, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    parts = max(1, ceil(asked.count() / ANCHORS)), max(1, ceil(rows.count() / CANDIDATES))

    best = _meet(asked, rows, parts, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _merged(best, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = stored(asked.join(windows, "id"), "anchors-with-positives")
    near = _meet(ready, rows, parts, _negatives(negatives, low, high),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _merged(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
