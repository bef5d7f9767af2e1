"""Linear and rank correlation of all pairs of numeric columns, each pair over the rows that have both."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.frames import running_totals
from marketlens.session import materialize


def _pairwise(rows: DataFrame, cells: dict[tuple[int, int], tuple[Column, Column]], name: str) -> DataFrame:
    """One row per pair (a, b): how many rows have both values, and their correlation, null where one never varies."""
    sums, found = [], []
    for (i, j), (x, y) in cells.items():
        both, at = x.isNotNull() & y.isNotNull(), f"{i}_{j}"
        sums += [F.count_if(both).alias(f"n_{at}"), F.covar_pop(x, y).alias(f"c_{at}"),
                 F.stddev_pop(F.when(both, x)).alias(f"x_{at}"), F.stddev_pop(F.when(both, y)).alias(f"y_{at}")]
        varies = (F.col(f"x_{at}") > 0) & (F.col(f"y_{at}") > 0)
        r = F.when(varies, F.col(f"c_{at}") / F.col(f"x_{at}") / F.col(f"y_{at}"))
        found.append(F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(f"n_{at}").alias("n_rows"),
                              F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias(name)))
    return rows.agg(*sums).select(F.explode(F.array(*found)).alias("e")).select("e.*")


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson and Spearman correlation of every pair of ``columns``; equal values share their mean rank.

    Null, NaN and infinite values are missing. A value's rank depends on which rows a pair
    has, so every distinct value of a column carries one count per other column, and
    running sums of these give its rank in all pairs at once. Rows meet their ranks by value.
    Output: column_a, column_b (in the order of ``columns``), n_rows, pearson, spearman.
    """
    k = range(len(columns))
    values = [F.col(c).cast("double") for c in columns]
    rows = materialize(df.select(F.monotonically_increasing_id().alias("row"),
                                 *[F.when(F.abs(v) < float("inf"), v).alias(f"v{i}") for i, v in enumerate(values)]))
    pairs = list(combinations(k, 2))
    pearson = _pairwise(rows, {(i, j): (F.col(f"v{i}"), F.col(f"v{j}")) for i, j in pairs}, "pearson")

    cells = rows.select("row", *[F.col(f"v{i}").isNotNull().cast("long").alias(f"n{i}") for i in k],
                        F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(f"v{i}").alias("v")) for i in k])).alias("e"))
    cells = cells.select("row", "e.*", *[f"n{i}" for i in k]).where("v IS NOT NULL")
    counts = [f"n{i}" for i in k]
    run = running_totals(cells.groupBy("c", "v").agg(*[F.sum(n).alias(n) for n in counts]), ["c"], "v", counts)
    ranks = run.select("c", "v", F.array(*[F.col(f"{n}_to") - (F.col(n) - 1) / 2.0 for n in counts]).alias("ranks"))
    ranked = cells.select("row", "c", "v").join(ranks, ["c", "v"]).groupBy("row").agg(
        *[F.max(F.when(F.col("c") == i, F.col("ranks"))).alias(f"r{i}") for i in k])
    spearman = _pairwise(ranked, {(i, j): (F.col(f"r{i}")[j], F.col(f"r{j}")[i]) for i, j in pairs}, "spearman")

    names = F.array(*[F.lit(c) for c in columns])
    return pearson.join(spearman.drop("n_rows"), ["a", "b"]).select(
        names[F.col("a")].alias("column_a"), names[F.col("b")].alias("column_b"), "n_rows", "pearson", "spearman")
