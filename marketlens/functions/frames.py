"""Small DataFrame building blocks shared by the jobs: grids, tagged unions, set steps and summaries."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import materialize


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns, in order, leaving out ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def expand_grid(df: DataFrame, **axes) -> DataFrame:
    """Pair every row with every value of each axis (methods, levels, horizons) by exploding literals."""
    out = df
    for name, values in axes.items():
        out = out.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return out


def union_tagged(tag_col: str = "source", **frames: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates, with each row's source name."""
    out = None
    for name, df in frames.items():
        t = df.withColumn(tag_col, F.lit(name))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def exclude_rows(df: DataFrame, taken: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``taken``."""
    return df.join(taken.select(key).distinct(), key, "left_anti")


def common_dates(a: DataFrame, b: DataFrame, col: str = "date") -> DataFrame:
    """Dates present in both tables."""
    return a.select(col).distinct().join(b.select(col).distinct(), col, "left_semi")


def best_row(df: DataFrame, score: str, keys=(), order: str | None = None) -> DataFrame:
    """Per key, the row with the highest score; on ties the smallest ``order`` value wins."""
    tie = F.col(order) if order else F.lit(0)
    pick = F.max_by(F.struct(*df.columns), F.struct(F.col(score), -tie if order else tie))
    g = df.groupBy(*keys).agg(pick.alias("_b")) if keys else df.agg(pick.alias("_b"))
    return g.select("_b.*")


def describe(df: DataFrame, value: str, keys=()) -> DataFrame:
    """Mean, sample standard deviation, minimum, maximum and median per key."""
    g = df.groupBy(*keys) if keys else df.groupBy()
    return g.agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
                 F.min(value).alias("min"), F.max(value).alias("max"), F.median(value).alias("median"))


def spread(df: DataFrame, keys: list[str], column: str, values: list, value: str) -> DataFrame:
    """One column per listed value of ``column`` (missing combinations are null)."""
    return df.groupBy(*keys).pivot(column, values).agg(F.first(value))


def stack(df: DataFrame, keys: list[str], columns: list[str], name: str = "name", value: str = "value") -> DataFrame:
    """Long form of the listed columns next to the key columns."""
    return df.unpivot(keys, columns, name, value)


def signed_power(x: Column, p: float) -> Column:
    """sign(x) * |x|^p."""
    return F.signum(x) * F.pow(F.abs(x), F.lit(float(p)))


def running_totals(df: DataFrame, keys: list[str], order: str, amounts: list[str]) -> DataFrame:
    """Each row with ``<amount>_to``, its key's sum up to and including it, and ``<amount>_all``, the key's whole sum.

    ``order`` must be unique within a key. Rows are cut into ranges of key and order, so
    that a key of any size spreads over tasks; one row per key and range moves the
    sums within a range on.
    """
    parts = materialize(df.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id()))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*keys, "_part").agg(*[F.sum(a).alias(a) for a in amounts]).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_at"),
        *[F.sum(a).over(earlier).alias(f"_{a}_before") for a in amounts], *[F.sum(a).over(whole).alias(f"{a}_all") for a in amounts])
    within = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inside = parts.select("*", *[F.sum(a).over(within).alias(f"_{a}_inside") for a in amounts])
    joined = inside.join(sums, [F.col("_part") == F.col("_at"), *[F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]])
    # The first range of a key has nothing before it.
    upto = [F.coalesce(F.col(f"_{a}_before") + F.col(f"_{a}_inside"), F.col(f"_{a}_inside")).alias(f"{a}_to") for a in amounts]
    return joined.select(*df.columns, *upto, *[f"{a}_all" for a in amounts])


def compare_in_blocks(left: DataFrame, right: DataFrame, left_key: str, right_key: str, compare, schema: str,
                      left_block: int = 4096, right_block: int = 4096) -> DataFrame:
    """Apply ``compare`` to every pair of a block of ``left`` and a block of ``right``.

    For work that needs each row of one table against each row of another:
    rows are dealt into blocks of about the given sizes by a hash of their key,
    a task holds one block of each table, and ``compare`` (two pandas frames to
    one) should return sums or a few rows per row, never all pairs.
    """
    blocks = {"_a": -(-left.count() // left_block) or 1, "_b": -(-right.count() // right_block) or 1}

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        # Aliases keep the two sides apart when both come from one table.
        return df.select(*[F.col(c).alias(c) for c in df.columns], F.pmod(F.xxhash64(key), F.lit(blocks[own])).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other))

    def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if len(a) and len(b):
            return compare(a, b)
        return pd.DataFrame({part.split()[0]: [] for part in schema.split(", ")})

    return (dealt(left, left_key, "_a", "_b").groupBy("_a", "_b")
            .cogroup(dealt(right, right_key, "_b", "_a").groupBy("_a", "_b")).applyInPandas(both, schema))
