"""Seeded, exact-size sampling and splitting that does not depend on partitioning.

Rows are ordered by md5(seed ':' id), the same in any engine and for any
partitioning. Ranking a large table that has only a few classes would put a
whole class in one task, so the rank is computed inside hash buckets (the
first three hex digits of the digest) and shifted by per-bucket offsets, which
meet the rows on the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX = 3


def seeded_key(id_col: str, seed) -> Column:
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(id_col).cast("string")))


def seeded_rank(df: DataFrame, parts: list[str], key: Column, first: Column | None = None) -> DataFrame:
    """Add ``_rank`` (1-based) within ``parts`` in order of (``first`` descending, ``key``).

    ``key`` must be an md5 hex digest; ``first`` an optional boolean that puts
    flagged rows ahead. The sort runs per (parts, bucket), never per class.
    """
    pre = F.col("_first").cast("int") if first is not None else F.lit(0)
    d = df.withColumn("_key", key).withColumn("_first", first if first is not None else F.lit(False))
    d = d.withColumn("_bucket", (F.lit(1) - pre) * F.lit(16 ** BUCKET_HEX)
                     + F.conv(F.substring("_key", 1, BUCKET_HEX), 16, 10).cast("int"))
    counts = d.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*parts, "_bucket").orderBy("_key")
    # Ranking needs the rows dealt by these keys anyway; otherwise Spark may send all rows through the driver to join them.
    ranked = d.hint("merge").join(offsets, [*parts, "_bucket"]).withColumn(
        "_rank", F.row_number().over(inner) + F.col("_off"))
    return ranked.drop("_key", "_first", "_bucket", "_off")


def balanced_sample(df: DataFrame, label: str, id_col: str, n: int = 200, seed=42) -> DataFrame:
    """Exactly ``n`` rows of every label value, without replacement; error if a class is smaller."""
    sizes = df.groupBy(label).count().collect()
    small = [(r[label], r["count"]) for r in sizes if r["count"] < n]
    if small:
        raise ValueError(f"classes smaller than the sample size {n}: {small}")
    return seeded_rank(df, [label], seeded_key(id_col, seed)).where(F.col("_rank") <= n).drop("_rank")


def holdout_per_class(df: DataFrame, label: str, id_col: str, n: int = 50, seed=42) -> DataFrame:
    """Role 'test' for exactly ``n`` rows of each class, 'candidate' for the rest."""
    r = seeded_rank(df, [label], seeded_key(id_col, seed))
    return r.withColumn("role", F.when(F.col("_rank") <= n, F.lit("test")).otherwise(F.lit("candidate"))).drop("_rank")


def stratified_split(df: DataFrame, label: str, id_col: str, test_size: float = 0.3, seed=42) -> DataFrame:
    """Class-preserving split: ceil(test_size * n) test rows shared among classes by largest remainder."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c")).collect()
    total = sum(r["n_c"] for r in counts)
    import math
    m = math.ceil(test_size * total)
    raw = {r[label]: r["n_c"] * m / total for r in counts}
    quota = {k: math.floor(v) for k, v in raw.items()}
    left = m - sum(quota.values())
    for k in sorted(raw, key=lambda k: (-(raw[k] - quota[k]), k))[:left]:
        quota[k] += 1
    q = df.sparkSession.createDataFrame([(k, int(v)) for k, v in quota.items()],
                                        f"{label} {dict(df.dtypes)[label]}, _q BIGINT")
    r = seeded_rank(df, [label], seeded_key(id_col, seed)).join(F.broadcast(q), label)
    return r.withColumn("split", F.when(F.col("_rank") <= F.col("_q"), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_rank", "_q")


def stratified_undersample(df: DataFrame, label: str, stratum: str, id_col: str, target: int = 200,
                           seed=42) -> DataFrame:
    """Per class, round-half-even(share * target) rows of each stratum, clamped to [1, size],
    then trimmed or topped up in a second seeded order to exactly ``target``."""
    sizes = df.groupBy(label, stratum).agg(F.count(F.lit(1)).alias("n_s"))
    tot = sizes.groupBy(label).agg(F.sum("n_s").alias("n_c"))
    quota = sizes.join(tot, label).select(
        label, stratum, F.least(F.greatest(F.bround(F.col("n_s") / F.col("n_c") * target, 0), F.lit(1.0)),
                                F.col("n_s").cast("double")).alias("q"))
    small = tot.where(F.col("n_c") < target).collect()
    if small:
        raise ValueError(f"classes smaller than the target {target}: {small}")
    r = seeded_rank(df, [label, stratum], seeded_key(id_col, seed)).join(F.broadcast(quota), [label, stratum])
    r = r.withColumn("picked", F.col("_rank") <= F.col("q")).drop("_rank", "q")
    r2 = seeded_rank(r, [label], seeded_key(id_col, f"{seed}:fill"), F.col("picked"))
    return r2.where(F.col("_rank") <= target).drop("_rank", "picked")


def ordered_rank(df: DataFrame, parts: list[str], order: str, buckets: int = 64) -> DataFrame:
    """Add ``_rank`` (1-based) within ``parts`` in ``order``, ranking inside value-range buckets.

    Bucket boundaries are approximate quantiles of ``order`` (a few dozen
    values); each bucket is ranked in its own task and shifted by the
    broadcast counts of the lower buckets, so a large class is never ranked in
    one task. The result is exact whatever the boundaries are.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order, probs, 0.001)))
    b = sum(((F.col(order) > F.lit(v)).cast("int") for v in bounds), F.lit(0))
    d = df.withColumn("_bucket", b)
    counts = d.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*parts, "_bucket").orderBy(order)
    return (d.join(F.broadcast(offsets), [*parts, "_bucket"])
            .withColumn("_rank", F.row_number().over(inner) + F.col("_off")).drop("_bucket", "_off"))


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5) -> DataFrame:
    """Fold 1..k per class: rows in id order cut into k consecutive near-equal parts, larger first."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    r = ordered_rank(df, [label], id_col).join(F.broadcast(sizes), label).withColumn("_i", F.col("_rank") - 1)
    base = F.floor(F.col("_n") / k)
    extra = F.col("_n") % k
    big = extra * (base + 1)
    fold = F.when(F.col("_i") < big, F.floor(F.col("_i") / (base + 1)) + 1).otherwise(
        extra + F.floor((F.col("_i") - big) / F.greatest(base, F.lit(1))) + 1)
    return r.withColumn("fold", fold.cast("int")).drop("_i", "_n", "_rank")
