"""Table profiles: per column counts, missing, distinct values, moments and quantiles; per pair of columns correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.frames import numeric_columns
from marketlens.functions.quantile import hazen_quantiles_of
from marketlens.operators.correlation import correlations
from marketlens.session import materialize
from marketlens.sources.tables import read_table


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column. NaN counts as missing; text is compared exactly; medians are exact Hazen 0.5."""
    spark = df.sparkSession
    df = materialize(df)
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}

    def clean(c):
        return F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)) if c in floating else F.col(c)

    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in df.columns:
        v = clean(c)
        aggs += [F.count(v).alias(f"{c}__c")]
        if c in numeric:
            aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
                     F.min(v).cast("double").alias(f"{c}__min"), F.max(v).cast("double").alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    # One row per column and value, made distinct before the shuffle.
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), clean(c).cast("string").alias("v")) for c in df.columns]))
    distinct = dict(map(tuple, df.select(cells.alias("e")).select("e.*").where("v IS NOT NULL").distinct()
                        .groupBy("c").count().collect()))
    dups = row["__n"] - df.distinct().count()
    medians = hazen_quantiles_of(df, [c for c in df.columns if c in numeric], [0.5])
    rows = []
    for c in df.columns:
        med = medians[c][1][0.5] if c in numeric else None
        get = (lambda k: None if c not in numeric or row[f"{c}__{k}"] is None else float(row[f"{c}__{k}"]))
        rows.append((table_name, c, int(row["__n"]), int(row["__n"] - row[f"{c}__c"]), distinct.get(c, 0),
                     get("mean"), get("sd"), get("min"), get("max"), None if med is None else float(med), int(dups)))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, n_rows BIGINT, nulls BIGINT, "
                                       "distinct_values BIGINT, mean DOUBLE, sd DOUBLE, min DOUBLE, max DOUBLE, "
                                       "median DOUBLE, duplicate_rows BIGINT")


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile(read_table(spark, sf_dir, "heart_patients"), "heart_patients").unionByName(
        profile(read_table(spark, sf_dir, "movies"), "movies"))


IDS = ("patient_id", "movie_rank")


def column_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which numeric columns of the clinical and the film table move together, linearly or by rank."""
    found = []
    for name in ("heart_patients", "movies"):
        t = read_table(spark, sf_dir, name)
        found.append(correlations(t, numeric_columns(t, IDS)).select(F.lit(name).alias("table_name"), "*"))
    return found[0].unionByName(found[1])


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------

def _profile_sql(table: str) -> str:
    from marketlens.sources.tables import SCHEMAS

    parts = []
    for f in SCHEMAS[table].fields:
        c = f.name
        numeric = isinstance(f.dataType, T.NumericType)
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        x = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if floating else c
        stats = ("avg(x) AS mean, stddev_samp(x) AS sd, CAST(min(x) AS DOUBLE) AS min, CAST(max(x) AS DOUBLE) AS max, "
                 "CAST(median(x) AS DOUBLE) AS median" if numeric else
                 "NULL::DOUBLE AS mean, NULL::DOUBLE AS sd, NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS median")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                     f"count(*) - count(x) AS nulls, count(DISTINCT x) AS distinct_values, {stats}, "
                     f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
                     f"AS duplicate_rows FROM (SELECT {x} AS x FROM {table})")
    return " UNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile_sql("heart_patients") + " UNION ALL " + _profile_sql("movies")


def _correlation_sql(table: str) -> str:
    from marketlens.sources.tables import SCHEMAS

    names = [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.NumericType) and f.name not in IDS]
    parts = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            parts.append(f"""
SELECT '{table}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
      FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM {table}) WHERE isfinite(x) AND isfinite(y))""")
    return " UNION ALL ".join(parts)


COLUMN_CORRELATIONS_SQL = _correlation_sql("heart_patients") + " UNION ALL " + _correlation_sql("movies")
