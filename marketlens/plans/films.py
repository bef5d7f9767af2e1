"""Film-catalogue jobs: regression imputation, OLS summary, principal components and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dist import student_t_pvalue
from marketlens.functions.quantile import weighted_quantiles
from marketlens.operators import classifiers as cl
from marketlens.operators import decomposition as dc
from marketlens.operators.clustering import Centres, kmeans, silhouette, silhouettes
from marketlens.session import materialize
from marketlens.sources.tables import dedupe_by_id, read_table

FEATURES = ["year", "runtime_minutes", "rating", "votes", "revenue_millions", "metascore"]


def films(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedupe_by_id(read_table(spark, sf_dir, "movies"), "movie_rank")


def impute_revenue(df: DataFrame) -> DataFrame:
    """Missing revenue from the least-squares line of revenue on votes (not clipped)."""
    fit = df.agg(F.regr_slope("revenue_millions", "votes").alias("b"),
                 F.regr_intercept("revenue_millions", "votes").alias("a"))
    j = df.crossJoin(F.broadcast(fit))
    return (j.withColumn("imputed", F.col("revenue_millions").isNull())
            .withColumn("revenue_millions", F.coalesce(F.col("revenue_millions"),
                                                       F.col("a") + F.col("b") * F.col("votes").cast("double")))
            .drop("a", "b"))


def voter_rating_quantiles(spark: SparkSession, sf_dir: str, probs=(0.05, 0.25, 0.50, 0.75, 0.95)) -> DataFrame:
    """How each genre's voters rated its films: quantiles of the rating in which a film weighs as much as its votes.

    A film counts once in every genre that it names. Films without votes or rating are left out.
    """
    named = F.filter(F.transform(F.split("genre", ","), F.trim), lambda g: g != "")
    voted = films(spark, sf_dir).select(F.explode(F.array_distinct(named)).alias("genre"), "rating", "votes")
    found = weighted_quantiles(voted, ["genre"], "rating", "votes", probs)
    return found.select("genre", "p", F.col("n_rows").alias("films"), F.col("total_weight").cast("long").alias("votes"),
                        F.col("value").alias("rating"))


def regression_impute_revenue(spark, sf_dir):
    return impute_revenue(films(spark, sf_dir)).select("movie_rank", "votes", "revenue_millions", "imputed")


def revenue_ols_summary(spark, sf_dir):
    """Slope, intercept, R^2 and the slope's standard error, t and two-sided p of revenue on votes."""
    d = films(spark, sf_dir).where(F.col("revenue_millions").isNotNull())
    g = d.agg(F.regr_count("revenue_millions", "votes").alias("n"),
              F.regr_slope("revenue_millions", "votes").alias("slope"),
              F.regr_intercept("revenue_millions", "votes").alias("intercept"),
              F.regr_r2("revenue_millions", "votes").alias("r2"),
              F.regr_sxx("revenue_millions", "votes").alias("sxx"),
              F.regr_syy("revenue_millions", "votes").alias("syy"),
              F.regr_sxy("revenue_millions", "votes").alias("sxy"))
    sse = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    g = g.withColumn("slope_se", F.sqrt(sse / (F.col("n") - 2) / F.col("sxx")))
    g = g.withColumn("t", F.col("slope") / F.col("slope_se"))
    return g.select(F.col("n").cast("long").alias("n"), "slope", "intercept", "r2", "slope_se", "t",
                    student_t_pvalue(F.col("t"), (F.col("n") - 2).cast("double")).alias("p_value"))


def standardized_films(spark, sf_dir) -> DataFrame:
    """Imputed films with a metascore, every feature z-scored with the population sd."""
    d = impute_revenue(films(spark, sf_dir)).where(F.col("metascore").isNotNull())
    d = d.select("movie_rank", "imputed", F.col("revenue_millions").alias("revenue_raw"),
                 *[F.col(c).cast("double").alias(c) for c in FEATURES])
    return materialize(cl.standardize(d, FEATURES))


def pca_components(spark, sf_dir):
    z = standardized_films(spark, sf_dir)
    _, vecs, share = dc.components(z, FEATURES)
    return dc.loadings_frame(spark, FEATURES, vecs, share)


def clustered_films(z: DataFrame, ks=range(2, 6), restarts: int = 20) -> tuple[DataFrame, dict[int, Centres]]:
    """Films with their cluster for each k (``cluster_<k>``) from the best of several k-means runs, and its centres."""
    best = kmeans(z, "movie_rank", FEATURES, ks, restarts)
    return z.withColumns({f"cluster_{k}": found.nearest() for k, found in best.items()}), best


def kmeans_sweep(spark, sf_dir):
    """Cluster of every film for k = 2..5 from the best of 20 restarts, with that run's within-cluster SS."""
    films_, best = clustered_films(standardized_films(spark, sf_dir))
    each = [F.struct(F.lit(k).alias("k"), F.col(f"cluster_{k}").alias("cluster"), F.lit(found.cost).alias("wcss")) for k, found in best.items()]
    return films_.select("movie_rank", F.inline(F.array(*each)))


def silhouette_scores(spark, sf_dir, k: int = 3):
    """Silhouette of every film under the best k-means labelling for k = 3."""
    labelled, _ = clustered_films(standardized_films(spark, sf_dir), [k])
    return silhouette(materialize(labelled.withColumnRenamed(f"cluster_{k}", "cluster")), "movie_rank", "cluster", FEATURES)


def movie_segmentation(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impute, standardise, project on two components and cluster films, choosing k by mean silhouette."""
    import os

    from marketlens.session import checkpoint_base

    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "tables", "movie_segmentation")
    z = standardized_films(spark, sf_dir)
    _, vecs, _ = dc.components(z, FEATURES)
    labelled, best = clustered_films(z)
    labelled = materialize(labelled)
    means = silhouettes(labelled, "movie_rank", [f"cluster_{k}" for k in best], FEATURES).agg(
        *[F.avg(f"silhouette_cluster_{k}") for k in best]).first()
    summary = [(k, found.cost, float(mean)) for (k, found), mean in zip(best.items(), means)]
    spark.createDataFrame(summary, "k INT, wcss DOUBLE, mean_silhouette DOUBLE").write.mode("overwrite").parquet(
        f"{out_dir}/cluster_summary")
    k_best = max(summary, key=lambda r: (r[2], -r[0]))[0]
    pcs = dc.scores(FEATURES, vecs, 2)
    return labelled.select("movie_rank", "imputed", F.col("revenue_raw").alias("revenue_millions"),
                           pcs[0].alias("pc1"), pcs[1].alias("pc2"), F.col(f"cluster_{k_best}").alias("cluster"))


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------

REGRESSION_IMPUTE_REVENUE_SQL = """
WITH m AS (SELECT DISTINCT ON (movie_rank) * FROM movies ORDER BY movie_rank),
fit AS (SELECT regr_slope(revenue_millions, votes) AS b, regr_intercept(revenue_millions, votes) AS a FROM m)
SELECT movie_rank, votes, coalesce(revenue_millions, a + b * votes) AS revenue_millions,
       revenue_millions IS NULL AS imputed
FROM m, fit"""


def complete_linkage(spark: SparkSession, sf_dir: str, start_groups: int = 200, out_dir: str | None = None
                     ) -> DataFrame:
    """Complete-linkage clustering of the standardised films, labels for 2 to 5 clusters.

    Films are first grouped into ``start_groups`` k-means groups (MLlib, on
    the cluster); the complete-linkage distance between two groups (their
    farthest pair of members) is computed exactly by a blocked distance pass;
    the agglomeration then runs on that groups x groups matrix. The merge
    table is written beside the labels.
    """
    import os

    import numpy as np
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from marketlens.operators.clustering import cluster_max_distances, complete_linkage_merges, cut_labels
    from marketlens.session import checkpoint_base

    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "tables", "complete_linkage")
    z = standardized_films(spark, sf_dir)
    n = z.count()
    m = int(min(start_groups, n))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(z)
    km = KMeans(k=m, seed=1, maxIter=50, featuresCol="features").fit(data)
    grp = materialize(km.transform(data).select("movie_rank", *FEATURES, F.col("prediction").cast("int").alias("g")))
    used = sorted(r["g"] for r in grp.select("g").distinct().collect())
    pos = {g: i for i, g in enumerate(used)}
    sizes = np.zeros(len(used))
    for r in grp.groupBy("g").count().collect():
        sizes[pos[r["g"]]] = r["count"]
    dist = np.zeros((len(used), len(used)))
    for r in cluster_max_distances(grp, "movie_rank", "g", FEATURES).collect():
        dist[pos[r["cluster_a"]], pos[r["cluster_b"]]] = r["d"]
    dist = np.maximum(dist, dist.T)
    merges, history = complete_linkage_merges(dist, sizes)
    spark.createDataFrame(merges, "step INT, left_id INT, right_id INT, height DOUBLE, size INT") \
        .write.mode("overwrite").parquet(f"{out_dir}/merges")
    rows = [(g, k, cut_labels(history, len(used), k)[pos[g]]) for g in used for k in range(2, 6)]
    lab = spark.createDataFrame(rows, "g INT, k INT, cluster INT")
    return grp.join(F.broadcast(lab), "g").select("movie_rank", "k", "cluster")

VOTER_RATING_QUANTILES_SQL = """
WITH film AS (SELECT DISTINCT ON (movie_rank) * FROM movies ORDER BY movie_rank),
named AS (SELECT DISTINCT movie_rank, trim(g) AS genre, rating, votes
          FROM (SELECT *, unnest(string_split(genre, ',')) AS g FROM film WHERE votes >= 1 AND NOT isnan(rating))
          WHERE trim(g) <> ''),
run AS (SELECT genre, rating, sum(votes) OVER (PARTITION BY genre ORDER BY rating) AS upto,
               sum(votes) OVER (PARTITION BY genre) AS votes, count(*) OVER (PARTITION BY genre) AS films FROM named)
SELECT genre, q.pc / 100.0::DOUBLE AS p, any_value(films) AS films, CAST(any_value(votes) AS BIGINT) AS votes, min(rating) AS rating
FROM run CROSS JOIN (SELECT unnest([5, 25, 50, 75, 95]) AS pc) q
WHERE upto * 100 >= votes * q.pc GROUP BY genre, q.pc"""
