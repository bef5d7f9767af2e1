"""Heart-disease jobs: preparation, classifiers, evaluation and cross-validation."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import classifiers as cl
from marketlens.operators import decomposition as dc
from marketlens.operators import metrics as mt
from marketlens.operators import sampling as sp
from marketlens.session import materialize
from marketlens.sources.tables import dedupe_by_id, read_table

NUMERIC = ["sbp", "tobacco", "ldl", "adiposity", "typea", "obesity", "alcohol", "age"]
FEATURES = ["sbp", "tobacco", "ldl", "adiposity", "famhist_code", "typea", "obesity", "alcohol", "age"]
PCA_INPUTS = ["adiposity", "age", "ldl", "obesity", "tobacco"]
SEED = 42


def patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per patient (repeated records are identical copies)."""
    return dedupe_by_id(read_table(spark, sf_dir, "heart_patients"), "patient_id")


def famhist_code(col: str = "famhist"):
    v = F.lower(F.trim(F.col(col)))
    return F.when(v == "present", F.lit(1)).when(v == "absent", F.lit(0)).cast("int")


def encode_famhist(spark, sf_dir):
    return patients(spark, sf_dir).select("patient_id", "famhist", famhist_code().alias("famhist_code"))


def standard_scale_features(spark, sf_dir):
    p = patients(spark, sf_dir)
    return cl.standardize(p, NUMERIC).select("patient_id", *NUMERIC, "chd")


def minmax_scale_features(spark, sf_dir):
    p = patients(spark, sf_dir)
    return cl.minmax(p, NUMERIC).select("patient_id", *NUMERIC, "chd")


def complete_rows(df: DataFrame) -> DataFrame:
    """Encoded records with every feature present (the others are quarantined by callers)."""
    e = df.withColumn("famhist_code", famhist_code())
    return e.dropna(subset=FEATURES).select("patient_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                                            "chd")


def training_rows(spark, sf_dir) -> DataFrame:
    rows = complete_rows(patients(spark, sf_dir))
    return cl.standardize(rows, FEATURES)


def stratified_split(spark, sf_dir):
    return sp.stratified_split(patients(spark, sf_dir), "chd", "patient_id", 0.3, SEED).select(
        "patient_id", "chd", "split")


def _split_rows(spark, sf_dir):
    split = stratified_split(spark, sf_dir).select("patient_id", "split")
    # Joined once and without a broadcast: scores read these rows several times, and the driver shouldn't hold all patients.
    rows = materialize(complete_rows(patients(spark, sf_dir)).join(split.hint("merge"), "patient_id"))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return cl.standardize(train, FEATURES), cl.standardize(test, FEATURES, ref=train)


def linear_discriminant(spark, sf_dir):
    t = training_rows(spark, sf_dir)
    return cl.fit_lda(t, FEATURES, "chd").transform(t).select("patient_id", "score", "prediction")


def quadratic_discriminant(spark, sf_dir):
    t = training_rows(spark, sf_dir)
    return cl.fit_qda(t, FEATURES, "chd").transform(t).select("patient_id", "score", "prediction")


def gaussian_nb(spark, sf_dir):
    t = training_rows(spark, sf_dir)
    return cl.fit_gaussian_nb(t, FEATURES, "chd").transform(t).select("patient_id", "score", "prediction")


def scored_test(spark, sf_dir) -> DataFrame:
    """Test patients scored by the linear discriminant fitted on the training patients."""
    train, test = _split_rows(spark, sf_dir)
    return cl.fit_lda(train, FEATURES, "chd").transform(test).select("patient_id", "chd", "score", "prediction")


def confusion_matrix(spark, sf_dir):
    return mt.confusion_matrix(scored_test(spark, sf_dir), "chd")


def binary_metrics(spark, sf_dir):
    return mt.binary_metrics(scored_test(spark, sf_dir), "chd")


def roc_auc(spark, sf_dir):
    return mt.roc_auc(scored_test(spark, sf_dir), "chd")


def classification_report(spark, sf_dir):
    return mt.classification_report(scored_test(spark, sf_dir), "chd")


def cross_validate(spark, sf_dir, folds: int = 5):
    """Stratified five-fold F1 of Gaussian naive Bayes on the training patients; fold 0 is the mean."""
    train, _ = _split_rows(spark, sf_dir)
    f = sp.stratified_folds(train, "chd", "patient_id", folds).cache()
    rows = []
    for k in range(1, folds + 1):
        model = cl.fit_gaussian_nb(f.where(F.col("fold") != k), FEATURES, "chd")
        m = mt.binary_metrics(model.transform(f.where(F.col("fold") == k)), "chd").first()
        rows.append((k, int(m["n_rows"]), float(m["f1"])))
    rows.append((0, sum(r[1] for r in rows), float(np.mean([r[2] for r in rows]))))
    f.unpersist()
    return spark.createDataFrame(rows, "fold INT, n_rows BIGINT, f1 DOUBLE")


def knn_classify(spark, sf_dir):
    train, test = _split_rows(spark, sf_dir)
    return cl.knn_scores(train, test, FEATURES, "chd", "patient_id")


def ridge_logistic(spark, sf_dir, c: float = 1.0):
    """Minimises the summed log loss + ||beta||^2 / (2C) with an unpenalised intercept."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    t = training_rows(spark, sf_dir)
    n = t.count()
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(t)
    lr = LogisticRegression(featuresCol="features", labelCol="chd", regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12)
    m = lr.fit(data)
    rows = [("intercept", float(m.intercept))] + [(f, float(x)) for f, x in zip(FEATURES, m.coefficients)]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def logit_summary(spark, sf_dir, max_iter: int = 100):
    """Maximum-likelihood logit with standard errors from the observed information; null without convergence."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    t = training_rows(spark, sf_dir)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(t)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features", labelCol="chd",
                                      maxIter=max_iter, tol=1e-10)
    m = glr.fit(data)
    s = m.summary
    converged = s.numIterations < max_iter
    terms = ["intercept"] + FEATURES
    coefs = [float(m.intercept)] + [float(x) for x in m.coefficients]
    se = list(s.coefficientStandardErrors)
    se = [se[-1]] + se[:-1]
    pseudo = 1.0 - s.deviance / s.nullDeviance
    rows = []
    for term, b, e in zip(terms, coefs, se):
        if not converged:
            rows.append((term, None, None, None, None, None, None, None))
            continue
        z = b / e
        p = 2.0 * NormalDist().cdf(-abs(z))
        rows.append((term, b, float(e), z, p, b - 1.959964 * e, b + 1.959964 * e, float(pseudo)))
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE, se DOUBLE, z DOUBLE, p_value DOUBLE, "
                                       "lower DOUBLE, upper DOUBLE, pseudo_r2 DOUBLE")


def pca_replace(spark, sf_dir, variance: float = 0.70):
    """Replace five measures by the fewest standardised components explaining more than ``variance``."""
    p = patients(spark, sf_dir).dropna(subset=["tobacco", "ldl"])
    z = cl.standardize(p, PCA_INPUTS)
    _, vecs, share = dc.components(z, PCA_INPUTS)
    k = int(np.argmax(np.cumsum(share) > variance)) + 1
    return z.select("patient_id", F.array(*dc.scores(PCA_INPUTS, vecs, k)).alias("pc"),
                    "sbp", "famhist", "typea", "alcohol", "chd")


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------

_PATIENTS = "(SELECT DISTINCT ON (patient_id) * FROM heart_patients ORDER BY patient_id)"

ENCODE_FAMHIST_SQL = """
SELECT patient_id, famhist,
       CAST(CASE lower(trim(famhist)) WHEN 'present' THEN 1 WHEN 'absent' THEN 0 END AS INTEGER) AS famhist_code
FROM """ + _PATIENTS

STANDARD_SCALE_FEATURES_SQL = "WITH p AS " + _PATIENTS + ", m AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC) + " FROM p) SELECT patient_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in NUMERIC) + ", chd FROM p, m"

MINMAX_SCALE_FEATURES_SQL = "WITH p AS " + _PATIENTS + ", m AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in NUMERIC) + " FROM p) SELECT patient_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
    f"ELSE CAST({c} - lo_{c} AS DOUBLE) / (hi_{c} - lo_{c}) END AS {c}"
    for c in NUMERIC) + ", chd FROM p, m"

STRATIFIED_SPLIT_SQL = "WITH p AS " + _PATIENTS + """,
c AS (SELECT chd, count(*) AS n_c FROM p GROUP BY chd),
t AS (SELECT sum(n_c) AS n, ceil(CAST(0.3 AS DOUBLE) * sum(n_c)) AS m FROM c),
q AS (SELECT chd, CAST(n_c AS DOUBLE) * m / n AS raw, floor(CAST(n_c AS DOUBLE) * m / n) AS fl, m FROM c, t),
o AS (SELECT *, row_number() OVER (ORDER BY raw - fl DESC, chd) AS o, m - sum(fl) OVER () AS rest FROM q),
quota AS (SELECT chd, fl + CASE WHEN o <= rest THEN 1 ELSE 0 END AS quota FROM o),
r AS (SELECT patient_id, chd, row_number() OVER (PARTITION BY chd ORDER BY md5('42:' || CAST(patient_id AS VARCHAR)))
               AS k FROM p)
SELECT r.patient_id, r.chd, CASE WHEN r.k <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota q USING (chd)"""
