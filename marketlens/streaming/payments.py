"""Structured Streaming jobs over card payments: ingest, hourly fraud counts and live scoring.

Every job reads the payments folder as a file stream with an explicit
schema, writes through a checkpoint in the session's shared checkpoint
folder, and can be stopped and restarted: the checkpoint records which
files and which state were committed, so no payment is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.metrics import roc_auc
from marketlens.session import checkpoint_base, materialize, work_dir
from marketlens.sources.tables import SCHEMAS, current_version, dedupe_by_id, read_table, write_version

SCHEMA = SCHEMAS["card_payments"]


def utc_instant(text: str):
    """A timestamp literal for a UTC wall-clock time, whatever the session time zone."""
    import datetime
    t = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
    return F.timestamp_seconds(F.lit(int(t.timestamp())))


def payment_stream(spark: SparkSession, folder: str, pattern: str = "card_payments*.parquet",
                   max_files: int | None = None) -> DataFrame:
    """Payments arriving in ``folder`` as a stream: files, and files in folders, whose names match ``pattern``."""
    r = spark.readStream.schema(SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{folder.rstrip('/')}/{pattern}")


def clean_payments(stream: DataFrame, watermark: str = "72 hours") -> DataFrame:
    """Re-deliveries dropped by txn_id across micro-batches; late rows kept; incomplete rows flagged.

    The watermark on ``ingested_at`` bounds the de-duplication state: a copy
    arrives within 72 hours of the first delivery.
    """
    d = (stream.withWatermark("ingested_at", watermark)
         .dropDuplicatesWithinWatermark(["txn_id"]))
    incomplete = F.col("distance_from_home").isNull() | F.col("distance_from_last_transaction").isNull()
    return d.select("txn_id", "card_id", "merchant_id", "txn_time", "ingested_at",
                    (F.unix_seconds("ingested_at") - F.unix_seconds("txn_time")).alias("lateness_s"),
                    incomplete.alias("incomplete"), "fraud",
                    F.to_date("txn_time").alias("payment_date"))


def run_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
               pattern: str = "card_payments*.parquet") -> None:
    """Process everything available into the table (partitioned by payment date), then stop."""
    q = (clean_payments(payment_stream(spark, source, pattern)).writeStream
         .format("parquet").option("path", table).option("checkpointLocation", checkpoint)
         .partitionBy("payment_date").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def card_payments_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the payments into a clean table and return the table as written."""
    base = work_dir(spark, "card_payments_stream")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    run_ingest(spark, sf_dir, table, ckpt)
    return spark.read.parquet(table).select("txn_id", "card_id", "merchant_id", "txn_time", "ingested_at",
                                            "lateness_s", "incomplete", "fraud")


def hourly_fraud(stream: DataFrame, watermark: str = "72 hours") -> DataFrame:
    """Per merchant and event-time hour: payments, frauds and shares, re-deliveries counted once."""
    d = stream.withWatermark("txn_time", watermark).dropDuplicates(["txn_id", "txn_time"])
    g = d.groupBy("merchant_id", F.window("txn_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("fraud").cast("long").alias("frauds"),
        F.avg("online_order").alias("online_share"))
    return g.select("merchant_id", F.col("w.start").alias("window_start"), "payments", "frauds",
                    (F.col("frauds") / F.col("payments")).alias("fraud_share"), "online_share")


def run_hourly(spark: SparkSession, source: str, table: str, checkpoint: str,
               pattern: str = "card_payments*.parquet") -> None:
    """Update-mode aggregation; each micro-batch upserts its changed hours into the table by key."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        part = os.path.join(table, f"batch={batch_id:012d}")
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(part)

    q = (hourly_fraud(payment_stream(spark, source, pattern)).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(upsert).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_hours(spark: SparkSession, table: str) -> DataFrame:
    """Current value of every (merchant, hour): the row of the latest batch that updated it."""
    t = spark.read.parquet(table)
    w = F.max_by(F.struct("payments", "frauds", "fraud_share", "online_share"), "batch_id")
    g = t.groupBy("merchant_id", "window_start").agg(w.alias("v"))
    return g.select("merchant_id", "window_start", "v.payments", "v.frauds", "v.fraud_share", "v.online_share")


def merchant_hourly_fraud_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = work_dir(spark, "merchant_hourly")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    run_hourly(spark, sf_dir, table, ckpt)
    return latest_hours(spark, table)


UPSERT_COLUMNS = ["txn_id", "txn_time", "merchant_id", "fraud"]


def insert_new_payments(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Insert the batch's new txn_ids into the stored table at ``path``, as its next version."""
    target, version = current_version(spark, path)
    return write_version(merge_insert_only(target, dedupe_by_id(batch, "txn_id").select(*UPSERT_COLUMNS)), path, version + 1)


def card_payments_upsert(spark: SparkSession, sf_dir: str, cutoff: str = "2026-02-15 00:00:00",
                         path: str | None = None) -> DataFrame:
    """Insert-only keyed merge of later payments into the stored table of earlier ones.

    Target: payments ingested before the cut-off, one row per txn_id. The batch
    (ingested from the cut-off on) adds txn_ids the target lacks; existing
    txn_ids are left unchanged, so applying the batch again changes nothing.
    """
    raw = read_table(spark, sf_dir, "card_payments")
    cut = utc_instant(cutoff)
    path = path or work_dir(spark, "payment_table")
    target = dedupe_by_id(raw.where(F.col("ingested_at") < cut), "txn_id").select(*UPSERT_COLUMNS)
    write_version(target.withColumn("source", F.lit("target")), path, 0)
    return insert_new_payments(spark, path, raw.where(F.col("ingested_at") >= cut))


def merge_insert_only(target: DataFrame, batch: DataFrame, key: str = "txn_id") -> DataFrame:
    new = batch.join(target.select(key), key, "left_anti").withColumn("source", F.lit("batch"))
    kept = target.withColumn("source", F.lit("target")) if "source" not in target.columns else target
    return kept.unionByName(new)


SCORING_FEATURES = ["distance_from_home", "distance_from_last_transaction", "ratio_to_median_purchase_price",
                    "repeat_retailer", "used_chip", "used_pin_number", "online_order"]


def scoring_features(df: DataFrame) -> DataFrame:
    return (df.withColumn("distance_from_home", F.log1p("distance_from_home"))
            .withColumn("distance_from_last_transaction", F.log1p("distance_from_last_transaction")))


def train_fraud_model(spark: SparkSession, sf_dir: str, path: str, cutoff: str = "2026-03-01") -> str:
    """Fit a random forest on payments before the cut-off and save it where streams can load it."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    p = dedupe_by_id(read_table(spark, sf_dir, "card_payments"), "txn_id").where(
        F.col("txn_time") < utc_instant(cutoff)).dropna(subset=SCORING_FEATURES)
    data = VectorAssembler(inputCols=SCORING_FEATURES, outputCol="features").transform(scoring_features(p))
    RandomForestClassifier(featuresCol="features", labelCol="fraud", numTrees=50, maxDepth=8, seed=42) \
        .fit(data).write().overwrite().save(path)
    return path


def run_scoring(spark: SparkSession, source: str, model_path: str, scores: str, alerts: str, checkpoint: str,
                cutoff: str = "2026-03-01", pattern: str = "card_payments*.parquet") -> None:
    """Score each new txn_id once with the saved model; alerts also go to their own table."""
    from pyspark.ml.classification import RandomForestClassificationModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    model = RandomForestClassificationModel.load(model_path)
    later = (payment_stream(spark, source, pattern).where(F.col("txn_time") >= utc_instant(cutoff))
             .withWatermark("ingested_at", "72 hours").dropDuplicatesWithinWatermark(["txn_id"]))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        # Both tables are written from one scored copy; rows that lack a feature get no score.
        whole = F.lit(True)
        for c in SCORING_FEATURES:
            whole = whole & F.col(c).isNotNull()
        feats = scoring_features(batch).withColumn("_whole", whole).fillna(0.0, SCORING_FEATURES)
        scored = model.transform(VectorAssembler(inputCols=SCORING_FEATURES, outputCol="features").transform(feats))
        score = F.when(F.col("_whole"), vector_to_array("probability")[1])
        out = scored.select("txn_id", "txn_time", score.alias("score"), "fraud").withColumn(
            "alert", F.coalesce(F.col("score") >= 0.5, F.lit(False))).withColumn("batch_id", F.lit(batch_id)).persist()
        out.write.mode("overwrite").parquet(os.path.join(scores, f"batch={batch_id:012d}"))
        out.where("alert").write.mode("overwrite").parquet(os.path.join(alerts, f"batch={batch_id:012d}"))
        out.unpersist()

    q = (later.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score_batch)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _runs_table(spark: SparkSession) -> str:
    return os.path.join(checkpoint_base(spark), "marketlens", "tables", "fraud_scoring_run")


def _score_table(spark: SparkSession, sf_dir: str) -> str | None:
    """Where the last scoring run over this data folder wrote its scores, if there was one."""
    try:
        run = spark.read.parquet(_runs_table(spark)).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return run["scores"] if run["data"] == sf_dir else None


def latest_scores(spark: SparkSession, table: str) -> DataFrame:
    """One row per scored payment; a batch written again after a failure replaces the earlier one."""
    latest = spark.read.parquet(table).groupBy("txn_id").agg(F.max_by(F.struct("txn_time", "score", "alert", "fraud"), "batch_id").alias("v"))
    return latest.select("txn_id", "v.*")


def fraud_stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier payments, then score the later ones as a stream; the place of the scores is kept for reviews."""
    base = work_dir(spark, "fraud_stream_scoring")
    model = train_fraud_model(spark, sf_dir, os.path.join(base, "model"))
    scores = os.path.join(base, "scores")
    run_scoring(spark, sf_dir, model, scores, os.path.join(base, "alerts"), os.path.join(base, "checkpoint"))
    spark.createDataFrame([(sf_dir, scores)], "data string, scores string").write.mode("overwrite").parquet(_runs_table(spark))
    return latest_scores(spark, scores).select("txn_id", "score", "alert", "fraud")


def review_scores(scores: DataFrame, first_day: str = "2026-03-01", days: int = 7) -> DataFrame:
    """Per period of ``days``: payments, alerts, frauds caught, precision, recall and the exact AUC of the scores.

    A payment counts in the period in which it happened, whenever it arrived. One without a score is
    no alert, so a fraud among them counts as missed. Ratios without a denominator are null.
    """
    since = F.unix_seconds("txn_time") - F.unix_seconds(utc_instant(first_day))
    start = F.date_add(F.to_date(F.lit(first_day)), (F.floor(since / (days * 86400)) * days).cast("int"))
    placed = scores.withColumn("period_start", start)
    fraud = F.coalesce(F.col("fraud") == 1, F.lit(False))
    counts = placed.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("score").isNull()).alias("unscored"), F.count_if(fraud).alias("frauds"),
        F.count_if("alert").alias("alerts"), F.count_if(F.col("alert") & fraud).alias("caught"))
    auc = roc_auc(placed.where("score IS NOT NULL").withColumn("is_fraud", fraud.cast("int")), "is_fraud", "score", ["period_start"])
    return counts.join(auc.select("period_start", "auc"), "period_start", "left").select(
        "period_start", "payments", "unscored", "frauds", "alerts", "caught", F.try_divide("caught", "alerts").alias("precision"),
        F.try_divide("caught", "frauds").alias("recall"), "auc")


def fraud_scoring_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly review of the scores that :func:`fraud_stream_scoring` wrote; it runs first only if it never has."""
    if _score_table(spark, sf_dir) is None:
        fraud_stream_scoring(spark, sf_dir)
    return review_scores(materialize(latest_scores(spark, _score_table(spark, sf_dir))))


# ---- checking SQL over the raw tables (DuckDB dialect) -----------------------------

CARD_PAYMENTS_UPSERT_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, txn_time, merchant_id, fraud FROM card_payments
           WHERE ingested_at < TIMESTAMPTZ '2026-02-15 00:00:00+00' ORDER BY txn_id),
b AS (SELECT DISTINCT ON (txn_id) txn_id, txn_time, merchant_id, fraud FROM card_payments
      WHERE ingested_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00' ORDER BY txn_id)
SELECT *, 'target' AS source FROM t
UNION ALL SELECT *, 'batch' AS source FROM b WHERE txn_id NOT IN (SELECT txn_id FROM t)"""

CARD_PAYMENTS_STREAM_INGEST_SQL = """
SELECT txn_id, card_id, merchant_id, txn_time, ingested_at,
       CAST(floor(epoch(ingested_at)) AS BIGINT) - CAST(floor(epoch(txn_time)) AS BIGINT) AS lateness_s,
       distance_from_home IS NULL OR distance_from_last_transaction IS NULL AS incomplete, fraud
FROM (SELECT DISTINCT ON (txn_id) * FROM card_payments ORDER BY txn_id)"""

MERCHANT_HOURLY_FRAUD_STREAM_SQL = """
SELECT merchant_id, time_bucket(INTERVAL 1 HOUR, txn_time AT TIME ZONE 'UTC') AS window_start,
       count(*) AS payments, CAST(sum(fraud) AS BIGINT) AS frauds, CAST(sum(fraud) AS BIGINT) / count(*) AS fraud_share,
       avg(online_order) AS online_share
FROM (SELECT DISTINCT ON (txn_id) * FROM card_payments ORDER BY txn_id)
GROUP BY merchant_id, time_bucket(INTERVAL 1 HOUR, txn_time AT TIME ZONE 'UTC')"""
