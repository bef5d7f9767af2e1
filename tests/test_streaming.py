"""Streaming ingest survives a stop and restart; the upsert is idempotent."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.streaming import payments as sp


def test_ingest_restart_exactly_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "incoming")
    raw = spark.read.parquet(f"{sf0001}/card_payments.parquet")
    cut1, cut2 = "2026-02-01", "2026-03-01"
    parts = [raw.where(F.col("ingested_at") < cut1),
             raw.where((F.col("ingested_at") >= cut1) & (F.col("ingested_at") < cut2)),
             raw.where(F.col("ingested_at") >= cut2)]
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(os.path.join(work, f"stage{i}"))
        f = [x for x in os.listdir(os.path.join(work, f"stage{i}")) if x.endswith(".parquet")][0]
        os.makedirs(src, exist_ok=True)
        os.link(os.path.join(work, f"stage{i}", f), os.path.join(src, f"card_payments_{i}.parquet"))
    sp.run_ingest(spark, src, table, ckpt)
    first = spark.read.parquet(table).count()
    parts[2].coalesce(1).write.parquet(os.path.join(work, "stage2"))
    f = [x for x in os.listdir(os.path.join(work, "stage2")) if x.endswith(".parquet")][0]
    os.link(os.path.join(work, "stage2", f), os.path.join(src, "card_payments_2.parquet"))
    sp.run_ingest(spark, src, table, ckpt)
    sp.run_ingest(spark, src, table, ckpt)
    out = spark.read.parquet(table)
    assert out.count() == raw.select("txn_id").distinct().count() > first
    assert out.groupBy("txn_id").count().where("count > 1").count() == 0


def test_upsert_is_idempotent(spark, sf0001, tmp_path):
    from marketlens.sources.tables import current_version
    path = str(tmp_path / "table")
    merged = sorted(map(tuple, sp.card_payments_upsert(spark, sf0001, path=path).collect()))
    raw = spark.read.parquet(f"{sf0001}/card_payments.parquet")
    assert len(merged) == raw.select("txn_id").distinct().count()
    again = sp.insert_new_payments(spark, path, raw.where(F.col("ingested_at") >= "2026-02-15"))
    assert sorted(map(tuple, again.collect())) == merged
    stored, version = current_version(spark, path)
    assert version == 2 and sorted(map(tuple, stored.select(*again.columns).collect())) == merged


def test_upsert_matches_sql(spark, sf001):
    from conftest import assert_frames_match
    assert_frames_match(sp.card_payments_upsert(spark, sf001), sp.CARD_PAYMENTS_UPSERT_SQL, sf001, ["txn_id"])


def test_stream_ingest_matches_sql(spark, sf001):
    from conftest import assert_frames_match
    assert_frames_match(sp.card_payments_stream_ingest(spark, sf001), sp.CARD_PAYMENTS_STREAM_INGEST_SQL, sf001,
                        ["txn_id"])


def test_hourly_fraud_matches_sql(spark, sf001):
    from conftest import assert_frames_match
    assert_frames_match(sp.merchant_hourly_fraud_stream(spark, sf001), sp.MERCHANT_HOURLY_FRAUD_STREAM_SQL, sf001,
                        ["merchant_id", "window_start"])


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    """The payments as Spark writes a larger table: a folder of part files."""
    folder = tmp_path_factory.mktemp("parts")
    spark.read.parquet(f"{sf0001}/card_payments.parquet").repartition(3).write.parquet(str(folder / "card_payments.parquet"))
    return str(folder)


def test_ingest_reads_a_table_of_several_files(spark, sf0001, in_parts):
    assert sorted(sp.card_payments_stream_ingest(spark, in_parts).collect()) == sorted(sp.card_payments_stream_ingest(spark, sf0001).collect())


def test_hourly_fraud_reads_a_table_of_several_files(spark, sf0001, in_parts):
    # Shares are compared as counts, since sums of doubles depend on the order of the rows.
    got, want = (sorted(sp.merchant_hourly_fraud_stream(spark, f).drop("online_share").collect()) for f in (in_parts, sf0001))
    assert got == want


def test_scoring_reads_a_table_of_several_files(spark, sf0001, in_parts):
    later = spark.read.parquet(f"{sf0001}/card_payments.parquet").where(F.col("txn_time") >= "2026-03-01").select("txn_id").distinct()
    assert sorted(sp.fraud_stream_scoring(spark, in_parts).select("txn_id").collect()) == sorted(later.collect())


def test_review_reads_a_table_of_several_files(spark, sf0001, in_parts):
    later = spark.read.parquet(f"{sf0001}/card_payments.parquet").where(F.col("txn_time") >= "2026-03-01").select("txn_id").distinct()
    assert sp.fraud_scoring_review(spark, in_parts).agg(F.sum("payments")).first()[0] == later.count()


def test_review_counts_missed_and_unscored_frauds(spark):
    utc = datetime.timezone.utc
    rows = [(1, datetime.datetime(2026, 3, 1, tzinfo=utc), 0.9, True, 1.0), (2, datetime.datetime(2026, 3, 7, 23, 59, tzinfo=utc), 0.6, True, 0.0),
            (3, datetime.datetime(2026, 3, 4, tzinfo=utc), 0.2, False, 1.0), (4, datetime.datetime(2026, 3, 4, tzinfo=utc), 0.2, False, 0.0),
            (5, datetime.datetime(2026, 3, 5, tzinfo=utc), None, False, 1.0), (6, datetime.datetime(2026, 3, 8, tzinfo=utc), 0.1, False, 0.0)]
    got = sp.review_scores(spark.createDataFrame(rows, "txn_id long, txn_time timestamp, score double, alert boolean, fraud double"))
    # Of four pairs, two are in order and one is a tie.
    assert sorted(map(tuple, got.collect())) == [
        (datetime.date(2026, 3, 1), 5, 1, 3, 2, 1, 0.5, 1 / 3, 0.625), (datetime.date(2026, 3, 8), 1, 0, 0, 0, 0, None, None, None)]


def test_review_reads_the_stored_scores(spark, sf0001, monkeypatch):
    scores = sp.fraud_stream_scoring(spark, sf0001).toPandas()
    monkeypatch.setattr(sp, "train_fraud_model", None)
    week = sp.fraud_scoring_review(spark, sf0001).toPandas()
    assert week["payments"].sum() == len(scores) and week["unscored"].sum() == scores["score"].isna().sum()
    assert week["alerts"].sum() == scores["alert"].sum() and week["frauds"].sum() == (scores["fraud"] == 1).sum()
    assert week["caught"].sum() == (scores["alert"] & (scores["fraud"] == 1)).sum()
