"""Ingest raw deliveries into clean keyed tables, with a quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_trade_date(year: str = "year", month: str = "month", day: str = "day"):
    """Date from text parts with stray blanks; NULL when the parts are not a valid date."""
    parts = [F.trim(F.col(c)) for c in (year, month, day)]
    ok = parts[0].rlike(r"^[0-9]{4}$") & parts[1].rlike(r"^[0-9]{1,2}$") & parts[2].rlike(r"^[0-9]{1,2}$")
    return F.when(ok, F.try_to_date(F.concat_ws("-", *parts), "yyyy-M-d"))


def _latest():
    """Ordering of deliveries of one pair: latest load, then a present close, then the larger close."""
    return F.struct("loaded_at", F.col("adj_close").isNotNull(), "adj_close")


def _preferred():
    """The same choice as an ordering whose smallest row wins, so that the first ticker can settle what is left."""
    close = F.col("adj_close")
    return F.struct(F.col("loaded_at").isNull(), -F.unix_micros("loaded_at"), close.isNull(), ~F.isnan(close), -close,
                    F.col("ticker").isNull(), "ticker")


def split_equity_closes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean closes and quarantined rows from raw close deliveries.

    Per (asset_id, trade_date) the delivery with the latest ``loaded_at`` wins, so
    exact repeats collapse and revisions replace older closes. Should two
    different rows share the latest ``loaded_at``, a present close beats a
    missing one, then the larger close and then the first ticker wins, so reruns agree. The winner is
    picked with a partial (map-side) ``min_by`` aggregate, so a pair delivered
    many times never gathers its rows in one place. A winning NULL close drops
    the pair; rows whose text parts are not a date are rejected.
    """
    dated = raw.withColumn("trade_date", parse_trade_date())
    bad = (dated.where(F.col("trade_date").isNull())
           .select("asset_id", "ticker", "month", "day", "year", "adj_close", "loaded_at",
                   F.lit("bad_date").alias("reason")))
    win = (dated.where(F.col("trade_date").isNotNull())
           .groupBy("asset_id", "trade_date")
           .agg(F.min_by(F.struct("ticker", "adj_close", "loaded_at", "month", "day", "year"),
                         _preferred()).alias("w"),
                F.count_distinct("loaded_at").cast("int").alias("n_versions")))
    win = win.select("asset_id", "trade_date", "w.*", "n_versions")
    null_close = (win.where(F.col("adj_close").isNull())
                  .select("asset_id", "ticker", "month", "day", "year", "adj_close", "loaded_at",
                          F.lit("null_close").alias("reason")))
    clean = (win.where(F.col("adj_close").isNotNull())
             .select("asset_id", "trade_date", "ticker", "adj_close", "loaded_at", "n_versions"))
    return clean, bad.unionByName(null_close)


def latest_closes(raw: DataFrame) -> DataFrame:
    """(asset_id, trade_date, adj_close) of the winning delivery of each pair, for analytics.

    Same winner as :func:`split_equity_closes`, but the aggregate carries only
    the close and the load time, so the scan reads neither the ticker nor the
    currency and no distinct-version count is computed.
    """
    dated = raw.select("asset_id", "adj_close", "loaded_at", parse_trade_date().alias("trade_date"))
    win = (dated.where(F.col("trade_date").isNotNull()).groupBy("asset_id", "trade_date")
           .agg(F.max_by(F.col("adj_close"), _latest()).alias("adj_close")))
    return win.where(F.col("adj_close").isNotNull())


def write_equity_closes(clean: DataFrame, quarantine: DataFrame, path: str) -> tuple[str, str]:
    """Write clean closes partitioned by year and the quarantine; overwriting makes reruns idempotent.

    Rows are brought together by year, and adaptive execution splits a year
    that is too large for one writing task.
    """
    clean_path, quarantine_path = f"{path}/clean_closes", f"{path}/quarantine"
    (clean.withColumn("year", F.year("trade_date"))
     .hint("rebalance", "year")
     .write.mode("overwrite").partitionBy("year").parquet(clean_path))
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def filter_trading_range(clean: DataFrame, start: str, end: str) -> DataFrame:
    """Clean closes with start <= trade_date <= end (inclusive)."""
    return (clean.where(F.col("trade_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .select("asset_id", "trade_date", "adj_close"))


def merge_equity_closes(target: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Keyed merge of a new close delivery batch into a clean close table.

    ``target`` is a clean close table; ``batch_raw`` raw deliveries. The batch is
    reduced to its latest row per pair (keeping NULL closes, which delete), then
    full-outer-joined with the target on the key. Actions: kept, inserted,
    updated, deleted, ignored. Reapplying the same batch to the result yields
    the same rows, because only strictly later loads replace.
    """
    dated = batch_raw.withColumn("trade_date", parse_trade_date()).where(F.col("trade_date").isNotNull())
    b = (dated.groupBy("asset_id", "trade_date")
         .agg(F.max_by(F.struct("adj_close", "loaded_at"), _latest()).alias("w"))
         .select("asset_id", "trade_date", F.col("w.adj_close").alias("b_close"),
                 F.col("w.loaded_at").alias("b_loaded")))
    t = target.select("asset_id", "trade_date", F.col("adj_close").alias("t_close"),
                      F.col("loaded_at").alias("t_loaded"))
    j = t.join(b, ["asset_id", "trade_date"], "full_outer")
    in_t = F.col("t_loaded").isNotNull()
    in_b = F.col("b_loaded").isNotNull()
    newer = in_b & (~in_t | (F.col("b_loaded") > F.col("t_loaded")))
    action = (F.when(~in_b | ~newer, F.when(in_t, F.lit("kept")).otherwise(F.lit("ignored")))
              .when(F.col("b_close").isNull(), F.when(in_t, F.lit("deleted")).otherwise(F.lit("ignored")))
              .when(in_t, F.lit("updated"))
              .otherwise(F.lit("inserted")))
    return j.select(
        "asset_id", "trade_date",
        F.when(newer, F.col("b_close")).otherwise(F.col("t_close")).alias("adj_close"),
        F.when(newer & F.col("b_close").isNotNull(), F.col("b_loaded"))
        .when(newer, F.lit(None).cast("timestamp"))
        .otherwise(F.col("t_loaded")).alias("loaded_at"),
        action.alias("action"))


def merge_audit(merged: DataFrame) -> DataFrame:
    """Row count per merge action."""
    return merged.groupBy("action").agg(F.count(F.lit(1)).alias("n_rows"))
