"""Explicit read schemas for the raw tables and a reader that applies them.

Reading with a declared schema keeps type drift in a delivery from silently
changing downstream arithmetic, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import table_path

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "equity_closes": _schema(
        ("asset_id", _L), ("ticker", _S), ("month", _S), ("day", _S), ("year", _S),
        ("adj_close", _D), ("currency", _S), ("loaded_at", _TS),
    ),
    "weekly_returns": _schema(("stock_id", _L), ("week_end", _I), ("ret", _D), ("live", _I)),
    "stock_names": _schema(("stock_id", _L), ("name", _S)),
    "ff_factors": _schema(("week_end", _I), ("mkt_rf", _D), ("smb", _D), ("hml", _D)),
    "bond_book": _schema(
        ("bond_id", _L), ("issuer", _S), ("face", _D), ("coupon_rate", _D),
        ("maturity_years", _I), ("price", _D), ("daily_yield_sd", _D),
    ),
    "yield_shocks": _schema(("scenario_id", _L), ("step", _I), ("z", _D)),
    "heart_patients": _schema(
        ("patient_id", _L), ("sbp", _I), ("tobacco", _D), ("ldl", _D), ("adiposity", _D),
        ("famhist", _S), ("typea", _I), ("obesity", _D), ("alcohol", _D), ("age", _I), ("chd", _I),
    ),
    "movies": _schema(
        ("movie_rank", _L), ("title", _S), ("genre", _S), ("director", _S), ("year", _I),
        ("runtime_minutes", _I), ("rating", _D), ("votes", _L), ("revenue_millions", _D),
        ("metascore", _I),
    ),
    "card_payments": _schema(
        ("txn_id", _L), ("card_id", _L), ("merchant_id", _L), ("txn_time", _TS),
        ("ingested_at", _TS), ("distance_from_home", _D), ("distance_from_last_transaction", _D),
        ("ratio_to_median_purchase_price", _D), ("repeat_retailer", _D), ("used_chip", _D),
        ("used_pin_number", _D), ("online_order", _D), ("fraud", _D),
    ),
    "pca_card_txns": _schema(
        ("txn_id", _L), ("elapsed_s", _D), *[(f"v{i}", _D) for i in range(1, 29)],
        ("amount", _D), ("class", _I),
    ),
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(sf_dir, name))


def dedupe_by_id(df: DataFrame, key: str) -> DataFrame:
    """One row per id for tables whose repeated ids are identical copies."""
    return df.dropDuplicates([key])


def current_version(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Rows of the latest version of a versioned table, and that version's number."""
    versions = spark.read.parquet(path)
    latest = int(versions.agg(F.max("version")).first()[0])
    return versions.where(F.col("version") == latest).drop("version"), latest


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write a whole new version beside the earlier ones, so readers of those are not disturbed, and read it back."""
    part = f"{path}/version={version}"
    df.write.mode("overwrite").parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)
