"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import table_path, work_dir

#: The ASCII white space that line and word rules strip and split on.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def ascii_lower(col: Column) -> Column:
    """Lower-case A to Z only, leaving every other letter as it is."""
    return F.translate(col, UPPER, UPPER.lower())


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add under these names (in any letter case)."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Later steps then read the table from shared storage, so neither its
    computation nor its lineage is repeated when an executor is lost.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back what a finished task held. Python workers live on, so it would be missing in the next steps."""
    gc.collect()
    pa.default_memory_pool().release_unused()
