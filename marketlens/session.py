"""Session helpers: shared work folders and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def table_path(sf_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet")


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must name shared storage that every executor can read,
    so written tables and streaming checkpoints survive a lost executor. Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    base = tempfile.mkdtemp(prefix="marketlens-")
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder."""
    return os.path.join(checkpoint_base(spark), "marketlens", job, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the session's checkpoint folder with the SparkContext for ``checkpoint()``."""
    base = checkpoint_base(spark)
    spark.sparkContext.setCheckpointDir(os.path.join(base, "marketlens", "rdd-checkpoints"))
    return base


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a derived table is read several times in one job: later stages
    read the checkpoint instead of re-planning and recomputing the whole chain,
    and a lost executor does not force recomputation from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
