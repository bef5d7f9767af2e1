"""Exact duplicate texts: Bloom filtering first, exact grouping for suspected repeats only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import table, without
from marketlens.llm.repeats import MAX_WORDS, filter_words, suspected, seen_filter
from marketlens.session import materialize

RESULT = ("keep_id", "group_size", "kept", "text_sha256")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_words: int = MAX_WORDS) -> DataFrame:
    """Mark, for every row, which row of its group of equal texts stays.

    Pass one sets two bits per text hash and keeps the bits set twice. Pass two
    tests every row: rows whose text occurs once for certain go straight to the
    result; only suspected repeats are shuffled, by the SHA-256 of the text.
    Group sizes are counted before the shuffle and written first, which leaves
    the join back to the rows one that adaptive execution can split: a text
    held by a third of all rows need not land in one task.

    Adds ``keep_id`` (largest id with this text), ``group_size``, ``kept`` and
    ``text_sha256``; input columns of those names are replaced. A null text
    counts as empty. A null id never stays while another row has the text; if
    no row with the text has an id, ``keep_id`` is null and all are kept. Rows
    that repeat both id and text are one document delivered twice: they count
    in ``group_size`` and share one decision. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = filter_words(docs.count(), max_words)
    seen = seen_filter(docs.select(F.xxhash64(text).alias("h")), "h", words).scalar()
    rows = without(docs, *RESULT)
    maybe = suspected(seen, F.xxhash64(text), words)
    digest = F.sha2(text, 256)
    out = without(docs, *RESULT).columns
    once = rows.where(~maybe).select(
        "*", F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest.alias("text_sha256"))
    repeats = rows.where(maybe).withColumn("text_sha256", digest)
    groups = materialize(repeats.groupBy("text_sha256").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size")))
    marked = repeats.join(groups, "text_sha256").select(
        *[F.col(f"`{c}`") for c in out], "keep_id", "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return once.unionByName(marked)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document of the corpus, with the size of its group of equal texts."""
    return exact_duplicates(table(spark, folder, "documents")).select("doc_id", *RESULT)
