"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other corpus tables. ``run`` writes every stage's result to the
shared checkpoint folder and reads it back, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import line_dedup, mixing, packing, simhash, toxicity
from marketlens.llm.frames import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(docs, table(spark, folder, "labels").where(~toxicity.held_out()))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier document has too."""
    done = line_dedup.drop_repeated_lines(docs)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    found = simhash.near_duplicates(docs)
    extra = found.where("doc_id <> component_id OR (doc_id IS NULL AND component_id IS NOT NULL)").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(extra, same, "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once or more often, so that languages have their wanted shares."""
    labelled = mixing.reviewed_languages(spark, folder)
    mixed = mixing.mix(docs, labelled, mixing.LANGUAGE_WEIGHTS)
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
