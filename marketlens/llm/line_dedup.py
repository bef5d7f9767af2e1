"""Lines repeated across documents, dropped from all but the first document that holds them."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import BLANKS, UPPER, stored, table, without
from marketlens.llm.repeats import MAX_WORDS, filter_words, seen_filter, suspected, suspected_values
from marketlens.session import materialize

#: Shorter keys (in code points) are never dropped.
MIN_KEY = 10
RESULT = ("n_lines", "n_dropped")
_LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def line_key(line: bytes, min_key: int = MIN_KEY) -> bytes | None:
    """A line without blanks at its ends and with A to Z in lower case, or None if that is too short to count."""
    key = line.strip(BLANKS.encode())
    # A code point has at most four bytes.
    return key.translate(_LOWER) if len(key) >= 4 * min_key or len(key.decode()) >= min_key else None


def _keys(text: str | None, min_key: int) -> list[bytes]:
    """The distinct keys of a text that are long enough to count."""
    return list({k for line in (text or "").encode().split(b"\n") if (k := line_key(line, min_key)) is not None})


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys), np.uint64, len(keys))


def _key_hashes(min_key: int):
    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([_hashes(_keys(x, min_key)).view(np.int64) for x in texts], dtype=object)

    return hashes


def _suspected_keys(seen, min_key: int):
    """Id and SHA-256 digest of every key that may lie in two documents."""
    def keys(batches):
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = _keys(text, min_key)
                hits = np.flatnonzero(suspected_values(seen.value, _hashes(own)))
                rows += [row] * len(hits)
                found += [hashlib.sha256(own[h]).digest() for h in hits]
            ids = batch.column("id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], ["id", "key"])

    return keys


def _without_lines(min_key: int):
    """The text less the lines whose keys have one of the digests, and how many those were."""
    @F.pandas_udf("text string, dropped long")
    def rest(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, lost):
            if gone is None:
                out.append((text, 0))
                continue
            gone, lines = set(gone), text.encode().split(b"\n")
            keys = (line_key(line, min_key) for line in lines)
            kept = [x for x, k in zip(lines, keys) if k is None or hashlib.sha256(k).digest() not in gone]
            out.append((b"\n".join(kept).decode(), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "dropped"])

    return rest


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_key: int = MIN_KEY, max_words: int = MAX_WORDS) -> DataFrame:
    """Remove every line whose key is also held by a document with a smaller id.

    Two Bloom filters over the distinct line keys of each document, once-seen
    and twice-seen, find the keys that may lie in two documents. Only digests
    of those are shuffled, to confirm that two documents hold the key and to
    choose the first. A third filter, of the ids that lose lines, lets all
    other documents pass straight through; only the rest meet their lost lines
    by id and are written anew.

    Replaces ``text_col`` by the remaining lines and adds ``n_lines`` (before
    dropping) and ``n_dropped``; input columns of those names are replaced. A
    null or empty text is one empty line and comes back as an empty text. Rows
    that share an id are one document: they hold lines together, and none of
    its lines is dropped for the other row's sake. A null id counts as larger
    than every other. An empty table gives an empty result.
    """
    rows = without(docs, *RESULT)
    text = F.coalesce(F.col(text_col), F.lit(""))
    spark = docs.sparkSession
    hashes = docs.select(F.explode(_key_hashes(min_key)(F.col(text_col))).alias("h"))
    seen = seen_filter(hashes, "h", filter_words(8 * docs.count(), max_words)).first()["words"]
    seen = spark.sparkContext.broadcast(np.array(seen, dtype=np.int64).view(np.uint64))
    held = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .mapInArrow(_suspected_keys(seen, min_key), f"id {docs.schema[id_col].dataType.simpleString()}, key binary"),
                  "line-keys")

    # A key in two documents has two different ids; the null id counts as one more.
    first = materialize(held.groupBy("key")
                        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max(F.col("id").isNull()).alias("none"))
                        .where("first < last OR (none AND first IS NOT NULL)").select("key", "first"))
    lost = stored(held.join(first, "key").where(~F.col("id").eqNullSafe(F.col("first")))
                  .groupBy("id").agg(F.collect_set("key").alias("__lost"))
                  .withColumnRenamed("id", "__id"), "lost-lines")
    words = filter_words(lost.count(), max_words)
    losing = seen_filter(lost.select(F.xxhash64("__id").alias("h")), "h", words, times=1).scalar()
    may_lose = suspected(losing, F.xxhash64(id_col), words)

    n_lines = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines")

    def with_text(value: str) -> list:
        return [F.col(value).alias(c) if c == text_col else F.col(f"`{c}`") for c in rows.columns]

    straight = (rows.where(~may_lose).withColumn("__text", text)
                .select(*with_text("__text"), n_lines, F.lit(0).cast("long").alias("n_dropped")))
    checked = (rows.where(may_lose).join(lost, F.col(id_col).eqNullSafe(F.col("__id")), "left")
               .withColumn("__rest", _without_lines(min_key)(text, F.col("__lost")))
               .select(*with_text("__rest.text"), n_lines, F.col("__rest.dropped").alias("n_dropped")))
    return straight.unionByName(checked)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its lines, how many were dropped, and the digest of what remains."""
    done = drop_repeated_lines(table(spark, folder, "documents"))
    return done.select("doc_id", *RESULT, F.sha2("text", 256).alias("kept_sha256"))
