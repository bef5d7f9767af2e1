"""Bloom filters of hashes that occur, or occur more than once, built and read by Spark expressions.

The filter is blocked: the bits of one hash lie in one 64-bit word, so a test
reads a single array element. A first pass counts how many rows set each bit.
Bits set at least once make up the usual filter; bits set at least twice make
up the one that is kept, because a hash that occurs twice has set all of its
bits twice. A hash that fails the test occurs once for certain. One that passes
is only suspected, and an exact step has to confirm it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Most words in a filter (8 bytes each). It bounds what every executor receives;
#: beyond about 8 million hashes a fuller filter suspects more rows, never fewer.
MAX_WORDS = 1 << 20


def filter_words(hashes: int, max_words: int = MAX_WORDS) -> int:
    """Power of two giving each hash at least 16 bits, within the bound."""
    return min(max_words, 1 << max(6, math.ceil(math.log2(max(hashes, 1) / 4))))


def _bits(h: Column) -> tuple[Column, Column]:
    """Two different bit numbers of a hash, taken from its high end (the word number uses the low end)."""
    first = F.shiftrightunsigned(h, 58)
    step = F.shiftrightunsigned(h, 52).bitwiseAND(F.lit(63)) % F.lit(63) + F.lit(1)
    return first, (first + step) % F.lit(64)


def _word(h: Column, words: int) -> Column:
    return h.bitwiseAND(F.lit(words - 1).cast("long"))


def seen_filter(hashes: DataFrame, col: str, words: int, times: int = 2) -> DataFrame:
    """The filter of hashes that may occur ``times`` times in ``hashes[col]``: one row holding the array of its words.

    What shuffles is one counter per bit that was set, summed on the map side
    first; the rows themselves stay where they are.
    """
    h = F.col(col)
    first, second = _bits(h)
    word = _word(h, words)
    counts = (hashes.where(h.isNotNull())
              .select(F.explode(F.array(word * 64 + first, word * 64 + second)).alias("bit"))
              .groupBy("bit").count().where(F.col("count") >= times))
    masks = (counts.groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("mask")))
    every = hashes.sparkSession.range(words).withColumnRenamed("id", "word").withColumn("mask", F.lit(0).cast("long"))
    dense = (masks.unionByName(every).groupBy("word").agg(F.expr("bit_or(mask)").alias("mask"))
             .agg(F.sort_array(F.collect_list(F.struct("word", "mask"))).alias("words"))
             .select(F.transform("words", lambda w: w["mask"]).alias("words")))
    return materialize(dense)


def suspected(words: Column, h: Column, n_words: int) -> Column:
    """Whether the hash ``h`` may be in the filter, by the filter's array ``words``."""
    first, second = _bits(h)
    one = F.lit(1).cast("long")
    mask = F.call_function("shiftleft", one, first.cast("int")).bitwiseOR(
        F.call_function("shiftleft", one, second.cast("int")))
    return F.get(words, _word(h, n_words).cast("int")).bitwiseAND(mask) == mask


def suspected_values(words: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The same test over NumPy arrays: filter words and hashes, both unsigned 64-bit."""
    first = h >> np.uint64(58)
    second = (first + ((h >> np.uint64(52)) & np.uint64(63)) % np.uint64(63) + np.uint64(1)) % np.uint64(64)
    mask = (np.uint64(1) << first) | (np.uint64(1) << second)
    return words[h & np.uint64(len(words) - 1)] & mask == mask
