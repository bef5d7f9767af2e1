"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.frames import UPPER, stored, table

#: Words in a shingle, and most differing bits of two linked fingerprints.
SHINGLE = 3
MAX_BITS = 3
#: Fingerprints compared at once; larger groups are split into pairs of such blocks.
BLOCK = 1024
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    Words are runs of non-blank characters with A to Z in lower case. A text
    with fewer words than a shingle counts as one shingle; one without words
    has fingerprint zero.
    """
    lower = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
    words = (text or "").encode().translate(lower).split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(x, shingle) for x in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return simhash


def star_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect fingerprints exactly as all pairs within ``max_bits`` would, one for each but the first of a component."""
    links, rest = [], np.unique(prints)
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        ahead = [seed]
        while ahead and len(rest):
            near = np.bitwise_count(rest ^ ahead.pop()) <= max_bits
            found, rest = rest[near], rest[~near]
            links += [(seed, x) for x in found]
            ahead.extend(found)
    return links


def _links_of_groups(max_bits: int):
    """Reads rows sorted by group and gives the links within each group; a group may span batches."""
    group = ["seg", "val", "one", "two"]

    def links(batches):
        kept = None
        for rows in batches:
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            keys = rows[group].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)]) if len(keys) else np.array([0])
            kept = rows.iloc[starts[-1]:]
            yield found(rows["fp"].to_numpy(), starts)
        if kept is not None:
            yield found(kept["fp"].to_numpy(), np.array([0, len(kept)]))

    def found(prints, starts):
        prints = prints.view(np.uint64)
        pairs = [p for a, b in zip(starts[:-1], starts[1:]) for p in star_links(prints[a:b], max_bits)]
        return pd.DataFrame(np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64), columns=["src", "dst"])

    return links


def _ball(shift: int, bits: int) -> Column:
    """A segment's value, and the values left when one of its set bits is cleared."""
    ones = [F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(bits)]
    mask = F.lit((1 << bits) - 1 if bits < 64 else -1).cast("long")
    value = F.shiftrightunsigned("fp", shift).bitwiseAND(mask)
    near = F.transform(F.filter(F.array(*ones), lambda one: value.bitwiseAND(one) != 0), lambda one: value.bitwiseXOR(one))
    return F.concat(F.array(value), near)


def hamming_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links connecting distinct fingerprints (``fp``) that differ in at most ``max_bits`` bits.

    Multi-index hashing: with enough segments, two such fingerprints differ in
    at most one bit of some segment. Each fingerprint is filed under the value
    of every segment and looks itself up under every value one bit away. It is
    enough to clear set bits, as one of two values that differ in a bit has it
    set. Values met by one fingerprint only are dropped after a count. The rest
    are verified on their complete distance. A value shared by many is split
    into blocks, every pair of which is compared in a task of its own, and only
    links that connect new fingerprints are emitted, so neither rows nor memory
    grow with the square of a group.
    """
    segments = max(1, (max_bits + 2) // 2)
    width = -(-64 // segments)
    filed = [F.struct(F.lit(s).alias("seg"), _ball(s * width, min(width, 64 - s * width)).alias("vals"))
             for s in range(segments)]
    looked = (prints.select("fp", F.explode(F.array(*filed)).alias("f"))
              .select("fp", "f.seg", F.posexplode("f.vals").alias("pos", "val")))
    shared = (looked.groupBy("seg", "val").agg(F.count("*").alias("n"), F.min("pos").alias("own"))
              .where("n > 1 AND own = 0").select("seg", "val", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # Spark's size estimate misses the rows that exploding adds, so without the hint it may broadcast millions of them.
    pairs = (looked.join(shared.hint("merge"), ["seg", "val"])
             .select("seg", "val", "fp", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("seg", "val", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "fp"))
    group = ["seg", "val", "one", "two"]
    return (pairs.repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(_links_of_groups(max_bits), "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Component of near-duplicates for every row: ``id_col``, ``fingerprint``, ``component_id``, ``text_hash``.

    Equal fingerprints are one node, so copies are never expanded into pairs.
    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included; ``text_hash`` tells
    rows apart that share an id. Null and blank texts have fingerprint zero and
    are linked like any other. A null id is never smallest; a component without
    any id has a null ``component_id``. An empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col), _fingerprints(shingle)(F.col(text_col)).alias("fp"),
                              F.xxhash64(text_col).alias("text_hash")), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min(id_col).alias("least"))
    parts = connected_components(hamming_links(prints.select("fp"), max_bits))
    placed = prints.join(parts.hint("merge"), prints["fp"] == parts["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    ids = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(ids, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of near-duplicates for every document of the corpus."""
    return near_duplicates(table(spark, folder, "documents"))
