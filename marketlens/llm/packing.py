"""Packing of tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import release_memory, stored, table
from marketlens.llm.tokens import TextEncoder

CAPACITY = 1024
END_OF_TEXT = 2
#: Shares into which the pieces of one length are dealt to be numbered.
SHARES = 1024


class Group:
    """A number of sequences that hold the same lengths, largest first: ``parts`` is [(length, times), ...]."""

    def __init__(self, parts: list[tuple[int, int]], count: int):
        self.parts, self.count = parts, count


def reduce_dominated(counts: Counter, capacity: int) -> list[Group]:
    """Fix sets of pieces that provably belong in a best packing, and take them out of ``counts``.

    Martello and Toth's dominance: a set with the largest piece dominates every
    other set with that piece if their other pieces fit into the places of its
    own. So the largest piece stays alone if nothing fits beside it, and takes
    the largest piece that fits if that fills the sequence, or if no two pieces
    that fit together, with no third, are longer than it. When no such set
    exists for a piece, it is passed over and the next is tried.
    """
    fixed = []
    for big in range(capacity, 0, -1):
        while counts[big]:
            room = capacity - big
            sizes = [s for s in range(1, room + 1) if counts[s] - (s == big)>0]
            if not sizes:
                # Several of one size may still remain, each alone.
                fixed.append(Group([(big, 1)], counts[big]))
                counts[big] = 0
                break
            best = sizes[-1]
            if best < room and not _no_better_pair(counts, sizes, big, room, best):
                break
            times = counts[big] // 2 if best == big else min(counts[big], counts[best])
            if best < room:
                # The proof looked at the pieces there are now; after an exhausted size it is made again.
                times = min(times, _safe_times(counts, sizes, big, best))
            fixed.append(Group([(big, 2)] if best == big else [(big, 1), (best, 1)], times))
            counts[big] -= times
            counts[best] -= times
    return fixed


def _no_better_pair(counts: Counter, sizes: list[int], big: int, room: int, best: int) -> bool:
    """Whether no two further pieces fit that are together longer than ``best``, and no three fit at all."""
    smallest = [s for s in sizes[:3] for _ in range(min(3, counts[s] - (s == big)))][:3]
    if len(smallest) == 3 and sum(smallest) <= room:
        return False
    there = set(sizes)
    for a in sizes:
        if 2 * a > room:
            break
        for b in range(room - a, max(a, best - a + 1) - 1, -1):
            if b in there and (a != b or counts[a] - (a == big) > 1):
                return False
    return True


def _safe_times(counts: Counter, sizes: list[int], big: int, best: int) -> int:
    """Taking pieces away only removes alternatives, so the proof holds until a size runs out."""
    return max(1, counts[big] // 2 if big == best else min(counts[big], counts[best]))


def best_fit(counts: Counter, capacity: int) -> list[Group]:
    """Best fit, longest first: each piece goes to the fullest sequence with room for it.

    Pieces of a length, and sequences with the same content, are handled
    together, so the work depends on the number of lengths, not of pieces.
    """
    by_room: dict[int, list[Group]] = {}
    for size in range(capacity, 0, -1):
        left = counts[size]
        while left:
            room = min((r for r, groups in by_room.items() if r >= size and groups), default=None)
            group = by_room[room].pop() if room is not None else Group([], left)
            room = capacity if room is None else room
            each = min(room // size, left)
            used = min(group.count, left // each)
            if used < group.count and group.parts:
                by_room[room].append(Group(group.parts, group.count - used))
            by_room.setdefault(room - each * size, []).append(Group([*group.parts, (size, each)], used))
            left -= each * used
    return [g for groups in by_room.values() for g in groups]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Group]:
    """Sequences for ``counts`` pieces of each length: dominated sets first, best fit for the rest."""
    left = Counter(counts)
    fixed = reduce_dominated(left, capacity)
    return fixed + best_fit(left, capacity)


def _places(groups: list[Group]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by their number within the length."""
    rows, seen, sequence = [], Counter(), 0
    for g in groups:
        at = 0
        for size, times in g.parts:
            rows.append((size, seen[size], seen[size] + times * g.count, sequence, times, at))
            seen[size] += times * g.count
            at += size * times
        sequence += g.count
    return rows


def cut(ids: bytes, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole if it fits, else full pieces after a first one that may be shorter."""
    n = len(ids) // 4
    first = n if n <= capacity else n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def _pieces(folder: str, capacity: int, end: int, keep_ids: bool):
    def pieces(batches):
        encoder, end_id = TextEncoder(folder), end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                ids = encoder.encode(text) + end_id
                for k, (start, length) in enumerate(cut(ids, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((key, k, start, length, zlib.crc32(part), part if keep_ids else None))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", "ids"])
        release_memory()

    return pieces


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end: int = END_OF_TEXT, keep_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and place every piece in a training sequence.

    A document is its token ids and an end mark. Documents longer than a
    sequence are cut into full pieces and one shorter piece at the front. Only
    the number of pieces of each length reaches the driver, at most
    ``capacity`` numbers; it decides how many sequences hold which lengths.
    Pieces then number themselves within their length, in shares so that a
    common length is not numbered in one task, and look up their place.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` and, with ``keep_ids``, ``ids``: the piece's ids as little-endian unsigned
    32-bit numbers. A null or empty text is its end mark alone. Rows that repeat an id,
    or have none, are packed one by one. An empty table gives an empty result.
    ``tokenizer_dir`` holds the vocabulary on every executor; it defaults to the
    environment's TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = stored(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
                    .mapInPandas(_pieces(folder, capacity, end, keep_ids), schema)
                    .withColumn("share", F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(SHARES))), "pieces")
    sizes = pieces.groupBy("length").count().collect()
    places = spark.createDataFrame(
        _places(pack_lengths({r["length"]: r["count"] for r in sizes}, capacity)),
        "length long, low long, high long, sequence long, times long, at long")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = pieces.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "share").orderBy("key", "piece", "start", "ids_crc32")
    numbered = (pieces.withColumn("rank", F.row_number().over(order) - 1).join(shares, ["length", "share"])
                .withColumn("rank", F.col("rank") + F.col("before")))
    nth = F.col("rank") - F.col("low")
    placed = (numbered.join(F.broadcast(places), "length").where("rank >= low AND rank < high")
              .select(F.col("key").alias(id_col), "piece", "start", "length", "ids_crc32",
                      (F.col("sequence") + F.floor(nth / F.col("times"))).alias("sequence_id"),
                      (F.col("at") + nth % F.col("times") * F.col("length")).alias("offset"), "ids"))
    return placed if keep_ids else placed.drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document of the corpus in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"))
