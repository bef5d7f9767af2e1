"""Nearest vectors by cross-polytope hashing: candidates from multiprobed tables, exact distances to rank them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from marketlens.llm.frames import stored, table

#: Hash tables, rotations whose axes name a bucket together, and buckets of each table that a query
#: visits, for a recall of at least 0.9 on weakly clustered vectors with about a tenth of them compared.
TABLES = 16
ROTATIONS = 2
PROBES = 80
#: Vectors of one bucket that are compared in one task, and queries likewise.
CHUNK = 4096
#: Pairs of a query and a vector whose distances are worked out at once.
PAIRS = 1 << 16
SEED = 17


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation of the rows of ``x``: three rounds of sign flips and a fast Hadamard transform."""
    n, size = len(x), signs.shape[1]
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for flips in signs:
        x, half = x * flips, 1
        while half < size:
            pairs = x.reshape(n, size // (2 * half), 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
        x = x / np.sqrt(size)
    return x


def buckets(x: np.ndarray, tables: int, probes: int = 1, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """The ``probes`` best buckets of every row in every table, best first: coarse part and fine part.

    A bucket is one signed axis for each rotation; the best have the largest sum
    of components along their axes. The first axis is the coarse part, the others are the fine one.
    """
    x = x / np.abs(x).max(1, keepdims=True)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    n, size = len(x), 1 << max(1, (x.shape[1] - 1).bit_length())
    draw, found = np.random.default_rng(seed), []
    for _ in range(tables):
        total, code = np.zeros((n, 1)), np.zeros((n, 1), np.int64)
        for _ in range(ROTATIONS):
            turned = rotate(x, draw.choice([-1.0, 1.0], (3, size)))
            total = (total[:, :, None] + np.hstack([turned, -turned])[:, None, :]).reshape(n, -1)
            code = (code[:, :, None] * (2 * size) + np.arange(2 * size)).reshape(n, -1)
            # The best buckets continue the best of the rotations before, and never more of them.
            best = total.argmax(1)[:, None] if probes == 1 else np.argsort(-total, 1, kind="stable")[:, :probes]
            total, code = np.take_along_axis(total, best, 1), np.take_along_axis(code, best, 1)
        found.append(code)
    codes = np.stack(found, 1)
    return codes // (2 * size) ** (ROTATIONS - 1), codes % (2 * size) ** (ROTATIONS - 1)


def _hashed(tables: int, kind: str):
    """Id, vector as bytes, and bucket in every table of every usable vector."""
    def hashed(batches):
        for batch in batches:
            usable = [i for i, v in enumerate(batch["vec"]) if v is not None and len(v)
                      and np.isfinite(np.asarray(v, float)).all() and np.any(v)]
            vectors = [np.asarray(batch["vec"].iloc[i], float) for i in usable]
            coarse, fine = [None] * len(vectors), [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                for i, c, f in zip(at, *buckets(np.array([vectors[i] for i in at]), tables)):
                    coarse[i], fine[i] = c[:, 0].astype(np.int32), f[:, 0]
            yield pd.DataFrame({"id": batch["id"].to_numpy()[usable], "asks": batch["asks"].to_numpy()[usable],
                                "vec": pd.Series([v.astype(kind).tobytes() for v in vectors], dtype=object),
                                "coarse": pd.Series(coarse, dtype=object), "fine": pd.Series(fine, dtype=object)})

    return hashed


def _probed(tables: int, probes: int, kind: str):
    """The buckets that a query visits: a row for every coarse part, with the fine parts to look at in it."""
    def probed(batches):
        for batch in batches:
            out = []
            for i, vec in zip(batch["id"], batch["vec"]):
                for t, (coarse, fine) in enumerate(zip(*(b[0] for b in buckets(np.frombuffer(vec, kind).astype(float)[None], tables, probes)))):
                    out += [(i, vec, t, c, fine[coarse == c]) for c in np.unique(coarse)]
            yield pd.DataFrame(out, columns=["id", "vec", "t", "coarse", "fine"])

    return probed


def _pairs(queries: pd.DataFrame, fine: np.ndarray):
    """Query and vector numbers of all pairs to compare, some at a time; ``fine`` is sorted.

    A query meets the vectors in the fine parts that it looks at, or all if it names none.
    """
    sizes = queries["fine"].str.len().to_numpy()
    parts = np.concatenate([*queries["fine"], np.zeros(0, np.int64)]).astype(np.int64)
    every = np.flatnonzero(sizes == 0)
    query = np.r_[np.repeat(np.arange(len(queries)), sizes), every]
    start = np.r_[np.searchsorted(fine, parts, "left"), np.zeros(len(every), np.int64)]
    count = np.r_[np.searchsorted(fine, parts, "right"), np.full(len(every), len(fine))] - start
    batch = np.cumsum(count) // PAIRS
    for b in np.unique(batch[count > 0]):
        at = np.flatnonzero((batch == b) & (count > 0))
        n = count[at]
        yield np.repeat(query[at], n), np.arange(n.sum()) + np.repeat(start[at] - (np.cumsum(n) - n), n)


def _nearest(k: int, kind: str):
    """The k nearest ids of a chunk of vectors for each query of a chunk; an id counts by its nearest vector."""
    def nearest(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        for size in set(queries["vec"].str.len()) & set(vectors["vec"].str.len()):
            asks, rows = (side[side["vec"].str.len() == size] for side in (queries, vectors))
            fine = np.array([f[0] if len(f) else 0 for f in rows["fine"]])
            order = np.argsort(fine, kind="stable")
            ids, asked = rows["id"].to_numpy()[order], asks["id"].to_numpy()
            x, z = (np.frombuffer(b"".join(v), kind).reshape(len(v), -1).astype(float) for v in (rows["vec"].iloc[order], asks["vec"]))
            for q, v in _pairs(asks, fine[order]):
                d = x[v] - z[q]
                score = np.sqrt((d * d).sum(1))
                at = np.lexsort((score, ids[v], asked[q]))
                i, j, score = asked[q][at], ids[v][at], score[at]
                # The first row of an id is its nearest one.
                keep = np.r_[True, (i[1:] != i[:-1]) | (j[1:] != j[:-1])] & (i != j) & np.isfinite(score)
                i, j, score = i[keep], j[keep], score[keep]
                at = np.lexsort((j, score, i))
                i, j, score = i[at], j[at], score[at]
                place = np.arange(len(i)) - np.searchsorted(i, i, "left")
                best = place < k
                out.append(pd.DataFrame({"query_id": i[best], "vec_id": j[best], "score": score[best]}))
        return pd.concat(out)

    return nearest


def _search(queries: DataFrame, vectors: DataFrame, k: int, kind: str) -> DataFrame:
    """Nearest vectors in the same coarse part of a table (``slot``), compared chunk by chunk.

    The counts per part are few (tables times axes), so they can be broadcast.
    A part that holds very many vectors or queries is spread over many tasks.
    """
    def chunks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("slot").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias(name))

    parts = F.broadcast(chunks(queries, "qs").join(chunks(vectors, "vs"), "slot"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id", "vec"), F.col(own)).cast("int").alias(own[0])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0])
        # New names for the columns keep the two sides apart, as both come from one table.
        return rows.join(parts, "slot").select(*[F.col(c).alias(c) for c in ("slot", "id", "vec", "fine")], mine, every)

    keys = ["slot", "q", "v"]
    return (dealt(queries, "qs", "vs").groupBy(*keys).cogroup(dealt(vectors, "vs", "qs").groupBy(*keys))
            .applyInPandas(_nearest(k, kind), "query_id long, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that satisfies ``queries``.

    Unit vectors are turned by fast pseudo-rotations; the nearest signed axes of
    ``ROTATIONS`` of them name the bucket of a vector in each table, and a query visits its
    ``probes`` nearest ones. Candidates are ranked by Euclidean distance of the
    original vectors in double precision, ties by the smaller id. A query that
    meets fewer than ``k`` candidates is compared with all vectors, so it
    returns fewer rows only if there are no more.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Vectors that are null, empty, zero
    or hold null or non-finite components take no part, nor do rows without an
    id. Rows that repeat an id count once, by their nearest vector, and never
    as their own neighbour. Vectors of different lengths are never compared.
    """
    # Single-precision vectors travel as such; distances are worked out in double precision.
    kind = "f4" if vectors.schema[vector_col].dataType == ArrayType(FloatType(), vectors.schema[vector_col].dataType.containsNull) else "f8"
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
    known = named.where("id IS NOT NULL AND NOT exists(vec, x -> x IS NULL)")
    hashed = stored(known.mapInPandas(_hashed(tables, kind), "id long, asks boolean, vec binary, coarse array<int>, fine array<long>"), "buckets")
    homes = hashed.select("id", "vec", F.posexplode(F.arrays_zip("coarse", "fine")).alias("t", "b")).select(
        "id", "vec", F.struct("t", "b.coarse").alias("slot"), F.array("b.fine").alias("fine"))
    visits = hashed.where("asks").select("id", "vec").mapInPandas(
        _probed(tables, probes, kind), "id long, vec binary, t int, coarse int, fine array<long>").select(
        "id", "vec", F.struct("t", "coarse").alias("slot"), "fine")
    found = stored(_search(stored(visits, "visits"), homes, k, kind)
                   .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    every = [F.col("id"), F.col("vec"), F.lit(0).alias("slot"), F.array().cast("array<long>").alias("fine")]
    short = hashed.where("asks").join(enough, "id", "left_anti").select(every)
    if not short.isEmpty():
        everywhere = _search(short, hashed.select(every), k, kind)
        found = found.unionByName(everywhere).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings for every embedding whose id is divisible by 100."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
