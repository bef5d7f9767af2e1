"""k-means from many starts at once, and exact silhouettes and cluster distances by a blocked distance pass.

Points are split into hash blocks. Each unordered pair of blocks meets in one
task, where NumPy forms the distances tile by tile and keeps only their sums
or maxima per cluster. So no pair of points becomes a row, each task holds two
blocks of bounded size, and each point is sent once per block, not per point.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Points of a block, and the sides of the tiles in which a task forms distances, small enough for a core's cache.
BLOCK_ROWS, TILE_ROWS, TILE_COLUMNS = 32768, 128, 512
#: Rows for which a task forms distances to centres at once.
STEP_ROWS = 512


def _squared_distances(a: np.ndarray, b: np.ndarray):
    """Squared distances of all rows of ``a`` (a few) to those of ``b``, in tiles of some columns: (first column, tile).

    What lies within the rounding of the products counts as zero, so that equal points have no distance.
    """
    for at in range(0, len(b), TILE_COLUMNS):
        some = b[at:at + TILE_COLUMNS]
        la, lb = (a * a).sum(1), (some * some).sum(1)
        d = np.column_stack([-2 * a, la, np.ones(len(a))]) @ np.column_stack([some, np.ones(len(some)), lb]).T
        d *= ~(d <= 1e-14 * (la.max() + lb.max()))
        yield at, d


def _over_block_pairs(points: DataFrame, id_col: str, clusters: str | list[str], features: list[str], block_rows: int, reduce, schema: str) -> DataFrame:
    """``reduce`` applied to every unordered pair of blocks: ids, clusters and features of both, rows sorted by the first cluster."""
    clusters = [clusters] if isinstance(clusters, str) else clusters
    blocks = max(1, math.ceil(points.count() / block_rows))
    xs, cs = [f"x{i}" for i in range(len(features))], [f"c{i}" for i in range(len(clusters))]
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = points.select(F.col(id_col).cast("long").alias("pid"), *[F.col(k).cast("int").alias(c) for k, c in zip(clusters, cs)],
                          *[F.col(f).cast("double").alias(x) for f, x in zip(features, xs)],
                          F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("blk"), other)
    # A given number of partitions keeps Spark from joining small ones, which hold much work.
    pairs = (dealt.withColumn("a", F.least("blk", "other")).withColumn("b", F.greatest("blk", "other")).drop("other")
             .repartition(blocks * (blocks + 1) // 2, "a", "b"))

    def both(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("c0", kind="stable")
        sides = [rows[rows["blk"] == rows[side].iloc[0]] for side in ("a", "b")]
        parts = [(s["pid"].to_numpy(), s[cs].to_numpy(), s[xs].to_numpy()) for s in sides if len(s)]
        # A block may be empty if there are few points.
        return reduce(*parts, rows["a"].iloc[0] == rows["b"].iloc[0]) if len(parts) == 2 else pd.DataFrame(
            {part.split()[0]: [] for part in schema.split(", ")})

    return pairs.groupBy("a", "b").applyInPandas(both, schema)


def _distance_sums(names: list[list[int]]):
    """For every point of two blocks, the sum of its distances to each cluster of the other block, for every labelling."""
    def members(c: np.ndarray) -> np.ndarray:
        return np.column_stack([c[:, i] == name for i, own in enumerate(names) for name in own]).astype(float)

    def sums(a, b, alike: bool) -> pd.DataFrame:
        (ids_a, c_a, x_a), (ids_b, c_b, x_b) = a, b
        in_a, in_b = members(c_a), members(c_b)
        sums_a, sums_b = np.zeros(in_a.shape), np.zeros(in_b.shape)
        for i in range(0, len(x_a), TILE_ROWS):
            rows = slice(i, i + TILE_ROWS)
            for j, d in _squared_distances(x_a[rows], x_b):
                np.sqrt(d, out=d)
                columns = slice(j, j + TILE_COLUMNS)
                sums_a[rows] += d @ in_b[columns]
                if not alike:
                    sums_b[columns] += d.T @ in_a[rows]
        found = [(ids_a, sums_a)] + ([] if alike else [(ids_b, sums_b)])
        return pd.concat([pd.DataFrame({"pid": ids} | {f"s{k}": s[:, k] for k in range(s.shape[1])}) for ids, s in found])

    return sums


def silhouettes(points: DataFrame, id_col: str, clusters: list[str], features: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per point and labelling: (b - a) / max(a, b) with Euclidean distances; 0 for a point alone in its cluster. Ids must be unique.

    ``clusters`` names the columns that hold the labellings. All share one pass over the distances,
    which is nearly all the work. The result has ``id_col``, those columns, and ``silhouette_<column>`` for each.
    """
    sizes = [{r[0]: r[1] for r in points.groupBy(F.col(c).cast("int")).count().collect()} for c in clusters]
    names = [sorted(own) for own in sizes]
    columns = [f"s{k}" for k in range(sum(map(len, names)))]
    found = _over_block_pairs(points, id_col, clusters, features, block_rows, _distance_sums(names),
                              ", ".join(["pid BIGINT", *[f"{s} DOUBLE" for s in columns]]))
    labels = [F.col(c).cast("int").alias(c) for c in clusters]
    each = found.groupBy("pid").agg(*[F.sum(s).alias(s) for s in columns]).join(
        points.select(F.col(id_col).cast("long").alias("pid"), *labels), "pid")
    out, at = [], 0
    for c, own, size in zip(clusters, names, sizes):
        sums = dict(zip(own, columns[at:]))
        at += len(own)
        # The unused nulls let greatest and least take few clusters.
        none = [F.lit(None).cast("double")] * 2
        a = F.greatest(*none, *[F.when(F.col(c) == k, F.col(s) / (size[k] - 1)) for k, s in sums.items() if size[k] > 1])
        b = F.least(*none, *[F.when(F.col(c) != k, F.col(s) / size[k]) for k, s in sums.items()])
        out.append(F.when(a.isNull(), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b)).alias(f"silhouette_{c}"))
    return each.select(F.col("pid").alias(id_col), *clusters, *out)


def silhouette(points: DataFrame, id_col: str, cluster: str, features: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The silhouettes of one labelling (see :func:`silhouettes`)."""
    return silhouettes(points, id_col, [cluster], features, block_rows).withColumnRenamed(f"silhouette_{cluster}", "silhouette")


def _largest_distances(a, b, alike: bool) -> pd.DataFrame:
    """The largest distance between members of each cluster of one block and each of another, in both orders."""
    (_, c_a, x_a), (_, c_b, x_b) = a, b
    names_a, starts_a = np.unique(c_a[:, 0], return_index=True)
    names_b, starts_b = np.unique(c_b[:, 0], return_index=True)
    most = np.zeros((len(names_a), len(names_b)))
    for k, (first, end) in enumerate(zip(starts_a, [*starts_a[1:], len(c_a)])):
        far = np.zeros(len(x_b))
        for i in range(first, end, TILE_ROWS):
            for j, d in _squared_distances(x_a[i:min(end, i + TILE_ROWS)], x_b):
                columns = slice(j, j + TILE_COLUMNS)
                far[columns] = np.maximum(far[columns], d.max(0))
        most[k] = np.sqrt(np.maximum.reduceat(far, starts_b))
    one, two = np.repeat(names_a, len(names_b)), np.tile(names_b, len(names_a))
    return pd.concat([pd.DataFrame({"cluster_a": p, "cluster_b": q, "d": most.ravel()}) for p, q in ((one, two), (two, one))])


def cluster_max_distances(points: DataFrame, id_col: str, cluster: str, features: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Largest Euclidean distance between members of every pair of clusters (cluster_a, cluster_b, d)."""
    found = _over_block_pairs(points, id_col, cluster, features, block_rows, _largest_distances,
                              "cluster_a INT, cluster_b INT, d DOUBLE")
    return found.groupBy("cluster_a", "cluster_b").agg(F.max("d").alias("d"))


@dataclass
class Centres:
    """Centres of clusters in the space of ``features``; a row belongs to the nearest."""

    features: list[str]
    at: np.ndarray
    cost: float

    def nearest(self) -> Column:
        """The number of the row's cluster."""
        apart = [sum(((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(self.features, c)), F.lit(0.0)) for c in self.at]
        return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(apart)]))["i"]


def _draws(ids: np.ndarray, run: int, turn: int) -> np.ndarray:
    """Even random numbers between 0 and 1 that depend on a row's id, the run and the turn only, not on partitions."""
    with np.errstate(over="ignore"):
        z = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((run * 64 + turn + 1) * 0xD1B54A32D192ED03 % 2 ** 64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
        return (((z ^ (z >> np.uint64(31))) >> np.uint64(12)).astype(float) + 0.5) * 2.0 ** -52


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centres, one column per centre."""
    return sum((x[:, i, None] - centres[:, i]) ** 2 for i in range(x.shape[1]))


def _next_starts(points: DataFrame, features: list[str], starts: list[np.ndarray], wanted: list[int], turn: int) -> list[np.ndarray]:
    """One more start for each run that wants it, drawn with a chance in proportion to the squared distance from its others."""
    def draw(batches):
        best: dict[int, tuple] = {}
        for batch in batches:
            if not len(batch):
                continue
            ids, x = batch["id"].to_numpy(), batch[features].to_numpy(float)
            for run, (own, k) in enumerate(zip(starts, wanted)):
                if len(own) == turn < k:
                    weight = _squares(x, own).min(1) if turn else np.ones(len(x))
                    with np.errstate(divide="ignore"):
                        late = -np.log(_draws(ids, run, turn)) / weight
                    i = int(late.argmin())
                    if np.isfinite(late[i]) and (run not in best or (late[i], ids[i]) < best[run][:2]):
                        best[run] = (float(late[i]), int(ids[i]), x[i].tolist())
        yield pd.DataFrame([(run, *found) for run, found in best.items()], columns=["run", "late", "id", "x"])

    found = points.mapInPandas(draw, "run int, late double, id long, x array<double>").groupBy("run").agg(
        F.min_by("x", F.struct("late", "id")).alias("x")).collect()
    more = {r["run"]: r["x"] for r in found}
    return [np.vstack([own, more[run]]) if run in more else own for run, own in enumerate(starts)]


def _matrices(features: list[str]):
    """Rows as blocks of numbers, which later passes read without converting them again."""
    def pack(batches):
        for batch in batches:
            x = batch[features].to_numpy(float)
            yield pd.DataFrame({"x": [np.ascontiguousarray(x[i:i + STEP_ROWS]).tobytes() for i in range(0, len(x), STEP_ROWS)]})

    return pack


def _centre_sums(runs: list[np.ndarray]):
    """For each centre of each run, the sums, number and squared distances of the rows nearest to it.

    All runs must have as many centres. The result is a table of runs x centres x (features + 2).
    """
    centres = np.stack(runs, 1)
    k, many, p = centres.shape
    lines = np.concatenate([-2 * centres, (centres * centres).sum(2, keepdims=True)], 2).reshape(k * many, p + 1)

    def sums(blocks) -> np.ndarray:
        total = np.zeros((k * many, p + 2))
        for block in blocks:
            x = np.frombuffer(block).reshape(-1, p)
            row = np.column_stack([x, np.ones(len(x)), (x * x).sum(1)])
            # Squared distances less the row's own square, which is the same for all centres.
            d = (lines @ row[:, :-1].T).reshape(k, many, len(x))
            least = d.min(0)
            near, free = np.empty(d.shape), np.ones(least.shape, bool)
            for c in range(k):
                hit = (d[c] <= least) & free
                free &= ~hit
                near[c] = hit
            total += near.reshape(k * many, -1) @ row
        return total.reshape(k, many, p + 2).swapaxes(0, 1)

    return sums


def kmeans(points: DataFrame, id_col: str, features: list[str], ks, restarts: int = 20, rounds: int = 100, tol: float = 1e-6
           ) -> dict[int, Centres]:
    """For each k the best of several k-means runs, by the sum of squared distances to the nearest centre.

    Runs start from k-means++ (Arthur and Vassilvitskii 2007) and take Lloyd's steps until no centre
    moves by more than ``tol``. All runs share each pass over the rows, so there are as many passes as
    the longest run has steps. Clusters are numbered in order of their centres.
    """
    rows = points.select(F.col(id_col).cast("long").alias("id"), *[F.col(f).cast("double").alias(f) for f in features])
    wanted = [k for k in ks for _ in range(restarts)]
    runs = [np.zeros((0, len(features)))] * len(wanted)
    for turn in range(max(wanted)):
        runs = _next_starts(rows, features, runs, wanted, turn)
    blocks = materialize(rows.mapInPandas(_matrices(features), "x binary"))
    costs, moving = [0.0] * len(runs), [r for r, own in enumerate(runs) if len(own)]
    for _ in range(rounds):
        if not moving:
            break
        alike = [[r for r in moving if len(runs[r]) == k] for k in sorted({len(runs[r]) for r in moving})]
        steps = [_centre_sums([runs[r] for r in same]) for same in alike]

        def step(batches):
            total = 0
            for batch in batches:
                for block in batch["x"]:
                    total = total + np.concatenate([sums([block]).ravel() for sums in steps])
            if np.ndim(total):
                yield pd.DataFrame({"sums": [total.tobytes()]})

        total = sum(np.frombuffer(part["sums"]) for part in blocks.mapInPandas(step, "sums binary").collect())
        at, still = 0, []
        for r in [r for same in alike for r in same]:
            own = runs[r]
            size = len(own) * (len(features) + 2)
            sums = total[at:at + size].reshape(len(own), -1)
            at += size
            count = sums[:, -2:-1]
            runs[r] = np.where(count > 0, sums[:, :-2] / np.maximum(count, 1), own)
            # Squares of rows, less twice their products with the centre, plus its own square for each.
            costs[r] = max(0.0, float((sums[:, -1] - 2 * (sums[:, :-2] * own).sum(1) + count[:, 0] * (own * own).sum(1)).sum()))
            if (((runs[r] - own) ** 2).sum(1) > tol * tol).any():
                still.append(r)
        moving = still
    best = {k: min((r for r, w in enumerate(wanted) if w == k), key=lambda r: costs[r]) for k in ks}
    return {k: Centres(features, runs[r][np.lexsort(runs[r].T[::-1])], costs[r]) for k, r in best.items()}


def complete_linkage_merges(dist: np.ndarray, sizes: np.ndarray):
    """Agglomerate with complete linkage from a start partition; returns merges and a label function.

    ``dist`` holds the complete-linkage distances between the starting groups.
    Each merge is (step, left, right, height, size), ids numbered as usual:
    starting groups 0..m-1, the group formed at step s gets id m + s - 1.
    """
    m = len(sizes)
    d = dist.astype(float).copy()
    np.fill_diagonal(d, np.inf)
    active = list(range(m))
    ids = list(range(m))
    size = list(sizes.astype(int))
    members = [[i] for i in range(m)]
    merges, history = [], []
    for step in range(1, m):
        sub = d[np.ix_(active, active)]
        flat = int(np.argmin(sub))
        i, j = divmod(flat, len(active))
        a, b = active[i], active[j]
        if a > b:
            a, b = b, a
        h = d[a, b]
        new_size = size[a] + size[b]
        merges.append((step, int(min(ids[a], ids[b])), int(max(ids[a], ids[b])), float(h), int(new_size)))
        d[a, :] = np.maximum(d[a, :], d[b, :])
        d[:, a] = d[a, :]
        d[a, a] = np.inf
        size[a] = new_size
        ids[a] = m + step - 1
        members[a] = members[a] + members[b]
        active.remove(b)
        history.append([sorted(members[k]) for k in active])
    return merges, history


def cut_labels(history, m: int, k: int) -> dict[int, int]:
    """Start group -> cluster label (0..k-1, ordered by smallest member) when k clusters remain."""
    groups = history[m - k - 1] if m > k else [[i] for i in range(m)]
    groups = sorted(groups, key=lambda g: g[0])
    return {g: lab for lab, grp in enumerate(groups) for g in grp}
