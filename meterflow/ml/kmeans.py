"""K-means for several numbers of clusters at once.

Each pass over the points moves the centres of all fits together. Points are packed into blocks that
numpy handles as one matrix; only sums per cluster come back from a task, whatever the number of points.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel

# Tasks get these functions along with their work, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rounds of drawing candidates for the first centres, and how many are drawn in each per cluster.
DRAWS = 5
DRAWN_PER_CLUSTER = 4
#: Starts tried on the weighted candidates; the best one is used.
STARTS = 10
#: With many more points than this, a fit first runs over about this many, drawn at random, and goes on from there over all.
FIRST_POINTS = 1_000_000


def pack_points(rows: DataFrame, column: str) -> RDD:
    """The arrays of `column` as matrices of many points each, kept for the passes over them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"points": pa.array([values.tobytes()], pa.binary()), "n": pa.array([batch.num_rows], pa.int64())})

    packed = rows.select(column).mapInArrow(pack, "points binary, n bigint")
    return packed.rdd.map(lambda r: np.frombuffer(r["points"]).reshape(r["n"], -1)).persist(StorageLevel.MEMORY_AND_DISK)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One row per centre, one column per point."""
    apart = (centres**2).sum(1)[:, None] - 2 * (centres @ points.T) + (points**2).sum(1)
    return np.maximum(apart, 0.0)


def _cluster_sums(table: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per nearest centre: the number of points, their sum, the sum of their squares and of their squared distances.

    `table` has one column per point: 1, its coordinates and its square."""
    apart = np.column_stack([(centres**2).sum(1), -2 * centres, np.ones(len(centres))]) @ table
    least = apart.min(0)
    nearest = apart == least
    if np.count_nonzero(nearest) > table.shape[1]:  # equally near centres: the first one counts
        nearest = apart.argmin(0) == np.arange(len(centres))[:, None]
    member = nearest.astype(float)
    return np.column_stack([member @ table.T, member @ np.maximum(least, 0.0)])


def _sums(points: RDD, fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """`_cluster_sums` over all points for each fit, in one pass."""

    def part(blocks: Iterator[np.ndarray]) -> Iterator[dict[int, np.ndarray]]:
        total = {k: np.zeros((len(c), c.shape[1] + 3)) for k, c in fits.items()}
        for block in blocks:
            table = np.vstack([np.ones(len(block)), block.T, (block**2).sum(1)])
            for k, centres in fits.items():
                total[k] += _cluster_sums(table, centres)
        yield total

    parts = points.mapPartitions(part).collect()
    return {k: np.sum([p[k] for p in parts], axis=0) for k in fits}


def _draw(points: RDD, count: int, seed: Sequence[int], known: np.ndarray | None) -> np.ndarray:
    """`count` points drawn at random, the likelier the farther they are from the `known` ones."""

    def part(index: int, blocks: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        random = np.random.default_rng([*seed, index])
        for block in blocks:
            weight = np.ones(len(block)) if known is None else squared_distances(block, known).min(0)
            far = np.flatnonzero(weight > 1e-12)
            keys = random.exponential(size=len(far)) / weight[far]
            first = np.argsort(keys)[:count]
            yield keys[first], block[far[first]]

    def fewest(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        best = None
        for keys, drawn in parts:
            if best is not None:
                keys, drawn = np.concatenate([best[0], keys]), np.concatenate([best[1], drawn])
            first = np.argsort(keys, kind="stable")[:count]
            best = keys[first], drawn[first]
        if best is not None:
            yield best

    found = next(fewest(iter(points.mapPartitionsWithIndex(lambda i, blocks: fewest(part(i, blocks))).collect())))
    return found[1]


def _start(candidates: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """k-means++ and its refinement on weighted candidates: the cost and the centres."""
    chosen = candidates[[random.choice(len(candidates), p=weights / weights.sum())]]
    while len(chosen) < k:
        chance = weights * squared_distances(candidates, chosen).min(0)
        if chance.sum() <= 0:
            break
        chosen = np.vstack([chosen, candidates[random.choice(len(candidates), p=chance / chance.sum())]])
    for _ in range(30):
        member = (squared_distances(candidates, chosen).argmin(0) == np.arange(len(chosen))[:, None]) * weights
        size = member.sum(1)[:, None]
        chosen = np.where(size > 0, member @ candidates / np.where(size > 0, size, 1), chosen)
    return float((weights * squared_distances(candidates, chosen).min(0)).sum()), chosen


def first_centres(points: RDD, ks: Sequence[int], seed: int) -> dict[int, np.ndarray]:
    """Centres to start from. Candidates are drawn from all points in a few rounds, each round far from
    those before, and weighted by the points nearest to them; k-means++ picks among them."""
    candidates = _draw(points, 1, (seed, 0), None)
    for turn in range(1, DRAWS + 1):
        candidates = np.unique(np.vstack([candidates, _draw(points, DRAWN_PER_CLUSTER * max(ks), (seed, turn), candidates)]), axis=0)
    weights = _sums(points, {0: candidates})[0][:, 0]
    return {k: min((_start(candidates, weights, k, np.random.default_rng([seed, k, i])) for i in range(STARTS)), key=lambda s: s[0])[1] for k in ks}


def _some(points: RDD, share: float, seed: int) -> RDD:
    """Each point with the chance `share`, in few blocks, kept for the passes over them."""

    def part(index: int, blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        random = np.random.default_rng([seed, index])
        drawn = [block[random.random(len(block)) < share] for block in blocks]
        if drawn:
            yield np.concatenate(drawn)

    tasks = min(points.getNumPartitions(), points.context.defaultParallelism)
    return points.mapPartitionsWithIndex(part).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def _settle(points: RDD, centres: dict[int, np.ndarray], max_iter: int, tol: float) -> dict[int, np.ndarray]:
    """Move the centres of each fit to the means of their points until none moves by more than `tol`, or for `max_iter` passes."""
    centres = dict(centres)
    moving = set(centres)
    for _ in range(max_iter):
        if not moving:
            break
        for k, sums in _sums(points, {k: centres[k] for k in moving}).items():
            size = sums[:, :1]
            new = np.where(size > 0, sums[:, 1:-2] / np.where(size > 0, size, 1), centres[k])
            if (((new - centres[k]) ** 2).sum(1) <= tol**2).all():
                moving.discard(k)
            centres[k] = new
    return centres


def fit(points: RDD, ks: Sequence[int], seed: int, max_iter: int, tol: float) -> dict[int, np.ndarray]:
    """The centres for each k. A fit ends when none of its centres moves by more than `tol`, or after `max_iter` passes.

    Most of the way is the same for a part of the points as for all. With many points it is gone on a
    part, so that few passes over all of them are left; these always decide where the centres end.
    """
    count = points.map(len).sum()
    if count <= 2 * FIRST_POINTS:
        return _settle(points, first_centres(points, ks, seed), max_iter, tol)
    some = _some(points, FIRST_POINTS / count, seed)
    try:
        near = _settle(some, first_centres(some, ks, seed), max_iter, tol)
    finally:
        some.unpersist()
    return _settle(points, near, max_iter, tol)


def scores(points: RDD, fits: dict[int, np.ndarray]) -> dict[int, tuple[float | None, float]]:
    """For each fit the mean silhouette, by squared Euclidean distance, and the sum of squared distances to
    the centres. The silhouette is None when fewer than two clusters have points.

    A point's mean distance to a cluster follows from the cluster's sums, so no pairs are made.
    """
    sums = _sums(points, fits)

    def silhouettes(block: np.ndarray, centres: np.ndarray, of: np.ndarray) -> float:
        own = squared_distances(block, centres).argmin(0)
        size, here = of[:, 0], np.arange(len(block))
        some = np.where(size > 0, size, 1)[:, None]
        mean = (of[:, -2:-1] / some) - 2 * (of[:, 1:-2] / some) @ block.T + (block**2).sum(1)
        mean = np.where(size[:, None] > 0, np.maximum(mean, 0.0), np.inf)
        mates = size[own]
        inside = mean[own, here] * mates / np.maximum(mates - 1, 1)
        mean[own, here] = np.inf
        outside = mean.min(0)
        larger = np.maximum(inside, outside)
        return float(np.where((mates > 1) & (larger > 0), (outside - inside) / np.where(larger > 0, larger, 1), 0.0).sum())

    scored = {k: c for k, c in fits.items() if (sums[k][:, 0] > 0).sum() > 1}
    total = _total(points, lambda block: np.array([silhouettes(block, c, sums[k]) for k, c in scored.items()])) if scored else []
    mean = {k: float(t / sums[k][:, 0].sum()) for k, t in zip(scored, total, strict=True)}
    return {k: (mean.get(k), float(sums[k][:, -1].sum())) for k in fits}


def _total(points: RDD, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    return np.sum(points.mapPartitions(lambda blocks: [sum(map(value, blocks))]).filter(lambda v: np.ndim(v) > 0).collect(), axis=0)
