"""Distance to the k-th nearest neighbour, exact and without comparing all pairs.

Space is cut into boxes that hold about equally many points. A point's nearest
neighbours in its own box bound the distance sought, so only boxes within that
distance are searched then. Equal points are one point with a count. The cuts
come from a bounded sample, which decides about speed but not about results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.session import ship_package, state_root

BOX = 2_000  # points that a box should hold
SAMPLED = 200_000  # points that decide where to cut


def boxes_of(points: np.ndarray, number: int) -> np.ndarray:
    """About ``number`` boxes as (box, lower or upper corner, dimension); together they are all of space.

    A box has its lower faces but not its upper ones.
    """
    width = points.shape[1]
    found, todo = [], [(points, np.full(width, -np.inf), np.full(width, np.inf), number)]
    while todo:
        inside, low, high, share = todo.pop()
        spread = np.ptp(inside, axis=0) if len(inside) else np.zeros(width)
        at = int(np.argmax(spread))
        if share < 2 or spread[at] == 0:
            found.append((low, high))
            continue
        cut = np.quantile(inside[:, at], (share // 2) / share)
        if cut == inside[:, at].min():  # many points share the lowest value: cut above them
            cut = inside[inside[:, at] > cut, at].min()
        left, below, above = inside[:, at] < cut, high.copy(), low.copy()
        below[at] = above[at] = cut
        todo += [(inside[left], low, below, share // 2), (inside[~left], above, high, share - share // 2)]
    return np.array(found)


def _nearest(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each asked point, distances to the nearest held ones in order and how many each stands for, without the point itself."""
    points, copies = np.stack(held["point"]), held["copies"].to_numpy()
    for own in asked["point"]:
        away = np.sqrt(((points - own) ** 2).sum(axis=1))
        near = np.argpartition(away, k)[: k + 1] if len(away) > k + 1 else np.arange(len(away))
        near = near[np.argsort(away[near], kind="stable")]
        yield away[near], copies[near] - (points[near] == own).all(axis=1)


def neighbour_distances(points: DataFrame, k: int) -> DataFrame:
    """Per different ``family`` and ``point``: the ``distance`` to the ``k``-th nearest other row of the family.

    ``point`` is an array of finite doubles, equally long in all rows. The
    distance is NULL if a family has too few rows. Families are few.
    """
    spark = points.sparkSession
    ship_package(spark)
    state_root(spark)
    key = ["family", "point"]
    spots = points.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    sizes = {r["family"]: r["n"] for r in spots.groupBy("family").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = min(1.0, SAMPLED / max(1, sum(sizes.values())))
    sample = spots.where(F.pmod(F.xxhash64("point"), F.lit(1_000_000)) < share * 1_000_000).select(*key).toPandas()
    space = {family: boxes_of(np.stack(rows), 1 + sizes[family] // BOX) for family, rows in sample.groupby("family", dropna=False)["point"]}
    everywhere = np.array([[[-np.inf], [np.inf]]])

    def own_box(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            boxes = [space.get(family, everywhere) for family in batch["family"]]
            yield batch.assign(box=[int(np.argmax(((b[:, 0] <= p) & (p < b[:, 1])).all(axis=1))) for b, p in zip(boxes, batch["point"])])

    def bounded(rows: pd.DataFrame) -> pd.DataFrame:
        reach = []
        for away, copies in _nearest(rows, rows, k):
            enough = np.flatnonzero(np.cumsum(copies) >= k)
            reach.append(away[enough[0]] if len(enough) else np.inf)
        return rows[key].assign(reach=reach)

    def within_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for family, p, reach in batch[[*key, "reach"]].itertuples(index=False):
                b = space.get(family, everywhere)
                outside = np.maximum(np.maximum(b[:, 0] - p, p - b[:, 1]), 0)
                near.append(np.flatnonzero(np.sqrt((outside**2).sum(axis=1)) <= reach))
            yield batch[key].assign(boxes=near)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame(columns=[*key, "away", "copies"])
        found = list(_nearest(asked, held, k))
        return asked[key].assign(away=[a for a, _ in found], copies=[c for _, c in found])

    placed = spots.mapInPandas(own_box, "family string, point array<double>, copies long, box int").checkpoint()
    reach = placed.groupBy("family", "box").applyInPandas(bounded, "family string, point array<double>, reach double")
    asked = reach.mapInPandas(within_reach, "family string, point array<double>, boxes array<int>").select(*key, F.explode("boxes").alias("box"))
    near = asked.groupBy("family", "box").cogroup(placed.groupBy("family", "box")).applyInPandas(
        search, "family string, point array<double>, away array<double>, copies array<long>"
    )
    ordered = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("away", "copies"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("distance"))
    kth = F.aggregate(ordered, start, lambda so_far, one: F.when(so_far["n"] >= k, so_far).otherwise(
        F.struct((so_far["n"] + one["copies"]).alias("n"), one["away"].alias("distance"))))
    return near.groupBy(*key).agg(kth.alias("kth")).select(*key, F.when(F.col("kth.n") >= k, F.col("kth.distance")).alias("distance"))
