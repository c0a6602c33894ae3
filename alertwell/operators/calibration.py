"""Magnitude offsets between exposures, solved jointly from the objects that they share.

Each magnitude is taken as the brightness of its object plus the offset of its
frame (a field in one night, say), with the least sum of squared residuals. The
brightnesses follow from the offsets, which leaves one equation for each frame.
Conjugate gradients solve them: a step is two joins and two sums over the table
of which object is in which frame, and only four totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.operators.components import component_labels
from alertwell.session import state_root

EXACT = 1e-9  # steps end when offsets would move by less, in magnitudes


def _pulled(seen: DataFrame, column: str) -> DataFrame:
    """Per frame, the column's sum over its alerts after taking off each object's mean."""
    mean = seen.groupBy("object").agg((F.sum(F.col("n") * F.col(column)) / F.sum("n")).alias("mean"))
    return seen.join(mean, "object").groupBy("frame").agg(F.sum(F.col("n") * (F.col(column) - F.col("mean"))).alias("pulled"))


def joint_offsets(alerts: DataFrame) -> DataFrame:
    """(``frame``, ``group_size``, ``offset``) for all frames of ``alerts`` (``object``, ``frame``, ``mag``).

    Frames that share an object are linked, over any number of hops. Offsets
    of linked frames average 0, each frame counting once; ``group_size`` is
    their number. Frames may be of any type that can be ordered.
    """
    state_root(alerts.sparkSession)
    seen = alerts.groupBy("object", "frame").agg(F.count(F.lit(1)).alias("n"), F.avg("mag").alias("mag")).checkpoint()
    sizes = seen.groupBy("frame").agg(F.sum("n").alias("n"))
    state = sizes.join(_pulled(seen, "mag"), "frame").select(
        "frame", "n", F.lit(0.0).alias("offset"), F.col("pulled").alias("rest"), (F.col("pulled") / F.col("n")).alias("step")
    )
    while True:
        moved = _pulled(seen.join(state.select("frame", "step"), "frame"), "step")
        state = state.join(moved, "frame").checkpoint()
        rest, pulled, n = F.col("rest"), F.col("pulled"), F.col("n")
        total, left, along, both, most = state.agg(
            F.sum("n"), F.sum(rest * rest / n), F.sum(F.col("step") * pulled), F.sum(rest * pulled / n), F.sum(pulled * pulled / n)
        ).first()
        if not total or left <= EXACT**2 * total or along <= 0:
            break
        size = left / along
        onward = max(0.0, left - 2 * size * both + size * size * most) / left
        rest = rest - size * pulled
        state = state.select("frame", "n", (F.col("offset") + size * F.col("step")).alias("offset"), rest.alias("rest"), (rest / n + onward * F.col("step")).alias("step"))

    first = seen.groupBy("object").agg(F.min("frame").alias("first"))
    labels = component_labels(seen.join(first, "object").select("frame", "first"))
    solved = state.join(labels, F.col("frame") == F.col("id"), "left").select("frame", "offset", F.coalesce("component", "frame").alias("component"))
    groups = solved.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"), F.avg("offset").alias("mean"))
    return solved.join(groups, "component").select("frame", "group_size", (F.col("offset") - F.col("mean")).alias("offset"))
