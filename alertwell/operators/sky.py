"""Sky-position matching and grouping as equi-joins on grid cells.

Positions become unit vectors, and space is cut into cubes several times the
chord of the match radius. Each point of one side lands in exactly one cube;
each point of the other side is copied into every cube its search box
touches (one cube usually, at most eight). The join is then an equi-join on
the cube (and, for time windows, a time bucket), which Spark hashes across
all executors: there is no all-pairs product, no special case at ra 0/360
or the poles, and a dense region splits over time buckets and cubes. The
exact great-circle distance is checked after the join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwell.operators.components import component_labels

ARCSEC = 1.0 / 3600.0


def unit_vector(ra_deg: Column, dec_deg: Column) -> tuple[Column, Column, Column]:
    ra, dec = F.radians(ra_deg), F.radians(dec_deg)
    return F.cos(dec) * F.cos(ra), F.cos(dec) * F.sin(ra), F.sin(dec)


def separation_arcsec(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle separation in arcseconds (haversine form, stable for tiny angles)."""
    d1, d2 = F.radians(dec1), F.radians(dec2)
    hav = F.pow(F.sin((d2 - d1) / 2), 2) + F.cos(d1) * F.cos(d2) * F.pow(F.sin(F.radians(ra2 - ra1) / 2), 2)
    return F.degrees(F.lit(2.0) * F.asin(F.sqrt(F.least(F.lit(1.0), hav)))) * F.lit(3600.0)


def chord(radius_arcsec: float) -> float:
    return 2.0 * math.sin(math.radians(radius_arcsec * ARCSEC) / 2.0)


def with_cell(df: DataFrame, ra: str, dec: str, cell: float) -> DataFrame:
    """Adds ``cx``, ``cy``, ``cz``: the cube holding the point."""
    x, y, z = unit_vector(F.col(ra), F.col(dec))
    return df.select(
        "*",
        F.floor(x / cell).alias("cx"),
        F.floor(y / cell).alias("cy"),
        F.floor(z / cell).alias("cz"),
    )


def with_neighbour_cells(df: DataFrame, ra: str, dec: str, cell: float, reach: float) -> DataFrame:
    """One row per cube that the box of half-width ``reach`` around the point touches."""
    x, y, z = unit_vector(F.col(ra), F.col(dec))

    def span(v: Column) -> Column:
        return F.sequence(F.floor((v - reach) / cell), F.floor((v + reach) / cell))

    return (
        df.withColumn("_sx", span(x))
        .withColumn("_sy", span(y))
        .withColumn("_sz", span(z))
        .withColumn("cx", F.explode("_sx"))
        .withColumn("cy", F.explode("_sy"))
        .withColumn("cz", F.explode("_sz"))
        .drop("_sx", "_sy", "_sz")
    )


def with_time_bucket(df: DataFrame, t: str, width: float) -> DataFrame:
    return df.withColumn("tb", F.floor(F.col(t) / width))


def with_neighbour_buckets(df: DataFrame, t: str, width: float, reach: float) -> DataFrame:
    return df.withColumn(
        "tb", F.explode(F.sequence(F.floor((F.col(t) - reach) / width), F.floor((F.col(t) + reach) / width)))
    )


def match_within(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float,
    time_window: float | None = None,
    cell_factor: float = 8.0,
) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows within ``radius_arcsec`` (and ``time_window``).

    Both sides carry ``ra``, ``dec`` (degrees) and, with a window, ``t``;
    other columns should be prefixed to stay apart. Each pair is produced
    once: ``left`` rows sit in one cell (and bucket), ``right`` rows are
    copied to each neighbour. Adds ``sep_arcsec``.
    """
    reach = chord(radius_arcsec) * 1.000001 + 1e-15
    cell = reach * cell_factor
    lcols = [F.col(c).alias(f"l_{c}") for c in left.columns]
    rcols = [F.col(c).alias(f"r_{c}") for c in right.columns]
    lhs = with_cell(left.select(*lcols), "l_ra", "l_dec", cell)
    rhs = with_neighbour_cells(right.select(*rcols), "r_ra", "r_dec", cell, reach)
    keys = ["cx", "cy", "cz"]
    if time_window is not None:
        width = 4.0 * time_window
        lhs = with_time_bucket(lhs, "l_t", width)
        rhs = with_neighbour_buckets(rhs, "r_t", width, time_window)
        keys.append("tb")
    pairs = lhs.join(rhs, keys).drop(*keys)
    pairs = pairs.withColumn("sep_arcsec", separation_arcsec(F.col("l_ra"), F.col("l_dec"), F.col("r_ra"), F.col("r_dec")))
    cond = F.col("sep_arcsec") <= F.lit(radius_arcsec)
    if time_window is not None:
        cond = cond & (F.abs(F.col("l_t") - F.col("r_t")) <= F.lit(time_window))
    return pairs.where(cond)


def group_within(points: DataFrame, radius_arcsec: float) -> DataFrame:
    """Groups of points linked within ``radius_arcsec``, over any number of hops: (``id``, ``group_id``).

    ``points`` has ``id``, ``ra`` and ``dec``; ``group_id`` is the smallest id
    of the group, and a point without a position is a group of its own. Points
    that share a cube whose diagonal is within the radius are one group
    already, so only one link is kept for each pair of neighbouring cubes and
    a position observed many times adds no pairs of its own.
    """
    side = chord(radius_arcsec) / math.sqrt(3.0) * 0.999999
    placed = with_cell(points.where(F.col("ra").isNotNull() & F.col("dec").isNotNull()), "ra", "dec", side)
    cubes = placed.groupBy("cx", "cy", "cz").agg(F.min("id").alias("cube"))
    placed = placed.join(cubes, ["cx", "cy", "cz"]).select("id", "cube", "ra", "dec")
    spots = placed.groupBy("ra", "dec").agg(F.min("cube").alias("cube"))
    between = (
        match_within(spots, spots, radius_arcsec)
        .where(F.col("l_cube") < F.col("r_cube"))
        .select(F.col("l_cube").alias("a"), F.col("r_cube").alias("b"))
        .distinct()
    )
    labels = component_labels(placed.select(F.col("id").alias("a"), F.col("cube").alias("b")).unionByName(between))
    return points.select("id").join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("group_id"))
