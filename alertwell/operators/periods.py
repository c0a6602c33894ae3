"""Periods of light curves: a least-squares sinusoid at every trial frequency.

How well a sinusoid fits depends on a few sums over the points, for each
frequency. Sums of parts of a light curve add up, so a curve of any length is
spread over tasks in parts of bounded size. Most curves are one part, and their
best frequency is found where the sums are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.session import ship_package

PART = 20_000  # points of a light curve that one task adds up at a time
EPOCH = 2_461_000.0  # times are counted from here: smaller numbers have exacter phases
MAGNITUDE = 20.0
SUMS = ["n", "y", "yy", "c", "s", "cc", "cs", "ss", "yc", "ys"]
EQUAL = 1e-9  # fits closer than this are equal; the lowest frequency wins


def trial_frequencies(lowest: float = 0.1, highest: float = 10.0, step: float = 0.005) -> np.ndarray:
    """Frequencies per day, both ends included."""
    return np.round(lowest + step * np.arange(int(round((highest - lowest) / step)) + 1), 9)


def sums_of(jd: np.ndarray, mag: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The sums a fit needs, one column for each of ``SUMS`` and one row for each frequency."""
    t, y = jd - EPOCH, mag - MAGNITUDE
    found = np.empty((len(frequencies), len(SUMS)))
    step = max(1, 2_000_000 // len(t))  # frequencies at once; bounds memory
    for i in range(0, len(frequencies), step):
        phase = 2 * np.pi * ((frequencies[i : i + step, None] * t) % 1.0)
        c, s = np.cos(phase), np.sin(phase)
        columns = [c.sum(1), s.sum(1), (c * c).sum(1), (c * s).sum(1), (s * s).sum(1), c @ y, s @ y]
        found[i : i + step] = np.column_stack([np.broadcast_to([len(t), y.sum(), y @ y], (len(c), 3)), *columns])
    return found


def explained_by(sums: np.ndarray) -> np.ndarray:
    """The share of the variance that the best sinusoid explains, by rows of sums.

    Where all points have one phase or two opposite ones, sine and cosine say
    the same, and one of them is left to fit.
    """
    n, y, yy, c, s, cc, cs, ss, yc, ys = sums.T
    total = yy - y * y / n
    cc, cs, ss, yc, ys = cc - c * c / n, cs - c * s / n, ss - s * s / n, yc - y * c / n, ys - y * s / n
    middle, half = (cc + ss) / 2, np.hypot((cc - ss) / 2, cs)
    angle = np.arctan2(2 * cs, cc - ss) / 2
    fitted = np.zeros(len(n))
    for spread, along in ((middle + half, yc * np.cos(angle) + ys * np.sin(angle)), (middle - half, ys * np.cos(angle) - yc * np.sin(angle))):
        some = spread > 1e-10 * n
        fitted[some] += along[some] ** 2 / spread[some]
    return np.clip(fitted / np.where(total > 0, total, np.inf), 0.0, 1.0)


def best_periods(points: DataFrame, frequencies: np.ndarray | None = None, least_points: int = 10) -> DataFrame:
    """The best period of each ``object_id`` and ``band`` with ``least_points`` or more (``jd``, ``mag``).

    Returns ``points``, the ``frequency`` per day whose sinusoid explains most of
    the variance (of equal ones the lowest), ``period_days`` and the share
    ``explained``. They are null if all magnitudes are equal.
    """
    ship_package(points.sparkSession)
    tried = trial_frequencies() if frequencies is None else frequencies
    key = ["object_id", "band"]
    sizes = points.groupBy(*key).agg(F.count(F.lit(1)).alias("points"), (F.min("mag") < F.max("mag")).alias("varies")).where(F.col("points") >= least_points)
    varied = points.join(sizes.where("varies"), key)
    part = F.pmod(F.xxhash64("jd"), F.ceil(F.col("points") / PART)).alias("part")
    parts = varied.groupBy(*key, part, (F.col("points") <= PART).alias("whole")).agg(F.collect_list("jd").alias("jd"), F.collect_list("mag").alias("mag"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for jd, mag in zip(batch["jd"], batch["mag"]):
                explained = explained_by(sums_of(np.array(jd), np.array(mag), tried))
                best = int(np.argmax(explained >= explained.max() - EQUAL))
                found.append((tried[best], explained[best]))
            yield batch[key].assign(frequency=[f for f, _ in found], explained=[e for _, e in found])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for object_id, band, jd, mag in zip(*(batch[c] for c in (*key, "jd", "mag"))):
                yield pd.DataFrame(sums_of(np.array(jd), np.array(mag), tried), columns=SUMS).assign(frequency=tried, object_id=object_id, band=band)[[*key, "frequency", *SUMS]]

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[*key, "frequency"]].assign(explained=explained_by(batch[SUMS].to_numpy()))

    fit = "object_id string, band string, frequency double"
    short = parts.where("whole").select(*key, "jd", "mag").mapInPandas(whole, f"{fit}, explained double")
    sums = parts.where("NOT whole").select(*key, "jd", "mag").mapInPandas(partial, f"{fit}, {', '.join(f'{c} double' for c in SUMS)}")
    fits = sums.groupBy(*key, "frequency").agg(*[F.sum(c).alias(c) for c in SUMS]).mapInPandas(together, f"{fit}, explained double")
    most = fits.groupBy(*key).agg(F.max("explained").alias("most"))
    long = fits.join(most, key).where(F.col("explained") >= F.col("most") - EQUAL).groupBy(*key).agg(F.min(F.struct("frequency", "explained")).alias("best"))
    best = short.unionByName(long.select(*key, "best.*"))
    return sizes.join(best, key, "left").select(*key, "points", "frequency", (1 / F.col("frequency")).alias("period_days"), "explained")
