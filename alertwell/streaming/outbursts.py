"""Outbursts of objects, reported while a stream runs and corrected when late detections arrive.

An outburst is a detection at least one magnitude brighter than the object's
previous one in the same band. What is previous follows from observation times,
not from arrival: a late detection can create, change or revoke reports on
others. So the stream keeps the detections of each object and band as keyed
state, compares its reports before and after each micro-batch, and writes only
those that changed. The final reports are the same however the messages are
split into micro-batches, and after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertwell.operators.decode import decode_packets
from alertwell.plans.common import struct_of
from alertwell.sources.log import subscribed, valid_messages
from alertwell.streaming.batches import apply_each_batch, few_state_stores

PAYLOAD = "alert_id bigint, object_id string, candidate struct<jd:double,band:string,mag:float>"
KEPT = "alert_ids array<long>, jds array<double>, mags array<double>"
REPORT = "alert_id long, object_id string, band string, jd double, mag double, prev_jd double, prev_mag double"


def reports(ids: np.ndarray, jds: np.ndarray, mags: np.ndarray, rise: float) -> dict[int, tuple[float, float, float, float]]:
    """Outbursts by alert id as jd, magnitude, and those of the previous detection.

    Detections come in order of time, then of alert id. The previous one is the
    first of the latest earlier time. Without a magnitude (NaN) there is no rise.
    """
    if not len(ids):
        return {}
    opens = np.flatnonzero(np.append(True, jds[1:] != jds[:-1]))
    group = np.cumsum(np.append(True, jds[1:] != jds[:-1])) - 1
    before = opens[np.maximum(group - 1, 0)]
    found = np.flatnonzero((group > 0) & (mags[before] - mags >= rise))
    return {int(ids[i]): (float(jds[i]), float(mags[i]), float(jds[before[i]]), float(mags[before[i]])) for i in found}


def changed_reports(detections: DataFrame, rise: float = 1.0) -> DataFrame:
    """Reports that each micro-batch of detections changed; a revoked one has ``valid`` false.

    The state of an object and band grows with its different alerts, that is
    with the exposures that saw it; alerts sent again add nothing.
    """

    def update(key: tuple[str, str], batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        ids, jds, mags = (np.array(kept) for kept in state.get) if state.exists else (np.empty(0, np.int64), np.empty(0), np.empty(0))
        before = reports(ids, jds, mags, rise)
        new = pd.concat(batches).drop_duplicates("alert_id")
        new = new[~new["alert_id"].isin(ids)]
        ids = np.concatenate([ids.astype(np.int64), new["alert_id"].to_numpy(np.int64)])
        jds, mags = (np.concatenate([old.astype(float), new[c].to_numpy(float)]) for old, c in ((jds, "jd"), (mags, "mag")))
        order = np.lexsort((ids, jds))
        ids, jds, mags = ids[order], jds[order], mags[order]
        state.update((ids.tolist(), jds.tolist(), mags.tolist()))
        after = reports(ids, jds, mags, rise)
        rows = [(i, *key, *now, True) for i, now in after.items() if before.get(i) != now]
        rows += [(i, *key, *was, False) for i, was in before.items() if i not in after]
        if rows:
            yield pd.DataFrame(rows, columns=["alert_id", "object_id", "band", "jd", "mag", "prev_jd", "prev_mag", "valid"])

    return detections.groupBy("object_id", "band").applyInPandasWithState(update, f"{REPORT}, valid boolean", KEPT, "update", "NoTimeout")


def start_outbursts(stream: DataFrame, topics: list[str], sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the watch over a message stream; changed reports of each micro-batch go to ``sink/epoch=<id>``."""
    alerts = decode_packets(valid_messages(subscribed(stream, topics)).select("value"), struct_of(PAYLOAD))
    detections = alerts.select("alert_id", "object_id", "candidate.jd", "candidate.band", F.col("candidate.mag").cast("double").alias("mag"))
    known = detections.where("alert_id IS NOT NULL AND object_id IS NOT NULL AND band IS NOT NULL AND abs(jd) < 1e9")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    with few_state_stores(stream.sparkSession):
        return apply_each_batch(changed_reports(known), checkpoint, write, trigger, output_mode="update")


def outbursts(spark: SparkSession, sink: str) -> DataFrame:
    """The reports that hold now: of each alert the last one, unless it was revoked."""
    columns = [part.split()[0] for part in REPORT.split(", ")]
    last = spark.read.parquet(sink).groupBy("alert_id").agg(F.max_by(F.struct(*columns[1:], "valid"), "epoch").alias("last"))
    return last.where("last.valid").select("alert_id", *[f"last.{c}" for c in columns[1:]])
