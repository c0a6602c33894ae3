"""The present state of every object, kept current while alerts stream in.

A stream drops alerts that it has seen before and folds the others into one
row per object, in Spark's state store. Order of arrival doesn't matter: late
alerts count by their observation time. Readers take the rows from the stored
state, as of the last finished micro-batch, so a look at the objects costs one
row each and no message is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertwell.operators.decode import decode_packets
from alertwell.plans.common import struct_of
from alertwell.sources.log import subscribed, valid_messages
from alertwell.streaming.batches import few_state_stores

PAYLOAD = "alert_id bigint, object_id string, candidate struct<jd:double,band:string,mag:float>"
STATE = (
    "struct<alerts:bigint, first_jd:double, last:struct<jd:double,order:bigint,band:string,mag:double>, "
    "peak:struct<missing:boolean,mag:double,jd:double>>"
)


def object_states(alerts: DataFrame) -> DataFrame:
    """Per object: number of different alerts, first time, latest alert and brightest one (a stateful aggregate).

    ``alerts`` has ``alert_id``, ``object_id``, ``jd``, ``band`` and ``mag``.
    """
    latest = F.struct("jd", (-F.col("alert_id")).alias("order"), "band", "mag")  # of equal times the smallest id
    peak = F.struct(F.col("mag").isNull().alias("missing"), "mag", "jd")
    return alerts.dropDuplicates(["alert_id"]).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("jd").alias("first_jd"), F.max(latest).alias("last"), F.min(peak).alias("peak")
    )


def start_object_table(stream: DataFrame, topics: list[str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the upkeep over a message stream; the objects are stored under ``checkpoint``."""
    alerts = decode_packets(valid_messages(subscribed(stream, topics)).select("value"), struct_of(PAYLOAD))
    alerts = alerts.where("object_id IS NOT NULL").select(
        "alert_id", "object_id", "candidate.jd", "candidate.band", F.col("candidate.mag").cast("double").alias("mag")
    )
    writer = object_states(alerts).writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    with few_state_stores(stream.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def object_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per object as of the last finished micro-batch."""
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return state.select("key.object_id", F.col("value").cast(STATE).alias("v")).select(
        "object_id", "v.alerts", "v.first_jd", F.col("v.last.jd").alias("last_jd"), (-F.col("v.last.order")).alias("last_alert_id"),
        F.col("v.last.band").alias("last_band"), F.col("v.last.mag").alias("last_mag"),
        F.col("v.peak.mag").alias("peak_mag"), F.col("v.peak.jd").alias("peak_jd"),
    )
