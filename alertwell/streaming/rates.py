"""Alert rates per topic and hour of message time, kept current by a stream.

The stream counts alerts per (topic, hour, key) in Spark's state store. No
watermark is set: a late message updates its own hour however late it comes.
The result is read from the state itself, as of the last finished micro-batch:
one row for each group, however many micro-batches there were. So the stream
writes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertwell.operators.envelope import hour_floor
from alertwell.sources.log import is_valid
from alertwell.streaming.batches import few_state_stores


def key_counts(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Running count of valid, timed messages per topic, UTC hour and key (a stateful aggregate)."""
    valid = messages.where(F.col("topic").isin(list(topics)) & is_valid() & (F.col("timestampType") != -1))
    hours = valid.withColumn("window_start", hour_floor(F.col("timestamp")))
    return hours.groupBy("topic", "window_start", "key").agg(F.count(F.lit(1)).alias("alerts"))


def start_hourly_rates(stream: DataFrame, topics: list[str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the rate stream, whose counts are kept under ``checkpoint``."""
    counts = key_counts(stream, topics).writeStream.outputMode("update").format("noop")
    with few_state_stores(stream.sparkSession):
        return counts.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def hourly_rates(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current rates: per topic and hour, alerts and distinct non-NULL keys."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.groupBy("key.topic", "key.window_start").agg(
        F.sum("value.count").cast("bigint").alias("alerts"), F.count("key.key").alias("distinct_keys")
    )
