"""The five transport columns kept with every alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def timestamp_type() -> Column:
    """Timestamp kind as stored: 0 none, 1 create time, 2 log-append time.

    Spark's Kafka source numbers them -1, 0 and 1.
    """
    return (F.col("timestampType") + F.lit(1)).cast("int")


def timestamp_millis() -> Column:
    """Epoch milliseconds of the message time, truncated, or -1 without a time."""
    return F.when(F.col("timestampType") == -1, F.lit(-1).cast("bigint")).otherwise(
        F.unix_millis(F.col("timestamp"))
    )


def hour_floor(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour).cast("bigint") * hour)


def envelope_columns() -> list[Column]:
    return [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        timestamp_type().alias("timestamp_type"),
        timestamp_millis().alias("timestamp"),
    ]


def project_envelope(messages: DataFrame, *keep: str) -> DataFrame:
    """Topic, partition, offset, timestamp type and epoch-millisecond time (+ ``keep``)."""
    return messages.select(*envelope_columns(), *[F.col(c) for c in keep])


__all__ = ["ENVELOPE_NAMES", "envelope_columns", "hour_floor", "project_envelope", "timestamp_millis", "timestamp_type"]
