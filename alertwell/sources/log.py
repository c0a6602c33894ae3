"""The message log: batch and streaming reads, topic subscriptions, peeking.

A log is anything with the columns of Spark's Kafka source (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``) plus an optional transport ``error``. In production it is a
Kafka topic set; offline it is a Parquet export of the same columns. Both
read paths return the same columns, so every operator works on either.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwell.config import DEFAULT_BATCH, MESSAGE_SCHEMA

LITERAL_RANGES = 64  # a filter of many more is too long for Spark to compile


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole retained log as a batch DataFrame (a Parquet export)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_log(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """The log export as a stream; each micro-batch takes whole files.

    ``path`` may name one file or a folder of log segments. Spark's file
    source tracks which files it has read in the query checkpoint, so a
    restarted query resumes after the last committed micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # A single file is read through a glob anchored at its folder.
        base = posixpath.dirname(path)
        return reader.option("basePath", base).parquet(path[: -len(".parquet")] + "*.parquet")
    return reader.parquet(path)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    max_messages: int = DEFAULT_BATCH,
    **options: str,
) -> DataFrame:
    """A Kafka subscription with at most ``max_messages`` per micro-batch.

    Starts at the earliest retained offsets on a fresh checkpoint; afterwards
    the checkpoint holds the read position. The Kafka source has no transport
    error column (failed fetches fail the query), so ``error`` is NULL.
    Messages that expired before they were read fail the query too, unless
    ``failOnDataLoss`` is passed as ``"false"``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(max_messages))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().withColumn("error", F.lit(None).cast("string"))


def kafka_range(
    partitions: dict[str, int], starts: list[tuple[str, int, int]] = (), ends: list[tuple[str, int, int]] = ()
) -> dict[str, str]:
    """Options of a Kafka batch read from ``starts`` to before ``ends``, given as topic, partition and offset.

    ``partitions`` has the number of partitions of each topic. One without a
    start is read from its earliest retained message, one without an end up to
    its latest. Positions of other topics are left out.
    """

    def offsets(known: list[tuple[str, int, int]], otherwise: int) -> str:
        at = {(topic, partition): offset for topic, partition, offset in known}
        return json.dumps({t: {str(p): at.get((t, p), otherwise) for p in range(n)} for t, n in partitions.items()})

    return {
        "assign": json.dumps({t: list(range(n)) for t, n in partitions.items()}),
        "startingOffsets": offsets(starts, -2),
        "endingOffsets": offsets(ends, -1),
    }


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    partitions: dict[str, int],
    starts: list[tuple[str, int, int]] = (),
    ends: list[tuple[str, int, int]] = (),
    **options: str,
) -> DataFrame:
    """A stretch of Kafka topics as a batch DataFrame with the columns of ``read_log``; see ``kafka_range``."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    return reader.options(**kafka_range(partitions, starts, ends), **options).load().withColumn("error", F.lit(None).cast("string"))


def project_topics(spark: SparkSession, topic_lists_path: str, project: str) -> list[str]:
    """Topic names a project subscribes to, from the JSON list in its configuration row.

    The configuration table holds one row per project; only that row reaches
    the driver. Names are exact: JSON white space is not part of a name.
    """
    rows = (
        spark.read.parquet(topic_lists_path)
        .where(F.col("project") == project)
        .select("topics")
        .limit(2)
        .collect()
    )
    if not rows:
        raise ValueError(f"no topic list configured for project {project!r}")
    if len(rows) > 1:
        raise ValueError(f"several topic lists configured for project {project!r}")
    topics = json.loads(rows[0]["topics"])
    if not isinstance(topics, list) or not all(isinstance(t, str) for t in topics):
        raise ValueError(f"topic list of {project!r} is not a JSON list of names")
    return list(dict.fromkeys(topics))


def subscribed(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the subscribed topics; the predicate reaches the Parquet scan."""
    return messages.where(F.col("topic").isin(list(topics)))


def is_valid() -> Column:
    """A message is valid when it has no transport error and a non-empty value."""
    return F.col("error").isNull() & (F.octet_length("value") > 0)


def valid_messages(messages: DataFrame) -> DataFrame:
    """Drops transport errors, NULL and empty values silently; packets stay closed."""
    return messages.where(is_valid())


def any_of(conditions: list[Column]) -> Column:
    """True where one of the conditions holds; nested no deeper than their number needs, since Spark walks it by recursion."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:])


def in_ranges(messages: DataFrame, ranges: list[tuple[str, int, int | None, int | None]]) -> DataFrame:
    """Messages in offset ranges, given as topic, partition, first offset and end (exclusive; None: no bound).

    Up to ``LITERAL_RANGES`` ranges are literals, so the scan skips row groups
    outside them. More, as logs of many partitions have, are sent to the
    executors as a table. Without any, nothing is read.
    """
    if len(ranges) > LITERAL_RANGES:
        return match_ranges(messages, ranges, "left_semi")
    inside = []
    for topic, partition, first, end in ranges:
        one = (F.col("topic") == topic) & (F.col("partition") == partition)
        if first is not None:
            one &= F.col("offset") >= first
        if end is not None:
            one &= F.col("offset") < end
        inside.append(one)
    return messages.where(any_of(inside))


def match_ranges(messages: DataFrame, ranges: list[tuple[str, int, int | None, int | None]], how: str) -> DataFrame:
    """Semi or anti join of messages with any number of offset ranges."""
    asked = messages.sparkSession.createDataFrame(ranges, "_topic string, _partition int, _first long, _end long")
    inside = (
        (messages["topic"] == F.col("_topic"))
        & (messages["partition"] == F.col("_partition"))
        & (F.col("_first").isNull() | (messages["offset"] >= F.col("_first")))
        & (F.col("_end").isNull() | (messages["offset"] < F.col("_end")))
    )
    return messages.join(F.broadcast(asked), inside, how)


def any_valid(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Some valid message. Reads only until it meets one, which suits a broker: it cannot skip to an offset by a filter."""
    return valid_messages(messages).limit(1)


def peek(spark: SparkSession, messages: DataFrame, first_step: int = 1_000) -> DataFrame:
    """The valid message at the lowest offset of the first log partition that has one.

    Reads without a checkpoint and commits nothing, so the message stays
    available to ingestion. One pass over the coordinates finds where each
    partition starts; packets are then read in short offset ranges from there,
    each wider than the one before, until one holds a valid message.
    """
    spans = messages.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    for span in spans.orderBy("topic", "partition").collect():
        low, step = span.low, first_step
        while low <= span.high:
            part = in_ranges(messages, [(span.topic, span.partition, low, low + step)])
            found = valid_messages(part).agg(F.min("offset")).first()[0]
            if found is not None:
                return valid_messages(in_ranges(messages, [(span.topic, span.partition, found, found + 1)])).limit(1)
            low, step = low + step, step * 4
    return messages.limit(0)
