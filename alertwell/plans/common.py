"""Shared inputs of the reports: table exports in a folder, topics, decoded alerts.

A data folder holds one Parquet dataset per table (``alert_log``,
``topic_lists``, ``offset_commits``, ``dag_runs``, ``<project>_silver``,
``<project>_stage``). Reports read them with column pruning and filter
pushdown, and decode packets only after the message filter, so Catalyst can
push the topic and validity predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.operators.decode import decode_packets
from alertwell.sources.log import project_topics, read_log, subscribed, valid_messages

PROJECTS = ("ztf", "lsst")
JD_UNIX_EPOCH = 2440587.5  # the Julian date of 1970-01-01T00:00Z


def night_of(jd: Column) -> Column:
    """The UTC date of a Julian date; NULL unless it is finite."""
    days = F.when(F.abs(jd) < 1e9, F.floor(jd - F.lit(JD_UNIX_EPOCH)))  # false for NaN, which sorts last
    return F.date_from_unix_date(days.cast("int"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def log_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "alert_log"))


def topics_of(spark: SparkSession, data_dir: str, project: str) -> list[str]:
    return project_topics(spark, table_path(data_dir, "topic_lists"), project)


def project_topic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """(project, topic) for every subscribed topic, parsed JVM-side from the JSON lists."""
    return (
        read_table(spark, data_dir, "topic_lists")
        .select("project", F.explode(F.from_json("topics", "array<string>")).alias("topic"))
        .dropDuplicates(["project", "topic"])
    )


def valid_of(spark: SparkSession, data_dir: str, project: str) -> DataFrame:
    """Valid messages of a project's subscribed topics; packets still closed."""
    return valid_messages(subscribed(log_of(spark, data_dir), topics_of(spark, data_dir, project)))


def struct_of(ddl: str) -> T.StructType:
    """A struct type from a column list such as ``"alert_id bigint, object_id string"``."""
    return T._parse_datatype_string(ddl)


def decoded(
    spark: SparkSession,
    data_dir: str,
    project: str,
    payload: T.StructType | str,
    keep: tuple[str, ...] = ("topic", "partition", "offset"),
    **extras,
) -> DataFrame:
    """First records of a project's valid packets, decoded into ``payload``.

    Only the ``keep`` message columns and ``value`` enter the decoder, and the
    decoder reads only the fields of ``payload``, skipping the rest of each
    record. A corrupt packet of a subscribed topic fails the job.
    """
    if isinstance(payload, str):
        payload = struct_of(payload)
    msgs = valid_of(spark, data_dir, project).select(*keep, "value")
    return decode_packets(msgs, payload, **extras)
