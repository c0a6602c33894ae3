"""Reports on the packets themselves: readability, writer schemas, record counts, drift.

Headers are read on the executors; schema texts are few, so everything that
depends on a schema (its field list, its column types) is computed once per
distinct text after a map-side ``distinct``, and joined back by its md5.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.functions.avro import parse_header, payload_struct
from alertwell.operators.decode import ALL_RECORDS, RECORDS, SCHEMA_MD5, SCHEMA_TEXT, decode_packets, header_schemas, unreadable_packets
from alertwell.operators.envelope import envelope_columns
from alertwell.plans.common import PROJECTS, log_of, project_topic_map, struct_of, topics_of, valid_of
from alertwell.session import ship_package
from alertwell.sources.log import is_valid, peek, subscribed

# Avro schema JSON read JVM-side just far enough to list its top-level field names.
_FIELD_LIST = "struct<fields:array<struct<name:string>>>"


def top_level_names(schema_text) -> "F.Column":
    return F.transform(F.from_json(schema_text, _FIELD_LIST)["fields"], lambda f: f["name"])


# ---------------------------------------------------------------------------
# Quarantine


def quarantine_candidates(messages: DataFrame) -> DataFrame:
    """Error-free, non-empty messages whose value is not a readable packet, with the reason."""
    return unreadable_packets(messages.where(is_valid()).select("topic", "partition", "offset", "value"))


def bad_packet_listing(quarantined: DataFrame) -> DataFrame:
    return quarantined.select(
        "topic", "partition", "offset", F.octet_length("value").cast("int").alias("value_bytes"), "reason"
    )


# ---------------------------------------------------------------------------
# Writer schemas


def pinned_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """(project, pinned_fields): top-level field names of each project's pinned schema.

    The pin is the writer schema of the first valid packet of a partition,
    the message setup samples. One row per project.
    """
    frames = []
    log = log_of(spark, data_dir)
    for project in PROJECTS:
        sample = peek(spark, subscribed(log, topics_of(spark, data_dir, project)))
        frames.append(
            header_schemas(sample.select("value")).select(
                F.lit(project).alias("project"), top_level_names(F.col(SCHEMA_TEXT)).alias("pinned_fields")
            )
        )
    return frames[0].unionByName(frames[1])


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and writer schema: packets, first and last time, fields added or missing vs the pin."""
    pt = project_topic_map(spark, data_dir)
    log = log_of(spark, data_dir).where(is_valid()).join(F.broadcast(pt), "topic")
    heads = header_schemas(log.select("project", "topic", "timestamp", "timestampType", "value"))
    timed = F.when(F.col("timestampType") != -1, F.col("timestamp"))
    per = heads.groupBy("project", "topic", SCHEMA_MD5).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(timed).alias("first_seen"),
        F.max(timed).alias("last_seen"),
        F.max(SCHEMA_TEXT).alias("text"),
    )
    # A schema's text may have come with a message of another topic.
    per = per.withColumn("text", F.max("text").over(Window.partitionBy(SCHEMA_MD5)))
    # One pinned row per project: a broadcast of configuration size.
    return per.join(F.broadcast(pinned_schemas(spark, data_dir)), "project").select(
        "topic",
        F.col(SCHEMA_MD5).alias("schema_md5"),
        "messages",
        "first_seen",
        "last_seen",
        F.array_sort(F.array_except(top_level_names(F.col("text")), F.col("pinned_fields"))).alias("extra_fields"),
        F.array_sort(F.array_except(F.col("pinned_fields"), top_level_names(F.col("text")))).alias("missing_fields"),
    )


def _schema_columns(batches):
    """Per distinct writer schema: its top-level fields rendered as Spark column types."""
    for rb in batches:
        md5s = rb.column(0).to_pylist()
        texts = rb.column(1).to_pylist()
        out_md5, out_pos, out_name, out_type = [], [], [], []
        for digest, text in zip(md5s, texts):
            for i, field in enumerate(payload_struct(text).fields, start=1):
                out_md5.append(digest)
                out_pos.append(i)
                out_name.append(field.name)
                out_type.append(field.dataType.simpleString())
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_md5, pa.string()), pa.array(out_pos, pa.int32()),
             pa.array(out_name, pa.string()), pa.array(out_type, pa.string())],
            names=["schema_md5", "position", "field_name", "data_type"],
        )


def packet_schema_columns(spark: SparkSession, data_dir: str, project: str = "ztf") -> DataFrame:
    """Each distinct writer schema of a project's valid packets, as table column types."""
    heads = header_schemas(valid_of(spark, data_dir, project).select("value"))
    distinct = heads.where(F.col(SCHEMA_TEXT).isNotNull()).select(SCHEMA_MD5, SCHEMA_TEXT).dropDuplicates([SCHEMA_MD5])
    out = T.StructType(
        [
            T.StructField("schema_md5", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("field_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    ship_package(spark)
    return distinct.mapInArrow(_schema_columns, out)


# ---------------------------------------------------------------------------
# Record counts and drift


def multi_record_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid packets of either survey holding two or more records, with the dropped alert ids."""
    pt = project_topic_map(spark, data_dir)
    msgs = log_of(spark, data_dir).where(is_valid()).join(F.broadcast(pt.select("topic").distinct()), "topic")
    rows = decode_packets(
        msgs.select("topic", "partition", "offset", "value"),
        struct_of("alert_id bigint"),
        records=True,
        all_records=True,
    )
    return rows.where(F.col(RECORDS) >= 2).select(
        "topic",
        "partition",
        "offset",
        F.col(RECORDS).alias("records"),
        F.col("alert_id").alias("first_alert_id"),
        F.transform(F.slice(ALL_RECORDS, 2, F.size(ALL_RECORDS)), lambda r: r["alert_id"]).alias("dropped_alert_ids"),
    )


def conform_drifted(spark: SparkSession, messages: DataFrame, payload: T.StructType, pinned_md5: str) -> DataFrame:
    """Table rows of valid packets written with a schema other than the pinned one.

    Fields match by exact name at every depth; missing ones are NULL, extras
    are dropped, safe widening passes and any other change fails the job.
    """
    packets = messages.where(is_valid()).select(*envelope_columns(), "value")
    return decode_packets(packets, payload, unless_schema_md5=pinned_md5)


def conform_drifted_packets(spark: SparkSession, data_dir: str, project: str = "ztf") -> DataFrame:
    """ztf packets whose writer schema differs from the pinned one, conformed to the table schema."""
    msgs = subscribed(log_of(spark, data_dir), topics_of(spark, data_dir, project))
    sample = peek(spark, msgs).select("value").first()
    if sample is None:
        raise ValueError(f"no valid message of {project!r} to pin a schema from")
    header = parse_header(sample["value"])
    return conform_drifted(spark, msgs, payload_struct(header.schema_text), hashlib.md5(header.schema_text).hexdigest())
