"""Alerts as Avro files, one folder per observing night, for users who work with files instead of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.config import COORDINATE
from alertwell.functions.avro import payload_struct
from alertwell.operators.decode import SCHEMA_MD5, SCHEMA_TEXT, decode_packets, header_schemas
from alertwell.operators.tables import nullable
from alertwell.plans.common import log_of, night_of, topics_of
from alertwell.session import new_workspace, state_root
from alertwell.sources.log import subscribed, valid_messages

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"  # the short name "avro" needs one more package
WIDER = {("int", "bigint"): T.LongType(), ("float", "double"): T.DoubleType(), ("int", "double"): T.DoubleType()}


def wide_type(one: T.DataType, other: T.DataType) -> T.DataType:
    """A type that holds the values of both, structs matched field by field; fails if there is none."""
    if one == other:
        return one
    if isinstance(one, T.StructType) and isinstance(other, T.StructType):
        fields = {f.name: f.dataType for f in one.fields}
        for f in other.fields:
            fields[f.name] = wide_type(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
    if isinstance(one, T.ArrayType) and isinstance(other, T.ArrayType):
        return T.ArrayType(wide_type(one.elementType, other.elementType))
    if isinstance(one, T.MapType) and isinstance(other, T.MapType) and one.keyType == other.keyType:
        return T.MapType(one.keyType, wide_type(one.valueType, other.valueType))
    names = one.simpleString(), other.simpleString()
    wider = WIDER.get(names) or WIDER.get(names[::-1])
    if wider is None:
        raise ValueError(f"packets disagree on a field's type: {names[0]} and {names[1]}")
    return wider


def every_field(messages: DataFrame) -> T.StructType:
    """All fields that any packet's schema has, in the order of the schema used most."""
    used = header_schemas(messages.select("value")).groupBy(SCHEMA_MD5).agg(F.count(F.lit(1)).alias("n"), F.max(SCHEMA_TEXT).alias("text"))
    fields = T.StructType([])
    for row in used.orderBy(F.desc("n"), SCHEMA_MD5).collect():  # one row per writer schema
        fields = wide_type(fields, nullable(payload_struct(row["text"])))
    return fields


def first_copies(messages: DataFrame, id_field: T.StructField) -> DataFrame:
    """The messages without later copies of an alert, which follow its first one in (topic, partition, offset)."""
    state_root(messages.sparkSession)
    place = F.struct(*COORDINATE)
    ids = decode_packets(messages.select(*COORDINATE, "value"), T.StructType([id_field])).select(*COORDINATE, F.col(id_field.name).alias("id")).checkpoint()
    repeated = ids.where("id IS NOT NULL").groupBy("id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = ids.join(repeated, "id").where(place != F.col("first")).select(*COORDINATE)
    return messages.join(later, COORDINATE, "left_anti")


def export_nights(messages: DataFrame, folder: str, jd: str = "candidate.jd", id_name: str = "alert_id") -> None:
    """Writes each alert of valid messages once, with all fields, to ``folder/night=<UTC date>``.

    ``jd`` gives an alert's Julian date. A night that is exported again is
    replaced as a whole; nights without alerts in ``messages`` stay. Crowded
    nights get several files of bounded size.
    """
    valid = valid_messages(messages)
    fields = every_field(valid)
    if not fields.fields:
        return
    alerts = decode_packets(first_copies(valid, fields[id_name]).select("value"), fields)
    by_night = alerts.withColumn("night", night_of(F.expr(jd))).hint("rebalance", "night")
    writer = by_night.write.format(AVRO).option("compression", "deflate").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("night").mode("overwrite").save(folder)


def read_nights(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of an archive, ``night`` first."""
    alerts = spark.read.format(AVRO).load(folder)
    return alerts.select(F.col("night").cast("date").alias("night"), *[c for c in alerts.columns if c != "night"])


def nightly_alert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ztf alerts exported by night and read back."""
    folder = new_workspace(spark, "nightly_alerts") + "/archive"
    export_nights(subscribed(log_of(spark, data_dir), topics_of(spark, data_dir, "ztf")), folder)
    return read_nights(spark, folder)
