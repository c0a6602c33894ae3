"""Which offsets a survey table holds, so that appending to it does not mean reading it.

A coverage table keeps ranges of offsets (``topic``, ``partition``, ``first``,
``end``) that may be in the survey table: each append adds its own ranges
before it starts. Rows outside every range are certainly new. Rows inside one
are compared with the part of the survey table in that range alone, which the
scan finds by its offset bounds. New messages have new offsets, so that
normally no stored row is read, however large the table has grown.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertwell.config import COORDINATE
from alertwell.operators.tables import append, sql_string
from alertwell.sources.log import in_ranges

RANGES = "topic string, partition int, first long, end long"
MERGED_BEYOND = 10_000  # ranges that a coverage table may hold before neighbouring ones are merged

Range = tuple[str | None, int | None, int | None, int | None]


def offset_ranges(rows: DataFrame, *parts: str) -> list[Range]:
    """The first and last offset (exclusive) of ``rows`` per log partition and value of ``parts``.

    Rows whose coordinate has a NULL are covered by one more range of NULLs.
    """
    known = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    found = rows.groupBy(*[F.when(known, F.col(c)).alias(c) for c in ("topic", "partition")], *parts).agg(
        F.min(F.when(known, F.col("offset"))).alias("first"), F.max(F.when(known, F.col("offset") + 1)).alias("end")
    )
    return sorted({(r.topic, r.partition, r["first"], r.end) for r in found.collect()}, key=str)


def rows_in_ranges(rows: DataFrame, ranges: list[Range]) -> DataFrame:
    """Coordinates of ``rows`` inside the ranges, by literal bounds that reach the scan."""
    held = rows.select(*COORDINATE)
    inside = in_ranges(held, [r for r in ranges if r[0] is not None])
    if all(r[0] is not None for r in ranges):
        return inside
    return inside.unionByName(held.where(F.col("topic").isNull() | F.col("partition").isNull() | F.col("offset").isNull()))


def measure_coverage(spark: SparkSession, coverage: str, table: str, folder: str) -> None:
    """Makes the coverage table from what the survey table holds now, in one pass over its coordinates.

    Needed once, and again after something else than this package appended to
    the table. The ranges are complete before the table names them.
    """
    held = spark.table(table).where("topic IS NOT NULL AND partition IS NOT NULL AND offset IS NOT NULL")
    _store(spark, coverage, held.groupBy("topic", "partition").agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end")), folder)


def _store(spark: SparkSession, coverage: str, ranges: DataFrame, folder: str) -> None:
    path = f"{folder}/{uuid.uuid4().hex}"
    if spark.catalog.tableExists(coverage):
        ranges.write.parquet(path)
        spark.sql(f"ALTER TABLE {coverage} SET LOCATION {sql_string(path)}")
        spark.catalog.refreshTable(coverage)
    else:
        ranges.write.format("parquet").option("path", path).saveAsTable(coverage)


def covered_parts(spark: SparkSession, coverage: str, ranges: list[Range]) -> list[Range]:
    """The parts of ``ranges`` that the survey table may hold already; at most one for each range."""
    asked = spark.createDataFrame([r for r in ranges if r[0] is not None], RANGES)
    asked = asked.withColumnsRenamed({"first": "asked_first", "end": "asked_end"})
    met = spark.table(coverage).join(F.broadcast(asked), ["topic", "partition"]).where("first < asked_end AND end > asked_first")
    parts = met.groupBy("topic", "partition", "asked_first", "asked_end").agg(
        F.min(F.greatest("first", "asked_first")).alias("first"), F.max(F.least("end", "asked_end")).alias("end")
    )
    unknown = [r for r in ranges if r[0] is None]  # no range tells whether rows with NULL coordinates are there
    return [(r.topic, r.partition, r["first"], r.end) for r in parts.collect()] + unknown


def cover(spark: SparkSession, coverage: str, ranges: list[Range], folder: str) -> None:
    """Notes ranges that are about to be appended, and merges those that meet once there are many."""
    known = [r for r in ranges if r[0] is not None]
    if known:
        append(spark, coverage, spark.createDataFrame(known, RANGES).coalesce(1))
        spark.catalog.refreshTable(coverage)
    if spark.table(coverage).count() > MERGED_BEYOND:
        _store(spark, coverage, merged(spark.table(coverage)), folder)


def merged(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    in_order = Window.partitionBy("topic", "partition").orderBy("first", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= reached, 0).otherwise(1)
    numbered = ranges.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order))
    return numbered.groupBy("topic", "partition", "number").agg(F.min("first").alias("first"), F.max("end").alias("end")).drop("number")
