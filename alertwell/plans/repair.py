"""Repair of a survey table from the retained log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwell.config import COORDINATE
from alertwell.operators.coverage import offset_ranges
from alertwell.operators.tables import partition_columns
from alertwell.plans.common import night_of
from alertwell.plans.ingest import (
    SENT_COORDINATES,
    begin_append,
    conformed_rows,
    known_positions,
    matching,
    night_expression,
    pinned_payload,
    read_positions,
    replace_rows,
)
from alertwell.plans.lake import Lake
from alertwell.session import state_root
from alertwell.sources.log import in_ranges, subscribed


def wrong_coordinates(stored: DataFrame, due: DataFrame) -> DataFrame:
    """Coordinates of ``due`` that ``stored`` lacks, holds more than once or holds with other values.

    Only coordinates and digests of the rows are shuffled. JSON names every
    value that is not NULL, so rows that differ in nothing but the place of a
    NULL have different digests.
    """
    digest = F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in due.columns])).cast("binary"))
    both = due.select(*COORDINATE, digest.alias("due"), F.lit(None).cast("string").alias("held")).unionByName(
        stored.select(*COORDINATE, F.lit(None).cast("string").alias("due"), digest.alias("held"))
    )
    found = both.groupBy(*COORDINATE).agg(F.max("due").alias("due"), F.min("held").alias("held"), F.count("held").alias("copies"))
    return found.where("due IS NOT NULL AND (copies != 1 OR held != due)").select(*COORDINATE)


def repair_from_log(spark: SparkSession, lake: Lake, project: str, messages: DataFrame, topics: list[str]) -> int:
    """Makes the table hold each retained message that was committed as read, once and unchanged.

    Rows lost by failed appends are loaded again, repeats are dropped and damaged
    rows replaced. All other rows stay, such as those whose message has expired.
    Only messages at wrong coordinates are decoded a second time. The table
    changes in one step; a corrupt packet fails the repair before it, and
    positions stay as they are. No ingest may run meanwhile. Returns the number
    of coordinates repaired.
    """
    state_root(spark)
    table = lake.table(project)
    ends = [(topic, partition, None, end) for topic, partition, end in known_positions(read_positions(spark, lake, project))]
    log = in_ranges(subscribed(messages, topics), ends)
    payload = pinned_payload(spark, lake, project)
    stored = spark.table(table)
    wrong = wrong_coordinates(stored.drop(*partition_columns(spark, table)), conformed_rows(log, payload)).checkpoint()
    number = wrong.count()
    if number:
        side = F.broadcast(wrong) if number <= SENT_COORDINATES else wrong
        again = conformed_rows(matching(log, side, "left_semi"), payload).dropDuplicates(COORDINATE)
        jd = night_expression(spark, table)
        if jd is not None:
            again = again.withColumn("night", night_of(F.expr(jd)))
        begin_append(spark, lake, project, offset_ranges(wrong))
        replace_rows(spark, lake, project, matching(stored, side, "left_anti").unionByName(again))
    return number
