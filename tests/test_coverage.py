"""Offset ranges of tables, and appends that read no stored row without need."""

from __future__ import annotations

import random

from alertwell.operators import coverage
from alertwell.operators.coverage import cover, covered_parts, measure_coverage, merged, offset_ranges, rows_in_ranges
from alertwell.plans import ingest
from alertwell.plans.common import log_of, topics_of
from alertwell.plans.lake import Lake
from alertwell.sources.log import in_ranges, kafka_range

ROWS = "topic string, partition int, offset long"


def test_ranges_tell_what_may_be_held(spark, monkeypatch):
    lake = Lake.fresh(spark, "coverage")
    name, folder = lake.coverage("alerts"), lake.coverage_path("alerts")
    spark.createDataFrame([("a", 0, 5), ("a", 0, 9), ("b", 1, 3), (None, 1, 2)], ROWS).write.saveAsTable(lake.table("alerts"))
    measure_coverage(spark, name, lake.table("alerts"), folder)
    assert covered_parts(spark, name, [("a", 0, 10, 20), ("a", 1, 0, 9), ("c", 0, 0, 9)]) == []
    assert covered_parts(spark, name, [("a", 0, 0, 7)]) == [("a", 0, 5, 7)]
    monkeypatch.setattr(coverage, "MERGED_BEYOND", 3)
    cover(spark, name, [("a", 0, 10, 20), ("b", 1, 7, 8), (None, None, None, None)], folder)
    assert sorted(map(tuple, spark.table(name).collect())) == [("a", 0, 5, 20), ("b", 1, 3, 4), ("b", 1, 7, 8)]
    assert (None, None, None, None) in covered_parts(spark, name, [("b", 1, 0, 9), (None, None, None, None)])


def test_merged_ranges_hold_the_same_offsets(spark):
    rng = random.Random(4)
    ranges = [(t, p, s, s + rng.randint(1, 9)) for t in "ab" for p in (0, 1) for s in rng.sample(range(200), 25)]
    got = [tuple(r) for r in merged(spark.createDataFrame(ranges, coverage.RANGES)).collect()]
    spread = lambda rs: [(t, p, o) for t, p, first, end in rs for o in range(first, end)]
    assert sorted(spread(got)) == sorted(set(spread(ranges)))
    assert not any(a[:2] == b[:2] and a[3] == b[2] for a in got for b in got)


def test_rows_outside_all_ranges_are_not_read(spark, tmp_path):
    rows = [("a", 0, o) for o in range(100)] + [(None, 0, 7), ("a", None, 8)]
    spark.createDataFrame(rows, ROWS).write.parquet(f"{tmp_path}/rows")
    table = spark.read.parquet(f"{tmp_path}/rows")
    some = rows_in_ranges(table, [("a", 0, 40, 42)])
    assert sorted(r.offset for r in some.collect()) == [40, 41]
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = rows_in_ranges(table, [("a", 0, 40, 42)])._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,40)" in plan.split("PushedFilters")[1]
    none = rows_in_ranges(table, [])._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in none and "FileScan" not in none
    ranges = offset_ranges(table)
    assert ranges == [("a", 0, 0, 100), (None, None, None, None)]
    assert rows_in_ranges(table, ranges).count() == 102


def test_ranges_of_many_log_partitions(spark):
    log = spark.range(6000).selectExpr("'a' AS topic", "CAST(id % 2000 AS int) AS partition", "id DIV 2000 AS offset")
    ranges = [("a", p, 1, 2) for p in range(1500)] + [("a", 7, 0, 2), ("a", 8, None, None), ("b", 9, 0, 9)]
    got = sorted((r.partition, r.offset) for r in in_ranges(log, ranges).collect())
    assert got == sorted([(p, 1) for p in range(1500)] + [(7, 0), (8, 0), (8, 2)])


def test_unread_messages_of_many_log_partitions(spark):
    log = spark.range(6000).selectExpr("'a' AS topic", "CAST(id % 2000 AS int) AS partition", "id DIV 2000 AS offset")
    unread = ingest.after_positions(log, [("a", p, 2) for p in range(1500)])
    assert sorted((r.partition, r.offset) for r in unread.collect()) == sorted([(p, 2) for p in range(1500)] + [(p, o) for p in range(1500, 2000) for o in range(3)])


def test_staged_rows_of_many_runs(spark):
    stage = spark.range(3000).selectExpr("concat('run', id DIV 2) AS ingest_run", "id % 2 AS ingest_part")
    chosen = ingest.staged_rows(stage, [(f"run{i}", 1) for i in range(1000)])
    assert chosen.count() == 1000 and chosen.where("ingest_part = 0").count() == 0


def test_new_messages_are_published_without_reading_the_table(spark, sf0001, monkeypatch):
    lake, topics = Lake.fresh(spark, "unread_table"), topics_of(spark, sf0001, "ztf")
    log = log_of(spark, sf0001)
    ingest.setup(spark, lake, "ztf", log, topics)
    middle = log.selectExpr("percentile(offset, 0.5)").first()[0]
    read = []
    in_ranges = ingest.rows_in_ranges
    monkeypatch.setattr(ingest, "rows_in_ranges", lambda rows, ranges: read.append(ranges) or in_ranges(rows, ranges))
    ingest.ingest_run(spark, lake, "ztf", log.where(f"offset < {middle}"), topics, "first")
    ingest.ingest_run(spark, lake, "ztf", log, topics, "second")
    assert read == [[], []]
    assert spark.table(lake.table("ztf")).count() == ingest.conformed_rows(log.where(log.topic.isin(topics)), ingest.pinned_payload(spark, lake, "ztf")).count()


def test_staging_has_one_partition_for_each_run(spark, sf0001):
    from alertwell.operators.tables import staged_parts

    lake, topics = Lake.fresh(spark, "coarse_staging"), topics_of(spark, sf0001, "lsst")
    log = log_of(spark, sf0001)
    ingest.setup(spark, lake, "lsst", log, topics)
    for run in ("one", "one", "two"):
        ingest.stage_unread(spark, lake, "lsst", log, topics, run, batch_size=5)
    assert [run for run, _ in staged_parts(spark, lake.stage("lsst"))] == ["one", "two"]
    staged = spark.table(lake.stage("lsst")).groupBy("ingest_run", "ingest_batch").count()
    assert staged.count() > 4 and staged.where("count > 5").count() == 0
    assert ingest.clean_run(spark, lake, "lsst", "one") == 1 and ingest.clean_run(spark, lake, "lsst", "none") == 0


def test_kafka_batches_start_and_end_at_given_positions():
    got = kafka_range({"a": 2, "b": 1}, starts=[("a", 1, 70), ("other", 0, 5)], ends=[("b", 0, 9)])
    assert got == {
        "assign": '{"a": [0, 1], "b": [0]}',
        "startingOffsets": '{"a": {"0": -2, "1": 70}, "b": {"0": -2}}',
        "endingOffsets": '{"a": {"0": -1, "1": -1}, "b": {"0": 9}}',
    }


def test_a_broker_run_reads_from_the_committed_positions(spark, sf0001, monkeypatch):
    """A made-up broker answers from the exported log, as Kafka would between the positions asked for."""
    log, topics = log_of(spark, sf0001), topics_of(spark, sf0001, "ztf")
    lake, asked = Lake.fresh(spark, "broker"), []

    def broker(session, servers, partitions, starts=(), ends=(), **options):
        asked.append(starts)
        return ingest.after_positions(log, list(starts))

    monkeypatch.setattr(ingest, "read_kafka", broker)
    numbers = {r.topic: r.n for r in log.groupBy("topic").agg({"partition": "max"}).toDF("topic", "n").collect()}
    partitions = {t: numbers.get(t, 0) + 1 for t in topics}
    first = ingest.ingest_broker_run(spark, lake, "ztf", "broker:9092", partitions, "first")
    again = ingest.ingest_broker_run(spark, lake, "ztf", "broker:9092", partitions, "again")
    assert first["published"] > 0 and again["published"] == 0
    assert asked[:2] == [(), []] and asked[2] == ingest.known_positions(ingest.read_positions(spark, lake, "ztf"))
