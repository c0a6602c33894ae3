"""Reports over the message log, the run history and the table exports.

Where plain SQL states the answer, the report is compared with DuckDB over
the same Parquet tables, on the regular tables and on the odd copy (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alertwell.plans import log_reports
from tests.util import bag, duck

WITH_SQL = [
    (log_reports.topic_message_stats, log_reports.TOPIC_MESSAGE_STATS_SQL),
    (log_reports.partition_throughput, log_reports.PARTITION_THROUGHPUT_SQL),
    (log_reports.late_messages, log_reports.LATE_MESSAGES_SQL),
    (log_reports.consumer_lag, log_reports.CONSUMER_LAG_SQL),
    (log_reports.run_offset_ranges, log_reports.RUN_OFFSET_RANGES_SQL),
    (log_reports.run_history_report, log_reports.RUN_HISTORY_REPORT_SQL),
    (log_reports.run_id_collisions, log_reports.RUN_ID_COLLISIONS_SQL),
    (log_reports.subscribed_messages, log_reports.SUBSCRIBED_MESSAGES_SQL),
    (log_reports.valid_envelopes, log_reports.VALID_MESSAGES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("query, sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_matches_sql(spark, folder, query, sql):
    got = bag(query(spark, folder).collect())
    want = bag(duck(folder).execute(sql).fetchall())
    assert got == want


def test_top_keys_match_sql(spark, folder):
    got = query_rows = log_reports.top_keys_per_topic(spark, folder).collect()
    want = duck(folder).execute(log_reports.TOP_KEYS_PER_TOPIC_SQL).fetchall()
    got = bag((r["topic"], r["rank"], r["key_text"], r["messages"], r["share"]) for r in query_rows)
    want = bag((t, rank, bytes(k).decode("utf-8", "replace"), n, s) for t, rank, k, n, s in want)
    assert got == want


def test_late_messages_hold_in_one_block_and_across_blocks(spark, sf001):
    """The two-level running maximum gives the same rows for any block size."""
    whole = bag(log_reports.late_messages(spark, sf001).collect())
    assert whole
    for block in (1, 7, 64):
        assert bag(log_reports.late_messages(spark, sf001, block=block).collect()) == whole


def test_top_k_per_group_is_exact_for_any_bucket_count(spark):
    rows = [("a", f"k{i % 37}", i % 37) for i in range(500)] + [("b", "x", 1), ("b", "y", 1)]
    df = spark.createDataFrame(rows, "g string, key string, n int").groupBy("g", "key").agg(F.sum("n").alias("n"))
    order = [F.desc("n"), F.asc("key")]
    exact = bag(log_reports.top_k_per_group(df, ["g"], order, 4, F.col("key"), buckets=1).collect())
    for buckets in (2, 16, 64):
        assert bag(log_reports.top_k_per_group(df, ["g"], order, 4, F.col("key"), buckets=buckets).collect()) == exact
    assert [r[1] for r in exact if r[0] == "b"] == ["x", "y"]


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_offset_gaps_match_sql_on_a_log_with_holes(spark, sf001, scratch, block):
    import duckdb

    log = spark.read.parquet(f"{sf001}/alert_log.parquet")
    # Holes made for the test: single offsets, runs of offsets, and a partition's whole middle,
    # plus repeated copies of some kept messages, which must not count as holes.
    holed = log.where(
        ~((F.col("offset") % 7).isin(2, 3))
        & ~F.col("offset").between(10, 14)
        & ~((F.col("partition") == 0) & F.col("offset").between(3, 40))
    )
    holed = holed.unionByName(holed.where(F.col("offset") % 5 == 0))
    path = f"{scratch}/holed"
    holed.write.parquet(f"{path}/alert_log.parquet")
    got = bag(log_reports.gaps_in(spark.read.parquet(f"{path}/alert_log.parquet"), block).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW alert_log AS SELECT * FROM read_parquet('{path}/alert_log.parquet/*.parquet')")
    want = bag(con.execute(log_reports.OFFSET_GAPS_SQL).fetchall())
    assert want and got == want


def test_offset_gaps_of_the_given_logs_match_sql(spark, folder):
    got = bag(log_reports.offset_gaps(spark, folder).collect())
    assert got == bag(duck(folder).execute(log_reports.OFFSET_GAPS_SQL).fetchall())


@pytest.mark.parametrize("block", [1, 3, 64])
def test_run_offset_ranges_hold_for_any_block_size(spark, folder, block):
    got = bag(log_reports.run_offset_ranges(spark, folder, block).collect())
    assert got == bag(duck(folder).execute(log_reports.RUN_OFFSET_RANGES_SQL).fetchall())


def test_topic_rate_bursts_match_sql(spark, folder):
    def rows(found):
        return bag([tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in found])

    got = log_reports.topic_rate_bursts(spark, folder).collect()
    assert rows(got) == rows(duck(folder).execute(log_reports.TOPIC_RATE_BURSTS_SQL).fetchall())
