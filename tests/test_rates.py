"""Hourly rates read from the stream's state, after several micro-batches and a restart."""

from __future__ import annotations

import pytest

from alertwell.config import MESSAGE_SCHEMA
from alertwell.plans.common import log_of, topics_of
from alertwell.sources.log import stream_log
from alertwell.streaming.objects import start_object_table
from alertwell.streaming.outbursts import start_outbursts
from alertwell.streaming.rates import hourly_rates, start_hourly_rates
from tests.util import bag, duck


def test_state_has_one_row_for_each_group(spark, sf0001, scratch):
    topics = topics_of(spark, sf0001, "ztf")
    for _ in range(2):  # the same messages again, as late arrivals
        for half in ("offset % 2 = 0", "offset % 2 = 1"):
            log_of(spark, sf0001).where(half).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
            start_hourly_rates(stream_log(spark, f"{scratch}/log"), topics, f"{scratch}/checkpoint").awaitTermination()
    groups = f"""FROM alert_log WHERE topic IN ({', '.join(f"'{t}'" for t in topics)}) AND error IS NULL
        AND octet_length(value) > 0 AND "timestampType" <> -1"""
    con = duck(sf0001)
    want = con.execute(f"""SELECT topic, date_trunc('hour', "timestamp"), 2 * count(*), count(DISTINCT key) {groups} GROUP BY 1, 2""").fetchall()
    assert want and bag(hourly_rates(spark, f"{scratch}/checkpoint").collect()) == bag(want)
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    assert state.count() == con.execute(f"""SELECT count(*) FROM (SELECT DISTINCT topic, date_trunc('hour', "timestamp"), key {groups})""").fetchone()[0]


@pytest.mark.parametrize(
    "start",
    [
        pytest.param(lambda stream, work: start_hourly_rates(stream, ["t"], f"{work}/checkpoint"), id="rates"),
        pytest.param(lambda stream, work: start_object_table(stream, ["t"], f"{work}/checkpoint"), id="objects"),
        pytest.param(lambda stream, work: start_outbursts(stream, ["t"], f"{work}/sink", f"{work}/checkpoint"), id="outbursts"),
    ],
)
def test_state_stores_follow_the_cores_not_the_shuffle_partitions(spark, scratch, start):
    spark.createDataFrame([(None, None, "t", 0, 0, None, 0, "lost")], MESSAGE_SCHEMA).write.parquet(f"{scratch}/log")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start(stream_log(spark, f"{scratch}/log"), scratch).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = spark.read.format("state-metadata").load(f"{scratch}/checkpoint").select("numPartitions").collect()
    assert stores and all(r.numPartitions == 16 for r in stores)
