"""The nightly archive against the decoded log, and the object table against one pass over all alerts."""

from __future__ import annotations

import datetime as dt
import glob
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from alertwell.plans.archive import nightly_alert_archive, wide_type
from alertwell.plans.common import decoded, log_of, struct_of, topics_of
from alertwell.sources.log import stream_log
from alertwell.streaming.objects import PAYLOAD, object_table, start_object_table
from tests.util import bag


def test_archive_holds_every_alert_with_all_fields(spark, sf001):
    got = nightly_alert_archive(spark, sf001)
    fields = T.StructType([f for f in got.schema.fields if f.name != "night"])
    assert {"cutout_difference", "ss_nearest"} <= set(fields.names)
    first = {}
    for r in decoded(spark, sf001, "ztf", fields).orderBy("topic", "partition", "offset").collect():
        first.setdefault(r.alert_id, r)
    epoch = dt.date(1970, 1, 1)
    want = [(epoch + dt.timedelta(days=math.floor(r.candidate.jd - 2440587.5)), *[r[f] for f in fields.names]) for r in first.values()]
    assert bag(got.collect()) == bag(want)


def test_types_of_one_field_in_several_schemas():
    one, other = struct_of("a int, s struct<x:float,y:string>"), struct_of("s struct<y:string,x:double,z:int>, a bigint")
    assert wide_type(one, other) == struct_of("a bigint, s struct<x:double,y:string,z:int>")
    with pytest.raises(ValueError, match="disagree"):
        wide_type(struct_of("a int"), struct_of("a string"))


@pytest.mark.parametrize("files, order", [(1, "offset"), (4, "xxhash64(offset)")])
def test_object_table_does_not_depend_on_arrival_or_restarts(spark, sf0001, scratch, files, order):
    rows = log_of(spark, sf0001).selectExpr("*", f"ntile({files}) OVER (ORDER BY {order}) AS segment")
    for number in range(1, files + 1):  # the query stops after each segment and goes on from its checkpoint
        rows.where(f"segment = {number}").drop("segment").coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        start_object_table(stream_log(spark, f"{scratch}/log"), topics_of(spark, sf0001, "ztf"), f"{scratch}/checkpoint").awaitTermination()
    objects = {}
    for r in decoded(spark, sf0001, "ztf", PAYLOAD).where(F.col("object_id").isNotNull()).collect():
        objects.setdefault(r.object_id, {})[r.alert_id] = r.candidate
    want = []
    for object_id, alerts in objects.items():
        last = min(alerts, key=lambda a: (-alerts[a].jd, a))
        peak = min(alerts.values(), key=lambda c: (c.mag, c.jd))
        want.append((object_id, len(alerts), min(c.jd for c in alerts.values()), alerts[last].jd, last, alerts[last].band, alerts[last].mag, peak.mag, peak.jd))
    assert want and bag(object_table(spark, f"{scratch}/checkpoint").collect()) == bag(want)
