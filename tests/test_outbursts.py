"""The outburst stream against one pass over all detections, for several splits of the log and a restart."""

from __future__ import annotations

import math

import pytest

from alertwell.plans.common import decoded, log_of, topics_of
from alertwell.sources.log import stream_log
from alertwell.streaming.outbursts import PAYLOAD, outbursts, start_outbursts
from tests.util import bag


def expected(spark, folder):
    seen = {r.alert_id: r for r in decoded(spark, folder, "ztf", PAYLOAD).collect() if r.object_id is not None and r.candidate is not None}
    curves = {}
    for r in seen.values():
        if r.candidate.band is not None and r.candidate.jd is not None and math.isfinite(r.candidate.jd):
            curves.setdefault((r.object_id, r.candidate.band), []).append((r.candidate.jd, r.alert_id, r.candidate.mag))
    found = []
    for (object_id, band), points in curves.items():
        for jd, alert_id, mag in points:
            earlier = [p for p in points if p[0] < jd]
            prev = min(earlier, key=lambda p: (-p[0], p[1]), default=None)
            if prev and mag is not None and prev[2] is not None and prev[2] - mag >= 1.0:
                found.append((alert_id, object_id, band, jd, mag, prev[0], prev[2]))
    return found


@pytest.mark.parametrize("files, order", [(1, "offset"), (5, "offset DESC"), (4, "xxhash64(offset)")])
def test_reports_do_not_depend_on_arrival_or_restarts(spark, sf0001, scratch, files, order):
    rows = log_of(spark, sf0001).selectExpr("*", f"ntile({files}) OVER (ORDER BY {order}) AS segment")
    topics, segments = topics_of(spark, sf0001, "ztf"), f"{scratch}/log"
    for number in range(1, files + 1):  # the query stops after each segment and goes on from its checkpoint
        rows.where(f"segment = {number}").drop("segment").coalesce(1).write.mode("append").parquet(segments)
        start_outbursts(stream_log(spark, segments), topics, f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()
    want = expected(spark, sf0001)
    assert want and bag(outbursts(spark, f"{scratch}/sink").collect()) == bag(want)
