"""Packet reports against schema texts cut straight from the bytes of the logged packets."""

from __future__ import annotations

import glob
import hashlib
from collections import Counter

import pytest

from alertwell.plans import packet_reports

from tests.util import duck

COORDINATE = ["topic", "partition", "offset"]
VALID = """
SELECT topic, "partition", "offset", value FROM alert_log
WHERE error IS NULL AND octet_length(value) > 0
"""
SUBSCRIBED = """
AND topic IN (SELECT unnest(from_json(topics, '["VARCHAR"]')) FROM topic_lists WHERE project = '{}')
"""


def schema_md5(packet: bytes) -> str:
    """md5 of the text behind the header's schema entry, whose length comes first, seven bits a byte."""
    at = packet.index(b"avro.schema") + len(b"avro.schema")
    size, shift = 0, 0
    while True:
        byte = packet[at]
        size |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            break
    return hashlib.md5(packet[at : at + size // 2]).hexdigest()


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def packets(data: str, project: str) -> list[tuple]:
    rows = duck(data).execute(VALID + SUBSCRIBED.format(project)).fetchall()
    return [(t, p, o, schema_md5(v)) for t, p, o, v in rows]


def test_drift_report_counts_every_packet_by_topic_and_schema(spark, data):
    got = packet_reports.schema_drift_report(spark, data).collect()
    want = Counter((t, md5) for project in ("ztf", "lsst") for t, _, _, md5 in packets(data, project))
    assert {(r.topic, r.schema_md5): r.messages for r in got} == want
    assert all(r.extra_fields is not None and r.missing_fields is not None for r in got)


def test_every_schema_is_listed_once(spark, data):
    got = packet_reports.packet_schema_columns(spark, data).collect()
    assert {r.schema_md5 for r in got} == {md5 for *_, md5 in packets(data, "ztf")}
    assert len({(r.schema_md5, r.position) for r in got}) == len(got)
