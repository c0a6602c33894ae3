"""Jobs over single packets against the values that Spark's own Avro reader finds in them."""

from __future__ import annotations

import glob
import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertwell.plans import alert_reports, log_reports, packet_reports
from tests.test_packet_reports import SUBSCRIBED, VALID, schema_md5
from tests.util import AVRO, duck

COMMITTED = """
SELECT topic, "partition", max(committed_offset) FROM offset_commits WHERE group_id = 'alert-ingest-ztf' GROUP BY ALL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def packets(spark, data, tmp_path_factory):
    """For each survey, every valid coordinate with the list of its packet's records."""
    found = {}
    for project in ("ztf", "lsst"):
        root, coords = tmp_path_factory.mktemp(project), {}
        for number, (*coord, value) in enumerate(set(duck(data).execute(VALID + SUBSCRIBED.format(project)).fetchall())):
            folder = root / schema_md5(value)  # files of one folder share their schema
            folder.mkdir(exist_ok=True)
            (folder / f"{number}.avro").write_bytes(value)
            coords[f"{number}.avro"] = tuple(coord)
        records = defaultdict(list)
        for folder in glob.glob(f"{root}/*"):
            for r in spark.read.format(AVRO).load(folder).withColumn("file", F.input_file_name()).collect():
                records[coords[os.path.basename(r.file)]].append(r.asDict(recursive=True))
        found[project] = dict(records)
    return found


def observed(project: str, record: dict) -> float:
    """Seconds from 1970 to the observation."""
    return (record["candidate"]["jd"] - 2440587.5) * 86400 if project == "ztf" else (record["dia_source"]["mjd"] - 40587) * 86400


def test_lsst_fields(spark, data, packets):
    got = {(r.topic, r.partition, r.offset): r for r in alert_reports.decode_lsst_packets(spark, data).collect()}
    assert got.keys() == packets["lsst"].keys()
    for coord, records in packets["lsst"].items():
        first, row = records[0], got[coord]
        source, cutout = first["dia_source"], first.get("cutout_difference")
        assert (row.records, row.alert_id, row["flags"]) == (len(records), first["alert_id"], first["flags"])
        for name in ("source_id", "object_id", "mjd", "ra", "dec", "band", "psf_flux", "reliability"):
            assert row[name] == source.get(name) or row[name] != row[name]
        assert row.n_prv == (None if first["prv_sources"] is None else len(first["prv_sources"]))
        assert row.cutout_bytes == (None if cutout is None else len(cutout))


def test_packets_of_several_records(spark, data, packets):
    got = {(r.topic, r.partition, r.offset): (r.records, r.first_alert_id, r.dropped_alert_ids) for r in packet_reports.multi_record_packets(spark, data).collect()}
    every = {coord: [r["alert_id"] for r in records] for survey in packets.values() for coord, records in survey.items()}
    assert got == {coord: (len(ids), ids[0], ids[1:]) for coord, ids in every.items() if len(ids) > 1}


def test_latency_quantiles_by_rank(spark, data, packets):
    times = duck(data).execute('SELECT topic, "partition", "offset", epoch_us("timestamp") / 1e6 FROM alert_log WHERE "timestampType" <> -1 AND error IS NULL AND octet_length(value) > 0').fetchall()
    delays = defaultdict(list)
    for topic, partition, offset, seconds in times:
        for project, survey in packets.items():
            if (topic, partition, offset) in survey:
                delays[topic].append(seconds - observed(project, survey[topic, partition, offset][0]))
    got = {r.topic: r for r in alert_reports.alert_latency_quantiles(spark, data).collect()}
    assert {topic: r.messages for topic, r in got.items()} == {topic: len(found) for topic, found in delays.items()}
    for topic, found in delays.items():
        ranked, n = np.sort(found), len(found)
        for q, value in zip((0.5, 0.9, 0.99), (got[topic].p50, got[topic].p90, got[topic].p99)):
            wanted = int(np.ceil(q * n))
            low, high = np.searchsorted(ranked, value - 1e-3) + 1, np.searchsorted(ranked, value + 1e-3, "right")
            assert low <= high and low - 0.01 * n <= wanted <= high + 0.01 * n


def test_peek_takes_a_first_valid_message(spark, data):
    [got] = log_reports.peek_sample(spark, data).collect()
    rows = duck(data).execute(VALID + SUBSCRIBED.format("ztf")).fetchall()
    assert got.offset == min(o for t, p, o, _ in rows if (t, p) == (got.topic, got.partition))
    assert got.value_md5 in {hashlib.md5(v).hexdigest() for *coord, v in rows if tuple(coord) == (got.topic, got.partition, got.offset)}
