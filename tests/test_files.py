"""Addresses of folders as Spark and PyArrow spell them."""

from __future__ import annotations

import pytest

from alertwell.sources.files import arrow_address, full_address, open_storage


@pytest.mark.parametrize(
    ("spark_way", "arrow_way"),
    [
        ("s3a://bucket/stamps", "s3://bucket/stamps"),
        ("s3n://bucket/stamps", "s3://bucket/stamps"),
        ("s3://bucket/stamps", "s3://bucket/stamps"),
        ("hdfs://name:8020/stamps", "hdfs://name:8020/stamps"),
        ("file:/tmp/stamps", "file:///tmp/stamps"),
        ("file:///tmp/stamps", "file:///tmp/stamps"),
    ],
)
def test_arrow_address(spark_way, arrow_way):
    assert arrow_address(spark_way) == arrow_way


def test_bare_path_gets_sparks_default_storage(spark, scratch):
    address = full_address(spark, scratch)
    assert address.startswith("file:/")
    storage, path = open_storage(address)
    with storage.open_output_stream(f"{path}/x.bin") as f:
        f.write(b"1")
    assert open(f"{scratch}/x.bin", "rb").read() == b"1"
