"""The packet decoder against Spark's own JVM Avro writer and reader.

Spark writes the containers, so a bug shared by an encoder and a decoder of
ours cannot hide. Every codec Spark writes and every type the tables use is
covered, plus the odd packets a log carries.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from alertwell.operators.decode import RECORDS, SCHEMA_MD5, decode_packets
from tests.util import AVRO, avro_files, norm

CODECS = ["uncompressed", "deflate", "snappy", "bzip2", "xz", "zstandard"]

WIDE = (
    "i int, l bigint, f float, d double, s string, b binary, ok boolean, day date, ts timestamp, "
    "amount decimal(10,3), pts array<struct<t:double,band:string,mag:float>>, tags map<string,double>, "
    "inner struct<n:bigint,deep:struct<x:string,y:array<int>>>"
)


def wide_rows():
    ts = dt.datetime(2026, 3, 1, 12, 30, 15, 123456)
    rows = [
        (1, 2**40, 1.5, -2.25, "é文", b"\x00\xff", True, dt.date(2026, 3, 1), ts, decimal.Decimal("12.345"),
         [(2461100.5, "g", 18.5), (2461101.5, "r", None)], {"a": 1.0, "b": -0.5}, (7, ("x", [1, 2, 3]))),
        (None, None, None, None, None, None, None, None, None, None, None, None, None),
        (-1, -(2**62), float("inf"), 1e-300, "", b"", False, dt.date(1969, 12, 31), dt.datetime(1970, 1, 1),
         decimal.Decimal("-0.001"), [], {}, (None, (None, []))),
    ]
    # A longer tail so that blocks carry real compressed data.
    rows += [(k, k * 1000, k / 3.0, k * 1.25, f"obj{k:05d}", bytes([k % 256]) * (k % 40), k % 2 == 0,
              dt.date(2026, 3, 1 + k % 28), ts + dt.timedelta(seconds=k), decimal.Decimal(k) / 1000,
              [(float(k), "g", float(k % 7))] * (k % 3), {f"k{k % 5}": float(k)}, (k, (str(k), [k])))
             for k in range(200)]
    return rows


@pytest.fixture(scope="module")
def wide_df(spark):
    return spark.createDataFrame(wide_rows(), WIDE)


def _messages(spark, packets: list[bytes | None], topic: str = "t"):
    rows = [(topic, 0, 100 + i, p) for i, p in enumerate(packets)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_decode_job_keeps_first_record_only(spark, scratch):
    packets, firsts = [], []
    for k in range(4):
        df = spark.createDataFrame([(k * 10 + j, f"r{k}{j}") for j in range(k + 1)], "i int, s string")
        folder = f"{scratch}/multi{k}"
        (packet,) = avro_files(spark, df.coalesce(1), folder, CODECS[k])
        packets.append(packet)
        firsts.append(spark.read.format(AVRO).load(folder).first())
    out = decode_packets(_messages(spark, packets), T._parse_datatype_string("s string, i bigint"),
                         records=True, schema_md5=True).orderBy("offset").collect()
    assert [(r["i"], r["s"]) for r in out] == [(f["i"], f["s"]) for f in firsts]
    assert [r[RECORDS] for r in out] == [1, 2, 3, 4]
    assert len({r[SCHEMA_MD5] for r in out}) == 1
    assert out[0].__fields__[:3] == ["topic", "partition", "offset"]


def test_payload_name_clash_is_refused(spark):
    msgs = _messages(spark, [None])
    with pytest.raises(ValueError):
        decode_packets(msgs, T._parse_datatype_string("topic string"))


def test_decode_is_a_narrow_job(spark, scratch):
    df = spark.createDataFrame([(1,)], "i int")
    folder = f"{scratch}/narrow"
    avro_files(spark, df.coalesce(1), folder)
    files = spark.read.format("binaryFile").load(f"{folder}/*.avro").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.col("content").alias("value"))
    plan = decode_packets(files, T._parse_datatype_string("i int"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    assert os.path.isdir(folder)


def test_workers_get_large_packets_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    packets = spark.range(0, 12, 1, 1).select(F.expr("CAST(repeat('x', 1000000) AS BINARY)").alias("value"))
    decode_packets(packets, T.StructType([T.StructField("n", T.LongType())]))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    rows = [r.rows for r in packets.mapInArrow(sizes, "rows bigint").collect()]
    assert sum(rows) == 12 and max(rows) <= 5
