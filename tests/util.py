"""Helpers for comparing query results with reference answers."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def norm(v, digits: int = 6):
    """A hashable, order-free form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows, digits: int = 6) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def avro_files(spark, df, folder: str, codec: str = "uncompressed", files: int = 1) -> list[bytes]:
    """Writes ``df`` with Spark's own Avro writer and returns each container file's bytes."""
    df.repartition(files).write.format(AVRO).option("compression", codec).mode("overwrite").save(folder)
    return [open(p, "rb").read() for p in sorted(glob.glob(f"{folder}/*.avro"))]
