"""Plain files that tasks write and read in the storage Spark uses.

Spark has no writer for a file of one's own format, so tasks open such files
with PyArrow. The driver first asks Spark's file-system settings for the full
address of a folder; executors then reach the same storage by that address.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

# Spark's names for S3 connectors, all of which PyArrow knows as s3.
S3_SCHEMES = ("s3a://", "s3n://")


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark gives it, such as ``hdfs://name/...`` for a bare path."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    qualified = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target)
    return str(qualified.toString())


def arrow_address(address: str) -> str:
    """The same address as PyArrow spells it."""
    for scheme in S3_SCHEMES:
        if address.startswith(scheme):
            return "s3://" + address.removeprefix(scheme)
    if address.startswith("file:/") and not address.startswith("file://"):
        return "file://" + address.removeprefix("file:")
    return address


def open_storage(address: str) -> tuple[fs.FileSystem, str]:
    """The PyArrow file system of a full address, and the path within it."""
    return fs.FileSystem.from_uri(arrow_address(address))
