"""Names and defaults shared by every job.

A project (a survey such as ``ztf`` or ``lsst``) owns a topic list, a table,
a staging area, a checkpoint and a consumer group. Tables keep five transport
columns ahead of the payload fields, in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Transport columns kept with every alert, ahead of the payload fields.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)
ENVELOPE_NAMES = [f.name for f in ENVELOPE.fields]

# Coordinate of a message in the log: unique per message.
COORDINATE = ["topic", "partition", "offset"]

# Partition columns of a staging table: the run and the part that a retry replaces as a whole.
STAGE_PARTITIONS = ["ingest_run", "ingest_part"]
# All columns that staging adds: a part consists of batches of bounded size.
STAGE_COLUMNS = [*STAGE_PARTITIONS, "ingest_batch"]

# Columns of a message source, as Spark's Kafka source names them, plus the
# transport error text that a log export may carry.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Messages per micro-batch and per staged batch unless a caller says otherwise.
DEFAULT_BATCH = 1000


def group_id(project: str) -> str:
    """Consumer group whose committed positions a project's ingest resumes from."""
    return f"alert-ingest-{project}"


def ingest_dag_id(project: str) -> str:
    """Name under which the run history records a project's ingest runs."""
    return f"kafka_{project}_ingest"
