"""Survey tables, their schema snapshots and staging areas.

A survey table is append-only: the five envelope columns, then the payload
fields of the pinned schema, all nullable. Its staging table has the same
columns plus ``ingest_batch`` and the partition columns ``ingest_run`` and
``ingest_part``: what one write stages is one part, however many batches it
holds, so a write repeated on retry replaces only itself and cleaning one run
drops exactly that run's partitions. The table provider is a parameter (``parquet`` here;
a lakehouse format such as Iceberg in production).
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.config import ENVELOPE, ENVELOPE_NAMES, STAGE_PARTITIONS


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ddl_type(dt: T.DataType) -> str:
    """Spark DDL for a type, with every nested field name quoted."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{_quote(f.name)}:{ddl_type(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{ddl_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{ddl_type(dt.keyType)},{ddl_type(dt.valueType)}>"
    return dt.simpleString()


def nullable(dt: T.DataType) -> T.DataType:
    """The same type with every level nullable."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(nullable(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, nullable(dt.valueType), True)
    return dt


def table_schema(payload: T.StructType) -> T.StructType:
    """Envelope columns followed by the payload fields; rejects envelope names."""
    taken = set(ENVELOPE_NAMES) | set(STAGE_PARTITIONS)
    bad = [f.name for f in payload.fields if f.name in taken]
    if bad:
        raise ValueError(f"payload fields {bad} use names reserved for envelope or staging columns")
    names = [f.name for f in payload.fields]
    if len(set(names)) != len(names):
        raise ValueError("payload has duplicate field names")
    return T.StructType(list(ENVELOPE.fields) + list(nullable(payload).fields))


def create_table(spark: SparkSession, table: str, payload: T.StructType, provider: str = "parquet") -> bool:
    """Creates the table from the payload struct if it is absent; True if created."""
    if spark.catalog.tableExists(table):
        return False
    schema = table_schema(payload)
    cols = ", ".join(f"{_quote(f.name)} {ddl_type(f.dataType)}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {provider}")
    return True


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def create_stage(spark: SparkSession, stage: str, table: str, provider: str = "parquet") -> None:
    """Creates the staging table of ``table`` (same columns + batch, run, part) if absent."""
    if spark.catalog.tableExists(stage):
        return
    derived = partition_columns(spark, table)
    cols = ", ".join(f"{_quote(f.name)} {ddl_type(f.dataType)}" for f in spark.table(table).schema.fields if f.name not in derived)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {stage} ({cols}, ingest_batch BIGINT, ingest_run STRING, ingest_part BIGINT) "
        f"USING {provider} PARTITIONED BY (ingest_run, ingest_part)"
    )


def write_snapshot(spark: SparkSession, table: str, path: str) -> None:
    """Writes a zero-row Parquet dataset whose footer pins the table's schema, without columns derived for partitions."""
    spark.table(table).drop(*partition_columns(spark, table)).where(F.lit(False)).write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> T.StructType:
    """The pinned schema from a snapshot's footer; no rows are read."""
    return spark.read.parquet(path).schema


def snapshot_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def _temp_view(df: DataFrame) -> str:
    name = f"alertwell_rows_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def append(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Appends rows to an existing table in one write, matching columns by name.

    Fails, creating nothing, if the table is absent or a column of ``rows``
    is missing from it; table columns absent from ``rows`` become NULL.
    Returns the number of rows appended, counted by the write itself (an
    observed metric of successful tasks), so the table is never recounted.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist; run setup first")
    target = [f.name for f in spark.table(table).schema.fields]
    extra = [c for c in rows.columns if c not in target]
    if extra:
        raise ValueError(f"columns {extra} are not in table {table}")
    written = Observation(f"appended_{uuid.uuid4().hex[:12]}")
    view = _temp_view(rows.observe(written, F.count(F.lit(1)).alias("rows")))
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return int(written.get["rows"])


def write_stage(spark: SparkSession, stage: str, run_id: str, rows: DataFrame, part: int = 0, alongside: bool = False) -> None:
    """Stages rows, which carry an ``ingest_batch``, as one part of ``run_id``; a part staged again replaces itself.

    Several parts can be staged at the same time if all are written ``alongside``:
    then each write keeps its unfinished files in a folder of its own. It takes
    ``spark`` for itself, as the session of a stream's micro-batch is.
    """
    cols = ", ".join(_quote(c) for c in spark.table(stage).columns if c not in STAGE_PARTITIONS)
    spec, values = f"ingest_part = {part}", cols
    if alongside:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        spec, values = "ingest_part", f"{cols}, CAST({part} AS BIGINT)"
    view = _temp_view(rows)
    try:
        spark.sql(f"INSERT OVERWRITE {stage} PARTITION (ingest_run = {sql_string(run_id)}, {spec}) SELECT {values} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def staged_parts(spark: SparkSession, stage: str, run_id: str | None = None) -> list[tuple[str, int]]:
    """(run, part) of everything staged, or of one run, from the catalog; no data is read.

    There is one part for each write, not for each batch, so the list stays
    short however many messages are staged.
    """
    of_run = f" PARTITION (ingest_run = {sql_string(run_id)})" if run_id is not None else ""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {stage}{of_run}").collect():
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        out.append((unquote(spec["ingest_run"]), int(unquote(spec["ingest_part"]))))
    return out


def drop_staged(spark: SparkSession, stage: str, parts: list[tuple[str, int]]) -> int:
    """Removes the staged rows and files of exactly the given (run, part) partitions; returns their number."""
    specs = [f"PARTITION (ingest_run = {sql_string(r)}, ingest_part = {p})" for r, p in parts]
    if specs:
        spark.sql(f"ALTER TABLE {stage} DROP IF EXISTS " + ", ".join(specs))
        spark.catalog.refreshTable(stage)
    return len(specs)
