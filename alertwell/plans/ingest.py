"""Setup and ingest flows of a survey.

``setup`` bootstraps a table from one sampled message. ``ingest_run`` is one
incremental run from a consumer group's committed positions; ``drain_stream``
ingests a log stream on a checkpoint, ``drain_side_by_side`` several at once.
All decode packets on the executors, stage conformed batches of bounded size
under the run id, publish every staged row not yet in the table in one append,
drop the published runs' staging, and only then move the read position. A crash
at any step is repaired by the next run: staged rows survive until published,
and the publish skips coordinates the table already holds, so each message lands
once.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.config import COORDINATE, DEFAULT_BATCH, ENVELOPE_NAMES, STAGE_COLUMNS, STAGE_PARTITIONS, group_id
from alertwell.functions.avro import parse_header, payload_struct
from alertwell.operators.coverage import Range, cover, covered_parts, measure_coverage, offset_ranges, rows_in_ranges
from alertwell.operators.decode import SCHEMA_TEXT, decode_packets, header_schemas
from alertwell.operators.envelope import envelope_columns
from alertwell.operators.tables import (
    append,
    create_stage,
    create_table,
    ddl_type,
    drop_staged,
    nullable,
    read_snapshot,
    snapshot_exists,
    sql_string,
    staged_parts,
    write_snapshot,
    write_stage,
)
from alertwell.plans.common import night_of
from alertwell.plans.lake import Lake, quoted
from alertwell.session import state_root
from alertwell.sources.log import (
    LITERAL_RANGES,
    any_of,
    any_valid,
    in_ranges,
    is_valid,
    match_ranges,
    peek,
    read_kafka,
    subscribed,
    valid_messages,
)
from alertwell.streaming.batches import apply_each_batch

STAGED_AT_ONCE = 100  # micro-batches that a stream stages before it publishes them
SENT_COORDINATES = 1_000_000  # coordinates up to this number are sent to every executor

NIGHT_OF = "alertwell.night_of"  # table property with the expression that gives an alert's Julian date

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("commit_time", T.TimestampType(), True),
        T.StructField("run_id", T.StringType(), True),
    ]
)


# ---------------------------------------------------------------------------
# Setup


def save_sample(
    spark: SparkSession, lake: Lake, project: str, messages: DataFrame, topics: list[str], choose: Callable = peek
) -> dict:
    """Stores one valid message of the project's topics as its schema sample.

    The value bytes are written unchanged by an executor, replacing any
    earlier sample; nothing is committed, so ingestion still reads the message.
    """
    sample = choose(spark, subscribed(messages, topics)).select(*COORDINATE, "value")
    sample.write.mode("overwrite").parquet(lake.sample_path(project))
    row = spark.read.parquet(lake.sample_path(project)).first()
    if row is None:
        raise ValueError(f"no valid message on the topics of {project!r} to sample")
    return row.asDict()


def sample_payload(spark: SparkSession, lake: Lake, project: str) -> T.StructType:
    """The payload struct of the stored sample's writer schema (one packet read)."""
    row = spark.read.parquet(lake.sample_path(project)).select("value").first()
    return payload_struct(parse_header(row["value"]).schema_text)


def setup(
    spark: SparkSession, lake: Lake, project: str, messages: DataFrame, topics: list[str], choose: Callable = peek
) -> dict:
    """Sample, store, infer, create the table if absent, snapshot its schema.

    A repeated setup replaces the sample but keeps an existing table and
    snapshot; a table whose snapshot is missing gets it back. ``choose`` takes
    the sample: ``peek`` from an export, ``any_valid`` from a broker.
    """
    sample = save_sample(spark, lake, project, messages, topics, choose)
    created = False
    if not spark.catalog.tableExists(lake.table(project)):
        payload = sample_payload(spark, lake, project)
        created = create_table(spark, lake.table(project), payload, lake.provider)
    create_stage(spark, lake.stage(project), lake.table(project))
    if created or not snapshot_exists(spark, lake.snapshot_path(project)):
        write_snapshot(spark, lake.table(project), lake.snapshot_path(project))
    return {"sample": {k: sample[k] for k in COORDINATE}, "created": created}


def repair_snapshot(spark: SparkSession, lake: Lake, project: str) -> bool:
    """Writes a missing snapshot from the existing table; True if written."""
    if not spark.catalog.tableExists(lake.table(project)):
        raise ValueError(f"table {lake.table(project)} does not exist; run setup first")
    if snapshot_exists(spark, lake.snapshot_path(project)):
        return False
    write_snapshot(spark, lake.table(project), lake.snapshot_path(project))
    return True


def pinned_payload(spark: SparkSession, lake: Lake, project: str) -> T.StructType:
    """Payload fields of the table's pinned schema, read from its snapshot."""
    repair_snapshot(spark, lake, project)
    schema = read_snapshot(spark, lake.snapshot_path(project))
    return T.StructType([f for f in schema.fields if f.name not in ENVELOPE_NAMES])


# ---------------------------------------------------------------------------
# Decoding into table rows


def conformed_rows(messages: DataFrame, payload: T.StructType) -> DataFrame:
    """Table rows of valid messages: envelope, then the first record conformed."""
    return decode_packets(valid_messages(messages).select(*envelope_columns(), "value"), payload)


def batch_key(run_key: Column, batch_size: int) -> Column:
    """Staged batch id: one per run key, topic, partition and block of offsets.

    A block spans ``batch_size`` consecutive offsets of one partition, so no
    batch holds more than ``batch_size`` messages, and the id is the same when
    the batch is rebuilt on retry. No shuffle is needed to assign it.
    """
    return F.xxhash64(run_key, F.col("topic"), F.col("partition"), F.floor(F.col("offset") / F.lit(batch_size)))


# ---------------------------------------------------------------------------
# Publishing


def publish(spark: SparkSession, lake: Lake, project: str) -> dict:
    """Appends staged rows not yet in the table, once each, then drops what was published from staging.

    Copies of one coordinate (retried parts, several runs) are added once;
    coordinates already in the table are skipped, so repeating the publish
    after a crash adds nothing. The table is read only in offset ranges that an
    earlier append covered, which new messages never meet.
    """
    table, stage = lake.table(project), lake.stage(project)
    spark.catalog.refreshTable(stage)
    parts = staged_parts(spark, stage)  # not what is staged from now on: that is for the next publish
    staged = staged_rows(spark.table(stage), parts)
    ranges = offset_ranges(staged, *STAGE_PARTITIONS) if parts else []
    published = 0
    if ranges:
        held = rows_in_ranges(spark.table(table), begin_append(spark, lake, project, ranges))
        published = append_alerts(spark, table, fresh_rows(held, staged.drop(*STAGE_COLUMNS)))
    drop_staged(spark, stage, parts)
    return {"runs": sorted({r for r, _ in parts}), "published": published}


def staged_rows(stage: DataFrame, parts: list[tuple[str, int]]) -> DataFrame:
    """Rows of exactly the given (run, part) partitions."""
    of_run: dict[str, list[int]] = {}
    for run, part in parts:
        of_run.setdefault(run, []).append(part)
    return stage.where(any_of([(F.col("ingest_run") == run) & F.col("ingest_part").isin(of) for run, of in of_run.items()]))


def begin_append(spark: SparkSession, lake: Lake, project: str, ranges: list[Range]) -> list[Range]:
    """Notes the offsets about to be appended; returns those that the table may hold already."""
    coverage, folder = lake.coverage(project), lake.coverage_path(project)
    if not spark.catalog.tableExists(coverage):
        measure_coverage(spark, coverage, lake.table(project), folder)
    met = covered_parts(spark, coverage, ranges)
    cover(spark, coverage, ranges, folder)
    return met


def held_in_range(table_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Table coordinates that could equal a candidate's: those in the candidates' range of each log partition."""
    return rows_in_ranges(table_rows, offset_ranges(candidates))


def fresh_rows(held: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per candidate coordinate that is not among the ``held`` ones.

    NULL counts as a value in coordinates. Coordinates alone decide which
    candidates are repeated or already in the table; usually none are, and all
    rows pass straight through. Otherwise only the repeated ones are shuffled
    whole.
    """
    state_root(candidates.sparkSession)
    asked = candidates.select(*COORDINATE)
    repeated = asked.groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*COORDINATE, F.lit(False).alias("held"))
    held = held.select(*COORDINATE, F.lit(True).alias("held"))
    seen = repeated.unionByName(matching(held, asked.distinct(), "left_semi")).groupBy(*COORDINATE).agg(F.max("held").alias("held")).checkpoint()
    known = seen.count()
    if known == 0:
        return candidates
    side = F.broadcast if known <= SENT_COORDINATES else (lambda df: df)
    once = matching(candidates, side(seen), "left_anti")
    again = matching(candidates, side(seen.where(~F.col("held"))), "left_semi")
    return once.unionByName(again.dropDuplicates(COORDINATE))


def matching(rows: DataFrame, coordinates: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the coordinate, NULL matching NULL."""
    same = [rows[c].eqNullSafe(F.col(f"_other_{c}")) for c in COORDINATE]
    return rows.join(coordinates.select(*[F.col(c).alias(f"_other_{c}") for c in COORDINATE]), same, how)


# ---------------------------------------------------------------------------
# Committed positions (consumer-group state)


def ensure_commits(spark: SparkSession, lake: Lake) -> None:
    if not spark.catalog.tableExists(lake.commits()):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in COMMITS_SCHEMA.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.commits()} ({cols}) USING {lake.provider}")


def read_positions(spark: SparkSession, lake: Lake, project: str) -> DataFrame:
    """Next offset to read per topic and partition: the largest committed offset."""
    ensure_commits(spark, lake)
    return (
        spark.table(lake.commits())
        .where(F.col("group_id") == group_id(project))
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("position"))
    )


def unread(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position; all of a partition without one.

    Positions, one per log partition, become literal offset bounds that reach
    the scan, so messages read before are not read again. Only where there are
    more than ``LITERAL_RANGES``, messages are compared with them after the scan.
    """
    return after_positions(messages, known_positions(positions))


def known_positions(positions: DataFrame) -> list[tuple[str, int, int]]:
    return sorted((r.topic, r.partition, r.position) for r in positions.collect())


def after_positions(messages: DataFrame, known: list[tuple[str, int, int]]) -> DataFrame:
    if len(known) > LITERAL_RANGES:
        return match_ranges(messages, [(topic, partition, None, position) for topic, partition, position in known], "left_anti")
    read = [(F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") < position) for t, p, position in known]
    return messages.where(~any_of(read)) if known else messages


def commit_positions(spark: SparkSession, lake: Lake, project: str, run_id: str, ends: DataFrame) -> None:
    """Appends one commit row per partition read: the next offset to read."""
    ensure_commits(spark, lake)
    rows = ends.select(
        F.lit(group_id(project)).alias("group_id"),
        "topic",
        "partition",
        F.col("end").alias("committed_offset"),
        F.current_timestamp().alias("commit_time"),
        F.lit(run_id).alias("run_id"),
    )
    append(spark, lake.commits(), rows)


# ---------------------------------------------------------------------------
# Runs


def stage_unread(
    spark: SparkSession,
    lake: Lake,
    project: str,
    messages: DataFrame,
    topics: list[str],
    run_id: str,
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """Stages every unread valid message as one part of ``run_id``, in conformed batches.

    Returns the end position read per topic and partition (one row each), the
    positions a later commit records. Nothing is published or committed, so a
    run that stops here leaves its rows in staging. The part is named by the
    positions read from: a retry starts from the same ones and replaces it,
    while a later run of the same id leaves it alone.
    """
    payload = pinned_payload(spark, lake, project)
    create_stage(spark, lake.stage(project), lake.table(project))
    known = known_positions(read_positions(spark, lake, project))
    todo = after_positions(subscribed(messages, topics), known)
    # End positions are fixed before reading, so a log that grows meanwhile
    # is read up to the same point that is committed. One row per partition.
    end_rows = todo.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).collect()
    ends = spark.createDataFrame(end_rows, "topic string, partition int, end bigint")
    bounded = in_ranges(todo, [(r.topic, r.partition, None, r.end) for r in end_rows])
    rows = conformed_rows(bounded, payload)
    staged = rows.withColumn("ingest_batch", batch_key(F.lit(run_id), batch_size))
    write_stage(spark, lake.stage(project), run_id, staged, zlib.crc32(repr(known).encode()))
    return ends


def ingest_run(
    spark: SparkSession,
    lake: Lake,
    project: str,
    messages: DataFrame,
    topics: list[str],
    run_id: str,
    batch_size: int = DEFAULT_BATCH,
    timings: dict | None = None,
) -> dict:
    """One incremental run from the committed positions of the project's group.

    Reads every unread message of the subscribed topics, stages the valid
    ones as conformed batches of at most ``batch_size`` rows under
    ``run_id``, publishes leftovers of earlier runs and the new rows in one
    append, drops the published staging and commits the positions read.
    Fails without appending on a corrupt packet, and without creating
    anything when the table does not exist. When ``timings`` is given, the
    wall-clock seconds of the stage (read, decode, write), publish (append
    and clean) and commit steps are stored in it.
    """
    if not spark.catalog.tableExists(lake.table(project)):
        raise ValueError(f"table {lake.table(project)} does not exist; run setup first")
    clock = {} if timings is None else timings
    start = time.perf_counter()
    ends = stage_unread(spark, lake, project, messages, topics, run_id, batch_size)
    staged_at = time.perf_counter()
    result = publish(spark, lake, project)
    published_at = time.perf_counter()
    commit_positions(spark, lake, project, run_id, ends)
    clock.update(
        stage_seconds=staged_at - start,
        publish_seconds=published_at - staged_at,
        commit_seconds=time.perf_counter() - published_at,
    )
    result["partitions_committed"] = ends.count()
    return result


def ingest_broker_run(
    spark: SparkSession, lake: Lake, project: str, bootstrap_servers: str, partitions: dict[str, int], run_id: str, **options: str
) -> dict:
    """``ingest_run`` straight from Kafka topics (with their numbers of partitions), read from the committed positions on.

    The table is set up first if it is absent.
    """
    topics = list(partitions)
    if not spark.catalog.tableExists(lake.table(project)):
        setup(spark, lake, project, read_kafka(spark, bootstrap_servers, partitions, **options), topics, any_valid)
    starts = known_positions(read_positions(spark, lake, project))
    return ingest_run(spark, lake, project, read_kafka(spark, bootstrap_servers, partitions, starts, **options), topics, run_id)


def ingest_run_report(
    spark: SparkSession,
    lake: Lake,
    project: str,
    messages: DataFrame,
    topics: list[str],
    run_id: str,
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """Runs one ingest and reports its size and the seconds of each step, as one row.

    Messages read and valid messages are counted before the run from the
    same unread positions (that count is not part of the timed steps);
    rows published come from the run itself and include leftovers of earlier
    runs. ``decoded_per_second`` is valid messages over the stage step, which
    is where packets are decoded.
    """
    todo = unread(subscribed(messages, topics), read_positions(spark, lake, project))
    counts = todo.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(is_valid(), 1)).alias("v")).first()
    timings: dict = {}
    result = ingest_run(spark, lake, project, messages, topics, run_id, batch_size, timings=timings)
    total = sum(timings.values())
    stage = timings["stage_seconds"]
    row = (
        project, run_id, int(counts["n"]), int(counts["v"]), int(result["published"]),
        int(result["partitions_committed"]), stage, timings["publish_seconds"],
        timings["commit_seconds"], total, (counts["v"] / stage) if stage > 0 else None,
    )
    return spark.createDataFrame(
        [row],
        "project string, run_id string, messages_read bigint, valid_messages bigint, rows_published bigint, "
        "partitions_committed bigint, stage_seconds double, publish_seconds double, commit_seconds double, "
        "total_seconds double, decoded_per_second double",
    )


def drain_stream(
    spark: SparkSession,
    lake: Lake,
    project: str,
    stream: DataFrame,
    topics: list[str],
    run_id: str,
    batch_size: int = DEFAULT_BATCH,
    trigger: dict | None = None,
    publish_each_batch: bool = False,
    on_batch=None,
    publish_after: bool = True,
):
    """Ingests a log stream on the project's checkpoint, then publishes.

    Each micro-batch is decoded and staged as its own part of ``run_id``, so a
    micro-batch replayed after a failure overwrites its own staging. What is
    staged is published every ``STAGED_AT_ONCE`` micro-batches at the latest.
    With the default trigger the query
    drains what is available and stops; the read position stays in the
    checkpoint, so the next drain reads only newer messages. With
    ``publish_each_batch`` each micro-batch is also published (for a
    long-running query). Returns the started query when ``trigger`` is given,
    else the publish summary after the drain (no publish when
    ``publish_after`` is false: the batches stay staged).
    """
    if not spark.catalog.tableExists(lake.table(project)):
        raise ValueError(f"table {lake.table(project)} does not exist; run setup first")
    payload = pinned_payload(spark, lake, project)
    create_stage(spark, lake.stage(project), lake.table(project))
    rows = conformed_rows(subscribed(stream, topics), payload)
    stage = lake.stage(project)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        staged = batch.withColumn("ingest_batch", batch_key(F.lit(epoch_id), batch_size))
        write_stage(session, stage, run_id, staged, epoch_id)
        if on_batch is not None:
            on_batch(batch, epoch_id)
        if publish_each_batch or (publish_after and epoch_id % STAGED_AT_ONCE == STAGED_AT_ONCE - 1):
            publish(session, lake, project)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", lake.checkpoint(project))
    if trigger is not None:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if not publish_after:
        return {"runs": [], "published": 0}
    return publish(spark, lake, project)


def drain_side_by_side(
    spark: SparkSession,
    lake: Lake,
    project: str,
    streams: list[DataFrame],
    topics: list[str],
    run_id: str,
    batch_size: int = DEFAULT_BATCH,
) -> dict:
    """Drains streams that share out the log's partitions all at once, and publishes what they stage.

    Starting and committing a small micro-batch takes longer than decoding it,
    so that several streams read a long backlog sooner than one. Each has a
    checkpoint of its own, told by its place in ``streams``: later drains read
    only newer messages if they share out the log in the same way.
    """
    if not spark.catalog.tableExists(lake.table(project)):
        raise ValueError(f"table {lake.table(project)} does not exist; run setup first")
    payload = pinned_payload(spark, lake, project)
    create_stage(spark, lake.stage(project), lake.table(project))
    stage = lake.stage(project)

    def start(place: int, stream: DataFrame):
        def write_batch(batch: DataFrame, epoch_id: int) -> None:
            part = epoch_id * len(streams) + place
            staged = batch.withColumn("ingest_batch", batch_key(F.lit(part), batch_size))
            write_stage(batch.sparkSession, stage, run_id, staged, part, alongside=True)

        checkpoint = f"{lake.checkpoint(project)}-{place + 1}-of-{len(streams)}"
        return apply_each_batch(conformed_rows(subscribed(stream, topics), payload), checkpoint, write_batch)

    runs, published = set(), 0
    queries = []
    try:
        for place, stream in enumerate(streams):
            queries.append(start(place, stream))
        reading = queries
        while reading:
            reading = [query for query in reading if not query.awaitTermination(0.5)]
            if not reading or len(staged_parts(spark, stage)) >= STAGED_AT_ONCE:
                done = publish(spark, lake, project)
                runs.update(done["runs"])
                published += done["published"]
    finally:
        for query in queries:
            query.stop()
    return {"runs": sorted(runs), "published": published}


# ---------------------------------------------------------------------------
# Table maintenance


def schema_listing(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(position, column_name, data_type) of each top-level column; types in lower-case Spark text."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def publish_run(spark: SparkSession, lake: Lake, project: str, run_id: str) -> None:
    """Plain append of one staged run to the table by column name, in a single write.

    Unlike ``publish`` it does not skip rows the table already holds:
    repeating it appends the run again.
    """
    table, stage = lake.table(project), lake.stage(project)
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist; run setup first")
    spark.catalog.refreshTable(stage)
    rows = spark.table(stage).where(F.col("ingest_run") == F.lit(run_id))
    begin_append(spark, lake, project, offset_ranges(rows))
    append_alerts(spark, table, rows.drop(*STAGE_COLUMNS))


def clean_run(spark: SparkSession, lake: Lake, project: str, run_id: str) -> int:
    """Drops one run's staged rows and files; other runs, even near-equal ids, stay."""
    stage = lake.stage(project)
    return drop_staged(spark, stage, staged_parts(spark, stage, run_id))


def replace_rows(spark: SparkSession, lake: Lake, project: str, rows: DataFrame, jd: str | None = None) -> None:
    """Makes ``rows``, written in full beforehand, the table's contents.

    A Parquet table gets a new location in the catalog; if it is stored by
    night, or will be (``jd`` given), a new table takes over its name instead,
    and until then readers find the old table or for a moment none. Other
    formats are replaced by one commit. The old files stay for readers that
    still use them.
    """
    table = lake.table(project)
    jd = jd or night_expression(spark, table)
    if lake.provider != "parquet":
        writer = rows.writeTo(table).using(lake.provider)
        (writer.partitionedBy(F.col("night")).tableProperty(NIGHT_OF, jd) if jd else writer).replace()
        return
    number = uuid.uuid4().hex
    folder = f"{lake.root}/rewrites/{project}-{number}"
    if jd:
        fresh, old = f"{project}_new_{number}", f"{project}_old_{number}"
        rows.hint("rebalance", "night").write.partitionBy("night").option("path", folder).saveAsTable(lake.table(fresh))
        spark.sql(f"ALTER TABLE {lake.table(fresh)} SET TBLPROPERTIES ({sql_string(NIGHT_OF)} = {sql_string(jd)})")
        spark.sql(f"ALTER TABLE {table} RENAME TO {quoted(old)}")
        spark.sql(f"ALTER TABLE {lake.table(fresh)} RENAME TO {quoted(project)}")
    else:
        rows.write.parquet(folder)
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(folder)}")
    spark.catalog.refreshTable(table)


def dropped_fields(messages: DataFrame, table_columns: list[str]) -> T.StructType:
    """Top-level fields that valid packets carry and the table lacks, by exact name.

    Fails if two writer schemas give such a field different types.
    """
    schemas = header_schemas(valid_messages(messages).select("value")).select(SCHEMA_TEXT).distinct()
    found: dict[str, T.StructField] = {}
    for text, in schemas.where(F.col(SCHEMA_TEXT).isNotNull()).orderBy(SCHEMA_TEXT).collect():  # one row per writer schema
        for field in payload_struct(text).fields:
            if field.name in table_columns:
                continue
            if found.setdefault(field.name, field).dataType != field.dataType:
                raise ValueError(f"packets disagree on the type of new field {field.name!r}")
    return nullable(T.StructType(list(found.values())))


def backfill_fields(spark: SparkSession, lake: Lake, project: str, messages: DataFrame, topics: list[str]) -> list[str]:
    """Adds the fields that packets carry and the table lacks, filled from the retained log.

    Stored rows take the new values from the message at their coordinate, NULL
    where the log no longer has it. The files with the new columns are in place
    before the table names those columns, so readers see them filled or not at
    all, and a stopped job can be repeated. The schema snapshot follows, so that
    later ingests fill the fields too. No ingest may run meanwhile. Returns the
    names added.
    """
    table, stage = lake.table(project), lake.stage(project)
    stored = spark.table(table)
    log = subscribed(messages, topics)
    fields = dropped_fields(log, stored.columns)
    if fields.fields:
        columns = ", ".join(f"{quoted(f.name)} {ddl_type(f.dataType)}" for f in fields.fields)
        values = decode_packets(valid_messages(log).select(*COORDINATE, "value"), fields).dropDuplicates(COORDINATE)
        rows = stored.join(values, COORDINATE, "left").select(*stored.columns, *fields.names)
        if spark.catalog.tableExists(stage) and not set(fields.names) <= set(spark.table(stage).columns):
            spark.sql(f"ALTER TABLE {stage} ADD COLUMNS ({columns})")
        replace_rows(spark, lake, project, rows)
        if lake.provider == "parquet":
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    path = lake.snapshot_path(project)
    if not snapshot_exists(spark, path) or read_snapshot(spark, path) != spark.table(table).schema:
        write_snapshot(spark, table, path)
    return fields.names


def partition_by_night(spark: SparkSession, lake: Lake, project: str, jd: str) -> None:
    """Stores a table anew with one partition per UTC ``night`` of the Julian date that the SQL expression ``jd`` gives.

    Each night's small files become few, and a crowded night keeps several of
    bounded size. Readers go on using the table's name, and so do later
    ingests, which put new alerts into their nights. Rows without a finite
    date have no night.
    """
    repair_snapshot(spark, lake, project)
    replace_rows(spark, lake, project, spark.table(lake.table(project)).withColumn("night", night_of(F.expr(jd))), jd)


def night_expression(spark: SparkSession, table: str) -> str | None:
    """What gives the Julian date of a table stored by night; None for other tables."""
    stored = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == NIGHT_OF).first()
    return stored and stored["value"]


def append_alerts(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Appends alerts, those for a table stored by night to their nights; returns their number."""
    jd = night_expression(spark, table)
    if jd is not None:
        rows = rows.withColumn("night", night_of(F.expr(jd))).hint("rebalance", "night")
    appended = append(spark, table, rows)
    spark.catalog.refreshTable(table)
    return appended


def dedup_rewrite(spark: SparkSession, lake: Lake, project: str) -> int:
    """Rewrites a table so each coordinate appears once; fails, unchanged, if copies differ.

    Only rows of repeated coordinates are shuffled for the dedup (the set of
    repeated coordinates is small and broadcast by adaptive execution). The
    new contents are written in full before one change makes them the table's:
    a new location in the catalog for Parquet, one overwriting commit for other
    formats. A run stopped at any point leaves the old or the new rows, never
    part of either. The old files stay for readers that still use them.
    Returns the number of rows removed.
    """
    from alertwell.plans.table_reports import duplicate_coordinates, prefixed, coordinate_match

    table = lake.table(project)
    rows = spark.table(table)
    state_root(spark)
    dups = duplicate_coordinates(rows).checkpoint()
    bad = dups.where(~F.col("identical")).select(*COORDINATE).limit(1).collect()
    if bad:
        raise ValueError(f"copies of coordinate {tuple(bad[0])} differ; table left unchanged")
    removed = dups.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    if removed == 0:
        return 0
    d = prefixed(dups.select(*COORDINATE))
    single = rows.join(d, coordinate_match(rows, d), "left_anti")
    repeated = rows.join(d, coordinate_match(rows, d), "left_semi").dropDuplicates(COORDINATE)
    replace_rows(spark, lake, project, single.unionByName(repeated))
    if not snapshot_exists(spark, lake.snapshot_path(project)):
        write_snapshot(spark, table, lake.snapshot_path(project))
    return int(removed)
