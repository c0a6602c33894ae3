"""Reports over the message log and its configuration, without opening packets.

Every report here is a declarative DataFrame plan: filters and projections
reach the Parquet scan, aggregates combine map-side before their shuffle, and
per-partition orderings are split into bounded blocks so that a hot partition
never lands in one task. Reference SQL (DuckDB dialect, tables as views under
their own names) sits beside each report as the statement of what it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertwell.operators.envelope import envelope_columns, hour_floor
from alertwell.plans.common import log_of, project_topic_map, table_path, topics_of
from alertwell.session import state_root
from alertwell.sources.log import is_valid, peek, subscribed, valid_messages


# ---------------------------------------------------------------------------
# Scan-level operators


SUBSCRIBED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestampType", "timestamp", error IS NOT NULL AS has_error,
       octet_length(value)::INT AS value_bytes
FROM alert_log
WHERE topic IN (SELECT unnest(from_json(topics, '["VARCHAR"]')) FROM topic_lists WHERE project = 'ztf')
"""


def subscribed_messages(spark: SparkSession, data_dir: str, project: str = "ztf") -> DataFrame:
    """Every message of a project's topics with its raw envelope, valid or not."""
    msgs = subscribed(log_of(spark, data_dir), topics_of(spark, data_dir, project))
    return msgs.select(
        "topic",
        "partition",
        "offset",
        "timestampType",
        "timestamp",
        F.col("error").isNotNull().alias("has_error"),
        F.octet_length("value").alias("value_bytes"),
    )


VALID_MESSAGES_SQL = """
SELECT topic, "partition", "offset", ("timestampType" + 1)::INT AS timestamp_type,
       CASE WHEN "timestampType" = -1 THEN -1 ELSE floor(epoch_us("timestamp") / 1000)::BIGINT END AS "timestamp"
FROM alert_log
WHERE topic IN (SELECT unnest(from_json(topics, '["VARCHAR"]')) FROM topic_lists WHERE project = 'lsst')
  AND error IS NULL AND octet_length(value) > 0
"""


def valid_envelopes(spark: SparkSession, data_dir: str, project: str = "lsst") -> DataFrame:
    """Valid messages of a project, reduced to the five envelope columns; packets stay closed."""
    msgs = valid_messages(subscribed(log_of(spark, data_dir), topics_of(spark, data_dir, project)))
    return msgs.select(*envelope_columns())


def peek_sample(spark: SparkSession, data_dir: str, project: str = "ztf") -> DataFrame:
    """The message setup would sample: lowest valid offset of a partition; nothing is committed."""
    msgs = subscribed(log_of(spark, data_dir), topics_of(spark, data_dir, project))
    return peek(spark, msgs).select("topic", "partition", "offset", F.md5("value").alias("value_md5"))


# ---------------------------------------------------------------------------
# Log statistics


TOPIC_MESSAGE_STATS_SQL = """
SELECT topic, count(*) AS messages, count(error) AS with_error,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE "timestampType" = -1) AS no_time,
       count(*) FILTER (WHERE "timestampType" = 0) AS create_time,
       count(*) FILTER (WHERE "timestampType" = 1) AS append_time,
       sum(octet_length(value))::BIGINT AS bytes_total,
       max(octet_length(value))::BIGINT AS bytes_max,
       avg(octet_length(value))::DOUBLE AS bytes_avg,
       min("timestamp") FILTER (WHERE "timestampType" <> -1) AS min_time,
       max("timestamp") FILTER (WHERE "timestampType" <> -1) AS max_time
FROM alert_log GROUP BY topic
"""


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def topic_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: counts by validity and timestamp type, value sizes, time range."""
    log = log_of(spark, data_dir)
    size = F.octet_length("value")
    timed = F.col("timestampType") != -1
    return log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("error").alias("with_error"),
        _count_if(F.col("value").isNull()).alias("null_values"),
        _count_if(size == 0).alias("empty_values"),
        _count_if(F.col("timestampType") == -1).alias("no_time"),
        _count_if(F.col("timestampType") == 0).alias("create_time"),
        _count_if(F.col("timestampType") == 1).alias("append_time"),
        F.sum(size).cast("bigint").alias("bytes_total"),
        F.max(size).cast("bigint").alias("bytes_max"),
        F.avg(size).cast("double").alias("bytes_avg"),
        F.min(F.when(timed, F.col("timestamp"))).alias("min_time"),
        F.max(F.when(timed, F.col("timestamp"))).alias("max_time"),
    )


PARTITION_THROUGHPUT_SQL = """
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour_start,
       count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM alert_log WHERE "timestampType" <> -1 GROUP BY 1, 2, 3
"""


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and offset range per topic, partition and UTC hour of message time."""
    log = log_of(spark, data_dir).where(F.col("timestampType") != -1)
    return log.groupBy("topic", "partition", hour_floor(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


LATE_MESSAGES_SQL = """
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM alert_log WHERE "timestampType" = 0)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM t WHERE prior_max IS NOT NULL AND epoch_us(prior_max) - epoch_us("timestamp") > 3600 * 1e6
"""


def late_messages(spark: SparkSession, data_dir: str, limit_seconds: int = 3600, block: int = 1 << 20) -> DataFrame:
    """Create-time messages stamped more than ``limit_seconds`` before a message at a lower offset.

    The running maximum of earlier timestamps is computed in two levels so a
    hot partition is never sorted by one task: blocks of ``block`` offsets
    each sort their own rows, and a small window over block maxima carries
    the maximum of all earlier blocks in.
    """
    rows = (
        log_of(spark, data_dir)
        .where(F.col("timestampType") == 0)
        .select("topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / block).alias("blk"))
    )
    per_block = rows.groupBy("topic", "partition", "blk").agg(F.max("timestamp").alias("blk_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("topic", "partition", "blk", F.max("blk_max").over(earlier).alias("carry"))
    within = Window.partitionBy("topic", "partition", "blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = rows.withColumn("local_max", F.max("timestamp").over(within)).join(
        carried, ["topic", "partition", "blk"]
    )
    prior = F.greatest("local_max", "carry")
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1e6)
    return (
        ranked.select("topic", "partition", "offset", "timestamp", prior.alias("prior_max"))
        .where(F.col("prior_max").isNotNull())
        .withColumn("lateness_seconds", lateness.cast("double"))
        .where(F.col("lateness_seconds") > F.lit(float(limit_seconds)))
    )


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM alert_log),
l AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""


def gaps_in(log: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Each run of offsets missing between two retained messages of a partition.

    A retained log has no holes unless messages were lost or expired out of
    order, which a source reading with data loss tolerated would skip
    silently. Offsets before a partition's lowest retained one are not gaps.
    Two levels keep a hot partition off a single task: blocks of ``block``
    offsets find the holes between their own rows, and a window over the
    per-block (min, max) pairs of each partition finds holes between blocks.
    Repeated copies of one offset are not holes.
    """
    rows = log.select("topic", "partition", "offset", F.floor(F.col("offset") / block).alias("blk"))
    within = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    inner = rows.select("topic", "partition", "offset", F.lag("offset").over(within).alias("prev"))
    per_block = rows.groupBy("topic", "partition", "blk").agg(
        F.min("offset").alias("offset"), F.max("offset").alias("blk_max")
    )
    earlier = Window.partitionBy("topic", "partition").orderBy("blk")
    across = per_block.select("topic", "partition", "offset", F.lag("blk_max").over(earlier).alias("prev"))
    return (
        inner.unionByName(across)
        .where(F.col("offset") - F.col("prev") > 1)
        .select(
            "topic",
            "partition",
            (F.col("prev") + 1).alias("first_missing"),
            (F.col("offset") - 1).alias("last_missing"),
            (F.col("offset") - F.col("prev") - 1).alias("missing"),
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str, block: int = 1 << 20) -> DataFrame:
    """Runs of offsets missing inside each topic partition of the retained log."""
    return gaps_in(log_of(spark, data_dir), block)


TOP_KEYS_PER_TOPIC_SQL = """
WITH c AS (SELECT topic, key, count(*) AS messages FROM alert_log WHERE key IS NOT NULL GROUP BY 1, 2),
t AS (SELECT topic, count(*) AS total FROM alert_log GROUP BY 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key) AS rank FROM c)
SELECT r.topic, r.rank::INT AS rank, r.key AS key_bytes, r.messages, r.messages / t.total AS share
FROM r JOIN t USING (topic) WHERE r.rank <= 5
"""


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, spread: Column, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a ``rank`` column.

    Two levels: first the top ``k`` within each (group, bucket of ``spread``),
    then the top ``k`` of at most ``k * buckets`` survivors per group, so a
    group with many distinct rows never sorts all of them in one task.
    """
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pre = (
        df.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)))
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def top_keys_per_topic(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Most frequent non-NULL message keys of each topic, with their share of the topic."""
    log = log_of(spark, data_dir).select("topic", "key")
    per_key = log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    top = top_k_per_group(per_key, ["topic"], [F.desc("messages"), F.asc("key")], k, F.col("key"))
    return top.join(totals, "topic").select(
        "topic",
        "rank",
        F.expr("make_valid_utf8(cast(key AS string))").alias("key_text"),
        "messages",
        (F.col("messages") / F.col("total")).cast("double").alias("share"),
    )


# ---------------------------------------------------------------------------
# Consumer positions


CONSUMER_LAG_SQL = """
WITH pt AS (SELECT project, unnest(from_json(topics, '["VARCHAR"]')) AS topic FROM topic_lists),
pos AS (SELECT group_id, topic, "partition", max(committed_offset) AS pos FROM offset_commits GROUP BY 1, 2, 3),
parts AS (SELECT pt.project, l.topic, l."partition", min(l."offset") AS lo, max(l."offset") AS hi
          FROM alert_log l JOIN pt ON l.topic = pt.topic GROUP BY 1, 2, 3),
f AS (SELECT p.*, coalesce(pos.pos, p.lo) AS from_offset FROM parts p
      LEFT JOIN pos ON pos.group_id = 'alert-ingest-' || p.project AND pos.topic = p.topic AND pos."partition" = p."partition")
SELECT f.project, f.topic, f."partition", f.from_offset, f.hi + 1 AS log_end, f.hi + 1 - f.from_offset AS lag,
       count(l."offset") FILTER (WHERE l."offset" >= f.from_offset) AS messages,
       count(l."offset") FILTER (WHERE l."offset" >= f.from_offset AND l.error IS NULL AND octet_length(l.value) > 0) AS valid
FROM f JOIN alert_log l ON l.topic = f.topic AND l."partition" = f."partition"
GROUP BY 1, 2, 3, 4, 5, 6
"""


def committed_positions(spark: SparkSession, commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, position): the largest committed offset of each group."""
    return commits.groupBy("group_id", "topic", "partition").agg(F.max("committed_offset").alias("position"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and subscribed partition: unread backlog after the committed position."""
    pt = project_topic_map(spark, data_dir)
    positions = committed_positions(spark, spark.read.parquet(table_path(data_dir, "offset_commits")))
    log = log_of(spark, data_dir).select("topic", "partition", "offset", is_valid().alias("ok"))
    # Topic map and positions are configuration-sized (one row per project topic
    # and partition); the log side is aggregated once, combining map-side.
    joined = (
        log.join(F.broadcast(pt), "topic")
        .join(
            F.broadcast(
                positions.where(F.col("group_id").startswith("alert-ingest-"))
                .withColumn("project", F.regexp_replace("group_id", "^alert-ingest-", "")).drop("group_id")
            ),
            ["project", "topic", "partition"],
            "left",
        )
    )
    return (
        joined.groupBy("project", "topic", "partition")
        .agg(
            F.min("offset").alias("lo"),
            F.max("offset").alias("hi"),
            F.first("position", ignorenulls=True).alias("position"),
            F.count(F.when(F.col("position").isNull() | (F.col("offset") >= F.col("position")), 1)).alias("messages"),
            F.count(
                F.when((F.col("position").isNull() | (F.col("offset") >= F.col("position"))) & F.col("ok"), 1)
            ).alias("valid"),
        )
        .select(
            "project",
            "topic",
            "partition",
            F.coalesce("position", "lo").alias("from_offset"),
            (F.col("hi") + 1).alias("log_end"),
            (F.col("hi") + 1 - F.coalesce("position", "lo")).alias("lag"),
            "messages",
            "valid",
        )
    )


RUN_OFFSET_RANGES_SQL = """
WITH runs AS (SELECT group_id, run_id, max(commit_time) AS run_time FROM offset_commits GROUP BY 1, 2),
ends AS (SELECT c.group_id, c.run_id, c.topic, c."partition", max(c.committed_offset) AS end_offset, r.run_time
         FROM offset_commits c JOIN runs r USING (group_id, run_id) GROUP BY 1, 2, 3, 4, 6),
lo AS (SELECT topic, "partition", min("offset") AS lo FROM alert_log GROUP BY 1, 2),
rng AS (SELECT e.*, coalesce(lag(end_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY run_time),
                             lo.lo, end_offset) AS start_offset
        FROM ends e LEFT JOIN lo USING (topic, "partition")),
pt AS (SELECT project, unnest(from_json(topics, '["VARCHAR"]')) AS topic FROM topic_lists)
SELECT r.group_id, r.run_id, r.topic, r."partition", r.start_offset, r.end_offset,
       count(l."offset") AS messages,
       count(l."offset") FILTER (WHERE l.error IS NULL AND octet_length(l.value) > 0 AND EXISTS
             (SELECT 1 FROM pt WHERE pt.topic = r.topic AND 'alert-ingest-' || pt.project = r.group_id)) AS valid
FROM rng r LEFT JOIN alert_log l ON l.topic = r.topic AND l."partition" = r."partition"
     AND l."offset" >= r.start_offset AND l."offset" < r.end_offset
GROUP BY 1, 2, 3, 4, 5, 6
"""


def counts_below(log: DataFrame, points: DataFrame, block: int = 1 << 20) -> DataFrame:
    """For each (topic, partition, x) of ``points``: log messages, and valid ones, at offsets below x.

    Boundary markers are merged into the log rows, and one sorted pass per
    block of ``block`` offsets gives each marker the rows before it (a marker
    sorts before rows at its own offset) and each block its total. Only the
    markers and one total row per block are kept, checkpointed (their number
    follows the points and the blocks, not the rows), and a small window over
    the block totals carries in the rows of all earlier blocks. No log row is
    paired with a marker, no task sorts more than one block, and the log is
    read once. Repeated copies of a message count as separate messages.
    """
    state_root(log.sparkSession)
    rows = log.select("topic", "partition", "offset", F.lit(1).alias("_row"),
                      F.coalesce(is_valid(), F.lit(False)).cast("int").alias("_ok"))
    marks = points.select("topic", "partition", F.col("x").alias("offset"), F.lit(0).alias("_row"), F.lit(0).alias("_ok"))
    both = rows.unionByName(marks).withColumn("blk", F.floor(F.col("offset") / block))
    ordered = Window.partitionBy("topic", "partition", "blk").orderBy("offset", "_row")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = (
        both.select(
            "topic", "partition", "blk", "offset", "_row",
            F.sum("_row").over(upto).alias("n1"), F.sum("_ok").over(upto).alias("v1"),
            F.sum("_row").over(whole).alias("bn"), F.sum("_ok").over(whole).alias("bv"),
            F.row_number().over(ordered).alias("rn"),
        )
        .where((F.col("_row") == 0) | (F.col("rn") == 1))
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy("topic", "partition").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = kept.where(F.col("rn") == 1).select(
        "topic", "partition", "blk",
        F.coalesce(F.sum("bn").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("bv").over(earlier), F.lit(0)).alias("v0"),
    )
    return (
        kept.where(F.col("_row") == 0)
        .join(carried, ["topic", "partition", "blk"])
        .select(
            "topic", "partition", F.col("offset").alias("x"),
            (F.col("n0") + F.col("n1")).cast("bigint").alias("below"),
            (F.col("v0") + F.col("v1")).cast("bigint").alias("valid_below"),
        )
        .dropDuplicates(["topic", "partition", "x"])
    )


def run_offset_ranges(spark: SparkSession, data_dir: str, block: int = 1 << 20) -> DataFrame:
    """Per committing run and partition: offsets consumed since the previous run and how many were valid.

    A run's range is [previous committed position, its committed position).
    Counts come from the log's message counts below each range boundary, so
    the work is one pass over the log however many runs there are.
    """
    commits = spark.read.parquet(table_path(data_dir, "offset_commits"))
    run_time = commits.groupBy("group_id", "run_id").agg(F.max("commit_time").alias("run_time"))
    ends = (
        commits.groupBy("group_id", "run_id", "topic", "partition")
        .agg(F.max("committed_offset").alias("end_offset"))
        .join(run_time, ["group_id", "run_id"])
    )
    log = log_of(spark, data_dir)
    lows = log.groupBy("topic", "partition").agg(F.min("offset").alias("lo"))
    prev = Window.partitionBy("group_id", "topic", "partition").orderBy("run_time", "run_id")
    ranges = ends.join(lows, ["topic", "partition"], "left").withColumn(
        "start_offset", F.coalesce(F.lag("end_offset").over(prev), F.col("lo"), F.col("end_offset"))
    ).withColumn("project", F.regexp_replace("group_id", "^alert-ingest-", ""))
    pt = project_topic_map(spark, data_dir).withColumn("subscribed", F.lit(True))
    # One row per run and partition: the size of the run history, not of the log. Checkpointed
    # because it is read three times below.
    ranges = (
        ranges.join(F.broadcast(pt), ["project", "topic"], "left")
        .select("group_id", "run_id", "topic", "partition", "start_offset", "end_offset", "subscribed")
        .checkpoint(eager=True)
    )
    points = ranges.select("topic", "partition", F.col("start_offset").alias("x")).unionByName(
        ranges.select("topic", "partition", F.col("end_offset").alias("x"))
    )
    below = counts_below(log, points, block)
    at_start = below.select(
        "topic", "partition", F.col("x").alias("start_offset"), F.col("below").alias("n_s"), F.col("valid_below").alias("v_s")
    )
    at_end = below.select(
        "topic", "partition", F.col("x").alias("end_offset"), F.col("below").alias("n_e"), F.col("valid_below").alias("v_e")
    )
    counted = ranges.join(at_start, ["topic", "partition", "start_offset"]).join(
        at_end, ["topic", "partition", "end_offset"]
    )
    valid = F.when(F.col("subscribed").isNotNull(), F.greatest(F.col("v_e") - F.col("v_s"), F.lit(0))).otherwise(0)
    return counted.select(
        "group_id",
        "run_id",
        "topic",
        "partition",
        "start_offset",
        "end_offset",
        F.greatest(F.col("n_e") - F.col("n_s"), F.lit(0)).cast("bigint").alias("messages"),
        valid.cast("bigint").alias("valid"),
    )


# ---------------------------------------------------------------------------
# Run history


RUN_HISTORY_REPORT_SQL = """
WITH r AS (SELECT *, regexp_extract(dag_id, '^kafka_(ztf|lsst)_ingest$', 1) AS p FROM dag_runs
           WHERE dag_id IN ('kafka_ztf_ingest', 'kafka_lsst_ingest')),
c AS (SELECT group_id, run_id, count(*) AS n FROM offset_commits GROUP BY 1, 2),
s AS (SELECT 'ztf' AS p, ingest_run, count(*) AS n FROM ztf_stage GROUP BY 2
      UNION ALL SELECT 'lsst', ingest_run, count(*) FROM lsst_stage GROUP BY 2)
SELECT r.p AS project, r.run_id, r.state, r.failed_task,
       (epoch_us(r.end_date) - epoch_us(r.start_date)) / 1e6 AS duration_seconds,
       coalesce(c.n, 0) AS committed_partitions, coalesce(s.n, 0) AS staged_rows
FROM r LEFT JOIN c ON c.group_id = 'alert-ingest-' || r.p AND c.run_id = r.run_id
LEFT JOIN s ON s.p = r.p AND s.ingest_run = r.run_id
"""


def run_history_report(spark: SparkSession, data_dir: str, projects: tuple[str, ...] = ("ztf", "lsst")) -> DataFrame:
    """Per ingest run: outcome, failing task, duration, partitions committed, rows left staged."""
    from functools import reduce

    runs = spark.read.parquet(table_path(data_dir, "dag_runs"))
    dag_ids = {f"kafka_{p}_ingest": p for p in projects}
    runs = runs.where(F.col("dag_id").isin(list(dag_ids))).withColumn(
        "project", F.regexp_extract("dag_id", "^kafka_(.*)_ingest$", 1)
    )
    commits = (
        spark.read.parquet(table_path(data_dir, "offset_commits"))
        .groupBy("group_id", "run_id")
        .agg(F.count(F.lit(1)).alias("committed_partitions"))
        .withColumn("project", F.regexp_replace("group_id", "^alert-ingest-", ""))
        .where(F.col("group_id") == F.concat(F.lit("alert-ingest-"), F.col("project")))
        .drop("group_id")
    )
    staged = reduce(
        DataFrame.unionByName,
        [
            spark.read.parquet(table_path(data_dir, f"{p}_stage"))
            .groupBy(F.col("ingest_run").alias("run_id"))
            .agg(F.count(F.lit(1)).alias("staged_rows"))
            .withColumn("project", F.lit(p))
            for p in projects
        ],
    )
    duration = (F.unix_micros("end_date") - F.unix_micros("start_date")) / F.lit(1e6)
    return (
        runs.join(commits, ["project", "run_id"], "left")
        .join(staged, ["project", "run_id"], "left")
        .select(
            "project",
            "run_id",
            "state",
            "failed_task",
            duration.cast("double").alias("duration_seconds"),
            F.coalesce("committed_partitions", F.lit(0)).cast("bigint").alias("committed_partitions"),
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        )
    )


RUN_ID_COLLISIONS_SQL = """
WITH ids AS (SELECT DISTINCT run_id AS id, replace(replace(run_id, ':', ''), '+', '') AS f
             FROM dag_runs WHERE dag_id LIKE 'kafka\\_%' ESCAPE '\\')
SELECT a.id AS run_a, b.id AS run_b,
       CASE WHEN a.f = b.f THEN 'same_folder' ELSE 'prefix' END AS kind
FROM ids a JOIN ids b ON a.id < b.id AND (starts_with(a.f, b.f) OR starts_with(b.f, a.f))
"""


def folder_name(run_id: Column) -> Column:
    """Staging folder a run id maps to in a shared layout: ':' and '+' stripped."""
    return F.translate(run_id, ":+", "")


def run_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ingest run ids whose folders would collide: equal, or one a prefix of the other.

    Pairs come from an equi-join of every folder name's prefixes with the
    folder names themselves, so the work grows with the total id length, not
    with the square of the number of ids.
    """
    ids = (
        spark.read.parquet(table_path(data_dir, "dag_runs"))
        .where(F.col("dag_id").startswith("kafka_"))
        .select(F.col("run_id").alias("id"))
        .distinct()
        .withColumn("f", folder_name(F.col("id")))
    )
    prefixes = ids.select(
        F.col("id").alias("long_id"),
        F.col("f").alias("long_f"),
        F.explode(F.sequence(F.lit(0), F.length("f"))).alias("n"),
    ).select("long_id", "long_f", F.expr("substring(long_f, 1, n)").alias("p"))
    short = ids.select(F.col("id").alias("short_id"), F.col("f").alias("p"))
    pairs = (
        prefixes.join(short, "p")
        .where(F.col("long_id") != F.col("short_id"))
        .select(
            F.least("long_id", "short_id").alias("run_a"),
            F.greatest("long_id", "short_id").alias("run_b"),
            (F.col("long_f") == F.col("p")).alias("same"),
        )
    )
    return pairs.groupBy("run_a", "run_b").agg(
        F.when(F.max(F.col("same").cast("int")) == 1, F.lit("same_folder")).otherwise(F.lit("prefix")).alias("kind")
    )




# ---------------------------------------------------------------------------
# Delivery bursts and outages

TOPIC_RATE_BURSTS_SQL = """
WITH pt AS (SELECT unnest(from_json(topics, '["VARCHAR"]')) AS topic FROM topic_lists),
n AS (SELECT topic, date_trunc('hour', "timestamp") AS hour_start, count(*) AS alerts FROM alert_log
      WHERE topic IN (SELECT topic FROM pt) AND error IS NULL AND octet_length(value) > 0 AND "timestampType" <> -1 GROUP BY 1, 2),
grid AS (SELECT topic, unnest(generate_series(min(hour_start), (SELECT max(hour_start) FROM n), INTERVAL 1 HOUR)) AS hour_start
         FROM n GROUP BY topic),
h AS (SELECT g.topic, g.hour_start, coalesce(n.alerts, 0) AS alerts FROM grid g LEFT JOIN n USING (topic, hour_start)),
s AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY hour_start) > 24 AS full_day,
             avg(alerts) OVER w AS m, stddev_pop(alerts) OVER w AS sd FROM h
      WINDOW w AS (PARTITION BY topic ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT topic, hour_start, alerts, CASE WHEN full_day THEN m END AS mean_24h, CASE WHEN full_day THEN sd END AS sd_24h,
       CASE WHEN full_day AND alerts > m + 3 * sd + 1e-9 THEN 'burst'
            WHEN full_day AND alerts < m - 3 * sd - 1e-9 THEN 'outage' ELSE 'normal' END AS status
FROM s
"""


def topic_rate_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscribed topic and hour, valid alerts against the topic's 24 hours before.

    An hour more than three standard deviations above their mean is a burst,
    one as far below an outage. Hours without messages count 0, from a topic's
    first hour to the last hour of any topic; a topic's first day has no mean.
    """
    topics = project_topic_map(spark, data_dir).select("topic").distinct()
    counts = (
        valid_messages(log_of(spark, data_dir)).where(F.col("timestampType") != -1)
        .groupBy("topic", hour_floor(F.col("timestamp")).alias("hour_start")).agg(F.count(F.lit(1)).alias("alerts"))
        .join(F.broadcast(topics), "topic", "left_semi")  # configuration-sized
    )
    last = counts.agg(F.max("hour_start").alias("last"))
    hours = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    grid = counts.groupBy("topic").agg(F.min("hour_start").alias("first")).join(F.broadcast(last)).select("topic", hours)
    day = Window.partitionBy("topic").orderBy("hour_start").rowsBetween(-24, -1)
    whole_day = F.count(F.lit(1)).over(day) == 24
    alerts, mean, spread, margin = F.col("alerts"), F.col("mean_24h"), 3 * F.col("sd_24h"), 1e-9
    return (
        grid.join(counts, ["topic", "hour_start"], "left")
        .select("topic", "hour_start", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"))
        .withColumn("mean_24h", F.when(whole_day, F.avg("alerts").over(day)))
        .withColumn("sd_24h", F.when(whole_day, F.stddev_pop("alerts").over(day)))
        .withColumn(
            "status",
            F.when(alerts > mean + spread + margin, "burst").when(alerts < mean - spread - margin, "outage").otherwise("normal"),
        )
    )
