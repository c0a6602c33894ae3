"""Reports over decoded alerts: deliveries, objects, light curves, flags, stamps.

Each report names the payload fields it needs; the decode job reads only
those and skips the rest of every record. After decoding everything is plain
DataFrame work: grouping combines partial aggregates map-side, "which row
wins" choices are ``min``/``max`` over structs (partial, so a hot object is
reduced on every mapper before its shuffle), and histories are exploded
narrowly before they are grouped by observation.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwell.operators.decode import RECORDS, decode_packets
from alertwell.operators.envelope import envelope_columns
from alertwell.operators.sky import group_within, match_within
from alertwell.plans.common import JD_UNIX_EPOCH, decoded, struct_of, valid_of
from alertwell.session import state_root

MJD_OFFSET = 2400000.5  # between Julian and modified Julian dates

ZTF_CANDIDATE = (
    "struct<jd:double,band:string,ra:double,dec:double,mag:float,mag_err:float,rb:float,"
    "field_id:bigint,is_diff_pos:boolean>"
)
LSST_SOURCE = (
    "struct<source_id:bigint,object_id:bigint,mjd:double,ra:double,dec:double,band:string,"
    "psf_flux:double,psf_flux_err:double,snr:float,reliability:double>"
)


def jd_to_unix_seconds(jd: Column) -> Column:
    return (jd - F.lit(JD_UNIX_EPOCH)) * F.lit(86400.0)


def mjd_to_jd(mjd: Column) -> Column:
    return mjd + F.lit(MJD_OFFSET)


def coordinate_struct() -> Column:
    return F.struct("topic", "partition", "offset")


# ---------------------------------------------------------------------------
# Deliveries


def delivery_summary(table_rows: DataFrame) -> DataFrame:
    """Per topic of a survey table: rows, distinct objects, highest offset, latest time."""
    return table_rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("object_id").alias("objects"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_timestamp"),
    )


def topic_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ztf topic: alerts delivered, distinct objects, highest offset and latest time.

    Computed over the rows a replay of the log would store (valid messages,
    first record), decoding only ``object_id``; the envelope time is epoch
    milliseconds, -1 without a time.
    """
    msgs = valid_of(spark, data_dir, "ztf").select(*envelope_columns(), "value")
    return delivery_summary(decode_packets(msgs, struct_of("object_id string")))


# ---------------------------------------------------------------------------
# Decoded packet listings


def decode_ztf_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main fields of the first record of every valid ztf packet, with its record count."""
    payload = (
        "schema_version string, alert_id bigint, object_id string, "
        "candidate struct<jd:double,band:string,ra:double,dec:double,mag:float>, "
        "prv_candidates array<struct<jd:double>>, cutout_difference struct<stamp:binary>"
    )
    rows = decoded(spark, data_dir, "ztf", payload, records=True)
    stamp = F.col("cutout_difference.stamp")
    return rows.select(
        "topic",
        "partition",
        "offset",
        F.col(RECORDS).alias("records"),
        "schema_version",
        "alert_id",
        "object_id",
        F.col("candidate.jd").alias("jd"),
        F.col("candidate.band").alias("band"),
        F.col("candidate.ra").alias("ra"),
        F.col("candidate.dec").alias("dec"),
        F.col("candidate.mag").cast("double").alias("mag"),
        _size_or_null(F.col("prv_candidates")).alias("n_prv"),
        F.octet_length(stamp).cast("int").alias("stamp_bytes"),
        F.md5(stamp).alias("stamp_md5"),
    )


def decode_lsst_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main fields of the first record of every valid lsst packet, with its record count."""
    payload = (
        f"alert_id bigint, dia_source {LSST_SOURCE}, prv_sources array<struct<source_id:bigint>>, "
        "flags map<string,boolean>, cutout_difference binary"
    )
    rows = decoded(spark, data_dir, "lsst", payload, records=True)
    src = "dia_source."
    return rows.select(
        "topic",
        "partition",
        "offset",
        F.col(RECORDS).alias("records"),
        "alert_id",
        F.col(src + "source_id").alias("source_id"),
        F.col(src + "object_id").alias("object_id"),
        F.col(src + "mjd").alias("mjd"),
        F.col(src + "ra").alias("ra"),
        F.col(src + "dec").alias("dec"),
        F.col(src + "band").alias("band"),
        F.col(src + "psf_flux").cast("double").alias("psf_flux"),
        F.col(src + "reliability").cast("double").alias("reliability"),
        _size_or_null(F.col("prv_sources")).alias("n_prv"),
        "flags",
        F.octet_length("cutout_difference").cast("int").alias("cutout_bytes"),
    )


def _size_or_null(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


# ---------------------------------------------------------------------------
# Objects


def latest_alert_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ztf object's alert with the greatest candidate jd; ties to the smallest coordinate."""
    payload = f"alert_id bigint, object_id string, candidate {ZTF_CANDIDATE}"
    rows = decoded(spark, data_dir, "ztf", payload).where(F.col("object_id").isNotNull())
    jd = F.col("candidate.jd")
    # min over (jd missing, -jd, coordinate): greatest jd first, then smallest coordinate.
    best = F.min(
        F.struct(
            jd.isNull().alias("no_jd"),
            (-jd).alias("neg_jd"),
            F.col("topic"),
            F.col("partition"),
            F.col("offset"),
            F.col("alert_id"),
            jd.alias("jd"),
            F.col("candidate.band").alias("band"),
            F.col("candidate.mag").cast("double").alias("mag"),
            F.col("candidate.ra").alias("ra"),
            F.col("candidate.dec").alias("dec"),
        )
    ).alias("b")
    return rows.groupBy("object_id").agg(best).select(
        "object_id", "b.alert_id", "b.jd", "b.band", "b.mag", "b.ra", "b.dec", "b.topic", "b.partition", "b.offset"
    )


def object_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ztf object: alerts, distinct alerts, first and last jd, bands, mean position, peak magnitude."""
    payload = "alert_id bigint, object_id string, candidate struct<jd:double,band:string,ra:double,dec:double,mag:float>"
    rows = decoded(spark, data_dir, "ztf", payload).where(F.col("object_id").isNotNull())
    return rows.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("alert_id").alias("distinct_alerts"),
        F.min("candidate.jd").alias("first_jd"),
        F.max("candidate.jd").alias("last_jd"),
        F.array_sort(F.collect_set("candidate.band")).alias("bands"),
        F.avg("candidate.ra").alias("ra_mean"),
        F.avg("candidate.dec").alias("dec_mean"),
        F.min("candidate.mag").cast("double").alias("min_mag"),
    )


def lsst_object_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lsst object: alerts, distinct sources, first and last mjd, bands, mean position, peak flux.

    The lsst counterpart of ``object_summary``: every aggregate is partial, so
    a hot object costs one partial row per map task in the shuffle, not its
    alerts; the distinct sources are de-duplicated on (object, source) first.
    """
    payload = (
        "dia_source struct<source_id:bigint,object_id:bigint,mjd:double,ra:double,dec:double,"
        "band:string,psf_flux:double>"
    )
    rows = decoded(spark, data_dir, "lsst", payload).where(F.col("dia_source.object_id").isNotNull())
    return rows.groupBy(F.col("dia_source.object_id").alias("object_id")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("dia_source.source_id").alias("distinct_sources"),
        F.min("dia_source.mjd").alias("first_mjd"),
        F.max("dia_source.mjd").alias("last_mjd"),
        F.array_sort(F.collect_set("dia_source.band")).alias("bands"),
        F.avg("dia_source.ra").alias("ra_mean"),
        F.avg("dia_source.dec").alias("dec_mean"),
        F.max("dia_source.psf_flux").alias("max_psf_flux"),
    )


def field_night_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ztf field and UTC date of observation: alerts, distinct objects and bands seen.

    A cadence check: how often each field was revisited and in which bands.
    Alerts without a field or observation time are left out. The distinct
    object count is exact; Spark de-duplicates (field, night, object) in a
    shuffle keyed on all three, so one crowded field spreads over many tasks.
    """
    payload = "object_id string, candidate struct<jd:double,band:string,field_id:bigint>"
    rows = decoded(spark, data_dir, "ztf", payload).where(
        F.col("candidate.field_id").isNotNull() & F.col("candidate.jd").isNotNull()
    )
    night = F.date_from_unix_date(
        F.floor(jd_to_unix_seconds(F.col("candidate.jd")) / F.lit(86400.0)).cast("int")
    )
    return rows.groupBy(F.col("candidate.field_id").alias("field_id"), night.alias("night")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("object_id").alias("objects"),
        F.array_sort(F.collect_set("candidate.band")).alias("bands"),
    )


def object_light_curve(spark: SparkSession, data_dir: str, detected: bool = False) -> DataFrame:
    """One point per ztf object, jd and band, from detections and their history.

    The candidate of a packet beats a history point at the same (object, jd,
    band); among equals the packet with the greatest coordinate wins. With
    ``detected``, only points with a magnitude are considered at all.
    """
    payload = (
        "object_id string, candidate struct<jd:double,band:string,mag:float,mag_err:float>, "
        "prv_candidates array<struct<jd:double,band:string,mag:float,limit_mag:float>>"
    )
    rows = decoded(spark, data_dir, "ztf", payload).where(F.col("object_id").isNotNull())
    current = F.struct(
        F.col("candidate.jd").alias("jd"),
        F.col("candidate.band").alias("band"),
        F.col("candidate.mag").cast("double").alias("mag"),
        F.col("candidate.mag_err").cast("double").alias("mag_err"),
        F.lit(None).cast("double").alias("limit_mag"),
        F.lit(True).alias("detection"),
    )
    history = F.transform("prv_candidates", lambda p: F.struct(
        p["jd"].alias("jd"),
        p["band"].alias("band"),
        p["mag"].cast("double").alias("mag"),
        F.lit(None).cast("double").alias("mag_err"),
        p["limit_mag"].cast("double").alias("limit_mag"),
        p["mag"].isNotNull().alias("detection"),
    ))
    points = _current_and_history(rows, ["object_id"], current, history)
    if detected:
        points = points.where("mag IS NOT NULL")
    return _best_point(points, ["object_id", "jd", "band"], ["mag", "mag_err", "limit_mag", "detection"])


def lsst_light_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flux point per lsst object and source, from each alert's source and its history."""
    payload = (
        "dia_source struct<source_id:bigint,object_id:bigint,mjd:double,band:string,psf_flux:double,"
        "psf_flux_err:double>, prv_sources array<struct<source_id:bigint,mjd:double,band:string,psf_flux:double>>"
    )
    rows = decoded(spark, data_dir, "lsst", payload).where(F.col("dia_source.object_id").isNotNull())
    rows = rows.withColumn("object_id", F.col("dia_source.object_id"))
    current = F.struct(
        F.col("dia_source.source_id").alias("source_id"),
        F.col("dia_source.mjd").alias("mjd"),
        F.col("dia_source.band").alias("band"),
        F.col("dia_source.psf_flux").cast("double").alias("psf_flux"),
        F.col("dia_source.psf_flux_err").cast("double").alias("psf_flux_err"),
        F.lit(True).alias("current"),
    )
    history = F.transform("prv_sources", lambda p: F.struct(
        p["source_id"].alias("source_id"),
        p["mjd"].alias("mjd"),
        p["band"].alias("band"),
        p["psf_flux"].cast("double").alias("psf_flux"),
        F.lit(None).cast("double").alias("psf_flux_err"),
        F.lit(False).alias("current"),
    ))
    points = _current_and_history(rows, ["object_id"], current, history)
    return _best_point(points, ["object_id", "source_id"], ["mjd", "band", "psf_flux", "psf_flux_err", "current"])


def _current_and_history(rows: DataFrame, keys: list[str], current: Column, history: Column) -> DataFrame:
    """One row per point of each alert: its own point, then each entry of its history.

    The alert's own point gets rank 1 and position 0; history entries get
    rank 0 and their position in the list. A single explode over both, so each
    decoded alert feeds every point in one pass.
    """
    own = F.array(F.struct(F.lit(1).alias("rank"), F.lit(0).alias("idx"), current.alias("v")))
    past = F.transform(history, lambda v, i: F.struct(F.lit(0).alias("rank"), i.alias("idx"), v.alias("v")))
    points = F.coalesce(F.concat(own, past), own)
    return rows.select(*keys, "topic", "partition", "offset", F.explode(points).alias("p")).select(
        *keys, "topic", "partition", "offset", "p.rank", "p.idx", "p.v.*"
    )


def _best_point(points: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key: highest rank, then greatest coordinate (and history position)."""
    best = F.max(F.struct("rank", "topic", "partition", "offset", F.col("idx"), *values)).alias("b")
    return points.groupBy(*key).agg(best).select(*key, *[F.col(f"b.{v}").alias(v) for v in values])


# ---------------------------------------------------------------------------
# Approximate statistics


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """project, topic, message time, observation time (unix seconds) and object, both surveys."""
    ztf = decoded(
        spark, data_dir, "ztf", "object_id string, candidate struct<jd:double>",
        keep=("topic", "timestamp", "timestampType"),
    ).select(
        F.lit("ztf").alias("project"),
        "topic",
        "timestamp",
        "timestampType",
        jd_to_unix_seconds(F.col("candidate.jd")).alias("obs_seconds"),
        F.col("object_id").alias("object"),
    )
    lsst = decoded(
        spark, data_dir, "lsst", "dia_source struct<object_id:bigint,mjd:double>",
        keep=("topic", "timestamp", "timestampType"),
    ).select(
        F.lit("lsst").alias("project"),
        "topic",
        "timestamp",
        "timestampType",
        jd_to_unix_seconds(mjd_to_jd(F.col("dia_source.mjd"))).alias("obs_seconds"),
        F.col("dia_source.object_id").cast("string").alias("object"),
    )
    return ztf.unionByName(lsst)


def alert_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per topic: message count and approximate 50th, 90th and 99th percentiles of the delay.

    The delay is message time minus observation time, in seconds. The
    percentile sketch is merged from per-partition partial sketches, so no
    topic is ever sorted in one task; its rank error is about 1/``accuracy``.
    """
    obs = _observations(spark, data_dir).where(F.col("timestampType") != -1)
    delay = (F.unix_micros("timestamp") / F.lit(1e6)) - F.col("obs_seconds")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return obs.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "topic",
        "messages",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_objects(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Per survey and UTC day of observation: alerts and an HLL sketch estimate of distinct objects.

    The sketch (``hll_sketch_agg``) keeps an exact list of hashes while a group
    is small and switches to 2^lg_config_k registers (about 0.4% relative
    error at 16) once it grows. Map tasks build partial sketches and only
    those cross the shuffle, so a day holding a third of all alerts costs one
    sketch per task, not its rows. Sketches are mergeable with
    ``hll_union_agg`` for coarser rollups.
    """
    obs = _observations(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.col("obs_seconds") / F.lit(86400.0)).cast("int"))
    return obs.groupBy("project", day.alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("object", lg_config_k)).alias("objects_approx"),
    )


# ---------------------------------------------------------------------------
# Flags, re-sent alerts, stamps


def lsst_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lsst flag name: alerts carrying it, set true, set false, and share true of all alerts.

    One pass over the decoded alerts: each alert adds one entry per flag plus
    one entry with a NULL name, so a single aggregation yields the per-flag
    counts and, in its NULL-name row, the number of alerts. The aggregate (one
    row per flag name) is checkpointed to the shared folder so that packets
    are decoded once; its NULL-name row is then broadcast to the flag rows.
    """
    state_root(spark)
    rows = decoded(spark, data_dir, "lsst", "flags map<string,boolean>", keep=("topic",))
    whole = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("boolean").alias("value"))
    entries = F.concat(F.array(whole), F.coalesce(F.map_entries("flags"), F.array().cast("array<struct<key:string,value:boolean>>")))
    counts = (
        rows.select(F.explode(entries).alias("e"))
        .groupBy(F.col("e.key").alias("flag"))
        .agg(
            F.count(F.lit(1)).alias("alerts_with_flag"),
            F.count(F.when(F.col("e.value"), 1)).alias("set_true"),
            F.count(F.when(~F.col("e.value"), 1)).alias("set_false"),
        )
        .checkpoint(eager=True)
    )
    total = counts.where(F.col("flag").isNull()).select(F.col("alerts_with_flag").alias("total"))
    return counts.where(F.col("flag").isNotNull()).crossJoin(F.broadcast(total)).select(
        "flag", "alerts_with_flag", "set_true", "set_false",
        (F.col("set_true") / F.col("total")).cast("double").alias("share_true"),
    )


def resent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ztf alert ids found at two or more coordinates, with the coordinates and whether packets match."""
    msgs = valid_of(spark, data_dir, "ztf").select(
        "topic", "partition", "offset", F.md5("value").alias("value_md5"), "value"
    )
    rows = decode_packets(msgs, struct_of("alert_id bigint"))
    # The coordinate list is part of the result, so each id's list is built;
    # partial aggregation keeps it to one list per id per map task.
    counted = rows.groupBy("alert_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min("value_md5") == F.max("value_md5")).alias("same_packet"),
        F.array_sort(F.collect_list(coordinate_struct())).alias("coords"),
    )
    return counted.where(F.col("copies") >= 2).select(
        "alert_id",
        "copies",
        F.transform(
            "coords", lambda c: F.concat_ws(":", c["topic"], c["partition"].cast("string"), c["offset"].cast("string"))
        ).alias("coordinates"),
        "same_packet",
    )


def stamp_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One difference stamp per ztf alert id: the copy at the smallest coordinate."""
    rows = decoded(
        spark, data_dir, "ztf", "alert_id bigint, cutout_difference struct<file_name:string,stamp:binary>"
    ).where(F.col("cutout_difference").isNotNull())
    best = F.min(
        F.struct("topic", "partition", "offset", F.col("cutout_difference.file_name").alias("file_name"),
                 F.col("cutout_difference.stamp").alias("stamp"))
    ).alias("b")
    return rows.groupBy("alert_id").agg(best).select("alert_id", "b.file_name", "b.stamp")


def stamp_listing(stamps: DataFrame) -> DataFrame:
    return stamps.select(
        "alert_id",
        "file_name",
        F.octet_length("stamp").cast("int").alias("stamp_bytes"),
        F.md5("stamp").alias("stamp_md5"),
    )


# ---------------------------------------------------------------------------
# Positional matching


def cross_survey_match(
    spark: SparkSession, data_dir: str, radius_arcsec: float = 1.5, window_days: float = 0.5
) -> DataFrame:
    """Pairs of ztf and lsst alerts within ``radius_arcsec`` and ``window_days`` of each other.

    Times are Julian dates (lsst mjd shifted). Re-sent copies are reduced to
    one point per alert id before the join, so each pair appears once.
    """
    ztf = (
        decoded(spark, data_dir, "ztf", "alert_id bigint, candidate struct<jd:double,ra:double,dec:double>")
        .select("alert_id", F.col("candidate.ra").alias("ra"), F.col("candidate.dec").alias("dec"),
                F.col("candidate.jd").alias("t"))
        .dropDuplicates()
    )
    lsst = (
        decoded(spark, data_dir, "lsst", "alert_id bigint, dia_source struct<mjd:double,ra:double,dec:double>")
        .select("alert_id", F.col("dia_source.ra").alias("ra"), F.col("dia_source.dec").alias("dec"),
                mjd_to_jd(F.col("dia_source.mjd")).alias("t"))
        .dropDuplicates()
    )
    pairs = match_within(ztf, lsst, radius_arcsec, window_days)
    return pairs.groupBy(F.col("l_alert_id").alias("ztf_alert_id"), F.col("r_alert_id").alias("lsst_alert_id")).agg(
        F.min("sep_arcsec").alias("sep_arcsec"),
        F.min(F.col("l_t") - F.col("r_t")).alias("dt_days"),
    )


def dia_source_association(spark: SparkSession, data_dir: str, radius_arcsec: float = 1.0) -> DataFrame:
    """Groups lsst sources without an object id into candidate objects, linking within the radius.

    Groups are connected components over any number of hops, labelled by
    their smallest source id.
    """
    points = (
        decoded(spark, data_dir, "lsst", "dia_source struct<source_id:bigint,object_id:bigint,ra:double,dec:double>")
        .where(F.col("dia_source.object_id").isNull() & F.col("dia_source.source_id").isNotNull())
        .groupBy(F.col("dia_source.source_id").alias("source_id"))
        .agg(F.first("dia_source.ra").alias("ra"), F.first("dia_source.dec").alias("dec"))
    )
    groups = group_within(points.withColumnRenamed("source_id", "id"), radius_arcsec)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("source_id"), "group_id", "group_size")
