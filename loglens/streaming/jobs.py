"""Structured Streaming versions of the ingest and the reports.

Sources are streams of raw rows (``source_file, line_no, line,
received_at``), typically a landing folder of Parquet files read with
:func:`read_raw_stream`. Every query keeps its progress in a checkpoint
folder, so a stopped query restarts where it left off.

Exactly-once output comes from two patterns:

* ``foreachBatch`` sinks write each micro-batch into partitions keyed by
  the batch id with dynamic partition overwrite, so a replayed batch
  replaces its own files instead of adding a second copy;
* aggregations run in ``update`` mode and each batch's changed rows are
  stored the same way; :func:`latest_rows` reads the newest value per key.
  Some batches also take over what earlier ones stored, so that a reader
  needs few of them however long the stream has run.

Window state is bounded by watermarks wherever the result allows dropping
late rows; the per-day report queries keep one counter per
(day, city, video), which grows with the report, not with the log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loglens import schemas
from loglens.functions import parsing as P
from loglens.operators import cleaning as C
from loglens.operators.geo import assert_disjoint_ranges, enrich_ip_city, fits_broadcast
from loglens.operators.quality import with_log_lag
from loglens.operators.reports import stacked_from_counts, top_videos_per_city

BATCH_COL = "stream_batch"
# Every so many batches, one batch takes over the changes stored by those before it.
BATCHES_MERGED = 16
# Rows passed by the deduplication, with their partition columns.
_PASSED = StructType([*schemas.RAW_LOG.fields, StructField("file_day", StringType()), StructField(BATCH_COL, LongType())])


def read_raw_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of Parquet files as they land in ``landing``; a batch takes all
    new files unless ``files_per_trigger`` limits it."""
    stream = spark.readStream.schema(schemas.RAW_LOG)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(landing)


def _write_batch(df: DataFrame, batch_id: int, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch so that replaying it replaces its own files."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def batches_held(batch_id: int) -> int:
    """How many batches up to this one its files stand for: the highest power of
    ``BATCHES_MERGED`` that divides the number of the batch."""
    held = 1
    while batch_id and batch_id % (held * BATCHES_MERGED) == 0:
        held *= BATCHES_MERGED
    return held


def batches_to_read(newest: int) -> list[int]:
    """The few batches whose files stand for all up to ``newest``."""
    found = []
    while newest >= 0:
        found.append(newest)
        newest -= batches_held(newest)
    return found


def _stored_changes(df: DataFrame, first: int = 0, end: int | None = None) -> DataFrame:
    """The rows of an update-mode sink that stand for the batches from ``first`` to before ``end``."""
    stored = {int(f.rsplit(f"{BATCH_COL}=", 1)[1].split("/")[0]) for f in df.inputFiles()}
    newest = max((b for b in stored if end is None or b < end), default=-1)
    return df.where(F.col(BATCH_COL).isin([b for b in batches_to_read(newest) if b >= first]))


def _newest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", BATCH_COL)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest row per key of an update-mode sink written by batches."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return _newest_per_key(_stored_changes(reader.parquet(path)), keys)


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _clean_batch(batch: DataFrame, ranges: DataFrame, use_broadcast: bool, site_prefix: str, tz: str) -> DataFrame:
    assessed = C.assess_raw_lines(batch, site_prefix, tz)
    return enrich_ip_city(assessed, ranges, broadcast=use_broadcast)


def stream_raw_to_clean(
    raw_stream: DataFrame,
    ranges: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    site_prefix: str = P.DEFAULT_SITE_PREFIX,
    tz: str = P.DEFAULT_TZ,
) -> StreamingQuery:
    """Continuously clean raw rows into the day-partitioned clean log
    (``day=<d>/stream_batch=<n>``) and the quarantine."""
    assert_disjoint_ranges(ranges)
    use_broadcast = fits_broadcast(ranges)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one parse. Only what they need is kept for it: the text of rejected lines alone.
        rows = _clean_batch(batch, ranges, use_broadcast, site_prefix, tz).where(F.col("status") != C.DROPPED)
        rejected = F.col("status") != C.CLEAN
        source = [F.when(rejected, F.col(c)).alias(c) for c in ("source_file", "line_no", "line")]
        rows = rows.select(*schemas.CLEAN_COLUMNS, "status", *source).persist()
        try:
            good = rows.where(F.col("status") == C.CLEAN).select(*schemas.CLEAN_COLUMNS)
            _write_batch(good, batch_id, clean_path, ("day",))
            _write_batch(C.rejected_rows(rows), batch_id, quarantine_path)
        finally:
            rows.unpersist()

    return _run(raw_stream.writeStream.foreachBatch(handle), checkpoint)


def stream_dedup_redelivery(raw_stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each (source_file, line_no) once, however late it or its copies arrive.

    What has passed is stored by the day in the log file's name, and a batch is
    compared with the stored lines of its own days only, so no state is kept and
    nothing is dropped for being late. Late lines touch most hours of a day, so
    a folder for each hour would hold many tiny files. :func:`read_deduplicated`
    reads the result.
    """
    spark, keys = raw_stream.sparkSession, ["line_no", "source_file"]
    # Stored lines come first among the copies of a line.
    copies = Window.partitionBy(*keys).orderBy("arrived")

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.regexp_extract("source_file", r"\.(\d{8})\d*$", 1)
        rows = batch.withColumns({"file_day": F.when(day != "", day).otherwise("none"), "arrived": F.lit(True)})
        if batch_id > 0:
            # Rows that this batch wrote before a restart don't count: they are replaced.
            days = [r.file_day for r in rows.select("file_day").distinct().collect()]
            passed = spark.read.schema(_PASSED).parquet(out_path).where(F.col("file_day").isin(days) & (F.col(BATCH_COL) < batch_id))
            rows = rows.unionByName(passed.select(*keys, F.lit(False).alias("arrived")), allowMissingColumns=True)
        first = rows.withColumn("earlier", F.lag("arrived").over(copies)).where(F.col("arrived") & F.col("earlier").isNull())
        _write_batch(first.drop("arrived", "earlier"), batch_id, out_path, ("file_day",))

    return _run(raw_stream.writeStream.foreachBatch(handle), checkpoint)


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """The raw rows that :func:`stream_dedup_redelivery` has passed so far."""
    return spark.read.schema(_PASSED).parquet(path).select(*schemas.RAW_LOG.names)


def stream_late_line_alerts(
    raw_stream: DataFrame, out_path: str, checkpoint: str, late_seconds: int = 3600, tz: str = P.DEFAULT_TZ
) -> StreamingQuery:
    """Emit every raw row received more than ``late_seconds`` after it was
    logged (stateless)."""
    late = with_log_lag(raw_stream, tz).where(F.col("lag") > late_seconds).select(
        "source_file", "line_no", "log_time", "received_at", "lag"
    )
    return _run(late.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)


def _update_sink(agg: DataFrame, keys: list[str], out_path: str, checkpoint: str) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        held = batches_held(batch_id)
        if held > 1:
            schema = StructType([*batch.schema.fields, StructField(BATCH_COL, LongType())])
            stored = batch.sparkSession.read.schema(schema).parquet(out_path)
            earlier = _stored_changes(stored, batch_id - held + 1, batch_id)
            batch = _newest_per_key(earlier.unionByName(batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))), keys)
        _write_batch(batch, batch_id, out_path)

    return _run(agg.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def stream_reject_monitor(
    raw_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    site_prefix: str = P.DEFAULT_SITE_PREFIX,
    tz: str = P.DEFAULT_TZ,
) -> StreamingQuery:
    """Rejected rows per five minutes of arrival time and reason. Rows that land
    out of order count however late they are: the state is one counter for each
    window and reason, some thousand a day at most."""
    assessed = C.assess_raw_lines(raw_stream, site_prefix, tz)
    rejects = assessed.where(F.col("status").isin(*C.RAW_REASONS))
    agg = (
        rejects.groupBy(F.window("received_at", "5 minutes").alias("w"), F.col("status").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), "reason", "lines")
    )
    return _update_sink(agg, ["window_start", "reason"], out_path, checkpoint)


def stream_video_visits_5min(
    raw_stream: DataFrame,
    ranges: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    site_prefix: str = P.DEFAULT_SITE_PREFIX,
    tz: str = P.DEFAULT_TZ,
) -> StreamingQuery:
    """Video hits per five-minute window of log time; rows later than
    ``lateness`` behind the newest log time are dropped, which bounds the
    window state. Windows are shown as ``yyyy-MM-dd HH:mm`` in ``tz``."""
    assert_disjoint_ranges(ranges)
    rows = C.assess_raw_lines(C.with_log_seconds(raw_stream), site_prefix, tz)
    hits = rows.where(
        (F.col("status") == C.CLEAN) & (F.col("cms_type") == "video") & F.col("log_seconds").isNotNull()
    ).withColumn("log_ts", F.timestamp_seconds("log_seconds"))
    agg = (
        hits.withWatermark("log_ts", lateness)
        .groupBy(F.window("log_ts", "5 minutes").alias("w"), "cms_id")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(
            F.substring(P.render_local_time(F.unix_seconds(F.col("w.start")), tz), 1, 16).alias("window"),
            "cms_id",
            "hits",
        )
    )
    return _update_sink(agg, ["window", "cms_id"], out_path, checkpoint)


def stream_unique_clients_per_hour(
    raw_stream: DataFrame, out_path: str, checkpoint: str, tz: str = P.DEFAULT_TZ, rsd: float = 0.01
) -> StreamingQuery:
    """Content lines and approximate distinct clients per local hour of log
    time (one sketch per hour)."""
    kept = C.extract_log_fields(C.filter_content_hits(raw_stream))
    hours = C.normalize_log_time(kept, tz).withColumn("hour", F.substring("time", 1, 13))
    agg = hours.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("ip", rsd).cast("bigint").alias("clients")
    )
    return _update_sink(agg, ["hour"], out_path, checkpoint)


def stream_city_video_counts(
    raw_stream: DataFrame,
    ranges: DataFrame,
    out_path: str,
    checkpoint: str,
    site_prefix: str = P.DEFAULT_SITE_PREFIX,
    tz: str = P.DEFAULT_TZ,
) -> StreamingQuery:
    """Running visits per (day, city, video) of the cleaned stream; no row
    is dropped for lateness. :func:`current_city_top3` ranks them."""
    assert_disjoint_ranges(ranges)
    use_broadcast = fits_broadcast(ranges)
    rows = C.assess_raw_lines(raw_stream, site_prefix, tz).where(
        (F.col("status") == C.CLEAN) & (F.col("cms_type") == "video")
    )
    located = enrich_ip_city(rows, ranges, broadcast=use_broadcast)
    agg = located.groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))
    return _update_sink(agg, ["day", "city", "cms_id"], out_path, checkpoint)


def current_city_top3(spark: SparkSession, counts_path: str, n: int = 3) -> DataFrame:
    """The per-day, per-city top videos from the newest running counts."""
    counts = latest_rows(
        spark, counts_path, ["day", "city", "cms_id"], f"day string, city string, cms_id bigint, times bigint, {BATCH_COL} bigint"
    )
    return top_videos_per_city(counts, n)


def day_close_utc(day_col: str = "day", tz: str = P.DEFAULT_TZ, grace_hours: int = 1) -> F.Column:
    """The instant day D closes: local midnight ending D plus the grace."""
    local_ntz = F.date_add(F.try_to_date(F.col(day_col), "yyyyMMdd"), 1).cast("timestamp_ntz")
    utc_ntz = F.convert_timezone(F.lit(tz), F.lit("UTC"), local_ntz)
    secs = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), utc_ntz)
    return F.timestamp_seconds(secs + F.lit(grace_hours * 3600))


def stream_publish_closed_days(
    raw_stream: DataFrame,
    ranges: DataFrame,
    work: str,
    checkpoint: str,
    site_prefix: str = P.DEFAULT_SITE_PREFIX,
    tz: str = P.DEFAULT_TZ,
) -> StreamingQuery:
    """Publish each day's three video reports once the day has closed.

    Counted hits of day D are its clean video rows received no later than
    D's close; later rows are ignored. Each micro-batch stores its partial
    counts per (day, city, video). When a batch brings the first row received at
    a day's close or later, the day is published from its partials into
    ``work/published`` (partitioned by day, replacing earlier rows of that
    day). If a counted row lands only in a later batch, its day is published again.
    """
    assert_disjoint_ranges(ranges)
    use_broadcast = fits_broadcast(ranges)
    spark = raw_stream.sparkSession
    partials, published, marks = f"{work}/partials", f"{work}/published", f"{work}/arrivals"

    def newest_arrival(batch_id: int) -> datetime | None:
        """When the newest row of all batches up to this one was received."""
        return spark.read.schema("newest timestamp").parquet(f"{marks}/{BATCH_COL}={batch_id}").first().newest

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The newest arrival is noted while the lines pass, so that they are read once.
        seen = Observation()
        passing = batch.observe(seen, F.max(F.unix_micros("received_at")).alias("newest"))
        rows = _clean_batch(passing, ranges, use_broadcast, site_prefix, tz)
        counted = rows.where(
            (F.col("status") == C.CLEAN)
            & (F.col("cms_type") == "video")
            & (F.col("received_at") <= day_close_utc("day", tz))
        )
        part = counted.groupBy("day", "city", "cms_id").agg(
            F.count(F.lit(1)).alias("times"), F.sum("traffic").cast("bigint").alias("traffics")
        )
        _write_batch(part, batch_id, partials, ("day",))
        before = newest_arrival(batch_id - 1) if batch_id else None
        newest = F.greatest(F.timestamp_micros(F.lit(seen.get["newest"]).cast("bigint")), F.lit(before).cast("timestamp"))
        _write_batch(spark.range(0, 1, 1, 1).select(newest.alias("newest")), batch_id, marks)
        now = newest_arrival(batch_id)
        if now is None:
            return
        all_parts = spark.read.schema(
            f"city string, cms_id bigint, times bigint, traffics bigint, day string, {BATCH_COL} bigint"
        ).parquet(partials)
        close = day_close_utc("day", tz)
        closing = close <= F.lit(now)
        if before is not None:
            landed = [r.day for r in all_parts.where(F.col(BATCH_COL) == batch_id).select("day").distinct().collect()]
            closing = closing & ((close > F.lit(before)) | F.col("day").isin(landed))
        (
            stacked_from_counts(all_parts.where(closing))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(published)
        )

    return _run(raw_stream.writeStream.foreachBatch(handle), checkpoint)


def read_published(spark: SparkSession, work: str) -> DataFrame:
    """The stacked reports published so far by :func:`stream_publish_closed_days`
    (empty before the first day closes)."""
    path = f"{work}/published"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schemas.STACKED_REPORTS)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STACKED_REPORTS.fields)
    return spark.read.schema(schema).parquet(path).select(*schemas.STACKED_COLUMNS)


__all__ = [
    "read_raw_stream",
    "latest_rows",
    "stream_raw_to_clean",
    "stream_dedup_redelivery",
    "read_deduplicated",
    "stream_late_line_alerts",
    "stream_reject_monitor",
    "stream_video_visits_5min",
    "stream_unique_clients_per_hour",
    "stream_city_video_counts",
    "current_city_top3",
    "stream_publish_closed_days",
    "read_published",
]
