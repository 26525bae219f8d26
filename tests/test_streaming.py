"""A stream over a landing folder gives the batch answer and survives a
restart."""

from duck_compare import duck_rows, norm
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import parsing as P
from loglens.operators import cleaning as C
from loglens.operators.quality import with_log_lag
from loglens.plans.ingest_sql import STREAM_CLIENT_SESSIONS_SQL
from loglens.sources import tables as T
from loglens.streaming import jobs as S
from loglens.streaming import sessions


def test_late_lines_are_found_with_one_parse_of_their_time(spark, small_dir):
    late = with_log_lag(T.raw_log(spark, small_dir)).where(F.col("lag") > 3600).select("log_time", "lag")
    assert late._jdf.queryExecution().optimizedPlan().toString().count(P.LOG_TIME_PATTERN) == 1


def test_each_line_passes_once_however_late(spark, tmp_out):
    # Made-up lines for the test; the second landing brings an old copy and an old line that is new.
    name, landing = "logs/a/access.log.2024030401", f"{tmp_out}/landing"
    landings = [[(name, 1, "x", 9), (name, 1, "x", 9), (None, None, "y", 9)], [(name, 1, "x", 1), (name, 2, "x", 1), (None, None, "y", 9)]]
    for rows in landings:
        df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, day int")
        df.select("source_file", "line_no", "line", F.timestamp_seconds(F.col("day") * 86400).alias("received_at")).coalesce(1).write.mode("append").parquet(landing)
        S.stream_dedup_redelivery(S.read_raw_stream(spark, landing), f"{tmp_out}/out", f"{tmp_out}/ck").awaitTermination()
    got = [(r.source_file, r.line_no) for r in S.read_deduplicated(spark, f"{tmp_out}/out").collect()]
    assert sorted(got, key=str) == sorted([(name, 1), (name, 2), (None, None)], key=str)


def test_lines_of_one_day_are_stored_together(spark, tmp_out):
    # Made-up lines for the test, from each hour of one day.
    hours = spark.range(24).select(F.format_string("logs/a/access.log.20240304%02d", "id").alias("source_file"), F.lit(1).cast("long").alias("line_no"), F.lit("x").alias("line"), F.timestamp_seconds(F.lit(9)).alias("received_at"))
    hours.coalesce(1).write.parquet(f"{tmp_out}/landing")
    S.stream_dedup_redelivery(S.read_raw_stream(spark, f"{tmp_out}/landing"), f"{tmp_out}/out", f"{tmp_out}/ck").awaitTermination()
    passed = spark.read.parquet(f"{tmp_out}/out")
    assert passed.count() == 24
    assert len({f.rsplit("/", 1)[0] for f in passed.inputFiles()}) == 1


def test_days_are_published_at_their_close_and_again_for_late_hits(spark, tmp_out):
    # Lines made up for the test: when they were logged and received, in seconds after the
    # local midnight that ends 4 March 2024, and the video.
    close, landing = 3600, f"{tmp_out}/landing"
    landings = [[(-90, -80, 7), (-60, close - 1, 7)], [(-50, close, 7)], [(-40, close, 8), (-30, close + 1, 8)]]
    ranges, seen = spark.createDataFrame([], schemas.IP_RANGES), []
    for rows in landings:
        midnight = F.lit("2024-03-05 00:00:00+08:00").cast("timestamp").cast("long")
        df = spark.createDataFrame(rows, "logged int, received int, video int")
        time = P.render_local_time(midnight + F.col("logged"), "UTC")
        line = F.concat(F.lit("192.0.2.7 - - [04/Mar/2024:"), F.substring(time, 12, 8), F.lit(' +0000] "GET /api HTTP/1.1" 200 5 "www.example.com" "http://www.example.com/video/'), F.col("video"), F.lit('" "agent"'))
        received = F.timestamp_seconds(midnight + F.col("received")).alias("received_at")
        df.select(F.lit("logs/a").alias("source_file"), F.lit(1).cast("long").alias("line_no"), line.alias("line"), received).coalesce(1).write.mode("append").parquet(landing)
        S.stream_publish_closed_days(S.read_raw_stream(spark, landing), ranges, tmp_out, f"{tmp_out}/ck").awaitTermination()
        seen.append({r.cms_id: r.times for r in S.read_published(spark, tmp_out).where("report = 'visits'").collect()})
    assert seen == [{}, {7: 3}, {7: 3, 8: 1}]


def test_few_batches_stand_for_all():
    assert S.batches_to_read(15) == list(range(15, -1, -1))
    assert S.batches_to_read(18) == [18, 17, 16, 0]
    assert S.batches_to_read(256 + 33) == [289, 288, 272, 256, 0]
    assert max(len(S.batches_to_read(n)) for n in range(16**3)) == 3 * 15 + 1


def test_running_counts_survive_restarts_and_merged_batches(spark, small_dir, tmp_out, monkeypatch):
    monkeypatch.setattr(S, "BATCHES_MERGED", 2)
    raw, ranges = T.raw_log(spark, small_dir), T.ip_ranges(spark, small_dir)
    landing = f"{tmp_out}/landing"
    # Rows land in no order of time, six files before the restart and three after it.
    parts = raw.withColumn("part", F.pmod(F.hash("line_no", "source_file"), F.lit(9)))
    for some, files_landed in ((F.col("part") < 6, 6), (F.col("part") >= 6, 3)):
        parts.where(some).repartitionByRange(files_landed, "part").drop("part").write.mode("append").parquet(landing)
        for query in (
            S.stream_reject_monitor(S.read_raw_stream(spark, landing, 1), f"{tmp_out}/rejects", f"{tmp_out}/ck1"),
            S.stream_city_video_counts(S.read_raw_stream(spark, landing, 1), ranges, f"{tmp_out}/cities", f"{tmp_out}/ck2"),
            S.stream_unique_clients_per_hour(S.read_raw_stream(spark, landing, 1), f"{tmp_out}/hours", f"{tmp_out}/ck3"),
        ):
            query.awaitTermination()

    assessed = C.assess_raw_lines(raw)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 300) * 300)
    rejects = assessed.where(F.col("status").isin(*C.RAW_REASONS)).groupBy(start, "status").count()
    assert sorted(S.latest_rows(spark, f"{tmp_out}/rejects", ["window_start", "reason"]).collect()) == sorted(rejects.collect())
    videos = C.accepted_rows(assessed, ranges).where("cms_type = 'video'").groupBy("day", "city", "cms_id").count()
    counts = S.latest_rows(spark, f"{tmp_out}/cities", ["day", "city", "cms_id"])
    assert counts.exceptAll(videos).count() == videos.exceptAll(counts).count() == 0
    kept = C.normalize_log_time(C.extract_log_fields(C.filter_content_hits(raw)))
    hours = kept.groupBy(F.substring("time", 1, 13)).count()
    assert sorted(S.latest_rows(spark, f"{tmp_out}/hours", ["hour"]).select("hour", "lines").collect()) == sorted(hours.collect())


def test_sessions_are_told_once_after_they_ended(spark, small_dir, tmp_out):
    raw = T.raw_log(spark, small_dir)
    halves = raw.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    for part in (raw.where(F.unix_micros("received_at") <= halves), raw.where(F.unix_micros("received_at") > halves)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_out}/landing")
        sessions.stream_client_sessions(S.read_raw_stream(spark, f"{tmp_out}/landing"), f"{tmp_out}/out", f"{tmp_out}/ck").awaitTermination()
    found = spark.read.schema(sessions.SESSIONS).parquet(f"{tmp_out}/out")
    columns, expected = duck_rows(small_dir, STREAM_CLIENT_SESSIONS_SQL)
    assert found.columns == columns
    assert norm(map(tuple, found.collect())) == norm(expected)
