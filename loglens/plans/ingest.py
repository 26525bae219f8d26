"""Jobs over a warehouse folder's raw and formatted logs (``access_raw``,
``tsv_access``) and the address-range table.

Functions taking ``(spark, data_dir)`` read the stored tables, run the job
and return its result as a DataFrame. Jobs that write files put them in a
fresh folder under the session's checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.operators import cleaning as C
from loglens.operators import bandwidth, completeness, crawler, geo, quality
from loglens.operators.reports import daily_city_video_visits, filter_day_content, stacked_reports, top_videos_per_city
from loglens.plans import jobs
from loglens.plans.resumable import ingested_clean_log, resumable_raw_ingest
from loglens.sources import files
from loglens.sources import tables as T
from loglens.workspace import new_folder

# Local day answered by the from-raw city report.
CITY_TOP3_DAY = "20240315"
# Receipt cutoff (local midnight starting 18 March 2024, UTC+8) of the
# late-line rerun check.
RERUN_CUTOFF = "2024-03-18 00:00:00+08:00"


def filter_content_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that reference a video or article page."""
    return C.filter_content_hits(T.raw_log(spark, data_dir)).select("source_file", "line_no", "line")


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, URL, byte count and client address of each kept raw line."""
    kept = C.filter_content_hits(T.raw_log(spark, data_dir).select("source_file", "line_no", "line"))
    return C.extract_log_fields(kept).select("source_file", "line_no", "raw_time", "url", "traffic", "ip")


def normalize_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each long-enough raw line's access time rendered in UTC+8."""
    raw = T.raw_log(spark, data_dir).select("source_file", "line_no", "line").where(C.is_long_enough())
    fields = C.extract_log_fields(raw)
    return C.normalize_log_time(fields).select("source_file", "line_no", "time")


def classify_content_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct referrer URL with its content type and id."""
    raw = T.raw_log(spark, data_dir).select("line").where(C.is_long_enough())
    urls = raw.select(P.strip_quotes(P.token(P.split_tokens("line"), P.RAW_URL_TOKEN)).alias("url")).distinct()
    out = C.classify_content_url(urls)
    return out.select("url", "cms_type", "cms_id", F.col("url_valid").alias("valid"))


def enrich_ip_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct client address of the raw log with its city."""
    raw = T.raw_log(spark, data_dir).select("line").where(F.col("line") != "")
    ips = raw.select(P.token(P.split_tokens("line"), P.RAW_IP_TOKEN).alias("ip")).distinct()
    ranges = T.ip_ranges(spark, data_dir)
    geo.assert_disjoint_ranges(ranges)
    located = geo.lookup_range(ips, ranges, "ip", ("city",))
    return located.select("ip", "ip_num", F.coalesce("city", F.lit("unknown")).alias("city"))


def _raw_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted clean rows of the raw log, as one lazy plan."""
    raw = T.raw_log(spark, data_dir)
    ranges = T.ip_ranges(spark, data_dir)
    geo.assert_disjoint_ranges(ranges)
    return C.accepted_rows(C.assess_raw_lines(raw), ranges)


def city_top3_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited videos per city on one local day, straight
    from raw lines with no intermediate files."""
    hits = filter_day_content(_raw_clean_rows(spark, data_dir), CITY_TOP3_DAY)
    return top_videos_per_city(daily_city_video_visits(hits), 3)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw cleaning job and return its quarantine table."""
    out = new_folder(spark, "quarantine-run")
    jobs.raw_to_clean_job(
        T.raw_log(spark, data_dir), T.ip_ranges(spark, data_dir), f"{out}/clean", f"{out}/quarantine"
    )
    return files.scan_quarantine(spark, f"{out}/quarantine")


def raw_to_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to the day-partitioned clean log; returns the log as
    written."""
    out = new_folder(spark, "raw-to-clean")
    jobs.raw_to_clean_job(
        T.raw_log(spark, data_dir), T.ip_ranges(spark, data_dir), f"{out}/clean", f"{out}/quarantine"
    )
    return files.scan_clean_log(spark, f"{out}/clean")


def clean_formatted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted lines to the day-partitioned clean log; returns the log as
    written."""
    out = new_folder(spark, "clean-formatted")
    jobs.clean_formatted_job(
        T.tsv_log(spark, data_dir), T.ip_ranges(spark, data_dir), f"{out}/clean", f"{out}/quarantine"
    )
    return files.scan_clean_log(spark, f"{out}/clean")


def format_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to the tab-separated formatted log; returns it as read
    back from the text files."""
    out = new_folder(spark, "format")
    jobs.format_job(T.raw_log(spark, data_dir), f"{out}/formatted", f"{out}/quarantine")
    return files.read_formatted_log(spark, f"{out}/formatted")


def two_step_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-job chain: format raw lines into tab-separated text files,
    then clean those files into the day-partitioned clean log.

    Differs from the one-pass cleaning only where the text form loses
    information: a kept line with an empty field is rejected by the
    second job as ``missing_field``.
    """
    out = new_folder(spark, "two-step")
    jobs.format_job(T.raw_log(spark, data_dir), f"{out}/formatted", f"{out}/format-quarantine")
    formatted = files.scan_formatted_log(spark, f"{out}/formatted")
    jobs.clean_formatted_job(formatted, T.ip_ranges(spark, data_dir), f"{out}/clean", f"{out}/clean-quarantine")
    return files.scan_clean_log(spark, f"{out}/clean")


def combined_daily_video_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily video visits over both log sources, with each source's part."""
    geo.assert_disjoint_ranges(T.ip_ranges(spark, data_dir))
    raw = C.assess_raw_lines(T.raw_log(spark, data_dir)).where(F.col("status") == C.CLEAN)
    tsv = C.assess_formatted_lines(T.tsv_log(spark, data_dir)).where(F.col("status") == C.CLEAN)
    both = filter_day_content(raw).select("day", "cms_id", F.lit(1).alias("r"), F.lit(0).alias("t")).unionByName(
        filter_day_content(tsv).select("day", "cms_id", F.lit(0).alias("r"), F.lit(1).alias("t"))
    )
    return both.groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("times"),
        F.sum("r").cast("bigint").alias("raw_times"),
        F.sum("t").cast("bigint").alias("tsv_times"),
    )


def late_days_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose reports change because of video hits received after the
    processing cutoff."""
    geo.assert_disjoint_ranges(T.ip_ranges(spark, data_dir))
    late = T.raw_log(spark, data_dir).where(F.col("received_at") > F.lit(RERUN_CUTOFF).cast("timestamp"))
    hits = filter_day_content(C.assess_raw_lines(late).where(F.col("status") == C.CLEAN))
    return hits.groupBy("day").agg(
        F.count(F.lit(1)).alias("late_hits"), F.sum("traffic").cast("bigint").alias("late_traffic")
    )


def clean_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean log by day and five-minute bucket into a new folder;
    return it as read back."""
    out = new_folder(spark, "time-bucket")
    files.sink_clean_by_time_bucket(T.clean_log(spark, data_dir), out, minutes=5, overwrite="static")
    return files.scan_clean_by_time_bucket(spark, out)


def merge_live_into_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cleaned live log to a copy of the historic clean log,
    replacing only the days the live data contains."""
    out = new_folder(spark, "merged-clean")
    files.sink_clean_by_day(T.clean_log(spark, data_dir), f"{out}/clean", overwrite="static")
    jobs.raw_to_clean_job(
        T.raw_log(spark, data_dir), T.ip_ranges(spark, data_dir), f"{out}/clean", f"{out}/quarantine"
    )
    return files.scan_clean_log(spark, f"{out}/clean")


def reprocess_historic_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the historic clean log by today's cleaning rules."""
    out = new_folder(spark, "reprocessed")
    files.sink_clean_by_day(T.clean_log(spark, data_dir), f"{out}/clean", overwrite="static")
    jobs.reprocess_clean_job(spark, f"{out}/clean", T.ip_ranges(spark, data_dir), f"{out}/quarantine")
    return files.scan_clean_log(spark, f"{out}/clean")


def resume_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines in hourly arrival batches, stop halfway, resume,
    and return the resulting clean log."""
    out = new_folder(spark, "resumable")
    raw = T.read_table(spark, data_dir, "access_raw")
    ranges = T.ip_ranges(spark, data_dir)
    first = resumable_raw_ingest(spark, raw, ranges, out, stop_after_fraction=0.5)
    second = resumable_raw_ingest(spark, raw, ranges, out)
    if first.pending != second.ran:
        raise RuntimeError("resumed run did not pick up where the first one stopped")
    return ingested_clean_log(spark, out)


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivered_rows(T.raw_log(spark, data_dir).select("source_file", "line_no"))


def repeated_line_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_line_texts(T.raw_log(spark, data_dir))


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_lag(T.raw_log(spark, data_dir))


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_file_quality(T.raw_log(spark, data_dir))


def tsv_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tsv_reject_reasons(T.tsv_log(spark, data_dir))


def mobile_hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mobile_hit_share(T.raw_log(spark, data_dir))



def crawler_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every busy or labelled client address as crawler or person,
    learning from the hand-labelled clients."""
    return crawler.crawler_classifier(T.raw_log(spark, data_dir), T.client_flags(spark, data_dir))


def visits_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily video visits of the clean log next to the same counts without
    the clients the crawler model flags, to see how much automated traffic
    the reports carry."""
    scores = crawler.crawler_classifier(T.raw_log(spark, data_dir), T.client_flags(spark, data_dir))
    return crawler.visits_without_crawlers(T.clean_log(spark, data_dir), scores)


def hourly_clean_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean log by day and hour into a new folder; return it as
    read back."""
    out = new_folder(spark, "hourly")
    files.sink_clean_by_hour(T.clean_log(spark, data_dir), out)
    return files.scan_clean_by_hour(spark, out)


def check_log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every server and hour, whether its log file arrived and what it lacks."""
    return completeness.check_log_completeness(T.raw_log(spark, data_dir))


def reports_from_log_files(spark: SparkSession, log_folder: str, ranges: DataFrame) -> DataFrame:
    """From a folder of text log files to the three daily video reports, by way of
    a day-partitioned clean log and a quarantine."""
    out = new_folder(spark, "from-log-files")
    jobs.raw_to_clean_job(files.scan_raw_log(spark, log_folder), ranges, f"{out}/clean", f"{out}/quarantine")
    return stacked_reports(files.scan_clean_log(spark, f"{out}/clean"))


def failed_video_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each video's hits the server answered with an error."""
    return quality.failed_video_requests(T.raw_log(spark, data_dir))


def billable_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web server's monthly bandwidth as hosting providers bill it."""
    return bandwidth.billable_bandwidth(T.raw_log(spark, data_dir))
