"""Health of the incoming logs: re-deliveries, repeats, late lines, reject
reasons per file and the share of mobile hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.operators.cleaning import CLEAN, DROPPED, assess_formatted_lines, assess_raw_lines, is_long_enough, with_log_seconds


def redelivered_rows(raw: DataFrame) -> DataFrame:
    """Per log file with re-delivered copies: all rows, distinct line
    numbers and the extra copies."""
    return (
        raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("distinct_lines"))
        .where(F.col("rows") > F.col("distinct_lines"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_lines"))
    )


def deduplicate_deliveries(raw: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); copies are identical."""
    return raw.dropDuplicates(["source_file", "line_no"])


def repeated_line_texts(raw: DataFrame) -> DataFrame:
    """Line texts logged more than once under different line numbers
    (after dropping re-delivered copies), with how often and in how many
    files. Empty lines are ignored."""
    lines = deduplicate_deliveries(raw.select("source_file", "line_no", "line")).where(F.col("line") != "")
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files"))
        .where(F.col("lines") > 1)
    )


def with_log_lag(raw: DataFrame, tz: str = P.DEFAULT_TZ) -> DataFrame:
    """Rows with a readable access time, plus ``log_seconds`` (epoch
    seconds of the logged instant), ``log_time`` (rendered in ``tz``),
    ``day`` and ``lag`` (whole seconds from logging to receipt, floored)."""
    timed = with_log_seconds(raw.where(is_long_enough("line"))).where(F.col("log_seconds").isNotNull())
    received = F.floor(F.unix_micros("received_at") / F.lit(1_000_000)).cast("bigint")
    log_time = P.render_local_time(F.col("log_seconds"), tz)
    return timed.withColumns(
        {"log_time": log_time, "lag": received - F.col("log_seconds")}
    ).withColumn("day", P.day_of(F.col("log_time")))


def late_arrival_lag(raw: DataFrame, late_seconds: int = 3600, tz: str = P.DEFAULT_TZ) -> DataFrame:
    """Per log day: lines with a readable time, those received more than
    ``late_seconds`` after they were logged, and the largest lag."""
    return with_log_lag(raw, tz).groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag") > late_seconds).alias("late_lines"),
        F.max("lag").cast("bigint").alias("max_lag"),
    )


def source_file_quality(raw: DataFrame, site_prefix: str = P.DEFAULT_SITE_PREFIX, tz: str = P.DEFAULT_TZ) -> DataFrame:
    """Per raw log file: rows, rejects by reason, dropped rows, accepted
    rows and accepted rows with an unreadable time."""
    a = assess_raw_lines(raw.select("source_file", "line_no", "line"), site_prefix, tz)
    s = F.col("status")
    return a.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s == P.SHORT_LINE).alias("short_line"),
        F.count_if(s == P.BAD_TRAFFIC).alias("bad_traffic"),
        F.count_if(s == P.BAD_CMS_ID).alias("bad_cms_id"),
        F.count_if(s == DROPPED).alias("dropped"),
        F.count_if(s == CLEAN).alias("clean_rows"),
        F.count_if((s == CLEAN) & (F.col("time") == P.render_local_time(F.lit(0).cast("bigint"), tz))).alias("bad_time"),
    )


def tsv_reject_reasons(tsv: DataFrame, site_prefix: str = P.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Rejected formatted lines per file and reason."""
    a = assess_formatted_lines(tsv.select("source_file", "line_no", "line"), site_prefix)
    return (
        a.where(F.col("status") != CLEAN)
        .groupBy("source_file", F.col("status").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def mobile_hit_share(
    raw: DataFrame, mobile_prefix: str = P.DEFAULT_MOBILE_PREFIX, tz: str = P.DEFAULT_TZ
) -> DataFrame:
    """Per day: content lines, those from the mobile site, and their share."""
    a = assess_raw_lines(raw.select("source_file", "line_no", "line"), tz=tz)
    kept = a.where(~F.col("status").isin(P.SHORT_LINE, DROPPED))
    return (
        kept.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("url").startswith(mobile_prefix)).alias("mobile_lines"),
        )
        .withColumn("share", F.col("mobile_lines") / F.col("lines"))
    )


def failed_video_requests(raw: DataFrame) -> DataFrame:
    """Per day and video: accepted hits, those that the server answered with an error
    of the client's (4xx) or its own (5xx), and their share."""
    hits = assess_raw_lines(raw).where((F.col("status") == CLEAN) & (F.col("cms_type") == "video"))
    code = P.token(P.split_tokens("line"), P.RAW_STATUS_TOKEN)
    counts = hits.select("day", "cms_id", code.alias("code")).groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("hits"), *(F.count_if(F.col("code").rlike(f"^{kind}[0-9][0-9]$")).alias(name) for kind, name in ((4, "client_errors"), (5, "server_errors"))))
    return counts.withColumn("share", (F.col("client_errors") + F.col("server_errors")) / F.col("hits"))
