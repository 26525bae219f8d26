"""Bandwidth of web servers as hosting providers bill it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.operators.completeness import LOG_FILE
from loglens.operators.quality import deduplicate_deliveries

INTERVAL_SECONDS = 300


def billable_bandwidth(raw: DataFrame, dropped_share: int = 20, tz: str = P.DEFAULT_TZ) -> DataFrame:
    """Rows (server, month, total_bytes, billed_bytes, mbit_per_second): the busiest five
    minutes of each server's month that are left without the busiest 1 in
    ``dropped_share`` intervals of the whole month, silent ones included.

    Every delivered line counts once, whatever page it names. Lines without a readable
    time, and files that aren't named like hourly logs, are left out; byte counts that
    aren't numbers are 0. Lines are summed up by interval first, so a month is a few
    thousand rows.
    """
    t3, t4 = P.RAW_TIME_TOKENS
    tokens = P.split_tokens("line", " ")
    sizes = P.token(tokens, P.RAW_BYTES_TOKEN)
    lines = deduplicate_deliveries(raw.select("source_file", "line_no", "line").where(F.col("source_file").rlike(LOG_FILE)))
    lines = lines.where(F.size(tokens) > P.RAW_BYTES_TOKEN).select(
        F.regexp_extract("source_file", LOG_FILE, 1).alias("server"),
        P.log_instant_seconds(F.concat_ws(" ", P.token(tokens, t3), P.token(tokens, t4))).alias("second"),
        F.coalesce(F.when(sizes.rlike("^[0-9]+$"), sizes.try_cast("bigint")), F.lit(0)).alias("bytes"),
    ).where("second IS NOT NULL")
    busy = lines.groupBy("server", F.floor(F.col("second") / INTERVAL_SECONDS).alias("interval")).agg(F.sum("bytes").alias("bytes"))
    date = F.to_date(F.substring(P.render_local_time(F.col("interval") * INTERVAL_SECONDS, tz), 1, 10))
    busy = busy.withColumn("date", date).withColumn("month", F.date_format("date", "yyyyMM"))
    intervals = F.day(F.last_day("date")) * (86400 // INTERVAL_SECONDS)
    place = F.row_number().over(Window.partitionBy("server", "month").orderBy(F.desc("bytes")))
    billed = F.when(F.col("place") == F.floor(intervals / dropped_share) + 1, F.col("bytes"))
    return busy.withColumn("place", place).groupBy("server", "month").agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"), F.coalesce(F.max(billed), F.lit(0)).cast("bigint").alias("billed_bytes"),
    ).withColumn("mbit_per_second", F.col("billed_bytes") * 8 / INTERVAL_SECONDS / 1_000_000)
