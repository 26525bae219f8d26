"""Day-by-day trends of video visits: rolling sums, changes, anomalies and a
next-day forecast.

All of them start from daily visits per video, which is small next to the
log (one row per video and day), and work on calendar-day numbers so that
days without visits count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.insights import FALLBACK_DAY
from loglens.operators.reports import daily_video_visits, filter_day_content


def day_number(day_col: str = "day") -> F.Column:
    """Days since 1970-01-01 of a ``yyyyMMdd`` text (null when invalid)."""
    return F.datediff(F.try_to_date(F.col(day_col), "yyyyMMdd"), F.lit("1970-01-01").cast("date"))


def known_day_visits(clean: DataFrame) -> DataFrame:
    """Daily video visits, leaving out rows of unknown time."""
    hits = filter_day_content(clean).where(F.col("day") != FALLBACK_DAY)
    return daily_video_visits(hits).withColumn("dn", day_number())


def video_visits_rolling_7d(clean: DataFrame, days: int = 7) -> DataFrame:
    """Visits per video and day with the trailing sum over that calendar
    day and the ``days - 1`` before it (missing days count 0)."""
    v = known_day_visits(clean)
    w = Window.partitionBy("cms_id").orderBy("dn").rangeBetween(-(days - 1), 0)
    return v.select("day", "cms_id", "times", F.sum("times").over(w).cast("bigint").alias("times_7d"))


def video_visit_day_change(clean: DataFrame) -> DataFrame:
    """Visits per video and day next to the previous calendar day's."""
    v = known_day_visits(clean)
    prev = v.select("cms_id", (F.col("dn") + 1).alias("dn"), F.col("times").alias("prev_times"))
    return v.join(prev, ["cms_id", "dn"], "left").select(
        "day",
        "cms_id",
        "times",
        F.coalesce("prev_times", F.lit(0)).cast("bigint").alias("prev_times"),
        (F.col("times") - F.coalesce("prev_times", F.lit(0))).cast("bigint").alias("change"),
    )


def traffic_anomaly_days(clean: DataFrame, z: float = 3.0) -> DataFrame:
    """Video-days whose visits exceed that video's mean by more than ``z``
    population standard deviations, over all ``k`` known days of the log
    (a video's days without visits count 0)."""
    known = clean.where(F.col("day") != FALLBACK_DAY)
    k = known.agg(F.count_distinct("day")).first()[0]
    if not k:
        return known_day_visits(clean).select(
            "day", "cms_id", "times", F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("sd")
        ).limit(0)
    v = known_day_visits(clean)
    stats = v.groupBy("cms_id").agg(
        (F.sum("times") / F.lit(k)).alias("mean"),
        F.sum(F.col("times") * F.col("times")).alias("sq"),
    ).withColumn("sd", F.sqrt(F.greatest(F.col("sq") / F.lit(k) - F.col("mean") * F.col("mean"), F.lit(0.0))))
    return (
        v.join(stats, "cms_id")
        .where((F.col("sd") > 0) & (F.col("times") > F.col("mean") + F.lit(z) * F.col("sd")))
        .select("day", "cms_id", "times", "mean", "sd")
    )


def forecast_video_visits(clean: DataFrame, history_days: int = 14) -> DataFrame:
    """Next-day visit forecast per video for capacity planning.

    Fits a least-squares line to the video's daily visits over the last
    ``history_days`` calendar days of the log (days without visits count
    0) and evaluates it one day past the log's last day, floored at 0.
    Also returns the mean over the window as a flat baseline. Every video ever
    visited has a forecast; without recent visits it is 0.

    Output: ``cms_id, forecast_day, forecast, baseline, history_days``.
    """
    v = known_day_visits(clean)
    last = v.agg(F.max("dn")).first()[0]
    if last is None:
        return v.select(
            "cms_id",
            F.lit(None).cast("string").alias("forecast_day"),
            F.lit(None).cast("double").alias("forecast"),
            F.lit(None).cast("double").alias("baseline"),
            F.lit(history_days).alias("history_days"),
        ).limit(0)
    n = history_days
    lo = last - n + 1
    # x = 0..n-1 over the window; sums over x are constants.
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    # Older days count nothing, but keep videos without recent visits in the result.
    y = F.when(F.col("dn") >= lo, F.col("times")).otherwise(0)
    agg = v.groupBy("cms_id").agg(
        F.sum(y).cast("double").alias("sy"), F.sum((F.col("dn") - F.lit(lo)).cast("double") * y).alias("sxy")
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    next_day = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.lit(last + 1)), "yyyyMMdd")
    return agg.select(
        "cms_id",
        next_day.alias("forecast_day"),
        F.greatest(intercept + slope * F.lit(float(n)), F.lit(0.0)).alias("forecast"),
        (F.col("sy") / F.lit(n)).alias("baseline"),
        F.lit(n).alias("history_days"),
    )
