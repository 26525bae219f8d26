"""How readers and viewers behave: who goes on to a video, who comes back, and
how long they stay.

A client is one address text. Rows are reduced to distinct clients and times before
any window, so a busy proxy brings as many rows as it has distinct seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.behaviour import SESSION_GAP_SECONDS, local_seconds
from loglens.operators.insights import FALLBACK_DAY, FALLBACK_TIME
from loglens.operators.reports import ARTICLE, filter_day_content

CLOCK_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def article_to_video_conversion(clean: DataFrame) -> DataFrame:
    """Of each article's readers, how many watched a video later the same day:
    ``cms_id, readers, converted, share``.

    A reader is a client on one day. A video in the second of the first read isn't
    later. Rows of unknown time are left out.
    """
    known = clean.where(F.col("day") != FALLBACK_DAY)
    first_read = filter_day_content(known, cms_type=ARTICLE).groupBy("ip", "day", "cms_id").agg(F.min("time").alias("read_at"))
    last_visit = filter_day_content(known).groupBy("ip", "day").agg(F.max("time").alias("watched_at"))
    return (
        first_read.join(last_visit, ["ip", "day"], "left")
        .groupBy("cms_id")
        .agg(F.count(F.lit(1)).alias("readers"), F.count_if(F.col("watched_at") > F.col("read_at")).alias("converted"))
        .withColumn("share", F.col("converted") / F.col("readers"))
    )


def client_retention_cohorts(clean: DataFrame) -> DataFrame:
    """Of the clients first seen on each day, how many were seen again so many days
    after: ``cohort_day, days_after, cohort_size, clients, share``.

    Rows whose day is unknown or no calendar date are left out.
    """
    date = F.try_to_date("day", "yyyyMMdd")
    known = clean.where((F.col("day") != FALLBACK_DAY) & F.col("day").rlike("^[0-9]{8}$") & date.isNotNull())
    seen = known.select("ip", "day", date.alias("date")).distinct()
    client = Window.partitionBy("ip")
    seen = seen.select(
        F.min("day").over(client).alias("cohort_day"),
        F.date_diff("date", F.min("date").over(client)).alias("days_after"),
    )
    cohorts = seen.groupBy("cohort_day", "days_after").agg(F.count(F.lit(1)).alias("clients"))
    # Every client of a cohort was seen on its first day.
    size = F.max(F.when(F.col("days_after") == 0, F.col("clients"))).over(Window.partitionBy("cohort_day"))
    return cohorts.select(
        "cohort_day", "days_after", size.alias("cohort_size"), "clients", (F.col("clients") / size).alias("share")
    )


def watch_time_per_video(clean: DataFrame, longest_pause: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Time that clients spent with each video: ``cms_id, watched_seconds, clients,
    seconds_per_client``.

    An open page keeps sending requests. The time between two neighbouring ones of
    a client counts unless it is over ``longest_pause`` seconds. Rows of unknown or
    impossible time are left out.
    """
    hits = filter_day_content(clean).where((F.col("time") != FALLBACK_TIME) & F.col("time").rlike(CLOCK_TIME))
    seconds = hits.select("cms_id", "ip", local_seconds(F.col("time")).alias("sec")).where("sec IS NOT NULL").distinct()
    pause = F.col("sec") - F.lag("sec").over(Window.partitionBy("cms_id", "ip").orderBy("sec"))
    watched = seconds.withColumn("watched", F.when(pause <= longest_pause, pause).otherwise(0))
    return (
        watched.groupBy("cms_id", "ip")
        .agg(F.sum("watched").alias("watched"))
        .groupBy("cms_id")
        .agg(F.sum("watched").alias("watched_seconds"), F.count(F.lit(1)).alias("clients"))
        .withColumn("seconds_per_client", F.col("watched_seconds") / F.col("clients"))
    )
