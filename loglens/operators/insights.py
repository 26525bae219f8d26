"""Further reports over the clean log: mixes, load curves, regions, clients.

All of them are grouped aggregates (partial + final), optionally followed by
a per-group top-k that Spark plans as ``WindowGroupLimit``. Distinct counts
are exact; :mod:`loglens.operators.sketches` has the approximate forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.reports import (
    ARTICLE,
    VIDEO,
    filter_day_content,
    top_n_within,
    with_known_city,
)

FALLBACK_DAY = "19700101"
FALLBACK_TIME = "1970-01-01 08:00:00"


def daily_type_visits(clean: DataFrame) -> DataFrame:
    """Rows, bytes and distinct ids per content type and day, types exactly
    as stored (including empty and malformed ones)."""
    return clean.groupBy("day", "cms_type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").cast("bigint").alias("traffic"),
        F.count_distinct("cms_id").alias("contents"),
    )


def hourly_video_visits(clean: DataFrame) -> DataFrame:
    """Video hits, bytes and distinct videos per local hour (``HH`` of
    ``time``) of each day."""
    hits = filter_day_content(clean)
    return hits.groupBy("day", F.substring("time", 12, 2).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").cast("bigint").alias("traffic"),
        F.count_distinct("cms_id").alias("videos"),
    )


def city_daily_traffic(clean: DataFrame) -> DataFrame:
    """Video hits, bytes, distinct videos and distinct clients per city and
    day."""
    hits = with_known_city(filter_day_content(clean))
    return hits.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").cast("bigint").alias("traffic"),
        F.count_distinct("cms_id").alias("videos"),
        F.count_distinct("ip").alias("clients"),
    )


def city_share_of_visits(clean: DataFrame) -> DataFrame:
    """Each city's share of the day's video hits (shares of a day sum to 1)."""
    per_city = with_known_city(filter_day_content(clean)).groupBy("day", "city").agg(F.count(F.lit(1)).alias("hits"))
    per_day = per_city.groupBy("day").agg(F.sum("hits").alias("day_hits"))
    return per_city.join(per_day, "day").select(
        "day", "city", "hits", (F.col("hits") / F.col("day_hits")).alias("share")
    )


def unknown_city_rate(clean: DataFrame) -> DataFrame:
    """Rows per day that could not be placed in a city, and their rate."""
    unknown = F.col("city").isNull() | (F.col("city") == "unknown")
    return (
        clean.groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(unknown).alias("unknown_rows"))
        .withColumn("rate", F.col("unknown_rows") / F.col("rows"))
    )


def peak_minute_per_day(clean: DataFrame) -> DataFrame:
    """The minute (``yyyy-MM-dd HH:mm``) with most video hits on each day,
    the earliest on ties, with its hits and the day's hits."""
    per_minute = filter_day_content(clean).groupBy("day", F.substring("time", 1, 16).alias("minute")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    return per_minute.groupBy("day").agg(
        F.min_by("minute", F.struct(-F.col("hits"), F.col("minute"))).alias("minute"),
        F.max("hits").alias("hits"),
        F.sum("hits").alias("day_hits"),
    )


def visit_rollup_day_type_city(clean: DataFrame) -> DataFrame:
    """Hits and bytes at four levels in one result: 0 per day, type and
    city; 1 per day and type; 2 per day; 3 in total. Rolled-up columns are
    null."""
    df = with_known_city(clean)
    rolled = df.rollup("day", "cms_type", "city").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").cast("bigint").alias("traffic"),
        (F.grouping("day") + F.grouping("cms_type") + F.grouping("city")).cast("int").alias("level"),
    )
    return rolled.select("level", "day", "cms_type", "city", "hits", "traffic")


def zero_traffic_hits(clean: DataFrame) -> DataFrame:
    """Video hits per day that sent no bytes, and their share."""
    return (
        filter_day_content(clean)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("traffic") == 0).alias("zero_hits"))
        .withColumn("share", F.col("zero_hits") / F.col("hits"))
    )


def traffic_per_visit(clean: DataFrame) -> DataFrame:
    """Visits, bytes and bytes per visit for each video and day."""
    return (
        filter_day_content(clean)
        .groupBy("day", "cms_id")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").cast("bigint").alias("traffics"))
        .withColumn("avg_traffic", F.col("traffics") / F.col("times"))
    )


def top_clients_by_traffic(clean: DataFrame, n: int = 10) -> DataFrame:
    """Each day's ``n`` client addresses that pulled the most bytes (ties
    by address), over all page types."""
    per_ip = clean.groupBy("day", "ip").agg(
        F.sum("traffic").cast("bigint").alias("traffic"), F.count(F.lit(1)).alias("hits")
    )
    top = top_n_within(per_ip, ["day"], [F.desc("traffic"), F.asc("ip")], n)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "ip", "traffic", "hits")


def top_n_content_by_visits(clean: DataFrame, n: int = 10, types=(VIDEO, ARTICLE)) -> DataFrame:
    """Each day's ``n`` most visited contents of every listed type, ranked
    within the type (ties by id)."""
    per = (
        clean.where(F.col("cms_type").isin(*types))
        .groupBy("day", "cms_type", "cms_id")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    top = top_n_within(per, ["day", "cms_type"], [F.desc("times"), F.asc("cms_id")], n)
    return top.select("day", "cms_type", F.col("rank").cast("int").alias("rank"), "cms_id", "times")


def top_n_videos(report: DataFrame, value: str, n: int = 10) -> DataFrame:
    """Each day's ``n`` videos with the highest ``value`` (ties by id)."""
    top = top_n_within(report, ["day"], [F.desc(value), F.asc("cms_id")], n)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "cms_id", value)


def video_city_reach(clean: DataFrame) -> DataFrame:
    """Distinct cities per video and day, and the city with most hits
    (ties: smallest city text)."""
    per_city = with_known_city(filter_day_content(clean)).groupBy("day", "cms_id", "city").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return per_city.groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("cities"),
        F.min_by("city", F.struct(-F.col("hits"), F.col("city"))).alias("top_city"),
    )


def unique_clients_per_video_day(clean: DataFrame) -> DataFrame:
    """Hits and exact distinct client texts per video and day."""
    return filter_day_content(clean).groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("clients")
    )


def new_videos_first_seen(clean: DataFrame) -> DataFrame:
    """When each video was first visited (unknown times ignored), with its
    hits on that first day."""
    hits = filter_day_content(clean).where(F.col("day") != FALLBACK_DAY)
    per_day = hits.groupBy("cms_id", "day").agg(
        F.count(F.lit(1)).alias("hits"), F.min("time").alias("first_time")
    )
    return per_day.groupBy("cms_id").agg(
        F.min_by(F.struct("first_time", "day", "hits"), F.struct("first_time", "day")).alias("f")
    ).select(
        "cms_id",
        F.col("f.first_time").alias("first_time"),
        F.col("f.day").alias("first_day"),
        F.col("f.hits").alias("first_day_hits"),
    )
