"""Approximate answers that stay cheap at full scale: distinct clients,
heavy hitters, traffic quantiles and per-day samples.

Spark's HyperLogLog++ and quantile summaries are mergeable aggregation
buffers, so they run as partial + final aggregates like any count. Sketches of
distinct clients can also be stored by day and merged for any period later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.reports import filter_day_content

# Relative standard deviation of the distinct-count sketch (5% is five of them).
DISTINCT_RSD = 0.01
# Quantile accuracy: ranks are off by at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Logarithm of the registers of a stored client sketch: 0.8% standard error in 16 kB.
SKETCH_PRECISION = 14


def approx_unique_clients_per_video_day(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact hits and estimated distinct client texts per video and day."""
    return filter_day_content(clean).groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("clients"),
    )


def approx_heavy_hitter_videos(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, the videos with at least ``share`` of the day's video hits.

    Counts come from a partial + final hash aggregate, which combines each
    video map-side and spills rather than growing without bound, so the
    estimates are exact (``est_hits`` is the count) and memory per task
    stays bounded. Day totals come from the same per-video counts.
    """
    per_video = filter_day_content(clean).groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("est_hits"))
    per_day = per_video.groupBy("day").agg(F.sum("est_hits").cast("bigint").alias("day_hits"))
    return (
        per_video.join(per_day, "day")
        .where(F.col("est_hits") >= F.lit(share) * F.col("day_hits"))
        .select("day", "cms_id", "est_hits", "day_hits")
    )


def approx_traffic_quantiles(
    clean: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per day: video hits and approximate median, 90th and 99th percentile
    of bytes per hit (values taken from the data)."""
    q = F.percentile_approx("traffic", list(quantiles), accuracy)
    agg = filter_day_content(clean).groupBy("day").agg(F.count(F.lit(1)).alias("hits"), q.alias("q"))
    return agg.select(
        "day",
        "hits",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def sample_lines_per_day(clean: DataFrame, fraction: float = 0.01, seed: int = 20240301) -> DataFrame:
    """Keep every row independently with probability ``fraction`` (so each
    day is sampled uniformly at that rate); the same seed over the same
    input gives the same sample."""
    return clean.sample(withReplacement=False, fraction=fraction, seed=seed)


def daily_client_sketches(clean: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """One sketch of the distinct client texts for each day: ``clients, day``. Sketches
    of several days merge, so a client seen on all of them counts once."""
    return clean.groupBy("day").agg(F.hll_sketch_agg("ip", precision).alias("clients")).select("clients", "day")


def store_client_sketches(clean: DataFrame, path: str, precision: int = SKETCH_PRECISION) -> None:
    """Write the sketches of the days in ``clean``, replacing those days only."""
    days = daily_client_sketches(clean, precision)
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_client_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches; ``day`` stays a string."""
    return spark.read.schema("clients binary, day string").parquet(path)


def clients_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct clients for each pair of stored days, ends included:
    ``from_day, to_day, clients``.

    For each first day, the sketches merge one after the other in a window, so no pair
    merges a sketch more than once.
    """
    days = sorted(r.day for r in sketches.select("day").distinct().collect())  # calendar days, one row each
    starts = F.filter(F.array(*map(F.lit, days)).cast("array<string>"), lambda d: d <= F.col("day"))
    opened = sketches.select(F.explode(starts).alias("from_day"), F.col("day").alias("to_day"), "clients")
    upto = Window.partitionBy("from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)
    return opened.select("from_day", "to_day", F.hll_sketch_estimate(F.hll_union_agg("clients").over(upto)).alias("clients"))
