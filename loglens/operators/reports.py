"""The three daily video reports and the slices they start from.

* visits: ``day, cms_id, times`` - how often each video was visited;
* traffic: ``day, cms_id, traffics`` - bytes each video sent;
* city top 3: ``day, city, cms_id, times, times_rank`` - each city's most
  visited videos.

Every aggregate is a partial + final hash aggregate, so a hot video or city
is combined map-side before any shuffle. Rankings break ties by ascending
``cms_id``; top-k filters on ``row_number`` are planned as
``WindowGroupLimit``, which also trims each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import schemas
from loglens.workspace import checkpoint_root

VIDEO = "video"
ARTICLE = "article"
UNKNOWN_CITY = "unknown"

# Daily video visits for one day, asked through SQL over the clean-log view;
# the day is a bound parameter.
VIDEO_VISITS_FOR_DAY_SQL = """
SELECT day, cms_id, count(1) AS times
FROM t_access_log
WHERE day = :day AND cms_type = 'video'
GROUP BY day, cms_id
"""


def filter_day_content(clean: DataFrame, day: str | None = None, cms_type: str = VIDEO) -> DataFrame:
    """Rows of one content type (exact, case-sensitive), optionally of one
    day. Both predicates reach the Parquet scan; ``day`` prunes partitions
    of a day-partitioned log."""
    cond = F.col("cms_type") == F.lit(cms_type)
    if day is not None:
        cond = (F.col("day") == F.lit(day)) & cond
    return clean.where(cond)


def with_known_city(df: DataFrame, default: str = UNKNOWN_CITY) -> DataFrame:
    """Null cities count as ``default``."""
    return df.withColumn("city", F.coalesce(F.col("city"), F.lit(default)))


def daily_video_visits(hits: DataFrame) -> DataFrame:
    """Visits per video and day: ``day, cms_id, times``."""
    return hits.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"))


def daily_city_video_visits(hits: DataFrame) -> DataFrame:
    """Visits per video, city and day: ``day, city, cms_id, times``."""
    return with_known_city(hits).groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))


def daily_video_traffic(hits: DataFrame) -> DataFrame:
    """Bytes per video and day: ``day, cms_id, traffics``."""
    return hits.groupBy("day", "cms_id").agg(F.sum("traffic").cast("bigint").alias("traffics"))


def daily_article_visits(clean: DataFrame, day: str | None = None) -> DataFrame:
    """Visits per article and day, the article half of the most-visited
    question."""
    return daily_video_visits(filter_day_content(clean, day, ARTICLE))


def daily_video_visits_sql(spark: SparkSession, clean: DataFrame, day: str) -> DataFrame:
    """Daily video visits of ``day`` answered in SQL over the view
    ``t_access_log``; the day is bound as a parameter, never spliced."""
    clean.createOrReplaceTempView("t_access_log")
    return spark.sql(VIDEO_VISITS_FOR_DAY_SQL, args={"day": day})


def rank_within(df: DataFrame, group: list[str], order: list, rank_col: str) -> DataFrame:
    """Number rows 1, 2, 3... within each group in the given order."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_within(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, numbered."""
    return rank_within(df, group, order, rank_col).where(F.col(rank_col) <= F.lit(n))


def rank_videos_in_city(city_visits: DataFrame) -> DataFrame:
    """Add ``times_rank``: 1, 2, 3... within each day and city by falling
    visits, ties by ascending ``cms_id``; ranks restart per day and city."""
    return rank_within(city_visits, ["day", "city"], [F.desc("times"), F.asc("cms_id")], "times_rank")


def top_videos_per_city(city_visits: DataFrame, n: int = 3) -> DataFrame:
    """Each city's ``n`` most visited videos per day."""
    ranked = top_n_within(city_visits, ["day", "city"], [F.desc("times"), F.asc("cms_id")], n, "times_rank")
    return ranked.select("day", "city", "cms_id", "times", "times_rank")


def report_counts(clean: DataFrame, day: str | None = None) -> DataFrame:
    """Hits and bytes by day, city and video (``times``, ``traffics``), from which
    all three reports follow. Only the columns that they use are read."""
    return with_known_city(filter_day_content(clean, day)).groupBy("day", "city", "cms_id").agg(
        F.count(F.lit(1)).alias("times"), F.sum("traffic").cast("bigint").alias("traffics")
    )


def reports_from_counts(counts: DataFrame, n_city: int = 3) -> dict[str, DataFrame]:
    """The three reports from :func:`report_counts`."""
    by_video = counts.groupBy("day", "cms_id")
    return {
        "visits": by_video.agg(F.sum("times").cast("bigint").alias("times")),
        "traffic": by_video.agg(F.sum("traffics").cast("bigint").alias("traffics")),
        "city": top_videos_per_city(counts, n_city),
    }


def compute_reports(clean: DataFrame, day: str | None = None, n_city: int = 3) -> dict[str, DataFrame]:
    """The three reports of one day (or every day) of the clean log, as frames of
    their own. The log is read once: its counts are kept in the checkpoint folder."""
    checkpoint_root(clean.sparkSession)
    return reports_from_counts(report_counts(clean, day).checkpoint(), n_city)


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack the three reports into one frame labelled by ``report``;
    columns a report lacks are null."""
    parts = []
    for name, df in reports.items():
        cols = []
        for f in schemas.STACKED_REPORTS.fields:
            if f.name == "report":
                cols.append(F.lit(name).alias("report"))
            elif f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked_reports(clean: DataFrame, n_city: int = 3) -> DataFrame:
    """The three reports of every day, stacked as by :func:`stack_reports`, from
    one scan of the clean log."""
    return stacked_from_counts(report_counts(clean), n_city)


def stacked_from_counts(counts: DataFrame, n_city: int = 3) -> DataFrame:
    """The three reports, stacked, from one scan of hits and bytes by day, city and
    video, as :func:`report_counts` gives them or in several parts for each.

    The counts are summed and ranked for each city and also summed over the cities,
    which gives visits and traffic.
    """
    levels = counts.groupingSets([["day", "cms_id"], ["day", "city", "cms_id"]], "day", "city", "cms_id").agg(
        F.grouping("city").alias("_all"), F.sum("times").alias("times"), F.sum("traffics").alias("traffics")
    )
    ranked = rank_within(levels, ["_all", "day", "city"], [F.desc("times"), F.asc("cms_id")], "times_rank")

    def row(report: str, *filled: str) -> F.Column:
        figures = [(F.col(c) if c in filled else F.lit(None)) for c in ("times", "times_rank", "traffics")]
        types = ("bigint", "int", "bigint")
        return F.struct(F.lit(report).alias("report"), *(f.cast(t).alias(c) for f, t, c in zip(figures, types, ("times", "times_rank", "traffics"))))

    rows = F.when(F.col("_all") == 1, F.array(row("visits", "times"), row("traffic", "traffics"))).when(
        F.col("times_rank") <= n_city, F.array(row("city", "times", "times_rank"))
    )
    return ranked.select("day", "city", "cms_id", F.explode(rows).alias("_row")).select("day", "city", "cms_id", "_row.*").select(*schemas.STACKED_COLUMNS)


# Published-table rules: primary keys and column widths.
REPORT_KEYS = {"visits": ["day", "cms_id"], "traffic": ["day", "cms_id"], "city": ["day", "city", "cms_id"]}
REPORT_COLUMNS = {
    "visits": ["day", "cms_id", "times"],
    "traffic": ["day", "cms_id", "traffics"],
    "city": ["day", "city", "cms_id", "times", "times_rank"],
}
COLUMN_WIDTHS = {"day": 10, "city": 20}


def check_report_constraints(reports: dict[str, DataFrame], widths: dict[str, int] = COLUMN_WIDTHS) -> DataFrame:
    """Count rows that would break the published tables' rules:
    ``null_value`` (any null column), ``too_long`` (text wider than its
    column, in characters) and ``duplicate_key`` (rows beyond the first per
    primary key). One row per report and rule, zeros included."""
    out = None
    for name in ("visits", "traffic", "city"):
        df = reports[name].select(*REPORT_COLUMNS[name])
        any_null = F.lit(False)
        for c in df.columns:
            any_null = any_null | F.col(c).isNull()
        too_long = F.lit(False)
        for c, w in widths.items():
            if c in df.columns:
                too_long = too_long | F.coalesce(F.char_length(c) > w, F.lit(False))
        per_key = df.groupBy(*REPORT_KEYS[name]).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(any_null).alias("nulls"),
            F.count_if(too_long).alias("long"),
        )
        agg = per_key.agg(
            F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_value"),
            F.coalesce(F.sum("long"), F.lit(0)).alias("too_long"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_key"),
        )
        rows = agg.select(
            F.lit(name).alias("report"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                        for r in ("null_value", "too_long", "duplicate_key")
                    ]
                )
            ).alias("x"),
        ).select("report", "x.rule", "x.violations")
        out = rows if out is None else out.unionByName(rows)
    return out


def reconcile_published_visits(clean: DataFrame, published: DataFrame) -> DataFrame:
    """Differences between published daily video visits and visits
    recomputed from the clean log, on the days both sides cover.

    One row per (day, cms_id) whose counts differ or that one side lacks:
    ``published`` and ``recomputed`` (null when absent) and ``diff`` =
    recomputed - published with absent counted as 0. Repeated published
    rows are copies and count once.
    """
    recomputed = daily_video_visits(filter_day_content(clean)).withColumnRenamed("times", "recomputed")
    pub = published.select("day", "cms_id", F.col("times").alias("published")).dropDuplicates(["day", "cms_id"])
    days = published.select("day").distinct().join(clean.select("day").distinct(), "day")
    both = pub.join(recomputed, ["day", "cms_id"], "full").join(days, "day", "left_semi")
    return both.where(~F.col("published").eqNullSafe(F.col("recomputed"))).select(
        "day",
        "cms_id",
        "published",
        "recomputed",
        (F.coalesce("recomputed", F.lit(0)) - F.coalesce("published", F.lit(0))).cast("bigint").alias("diff"),
    )
