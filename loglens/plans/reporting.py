"""Reports over a warehouse folder's historic clean log (``clean_access``).

Every function takes ``(spark, data_dir)``, reads the stored tables it needs
and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import audience, behaviour, geo, insights, reports, shifts, sketches, trends
from loglens.sources import clientlog, mysqlfiles
from loglens.sources import tables as T
from loglens.workspace import new_folder

# Day answered by the SQL form of the visit report.
SQL_REPORT_DAY = "20240214"
# Default report size of the top-n reports.
TOP_N = 10
# The shared proxy, whose lines are asked for most.
LOOKUP_CLIENT = "10.77.4.9"


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_day_content(T.clean_log(spark, data_dir))


def daily_video_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: visits per video and day."""
    return reports.daily_video_visits(_hits(spark, data_dir))


def daily_city_video_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per video, city and day, the input of the city ranking."""
    return reports.daily_city_video_visits(_hits(spark, data_dir))


def daily_video_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: bytes per video and day."""
    return reports.daily_video_traffic(_hits(spark, data_dir))


def daily_article_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per article and day."""
    return reports.daily_article_visits(T.clean_log(spark, data_dir))


def rank_videos_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video numbered within its day and city by falling visits."""
    return reports.rank_videos_in_city(reports.daily_city_video_visits(_hits(spark, data_dir)))


def top_videos_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: each city's three most visited videos per day."""
    return reports.top_videos_per_city(reports.daily_city_video_visits(_hits(spark, data_dir)), 3)


def top_n_videos_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten most visited videos."""
    return insights.top_n_videos(reports.daily_video_visits(_hits(spark, data_dir)), "times", TOP_N)


def top_n_videos_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten videos that sent the most bytes."""
    return insights.top_n_videos(reports.daily_video_traffic(_hits(spark, data_dir)), "traffics", TOP_N)


def top_n_content_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1 as stated: top videos and articles per day and type."""
    return insights.top_n_content_by_visits(T.clean_log(spark, data_dir), TOP_N)


def video_visits_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily video visits of one day through SQL with a bound parameter."""
    return reports.daily_video_visits_sql(spark, T.clean_log(spark, data_dir), SQL_REPORT_DAY)


def backfill_reports_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports for every day of the clean log, stacked."""
    return reports.stacked_reports(T.clean_log(spark, data_dir))


def reconcile_published_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily video visits against visits recomputed from the
    clean log, every difference listed."""
    published = T.published_reports(spark, data_dir)["visits"]
    return reports.reconcile_published_visits(T.clean_log(spark, data_dir), published)


def check_report_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of freshly computed reports against the published
    tables' not-null, width and key rules."""
    return reports.check_report_constraints(reports.compute_reports(T.clean_log(spark, data_dir)))


def daily_type_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.daily_type_visits(T.clean_log(spark, data_dir))


def hourly_video_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.hourly_video_visits(T.clean_log(spark, data_dir))


def city_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.city_daily_traffic(T.clean_log(spark, data_dir))


def city_share_of_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.city_share_of_visits(T.clean_log(spark, data_dir))


def unknown_city_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.unknown_city_rate(T.clean_log(spark, data_dir))


def peak_minute_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.peak_minute_per_day(T.clean_log(spark, data_dir))


def visit_rollup_day_type_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.visit_rollup_day_type_city(T.clean_log(spark, data_dir))


def zero_traffic_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.zero_traffic_hits(T.clean_log(spark, data_dir))


def traffic_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.traffic_per_visit(T.clean_log(spark, data_dir))


def top_clients_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_clients_by_traffic(T.clean_log(spark, data_dir), TOP_N)


def video_city_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.video_city_reach(T.clean_log(spark, data_dir))


def unique_clients_per_video_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.unique_clients_per_video_day(T.clean_log(spark, data_dir))


def new_videos_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.new_videos_first_seen(T.clean_log(spark, data_dir))


def repeat_viewers_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.repeat_viewers_per_video(T.clean_log(spark, data_dir))


def sessionize_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.sessionize_clients(T.clean_log(spark, data_dir))


def related_videos_covisit(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.related_videos_covisit(T.clean_log(spark, data_dir))


def video_visits_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.video_visits_rolling_7d(T.clean_log(spark, data_dir))


def video_visit_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.video_visit_day_change(T.clean_log(spark, data_dir))


def traffic_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.traffic_anomaly_days(T.clean_log(spark, data_dir))


def forecast_video_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.forecast_video_visits(T.clean_log(spark, data_dir))


def approx_unique_clients_per_video_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_unique_clients_per_video_day(T.clean_log(spark, data_dir))


def approx_heavy_hitter_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_videos(T.clean_log(spark, data_dir))


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_traffic_quantiles(T.clean_log(spark, data_dir))


def sample_lines_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_lines_per_day(T.clean_log(spark, data_dir))


def range_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.range_hit_counts(T.clean_log(spark, data_dir), T.ip_ranges(spark, data_dir))


def validate_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.validate_ip_ranges(T.ip_ranges(spark, data_dir))


def merge_adjacent_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.merge_adjacent_ranges(T.ip_ranges(spark, data_dir))


def article_to_video_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of each article's readers watches a video later that day."""
    return audience.article_to_video_conversion(T.clean_log(spark, data_dir))


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the clients first seen on a day come back later."""
    return audience.client_retention_cohorts(T.clean_log(spark, data_dir))


def watch_time_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long clients stay with each video."""
    return audience.watch_time_per_video(T.clean_log(spark, data_dir))


def export_reports_for_mysql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports as text files that MySQL loads in bulk; return
    their lines."""
    stacked = reports.stacked_reports(T.clean_log(spark, data_dir))
    mysqlfiles.write_load_files(stacked, new_folder(spark, "mysql-load"))
    return mysqlfiles.report_lines(stacked)


def client_log_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of one client, from a copy of the log laid out for that."""
    path = new_folder(spark, "client-log")
    clientlog.append_client_log(T.clean_log(spark, data_dir), path)
    return clientlog.client_lines(spark, path, LOOKUP_CLIENT)


def clients_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients of every period of days, from stored daily sketches."""
    path = new_folder(spark, "client-sketches")
    sketches.store_client_sketches(T.clean_log(spark, data_dir).where(F.col("day") != insights.FALLBACK_DAY), path)
    return sketches.clients_per_period(sketches.read_client_sketches(spark, path))


def city_load_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from which a city's video visits stay at another level."""
    return shifts.city_load_shifts(T.clean_log(spark, data_dir))
