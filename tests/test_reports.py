"""Reports equal the reference SQL kept beside them, on small and odd data."""

import pytest

from duck_compare import norm
from loglens.operators import reports as R
from loglens.plans import  reporting


def test_sql_form_equals_dataframe_form(spark, small_dir):
    from pyspark.sql import functions as F

    sql_form = reporting.video_visits_by_sql(spark, small_dir)
    df_form = reporting.daily_video_visits(spark, small_dir).where(F.col("day") == reporting.SQL_REPORT_DAY)
    assert sorted(sql_form.collect()) == sorted(df_form.collect())


def test_report_scan_prunes_and_pushes_down(spark, small_dir):
    plan = reporting.daily_video_visits(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cms_type), EqualTo(cms_type,video)]" in plan
    assert "ReadSchema: struct<cms_type:string,cms_id:bigint,day:string>" in plan
    assert "Python" not in plan


def test_city_top3_uses_window_group_limit(spark, small_dir):
    plan = reporting.top_videos_per_city(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_counts_may_come_in_several_parts(spark):
    whole = [("20240304", "a", 1, 5, 50), ("20240304", "a", 2, 4, 9), ("20240304", "b", 1, 1, 1)]
    parts = [("20240304", "a", 1, 2, 20), ("20240304", "a", 1, 3, 30), *whole[1:]]
    schema = "day string, city string, cms_id bigint, times bigint, traffics bigint"
    wanted = R.stack_reports(R.reports_from_counts(spark.createDataFrame(whole, schema))).collect()
    assert sorted(R.stacked_from_counts(spark.createDataFrame(parts, schema)).collect(), key=str) == sorted(wanted, key=str)
