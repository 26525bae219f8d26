"""Readers, returning clients, watch time, missing log files and load files, each
on a few rows with the expected result written out."""

from __future__ import annotations

from loglens.operators import audience
from loglens.operators.completeness import check_log_completeness
from loglens.operators.reports import stacked_reports
from loglens.sources.mysqlfiles import report_lines, table_definitions, write_load_files
from loglens.workspace import new_folder

SCHEMA = "cms_type string, cms_id long, ip string, time string, city string, traffic long, day string"


def clean_rows(spark, *rows):
    """Rows (cms_type, cms_id, ip, time), optionally with city and traffic."""
    full = [(*r, *("x", 1)[len(r) - 4:], r[3].split(" ")[0].replace("-", "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_readers_convert_by_a_later_video_of_the_same_day(spark):
    log = clean_rows(
        spark,
        ("article", 1, "a", "2024-02-01 10:00:00"),
        ("article", 1, "a", "2024-02-01 12:00:00"),
        ("video", 9, "a", "2024-02-01 11:00:00"),
        ("article", 1, "b", "2024-02-01 10:00:00"),
        ("video", 9, "b", "2024-02-01 10:00:00"),  # the same second isn't later
        ("video", 9, "b", "2024-02-02 10:00:00"),  # another day
        ("article", 2, "a", "2024-02-01 11:30:00"),
        ("article", 3, "a", "1970-01-01 08:00:00"),
    )
    expected = [(1, 2, 1, 0.5), (2, 1, 0, 0.0)]
    assert found(audience.article_to_video_conversion(log)) == expected
    assert found(audience.article_to_video_conversion(log.union(log))) == expected
    assert found(audience.article_to_video_conversion(log.limit(0))) == []


def test_clients_return_after_days(spark):
    log = clean_rows(
        spark,
        ("video", 1, "a", "2024-02-28 10:00:00"),
        ("", 0, "a", "2024-03-01 10:00:00"),
        ("video", 1, "b", "2024-02-28 10:00:00"),
        ("video", 1, "c", "2024-03-01 10:00:00"),
        ("video", 1, "c", "1970-01-01 08:00:00"),
        ("video", 1, "c", "2024-02-30 10:00:00"),
    )
    expected = [("20240228", 0, 2, 2, 1.0), ("20240228", 2, 2, 1, 0.5), ("20240301", 0, 1, 1, 1.0)]
    assert found(audience.client_retention_cohorts(log.union(log))) == expected


def test_watch_time_leaves_out_long_pauses(spark):
    log = clean_rows(
        spark,
        ("video", 1, "a", "2024-02-01 23:50:00"),
        ("video", 2, "a", "2024-02-01 23:55:00"),
        ("video", 1, "a", "2024-02-02 00:20:00"),  # 1800 seconds later
        ("video", 1, "a", "2024-02-02 00:50:01"),  # 1801 seconds later
        ("video", 1, "b", "2024-02-02 00:50:01"),
        ("video", 3, "b", "2024-02-02 25:50:01"),
        ("video", 3, "b", "1970-01-01 08:00:00"),
    )
    assert found(audience.watch_time_per_video(log.union(log))) == [(1, 1800, 2, 900.0), (2, 0, 1, 0.0)]


def test_missing_files_and_lines_are_listed(spark):
    rows = [
        ("logs/a/access.log.2024022923", 1),
        ("logs/a/access.log.2024022923", 4),
        ("logs/a/access.log.2024022923", 4),
        ("logs/b/access.log.2024030101", 1),
        ("logs/b/access.log.2024023001", 1),
        ("logs/b/error.log", 7),
    ]
    assert found(check_log_completeness(spark.createDataFrame(rows, "source_file string, line_no long"))) == [
        ("a", "2024022923", True, 2, 2),
        ("a", "2024030100", False, 0, 0),
        ("a", "2024030101", False, 0, 0),
        ("b", "2024022923", False, 0, 0),
        ("b", "2024030100", False, 0, 0),
        ("b", "2024030101", True, 1, 0),
    ]


def test_reports_of_all_days_and_their_load_files(spark):
    day = "2024-02-01 10:00:00"
    log = clean_rows(
        spark,
        *[("video", n, "a", day, "Y\t\\", 5) for n in (4, 3, 2, 1, 1)],
        ("video", 1, "a", day, None, 7),
        ("ideo", 1, "a", day, "Y", 7),
    )
    reports = stacked_reports(log)
    assert found(reports.where("report = 'city'").select("city", "cms_id", "times", "times_rank")) == [
        ("Y\t\\", 1, 2, 1), ("Y\t\\", 2, 1, 2), ("Y\t\\", 3, 1, 3), ("unknown", 1, 1, 1),
    ]
    assert found(reports.where("report = 'visits'").select("cms_id", "times", "traffics")) == [(1, 3, None), (2, 1, None), (3, 1, None), (4, 1, None)]
    assert found(reports.where("report = 'traffic'").select("cms_id", "times", "traffics"))[0] == (1, None, 17)
    lines = found(report_lines(reports))
    assert ("day_city_video_access_topn_stat", "20240201\tY\\\t\\\\\t1\t2\t1") in lines
    assert ("day_video_traffics_topn_stat", "20240201\t1\t17") in lines and len(lines) == 12
    folder = new_folder(spark, "load")
    write_load_files(reports, folder)
    assert found(spark.read.text(f"{folder}/lines").select("table_name", "value")) == lines
    assert "`city` VARCHAR(20) NOT NULL" in spark.read.text(f"{folder}/definitions").where("value LIKE '%city%'").first()[0]
    assert "PRIMARY KEY (`day`, `city`, `cms_id`)" in table_definitions(35)[2]
