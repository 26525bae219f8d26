"""Cleaning rules on hand-written lines and on the odd tables."""

from pyspark.sql import functions as F

from loglens.operators import cleaning as C
from loglens.operators.geo import enrich_ip_city
from loglens.sources import tables as T

# Made-up log lines for the test; addresses are documentation ranges.
LINE = ('192.0.2.7 - - [14/Jan/2024:16:00:07 +0000] "GET /api HTTP/1.1" 200 {bytes} '
        '"www.example.com" "{url}" "agent with spaces"')


def raw_rows(spark, lines):
    return spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string"
    )


def test_statuses_in_reason_order(spark):
    lines = [
        LINE.format(bytes=655, url="http://www.example.com/video/1008"),
        "",
        "192.0.2.7 - - [14/Jan/2024:16:00:07 +0000] short",
        LINE.format(bytes=655, url="http://www.example.com/code/5"),
        LINE.format(bytes=655, url="http://www.example.com/VIDEO/5"),
        LINE.format(bytes="-", url="http://www.example.com/video/5?t=1"),
        LINE.format(bytes=5, url="http://www.example.com/video/5?t=1"),
        LINE.format(bytes=5, url="http://m.example.com/video/5"),
        LINE.format(bytes=5, url="http://www.example.com/u/7/articles"),
    ]
    got = [r.status for r in C.assess_raw_lines(raw_rows(spark, lines)).orderBy("line_no").collect()]
    assert got == ["clean", "short_line", "short_line", "dropped", "dropped", "bad_traffic", "bad_cms_id",
                   "clean", "clean"]


def test_fixture_line_fields(spark):
    df = C.assess_raw_lines(raw_rows(spark, [LINE.format(bytes=655, url="http://www.example.com/video/1008")]))
    r = df.first()
    assert (r.time, r.day, r.cms_type, r.cms_id, r.traffic, r.ip) == (
        "2024-01-15 00:00:07", "20240115", "video", 1008, 655, "192.0.2.7")


def test_formatted_lines(spark):
    rows = [
        "2024-03-10 20:37:42\thttp://www.example.com/video/6671\t46426\t10.0.0.1",
        "2024-03-10 20:37:42\thttp://www.example.com/video/6671\t46426\t10.0.0.1\textra",
        "2024-03-10 20:37:42\thttp://www.example.com/video/6671\t46426",
        "2024-03-10 20:37:42\thttp://www.example.com/video/6671\t46426\t",
        "2024-03-10 20:37:42\thttp://www.example.com/video/6671\t5.0\t10.0.0.1",
        "2024-03-10 20:37:42\thttp://www.example.com/video/6671\t 77\t10.0.0.1",
        "2024-03-10 20:37:42\thttp://www.example.com/article/publish\t1\t10.0.0.1",
        "",
    ]
    df = spark.createDataFrame([("t", i, r) for i, r in enumerate(rows)], "source_file string, line_no bigint, line string")
    got = [r.status for r in C.assess_formatted_lines(df).orderBy("line_no").collect()]
    assert got == ["clean", "clean", "missing_field", "missing_field", "bad_traffic", "bad_traffic", "bad_cms_id",
                   "missing_field"]


def test_outcomes_partition_the_input(spark, odd_dir):
    raw = T.raw_log(spark, odd_dir)
    assessed = C.assess_raw_lines(raw)
    counts = {r.status: r["count"] for r in assessed.groupBy("status").count().collect()}
    assert sum(counts.values()) == raw.count()
    good, rejects = C.split_rejected_rows(assessed)
    assert good.count() + rejects.count() + counts.get("dropped", 0) == raw.count()


def test_city_join_keeps_every_row(spark, odd_dir):
    raw = T.raw_log(spark, odd_dir)
    good = C.assess_raw_lines(raw).where(F.col("status") == "clean")
    located = enrich_ip_city(good, T.ip_ranges(spark, odd_dir))
    assert located.count() == good.count()
    assert located.where(F.col("city").isNull()).count() == 0
