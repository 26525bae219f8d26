"""Column expressions on hand-written rows, including malformed ones."""

from pyspark.sql import functions as F

from loglens.functions import parsing as P


def one_col(spark, values, expr, name="v"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return [r[0] for r in df.select(expr(F.col(name))).collect()]


def test_normalize_log_time_cases(spark):
    got = one_col(
        spark,
        [
            "[10/Nov/2016:00:01:02 +0800]",
            "[09/Nov/2016:16:01:02 +0000]",
            "[1/Nov/2016:00:01:02 +0800]",
            "junk",
            "[31/Nov/2016:00:01:02 +0800]",
            "[30/Feb/2024:00:00:00 +0800]",
            "[04/Mar/2024:27:00:24 +0800]",
            None,
        ],
        P.normalize_log_time,
    )
    assert got == [
        "2016-11-10 00:01:02",
        "2016-11-10 00:01:02",
        "2016-11-01 00:01:02",
        "1970-01-01 08:00:00",
        "1970-01-01 08:00:00",
        "1970-01-01 08:00:00",
        "1970-01-01 08:00:00",
        "1970-01-01 08:00:00",
    ]


def test_time_does_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_col(spark, ["[10/Mar/2024:02:30:00 +0800]", "[09/Mar/2024:18:30:00 +0000]"], P.normalize_log_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-03-10 02:30:00", "2024-03-10 02:30:00"]


def test_classify_url_shapes(spark):
    urls = [
        "http://www.example.com/video/1008",
        "http://www.example.com/video/1008/0",
        "http://www.example.com/u/7/articles",
        "http://www.example.com/article",
        "http://www.example.com/video/",
        "http://www.example.com/video/007",
        "http://www.example.com/video/7/",
        "http://www.example.com/video//7",
        "http://www.example.com/video/9223372036854775808",
        "http://www.example.com/video/5?t=1",
        "http://www.example.com/article/publish",
        "http://m.example.com/video/5",
        "-",
        "http://other.example.net/?to=http%3A%2F%2Fwww.example.com",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    t, i, v = P.classify_url(F.col("url"))
    got = [tuple(r) for r in df.select(t, i, v).collect()]
    assert got == [
        ("video", 1008, True),
        ("video", 1008, True),
        ("u", 7, True),
        ("", 0, True),
        ("", 0, True),
        ("video", 7, True),
        ("video", 7, True),
        ("video", None, False),
        ("video", None, False),
        ("video", None, False),
        ("article", None, False),
        ("", 0, True),
        ("", 0, True),
        ("", 0, True),
    ]


def test_ip_to_number(spark):
    got = one_col(
        spark,
        ["0.0.0.0", "255.255.255.255", "10.1.2.3", "300.12.7.1", "10.1.2", "-", "2001:db8::1", "", None],
        P.ip_to_number,
    )
    assert got == [0, 4294967295, 167838211, None, None, None, None, None, None]


def test_signed_long_is_strict(spark):
    got = one_col(spark, ["5", "+5", "-3", "007", " 77", "5.0", "12k", "-", "", "9223372036854775808"], P.signed_long)
    assert got == [5, 5, -3, 7, None, None, None, None, None, None]


def test_tokens_keep_empty_fields(spark):
    df = spark.createDataFrame([("a b ",), ("",), ("x\ty\t\tz",)], "line string")
    got = [r[0] for r in df.select(F.size(P.split_tokens("line"))).collect()]
    assert got == [3, 1, 1]
    got_tsv = [r[0] for r in df.select(F.size(P.split_tokens("line", "\t"))).collect()]
    assert got_tsv == [1, 1, 4]


def test_fixed_offsets_need_no_zone_lookup(spark):
    df = spark.createDataFrame([(0,), (1709654400,), (-90061,), (None,)], "s bigint")
    for offset, zone in (("+08:00", "Asia/Singapore"), ("-03:30", "GMT-03:30"), ("+00:00", "UTC")):
        fixed = df.where("s is null or s > 1000000000").select(P.render_local_time(F.col("s"), offset))
        assert fixed.collect() == df.where("s is null or s > 1000000000").select(P.render_local_time(F.col("s"), zone)).collect()
        assert "convert_timezone" not in fixed._jdf.queryExecution().optimizedPlan().toString()
    assert [r[0] for r in df.select(P.render_local_time(F.col("s"), "+08:00")).collect()] == ["1970-01-01 08:00:00", "2024-03-06 00:00:00", "1969-12-31 06:58:59", None]


def test_bracketed_text(spark):
    texts = ["[a b]", "x[a]b]c", "[", "[]", "]a[", "[[a]]", "[a\nb]", "", None]
    assert one_col(spark, texts, P.bracketed) == ["a b", "a]b", "", "", "", "[a]", "a\nb", "", None]
