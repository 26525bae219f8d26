"""Address-range lookup, validation and merging against brute force."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import geo
from loglens.sources import tables as T


def ranges_df(spark, rows):
    return spark.createDataFrame(rows, "ip_start bigint, ip_end bigint, city string")


def test_range_bounds_and_misses(spark):
    # Ranges made up for the test: one spans a /16 block boundary.
    r = ranges_df(spark, [(167772160, 167837695 + 10, "A"), (3232235520, 3232235775, "B")])
    ips = ["10.0.0.0", "10.1.0.9", "10.1.0.10", "192.168.0.255", "192.168.1.0", "300.1.1.1", "2001:db8::1", None]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "k int, ip string")
    got = [r.city for r in geo.enrich_ip_city(df, r).orderBy("k").collect()]
    assert got == ["A", "A", "unknown", "B", "unknown", "unknown", "unknown", "unknown"]


def test_overlapping_ranges_raise(spark):
    r = ranges_df(spark, [(0, 100, "A"), (100, 200, "B"), (300, 400, "C")])
    with pytest.raises(geo.OverlappingRangesError):
        geo.assert_disjoint_ranges(r)


def test_validate_matches_brute_force(spark):
    rows = [(0, 100, "A"), (50, 60, "B"), (55, 70, "C"), (200, 100, "R"), (65536 * 3, 65536 * 5, "D"),
            (65536 * 4 + 7, 65536 * 4 + 9, "E"), (1000, 2000, None), (1500, 1600, None), (0, 100, "A")]
    usable = [(i, s, e) for i, (s, e, _) in enumerate(rows) if s <= e]
    pairs = sum(1 for a in usable for b in usable if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2])
    got = geo.validate_ip_ranges(ranges_df(spark, rows)).first().asDict()
    assert got == {
        "ranges": 9,
        "reversed": 1,
        "overlapping_pairs": pairs,
        "null_rows": 2,
        "covered": sum(e - s + 1 for _, s, e in usable),
    }


def test_merge_adjacent_matches_brute_force(spark, small_dir):
    rows = [(0, 9, "A"), (10, 19, "A"), (20, 29, "A"), (30, 39, "B"), (40, 49, "A"), (50, 59, "A"),
            (70, 79, "A"), (80, 80, "A"), (81, 90, "C")]
    got = sorted(tuple(r) for r in geo.merge_adjacent_ranges(ranges_df(spark, rows)).collect())
    assert got == [(0, 29, "A", 3), (30, 39, "B", 1), (40, 59, "A", 2), (70, 80, "A", 2), (81, 90, "C", 1)]
    real = T.ip_ranges(spark, small_dir)
    merged = geo.merge_adjacent_ranges(real)
    src = sorted((r.ip_start, r.ip_end, r.city) for r in real.collect())
    expect, cur = [], None
    for s, e, c in src:
        if cur and cur[1] + 1 == s and cur[2] == c:
            cur = [cur[0], e, c, cur[3] + 1]
        else:
            if cur:
                expect.append(tuple(cur))
            cur = [s, e, c, 1]
    expect.append(tuple(cur))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(expect)


def test_lookup_plan_is_a_broadcast_hash_join(spark, small_dir):
    clean = T.clean_log(spark, small_dir).select("ip")
    plan = geo.enrich_ip_city(clean, T.ip_ranges(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_range_hit_counts_totals(spark, odd_dir):
    clean = T.clean_log(spark, odd_dir)
    hits = geo.range_hit_counts(clean, T.ip_ranges(spark, odd_dir))
    assert hits.count() == T.ip_ranges(spark, odd_dir).count()
    located = geo.enrich_ip_city(clean.drop("city"), T.ip_ranges(spark, odd_dir), default="-none-")
    assert hits.agg(F.sum("hits")).first()[0] == located.where(F.col("city") != "-none-").count()
