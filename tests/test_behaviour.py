"""Sessions, co-visits and sketches against brute-force Python."""

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from loglens.operators import sketches
from loglens.sources import tables as T


def brute_covisit(rows, n=5):
    baskets = defaultdict(set)
    for ip, day, cms in rows:
        baskets[(ip, day)].add(cms)
    shared = Counter()
    for vids in baskets.values():
        for a in vids:
            for b in vids:
                if a != b:
                    shared[(a, b)] += 1
    per = defaultdict(list)
    for (a, b), s in shared.items():
        per[a].append((-s, b))
    out = []
    for a, lst in per.items():
        for rank, (s, b) in enumerate(sorted(lst)[:n], start=1):
            out.append((a, rank, b, -s))
    return sorted(out)


def test_approximate_answers_within_bounds(spark, small_dir):
    clean = T.clean_log(spark, small_dir)
    approx = {(r.day, r.cms_id): r.clients for r in sketches.approx_unique_clients_per_video_day(clean).collect()}
    exact = (
        clean.where(F.col("cms_type") == "video").groupBy("day", "cms_id").agg(F.count_distinct("ip").alias("c"))
    )
    for r in exact.collect():
        assert abs(approx[(r.day, r.cms_id)] - r.c) <= max(0.05 * r.c, 2)
    q = sketches.approx_traffic_quantiles(clean).collect()
    per_day = defaultdict(list)
    for r in clean.where(F.col("cms_type") == "video").select("day", "traffic").collect():
        per_day[r.day].append(r.traffic)
    import math

    for r in q:
        vals = sorted(per_day[r.day])
        assert r.hits == len(vals)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert any(abs(pos - target) <= 0.01 * len(vals) + 1 for pos in positions)


def test_sample_is_a_reproducible_subset(spark, small_dir):
    clean = T.clean_log(spark, small_dir)
    a = sketches.sample_lines_per_day(clean, fraction=0.5, seed=3).collect()
    b = sketches.sample_lines_per_day(clean, fraction=0.5, seed=3).collect()
    assert Counter(a) == Counter(b)
    assert not (Counter(a) - Counter(clean.collect()))
