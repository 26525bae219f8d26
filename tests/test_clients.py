"""Client lookups, stored client sketches and level shifts against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.operators import shifts, sketches
from loglens.sources import clientlog
from loglens.sources import tables as T


def test_lookup_finds_exactly_one_clients_lines(spark, odd_dir, tmp_out):
    clean = T.clean_log(spark, odd_dir)
    clientlog.append_client_log(clean.where("day < '20240215'"), tmp_out, groups=16)
    clientlog.append_client_log(clean.where("day >= '20240215' OR day IS NULL"), tmp_out, groups=16)
    for ip in ("10.77.4.9", clean.where("ip <> '10.77.4.9'").first().ip, "10.77.4.90 "):
        found = clientlog.client_lines(spark, tmp_out, ip, groups=16)
        assert sorted(map(str, found.collect())) == sorted(map(str, clean.where(F.col("ip") == ip).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(client_group" in plan and "EqualTo(ip," in plan


def test_periods_count_each_client_once(spark, small_dir, tmp_out):
    clean = T.clean_log(spark, small_dir).where("day < '20240208'")
    sketches.store_client_sketches(clean, tmp_out)
    # A new version of one day replaces that day only.
    sketches.store_client_sketches(clean.where("day = '20240203'").limit(1), tmp_out)
    seen = {}
    for r in clean.where("day <> '20240203'").select("day", "ip").distinct().collect():
        seen.setdefault(r.day, set()).add(r.ip)
    one = clean.where("day = '20240203'").first().ip
    seen["20240203"] = {one}
    got = {(r.from_day, r.to_day): r.clients for r in sketches.clients_per_period(sketches.read_client_sketches(spark, tmp_out)).collect()}
    days = sorted(seen)
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (a, b), clients in got.items():
        exact = len(set().union(*(seen[d] for d in days if a <= d <= b)))
        assert abs(clients - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("seed", range(12))
def test_cheapest_cutting(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(4, 13))
    x = draw.integers(0, 3, n) + 5.0 * (np.arange(n) >= draw.integers(1, n)) * draw.integers(0, 2)
    each = np.mean(np.diff(x) ** 2) * np.log(n)

    def cost(cuts):
        return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + each for a, b in zip([0, *cuts], [*cuts, n]))

    ways = [c for k in range(n) for c in itertools.combinations(range(1, n), k) if all(b - a >= 2 for a, b in zip([0, *c], [*c, n]))]
    least = min(map(cost, ways))
    assert shifts.level_changes(x, 2) == list(next(c for c in ways if cost(c) <= least + 1e-9 * max(least, 1e-9)))


def test_city_load_shifts(spark):
    # Made-up visits: one city gains visits on the 11th day, another has the same all along.
    rows = [(city, f"202402{d:02d}") for d in range(1, 21) for city, n in (("A", 2 + 8 * (d > 10) + d % 2), (None, 3)) for _ in range(n)]
    clean = spark.createDataFrame([(c, d, "video") for c, d in [*rows, ("A", "19700101"), ("A", "20240230"), ("A", "x")]], "city string, day string, cms_type string")
    assert [tuple(r) for r in shifts.city_load_shifts(clean).collect()] == [("A", "20240211", 2.5, 10.5)]
    assert shifts.city_load_shifts(clean.limit(0)).count() == 0
