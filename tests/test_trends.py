"""Trend reports against brute-force Python."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from loglens.operators import trends
from loglens.sources import tables as T


def daily(clean):
    v = defaultdict(int)
    for r in clean.where((F.col("cms_type") == "video") & (F.col("day") != "19700101")).select("day", "cms_id").collect():
        v[(r.cms_id, date(int(r.day[:4]), int(r.day[4:6]), int(r.day[6:])))] += 1
    return v


def test_forecast_is_a_least_squares_line(spark, odd_dir):
    clean = T.clean_log(spark, odd_dir)
    v = daily(clean)
    last = max(d for _, d in v)
    window = [last - timedelta(days=13 - i) for i in range(14)]
    got = {r.cms_id: r for r in trends.forecast_video_visits(clean).collect()}
    vids = {c for c, _ in v}
    assert any(all((c, d) not in v for d in window) for c in vids)
    assert set(got) == vids
    for c in list(vids)[:200]:
        y = np.array([v.get((c, d), 0) for d in window], dtype=float)
        slope, icept = np.polyfit(np.arange(14.0), y, 1)
        assert abs(got[c].forecast - max(icept + slope * 14, 0.0)) < 1e-6
        assert abs(got[c].baseline - y.mean()) < 1e-9
        assert got[c].forecast_day == (last + timedelta(days=1)).strftime("%Y%m%d")


def test_day_change_and_rolling(spark, odd_dir):
    clean = T.clean_log(spark, odd_dir)
    v = daily(clean)
    change = {(r.cms_id, r.day): (r.times, r.prev_times) for r in trends.video_visit_day_change(clean).collect()}
    roll = {(r.cms_id, r.day): r.times_7d for r in trends.video_visits_rolling_7d(clean).collect()}
    for (c, d), n in v.items():
        key = (c, d.strftime("%Y%m%d"))
        assert change[key] == (n, v.get((c, d - timedelta(days=1)), 0))
        assert roll[key] == sum(v.get((c, d - timedelta(days=k)), 0) for k in range(7))
