"""Days from which a city's visits stay at another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.insights import FALLBACK_DAY
from loglens.operators.reports import filter_day_content, with_known_city

SHORTEST = 7
#: Costs that differ by less than this share are equal.
EQUAL = 1e-9


def level_changes(x: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a daily series into stretches of at least ``shortest`` days.

    A cutting costs the squared distances from the stretches' means and, for each
    stretch, 2 v ln(n), where v is half the mean squared step from day to day. The
    cheapest one is found for each number of stretches, from the end backwards. Of equally
    cheap ones the one with the fewest stretches, then the earliest cuts, holds.
    """
    n = len(x)
    if n < 2 * shortest:
        return []
    each = float(np.mean(np.diff(x) ** 2)) * np.log(n)
    upto, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    first, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None]
    length = np.maximum(end - first, 1)
    stretch = np.where(end - first >= shortest, np.maximum(squares[end] - squares[first] - (upto[end] - upto[first]) ** 2 / length, 0) + each, np.inf)
    rest = [stretch[:, n]]  # by number of stretches: the cost from each day on
    while len(rest) < n // shortest and each * (len(rest) + 1) <= min(r[0] for r in rest):
        rest.append((stretch + rest[-1]).min(1))
    best = min(r[0] for r in rest)
    slack = EQUAL * max(best, 1e-9)
    left = next(k for k, r in enumerate(rest) if r[0] <= best + slack)
    cuts, at = [], 0
    for k in range(left, 0, -1):
        at = int(np.flatnonzero(stretch[at] + rest[k - 1] <= rest[k][at] + slack)[0])
        cuts.append(at)
    return cuts


def city_load_shifts(clean: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Rows (city, day, mean_before, mean_after): the first day of each new level of a
    city's daily video visits, and the mean before and after it.

    Days without visits count as 0, from the first to the last day that any city has
    visits on. A task gets a city's daily counts, never its rows.
    """
    date = F.try_to_date("day", "yyyyMMdd")
    hits = with_known_city(filter_day_content(clean)).where((F.col("day") != FALLBACK_DAY) & (F.length("day") == 8))
    daily = hits.withColumn("date", date).where("date is not null").groupBy("city", "date").agg(F.count(F.lit(1)).alias("hits"))
    ends = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    days = [] if ends.first is None else pd.date_range(ends.first, ends.last)

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(len(days))
        x[(pd.to_datetime(rows["date"]) - days[0]).dt.days] = rows["hits"]
        cuts = [0, *level_changes(x, shortest), len(x)]
        found = [(rows["city"].iloc[0], days[b].strftime("%Y%m%d"), x[a:b].mean(), x[b:c].mean()) for a, b, c in zip(cuts, cuts[1:], cuts[2:])]
        return pd.DataFrame(found, columns=["city", "day", "mean_before", "mean_after"])

    return daily.groupBy("city").applyInPandas(shifts, "city string, day string, mean_before double, mean_after double")
