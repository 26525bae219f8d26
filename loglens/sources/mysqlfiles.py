"""The daily reports as text files for MySQL's bulk load.

``LOAD DATA`` reads tab-separated lines in which a backslash stands before each
backslash, tab or line feed of a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report: its table and columns in order; all columns but the last ones, which hold the figures, are the key.
TABLES = {
    "visits": ("day_video_access_topn_stat", ["day", "cms_id", "times"]),
    "traffic": ("day_video_traffics_topn_stat", ["day", "cms_id", "traffics"]),
    "city": ("day_city_video_access_topn_stat", ["day", "city", "cms_id", "times", "times_rank"]),
}
KEYS = ("day", "city", "cms_id")


def load_text(column: str) -> Column:
    """A column's value as MySQL's default load format has it."""
    if column not in ("day", "city"):
        return F.col(column).cast("string")
    return F.regexp_replace(column, r"([\\\t\n])", r"\\$1")


def report_lines(stacked: DataFrame) -> DataFrame:
    """Stacked reports as ``table_name, line``."""
    table, line = F.lit(None).cast("string"), F.lit(None).cast("string")
    for report, (name, columns) in TABLES.items():
        own = F.col("report") == report
        table = F.when(own, name).otherwise(table)
        line = F.when(own, F.concat_ws("\t", *map(load_text, columns))).otherwise(line)
    return stacked.select(table.alias("table_name"), line.alias("line"))


def table_definitions(city_width: int) -> list[str]:
    """MySQL statements that create the three tables."""
    types = {"day": "VARCHAR(10)", "city": f"VARCHAR({city_width})", "times_rank": "INT"}
    found = []
    for name, columns in TABLES.values():
        parts = [f"`{c}` {types.get(c, 'BIGINT')} NOT NULL" for c in columns]
        key = ", ".join(f"`{c}`" for c in columns if c in KEYS)
        found.append(f"CREATE TABLE IF NOT EXISTS `{name}` ({', '.join(parts)}, PRIMARY KEY ({key})) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin;")
    return found


def write_load_files(stacked: DataFrame, path: str) -> None:
    """Write stacked reports to the new folder ``path``: UTF-8 text files in
    ``lines/table_name=<table>`` and the table definitions in ``definitions``. The
    city column is as wide as the longest name, 20 at least."""
    report_lines(stacked).write.partitionBy("table_name").text(f"{path}/lines")
    longest = stacked.agg(F.max(F.char_length("city"))).first()[0]
    statements = [(s,) for s in table_definitions(max(20, longest or 0))]
    stacked.sparkSession.createDataFrame(statements, "value string").coalesce(1).write.text(f"{path}/definitions")
