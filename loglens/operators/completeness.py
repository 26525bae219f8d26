"""Whether all log files arrived, and whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Server and hour (yyyyMMddHH) in the path of an hourly log file.
LOG_FILE = r"^logs/([^/]+)/access\.log\.([0-9]{8}(?:[01][0-9]|2[0-3]))$"
EPOCH = "1970-01-01"


def check_log_completeness(raw: DataFrame) -> DataFrame:
    """One row for every server and clock hour between the first and last hour of
    any server: ``server, hour, arrived, lines, lost_lines``.

    ``lost_lines`` counts the gaps in a file's line numbers up to its last received
    line. Files that aren't named like hourly logs are left out.
    """
    name = F.col("source_file")
    lines = raw.where(name.rlike(LOG_FILE)).select("source_file", "line_no").distinct()
    received = lines.groupBy("source_file").agg(
        F.count("line_no").alias("lines"), (F.max("line_no") - F.count_if(F.col("line_no") > 0)).alias("lost_lines")
    )
    hour = F.regexp_extract(name, LOG_FILE, 2)
    date = F.try_to_date(F.substring(hour, 1, 8), "yyyyMMdd")
    # Hours are numbered from the epoch, so that no time zone plays a part.
    received = received.select(
        F.regexp_extract(name, LOG_FILE, 1).alias("server"),
        (F.date_diff(date, F.lit(EPOCH).cast("date")) * 24 + F.substring(hour, 9, 2).cast("int")).alias("hour_no"),
        "lines",
        "lost_lines",
    ).where("hour_no IS NOT NULL")
    servers = received.groupBy("server").agg(F.min("hour_no").alias("first"), F.max("hour_no").alias("last"))
    # One row for each server.
    every = Window.partitionBy()
    hours = servers.select("server", F.min("first").over(every).alias("first"), F.max("last").over(every).alias("last"))
    hours = hours.select("server", F.explode(F.sequence("first", "last")).alias("hour_no"))
    day = F.date_add(F.lit(EPOCH).cast("date"), F.floor(F.col("hour_no") / 24).cast("int"))
    return hours.join(received, ["server", "hour_no"], "left").select(
        "server",
        F.concat(F.translate(day.cast("string"), "-", ""), F.lpad(F.pmod("hour_no", F.lit(24)).cast("string"), 2, "0")).alias("hour"),
        F.col("lines").isNotNull().alias("arrived"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("lost_lines", F.lit(0)).cast("bigint").alias("lost_lines"),
    )
