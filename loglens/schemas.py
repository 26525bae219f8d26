"""Schemas of the datasets the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw access-log lines as collected from the web servers.
RAW_LOG = _struct(
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("received_at", TimestampType()),
)

# Lines already formatted as time<TAB>url<TAB>traffic<TAB>ip by older servers.
TSV_LOG = _struct(
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Four-field formatted log; traffic stays text until cleaning checks it.
FORMATTED_LOG = _struct(
    ("time", StringType()),
    ("url", StringType()),
    ("traffic", StringType()),
    ("ip", StringType()),
)

# The typed clean log, partitioned by ``day`` on disk.
CLEAN_LOG = _struct(
    ("url", StringType()),
    ("cms_type", StringType()),
    ("cms_id", LongType()),
    ("traffic", LongType()),
    ("ip", StringType()),
    ("city", StringType()),
    ("time", StringType()),
    ("day", StringType()),
)
CLEAN_COLUMNS = [f.name for f in CLEAN_LOG.fields]

# Address ranges (inclusive, unsigned 32-bit bounds) mapped to a city.
IP_RANGES = _struct(
    ("ip_start", LongType()),
    ("ip_end", LongType()),
    ("city", StringType()),
)

# Rejected input lines with the first reason that applies.
QUARANTINE = _struct(
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
)

# The three published reports.
VIDEO_VISITS = _struct(("day", StringType()), ("cms_id", LongType()), ("times", LongType()))
VIDEO_TRAFFIC = _struct(("day", StringType()), ("cms_id", LongType()), ("traffics", LongType()))
CITY_TOP = _struct(
    ("day", StringType()),
    ("city", StringType()),
    ("cms_id", LongType()),
    ("times", LongType()),
    ("times_rank", IntegerType()),
)

# The three reports stacked into one frame, labelled by ``report``.
STACKED_REPORTS = _struct(
    ("report", StringType()),
    ("day", StringType()),
    ("city", StringType()),
    ("cms_id", LongType()),
    ("times", LongType()),
    ("times_rank", IntegerType()),
    ("traffics", LongType()),
)
STACKED_COLUMNS = [f.name for f in STACKED_REPORTS.fields]

# Hand-labelled clients.
CLIENT_FLAGS = _struct(("ip", StringType()), ("is_crawler", IntegerType()))

BOOLEAN = BooleanType()
