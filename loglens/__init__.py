"""loglens: Spark-native analytics for web access logs.

Raw server lines become a typed, day-partitioned clean log (with rejected
lines set aside and every client located through an address-range table);
from it come the daily video reports - most visited videos, top videos per
city, videos by traffic - published to a SQL database day by day, plus
monitoring, trend and behaviour reports and streaming versions of the
ingest.
"""
