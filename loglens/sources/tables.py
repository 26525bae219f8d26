"""Reading the stored tables of a log warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. Each reader applies the table's schema, so types do not
depend on what the writer of the files chose, and Spark prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas

_SCHEMAS = {
    "access_raw": schemas.RAW_LOG,
    "tsv_access": schemas.TSV_LOG,
    "clean_access": schemas.CLEAN_LOG,
    "ip_ranges": schemas.IP_RANGES,
    "pub_video_visits": schemas.VIDEO_VISITS,
    "pub_video_traffic": schemas.VIDEO_TRAFFIC,
    "pub_city_top": schemas.CITY_TOP,
    "client_flags": schemas.CLIENT_FLAGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared column types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access-log lines."""
    return read_table(spark, data_dir, "access_raw")


def tsv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted log lines."""
    return read_table(spark, data_dir, "tsv_access")


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clean_access")


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def client_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_flags")


def published_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The currently published report tables, keyed by report name."""
    return {
        "visits": read_table(spark, data_dir, "pub_video_visits"),
        "traffic": read_table(spark, data_dir, "pub_video_traffic"),
        "city": read_table(spark, data_dir, "pub_city_top"),
    }
