"""A copy of the clean log laid out for finding one client's lines.

Rows are dealt to folders by a hash of their client address and sorted by it, and the
files carry Bloom filters of the addresses. A lookup opens one folder of many, and
there reads only the row groups that can hold the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas

#: Folders; a copy keeps the number that it began with.
GROUPS = 256


def _group(ip: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(ip), F.lit(groups)).cast("int")


def append_client_log(clean: DataFrame, path: str, groups: int = GROUPS) -> None:
    """Add clean-log rows to the copy in ``path``, each once and unchanged. Folders with
    much data, as that of a busy proxy, are written by several tasks."""
    (
        clean.select(*schemas.CLEAN_COLUMNS, _group(F.col("ip"), groups).alias("client_group"))
        .hint("rebalance", "client_group")
        .sortWithinPartitions("client_group", "ip", "time")
        .write.mode("append")
        .option("parquet.bloom.filter.enabled#ip", "true")
        .partitionBy("client_group")
        .parquet(path)
    )


def client_lines(spark: SparkSession, path: str, ip: str, groups: int = GROUPS) -> DataFrame:
    """All rows of the copy whose client address is exactly ``ip``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CLEAN_LOG.fields)
    log = spark.read.schema(f"{schema}, client_group int").parquet(path)
    return log.where((F.col("client_group") == _group(F.lit(ip), groups)) & (F.col("ip") == ip)).select(*schemas.CLEAN_COLUMNS)
