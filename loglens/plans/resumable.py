"""Ingesting raw lines in arrival order, in batches that can stop and resume.

Batches are the hours of ``received_at`` (UTC), begun in order of arrival, several at
once. Each batch is cleaned and written by one job into its own sub-partitions
``outcome=<clean|rejected>/day=<d>/ingest_batch=<yyyyMMddHH>`` with dynamic
partition overwrite, so rerunning a batch replaces exactly its own files:
a crash between writing a batch and recording it can never duplicate rows.
After a batch is written, a marker file records it; a restarted run skips
recorded batches. Readers of the clean log select its eight columns, so the
extra partition level is invisible to them.

Because the raw table is stored in arrival order, each batch's filter on
``received_at`` is pushed into the Parquet scan and skips row groups of
other hours.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import parsing as P
from loglens.operators import cleaning as C
from loglens.operators.geo import assert_disjoint_ranges, enrich_ip_city, fits_broadcast
from loglens.sources import files
from loglens.workspace import checkpoint_root


@dataclass
class IngestProgress:
    """Batches recorded as done, batches this run wrote, batches left."""

    done: list[str]
    ran: list[str]
    pending: list[str]


def _hour_start(ts_col: str = "received_at") -> F.Column:
    """Epoch seconds of the start of a timestamp's UTC hour."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(3_600_000_000)).cast("bigint") * 3600


def _batch_name(hour_start: int) -> str:
    return time.strftime("%Y%m%d%H", time.gmtime(hour_start))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _recorded_batches(spark: SparkSession, progress: str) -> set[str]:
    fs, p = _fs(spark, progress)
    if not fs.exists(p):
        return set()
    return {s.getPath().getName() for s in fs.listStatus(p)}


def _record_batch(spark: SparkSession, progress: str, batch: str) -> None:
    fs, p = _fs(spark, f"{progress}/{batch}")
    fs.create(p, True).close()


def resumable_raw_ingest(
    spark: SparkSession,
    raw: DataFrame,
    ranges: DataFrame,
    out: str,
    site_prefix: str = P.DEFAULT_SITE_PREFIX,
    tz: str = P.DEFAULT_TZ,
    max_batches: int | None = None,
    stop_after_fraction: float | None = None,
    at_once: int = 8,
) -> IngestProgress:
    """Clean raw lines hour by hour into ``out/rows``, recording each hour in
    ``out/progress`` once it is written.

    ``max_batches`` (or ``stop_after_fraction`` of the pending batches) stops the
    run after that many batches, as an interrupted run would; calling again with
    the same ``out`` takes up the batches that aren't recorded. ``at_once`` batches
    run side by side, since one hour alone leaves most of a cluster idle; if one
    fails, those under way end, no new one begins, and the error is raised.
    """
    assert_disjoint_ranges(ranges)
    checkpoint_root(spark)
    ranges = ranges.checkpoint()
    use_broadcast = fits_broadcast(ranges)
    progress = f"{out}/progress"
    done = _recorded_batches(spark, progress)
    hours = sorted(r.h for r in raw.select(_hour_start().alias("h")).distinct().collect() if r.h is not None)
    pending_hours = [h for h in hours if _batch_name(h) not in done]
    limit = len(pending_hours)
    if stop_after_fraction is not None:
        limit = int(limit * stop_after_fraction)
    if max_batches is not None:
        limit = min(limit, max_batches)
    todo = pending_hours[:limit]

    def ingest(hour: int) -> str:
        name = _batch_name(hour)
        arrived = (F.col("received_at") >= F.timestamp_seconds(F.lit(hour))) & (
            F.col("received_at") < F.timestamp_seconds(F.lit(hour + 3600))
        )
        rows = C.assess_raw_lines(raw.where(arrived), site_prefix, tz).where(F.col("status") != C.DROPPED)
        clean = F.col("status") == C.CLEAN
        (
            enrich_ip_city(rows, ranges, broadcast=use_broadcast)
            .select(
                *(F.when(clean, F.col(c)).alias(c) for c in schemas.CLEAN_COLUMNS),
                *(F.when(~clean, F.col(c)).alias(c) for c in ("source_file", "line_no", "line")),
                F.when(~clean, F.col("status")).alias("reason"),
                F.when(clean, F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
                F.lit(name).alias("ingest_batch"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("outcome", "day", "ingest_batch")
            .parquet(f"{out}/rows")
        )
        _record_batch(spark, progress, name)
        return name

    with ThreadPoolExecutor(at_once) as pool:
        under_way = [pool.submit(inheritable_thread_target(spark)(ingest), hour) for hour in todo]
        try:
            ran = [f.result() for f in under_way]
        finally:
            for f in under_way:
                f.cancel()
    pending = [_batch_name(h) for h in pending_hours]
    return IngestProgress(done=sorted(done | set(ran)), ran=ran, pending=pending[limit:])


def ingested_clean_log(spark: SparkSession, out: str) -> DataFrame:
    """The clean log written so far."""
    return files.scan_clean_log(spark, f"{out}/rows/outcome=clean")
