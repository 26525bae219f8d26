"""Clients' visits to the site, reported live as soon as they are over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import parsing as P
from loglens.operators import cleaning as C

SESSIONS = ("ip string, session_start string, session_end string, entry_type string, entry_id bigint, "
            "exit_type string, exit_id bigint, contents bigint")


def client_sessions(raw_stream: DataFrame, gap_seconds: int = 1800, lateness_seconds: int = 3600, site_prefix: str = P.DEFAULT_SITE_PREFIX, tz: str = P.DEFAULT_TZ) -> DataFrame:
    """A row for each session of a client address, as in :data:`SESSIONS`, once no
    further row can belong to it.

    More than ``gap_seconds`` of silence end a session. Accepted rows count, whatever
    their content, if they arrive up to ``lateness_seconds`` after they were logged.
    Repeated rows change nothing. Only sessions still open are kept in memory.

    The time that has passed shows in when rows arrive, not in when they were logged.
    So each row also tells the time at which it came; these marks move the watermark
    and take no part in the sessions.
    """
    rows = C.assess_raw_lines(C.with_log_seconds(raw_stream), site_prefix, tz).withColumn("logged", F.timestamp_seconds("log_seconds"))
    lag = F.unix_micros("received_at") - F.unix_micros("logged")
    counts = (F.col("status") == C.CLEAN) & lag.between(0, lateness_seconds * 1_000_000)
    visit = F.struct(F.col("logged").alias("at"), "logged", "ip", "cms_type", "cms_id")
    mark = F.struct(F.col("received_at").alias("at"), F.lit(None).cast("timestamp").alias("logged"), F.lit(None).cast("string").alias("ip"),
                    F.lit(None).cast("string").alias("cms_type"), F.lit(None).cast("bigint").alias("cms_id"))
    told = rows.select(F.inline(F.when(counts, F.array(visit, mark)).otherwise(F.array(mark))))
    # This comparison also reads the watermark's column, so Spark can't drop the marks before they have moved it.
    visits = told.withWatermark("at", f"{lateness_seconds} seconds").where(F.col("logged").eqNullSafe(F.col("at")))
    step = F.struct("at", "cms_type", "cms_id")
    # A session is open until a moment after the gap, since a row exactly that late still belongs to it.
    found = visits.groupBy("ip", F.session_window("at", f"{gap_seconds} seconds 1 millisecond")).agg(
        F.min(step).alias("first"), F.max(step).alias("last"), F.size(F.collect_set(F.struct("cms_type", "cms_id"))).cast("bigint").alias("contents"))
    shown = {name: P.render_local_time(F.unix_seconds(f"{end}.at"), tz).alias(name) for name, end in (("session_start", "first"), ("session_end", "last"))}
    return found.select("ip", *shown.values(), F.col("first.cms_type").alias("entry_type"), F.col("first.cms_id").alias("entry_id"),
                        F.col("last.cms_type").alias("exit_type"), F.col("last.cms_id").alias("exit_id"), "contents")


def stream_client_sessions(raw_stream: DataFrame, out_path: str, checkpoint: str, **options) -> StreamingQuery:
    """Write each session once, after it has ended, as Parquet files in ``out_path``;
    ``options`` as in :func:`client_sessions`."""
    sessions = client_sessions(raw_stream, **options)
    return (sessions.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
