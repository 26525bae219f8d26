"""Turning raw and formatted access-log lines into clean-log rows.

Each step is a pure ``DataFrame -> DataFrame`` function built from native
expressions; a whole cleaning run is one narrow stage per input split (plus
the broadcast address lookup), with no shuffle.

Every input row ends in exactly one ``status``:

* ``clean``: accepted into the clean log;
* ``dropped``: a raw line whose referrer names no content (not an error);
* a reject reason, checked in this order: ``short_line`` (raw lines with
  under 12 tokens), ``missing_field`` (formatted lines with under four
  fields or an empty one), ``bad_traffic``, ``bad_cms_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import parsing as P
from loglens.operators.geo import enrich_ip_city

CLEAN = "clean"
DROPPED = "dropped"
RAW_REASONS = (P.SHORT_LINE, P.BAD_TRAFFIC, P.BAD_CMS_ID)
TSV_REASONS = (P.MISSING_FIELD, P.BAD_TRAFFIC, P.BAD_CMS_ID)


def _raw_tokens(line: Column | str = "line") -> Column:
    """The tokens that fields are read from; what follows them stays in one piece."""
    return P.split_tokens(line, " ", P.RAW_MIN_TOKENS + 1)


def is_long_enough(line: Column | str = "line") -> Column:
    """A raw line with at least 12 space-separated tokens."""
    return F.size(_raw_tokens(line)) >= P.RAW_MIN_TOKENS


def filter_content_hits(raw: DataFrame, keywords=P.CONTENT_KEYWORDS) -> DataFrame:
    """Keep raw lines with at least 12 tokens whose referrer token contains a
    content keyword (case-sensitive substring, so ``/u/7/articles`` passes
    and ``/VIDEO/5`` does not). Columns are unchanged."""
    toks = _raw_tokens("line")
    keep = (F.size(toks) >= P.RAW_MIN_TOKENS) & P.contains_any(P.token(toks, P.RAW_URL_TOKEN), keywords)
    return raw.where(keep)


def extract_log_fields(raw: DataFrame) -> DataFrame:
    """Add the text fields of a raw line: ``raw_time`` (tokens 3 and 4 joined
    by a space), ``url`` (token 11 without double quotes), ``traffic``
    (token 9) and ``ip`` (token 0). Nothing is trimmed or re-cased."""
    toks = _raw_tokens("line")
    t3, t4 = P.RAW_TIME_TOKENS
    return raw.withColumns(
        {
            "raw_time": F.concat_ws(" ", P.token(toks, t3), P.token(toks, t4)),
            "url": P.strip_quotes(P.token(toks, P.RAW_URL_TOKEN)),
            "traffic": P.token(toks, P.RAW_BYTES_TOKEN),
            "ip": P.token(toks, P.RAW_IP_TOKEN),
        }
    )


def normalize_log_time(df: DataFrame, tz: str = P.DEFAULT_TZ, source: str = "raw_time") -> DataFrame:
    """Add ``time``: the bracketed access time rendered in ``tz`` as
    ``yyyy-MM-dd HH:mm:ss``, or the epoch when unreadable or impossible."""
    return df.withColumn("time", P.normalize_log_time(F.col(source), tz))


def derive_day(df: DataFrame) -> DataFrame:
    """Add ``day`` (``yyyyMMdd``) from ``time``."""
    return df.withColumn("day", P.day_of(F.col("time")))


def classify_content_url(df: DataFrame, site_prefix: str = P.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Add ``cms_type``, ``cms_id`` and ``url_valid`` from ``url``."""
    cms_type, cms_id, valid = P.classify_url(F.col("url"), site_prefix)
    return df.withColumns({"cms_type": cms_type, "cms_id": cms_id, "url_valid": valid})


def fence(df: DataFrame, keep: list[str], computed: list[str]) -> DataFrame:
    """Select ``keep`` and ``computed`` so that later filters on the
    computed columns are applied to their values, not to copies of the
    expressions.

    The optimizer pushes a filter below a projection by substituting the
    projected expressions into it, which would parse every line once in the
    filter and again in the projection. Columns produced by a generator
    are not substituted, so the parsed fields are passed through an inline
    of a one-element array: the parse runs once per row, and the filter
    stays directly above it.
    """
    packed = F.inline(F.array(F.struct(*[F.col(c) for c in computed])))
    return df.select(*keep, packed)


def with_log_seconds(raw: DataFrame) -> DataFrame:
    """Add ``log_seconds``: the epoch second at which each raw line was logged,
    or null when its time is unreadable. Filters on it don't parse the line again."""
    tokens = _raw_tokens("line")
    t3, t4 = P.RAW_TIME_TOKENS
    logged = P.log_instant_seconds(F.concat_ws(" ", P.token(tokens, t3), P.token(tokens, t4)))
    return fence(raw.withColumn("log_seconds", logged), raw.columns, ["log_seconds"])


def assess_raw_lines(
    raw: DataFrame,
    site_prefix: str = P.DEFAULT_SITE_PREFIX,
    tz: str = P.DEFAULT_TZ,
    keywords=P.CONTENT_KEYWORDS,
) -> DataFrame:
    """Parse every raw line and give it a ``status``.

    Keeps the input columns and adds ``url, traffic_text, ip, time,
    cms_type, cms_id, traffic, status, day``. Only the status of a row
    decides whether its parsed fields are meaningful. The line is split
    once; each later step reads the previous step's columns, so no
    expression is evaluated twice per row.
    """
    t3, t4 = P.RAW_TIME_TOKENS
    tok = F.col("_tok")
    staged = raw.withColumn("_tok", _raw_tokens("line")).withColumns(
        {
            "_ntok": F.size(tok),
            "_ref": P.token(tok, P.RAW_URL_TOKEN),
            "url": P.strip_quotes(P.token(tok, P.RAW_URL_TOKEN)),
            "traffic_text": P.token(tok, P.RAW_BYTES_TOKEN),
            "ip": P.token(tok, P.RAW_IP_TOKEN),
            "_raw_time": F.concat_ws(" ", P.token(tok, t3), P.token(tok, t4)),
        }
    )
    staged = P.with_url_classes(staged, "url", site_prefix).withColumns(
        {"time": P.normalize_log_time(F.col("_raw_time"), tz), "traffic": P.signed_long(F.col("traffic_text"))}
    )
    status = (
        F.when(F.col("_ntok") < P.RAW_MIN_TOKENS, F.lit(P.SHORT_LINE))
        .when(~P.contains_any(F.col("_ref"), keywords), F.lit(DROPPED))
        .when(F.col("traffic").isNull(), F.lit(P.BAD_TRAFFIC))
        .when(~F.col("url_valid"), F.lit(P.BAD_CMS_ID))
        .otherwise(F.lit(CLEAN))
    )
    out = staged.withColumns({"status": status, "day": P.day_of(F.col("time"))})
    parsed = ["url", "traffic_text", "ip", "time", "cms_type", "cms_id", "traffic", "status", "day"]
    return fence(out, raw.columns, parsed)


def assess_formatted_lines(tsv: DataFrame, site_prefix: str = P.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Parse formatted (tab-separated) lines and give each a ``status``.

    Fields after the fourth are ignored; ``time`` is copied unchanged and
    ``day`` derived from it without validation.
    """
    f = F.col("_f")
    staged = tsv.withColumn("_f", P.split_tokens("line", "\t")).withColumns(
        {
            "_nf": F.size(f),
            "time": P.token(f, 0),
            "url": P.token(f, 1),
            "traffic_text": P.token(f, 2),
            "ip": P.token(f, 3),
        }
    )
    staged = P.with_url_classes(staged, "url", site_prefix).withColumn(
        "traffic", P.signed_long(F.col("traffic_text"))
    )
    missing = F.col("_nf") < 4
    for c in ("time", "url", "traffic_text", "ip"):
        missing = missing | F.coalesce(F.col(c) == "", F.lit(True))
    status = (
        F.when(missing, F.lit(P.MISSING_FIELD))
        .when(F.col("traffic").isNull(), F.lit(P.BAD_TRAFFIC))
        .when(~F.col("url_valid"), F.lit(P.BAD_CMS_ID))
        .otherwise(F.lit(CLEAN))
    )
    out = staged.withColumns({"status": status, "day": P.day_of(F.col("time"))})
    parsed = ["time", "url", "traffic_text", "ip", "cms_type", "cms_id", "traffic", "status", "day"]
    return fence(out, tsv.columns, parsed)


def assess_clean_rows(clean: DataFrame, site_prefix: str = P.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Judge clean-log rows anew from ``url``, ``traffic``, ``ip`` and ``time``.

    Adds ``status`` and replaces ``cms_type``, ``cms_id`` and ``day``; the stored
    ones are in ``old_cms_type``, ``old_cms_id``, ``old_city`` and ``old_day``.
    ``traffic`` is a number already and isn't checked.
    """
    derived = ("cms_type", "cms_id", "city", "day")
    kept = clean.select("url", "traffic", "ip", "time", *(F.col(c).alias(f"old_{c}") for c in derived))
    missing = F.lit(False)
    for c in ("time", "url", "ip"):
        missing = missing | (F.coalesce(c, F.lit("")) == "")
    status = F.when(missing, P.MISSING_FIELD).when(~F.col("url_valid"), P.BAD_CMS_ID).otherwise(CLEAN)
    staged = P.with_url_classes(kept, "url", site_prefix).withColumns({"status": status, "day": P.day_of(F.col("time"))})
    return fence(staged, kept.columns, ["cms_type", "cms_id", "status", "day"])


def accepted_rows(assessed: DataFrame, ranges: DataFrame, default_city: str = "unknown", **join_opts) -> DataFrame:
    """Accepted rows as clean-log rows, each located in exactly one city."""
    good = assessed.where(F.col("status") == CLEAN)
    return enrich_ip_city(good, ranges, default=default_city, **join_opts).select(*schemas.CLEAN_COLUMNS)


def rejected_rows(assessed: DataFrame) -> DataFrame:
    """Rejected rows with their source line and first failing reason."""
    reasons = list(dict.fromkeys(RAW_REASONS + TSV_REASONS))
    return assessed.where(F.col("status").isin(reasons)).select(
        "source_file", "line_no", "line", F.col("status").alias("reason")
    )


def split_rejected_rows(assessed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)``: accepted rows with their parsed fields, and the
    rejected rows with line and reason. Dropped rows are in neither."""
    return assessed.where(F.col("status") == CLEAN), rejected_rows(assessed)


def format_raw_lines(assessed: DataFrame) -> DataFrame:
    """The four-field formatted log of kept raw lines (traffic stays text).

    Lines rejected as short and lines dropped by the keyword filter are
    left out; later checks (traffic, id) belong to cleaning.
    """
    kept = assessed.where(~F.col("status").isin(P.SHORT_LINE, DROPPED))
    return kept.select("time", "url", F.col("traffic_text").alias("traffic"), "ip")
