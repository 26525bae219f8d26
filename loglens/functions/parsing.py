"""Column expressions that turn access-log text into typed values.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never leave the JVM.
None of them depends on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token positions inside a raw access-log line split on single spaces:
# client address, the two halves of the bracketed time, status, bytes sent, referrer.
RAW_IP_TOKEN = 0
RAW_TIME_TOKENS = (3, 4)
RAW_STATUS_TOKEN = 8
RAW_BYTES_TOKEN = 9
RAW_URL_TOKEN = 11
RAW_MIN_TOKENS = 12

# Keywords a referrer must contain (case-sensitive) to count as a content hit.
CONTENT_KEYWORDS = ("video", "article")

# Main-site prefix that content URLs start with.
DEFAULT_SITE_PREFIX = "http://www.example.com/"
# Mobile-site prefix; its hits stay out of the reports.
DEFAULT_MOBILE_PREFIX = "http://m.example.com/"

# Access-time layout inside the square brackets.
LOG_TIME_PATTERN = "d/MMM/yyyy:HH:mm:ss Z"

# Local zone the site reports in (UTC+8); any zone id or offset works.
DEFAULT_TZ = "+08:00"

# Reject reasons, in the order they are checked.
SHORT_LINE = "short_line"
MISSING_FIELD = "missing_field"
BAD_TRAFFIC = "bad_traffic"
BAD_CMS_ID = "bad_cms_id"

_SIGNED_DECIMAL = r"^[+-]?[0-9]+$"
_DOTTED_QUAD = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str, sep: str = " ", limit: int = -1) -> Column:
    """Split on one literal separator character, keeping empty tokens. With a
    ``limit`` there are at most so many, and the last one holds the rest of the line.

    A null line behaves like an empty one (a single empty token). Space
    and tab are passed as themselves, which the JVM splits without a
    regular-expression engine; other characters are escaped.
    """
    pattern = sep if sep in (" ", "\t") else "\\" + sep
    return F.split(F.coalesce(col_of(line), F.lit("")), pattern, limit)


def token(tokens: Column, i: int) -> Column:
    """The i-th (0-based) token, or null when the array is too short."""
    return F.get(tokens, i)


def signed_long(text: Column | str) -> Column:
    """Parse an optionally signed run of ASCII digits as a 64-bit integer.

    Blanks, spaces, decimals, unit suffixes and overflow all give null, unlike
    a plain cast, which would trim spaces.
    """
    t = col_of(text)
    return F.when(t.rlike(_SIGNED_DECIMAL), t.try_cast("bigint"))


def is_signed_long(text: Column | str) -> Column:
    """True when ``signed_long`` would give a value."""
    return F.coalesce(signed_long(text).isNotNull(), F.lit(False))


def contains_any(text: Column, keywords=CONTENT_KEYWORDS) -> Column:
    """Case-sensitive substring test against any of the keywords."""
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.coalesce(text.contains(k), F.lit(False))
    return cond


def strip_quotes(text: Column) -> Column:
    """Remove every double quote."""
    return F.replace(text, F.lit('"'), F.lit(""))


def bracketed(text: Column) -> Column:
    """Text between the first '[' and the last ']', or '' when absent."""
    # Most texts are one pair of brackets, for which no regular expression is needed.
    whole = text.startswith("[") & text.endswith("]")
    return F.when(whole, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(F.regexp_extract(text, r"(?s)\[(.*)\]", 1))


def log_instant_seconds(raw_time: Column) -> Column:
    """Epoch seconds of a bracketed access time such as
    ``[4/Mar/2024:00:00:24 +0800]``; null when unreadable or impossible.

    The pattern carries its own offset, so the session zone plays no part.
    """
    ts = F.try_to_timestamp(bracketed(raw_time), F.lit(LOG_TIME_PATTERN))
    return F.unix_seconds(ts)


def render_local_time(epoch_seconds: Column, tz: str = DEFAULT_TZ) -> Column:
    """Render an epoch-seconds value as ``yyyy-MM-dd HH:mm:ss`` wall time in
    ``tz``, independent of the session zone."""
    offset = re.fullmatch(r"([+-])(0\d|1[0-7]):([0-5]\d)", tz)
    if offset:
        # A fixed offset is added as seconds, which is faster than looking the zone up for each row.
        sign, hours, minutes = offset.groups()
        local = F.timestamp_add("SECOND", epoch_seconds + int(f"{sign}{int(hours) * 3600 + int(minutes) * 60}"), F.expr(_EPOCH_NTZ))
    else:
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_add("SECOND", epoch_seconds, F.expr(_EPOCH_NTZ)))
    # A zone-less timestamp cast to text is rendered as yyyy-MM-dd HH:mm:ss
    # without passing through the session zone (whole seconds only).
    return local.cast("string")


def normalize_log_time(raw_time: Column, tz: str = DEFAULT_TZ) -> Column:
    """Bracketed access time rendered in ``tz``; unreadable or impossible times
    fall back to the epoch (``1970-01-01 08:00:00`` in UTC+8)."""
    return render_local_time(F.coalesce(log_instant_seconds(raw_time), F.lit(0).cast("bigint")), tz)


def day_of(time_text: Column) -> Column:
    """``yyyyMMdd`` from ``yyyy-MM-dd HH:mm:ss`` text, without validation."""
    return F.replace(F.substring_index(time_text, " ", 1), F.lit("-"), F.lit(""))


def content_path(url: Column, site_prefix: str = DEFAULT_SITE_PREFIX) -> Column:
    """Text after the first occurrence of the site prefix with trailing
    slashes removed; null when the prefix is absent."""
    pos = F.instr(url, site_prefix)
    rest = url.substr(pos + F.lit(len(site_prefix)), F.lit(1 << 30))
    return F.when(pos > 0, F.regexp_replace(rest, "/+$", ""))


def classify_url(url: Column, site_prefix: str = DEFAULT_SITE_PREFIX) -> tuple[Column, Column, Column]:
    """Content type, content id and validity of a referrer URL.

    With the prefix and two or more path segments the type is the first
    segment and the id the second, which must be a signed 64-bit decimal
    (otherwise the id is null and the URL invalid). Fewer segments or no
    prefix give ('', 0), which is valid.

    This single-expression form suits small selects; frames with many rows
    should use :func:`with_url_classes`, which evaluates the path once.
    """
    path = content_path(url, site_prefix)
    segs = F.split(path, "/", -1)
    return _classes(path.isNotNull() & (F.size(segs) >= 2), F.get(segs, 0), F.get(segs, 1))


def _classes(has_two: Column, first: Column, second: Column) -> tuple[Column, Column, Column]:
    parsed = signed_long(second)
    cms_type = F.when(has_two, first).otherwise(F.lit(""))
    cms_id = F.when(has_two, parsed).otherwise(F.lit(0).cast("bigint"))
    valid = F.when(has_two, parsed.isNotNull()).otherwise(F.lit(True))
    return cms_type, cms_id, valid


def with_url_classes(df, url_col: str = "url", site_prefix: str = DEFAULT_SITE_PREFIX, prefix: str = ""):
    """Add ``cms_type``, ``cms_id`` and ``url_valid`` (see
    :func:`classify_url`) with the path split evaluated once per row.

    The path and its segments are separate projection steps, which the
    optimizer keeps apart because later steps use them several times.
    """
    segs, count = f"_{prefix}segs", f"_{prefix}nsegs"
    first, second = f"_{prefix}seg1", f"_{prefix}seg2"
    staged = (
        df.withColumn(segs, F.split(content_path(F.col(url_col), site_prefix), "/", -1))
        .withColumns({first: F.get(F.col(segs), 0), second: F.get(F.col(segs), 1), count: F.size(F.col(segs))})
        .withColumn(second, signed_long(F.col(second)))
    )
    has_two = F.coalesce(F.col(count) >= 2, F.lit(False))
    out = staged.withColumns(
        {
            prefix + "cms_type": F.when(has_two, F.col(first)).otherwise(F.lit("")),
            prefix + "cms_id": F.when(has_two, F.col(second)).otherwise(F.lit(0).cast("bigint")),
            prefix + "url_valid": F.when(has_two, F.col(second).isNotNull()).otherwise(F.lit(True)),
        }
    )
    return out.drop(segs, count, first, second)


def ip_to_number(ip: Column) -> Column:
    """Dotted IPv4 text as an unsigned 32-bit number in a BIGINT.

    Exactly four dot-separated decimals, each 0-255, else null (IPv6,
    malformed text, '-').
    """
    parts = F.split(ip, "\\.", -1)
    nums = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    ok = F.coalesce(ip.rlike(_DOTTED_QUAD), F.lit(False))
    for n in nums:
        ok = ok & F.coalesce(n <= 255, F.lit(False))
    num = (nums[0] * 16777216) + (nums[1] * 65536) + (nums[2] * 256) + nums[3]
    return F.when(ok, num)
