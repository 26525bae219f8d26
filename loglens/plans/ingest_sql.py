"""Reference SQL for the raw- and formatted-log jobs, written for DuckDB over
the stored tables registered as views under their table names.

The cleaning rules are restated here from scratch in DuckDB's own string
and time functions, so a test comparing a job with its constant checks the
Spark expressions against an independent reading of the same rules.
"""

# Raw lines with their tokens (1-based lists) and parsed fields.
_RAW_PARSED = r"""
SELECT source_file, line_no, line, received_at, t,
       len(t) >= 12 AS long_enough,
       (coalesce(t[12], '') LIKE '%video%' OR coalesce(t[12], '') LIKE '%article%') AS content,
       replace(t[12], '"', '') AS url, t[10] AS traffic_text, t[1] AS ip,
       epoch(try_strptime(regexp_extract(t[4] || ' ' || t[5], '^[^\[]*\[(.*)\][^\]]*$', 1),
                          '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS log_seconds
FROM (SELECT *, string_split(coalesce(line, ''), ' ') AS t FROM access_raw) r
"""

_URL_PARTS = """
CASE WHEN instr(url, 'http://www.example.com/') > 0
     THEN string_split(rtrim(substr(url, instr(url, 'http://www.example.com/') + 23), '/'), '/') END
"""

_RAW_ASSESSED = f"""
SELECT *,
       CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '' END AS cms_type,
       CASE WHEN len(segs) >= 2 THEN
            CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END
            ELSE 0 END AS cms_id,
       CASE WHEN regexp_full_match(traffic_text, '[+-]?[0-9]+') THEN TRY_CAST(traffic_text AS BIGINT) END AS traffic,
       strftime(make_timestamp((coalesce(log_seconds, 0) + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS time
FROM (SELECT *, {_URL_PARTS} AS segs FROM ({_RAW_PARSED}) p) q
"""

RAW_STATUS_SQL = f"""
SELECT *, replace(split_part(time, ' ', 1), '-', '') AS day,
       CASE WHEN NOT long_enough THEN 'short_line'
            WHEN NOT content THEN 'dropped'
            WHEN traffic IS NULL THEN 'bad_traffic'
            WHEN cms_id IS NULL THEN 'bad_cms_id'
            ELSE 'clean' END AS status
FROM ({_RAW_ASSESSED}) a
"""

_IP_NUM = """
CASE WHEN regexp_full_match({ip}, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
      AND TRY_CAST(split_part({ip}, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part({ip}, '.', 2) AS BIGINT) <= 255
      AND TRY_CAST(split_part({ip}, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part({ip}, '.', 4) AS BIGINT) <= 255
     THEN TRY_CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
        + TRY_CAST(split_part({ip}, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part({ip}, '.', 4) AS BIGINT) END
"""

RAW_CLEAN_ROWS_SQL = f"""
SELECT s.url, s.cms_type, s.cms_id, s.traffic, s.ip, coalesce(r.city, 'unknown') AS city, s.time, s.day,
       s.source_file, s.line_no, s.received_at
FROM (SELECT *, {_IP_NUM.format(ip='ip')} AS ip_num FROM ({RAW_STATUS_SQL}) x WHERE status = 'clean') s
LEFT JOIN ip_ranges r ON s.ip_num BETWEEN r.ip_start AND r.ip_end
"""

RAW_TO_CLEAN_LOG_SQL = f"SELECT url, cms_type, cms_id, traffic, ip, city, time, day FROM ({RAW_CLEAN_ROWS_SQL}) c"

CITY_TOP3_FROM_RAW_SQL = f"""
SELECT day, city, cms_id, times, times_rank FROM (
  SELECT day, city, cms_id, count(*)::BIGINT AS times,
         row_number() OVER (PARTITION BY day, city ORDER BY count(*) DESC, cms_id)::INTEGER AS times_rank
  FROM ({RAW_CLEAN_ROWS_SQL}) c WHERE cms_type = 'video' AND day = '20240315' GROUP BY day, city, cms_id) t
WHERE times_rank <= 3
"""

QUARANTINE_REJECTED_LINES_SQL = f"""
SELECT source_file, line_no, line, status AS reason FROM ({RAW_STATUS_SQL}) s
WHERE status IN ('short_line', 'bad_traffic', 'bad_cms_id')
"""

FILTER_CONTENT_HITS_SQL = f"SELECT source_file, line_no, line FROM ({_RAW_PARSED}) p WHERE long_enough AND content"

EXTRACT_LOG_FIELDS_SQL = f"""
SELECT source_file, line_no, t[4] || ' ' || t[5] AS raw_time, url, traffic_text AS traffic, ip
FROM ({_RAW_PARSED}) p WHERE long_enough AND content
"""

NORMALIZE_LOG_TIME_SQL = f"""
SELECT source_file, line_no,
       strftime(make_timestamp((coalesce(log_seconds, 0) + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS time
FROM ({_RAW_PARSED}) p WHERE long_enough
"""

FORMAT_RAW_LOG_SQL = f"""
SELECT time, url, traffic_text AS traffic, ip FROM ({RAW_STATUS_SQL}) s WHERE status NOT IN ('short_line', 'dropped')
"""

CLASSIFY_CONTENT_URL_SQL = f"""
SELECT url,
       CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '' END AS cms_type,
       CASE WHEN len(segs) >= 2 THEN
            CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END
            ELSE 0 END AS cms_id,
       CASE WHEN len(segs) >= 2 THEN
            coalesce(regexp_full_match(segs[2], '[+-]?[0-9]+') AND TRY_CAST(segs[2] AS BIGINT) IS NOT NULL, false)
            ELSE true END AS valid
FROM (SELECT url, {_URL_PARTS} AS segs FROM (SELECT DISTINCT url FROM ({_RAW_PARSED}) p WHERE long_enough) u) v
"""

ENRICH_IP_CITY_SQL = f"""
SELECT i.ip, i.ip_num, coalesce(r.city, 'unknown') AS city
FROM (SELECT ip, {_IP_NUM.format(ip='ip')} AS ip_num
      FROM (SELECT DISTINCT string_split(line, ' ')[1] AS ip FROM access_raw WHERE line <> '') d) i
LEFT JOIN ip_ranges r ON i.ip_num BETWEEN r.ip_start AND r.ip_end
"""

SOURCE_FILE_QUALITY_SQL = f"""
SELECT source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE status = 'short_line')::BIGINT AS short_line,
       count(*) FILTER (WHERE status = 'bad_traffic')::BIGINT AS bad_traffic,
       count(*) FILTER (WHERE status = 'bad_cms_id')::BIGINT AS bad_cms_id,
       count(*) FILTER (WHERE status = 'dropped')::BIGINT AS dropped,
       count(*) FILTER (WHERE status = 'clean')::BIGINT AS clean_rows,
       count(*) FILTER (WHERE status = 'clean' AND time = '1970-01-01 08:00:00')::BIGINT AS bad_time
FROM ({RAW_STATUS_SQL}) s GROUP BY source_file
"""

MOBILE_HIT_SHARE_SQL = f"""
SELECT day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE starts_with(url, 'http://m.example.com/'))::BIGINT AS mobile_lines,
       count(*) FILTER (WHERE starts_with(url, 'http://m.example.com/')) / count(*) AS share
FROM ({RAW_STATUS_SQL}) s WHERE status NOT IN ('short_line', 'dropped') GROUP BY day
"""

LATE_ARRIVAL_LAG_SQL = f"""
SELECT day, count(*)::BIGINT AS lines, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_lines,
       max(lag)::BIGINT AS max_lag
FROM (SELECT replace(split_part(strftime(make_timestamp((log_seconds + 28800) * 1000000), '%Y-%m-%d %H:%M:%S'),
                                ' ', 1), '-', '') AS day,
             floor(epoch_us(received_at) / 1000000)::BIGINT - log_seconds AS lag
      FROM ({_RAW_PARSED}) p WHERE long_enough AND log_seconds IS NOT NULL) l
GROUP BY day
"""

LATE_DAYS_TO_RERUN_SQL = f"""
SELECT day, count(*)::BIGINT AS late_hits, sum(traffic)::BIGINT AS late_traffic
FROM ({RAW_CLEAN_ROWS_SQL}) c
WHERE cms_type = 'video' AND received_at > TIMESTAMPTZ '2024-03-18 00:00:00+08:00'
GROUP BY day
"""

REDELIVERED_ROWS_SQL = """
SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT line_no)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT line_no))::BIGINT AS extra_copies
FROM access_raw GROUP BY source_file HAVING count(*) > count(DISTINCT line_no)
"""

REPEATED_LINE_TEXTS_SQL = """
SELECT line, count(*)::BIGINT AS lines, count(DISTINCT source_file)::BIGINT AS files
FROM (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line FROM access_raw) d
WHERE line <> '' GROUP BY line HAVING count(*) > 1
"""

_TSV_STATUS = f"""
SELECT *,
       CASE WHEN len(f) < 4 OR coalesce(f[1], '') = '' OR coalesce(f[2], '') = '' OR coalesce(f[3], '') = ''
                 OR coalesce(f[4], '') = '' THEN 'missing_field'
            WHEN traffic IS NULL THEN 'bad_traffic'
            WHEN cms_id IS NULL THEN 'bad_cms_id'
            ELSE 'clean' END AS status
FROM (SELECT *,
             CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '' END AS cms_type,
             CASE WHEN len(segs) >= 2 THEN
                  CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END
                  ELSE 0 END AS cms_id,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS traffic
      FROM (SELECT *, {_URL_PARTS.replace('url', 'f[2]')} AS segs
            FROM (SELECT *, string_split(coalesce(line, ''), chr(9)) AS f FROM tsv_access) a) b) c
"""

TSV_REJECT_REASONS_SQL = f"""
SELECT source_file, status AS reason, count(*)::BIGINT AS lines FROM ({_TSV_STATUS}) s
WHERE status <> 'clean' GROUP BY source_file, status
"""

CLEAN_FORMATTED_LOG_SQL = f"""
SELECT s.f[2] AS url, s.cms_type, s.cms_id, s.traffic, s.f[4] AS ip, coalesce(r.city, 'unknown') AS city,
       s.f[1] AS time, replace(split_part(s.f[1], ' ', 1), '-', '') AS day
FROM (SELECT *, {_IP_NUM.format(ip='f[4]')} AS ip_num FROM ({_TSV_STATUS}) x WHERE status = 'clean') s
LEFT JOIN ip_ranges r ON s.ip_num BETWEEN r.ip_start AND r.ip_end
"""

COMBINED_DAILY_VIDEO_VISITS_SQL = f"""
SELECT day, cms_id, count(*)::BIGINT AS times, count(*) FILTER (WHERE src = 'raw')::BIGINT AS raw_times,
       count(*) FILTER (WHERE src = 'tsv')::BIGINT AS tsv_times
FROM (SELECT day, cms_id, 'raw' AS src FROM ({RAW_TO_CLEAN_LOG_SQL}) a WHERE cms_type = 'video'
      UNION ALL
      SELECT day, cms_id, 'tsv' FROM ({CLEAN_FORMATTED_LOG_SQL}) b WHERE cms_type = 'video') u
GROUP BY day, cms_id
"""

RESUME_RAW_INGEST_SQL = RAW_TO_CLEAN_LOG_SQL

TWO_STEP_CLEAN_LOG_SQL = f"""
SELECT * FROM ({RAW_TO_CLEAN_LOG_SQL}) c WHERE url <> '' AND ip <> '' AND time <> ''
"""

MERGE_LIVE_INTO_CLEAN_LOG_SQL = f"""
WITH live AS ({RAW_TO_CLEAN_LOG_SQL})
SELECT url, cms_type, cms_id, traffic, ip, city, time, day FROM clean_access
WHERE day NOT IN (SELECT DISTINCT day FROM live)
UNION ALL
SELECT * FROM live
"""

CLEAN_BY_TIME_BUCKET_SQL = """
SELECT *, CASE WHEN length(time) >= 16 AND TRY_CAST(substr(time, 15, 2) AS INT) IS NOT NULL
               THEN substr(time, 12, 2) || lpad(CAST((TRY_CAST(substr(time, 15, 2) AS INT) // 5) * 5 AS VARCHAR), 2, '0')
          END AS bucket
FROM clean_access
"""


def _published_after(new_hits: str, replaced_days: str) -> str:
    """Published tables after replacing ``replaced_days`` with reports
    computed from ``new_hits`` (video rows with day, city, cms_id, traffic)."""
    return f"""
WITH h AS ({new_hits}), d AS ({replaced_days})
SELECT 'visits' AS report, day, NULL::VARCHAR AS city, cms_id, times, NULL::INTEGER AS times_rank,
       NULL::BIGINT AS traffics FROM (SELECT DISTINCT * FROM pub_video_visits) p WHERE day NOT IN (SELECT day FROM d)
UNION ALL
SELECT 'traffic', day, NULL, cms_id, NULL, NULL, traffics FROM (SELECT DISTINCT * FROM pub_video_traffic) p
WHERE day NOT IN (SELECT day FROM d)
UNION ALL
SELECT 'city', day, city, cms_id, times, times_rank, NULL FROM (SELECT DISTINCT * FROM pub_city_top) p
WHERE day NOT IN (SELECT day FROM d)
UNION ALL
SELECT 'visits', day, NULL, cms_id, count(*)::BIGINT, NULL, NULL FROM h GROUP BY day, cms_id
UNION ALL
SELECT 'traffic', day, NULL, cms_id, NULL, NULL, sum(traffic)::BIGINT FROM h GROUP BY day, cms_id
UNION ALL
SELECT 'city', day, city, cms_id, times, times_rank, NULL FROM (
  SELECT day, city, cms_id, count(*)::BIGINT AS times,
         row_number() OVER (PARTITION BY day, city ORDER BY count(*) DESC, cms_id)::INTEGER AS times_rank
  FROM h GROUP BY day, city, cms_id) t WHERE times_rank <= 3
"""


PUBLISH_DAY_REPORTS_SQL = _published_after(
    "SELECT day, coalesce(city, 'unknown') AS city, cms_id, traffic FROM clean_access "
    "WHERE cms_type = 'video' AND day = '20240227'",
    "SELECT '20240227' AS day",
)

PUBLISH_LIVE_DAYS_FROM_RAW_SQL = _published_after(
    f"SELECT day, city, cms_id, traffic FROM ({RAW_TO_CLEAN_LOG_SQL}) c WHERE cms_type = 'video'",
    f"SELECT DISTINCT day FROM ({RAW_TO_CLEAN_LOG_SQL}) c",
)

REPUBLISH_LATE_DAYS_SQL = _published_after(
    f"""SELECT day, city, cms_id, traffic FROM ({RAW_TO_CLEAN_LOG_SQL}) c WHERE cms_type = 'video'
        AND day IN (SELECT day FROM ({LATE_DAYS_TO_RERUN_SQL}) l)""",
    f"SELECT day FROM ({LATE_DAYS_TO_RERUN_SQL}) l",
)

FAILED_VIDEO_REQUESTS_SQL = f"""
SELECT day, cms_id, count(*)::BIGINT AS hits,
       count(*) FILTER (regexp_full_match(t[9], '4[0-9][0-9]'))::BIGINT AS client_errors,
       count(*) FILTER (regexp_full_match(t[9], '5[0-9][0-9]'))::BIGINT AS server_errors,
       count(*) FILTER (regexp_full_match(t[9], '[45][0-9][0-9]')) / count(*) AS share
FROM ({RAW_STATUS_SQL}) s WHERE status = 'clean' AND cms_type = 'video' GROUP BY day, cms_id
"""

BILLABLE_BANDWIDTH_SQL = f"""
WITH lines AS (
  SELECT DISTINCT source_file, line_no, log_seconds + 28800 AS s,
         coalesce(CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END, 0) AS bytes
  FROM ({_RAW_PARSED}) p
  WHERE len(t) >= 10 AND log_seconds IS NOT NULL AND regexp_full_match(source_file, 'logs/[^/]+/access\\.log\\.[0-9]{{10}}')),
busy AS (
  SELECT split_part(source_file, '/', 2) AS server, s // 300 AS slot, strftime(make_timestamp(any_value(s) * 1000000), '%Y%m') AS month,
         day(last_day(make_timestamp(any_value(s) * 1000000)::DATE)) * 288 AS n, sum(bytes) AS bytes
  FROM lines GROUP BY ALL),
billed AS (
  SELECT server, month, sum(bytes)::BIGINT AS total_bytes,
         coalesce(list_sort(list(bytes), 'DESC')[any_value(n) // 20 + 1], 0)::BIGINT AS billed_bytes FROM busy GROUP BY server, month)
SELECT *, billed_bytes * 8 / 300 / 1000000 AS mbit_per_second FROM billed
"""

STREAM_CLIENT_SESSIONS_SQL = f"""
WITH visits AS (
  SELECT DISTINCT ip, log_seconds AS s, time, cms_type, cms_id FROM ({RAW_STATUS_SQL}) x
  WHERE status = 'clean' AND epoch_us(received_at) - log_seconds * 1000000 BETWEEN 0 AND 3600000000),
cut AS (
  SELECT *, s - lag(s) OVER w > 1800 AS new FROM visits WINDOW w AS (PARTITION BY ip ORDER BY s, cms_type, cms_id)),
numbered AS (
  SELECT *, sum(coalesce(new, true)::INTEGER) OVER (PARTITION BY ip ORDER BY s, cms_type, cms_id) AS session FROM cut)
SELECT ip, min(time) AS session_start, max(time) AS session_end,
       arg_min(cms_type, (s, cms_type, cms_id)) AS entry_type, arg_min(cms_id, (s, cms_type, cms_id)) AS entry_id,
       arg_max(cms_type, (s, cms_type, cms_id)) AS exit_type, arg_max(cms_id, (s, cms_type, cms_id)) AS exit_id,
       count(DISTINCT (cms_type, cms_id))::BIGINT AS contents
FROM numbered GROUP BY ip, session
HAVING max(s) * 1000000 + 5400000000 < (SELECT epoch_us(max(received_at)) FROM access_raw)
"""
