"""Reference SQL for the clean-log reports, written for DuckDB over the
stored tables registered as views under their table names.

Each constant states what the report of the same name in
:mod:`loglens.plans.reporting` returns, independently of the Spark plan, and
the tests compare the two.
"""

VIDEO_HITS = "(SELECT * FROM clean_access WHERE cms_type = 'video')"

DAILY_VIDEO_VISITS_SQL = f"""
SELECT day, cms_id, count(*)::BIGINT AS times FROM {VIDEO_HITS} h GROUP BY day, cms_id
"""

DAILY_CITY_VIDEO_VISITS_SQL = f"""
SELECT day, coalesce(city, 'unknown') AS city, cms_id, count(*)::BIGINT AS times
FROM {VIDEO_HITS} h GROUP BY 1, 2, 3
"""

DAILY_VIDEO_TRAFFIC_SQL = f"""
SELECT day, cms_id, sum(traffic)::BIGINT AS traffics FROM {VIDEO_HITS} h GROUP BY day, cms_id
"""

DAILY_ARTICLE_VISITS_SQL = """
SELECT day, cms_id, count(*)::BIGINT AS times FROM clean_access WHERE cms_type = 'article' GROUP BY day, cms_id
"""

RANK_VIDEOS_IN_CITY_SQL = f"""
SELECT day, city, cms_id, times,
       row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id)::INTEGER AS times_rank
FROM ({DAILY_CITY_VIDEO_VISITS_SQL}) v
"""

TOP_VIDEOS_PER_CITY_SQL = f"SELECT * FROM ({RANK_VIDEOS_IN_CITY_SQL}) r WHERE times_rank <= 3"

TOP_N_VIDEOS_BY_VISITS_SQL = f"""
SELECT day, rank, cms_id, times FROM (
  SELECT day, cms_id, times,
         row_number() OVER (PARTITION BY day ORDER BY times DESC, cms_id)::INTEGER AS rank
  FROM ({DAILY_VIDEO_VISITS_SQL}) v) t WHERE rank <= 10
"""

TOP_N_VIDEOS_BY_TRAFFIC_SQL = f"""
SELECT day, rank, cms_id, traffics FROM (
  SELECT day, cms_id, traffics,
         row_number() OVER (PARTITION BY day ORDER BY traffics DESC, cms_id)::INTEGER AS rank
  FROM ({DAILY_VIDEO_TRAFFIC_SQL}) v) t WHERE rank <= 10
"""

TOP_N_CONTENT_BY_VISITS_SQL = """
SELECT day, cms_type, rank, cms_id, times FROM (
  SELECT day, cms_type, cms_id, count(*)::BIGINT AS times,
         row_number() OVER (PARTITION BY day, cms_type ORDER BY count(*) DESC, cms_id)::INTEGER AS rank
  FROM clean_access WHERE cms_type IN ('video', 'article') GROUP BY day, cms_type, cms_id) t
WHERE rank <= 10
"""

VIDEO_VISITS_BY_SQL_SQL = f"""
SELECT day, cms_id, count(*)::BIGINT AS times FROM {VIDEO_HITS} h WHERE day = '20240214' GROUP BY day, cms_id
"""

STACKED_REPORTS_SQL = f"""
SELECT 'visits' AS report, day, NULL::VARCHAR AS city, cms_id, times, NULL::INTEGER AS times_rank,
       NULL::BIGINT AS traffics FROM ({DAILY_VIDEO_VISITS_SQL}) a
UNION ALL
SELECT 'traffic', day, NULL, cms_id, NULL, NULL, traffics FROM ({DAILY_VIDEO_TRAFFIC_SQL}) b
UNION ALL
SELECT 'city', day, city, cms_id, times, times_rank, NULL FROM ({TOP_VIDEOS_PER_CITY_SQL}) c
"""

BACKFILL_REPORTS_ALL_DAYS_SQL = STACKED_REPORTS_SQL
LOAD_REPORTS_TO_SQL_SQL = STACKED_REPORTS_SQL

CHECK_REPORT_CONSTRAINTS_SQL = f"""
WITH v AS ({DAILY_VIDEO_VISITS_SQL}), t AS ({DAILY_VIDEO_TRAFFIC_SQL}), c AS ({TOP_VIDEOS_PER_CITY_SQL})
SELECT 'visits' AS report, 'null_value' AS rule,
       count(*) FILTER (WHERE day IS NULL OR cms_id IS NULL OR times IS NULL)::BIGINT AS violations FROM v
UNION ALL SELECT 'visits', 'too_long', count(*) FILTER (WHERE length(day) > 10)::BIGINT FROM v
UNION ALL SELECT 'visits', 'duplicate_key', (count(*) - count(DISTINCT (day, cms_id)))::BIGINT FROM v
UNION ALL SELECT 'traffic', 'null_value',
       count(*) FILTER (WHERE day IS NULL OR cms_id IS NULL OR traffics IS NULL)::BIGINT FROM t
UNION ALL SELECT 'traffic', 'too_long', count(*) FILTER (WHERE length(day) > 10)::BIGINT FROM t
UNION ALL SELECT 'traffic', 'duplicate_key', (count(*) - count(DISTINCT (day, cms_id)))::BIGINT FROM t
UNION ALL SELECT 'city', 'null_value', count(*) FILTER (
       WHERE day IS NULL OR city IS NULL OR cms_id IS NULL OR times IS NULL OR times_rank IS NULL)::BIGINT FROM c
UNION ALL SELECT 'city', 'too_long', count(*) FILTER (WHERE length(day) > 10 OR length(city) > 20)::BIGINT FROM c
UNION ALL SELECT 'city', 'duplicate_key', (count(*) - count(DISTINCT (day, city, cms_id)))::BIGINT FROM c
"""

DAILY_TYPE_VISITS_SQL = """
SELECT day, cms_type, count(*)::BIGINT AS hits, sum(traffic)::BIGINT AS traffic,
       count(DISTINCT cms_id)::BIGINT AS contents
FROM clean_access GROUP BY day, cms_type
"""

HOURLY_VIDEO_VISITS_SQL = f"""
SELECT day, substr(time, 12, 2) AS hour, count(*)::BIGINT AS hits, sum(traffic)::BIGINT AS traffic,
       count(DISTINCT cms_id)::BIGINT AS videos
FROM {VIDEO_HITS} h GROUP BY 1, 2
"""

CITY_DAILY_TRAFFIC_SQL = f"""
SELECT day, coalesce(city, 'unknown') AS city, count(*)::BIGINT AS hits, sum(traffic)::BIGINT AS traffic,
       count(DISTINCT cms_id)::BIGINT AS videos, count(DISTINCT ip)::BIGINT AS clients
FROM {VIDEO_HITS} h GROUP BY 1, 2
"""

CITY_SHARE_OF_VISITS_SQL = f"""
SELECT day, city, hits, hits / sum(hits) OVER (PARTITION BY day) AS share FROM (
  SELECT day, coalesce(city, 'unknown') AS city, count(*)::BIGINT AS hits FROM {VIDEO_HITS} h GROUP BY 1, 2) c
"""

UNKNOWN_CITY_RATE_SQL = """
SELECT day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE city IS NULL OR city = 'unknown')::BIGINT AS unknown_rows,
       count(*) FILTER (WHERE city IS NULL OR city = 'unknown') / count(*) AS rate
FROM clean_access GROUP BY day
"""

PEAK_MINUTE_PER_DAY_SQL = f"""
SELECT day, minute, hits, day_hits FROM (
  SELECT day, minute, hits, sum(hits) OVER (PARTITION BY day)::BIGINT AS day_hits,
         row_number() OVER (PARTITION BY day ORDER BY hits DESC, minute) AS rn
  FROM (SELECT day, substr(time, 1, 16) AS minute, count(*)::BIGINT AS hits FROM {VIDEO_HITS} h GROUP BY 1, 2) m
) t WHERE rn = 1
"""

VISIT_ROLLUP_DAY_TYPE_CITY_SQL = """
SELECT (grouping(day) + grouping(cms_type) + grouping(city))::INTEGER AS level, day, cms_type, city,
       count(*)::BIGINT AS hits, sum(traffic)::BIGINT AS traffic
FROM (SELECT day, cms_type, coalesce(city, 'unknown') AS city, traffic FROM clean_access) c
GROUP BY ROLLUP (day, cms_type, city)
"""

ZERO_TRAFFIC_HITS_SQL = f"""
SELECT day, count(*)::BIGINT AS hits, count(*) FILTER (WHERE traffic = 0)::BIGINT AS zero_hits,
       count(*) FILTER (WHERE traffic = 0) / count(*) AS share
FROM {VIDEO_HITS} h GROUP BY day
"""

TRAFFIC_PER_VISIT_SQL = f"""
SELECT day, cms_id, count(*)::BIGINT AS times, sum(traffic)::BIGINT AS traffics,
       sum(traffic) / count(*) AS avg_traffic
FROM {VIDEO_HITS} h GROUP BY day, cms_id
"""

TOP_CLIENTS_BY_TRAFFIC_SQL = """
SELECT day, rank, ip, traffic, hits FROM (
  SELECT day, ip, sum(traffic)::BIGINT AS traffic, count(*)::BIGINT AS hits,
         row_number() OVER (PARTITION BY day ORDER BY sum(traffic) DESC, ip)::INTEGER AS rank
  FROM clean_access GROUP BY day, ip) t WHERE rank <= 10
"""

VIDEO_CITY_REACH_SQL = f"""
SELECT day, cms_id, count(*)::BIGINT AS cities, arg_min(city, (-hits, city)) AS top_city FROM (
  SELECT day, cms_id, coalesce(city, 'unknown') AS city, count(*) AS hits FROM {VIDEO_HITS} h GROUP BY 1, 2, 3) c
GROUP BY day, cms_id
"""

UNIQUE_CLIENTS_PER_VIDEO_DAY_SQL = f"""
SELECT day, cms_id, count(*)::BIGINT AS hits, count(DISTINCT ip)::BIGINT AS clients FROM {VIDEO_HITS} h
GROUP BY day, cms_id
"""

NEW_VIDEOS_FIRST_SEEN_SQL = f"""
WITH h AS (SELECT * FROM {VIDEO_HITS} x WHERE day <> '19700101'),
     f AS (SELECT cms_id, min(time) AS first_time FROM h GROUP BY cms_id),
     d AS (SELECT f.cms_id, f.first_time, min(h.day) AS first_day FROM f JOIN h
           ON h.cms_id = f.cms_id AND h.time = f.first_time GROUP BY 1, 2)
SELECT d.cms_id, d.first_time, d.first_day,
       (SELECT count(*) FROM h WHERE h.cms_id = d.cms_id AND h.day = d.first_day)::BIGINT AS first_day_hits
FROM d
"""

REPEAT_VIEWERS_PER_VIDEO_SQL = f"""
SELECT cms_id, count(*)::BIGINT AS clients, count(*) FILTER (WHERE days >= 2)::BIGINT AS repeat_clients,
       max(days)::BIGINT AS max_days
FROM (SELECT cms_id, ip, count(DISTINCT day) AS days FROM {VIDEO_HITS} h WHERE day <> '19700101'
      GROUP BY cms_id, ip) c
GROUP BY cms_id
"""

_DAILY_KNOWN = f"""
SELECT day, cms_id, count(*)::BIGINT AS times, date_diff('day', DATE '1970-01-01', strptime(day, '%Y%m%d')::DATE) AS dn
FROM {VIDEO_HITS} h WHERE day <> '19700101' GROUP BY day, cms_id
"""

VIDEO_VISITS_ROLLING_7D_SQL = f"""
SELECT a.day, a.cms_id, a.times, sum(b.times)::BIGINT AS times_7d
FROM ({_DAILY_KNOWN}) a JOIN ({_DAILY_KNOWN}) b ON a.cms_id = b.cms_id AND b.dn BETWEEN a.dn - 6 AND a.dn
GROUP BY a.day, a.cms_id, a.times
"""

VIDEO_VISIT_DAY_CHANGE_SQL = f"""
SELECT a.day, a.cms_id, a.times, coalesce(b.times, 0)::BIGINT AS prev_times,
       (a.times - coalesce(b.times, 0))::BIGINT AS change
FROM ({_DAILY_KNOWN}) a LEFT JOIN ({_DAILY_KNOWN}) b ON a.cms_id = b.cms_id AND b.dn = a.dn - 1
"""

TRAFFIC_ANOMALY_DAYS_SQL = f"""
WITH v AS ({_DAILY_KNOWN}),
     k AS (SELECT count(DISTINCT day) AS k FROM clean_access WHERE day <> '19700101'),
     s AS (SELECT cms_id, sum(times) / k AS mean,
                  sqrt(greatest(sum(times * times) / k - (sum(times) / k) * (sum(times) / k), 0)) AS sd
           FROM v, k GROUP BY cms_id, k)
SELECT v.day, v.cms_id, v.times, s.mean, s.sd FROM v JOIN s USING (cms_id)
WHERE s.sd > 0 AND v.times > s.mean + 3 * s.sd
"""

RANGE_HIT_COUNTS_SQL = """
WITH c AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
                   AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                   AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
             THEN (TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                   + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT)) END AS n
  FROM clean_access)
SELECT r.ip_start, r.ip_end, r.city, count(c.ip)::BIGINT AS hits, count(DISTINCT c.ip)::BIGINT AS clients
FROM ip_ranges r LEFT JOIN c ON c.n BETWEEN r.ip_start AND r.ip_end
GROUP BY r.ip_start, r.ip_end, r.city
"""

VALIDATE_IP_RANGES_SQL = """
SELECT (SELECT count(*) FROM ip_ranges)::BIGINT AS ranges,
       (SELECT count(*) FROM ip_ranges WHERE ip_start > ip_end)::BIGINT AS reversed,
       (SELECT count(*) FROM (SELECT row_number() OVER () AS id, * FROM ip_ranges
                              WHERE ip_start <= ip_end) a
          JOIN (SELECT row_number() OVER () AS id, * FROM ip_ranges
                WHERE ip_start <= ip_end) b
          ON a.id < b.id AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end)::BIGINT AS overlapping_pairs,
       (SELECT count(*) FROM ip_ranges WHERE ip_start IS NULL OR ip_end IS NULL OR city IS NULL)::BIGINT AS null_rows,
       (SELECT coalesce(sum(ip_end - ip_start + 1), 0) FROM ip_ranges
         WHERE ip_start <= ip_end)::BIGINT AS covered
"""

RECONCILE_PUBLISHED_VISITS_SQL = f"""
WITH r AS ({DAILY_VIDEO_VISITS_SQL}),
     p AS (SELECT DISTINCT day, cms_id, times FROM pub_video_visits),
     d AS (SELECT DISTINCT day FROM pub_video_visits INTERSECT SELECT DISTINCT day FROM clean_access)
SELECT coalesce(p.day, r.day) AS day, coalesce(p.cms_id, r.cms_id) AS cms_id, p.times AS published,
       r.times AS recomputed, (coalesce(r.times, 0) - coalesce(p.times, 0))::BIGINT AS diff
FROM p FULL OUTER JOIN r ON p.day = r.day AND p.cms_id = r.cms_id
WHERE coalesce(p.day, r.day) IN (SELECT day FROM d) AND p.times IS DISTINCT FROM r.times
"""

CLIENT_LOG_LOOKUP_SQL = "SELECT url, cms_type, cms_id, traffic, ip, city, time, day FROM clean_access WHERE ip = '10.77.4.9'"
