"""Reference SQL of the report jobs (DuckDB dialect)."""

from viewscope.jobs.sql_common import (
    NULL_TOKEN, STRICT_DATE_CREATED, UPDATES_UTC, strip_sql, with_clean,
)

CONTRACT_DEVICE_KEYS_SQL = f"""
SELECT contract, mac,
       md5(coalesce(contract, {NULL_TOKEN}) || '-' || coalesce(mac, {NULL_TOKEN})) AS device_key
FROM (SELECT DISTINCT contract, mac FROM contracts)"""

VIEWS_BY_MONTH_PIVOT_SQL = with_clean() + """
SELECT user_id,
  CAST(sum(CASE WHEN report_month = 4 THEN coalesce(total_view, 0) ELSE 0 END) AS BIGINT) AS views_m4,
  CAST(sum(CASE WHEN report_month = 5 THEN coalesce(total_view, 0) ELSE 0 END) AS BIGINT) AS views_m5,
  CAST(sum(CASE WHEN report_month = 6 THEN coalesce(total_view, 0) ELSE 0 END) AS BIGINT) AS views_m6
FROM view_facts GROUP BY 1"""


UNION_VIEW_MONTHS_SQL = """
SELECT month AS _source_relation, user_id, contentName, screenName, TotalView
FROM monthly_views WHERE month IN ('thang4', 'thang5', 'thang6')"""

APP_NAME_FREQUENCIES_SQL = """
SELECT app_name, n_records, CAST(dense_rank() OVER (ORDER BY n_records DESC) AS INTEGER) AS rank
FROM (SELECT _source.AppName AS app_name, count(*) AS n_records FROM log_content GROUP BY 1)"""

DAILY_ACTIVE_USERS_SQL = with_clean("""
search_pairs AS (SELECT DISTINCT CAST("datetime" AS DATE) AS d, user_id FROM clean_search)""", """
view_pairs AS (
  SELECT DISTINCT l.log_date AS d, c.user_id
  FROM clean_content l JOIN clean_contracts c ON l.contract = c.contract
  WHERE l.log_date IS NOT NULL)""", """
days AS (SELECT CAST(range AS DATE) AS activity_date
         FROM range(DATE '2022-04-01', DATE '2022-08-01', INTERVAL 1 DAY))""") + """
SELECT activity_date,
       (SELECT count(*) FROM search_pairs s WHERE s.d = activity_date) AS searchers,
       (SELECT count(*) FROM view_pairs v WHERE v.d = activity_date) AS viewers,
       (SELECT count(*) FROM (SELECT user_id FROM search_pairs WHERE d = activity_date
                              UNION SELECT user_id FROM view_pairs WHERE d = activity_date))
         AS active_users
FROM days"""

SEARCH_BLANKS_TO_NULL_SQL = """
SELECT nullif(eventID, '') AS eventID, nullif("datetime", '') AS "datetime",
       nullif(user_id, '') AS user_id, nullif(keyword, '') AS keyword,
       nullif(category, '') AS category, nullif(proxy_isp, '') AS proxy_isp,
       nullif(platform, '') AS platform, nullif(networkType, '') AS networkType,
       nullif("action", '') AS "action", userPlansMap, nullif(source_file, '') AS source_file
FROM log_search"""


DURATION_HISTOGRAM_SQL = with_clean() + """
SELECT bucket, count(*) AS n_records FROM (
  SELECT CAST(CASE WHEN total_duration < 0 THEN 0
                   WHEN total_duration >= 14400 THEN 25
                   ELSE floor(total_duration / 600.0) + 1 END AS BIGINT) AS bucket
  FROM clean_content WHERE total_duration IS NOT NULL)
GROUP BY 1"""

_SCHEME = r"'^[A-Za-z][A-Za-z0-9+.\-]*://'"

PAGE_URL_PARTS_SQL = f"""
WITH stripped AS (
  SELECT page_id, url, regexp_replace(url, {_SCHEME}, '') AS rest FROM pages
)
SELECT page_id,
       regexp_extract(rest, '^([^/?#]*)', 1) AS host,
       CASE WHEN strpos(rest, '/') > 0
              THEN split_part(substr(rest, strpos(rest, '/') + 1), '?', 1)
            WHEN strpos(rest, '?') > 0 THEN ''
            ELSE rest END AS path,
       nullif(split_part(split_part(url, 'source=', 2), '&', 1), '') AS utm_source,
       nullif(split_part(split_part(url, 'medium=', 2), '&', 1), '') AS utm_medium
FROM stripped"""

SEARCH_CALENDAR_COLUMNS_SQL = with_clean() + """
SELECT event_id, "datetime",
       CAST(CAST("datetime" AS DATE) - CAST(dayofweek("datetime") AS INTEGER) AS TIMESTAMP)
         AS week_start,
       last_day("datetime") AS month_end,
       "datetime" + INTERVAL 7 DAY AS shifted,
       CAST(date_diff('day', DATE '2022-05-29',
                      CAST("datetime" AS DATE) - CAST(dayofweek("datetime") AS INTEGER)) / 7
            AS BIGINT) AS weeks_since
FROM clean_search"""

TYPED_REGISTRATIONS_SQL = r"""
SELECT CAST(_c0 AS BIGINT) AS row_index, log_user_id AS user_id,
       CAST(CASE WHEN regexp_matches(created_date, '^\d{4}-\d{2}-\d{2}$')
                 THEN try_strptime(created_date, '%Y-%m-%d') END AS DATE) AS created_date
FROM user_registrations"""

USER_KEYWORD_LISTS_SQL = with_clean("""
kw AS (SELECT user_id, keyword, count(*) AS n FROM clean_search
       WHERE keyword IS NOT NULL GROUP BY 1, 2)""", """
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, keyword ASC) AS pos
           FROM kw)""") + """
SELECT l.user_id, l.top_keywords, coalesce(f.used_tv, false) AS used_tv, f.any_platform FROM (
  SELECT user_id, string_agg(keyword, ',' ORDER BY pos) AS top_keywords
  FROM ranked WHERE pos <= 5 GROUP BY 1) l
JOIN (SELECT user_id, bool_or(lower(platform) IN ('smarttv', 'settopbox')) AS used_tv,
             max(platform) AS any_platform
      FROM clean_search WHERE keyword IS NOT NULL GROUP BY 1) f ON l.user_id = f.user_id"""

NORMALIZED_MACS_SQL = f"""
SELECT contract, mac,
       nullif(nullif(upper({strip_sql("regexp_replace(mac, '[:-]', '', 'g')")}), ''), 'NULL')
         AS mac_norm
FROM contracts"""

CONTRACT_MAC_CHANGES_SQL = with_clean() + """
SELECT contract, mac_address, min(log_date) AS first_seen, max(log_date) AS last_seen,
       count(*) AS n_logs
FROM clean_content WHERE mac_address IS NOT NULL GROUP BY 1, 2"""

KEYWORD_COVERAGE_SQL = with_clean(f"""
keys AS (SELECT DISTINCT lower({strip_sql('keyword')}) AS k FROM kw_std
         WHERE keyword IS NOT NULL)""") + f"""
SELECT month_start, count(*) AS events, count(keys.k) AS mapped_events,
       count(keys.k) / count(*) AS mapped_share
FROM (SELECT CAST(date_trunc('month', "datetime") AS DATE) AS month_start,
             lower({strip_sql('keyword')}) AS k
      FROM clean_search WHERE keyword IS NOT NULL) e
LEFT JOIN keys ON e.k = keys.k
GROUP BY 1"""

LATEST_CONTRACT_UPDATE_SQL = f"""
SELECT update_id, contract, user_id, mac, plan, status, updated_at, load_date FROM (
  SELECT *, row_number() OVER (PARTITION BY contract ORDER BY updated_at DESC NULLS LAST,
                               load_date DESC NULLS LAST, update_id DESC NULLS LAST) AS rn
  FROM {UPDATES_UTC}) WHERE rn = 1"""

STREAM_HOURLY_KEYWORD_COUNTS_SQL = with_clean() + f"""
SELECT date_trunc('hour', "datetime") AS window_start, lower({strip_sql('keyword')}) AS keyword_key,
       count(*) AS searches
FROM clean_search WHERE keyword IS NOT NULL GROUP BY 1, 2"""

CONTENT_DAILY_WATCH_TIME_SQL = with_clean() + """
SELECT log_date,
       CASE WHEN app_name IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus') THEN 'Truyen Hinh'
            WHEN app_name IN ('VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET')
              THEN 'Phim Truyen'
            WHEN app_name = 'SPORT' THEN 'The Thao'
            WHEN app_name = 'CHILD' THEN 'Thieu Nhi'
            WHEN app_name = 'RELAX' THEN 'Giai Tri'
            ELSE 'Other' END AS content_type,
       count(*) AS n_logs, count(DISTINCT contract) AS n_contracts,
       CAST(sum(total_duration) AS BIGINT) AS total_watch_time
FROM clean_content GROUP BY 1, 2"""

CONTRACT_STATUS_CHANGES_SQL = f"""
WITH feed AS (
  SELECT contract, updated_at, update_id, lower({strip_sql('status')}) AS status,
         lag(lower({strip_sql('status')})) OVER w AS previous_status,
         lag(update_id) OVER w AS previous_update_id
  FROM {UPDATES_UTC}
  WHERE contract IS NOT NULL AND updated_at IS NOT NULL
  WINDOW w AS (PARTITION BY contract ORDER BY updated_at, update_id)
)
SELECT contract, updated_at AS changed_at, update_id, previous_status, status FROM feed
WHERE previous_update_id IS NOT NULL AND status IS DISTINCT FROM previous_status"""

SEARCH_SESSIONS_SQL = with_clean("""
ordered AS (
  SELECT user_id, "datetime", event_id, keyword,
         lag("datetime") OVER (PARTITION BY user_id
                               ORDER BY "datetime", event_id NULLS FIRST) AS prev
  FROM clean_search
)""", """
starts AS (
  SELECT *, CASE WHEN prev IS NULL OR "datetime" > prev + INTERVAL 30 MINUTE
                 THEN "datetime" END AS start
  FROM ordered
)""", """
carried AS (
  SELECT *, max(start) OVER (PARTITION BY user_id ORDER BY "datetime", event_id NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM starts
)""") + """
SELECT user_id, session_start, max("datetime") AS session_end, count(*) AS n_events,
       count(DISTINCT keyword) AS n_keywords,
       (epoch_us(max("datetime")) - epoch_us(session_start)) / 1e6 AS duration_seconds
FROM carried GROUP BY 1, 2"""

REGISTRATIONS_BY_QUARTER_SQL = with_clean(f"""
dated AS (SELECT {STRICT_DATE_CREATED} AS d FROM clean_regs u WHERE user_id IS NOT NULL)""") + """
SELECT CAST(q AS DATE) AS quarter_start,
       (SELECT count(*) FROM dated WHERE d >= q AND d < q + INTERVAL 3 MONTH) AS new_users,
       (SELECT count(*) FROM dated WHERE d >= DATE '2019-01-01' AND d < q + INTERVAL 3 MONTH) AS total_users
FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2022-07-01', INTERVAL 3 MONTH) AS quarters(q)"""

MONTHLY_TITLE_RANKING_SQL = with_clean("""
titles AS (
  SELECT report_month, content_name, count(DISTINCT user_id) AS viewers,
         CAST(sum(coalesce(total_view, 0)) AS BIGINT) AS total_views
  FROM view_facts GROUP BY 1, 2
)""", """
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY report_month ORDER BY viewers DESC) AS INTEGER) AS rank
  FROM titles
)""") + """
SELECT r.*, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.content_name = r.content_name AND p.report_month = r.report_month - 1"""

MONTHLY_SUBSCRIBER_CHURN_SQL = f"""
WITH feed AS (SELECT * FROM {UPDATES_UTC} WHERE contract IS NOT NULL AND updated_at IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(updated_at)), max(updated_at),
                                INTERVAL 1 MONTH)) AS m FROM feed
),
instants AS (SELECT m AS t FROM months UNION SELECT m + INTERVAL 1 MONTH FROM months),
subscribed AS (
  SELECT t, contract FROM (
    SELECT t, contract, status, row_number() OVER (
             PARTITION BY t, contract ORDER BY updated_at DESC, load_date DESC, update_id DESC) AS rn
    FROM instants JOIN feed ON updated_at < t)
  WHERE rn = 1 AND lower({strip_sql('status')}) = 'active'
),
counted AS (
  SELECT m, count(a.contract) AS active_start, count(b.contract) AS active_end,
         count(*) FILTER (WHERE a.contract IS NULL AND b.contract IS NOT NULL) AS gained,
         count(*) FILTER (WHERE b.contract IS NULL AND a.contract IS NOT NULL) AS lost
  FROM months CROSS JOIN (SELECT DISTINCT contract FROM feed) c
  LEFT JOIN subscribed a ON a.t = m AND a.contract = c.contract
  LEFT JOIN subscribed b ON b.t = m + INTERVAL 1 MONTH AND b.contract = c.contract
  GROUP BY m
)
SELECT CAST(m AS DATE) AS month_start, active_start, gained, lost, active_end,
       lost / nullif(active_start, 0) AS churn_rate FROM counted"""

SEARCH_CONVERSION_SQL = with_clean(f"""
searched AS (
  SELECT DISTINCT lower({strip_sql('keyword')}) AS keyword_key, user_id FROM clean_search
  WHERE date_trunc('month', "datetime") = DATE '2022-06-01' AND {strip_sql('keyword')} <> ''
)""", f"""
seen AS (
  SELECT DISTINCT lower({strip_sql('content_name')}) AS title, user_id, report_month FROM view_facts
)""", """
named AS (
  SELECT keyword_key, title FROM (SELECT DISTINCT keyword_key FROM searched)
  JOIN (SELECT DISTINCT title FROM seen)
    ON title = keyword_key OR starts_with(title, keyword_key || ' - ')
)""", """
watched AS (
  SELECT DISTINCT keyword_key, user_id FROM named JOIN seen USING (title) WHERE report_month = 6
)""") + """
SELECT s.keyword_key, count(*) AS searchers,
       s.keyword_key IN (SELECT keyword_key FROM named) AS in_catalogue,
       count(w.user_id) AS watchers
FROM searched s LEFT JOIN watched w ON w.keyword_key = s.keyword_key AND w.user_id = s.user_id
GROUP BY s.keyword_key"""
