"""Reference SQL of the data-quality jobs (DuckDB dialect)."""

from viewscope.jobs.sql_common import UPDATES_UTC, strip_sql, with_clean

SEARCH_DAYS = """
search_days AS (SELECT *, CAST("datetime" AS DATE) AS search_date FROM clean_search)"""

CHECK_VIEW_USER_NOT_NULL_SQL = with_clean() + "\nSELECT * FROM user_views WHERE user_id IS NULL"

CHECK_CONTRACT_UNIQUE_SQL = with_clean() + """
SELECT contract, count(*) AS n_records FROM clean_contracts
WHERE contract IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_APP_NAMES_ACCEPTED_SQL = """
SELECT _source.AppName AS value_field, count(*) AS n_records FROM log_content
WHERE _source.AppName IS NOT NULL
  AND _source.AppName NOT IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus', 'VOD', 'FIMS_RES', 'BHD_RES',
                              'VOD_RES', 'FIMS', 'BHD', 'DANET', 'SPORT', 'CHILD', 'RELAX')
GROUP BY 1"""

CHECK_CONTENT_CONTRACT_KNOWN_SQL = with_clean() + """
SELECT log_id, contract FROM clean_content c
WHERE contract IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_contracts p WHERE p.contract = c.contract)"""


CHECK_VIEW_COUNTS_NONNEGATIVE_SQL = with_clean() + """
SELECT * FROM user_views WHERE NOT (total_view >= 0)"""

CHECK_SEARCH_DAY_HAS_KEYWORD_SQL = with_clean(SEARCH_DAYS) + """
SELECT search_date, count(*) AS n_records FROM search_days GROUP BY 1 HAVING count(keyword) = 0"""

CHECK_CONTRACT_CARDINALITY_SQL = with_clean("""
side_a AS (SELECT contract, count(*) AS n_records FROM clean_content
           WHERE contract IS NOT NULL GROUP BY 1)""", """
side_b AS (SELECT contract, count(*) AS n_records FROM clean_contracts
           WHERE contract IS NOT NULL GROUP BY 1)""") + """
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM side_a EXCEPT SELECT * FROM side_b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM side_b EXCEPT SELECT * FROM side_a)"""

CHECK_MONTH_ROWCOUNTS_SQL = with_clean(r"""
raw_counts AS (
  SELECT CAST(nullif(regexp_extract(month, '^thang(\d{1,2})$', 1), '') AS INTEGER) AS report_month,
         count(*) AS n FROM monthly_views GROUP BY 1)""", """
stacked_counts AS (SELECT report_month, count(*) AS n FROM user_views GROUP BY 1)""") + """
SELECT * FROM (
  SELECT coalesce(a.report_month, b.report_month) AS report_month,
         coalesce(a.n, 0) AS count_a, coalesce(b.n, 0) AS count_b,
         abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS diff
  FROM raw_counts a FULL JOIN stacked_counts b ON a.report_month IS NOT DISTINCT FROM b.report_month)
WHERE diff <> 0"""


CHECK_BRONZE_CONTRACTS_EQUAL_SQL = """
SELECT 'a_minus_b' AS which_diff, * FROM (
  SELECT contract, user_id, mac FROM contracts EXCEPT SELECT contract, user_id, mac FROM contracts)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (
  SELECT contract, user_id, mac FROM contracts EXCEPT SELECT contract, user_id, mac FROM contracts)"""

CHECK_CONTRACT_HISTORY_RANGES_SQL = f"""
WITH versions AS (
  SELECT DISTINCT contract, updated_at, user_id, mac, plan, status FROM {UPDATES_UTC}
  WHERE contract IS NOT NULL AND updated_at IS NOT NULL
),
ranged AS (
  SELECT contract, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY contract ORDER BY updated_at) AS valid_to
  FROM versions
),
checked AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY contract
                                   ORDER BY valid_from, valid_to NULLS LAST) AS next_from
  FROM ranged
)
SELECT contract, valid_from, valid_to FROM checked
WHERE NOT (valid_from IS NOT NULL
           AND (valid_to IS NOT NULL OR next_from IS NULL)
           AND (valid_to IS NULL OR valid_from < valid_to)
           AND (next_from IS NULL OR coalesce(valid_to = next_from, false)))"""

CHECK_BAD_CONTRACT_TEXTS_SQL = """
SELECT DISTINCT _source.Contract AS contract FROM log_content
WHERE _source.Contract IN ('0', 'NULL', '')"""

CHECK_PLATFORM_NOT_CONSTANT_SQL = with_clean(SEARCH_DAYS) + """
SELECT search_date, max(platform) AS platform FROM search_days
GROUP BY 1 HAVING count(DISTINCT platform) = 1"""

CHECK_KEYWORD_NOT_EMPTY_SQL = with_clean() + f"""
SELECT event_id, user_id, keyword FROM clean_search WHERE {strip_sql('keyword')} = ''"""

CHECK_KEYWORD_NULL_SHARE_SQL = with_clean(SEARCH_DAYS) + """
SELECT * FROM (
  SELECT search_date, count(keyword) / count(*) AS not_null_share FROM search_days GROUP BY 1)
WHERE not_null_share < 0.9 OR not_null_share > 1"""

CHECK_SEARCH_RECENCY_SQL = with_clean() + """
SELECT platform, max("datetime") AS most_recent FROM clean_search
GROUP BY 1 HAVING max("datetime") < TIMESTAMP '2022-07-30 00:00:00'"""

CHECK_CONTENT_DAYS_SEQUENTIAL_SQL = with_clean("""
days AS (SELECT DISTINCT log_date FROM clean_content WHERE log_date IS NOT NULL)""") + """
SELECT * FROM (
  SELECT log_date, lag(log_date) OVER (ORDER BY log_date) AS previous_log_date FROM days)
WHERE previous_log_date IS NOT NULL AND log_date <> previous_log_date + INTERVAL 1 DAY"""

CHECK_VIEWS_UNIQUE_COMBINATION_SQL = """
SELECT user_id, contentName, screenName, month, count(*) AS n_records FROM monthly_views
GROUP BY ALL HAVING count(*) > 1"""

SEARCH_COLUMN_FAILURES_SQL = """
SELECT 'eventID' AS column_name, count(*) FILTER (WHERE eventID IS NULL) AS null_failures,
       (SELECT count(*) FROM (SELECT eventID FROM log_search WHERE eventID IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS unique_failures
FROM log_search
UNION ALL
SELECT 'datetime', count(*) FILTER (WHERE "datetime" IS NULL), NULL FROM log_search
UNION ALL
SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL),
       (SELECT count(*) FROM (SELECT user_id FROM log_search WHERE user_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) FROM log_search
UNION ALL
SELECT 'keyword', count(*) FILTER (WHERE keyword IS NULL), NULL FROM log_search
UNION ALL
SELECT 'platform', count(*) FILTER (WHERE platform IS NULL), NULL FROM log_search"""

SOURCE_FRESHNESS_SQL = with_clean() + f"""
SELECT 'log_search' AS source_name, max("datetime") AS max_loaded_at,
       TIMESTAMP '2022-08-01 00:00:00' AS snapshotted_at FROM clean_search
UNION ALL
SELECT 'log_content', CAST(max(log_date) AS TIMESTAMP), TIMESTAMP '2022-08-01 00:00:00'
FROM flat_content
UNION ALL
SELECT 'contract_updates', max(updated_at)::TIMESTAMP, TIMESTAMP '2022-08-01 00:00:00'
FROM {UPDATES_UTC}"""

