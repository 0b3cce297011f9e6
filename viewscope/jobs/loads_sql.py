"""Reference SQL of the incremental-load and history jobs (DuckDB dialect)."""

from viewscope.jobs.sql_common import (
    FLAT_CONTENT, LENIENT_TS, UPDATES_UTC, clean_search_cte, with_clean,
)

COLS = "update_id, contract, user_id, mac, plan, status, updated_at, load_date"

APPEND_CONTRACT_UPDATES_SQL = f"SELECT {COLS} FROM {UPDATES_UTC} WHERE load_date IS NOT NULL"

MERGE_CONTRACT_UPDATES_SQL = f"""
WITH per_batch AS (
  SELECT {COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, contract
                                 ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS rn
    FROM {UPDATES_UTC} WHERE load_date IS NOT NULL) WHERE rn = 1
),
latest AS (
  SELECT {COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY contract ORDER BY load_date DESC) AS rn
    FROM per_batch WHERE contract IS NOT NULL) WHERE rn = 1
)
SELECT * FROM latest UNION ALL SELECT * FROM per_batch WHERE contract IS NULL"""

DELETE_INSERT_CONTRACT_UPDATES_SQL = f"""
WITH target AS (SELECT {COLS} FROM {UPDATES_UTC} WHERE load_date < DATE '2022-06-01'),
batch AS (SELECT {COLS} FROM {UPDATES_UTC} WHERE load_date >= DATE '2022-06-01')
SELECT * FROM target
WHERE contract IS NULL
   OR contract NOT IN (SELECT contract FROM batch WHERE contract IS NOT NULL)
UNION ALL SELECT * FROM batch"""

OVERWRITE_CONTENT_DAYS_SQL = with_clean() + """
SELECT _id, log_date, contract, mac_address, app_name, total_duration FROM flat_content
WHERE log_date IS NULL OR log_date NOT IN (DATE '2022-04-10', DATE '2022-04-11', DATE '2022-04-12')
UNION ALL
SELECT log_id, log_date, contract, mac_address, app_name, total_duration FROM clean_content
WHERE log_date IN (DATE '2022-04-10', DATE '2022-04-11', DATE '2022-04-12')"""

RELOAD_SEARCH_WEEK_SQL = "WITH " + r"""
on_time AS (
  SELECT * FROM log_search
  WHERE CAST(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE)
        = CAST(""" + LENIENT_TS + """ AS DATE)
),""" + clean_search_cte("on_time", "target_rows") + "," + clean_search_cte(
    "log_search", "source_rows") + """
SELECT * FROM target_rows
WHERE NOT ("datetime" >= TIMESTAMP '2022-07-01' AND "datetime" < TIMESTAMP '2022-07-08')
UNION ALL
SELECT * FROM source_rows
WHERE "datetime" >= TIMESTAMP '2022-07-01' AND "datetime" < TIMESTAMP '2022-07-08'"""

NEW_CONTENT_AFTER_MAX_DAY_SQL = "WITH " + FLAT_CONTENT + """,
latest AS (SELECT max(log_date) AS m FROM flat_content WHERE log_date <= DATE '2022-04-20')
SELECT _id, log_date, contract, mac_address, app_name, total_duration FROM flat_content
WHERE (SELECT m FROM latest) IS NULL OR log_date > (SELECT m FROM latest)"""

RECONCILE_UPDATE_SCHEMA_SQL = f"""
SELECT update_id, contract, user_id, mac,
       CASE WHEN load_date < DATE '2022-06-01' THEN NULL ELSE plan END AS plan,
       status, updated_at, load_date
FROM {UPDATES_UTC} WHERE load_date IS NOT NULL"""

SNAPSHOTS = f"""
day_best AS (
  SELECT {COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY contract, load_date
                                 ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS rn
    FROM {UPDATES_UTC} WHERE contract IS NOT NULL AND load_date IS NOT NULL) WHERE rn = 1
),
snap AS (
  SELECT d.load_date AS day, x.update_id, x.contract, x.user_id, x.mac, x.plan, x.status,
         x.updated_at, x.load_date
  FROM day_best d JOIN day_best x ON x.contract = d.contract AND x.load_date <= d.load_date
  QUALIFY row_number() OVER (PARTITION BY d.contract, d.load_date
                             ORDER BY x.updated_at DESC NULLS LAST, x.update_id DESC) = 1
)"""

FINISH = f"""
SELECT {COLS}, valid_from,
       lead(valid_from) OVER (PARTITION BY contract ORDER BY valid_from NULLS FIRST) AS valid_to,
       md5(contract || '|' || coalesce(CAST(CAST(valid_from AS TIMESTAMP) AS VARCHAR), ''))
         AS scd_id
FROM versions"""

CONTRACT_HISTORY_BY_TIMESTAMP_SQL = "WITH " + SNAPSHOTS + """,
flagged AS (
  SELECT *, row_number() OVER w = 1 AS is_first,
         lag(updated_at) OVER w AS prev_time,
         first_value(updated_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS first_time
  FROM snap WINDOW w AS (PARTITION BY contract ORDER BY day)
),
versions AS (
  SELECT *, updated_at AS valid_from FROM flagged
  WHERE is_first OR (coalesce(prev_time < updated_at, false) AND first_time IS NOT NULL)
)""" + FINISH

CONTRACT_HISTORY_BY_CHECK_SQL = "WITH " + SNAPSHOTS + """,
flagged AS (
  SELECT *, row_number() OVER w = 1 AS is_first,
         (lag(user_id) OVER w IS DISTINCT FROM user_id) OR (lag(mac) OVER w IS DISTINCT FROM mac)
         OR (lag(plan) OVER w IS DISTINCT FROM plan)
         OR (lag(status) OVER w IS DISTINCT FROM status) AS changed
  FROM snap WINDOW w AS (PARTITION BY contract ORDER BY day)
),
versions AS (
  SELECT *, CAST(day AS TIMESTAMP) AS valid_from FROM flagged WHERE is_first OR changed
)""" + FINISH
