"""Reference SQL of the exact analytics jobs (DuckDB dialect)."""

from viewscope.jobs.sql_common import clean_sql

HOUSEHOLD_GROUPS_SQL = f"""
WITH RECURSIVE owners AS (
  SELECT {clean_sql('contract')} AS contract, {clean_sql('user_id')} AS user_id,
         upper({clean_sql('mac')}) AS mac
  FROM contracts
),
links AS (
  SELECT 'u:' || user_id AS a, 'c:' || contract AS b FROM owners
  WHERE contract IS NOT NULL AND user_id IS NOT NULL
  UNION
  SELECT 'u:' || user_id, 'm:' || mac FROM owners
  WHERE contract IS NOT NULL AND user_id IS NOT NULL AND mac IS NOT NULL
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(start, node) AS (
  SELECT DISTINCT a, a FROM edges WHERE a LIKE 'u:%'
  UNION
  SELECT r.start, e.b FROM reach r JOIN edges e ON r.node = e.a
)
SELECT substr(start, 3) AS user_id, min(substr(node, 3)) AS household_id,
       count(DISTINCT node) AS household_size
FROM reach WHERE node LIKE 'u:%' GROUP BY start"""
