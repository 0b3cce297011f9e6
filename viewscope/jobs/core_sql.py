"""Reference SQL of the audience-model jobs (DuckDB dialect)."""

from viewscope.jobs.sql_common import with_clean

CLEAN_CONTRACTS_SQL = with_clean() + "\nSELECT contract, user_id, mac FROM clean_contracts"
CLEAN_CONTENT_LOGS_SQL = with_clean() + "\nSELECT * FROM clean_content"
CLEAN_SEARCH_LOGS_SQL = with_clean() + "\nSELECT * FROM clean_search"
CLEAN_REGISTRATIONS_SQL = with_clean() + "\nSELECT id, user_id, created_date FROM clean_regs"
USER_VIEWS_SQL = with_clean() + "\nSELECT * FROM user_views"
VIEW_FACTS_SQL = with_clean() + "\nSELECT * FROM view_facts"
STANDARDIZE_KEYWORD_MAPPING_SQL = with_clean() + "\nSELECT keyword, category_std FROM kw_std"
