"""Reference SQL of the publishing jobs whose output does not carry load times."""

from viewscope.jobs.core_sql import CLEAN_CONTENT_LOGS_SQL

REGISTER_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in ["contracts", "keyword_mapping", "user_registrations", "monthly_views",
                 "log_content", "log_search", "contract_updates"])

PUBLISH_CONTENT_BY_DAY_SQL = CLEAN_CONTENT_LOGS_SQL

LOAD_KEYWORD_SEED_SQL = "SELECT keyword, category_std FROM keyword_mapping"

COPY_VIEW_MONTHS_SQL = """
SELECT user_id, contentName, screenName, TotalView, month FROM monthly_views"""
