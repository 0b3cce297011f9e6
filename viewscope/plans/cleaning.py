"""Cleaning and deduplication of the six raw sources, and the fact views.

Every dedup ranks on the *raw* values and filters afterwards: padded
spellings of one id rank separately, the placeholder ``NULL`` outranks real
values, and a group whose winner turns out invalid disappears entirely.
Ties the ranking leaves open are broken on the remaining columns, greatest
first with nulls lowest, so results never depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.functions import (
    clean_text, keyword_key, lenient_timestamp, month_number, surrogate_key,
)
from viewscope.operators.dedup import desc_all, keep_first
from viewscope.sources.bronze import flatten_content


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """One device row per raw contract text, ids cleaned.

    The row with the greatest raw MAC wins (ties: greatest raw user id); rows
    whose cleaned contract or user id is null are then dropped.
    """
    best = keep_first(contracts.select("contract", "user_id", "mac"), ["contract"],
                      desc_all("mac", "user_id"))
    return (best.select(clean_text("contract").alias("contract"),
                        clean_text("user_id").alias("user_id"),
                        clean_text("mac").alias("mac"))
                .filter(F.col("contract").isNotNull() & F.col("user_id").isNotNull()))


def flatten_content_logs(log_content: DataFrame) -> DataFrame:
    """Flat content rows with the log day taken from the delivery path."""
    return flatten_content(log_content)


def clean_content_logs(log_content: DataFrame) -> DataFrame:
    """One row per log id: the latest delivery, contract and MAC cleaned.

    Accepts raw logs (nested ``_source``) or already flattened ones.
    """
    flat = (flatten_content_logs(log_content) if "_source" in log_content.columns
            else log_content)
    flat = flat.select("_id", "log_date", "contract", "mac_address", "app_name",
                       "total_duration").filter(F.col("_id").isNotNull())
    best = keep_first(flat, ["_id"], desc_all("log_date", "contract", "mac_address",
                                             "app_name", "total_duration"))
    return (best.select(
                F.col("_id").alias("log_id"),
                F.col("log_date"),
                F.nullif(clean_text("contract"), F.lit("0")).alias("contract"),
                clean_text("mac_address").alias("mac_address"),
                F.col("app_name"),
                F.col("total_duration"))
            .filter(F.col("contract").isNotNull()))


SEARCH_COLUMNS = ["event_id", "datetime", "user_id", "keyword", "category", "proxy_isp",
                  "platform", "network_type", "action", "user_plans_map"]
# Raw columns that rank the rows of one event id, the most important first.
SEARCH_RANKING = ["datetime", "user_id", "keyword", "source_file", "category", "platform",
                  "proxy_isp", "networkType", "action", "userPlansMap"]
RAW_SEARCH_NAMES = {"event_id": "eventID", "network_type": "networkType",
                    "user_plans_map": "userPlansMap"}


def clean_search_logs(log_search: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per raw event id: greatest raw time text wins, then cleaned.

    All null event ids form one group.  Time text is parsed leniently; rows
    with no parsable time or no user are dropped after the ranking.

    ``columns`` names the cleaned columns to return (all by default).  The
    ranking stops at the last of them, as rows that tie up to there agree on
    every returned value; the scan and the shuffle leave the rest out.
    """
    columns = list(columns or SEARCH_COLUMNS)
    used = list(dict.fromkeys([*columns, "datetime", "user_id"]))
    raw = {c: RAW_SEARCH_NAMES.get(c, c) for c in used}
    last = max(SEARCH_RANKING.index(r) for r in raw.values() if r in SEARCH_RANKING)
    best = keep_first(log_search, ["eventID"], desc_all(*SEARCH_RANKING[:last + 1]))
    cleaned = {"datetime": lenient_timestamp("datetime"), "user_id": clean_text("user_id")}
    return (best.select(*[cleaned.get(c, F.col(raw[c])).alias(c) for c in used])
            .filter(F.col("datetime").isNotNull() & F.col("user_id").isNotNull())
            .select(*columns))


def clean_registrations(registrations: DataFrame) -> DataFrame:
    """One row per cleaned user id with the smallest registration text.

    The text is not parsed, so the minimum is by code point.  The
    placeholder ``NULL`` passes the raw null filter and forms a null user.
    """
    return (registrations
            .filter(F.col("log_user_id").isNotNull())
            .groupBy(clean_text("log_user_id").alias("user_id"))
            .agg(F.min("created_date").alias("created_date"))
            .select(surrogate_key("user_id").alias("id"), "user_id", "created_date"))


def user_views(monthly_views: DataFrame) -> DataFrame:
    """Stacked monthly views with an integer report month; repeats kept."""
    return (monthly_views
            .filter(F.col("user_id").isNotNull())
            .select(clean_text("user_id").alias("user_id"),
                    F.col("contentName").alias("content_name"),
                    F.col("screenName").alias("screen_name"),
                    F.col("TotalView").cast("bigint").alias("total_view"),
                    month_number("month").alias("report_month")))


def view_facts(views: DataFrame) -> DataFrame:
    """Views with a known user and content name."""
    return views.filter(F.col("user_id").isNotNull() & (F.col("user_id") != "NULL")
                        & F.col("content_name").isNotNull())


def standardize_keyword_mapping(keyword_mapping: DataFrame) -> DataFrame:
    """One category per keyword key (lower-cased, stripped).

    The greatest category wins, ties to the greatest raw keyword; the
    winner keeps its own spelling.
    """
    keyed = keyword_mapping.select("keyword", "category_std",
                                   keyword_key("keyword").alias("_key"))
    return keep_first(keyed, ["_key"], desc_all("category_std", "keyword")).drop("_key")


def content_facts(clean_content: DataFrame) -> DataFrame:
    """The content columns of logs that have a contract."""
    return clean_content.filter(F.col("contract").isNotNull())


def search_facts(clean_search: DataFrame) -> DataFrame:
    """Search facts with a user and a time."""
    return (clean_search
            .select("event_id", "user_id", F.col("datetime").alias("search_datetime"),
                    "keyword", "category", "platform", "network_type")
            .filter(F.col("user_id").isNotNull() & F.col("search_datetime").isNotNull()))


def contract_bridge(clean_contracts_df: DataFrame) -> DataFrame:
    """contract, mac, user_id: the link from content logs to users."""
    return clean_contracts_df.select("contract", "mac", "user_id")
