"""Per-user metrics: identity spine, top keywords, devices, views, loyalty."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.functions import strict_date, surrogate_key
from viewscope.operators.dedup import keep_first


def identity_spine(registrations_clean: DataFrame, contracts_clean: DataFrame,
                   search_clean: DataFrame, views: DataFrame) -> DataFrame:
    """Every distinct user id of the four cleaned sources, with registration text.

    The null user is kept once if any source has one; it matches no
    registration.  Each source is reduced to distinct ids before the union,
    so the shuffle carries one row per id and source at most.
    """
    ids = (registrations_clean.select("user_id")
           .unionByName(contracts_clean.select("user_id").distinct())
           .unionByName(search_clean.select("user_id").distinct())
           .unionByName(views.select("user_id").distinct())
           .distinct())
    regs = registrations_clean.select("user_id", "created_date")
    return (ids.join(regs, "user_id", "left")
               .select(surrogate_key("user_id").alias("id"), "user_id", "created_date"))


def monthly_top_keyword(search_clean: DataFrame) -> DataFrame:
    """Each user's most searched keyword per calendar month.

    Keywords count exactly as typed; ties go to the smallest keyword.
    """
    counts = (search_clean.filter(F.col("keyword").isNotNull())
              .groupBy("user_id",
                       F.date_trunc("month", "datetime").alias("report_month"),
                       "keyword")
              .count())
    best = keep_first(counts, ["user_id", "report_month"],
                      [F.desc("count"), F.asc("keyword")])
    return best.select("user_id", "report_month", F.col("keyword").alias("most_search"))


def device_summary(spine: DataFrame, contracts_clean: DataFrame,
                   search_clean: DataFrame) -> DataFrame:
    """Per spine user: greatest contract MAC and latest search time.

    Both sides are aggregated to one row per user before the joins.
    """
    macs = (contracts_clean.filter(F.col("mac").isNotNull())
            .groupBy("user_id").agg(F.max("mac").alias("primary_mac_address")))
    last = search_clean.groupBy("user_id").agg(F.max("datetime").alias("last_search_at"))
    return (spine.select("user_id")
            .join(macs, "user_id", "left")
            .join(last, "user_id", "left")
            .select("user_id", "primary_mac_address", "last_search_at"))


def view_summary(facts: DataFrame) -> DataFrame:
    """Per user: total views, distinct months viewed, latest month."""
    return (facts.groupBy("user_id")
            .agg(F.sum("total_view").cast("bigint").alias("total_views_all_time"),
                 F.count_distinct("report_month").alias("active_months_count"),
                 F.max("report_month").alias("latest_view_month")))


def activity_pairs(search_clean: DataFrame, content_clean: DataFrame,
                   contracts_clean: DataFrame, facts: DataFrame,
                   view_year: int = 2022) -> DataFrame:
    """Distinct (user_id, activity_date) pairs from the three activity sources.

    Search days; content days linked to users through the contract list;
    and the first day of each viewed month.  Content logs are reduced to
    distinct (contract, day) before the join, which also defuses a shared
    contract that holds a large share of all logs.
    """
    searches = search_clean.select("user_id", F.to_date("datetime").alias("activity_date"))
    content_days = content_clean.select("contract", "log_date").distinct()
    content = (content_days.join(contracts_clean.select("contract", "user_id"), "contract")
               .select("user_id", F.col("log_date").alias("activity_date")))
    views = facts.select("user_id",
                         F.make_date(F.lit(view_year), F.col("report_month"), F.lit(1))
                         .alias("activity_date"))
    return searches.unionByName(content).unionByName(views).distinct()


def loyalty_metrics(spine: DataFrame, pairs: DataFrame,
                    as_of: str | _dt.date = "2022-08-01") -> DataFrame:
    """Per active spine user: first and last active day, day count, recency, tenure.

    Users without activity get no row.  Recency and tenure may be negative.
    ``as_of`` is an argument, never the clock.
    """
    timeline = (pairs.groupBy("user_id")
                .agg(F.min("activity_date").alias("first_active_date"),
                     F.max("activity_date").alias("last_active_date"),
                     F.count("activity_date").alias("total_active_days")))
    users = spine.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("created_date").alias("registration_date"))
    as_of_date = F.lit(str(as_of)).cast("date")
    return (timeline.join(users, "user_id")
            .select("user_id", "first_active_date", "last_active_date",
                    "total_active_days", "registration_date",
                    F.datediff(as_of_date, "last_active_date").cast("bigint")
                    .alias("days_since_last_activity"),
                    F.datediff("last_active_date", strict_date("registration_date"))
                    .cast("bigint").alias("tenure_days")))
