"""Audience figures for dashboards: searches by hour and dimension, viewing by plan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.functions import strip_space
from viewscope.jobs.core import model
from viewscope.operators import loads
from viewscope.operators.asof import add_value_in_force
from viewscope.operators.reshape import date_spine, union_relations
from viewscope.plans.marts import content_type
from viewscope.session import scratch_dir, store


def hourly_search_traffic(spark: SparkSession, root: str, start: str = "2022-06-01",
                          end: str = "2022-08-01", grain: str = "day") -> DataFrame:
    """Searches and searching users in every hour of a period, hours without any included.

    The table is partitioned by day and loaded in slices of a day.  Events count by
    their own time, so those delivered late are in the slice of their day.
    """
    events = model(spark, root).searches("datetime", "user_id")
    inside = ((F.col("datetime") >= F.lit(start).cast("timestamp"))
              & (F.col("datetime") < F.lit(end).cast("timestamp")))
    staged = scratch_dir(spark, "searches-by-day")
    loads.write_partitioned(events.filter(inside).withColumn("day", F.to_date("datetime")), staged,
                            "day", cluster=["datetime"])
    by_day = spark.read.schema("datetime timestamp, user_id string, day date").parquet(staged)

    def hours(first: str, last: str) -> DataFrame:
        # Every hour joins the events as a row that counts for nothing, so none is missing.
        every = date_spine(spark, "hour", first, last).select(
            F.col("date_hour").alias("hour_start"), F.lit(None).cast("string").alias("user_id"),
            F.lit(0).alias("_n"))
        searched = (by_day.filter((F.col("day") >= F.lit(first).cast("date"))
                                  & (F.col("day") < F.lit(last).cast("date")))
                    .select(F.date_trunc("hour", "datetime").alias("hour_start"), "user_id",
                            F.lit(1).alias("_n")))
        return (every.unionByName(searched).groupBy("hour_start")
                .agg(F.sum("_n").alias("searches"), F.count_distinct("user_id").alias("searchers")))

    table = scratch_dir(spark, "hourly-searches")
    loads.reload_slices_on_disk(hours, table, "day", start, end, grain)
    return (spark.read.schema("hour_start timestamp, searches bigint, searchers bigint, day date")
            .parquet(table).drop("day"))


AUDIENCE_DIMENSIONS = ["month_start", "platform", "network_type", "proxy_isp"]


def search_audience_cube(spark: SparkSession, root: str) -> DataFrame:
    """Searches and searching users by month, platform, network and provider, with all subtotals.

    ``grouped_by`` names the dimensions of a row; a null in one of them is a value.
    A user's combinations of values are brought together once.  Each of the sixteen
    subtotals then takes the distinct ones from that list, so users need not be
    moved again for every subtotal.
    """
    texts = [F.lower(strip_space(c)).alias(c) for c in AUDIENCE_DIMENSIONS[1:]]
    per_user = store(model(spark, root).searches("datetime", "user_id", *AUDIENCE_DIMENSIONS[1:])
                     .groupBy(F.trunc("datetime", "month").alias("month_start"), *texts, "user_id")
                     .agg(F.count(F.lit(1)).alias("_n")), "searches-per-user")
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in AUDIENCE_DIMENSIONS])
    searches = (per_user.groupBy(*AUDIENCE_DIMENSIONS).agg(F.sum("_n").alias("_n")).cube(*AUDIENCE_DIMENSIONS)
                .agg(grouped_by.alias("grouped_by"), F.sum("_n").alias("searches"))
                .select("grouped_by", *AUDIENCE_DIMENSIONS, "searches", F.lit(0).alias("searchers")))

    def distinct_in(subset: Sequence[str]) -> Column:
        return F.array_distinct(F.transform("_seen", lambda s: F.struct(
            F.lit(",".join(subset)).alias("grouped_by"),
            *[F.when(F.lit(c in subset), s[c]).alias(c) for c in AUDIENCE_DIMENSIONS])))

    subsets = [s for n in range(len(AUDIENCE_DIMENSIONS) + 1) for s in combinations(AUDIENCE_DIMENSIONS, n)]
    searchers = (per_user.groupBy("user_id").agg(F.collect_list(F.struct(*AUDIENCE_DIMENSIONS)).alias("_seen"))
                 .select(F.inline(F.flatten(F.array(*map(distinct_in, subsets)))))
                 .groupBy("grouped_by", *AUDIENCE_DIMENSIONS)
                 .agg(F.lit(0).alias("searches"), F.count(F.lit(1)).alias("searchers")))
    return (searches.unionByName(searchers).groupBy("grouped_by", *AUDIENCE_DIMENSIONS)
            .agg(F.sum("searches").alias("searches"), F.sum("searchers").alias("searchers")))


def plan_viewing_mix(spark: SparkSession, root: str) -> DataFrame:
    """What subscribers watch, by the plan that their contract had on the day of the log."""
    m = model(spark, root)
    per_day = (m.content_clean
               .groupBy("contract", "log_date",
                        F.coalesce(content_type("app_name"), F.lit("Other")).alias("content_type"))
               .agg(F.count(F.lit(1)).alias("logs"), F.sum("total_duration").alias("watch_seconds")))
    planned = add_value_in_force(per_day, m.raw.contract_updates(), "contract", "log_date", "updated_at",
                                 "plan", ["load_date", "update_id"])
    return (planned.groupBy("plan", "content_type")
            .agg(F.sum("logs").alias("logs"), F.count_distinct("contract").alias("contracts"),
                 F.sum("watch_seconds").cast("bigint").alias("watch_seconds")))


def activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every dated trace of each user in one table: registration, searches, viewing, monthly views.

    A content log belongs to the users that its contract is listed for.  Days count
    as midnight; a registration text that is no date or time gives a null time.
    """
    m = model(spark, root)
    registered = strip_space("created_date")
    owners = m.contracts_clean.select("contract", "user_id")
    month = F.concat(F.lit(f"{m.view_year}-"), "report_month", F.lit("-1"))
    sources = {
        "registration": m.registrations_clean.select("user_id", F.when(
            registered.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"),
            registered.try_cast("timestamp")).alias("activity_time")),
        "search": m.searches("user_id", "datetime", "keyword").select(
            "user_id", F.col("datetime").alias("activity_time"), F.col("keyword").alias("detail")),
        "viewing": m.content_clean.join(owners, "contract").select(
            "user_id", F.col("log_date").alias("activity_time"), F.col("app_name").alias("detail"),
            F.col("total_duration").alias("amount")),
        "month": m.view_facts.select(
            "user_id", month.try_cast("date").alias("activity_time"),
            F.col("content_name").alias("detail"), F.col("total_view").alias("amount")),
    }
    return union_relations(sources, source_column="source", where="user_id IS NOT NULL",
                           overrides={"activity_time": "timestamp", "amount": "bigint"})
