"""Jobs that follow rows and profiles through the model: losses, changes, moves between segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.functions import path_log_date
from viewscope.jobs.core import PROFILE_SEARCH_COLUMNS, model
from viewscope.operators.changes import table_changes
from viewscope.operators.reshape import union_by_pattern
from viewscope.plans.cleaning import clean_search_logs
from viewscope.plans.losses import account_for_rows, cleaning_rules
from viewscope.plans.marts import lifecycle_segment
from viewscope.session import prepare, scratch_dir, store
from viewscope.sources.catalog import day_tables
from viewscope.sources.raw import RawTables


def cleaning_losses(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each raw table the cleaning keeps, and why the others are set aside."""
    prepare(spark)
    raw = RawTables(spark, root)
    return account_for_rows({name: raw.read(name) for name in cleaning_rules()},
                            scratch_dir(spark, "cleaning-losses"))


def profile_update_feed(spark: SparkSession, root: str, since: str = "2022-07-25") -> DataFrame:
    """Customer profiles that the search deliveries from ``since`` on add, change or remove.

    Profiles are computed only for the users of events that these deliveries
    add, replace or take away.
    """
    whole = model(spark, root, search_columns=PROFILE_SEARCH_COLUMNS)
    late = F.coalesce(path_log_date("source_file") >= F.lit(since).cast("date"), F.lit(False))
    searches = [store(clean_search_logs(logs, PROFILE_SEARCH_COLUMNS), "feed-searches")
                for logs in (whole.raw.log_search().filter(~late), whole.raw.log_search())]
    old, new = searches
    users = store(old.subtract(new).unionByName(new.subtract(old)).select("user_id").distinct(),
                  "feed-users")
    before, after = (whole.of_users(users, s).customer_360 for s in searches)
    return table_changes(before, after, "user_id")


SEGMENT_DATES = ("2022-05-01", "2022-06-01", "2022-07-01", "2022-08-01")


def segment_moves(spark: SparkSession, root: str, dates: Sequence[str] = SEGMENT_DATES) -> DataFrame:
    """Users per pair of lifecycle segments held at neighbouring dates.

    One pass over the activity days gives the state at all dates.
    """
    m = model(spark, root, search_columns=("user_id", "datetime"))
    m.use("search_clean", store(m.search_clean, "segment-searches"))
    days = [F.lit(d).cast("date") for d in dates]
    active = m.activity.groupBy("user_id").agg(*[
        agg(F.when(F.col("activity_date") < day, F.col("activity_date"))).alias(f"{name}{i}")
        for i, day in enumerate(days) for agg, name in ((F.max, "last"), (F.count, "days"))])
    owners = m.contracts_clean.select("user_id").distinct().withColumn("_owner", F.lit(True))
    users = (m.spine.select("user_id").join(active, "user_id", "left").join(owners, "user_id", "left"))
    held = [lifecycle_segment(F.col("_owner").isNotNull(), F.datediff(day, f"last{i}"), F.col(f"days{i}"))
            for i, day in enumerate(days)]
    moves = F.array(*[F.struct(later.alias("as_of"), a.alias("from_segment"), b.alias("to_segment"))
                      for later, a, b in zip(days[1:], held, held[1:])])
    return (users.select(F.inline(moves)).groupBy("as_of", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("users")))


def stack_search_day_tables(spark: SparkSession, root: str) -> DataFrame:
    """Search logs kept as a table per delivery day in monthly schemas, stacked by name pattern."""
    prepare(spark)
    logs = RawTables(spark, root).log_search()
    digits = F.regexp_extract("source_file", r"\d{8}", 0)
    dated = F.coalesce(digits, F.lit("")) != ""
    schema = F.when(dated, F.concat(F.lit("raw_"), F.left(digits, F.lit(6)))).otherwise("raw_undated")
    table = F.when(dated, F.concat(F.lit("search_"), digits)).otherwise("search_undated")
    with day_tables(logs, schema, table, scratch_dir(spark, "search-days")):
        return union_by_pattern(spark, "SEARCH_%", "RAW_%", exclude="%UNDATED")
