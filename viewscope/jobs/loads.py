"""Incremental-load and history jobs over the contract change feed and the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.functions import clean_text, lenient_timestamp, path_log_date, strip_space
from viewscope.jobs.core import model
from viewscope.operators import history as h
from viewscope.operators import loads as ld
from viewscope.operators.dedup import desc_all
from viewscope.operators.history_runs import continue_history, snapshot_run
from viewscope.operators.screening import screen_rows
from viewscope.plans.cleaning import clean_search_logs, flatten_content_logs
from viewscope.session import prepare, scratch_dir, store
from viewscope.sources.raw import RawTables

SPLIT_DAY = "2022-06-01"
UPDATE_COLUMNS = ["update_id", "contract", "user_id", "mac", "plan", "status", "updated_at",
                  "load_date"]
CHECKED = ["user_id", "mac", "plan", "status"]


def _updates(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return RawTables(spark, root).contract_updates().select(*UPDATE_COLUMNS)


def _split(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    day = F.lit(SPLIT_DAY).cast("date")
    return (updates.filter(F.col("load_date") < day), updates.filter(F.col("load_date") >= day))


def append_contract_updates(spark: SparkSession, root: str) -> DataFrame:
    """Older updates as the target, newer ones appended (append write)."""
    target, batch = _split(_updates(spark, root))
    dest = scratch_dir(spark, "contract_updates_append")
    target.write.mode("overwrite").parquet(dest)
    ld.append_rows(target.limit(0), batch).write.mode("append").parquet(dest)
    return spark.read.parquet(dest).select(*UPDATE_COLUMNS)


def merge_contract_updates(spark: SparkSession, root: str) -> DataFrame:
    """Current state per contract after upserting each day's batch in load order."""
    updates = _updates(spark, root)
    net = ld.collapse_batches(updates.filter(F.col("load_date").isNotNull()), "contract",
                              "load_date", desc_all("updated_at", "update_id"))
    empty = updates.limit(0)
    return ld.merge_upsert(empty, net, "contract")


def delete_insert_contract_updates(spark: SparkSession, root: str) -> DataFrame:
    """Target rows of contracts present in the batch replaced by the batch rows."""
    target, batch = _split(_updates(spark, root))
    return ld.delete_insert(target, batch, "contract")


OVERWRITE_DAYS = ["2022-04-10", "2022-04-11", "2022-04-12"]
FLAT_COLUMNS = ["_id", "log_date", "contract", "mac_address", "app_name", "total_duration"]


def overwrite_content_days(spark: SparkSession, root: str) -> DataFrame:
    """Three log-day partitions of the flat content table replaced by cleaned rows."""
    m = model(spark, root)
    target = flatten_content_logs(m.raw.log_content()).select(*FLAT_COLUMNS)
    days = [F.lit(d).cast("date") for d in OVERWRITE_DAYS]
    batch = (m.content_clean.filter(F.col("log_date").isin(days))
             .withColumnRenamed("log_id", "_id").select(*FLAT_COLUMNS))
    dest = scratch_dir(spark, "content_days")
    ld.write_partitioned(target, dest, "log_date", cluster=["_id"])
    ld.overwrite_partitions_on_disk(batch, dest, "log_date", partitions=OVERWRITE_DAYS,
                                    cluster=["_id"])
    return spark.read.parquet(dest).select(*FLAT_COLUMNS)


def reload_search_week(spark: SparkSession, root: str, start: str = "2022-07-01",
                       end: str = "2022-07-08") -> DataFrame:
    """One week of cleaned search events reloaded day by day, absorbing late files."""
    prepare(spark)
    raw = RawTables(spark, root).log_search()
    on_time = raw.filter(path_log_date("source_file") == F.to_date(lenient_timestamp("datetime")))
    target = clean_search_logs(on_time)
    source = clean_search_logs(raw)
    dest = scratch_dir(spark, "search_reload")
    ld.write_partitioned(target.withColumn("event_day", F.to_date("datetime")), dest,
                         "event_day", cluster=["event_id"])
    # The cleaned source rows of the reload window are staged once, by day,
    # so each slice reads only its own day instead of re-deduplicating.
    staged = scratch_dir(spark, "search_reload_source")
    window = ld.microbatch_load(source.limit(0), source, "datetime", start, end)
    ld.write_partitioned(window.withColumn("event_day", F.to_date("datetime")), staged,
                         "event_day", cluster=["event_id"])
    staged_rows = spark.read.parquet(staged)
    for lo, _hi in ld.microbatch_slices(start, end, "day"):
        day_rows = staged_rows.filter(F.col("event_day") == F.lit(lo).cast("date"))
        ld.overwrite_partitions_on_disk(day_rows.select(*source.columns, "event_day"),
                                        dest, "event_day", partitions=[lo],
                                        cluster=["event_id"])
    return spark.read.parquet(dest).select(*source.columns)


def new_content_after_max_day(spark: SparkSession, root: str, cutoff: str = "2022-04-20"
                              ) -> DataFrame:
    """Flat content rows newer than the target's greatest log day."""
    prepare(spark)
    flat = flatten_content_logs(RawTables(spark, root).log_content()).select(*FLAT_COLUMNS)
    target = flat.filter(F.col("log_date") <= F.lit(cutoff).cast("date"))
    return ld.rows_after_max_partition(target, flat, "log_date")


def reconcile_update_schema(spark: SparkSession, root: str) -> DataFrame:
    """A batch with a new column appended to an older target that lacks it."""
    target, batch = _split(_updates(spark, root))
    target_old = target.drop("plan")
    t, b = ld.reconcile_schema(target_old, batch, mode="append_new_columns")
    return ld.append_rows(t, b).select(*UPDATE_COLUMNS)


def contract_history_by_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each contract, a new one whenever its update time moves on."""
    feed = _updates(spark, root).filter(F.col("load_date").isNotNull())
    hist = h.history_from_snapshots_by_timestamp(feed, "contract", "load_date", "updated_at",
                                                 "update_id")
    return hist.select(*UPDATE_COLUMNS, "valid_from", "valid_to", "scd_id")


def contract_history_by_check(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each contract, a new one whenever user, MAC, plan or status changes."""
    feed = _updates(spark, root).filter(F.col("load_date").isNotNull())
    hist = h.history_from_snapshots_by_check(feed, "contract", "load_date", "updated_at",
                                             "update_id", CHECKED)
    return hist.select(*UPDATE_COLUMNS, "valid_from", "valid_to", "scd_id")


def subscriber_history(spark: SparkSession, root: str, plan_since: str = SPLIT_DAY) -> DataFrame:
    """History of current subscribers from daily snapshots, departures and returns included.

    Snapshots before ``plan_since`` lack the plan; the history kept until then
    gains the column with the first snapshot that has it.
    """
    feed = _updates(spark, root)
    here = F.coalesce(F.lower(strip_space("status")) != "cancelled", F.lit(True))
    checked = ["user_id", "mac", "status"]

    def run(**days) -> DataFrame:
        return snapshot_run(feed, "contract", "load_date", "updated_at", "update_id", **days)

    kept = store(continue_history(None, run(end=plan_since).drop("plan"), "contract", checked, here),
                 "subscribers")
    return continue_history(kept, run(start=plan_since), "contract", [*checked, "plan"], here).select(
        "contract", "user_id", "mac", "plan", "status", "is_deleted", "valid_from", "valid_to")


def screen_contract_updates(spark: SparkSession, root: str) -> DataFrame:
    """Check each delivery of contract updates, load its sound rows and set the others aside."""
    status = F.lower(clean_text("status"))
    checks = {"no_contract": clean_text("contract").isNull(), "no_time": F.col("updated_at").isNull(),
              "unknown_status": ~status.isin("active", "suspended", "cancelled"),
              "no_owner": (status == "active") & clean_text("user_id").isNull()}
    return screen_rows(_updates(spark, root), checks, "load_date", scratch_dir(spark, "accepted-updates"),
                       scratch_dir(spark, "quarantined-updates"))
