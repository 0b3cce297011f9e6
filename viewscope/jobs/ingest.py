"""Landing and publishing jobs: bronze tables, catalog tables, seeds, copies.

Outputs are written below the session's shared checkpoint folder (a fresh
folder per run) and returned as read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.functions import NULL_KEY_TOKEN
from viewscope.jobs.core import model, shared_model
from viewscope.operators.reshape import select_star
from viewscope.plans.deliveries import DELIVERY_DAY, delivery_report, write_deliveries
from viewscope.session import prepare, scratch_dir
from viewscope.sources import bronze, catalog
from viewscope.sources.raw import RAW_TABLES, RawTables, table_path


def _land(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return bronze.write_bronze(df, scratch_dir(spark, f"bronze-{name}"))


def ingest_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract list as a bronze table with load time and source file."""
    prepare(spark)
    return _land(spark, bronze.ingest_contracts(spark, table_path(root, "contracts")),
                 "contracts")


def ingest_keyword_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Keyword lookup as a bronze table."""
    prepare(spark)
    return _land(spark, bronze.ingest_keyword_mapping(spark, table_path(root, "keyword_mapping")),
                 "keyword_mapping")


def ingest_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations as a bronze table; bad fields become null."""
    prepare(spark)
    return _land(spark, bronze.ingest_registrations(
        spark, table_path(root, "user_registrations")), "user_registrations")


def ingest_monthly_views(spark: SparkSession, root: str) -> DataFrame:
    """The monthly view files as one bronze table tagged by month label."""
    prepare(spark)
    return _land(spark, bronze.ingest_monthly_views(spark, table_path(root, "monthly_views")),
                 "monthly_views")


def ingest_content_logs(spark: SparkSession, root: str) -> DataFrame:
    """Content logs flat, log date from the delivery path."""
    prepare(spark)
    return _land(spark, bronze.ingest_content_logs(spark, table_path(root, "log_content")),
                 "log_content")


def ingest_search_logs(spark: SparkSession, root: str) -> DataFrame:
    """Search logs from nested delivery folders, stored columns kept."""
    prepare(spark)
    return _land(spark, bronze.ingest_search_logs(spark, table_path(root, "log_search")),
                 "log_search")


def register_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register each raw table over its files; row counts read through the tables."""
    prepare(spark)
    counts = None
    for name in RAW_TABLES:
        table = catalog.register_external_table(spark, name, table_path(root, name))
        part = table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def publish_content_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned content logs as a table partitioned by day, clustered by contract.

    The log id comes last in the order, so the rows of one busy contract and day can be split.
    """
    m = model(spark, root)
    dest = scratch_dir(spark, "content_by_day")
    return catalog.publish_table(m.content_clean, "content_by_day", dest,
                                 partition_by=["log_date"], cluster_by=["contract", "log_id"])


def publish_profiles_by_recency(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles as a table partitioned by 30-day ranges of days since last activity.

    ``recency_from`` is the first day of the range; users without activity in
    the last 120 days share the null partition.
    """
    profiles = shared_model(spark, root).customer_360
    return catalog.publish_table(
        profiles, "profiles_by_recency", scratch_dir(spark, "profiles_by_recency"),
        partition_by=["recency_from"], cluster_by=["user_id"],
        partition_ranges={"recency_from": ("days_since_last_activity", 0, 120, 30)})


def content_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files and redelivered rows of every delivery day of the content logs.

    The logs lie in one folder per day; the figures come from the external table over them.
    """
    prepare(spark)
    logs = RawTables(spark, root).log_content()
    path = scratch_dir(spark, "content-deliveries")
    write_deliveries(logs, path)
    table = catalog.register_external_table(
        spark, "content_deliveries", path, partitions=[DELIVERY_DAY],
        columns=logs.withColumn(DELIVERY_DAY, F.lit(None).cast("date")).schema)
    return delivery_report(table)


def publish_profile_view(spark: SparkSession, marts: Mapping[str, str]) -> str:
    """The view ``marts.customer_profiles``: one wide row per customer without ids of people or boxes.

    ``marts`` names the published tables of ``customer_360``, ``content_stats`` and
    ``search_taste``.  ``id`` is the user's key in the identity spine.
    """
    def columns(mart: str, hidden: Sequence[str], prefix: str = "") -> list[str]:
        shown = select_star(spark.table(marts[mart]), exclude=hidden)
        return [f"{mart}.`{c}` AS `{prefix}{c}`" for c in shown.columns]

    shown = [f"md5(coalesce(customer_360.user_id, '{NULL_KEY_TOKEN}')) AS id",
             *columns("customer_360", ["user_id", "contract", "mac_address"]),
             *columns("content_stats", ["contract"], "content_"),
             *columns("search_taste", ["user_id"], "search_")]
    return catalog.publish_sql_view(spark, "marts", "customer_profiles", f"""
        SELECT {', '.join(shown)}
        FROM {marts['customer_360']} AS customer_360
        LEFT JOIN {marts['content_stats']} AS content_stats
          ON content_stats.contract = customer_360.contract
        LEFT JOIN {marts['search_taste']} AS search_taste
          ON search_taste.user_id = customer_360.user_id""")


def profile_view_for_bi(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three marts and the view over them that dashboards read."""
    m = shared_model(spark, root)
    marts = {}
    for mart in ("content_stats", "search_taste", "customer_360"):
        marts[mart] = f"default.{mart}"
        m.use(mart, catalog.publish_table(getattr(m, mart), marts[mart], scratch_dir(spark, mart)))
    return spark.table(publish_profile_view(spark, marts))


def load_keyword_seed(spark: SparkSession, root: str) -> DataFrame:
    """The keyword map written as delimited text, loaded back as a typed seed table."""
    prepare(spark)
    kw = RawTables(spark, root).keyword_mapping().select("keyword", "category_std")
    text = catalog.write_seed_file(kw, scratch_dir(spark, "keyword_seed_csv"))
    return catalog.load_seed(spark, text, "keyword_seed", scratch_dir(spark, "keyword_seed"),
                             column_types={"keyword": "string", "category_std": "string"})


def copy_view_months(spark: SparkSession, root: str) -> DataFrame:
    """The monthly views copied into one table, whatever months they hold (replace mode)."""
    prepare(spark)
    views = RawTables(spark, root).monthly_views().select(
        "user_id", "contentName", "screenName", "TotalView", "month")
    return catalog.copy_tables([views], scratch_dir(spark, "view_months"), mode="overwrite")
