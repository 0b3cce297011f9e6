"""Data-quality jobs: named checks over the raw and cleaned tables.

Every check returns its violations; an empty result means it passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.functions import month_number
from viewscope.jobs.core import model, shared_model
from viewscope.operators import quality as q
from viewscope.operators.windows import with_neighbour
from viewscope.plans.cleaning import flatten_content_logs
from viewscope.plans.marts import KNOWN_APPS, SEGMENT_NAMES, TASTE_STATUSES
from viewscope.plans.model import AudienceModel
from viewscope.session import prepare, scratch_dir
from viewscope.sources import bronze, catalog, schemas
from viewscope.sources.raw import RawTables, table_path

AS_OF = "2022-08-01"


def _search_days(m: AudienceModel) -> DataFrame:
    return m.search_clean.withColumn("search_date", F.to_date("datetime"))


def check_view_user_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Stacked view rows whose cleaned user id is null."""
    return q.check_not_null(model(spark, root).user_views, "user_id")


def check_contract_unique(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned contract values occurring more than once."""
    return q.check_unique(model(spark, root).contracts_clean, "contract")


def check_app_names_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Raw content app names outside the known applications, with counts."""
    logs = model(spark, root).raw.log_content().select(F.col("_source.AppName").alias("app"))
    return q.check_accepted_values(logs, "app", KNOWN_APPS)


def check_content_contract_known(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned content logs whose contract is not in the cleaned contract list."""
    m = model(spark, root)
    return (q.check_relationships(m.content_clean, "contract", m.contracts_clean, "contract")
            .select("log_id", "contract"))


def check_active_days_range(spark: SparkSession, root: str) -> DataFrame:
    """Content stats rows with active days outside 0..31."""
    return (q.check_accepted_range(model(spark, root).content_stats, "active_days", 0, 31)
            .select("contract", "active_days"))


def check_view_counts_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """View rows with a negative view count."""
    return q.check_expression(model(spark, root).user_views, F.col("total_view") >= 0)


def check_search_day_has_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Search days on which no event carries a keyword."""
    return q.check_at_least_one(_search_days(model(spark, root)), "keyword",
                                by=["search_date"])


def check_contract_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose log count differs from their contract-list count."""
    m = model(spark, root)
    return q.check_cardinality_equality(m.content_clean, "contract", m.contracts_clean,
                                        "contract")


def check_month_rowcounts(spark: SparkSession, root: str) -> DataFrame:
    """Months whose raw and stacked view row counts differ."""
    m = model(spark, root)
    raw = m.raw.monthly_views().select(month_number("month").alias("report_month"))
    return (q.check_equal_rowcount(raw, m.user_views.select("report_month"),
                                   by=["report_month"])
            .select("report_month", "count_a", "count_b", "diff"))


def check_stats_fewer_than_logs(spark: SparkSession, root: str) -> DataFrame:
    """Content stats must have strictly fewer rows than the cleaned logs."""
    m = model(spark, root)
    return q.check_fewer_rows_than(m.content_stats, m.content_clean)


def check_bronze_contracts_equal(spark: SparkSession, root: str) -> DataFrame:
    """Rows on one side only between bronze and raw contracts."""
    prepare(spark)
    dest = scratch_dir(spark, "bronze-contracts")
    landed = bronze.write_bronze(
        bronze.ingest_contracts(spark, table_path(root, "contracts")), dest)
    raw = RawTables(spark, root).contracts()
    cols = ["contract", "user_id", "mac"]
    return q.check_equality(landed.select(*cols), raw.select(*cols), cols)


def contract_versions(updates: DataFrame) -> DataFrame:
    """Versions of each contract from its change feed.

    Identical changes count once; ``valid_to`` is the next version's
    ``updated_at`` (null for the latest).
    """
    distinct = (updates.filter(F.col("contract").isNotNull() & F.col("updated_at").isNotNull())
                .select("contract", "updated_at", "user_id", "mac", "plan", "status")
                .distinct())
    nxt = with_neighbour(distinct, ["contract"], ["updated_at"], ["updated_at"], "next",
                         prefix="__next_")
    return nxt.select("contract", "user_id", "mac", "plan", "status",
                      F.col("updated_at").alias("valid_from"),
                      F.col("__next_updated_at").alias("valid_to"))


def check_contract_history_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Contract versions that overlap, leave gaps or are empty."""
    prepare(spark)
    versions = contract_versions(RawTables(spark, root).contract_updates())
    return (q.check_exclusive_ranges(versions, "valid_from", "valid_to", by=["contract"],
                                     gaps="not_allowed", zero_length=False, open_upper=True)
            .select("contract", "valid_from", "valid_to"))


def check_bad_contract_texts(spark: SparkSession, root: str) -> DataFrame:
    """Raw content contract values that are placeholders."""
    logs = model(spark, root).raw.log_content().select(
        F.col("_source.Contract").alias("contract"))
    return q.check_not_accepted_values(logs, "contract", ["0", "NULL", ""])


def check_platform_not_constant(spark: SparkSession, root: str) -> DataFrame:
    """Search days on which every event reports the same platform."""
    return (q.check_not_constant(_search_days(model(spark, root)), "platform",
                                 by=["search_date"])
            .select("search_date", "platform"))


def check_keyword_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Search events whose keyword is empty or only white space."""
    return (q.check_not_empty_string(model(spark, root).search_clean, "keyword")
            .select("event_id", "user_id", "keyword"))


def check_keyword_null_share(spark: SparkSession, root: str) -> DataFrame:
    """Search days where fewer than 90% of events carry a keyword."""
    return q.check_not_null_proportion(_search_days(model(spark, root)), "keyword", 0.9, 1.0,
                                       by=["search_date"])


def check_search_recency(spark: SparkSession, root: str) -> DataFrame:
    """Platforms whose latest search is older than two days before the cut-off."""
    return q.check_recency(model(spark, root).searches("datetime", "platform"), "datetime", "day", 2, AS_OF,
                           by=["platform"])


def check_july_searchers_known(spark: SparkSession, root: str) -> DataFrame:
    """July 2022 search events whose user is missing from the identity spine."""
    m = model(spark, root)
    july = (F.col("datetime") >= F.lit("2022-07-01").cast("timestamp")) & \
           (F.col("datetime") < F.lit("2022-08-01").cast("timestamp"))
    return (q.check_relationships_where(m.search_clean, "user_id", m.spine, "user_id",
                                        from_condition=july)
            .select("event_id", "user_id"))


def check_content_days_sequential(spark: SparkSession, root: str) -> DataFrame:
    """Content-log days that do not follow the previous day by exactly one day."""
    days = (model(spark, root).content_clean.select("log_date")
            .filter(F.col("log_date").isNotNull()).distinct())
    return q.check_sequential(days, "log_date", step=1, unit="day")


def check_views_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (user, content, screen, month) rows in the raw views."""
    return q.check_unique_combination(RawTables(spark, root).monthly_views(),
                                      ["user_id", "contentName", "screenName", "month"])


def search_column_failures(spark: SparkSession, root: str) -> DataFrame:
    """Null and duplicate counts for several raw search columns at once."""
    return q.check_columns(RawTables(spark, root).log_search(),
                           not_null=["eventID", "datetime", "user_id", "keyword", "platform"],
                           unique=["eventID", "user_id"])


def source_freshness(spark: SparkSession, root: str, as_of: str = "2022-08-01 00:00:00"
                     ) -> DataFrame:
    """Latest event time per raw source as of a given instant."""
    m = model(spark, root)
    parts = [
        ("log_search", q.source_freshness(m.search_clean, "datetime", as_of)),
        ("log_content", q.source_freshness(flatten_content_logs(m.raw.log_content()),
                                           "log_date", as_of)),
        ("contract_updates", q.source_freshness(m.raw.contract_updates(), "updated_at", as_of)),
    ]
    out = None
    for name, frame in parts:
        frame = frame.select(F.lit(name).alias("source_name"), "max_loaded_at",
                             "snapshotted_at")
        out = frame if out is None else out.unionByName(frame)
    return out


def declared_checks(m: AudienceModel) -> list:
    """The 48 declared checks of the cleaned tables and marts, by name.

    The facts and the bridge are rows of cleaned tables, so their ids are counted
    with those of the tables they come from.
    """
    from viewscope.plans.cleaning import contract_bridge, content_facts, search_facts
    cc, sc, ct = m.contracts_clean, m.search_clean, m.content_clean
    uv, regs, kw = m.user_views, m.registrations_clean, m.raw.keyword_mapping()
    spine, bridge = m.spine, contract_bridge(m.contracts_clean)
    sf, cf, vf = search_facts(sc), content_facts(ct), m.view_facts
    std, c360, stats, taste = (m.keyword_mapping_std, m.customer_360, m.content_stats,
                               m.search_taste)
    un, rel = q.UniqueCheck, q.RelationCheck

    def nn(name, df, col):
        return q.not_null_check(name, df, col)

    return [
        nn("clean_contracts.not_null.contract", cc, "contract"),
        nn("clean_contracts.not_null.user_id", cc, "user_id"),
        un("clean_contracts.unique.contract", cc, "contract"),
        nn("clean_search_logs.not_null.event_id", sc, "event_id"),
        nn("clean_search_logs.not_null.user_id", sc, "user_id"),
        nn("clean_search_logs.not_null.datetime", sc, "datetime"),
        un("clean_search_logs.unique.event_id", sc, "event_id"),
        nn("clean_content_logs.not_null.log_id", ct, "log_id"),
        nn("clean_content_logs.not_null.contract", ct, "contract"),
        nn("clean_content_logs.not_null.log_date", ct, "log_date"),
        un("clean_content_logs.unique.log_id", ct, "log_id"),
        nn("user_views.not_null.user_id", uv, "user_id"),
        nn("user_views.not_null.report_month", uv, "report_month"),
        q.accepted_values_check("user_views.accepted_values.report_month", uv, "report_month",
                                [4, 5, 6]),
        nn("clean_registrations.not_null.id", regs, "id"),
        nn("clean_registrations.not_null.user_id", regs, "user_id"),
        un("clean_registrations.unique.id", regs, "id"),
        un("clean_registrations.unique.user_id", regs, "user_id"),
        nn("keyword_mapping.not_null.keyword", kw, "keyword"),
        nn("keyword_mapping.not_null.category_std", kw, "category_std"),
        nn("identity_spine.not_null.user_id", spine, "user_id"),
        un("identity_spine.unique.user_id", spine, "user_id"),
        nn("contract_bridge.not_null.contract", bridge, "contract"),
        nn("contract_bridge.not_null.user_id", bridge, "user_id"),
        un("contract_bridge.unique.contract", cc, "contract"),
        rel("contract_bridge.relationships.user_id", bridge, "user_id", spine, "user_id"),
        nn("search_facts.not_null.event_id", sf, "event_id"),
        nn("search_facts.not_null.user_id", sf, "user_id"),
        un("search_facts.unique.event_id", sc, "event_id",
           "user_id IS NOT NULL AND datetime IS NOT NULL"),
        rel("search_facts.relationships.user_id", sf, "user_id", spine, "user_id"),
        nn("content_facts.not_null.log_id", cf, "log_id"),
        nn("content_facts.not_null.contract", cf, "contract"),
        un("content_facts.unique.log_id", ct, "log_id", "contract IS NOT NULL"),
        rel("content_facts.relationships.contract", cf, "contract", bridge, "contract"),
        nn("view_facts.not_null.user_id", vf, "user_id"),
        rel("view_facts.relationships.user_id", vf, "user_id", spine, "user_id"),
        nn("standardized_mapping.not_null.keyword", std, "keyword"),
        un("standardized_mapping.unique.keyword", std, "keyword"),
        nn("customer_360.not_null.user_id", c360, "user_id"),
        un("customer_360.unique.user_id", c360, "user_id"),
        q.accepted_values_check("customer_360.accepted_values.customer_lifecycle_segment", c360,
                                "customer_lifecycle_segment", SEGMENT_NAMES),
        nn("content_stats.not_null.contract", stats, "contract"),
        un("content_stats.unique.contract", stats, "contract"),
        rel("content_stats.relationships.contract", stats, "contract", bridge, "contract"),
        q.accepted_range_check("content_stats.accepted_range.active_days", stats,
                               "active_days", 0, 31),
        nn("search_taste.not_null.user_id", taste, "user_id"),
        rel("search_taste.relationships.user_id", taste, "user_id", spine, "user_id"),
        q.accepted_values_check("search_taste.accepted_values.taste_status", taste,
                                "taste_status", TASTE_STATUSES),
    ]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per declared check: failures, should_warn, should_error."""
    # The marts feed several checks each, so they are stored once as well.
    m = shared_model(spark, root, [["search_clean", "content_clean"],
                                   ["spine", "content_stats"], "search_taste", "customer_360"],
                     search_columns=None)
    return q.quality_report(declared_checks(m))


def publish_customer_360_checked(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer 360 mart only if it meets its declared contract."""
    m = shared_model(spark, root)
    dest = scratch_dir(spark, "customer_360")
    return catalog.publish_with_contract(m.customer_360, "customer_360_checked", dest,
                                         schemas.CUSTOMER_360, required=["user_id"])
