"""Jobs of the audience model: cleaned tables, metrics and marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewscope.plans.model import AudienceModel
from viewscope.session import prepare
from viewscope.sources.raw import RawTables


def model(spark: SparkSession, root: str, **settings) -> AudienceModel:
    prepare(spark)
    return AudienceModel(RawTables(spark, root), **settings)


# Cleaned layers that are costly to rebuild (each holds a dedup shuffle of
# a log table or of all user ids) and that several consumers of the
# profile marts read, in dependency order.  Contracts, registrations and
# views are cheap to rebuild and stay lazy.
SHARED_LAYERS = [["search_clean", "content_clean"], "spine"]
# The search columns that profiles and sessions are made of.
PROFILE_SEARCH_COLUMNS = ("event_id", "user_id", "datetime", "keyword")


def shared_model(spark: SparkSession, root: str, layers: list | None = None,
                 search_columns: Sequence[str] | None = PROFILE_SEARCH_COLUMNS) -> AudienceModel:
    """A model whose shared cleaned layers are stored once for this run.

    ``layers`` lists waves of independent layers (see ``materialize``);
    ``search_columns`` are those stored of the searches, None for all.
    """
    from viewscope.session import scratch_dir
    m = model(spark, root, search_columns=search_columns)
    return m.materialize(layers or SHARED_LAYERS, scratch_dir(spark, "layers"))


def clean_contracts(spark: SparkSession, root: str) -> DataFrame:
    """One device row per contract with cleaned ids."""
    return model(spark, root).contracts_clean


def clean_content_logs(spark: SparkSession, root: str) -> DataFrame:
    """Content logs deduplicated by log id, latest delivery kept."""
    return model(spark, root).content_clean


def clean_search_logs(spark: SparkSession, root: str) -> DataFrame:
    """Search events deduplicated by event id, times parsed leniently."""
    return model(spark, root).search_clean


def clean_registrations(spark: SparkSession, root: str) -> DataFrame:
    """One row per user with the earliest registration text and a key."""
    return model(spark, root).registrations_clean


def user_views(spark: SparkSession, root: str) -> DataFrame:
    """The three monthly view files stacked with an integer month."""
    return model(spark, root).user_views


def view_facts(spark: SparkSession, root: str) -> DataFrame:
    """Views with a known user and content name."""
    return model(spark, root).view_facts


def standardize_keyword_mapping(spark: SparkSession, root: str) -> DataFrame:
    """One category per case- and space-insensitive keyword."""
    return model(spark, root).keyword_mapping_std


def identity_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct user of registrations, contracts, searches and views."""
    return model(spark, root).spine


def monthly_top_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most searched keyword per month."""
    return model(spark, root).top_keywords


def device_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per spine user: greatest contract MAC and latest search time."""
    return shared_model(spark, root, ["search_clean"]).devices


def view_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: total views, months viewed, latest month."""
    return model(spark, root).view_summary


def loyalty_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per active user: first/last day, active days, recency and tenure."""
    return shared_model(spark, root, ["search_clean"]).loyalty


def content_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: active days, watch time per type, main type, taste."""
    return model(spark, root).content_stats


def search_taste(spark: SparkSession, root: str) -> DataFrame:
    """June versus July top-keyword category per user."""
    return model(spark, root).search_taste


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per known user with a lifecycle segment."""
    return shared_model(spark, root).customer_360


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Full reload to bronze, cleaned layers, marts and checks; returns customer 360."""
    from viewscope.plans.refresh import refresh_marts as run
    from viewscope.session import scratch_dir
    prepare(spark)
    return run(spark, root, scratch_dir(spark, "refresh")).customer_360
