"""Streaming jobs, run to completion over the files present (available-now).

Each run takes fresh sink and checkpoint folders below the session's shared
checkpoint folder; a long-running deployment passes fixed folders to the
``viewscope.streaming`` functions instead and restarts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.session import prepare, scratch_dir
from viewscope.sources.raw import table_path
from viewscope.streaming import ingest as si
from viewscope.streaming import search as ss


def stream_new_content_files(spark: SparkSession, root: str) -> DataFrame:
    """Content-log files appended to bronze as they arrive, each row once."""
    prepare(spark)
    base = scratch_dir(spark, "stream-content")
    q = si.stream_content_files(spark, table_path(root, "log_content"), f"{base}/bronze",
                                f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/bronze")


def stream_search_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, deduplicated search events kept current as logs stream in."""
    prepare(spark)
    base = scratch_dir(spark, "stream-search")
    q = ss.start_search_dedup(spark, table_path(root, "log_search"), f"{base}/changes",
                              f"{base}/checkpoint")
    q.awaitTermination()
    return ss.current_search_events(spark, f"{base}/changes")


def stream_hourly_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches per hour and keyword key, following late replacements."""
    prepare(spark)
    base = scratch_dir(spark, "stream-hourly")
    q = ss.start_search_dedup(spark, table_path(root, "log_search"), f"{base}/changes",
                              f"{base}/checkpoint")
    q.awaitTermination()
    return ss.hourly_keyword_counts(spark, f"{base}/changes")


def stream_trending_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten keywords rising most on each day against the week before."""
    prepare(spark)
    base = scratch_dir(spark, "stream-trending")
    q = ss.start_search_dedup(spark, table_path(root, "log_search"), f"{base}/changes",
                              f"{base}/checkpoint")
    q.awaitTermination()
    return ss.trending_keywords(spark, f"{base}/changes")
