"""Streaming jobs stopped and restarted give each row exactly once."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from viewscope.jobs import core_sql, reports_sql
from viewscope.plans.cleaning import clean_search_logs
from viewscope.streaming import ingest as si
from viewscope.streaming import search as ss


def split_table(src, dest_dir, parts):
    """Write a table as ``parts`` files in arrival order (earlier rows first)."""
    table = pq.read_table(src)
    dest_dir.mkdir(parents=True, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = dest_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


@pytest.fixture
def arrival(tmp_path):
    return tmp_path


def test_content_files_exactly_once_across_restart(spark, data_dir, arrival):
    src = data_dir / "sf0.001" / "log_content.parquet"
    staging = arrival / "staging"
    files = split_table(src, staging, 4)
    landing = arrival / "landing"
    landing.mkdir()
    out, ck = str(arrival / "bronze"), str(arrival / "ck")
    for f in files[:2]:
        f.rename(landing / f.name)
    si.stream_content_files(spark, str(landing), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    for f in files[2:]:
        f.rename(landing / f.name)
    si.stream_content_files(spark, str(landing), out, ck).awaitTermination()
    si.stream_content_files(spark, str(landing), out, ck).awaitTermination()
    got = spark.read.parquet(out)
    total = pq.read_metadata(src).num_rows
    assert 0 < first < total
    assert got.count() == total
    assert got.filter(F.col("app_name") == "").count() == 0
    assert got.select("ingested_at").distinct().count() >= 2


def test_search_dedup_follows_late_rows(spark, data_dir, arrival):
    src = data_dir / "odd" / "log_search.parquet"
    landing = arrival / "landing"
    files = split_table(src, arrival / "staging", 3)
    landing.mkdir()
    changes, ck = str(arrival / "changes"), str(arrival / "ck")
    files[0].rename(landing / files[0].name)
    ss.start_search_dedup(spark, str(landing), changes, ck).awaitTermination()
    for f in files[1:]:
        f.rename(landing / f.name)
    ss.start_search_dedup(spark, str(landing), changes, ck).awaitTermination()
    got = ss.current_search_events(spark, changes)
    assert_same_rows(got, str(data_dir / "odd"), core_sql.CLEAN_SEARCH_LOGS_SQL)


def test_hourly_counts_follow_replaced_winners(spark, data_dir, arrival):
    src = data_dir / "sf0.001" / "log_search.parquet"
    landing = arrival / "landing"
    files = split_table(src, arrival / "staging", 2)
    landing.mkdir()
    changes, ck = str(arrival / "changes"), str(arrival / "ck")
    files[1].rename(landing / files[1].name)
    ss.start_search_dedup(spark, str(landing), changes, ck).awaitTermination()
    files[0].rename(landing / files[0].name)
    ss.start_search_dedup(spark, str(landing), changes, ck).awaitTermination()
    got = ss.hourly_keyword_counts(spark, changes)
    assert_same_rows(got, str(data_dir / "sf0.001"), reports_sql.STREAM_HOURLY_KEYWORD_COUNTS_SQL)
    batch = clean_search_logs(spark.read.parquet(str(src)))
    assert got.agg(F.sum("searches")).first()[0] == batch.filter("keyword IS NOT NULL").count()


def test_state_partitions_follow_the_waiting_logs(spark, tmp_path, monkeypatch):
    """A task sorts the events of one partition, so more logs need more of them."""
    logs = tmp_path / "logs"
    spark.createDataFrame([(str(i),) for i in range(100)], "eventID string").write.parquet(str(logs))
    monkeypatch.setattr(ss, "STATE_PARTITION_BYTES", 100)
    ss.start_search_dedup(spark, str(logs), str(tmp_path / "changes"),
                          str(tmp_path / "checkpoint")).awaitTermination()
    state = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(state) > spark.sparkContext.defaultParallelism
    assert spark.read.parquet(str(tmp_path / "changes")).count() == 100


def test_reading_partitions_follow_the_change_log(spark, data_dir, tmp_path, monkeypatch):
    """Reading a long change log takes more tasks, not larger ones, and gives the same events."""
    changes = str(tmp_path / "changes")
    ss.start_search_dedup(spark, str(data_dir / "odd" / "log_search.parquet"), changes,
                          str(tmp_path / "checkpoint")).awaitTermination()
    monkeypatch.setattr(ss, "STATE_PARTITION_BYTES", 1000)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = ss.current_search_events(spark, changes)
        assert got.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert_same_rows(got, str(data_dir / "odd"), core_sql.CLEAN_SEARCH_LOGS_SQL)
