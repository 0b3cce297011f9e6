"""Subscriber histories, screened deliveries and safe replacement on hand-worked rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from viewscope.jobs import loads as jobs
from viewscope.operators import history as h
from viewscope.operators import loads, reshape
from viewscope.operators.history_runs import continue_history, snapshot_run
from viewscope.operators.screening import screen_rows
from viewscope.sources.bronze import write_bronze

FEED = ("update_id long, contract string, user_id string, mac string, plan string, status string, "
        "updated_at timestamp, load_date date")
END = dt.datetime(2099, 12, 31)


def day(month, n):
    return dt.datetime(2022, month, n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def feed(spark, tmp_path):
    rows = [(1, "A", "u", "m", "gold", "active", day(5, 1)), (2, "B", "u", "m", None, " Active", day(5, 1)),
            (3, "B", "u", "m", None, "Cancelled ", day(5, 3)), (4, "B", "u", "m", None, "cancelled", day(5, 5)),
            (5, "C", None, "m", "gold", None, day(5, 9)), (6, "D", "u", "m", "gold", "cancelled", day(5, 9)),
            (7, "A", "u", "m", "gold", "active", day(6, 2)), (8, "B", "v", "m", "basic", "active", day(6, 4)),
            (9, "A", "u", "m", "basic", "active", day(6, 7)), (10, "C", None, "m", "gold", "cancelled", day(6, 7)),
            (11, None, "u", "m", "gold", "active", day(6, 7)), (12, "A", "x", "x", "x", "suspended", None)]
    table = spark.createDataFrame([(*r, (r[6] or day(6, 8)).date()) for r in rows], FEED)
    table.write.parquet(str(tmp_path / "contract_updates.parquet"))
    return str(tmp_path)


WANT = [("A", "u", "m", None, "active", "False", day(5, 1), day(6, 2)),
        ("A", "u", "m", "gold", "active", "False", day(6, 2), day(6, 7)),
        ("A", "u", "m", "basic", "active", "False", day(6, 7), END),
        ("B", "u", "m", None, " Active", "False", day(5, 1), day(5, 3)),
        ("B", "u", "m", None, " Active", "True", day(5, 3), day(6, 4)),
        ("B", "v", "m", "basic", "active", "False", day(6, 4), END),
        ("C", None, "m", None, None, "False", day(5, 9), day(6, 2)),
        ("C", None, "m", "gold", None, "False", day(6, 2), day(6, 7)),
        ("C", None, "m", "gold", None, "True", day(6, 7), END)]


def test_subscribers_leave_return_and_gain_a_plan(spark, feed):
    assert rows(jobs.subscriber_history(spark, feed)) == sorted(WANT, key=str)


def test_applying_the_last_snapshot_again_changes_nothing(spark, feed):
    history = jobs.subscriber_history(spark, feed)
    updates = spark.read.parquet(f"{feed}/contract_updates.parquet")
    last = snapshot_run(updates, "contract", "load_date", "updated_at", "update_id", start="2022-06-08")
    here = F.coalesce(F.lower(F.trim("status")) != "cancelled", F.lit(True))
    again = continue_history(history, last, "contract", ["user_id", "mac", "status", "plan"], here)
    assert last.count() == 4 and rows(again.select(*history.columns)) == sorted(WANT, key=str)


def test_a_column_that_the_source_loses_stays_in_the_history(spark):
    old = spark.createDataFrame([("k", 1, "x"), ("o", 1, "y")], "id string, v int, plan string")
    state = h.snapshot_by_check(h.empty_history(old), old, "id", ["v"], "2022-01-01")
    new = h.snapshot_by_check(state, spark.createDataFrame([("k", 2), ("o", 1)], "id string, v int"), "id", ["v"], "2022-01-02")
    assert rows(new.select("id", "v", "plan", F.col("valid_to").isNull())) == [
        ("k", 1, "x", False), ("k", 2, None, True), ("o", 1, "y", True)]


def test_deliveries_are_screened(spark, feed):
    got = {r["load_date"]: tuple(r)[1:] for r in jobs.screen_contract_updates(spark, feed).collect()}
    assert got[dt.date(2022, 6, 7)] == (3, 1, 0, 0, 0, 1) and got[dt.date(2022, 6, 8)] == (1, 0, 1, 0, 0, 1)
    assert got[dt.date(2022, 5, 9)] == (2, 0, 0, 0, 0, 0) and len(got) == 8


def test_screening_again_replaces_a_delivery(spark, tmp_path):
    accepted, aside = str(tmp_path / "accepted"), str(tmp_path / "aside")
    first = spark.createDataFrame([(1, "a:b"), (None, "a:b"), (2, "c"), (-5, "c")], "v int, delivery string")
    checks = {"missing": F.col("v").isNull(), "negative": F.col("v") < 0}
    for _ in range(2):
        report = screen_rows(first, checks, "delivery", accepted, aside)
    assert rows(report) == [("a:b", 2, 1, 0, 1), ("c", 2, 0, 1, 1)]
    assert rows(spark.read.parquet(accepted)) == [(1, "a:b"), (2, "c")]
    assert rows(spark.read.parquet(aside)) == [(-5, ["negative"], "c"), (None, ["missing"], "a:b")]
    screen_rows(spark.createDataFrame([(3, "a:b")], "v int, delivery string"), checks, "delivery", accepted, aside)
    assert rows(spark.read.parquet(accepted)) == [(2, "c"), (3, "a:b")]
    assert rows(spark.read.parquet(aside)) == [(-5, ["negative"], "c")]


def test_emptied_partitions_are_found_under_escaped_names(spark, tmp_path):
    path = str(tmp_path / "days")
    days = spark.createDataFrame([(1, "a:b"), (2, "None"), (3, None), (4, "x%y/z")], "v int, day string")
    loads.write_partitioned(days, path, "day")
    loads.overwrite_partitions_on_disk(days.filter("v = 2"), path, "day", ["a:b", None, "None", "x%y/z"])
    assert rows(spark.read.parquet(path)) == [(2, "None")]


def test_a_failed_landing_keeps_the_rows_that_are_there(spark, tmp_path):
    dest = str(tmp_path / "bronze")
    write_bronze(spark.range(3), dest)
    with pytest.raises(Exception):
        write_bronze(spark.range(3).select(F.raise_error(F.lit("stop"))), dest)
    assert spark.read.parquet(dest).count() == 3


def test_a_path_needs_a_slash_after_the_host(spark):
    urls = spark.createDataFrame([("a.com#top",), ("http://a.com/x/y?q=/z",), ("a.com?u=/b",), ("a.com#a/b",)], "u string")
    assert [r[0] for r in urls.select(reshape.url_path("u")).collect()] == ["a.com", "x/y", "a.com", "a.com"]
