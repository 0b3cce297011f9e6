"""Failed writes keep what was there; loads and histories on hand-worked rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from viewscope.operators import history as h
from viewscope.operators import loads, reshape
from viewscope.sources.bronze import read_declared


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ids_and_counts_stored_as_doubles(spark, tmp_path):
    path = str(tmp_path / "doubles")
    spark.sql("SELECT 123456789D id, 3.7D views UNION ALL SELECT null, 4D").write.parquet(path)
    schema = spark.sql("SELECT '' id, 1L views").schema
    assert rows(read_declared(spark, path, schema).select("id", "views")) == [
        ("123456789", None), (None, 4)]


def test_delete_insert_needs_every_predicate(spark):
    target = spark.createDataFrame([(1, 1, 1), (1, 0, 1), (1, 0, 0), (1, None, 1), (2, 1, 1)],
                                   "k int, a int, b int")
    batch = spark.createDataFrame([(1, 9, 9)], "k int, a int, b int")
    got = loads.delete_insert(target, batch, "k", [F.col("a") == 1, F.col("b") == 1])
    assert rows(got) == sorted([(1, 0, 1), (1, 0, 0), (1, None, 1), (2, 1, 1), (1, 9, 9)], key=str)


def test_listed_day_without_rows_ends_empty(spark, tmp_path):
    path = str(tmp_path / "days")
    days = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v int, day string")
    loads.write_partitioned(days, path, "day")
    batch = spark.createDataFrame([(9, "a"), (8, "c")], "v int, day string")
    loads.overwrite_partitions_on_disk(batch, path, "day", partitions=["a", "b"])
    assert rows(spark.read.parquet(path).select("v", "day")) == [(3, "c"), (8, "c"), (9, "a")]


def test_key_that_vanishes_twice_and_returns(spark):
    source = spark.createDataFrame([("k", 1), ("o", 1)], "id string, v int")
    rest = source.filter("id = 'o'")
    state = h.empty_history(source)
    for day, rows_ in ((1, source), (2, rest), (3, rest), (4, source)):
        state = h.snapshot_by_check(state, rows_, "id", ["v"], f"2022-01-0{day}", "new_record")
    day = lambda n: dt.datetime(2022, 1, n)
    got = state.filter("id = 'k'").orderBy("valid_from").select("valid_from", "valid_to")
    assert [tuple(r) for r in got.collect()] == [(day(1), day(2)), (day(2), day(4)), (day(4), None)]


def test_newly_checked_column_opens_versions(spark):
    old = spark.createDataFrame([("k", 1)], "id string, v int")
    state = h.snapshot_by_check(h.empty_history(old), old, "id", ["v"], "2022-01-01")
    new = h.snapshot_by_check(state, old.withColumn("plan", F.lit("x")), "id", ["v", "plan"],
                              "2022-01-02")
    assert rows(new.select("plan", F.col("valid_to").isNull())) == [("x", True), (None, False)]


def test_pivot_on_dates_and_url_parameters(spark):
    day = dt.date(2022, 1, 1)
    df = spark.createDataFrame([("a", day), ("a", day), ("b", dt.date(2022, 1, 2))], "k string, d date")
    got = reshape.pivot_values(df, ["k"], "d", [day], names=["n"])
    assert rows(got) == [("a", 2), ("b", 0)]
    urls = spark.createDataFrame([("a.com/?source=",), ("a.com/?source=x_source=y",), ("a.com",)], "u string")
    assert [r[0] for r in urls.select(reshape.url_parameter("u", "source")).collect()] == [
        "", "x_source=y", None]


def test_plan_mix_carries_states_forward(spark, tmp_path):
    from viewscope.jobs import reports
    day, at = lambda n: dt.date(2022, 3, n), lambda n: dt.datetime(2022, 3, n)
    spark.createDataFrame([
        (1, "A", "gold", " Active", at(1), day(1)), (2, "B", None, "active", at(1), day(1)),
        (3, "A", "basic", "active", at(3), day(3)), (4, "A", "gold", "active", at(2), day(4)),
        (5, "B", None, "cancelled", at(4), day(4))],
        "update_id long, contract string, plan string, status string, updated_at timestamp, load_date date",
    ).write.parquet(str(tmp_path / "contract_updates.parquet"))
    assert rows(reports.daily_plan_mix(spark, str(tmp_path))) == sorted([
        (day(1), "gold", 1), (day(1), None, 1), (day(3), "basic", 1), (day(3), None, 1),
        (day(4), "basic", 1)], key=str)
