"""Publishing, spines, patterns and checks with their optional arguments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_operators import rows
from viewscope.operators import loads, quality, reshape
from viewscope.operators.windows import add_range_bucket, with_neighbour


def test_hour_and_quarter_spines(spark):
    hours = reshape.date_spine(spark, "hour", "2022-06-01", "2022-06-01 03:00:00")
    assert [r[0] for r in hours.collect()] == [dt.datetime(2022, 6, 1, h) for h in range(3)]
    quarters = reshape.date_spine(spark, "quarter", "2021-07-01", "2022-04-01")
    assert [str(r[0]) for r in quarters.collect()] == ["2021-07-01", "2021-10-01", "2022-01-01"]
    assert reshape.date_spine(spark, "quarter", "2021-07-01", "2022-04-02").count() == 4


def test_union_over_databases_by_pattern(spark, tmp_path):
    for name, value in (("logs_a", 1), ("logs_b", 2), ("other", 3)):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
        spark.range(value, value + 1).write.saveAsTable(f"{name}.day_1")
    got = reshape.union_by_pattern(spark, "DAY%", "logs%")
    assert rows(got.select("_source_relation", "id")) == [("logs_a.day_1", 1), ("logs_b.day_1", 2)]
    for name in ("logs_a", "logs_b", "other"):
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_checks_on_part_of_a_table(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "x")], "k int, v string")
    checks = [quality.not_null_check("all", df, "v"),
              quality.not_null_check("some", df, "v", where="k > 1"),
              quality.accepted_values_check("values", df, "v", ["y"], where=F.col("k") < 3)]
    got = {r["check_name"]: r["failures"] for r in quality.quality_report(checks).collect()}
    assert got == {"all": 2, "some": 1, "values": 0}


def test_slices_must_fit_the_partitions(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1),)], "day date")
    with pytest.raises(ValueError):
        loads.microbatch_load(df, df, "day", "2022-01-01", "2022-01-08", "week", partition_grain="day")


def test_texts_are_spread_over_buckets_in_order(spark):
    names = [None] + [f"event-{i:04d}" for i in range(200)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    found = sorted((r["name"], r["__bucket"]) for r in
                   add_range_bucket(df, "name", 5).filter("name IS NOT NULL").collect())
    buckets = [b for _, b in found]
    assert buckets == sorted(buckets) and len(set(buckets)) == 5
    before = {r["name"]: r["previous_name"] for r in
              with_neighbour(df, [], ["name"], ["name"], buckets=5).collect()}
    assert before == {n: (names[i - 1] if i else None) for i, n in enumerate(names)}


def test_shared_passes_count_what_single_checks_find(spark):
    child = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (2, "b"), (None, "c"), (None, "c")],
                                  "k int, v string")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    checks = [quality.UniqueCheck("unique", child, "k"),
              quality.UniqueCheck("unique with v", child, "k", "v IS NOT NULL"),
              quality.RelationCheck("known", child, "k", parent, "id"),
              quality.RelationCheck("parent itself", parent, "id", parent, "id"),
              ("pair", child.filter("v = 'c'"))]
    got = {r["check_name"]: r["failures"] for r in quality.quality_report(checks).collect()}
    assert got == {"unique": 2, "unique with v": 1, "known": 2, "parent itself": 0, "pair": 2}
    assert got == {c.name: c.violations().count() for c in checks[:-1]} | {"pair": 2}
