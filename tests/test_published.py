"""Content deliveries found by refresh, the wide profile view and typed unions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from viewscope.jobs import ingest
from viewscope.operators.reshape import union_relations


def _expected(logs):
    days = defaultdict(lambda: [0, set(), 0])
    seen = defaultdict(set)
    rows = logs.select(F.try_to_date(F.regexp_extract("source_file", r"\d{8}", 0), "yyyyMMdd"),
                       "source_file", "_id").collect()
    for day, _, key in rows:
        if day and key is not None:
            seen[key].add(day)
    for day, file, key in rows:
        days[day][0] += 1
        days[day][1].add(file)
        days[day][2] += bool(day and key is not None and min(seen[key]) < day)
    return {day: (n, len(files), again) for day, (n, files, again) in days.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_report_equals_a_loop(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = {r[0]: tuple(r[1:]) for r in ingest.content_delivery_report(spark, root).collect()}
    assert got == _expected(spark.read.parquet(f"{root}/log_content.parquet"))


def test_union_casts_to_declared_types(spark):
    a = spark.createDataFrame([(1, "x")], "n int, v string")
    b = spark.createDataFrame([("2",)], "N string")
    got = union_relations({"a": a, "b": b}, overrides={"N": "bigint"})
    assert dict(got.dtypes)["n"] == "bigint"
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, "x"), ("b", 2, None)]
