"""Audience figures against plain loops over the cleaned rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import golden
from viewscope.jobs import audience, core
from viewscope.operators import history, loads
from viewscope.operators.asof import add_value_in_force


def test_value_in_force_on_a_day(spark):
    changes = spark.createDataFrame(
        [("a", "2022-01-02 23:59:59", 1, "x"), ("a", "2022-01-02 23:59:59", 2, "y"),
         ("a", "2022-01-04 00:00:00", 3, None), ("a", None, 4, "never"),
         (None, "2022-01-01 00:00:00", 5, "nobody")],
        "k string, at string, n int, v string").withColumn("at", F.col("at").cast("timestamp"))
    facts = spark.createDataFrame(
        [("a", d) for d in ("2022-01-01", "2022-01-02", "2022-01-02", "2022-01-03", "2022-01-04", None)]
        + [("b", "2022-01-03"), (None, "2022-01-03")], "k string, day string").withColumn(
            "day", F.col("day").cast("date"))
    got = add_value_in_force(facts, changes, "k", "day", "at", "v", ["n"])
    assert sorted((str(r.k), str(r.day), str(r.v)) for r in got.collect()) == [
        ("None", "2022-01-03", "None"), ("a", "2022-01-01", "None"), ("a", "2022-01-02", "y"),
        ("a", "2022-01-02", "y"), ("a", "2022-01-03", "y"), ("a", "2022-01-04", "None"),
        ("a", "None", "None"), ("b", "2022-01-03", "None")]


def test_audience_cube_equals_a_count_per_subtotal(spark, data_dir):
    root = str(data_dir / "odd")
    names = audience.AUDIENCE_DIMENSIONS
    counts = defaultdict(lambda: [0, set()])
    for r in core.clean_search_logs(spark, root).collect():
        values = [r.datetime and r.datetime.date().replace(day=1)]
        values += [r[c] if r[c] is None else r[c].strip().lower() for c in names[1:]]
        for subset in range(16):
            used = [subset >> i & 1 for i in range(4)]
            key = (",".join(n for n, u in zip(names, used) if u), *[v if u else None for v, u in zip(values, used)])
            counts[key][0] += 1
            counts[key][1].update([r.user_id] if r.user_id is not None else [])
    got = audience.search_audience_cube(spark, root).collect()
    assert len(got) == len(counts)
    assert {tuple(r[:5]): tuple(r[5:]) for r in got} == {k: (n, len(u)) for k, (n, u) in counts.items()}


def test_hourly_traffic_has_every_hour(spark, data_dir):
    root = str(data_dir / "odd")
    counts = defaultdict(lambda: [0, set()])
    for r in core.clean_search_logs(spark, root).select("datetime", "user_id").collect():
        if r.datetime:
            hour = counts[r.datetime.replace(minute=0, second=0, microsecond=0)]
            hour[0] += 1
            hour[1].update([r.user_id] if r.user_id is not None else [])
    got = {r[0]: (r[1], r[2]) for r in
           audience.hourly_search_traffic(spark, root, "2022-06-29", "2022-07-03").collect()}
    hours = [dt.datetime(2022, 6, 29) + dt.timedelta(hours=h) for h in range(96)]
    assert got == {h: (counts[h][0], len(counts[h][1])) for h in hours}
    with pytest.raises(ValueError):
        audience.hourly_search_traffic(spark, root, grain="week")


def test_a_slice_loaded_again_replaces_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "t")

    def load(value, start, end):
        loads.reload_slices_on_disk(
            lambda first, last: spark.createDataFrame([(value, first)], "v int, first string"),
            path, "day", start, end)

    load(1, "2022-01-01", "2022-01-04")
    load(2, "2022-01-02", "2022-01-03")
    load(2, "2022-01-02", "2022-01-03")
    rows = spark.read.parquet(path).orderBy("day").collect()
    assert [(str(r.day), r.v) for r in rows] == [("2022-01-01", 1), ("2022-01-02", 2), ("2022-01-03", 1)]


def test_timeline_of_hand_worked_tables(spark, tmp_path):
    root = golden.write_golden_tables(spark, str(tmp_path))
    got = audience.activity_timeline(spark, root)
    assert [t for _, t in got.dtypes] == ["string", "string", "timestamp", "string", "bigint"]
    rows = sorted((r.source, str(r.activity_time)[:10], str(r.detail), r.amount)
                  for r in got.filter("user_id = 'u1'").collect())
    assert rows == [
        ("month", "2022-04-01", "A", 3), ("month", "2022-05-01", "B", 2),
        ("registration", "2020-01-15", "None", None),
        ("search", "2022-06-01", "Naruto", None), ("search", "2022-06-02", "bong da", None),
        ("search", "2022-07-28", "bong da", None),
        ("viewing", "2022-04-01", "SPORT", 30), ("viewing", "2022-04-01", "VOD", 50),
        ("viewing", "2022-04-02", "CHANNEL", 50), ("viewing", "2022-04-03", "APP", 999)]


def test_open_versions_may_end_at_a_date(spark):
    day = [spark.createDataFrame(rows, "id string, v int, at timestamp") for rows in (
        [("a", 1, dt.datetime(2022, 1, 1)), ("b", 1, dt.datetime(2022, 1, 1))],
        [("a", 2, dt.datetime(2022, 1, 2)), ("b", 1, dt.datetime(2022, 1, 1))])]
    for step, option in ((history.snapshot_by_check, {"check_cols": ["v"]}),
                         (history.snapshot_by_timestamp, {"updated_at": "at"})):
        state = history.empty_history(day[0])
        for i, rows in enumerate(day, 1):
            state = step(state, rows, "id", **option, as_of=f"2022-01-0{i}", open_end="2099-12-31")
        assert sorted((r.id, r.v, str(r.valid_to)[:10]) for r in state.collect()) == [
            ("a", 1, "2022-01-02"), ("a", 2, "2099-12-31"), ("b", 1, "2099-12-31")]
