"""Table operators on small frames built by the tests, with planted violations."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from viewscope.operators import history as h
from viewscope.operators import loads as ld
from viewscope.operators import quality as q
from viewscope.operators import reshape as r
from viewscope.operators.dedup import deduplicate
from viewscope.operators.windows import with_neighbour


def srt(items):
    return sorted(items, key=lambda t: tuple(str(v) for v in t))


def rows(df):
    return srt([tuple(x) for x in df.collect()])


def test_deduplicate_keeps_first_per_key_with_nulls(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 5, None), (None, 1, "x"), (None, 2, "y")],
                               "user_id int, version int, v string")
    got = rows(deduplicate(df, ["user_id"], [F.desc("version")]))
    assert got == sorted([(1, 5, None), (None, 2, "y")], key=lambda t: tuple(str(v) for v in t))


def test_not_null_unique_accepted_relationships(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "z"), (None, "a")], "k int, v string")
    parent = spark.createDataFrame([(1,)], "k int")
    assert q.check_not_null(df, "v").count() == 1
    assert rows(q.check_unique(df, "k")) == [(2, 2)]
    assert rows(q.check_accepted_values(df, "v", ["a"])) == [("z", 1)]
    assert rows(q.check_relationships(df, "k", parent, "k").select("k")) == [(2,), (2,)]
    assert rows(q.check_not_accepted_values(df, "v", ["z"])) == [("z",)]


def test_range_expression_and_empty_string(spark):
    df = spark.createDataFrame([(-1,), (0,), (31,), (32,), (None,)], "d int")
    assert rows(q.check_accepted_range(df, "d", 0, 31)) == [(-1,), (32,)]
    assert rows(q.check_accepted_range(df, "d", 0, 31, inclusive=False)) == [(-1,), (0,), (31,),
                                                                             (32,)]
    assert rows(q.check_expression(df, "d >= 0")) == [(-1,)]
    s = spark.createDataFrame([(" \t",), ("x",), ("",), (None,)], "s string")
    assert q.check_not_empty_string(s, "s").count() == 2
    assert q.check_not_empty_string(s, "s", trim=False).count() == 1


def test_grouped_checks_see_every_group(spark):
    df = spark.createDataFrame([("d1", None), ("d1", None), ("d2", "k"), ("d3", "k"),
                                ("d3", None)], "day string, kw string")
    assert rows(q.check_at_least_one(df, "kw", by=["day"])) == [("d1", 2)]
    assert rows(q.check_not_constant(df, "kw", by=["day"])) == [("d2", "k"), ("d3", "k")]
    share = rows(q.check_not_null_proportion(df, "kw", 0.9, by=["day"]))
    assert [s[0] for s in share] == ["d1", "d3"]
    other = spark.createDataFrame([("d1",), ("d4",)], "day string")
    eq = rows(q.check_equal_rowcount(df.select("day"), other, by=["day"]))
    assert eq == [("d1", 2, 1, 1), ("d2", 1, 0, 1), ("d3", 2, 0, 2), ("d4", 0, 1, 1)]
    fewer = rows(q.check_fewer_rows_than(other, df.select("day")))
    assert fewer == []
    same = rows(q.check_fewer_rows_than(other, other))
    assert same == [(2, 2, 1)]


def test_cardinality_and_equality(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "c string")
    b = spark.createDataFrame([("x",), ("y",), ("y",)], "c string")
    got = rows(q.check_cardinality_equality(a, "c", b, "c"))
    assert got == [("a_minus_b", "x", 2), ("a_minus_b", "y", 1), ("b_minus_a", "x", 1),
                   ("b_minus_a", "y", 2)]
    diff = rows(q.check_equality(a, b))
    assert diff == [("a_minus_b", None)]


def test_sequential_matches_brute_force_with_buckets(spark):
    rnd = random.Random(3)
    days = sorted({dt.date(2022, 4, 1) + dt.timedelta(days=rnd.randint(0, 200))
                   for _ in range(120)})
    df = spark.createDataFrame([(d,) for d in days], "log_date date")
    got = rows(q.check_sequential(df, "log_date", 1, unit="day", buckets=7))
    want = [(d, p) for p, d in zip(days, days[1:]) if (d - p).days != 1]
    assert got == sorted(want, key=lambda t: tuple(str(v) for v in t))


def test_neighbour_lookup_matches_python_for_groups(spark):
    rnd = random.Random(5)
    data = [(rnd.choice("ab"), rnd.randint(0, 1000)) for _ in range(400)]
    df = spark.createDataFrame(data, "g string, v int").distinct()
    got = {(g, v): p for g, v, p in with_neighbour(df, ["g"], ["v"], ["v"], "previous",
                                                   buckets=9).collect()}
    for g in "ab":
        vals = sorted({v for gg, v in data if gg == g})
        for prev, cur in zip([None] + vals, vals):
            assert got[(g, cur)] == prev


def test_running_max_matches_python(spark):
    from viewscope.operators.windows import running_max
    rnd = random.Random(8)
    data = [(rnd.choice("ab"), i, rnd.choice([None, rnd.randint(0, 99)])) for i in range(300)]
    df = spark.createDataFrame(data, "g string, t int, v int")
    got = {(g, t): m for g, t, v, m in running_max(df, ["g"], ["t"], "v", "m",
                                                    buckets=6).collect()}
    for g in "ab":
        best = None
        for gg, t, v in sorted(x for x in data if x[0] == g):
            if v is not None:
                best = v if best is None else max(best, v)
            assert got[(g, t)] == best


def test_exclusive_ranges(spark):
    def t(d):
        return dt.datetime(2022, 1, d)

    df = spark.createDataFrame([
        ("s1", t(1), t(5)), ("s1", t(5), t(9)), ("s1", t(9), None),      # clean
        ("s2", t(1), t(5)), ("s2", t(4), t(8)),                          # overlap
        ("s3", t(1), t(3)), ("s3", t(4), t(6)),                          # gap
        ("s4", t(2), t(2)), ("s4", t(2), None),                          # empty
    ], "id string, lo timestamp, hi timestamp")
    got = rows(q.check_exclusive_ranges(df, "lo", "hi", by=["id"], gaps="not_allowed",
                                        open_upper=True).select("id", "lo"))
    assert got == [("s2", t(1)), ("s3", t(1)), ("s4", t(2))]
    allowed = rows(q.check_exclusive_ranges(df.filter("id = 's3'"), "lo", "hi", by=["id"]))
    assert allowed == []


def test_check_columns_and_recency(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "x"), ("b", "y")],
                               "e string, u string")
    got = rows(q.check_columns(df, not_null=["e", "u"], unique=["e"]))
    assert got == [("e", 1, 1), ("u", 1, None)]
    ts = spark.createDataFrame([("p", dt.datetime(2022, 7, 29)), ("p", dt.datetime(2022, 7, 20)),
                                ("q", dt.datetime(2022, 7, 31))], "p string, t timestamp")
    assert rows(q.check_recency(ts, "t", "day", 2, "2022-08-01", by=["p"]).select("p")) == [("p",)]


def test_contract_problems(spark):
    df = spark.createDataFrame([(1, "a")], "a bigint, b string")
    assert q.contract_problems(df, "a bigint, b string") == []
    probs = q.contract_problems(df, "a int, c string")
    assert any("missing column c" in p for p in probs)
    assert any("extra column b" in p for p in probs)
    assert any("column a is bigint" in p for p in probs)


def test_pivot_unpivot_union(spark):
    df = spark.createDataFrame([("u", "S", 2), ("u", "M", 3), ("v", "S", None)],
                               "user string, size string, n int")
    piv = rows(r.pivot_values(df, ["user"], "size", ["S", "M", "L"], then=F.col("n")))
    assert piv == [("u", 2, 3, 0), ("v", None, 0, 0)]
    long = rows(r.unpivot_columns(df, keep=["user", "size"]))
    assert ("v", "S", "n", None) in long
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, "red")], "id bigint, favorite_color string")
    u = r.union_relations({"a": a, "b": b})
    assert u.columns == ["_source_relation", "id", "name", "favorite_color"]
    assert rows(u) == [("a", 1, "x", None), ("b", 2, None, "red")]
    with pytest.raises(ValueError):
        r.union_relations({"a": a}, include=["id"], exclude=["name"])


def test_column_values_dense_rank(spark):
    df = spark.createDataFrame([(v,) for v in "aaabbbccd"] + [(None,)], "v string")
    assert rows(r.column_values(df, "v")) == srt([("a", 3, 1), ("b", 3, 1), ("c", 2, 2),
                                                  ("d", 1, 3), (None, 1, 3)])


def test_date_spine_series_histogram_distance(spark):
    days = r.date_spine(spark, "day", "2018-01-01", "2018-01-10")
    assert days.count() == 9
    months = [x[0] for x in r.date_spine(spark, "month", "2022-01-15", "2022-04-01").collect()]
    assert months == [dt.date(2022, 1, 15), dt.date(2022, 2, 15), dt.date(2022, 3, 15)]
    assert [x[0] for x in r.number_series(spark, 3).collect()] == [1, 2, 3]
    hist = spark.createDataFrame([(-5,), (0,), (599,), (600,), (14400,), (None,)], "d int")
    assert rows(r.histogram(hist, "d", 0, 14400, 24)) == [(0, 1), (1, 2), (2, 1), (25, 1)]
    pts = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    km = r.add_distance(pts, "a", "b", "c", "d", unit="km").first()["distance"]
    assert abs(km - 111.2) < 0.5


def test_url_parts(spark):
    df = spark.createDataFrame([
        ("https://www.example.com:8080/a/b?utm_source=feed&medium=x#top",),
        ("example.com",), ("http://example.com/p#frag",), ("example.com?x=1",), (None,)],
        "url string")
    got = [tuple(x)[1:] for x in r.add_url_parts(df, "url", ["source", "medium"]).collect()]
    assert got == [("www.example.com:8080", "a/b", "feed", "x#top"),
                   ("example.com", "example.com", None, None),
                   ("example.com", "p#frag", None, None),
                   ("example.com", "example.com", None, None),
                   (None, None, None, None)]


def test_calendar_columns_weeks_start_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 6, 1, 10),), (dt.datetime(2022, 6, 5, 0),)],
                               "t timestamp")
    out = r.add_calendar_columns(df, "t", "week", since="2022-06-01", shift=1,
                                 names={"start": "ws", "since": "n"}).collect()
    assert out[0]["ws"] == dt.datetime(2022, 5, 29) and out[0]["n"] == 0
    assert out[1]["ws"] == dt.datetime(2022, 6, 5) and out[1]["n"] == 1
    assert out[0]["t_shifted"] == dt.datetime(2022, 6, 8, 10)


def test_cast_columns_and_safe_measures(spark):
    df = spark.createDataFrame([("1", "2021-03-05", 2, 0), ("x", "2021/03/05", None, 4)],
                               "a string, d string, n int, m int")
    typed = rows(r.cast_columns(df, {"a": "bigint", "d": "date:yyyy-MM-dd"}).select("a", "d"))
    assert typed == [(1, dt.date(2021, 3, 5)), (None, None)]
    safe = rows(r.add_safe_measures(df, sums={"s": ["n", "m"]}, differences={"z": ("n", "m")},
                                    ratios={"q": ("n", "m")}).select("s", "z", "q"))
    assert safe == [(2, 2, None), (4, -4, None)]


def test_rollup_lists_and_sql_function(spark):
    df = spark.createDataFrame([("u", "b", 2), ("u", "a", 2), ("u", "c", 5), ("v", "x", 1)],
                               "user string, kw string, n int")
    out = rows(r.rollup_lists(df, ["user"], "kw", order_by=[F.desc("n"), F.asc("kw")], limit=2,
                              any_of={"big": F.col("n") > 4}))
    assert out == [("u", "c,a", True), ("v", "x", False)]
    macs = spark.createDataFrame([("aa:bb-cc ",), ("null",), ("",)], "mac string")
    got = r.apply_sql_function(macs, "norm_mac_test", [("x", "STRING")], "STRING",
                               "nullif(nullif(upper(trim(regexp_replace(x, '[:\\\\-]', ''))), ''),"
                               " 'NULL')", ["mac"], "n")
    assert [x[1] for x in got.collect()] == ["AABBCC", None, None]


def test_blank_to_null(spark):
    df = spark.createDataFrame([("", " ", [""]), ("a", None, None)],
                               "a string, b string, c array<string>")
    assert [tuple(x) for x in r.blank_to_null(df).collect()] == [(None, " ", [""]),
                                                                 ("a", None, None)]


def test_merge_upsert_semantics(spark):
    target = spark.createDataFrame([("k1", 1), ("k2", 2), (None, 0)], "k string, v int")
    batch = spark.createDataFrame([("k2", 20), ("k3", 30), (None, 9)], "k string, v int")
    merged = ld.merge_upsert(target, batch, "k")
    assert rows(merged) == rows(spark.createDataFrame(
        [("k1", 1), ("k2", 20), ("k3", 30), (None, 0), (None, 9)], "k string, v int"))
    again = ld.merge_upsert(merged.filter(F.col("k").isNotNull()),
                            batch.filter(F.col("k").isNotNull()), "k")
    assert rows(again) == rows(merged.filter(F.col("k").isNotNull()))
    with pytest.raises(ld.DuplicateKeyError):
        ld.merge_upsert(target, batch.unionByName(batch), "k")
    with pytest.raises(ValueError):
        ld.merge_upsert(target, batch, "k", update_columns=["v"], exclude_columns=["v"])


def test_collapse_batches_equals_sequential_upserts(spark):
    rnd = random.Random(1)
    data = [(f"c{rnd.randint(0, 5)}" if rnd.random() > 0.1 else None, day, rnd.randint(0, 50), i)
            for i, day in enumerate(rnd.choice(range(1, 6)) for _ in range(60))]
    feed = spark.createDataFrame(data, "k string, day int, t int, id int")
    order = [F.desc_nulls_last("t"), F.desc("id")]
    state = feed.limit(0)
    for day in range(1, 6):
        batch = deduplicate(feed.filter(F.col("day") == day), ["k"], order)
        state = ld.merge_upsert(state, batch, "k")
    net = ld.collapse_batches(feed, "k", "day", order)
    assert rows(ld.merge_upsert(feed.limit(0), net, "k")) == rows(state)


def test_delete_insert_and_partition_overwrite(spark, tmp_path):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, p int")
    batch = spark.createDataFrame([("a", 2), ("c", 2)], "k string, p int")
    assert rows(ld.delete_insert(target, batch, "k")) == rows(spark.createDataFrame(
        [("b", 1), (None, 1), ("a", 2), ("c", 2)], "k string, p int"))
    t2 = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "k string, p int")
    b2 = spark.createDataFrame([("w", 2)], "k string, p int")
    assert rows(ld.overwrite_partitions(t2, b2, "p", partitions=[2, 3])) == [("w", 2), ("x", 1)]
    assert rows(ld.overwrite_partitions(t2, b2, "p")) == [("w", 2), ("x", 1), ("z", 3)]
    path = str(tmp_path / "t")
    ld.write_partitioned(t2, path, "p")
    ld.overwrite_partitions_on_disk(b2, path, "p", partitions=[2, 3])
    assert rows(spark.read.parquet(path).select("k", "p")) == [("w", 2), ("x", 1)]


def test_rows_after_max_and_reconcile(spark):
    target = spark.createDataFrame([(1,), (3,), (None,)], "d int")
    source = spark.createDataFrame([(2,), (4,), (None,)], "d int")
    assert rows(ld.rows_after_max_partition(target, source, "d")) == [(4,)]
    assert ld.rows_after_max_partition(target.limit(0), source, "d").count() == 3
    old = spark.createDataFrame([(1, "a")], "id int, x string")
    new = spark.createDataFrame([(2, "b", 5)], "id int, x string, y int")
    t, b = ld.reconcile_schema(old, new, "append_new_columns")
    assert t.columns == b.columns == ["id", "x", "y"]
    t, b = ld.reconcile_schema(old, new, "ignore")
    assert b.columns == ["id", "x"]
    t, b = ld.reconcile_schema(old, new.drop("x"), "sync_all_columns")
    assert t.columns == ["id", "y"]
    with pytest.raises(ld.SchemaChangeError):
        ld.reconcile_schema(old, new, "fail")


def test_history_windows_equal_step_by_step_snapshots(spark):
    rnd = random.Random(9)
    base = dt.datetime(2022, 3, 1)
    data = []
    for i in range(80):
        day = rnd.randint(0, 9)
        t = None if rnd.random() < 0.05 else base + dt.timedelta(days=day - rnd.randint(0, 3),
                                                               hours=rnd.randint(0, 3))
        data.append((i, f"c{rnd.randint(0, 6)}", rnd.choice(["u1", "u2", None]), rnd.choice("PQ"),
                     t, dt.date(2022, 3, 1) + dt.timedelta(days=day)))
    feed = spark.createDataFrame(data, "update_id bigint, contract string, user_id string, "
                                       "plan string, updated_at timestamp, load_date date")
    cols = feed.columns
    fast_ts = h.history_from_snapshots_by_timestamp(feed, "contract", "load_date", "updated_at",
                                                    "update_id")
    fast_ck = h.history_from_snapshots_by_check(feed, "contract", "load_date", "updated_at",
                                                "update_id", ["user_id", "plan"])
    hist_ts = h.empty_history(feed)
    hist_ck = h.empty_history(feed)
    days = sorted({d for *_, d in data})
    for d in days:
        seen = feed.filter(F.col("load_date") <= F.lit(d))
        snap = deduplicate(seen, ["contract"], [F.desc_nulls_last("updated_at"),
                                                F.desc("update_id")])
        hist_ts = h.snapshot_by_timestamp(hist_ts, snap, "contract", "updated_at")
        hist_ck = h.snapshot_by_check(hist_ck, snap, "contract", ["user_id", "plan"],
                                      as_of=dt.datetime.combine(d, dt.time()))
        # The brute-force loop restarts from the few rows of each state so
        # its plan stays short.
        hist_ts = spark.createDataFrame(hist_ts.collect(), hist_ts.schema)
        hist_ck = spark.createDataFrame(hist_ck.collect(), hist_ck.schema)
    pick = cols + ["valid_from", "valid_to", "scd_id"]
    assert rows(fast_ts.select(*pick)) == rows(hist_ts.select(*pick))
    assert rows(fast_ck.select(*pick)) == rows(hist_ck.select(*pick))
