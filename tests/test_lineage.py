"""Losses, change feeds and segment moves against step-by-step versions."""

import pytest
from pyspark.sql import functions as F

from tests import golden
from viewscope.jobs import core, lineage
from viewscope.operators.changes import apply_changes, table_changes
from viewscope.plans import losses
from viewscope.operators.reshape import union_by_pattern

CLEANED = {"contracts": core.clean_contracts, "log_content": core.clean_content_logs,
           "log_search": core.clean_search_logs, "user_registrations": core.clean_registrations,
           "monthly_views": core.user_views, "keyword_mapping": core.standardize_keyword_mapping}


def test_losses_of_hand_worked_tables(spark, tmp_path):
    root = golden.write_golden_tables(spark, str(tmp_path))
    got = {(r[0], r[1]): r[2] for r in lineage.cleaning_losses(spark, root).collect()}
    assert got == {
        ("contracts", "kept"): 5, ("contracts", "superseded"): 3, ("contracts", "invalid"): 1,
        ("log_content", "kept"): 6, ("log_content", "superseded"): 1, ("log_content", "invalid"): 1,
        ("log_search", "kept"): 17, ("log_search", "superseded"): 1, ("log_search", "invalid"): 1,
        ("user_registrations", "kept"): 3, ("user_registrations", "superseded"): 1,
        ("monthly_views", "kept"): 5, ("keyword_mapping", "kept"): 2, ("keyword_mapping", "superseded"): 1}


@pytest.mark.parametrize("large", [0, 1, 10])
def test_large_groups_have_the_outcomes_of_small_ones(spark, tmp_path, monkeypatch, large):
    monkeypatch.setattr(losses, "LARGE_GROUP", large)
    rows = [(g, i % 4) for g, n in (("a", 1), ("b", 5), (None, 20)) for i in range(n)] + [("c", None)]
    spark.createDataFrame(rows, "k string, v int").write.parquet(str(tmp_path / "t"))
    rule = losses.CleaningRule(has_key=~F.col("v").eqNullSafe(0), group=F.col("k"),
                               ranking=[F.desc_nulls_last("v")], valid=F.col("v").isNotNull())
    got = losses.row_outcomes(spark.read.parquet(str(tmp_path / "t")), rule).groupBy("k", "outcome").count()
    assert {tuple(r) for r in got.collect()} == {
        ("a", "no_key", 1), ("b", "no_key", 2), ("b", "kept", 1), ("b", "superseded", 2),
        (None, "no_key", 5), (None, "kept", 1), (None, "superseded", 14), ("c", "invalid", 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_raw_row_has_one_outcome(spark, data_dir, tmp_path, folder):
    root = str(data_dir / folder)
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in CLEANED}
    counts = losses.account_for_rows(tables, str(tmp_path / "q")).collect()
    aside = {(r[0], r[1]): r[2] for r in spark.read.parquet(str(tmp_path / "q"))
             .groupBy("source_table", "outcome").count().collect()}
    assert aside == {(r[0], r[1]): r[2] for r in counts if r["outcome"] != "kept"}
    for name, clean in CLEANED.items():
        own = {r["outcome"]: r["n_rows"] for r in counts if r["source_table"] == name}
        assert sum(own.values()) == tables[name].count()
        assert own["kept"] == clean(spark, root).count()


def test_changes_between_versions(spark):
    kind = "k string, v int"
    old = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), (None, 4)], kind)
    new = spark.createDataFrame([("a", 1), ("b", None), ("d", 3), (None, 5)], kind)
    feed = table_changes(old, new, "k")
    assert {tuple(r) for r in feed.collect()} == {("removed", "c", 3), ("new", "d", 3), ("changed", None, 5)}
    assert {tuple(r) for r in apply_changes(old, feed, "k").collect()} == {tuple(r) for r in new.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_feed_gives_the_new_profiles(spark, data_dir, tmp_path, folder):
    root, since = data_dir / folder, "2022-07-25"
    for path in root.glob("*.parquet"):
        if path.stem != "log_search":
            (tmp_path / path.name).symlink_to(path)
    logs = spark.read.parquet(str(root / "log_search.parquet"))
    day = F.try_to_date(F.regexp_extract("source_file", r"\d{8}", 0), "yyyyMMdd")
    logs.filter(day.isNull() | (day < since)).write.parquet(str(tmp_path / "log_search.parquet"))
    before, after = core.customer_360(spark, str(tmp_path)), core.customer_360(spark, str(root))
    feed = lineage.profile_update_feed(spark, str(root), since)
    assert sorted(map(str, feed.collect())) == sorted(map(str, table_changes(before, after, "user_id").collect()))
    applied = apply_changes(before, feed, "user_id")
    assert sorted(map(str, applied.collect())) == sorted(map(str, after.collect()))
