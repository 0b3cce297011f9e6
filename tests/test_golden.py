"""The hand-worked case: each rule of the marts shows up once."""

import datetime as dt
from pathlib import Path

import pytest

from tests import golden
from viewscope.jobs import checks, core, reports


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    return golden.write_golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(v) for v in t))


def _expected(rows):
    return sorted(rows, key=lambda t: tuple(str(v) for v in t))


def test_content_stats(spark, golden_root):
    assert _rows(core.content_stats(spark, golden_root)) == _expected(golden.CONTENT_STATS)


def test_search_taste(spark, golden_root):
    assert _rows(core.search_taste(spark, golden_root)) == _expected(golden.SEARCH_TASTE)


def test_customer_360(spark, golden_root):
    got = core.customer_360(spark, golden_root)
    assert _rows(got) == _expected(golden.CUSTOMER_360)


def test_all_segments_and_statuses_reachable(spark, golden_root):
    seg = {r[0] for r in core.customer_360(spark, golden_root)
           .select("customer_lifecycle_segment").collect()}
    assert seg == {"VVIP - Active", "Subscriber - Healthy", "Subscriber - At Risk",
                   "Active Guest", "Casual Guest", "Loyal Guest"}
    status = {r[0] for r in core.search_taste(spark, golden_root).select("taste_status").collect()}
    assert status == {"New", "Churned", "Unchanged", "Changed"}


def test_exactly_four_declared_checks_fail(spark, golden_root):
    report = {r["check_name"]: r["failures"] for r in
              checks.quality_report(spark, golden_root).collect()}
    assert len(report) == 48
    failing = {k: v for k, v in report.items() if v}
    assert failing == {"user_views.not_null.user_id": 1,
                       "clean_registrations.not_null.user_id": 1,
                       "identity_spine.not_null.user_id": 1,
                       "customer_360.not_null.user_id": 1}


def test_search_conversion_counts_episodes_watched_in_june(spark, tmp_path):
    root = golden.write_golden_tables(spark, str(tmp_path))
    # Made-up titles: an episode watched in June, the title itself in May, a longer word.
    spark.createDataFrame(
        [("u1", "NARUTO - Tap 1 - B", "home", 1, "thang6"), ("u6", " naruto", "home", 1, "thang5"),
         ("u5", "xyzw", "home", 1, "thang6")],
        "user_id string, contentName string, screenName string, TotalView bigint, month string",
    ).write.mode("overwrite").parquet(f"{root}/monthly_views.parquet")
    assert _rows(reports.search_conversion(spark, root)) == [
        ("bong da", 1, False, 0), ("naruto", 2, True, 1), ("xyz", 1, False, 0)]


def test_user_metrics(spark, golden_root):
    def month(n):
        return dt.datetime(2022, n, 1)

    def ten(text):
        return dt.datetime.fromisoformat(f"2022-{text}T10:00:00")

    spine = core.identity_spine(spark, golden_root).select("user_id", "created_date")
    assert _rows(spine) == _expected([(r[0], r[1]) for r in golden.CUSTOMER_360])
    assert _rows(core.monthly_top_keyword(spark, golden_root)) == _expected([
        ("u1", month(6), "Naruto"), ("u1", month(7), "bong da"), ("u2", month(7), "naruto"),
        ("u5", month(6), "xyz"), ("u5", month(7), "abc"), ("u6", month(6), "naruto")])
    assert _rows(core.device_summary(spark, golden_root)) == _expected([
        ("u1", "AA02", ten("07-28")), ("u2", None, ten("07-10")), ("u4", "DD01", None),
        ("u5", None, ten("07-30")), ("u6", None, ten("06-15")), ("u7", "EE01", None),
        ("u8", None, ten("05-10")), ("u9", None, None), (None, None, None)])
    assert _rows(core.view_summary(spark, golden_root)) == [("u1", 5, 2, 5), ("u6", 1, 1, 6)]


def test_cohorts_and_known_searchers(spark, golden_root):
    def day(year, n):
        return dt.date(year, n, 1)

    assert _rows(reports.registration_cohort_retention(spark, golden_root)) == _expected(
        [(day(2020, 1), day(2022, n), 1, 1) for n in (4, 5, 6, 7)]
        + [(day(2022, 1), day(2022, n), 1, 1) for n in (6, 7)])
    assert checks.check_july_searchers_known(spark, golden_root).count() == 0
