"""Trending keywords follow late events, across a restart of the stream."""

import datetime as dt

from viewscope.streaming import search as ss


def test_late_event_corrects_its_day_and_the_week_after(spark, tmp_path):
    landing, changes, checkpoint = (str(tmp_path / n) for n in ("landing", "changes", "checkpoint"))

    def arrive(*events):
        rows = [(e, f"2022-06-{day:02d} 10:00:00.000", "u1", word, None, None, None, None, None, None, "f")
                for e, day, word in events]
        spark.createDataFrame(rows, (
                              "eventID string, datetime string, user_id string, keyword string, category string, "
                              "proxy_isp string, platform string, networkType string, action string, "
                              "userPlansMap array<string>, source_file string")).write.mode("append").parquet(landing)
        ss.start_search_dedup(spark, landing, changes, checkpoint).awaitTermination()
        return {tuple(r) for r in ss.trending_keywords(spark, changes).collect()}

    def day(n):
        return dt.date(2022, 6, n)

    # Made-up searches: "a" on days 8 and 9, then one that arrives late for day 1.
    assert arrive(("e1", 8, "A "), ("e2", 9, "a"), ("e3", 9, "b")) == {
        (day(8), 1, "a", 1, 0), (day(9), 1, "b", 1, 0), (day(9), 2, "a", 1, 1)}
    assert arrive(("e4", 1, "a"), ("e2", 9, "a")) == {
        (day(1), 1, "a", 1, 0), (day(8), 1, "a", 1, 1), (day(9), 1, "b", 1, 0), (day(9), 2, "a", 1, 1)}
