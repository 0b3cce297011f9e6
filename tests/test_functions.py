"""Column helpers: cleaning, lenient parsing, keys."""

import datetime as dt

from pyspark.sql import functions as F

from viewscope.functions import (
    clean_text, keyword_key, lenient_timestamp, month_number, path_log_date, strict_date,
    surrogate_key,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x"))).first()[0]


def test_clean_strips_any_white_space_and_placeholder(spark):
    assert _one(spark, clean_text, " \tK1 　") == "K1"
    assert _one(spark, clean_text, " NULL ") is None
    assert _one(spark, clean_text, "null") == "null"
    assert _one(spark, clean_text, "") == ""
    assert _one(spark, clean_text, None) is None


def test_keyword_key_is_case_and_space_insensitive_but_not_unicode_form(spark):
    assert _one(spark, keyword_key, "  Bóng Đá\t") == "bóng đá"
    decomposed = "bóng"
    assert _one(spark, keyword_key, decomposed) != _one(spark, keyword_key, "bóng")


def test_lenient_timestamp(spark):
    assert _one(spark, lenient_timestamp, "2022-06-15 10:00:00.123") == dt.datetime(
        2022, 6, 15, 10, 0, 0, 123000)
    assert _one(spark, lenient_timestamp, "2022-06-15T16:28:37.361000+07:00") == dt.datetime(
        2022, 6, 15, 16, 28, 37, 361000)
    assert _one(spark, lenient_timestamp, "2022-06-15") == dt.datetime(2022, 6, 15)
    for junk in ["10:00:00", "unknown", "", "2022-06", "2022", None]:
        assert _one(spark, lenient_timestamp, junk) is None


def test_path_log_date(spark):
    assert _one(spark, path_log_date, "log_content/20220401/part-00001.json") == dt.date(2022, 4, 1)
    assert _one(spark, path_log_date, "log_content/2022-04-01/part.json") is None
    assert _one(spark, path_log_date, "log_content/20221399/part.json") is None


def test_strict_date(spark):
    assert _one(spark, strict_date, "2021-03-05") == dt.date(2021, 3, 5)
    for bad in ["2021/03/05", "", "2021-03-05 10:00:00", "2021-02-30", "21-03-05", None]:
        assert _one(spark, strict_date, bad) is None


def test_month_number(spark):
    assert _one(spark, month_number, "thang4") == 4
    assert _one(spark, month_number, "thang12") == 12
    assert _one(spark, month_number, "month4") is None


def test_surrogate_key_matches_md5_of_joined_text(spark):
    import hashlib
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    got = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    token = "_dbt_utils_surrogate_key_null_"
    assert got == [hashlib.md5(f"a-{token}".encode()).hexdigest(),
                   hashlib.md5(b"a-b").hexdigest()]
