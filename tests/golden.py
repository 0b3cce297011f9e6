"""A small hand-worked set of raw tables and the marts it must produce.

Every row here is made up for the test: contract codes K1..K6, users
u1..u9, MACs and keywords are placeholders chosen to hit each rule once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

CONTRACTS = [("K1", "u1", "AA01"), ("K1", "u1", "AA02"), ("K2", "u1", "AA00"),
             ("K3", "u2", "BB01"), ("K3", "u2", "NULL"), ("K4", "NULL", "CC09"),
             ("K4", "u3", "CC01"), ("K5", "u4", "DD01"), ("K6", "u7", "EE01")]

REGISTRATIONS = [(0, "u1", "2021-03-01"), (1, " u1 ", "2020-01-15"), (2, "u5", "2022-01-01"),
                 (3, "NULL", "2022-02-02")]

CONTENT = [("20220401", "G1", "K1", "AA02", "CHANNEL", 100),
           ("20220402", "G1", "K1", "AA02", "CHANNEL", 50),
           ("20220401", "G2", "K1", "AA02", "VOD", 50),
           ("20220403", "G3", "K1", "AA02", "APP", 999),
           ("20220401", "G4", "K2", "AA00", "SPORT", 30),
           ("20220401", "G5", "K3", "BB01", "CHILD", 0),
           ("20220401", "G6", "0", "ZZ00", "VOD", 10),
           ("20220405", "G7", "K6", "EE01", "APP", 5)]

SEARCH = ([("E1", "2022-06-01", "u1", "Naruto"), ("E2", "2022-06-02", "u1", "bong da"),
           ("E3", "2022-07-28", "u1", "bong da"), ("E4", "2022-06-10", "u5", "xyz"),
           ("E5", "2022-07-30", "u5", "abc"), ("E6", "2022-07-10", "u2", "naruto"),
           ("E7", "2022-06-15", "u6", "naruto"), ("E8", "2022-07-31", "u6", "abc")]
          + [(f"E{10 + i}", f"2022-05-{1 + i:02d}", "u8", None) for i in range(10)])

KEYWORDS = [("naruto", "Anime"), (" Naruto ", "Action"), ("bong da", "Sport")]

VIEWS = [("u1", "A", "home", 3, "thang4"), ("NULL", "A", "home", 9, "thang4"),
         ("u1", "B", "home", 2, "thang5"), ("u9", None, "home", 4, "thang5"),
         ("u6", "A", "home", 1, "thang6")]

CONTENT_STATS = [
    ("K1", 2, 50, 50, 0, 0, 0, "Truyen Hinh", "Phim Truyen-Truyen Hinh"),
    ("K2", 1, 0, 0, 30, 0, 0, "The Thao", "The Thao"),
    ("K3", 1, 0, 0, 0, 0, 0, "None", ""),
]

SEARCH_TASTE = [
    ("u1", "Naruto", "bong da", "Anime", "Sport", "Changed"),
    ("u2", None, "naruto", None, "Anime", "New"),
    ("u5", "xyz", "abc", "Other", "Other", "Unchanged"),
    ("u6", "naruto", None, "Anime", None, "Churned"),
]


def _d(text):
    return None if text is None else dt.date.fromisoformat(text)


CUSTOMER_360 = [
    ("u1", "2020-01-15", "K2", "AA02", True, 2, 1, "The Thao", 5, 2, "bong da", "Sport", "Changed",
     _d("2022-04-01"), _d("2022-07-28"), 4, 7, "VVIP - Active"),
    ("u2", None, "K3", None, True, 1, 1, "None", 0, None, "naruto", "Anime", "New",
     _d("2022-04-01"), _d("2022-07-10"), 22, 2, "Subscriber - Healthy"),
    ("u4", None, "K5", "DD01", True, 1, 0, None, 0, None, None, None, None, None, None, 999, 0,
     "Subscriber - Healthy"),
    ("u5", "2022-01-01", None, None, False, None, 0, None, 0, None, "abc", "Other", "Unchanged",
     _d("2022-06-10"), _d("2022-07-30"), 2, 2, "Active Guest"),
    ("u6", None, None, None, False, None, 0, None, 1, 1, None, None, "Churned",
     _d("2022-06-01"), _d("2022-06-15"), 47, 2, "Casual Guest"),
    ("u7", None, "K6", "EE01", True, 1, 0, None, 0, None, None, None, None,
     _d("2022-04-05"), _d("2022-04-05"), 118, 1, "Subscriber - At Risk"),
    ("u8", None, None, None, False, None, 0, None, 0, None, None, None, None,
     _d("2022-05-01"), _d("2022-05-10"), 83, 10, "Loyal Guest"),
    ("u9", None, None, None, False, None, 0, None, 0, None, None, None, None, None, None, 999, 0,
     "Casual Guest"),
    (None, None, None, None, False, None, 0, None, 0, None, None, None, None, None, None, 999, 0,
     "Casual Guest"),
]


def write_golden_tables(spark: SparkSession, root: str) -> str:
    """Write the raw tables under ``root`` as ``<name>.parquet`` folders."""
    def save(rows, schema, name):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    save(CONTRACTS, "contract string, user_id string, mac string", "contracts")
    save(REGISTRATIONS, "_c0 bigint, log_user_id string, created_date string",
         "user_registrations")
    save([(gid, (c, m, a, d), f"log_content/{day}/part-00000.json")
          for day, gid, c, m, a, d in CONTENT],
         "_id string, _source struct<Contract:string, Mac:string, AppName:string, "
         "TotalDuration:bigint>, source_file string", "log_content")
    save([(e, None if t is None else t + " 10:00:00.000", u, k, "enter", "isp", "smarttv",
           "wifi", "search", ["Basic:1"], f"log_search/{t.replace('-', '')}/part-00000.parquet")
          for e, t, u, k in SEARCH]
         + [("E8", "bad", "u6", "abc", "enter", "isp", "smarttv", "wifi", "search", [],
             "log_search/20220731/part-00001.parquet")],
         "eventID string, datetime string, user_id string, keyword string, category string, "
         "proxy_isp string, platform string, networkType string, action string, "
         "userPlansMap array<string>, source_file string", "log_search")
    save(KEYWORDS, "keyword string, category_std string", "keyword_mapping")
    save(VIEWS, "user_id string, contentName string, screenName string, TotalView bigint, "
                "month string", "monthly_views")
    return root
