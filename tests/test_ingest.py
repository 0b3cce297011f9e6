"""Landing jobs keep every raw row unchanged and stamp one load time per run."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from viewscope.jobs import ingest, streams

FLAT_CONTENT_SQL = r"""
SELECT _id,
       CAST(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS log_date,
       _source.Contract AS contract, _source.Mac AS mac_address, _source.AppName AS app_name,
       _source.TotalDuration AS total_duration, source_file
FROM log_content"""

CASES = [
    ("ingest_contracts", ["contract", "user_id", "mac"],
     "SELECT contract, user_id, mac FROM contracts"),
    ("ingest_keyword_mapping", ["keyword", "category_std"],
     "SELECT keyword, category_std FROM keyword_mapping"),
    ("ingest_registrations", ["_c0", "log_user_id", "created_date"],
     "SELECT _c0, log_user_id, created_date FROM user_registrations"),
    ("ingest_monthly_views", ["user_id", "contentName", "screenName", "TotalView", "month"],
     "SELECT user_id, contentName, screenName, TotalView, month FROM monthly_views"),
    ("ingest_content_logs", ["_id", "log_date", "contract", "mac_address", "app_name",
                             "total_duration", "source_file"], FLAT_CONTENT_SQL),
    ("ingest_search_logs", ["eventID", "datetime", "user_id", "keyword", "category",
                            "proxy_isp", "platform", "networkType", "action", "userPlansMap",
                            "source_file"],
     "SELECT * FROM log_search"),
]


@pytest.mark.parametrize("job,cols,sql", CASES, ids=[c[0] for c in CASES])
def test_landing_keeps_rows(spark, data_dir, job, cols, sql):
    root = str(data_dir / "odd")
    df = getattr(ingest, job)(spark, root)
    assert df.columns[-2:] in (["ingested_at", "source_file"], ["source_file", "ingested_at"])
    assert df.select("ingested_at").distinct().count() == 1
    assert df.filter(F.col("source_file").isNull()).count() == 0
    assert_same_rows(df.select(*cols), root, sql)


def test_rerun_replaces(spark, data_dir):
    root = str(data_dir / "sf0.001")
    first = ingest.ingest_contracts(spark, root).count()
    assert ingest.ingest_contracts(spark, root).count() == first


def test_stream_content_blank_text_is_null(spark, data_dir):
    root = str(data_dir / "odd")
    df = streams.stream_new_content_files(spark, root)
    blank_sql = r"""
    SELECT _id,
           CAST(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE)
             AS log_date,
           nullif(_source.Contract, '') AS contract, nullif(_source.Mac, '') AS mac_address,
           nullif(_source.AppName, '') AS app_name, _source.TotalDuration AS total_duration,
           source_file
    FROM log_content"""
    assert_same_rows(df.drop("ingested_at"), root, blank_sql)
