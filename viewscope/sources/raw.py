"""Access to a folder of raw tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ["contracts", "keyword_mapping", "user_registrations", "monthly_views",
              "log_content", "log_search", "contract_updates"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class RawTables:
    """Lazy readers of the raw tables below ``root``.

    Reading keeps the stored schema; Catalyst prunes columns and pushes
    filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def contracts(self) -> DataFrame:
        return self.read("contracts")

    def keyword_mapping(self) -> DataFrame:
        return self.read("keyword_mapping")

    def user_registrations(self) -> DataFrame:
        return self.read("user_registrations")

    def monthly_views(self) -> DataFrame:
        return self.read("monthly_views")

    def log_content(self) -> DataFrame:
        return self.read("log_content")

    def log_search(self) -> DataFrame:
        return self.read("log_search")

    def contract_updates(self) -> DataFrame:
        return self.read("contract_updates")

    def pages(self) -> DataFrame:
        return self.read("pages")
