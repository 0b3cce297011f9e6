"""The audience model as one object of lazily built, shared DataFrames.

Each layer is defined once per ``AudienceModel`` and shared by every
consumer.  ``materialize`` stores chosen layers once, for jobs in which
several consumers read the same cleaned table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from viewscope.plans import cleaning, marts, metrics
from viewscope.sources.raw import RawTables


class AudienceModel:
    """Cleaned tables, metrics and marts over one set of raw tables."""

    def __init__(self, raw: RawTables, as_of: str = "2022-08-01",
                 before: str = "2022-06", after: str = "2022-07", view_year: int = 2022,
                 search_columns: Sequence[str] | None = None):
        self.raw = raw
        self.as_of = as_of
        self.before = before
        self.after = after
        self.view_year = view_year
        self.search_columns = search_columns
        self.stored: set[str] = set()

    def use(self, name: str, df: DataFrame) -> "AudienceModel":
        """Replace a layer by a stored copy of it."""
        self.__dict__[name] = df
        self.stored.add(name)
        return self

    def materialize(self, layers: list, root: str) -> "AudienceModel":
        """Write the given layers once as Parquet below ``root`` and read them back.

        Consumers that prune different columns produce different plans, so
        Spark cannot reuse one shuffle for them; a stored layer is computed
        once, read column-pruned by each consumer, and survives the loss of
        an executor.  ``layers`` is a list of waves (lists of layer names, or
        single names): the layers of one wave do not depend on each other and
        are written as concurrent Spark jobs; waves run in order.
        """
        from concurrent.futures import ThreadPoolExecutor
        spark = self.raw.spark
        waves = [[w] if isinstance(w, str) else list(w) for w in layers]

        def store(layer: str) -> tuple[str, DataFrame]:
            path = f"{root.rstrip('/')}/{layer}"
            getattr(self, layer).write.mode("overwrite").parquet(path, compression="zstd")
            return layer, spark.read.parquet(path)

        for wave in waves:
            for layer in wave:
                getattr(self, layer)
            if len(wave) == 1:
                done = [store(wave[0])]
            else:
                with ThreadPoolExecutor(max_workers=len(wave)) as pool:
                    done = list(pool.map(store, wave))
            for layer, df in done:
                self.use(layer, df)
        return self

    def of_users(self, users: DataFrame, searches: DataFrame) -> "AudienceModel":
        """The model of some users only (one column ``user_id``), with these cleaned searches."""
        part = AudienceModel(self.raw, self.as_of, self.before, self.after, self.view_year,
                             self.search_columns)
        for layer in ("contracts_clean", "registrations_clean", "user_views"):
            part.use(layer, getattr(self, layer).join(users, "user_id", "left_semi"))
        part.use("search_clean", searches.join(users, "user_id", "left_semi"))
        contracts = part.contracts_clean.select("contract")
        return part.use("content_clean", self.content_clean.join(contracts, "contract", "left_semi"))

    # cleaned sources
    @cached_property
    def contracts_clean(self) -> DataFrame:
        return cleaning.clean_contracts(self.raw.contracts())

    @cached_property
    def content_clean(self) -> DataFrame:
        return cleaning.clean_content_logs(self.raw.log_content())

    @cached_property
    def search_clean(self) -> DataFrame:
        return cleaning.clean_search_logs(self.raw.log_search(), self.search_columns)

    def searches(self, *columns: str) -> DataFrame:
        """These columns of the cleaned searches; no others are read from the raw logs."""
        if "search_clean" in self.stored:
            return self.search_clean.select(*columns)
        return cleaning.clean_search_logs(self.raw.log_search(), columns)

    @cached_property
    def registrations_clean(self) -> DataFrame:
        return cleaning.clean_registrations(self.raw.user_registrations())

    @cached_property
    def user_views(self) -> DataFrame:
        return cleaning.user_views(self.raw.monthly_views())

    @cached_property
    def view_facts(self) -> DataFrame:
        return cleaning.view_facts(self.user_views)

    @cached_property
    def keyword_mapping_std(self) -> DataFrame:
        return cleaning.standardize_keyword_mapping(self.raw.keyword_mapping())

    # metrics
    @cached_property
    def spine(self) -> DataFrame:
        return metrics.identity_spine(self.registrations_clean, self.contracts_clean,
                                      self.searches("user_id"), self.user_views)

    @cached_property
    def top_keywords(self) -> DataFrame:
        return metrics.monthly_top_keyword(self.searches("user_id", "datetime", "keyword"))

    @cached_property
    def devices(self) -> DataFrame:
        return metrics.device_summary(self.spine, self.contracts_clean,
                                      self.searches("user_id", "datetime"))

    @cached_property
    def view_summary(self) -> DataFrame:
        return metrics.view_summary(self.view_facts)

    @cached_property
    def activity(self) -> DataFrame:
        return metrics.activity_pairs(self.searches("user_id", "datetime"), self.content_clean,
                                      self.contracts_clean, self.view_facts,
                                      view_year=self.view_year)

    @cached_property
    def loyalty(self) -> DataFrame:
        return metrics.loyalty_metrics(self.spine, self.activity, as_of=self.as_of)

    # marts
    @cached_property
    def content_stats(self) -> DataFrame:
        return marts.content_stats(self.content_clean)

    @cached_property
    def search_taste(self) -> DataFrame:
        return marts.search_taste(self.top_keywords, self.keyword_mapping_std,
                                  before=self.before, after=self.after)

    @cached_property
    def customer_360(self) -> DataFrame:
        return marts.customer_360(self.spine, cleaning.contract_bridge(self.contracts_clean),
                                  self.devices, self.content_stats, self.search_taste,
                                  self.view_summary, self.loyalty)
