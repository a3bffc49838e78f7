"""The warehouse tables of one run, derived lazily from the raw inputs.

:class:`Warehouse` binds the raw folder (or an already built warehouse
folder) and hands out the cleaned dimensions, the fact and the marts as
DataFrames. Nothing is computed until a DataFrame is used, and each table is
planned once per instance.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import audiences, cohorts, rfm, sales
from martlet.sources import clean, raw
from martlet.sources.tables import read_fact

# The eight stored warehouse tables, in build order.
TABLES = ("dim_article", "dim_customer", "fact_transaction", "daily_sales",
          "monthly_metrics", "rfm", "cohort_retention", "category_monthly")
MARTS = TABLES[3:]
# The two audience datasets the dashboard reads besides the tables.
DATASETS = ("age_group_spend", "member_news_spend")


class Warehouse:
    """Tables of the analytics warehouse for one input.

    With ``raw_dir`` the tables are derived from the raw Parquet inputs; with
    ``stored_dir`` the eight tables are read from a built warehouse folder and
    only the two audience datasets are derived (from the stored rfm and
    customer tables). ``sample``
    keeps only the first rows of the transactions in file order.
    """

    def __init__(self, spark: SparkSession, raw_dir: str | None = None,
                 stored_dir: str | None = None, sample: int = 0,
                 as_of: str = rfm.DEFAULT_AS_OF):
        if (raw_dir is None) == (stored_dir is None):
            raise ValueError("give exactly one of raw_dir and stored_dir")
        self.spark = spark
        self.raw_dir = raw_dir
        self.stored_dir = stored_dir
        self.sample = sample
        self.as_of = as_of

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.stored_dir}/{name}")

    def raw(self, table: str) -> DataFrame:
        return raw.read_raw(self.spark, self.raw_dir, table)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return raw.prefix_sample(self.raw(raw.TRANSACTIONS), self.sample)

    @cached_property
    def fact(self) -> DataFrame:
        if self.stored_dir:
            return read_fact(self.spark, f"{self.stored_dir}/fact_transaction")
        return clean.clean_transactions(self.raw_transactions)

    @cached_property
    def customers(self) -> DataFrame:
        if self.stored_dir:
            return self._stored("dim_customer")
        return clean.clean_customers(self.raw(raw.CUSTOMERS))

    @cached_property
    def articles(self) -> DataFrame:
        if self.stored_dir:
            return self._stored("dim_article")
        return clean.clean_articles(self.raw(raw.ARTICLES))

    @cached_property
    def chart_specs(self) -> DataFrame:
        return self.raw(raw.CHART_SPECS)

    @cached_property
    def daily_sales(self) -> DataFrame:
        if self.stored_dir:
            return self._stored("daily_sales")
        return sales.daily_sales(self.fact)

    @cached_property
    def monthly_metrics(self) -> DataFrame:
        if self.stored_dir:
            return self._stored("monthly_metrics")
        return sales.monthly_metrics(self.fact)

    @cached_property
    def rfm_base(self) -> DataFrame:
        return rfm.rfm_base(self.fact, self.as_of)

    @cached_property
    def rfm(self) -> DataFrame:
        if self.stored_dir:
            return self._stored("rfm")
        return rfm.rfm(self.fact, self.as_of)

    @property
    def spend(self) -> DataFrame:
        """Spend per purchasing customer: the rfm table where it is stored or already derived, or its base without scores."""
        return self.rfm if self.stored_dir or "rfm" in vars(self) else self.rfm_base

    @cached_property
    def cohort_retention(self) -> DataFrame:
        if self.stored_dir:
            return self._stored("cohort_retention")
        return cohorts.cohort_retention(self.fact)

    @cached_property
    def category_monthly(self) -> DataFrame:
        if self.stored_dir:
            return self._stored("category_monthly")
        return sales.category_monthly(self.fact, self.articles)

    @cached_property
    def age_group_spend(self) -> DataFrame:
        return audiences.age_group_spend(self.spend, self.customers)

    @cached_property
    def member_news_spend(self) -> DataFrame:
        return audiences.member_news_spend(self.spend, self.customers)

    def table(self, name: str) -> DataFrame:
        """A warehouse table or dataset by name (``fact_transaction``, ``rfm``...)."""
        aliases = {"dim_article": "articles", "dim_customer": "customers",
                   "fact_transaction": "fact"}
        if name not in TABLES and name not in DATASETS:
            raise KeyError(f"unknown table {name!r}")
        return getattr(self, aliases.get(name, name))
