"""Building and refreshing the warehouse folder.

A build reads the raw inputs, checks their required columns before writing
anything, writes the two dimensions and the fact, then computes the five marts
from the stored fact and writes them. Every table write replaces the earlier
version, so a rerun after a failed or stopped build repairs it, and a rerun on
the same input gives identical tables. A marts-only refresh reads the stored
fact and dimensions and never rewrites them.

Folder layout: ``<out_dir>/<table>`` for each of the eight tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.ids import packed, unpacked
from martlet.operators import cohorts, rfm as rfm_ops, sales
from martlet.operators.quantiles import exact_cut_points
from martlet.plans.tables import DATASETS, MARTS, TABLES, Warehouse
from martlet.sources import clean, raw
from martlet.sources.tables import table_exists, write_fact, write_table


def _counts(parts: list[tuple[str, DataFrame]], name_col: str = "table_name") -> DataFrame:
    """One row per named DataFrame with its row count, as one lazy union."""
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def stored_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row counts of the eight tables as read back from ``out_dir``."""
    stored = Warehouse(spark, stored_dir=out_dir)
    return _counts([(t, stored.table(t)) for t in TABLES])


def _run_all(tasks: list[Callable[[], None]], parallelism: int) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def write_marts(spark: SparkSession, out_dir: str, as_of: str = rfm_ops.DEFAULT_AS_OF,
                parallelism: int = 5) -> None:
    """Compute the five marts from the stored fact and dimensions and replace them.

    The five marts are independent, so their jobs are submitted together and
    Spark schedules their tasks side by side.
    """
    stored = Warehouse(spark, stored_dir=out_dir, as_of=as_of)
    fact, articles = stored.fact, stored.articles

    def write_rfm() -> None:
        # The per-customer base is read twice (cut points, then scores): keep it for both.
        base = rfm_ops.rfm_base(fact.withColumn("customer_id", packed("customer_id")), as_of).withColumn(
            "customer_id", unpacked("customer_id")).persist()
        try:
            cuts = exact_cut_points(base, rfm_ops.MEASURES)
            write_table(rfm_ops.score_rfm(base, cuts), f"{out_dir}/rfm", sort_by=["customer_id"])
        finally:
            base.unpersist()

    _run_all([
        lambda: write_table(sales.daily_sales(fact), f"{out_dir}/daily_sales",
                            sort_by=["date", "channel"]),
        lambda: write_table(sales.monthly_metrics(fact), f"{out_dir}/monthly_metrics",
                            sort_by=["month_date", "channel"]),
        write_rfm,
        lambda: write_table(cohorts.cohort_retention(fact), f"{out_dir}/cohort_retention",
                            sort_by=["cohort_ym", "month_index"]),
        lambda: write_table(sales.category_monthly(fact, articles), f"{out_dir}/category_monthly",
                            sort_by=["month_date", "product_group", "department"]),
    ], parallelism)


def build_warehouse(spark: SparkSession, raw_dir: str, out_dir: str, sample: int = 0,
                    as_of: str = rfm_ops.DEFAULT_AS_OF, derived_only: bool = False) -> DataFrame:
    """Full build of the eight tables; returns ``table_name, row_count`` as read back.

    ``sample`` keeps only the first rows of the transactions in file order (0
    keeps all); the dimensions are always complete. A missing required column
    fails the build before anything is written. ``derived_only`` rewrites just
    the marts from the stored tables (see :func:`refresh_marts`).
    """
    if derived_only:
        return refresh_marts(spark, raw_dir, out_dir, as_of=as_of)
    if sample < 0:
        raise ValueError(f"sample size must not be negative, got {sample}")
    inputs = {t: raw.read_raw(spark, raw_dir, t)
              for t in (raw.TRANSACTIONS, raw.CUSTOMERS, raw.ARTICLES)}
    raw.validate_inputs(inputs)
    transactions = raw.prefix_sample(inputs[raw.TRANSACTIONS], sample)
    _run_all([
        lambda: write_table(clean.clean_articles(inputs[raw.ARTICLES]), f"{out_dir}/dim_article",
                            sort_by=["article_id"]),
        lambda: write_table(clean.clean_customers(inputs[raw.CUSTOMERS]),
                            f"{out_dir}/dim_customer", sort_by=["customer_id"]),
        lambda: write_fact(clean.clean_transactions(transactions), f"{out_dir}/fact_transaction"),
    ], 3)
    write_marts(spark, out_dir, as_of)
    return stored_counts(spark, out_dir)


def refresh_marts(spark: SparkSession, raw_dir: str, out_dir: str,
                  as_of: str = rfm_ops.DEFAULT_AS_OF) -> DataFrame:
    """Rewrite only the five marts from the stored fact and dimensions.

    Falls back to a full build when the stored fact is missing or has no rows.
    """
    fact_path = f"{out_dir}/fact_transaction"
    if not table_exists(spark, fact_path) or spark.read.parquet(fact_path).isEmpty():
        return build_warehouse(spark, raw_dir, out_dir, as_of=as_of)
    write_marts(spark, out_dir, as_of)
    return stored_counts(spark, out_dir)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for the given tables, in the given order."""
    return _counts(list(tables.items()))


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The eight warehouse tables of ``wh`` by name."""
    return {t: wh.table(t) for t in TABLES}


def register_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register the eight tables and the two audience datasets as temporary views.

    Registering again replaces the earlier definitions. Returns ``view_name,
    row_count`` of each registered view.
    """
    names = list(TABLES) + list(DATASETS)
    for name in names:
        wh.table(name).createOrReplaceTempView(name)
    return _counts([(n, spark.table(n)) for n in names], name_col="view_name")


__all__ = ["build_warehouse", "refresh_marts", "write_marts", "stored_counts",
           "table_counts", "register_views", "warehouse_tables", "MARTS"]
