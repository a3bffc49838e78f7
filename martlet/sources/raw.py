"""Raw inputs: scanning, the required-column check and the file-order prefix.

The three raw inputs are Parquet tables named ``transactions_train``,
``customers`` and ``articles`` inside one folder. Each may be a single file or a
folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TRANSACTIONS = "transactions_train"
CUSTOMERS = "customers"
ARTICLES = "articles"
CHART_SPECS = "chart_specs"

# Columns the build needs from each raw input, in the order they are reported.
REQUIRED_COLUMNS = {
    TRANSACTIONS: ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"],
    CUSTOMERS: ["customer_id", "FN", "Active", "club_member_status", "age"],
    ARTICLES: [
        "article_id", "product_code", "prod_name", "product_type_name",
        "product_group_name", "graphical_appearance_name", "colour_group_name",
        "perceived_colour_value_name", "perceived_colour_master_name",
        "department_name", "index_name", "index_group_name", "section_name",
        "garment_group_name", "detail_desc",
    ],
}


class MissingColumnsError(ValueError):
    """A raw input lacks columns the build needs."""


def is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` is a folder, in whatever store Spark reads; None if it doesn't exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(place).isDirectory() if store.exists(place) else None


def table_path(spark: SparkSession, raw_dir: str, table: str) -> str:
    """Path of a raw table inside ``raw_dir``: ``<table>.parquet`` or else the folder ``<table>/``."""
    file, folder = f"{raw_dir.rstrip('/')}/{table}.parquet", f"{raw_dir.rstrip('/')}/{table}"
    return folder if is_folder(spark, file) is None and is_folder(spark, folder) else file


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Scan one raw input. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(spark, raw_dir, table))


def missing_columns(df: DataFrame, table: str) -> list[str]:
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS[table] if c not in present]


def load_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per raw input: ``table_name``, ``row_count``, ``missing_columns``.

    ``missing_columns`` lists the required columns absent from the input,
    comma-separated in the order of :data:`REQUIRED_COLUMNS`, or is empty.
    """
    parts = []
    for table in (TRANSACTIONS, CUSTOMERS, ARTICLES):
        df = read_raw(spark, raw_dir, table)
        missing = ",".join(missing_columns(df, table))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count",
            F.lit(missing).alias("missing_columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validate_inputs(raw: dict[str, DataFrame]) -> None:
    """Raise :class:`MissingColumnsError` naming every missing required column."""
    problems = []
    for table, df in raw.items():
        if table in REQUIRED_COLUMNS:
            missing = missing_columns(df, table)
            if missing:
                problems.append(f"{table}: {','.join(missing)}")
    if problems:
        raise MissingColumnsError("missing required columns: " + "; ".join(problems))


def prefix_sample(df: DataFrame, n: int = 0) -> DataFrame:
    """The first ``n`` rows in file order, or every row when ``n`` is 0.

    File order is files by path ascending, then rows as stored in each file,
    so the result is the same on every run and under any partitioning. ``df``
    must be a plain Parquet scan. Row counts per file (answered from the file
    footers, one row per file) give each file's starting offset; the scan is then
    filtered to the files that start inside the prefix, and their rows are kept by
    position without moving them between tasks.
    """
    if n < 0:
        raise ValueError(f"sample size must not be negative, got {n}")
    if n == 0:
        return df
    per_file = df.select(F.col("_metadata.file_path").alias("_file")) \
        .groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per input file: the running total over files is small.
    offsets = per_file.select(
        "_file",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_file").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")) \
        .where(F.col("_offset") < n).collect()
    if not offsets:
        return df.limit(0)
    spark = df.sparkSession
    starts = spark.createDataFrame([(r["_file"], r["_offset"]) for r in offsets],
                                   "_file string, _offset long")
    kept = (df.where(F.col("_metadata.file_path").isin([r["_file"] for r in offsets])).select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
            .join(F.broadcast(starts), "_file", "inner")
            .where(F.col("_offset") + F.col("_row") < n))
    return kept.select(*df.columns)
