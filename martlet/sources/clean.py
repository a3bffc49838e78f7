"""Conforming raw inputs to the warehouse schema.

Cleaning never drops or deduplicates rows: identical transaction rows are
separate sales, and every code, id and price passes through unchanged apart
from the listed conversions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martlet.sources.raw import REQUIRED_COLUMNS, ARTICLES

ARTICLE_COLUMNS = REQUIRED_COLUMNS[ARTICLES]
FACT_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
# Article ids are 10-digit text with a leading zero, e.g. '0123456021'.
ARTICLE_ID_DIGITS = 10


def article_id_text(df: DataFrame) -> F.Column:
    """``article_id`` as text. Text ids pass through unchanged; an id stored as a
    number has lost its leading zeros, which are restored to the 10-digit form."""
    col = F.col("article_id")
    if isinstance(df.schema["article_id"].dataType, IntegralType):
        return F.lpad(col.cast("string"), ARTICLE_ID_DIGITS, "0")
    return col.cast("string")


def clean_articles(raw: DataFrame) -> DataFrame:
    """The 15-column article dimension, all text; NULL ``detail_desc`` becomes ''.

    ``product_code`` is written in decimal digits; no other value is trimmed,
    case-folded or normalised, and ``article_id`` keeps its leading zeros.
    """
    cols = [(article_id_text(raw) if c == "article_id" else F.col(c).cast("string")).alias(c)
            for c in ARTICLE_COLUMNS]
    return raw.select(*cols).fillna({"detail_desc": ""})


def clean_age(age) -> F.Column:
    """Truncate toward zero; NULL, NaN, infinite or negative ages become NULL."""
    as_int = F.when(F.isnan(age), F.lit(None)).otherwise(age.try_cast("int"))
    return F.when(as_int >= 0, as_int).cast("int")


def clean_customers(raw: DataFrame) -> DataFrame:
    """The customer dimension: flags default to 0 and unusable ages to NULL.

    Every input column passes through in its place; status, news frequency and
    postal code are kept exactly as stored.
    """
    replaced = {
        "FN": F.coalesce(F.col("FN").cast("int"), F.lit(0)),
        "Active": F.coalesce(F.col("Active").cast("int"), F.lit(0)),
        "age": clean_age(F.col("age").cast("double")),
        "customer_id": F.col("customer_id").cast("string"),
    }
    return raw.select(*[replaced[c].alias(c) if c in replaced else F.col(c)
                        for c in raw.columns])


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The five-column fact: ``t_dat`` reduced to its calendar date, nothing filtered."""
    return raw.select(
        F.to_date(F.col("t_dat")).alias("t_dat"),
        F.col("customer_id").cast("string").alias("customer_id"),
        article_id_text(raw).alias("article_id"),
        F.col("price").cast("double").alias("price"),
        F.col("sales_channel_id").cast("int").alias("sales_channel_id"),
    )
