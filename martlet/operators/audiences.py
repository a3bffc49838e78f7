"""Audience breakdowns: age bands, membership by news subscription, flag cross-check.

RFM rows are joined to the customer dimension on the exact ``customer_id``
text. Both sides have one row per customer, so the join is a shuffled join on
that key with no hot keys; the RFM side usually arrives already partitioned by
customer from its own aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.labels import age_group_of, audience_of
from martlet.functions.numeric import cents, ratio_round, round_half_away, money
from martlet.functions.windows import all_rows



def _joined(rfm: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    dim = customers.select("customer_id", "age", "club_member_status", "FN")
    return rfm.select("customer_id", "monetary").join(dim, "customer_id", how)


def age_group_spend(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, spend (0 places) and spend share (2 places) per age band.

    Only customers in both tables count. The share uses the unrounded band
    sums and the total over all bands.
    """
    bands = (_joined(rfm, customers)
             .groupBy(age_group_of(F.col("age")).alias("age_group"))
             .agg(F.count(F.lit(1)).alias("customers"),
                  F.sum(money("monetary")).alias("_spend"),
                  F.sum(cents("monetary")).alias("_cents")))
    # One row per band: the grand total is a window over a handful of rows.
    return bands.select(
        "age_group", "customers",
        round_half_away("_spend", 0).alias("spend"),
        ratio_round("_cents", F.sum("_cents").over(all_rows()), 2).alias("spend_share"))


def member_news_spend(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, spend, share and spend per customer by membership x subscription.

    Member means the status text is exactly 'ACTIVE'; subscribed means FN = 1.
    """
    groups = (_joined(rfm, customers)
              .groupBy(audience_of(F.col("club_member_status"), F.col("FN")).alias("audience"))
              .agg(F.countDistinct("customer_id").alias("customers"),
                   F.sum(money("monetary")).alias("_spend"),
                   F.sum(cents("monetary")).alias("_cents")))
    return groups.select(
        "audience", "customers",
        round_half_away("_spend", 0).alias("spend"),
        ratio_round("_cents", F.sum("_cents").over(all_rows()), 2).alias("spend_share"),
        ratio_round("_cents", F.col("customers") * 100, 2, scale=1).alias("spend_per_customer"))


def customer_segment_profile(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per RFM customer with segment, spend, age band and audience.

    Customers unknown to the customer table keep their row with NULL band and
    audience.
    """
    return with_profile(rfm.select("customer_id", "segment", "monetary"), customers)


def with_profile(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` with their customer's ``age_group`` and ``audience``, NULL for unknown customers."""
    dim = customers.select("customer_id", "age", "club_member_status", "FN",
                           F.lit(True).alias("_known"))
    known = F.col("_known").isNotNull()
    return rows.join(dim, "customer_id", "left").select(
        *rows.columns,
        F.when(known, age_group_of(F.col("age"))).alias("age_group"),
        F.when(known, audience_of(F.col("club_member_status"), F.col("FN"))).alias("audience"))


def flag_crosstab(customers: DataFrame) -> DataFrame:
    """Customer counts by status text (exactly as stored) and cleaned FN flag."""
    return (customers.groupBy("club_member_status", F.col("FN").cast("int").alias("FN"))
            .agg(F.count(F.lit(1)).alias("customers")))
