"""Monthly cohorts: activity months, first-purchase cohorts and retention.

A customer belongs to the cohort of the first month in which they bought
anything. Retention counts, for each cohort and each later month, the members
active in exactly that month.

The retention plan shuffles the fact once: a per-customer aggregation collects
the set of active months (at most one entry per calendar month of data, merged
inside each task first), from which both the cohort and the activity cells
follow. The second, small shuffle groups the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import month_number, month_start, ym_label
from martlet.functions.ids import packed
from martlet.functions.numeric import MONEY, mean_round, ratio_round
from martlet.operators.audiences import with_profile
from martlet.operators.rfm import DEFAULT_AS_OF


def customer_activity(fact: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, ym)`` pairs: months with any purchase, any channel."""
    return fact.select("customer_id", ym_label(F.col("t_dat")).alias("ym")).distinct()


def first_purchase(fact: DataFrame) -> DataFrame:
    """Each customer's first active month as 'YYYY-MM': the cohort."""
    return (fact.groupBy("customer_id").agg(F.min("t_dat").alias("_first"))
            .select("customer_id", ym_label(F.col("_first")).alias("cohort_ym")))


def cohort_cells(fact: DataFrame) -> DataFrame:
    """``cohort_ym, month_index, active_customers`` for every cell with activity."""
    months = (fact.withColumn("customer_id", packed("customer_id")).groupBy("customer_id")
              .agg(F.collect_set(month_start(F.col("t_dat"))).alias("months")))
    active = months.select(F.array_min("months").alias("cohort"),
                           F.explode("months").alias("month"))
    return (active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
            .select(ym_label(F.col("cohort")).alias("cohort_ym"),
                    (month_number(F.col("month")) - month_number(F.col("cohort")))
                    .cast("int").alias("month_index"),
                    "active_customers"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Retention per cohort and month since the first purchase.

    ``cohort_size`` is the cohort's member count, which is its month-0 active
    count; ``retention_rate = 100 * active_customers / cohort_size`` rounded half
    up to 2 places. Months in which no member bought have no row.
    """
    cells = cohort_cells(fact)
    per_cohort = Window.partitionBy("cohort_ym")
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(per_cohort)
    return (cells.withColumn("cohort_size", size)
            .select("cohort_ym", "month_index", "active_customers", "cohort_size",
                    ratio_round("active_customers", "cohort_size", 2).alias("retention_rate")))


def repurchase_survival(fact: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated share of each cohort that hasn't bought again some days after the first purchase.

    This is the Kaplan-Meier estimate: customers still waiting at ``as_of`` count as
    ``at_risk`` for as long as they have waited. A row per cohort and number of
    ``days`` after which somebody returned on another day.
    """
    # At most one entry per calendar day, merged inside each task first.
    days = F.sort_array(F.collect_set("t_dat"))
    waits = (fact.where(F.col("t_dat") <= F.lit(as_of).cast("date")).groupBy("customer_id").agg(days.alias("days"))
             .select(ym_label(F.col("days")[0]).alias("cohort_ym"), (F.size("days") > 1).alias("back"),
                     F.datediff(F.coalesce(F.get("days", F.lit(1)), F.lit(as_of).cast("date")), F.col("days")[0]).alias("days")))
    per_day = waits.groupBy("cohort_ym", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("back").alias("returned"))
    by_day = Window.partitionBy("cohort_ym").orderBy("days")
    still = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return (per_day.withColumn("at_risk", still).withColumn("survival", kept).where("returned > 0")
            .select("cohort_ym", "days", "at_risk", "returned", "survival"))


def cohort_mix_effect(fact: DataFrame, customers: DataFrame, window: int = 12) -> DataFrame:
    """Retention of each cohort beside what its mix of customers would lead one to expect.

    A customer's retention is the share of the ``window`` months after the cohort
    month in which they bought. Customers of one first channel, age band and audience
    form a group; ``expected`` gives every member the mean of their group over all
    cohorts old enough to have the whole window. ``effect`` is what the mix doesn't explain.
    """
    last = fact.agg(F.max("t_dat")).first()[0]
    born = month_number(F.col("first.t_dat"))
    members = (fact.groupBy("customer_id")
               .agg(F.min(F.struct("t_dat", "sales_channel_id")).alias("first"),
                    F.collect_set(month_number(F.col("t_dat"))).alias("months"))
               .where(born + window <= month_number(F.lit(last).cast("date")))
               .select("customer_id", ym_label(F.col("first.t_dat")).alias("cohort_ym"),
                       F.col("first.sales_channel_id").alias("channel"),
                       F.size(F.filter("months", lambda m: (m > born) & (m <= born + window))).alias("kept")))
    group = ["channel", "age_group", "audience"]
    cells = with_profile(members, customers).groupBy("cohort_ym", *group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("kept").alias("kept"))
    alike = Window.partitionBy(*group)
    likely = (F.col("n") * F.sum("kept").over(alike)).cast(MONEY) / F.sum("n").over(alike).cast("decimal(20,0)")
    totals = cells.withColumn("likely", likely).groupBy("cohort_ym").agg(
        F.sum("n").alias("customers"), F.sum("kept").alias("kept"), F.sum("likely").alias("likely"))
    months = F.col("customers") * window
    return totals.select("cohort_ym", "customers", ratio_round("kept", months).alias("observed"),
                         mean_round(F.col("likely") * 100, months, 2).alias("expected"),
                         mean_round((F.col("kept") - F.col("likely")) * 100, months, 2).alias("effect"))
