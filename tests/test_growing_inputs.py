"""Results over inputs that grow, lie on other stores or carry long prices; rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.operators import sales
from martlet.operators.rfm import rfm
from martlet.sources.clean import clean_transactions
from martlet.sources.raw import prefix_sample, read_raw
from martlet.sources.tables import read_fact, write_fact
from martlet.streaming.fact import load_fact_stream

SCHEMA = "t_dat timestamp, customer_id string, article_id string, price double, sales_channel_id int"


def _sales(spark, count: int, price: float = 0.5, customer: str = "c"):
    return spark.createDataFrame(
        [(dt.datetime(2020, 1 + i % 3, 3), f"{customer}{i % 7}", "a", price, 1 + i % 2) for i in range(count)], SCHEMA)


def test_sums_keep_every_digit(spark):
    price = 0.05083050847457627
    spend = sales.customer_months(clean_transactions(_sales(spark, 1000, price))).agg(
        F.sum(F.col("customer_gmv").cast("decimal(38,18)"))).first()[0]
    assert float(spend) == pytest.approx(50.83050847457627, abs=1e-13)
    # What no sum can hold counts as missing and stops nothing.
    odd = sales.customer_months(clean_transactions(_sales(spark, 3, float("nan")).union(_sales(spark, 3, 1e12)))).collect()
    assert sorted(r["customer_gmv"] for r in odd) == [1e12] * 3


def test_rfm_sees_new_files(spark, tmp_path):
    path = str(tmp_path / "sales")
    _sales(spark, 30).write.parquet(path)
    first = rfm(clean_transactions(spark.read.parquet(path))).agg(F.sum("frequency")).first()[0]
    _sales(spark, 12, customer="new").write.mode("append").parquet(path)
    again = rfm(clean_transactions(spark.read.parquet(path))).agg(F.sum("frequency")).first()[0]
    assert (first, again) == (30, 42)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("layout", ["transactions_train.parquet", "transactions_train"])
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_stream_adds_to_a_built_fact(spark, tmp_path, layout, scheme):
    raw, fact = f"{scheme}{tmp_path}/raw", f"{scheme}{tmp_path}/fact"
    _sales(spark, 100).write.parquet(f"{raw}/{layout}")
    assert read_raw(spark, raw, "transactions_train").count() == 100
    write_fact(clean_transactions(_sales(spark, 600)), fact)
    assert load_fact_stream(spark, raw, fact, f"{tmp_path}/progress").count() == 700
    assert load_fact_stream(spark, raw, fact, f"{tmp_path}/progress").count() == 700  # nothing new
    write_fact(clean_transactions(_sales(spark, 50)), fact, "append")
    assert read_fact(spark, fact).count() == 750


def test_prefix_of_a_folder_with_a_space(spark, tmp_path):
    path = str(tmp_path / "with space" / "sales")
    _sales(spark, 40).repartition(4).write.parquet(path)
    assert prefix_sample(spark.read.parquet(path), 25).count() == 25


def test_late_rows_in_every_file_cost_few_fact_files(spark, tmp_path):
    write_fact(clean_transactions(_sales(spark, 400).repartition(8)), str(tmp_path / "fact"))
    assert len(list((tmp_path / "fact").rglob("*.parquet"))) <= 6


def test_category_repurchase_and_switchers(spark):
    day = dt.datetime(2020, 5, 4)
    rows = [(day, "x", "a1", 1.0, 1), (day, "x", "a2", 1.0, 1),  # two of a group in one channel: repeats
            (day, "y", "a1", 1.0, 1), (day, "y", "a1", 1.0, 2),  # one in each channel: switches only
            (day, "z", "a1", 1.0, 2), (day, "z", "b1", 1.0, 2), (day, "z", "unknown", 1.0, 3)]
    fact = clean_transactions(spark.createDataFrame(rows, SCHEMA))
    articles = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B")],
                                     "article_id string, product_group_name string")
    got = {tuple(r)[1:] for r in sales.category_repurchase(fact, articles).collect()}
    assert got == {("A", 3, 1, 33.33), ("B", 1, 0, 0.0)}
    assert [tuple(r) for r in sales.channel_switchers(fact).collect()] == [(dt.date(2020, 5, 1), 3, 1, 33.33)]
