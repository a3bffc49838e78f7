"""Boundary cases of cleaning, sampling, scoring, bands and summaries."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlet.functions.labels import age_group_of, segment_of
from martlet.operators import quantiles, rfm, summaries
from martlet.sources import raw
from martlet.sources.clean import clean_age, clean_transactions
from tests.conftest import data_dir


def test_clean_age(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-1.0,), (-0.5,), (24.9,),
                                (float("inf"),)], "age double")
    assert [r[0] for r in df.select(clean_age(F.col("age"))).collect()] == \
        [None, None, None, 0, 24, None]


@pytest.mark.parametrize("values,cuts", [
    ([1, 2, 3, 10], (1.75, 2.5, 4.75)),
    ([5, 5, 5, 5], (5.0, 5.0, 5.0)),
    ([7], (7.0, 7.0, 7.0)),
])
def test_exact_quantiles_small(spark, values, cuts):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert quantiles.exact_cut_points(df, ["x"])["x"] == cuts


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    # Made-up heavy-tailed values with many ties, negatives and a NULL.
    values = [round(rng.paretovariate(1.2) * rng.choice([1, 1, 1, -1]), 2) for _ in range(3000)]
    values += [0.0] * 200 + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = quantiles.exact_cut_points(df, ["x"], (0.1, 0.25, 0.5, 0.75, 0.99))["x"]
    xs = sorted(v for v in values if v is not None)
    k = len(xs)
    for p, cut in zip((0.1, 0.25, 0.5, 0.75, 0.99), got):
        pos = p * (k - 1)
        lo = int(pos)
        hi = min(lo + 1, k - 1)
        frac = pos - lo
        want = xs[lo] if frac == 0 else xs[lo] + (xs[hi] - xs[lo]) * frac
        assert cut == pytest.approx(want, rel=0, abs=1e-12)


def test_scores_ties_and_equal_cuts(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    scores = [r[0] for r in df.orderBy("x").select(
        rfm.quartile_score(F.col("x"), (1.75, 2.5, 4.75))).collect()]
    assert scores == [1, 2, 3, 4]
    same = df.select(rfm.quartile_score(F.lit(5.0), (5.0, 5.0, 5.0)).alias("s"),
                     rfm.quartile_score(F.lit(5.0), (5.0, 5.0, 5.0), reverse=True).alias("r"))
    assert same.first() == (1, 4)
    nulls = df.select(rfm.quartile_score(F.lit(None).cast("double"), (1.0, 2.0, 3.0)))
    assert nulls.first()[0] == 4


@pytest.mark.parametrize("total,label", [(3, "at_risk"), (4, "at_risk"), (5, "regular"),
                                         (7, "regular"), (8, "potential"), (10, "potential"),
                                         (11, "high_value"), (12, "high_value")])
def test_segment_boundaries(spark, total, label):
    assert spark.range(1).select(segment_of(F.lit(total))).first()[0] == label


@pytest.mark.parametrize("age,band", [(17, "under_18"), (18, "18_24"), (24, "18_24"),
                                      (25, "25_34"), (34, "25_34"), (35, "35_44"),
                                      (44, "35_44"), (45, "45_plus"), (None, "unknown")])
def test_age_band_boundaries(spark, age, band):
    df = spark.createDataFrame([(age,)], "age int")
    assert df.select(age_group_of(F.col("age"))).first()[0] == band


def test_prefix_sample_sizes(spark):
    folder = data_dir("sf0.001")
    df = raw.read_raw(spark, folder, raw.TRANSACTIONS)
    total = df.count()
    assert raw.prefix_sample(df, 0).count() == total
    assert raw.prefix_sample(df, total).count() == total
    assert raw.prefix_sample(df, total + 1).count() == total
    first = raw.prefix_sample(df, 1).collect()
    expected = pq.read_table(os.path.join(folder, "transactions_train.parquet")).slice(0, 1)
    assert first[0]["customer_id"] == expected.column("customer_id")[0].as_py()
    with pytest.raises(ValueError):
        raw.prefix_sample(df, -1)


def test_prefix_sample_follows_file_order_across_files(spark, tmp_path):
    # Three made-up files; names sort b < c < d while rows are numbered in that order.
    n = 0
    for name, size in (("b", 5), ("c", 7), ("d", 4)):
        pq.write_table(pa.table({"i": list(range(n, n + size))}), tmp_path / f"{name}.parquet")
        n += size
    df = spark.read.parquet(str(tmp_path))
    for k in (1, 5, 6, 12, 13, 16, 40):
        got = sorted(r[0] for r in raw.prefix_sample(df, k).collect())
        assert got == list(range(min(k, 16)))


def test_clean_transactions_keeps_every_row(spark):
    # Made-up odd rows: duplicates, a NULL price, an unnamed channel, an id with spaces.
    rows = [(dt.datetime(2020, 1, 1, 23, 59), "c", "0012", None, 3),
            (dt.datetime(2020, 1, 1, 23, 59), "c", "0012", None, 3),
            (dt.datetime(2020, 1, 2, 0, 0), " C ", "12", 0.1, 1)]
    raw_df = spark.createDataFrame(rows, "t_dat timestamp_ntz, customer_id string, "
                                         "article_id string, price double, sales_channel_id int")
    out = clean_transactions(raw_df).collect()
    assert len(out) == 3
    assert out[0]["t_dat"] == dt.date(2020, 1, 1) and out[0]["article_id"] == "0012"
    assert out[2]["customer_id"] == " C " and out[0]["sales_channel_id"] == 3


def test_channel_share_names_only_known_codes(spark):
    daily = spark.createDataFrame([(dt.date(2020, 1, 1), 1, 1.0), (dt.date(2020, 1, 1), 2, 2.0),
                                   (dt.date(2020, 1, 1), 3, 1.0)], "date date, channel int, gmv double")
    got = {r["channel"]: (r["channel_name"], r["gmv_share"], r["gmv_share_text"])
           for r in summaries.channel_share(daily).collect()}
    assert got == {1: ("online", 25.0, "25.00%"), 2: ("store", 50.0, "50.00%"),
                   3: (None, 25.0, "25.00%")}


def test_edge_months_with_few_months(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2020, m, 1), 1, 1.0, 1, 1) for m in (1, 2, 3, 4)],
        "month_date date, channel int, gmv double, items bigint, customers bigint")
    assert summaries.edge_months(monthly).count() == 4


def test_exact_quantiles_narrowing_rounds(spark, monkeypatch):
    # Tiny limits force several narrowing rounds over made-up continuous values.
    monkeypatch.setattr(quantiles, "MAX_RANKED_VALUES", 3)
    monkeypatch.setattr(quantiles, "SPLIT", 4)
    rng = random.Random(3)
    values = [rng.gauss(50, 0.01) for _ in range(500)] + [50.0] * 20 + [-7.25, 1e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = quantiles.exact_cut_points(df, ["x"], probs)["x"]
    xs = sorted(values)
    k = len(xs)
    for p, cut in zip(probs, got):
        pos = p * (k - 1)
        lo = int(pos)
        hi = min(lo + 1, k - 1)
        frac = pos - lo
        want = xs[lo] if frac == 0 else xs[lo] + (xs[hi] - xs[lo]) * frac
        assert cut == want


def test_numeric_article_ids_get_their_leading_zeros_back(spark):
    from martlet.sources.clean import clean_articles
    # Made-up catalogue rows whose ids were stored as numbers.
    cols = ["prod_name", "product_type_name", "product_group_name", "graphical_appearance_name",
            "colour_group_name", "perceived_colour_value_name", "perceived_colour_master_name",
            "department_name", "index_name", "index_group_name", "section_name",
            "garment_group_name", "detail_desc"]
    raw_df = spark.createDataFrame([(123456021, 1234560) + tuple("x" for _ in cols)],
                                   "article_id long, product_code long, "
                                   + ", ".join(f"{c} string" for c in cols))
    row = clean_articles(raw_df).first()
    assert row["article_id"] == "0123456021" and row["product_code"] == "1234560"
