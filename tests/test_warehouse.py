"""Warehouse builds: repeatability, marts-only refresh, fallback, sampling, validation."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from martlet.plans import warehouse
from martlet.plans.tables import TABLES
from martlet.sources import raw
from martlet.sources.tables import read_fact, write_fact
from martlet.sources.clean import clean_transactions
from tests.conftest import data_dir, rows_of


def _snapshot(spark, out_dir):
    return {t: rows_of(spark.read.parquet(f"{out_dir}/{t}")) for t in TABLES if t != "fact_transaction"} | \
        {"fact_transaction": rows_of(read_fact(spark, f"{out_dir}/fact_transaction"))}


@pytest.fixture(scope="module")
def built(spark):
    out_dir = tempfile.mkdtemp(prefix="wh-")
    counts = {r["table_name"]: r["row_count"]
              for r in warehouse.build_warehouse(spark, data_dir("sf0.001"), out_dir).collect()}
    return out_dir, counts


def test_build_counts_and_rerun_identical(spark, built):
    out_dir, counts = built
    assert list(counts) == list(TABLES)
    assert counts["fact_transaction"] == spark.read.parquet(
        f"{data_dir('sf0.001')}/transactions_train.parquet").count()
    before = _snapshot(spark, out_dir)
    warehouse.build_warehouse(spark, data_dir("sf0.001"), out_dir)
    assert _snapshot(spark, out_dir) == before


def test_refresh_changes_nothing_after_a_build(spark, built):
    out_dir, counts = built
    before = _snapshot(spark, out_dir)
    again = {r["table_name"]: r["row_count"]
             for r in warehouse.refresh_marts(spark, data_dir("sf0.001"), out_dir).collect()}
    assert again == counts
    assert _snapshot(spark, out_dir) == before


def test_refresh_falls_back_to_full_build(spark):
    out_dir = tempfile.mkdtemp(prefix="wh-")
    counts = {r["table_name"]: r["row_count"] for r in
              warehouse.refresh_marts(spark, data_dir("sf0.001"), out_dir).collect()}
    assert counts["fact_transaction"] > 0 and set(counts) == set(TABLES)


def test_sample_build_keeps_file_prefix(spark):
    out_dir = tempfile.mkdtemp(prefix="wh-")
    counts = {r["table_name"]: r["row_count"] for r in
              warehouse.build_warehouse(spark, data_dir("sf0.001"), out_dir, sample=500).collect()}
    assert counts["fact_transaction"] == 500
    head = pq.read_table(os.path.join(data_dir("sf0.001"), "transactions_train.parquet")).slice(0, 500)
    stored = sorted((r["customer_id"], r["article_id"]) for r in
                    read_fact(spark, f"{out_dir}/fact_transaction").collect())
    assert stored == sorted(zip(head.column("customer_id").to_pylist(),
                                head.column("article_id").to_pylist()))
    assert counts["dim_customer"] == spark.read.parquet(
        f"{data_dir('sf0.001')}/customers.parquet").count()
    with pytest.raises(ValueError):
        warehouse.build_warehouse(spark, data_dir("sf0.001"), out_dir, sample=-1)


def test_missing_column_fails_before_writing(spark, tmp_path):
    src = data_dir("sf0.001")
    for t in ("customers", "articles"):
        pq.write_table(pq.read_table(f"{src}/{t}.parquet"), tmp_path / f"{t}.parquet")
    # Input altered for the test: the price column is dropped.
    tx = pq.read_table(f"{src}/transactions_train.parquet").drop(["price"])
    pq.write_table(tx, tmp_path / "transactions_train.parquet")
    report = {r["table_name"]: r["missing_columns"]
              for r in raw.load_raw(spark, str(tmp_path)).collect()}
    assert report == {"transactions_train": "price", "customers": "", "articles": ""}
    out_dir = str(tmp_path / "out")
    with pytest.raises(raw.MissingColumnsError):
        warehouse.build_warehouse(spark, str(tmp_path), out_dir)
    assert not os.path.exists(out_dir)


def test_fact_write_modes(spark, tmp_path):
    fact = clean_transactions(raw.read_raw(spark, data_dir("sf0.001"), raw.TRANSACTIONS))
    path = str(tmp_path / "fact")
    write_fact(fact, path, "replace")
    once = rows_of(read_fact(spark, path))
    assert once == rows_of(fact)
    write_fact(fact, path, "replace")
    assert rows_of(read_fact(spark, path)) == once
    write_fact(fact, path, "append")
    assert rows_of(read_fact(spark, path)) == once + once
    days = read_fact(spark, path, start="2020-01-01", end="2020-01-31")
    assert days.count() == 2 * fact.where("t_dat between '2020-01-01' and '2020-01-31'").count()


def test_register_views_is_repeatable(spark):
    from martlet import jobs
    first = {r["view_name"]: r["row_count"] for r in
             jobs.register_views(spark, data_dir("sf0.001")).collect()}
    second = {r["view_name"]: r["row_count"] for r in
              jobs.register_views(spark, data_dir("sf0.001")).collect()}
    assert first == second and len(first) == 10
    assert spark.table("rfm").count() == first["rfm"]


def test_empty_transactions_give_empty_marts(spark, tmp_path):
    src = data_dir("sf0.001")
    for t in ("customers", "articles"):
        pq.write_table(pq.read_table(f"{src}/{t}.parquet"), tmp_path / f"{t}.parquet")
    # Input altered for the test: no transaction rows at all.
    tx = pq.read_table(f"{src}/transactions_train.parquet").slice(0, 0)
    pq.write_table(tx, tmp_path / "transactions_train.parquet")
    counts = {r["table_name"]: r["row_count"] for r in
              warehouse.build_warehouse(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert counts["dim_article"] > 0 and counts["dim_customer"] > 0
    assert all(counts[t] == 0 for t in ("fact_transaction", "daily_sales", "monthly_metrics",
                                        "rfm", "cohort_retention", "category_monthly"))


def test_command_line_build_and_inspect(spark, tmp_path, capsys):
    from martlet import cli
    out = str(tmp_path / "wh")
    assert cli.main(["build", "--raw", data_dir("sf0.001"), "--out", out, "--sample", "100"]) == 0
    assert "fact_transaction: 100 rows" in capsys.readouterr().out
    assert cli.main(["inspect", "--raw", data_dir("sf0.001"), "--out", out]) == 0
    assert "== 9. top product groups" in capsys.readouterr().out


def test_rerun_repairs_a_damaged_build(spark, tmp_path):
    import shutil
    out_dir = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, data_dir("sf0.001"), out_dir)
    before = _snapshot(spark, out_dir)
    # Damage made for the test: one mart lost, one partition of the fact lost.
    shutil.rmtree(os.path.join(out_dir, "rfm"))
    months = sorted(p for p in os.listdir(os.path.join(out_dir, "fact_transaction"))
                    if p.startswith("t_month="))
    shutil.rmtree(os.path.join(out_dir, "fact_transaction", months[0]))
    warehouse.build_warehouse(spark, data_dir("sf0.001"), out_dir)
    assert _snapshot(spark, out_dir) == before


def test_command_line_refresh_and_selected_verify(spark, tmp_path, capsys):
    from martlet import cli
    out = str(tmp_path / "wh")
    assert cli.main(["build", "--raw", data_dir("sf0.001"), "--out", out, "--derived-only"]) == 0
    assert "fact_transaction:" in capsys.readouterr().out
    ids = [r["spec_id"] for r in spark.read.parquet(
        f"{data_dir('sf0.001')}/chart_specs.parquet").orderBy("spec_id").limit(3).collect()]
    status = cli.main(["verify", "--raw", data_dir("sf0.001"), "--out", out,
                       "--ids", *[str(i) for i in ids]])
    printed = capsys.readouterr().out
    assert printed.startswith(f"{len(ids)} charts run, ")
    assert status == (printed.count("(chart ") > 0)
