"""Streaming jobs: files arriving over several runs, and a replayed batch after a stop.

The landing folders are built by the test from the sf0.01 transactions: the
rows are cut into files in an order that puts late rows in early files, and
the result after all runs must equal the batch query over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martlet import jobs
from martlet.plans.tables import Warehouse
from martlet.streaming import totals
from martlet.streaming.fact import load_fact_stream
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def parts():
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "transactions_train.parquet"))
    n = table.num_rows
    # Reversed slices: the last rows of the table (late rows included) arrive first.
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in reversed(range(4))]


def _land(folder: str, parts, upto: int) -> None:
    for i, part in enumerate(parts[:upto]):
        path = os.path.join(folder, f"transactions_train_{i:02d}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def _drop_last_commit(checkpoint: str) -> None:
    """Simulate a stop after a batch's output was written but before it was committed."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture(scope="module")
def expected(spark):
    return Warehouse(spark, raw_dir=data_dir("sf0.01"))


def test_small_files_are_merged_together(spark, parts, expected, monkeypatch):
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    _land(landing, parts, 4)
    sizes = [os.path.getsize(os.path.join(landing, f)) for f in os.listdir(landing)]
    batches = []
    for i, limit in enumerate((sum(sizes) + 1, max(sizes) * 2 + 1)):
        monkeypatch.setattr(jobs, "_work_dir", lambda spark, purpose, i=i: f"{work}/{i}")
        assert rows_of(jobs.rfm_base_upsert(spark, landing, limit)) == rows_of(expected.rfm_base)
        batches.append(sum(f.isdigit() for f in os.listdir(f"{work}/{i}/rfm_base-totals/commits")))
    assert batches == [1, 2]


def test_late_rows_withdraw_alerts(spark, tmp_path):
    # Made-up purchases: the second file proves one lapse wrong and begins another.
    def land(name: str, rows: list[tuple]) -> None:
        columns = zip(*[(dt.datetime.fromisoformat(day), who, "a", 0.1, 2) for day, who in rows], strict=True)
        names = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
        table = pa.table(dict(zip(names, columns, strict=True)))
        pq.write_table(table.set_column(4, "sales_channel_id", table["sales_channel_id"].cast(pa.int32())),
                       tmp_path / f"transactions_train_{name}.parquet")

    def alerts() -> set[tuple]:
        found = totals.brought_up_to_date(spark, totals.LAPSE_ALERTS, str(tmp_path), str(tmp_path / "work"))
        return {(r["customer_id"], str(r["last_purchase"]), str(r["returned"])) for r in found.collect()}

    land("0", [("2020-01-31", "x"), ("2020-01-31", "x"), ("2020-05-01", "x"), ("2020-02-01", "y")])
    assert alerts() == {("x", "2020-01-31", "2020-05-01")} | {("y", "2020-02-01", "None")}
    land("1", [("2020-04-30", "x"), ("2020-07-29", "y")])
    assert alerts() == {("y", "2020-02-01", "2020-07-29")}
    land("2", [("2020-07-30", "z")])
    assert alerts() == {("y", "2020-02-01", "2020-07-29"), ("x", "2020-05-01", "None")}


def test_fact_load_exactly_once(spark, parts, expected):
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    fact, checkpoint = os.path.join(work, "fact"), os.path.join(work, "checkpoint")
    _land(landing, parts, 3)
    load_fact_stream(spark, landing, fact, checkpoint, max_files_per_trigger=1)
    _land(landing, parts, 4)
    _drop_last_commit(checkpoint)
    out = load_fact_stream(spark, landing, fact, checkpoint, max_files_per_trigger=1)
    assert rows_of(out) == rows_of(expected.fact)


def test_a_running_stream_can_be_read(spark, parts):
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    _land(landing, parts, 1)
    query = totals.start_keeping(spark, totals.DAILY_SALES, landing, work, processing_time="1 second")
    try:
        query.processAllAvailable()
        first = totals.current(spark, totals.DAILY_SALES, work).count()
        _land(landing, parts, 4)
        query.processAllAvailable()
        assert totals.current(spark, totals.DAILY_SALES, work).count() > first > 0
    finally:
        query.stop()
