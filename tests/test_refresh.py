"""The refresh job: repeatable tables, appended audit rows, failures recorded."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from foliolake.operators import quality
from foliolake.plans import refresh
from foliolake.sources.feeds import Feeds
from foliolake.sources.store import WarehouseStore


def _snapshot(store, name, cols):
    return sorted(tuple(r) for r in store.read(name).select(*cols).collect())


def test_second_run_gives_identical_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="wh-"))
    feeds = Feeds.from_folder(spark, folder)
    first = {r.table_name: r.row_count for r in
             refresh.refresh_warehouse(spark, feeds, store, "aaaa0001").collect()}
    holdings1 = _snapshot(store, "fact_portfolio_holdings", ["holding_key", "market_value"])
    assets1 = _snapshot(store, "dim_assets", ["asset_key", "ticker"])
    second = {r.table_name: r.row_count for r in
              refresh.refresh_warehouse(spark, feeds, store, "aaaa0002").collect()}
    assert first == second
    assert len(first) == 7
    assert _snapshot(store, "fact_portfolio_holdings", ["holding_key", "market_value"]) == holdings1
    assert _snapshot(store, "dim_assets", ["asset_key", "ticker"]) == assets1
    logs = store.read("data_quality_logs")
    assert logs.where(F.col("run_id").isin("aaaa0001", "aaaa0002")).count() == 10
    assert logs.select("log_id").distinct().count() == logs.count()
    runs = {r.run_id: r for r in refresh.pipeline_runs(store, feeds).collect()}
    assert runs["aaaa0002"].status == "SUCCESS"
    facts = sum(first[n] for n in refresh.FACTS)
    assert runs["aaaa0002"].records_processed == facts
    partitions = os.listdir(store.path("fact_daily_prices"))
    assert any(p.startswith("partition_year=") for p in partitions)


def test_failed_run_is_recorded_and_raised(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="wh-"))
    feeds = Feeds.from_folder(spark, folder)

    def broken(*args, **kwargs):
        raise RuntimeError("simulated failure")

    monkeypatch.setattr(refresh, "build_star_schema", broken)
    with pytest.raises(RuntimeError):
        refresh.refresh_warehouse(spark, feeds, store, "bbbb0001")
    run = [r for r in refresh.pipeline_runs(store, feeds).collect() if r.run_id == "bbbb0001"][0]
    assert run.status == "FAILED" and run.records_processed == 0


def test_a_failed_build_leaves_the_published_tables(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    assert store.read("fact_daily_prices").count() == 0
    store.replace("fact_daily_prices", store.read("fact_daily_prices"))
    assert store.read("fact_daily_prices").count() == 0
    store.replace("levels", spark.range(3))
    store.write_version("levels", spark.range(9))
    assert store.read("levels").count() == 3


def test_jobs_publish_and_append_side_by_side(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))

    def job(i):
        store.replace(f"table_{i}", spark.range(i))
        store.append("history", spark.range(i, i + 1))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(job, range(8)))
    assert [store.read(f"table_{i}").count() for i in range(8)] == list(range(8))
    assert sorted(r.id for r in store.read("history").collect()) == list(range(8))
    assert store.read("history").columns == ["id"]


def test_repeated_days_are_found_from_one_row_a_month(spark):
    days = [(1, 20240131), (1, 20240201), (1, 20240301), (2, 20240131), (None, 20240131), (None, 20240131)]
    keys = ["asset_key", "date_key"]

    def repeats(rows):
        return quality.repeats_a_day(spark.createDataFrame(rows, "asset_key long, date_key long"), keys)

    assert not repeats(days)
    assert repeats(days + [(1, 20240131)])
    assert repeats(days + [(2, 20240131)])
