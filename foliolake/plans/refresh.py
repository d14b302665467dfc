"""End-to-end batch jobs: stage the feeds, build the star schema, refresh the
warehouse and keep the audit tables.

Each stage writes its tables and the next stage reads them back, so a lost
executor only recomputes from the last written table, never from the raw feeds.
Tables become visible together, after the grain of every fact has been checked on the
written rows.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.operators import quality, reports
from foliolake.plans.model import PortfolioWarehouse, Settings
from foliolake.plans.sql_api import sql_query, statement
from foliolake.sources import schemas
from foliolake.sources.feeds import Feeds, nan_as_null
from foliolake.sources.store import WarehouseStore

DIMENSIONS = ["dim_assets", "dim_dates", "dim_portfolios", "dim_providers"]
FACTS = ["fact_transactions", "fact_daily_prices", "fact_portfolio_holdings"]


def new_run_id() -> str:
    """Eight lower-case hex characters, fresh per run."""
    return uuid.uuid4().hex[:8]


def run_clock() -> _dt.datetime:
    """The run's clock time (UTC, microseconds), one value for all its rows."""
    return _dt.datetime.now(_dt.timezone.utc)


def _ts(value: _dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%fZ")).cast("timestamp")


class GrainError(RuntimeError):
    """A fact would hold two rows for one grain."""


# --- staging -------------------------------------------------------------------

def stage_feed(feed: DataFrame, schema, loaded_at: _dt.datetime) -> DataFrame:
    """A feed as its staging table: declared columns, NaN as NULL, and ``ingested_at``."""
    cols = [c for c in schema.names if c != "ingested_at"]
    return nan_as_null(feed.select(*cols)).withColumn("ingested_at", _ts(loaded_at))


def stage_feeds(store: WarehouseStore, feeds: Feeds, loaded_at: _dt.datetime) -> dict[str, DataFrame]:
    """Replace the three staging tables and return them read back."""
    staged = {
        "stg_raw_prices": (feeds.raw_price_feed, schemas.STG_RAW_PRICES),
        "stg_raw_transactions": (feeds.raw_trade_feed, schemas.STG_RAW_TRANSACTIONS),
        "stg_raw_assets": (feeds.asset_feed, schemas.STG_RAW_ASSETS),
    }
    out = {}
    for name, (feed, schema) in staged.items():
        store.replace(name, stage_feed(feed, schema, loaded_at))
        out[name] = store.read(name, schema)
    return out


def _staged_feeds(feeds: Feeds, staged: dict[str, DataFrame]) -> Feeds:
    prices = staged["stg_raw_prices"].drop("ingested_at")
    trades = staged["stg_raw_transactions"].drop("ingested_at")
    assets = staged["stg_raw_assets"].drop("ingested_at")
    return Feeds(price_feed=prices, trade_feed=trades, order_feed=feeds.order_feed,
                 asset_feed=assets, asset_params=feeds.asset_params,
                 portfolio_register=feeds.portfolio_register,
                 provider_register=feeds.provider_register, run_log=feeds.run_log,
                 quality_log=feeds.quality_log, raw_price_feed=feeds.raw_price_feed,
                 raw_trade_feed=feeds.raw_trade_feed)


# --- audit tables ----------------------------------------------------------------

def quality_log_rows(report: DataFrame, outliers: DataFrame, run_id: str,
                     logged_at: _dt.datetime, after_id: int) -> DataFrame:
    """The five rule results as log rows, with ids after ``after_id``.

    The outlier rule's details list each offending ticker with its count and
    median, in ticker order; the other rules state their count.
    """
    rules = ["null_check", "non_negative_price_check", "price_outlier_check",
             "positive_quantity_check", "price_null_check"]
    slot = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r), F.lit(i + 1))])
    listed = quality.outlier_details(outliers).first()[0]
    generic = F.concat(F.col("failure_count").cast("string"), F.lit(" delivered rows to look into"))
    details = (F.when((F.col("rule_name") == "price_outlier_check") & (F.col("failure_count") > 0),
                      F.lit(listed))
                .when(F.col("rule_name") == "price_outlier_check", F.lit("Every close is under its cap."))
                .otherwise(generic))
    return report.select(
        (F.lit(after_id) + slot[F.col("rule_name")]).cast("bigint").alias("log_id"),
        F.lit(run_id).alias("run_id"), _ts(logged_at).alias("timestamp"),
        "table_name", "rule_name", "status", "failure_count", details.alias("details"))


def append_quality_log(store: WarehouseStore, wh: PortfolioWarehouse, run_id: str,
                       logged_at: _dt.datetime | None = None) -> DataFrame:
    """Run the five feed rules and append one log row per rule for ``run_id``.

    Earlier rows are never rewritten.  Returns the appended rows, read back.
    """
    logged_at = logged_at or run_clock()
    existing = audit_quality_log(store, wh.feeds)
    after_id = existing.agg(F.max("log_id")).first()[0] or 0
    rows = quality_log_rows(wh.quality_report, wh.price_outliers, run_id, logged_at, after_id)
    store.append("data_quality_logs", rows.select(*schemas.DATA_QUALITY_LOGS.names))
    return (store.read("data_quality_logs", schemas.DATA_QUALITY_LOGS)
                 .where((F.col("run_id") == run_id) & (F.col("log_id") > after_id)))


def audit_quality_log(store: WarehouseStore, feeds: Feeds) -> DataFrame:
    """Quality history: delivered log rows plus rows appended by this warehouse."""
    return feeds.quality_log.unionByName(store.read("data_quality_logs", schemas.DATA_QUALITY_LOGS))


QUALITY_HISTORY = "quality_history"
RUN_RECORDS = "pipeline_run_records"


def record_run(store: WarehouseStore, run_id: str, start: _dt.datetime, end: _dt.datetime | None,
               status: str, records: int, logs: str, logged_at: _dt.datetime | None = None) -> None:
    """Append one run record; :func:`pipeline_runs` keeps the latest per run id."""
    logged_at = logged_at or run_clock()
    row = [(run_id, start, end, status, int(records), logs, logged_at)]
    df = store.spark.createDataFrame(row, schemas.RUN_LOG)
    store.append(RUN_RECORDS, df)


def pipeline_runs(store: WarehouseStore, feeds: Feeds) -> DataFrame:
    """Each run's latest state: delivered run records plus this warehouse's own."""
    mine = store.read(RUN_RECORDS, schemas.RUN_LOG)
    return reports.latest_runs(feeds.run_log.unionByName(mine))


def save_runs(store: WarehouseStore, feeds: Feeds) -> DataFrame:
    """Store ``pipeline_runs`` with one row per run and return it read back."""
    store.replace("pipeline_runs", pipeline_runs(store, feeds).select(*schemas.PIPELINE_RUNS.names))
    return store.read("pipeline_runs")


# --- building ----------------------------------------------------------------------

def _check_grain(df: DataFrame, name: str) -> None:
    for keys in [schemas.FACT_GRAINS[name]] + [["transaction_key"]] * (name == "fact_transactions"):
        if "date_key" in keys and not quality.repeats_a_day(df, keys):
            continue
        bad = quality.grain_violations(df, keys).limit(1).collect()
        if bad:
            raise GrainError(f"{name}: repeated grain {dict(bad[0].asDict())}")


def write_tables(store: WarehouseStore, wh: PortfolioWarehouse, names: list[str]) -> None:
    """Write model tables in order and publish them together once every fact keeps its grain.

    Later tables are built from the written ones.  On an error nothing is published.
    """
    versions = {}
    for name in names:
        versions[name] = store.write_version(name, wh.table(name).select(*schemas.WAREHOUSE_TABLES[name].names))
        written = store.read(name, version=versions[name])
        if name in FACTS:
            _check_grain(written, name)
        wh.use_tables(**{name: written})
    store.publish(versions)


def _counts(store: WarehouseStore, names: list[str]) -> DataFrame:
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star_schema(store: WarehouseStore, wh: PortfolioWarehouse, holdings: bool = False) -> DataFrame:
    """Write the four dimensions, the trade fact and the daily price fact.

    ``holdings`` adds the daily holdings fact.  Rebuilding from the same inputs gives
    the same rows, surrogate keys included.  Returns (table_name, row_count) read back
    from the written tables.
    """
    names = DIMENSIONS + (FACTS if holdings else FACTS[:2])
    write_tables(store, wh, names)
    return _counts(store, names)


def refresh_warehouse(spark: SparkSession, feeds: Feeds, store: WarehouseStore,
                      run_id: str | None = None, settings: Settings | None = None) -> DataFrame:
    """Full refresh: stage, check, model, build holdings and record the run.

    Tables are replaced, so a second run, or a rerun after a stop, leaves the same
    rows as one uninterrupted run; audit rows are appended.  On any error the run
    is recorded as FAILED with 0 records and the error is raised.
    Returns (run_id, table_name, row_count) for the seven tables written.
    """
    run_id = run_id or new_run_id()
    start = run_clock()
    record_run(store, run_id, start, None, "RUNNING", 0, "refresh started", start)
    log = [f"run {run_id} started"]
    try:
        store.create_tables()
        staged = stage_feeds(store, feeds, start)
        log.append("staged the price, trade and asset feeds")
        wh = PortfolioWarehouse(_staged_feeds(feeds, staged), settings or Settings())
        wh.use_tables(ticker_medians=wh.staged("ticker_medians"))  # two quality rules and the cleaning need them
        append_quality_log(store, wh, run_id, run_clock())
        log.append("appended five quality results")
        counts = build_star_schema(store, wh, holdings=True)
        log.append("replaced four dimensions and the trade, price and holdings facts")
        facts_total = (counts.where(F.col("table_name").isin(*FACTS))
                             .agg(F.sum("row_count")).first()[0]) or 0
        record_run(store, run_id, start, run_clock(), "SUCCESS", facts_total, "\n".join(log))
        save_runs(store, feeds)
        return counts.select(F.lit(run_id).alias("run_id"), "table_name",
                             F.col("row_count").cast("bigint").alias("row_count"))
    except Exception as exc:
        log.append(f"stopped by {type(exc).__name__}: {exc}")
        record_run(store, run_id, start, run_clock(), "FAILED", 0, "\n".join(log))
        save_runs(store, feeds)
        raise


# --- reports ---------------------------------------------------------------------

REPORTS = ["holdings_snapshot", "quality_audit"]


def saved_views(store: WarehouseStore, feeds: Feeds, text: str) -> None:
    """Register the saved tables that ``text`` names as temporary views.

    The quality history is saved first, delivered and own results together, so that
    statements see it as one table.
    """
    for name in schemas.WAREHOUSE_TABLES:
        if not re.search(rf"\b{name}\b", text, re.IGNORECASE):
            continue
        if name == "data_quality_logs":
            store.replace(QUALITY_HISTORY, audit_quality_log(store, feeds).select(*schemas.DATA_QUALITY_LOGS.names))
            saved = store.read(QUALITY_HISTORY, schemas.DATA_QUALITY_LOGS)
        else:
            saved = store.read(name)
        saved.createOrReplaceTempView(name)


def query_saved(spark: SparkSession, feeds: Feeds, store: WarehouseStore, text: str,
                args: dict | None = None) -> DataFrame:
    """Run read-only SQL with bound parameters over the tables that the last refresh saved."""
    saved_views(store, feeds, text)
    return sql_query(spark, text, args)


def publish_reports(spark: SparkSession, feeds: Feeds, store: WarehouseStore, run_id: str | None = None,
                    settings: Settings | None = None) -> DataFrame:
    """Refresh the warehouse, then write the result of each stored report statement as a table.

    The statements read the saved tables.  All reports are published together, so readers
    see those of one refresh; when the refresh or a statement fails, the earlier ones stay
    and the error is raised.  Returns (report_name, row_count).
    """
    refresh_warehouse(spark, feeds, store, run_id, settings)
    versions = {}
    for name in REPORTS:
        versions[f"report_{name}"] = store.write_version(
            f"report_{name}", query_saved(spark, feeds, store, statement(name)))
    store.publish(versions)
    counted = [(name, store.read(f"report_{name}").count()) for name in REPORTS]
    return spark.createDataFrame(counted, "report_name string, row_count long")
