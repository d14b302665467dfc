"""Declared schemas of the feeds and of the warehouse tables.

Feeds are always read with these schemas, never inferred.  Warehouse table and
column names are the public SQL surface of the warehouse, so they are fixed here.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(spec: str) -> StructType:
    """Build a nullable StructType from ``"name TYPE, ..."`` text."""
    types = {
        "STRING": StringType(), "DOUBLE": DoubleType(), "BIGINT": LongType(),
        "INT": IntegerType(), "DATE": DateType(), "TIMESTAMP": TimestampType(),
        "BOOLEAN": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# --- feeds as delivered ----------------------------------------------------------

PRICE_FEED = _schema(
    "ticker STRING, date STRING, close_price DOUBLE, volume DOUBLE, provider STRING, "
    "received_at TIMESTAMP")
TRADE_FEED = _schema(
    "transaction_id STRING, portfolio_name STRING, ticker STRING, transaction_type STRING, "
    "quantity DOUBLE, price DOUBLE, transaction_date STRING, provider STRING, "
    "received_at TIMESTAMP")
ORDER_FEED = _schema(
    "portfolio_name STRING, ticker STRING, quantity DOUBLE, date STRING, submitted_at TIMESTAMP")
ASSET_FEED = _schema(
    "ticker STRING, name STRING, asset_class STRING, sector STRING, provider STRING, "
    "received_at TIMESTAMP")
ASSET_PARAMS = _schema("ticker STRING, initial_price DOUBLE, outlier_level DOUBLE")
PORTFOLIO_REGISTER = _schema("portfolio_name STRING, description STRING, target_roi DOUBLE")
PROVIDER_REGISTER = _schema("provider_name STRING, reliability_score DOUBLE, type STRING")
RUN_LOG = _schema(
    "run_id STRING, start_time TIMESTAMP, end_time TIMESTAMP, status STRING, "
    "records_processed BIGINT, logs STRING, logged_at TIMESTAMP")
QUALITY_LOG = _schema(
    "log_id BIGINT, run_id STRING, timestamp TIMESTAMP, table_name STRING, rule_name STRING, "
    "status STRING, failure_count BIGINT, details STRING")

FEEDS = {
    "price_feed": PRICE_FEED,
    "trade_feed": TRADE_FEED,
    "order_feed": ORDER_FEED,
    "asset_feed": ASSET_FEED,
    "asset_params": ASSET_PARAMS,
    "portfolio_register": PORTFOLIO_REGISTER,
    "provider_register": PROVIDER_REGISTER,
    "run_log": RUN_LOG,
    "quality_log": QUALITY_LOG,
}

# --- warehouse tables --------------------------------------------------------------

STG_RAW_PRICES = _schema(
    "ticker STRING, date STRING, close_price DOUBLE, volume DOUBLE, provider STRING, "
    "received_at TIMESTAMP, ingested_at TIMESTAMP")
STG_RAW_TRANSACTIONS = _schema(
    "transaction_id STRING, portfolio_name STRING, ticker STRING, transaction_type STRING, "
    "quantity DOUBLE, price DOUBLE, transaction_date STRING, provider STRING, "
    "received_at TIMESTAMP, ingested_at TIMESTAMP")
STG_RAW_ASSETS = _schema(
    "ticker STRING, name STRING, asset_class STRING, sector STRING, provider STRING, "
    "received_at TIMESTAMP, ingested_at TIMESTAMP")
DIM_ASSETS = _schema(
    "asset_key BIGINT, ticker STRING, name STRING, asset_class STRING, sector STRING, "
    "last_updated_at TIMESTAMP")
DIM_DATES = _schema(
    "date_key BIGINT, date_string STRING, date DATE, year INT, quarter INT, month INT, "
    "day INT, is_weekend INT")
DIM_PORTFOLIOS = _schema(
    "portfolio_key BIGINT, portfolio_name STRING, description STRING, target_roi DOUBLE, "
    "last_updated_at TIMESTAMP")
DIM_PROVIDERS = _schema(
    "provider_key BIGINT, provider_name STRING, reliability_score DOUBLE, type STRING")
FACT_TRANSACTIONS = _schema(
    "transaction_key BIGINT, transaction_id STRING, portfolio_key BIGINT, asset_key BIGINT, "
    "date_key BIGINT, transaction_type STRING, quantity DOUBLE, price DOUBLE, "
    "total_amount DOUBLE, provider_key BIGINT")
FACT_DAILY_PRICES = _schema(
    "price_key BIGINT, asset_key BIGINT, date_key BIGINT, close_price DOUBLE, volume DOUBLE, "
    "daily_return DOUBLE, provider_key BIGINT, partition_year INT")
FACT_PORTFOLIO_HOLDINGS = _schema(
    "holding_key BIGINT, portfolio_key BIGINT, asset_key BIGINT, date_key BIGINT, "
    "quantity DOUBLE, cost_basis DOUBLE, market_value DOUBLE, unrealized_gain_loss DOUBLE, "
    "partition_year INT")
DATA_QUALITY_LOGS = QUALITY_LOG
PIPELINE_RUNS = _schema(
    "run_id STRING, start_time TIMESTAMP, end_time TIMESTAMP, status STRING, "
    "records_processed BIGINT, logs STRING")

# Trades made from streamed orders, staged as they arrive.
STREAMED_ORDER_TRADES = _schema(
    "transaction_id STRING, portfolio_name STRING, ticker STRING, transaction_type STRING, "
    "quantity DOUBLE, price DOUBLE, transaction_date STRING, provider STRING, "
    "submitted_at TIMESTAMP")

WAREHOUSE_TABLES = {
    "stg_raw_prices": STG_RAW_PRICES,
    "stg_raw_transactions": STG_RAW_TRANSACTIONS,
    "stg_raw_assets": STG_RAW_ASSETS,
    "dim_assets": DIM_ASSETS,
    "dim_dates": DIM_DATES,
    "dim_portfolios": DIM_PORTFOLIOS,
    "dim_providers": DIM_PROVIDERS,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_daily_prices": FACT_DAILY_PRICES,
    "fact_portfolio_holdings": FACT_PORTFOLIO_HOLDINGS,
    "data_quality_logs": DATA_QUALITY_LOGS,
    "pipeline_runs": PIPELINE_RUNS,
}

# Each warehouse table's own identifying key column (staging tables have none).
TABLE_KEYS = {
    "dim_assets": "asset_key",
    "dim_dates": "date_key",
    "dim_portfolios": "portfolio_key",
    "dim_providers": "provider_key",
    "fact_transactions": "transaction_key",
    "fact_daily_prices": "price_key",
    "fact_portfolio_holdings": "holding_key",
    "data_quality_logs": "log_id",
    "pipeline_runs": "run_id",
}

# Natural grain of each fact; a repeated grain fails the write.
FACT_GRAINS = {
    "fact_transactions": ["transaction_id"],
    "fact_daily_prices": ["asset_key", "date_key"],
    "fact_portfolio_holdings": ["portfolio_key", "asset_key", "date_key"],
}

# Daily facts are stored partitioned by year.
PARTITION_COLUMNS = {
    "fact_daily_prices": ["partition_year"],
    "fact_portfolio_holdings": ["partition_year"],
}
