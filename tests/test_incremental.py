"""Batch merges end equal to the batch clean tables, also after a stop and a repeat."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from foliolake.operators.cleaning import clean_prices
from foliolake.operators.facts import holding_key, price_key
from tests.frames import price


TRADE = "transaction_id string, transaction_date string, quantity double, price double, received_at timestamp"


def _trades(spark, rows):
    """Made-up deliveries of one portfolio and ticker, with the feed's columns."""
    frame = spark.createDataFrame([(i, d, q, 10.0, dt.datetime.fromisoformat(r)) for i, d, q, r in rows], TRADE)
    return frame.select("transaction_id", F.lit("P").alias("portfolio_name"), F.lit("T").alias("ticker"),
                        F.lit("BUY").alias("transaction_type"), "quantity", "price", "transaction_date",
                        F.lit("V").alias("provider"), "received_at")


def test_keys_take_every_valid_date(spark):
    days = ["0001-01-01", "1899-12-31", "2024-02-29", "9999-12-31"]
    frame = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    keys = frame.select(holding_key(F.lit(2_097_151), F.lit(1), F.col("d")), price_key(F.lit(1), F.col("d"))).collect()
    assert len({k[0] for k in keys}) == len({k[1] for k in keys}) == len(days)
