"""Reading the raw feeds and registers with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from foliolake.session import join_path
from foliolake.sources import schemas


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Store NaN as NULL in every DOUBLE column: one notion of "missing".

    Spark orders NaN above every number and treats ``NaN > 0`` as true, so a NaN
    left in place would pass positivity checks and distort medians.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, DoubleType):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast("double")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Feeds:
    """The input tables of the warehouse.

    ``price_feed``, ``trade_feed`` and ``order_feed`` hold NaN as NULL; the
    ``raw_*`` variants keep values exactly as delivered (used by checks that must
    tell NaN from NULL).
    """

    price_feed: DataFrame
    trade_feed: DataFrame
    order_feed: DataFrame
    asset_feed: DataFrame
    asset_params: DataFrame
    portfolio_register: DataFrame
    provider_register: DataFrame
    run_log: DataFrame
    quality_log: DataFrame
    raw_price_feed: DataFrame
    raw_trade_feed: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Read every feed from ``<folder>/<name>.parquet``."""
        raw = {name: read_declared(spark, join_path(folder, f"{name}.parquet"), schema)
               for name, schema in schemas.FEEDS.items()}
        return cls.from_frames(raw)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Feeds":
        """Wrap already-loaded DataFrames, keyed by feed name."""
        clean = {name: nan_as_null(df) for name, df in frames.items()}
        return cls(raw_price_feed=frames["price_feed"], raw_trade_feed=frames["trade_feed"],
                   **clean)
