"""Warehouse storage: Parquet tables under one root folder.

Replaced tables are versioned: each write goes to a folder of its own and becomes
visible when it is published, several tables at once.  Readers keep the version they
started with, jobs can run side by side, and a job that fails leaves the last
published tables as they were.  Older versions stay until the owner of the folder
clears them.  Audit tables are append-only, each append in a folder of its own, so jobs
that append at the same time don't share any file.  Merges overwrite single partitions.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from foliolake.session import join_path
from foliolake.sources import schemas

VERSIONS = "table_versions"
APPENDED = "appended"  # partition column that tells appends apart; readers don't see it
VERSIONS_SCHEMA = "table_name string, version string, published_at timestamp"


class WarehouseStore:
    """Named Parquet tables below ``root`` (a local path or any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self, name: str) -> str | None:
        """Latest published version of a table, None if it was never replaced."""
        try:
            published = self.spark.read.schema(VERSIONS_SCHEMA).parquet(join_path(self.root, VERSIONS))
        except AnalysisException:
            return None
        latest = published.where(F.col("table_name") == name).agg(F.max(F.struct("published_at", "version")).alias("v"))
        found = latest.first()["v"]
        return found["version"] if found else None

    def path(self, name: str) -> str:
        """Folder that holds the table's current files."""
        version = self.current_version(name)
        return join_path(self.root, name, version) if version else join_path(self.root, name)

    def exists(self, name: str) -> bool:
        if self.current_version(name):
            return True
        try:
            self.spark.read.parquet(join_path(self.root, name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema=None, version: str | None = None) -> DataFrame:
        """Scan a table with its declared schema; with a schema, an absent table reads as empty."""
        schema = schema or schemas.WAREHOUSE_TABLES.get(name)
        version = version or self.current_version(name)
        folder = join_path(self.root, name, version) if version else join_path(self.root, name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            found = reader.parquet(folder)
        except AnalysisException:
            if version is not None or schema is None or self.exists(name):
                raise
            return self.spark.createDataFrame([], schema)
        return found.select(*schema.names) if isinstance(schema, StructType) else found.drop(APPENDED)

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version that nobody reads before it is published."""
        version = f"version-{os.urandom(8).hex()}"
        partition_by = partition_by if partition_by is not None else schemas.PARTITION_COLUMNS.get(name)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(join_path(self.root, name, version))
        return version

    def publish(self, versions: dict[str, str]) -> None:
        """Make written versions the current ones, all with one small write."""
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [(name, version, now) for name, version in versions.items()]
        self.append(VERSIONS, self.spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as the whole new content of table ``name``."""
        self.publish({name: self.write_version(name, df, partition_by)})

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in ``df``; others stay as they are."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(join_path(self.root, name)))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an append-only table, as a partition of their own."""
        df.write.parquet(join_path(self.root, name, f"{APPENDED}=rows-{os.urandom(8).hex()}"))

    def create_tables(self) -> None:
        """Create every warehouse table that does not exist yet, empty; safe to repeat."""
        for name, schema in schemas.WAREHOUSE_TABLES.items():
            if not self.exists(name):
                self.append(name, self.spark.createDataFrame([], schema))
