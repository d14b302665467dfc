"""Trade files of data providers, in XML, CSV or JSON, as one staged feed.

Every format is read with the same declared schema, and its options are set so that texts come
back as they were sent: blanks, quotes and line breaks stay, and an empty text is not NULL.  A
record that can't be read doesn't stop the job; it goes to a quarantine table with its raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from foliolake.session import stage_table
from foliolake.sources import schemas
from foliolake.sources.feeds import nan_as_null
from foliolake.sources.store import WarehouseStore

STAGED_TRADES = "stg_provider_trades"
UNREADABLE = "quarantine_provider_records"
RAW_TEXT = "raw_text"

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# How each format is read.  CSV holds NULL as nothing and an empty text as a pair of quotes; the
# reader marks NULL by a text that no provider sends.
READ_OPTIONS = {
    "xml": {"rowTag": "trade", "ignoreSurroundingSpaces": False, **_TIMES},
    "csv": {"header": True, "enforceSchema": False, "multiLine": True, "lineSep": "\n", "escape": '"',
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "nullValue": "\ufffenull\ufffe", "emptyValue": "", **_TIMES},
    "json": _TIMES,
}


def read_provider_files(spark: SparkSession, folders: dict[str, str], schema: StructType = schemas.TRADE_FEED) -> DataFrame:
    """All records below ``folders`` (format to folder, sub-folders included), with ``file_format``,
    ``source_file`` and, for records that can't be read, ``raw_text``."""
    declared = StructType([*schema.fields, StructField(RAW_TEXT, StringType())])
    records = None
    for file_format, folder in folders.items():
        part = (spark.read.format(file_format).schema(declared).options(**READ_OPTIONS[file_format])
                     .options(mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_TEXT, recursiveFileLookup=True).load(folder)
                     .select("*", F.lit(file_format).alias("file_format"), F.col("_metadata.file_path").alias("source_file")))
        records = part if records is None else records.unionByName(part)
    return records


def ingest_provider_files(store: WarehouseStore, folders: dict[str, str]) -> DataFrame:
    """Replace the staged provider trades and the quarantine by what ``folders`` hold.

    Files are parsed once; both tables appear together.  Returns the staged trades, read back.
    """
    records = stage_table(read_provider_files(store.spark, folders), "provider-records")
    readable = records.where(F.col(RAW_TEXT).isNull()).drop(RAW_TEXT, "source_file")
    unreadable = records.where(F.col(RAW_TEXT).isNotNull()).select("file_format", "source_file", RAW_TEXT)
    store.publish({STAGED_TRADES: store.write_version(STAGED_TRADES, nan_as_null(readable)),
                   UNREADABLE: store.write_version(UNREADABLE, unreadable)})
    return store.read(STAGED_TRADES)
