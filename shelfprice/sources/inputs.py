"""Batch and streaming readers that apply each input's declared schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, raise_error
from pyspark.sql.types import StructType

from shelfprice.errors import InputModifiedError
from shelfprice.functions.dates import start_of_day
from shelfprice.operators.ledger import Feeds
from shelfprice.session import spread
from shelfprice.sources.folders import Folder, VersionedFolder
from shelfprice.sources.schemas import (
    DECISION_EVENTS,
    EXPIRY_CHANGES,
    PRICE_CONDITIONS,
    STOCK_CHANGES,
    InputTable,
)
from shelfprice.sources.tables import create_empty_df

# Process a backlog in micro-batches, oldest first, so committed batches survive a later failure.
MAX_FILES_PER_BATCH = 10_000

_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default, Spark silently skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


class Inputs:
    """An input folder: one Parquet file or folder ``<table name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def location(self, table: InputTable) -> Folder:
        """Return the table's path."""
        return self.folder / f"{table.name}.parquet"

    def read(self, table: InputTable) -> DataFrame:
        """Read the table, raising an error if it is missing."""
        return read_table(self.spark, table, path=self.location(table).path)

    def read_for_parsing(self, table: InputTable) -> DataFrame:
        """Read the table for file or JSON decoding, repartitioning across all cores if small."""
        return spread(self.read(table))

    def read_if_present(self, table: InputTable) -> DataFrame:
        """Read the table, or return an empty DataFrame if missing. Unreadable tables still fail."""
        if self.location(table).exists():
            return self.read(table)
        return create_empty_df(self.spark, table.schema)

    def stream(
        self,
        table: InputTable,
        progress_dir: Folder,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> DataFrame:
        """Stream the table's files in place, oldest first, for the job that owns ``progress_dir``.

        A stream processes each file once, so a single-file table can't be appended to. Raises
        ``InputModifiedError`` if that file's size or modification time changed since the job saw it.
        """
        location = self.location(table)
        path = self.location(table).path
        if location.is_file():
            state_log = VersionedFolder(progress_dir / "files" / table.name)
            file_state = location.size_and_time()
            if (state_log.newest() or state_log.record(state=file_state)).notes[
                "state"
            ] != file_state:
                raise InputModifiedError(
                    f"{path} has changed; add rows as new files of a folder"
                )
            # Spark's file stream source accepts folders and globs, but not a plain file path.
            path = f"{self.folder.as_glob()}/{{{table.name}}}.parquet"
        options = {
            "maxFilesPerTrigger": str(files_per_batch),
            "recursiveFileLookup": "false",
        }
        return read_stream(self.spark, table.schema, path, **options)

    def feeds(self) -> Feeds:
        """Read the three ERP feeds used to build the ledger."""
        return Feeds(*map(self.read, (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES)))

    def decisions(self, since: date | None = None) -> DataFrame:
        """Read the store app's decision events, optionally only those on or after ``since``."""
        events = self.read(DECISION_EVENTS)
        return events.filter(col("ts") >= start_of_day(since)) if since else events


def read_table(
    spark: SparkSession,
    table: InputTable,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table from any Spark source, such as ``json``, ``csv`` or partitioned ``jdbc``."""
    reader = spark.read.format(source_format).options(**options)
    if source_format == "jdbc":
        return reader.load().to(StructType.fromDDL(table.schema))
    return reader.schema(table.schema).load()


def read_stream(
    spark: SparkSession,
    schema: str | StructType,
    landing_dir: str,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files from a landing folder, including its subfolders by default."""
    reader = spark.readStream.format(source_format).schema(schema)
    return reader.options(**(_STREAM_OPTIONS | options)).load(landing_dir)


def prepare_bronze_rows(df: DataFrame, table: InputTable) -> DataFrame:
    """Add not-null checks and an ingestion timestamp to rows for a bronze table.

    A null in a required column indicates a corrupt batch. It fails the write, which commits
    nothing and can be retried once the source data is fixed.
    """
    validated_columns = {
        name: coalesce(name, raise_error(lit(f"{table.name}: {name} must not be null")))
        for name in table.required
    }
    return df.withColumns({**validated_columns, "ingest_ts": current_timestamp()})
