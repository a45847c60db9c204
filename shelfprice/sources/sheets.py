"""Bulk ingestion of the item sheets that stores upload as CSV files or Excel workbooks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    posexplode,
    substring_index,
    when,
    xxhash64,
)

from shelfprice.functions.cells import clean_store_id
from shelfprice.sources import sheet_decoding
from shelfprice.sources.inputs import read_stream
from shelfprice.sources.schemas import SHEET_SCHEMA, SHEET_COLUMNS
from shelfprice.sources.sheet_decoding import CHUNK_CHARS, decode_sheet

cloudpickle.register_pickle_by_value(sheet_decoding)

MAX_FILE_BYTES = 5 * 1024 * 1024

_FOLDER_LISTING_SCHEMA = """
    path string, modificationTime timestamp, length bigint, content binary, store_id string"""


def read_upload_folder(
    spark: SparkSession, uploads_dir: str, stream: bool = False
) -> DataFrame:
    """Read the files in ``store_id=<store>`` subfolders into the ``upload_files`` schema.

    The file ID is a hash of the path and modification time, so it is stable across reads.
    """
    path = str(uploads_dir)
    if stream:
        files = read_stream(
            spark,
            _FOLDER_LISTING_SCHEMA,
            path,
            "binaryFile",
            recursiveFileLookup="false",
        )
    else:
        files = spark.read.load(path, "binaryFile", _FOLDER_LISTING_SCHEMA)
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("modificationTime").alias("upload_ts"),
        "store_id",
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def decode_files(
    files: DataFrame, format_filter: str | None = None, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Decode each file into one row per chunk of ``lines``, with its ``status`` and ``row_count``.

    The format is detected from the content because file names are unreliable. A corrupt file
    gets an error status and never fails the job. Oversized content is not sent to Python workers.
    """
    content = col("file_bytes")
    file_format = when(content.substr(1, 2) == lit(b"PK"), "xlsx").when(
        content.isNotNull(), "csv"
    )
    if format_filter:
        files = files.filter(file_format == format_filter)
    size_checked = files.select(
        "file_id",
        "upload_ts",
        col("store_id").alias("typed_store_id"),
        file_format.alias("file_format"),
        octet_length(content).alias("byte_count"),
        when(octet_length(content) <= MAX_FILE_BYTES, content).alias("content"),
    )
    status = (
        when(col("byte_count").isNull(), "file_required")
        .when(col("byte_count") > MAX_FILE_BYTES, "too_large")
        .when(col("row_count").isNull(), "invalid_file")
        .when(col("row_count") == 0, "empty_file")
        .otherwise("ok")
    )
    return _with_lines(size_checked, chunk_chars).withColumn("status", status)


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return each file's cleaned store ID, format, status and data row count."""
    return decoded.filter(col("lines_before") == 0).select(
        "file_id",
        clean_store_id(col("typed_store_id")).alias("store_id"),
        "file_format",
        "status",
        coalesce("row_count", lit(0)).alias("row_count"),
    )


def extract_file_lines(decoded: DataFrame) -> DataFrame:
    """Explode accepted files into the ``upload_rows`` schema, using the file ID as upload ID."""
    lines = decoded.select("*", posexplode("lines").alias("offset", "cells"))
    return lines.select(
        col("file_id").alias("upload_id"),
        (col("lines_before") + col("offset") + 1).alias("line_no"),
        "upload_ts",
        col("typed_store_id").alias("store_id"),
        "cells.*",
    )


def _with_lines(files: DataFrame, chunk_chars: int) -> DataFrame:
    """Replace ``content`` with decoded ``lines``, holding only one chunk in memory at a time."""
    lines_type = pa.list_(pa.struct([(name, pa.string()) for name in SHEET_COLUMNS]))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for index, (content, file_format) in enumerate(
                zip(batch["content"], batch["file_format"])
            ):
                row_count, chunks = decode_sheet(
                    content.as_py() or b"",
                    file_format.as_py(),
                    SHEET_COLUMNS,
                    chunk_chars,
                )
                file_row = metadata.slice(index, 1)
                file_row = file_row.append_column(
                    "row_count", pa.array([row_count], pa.int64())
                )
                line_offset = 0
                for lines in chunks:
                    chunk_row = file_row.append_column(
                        "lines_before", pa.array([line_offset], pa.int32())
                    )
                    yield chunk_row.append_column(
                        "lines", pa.array([lines], lines_type)
                    )
                    line_offset += len(lines)

    added_columns_ddl = (
        f"row_count long, lines_before int, lines array<struct<{SHEET_SCHEMA}>>"
    )
    return files.mapInArrow(
        decode_batches, f"{files.drop('content').schema.toDDL()}, {added_columns_ddl}"
    )
