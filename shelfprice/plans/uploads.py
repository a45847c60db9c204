"""Store upload jobs, from raw sheet files to the table of active lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfprice.functions.cells import clean_store_id
from shelfprice.functions.dates import utc_date
from shelfprice.operators import uploads
from shelfprice.session import checkpointed, run_concurrently
from shelfprice.sources import sheets
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import SHEET_COLUMNS, UPLOAD_FILES, UPLOAD_ROWS
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "upload_file_status",
    "read_csv_uploads",
    "read_workbook_uploads",
    "upload_rejects",
    "price_uploads",
    "replace_store_day",
    "price_upload_files",
    "upload_counts",
]


def upload_file_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each uploaded file's validation status and record rejected files with a reason."""
    files = Inputs(spark, data_dir).read_for_parsing(UPLOAD_FILES)
    statuses = checkpointed(sheets.get_file_statuses(sheets.decode_files(files)))
    _record_rejected_files(Warehouse(spark, output_dir), statuses)
    return statuses


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted CSV files into string columns, matched by header name."""
    return _parse_file_cells(
        Inputs(spark, data_dir).read_for_parsing(UPLOAD_FILES), "csv"
    )


def read_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accepted workbook's first sheet into string columns, matched by header name."""
    return _parse_file_cells(
        Inputs(spark, data_dir).read_for_parsing(UPLOAD_FILES), "xlsx"
    )


def upload_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert sheet lines that fail validation into the rejects table, each with its reason."""
    rejected_lines = uploads.refused_lines(Inputs(spark, data_dir).read(UPLOAD_ROWS))
    return Warehouse(spark, output_dir).refused_lines.upsert(rejected_lines)


def price_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every valid sheet line using the day tiers, as of its upload time."""
    return uploads.price_valid_lines(Inputs(spark, data_dir).read(UPLOAD_ROWS))


def replace_store_day(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the sheets, replacing the stored rows for each store and day with the latest upload."""
    warehouse = Warehouse(spark, output_dir)
    store_sheets(warehouse, Inputs(spark, data_dir).read(UPLOAD_ROWS))
    return warehouse.manual_uploads.read()


def price_upload_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the full upload job: decode, validate, price and store the files, recording rejects."""
    warehouse = Warehouse(spark, output_dir)
    store_files(warehouse, Inputs(spark, data_dir).read_for_parsing(UPLOAD_FILES))
    return warehouse.manual_uploads.read().withColumnRenamed("upload_id", "file_id")


def upload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads and their submitted, rejected and active lines per store and day."""
    return uploads.compute_daily_counts(Inputs(spark, data_dir).read(UPLOAD_ROWS))


def store_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Ingest a batch of uploaded files, decoding each file once."""
    decoded = checkpointed(sheets.decode_files(files))
    lines = sheets.extract_file_lines(decoded)
    writes = [
        partial(_record_rejected_files, warehouse, sheets.get_file_statuses(decoded)),
        partial(warehouse.refused_lines.upsert, uploads.refused_lines(lines)),
        partial(store_sheets, warehouse, lines),
    ]
    run_concurrently(warehouse.spark, writes)


def store_sheets(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert a batch of complete sheets, keeping only the latest upload per store and day."""
    table = warehouse.manual_uploads
    dates = table.parts_in(lines.select(utc_date("upload_ts").alias("upload_date")))
    table.upsert(
        uploads.get_active_lines(
            uploads.price_valid_lines(lines), table.read_parts(dates)
        )
    )


def _record_rejected_files(warehouse: Warehouse, statuses: DataFrame) -> None:
    warehouse.refused_files.upsert(statuses.filter(col("status") != "ok"))


def _parse_file_cells(files: DataFrame, file_format: str) -> DataFrame:
    return sheets.extract_file_lines(sheets.decode_files(files, file_format)).select(
        col("upload_id").alias("file_id"),
        "line_no",
        clean_store_id(col("store_id")).alias("store_id"),
        *SHEET_COLUMNS,
    )
