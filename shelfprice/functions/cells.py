"""Parsing and validation of spreadsheet cells entered by store staff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit, regexp_replace, trim, when

from shelfprice.functions.dates import iso_date
from shelfprice.policy import DEFAULT_STORE

# Spreadsheets store dates as the number of days since this epoch.
_SERIAL_EPOCH = date(1899, 12, 30)


def is_blank(cell: Column) -> Column:
    """Check whether a cell is null, empty or contains only spaces."""
    return cell.isNull() | (trim(cell) == "")


def is_number(cell: Column) -> Column:
    """Check whether a cell is a plain decimal number. Decimal commas and words are rejected."""
    return cell.isNotNull() & trim(cell).rlike(r"\A-?[0-9]{1,9}(\.[0-9]+)?\z")


def parse_cell_number(cell: Column, data_type: str) -> Column:
    """Cast a cell that passes ``is_number`` to ``data_type``, rounding to the type's scale."""
    return trim(cell).try_cast(data_type)


def cell_date(cell: Column) -> Column:
    """Parse a cell as ``yyyy-MM-dd`` or a five-digit serial date; return null otherwise."""
    text = trim(cell)
    serial_date = date_add(lit(_SERIAL_EPOCH), text.try_cast("int"))
    return when(text.rlike(r"\A[0-9]{5}\z"), serial_date).otherwise(iso_date(text))


def text_or_default(cell: Column, default: Column) -> Column:
    """Return the cell's untrimmed text, or ``default`` if it is null or empty."""
    return when(cell != "", cell).otherwise(default)


def strip_non_alphanumeric(typed: Column) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return regexp_replace(typed, "[^A-Za-z0-9]", "")


def clean_store_id(typed: Column) -> Column:
    """Normalize a store id to ASCII letters and digits; use the default for null or empty input."""
    return strip_non_alphanumeric(text_or_default(typed, lit(DEFAULT_STORE)))
