"""Shared SQL expressions in the DuckDB dialect, evaluated at the default ``as_of``."""

from shelfprice.clock import DEFAULT_AS_OF

AS_OF = f"TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}'"
TODAY = f"DATE '{DEFAULT_AS_OF.date()}'"


def utc_date(timestamp: str) -> str:
    """Return SQL that extracts the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def compact_date(text: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'
        THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END"""


def iso_date(text: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} >= '0001' THEN TRY_CAST({text} AS DATE) END"""


def hours_left(expiry_date: str, as_of: str = AS_OF) -> str:
    """Return SQL for the truncated hours from ``as_of`` to the end of ``expiry_date``."""
    return f"((epoch_us(CAST({expiry_date} + 1 AS TIMESTAMP)) - epoch_us({as_of})) // 3600000000)"


# Day-based discount tiers, for a range join on ``hours >= from_hours AND hours < below_hours``.
DAY_TIERS = """(
    SELECT from_hours, below_hours, CAST(risk AS DECIMAL(3,2)) AS expiry_risk,
           CAST(discount AS DECIMAL(5,4)) AS discount_pct,
           CAST(confidence AS DECIMAL(3,2)) AS confidence
    FROM (VALUES (0, 24, 0.95, 0.40, 0.97), (24, 48, 0.75, 0.30, 0.89),
                 (48, 72, 0.55, 0.20, 0.81), (72, 1000000000, 0.20, 0.05, 0.68))
         AS tiers(from_hours, below_hours, risk, discount, confidence))"""
