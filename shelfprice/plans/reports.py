"""Reports on feed quality, the ledger, and store adoption of recommendations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfprice.clock import DEFAULT_AS_OF, DEFAULT_WEEK, DateRange, get_business_date
from shelfprice.operators import audits, decisions, erp, finance, monitoring, uploads
from shelfprice.operators.changes import BINS_FEED, LOCATIONS_FEED, get_current_rows
from shelfprice.plans.upstream import get_table_provider
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import (
    ERP_REPLIES,
    EXPIRY_CHANGES,
    PRICE_CONDITIONS,
    STOCK_CHANGES,
    TILL_LINES,
)

__all__ = [
    "feed_quality",
    "feed_latency_quantiles",
    "feed_item_coverage",
    "ledger_exclusions",
    "expired_bins",
    "stock_bin_reconciliation",
    "markdown_exposure",
    "markdown_uptake",
    "upload_gaps",
    "markdown_price_variance",
]


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid rows per ledger feed and ingest date."""
    return monitoring.feed_quality(Inputs(spark, data_dir).feeds())


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily CDC latency percentiles to check the one-minute target."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compute_feed_latency(
        inputs.read(STOCK_CHANGES), inputs.read(EXPIRY_CHANGES)
    )


def feed_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct items per store in the stock feed, to detect drops in coverage."""
    return monitoring.compute_item_coverage(Inputs(spark, data_dir).read(STOCK_CHANGES))


def ledger_exclusions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return items in the CDC feeds that are missing from the current ledger, with the reason."""
    inputs = Inputs(spark, data_dir)
    return audits.ledger_exclusions(
        inputs.read(STOCK_CHANGES), inputs.read(EXPIRY_CHANGES), as_of
    )


def expired_bins(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return expired bins and the quantity of unexpired stock they block from being listed."""
    bins = get_current_rows(Inputs(spark, data_dir).read(EXPIRY_CHANGES), BINS_FEED)
    return audits.expired_bins(bins, get_business_date(as_of))


def stock_bin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile book stock with the bin quantities in the expiry feed."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_stock_with_bins(
        get_current_rows(inputs.read(STOCK_CHANGES), LOCATIONS_FEED),
        get_current_rows(inputs.read(EXPIRY_CHANGES), BINS_FEED),
    )


def markdown_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate current markdown exposure by store and tier, with subtotals and a grand total."""
    tables = get_table_provider(Inputs(spark, data_dir), tables_dir, current_state=True)
    return audits.markdown_exposure(tables.recommendations(as_of))


def markdown_uptake(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
) -> DataFrame:
    """Compute the uptake of morning recommendations per store and date."""
    inputs = Inputs(spark, data_dir)
    recommendations = get_table_provider(inputs, tables_dir).morning_recommendations(
        dates
    )
    return decisions.compute_uptake(
        inputs.decisions(since=dates.first), recommendations
    )


def upload_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
) -> DataFrame:
    """Compare today's uploads with the recommendations to find omitted, added or repriced items."""
    tables = get_table_provider(Inputs(spark, data_dir), tables_dir, current_state)
    return uploads.compare_with_recommendations(
        tables.uploads_in_force(get_business_date(as_of)), tables.recommendations(as_of)
    )


def markdown_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales price variance of confirmed markdowns per store and day, for finance."""
    inputs = Inputs(spark, data_dir)
    approvals = decisions.validate_approvals(inputs.decisions())
    resolved = erp.resolve_approvals(approvals, inputs.read_for_parsing(ERP_REPLIES))
    confirmed = resolved.filter(resolved["status"] == decisions.QUEUED)
    return finance.compute_price_variance(
        inputs.read(TILL_LINES), inputs.read(PRICE_CONDITIONS), confirmed
    )
