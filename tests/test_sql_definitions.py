"""Check that each job with an equivalent SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfprice.plans import (
    decisions,
    decisions_sql,
    erp,
    erp_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    ledger,
    ledger_sql,
    markdowns,
    markdowns_sql,
    reports,
    reports_sql,
    signals,
    signals_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
)
from tests.support import assert_matches_sql, assert_same_tables, run_duckdb_query

SQL_DEFINITIONS = {
    ingest.ingest_new_price_batches: ingest_sql.PRICE_BATCH_TOTALS,
    ingest.current_stock: ingest_sql.CURRENT_STOCK,
    ingest.current_expiry: ingest_sql.CURRENT_EXPIRY,
    ledger.base_prices: ledger_sql.BASE_PRICES,
    ledger.price_history_arrays: ledger_sql.PRICE_HISTORY_ARRAYS,
    ledger.freshness_ledger: ledger_sql.FRESHNESS_LEDGER,
    ledger.current_ledger: ledger_sql.CURRENT_LEDGER,
    ledger.backfill_ledger: ledger_sql.DAILY_LEDGER_SNAPSHOTS,
    markdowns.daily_refresh: markdowns_sql.REFRESH_COUNTS,
    markdowns.recommended_prices: markdowns_sql.RECOMMENDED_PRICES,
    markdowns.current_markdowns: markdowns_sql.CURRENT_MARKDOWNS,
    markdowns.backfill_markdowns: markdowns_sql.DAILY_MARKDOWN_SNAPSHOTS,
    markdowns.policy_markdowns: markdowns_sql.STEEP_POLICY_MARKDOWNS,
    markdowns.markdown_ladder: markdowns_sql.MARKDOWN_LADDER,
    markdowns.margin_floor_check: markdowns_sql.MARGIN_FLOOR,
    markdowns.intraday_markdown: markdowns_sql.SAME_DAY_MARKDOWNS,
    markdowns.review_bands: markdowns_sql.REVIEW_BANDS,
    uploads.upload_rejects: uploads_sql.REJECTED_LINES,
    uploads.price_uploads: uploads_sql.PRICED_LINES,
    uploads.replace_store_day: uploads_sql.ACTIVE_LINES,
    uploads.upload_counts: uploads_sql.UPLOAD_COUNTS,
    stores.store_lists: stores_sql.STORE_LISTS,
    stores.store_list_feed: stores_sql.STORE_LIST_RECORDS,
    stores.shelf_labels: stores_sql.SHELF_LABELS,
    stores.display_names: stores_sql.DISPLAY_NAMES,
    stores.pending_queue: stores_sql.PENDING_QUEUE,
    stores.urgency_ranking: stores_sql.URGENCY_RANKING,
    decisions.adjudicate_approvals: decisions_sql.APPROVAL_STATUSES,
    decisions.adjudicate_by_item: decisions_sql.APPROVALS_BY_ITEM,
    decisions.log_rejections: decisions_sql.REJECTIONS,
    decisions.validate_approvals: decisions_sql.VALIDATED_APPROVALS,
    decisions.manager_queue: decisions_sql.MANAGER_QUEUE,
    decisions.decision_feedback: decisions_sql.DECISION_FEEDBACK,
    erp.condition_outbox: erp_sql.OUTBOX_REQUESTS,
    erp.parse_erp_replies: erp_sql.PARSED_REPLIES,
    erp.reconcile_responses: erp_sql.RECONCILED_REQUESTS,
    erp.approval_write_back: erp_sql.RESOLVED_APPROVALS,
    erp.dispatch_approvals: erp_sql.DISPATCHED_APPROVALS,
    features.upsert_features: features_sql.MERGED_FEATURES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.label_profile: features_sql.LABEL_PROFILE,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.classification_metrics: features_sql.RULE_CLASSIFICATION_METRICS,
    features.roc_auc: features_sql.ROC_AUC_SCORES,
    features.regression_metrics: features_sql.RULE_REGRESSION_METRICS,
    signals.sales_velocity: signals_sql.SALES_VELOCITY,
    signals.weather_signal: signals_sql.WEATHER_SIGNAL,
    signals.inventory_age: signals_sql.INVENTORY_AGE,
    signals.stock_pressure: signals_sql.STOCK_PRESSURE,
    signals.feature_snapshots: signals_sql.FEATURE_SNAPSHOTS,
    signals.feature_lookup: signals_sql.DECISION_FEATURES,
    signals.expected_waste: signals_sql.EXPECTED_WASTE,
    reports.feed_quality: reports_sql.FEED_QUALITY,
    reports.ledger_exclusions: reports_sql.LEDGER_EXCLUSIONS,
    reports.expired_bins: reports_sql.EXPIRED_BINS,
    reports.stock_bin_reconciliation: reports_sql.STOCK_BIN_RECONCILIATION,
    reports.markdown_exposure: reports_sql.MARKDOWN_EXPOSURE,
    reports.markdown_uptake: reports_sql.MARKDOWN_UPTAKE,
    reports.upload_gaps: reports_sql.UPLOAD_COMPARISON,
    reports.markdown_price_variance: reports_sql.PRICE_VARIANCE,
    streams.stream_stock_on_hand: streams_sql.STOCK_ON_HAND,
    streams.stream_earliest_expiry: streams_sql.EARLIEST_EXPIRY,
    streams.stream_markdowns: markdowns_sql.CURRENT_MARKDOWNS,
    streams.stream_approvals: decisions_sql.APPROVAL_STATUSES,
    streams.stream_reply_watch: streams_sql.REPLY_STATUS,
    streams.stream_sales_velocity: streams_sql.SALES_RATES,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    test_cases = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in test_cases)

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_DEFINITIONS, ids=lambda job: job.__name__)
def test_job_matches_its_sql(results, data_dir, job):
    assert_same_tables(
        results[job].result(), run_duckdb_query(SQL_DEFINITIONS[job], data_dir)
    )


def test_condition_records_match_sql_ignoring_record_number(spark, data_dir):
    records = erp.condition_records(spark, data_dir).drop("condition_record")
    assert_matches_sql(records, erp_sql.UNNUMBERED_CONDITION_RECORDS, data_dir)
