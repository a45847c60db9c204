"""ERP write-back jobs: condition records, the outbox and reply reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfprice.clock import DEFAULT_WEEK, DateRange
from shelfprice.functions.dates import utc_date
from shelfprice.operators import decisions, erp
from shelfprice.operators.joins import filter_by_batch_keys
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.plans.upstream import get_table_provider
from shelfprice.session import checkpointed
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import ERP_REPLIES, UNIT_COSTS
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "condition_records",
    "condition_outbox",
    "parse_erp_replies",
    "reconcile_responses",
    "approval_write_back",
    "dispatch_approvals",
]


def condition_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Build a condition record for each queued approval and insert those not already stored."""
    events = Inputs(spark, data_dir).decisions(since)
    records = checkpointed(
        erp.condition_records(decisions.assign_approval_status(events))
    )
    queued = records.filter(col("status") == decisions.QUEUED)
    Warehouse(spark, output_dir).conditions.insert_new(
        _with_state(queued, erp.PROVISIONAL)
    )
    return records


def condition_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Append a JSON request for each unsent queued approval and return the flattened outbox.

    An item is sent once per store and day, even if an earlier approval for it arrives late.
    """
    queued = decisions.get_queued_approvals(Inputs(spark, data_dir).decisions(since))
    outbox = Warehouse(spark, output_dir).outbox
    sent = erp.sent_requests(outbox.read_dates_of(queued))
    unsent = queued.join(sent, list(decisions.ITEM_STORE_DAY), "left_anti")
    outbox.append(erp.build_request_documents(unsent))
    return erp.flatten_requests(outbox.read())


def parse_erp_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate ERP replies, extracting the record number or the error messages."""
    return erp.parse_replies(
        Inputs(spark, data_dir).read_for_parsing(ERP_REPLIES)
    ).distinct()


def reconcile_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Match requests with replies and overwrite the retry table with the failed requests."""
    inputs = Inputs(spark, data_dir)
    sent = get_table_provider(inputs, tables_dir).sent_requests()
    reconciled = checkpointed(erp.reconcile(sent, inputs.read_for_parsing(ERP_REPLIES)))
    Warehouse(spark, output_dir).retries.replace(
        reconciled.filter(col("status") == erp.FAILED)
    )
    return reconciled


def approval_write_back(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Run the end-to-end approval job: resolve requests from ERP replies and persist the results.

    A confirmed record replaces the provisional one for its item, store and date. Failed calls are
    stored for manager review, and their provisional records are marked as failed.
    """
    inputs = Inputs(spark, data_dir)
    resolved = _resolve_approvals(
        inputs, decisions.validate_approvals(inputs.decisions(since)), since
    )
    _write_erp_results(Warehouse(spark, output_dir), resolved, since)
    return resolved.drop("ts", "decision_date", "condition_type", "condition_table")


def dispatch_approvals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
    since: date | None = None,
) -> DataFrame:
    """Run the end-to-end outbound job: hold invalid approvals and send the rest to the ERP once.

    An approval is held if its item was not recommended that morning (always the case outside
    ``dates``), or if its price is below the margin floor without a manager override. After a
    failed call, the item's next approval is sent as a new ``attempt``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    recommendations = get_table_provider(inputs, tables_dir).morning_recommendations(
        dates
    )
    validated = decisions.validate_approvals_for_dispatch(
        inputs.decisions(since), recommendations, inputs.read(UNIT_COSTS)
    )
    validated = checkpointed(validated)
    held = validated.filter(col("refusal").isNotNull())
    warehouse.held_approvals.replace(
        held, keep=utc_date("ts") < since if since else None
    )

    resolved = _resolve_approvals(inputs, validated, since)
    to_send = checkpointed(erp.get_requests_to_send(resolved))
    warehouse.outbox.append_new(erp.build_request_documents(to_send), "decision_id")
    _write_erp_results(warehouse, resolved, since)

    sent = erp.flatten_requests(warehouse.outbox.read_dates_of(to_send))
    attempts = to_send.join(sent, "decision_id").select(
        "decision_id", "attempt", "cond_value"
    )
    return resolved.join(attempts, "decision_id", "left").select(
        "decision_id",
        *ITEM_STORE,
        "discount_pct",
        "status",
        "attempt",
        "cond_value",
        "condition_record",
    )


def _resolve_approvals(
    inputs: Inputs, approvals: DataFrame, since: date | None
) -> DataFrame:
    replies = inputs.read_for_parsing(ERP_REPLIES)
    if since:
        replies = filter_by_batch_keys(replies, approvals, ["decision_id"])
    return checkpointed(erp.resolve_approvals(approvals, replies))


def _write_erp_results(
    warehouse: Warehouse, resolved: DataFrame, since: date | None
) -> None:
    table = warehouse.conditions
    status = col("status")
    confirmed = _with_state(resolved.filter(status == decisions.QUEUED), erp.CONFIRMED)
    failed = resolved.filter(status == erp.CALL_FAILED)
    existing = table.read(failed.withColumn("valid_from", col("decision_date")))
    invalidated = existing.join(failed, "decision_id", "left_semi").join(
        confirmed, table.key, "left_anti"
    )
    marked_failed = _with_state(invalidated.drop("condition_record"), erp.FAILED)
    table.upsert(confirmed.unionByName(marked_failed, allowMissingColumns=True))
    warehouse.write_back_failures.replace(
        failed, keep=utc_date("ts") < since if since else None
    )


def _with_state(records: DataFrame, state: str) -> DataFrame:
    return records.withColumn("state", lit(state))
