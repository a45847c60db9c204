"""Jobs that process and log approvals and rejections from store staff.

Decisions are independent across days, so jobs can run incrementally: with ``since``, a job reads
the log from that date onward and leaves stored results for earlier dates unchanged.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfprice.clock import DEFAULT_AS_OF, DEFAULT_WEEK, DateRange
from shelfprice.operators import decisions
from shelfprice.plans.upstream import FeedTableProvider, get_table_provider
from shelfprice.session import checkpointed
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "adjudicate_approvals",
    "adjudicate_by_item",
    "log_rejections",
    "validate_approvals",
    "manager_queue",
    "decision_feedback",
]


def adjudicate_approvals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Assign and persist approval statuses, applying at most one per item, store and day."""
    table = Warehouse(spark, output_dir).adjudications
    outcomes = decisions.assign_approval_status(
        Inputs(spark, data_dir).decisions(since)
    )
    table.replace_parts(outcomes.hint("rebalance", "decision_date"))
    return table.read().drop("decision_date")


def adjudicate_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign approval statuses as in a single-store pilot.

    At most one approval is applied per item, across all stores and days.
    """
    outcomes = decisions.assign_approval_status(
        Inputs(spark, data_dir).decisions(), key=["item_id"]
    )
    return outcomes.select("decision_id", "item_id", "status", "applied_decision_id")


def log_rejections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Validate rejections and append the valid ones to the log, skipping any already logged."""
    rejections = decisions.rejections(Inputs(spark, data_dir).decisions(since))
    valid = rejections.filter(col("status") == decisions.REJECTED)
    Warehouse(spark, output_dir).rejections.append_new(valid, "decision_id")
    return rejections.drop("decision_date")


def validate_approvals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
    since: date | None = None,
) -> DataFrame:
    """Validate approvals against that morning's recommendations and quarantine unmatched ones.

    Approvals outside ``dates`` count as not recommended, so also pass ``since`` for a longer log.
    """
    inputs = Inputs(spark, data_dir)
    recommendations = get_table_provider(inputs, tables_dir).morning_recommendations(
        dates
    )
    validated = checkpointed(
        decisions.check_against_recommendations(
            inputs.decisions(since), recommendations
        )
    )
    unmatched = validated.filter(col("status") == decisions.NOT_RECOMMENDED)
    keep_condition = col("decision_date") < since if since else None
    Warehouse(spark, output_dir).refused_approvals.replace(
        unmatched, keep=keep_condition
    )
    return validated


def manager_queue(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """Return deep discounts awaiting manager approval, where no other discount was applied."""
    return decisions.manager_queue(Inputs(spark, data_dir).decisions(since))


def decision_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the retraining log: each applied or rejected markdown with its subsequent sales."""
    feedback = FeedTableProvider(Inputs(spark, data_dir)).feedback(as_of)
    return Warehouse(spark, output_dir).feedback.replace(feedback)
