"""Process approvals, rejections and undos from the store app.

Requests are ordered by event time and then by ID, never by arrival. The first and last request
per key are aggregated and joined back, so a hot key is never sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from shelfprice.functions.dates import utc_date
from shelfprice.functions.money import apply_discount
from shelfprice.operators.joins import copartitioned_join, lookup_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.operators.pricing import with_margin_floor
from shelfprice.policy import DEFAULT_STORE, Guardrails

# Action types available to a store associate.
APPROVE = "approve"
REJECT = "reject"
UNDO = "undo"

# Request statuses.
INVALID = "invalid"
NEEDS_MANAGER = "manager_approval_required"
ALREADY_APPLIED = "already_applied"
QUEUED = "zmkd_queued"
REJECTED = "rejected"
ACCEPTED = "accepted"
NOT_RECOMMENDED = "not_recommended"
BELOW_FLOOR = "below_floor"

DEFAULT_REJECTION_REASON = "associate_judgement"

# A markdown is applied once per item, store and day.
ITEM_STORE_DAY = (*ITEM_STORE, "decision_date")


def is_action(*actions: str) -> Column:
    """Return whether a request's action type is one of ``actions``."""
    return col("action_type").isin(*actions)


def decision_sort_key() -> Column:
    """Return a struct that orders requests by timestamp and ID, with the discount as payload."""
    return struct("ts", "decision_id", "discount_pct")


def refusal_reason(guardrails: Guardrails = Guardrails()) -> Column:
    """Return why an approval is refused regardless of earlier requests, or null if it is valid."""
    discount = col("discount_pct")
    return when(_is_item_id_missing() | discount.isNull(), INVALID).when(
        (discount > guardrails.max_discount) & ~col("manager_override"), NEEDS_MANAGER
    )


def normalize_requests(events: DataFrame) -> DataFrame:
    """Fill in default values and add ``decision_date``. Does not deduplicate."""
    return events.withColumns(
        {
            "store_id": coalesce("store_id", lit(DEFAULT_STORE)),
            "manager_override": coalesce("manager_override", lit(False)),
            "decision_date": utc_date("ts"),
        }
    )


def deduplicate_requests(events: DataFrame, *actions: str) -> DataFrame:
    """Return distinct requests of the given action types, without free-text columns."""
    return (
        normalize_requests(events.filter(is_action(*actions)))
        .select(
            "decision_id", "ts", *ITEM_STORE_DAY, "discount_pct", "manager_override"
        )
        .distinct()
    )


def validate_approvals(
    events: DataFrame, guardrails: Guardrails = Guardrails()
) -> DataFrame:
    """Deduplicate approvals and add a ``refusal`` reason, which is null for valid ones."""
    return deduplicate_requests(events, APPROVE).withColumn(
        "refusal", refusal_reason(guardrails)
    )


def get_queued_approvals(
    events: DataFrame,
    key: Sequence[str] = ITEM_STORE_DAY,
    guardrails: Guardrails = Guardrails(),
) -> DataFrame:
    """Return the first valid approval per key. Uses one shuffle, even with duplicate events."""
    eligible = normalize_requests(events.filter(is_action(APPROVE))).filter(
        refusal_reason(guardrails).isNull()
    )
    columns = ["ts", "decision_id", *ITEM_STORE_DAY, "discount_pct", "manager_override"]
    first_approval = F.min(struct(*(name for name in columns if name not in key)))
    return (
        eligible.groupBy(*key)
        .agg(first_approval.alias("first"))
        .select(*key, "first.*")
    )


def assign_approval_status(
    events: DataFrame,
    key: Sequence[str] = ITEM_STORE_DAY,
    queued_before: DataFrame | None = None,
    guardrails: Guardrails = Guardrails(),
) -> DataFrame:
    """Add each approval's ``status`` and the ``applied_decision_id`` for its key.

    Refused requests don't block others for the same key. Requests in ``queued_before`` take
    precedence even over earlier requests that arrive late, since their prices are already live.
    """
    applied_ids = get_queued_approvals(events, key, guardrails).select(
        *key, "decision_id"
    )
    if queued_before is not None:
        existing_ids = queued_before.select(*key, "decision_id")
        applied_ids = applied_ids.join(
            existing_ids, list(key), "left_anti"
        ).unionByName(existing_ids)
    approvals = validate_approvals(events, guardrails)
    joined = lookup_join(
        approvals, applied_ids.withColumnRenamed("decision_id", "holder"), key
    )
    queue_status = when(col("holder") == col("decision_id"), QUEUED).otherwise(
        ALREADY_APPLIED
    )
    return joined.withColumns(
        {
            "status": coalesce("refusal", queue_status),
            "applied_decision_id": when(col("refusal").isNull(), col("holder")),
        }
    ).drop("refusal", "holder")


def rejections(events: DataFrame) -> DataFrame:
    """Return distinct rejections with reason codes, marking those without an item ID invalid."""
    return (
        normalize_requests(events.filter(is_action(REJECT)))
        .select(
            "decision_id",
            "ts",
            *ITEM_STORE,
            coalesce("reason_code", lit(DEFAULT_REJECTION_REASON)).alias("reason_code"),
            when(_is_item_id_missing(), INVALID).otherwise(REJECTED).alias("status"),
            "decision_date",
        )
        .distinct()
    )


def summarize_daily_decisions(requests: DataFrame) -> DataFrame:
    """Return the ``applied`` approval and ``last_rejection`` per item, store and day.

    Expects the output of ``normalize_requests``.
    """
    return requests.groupBy(*ITEM_STORE_DAY).agg(
        F.min(
            when(is_action(APPROVE) & refusal_reason().isNull(), decision_sort_key())
        ).alias("applied"),
        F.max(when(is_action(REJECT), decision_sort_key())).alias("last_rejection"),
    )


def manager_queue(events: DataFrame) -> DataFrame:
    """Return item-days where a discount needed manager approval and no markdown was applied."""
    refused_request = when(refusal_reason() == NEEDS_MANAGER, decision_sort_key())
    by_day = deduplicate_requests(events, APPROVE).groupBy(
        *ITEM_STORE, col("decision_date").alias("request_date")
    )
    summary = by_day.agg(
        count(refused_request).alias("request_count"),
        F.min(refused_request["ts"]).alias("first_ts"),
        F.max(refused_request["discount_pct"]).alias("max_discount_pct"),
        F.max(refused_request)["discount_pct"].alias("latest_discount_pct"),
        bool_or(refusal_reason().isNull()).alias("applied"),
    )
    return summary.filter((col("request_count") > 0) & ~col("applied")).drop("applied")


def check_against_recommendations(
    events: DataFrame, daily_recommendations: DataFrame
) -> DataFrame:
    """Mark approvals as accepted if a recommendation exists for the same item, store and day."""
    joined = lookup_join(
        deduplicate_requests(events, APPROVE),
        _aggregate_recommendations(daily_recommendations),
        ITEM_STORE_DAY,
    )
    status = when(col("advised").isNotNull(), ACCEPTED).otherwise(NOT_RECOMMENDED)
    return joined.select("decision_id", *ITEM_STORE_DAY, status.alias("status"))


def validate_approvals_for_dispatch(
    events: DataFrame, daily_recommendations: DataFrame, unit_costs: DataFrame
) -> DataFrame:
    """Extend ``validate_approvals`` to require a recommendation and enforce the margin floor.

    A manager override bypasses the margin floor, but not the recommendation check.
    """
    with_floor = with_margin_floor(
        validate_approvals(events), unit_costs, "decision_date"
    )
    new_price = apply_discount(col("current_price"), col("discount_pct"))
    violates_floor = (new_price < col("floor_price")) & ~col("manager_override")
    dispatch_refusal = when(col("advised").isNull(), NOT_RECOMMENDED).when(
        violates_floor, BELOW_FLOOR
    )
    joined = lookup_join(
        with_floor, _aggregate_recommendations(daily_recommendations), ITEM_STORE_DAY
    )
    return joined.withColumn("refusal", coalesce("refusal", dispatch_refusal))


def compute_uptake(events: DataFrame, daily_recommendations: DataFrame) -> DataFrame:
    """Compute recommendation outcome counts and the uptake rate per store and day."""
    recommendations = _aggregate_recommendations(daily_recommendations)
    joined = copartitioned_join(
        recommendations,
        summarize_daily_decisions(normalize_requests(events)),
        ITEM_STORE_DAY,
    )
    applied_discount = col("applied.discount_pct")
    was_rejected = col("last_rejection").isNotNull()
    return joined.groupBy(
        "store_id", col("decision_date").alias("recommendation_date")
    ).agg(
        count("*").alias("recommended_items"),
        count_if(applied_discount == col("advised")).alias("applied_as_advised"),
        count_if(applied_discount != col("advised")).alias("applied_modified"),
        count_if(applied_discount.isNull() & was_rejected).alias("rejected"),
        count_if(applied_discount.isNull() & ~was_rejected).alias("ignored"),
        (count(applied_discount) / count("*")).alias("uptake_rate"),
    )


def _aggregate_recommendations(daily_recommendations: DataFrame) -> DataFrame:
    """Return the ``advised`` discount and price per item, store and day; all units share them."""
    decision_date = col("recommendation_date").alias("decision_date")
    by_day = daily_recommendations.groupBy(*ITEM_STORE, decision_date)
    return by_day.agg(
        F.max("discount_pct").alias("advised"),
        F.max("current_price").alias("current_price"),
    )


def _is_item_id_missing() -> Column:
    return col("item_id").isNull() | (col("item_id") == "")
