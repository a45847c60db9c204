"""Offline reinforcement learning of a markdown policy from logged decisions and subsequent sales.

A step is one item in one store on one day. The state is that morning's shelf life and days of
supply, plus whether the item was marked down the previous day. The action is the applied
discount, or no discount after a rejection. The reward is the subsequent revenue relative to the
prior week. The episode continues if there is a step on the next day.

Spark aggregates the log into counts and reward sums per state, action and next state. The result
is bounded in size and is solved with pessimistic value iteration (Rashidinejad et al.,
arXiv:2103.12021), which penalizes actions with few samples. Stores didn't choose their discounts
at random, so test the policy in practice before trusting its value estimates.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    greatest,
    lit,
    log1p,
    max_by,
    struct,
    unix_date,
)

from shelfprice.functions.dates import end_of_day, seconds_between, utc_date
from shelfprice.functions.money import (
    DISCOUNT_TYPE,
    clipped_discount,
    ratio_if_positive,
    lookup_step_value,
)
from shelfprice.operators.decisions import ITEM_STORE_DAY, QUEUED
from shelfprice.operators.erp import last_valid_date
from shelfprice.operators.joins import copartitioned_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.operators.pricing import repriced
from shelfprice.operators.sales import VELOCITY_DAYS, velocity
from shelfprice.policy import StepFunction
from shelfprice.sources.tables import create_small_df

_ITEM_BAND_COLUMNS = ["shelf_life", "stock_pressure"]
STATE_COLUMNS = [*_ITEM_BAND_COLUMNS, "marked_down_before"]

_NEXT_STATE_COLUMNS = [f"next_{name}" for name in STATE_COLUMNS]
_POLICY_SCHEMA = """
    shelf_life string, stock_pressure string, marked_down_before boolean, action bigint,
    step_count bigint, mean_reward double, action_value double, chosen boolean"""


@dataclass(frozen=True)
class PolicyConfig:
    """State and action discretization, future reward weight and pessimism for policy learning.

    Shelf life is banded in hours, and stock pressure in days of supply at the prior week's sales
    rate. ``caution`` is the number of standard errors subtracted from each action's mean reward.
    An action with fewer than ``min_steps`` samples in a state is reported but not used for pricing.
    """

    shelf_life_bands: StepFunction = StepFunction(
        (24, 48, 72), ("today", "tomorrow", "two days", "longer")
    )
    pressure_bands: StepFunction = StepFunction((3, 10), ("low", "medium", "high"))
    discount_step: Decimal = Decimal("0.05")
    future_weight: float = 0.9
    caution: float = 2.0
    min_steps: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.future_weight < 1:
            raise ValueError("future_weight must be at least 0 and below 1")


def build_transitions(
    feedback_df: DataFrame,
    daily_sales_df: DataFrame,
    ledgers_df: DataFrame,
    config: PolicyConfig = PolicyConfig(),
) -> DataFrame:
    """Build one (state, action, reward, next state) row per item, store and day.

    Only completed periods are included. ``action`` is the discount in multiples of
    ``discount_step``. Items missing from that morning's ledger get ``unknown`` bands.
    """
    inventory_df = ledgers_df.groupBy(
        *ITEM_STORE, col("snapshot_date").alias("decision_date")
    ).agg(
        F.max("shelf_life_hours").alias("hours_to_close"), F.max("stock").alias("stock")
    )
    outcomes_df = copartitioned_join(
        _get_daily_outcomes(feedback_df), inventory_df, ITEM_STORE_DAY
    )
    steps_df = _with_item_bands(outcomes_df, daily_sales_df, config).select(
        *ITEM_STORE_DAY,
        *_ITEM_BAND_COLUMNS,
        _discount_to_action(col("actual_discount_pct"), config).alias("action"),
        _reward().alias("reward"),
    )

    prior_day_action = F.max("action").over(_day_range_window(-1, -1))
    states_df = steps_df.withColumn(
        "marked_down_before", coalesce(prior_day_action > 0, lit(False))
    )
    return states_df.withColumns(
        {
            f"next_{name}": F.max(name).over(_day_range_window(1, 1))
            for name in STATE_COLUMNS
        }
    )


def learn_policy(
    transitions_df: DataFrame, config: PolicyConfig = PolicyConfig()
) -> DataFrame:
    """Estimate each observed state-action value and flag the best action per state as ``chosen``."""
    reward = col("reward")
    stats_df = transitions_df.groupBy(
        *STATE_COLUMNS, "action", *_NEXT_STATE_COLUMNS
    ).agg(
        count("*").alias("step_count"),
        F.sum(reward).alias("reward_total"),
        F.sum(reward * reward).alias("reward_squares"),
    )
    stats_pdf = pd.DataFrame(stats_df.collect(), columns=stats_df.columns)
    policy_rows = (
        []
        if stats_pdf.empty
        else _run_value_iteration(stats_pdf, config).to_dict("records")
    )
    return create_small_df(
        transitions_df.sparkSession, policy_rows, _POLICY_SCHEMA
    ).select(
        *STATE_COLUMNS,
        (col("action") * config.discount_step)
        .cast(DISCOUNT_TYPE)
        .alias("discount_pct"),
        "step_count",
        "mean_reward",
        "action_value",
        "chosen",
    )


def price_by_policy(
    recommendations_df: DataFrame,
    daily_sales_df: DataFrame,
    queued_df: DataFrame,
    policy_df: DataFrame,
    config: PolicyConfig = PolicyConfig(),
) -> DataFrame:
    """Reprice each recommendation with the policy's discount for its state, adding the sample count.

    If a state has no chosen action with at least ``min_steps`` samples, the tier discount is kept
    and ``step_count`` is 0.
    """
    prior_markdowns_df = queued_df.select(
        *ITEM_STORE,
        date_add("decision_date", 1).alias("recommendation_date"),
        (_discount_to_action(col("discount_pct"), config) > 0).alias(
            "marked_down_before"
        ),
    )
    joined_df = copartitioned_join(
        recommendations_df.drop(*STATE_COLUMNS),
        prior_markdowns_df,
        [*ITEM_STORE, "recommendation_date"],
    )
    dated_df = joined_df.withColumn("decision_date", col("recommendation_date"))
    states_df = _with_item_bands(dated_df, daily_sales_df, config).fillna(
        {"marked_down_before": False}
    )
    eligible_df = policy_df.where(
        col("chosen") & (col("step_count") >= config.min_steps)
    )
    actions_df = eligible_df.select(
        *STATE_COLUMNS, col("discount_pct").alias("choice"), "step_count"
    )
    # Safe to broadcast: there is at most one row per state, and the bands bound the number of states.
    chosen_df = states_df.join(broadcast(actions_df), STATE_COLUMNS, "left").fillna(
        {"step_count": 0}
    )
    return repriced(
        chosen_df, coalesce("choice", "discount_pct"), *STATE_COLUMNS, "step_count"
    )


def _with_item_bands(
    df: DataFrame, daily_sales_df: DataFrame, config: PolicyConfig
) -> DataFrame:
    """Add shelf life and stock pressure bands. Stock with no sales has infinite days of supply."""
    stock = col("stock")
    days_of_supply = coalesce(
        ratio_if_positive(stock, velocity(col("units_7d"))), stock * np.inf
    )
    bands = {
        "shelf_life": lookup_step_value(col("hours_to_close"), config.shelf_life_bands),
        "stock_pressure": lookup_step_value(days_of_supply, config.pressure_bands),
    }
    return (
        _with_prior_week_sales(df, daily_sales_df)
        .withColumns(bands)
        .fillna("unknown", _ITEM_BAND_COLUMNS)
    )


def _discount_to_action(discount: Column, config: PolicyConfig) -> Column:
    return F.round(clipped_discount(discount) / config.discount_step).cast("long")


def _get_daily_outcomes(feedback_df: DataFrame) -> DataFrame:
    """Keep one outcome per item, store and day: the applied markdown, else the latest rejection."""
    outcome = struct("ts", "actual_discount_pct", "units_sold_post_markdown")
    priority = struct(col("status") == QUEUED, "ts", "decision_id")
    return (
        feedback_df.where("period_complete")
        .groupBy(*ITEM_STORE, utc_date("ts").alias("decision_date"))
        .agg(max_by(outcome, priority).alias("outcome"))
        .select(*ITEM_STORE_DAY, "outcome.*")
    )


def _with_prior_week_sales(df: DataFrame, daily_sales_df: DataFrame) -> DataFrame:
    sales_df = daily_sales_df.withColumnRenamed("sale_date", "decision_date")
    prior_week_units = F.sum("day_units").over(_day_range_window(-VELOCITY_DAYS, -1))
    combined_df = df.unionByName(sales_df, allowMissingColumns=True).withColumn(
        "units_7d", prior_week_units
    )
    return combined_df.where(col("day_units").isNull())


def _reward() -> Column:
    """Return the log ratio of daily revenue after the decision to that of the prior week.

    Both are measured in full-price units and transformed with ``log1p``, so that neither an item
    with no sales nor a mistyped quantity can dominate.
    """
    period_days = seconds_between("ts", end_of_day(last_valid_date())) / 86_400
    price_ratio = greatest(1 - col("actual_discount_pct"), lit(0))
    revenue = col("units_sold_post_markdown") * price_ratio / period_days
    baseline = velocity(col("units_7d"))
    return log1p(greatest(revenue, lit(0))) - log1p(greatest(baseline, lit(0)))


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    window = Window.partitionBy(*ITEM_STORE).orderBy(unix_date("decision_date"))
    return window.rangeBetween(start_offset, end_offset)


def _run_value_iteration(
    transitions: pd.DataFrame, config: PolicyConfig
) -> pd.DataFrame:
    """Run pessimistic value iteration on aggregated transitions, one result per state-action pair."""
    by_state_action = transitions.groupby([*STATE_COLUMNS, "action"])
    state_actions = (
        by_state_action[["step_count", "reward_total", "reward_squares"]]
        .sum()
        .reset_index()
    )
    states = pd.MultiIndex.from_frame(state_actions[STATE_COLUMNS]).unique()
    state_idx = states.get_indexer(
        pd.MultiIndex.from_frame(state_actions[STATE_COLUMNS])
    )
    state_action_idx = by_state_action.ngroup().to_numpy()
    next_state_idx = states.get_indexer(
        pd.MultiIndex.from_frame(transitions[_NEXT_STATE_COLUMNS])
    )
    visit_counts = state_actions["step_count"].to_numpy()
    transition_probs = np.where(
        next_state_idx >= 0,
        transitions["step_count"] / visit_counts[state_action_idx],
        0.0,
    )

    mean_reward = state_actions["reward_total"].to_numpy() / visit_counts
    overall_mean = state_actions["reward_total"].sum() / visit_counts.sum()
    variance = max(
        state_actions["reward_squares"].sum() / visit_counts.sum() - overall_mean**2,
        0.0,
    )
    pessimistic_reward = mean_reward - config.caution * np.sqrt(variance / visit_counts)

    q_values = pessimistic_reward
    prev_q_values = np.inf
    while np.abs(q_values - prev_q_values).max() > 1e-10:
        state_values = pd.Series(q_values).groupby(state_idx).max().to_numpy()
        future_values = np.bincount(
            state_action_idx, weights=transition_probs * state_values[next_state_idx]
        )
        q_values, prev_q_values = (
            pessimistic_reward + config.future_weight * future_values,
            q_values,
        )

    best_idx = pd.Series(q_values).groupby(state_idx).idxmax()
    return state_actions[[*STATE_COLUMNS, "action", "step_count"]].assign(
        mean_reward=mean_reward,
        action_value=q_values,
        chosen=state_actions.index.isin(best_idx),
    )
