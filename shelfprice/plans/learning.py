"""Jobs that train pricing models on store decisions and use them to price markdowns."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfprice.clock import DEFAULT_AS_OF, DEFAULT_WEEK, DateRange, get_business_date
from shelfprice.functions.dates import is_in_date_range, utc_date
from shelfprice.models import reinforcement, retraining
from shelfprice.models.boosting import Boosting
from shelfprice.operators import decisions, sales
from shelfprice.operators.joins import copartitioned_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.plans.upstream import (
    FeedTableProvider,
    WarehouseTableProvider,
    get_table_provider,
)
from shelfprice.session import checkpointed
from shelfprice.sources.folders import Folder
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import TILL_LINES
from shelfprice.sources.tables import create_small_df
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "retrain_and_promote",
    "retrained_markdowns",
    "learn_pricing_policy",
    "learned_markdowns",
]

_TRIALS_SCHEMA = "model_version int, train_rows bigint, test_rows bigint, constant_mae double, mae double"


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
    test_days: int = 2,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Retrain on the discounts that stores applied, and promote the new model only if it is better.

    The last ``test_days`` are held out. If no version is in production yet, a baseline model is
    trained first with a cutoff ``test_days`` earlier, to simulate the previous retraining run.
    """
    inputs = Inputs(spark, data_dir)
    registry = retraining.ModelRegistry(Folder.given_or_new(spark, model_dir))
    cutoffs = [DateRange.ending(dates.last, test_days).first]
    if registry.production_version() is None:
        cutoffs.insert(0, cutoffs[0] - timedelta(days=test_days))
    snapshots = get_table_provider(inputs, tables_dir).feature_snapshots(dates)
    examples = retraining.build_discount_examples(
        inputs.decisions(since=dates.first), snapshots
    )
    trials = retraining.retrain(examples, registry, cutoffs, boosting)
    report = create_small_df(
        spark, [trial._asdict() for trial in trials], _TRIALS_SCHEMA
    )
    in_production = col("model_version") == registry.production_version()
    return report.withColumn("in_production", in_production)


def retrained_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Price the last morning's markdowns with the production regressor, alongside the tier prices.

    If no version is in production yet, ``retrain_and_promote`` is run first.
    """
    model_folder = Folder.given_or_new(spark, model_dir)
    registry = retraining.ModelRegistry(model_folder)
    if registry.production_version() is None:
        options = {"tables_dir": tables_dir, "dates": dates, "boosting": boosting}
        retrain_and_promote(spark, data_dir, model_dir=model_folder.path, **options)
    tables = get_table_provider(Inputs(spark, data_dir), tables_dir)
    last_day = DateRange.ending(dates.last, 1)
    return retraining.reprice_with_production_model(
        tables.morning_recommendations(last_day),
        tables.feature_snapshots(last_day),
        registry,
    )


def learn_pricing_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    training_days: int | None = None,
    learning: reinforcement.PolicyConfig = reinforcement.PolicyConfig(),
) -> DataFrame:
    """Learn the best discount for each state from past decisions and subsequent sales.

    Uses all decisions up to ``as_of``, taking each one's state from that day's morning snapshot.
    If set, ``training_days`` limits training to the ``as_of`` date and that many preceding days.
    """
    inputs = Inputs(spark, data_dir)
    tables = get_table_provider(inputs, tables_dir)
    today = get_business_date(as_of)
    completed_feedback = tables.feedback(as_of).filter(
        col("period_complete") & (utc_date("ts") <= today)
    )
    if training_days is not None:
        training_window = DateRange.ending(today, 1 + training_days)
        completed_feedback = completed_feedback.filter(
            is_in_date_range(col("ts"), training_window)
        )
    feedback = checkpointed(completed_feedback)
    transitions = reinforcement.build_transitions(
        feedback,
        sales.daily_sales(inputs.read(TILL_LINES)),
        _get_ledger_snapshots(feedback, tables, today),
        learning,
    )
    policy = reinforcement.learn_policy(transitions, learning)
    return Warehouse(spark, output_dir).pricing_policy.replace(policy)


def learned_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    learning: reinforcement.PolicyConfig = reinforcement.PolicyConfig(),
) -> DataFrame:
    """Price today's markdowns with the learned policy, alongside the tier prices for evaluation.

    Uses the policy stored in ``output_dir``, training one first if none exists.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.pricing_policy.exists():
        options = {"tables_dir": tables_dir, "as_of": as_of, "learning": learning}
        learn_pricing_policy(
            spark, data_dir, output_dir=warehouse.folder.path, **options
        )
    yesterday = get_business_date(as_of) - timedelta(days=1)
    last_week = DateRange.ending(yesterday, sales.VELOCITY_DAYS)
    return reinforcement.price_by_policy(
        get_table_provider(inputs, tables_dir, current_state=True).recommendations(
            as_of
        ),
        sales.daily_sales(
            inputs.read(TILL_LINES).filter(is_in_date_range(col("sold_ts"), last_week))
        ),
        decisions.get_queued_approvals(inputs.decisions(since=yesterday)),
        warehouse.pricing_policy.read(),
        learning,
    )


def _get_ledger_snapshots(
    feedback: DataFrame, tables: FeedTableProvider | WarehouseTableProvider, today: date
) -> DataFrame:
    """Return the morning ledger rows matching the decisions, loaded in batches of up to a week."""
    decision_keys = feedback.select(*ITEM_STORE, utc_date("ts").alias("snapshot_date"))
    weeks: list[DateRange] = []
    for (day,) in sorted(decision_keys.select("snapshot_date").distinct().collect()):
        in_current_week = weeks and (day - weeks[-1].first).days < 7
        weeks.append(DateRange(weeks.pop().first if in_current_week else day, day))

    def load_ledger_rows(week: DateRange) -> DataFrame:
        join_keys = decision_keys.filter(
            col("snapshot_date").between(week.first, week.last)
        ).distinct()
        ledgers = tables.morning_ledgers(week)
        return checkpointed(
            copartitioned_join(ledgers, join_keys, join_keys.columns, "left_semi")
        )

    return reduce(
        DataFrame.unionByName, map(load_ledger_rows, weeks or [DateRange(today, today)])
    )
