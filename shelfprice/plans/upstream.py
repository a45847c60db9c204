"""Providers for the upstream derived tables that jobs depend on.

The raw feeds are far larger than any table derived from them. Scheduled pipelines should
therefore materialize each layer once and pass its output folder to downstream jobs as
``tables_dir``. Without it, a job computes its dependencies from the feeds, which suits one-off runs.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfprice.clock import DateRange, get_business_date
from shelfprice.errors import MissingTableError, IncompatibleTableError
from shelfprice.functions.dates import is_in_date_range, utc_date
from shelfprice.operators import decisions, erp, pricing, sales, signals, uploads
from shelfprice.operators.ledger import build_ledger, ledger_by_morning
from shelfprice.sources import schemas
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.tables import VersionedTable
from shelfprice.sources.warehouse import Warehouse


class FeedTableProvider:
    """Computes each table from an input folder without persisting it."""

    def __init__(self, inputs: Inputs, current_state: bool = False) -> None:
        self.inputs = inputs
        self.current_state = current_state

    def ledger(self, as_of: datetime) -> DataFrame:
        """Build the ledger from all changes, or the latest per key if ``current_state`` is set."""
        feeds = self.inputs.feeds()
        return build_ledger(feeds.current() if self.current_state else feeds, as_of)

    def recommendations(self, as_of: datetime) -> DataFrame:
        """Compute recommendations by applying the day tiers to the ledger."""
        return pricing.recommend(self.ledger(as_of))

    def morning_ledgers(self, dates: DateRange) -> DataFrame:
        """Build a point-in-time ledger for each morning from the data ingested by then."""
        return ledger_by_morning(self.inputs.feeds(), dates)

    def morning_recommendations(self, dates: DateRange) -> DataFrame:
        """Compute the recommendations for each morning in the date range."""
        return pricing.recommend(self.morning_ledgers(dates))

    def uploads_in_force(self, day: date) -> DataFrame:
        """Return the active priced sheet lines for a date; empty if there is no upload table."""
        lines = self.inputs.read_if_present(schemas.UPLOAD_ROWS)
        daily_lines = lines.filter(
            is_in_date_range(col("upload_ts"), DateRange(day, day))
        )
        return uploads.get_active_lines(uploads.price_valid_lines(daily_lines))

    def feature_snapshots(
        self, dates: DateRange, ledgers: DataFrame | None = None
    ) -> DataFrame:
        """Compute each morning's features per item and store, reusing ``ledgers`` if provided."""
        return signals.feature_snapshots(
            self.morning_ledgers(dates) if ledgers is None else ledgers,
            self.inputs.read(schemas.TILL_LINES),
            self.inputs.read(schemas.STORE_WEATHER),
            self.inputs.read(schemas.GOODS_RECEIPTS),
            dates,
        )

    def feedback(self, as_of: datetime) -> DataFrame:
        """Return each applied or rejected markdown with its subsequent sales."""
        events, till_lines = map(
            self.inputs.read, (schemas.DECISION_EVENTS, schemas.TILL_LINES)
        )
        return sales.decision_feedback(events, till_lines, as_of)

    def sent_requests(self) -> DataFrame:
        """Return the approvals queued for the ERP."""
        return decisions.get_queued_approvals(self.inputs.decisions())

    def items(self) -> DataFrame:
        """Read the item feature table."""
        return self.inputs.read_for_parsing(schemas.INVENTORY_FEATURES)


class WarehouseTableProvider:
    """Reads the tables materialized by upstream jobs and rejects incompatible ones."""

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, current_state: bool = False
    ) -> None:
        self.inputs = inputs
        self.warehouse = warehouse
        self.current_state = current_state

    def ledger(self, as_of: datetime) -> DataFrame:
        """Read the ledger from the latest refresh, which must match the business date."""
        day = get_business_date(as_of)
        ledger = self._of_the_right_kind(self.warehouse.ledger, f"ledger for {day}")
        stale_rows = ledger.limit(1).filter(utc_date("silver_ts") != day)
        self._require(stale_rows.isEmpty(), f"ledger for {day}")
        return ledger

    def recommendations(self, as_of: datetime) -> DataFrame:
        """Read the recommendations from the business date's latest refresh."""
        day = get_business_date(as_of)
        table = self.warehouse.recommendations(day)
        return self._of_the_right_kind(table, f"recommendations for {day}")

    def morning_ledgers(self, dates: DateRange) -> DataFrame:
        """Read the morning ledgers written by ``backfill_ledger``."""
        return self._every_date(self.warehouse.ledger_history, dates, "morning ledger")

    def morning_recommendations(self, dates: DateRange) -> DataFrame:
        """Read the morning recommendations written by ``backfill_markdowns``."""
        return self._every_date(
            self.warehouse.label_changes, dates, "morning recommendations"
        )

    def uploads_in_force(self, day: date) -> DataFrame:
        """Read the stored sheet lines for a date; empty if there is no upload table."""
        return self.warehouse.manual_uploads.read_parts([day])

    def feature_snapshots(
        self, dates: DateRange, ledgers: DataFrame | None = None
    ) -> DataFrame:
        """Read the output of the ``feature_snapshots`` job; ``ledgers`` is ignored."""
        return self._every_date(
            self.warehouse.feature_snapshots, dates, "feature snapshots"
        )

    def feedback(self, as_of: datetime) -> DataFrame:
        """Read the latest output of ``decision_feedback``, regardless of ``as_of``."""
        self._require(self.warehouse.feedback.exists(), "feedback")
        return self.warehouse.feedback.read()

    def sent_requests(self) -> DataFrame:
        """Read the requests that ``condition_outbox`` wrote to the outbox."""
        self._require(self.warehouse.outbox.folder.exists(), "outbox")
        return erp.sent_requests(self.warehouse.outbox.read())

    def items(self) -> DataFrame:
        """Read the table maintained by ``upsert_features``, falling back to the input table."""
        table = self.warehouse.items
        return (
            table.read() if table.exists() else FeedTableProvider(self.inputs).items()
        )

    def _of_the_right_kind(self, table: VersionedTable, description: str) -> DataFrame:
        self._require(table.exists(), description)
        stored_mode = table.notes().get("current_state")
        if stored_mode != self.current_state:
            raise IncompatibleTableError(
                f"{table.folder.path} was made with current_state={stored_mode}, "
                f"but this run needs current_state={self.current_state}"
            )
        return table.read()

    def _every_date(
        self, table: VersionedTable, dates: DateRange, description: str
    ) -> DataFrame:
        missing_dates = ", ".join(map(str, table.missing_parts(dates)))
        self._require(not missing_dates, f"{description} for {missing_dates}")
        return table.read_parts(dates)

    def _require(self, exists: bool, description: str) -> None:
        if not exists:
            raise MissingTableError(
                f"{self.warehouse.folder.path} holds no {description}"
            )


def get_table_provider(
    inputs: Inputs, tables_dir: str | None, current_state: bool = False
) -> FeedTableProvider | WarehouseTableProvider:
    """Return a provider backed by ``tables_dir`` if set, otherwise by the raw inputs."""
    if tables_dir:
        return WarehouseTableProvider(
            inputs, Warehouse(inputs.spark, tables_dir), current_state
        )
    return FeedTableProvider(inputs, current_state)
