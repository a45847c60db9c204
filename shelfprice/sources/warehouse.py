"""Catalog of warehouse tables, with their schemas and locations under the output folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from shelfprice.operators.changes import BINS_FEED, LOCATIONS_FEED, ChangeFeed
from shelfprice.operators.keys import ERP_ITEM_STORE, ITEM_STORE
from shelfprice.sources import schemas
from shelfprice.sources.folders import Folder
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.tables import DatePartitionedTable, VersionedTable

# Number of store hash buckets for upserted tables. A batch reads and compacts only the buckets
# that contain its stores. Increase it until each bucket is a few gigabytes.
STORE_BUCKETS_SETTING = "spark.shelfprice.storeBuckets"
STORE_BUCKETS = 4

_LATEST_CHANGES_SCHEMAS = {
    LOCATIONS_FEED: """
        mandt string, matnr string, werks string, lgort string, labst decimal(13,3),
        insme decimal(13,3), einme decimal(13,3), meinh string, cdc_op string, cdc_ts timestamp""",
    BINS_FEED: """
        mandt string, lgnum string, lgtyp string, lgpla string, matnr string, werks string,
        vfdat string, anzme decimal(13,3), meinh string, cdc_op string, cdc_ts timestamp""",
}
_STOCK_ON_HAND_SCHEMA = """
    item_id string, store_id string, uom string, stock decimal(23,3), location_count bigint,
    last_stock_update timestamp"""
_EARLIEST_EXPIRY_SCHEMA = """
    item_id string, store_id string, bin_count bigint, earliest_expiry date,
    last_sled_update timestamp"""
_PRICE_BOOK_SCHEMA = """
    item_id string, store_id string, latest_price decimal(15,2), latest_batch_date date,
    recent_rows bigint, price_history_mean double"""
_STOCKED_ITEM_COLUMNS = """
    item_id string, store_id string, uom string, current_price decimal(15,2),
    stock decimal(23,3)"""
_LEDGER_SCHEMA = f"""
    {_STOCKED_ITEM_COLUMNS}, shelf_life_hours bigint, inventory_age_days int, stock_pressure double,
    hour_of_day int, sales_velocity_7d double, weather_signal double, price_history_7d double,
    last_sled_update timestamp, last_stock_update timestamp, silver_ts timestamp"""
_TIER_PRICING_COLUMNS = """
    hours_to_close bigint, sales_velocity_7d double, expiry_risk decimal(3,2),
    discount_pct decimal(5,4), recommended_price decimal(15,2), confidence decimal(3,2),
    manager_required boolean, recommended boolean"""
_RECOMMENDATIONS_SCHEMA = f"{_STOCKED_ITEM_COLUMNS}, {_TIER_PRICING_COLUMNS}, gold_ts timestamp, recommendation_date date"
_MODEL_RECOMMENDATIONS_SCHEMA = f"""
    {_STOCKED_ITEM_COLUMNS}, hours_to_close bigint, expiry_risk double, raw_discount double,
    discount_pct double, recommended_price decimal(15,2), confidence decimal(3,2),
    manager_required boolean, recommended boolean, recommendation_date date"""
_EXPLAINED_PRICES_SCHEMA = f"""
    {_MODEL_RECOMMENDATIONS_SCHEMA}, sales_velocity_7d double, base_value double,
    contributions array<double>, reason_fr string, reason_nl string"""
_MODEL_LISTS_SCHEMA = """
    store_id string, list_position int, source string, item_id string, name_fr string,
    name_nl string, current_price decimal(15,2), stock decimal(23,3), hours_to_close bigint,
    sales_velocity_7d double, discount_pct decimal(5,4), recommended_price decimal(15,2),
    confidence decimal(3,2), manager_required boolean, reason_fr string, reason_nl string"""
_LABEL_CHANGES_SCHEMA = f"""
    recommendation_date date, {_STOCKED_ITEM_COLUMNS}, hours_to_close bigint, discount_pct decimal(5,4),
    recommended_price decimal(15,2), previous_price decimal(15,2), label_change string"""
_HELD_MARKDOWNS_SCHEMA = """
    item_id string, store_id string, uom string, current_price decimal(15,2),
    discount_pct decimal(5,4), recommended_price decimal(15,2), unit_cost decimal(13,4),
    floor_price decimal(15,2), max_discount_pct decimal(5,4)"""
_PRICING_POLICY_SCHEMA = """
    shelf_life string, stock_pressure string, marked_down_before boolean,
    discount_pct decimal(5,4), step_count bigint, mean_reward double, action_value double,
    chosen boolean"""
_STORE_RECORDS_SCHEMA = """
    store_id string, list_position int,
    item struct<item_id string, name_fr string, name_nl string, current_price double,
                stock double, hours_to_close double, sales_velocity_7d double>,
    rec struct<discount_pct double, recommended_price double, confidence double,
               manager_required boolean>"""

_MANUAL_UPLOADS_SCHEMA = f"""
    upload_id bigint, line_no int, store_id string, item_id string, name_fr string,
    name_nl string, current_price decimal(15,2), stock decimal(13,3), {_TIER_PRICING_COLUMNS},
    upload_ts timestamp, upload_date date"""
_REJECTED_FILES_SCHEMA = (
    "file_id bigint, store_id string, file_format string, status string"
)
_REJECTED_LINES_SCHEMA = (
    "upload_id bigint, line_no int, reason string, bad_value string"
)

_DECISION_COLUMNS = "decision_id bigint, ts timestamp, item_id string, store_id string"
_APPROVALS_SCHEMA = f"""
    {_DECISION_COLUMNS}, discount_pct decimal(5,4), manager_override boolean, status string,
    decision_date date"""
_REJECTIONS_SCHEMA = (
    f"{_DECISION_COLUMNS}, reason_code string, status string, decision_date date"
)
_REFUSED_APPROVALS_SCHEMA = """
    decision_id bigint, item_id string, store_id string, decision_date date, status string"""
_FEEDBACK_SCHEMA = f"""
    {_DECISION_COLUMNS}, status string, manager_override boolean, actual_discount_pct decimal(5,4),
    units_sold_post_markdown decimal(23,3), period_complete boolean"""
_CONDITIONS_SCHEMA = """
    decision_id bigint, item_id string, store_id string, condition_record string,
    condition_type string, condition_table string, discount_pct decimal(5,4), valid_from date,
    valid_to date, state string"""
_OUTBOX_SCHEMA = """
    decision_id bigint,
    request struct<
        FUNCTION string,
        IMPORT struct<PI_CONDITION_TABLE string>,
        TABLES struct<CONDITIONRECORDS array<struct<
            COND_TYPE string, SALESORG string, DISTR_CHAN string, MATERIAL string, PLANT string,
            COND_UNIT string, COND_VALUE string, VALID_FROM string, VALID_TO string,
            CALC_TYPE string>>>>,
    decision_date date"""
_RETRIES_SCHEMA = """
    decision_id bigint, item_id string, store_id string, reply_count bigint, outcome string,
    error_message string"""
_HELD_APPROVALS_SCHEMA = f"""
    {_DECISION_COLUMNS}, discount_pct decimal(5,4), refusal string, current_price decimal(15,2),
    floor_price decimal(15,2)"""
_WRITE_BACK_FAILURES_SCHEMA = (
    f"{_DECISION_COLUMNS}, discount_pct decimal(5,4), error_message string"
)

_FEATURE_SNAPSHOTS_SCHEMA = """
    item_id string, store_id string, snapshot_date date, stock decimal(23,3),
    inventory_age_days double, stock_pressure double, hour_of_day double,
    sales_velocity_7d double, weather_signal double, price_history_mean double"""
_UPDATE_SCORES_SCHEMA = """
    update_id bigint, item_id string, sent_ts timestamp, expiry_risk double, discount_pct double,
    recommended boolean, sent_date date"""
_TILL_LINES_SCHEMA = f"{schemas.TILL_LINES.schema}, sale_date date, bucket string"
_DAILY_SALES_SCHEMA = """
    item_id string, store_id string, sale_date date, day_units decimal(23,3),
    last_sold_ts timestamp"""
_SALES_RATES_SCHEMA = """
    item_id string, store_id string, units_today decimal(23,3), units_7d decimal(23,3),
    sales_velocity_7d double, last_sold_ts timestamp"""


class Warehouse:
    """The tables under ``output_dir``, which defaults to a new folder for this run."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder.given_or_new(spark, output_dir)
        self._buckets = int(spark.conf.get(STORE_BUCKETS_SETTING, str(STORE_BUCKETS)))

        # Ingested feeds use the input folder layout, so every job can read from bronze.
        self.bronze = Inputs(spark, (self.folder / "bronze").path)

        silver = self.folder / "silver"
        self.stock_on_hand = self._by_store(
            silver / "stock_on_hand", _STOCK_ON_HAND_SCHEMA
        )
        self.earliest_expiry = self._by_store(
            silver / "expiry", _EARLIEST_EXPIRY_SCHEMA
        )
        self.price_book = self._by_store(silver / "price_book", _PRICE_BOOK_SCHEMA)
        self.ledger = self._by_store(silver / "ledger", _LEDGER_SCHEMA)
        self.ledger_history = VersionedTable(
            silver / "ledger_history",
            f"snapshot_date date, {_LEDGER_SCHEMA}",
            part="snapshot_date",
        )

        gold = self.folder / "gold"
        self.label_changes = VersionedTable(
            gold / "history", _LABEL_CHANGES_SCHEMA, part="recommendation_date"
        )
        self.held_markdowns = VersionedTable(
            gold / "below_margin_floor", _HELD_MARKDOWNS_SCHEMA
        )
        self.pricing_policy = VersionedTable(
            gold / "pricing_policy", _PRICING_POLICY_SCHEMA
        )
        self.store_feed = VersionedTable(
            gold / "store_feed", _STORE_RECORDS_SCHEMA, file_format="json"
        )

        uploads = self.folder / "uploads"
        self.manual_uploads = VersionedTable(
            uploads / "in_force",
            _MANUAL_UPLOADS_SCHEMA,
            ["store_id", "upload_date"],
            "upload_date",
        )
        self.refused_files = VersionedTable(
            uploads / "refused_files", _REJECTED_FILES_SCHEMA, ["file_id"]
        )
        self.refused_lines = VersionedTable(
            uploads / "rejects", _REJECTED_LINES_SCHEMA, ["upload_id"]
        )

        decisions = self.folder / "decisions"
        # The batch job may revise an outcome when a request arrives late. The stream never does.
        self.adjudications = VersionedTable(
            decisions / "adjudications", _APPROVALS_SCHEMA, part="decision_date"
        )
        self.approvals = DatePartitionedTable(
            decisions / "approvals", _APPROVALS_SCHEMA, "decision_date"
        )
        self.rejections = DatePartitionedTable(
            decisions / "rejections", _REJECTIONS_SCHEMA, "decision_date"
        )
        self.refused_approvals = VersionedTable(
            decisions / "not_recommended", _REFUSED_APPROVALS_SCHEMA
        )
        self.feedback = VersionedTable(decisions / "feedback", _FEEDBACK_SCHEMA)

        erp = self.folder / "erp"
        self.conditions = VersionedTable(
            erp / "conditions",
            _CONDITIONS_SCHEMA,
            [*ITEM_STORE, "valid_from"],
            "valid_from",
        )
        self.outbox = DatePartitionedTable(
            erp / "outbox", _OUTBOX_SCHEMA, "decision_date", file_format="json"
        )
        self.held_approvals = VersionedTable(erp / "held", _HELD_APPROVALS_SCHEMA)
        self.retries = VersionedTable(erp / "retries", _RETRIES_SCHEMA)
        self.write_back_failures = VersionedTable(
            erp / "failures", _WRITE_BACK_FAILURES_SCHEMA
        )
        self.overdue_requests = VersionedTable(erp / "overdue", _DECISION_COLUMNS)
        self.reply_watch = erp / "reply_watch"

        features = self.folder / "features"
        self.items = VersionedTable(
            features / "items", schemas.INVENTORY_FEATURES.schema, ["item_id"]
        )
        self.refused_updates = VersionedTable(
            features / "refused_updates", schemas.FEATURE_UPDATES.schema, ["update_id"]
        )
        self.feature_snapshots = VersionedTable(
            features / "daily", _FEATURE_SNAPSHOTS_SCHEMA, part="snapshot_date"
        )
        self.update_scores = DatePartitionedTable(
            features / "update_scores", _UPDATE_SCORES_SCHEMA, "sent_date"
        )

        sales = self.folder / "sales"
        self.counted_lines = DatePartitionedTable(
            sales / "lines", _TILL_LINES_SCHEMA, "sale_date", then_by=["bucket"]
        )
        self.daily_sales = self._by_store(sales / "daily", _DAILY_SALES_SCHEMA)
        self.sales_rates = self._by_store(sales / "rates", _SALES_RATES_SCHEMA)

    def feed_snapshot(self, table: schemas.InputTable) -> VersionedTable:
        """Return the bronze snapshot used by the last daily refresh, partitioned by ingest date."""
        ingest_date_expr = (
            "date_from_unix_date(int(floor(unix_seconds(ingest_ts) / 86400)))"
        )
        folder = self.bronze.folder / "snapshots" / table.name
        return VersionedTable(folder, table.schema, part=ingest_date_expr)

    def newest_changes(
        self, feed: ChangeFeed, job_name: str | None = None
    ) -> VersionedTable:
        """Return the table of latest CDC records per storage location or bin, including deletes.

        Each streaming ``job_name`` gets its own copy, so jobs can consume a feed concurrently.
        """
        folder = self.stream_folder(job_name) if job_name else self.folder / "silver"
        return self._by_store(
            folder / feed.name, _LATEST_CHANGES_SCHEMAS[feed], ERP_ITEM_STORE
        )

    def recommendations(self, day: date) -> VersionedTable:
        """Return the gold recommendations table for ``day``. Overwrites affect only that date."""
        folder = self.folder / "gold" / "recommendations" / day.isoformat()
        return self._by_store(folder, _RECOMMENDATIONS_SCHEMA)

    def model_recommendations(self, day: date) -> VersionedTable:
        """Return the gold table of model-priced recommendations for ``day``."""
        folder = self.folder / "gold" / "model_recommendations" / day.isoformat()
        return VersionedTable(folder, _MODEL_RECOMMENDATIONS_SCHEMA)

    def explained_prices(self, day: date) -> VersionedTable:
        """Return prices and explanations for ``day`` from models trained on measured features."""
        folder = self.folder / "gold" / "explained_prices" / day.isoformat()
        return VersionedTable(folder, _EXPLAINED_PRICES_SCHEMA)

    def held_model_markdowns(self, day: date) -> VersionedTable:
        """Return the ``explained_prices`` below the margin floor, held for manager review."""
        folder = self.folder / "gold" / "held_model_markdowns" / day.isoformat()
        return VersionedTable(folder, _HELD_MARKDOWNS_SCHEMA)

    def model_lists(self, day: date) -> VersionedTable:
        """Return the store lists for ``day``, with model prices and explanations."""
        return VersionedTable(
            self.folder / "gold" / "model_lists" / day.isoformat(), _MODEL_LISTS_SCHEMA
        )

    def stream_folder(self, job_name: str) -> Folder:
        """Return the folder that holds a streaming job's checkpoint and state."""
        return self.folder / "streams" / job_name

    def _by_store(
        self, folder: Folder, schema: str, key: tuple[str, str] = ITEM_STORE
    ) -> VersionedTable:
        return VersionedTable(
            folder, schema, key, f"pmod(xxhash64({key[1]}), {self._buckets})"
        )
