"""SQL equivalents of the ``ledger`` jobs."""

from shelfprice.plans.ingest_sql import (
    CURRENT_EXPIRY,
    CURRENT_STOCK,
    EXPIRY_LATEST_FIRST,
    STOCK_LATEST_FIRST,
)
from shelfprice.plans.sql_terms import (
    AS_OF,
    TODAY,
    compact_date,
    hours_left,
    iso_date,
    utc_date,
)

_PRICE_LINES = f"""
SELECT *, {iso_date("batch_date")} AS night
FROM price_conditions
WHERE kschl = 'PR00' AND matnr IS NOT NULL AND werks IS NOT NULL"""

_PRICE_LATEST_FIRST = """
    night DESC, knumv DESC, kposn DESC, stunr DESC, zaehk DESC, kbetr DESC NULLS LAST"""

BASE_PRICES = f"""
SELECT matnr AS item_id, werks AS store_id,
       first(kbetr ORDER BY {_PRICE_LATEST_FIRST}) AS latest_price,
       max(night) AS latest_batch_date,
       count(kbetr) FILTER (night >= {TODAY} - 7) AS recent_rows,
       avg(kbetr) FILTER (night >= {TODAY} - 7) AS price_history_mean
FROM ({_PRICE_LINES})
WHERE night <= {TODAY}
GROUP BY ALL"""

PRICE_HISTORY_ARRAYS = f"""
WITH line_days AS (
    SELECT *, unnest(range(7)) AS days_ago FROM ({_PRICE_LINES}) WHERE kbetr IS NOT NULL
), in_force AS (
    SELECT matnr, werks, days_ago, first(kbetr ORDER BY {_PRICE_LATEST_FIRST}) AS price
    FROM line_days
    WHERE {TODAY} - night >= days_ago
    GROUP BY ALL
)
SELECT matnr AS item_id, werks AS store_id, list(price ORDER BY days_ago DESC) AS price_history_7d,
       avg(price) AS price_history_mean
FROM in_force
GROUP BY ALL"""

# Build the ledger from the ``levels``, ``bins`` and ``lines`` CTEs. Each needs an ``as_of`` column.
_LEDGER = f"""
stocked AS (
    SELECT as_of, matnr, werks, meinh, sum(labst) AS stock, max(cdc_ts) AS last_stock_update
    FROM levels GROUP BY ALL
), dated AS (
    SELECT as_of, matnr, werks, min({compact_date("vfdat")}) AS earliest,
           max(cdc_ts) AS last_sled_update
    FROM bins GROUP BY ALL
), priced AS (
    SELECT as_of, matnr, werks, first(kbetr ORDER BY {_PRICE_LATEST_FIRST}) AS price,
           avg(kbetr) FILTER (night >= {utc_date("as_of")} - 7) AS mean_price
    FROM lines WHERE night <= {utc_date("as_of")} GROUP BY as_of, matnr, werks
)
SELECT matnr AS item_id, werks AS store_id, meinh AS uom,
       CAST(coalesce(price, 3.49) AS DECIMAL(15,2)) AS current_price,
       CAST(stock AS DECIMAL(23,3)) AS stock,
       {hours_left("earliest", "as_of")} AS shelf_life_hours,
       CAST(shelf_life_hours // 24 AS INTEGER) AS inventory_age_days,
       coalesce(CAST(stock AS DOUBLE) / nullif(mean_price, 0), 1) AS stock_pressure,
       CAST(hour(make_timestamp(epoch_us(as_of))) AS INTEGER) AS hour_of_day,
       CAST(5 AS DOUBLE) AS sales_velocity_7d, CAST(0.5 AS DOUBLE) AS weather_signal,
       coalesce(mean_price, 3.49) AS price_history_7d,
       last_sled_update, last_stock_update, as_of AS silver_ts
FROM stocked
JOIN dated USING (as_of, matnr, werks)
LEFT JOIN priced USING (as_of, matnr, werks)
WHERE stock > 0 AND shelf_life_hours > 0"""

FRESHNESS_LEDGER = f"""
WITH levels AS (SELECT *, {AS_OF} AS as_of FROM stock_changes WHERE cdc_op <> 'D'),
bins AS (SELECT *, {AS_OF} AS as_of FROM expiry_changes WHERE cdc_op <> 'D'),
lines AS (SELECT *, {AS_OF} AS as_of FROM ({_PRICE_LINES})),
{_LEDGER}"""

CURRENT_LEDGER = f"""
WITH levels AS (SELECT *, {AS_OF} AS as_of FROM ({CURRENT_STOCK})),
bins AS (SELECT *, {AS_OF} AS as_of FROM ({CURRENT_EXPIRY})),
lines AS (SELECT *, {AS_OF} AS as_of FROM ({_PRICE_LINES})),
{_LEDGER}"""

DAILY_LEDGER_SNAPSHOTS = f"""
SELECT {utc_date("silver_ts")} AS snapshot_date, * FROM (
    WITH mornings AS (
        SELECT to_timestamp(epoch({TODAY} + TIME '05:45') - 86400 * days_ago) AS as_of
        FROM range(7) AS week(days_ago)
    ), levels AS (
        SELECT * FROM stock_changes JOIN mornings ON ingest_ts <= as_of
        WHERE cdc_op IS NOT NULL
        QUALIFY cdc_op <> 'D' AND row_number() OVER (
            PARTITION BY as_of, mandt, matnr, werks, lgort ORDER BY {STOCK_LATEST_FIRST}) = 1
    ), bins AS (
        SELECT * FROM expiry_changes JOIN mornings ON ingest_ts <= as_of
        WHERE cdc_op IS NOT NULL
        QUALIFY cdc_op <> 'D' AND row_number() OVER (
            PARTITION BY as_of, mandt, lgnum, lgtyp, lgpla, matnr, werks
            ORDER BY {EXPIRY_LATEST_FIRST}) = 1
    ), lines AS (SELECT * FROM ({_PRICE_LINES}) JOIN mornings ON ingest_ts <= as_of),
    {_LEDGER})"""
