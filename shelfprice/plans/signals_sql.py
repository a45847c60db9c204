"""SQL equivalents of the ``signals`` jobs."""

from shelfprice.plans.decisions_sql import REQUESTS
from shelfprice.plans.ingest_sql import CURRENT_EXPIRY, CURRENT_STOCK
from shelfprice.plans.ledger_sql import DAILY_LEDGER_SNAPSHOTS
from shelfprice.plans.sql_terms import TODAY, compact_date, utc_date

DAILY_SALES = f"""
SELECT item_id, store_id, {utc_date("sold_ts")} AS sale_date,
       CAST(sum(units) AS DECIMAL(23,3)) AS day_units, max(sold_ts) AS last_sold_ts
FROM (SELECT DISTINCT * FROM till_lines)
WHERE item_id IS NOT NULL AND units IS NOT NULL
GROUP BY ALL"""

SALES_VELOCITY = f"""
WITH sales AS ({DAILY_SALES})
SELECT d.item_id, d.store_id, d.sale_date, d.day_units,
       CAST(sum(w.day_units) AS DECIMAL(23,3)) AS units_7d,
       CAST(sum(w.day_units) AS DOUBLE) / 7 AS sales_velocity_7d
FROM sales d
JOIN sales w ON w.item_id = d.item_id AND w.store_id = d.store_id
 AND w.sale_date BETWEEN d.sale_date - 6 AND d.sale_date
GROUP BY ALL"""

# Scale the deviation by 100 times the day count so that rounding uses integer arithmetic.
WEATHER_SIGNAL = """
WITH days AS (
    SELECT store_id, reading_date, last(temperature ORDER BY reported_ts, temperature) AS degrees
    FROM store_weather WHERE temperature IS NOT NULL GROUP BY ALL
), summed AS (
    SELECT d.store_id, d.reading_date, d.degrees, count(*) AS n,
           CAST(sum(d.degrees - m.degrees) * 100 AS BIGINT) AS excess
    FROM days d
    JOIN days m ON m.store_id = d.store_id
     AND m.reading_date BETWEEN d.reading_date - 29 AND d.reading_date
    GROUP BY ALL
)
SELECT store_id, reading_date, degrees AS temperature, CAST(n AS INTEGER) AS day_count,
       CAST(sign(excess) * ((2 * abs(excess) + n) // (2 * n)) * 0.01 AS DECIMAL(6,2))
           AS weather_signal
FROM summed"""

INVENTORY_AGE = f"""
SELECT matnr AS item_id, werks AS store_id, max(receipt_date) AS last_receipt_date,
       CAST({TODAY} - max(receipt_date) AS INTEGER) AS inventory_age_days
FROM (SELECT DISTINCT matnr, werks FROM ({CURRENT_STOCK}))
LEFT JOIN goods_receipts r ON r.item_id = matnr AND r.store_id = werks AND receipt_date <= {TODAY}
GROUP BY matnr, werks"""

STOCK_PRESSURE = f"""
WITH stocked AS (
    SELECT matnr AS item_id, werks AS store_id, meinh AS uom,
           CAST(coalesce(sum(labst), 0) AS DECIMAL(23,3)) AS stock
    FROM ({CURRENT_STOCK}) GROUP BY ALL
), sold AS (
    SELECT item_id, store_id, CAST(sum(day_units) AS DOUBLE) / 7 AS rate
    FROM ({DAILY_SALES}) WHERE sale_date BETWEEN {TODAY} - 6 AND {TODAY} GROUP BY ALL
)
SELECT item_id, store_id, uom, stock, coalesce(rate, 0) AS sales_velocity_7d,
       if(rate > 0, stock / rate, NULL) AS pressure_by_sales,
       if(max(stock) OVER shelf > 0, CAST(stock AS DOUBLE) / max(stock) OVER shelf, NULL)
           AS pressure_by_max
FROM stocked LEFT JOIN sold USING (item_id, store_id)
WINDOW shelf AS (PARTITION BY store_id, uom)"""

FEATURE_SNAPSHOTS = f"""
WITH sales AS ({DAILY_SALES}), weather AS ({WEATHER_SIGNAL}), ledger_days AS (
    SELECT item_id, store_id, snapshot_date, max(stock) AS stock,
           any_value(price_history_7d) AS price_history_mean
    FROM ({DAILY_LEDGER_SNAPSHOTS}) GROUP BY ALL
), measured AS (
    SELECT *,
           (SELECT CAST(coalesce(sum(day_units), 0) AS DOUBLE) / 7 FROM sales s
            WHERE s.item_id = l.item_id AND s.store_id = l.store_id
              AND sale_date BETWEEN snapshot_date - 7 AND snapshot_date - 1) AS rate,
           (SELECT max(receipt_date) FROM goods_receipts r
            WHERE r.item_id = l.item_id AND r.store_id = l.store_id
              AND receipt_date <= snapshot_date) AS received,
           (SELECT w.weather_signal FROM weather w
            WHERE w.store_id = l.store_id AND reading_date = snapshot_date - 1) AS warmth
    FROM ledger_days l
)
SELECT item_id, store_id, snapshot_date, stock,
       CAST(snapshot_date - received AS DOUBLE) AS inventory_age_days,
       if(rate > 0, stock / rate, NULL) AS stock_pressure, CAST(5 AS DOUBLE) AS hour_of_day,
       rate AS sales_velocity_7d, CAST(warmth AS DOUBLE) AS weather_signal, price_history_mean
FROM measured"""

DECISION_FEATURES = f"""
SELECT decision_id, r.item_id, r.store_id, decision_date, s.* EXCLUDE (item_id, store_id, stock)
FROM ({REQUESTS}) r
LEFT JOIN ({FEATURE_SNAPSHOTS}) s
  ON s.item_id = r.item_id AND s.store_id = r.store_id AND snapshot_date <= decision_date
WHERE action_type IN ('approve', 'reject')
QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY snapshot_date DESC) = 1"""

# Allocate demand to lots in expiry order (FEFO), using integer units of 1/7000.
EXPECTED_WASTE = f"""
WITH RECURSIVE dated AS (
    SELECT matnr AS item_id, werks AS store_id, {compact_date("vfdat")} AS expiry_date,
           CAST(sum(anzme) AS DECIMAL(23,3)) AS quantity
    FROM ({CURRENT_EXPIRY}) WHERE anzme > 0 AND expiry_date >= {TODAY} GROUP BY ALL
), rates AS (
    SELECT item_id, store_id, CAST(sum(day_units) * 1000 AS HUGEINT) AS rate
    FROM ({DAILY_SALES}) WHERE sale_date BETWEEN {TODAY} - 7 AND {TODAY} - 1 GROUP BY ALL
), lots AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY item_id, store_id ORDER BY expiry_date) AS turn,
           CAST(quantity * 7000 AS HUGEINT) AS supply,
           greatest(coalesce(rate, 0), 0) * (expiry_date - {TODAY} + 1) AS demand
    FROM dated LEFT JOIN rates USING (item_id, store_id)
), selling AS (
    SELECT item_id, store_id, turn, least(supply, demand) AS sold, least(supply, demand) AS total
    FROM lots WHERE turn = 1
    UNION ALL
    SELECT l.item_id, l.store_id, l.turn, least(supply, demand - total),
           total + least(supply, demand - total)
    FROM selling s
    JOIN lots l ON l.item_id = s.item_id AND l.store_id = s.store_id AND l.turn = s.turn + 1
)
SELECT item_id, store_id, expiry_date, quantity,
       CAST(CAST((sold + 3) // 7 AS BIGINT) * 0.001 AS DECIMAL(23,3)) AS expected_sold,
       CAST(quantity - expected_sold AS DECIMAL(23,3)) AS expected_waste
FROM lots JOIN selling USING (item_id, store_id, turn)"""
