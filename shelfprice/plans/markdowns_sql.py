"""SQL equivalents of the ``markdowns`` jobs."""

from shelfprice.plans.ledger_sql import (
    CURRENT_LEDGER,
    FRESHNESS_LEDGER,
    DAILY_LEDGER_SNAPSHOTS,
)
from shelfprice.plans.sql_terms import DAY_TIERS, TODAY, utc_date

NEW_PRICE = """CAST(round(CAST(current_price AS DECIMAL(30,2)) * (1 - discount_pct), 2)
    AS DECIMAL(15,2))"""

# Compute recommendations from the ``ledger`` CTE.
_PRICED = f"""
SELECT item_id, store_id, uom, current_price, stock, shelf_life_hours AS hours_to_close,
       sales_velocity_7d, expiry_risk, discount_pct, {NEW_PRICE} AS recommended_price, confidence,
       false AS manager_required, true AS recommended, silver_ts AS gold_ts,
       {utc_date("silver_ts")} AS recommendation_date
FROM ledger JOIN {DAY_TIERS} ON shelf_life_hours >= from_hours AND shelf_life_hours < below_hours
WHERE shelf_life_hours < 96"""

RECOMMENDED_PRICES = f"WITH ledger AS ({FRESHNESS_LEDGER}) {_PRICED}"

CURRENT_MARKDOWNS = f"WITH ledger AS ({CURRENT_LEDGER}) {_PRICED}"

REFRESH_COUNTS = f"""
SELECT table_name, store_id, count(*) AS row_count, count(DISTINCT item_id) AS item_count
FROM (
    SELECT 'bronze_prices' AS table_name, werks AS store_id, matnr AS item_id FROM price_conditions
    UNION ALL SELECT 'bronze_stock', werks, matnr FROM stock_changes
    UNION ALL SELECT 'bronze_expiry', werks, matnr FROM expiry_changes
    UNION ALL SELECT 'ledger', store_id, item_id FROM ({FRESHNESS_LEDGER})
    UNION ALL SELECT 'recommendations', store_id, item_id FROM ({RECOMMENDED_PRICES}))
GROUP BY ALL"""

DAILY_MARKDOWN_SNAPSHOTS = f"""
WITH ledger AS ({DAILY_LEDGER_SNAPSHOTS}), daily AS ({_PRICED})
SELECT d.recommendation_date, d.item_id, d.store_id, d.uom, d.current_price, d.stock,
       d.hours_to_close, d.discount_pct, d.recommended_price,
       p.recommended_price AS previous_price,
       CASE WHEN p.recommended_price IS NULL THEN 'new'
            WHEN p.recommended_price = d.recommended_price THEN 'same'
            ELSE 'repriced' END AS label_change
FROM daily d
LEFT JOIN daily p
  ON p.item_id = d.item_id AND p.store_id = d.store_id AND p.uom IS NOT DISTINCT FROM d.uom
 AND p.recommendation_date = d.recommendation_date - 1"""

STEEP_POLICY_MARKDOWNS = f"""
WITH tiered AS (
    SELECT item_id, store_id, uom, current_price, shelf_life_hours AS hours_to_close,
           CAST([0.65, 0.50, 0.05, 0.03, -0.05][shelf_life_hours // 24 + 1] AS DECIMAL(5,4))
               AS raw_discount,
           CAST(least(greatest(raw_discount, 0), 0.5) AS DECIMAL(5,4)) AS discount_pct
    FROM ({CURRENT_LEDGER}) WHERE shelf_life_hours < 120
)
SELECT *, {NEW_PRICE} AS recommended_price, raw_discount > 0.5 AS manager_required,
       discount_pct >= 0.05 AS recommended
FROM tiered"""

MARKDOWN_LADDER = f"""
WITH rungs AS (
    SELECT item_id, store_id, uom, current_price,
           {TODAY} + CAST(hours_to_close // 24 AS INTEGER) AS expiry_date,
           CAST(unnest(range(hours_to_close // 24 + 1)) AS INTEGER) AS days_before
    FROM ({CURRENT_MARKDOWNS})
)
SELECT item_id, store_id, uom, expiry_date - days_before AS price_date, expiry_date,
       CAST([0.40, 0.30, 0.20, 0.05][days_before + 1] AS DECIMAL(5,4)) AS discount_pct,
       {NEW_PRICE} AS recommended_price
FROM rungs"""


def with_cost(query: str, date_col: str) -> str:
    """Return SQL that adds the unit cost effective on ``date_col`` to each row of ``query``."""
    return f"""
    SELECT r.*, (SELECT unit_cost FROM unit_costs c
                 WHERE c.item_id = r.item_id AND c.store_id = r.store_id AND unit_cost > 0
                   AND valid_from <= r.{date_col}
                 ORDER BY valid_from DESC, unit_cost DESC LIMIT 1) AS unit_cost
    FROM ({query}) r"""


FLOOR_CENTS = "((CAST(unit_cost * 10000 AS BIGINT) * 105 + 9999) // 10000)"

MARGIN_FLOOR = f"""
WITH cents AS (
    SELECT *, {FLOOR_CENTS} AS floor_cents, CAST(current_price * 100 AS BIGINT) AS price_cents
    FROM ({with_cost(CURRENT_MARKDOWNS, "recommendation_date")})
)
SELECT item_id, store_id, uom, current_price, discount_pct, recommended_price, unit_cost,
       CAST(floor_cents * 0.01 AS DECIMAL(15,2)) AS floor_price,
       CAST(CASE WHEN price_cents <= floor_cents THEN 0
                 ELSE (price_cents - floor_cents) * 10000 // price_cents END * 0.0001
            AS DECIMAL(5,4)) AS max_discount_pct,
       CASE WHEN floor_cents IS NULL THEN 'no_cost'
            WHEN recommended_price * 100 < floor_cents THEN 'held_for_manager'
            ELSE 'released' END AS status
FROM cents"""

# Scale confidence by 10,000 and risk by 600 so that rounding uses integer arithmetic.
SAME_DAY_MARKDOWNS = f"""
WITH advised AS (
    SELECT item_id, least(8 - CAST(shelf_life_hours AS BIGINT), 8) AS eighths, stock, current_price,
           CAST(CASE WHEN shelf_life_hours < 4 THEN 0.4 WHEN shelf_life_hours < 6 THEN 0.3
                     ELSE 0.2 END AS DECIMAL(5,4)) AS discount_pct,
           CAST(coalesce(sales_velocity_7d, 4) AS DOUBLE) AS velocity
    FROM inventory_features WHERE shelf_life_hours < 8 AND stock > 10
), scored AS (
    SELECT item_id, discount_pct, {NEW_PRICE} AS recommended_price,
           CAST(least((6000 + 350 * eighths + 48 * least(stock, 25) + 50) // 100, 99) * 0.01
                AS DECIMAL(3,2)) AS confidence,
           CAST(least((45 * eighths + 8 * least(stock, 30) + 3) // 6, 99) * 0.01
                AS DECIMAL(3,2)) AS expiry_risk,
           false AS manager_required, velocity AS sales_velocity_7d
    FROM advised
)
SELECT items.item_id, scored.item_id IS NOT NULL AS recommended, scored.* EXCLUDE (item_id)
FROM inventory_features items LEFT JOIN scored ON scored.item_id = items.item_id"""

REVIEW_BANDS = f"""
SELECT item_id,
       CASE WHEN discount_pct >= 0.4 THEN 'high' WHEN discount_pct >= 0.3 THEN 'medium'
            ELSE 'low' END AS discount_band,
       CASE WHEN confidence >= 0.75 THEN 'high' WHEN confidence >= 0.5 THEN 'medium'
            ELSE 'low' END AS confidence_band,
       CASE WHEN expiry_risk >= 0.75 THEN 'high' WHEN expiry_risk >= 0.5 THEN 'medium'
            ELSE 'low' END AS risk_band,
       confidence < 0.5 AS needs_review
FROM ({SAME_DAY_MARKDOWNS}) WHERE recommended"""
