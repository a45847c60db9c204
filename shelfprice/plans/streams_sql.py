"""SQL for the final output tables of the ``streams`` jobs that have no batch equivalent."""

from shelfprice.plans.decisions_sql import QUEUED_APPROVALS
from shelfprice.plans.ingest_sql import CURRENT_STOCK
from shelfprice.plans.reports_sql import DATED_BINS
from shelfprice.plans.signals_sql import DAILY_SALES
from shelfprice.plans.sql_terms import TODAY, hours_left

STOCK_ON_HAND = f"""
SELECT matnr AS item_id, werks AS store_id, meinh AS uom,
       CAST(sum(labst) AS DECIMAL(23,3)) AS stock, count(*) AS location_count,
       max(cdc_ts) AS last_stock_update
FROM ({CURRENT_STOCK}) GROUP BY ALL"""

EARLIEST_EXPIRY = f"""
SELECT matnr AS item_id, werks AS store_id, count(*) AS bin_count,
       min(expiry_date) AS earliest_expiry, {hours_left("min(expiry_date)")} AS shelf_life_hours,
       max(cdc_ts) AS last_sled_update
FROM ({DATED_BINS}) GROUP BY matnr, werks"""

REPLY_STATUS = f"""
SELECT q.decision_id, item_id, store_id, ts, count(DISTINCT reply_id) AS timely_replies,
       min(reply_ts) AS first_reply_ts, if(count(reply_id) > 0, 'answered', 'overdue') AS status
FROM ({QUEUED_APPROVALS}) q
LEFT JOIN erp_replies r
  ON r.decision_id = q.decision_id AND epoch_us(reply_ts) - epoch_us(ts) BETWEEN 0 AND 30000000
GROUP BY q.decision_id, item_id, store_id, ts"""

SALES_RATES = f"""
SELECT item_id, store_id,
       CAST(sum(if(sale_date = {TODAY}, day_units, 0)) AS DECIMAL(23,3)) AS units_today,
       CAST(sum(if(sale_date BETWEEN {TODAY} - 6 AND {TODAY}, day_units, 0)) AS DECIMAL(23,3))
           AS units_7d,
       CAST(units_7d AS DOUBLE) / 7 AS sales_velocity_7d, max(last_sold_ts) AS last_sold_ts
FROM ({DAILY_SALES}) GROUP BY item_id, store_id"""
