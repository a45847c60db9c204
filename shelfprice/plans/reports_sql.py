"""SQL equivalents of the ``reports`` jobs that produce exact results."""

from shelfprice.plans.decisions_sql import QUEUED_APPROVALS, REQUESTS
from shelfprice.plans.erp_sql import RESOLVED_APPROVALS
from shelfprice.plans.ingest_sql import CURRENT_EXPIRY, CURRENT_STOCK
from shelfprice.plans.ledger_sql import CURRENT_LEDGER
from shelfprice.plans.markdowns_sql import (
    CURRENT_MARKDOWNS,
    DAILY_MARKDOWN_SNAPSHOTS,
    NEW_PRICE,
    RECOMMENDED_PRICES,
)
from shelfprice.plans.sql_terms import (
    TODAY,
    compact_date,
    hours_left,
    iso_date,
    utc_date,
)
from shelfprice.plans.uploads_sql import ACTIVE_LINES

FEED_QUALITY = f"""
WITH all_rows AS (
    SELECT 'prices' AS feed, ingest_ts, kbetr AS amount, {compact_date("datab")} IS NULL AS no_date,
           matnr IS NULL OR werks IS NULL OR kschl IS NULL AS incomplete,
           json_array(*COLUMNS(* EXCLUDE (ingest_ts))) AS content
    FROM price_conditions
    UNION ALL
    SELECT 'stock', ingest_ts, labst, false, cdc_op IS NULL OR cdc_ts IS NULL,
           json_array(*COLUMNS(* EXCLUDE (ingest_ts)))
    FROM stock_changes
    UNION ALL
    SELECT 'expiry', ingest_ts, anzme, {compact_date("vfdat")} IS NULL,
           cdc_op IS NULL OR cdc_ts IS NULL, json_array(*COLUMNS(* EXCLUDE (ingest_ts)))
    FROM expiry_changes
)
SELECT feed, {utc_date("ingest_ts")} AS ingest_date, count(*) AS row_count,
       count(*) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (amount IS NULL) AS null_amounts,
       count(*) FILTER (amount < 0) AS negative_amounts, count(*) FILTER (no_date) AS bad_dates
FROM all_rows GROUP BY ALL"""

DATED_BINS = (
    f"""SELECT *, {compact_date("vfdat")} AS expiry_date FROM ({CURRENT_EXPIRY})"""
)

LEDGER_EXCLUSIONS = f"""
WITH mentioned AS (
    SELECT matnr, werks FROM stock_changes UNION SELECT matnr, werks FROM expiry_changes
),
booked AS (SELECT DISTINCT matnr, werks, true AS has_stock FROM ({CURRENT_STOCK})),
binned AS (
    SELECT matnr, werks, true AS has_bins, min(expiry_date) AS earliest_expiry
    FROM ({DATED_BINS}) GROUP BY matnr, werks
)
SELECT matnr AS item_id, werks AS store_id,
       CASE WHEN has_stock IS NULL THEN 'no_stock_record' WHEN has_bins IS NULL THEN 'no_bin_record'
            WHEN earliest_expiry IS NULL THEN 'no_valid_date'
            WHEN {hours_left("earliest_expiry")} < 1 THEN 'expired'
            ELSE 'out_of_stock' END AS reason,
       earliest_expiry
FROM mentioned LEFT JOIN booked USING (matnr, werks) LEFT JOIN binned USING (matnr, werks)
ANTI JOIN ({CURRENT_LEDGER}) l ON l.item_id = matnr AND l.store_id = werks"""

EXPIRED_BINS = f"""
SELECT mandt, lgnum, lgtyp, lgpla, matnr, werks, anzme, expiry_date,
       CAST({TODAY} - expiry_date AS INTEGER) AS days_overdue,
       CAST(sum(if(expiry_date >= {TODAY} AND anzme > 0, anzme, 0))
            OVER (PARTITION BY matnr, werks) AS DECIMAL(23,3)) AS blocked_quantity
FROM ({DATED_BINS})
QUALIFY expiry_date < {TODAY}"""

STOCK_BIN_RECONCILIATION = f"""
WITH booked AS (
    SELECT matnr, werks, meinh, CAST(sum(coalesce(labst, 0)) AS DECIMAL(23,3)) AS stock
    FROM ({CURRENT_STOCK}) GROUP BY ALL
), binned AS (
    SELECT matnr, werks, meinh, CAST(sum(coalesce(anzme, 0)) AS DECIMAL(23,3)) AS bin_quantity
    FROM ({CURRENT_EXPIRY}) GROUP BY ALL
)
SELECT coalesce(s.matnr, b.matnr) AS item_id, coalesce(s.werks, b.werks) AS store_id,
       coalesce(s.meinh, b.meinh) AS uom, stock, bin_quantity,
       coalesce(stock, 0) - coalesce(bin_quantity, 0) AS difference,
       CASE WHEN bin_quantity IS NULL THEN 'no_bins' WHEN stock IS NULL THEN 'no_stock'
            WHEN stock = bin_quantity THEN 'match' ELSE 'mismatch' END AS status
FROM booked s
FULL JOIN binned b
  ON b.matnr = s.matnr AND b.werks = s.werks AND b.meinh IS NOT DISTINCT FROM s.meinh"""

MARKDOWN_EXPOSURE = f"""
SELECT store_id, discount_pct, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
       round(sum(stock * current_price), 2) AS stock_value,
       round(sum(stock * (current_price - recommended_price)), 2) AS markdown_value
FROM ({CURRENT_MARKDOWNS})
GROUP BY CUBE (store_id, discount_pct)
HAVING count(*) > 0"""

MARKDOWN_UPTAKE = f"""
WITH advice AS (
    SELECT DISTINCT item_id, store_id, recommendation_date AS decision_date, discount_pct AS advised
    FROM ({DAILY_MARKDOWN_SNAPSHOTS})
), turned_down AS (
    SELECT DISTINCT item_id, store_id, decision_date, true AS was_rejected
    FROM ({REQUESTS}) WHERE action_type = 'reject'
), classed AS (
    SELECT store_id, decision_date,
           CASE WHEN discount_pct = advised THEN 'as advised'
                WHEN discount_pct IS NOT NULL THEN 'modified'
                WHEN was_rejected THEN 'rejected' ELSE 'ignored' END AS fate
    FROM advice
    LEFT JOIN ({QUEUED_APPROVALS}) USING (item_id, store_id, decision_date)
    LEFT JOIN turned_down USING (item_id, store_id, decision_date)
)
SELECT store_id, decision_date AS recommendation_date, count(*) AS recommended_items,
       count(*) FILTER (fate = 'as advised') AS applied_as_advised,
       count(*) FILTER (fate = 'modified') AS applied_modified,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'ignored') AS ignored,
       (applied_as_advised + applied_modified) / count(*) AS uptake_rate
FROM classed GROUP BY store_id, decision_date"""

UPLOAD_COMPARISON = f"""
WITH own AS (
    SELECT DISTINCT ON (store_id, item_id) store_id, item_id, discount_pct AS upload_discount,
           recommended_price AS upload_price
    FROM ({ACTIVE_LINES}) WHERE upload_date = {TODAY}
    ORDER BY discount_pct DESC, recommended_price
), gold AS (
    SELECT DISTINCT ON (store_id, item_id) store_id, item_id, discount_pct AS gold_discount,
           recommended_price AS gold_price
    FROM ({RECOMMENDED_PRICES}) WHERE store_id IN (SELECT store_id FROM own)
    ORDER BY discount_pct DESC, recommended_price
)
SELECT store_id, item_id, upload_discount, upload_price, gold_discount, gold_price,
       CASE WHEN gold_price IS NULL THEN 'upload_only' WHEN upload_price IS NULL THEN 'gold_only'
            WHEN upload_discount <> gold_discount THEN 'discount_differs'
            WHEN upload_price <> gold_price THEN 'price_differs' ELSE 'same' END AS status
FROM own FULL JOIN gold USING (store_id, item_id)"""

PRICE_VARIANCE = f"""
WITH lines AS (
    SELECT DISTINCT *, {utc_date("sold_ts")} AS sale_date
    FROM till_lines WHERE item_id IS NOT NULL AND units IS NOT NULL
), confirmed AS (
    FROM ({RESOLVED_APPROVALS})
    JOIN (SELECT DISTINCT decision_id, ts FROM decision_events) USING (decision_id)
    WHERE status = 'zmkd_queued'
), valued AS (
    SELECT store_id, sale_date, CAST(units AS DECIMAL(20,3)) AS units,
           (SELECT kbetr FROM price_conditions
            WHERE matnr = l.item_id AND werks = l.store_id AND kschl = 'PR00'
              AND {iso_date("batch_date")} <= l.sale_date
            ORDER BY batch_date DESC, knumv DESC, kposn DESC, stunr DESC, zaehk DESC,
                     kbetr DESC NULLS LAST LIMIT 1) AS current_price,
           (SELECT discount_pct FROM confirmed c
            WHERE c.item_id = l.item_id AND c.store_id = l.store_id
              AND c.ts <= l.sold_ts AND c.valid_to >= l.sale_date
            ORDER BY ts DESC, decision_id DESC LIMIT 1) AS discount_pct
    FROM lines l
)
SELECT store_id, sale_date, count(*) AS line_count, count(discount_pct) AS marked_lines,
       count(*) - count(current_price) AS unpriced_lines,
       CAST(round(coalesce(sum(units * current_price), 0), 2) AS DECIMAL(38,2)) AS base_value,
       CAST(round(coalesce(sum(units * (current_price - {NEW_PRICE})), 0), 2) AS DECIMAL(38,2))
           AS price_variance
FROM valued GROUP BY store_id, sale_date"""
