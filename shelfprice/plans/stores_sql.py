"""SQL equivalents of the ``stores`` jobs."""

from shelfprice.plans.decisions_sql import APPROVAL_STATUSES, REQUESTS
from shelfprice.plans.markdowns_sql import RECOMMENDED_PRICES
from shelfprice.plans.sql_terms import TODAY
from shelfprice.plans.uploads_sql import ACTIVE_LINES

STORE_LISTS = f"""
WITH own AS (SELECT *, 'upload' AS source FROM ({ACTIVE_LINES}) WHERE upload_date = {TODAY}),
gold AS (
    SELECT g.*, 'gold' AS source, coalesce(c.name_fr, g.item_id) AS name_fr,
           coalesce(c.name_nl, g.item_id) AS name_nl
    FROM ({RECOMMENDED_PRICES}) g LEFT JOIN inventory_features c ON c.item_id = g.item_id
    WHERE g.store_id NOT IN (SELECT store_id FROM own)
)
SELECT store_id,
       CAST(row_number() OVER (
           PARTITION BY store_id ORDER BY discount_pct DESC, item_id, line_no, uom NULLS FIRST)
           AS INTEGER) AS list_position,
       source, item_id, name_fr, name_nl, current_price, stock, hours_to_close, sales_velocity_7d,
       discount_pct, recommended_price, confidence, manager_required
FROM (SELECT * FROM own UNION ALL BY NAME SELECT * FROM gold)"""

STORE_LIST_RECORDS = f"""
SELECT store_id, list_position,
       struct_pack(item_id, name_fr, name_nl, current_price := CAST(current_price AS DOUBLE),
                   stock := CAST(stock AS DOUBLE), hours_to_close := CAST(hours_to_close AS DOUBLE),
                   sales_velocity_7d := sales_velocity_7d) AS item,
       struct_pack(discount_pct := CAST(discount_pct AS DOUBLE),
                   recommended_price := CAST(recommended_price AS DOUBLE),
                   confidence := CAST(confidence AS DOUBLE),
                   manager_required := manager_required) AS rec
FROM ({STORE_LISTS})"""

SHELF_LABELS = f"""
WITH parts AS (
    SELECT *, unnest(['fr', 'nl']) AS lang, chr(160) AS gap,
           rtrim(rtrim(CAST(stock AS VARCHAR), '0'), '.') AS quantity,
           CAST(floor(sales_velocity_7d + 0.5) AS BIGINT) AS expected
    FROM ({STORE_LISTS})
), worded AS (
    SELECT *, quantity || if(lang = 'fr', ' unités', ' stuks') AS stock_label,
           if(lang = 'fr', 'Expire dans ' || hours_to_close || 'h',
              'Vervalt in ' || hours_to_close || 'u') AS expiry_label
    FROM parts
)
SELECT store_id, list_position, lang, item_id,
       stock_label || if(lang = 'fr', '. Vente prévue', '. Verwachte verkoop') || gap || ': '
           || expected || '. ' || expiry_label || '.' AS reason,
       chr(8722) || CAST(discount_pct * 100 AS INTEGER) || gap || '%' AS discount_label,
       CAST(confidence * 100 AS INTEGER) || gap
           || if(lang = 'fr', '% confiance', '% betrouwbaarheid') AS confidence_label,
       expiry_label, stock_label, '€' || current_price AS old_price_label,
       '€' || recommended_price AS new_price_label
FROM worded"""

DISPLAY_NAMES = r"""
WITH names AS (
    SELECT item_id, 'fr' AS lang, coalesce(name_fr, item_id) AS name FROM inventory_features
    UNION ALL SELECT item_id, 'nl', coalesce(name_nl, item_id) FROM inventory_features
)
SELECT item_id, lang,
       if(length(name) <= 42, name,
          regexp_replace(substring(name, 1, 42), '[\t-\r\x85\pZ]+[^\t-\r\x85\pZ]*$', '') || '…')
           AS display_name,
       length(name) > 42 AS shortened
FROM names"""

PENDING_QUEUE = f"""
WITH todays AS (
    SELECT *, row_number() OVER (ORDER BY ts, decision_id) AS turn
    FROM ({REQUESTS}) WHERE decision_date = {TODAY}
), applied AS (
    SELECT * FROM todays WHERE decision_id IN (
        SELECT decision_id FROM ({APPROVAL_STATUSES}) WHERE status = 'zmkd_queued')
), rejected AS (SELECT * FROM todays WHERE action_type = 'reject'),
undone AS (
    SELECT u.* FROM todays u JOIN applied a USING (item_id, store_id)
    WHERE u.action_type = 'undo' AND u.turn > a.turn
      AND epoch_us(u.ts) - epoch_us(a.ts) <= 30000000
      AND NOT EXISTS (
          SELECT 1 FROM rejected r
          WHERE r.item_id = u.item_id AND r.store_id = u.store_id
            AND r.turn BETWEEN a.turn AND u.turn)
), last_word AS (
    SELECT item_id, store_id, arg_max(action_type, turn) AS action_type
    FROM (FROM applied UNION ALL FROM rejected UNION ALL FROM undone) GROUP BY ALL
)
SELECT store_id, list_position, item_id, discount_pct, recommended_price,
       action_type IS NOT NULL AS restored
FROM ({STORE_LISTS}) LEFT JOIN last_word USING (item_id, store_id)
WHERE action_type IS NULL OR action_type = 'undo'"""

URGENCY_RANKING = f"""
SELECT store_id,
       CAST(row_number() OVER (
           PARTITION BY store_id ORDER BY hours_to_close, item_id, uom NULLS FIRST)
           AS INTEGER) AS urgency_position,
       item_id, uom, hours_to_close, stock, discount_pct, recommended_price
FROM ({RECOMMENDED_PRICES})"""
