"""SQL equivalents of the ``uploads`` jobs that read parsed rows rather than raw files."""

from shelfprice.plans.markdowns_sql import NEW_PRICE
from shelfprice.plans.sql_terms import DAY_TIERS, iso_date, utc_date

_NUMBER_PATTERN = r"' *-?[0-9]{1,9}(\.[0-9]+)? *'"

_VALIDATED_LINES = f"""
SELECT * EXCLUDE (store_id),
       regexp_replace(coalesce(nullif(store_id, ''), 'BE01'), '[^A-Za-z0-9]', '', 'g') AS store_id,
       {utc_date("upload_ts")} AS upload_date,
       CASE WHEN regexp_full_match(expiry_date, ' *[0-9]{{5}} *')
            THEN DATE '1899-12-30' + TRY_CAST(expiry_date AS INTEGER)
            ELSE {iso_date("trim(expiry_date, ' ')")} END AS expires,
       CASE WHEN trim(coalesce(item_id, ''), ' ') = '' THEN 'missing_item'
            WHEN NOT regexp_full_match(coalesce(current_price, ''), {_NUMBER_PATTERN}) THEN 'bad_price'
            WHEN NOT regexp_full_match(coalesce(stock, ''), {_NUMBER_PATTERN}) THEN 'bad_stock'
            WHEN expires IS NULL THEN 'bad_date'
            WHEN trim(sales_velocity_7d, ' ') <> ''
             AND NOT regexp_full_match(sales_velocity_7d, {_NUMBER_PATTERN}) THEN 'bad_velocity'
       END AS reason
FROM upload_rows"""

REJECTED_LINES = f"""
SELECT upload_id, line_no, reason,
       CASE reason WHEN 'missing_item' THEN item_id WHEN 'bad_price' THEN current_price
                   WHEN 'bad_stock' THEN stock WHEN 'bad_date' THEN expiry_date
                   ELSE sales_velocity_7d END AS bad_value
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"""

PRICED_LINES = f"""
WITH typed AS (
    SELECT upload_id, line_no, store_id, item_id,
           coalesce(nullif(name_fr, ''), item_id) AS name_fr,
           coalesce(nullif(name_nl, ''), item_id) AS name_nl,
           TRY_CAST(current_price AS DECIMAL(15,2)) AS current_price,
           TRY_CAST(stock AS DECIMAL(13,3)) AS stock,
           greatest((epoch_us(expires + TIME '23:59:59.999') - epoch_us(upload_ts) + 1800000000)
                    // 3600000000, 0) AS hours_to_close,
           coalesce(nullif(TRY_CAST(sales_velocity_7d AS DOUBLE), 0), 5) AS sales_velocity_7d,
           upload_ts, upload_date
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
)
SELECT typed.* EXCLUDE (upload_ts, upload_date), expiry_risk, discount_pct,
       {NEW_PRICE} AS recommended_price, confidence, false AS manager_required,
       true AS recommended, upload_ts, upload_date
FROM typed JOIN {DAY_TIERS} ON hours_to_close >= from_hours AND hours_to_close < below_hours"""

ACTIVE_LINES = f"""
SELECT * FROM ({PRICED_LINES})
QUALIFY rank() OVER (
    PARTITION BY store_id, upload_date ORDER BY upload_ts DESC, upload_id DESC) = 1"""

UPLOAD_COUNTS = f"""
WITH sent AS (
    SELECT store_id, upload_date, count(DISTINCT upload_id) AS upload_count,
           count(*) AS lines_sent, count(reason) AS lines_refused, max(upload_ts) AS last_upload_ts
    FROM ({_VALIDATED_LINES}) GROUP BY ALL
), kept AS (SELECT store_id, upload_date, count(*) AS n FROM ({ACTIVE_LINES}) GROUP BY ALL)
SELECT store_id, upload_date, upload_count, lines_sent, lines_refused,
       coalesce(n, 0) AS lines_in_force, last_upload_ts
FROM sent LEFT JOIN kept USING (store_id, upload_date)"""
