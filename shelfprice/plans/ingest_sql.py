"""SQL equivalents of the ``ingest`` jobs, excluding the nondeterministic load timestamps."""

PRICE_BATCH_TOTALS = """
SELECT batch_date, count(*) AS row_count,
       count(DISTINCT (knumv, kposn, stunr, zaehk)) AS condition_count,
       count(*) FILTER (kschl = 'PR00') AS base_price_rows,
       CAST(coalesce(sum(kbetr) FILTER (kschl = 'PR00'), 0) AS DECIMAL(25,2)) AS base_price_total
FROM price_conditions
GROUP BY batch_date"""

# Sort each key's CDC records from newest to oldest.
STOCK_LATEST_FIRST = """cdc_ts DESC NULLS LAST, cdc_op = 'D' DESC, labst DESC NULLS LAST,
    insme DESC NULLS LAST, einme DESC NULLS LAST, meinh DESC NULLS LAST"""
EXPIRY_LATEST_FIRST = """cdc_ts DESC NULLS LAST, cdc_op = 'D' DESC, vfdat DESC NULLS LAST,
    anzme DESC NULLS LAST, meinh DESC NULLS LAST"""

CURRENT_STOCK = f"""
SELECT mandt, matnr, werks, lgort, labst, insme, einme, meinh, cdc_ts
FROM stock_changes
WHERE cdc_op IS NOT NULL
QUALIFY cdc_op <> 'D' AND row_number() OVER (
    PARTITION BY mandt, matnr, werks, lgort ORDER BY {STOCK_LATEST_FIRST}) = 1"""

CURRENT_EXPIRY = f"""
SELECT mandt, lgnum, lgtyp, lgpla, matnr, werks, vfdat, anzme, meinh, cdc_ts
FROM expiry_changes
WHERE cdc_op IS NOT NULL
QUALIFY cdc_op <> 'D' AND row_number() OVER (
    PARTITION BY mandt, lgnum, lgtyp, lgpla, matnr, werks ORDER BY {EXPIRY_LATEST_FIRST}) = 1"""
