"""Reference SQL for the ``erp`` jobs."""

from shelfprice.plans.decisions_sql import APPROVAL_STATUSES, QUEUED_APPROVALS, REQUESTS
from shelfprice.plans.markdowns_sql import (
    FLOOR_CENTS,
    DAILY_MARKDOWN_SNAPSHOTS,
    NEW_PRICE,
    with_cost,
)
from shelfprice.plans.sql_terms import utc_date

# The provisional record number is omitted because its value is implementation-defined.
UNNUMBERED_CONDITION_RECORDS = f"""
SELECT decision_id, item_id, store_id, status,
       if(status = 'zmkd_queued', 'ZMKD', NULL) AS condition_type,
       if(status = 'zmkd_queued', 'A004', NULL) AS condition_table,
       if(status = 'zmkd_queued', discount_pct, NULL) AS discount_pct,
       if(status = 'zmkd_queued', {utc_date("ts")}, NULL) AS valid_from, valid_from + 1 AS valid_to
FROM ({APPROVAL_STATUSES}) WHERE status IN ('zmkd_queued', 'already_applied')"""

OUTBOX_REQUESTS = f"""
SELECT decision_id, 'BAPI_PRICES_CONDITIONS' AS function_name, 'A004' AS condition_table,
       'ZMKD' AS cond_type, '1000' AS salesorg, '10' AS distr_chan, item_id AS material,
       store_id AS plant, '%' AS cond_unit, printf('%.2f', discount_pct * 100) AS cond_value,
       strftime(decision_date, '%Y%m%d') AS valid_from,
       strftime(decision_date + 1, '%Y%m%d') AS valid_to, 'A' AS calc_type
FROM ({QUEUED_APPROVALS})"""

PARSED_REPLIES = """
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(reply_body) THEN reply_body END AS body FROM erp_replies
), opened AS (
    SELECT *, body ->> '$.TABLES.CONDITIONRECORDS[0].COND_REC_NO' AS record_no,
           [concat(entry ->> 'ID', '/', entry ->> 'NUMBER', ': ', entry ->> 'MESSAGE')
            FOR entry IN json_extract(body, '$.TABLES.RETURN[*]')
            IF (entry ->> 'TYPE') IN ('E', 'A')] AS errors
    FROM documents
)
SELECT reply_id, decision_id, reply_ts,
       CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN len(errors) > 0 THEN 'erp_error' ELSE 'ok' END AS outcome,
       if(outcome = 'erp_error', array_to_string(errors, '; '), NULL) AS error_message,
       if(outcome = 'ok' AND record_no <> '',
          repeat('0', 10 - length(record_no)) || record_no, NULL)
           AS condition_record
FROM opened"""

_EFFECTIVE_REPLIES = f"""
SELECT *, count(*) OVER (PARTITION BY decision_id) AS reply_count FROM ({PARSED_REPLIES})
QUALIFY row_number() OVER (
    PARTITION BY decision_id
    ORDER BY outcome = 'ok' DESC, if(outcome = 'ok', 1, -1) * epoch_us(reply_ts),
             if(outcome = 'ok', 1, -1) * reply_id) = 1"""

RECONCILED_REQUESTS = f"""
SELECT decision_id, item_id, store_id,
       CASE WHEN q.status IS NULL THEN 'unmatched' WHEN outcome IS NULL THEN 'unanswered'
            WHEN outcome = 'ok' THEN 'confirmed' ELSE 'failed' END AS status,
       coalesce(reply_count, 0) AS reply_count, outcome, condition_record, error_message
FROM ({QUEUED_APPROVALS}) q FULL JOIN ({_EFFECTIVE_REPLIES}) USING (decision_id)"""


def _build_resolution_ctes(requests_sql: str) -> str:
    return f"""
WITH answered AS (
    SELECT *, coalesce(outcome, 'ok') <> 'ok' AS failed
    FROM ({requests_sql}) LEFT JOIN ({_EFFECTIVE_REPLIES}) USING (decision_id)
    WHERE action_type = 'approve'
), settled AS (
    SELECT *, CASE WHEN refusal IS NOT NULL THEN refusal
                   WHEN bool_or(NOT failed) OVER earlier THEN 'already_applied'
                   WHEN failed THEN 'bapi_error'
                   WHEN outcome = 'ok' THEN 'zmkd_queued' ELSE 'awaiting_reply' END AS status
    FROM answered
    WINDOW earlier AS (
        PARTITION BY item_id, store_id, decision_date, refusal ORDER BY ts, decision_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


RESOLVED_APPROVALS = f"""{_build_resolution_ctes(REQUESTS)}
SELECT decision_id, item_id, store_id, discount_pct, status,
       if(status = 'zmkd_queued', condition_record, NULL) AS condition_record,
       if(status = 'zmkd_queued', decision_date, NULL) AS valid_from, valid_from + 1 AS valid_to,
       if(status = 'bapi_error', coalesce(error_message, outcome), NULL) AS error_message
FROM settled"""

_VALIDATED_REQUESTS = f"""
SELECT * REPLACE (coalesce(refusal,
           CASE WHEN current_price IS NULL THEN 'not_recommended'
                WHEN {NEW_PRICE} * 100 < {FLOOR_CENTS} AND NOT manager_override
                THEN 'below_floor' END) AS refusal)
FROM ({with_cost(REQUESTS, "decision_date")})
LEFT JOIN (SELECT DISTINCT item_id, store_id, recommendation_date AS decision_date, current_price
           FROM ({DAILY_MARKDOWN_SNAPSHOTS})) USING (item_id, store_id, decision_date)"""

DISPATCHED_APPROVALS = f"""{_build_resolution_ctes(_VALIDATED_REQUESTS)}
SELECT decision_id, item_id, store_id, discount_pct, status,
       if(due, CAST(row_number() OVER turns AS INTEGER), NULL) AS attempt,
       if(due, printf('%.2f', discount_pct * 100), NULL) AS cond_value,
       if(status = 'zmkd_queued', condition_record, NULL) AS condition_record
FROM (SELECT *, status IN ('bapi_error', 'zmkd_queued', 'awaiting_reply') AS due FROM settled)
WINDOW turns AS (PARTITION BY item_id, store_id, decision_date, due ORDER BY ts, decision_id)"""
