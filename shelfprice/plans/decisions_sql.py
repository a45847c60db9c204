"""Reference SQL for the ``decisions`` jobs."""

from shelfprice.plans.markdowns_sql import DAILY_MARKDOWN_SNAPSHOTS
from shelfprice.plans.sql_terms import AS_OF, utc_date

REQUESTS = f"""
SELECT DISTINCT decision_id, ts, action_type, item_id, coalesce(store_id, 'BE01') AS store_id,
       discount_pct, coalesce(manager_override, false) AS manager_override, reason_code,
       {utc_date("ts")} AS decision_date,
       CASE WHEN coalesce(item_id, '') = '' OR discount_pct IS NULL THEN 'invalid'
            WHEN discount_pct > 0.5 AND manager_override IS NOT TRUE
            THEN 'manager_approval_required' END AS refusal
FROM decision_events"""

APPROVAL_STATUSES = f"""
SELECT decision_id, ts, item_id, store_id, discount_pct, manager_override,
       coalesce(refusal, if(row_number() OVER turns = 1, 'zmkd_queued', 'already_applied'))
           AS status
FROM ({REQUESTS}) WHERE action_type = 'approve'
WINDOW turns AS (PARTITION BY item_id, store_id, decision_date, refusal ORDER BY ts, decision_id)"""

QUEUED_APPROVALS = f"""
SELECT *, {utc_date("ts")} AS decision_date
FROM ({APPROVAL_STATUSES}) WHERE status = 'zmkd_queued'"""

APPROVALS_BY_ITEM = f"""
SELECT decision_id, item_id,
       coalesce(refusal, if(row_number() OVER turns = 1, 'zmkd_queued', 'already_applied'))
           AS status,
       if(refusal IS NULL, first_value(decision_id) OVER turns, NULL) AS applied_decision_id
FROM ({REQUESTS}) WHERE action_type = 'approve'
WINDOW turns AS (PARTITION BY item_id, refusal ORDER BY ts, decision_id)"""

REJECTIONS = f"""
SELECT decision_id, ts, item_id, store_id,
       coalesce(reason_code, 'associate_judgement') AS reason_code,
       if(coalesce(item_id, '') = '', 'invalid', 'rejected') AS status
FROM ({REQUESTS}) WHERE action_type = 'reject'"""

VALIDATED_APPROVALS = f"""
SELECT decision_id, item_id, store_id, decision_date,
       if(EXISTS (SELECT 1 FROM ({DAILY_MARKDOWN_SNAPSHOTS}) m
                  WHERE m.item_id = r.item_id AND m.store_id = r.store_id
                    AND m.recommendation_date = r.decision_date),
          'accepted', 'not_recommended') AS status
FROM ({REQUESTS}) r WHERE action_type = 'approve'"""

MANAGER_QUEUE = f"""
SELECT item_id, store_id, decision_date AS request_date, count(*) AS request_count,
       min(ts) AS first_ts, max(discount_pct) AS max_discount_pct,
       last(discount_pct ORDER BY ts, decision_id) AS latest_discount_pct
FROM ({REQUESTS}) ANTI JOIN ({QUEUED_APPROVALS}) USING (item_id, store_id, decision_date)
WHERE action_type = 'approve' AND refusal = 'manager_approval_required'
GROUP BY item_id, store_id, decision_date"""

DECISION_FEEDBACK = f"""
WITH decided AS (
    SELECT decision_id, ts, item_id, store_id, status, manager_override,
           discount_pct AS actual_discount_pct
    FROM ({QUEUED_APPROVALS})
    UNION ALL
    SELECT decision_id, ts, item_id, store_id, status, false, CAST(0 AS DECIMAL(5,4))
    FROM ({REJECTIONS}) WHERE status = 'rejected'
)
SELECT d.*, CAST(coalesce(sum(t.units), 0) AS DECIMAL(23,3)) AS units_sold_post_markdown,
       {utc_date("d.ts")} + 2 <= {utc_date(AS_OF)} AS period_complete
FROM decided d
LEFT JOIN (SELECT DISTINCT * FROM till_lines) t
  ON t.item_id = d.item_id AND t.store_id = d.store_id AND t.sold_ts >= d.ts
 AND {utc_date("t.sold_ts")} <= {utc_date("d.ts")} + 1
GROUP BY ALL"""
