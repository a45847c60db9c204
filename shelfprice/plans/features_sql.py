"""Reference SQL for the ``features`` jobs."""

from shelfprice.plans.ledger_sql import FRESHNESS_LEDGER
from shelfprice.plans.markdowns_sql import SAME_DAY_MARKDOWNS

MERGED_FEATURES = """
WITH sent AS (
    SELECT * EXCLUDE (update_id, sent_ts),
           '[' || repeat(current_price || ', ', 6) || current_price || ']' AS price_history_7d,
           if(item_id IN (SELECT item_id FROM inventory_features), 'replaced', 'inserted')
               AS merge_result
    FROM feature_updates WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sent_ts DESC, update_id DESC) = 1
)
SELECT *, 'kept' AS merge_result FROM inventory_features ANTI JOIN sent USING (item_id)
UNION ALL BY NAME SELECT * FROM sent"""

FEATURE_MATRIX = """
WITH checked AS (
    SELECT *, CASE WHEN json_valid(price_history_7d) THEN price_history_7d END AS outer_text
    FROM inventory_features
), unwrapped AS (
    SELECT *, if(json_type(outer_text) = 'VARCHAR', outer_text ->> '$', outer_text) AS inner_text
    FROM checked
), parsed AS (
    SELECT *, json_extract(CASE WHEN json_valid(inner_text) THEN inner_text END, '$[*]') AS prices
    FROM unwrapped
)
SELECT item_id, CAST(inventory_age_days AS DOUBLE) AS inventory_age_days,
       CAST(stock_pressure AS DOUBLE) AS stock_pressure, CAST(hour_of_day AS DOUBLE) AS hour_of_day,
       CAST(sales_velocity_7d AS DOUBLE) AS sales_velocity_7d,
       CAST(weather_signal AS DOUBLE) AS weather_signal,
       CASE WHEN list_bool_and([json_type(p) IN ('DOUBLE', 'BIGINT', 'UBIGINT') FOR p IN prices])
            THEN list_avg([TRY_CAST(p AS DOUBLE) FOR p IN prices]) END AS price_history_mean,
       if(shelf_life_hours < 6, 1, 0) AS expiry_label,
       CASE WHEN parsed.stock_pressure IS NOT NULL AND shelf_life_hours IS NOT NULL THEN CAST(
           least(greatest(0.3 * parsed.stock_pressure + 0.2 - 0.02 * shelf_life_hours, 0), 0.5)
           AS DECIMAL(6,5)) END AS discount_label
FROM parsed"""

LABEL_PROFILE = f"""
SELECT count(*) AS item_count, count(*) FILTER (expiry_label = 1) AS positive_count,
       count(*) FILTER (expiry_label = 0) AS negative_count, count(y) AS label_count,
       avg(y) AS label_mean, stddev_samp(y) AS label_std, min(y) AS label_min,
       quantile_cont(y, 0.25) AS label_q1, quantile_cont(y, 0.5) AS label_median,
       quantile_cont(y, 0.75) AS label_q3, max(y) AS label_max
FROM (SELECT expiry_label, CAST(discount_label AS DOUBLE) AS y FROM ({FEATURE_MATRIX}))"""

_STORED_FEATURES = """
    inventory_age_days, stock_pressure, hour_of_day, sales_velocity_7d, weather_signal"""

# Here and in ROC_AUC_SCORES, an all-null row ensures one result row per unpivoted column, even
# when the input is empty.
FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT true AS trained, {_STORED_FEATURES}, price_history_mean FROM ({FEATURE_MATRIX})
    UNION ALL SELECT false, {_STORED_FEATURES}, price_history_7d FROM ({FRESHNESS_LEDGER})
    UNION ALL BY NAME SELECT NULL AS trained
)
SELECT feature, count(x) FILTER (trained) AS train_count, avg(x) FILTER (trained) AS train_mean,
       stddev_samp(x) FILTER (trained) AS train_std, count(x) FILTER (NOT trained) AS serve_count,
       avg(x) FILTER (NOT trained) AS serve_mean,
       (serve_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM both_sides UNPIVOT INCLUDE NULLS (x FOR feature IN ({_STORED_FEATURES}, price_history_mean))
GROUP BY feature"""

_RULE_SCORES = f"""
SELECT m.*, CAST(coalesce(r.expiry_risk, 0) AS DOUBLE) AS rule_risk,
       coalesce(r.discount_pct, 0) AS rule_discount
FROM ({FEATURE_MATRIX}) m JOIN ({SAME_DAY_MARKDOWNS}) r USING (item_id)"""

RULE_CLASSIFICATION_METRICS = f"""
SELECT count(*) FILTER (expiry_label = 1 AND rule_risk >= 0.5) AS tp,
       count(*) FILTER (expiry_label = 0 AND rule_risk >= 0.5) AS fp,
       count(*) FILTER (expiry_label = 1 AND rule_risk < 0.5) AS fn,
       count(*) FILTER (expiry_label = 0 AND rule_risk < 0.5) AS tn,
       (tp + tn) / greatest(count(*), 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       min(rule_risk) AS min_score, max(rule_risk) AS max_score
FROM ({_RULE_SCORES})"""

# Compute ROC AUC with the rank-sum (Mann-Whitney U) formula; tied scores get their average rank.
ROC_AUC_SCORES = f"""
WITH ranked AS (
    SELECT score_name, score, expiry_label,
           rank() OVER (PARTITION BY score_name ORDER BY score NULLS LAST)
               + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mean_rank
    FROM ({_RULE_SCORES} UNION ALL BY NAME SELECT NULL AS rule_risk)
    UNPIVOT INCLUDE NULLS (score FOR score_name IN ({_STORED_FEATURES}, rule_risk))
)
SELECT score_name, count(score) FILTER (expiry_label = 1) AS positive_count,
       count(score) FILTER (expiry_label = 0) AS negative_count,
       (sum(mean_rank) FILTER (expiry_label = 1 AND score IS NOT NULL)
            - positive_count * (positive_count + 1) / 2)
           / nullif(positive_count * negative_count, 0) AS auc
FROM ranked GROUP BY score_name"""

RULE_REGRESSION_METRICS = f"""
SELECT count(*) AS item_count, avg(abs(y - guess)) AS mae, sqrt(avg((y - guess) ** 2)) AS rmse,
       if(avg(y) = 0, 0, 1 - mae / avg(y)) AS margin_recovery, min(y) AS target_min,
       max(y) AS target_max, min(guess) AS prediction_min, max(guess) AS prediction_max
FROM (SELECT CAST(discount_label AS DOUBLE) AS y, CAST(rule_discount AS DOUBLE) AS guess
      FROM ({_RULE_SCORES}))
WHERE y IS NOT NULL"""
