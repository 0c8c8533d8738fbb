"""DuckDB reference SQL for the store queries."""

from tapwarden.queries.inputs_sql import percent_sql

ALERTS_BY_LABEL_SQL = """
SELECT predicted_label, count(*) AS alerts,
       (row_number() OVER (ORDER BY count(*) DESC, predicted_label))::INT AS alert_rank
FROM stored_alerts GROUP BY predicted_label
"""

BATCH_SUMMARY_SQL = """
SELECT batch_id, detection_time, count(*) AS flows, count(*) FILTER (is_attack) AS attacks,
       count(*) FILTER (NOT is_attack) AS benign,
       count(*) FILTER (is_high_priority) AS high_priority
FROM stored_predictions GROUP BY ALL
"""

BATCH_ACCURACY_SQL = f"""
SELECT batch_id, detection_time, count(label_idx) AS labelled,
       count(label_idx) FILTER (correct) AS correct_flows,
       {percent_sql("correct_flows", "labelled")} AS accuracy_pct
FROM stored_predictions GROUP BY batch_id, detection_time
"""

BATCH_ATTACKS_SQL = """
SELECT batch_id, detection_time, predicted_label, count(*) AS attacks,
       (row_number() OVER most_first)::INT AS attack_rank
FROM stored_predictions WHERE is_attack GROUP BY batch_id, detection_time, predicted_label
WINDOW most_first AS (PARTITION BY batch_id, detection_time ORDER BY count(*) DESC, predicted_label)
"""

RECONCILIATION_SQL = """
WITH documents AS (
    SELECT batch_id, is_attack AS expected, false AS stored FROM stored_predictions
    UNION ALL SELECT batch_id, false, true FROM stored_alerts
)
SELECT batch_id, count(*) FILTER (expected) AS attack_predictions,
       count(*) FILTER (stored) AS alerts, alerts - attack_predictions AS difference,
       CASE sign(difference) WHEN 0 THEN 'match' WHEN 1 THEN 'alerts_surplus'
            ELSE 'alerts_missing' END AS status
FROM documents GROUP BY batch_id
"""

STORE_TOTALS_SQL = f"""
WITH totals AS (
    SELECT count(*) AS predictions, count(*) FILTER (correct) AS correct_predictions,
           (SELECT count(*) FROM stored_alerts) AS alerts,
           {percent_sql("correct_predictions", "predictions")} AS stream_accuracy_pct,
           (SELECT {percent_sql("count(*) FILTER (prediction = label_idx)", "count(label_idx)")}
            FROM holdout_scores WHERE model_name = 'lr' AND split = 'test') AS batch_accuracy_pct
    FROM stored_predictions
)
SELECT *, batch_accuracy_pct - stream_accuracy_pct AS gap_points FROM totals
"""

LATEST_WRITES_SQL = """
SELECT * FROM stored_predictions
QUALIFY detection_time = max(detection_time) OVER (PARTITION BY batch_id)
"""

CURRENT_ATTACKS_SQL = f"SELECT * FROM ({LATEST_WRITES_SQL}) WHERE is_attack"

GAP_BY_CLASS_SQL = """
WITH scores AS (
    SELECT true AS is_live, label_idx, prediction FROM stored_predictions
    UNION ALL
    SELECT false, label_idx, prediction FROM holdout_scores
    WHERE model_name = 'lr' AND split = 'test'
),
classes AS (
    SELECT is_live, label_idx, count(*) / sum(count(*)) OVER (PARTITION BY is_live) AS share,
           avg((prediction = label_idx)::INT) AS recall
    FROM scores JOIN label_mapping USING (label_idx) GROUP BY is_live, label_idx
)
SELECT label_idx, label_name,
       coalesce(l.share, 0) AS live_share, coalesce(l.recall, 0) AS live_recall,
       coalesce(b.share, 0) AS batch_share, coalesce(b.recall, 0) AS batch_recall,
       100 * (batch_share - live_share) * batch_recall AS mix_points,
       100 * (batch_recall - live_recall) * live_share AS recall_points
FROM label_mapping
LEFT JOIN (FROM classes WHERE is_live) l USING (label_idx)
LEFT JOIN (FROM classes WHERE NOT is_live) b USING (label_idx)
"""
