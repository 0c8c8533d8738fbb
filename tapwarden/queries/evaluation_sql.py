"""DuckDB reference SQL for the evaluation queries."""

from tapwarden.queries.inputs_sql import IS_HIGH_PRIORITY, ratio_sql


def _class_metrics_cte(
    predicate: str, classes_query: str = "SELECT list(label_idx) FROM label_mapping"
) -> str:
    """Build CTEs for per-class metrics by model and split, over scores matching ``predicate``."""
    return f"""
spread AS (
    SELECT model_name, split, label_idx AS truth, prediction, unnest(({classes_query})) AS class
    FROM holdout_scores WHERE {predicate}
),
tallies AS (
    SELECT model_name, split, class AS label_idx,
           count(*) FILTER (truth = class AND prediction = class) AS tp,
           count(*) FILTER (truth <> class AND prediction = class) AS fp,
           count(*) FILTER (truth = class AND prediction <> class) AS fn,
           count(*) FILTER (truth <> class AND prediction <> class) AS tn
    FROM spread GROUP BY ALL
),
metrics AS (
    SELECT *, tp + fn AS support, {ratio_sql("tp", "tp + fp")} AS precision_score,
           {ratio_sql("tp", "tp + fn")} AS recall,
           {ratio_sql("2 * precision_score * recall", "precision_score + recall")} AS f1
    FROM tallies LEFT JOIN label_mapping USING (label_idx)
)"""


def _weighted_avg_sql(metric: str) -> str:
    return f"sum({metric} * support) / sum(support)"


_IS_LABELLED = "label_idx IS NOT NULL"
_IS_TEST = "split = 'test'"
_IS_VAL = "split = 'val'"
_IS_MAPPED = "label_idx IN (SELECT label_idx FROM label_mapping)"

DETECTIONS_SQL = f"""
SELECT sample_id, model_name, prediction, coalesce(p.label_name, 'Unknown') AS predicted_label,
       s.label_idx, coalesce(t.label_name, 'Unknown') AS true_label,
       prediction = s.label_idx AS correct, prediction <> 0 AS is_attack,
       {IS_HIGH_PRIORITY} AS is_high_priority
FROM holdout_scores s
LEFT JOIN label_mapping p ON p.label_idx = prediction
LEFT JOIN label_mapping t ON t.label_idx = s.label_idx
"""

CONFUSION_COUNTS_SQL = f"""
SELECT model_name, split, label_idx, prediction, count(*) AS flows
FROM holdout_scores WHERE {_IS_LABELLED} GROUP BY ALL
"""

OVERALL_METRICS_SQL = f"""
WITH {_class_metrics_cte(_IS_LABELLED, "SELECT list(DISTINCT label_idx) FROM holdout_scores")}
SELECT model_name, split, sum(support)::BIGINT AS flows, sum(tp) / sum(support) AS accuracy,
       {_weighted_avg_sql("precision_score")} AS weighted_precision,
       {_weighted_avg_sql("recall")} AS weighted_recall, {_weighted_avg_sql("f1")} AS weighted_f1
FROM metrics GROUP BY ALL
"""

MACRO_METRICS_SQL = f"""
WITH {_class_metrics_cte(_IS_LABELLED)}
SELECT model_name, split, count(*)::INT AS class_count, avg(precision_score) AS macro_precision,
       avg(recall) AS macro_recall, avg(f1) AS macro_f1
FROM metrics GROUP BY ALL
"""

LOG_LOSS_SQL = """
SELECT model_name, split, count(*) AS flows,
       avg(-ln(least(greatest(probabilities[label_idx + 1], 1e-7), 1 - 1e-7))) AS log_loss,
       avg((prediction = label_idx)::INT) AS accuracy
FROM holdout_scores WHERE label_idx >= 0 AND label_idx < len(probabilities) GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_class_metrics_cte(_IS_TEST)},
grid AS (
    SELECT model_name, split, label_idx, label_name AS true_label, support,
           unnest((SELECT list(label_idx) FROM label_mapping)) AS prediction
    FROM metrics
)
SELECT model_name, grid.label_idx, prediction, true_label, label_name AS predicted_label,
       coalesce(flows, 0) AS flows, {ratio_sql("flows", "support")} AS row_share
FROM grid NATURAL LEFT JOIN ({CONFUSION_COUNTS_SQL})
JOIN label_mapping ON label_mapping.label_idx = prediction
"""

CLASS_DIAGNOSIS_SQL = f"""
WITH {_class_metrics_cte(_IS_VAL)},
favourites AS (
    SELECT model_name, split, counts.label_idx, max(flows) AS flows,
           first(label_name ORDER BY flows DESC, prediction) AS most_predicted_as
    FROM ({CONFUSION_COUNTS_SQL}) counts JOIN label_mapping ON label_mapping.label_idx = prediction
    GROUP BY ALL
)
SELECT model_name, label_idx, label_name, support, recall, most_predicted_as,
       coalesce(flows, 0) AS most_predicted_flows
FROM metrics NATURAL LEFT JOIN favourites
"""

PER_CLASS_METRICS_SQL = f"""
WITH {_class_metrics_cte(f"{_IS_TEST} AND {_IS_LABELLED}")}
SELECT model_name, label_idx, label_name, tp, fp, fn, tn, support, precision_score, recall, f1
FROM metrics
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_class_metrics_cte(f"{_IS_TEST} AND {_IS_MAPPED}")}
SELECT model_name, label_idx::INT AS row_no, label_name AS row_name, precision_score, recall, f1,
       support
FROM metrics
UNION ALL
SELECT model_name, count(*)::INT, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support),
       sum(tp) / sum(support), sum(support)::BIGINT
FROM metrics GROUP BY model_name
UNION ALL
SELECT model_name, count(*)::INT + 1, 'macro avg', avg(precision_score), avg(recall), avg(f1),
       sum(support)::BIGINT
FROM metrics GROUP BY model_name
UNION ALL
SELECT model_name, count(*)::INT + 2, 'weighted avg', {_weighted_avg_sql("precision_score")},
       {_weighted_avg_sql("recall")}, {_weighted_avg_sql("f1")}, sum(support)::BIGINT
FROM metrics GROUP BY model_name
"""

RECALL_BANDS_SQL = f"""
WITH {_class_metrics_cte(_IS_TEST)}
SELECT model_name, count(*)::INT AS class_count,
       count(*) FILTER (recall > 0.9)::INT AS high_recall_classes,
       count(*) FILTER (recall < 0.5)::INT AS low_recall_classes
FROM metrics GROUP BY model_name
"""

F1_BY_MODEL_SQL = f"""
WITH {_class_metrics_cte(_IS_TEST)}
SELECT label_idx, label_name, coalesce(max(f1) FILTER (model_name = 'lr'), 0) AS lr_f1,
       coalesce(max(f1) FILTER (model_name = 'cnn'), 0) AS cnn_f1,
       coalesce(max(f1) FILTER (model_name = 'lstm'), 0) AS lstm_f1
FROM label_mapping NATURAL LEFT JOIN metrics GROUP BY ALL
"""

ALERT_THRESHOLDS_SQL = """
WITH flows AS (
    SELECT model_name, split, label_idx = 0 AS benign, probabilities[1] AS chance
    FROM holdout_scores WHERE label_idx IS NOT NULL
),
chosen AS (
    SELECT model_name, budget_per_mille,
           list(chance ORDER BY chance)[budget_per_mille * count(*) // 1000 + 1] AS threshold
    FROM flows, (VALUES (1), (10), (50)) AS budgets(budget_per_mille)
    WHERE split = 'val' AND benign GROUP BY model_name, budget_per_mille
)
SELECT chosen.*, count(*) FILTER (split = 'val' AND benign) AS val_benign,
       count(*) FILTER (split = 'val' AND benign AND chance < threshold) AS val_false_alarms,
       count(*) FILTER (split = 'test' AND benign) AS test_benign,
       count(*) FILTER (split = 'test' AND NOT benign) AS test_attacks,
       count(*) FILTER (split = 'test' AND benign AND chance < threshold) AS test_false_alarms,
       count(*) FILTER (split = 'test' AND NOT benign AND chance < threshold) AS test_detected,
       test_false_alarms / nullif(test_benign, 0) AS false_alarm_rate,
       test_detected / nullif(test_attacks, 0) AS detection_rate
FROM chosen JOIN flows USING (model_name) GROUP BY chosen.model_name, budget_per_mille, threshold
"""
