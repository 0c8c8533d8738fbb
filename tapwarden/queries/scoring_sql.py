"""DuckDB reference SQL for the logistic regression batch scoring queries."""

from tapwarden.queries.inputs_sql import (
    IS_HIGH_PRIORITY,
    MEASURE_CELLS,
    MEASURE_NAMES,
    SPLIT_VALUES_CTE,
    linear_scores_cte,
    number,
)

LOGISTIC_SCORES_SQL = f"""
WITH {SPLIT_VALUES_CTE}, {linear_scores_cte("split_values", "flow_scores")}
SELECT flow_id, split, label_idx, prediction, confidence, probabilities
FROM flow_splits JOIN flow_scores ON id = flow_id
"""

CAPTURE_ALERTS_SQL = f"""
WITH flows AS (SELECT * FROM raw_flows WHERE trim(label, ' ') IS DISTINCT FROM 'Label'),
texts AS (
    SELECT flow_id AS id, source_file, unnest({MEASURE_NAMES}) AS feature,
           unnest({MEASURE_CELLS}) AS cell
    FROM flows
),
cells AS (SELECT id, source_file, feature, {number("cell")} AS found FROM texts),
medians AS (
    SELECT source_file, feature,
           list(found ORDER BY found NULLS LAST)[(count(found) + 1) // 2] AS middle
    FROM cells GROUP BY source_file, feature
),
filled AS (SELECT id, feature, coalesce(found, middle, 0) AS value FROM cells NATURAL JOIN medians),
{linear_scores_cte("filled", "scores")}
SELECT source_file, label_name AS predicted_label, count(*) AS alerts,
       count(*) FILTER (trim(label, ' ') = label_name) AS confirmed,
       {IS_HIGH_PRIORITY} AS is_high_priority
FROM flows JOIN scores ON id = flow_id JOIN label_mapping ON label_idx = prediction
WHERE prediction <> 0 GROUP BY source_file, label_name, prediction
"""
