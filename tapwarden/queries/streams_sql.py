"""DuckDB reference SQL for final streaming results, omitting values tied to batch boundaries."""

from tapwarden.queries.inputs_sql import (
    IS_HIGH_PRIORITY,
    SPLIT_VALUES_CTE,
    linear_scores_cte,
    percent_sql,
    ratio_sql,
)
from tapwarden.queries.scoring_sql import LOGISTIC_SCORES_SQL

_DECODED_CTE = """
objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*{') THEN payload END
               AS body
    FROM flow_messages
),
fields AS (
    SELECT message_id, field.key, field.type, field.value ->> '$' AS text
    FROM objects, json_each(body) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY message_id, field.key)
),
truths AS (
    SELECT message_id, any_value(text) FILTER (key = 'label_name') AS label_name,
           any_value(try_cast(text AS BIGINT))
               FILTER (key = 'label_idx' AND type IN ('BIGINT', 'UBIGINT')) AS label_idx
    FROM fields GROUP BY message_id
),
messages AS (SELECT * FROM objects LEFT JOIN truths USING (message_id)),
wanted AS (
    SELECT message_id, unnest((SELECT list(feature) FROM feature_scaling)) AS key FROM objects
),
message_values AS (
    SELECT message_id AS id, key AS feature, try_cast(text AS DOUBLE) AS written,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(written)
                THEN written END AS value
    FROM wanted LEFT JOIN fields USING (message_id, key)
)"""

DETECTIONS_CTE = f"""{_DECODED_CTE},
complete AS (SELECT * FROM message_values QUALIFY bool_and(value NOT NULL) OVER (PARTITION BY id)),
{linear_scores_cte("complete", "scores")},
detections AS (
    SELECT message_id, sent_at, coalesce(p.label_name, 'Unknown') AS predicted_label, prediction,
           coalesce(t.label_name, 'Unknown') AS true_label, m.label_idx, m.label_name,
           prediction = m.label_idx AS correct, prediction <> 0 AS is_attack,
           {IS_HIGH_PRIORITY} AS is_high_priority
    FROM messages m JOIN scores ON id = message_id
    LEFT JOIN label_mapping p ON p.label_idx = prediction
    LEFT JOIN label_mapping t ON t.label_idx = m.label_idx
)"""

DECODED_MESSAGES_SQL = f"""
WITH {_DECODED_CTE}
SELECT message_id, list(value ORDER BY slot) AS features, label_idx, label_name
FROM messages JOIN message_values ON id = message_id JOIN feature_scaling USING (feature)
GROUP BY ALL
"""

REJECTED_MESSAGES_SQL = f"""
WITH {_DECODED_CTE},
gaps AS (
    SELECT id, count(*)::INT AS lacking, arg_min(feature, slot) AS first_lacking
    FROM message_values JOIN feature_scaling USING (feature) WHERE value IS NULL GROUP BY id
)
SELECT message_id,
       CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'malformed' ELSE 'missing_feature' END AS reason,
       if(body IS NULL, NULL, lacking) AS missing_features,
       if(body IS NULL, NULL, first_lacking) AS first_missing, payload
FROM messages JOIN gaps ON id = message_id
"""

STREAM_PREDICTIONS_SQL = f"""
WITH {DETECTIONS_CTE}
SELECT * EXCLUDE (sent_at) REPLACE (prediction::DOUBLE AS prediction) FROM detections
"""

TRAFFIC_WINDOWS_SQL = f"""
WITH {DETECTIONS_CTE}
SELECT make_timestamp((floor(epoch(sent_at) / 5) * 5)::BIGINT * 1000000) AS window_start,
       count(*) AS flows, count(*) FILTER (NOT is_attack) AS benign,
       count(*) FILTER (is_attack) AS attacks, count(*) FILTER (is_high_priority) AS high_priority,
       count(label_idx) AS labelled,
       {percent_sql("count(*) FILTER (correct)", "count(label_idx)")} AS accuracy_pct
FROM detections GROUP BY window_start
"""

ALERT_TOTALS_SQL = f"""
WITH {DETECTIONS_CTE}
SELECT predicted_label, count(*) AS alerts, make_timestamp(epoch_us(min(sent_at))) AS first_sent_at,
       make_timestamp(epoch_us(max(sent_at))) AS last_sent_at, is_high_priority
FROM detections WHERE is_attack GROUP BY ALL
"""

STREAM_CLASS_METRICS_SQL = f"""
WITH {DETECTIONS_CTE},
by_truth AS (
    SELECT label_idx, count(*) FILTER (correct) AS hits, count(*) FILTER (NOT correct) AS misses
    FROM detections GROUP BY ALL
),
by_prediction AS (
    SELECT prediction AS label_idx, count(*) FILTER (NOT correct) AS false_alarms
    FROM detections GROUP BY ALL
)
SELECT label_idx, label_name, coalesce(hits, 0) AS tp, coalesce(false_alarms, 0) AS fp,
       coalesce(misses, 0) AS fn, {ratio_sql("tp", "tp + fp")} AS precision_score,
       {ratio_sql("tp", "tp + fn")} AS recall, {ratio_sql("2 * tp", "2 * tp + fp + fn")} AS f1
FROM label_mapping LEFT JOIN by_truth USING (label_idx) LEFT JOIN by_prediction USING (label_idx)
"""

ACCURACY_GAP_SQL = f"""
WITH {DETECTIONS_CTE},
on_test AS (
    SELECT {percent_sql("count(*) FILTER (prediction = label_idx)", "count(*)")} AS accuracy
    FROM ({LOGISTIC_SCORES_SQL}) WHERE split = 'test'
),
totals AS (
    SELECT (SELECT count(*) FROM flow_messages) AS messages, count(*) AS scored,
           count(*) FILTER (correct) AS correct,
           {percent_sql("count(*) FILTER (correct)", "count(*)")} AS stream_accuracy_pct,
           (SELECT accuracy FROM on_test) AS batch_accuracy_pct
    FROM detections
)
SELECT *, batch_accuracy_pct - stream_accuracy_pct AS gap_points FROM totals
"""

INCIDENTS_SQL = f"""
WITH {DETECTIONS_CTE},
ports AS (
    SELECT message_id, try_cast(text AS DOUBLE) AS dst_port FROM fields
    WHERE key = 'dst_port' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(dst_port)
),
gaps AS (
    SELECT *,
           sent_at - lag(sent_at) OVER (PARTITION BY prediction, dst_port ORDER BY sent_at) AS gap
    FROM detections LEFT JOIN ports USING (message_id) WHERE is_attack
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECONDS)
                  OVER (PARTITION BY prediction, dst_port ORDER BY sent_at) AS incident
    FROM gaps
)
SELECT predicted_label, dst_port, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS alerts, is_high_priority
FROM numbered GROUP BY predicted_label, dst_port, is_high_priority, incident
"""

FEATURE_DRIFT_SQL = f"""
WITH {DETECTIONS_CTE}, {SPLIT_VALUES_CTE},
train AS (SELECT feature, value FROM split_values WHERE split = 'train'),
sorted AS (SELECT feature, list(value ORDER BY value) AS ordered FROM train GROUP BY feature),
deciles AS (
    SELECT feature,
           list_distinct([ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM feature_scaling LEFT JOIN sorted USING (feature)
),
bins AS (
    SELECT feature, cuts, (len(cuts) + 1)::INT AS bins, unnest(range(len(cuts) + 1)) AS bin
    FROM deciles
),
expected AS (
    SELECT feature, bin, (count(value) FILTER (len([c FOR c IN cuts IF c < value]) = bin) + 0.5)
                         / (count(value) + 0.5 * bins) AS q
    FROM bins LEFT JOIN train USING (feature) GROUP BY feature, bin, bins
),
seen AS (
    SELECT make_timestamp((floor(epoch(sent_at) / 300) * 300)::BIGINT * 1000000) AS window_start,
           feature, bins, bin, count(*) AS messages,
           (count(*) FILTER (len([c FOR c IN cuts IF c < value]) = bin) + 0.5)
           / (count(*) + 0.5 * bins) AS p
    FROM complete JOIN flow_messages ON id = message_id JOIN bins USING (feature)
    GROUP BY window_start, feature, bins, bin
)
SELECT window_start, feature, messages, bins, sum((p - q) * ln(p / q)) AS stability_index
FROM seen JOIN expected USING (feature, bin) GROUP BY ALL
"""
