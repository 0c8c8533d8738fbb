"""DuckDB reference SQL for the label and feature queries."""

from tapwarden.queries.inputs_sql import LABELLED_CTE, MEASURE_NAMES, SPLIT_VALUES_CTE

FREQUENCY_INDICES_SQL = """
WITH flows AS (
    SELECT flow_id, trim(label, ' ') AS label FROM raw_flows
    WHERE trim(label, ' ') IS DISTINCT FROM 'Label'
),
mapping AS (
    SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS position
    FROM flows WHERE label IS NOT NULL GROUP BY label
)
SELECT flow_id, label, coalesce(position, (SELECT count(*) FROM mapping)) AS label_idx
FROM flows LEFT JOIN mapping USING (label)
"""

ALPHABETICAL_INDICES_SQL = f"""
WITH {LABELLED_CTE}
SELECT flow_id, label, dense_rank() OVER (ORDER BY label) - 1 AS label_idx FROM labelled
"""

TOP_FEATURES_SQL = f"""
WITH available AS (
    SELECT column_name FROM (DESCRIBE flow_splits) WHERE column_name IN {MEASURE_NAMES}
),
ranked AS (
    SELECT feature, importance,
           (row_number() OVER (ORDER BY importance DESC, feature))::INT AS feature_rank,
           CASE WHEN feature = 'timestamp_unix' THEN 'leaky'
                WHEN feature IN (FROM available) THEN 'used' ELSE 'absent' END AS status
    FROM feature_ranking
)
SELECT *, if(status = 'used', row_number() OVER within_status - 1, NULL)::INT AS slot
FROM ranked WHERE feature_rank <= 30
WINDOW within_status AS (PARTITION BY status ORDER BY feature_rank)
"""

_SELECTED_FEATURES_CTE = (
    f"chosen AS (SELECT feature, slot FROM ({TOP_FEATURES_SQL}) WHERE status = 'used')"
)

_MOMENTS_CTE = """
moments AS (
    SELECT feature, avg(value) AS mean, min(value) < max(value) AS varies,
           stddev_samp(value) AS sample_deviation, stddev_pop(value) AS population_deviation
    FROM split_values WHERE split = 'train' GROUP BY feature
)"""

MODEL_INPUTS_SQL = f"""
WITH {SPLIT_VALUES_CTE}, {_SELECTED_FEATURES_CTE}
SELECT id AS flow_id, split, label_idx, list(value ORDER BY slot) AS features
FROM split_values JOIN chosen USING (feature) GROUP BY ALL
"""

FEATURE_VECTORS_SQL = f"""
SELECT flow_id, split, label_idx,
       list_append([*COLUMNS(lambda name: name IN {MEASURE_NAMES})], timestamp_unix) AS features
FROM flow_splits WHERE timestamp_unix IS NOT NULL
"""

STANDARDIZED_SQL = f"""
WITH {SPLIT_VALUES_CTE}, {_MOMENTS_CTE}
SELECT id AS flow_id, split, label_idx,
       list(if(varies, (value - mean) / sample_deviation, 0) ORDER BY position) AS measures
FROM split_values LEFT JOIN moments USING (feature) GROUP BY ALL
"""

NETWORK_INPUTS_SQL = f"""
WITH {SPLIT_VALUES_CTE}, {_SELECTED_FEATURES_CTE}, {_MOMENTS_CTE},
sequences AS (
    SELECT id, split, label_idx, (SELECT count(*) FROM label_mapping) AS k,
           list(((value - coalesce(mean, 0)) / if(varies, population_deviation, 1))::FLOAT
                ORDER BY slot) AS feature_steps
    FROM split_values JOIN chosen USING (feature) LEFT JOIN moments USING (feature)
    GROUP BY id, split, label_idx
)
SELECT id AS flow_id, split, feature_steps, [(i = label_idx)::FLOAT FOR i IN range(k)] AS one_hot
FROM sequences
"""
