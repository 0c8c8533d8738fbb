"""DuckDB reference SQL for the class balance queries."""

from tapwarden.queries.inputs_sql import percent_sql

SPLIT_SIZES_SQL = f"""
WITH counts AS (
    SELECT split, count(flow_id) AS flows
    FROM (VALUES ('train'), ('val'), ('test')) names (split) LEFT JOIN flow_splits USING (split)
    GROUP BY split
)
SELECT *, {percent_sql("flows", "sum(flows) OVER ()")} AS percentage,
       (sum(flows) OVER ())::BIGINT AS total_flows
FROM counts
"""

SPLIT_CLASS_SHARES_SQL = f"""
WITH counts AS (SELECT split, label_idx, count(*) AS flows FROM flow_splits GROUP BY ALL)
SELECT split, label_idx, coalesce(label_name, 'Unknown') AS label_name, flows,
       {percent_sql("flows", "sum(flows) OVER (PARTITION BY split)")} AS percentage
FROM counts LEFT JOIN label_mapping USING (label_idx)
"""

SPLIT_DISTRIBUTION_SQL = """
SELECT label, count(*) FILTER (split = 'train') AS train_flows,
       count(*) FILTER (split = 'val') AS val_flows, count(*) FILTER (split = 'test') AS test_flows,
       count(*) AS total_flows,
       (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS class_rank
FROM flow_splits GROUP BY label
"""

COMMON_CLASSES_SQL = f"""
SELECT label, train_flows, val_flows, test_flows FROM ({SPLIT_DISTRIBUTION_SQL})
WHERE train_flows > 0 AND val_flows > 0 AND test_flows > 0
"""

TOP_CLASSES_SQL = f"""
SELECT label, class_rank, train_flows, val_flows, test_flows, total_flows
FROM ({SPLIT_DISTRIBUTION_SQL}) WHERE class_rank <= 10
"""

MISSING_CLASSES_SQL = """
WITH expected AS (
    SELECT unnest(['train', 'val', 'test']) AS split, label, count(*) AS flows_elsewhere
    FROM flow_splits GROUP BY label
)
SELECT * FROM expected ANTI JOIN flow_splits USING (split, label)
"""

CLASS_WEIGHTS_SQL = """
WITH counts AS (
    SELECT label_idx, count(*) AS train_flows FROM flow_splits WHERE split = 'train' GROUP BY ALL
),
filled AS (
    SELECT *, (SELECT count(*) FROM label_mapping) AS k, if(label_idx = 0, 0.4, 0) AS lowest,
           greatest(train_flows, least(5000, (sum(train_flows) OVER () + 99) // 100))::BIGINT
               AS filled_flows
    FROM counts
)
SELECT label_idx, label_name, train_flows, filled_flows,
       greatest(lowest, least(15, sum(train_flows) OVER () / (k * train_flows))) AS plain_weight,
       greatest(lowest, least(15, sum(filled_flows) OVER () / (k * filled_flows))) AS filled_weight
FROM filled JOIN label_mapping USING (label_idx)
"""

WEIGHTED_FLOWS_SQL = f"""
SELECT flow_id, split, label_idx, coalesce(plain_weight, 1) AS class_weight
FROM flow_splits LEFT JOIN ({CLASS_WEIGHTS_SQL}) USING (label_idx)
"""
