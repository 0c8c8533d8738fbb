"""DuckDB reference SQL for the deterministic sampling queries."""

from tapwarden.queries.inputs_sql import EPOCH_SECONDS_EXPR, LABELLED_CTE

SPLIT_QUOTAS_SQL = f"""
WITH {LABELLED_CTE}
SELECT label, count(*) AS flows, round_even(flows * 0.7::DOUBLE, 0)::BIGINT AS train_quota,
       round_even(flows * 0.15::DOUBLE, 0)::BIGINT AS val_quota,
       flows - train_quota - val_quota AS test_quota
FROM labelled GROUP BY label
"""

SHARES_AFTER_CAPPING_SQL = f"""
WITH {LABELLED_CTE},
sizes AS (
    SELECT label, count(*) AS flows_before,
           least(3000000, ceil(sum(count(*)) OVER () / 5))::BIGINT AS target,
           if(label = 'Benign', least(flows_before, target), flows_before) AS flows_after
    FROM labelled GROUP BY label
)
SELECT label, flows_before, flows_after,
       100 * flows_before / sum(flows_before) OVER () AS pct_before,
       100 * flows_after / sum(flows_after) OVER () AS pct_after
FROM sizes
"""

CHRONOLOGICAL_SPLITS_SQL = f"""
WITH {LABELLED_CTE},
timed AS (SELECT flow_id, label, {EPOCH_SECONDS_EXPR} AS timestamp_unix FROM labelled),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS class_flows,
           row_number() OVER (PARTITION BY label ORDER BY timestamp_unix, flow_id)
           - round_even(class_flows * 0.7::DOUBLE, 0) AS beyond_train
    FROM timed WHERE timestamp_unix IS NOT NULL
)
SELECT * EXCLUDE (beyond_train),
       CASE WHEN beyond_train <= 0 THEN 'train'
            WHEN beyond_train <= round_even(class_flows * 0.15::DOUBLE, 0) THEN 'val'
            ELSE 'test' END AS split
FROM placed
"""
