"""DuckDB reference SQL for the profiling queries."""

from tapwarden.queries.inputs_sql import (
    CELLS_CTE,
    EPOCH_SECONDS_EXPR,
    LABELLED_CTE,
    MEASURE_CELLS,
    MEASURE_NAMES,
    percent_sql,
)
from tapwarden.schema import MEASURES

_ALL_MEASURES_JOIN = (
    f"(SELECT unnest({MEASURE_NAMES}) AS measure_name) NATURAL LEFT JOIN cells"
)

FIRST_ROWS_SQL = f"""
SELECT flow_id, source_file,
       (row_number() OVER (PARTITION BY source_file ORDER BY flow_id))::INT AS row_no,
       flow_time, label, {MEASURE_CELLS} AS measures
FROM raw_flows QUALIFY row_no <= 5
"""

HEADER_ROW_COUNTS_SQL = """
WITH found AS (SELECT source_file FROM raw_flows WHERE trim(label, ' ') = 'Label')
SELECT source_file, count(*) AS header_rows FROM found GROUP BY source_file
UNION ALL SELECT 'TOTAL', count(*) FROM found
"""

MISSING_CELL_COUNTS_SQL = f"""
WITH {CELLS_CTE},
measures AS (
    SELECT measure_name AS column_name, count(flow_id) - count(cell) AS nulls,
           count(*) FILTER (regexp_full_match(lower(trim(cell, ' ')), '[+-]?(nan|inf|infinity)'))
               AS non_finite,
           count(flow_id) - count(value) AS missing
    FROM {_ALL_MEASURES_JOIN} GROUP BY measure_name
),
counts AS (
    SELECT * FROM measures
    UNION ALL SELECT 'TOTAL', sum(nulls), sum(non_finite), sum(missing) FROM measures
    UNION ALL SELECT 'flow_time', count(*) - count(flow_time), 0, count(*) - count({EPOCH_SECONDS_EXPR})
    FROM labelled
)
SELECT column_name, nulls::BIGINT AS null_cells, non_finite::BIGINT AS non_finite_cells,
       (missing - nulls - non_finite)::BIGINT AS unreadable_cells, missing::BIGINT AS missing_cells
FROM counts
"""

COLUMN_RANGES_SQL = f"""
WITH {CELLS_CTE}
SELECT measure_name, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
       max(abs(value)) AS max_abs, coalesce(max_abs, 0) = 0 AS all_zero
FROM {_ALL_MEASURES_JOIN} GROUP BY measure_name
"""

COLUMN_QUANTILES_SQL = f"""
WITH {CELLS_CTE}
SELECT measure_name, count(value) AS value_count,
       max(value) FILTER (position = (n + 99) // 100) AS p01,
       max(value) FILTER (position = (n + 1) // 2) AS p50,
       max(value) FILTER (position = (99 * n + 99) // 100) AS p99,
       max(value) FILTER (position = (995 * n + 999) // 1000) AS p995
FROM {_ALL_MEASURES_JOIN} GROUP BY measure_name
"""

STAGE_PROFILE_SQL = f"""
WITH {CELLS_CTE},
sizes AS (
    SELECT count(*) AS flows, count(*) FILTER (label = 'Benign') AS benign,
           (SELECT count(DISTINCT slot) FROM cells WHERE value <> 0) AS used
    FROM labelled
),
stages (stage, stage_no, row_count, text_columns, numeric_columns) AS (
    SELECT 'raw', 1, count(*), {len(MEASURES) + 2}, 0 FROM raw_flows
    UNION ALL SELECT 'typed', 2, flows, 2, {len(MEASURES)} FROM sizes
    UNION ALL SELECT 'clean', 3, flows, 2, used FROM sizes
    UNION ALL
    SELECT 'balanced', 4, flows - benign + least(benign, 3000000, (flows + 4) // 5), 2, used
    FROM sizes
)
SELECT stage, stage_no, row_count,
       coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS rows_lost,
       text_columns, numeric_columns::INT AS numeric_columns
FROM stages
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {LABELLED_CTE}, counts AS (SELECT label, count(*) AS flows FROM labelled GROUP BY label)
SELECT *, {percent_sql("flows", "sum(flows) OVER ()")} AS percentage,
       (row_number() OVER (ORDER BY flows DESC, label))::INT AS class_rank
FROM counts
"""

CLASSES_BY_FILE_SQL = f"""
WITH {LABELLED_CTE}, counts AS (SELECT source_file, label, count(*) AS flows FROM labelled GROUP BY ALL)
SELECT *, {percent_sql("flows", "sum(flows) OVER (PARTITION BY source_file)")} AS pct_of_file,
       {percent_sql("flows", "sum(flows) OVER (PARTITION BY label)")} AS pct_of_class,
       (row_number() OVER (PARTITION BY source_file ORDER BY flows DESC, label))::INT AS class_rank
FROM counts
"""

LABEL_SPELLINGS_SQL = """
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_no, count(*) AS flows,
       count(DISTINCT source_file) AS file_count
FROM raw_flows WHERE label IS NOT NULL GROUP BY label
"""
