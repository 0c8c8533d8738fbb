"""DuckDB reference SQL for the cleaning queries."""

from tapwarden.queries.inputs_sql import CELLS_CTE, EPOCH_SECONDS_EXPR, LABELLED_CTE

CLEAN_CELLS_SQL = f"""
WITH {CELLS_CTE}
SELECT flow_id, source_file, label, flow_time, (count(*) - count(value))::INT AS missing_cells,
       list(value ORDER BY slot) AS measures
FROM cells GROUP BY ALL
"""

_IMPUTED_SELECT = """
SELECT flow_id, source_file, label, (count(*) - count(value))::INT AS filled_cells,
       list(coalesce(value, middle, 0) ORDER BY slot) AS measures
FROM cells NATURAL JOIN medians GROUP BY ALL"""

IMPUTED_BY_FILE_SQL = f"""
WITH {CELLS_CTE},
medians AS (
    SELECT source_file, slot,
           list(value ORDER BY value NULLS LAST)[(count(value) + 1) // 2] AS middle
    FROM cells GROUP BY source_file, slot
) {_IMPUTED_SELECT}
"""

IMPUTED_GLOBALLY_SQL = f"""
WITH {CELLS_CTE}, medians AS (SELECT slot, median(value) AS middle FROM cells GROUP BY slot) {_IMPUTED_SELECT}
"""

DROP_ZERO_COLUMNS_SQL = f"""
WITH {CELLS_CTE},
used AS (
    SELECT slot, measure_name, coalesce(bool_or(value <> 0), false) AS kept FROM cells GROUP BY ALL
)
SELECT flow_id, label, coalesce(list(value ORDER BY slot) FILTER (kept), []) AS kept_values,
       coalesce(string_agg(measure_name, ',' ORDER BY slot) FILTER (NOT kept), '')
           AS dropped_measures
FROM cells NATURAL JOIN used GROUP BY ALL
"""

CLIPPED_SQL = f"""
WITH {CELLS_CTE},
caps AS (
    SELECT slot, value AS cap FROM cells WHERE position = (995 * n + 999) // 1000 AND value > 0
)
SELECT flow_id, source_file, label, count(*) FILTER (abs(value) > cap)::INT AS clipped_cells,
       list(CASE WHEN value > cap THEN cap WHEN value < -cap THEN -cap ELSE value END
            ORDER BY slot) AS measures
FROM cells LEFT JOIN caps USING (slot) GROUP BY ALL
"""

EPOCH_SECONDS_SQL = f"""
WITH {LABELLED_CTE} SELECT flow_id, label, flow_time, {EPOCH_SECONDS_EXPR} AS timestamp_unix FROM labelled
"""

VALID_TIMESTAMPS_SQL = f"""
WITH {LABELLED_CTE}
SELECT flow_id, source_file, label, ({EPOCH_SECONDS_EXPR})::DOUBLE AS epoch_seconds
FROM labelled WHERE epoch_seconds IS NOT NULL
"""
