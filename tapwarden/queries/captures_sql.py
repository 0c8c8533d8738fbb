"""DuckDB reference SQL for the capture queries."""

from tapwarden.queries.cleaning_sql import IMPUTED_BY_FILE_SQL
from tapwarden.queries.inputs_sql import DECIMAL_PATTERN, MEASURE_NAMES, number

CAPTURES_CTE = """
captures AS (SELECT * FROM capture_lines WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'),
headers AS (
    SELECT file_path, line_text AS header, string_split(line_text, ',') AS names,
           string_split(translate(lower(line_text), ' /', '__'), ',') AS keys
    FROM captures WHERE line_no = 1
)"""

CAPTURE_ROWS_CTE = f"""{CAPTURES_CTE},
capture_rows AS (
    SELECT file_path, keys, string_split(line_text, ',') AS cells,
           nullif(cells[list_position(keys, 'timestamp')], '') AS flow_time,
           nullif(cells[list_position(keys, 'label')], '') AS label
    FROM captures JOIN headers USING (file_path)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)"""

_MEASURE_CELLS = (
    f"[nullif(cells[list_position(keys, name)], '') FOR name IN {MEASURE_NAMES}]"
)

CAPTURE_FILE_SIZES_SQL = f"""
WITH {CAPTURES_CTE}
SELECT file_path, (row_number() OVER (ORDER BY file_path))::INT AS file_no,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes, size_bytes / 1048576 AS size_mb
FROM captures GROUP BY file_path
"""

CAPTURE_CELLS_SQL = f"""
WITH {CAPTURE_ROWS_CTE}
SELECT file_path, flow_time, label, {_MEASURE_CELLS} AS measures FROM capture_rows
"""

MERGED_CAPTURES_SQL = f"""
WITH {CAPTURE_ROWS_CTE}
SELECT file_path, flow_time, trim(label, ' ') AS label,
       [{number("cell")} FOR cell IN {_MEASURE_CELLS}] AS measures
FROM capture_rows WHERE trim(label, ' ') <> 'Label'
"""

INGESTION_REPORT_SQL = f"""
WITH {CAPTURE_ROWS_CTE},
described AS (
    SELECT file_path, trim(label, ' ') AS label,
           len([i FOR i IN range(1, len(keys) + 1)
                IF keys[i] NOT IN ('label', 'timestamp') AND {number("cells[i]")} IS NULL]) AS gaps
    FROM capture_rows
)
SELECT file_path[:-5] AS file_stem, len(names)::INT AS column_count, count(gaps) AS data_lines,
       count(*) FILTER (label = 'Label') AS header_rows,
       count(*) FILTER (label <> 'Label') AS rows_written,
       coalesce(sum(gaps) FILTER (label <> 'Label'), 0)::BIGINT AS cells_filled
FROM headers LEFT JOIN described USING (file_path) GROUP BY file_path, names
"""

CAPTURE_COLUMN_TYPES_SQL = f"""
WITH {CAPTURE_ROWS_CTE},
header_columns AS (
    SELECT file_path, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM headers
),
column_cells AS (
    SELECT file_path, column_name, column_no, trim(nullif(cells[column_no], ''), ' ') AS cell
    FROM header_columns LEFT JOIN capture_rows USING (file_path)
)
SELECT file_path, column_name, column_no::INT AS column_no, count(cell) AS filled_cells,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{DECIMAL_PATTERN}|NaN|-?Infinity')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM column_cells GROUP BY file_path, column_name, column_no
"""

HEADER_DRIFT_SQL = f"""
WITH {CAPTURES_CTE},
compared AS (SELECT *, first(names) OVER (ORDER BY file_path) AS target FROM headers)
SELECT file_path, len(names)::INT AS column_count,
       coalesce(array_to_string([n FOR n IN target IF n NOT IN names], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN target], ','), '') AS extra_columns,
       [n FOR n IN names IF n IN target] = [n FOR n IN target IF n IN names] AS same_order,
       names = target AS conforms
FROM compared
"""

MALFORMED_LINES_SQL = f"""
WITH {CAPTURES_CTE},
measured AS (
    SELECT *, len(string_split(line_text, ','))::INT AS cell_count,
           len(names)::INT AS expected_cells
    FROM captures JOIN headers USING (file_path) WHERE line_no > 1
)
SELECT file_path, line_no,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = header THEN 'repeated_header'
            WHEN cell_count < expected_cells THEN 'too_few_cells'
            WHEN cell_count > expected_cells THEN 'too_many_cells' END AS reason,
       cell_count, expected_cells, line_text
FROM measured WHERE reason IS NOT NULL
"""

LANDED_ROWS_SQL = f"""
WITH {CAPTURE_ROWS_CTE}
SELECT file_path AS source_file, label, count(*) AS flows FROM capture_rows GROUP BY ALL
"""

CAPTURE_AUDIT_SQL = f"""
WITH sizes AS (SELECT file_path, count(*) AS line_count FROM capture_lines GROUP BY ALL),
types AS (
    SELECT file_path, count(*) FILTER (inferred_type = 'empty')::INT AS empty_columns,
           count(*) FILTER (inferred_type = 'integer')::INT AS integer_columns,
           count(*) FILTER (inferred_type = 'double')::INT AS double_columns,
           count(*) FILTER (inferred_type = 'string')::INT AS string_columns
    FROM ({CAPTURE_COLUMN_TYPES_SQL}) GROUP BY ALL
)
SELECT file_path, line_count, missing_columns, extra_columns, conforms, types.* EXCLUDE (file_path),
       count(*) FILTER (reason = 'blank') AS blank_lines,
       count(*) FILTER (reason = 'repeated_header') AS repeated_headers,
       count(*) FILTER (reason = 'too_few_cells') AS short_lines,
       count(*) FILTER (reason = 'too_many_cells') AS long_lines,
       min(line_no) AS first_fault_line, max(line_no) AS last_fault_line
FROM ({HEADER_DRIFT_SQL}) JOIN sizes USING (file_path) JOIN types USING (file_path)
LEFT JOIN ({MALFORMED_LINES_SQL}) USING (file_path) GROUP BY ALL
"""

PREPARED_CAPTURES_SQL = f"""
WITH filled AS ({IMPUTED_BY_FILE_SQL}),
sorted AS (
    SELECT slot, list(value ORDER BY value) AS ordered, count(*) AS n, bool_or(value <> 0) AS kept
    FROM (SELECT unnest(measures) AS value, generate_subscripts(measures, 1) AS slot FROM filled)
    GROUP BY slot
),
learned AS (
    SELECT list(if(kept, ordered[(n + 1) // 2], NULL) ORDER BY slot) AS fills,
           list(ordered[(995 * n + 999) // 1000] ORDER BY slot) AS caps
    FROM sorted
),
dictionary AS (
    SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS known_idx
    FROM filled GROUP BY label
),
later AS (
    SELECT *, [if(fills[i] IS NULL, NULL, coalesce(v, fills[i])) FOR v, i IN measures] AS whole
    FROM ({MERGED_CAPTURES_SQL}) LEFT JOIN dictionary USING (label), learned
)
SELECT file_path, flow_time, label,
       coalesce(known_idx, (SELECT count(*) FROM dictionary)) AS label_idx,
       len([i FOR v, i IN measures IF v IS NULL AND fills[i] IS NOT NULL])::INT AS filled_cells,
       len([i FOR v, i IN whole IF caps[i] > 0 AND abs(v) > caps[i]])::INT AS clipped_cells,
       [if(caps[i] > 0 AND abs(v) > caps[i], sign(v) * caps[i], v) FOR v, i IN whole] AS measures
FROM later
"""
