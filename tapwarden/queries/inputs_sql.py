"""Shared expressions and common table expressions (CTEs) for the DuckDB reference SQL."""

from tapwarden.schema import FLOOD_CLASSES, MEASURES

MEASURE_NAMES = str(list(MEASURES))
MEASURE_CELLS = f"[{', '.join(MEASURES)}]"

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

EPOCH_SECONDS_EXPR = r"""
CASE WHEN regexp_full_match(flow_time, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
     THEN epoch(try_strptime(flow_time, '%d/%m/%Y %H:%M:%S'))::BIGINT END"""

IS_HIGH_PRIORITY = f"prediction IN {FLOOD_CLASSES}"


def number(column: str) -> str:
    """Build SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    cast_expr = f"try_cast(trim({column}, ' ') AS DOUBLE)"
    is_decimal = f"regexp_full_match(trim({column}, ' '), '{DECIMAL_PATTERN}')"
    return f"CASE WHEN {is_decimal} AND isfinite({cast_expr}) THEN {cast_expr} END"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build a percentage expression that returns null when the denominator is zero."""
    return f"100 * ({numerator})::DOUBLE / nullif({denominator}, 0)"


def linear_scores_cte(source_table: str, cte_name: str) -> str:
    """Build CTEs that score ``(id, feature, value)`` rows with the saved logistic model.

    Terms are scaled down before summing to avoid overflow for values near the maximum double.
    """
    scale_factor = "pow(2, 64)"
    return f"""
{cte_name}_margins AS (
    SELECT id, m.label_idx,
           any_value(intercept) / {scale_factor}
           + sum((value - center) / {scale_factor} / spread * coefficients[s.slot + 1]) AS score
    FROM {source_table} JOIN feature_scaling s USING (feature)
    JOIN (SELECT *, unnest(range(len(coefficients))) AS slot FROM linear_model) m ON m.slot = s.slot
    GROUP BY ALL
),
{cte_name}_odds AS (
    SELECT *, exp((score - max(score) OVER (PARTITION BY id)) * {scale_factor}) AS odds FROM {cte_name}_margins
),
{cte_name} AS (
    SELECT id, first(label_idx ORDER BY score DESC, label_idx) AS prediction,
           max(probability) AS confidence, list(probability ORDER BY label_idx) AS probabilities
    FROM (SELECT *, odds / sum(odds) OVER (PARTITION BY id) AS probability FROM {cte_name}_odds)
    GROUP BY id
)"""


LABELLED_CTE = """
labelled AS (
    SELECT * REPLACE (trim(label, ' ') AS label) FROM raw_flows WHERE trim(label, ' ') <> 'Label'
)"""

# Unpivot labelled flows to one row per flow and measure, ranking the values within each measure.
CELLS_CTE = f"""{LABELLED_CTE},
texts AS (
    SELECT flow_id, source_file, label, flow_time, unnest(range({len(MEASURES)})) AS slot,
           unnest({MEASURE_NAMES}) AS measure_name, unnest({MEASURE_CELLS}) AS cell
    FROM labelled
),
cells AS (
    SELECT *, row_number() OVER (PARTITION BY slot ORDER BY value NULLS LAST) AS position,
           count(value) OVER (PARTITION BY slot) AS n
    FROM (SELECT *, {number("cell")} AS value FROM texts)
)"""

# Unpivot prepared flows to one row per flow and measure.
SPLIT_VALUES_CTE = f"""
split_values AS (
    SELECT flow_id AS id, split, label_idx, feature, value,
           list_position({MEASURE_NAMES}, feature) AS position
    FROM (UNPIVOT flow_splits ON COLUMNS(lambda name: list_contains({MEASURE_NAMES}, name))
          INTO NAME feature VALUE value)
)"""
