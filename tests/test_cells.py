"""Tests for parsing numbers and timestamps from strings. Malformed values are synthetic."""

from pyspark.sql import functions as F

from tapwarden.functions.arrays import (
    array_of,
    double,
    columns_to_array,
    array_to_column_exprs,
)
from tapwarden.functions.cells import epoch_seconds, parse_numbers
from tapwarden.sources.tables import local_table

VALID_NUMBER_CASES = {
    "1e3": 1000,
    " 1 ": 1,
    "-2.5": -2.5,
    "+4": 4,
    ".5": 0.5,
    "5.": 5,
    "007": 7,
    "1e-400": 0,
}
INVALID_NUMBER_CASES = [
    *(None, "", " ", "-", ".", "1.2.3", "1-2", "1,000", ",", "n/a", "12 ms", "٣"),
    *("NaN", "inf", "-Infinity", "1e999", "9" * 400, "1d", "2f", "0x1p3", "\t5", "5\n"),
]


def test_parses_only_finite_decimal_numbers(spark):
    expected = VALID_NUMBER_CASES | dict.fromkeys(INVALID_NUMBER_CASES)
    cells_df = local_table(spark, [(cell,) for cell in expected], "cell string")
    parsed_with_valid_cell = parse_numbers(F.array("cell", F.lit("1")))
    actual = dict(cells_df.select("cell", parsed_with_valid_cell).collect())
    assert actual == {cell: [number, 1] for cell, number in expected.items()}


def test_parses_timestamps_as_utc_regardless_of_session_timezone(spark):
    expected = {
        "02/01/1970 00:00:05": 86405,
        "09/03/2025 02:30:00": 1741487400,
        "31/02/2018 00:00:00": None,
        "2/3/2018 8:47:38": None,
        "02/03/2018 08:47:38 ": None,
        None: None,
    }
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamps_df = local_table(
        non_utc_session, [(text,) for text in expected], "text string"
    )
    assert (
        dict(timestamps_df.select("text", epoch_seconds(F.col("text"))).collect())
        == expected
    )


def test_array_round_trip_preserves_special_characters_in_column_names(spark):
    names = ["Flow Pkts/s", "a.b", "tick`s"]
    df = local_table(spark, [(1.0, 2.0, None)], "a double, b double, c double").toDF(
        *names
    )
    restored_df = df.select(columns_to_array(names).alias("values")).selectExpr(
        *array_to_column_exprs("values", names)
    )
    assert restored_df.columns == names
    assert restored_df.collect() == df.collect()


def test_sql_double_literals_round_trip(spark):
    values = [0.1, -1e308, 5e-324, 1 / 3, 1e22, float("inf")]
    assert spark.range(1).select(array_of(map(double, values))).first()[0] == values
