"""Test helpers for reading job results and output files."""

import csv
from collections import defaultdict
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapwarden.session import get_scratch_folder
from tapwarden.sources.tables import table_path


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted so the order does not depend on the query plan."""
    return sorted(map(tuple, df.collect()), key=repr)


def to_sorted_pandas(df: DataFrame, key: str = "flow_id") -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by ``key``, which must be unique."""
    table = df.toArrow().to_pandas().set_index(key).sort_index()
    assert table.index.is_unique
    return table


def read_pandas_table(data_dir: str, name: str, key: str = "flow_id") -> pd.DataFrame:
    """Read a table from ``data_dir`` into pandas without using Spark."""
    table = pq.read_table(table_path(data_dir, name)).to_pandas(ignore_metadata=True)
    return table.set_index(key).sort_index()


def latest_output_folder(spark: SparkSession, name: str) -> Path:
    """Return the most recently written query output folder for ``name``."""
    runs = Path(get_scratch_folder(spark).removeprefix("file:")).glob(
        f"{name}-{'?' * 32}"
    )
    return max(runs, key=lambda run: run.stat().st_mtime_ns)


def read_csv_rows(report_dir: str | Path) -> list[dict]:
    """Read the rows of a report, which must be a single CSV file with a header."""
    (csv_path,) = Path(report_dir).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def mean_recall(predictions: DataFrame, min_flows: int = 5) -> float:
    """Return the macro-averaged recall over classes with at least ``min_flows`` flows."""
    hits_by_label = defaultdict(list)
    for label, prediction in predictions.select("label_idx", "prediction").collect():
        hits_by_label[label].append(label == prediction)
    recalls = [
        sum(hits) / len(hits)
        for hits in hits_by_label.values()
        if len(hits) >= min_flows
    ]
    return sum(recalls) / len(recalls)
