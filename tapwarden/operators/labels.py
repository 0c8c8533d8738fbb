"""Label encoding, and the class dictionary that maps indices back to names."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.operators.numbering import number_groups
from tapwarden.schema import BENIGN_LABEL, FLOOD_CLASSES, UNKNOWN_LABEL
from tapwarden.side_table import SideTable
from tapwarden.sources.tables import (
    collect_bounded,
    local_table,
    read_table,
    write_table,
)

# Models hold per-class values in memory, so the number of classes must be bounded.
MAX_CLASSES = 10_000

_TABLE_NAME = "label_mapping"
_SCHEMA = "label_idx bigint, label_name string, is_high_priority boolean"
_DOS_LABEL_PATTERN = re.compile(r"d?dos\b", re.IGNORECASE)


def index_labels(flows: DataFrame, alphabetical: bool = False) -> DataFrame:
    """Build a zero-based ``(label_idx, label_name)`` mapping.

    Labels are sorted by descending frequency, with ties broken by code-point order. With
    ``alphabetical``, they are sorted by code-point order only.
    """
    labelled = flows.where(F.col("label").isNotNull())
    counts = labelled.groupBy(F.col("label").alias("label_name")).count()
    sort_keys = ["label_name"] if alphabetical else [F.desc("count"), "label_name"]
    return number_groups(counts, sort_keys, "label_idx", start=0).select(
        "label_idx", "label_name"
    )


def encode_labels(flows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``label_idx``. Null and unknown labels get an index equal to the mapping's size."""
    indices = mapping.select(F.col("label_name").alias("label"), "label_idx")
    lookup = SideTable.of(indices, labels=F.count("*"))
    return lookup.attach(flows, ["label"]).fillna(
        {"label_idx": lookup.measured["labels"]}
    )


@dataclass(frozen=True)
class ClassDictionary:
    """A model's class names in index order, and the classes that raise high-priority alerts."""

    names: tuple[str, ...]
    high_priority: tuple[int, ...] = FLOOD_CLASSES

    @classmethod
    def from_mapping(cls, mapping: DataFrame) -> "ClassDictionary":
        """Build from ``label_idx``, ``label_name`` and an optional ``is_high_priority`` column."""
        rows = collect_bounded(mapping, MAX_CLASSES, "classes")
        rows.sort(key=lambda row: row.label_idx)
        if [row.label_idx for row in rows] != list(range(len(rows))):
            raise ValueError("class indices must run from 0 without gaps or repeats")
        names = tuple(row.label_name for row in rows)
        if all(row.asDict().get("is_high_priority") is None for row in rows):
            return cls(names)
        return cls(names, tuple(row.label_idx for row in rows if row.is_high_priority))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClassDictionary":
        """Load the dictionary from a model directory."""
        return cls.from_mapping(read_table(spark, model_dir, _TABLE_NAME, _SCHEMA))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the dictionary to a model directory."""
        rows = [
            (index, name, index in self.high_priority)
            for index, name in enumerate(self.names)
        ]
        write_table(local_table(spark, rows, _SCHEMA), model_dir, _TABLE_NAME)

    def with_floods_by_name(self) -> "ClassDictionary":
        """Return a copy prioritizing DoS and DDoS classes by name, since indices can change."""
        dos_indices = (
            index
            for index, name in enumerate(self.names)
            if _DOS_LABEL_PATTERN.match(name)
        )
        return replace(self, high_priority=tuple(dos_indices))

    def __len__(self) -> int:
        return len(self.names)

    @property
    def benign(self) -> int | None:
        """The index of the benign class, or None if it is not in the dictionary."""
        return self.names.index(BENIGN_LABEL) if BENIGN_LABEL in self.names else None

    def contains(self, index: Column) -> Column:
        """Return whether ``index`` is a valid class index."""
        return index.between(0, len(self) - 1)

    def name_of(self, index: Column) -> Column:
        """Return the class name for an index, or ``Unknown`` if it is null or out of range."""
        name = F.get(literal_array(self.names, "string"), index.cast("int"))
        return F.when(self.contains(index), name).otherwise(UNKNOWN_LABEL)

    def index_of(self, name: Column) -> Column:
        """Return the class index for a name, or null if the name is null or unknown."""
        return (
            F.nullif(
                F.array_position(literal_array(self.names, "string"), name), F.lit(0)
            )
            - 1
        )
