"""Idempotent sinks for streaming results. Replaying a micro-batch does not create duplicates."""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapwarden.schema import WRITE_KEYS
from tapwarden.session import materialize_with_metrics, choose_partition_count
from tapwarden.side_table import SideTable
from tapwarden.sources import files
from tapwarden.sources.stages import read_stage, replace_partitions
from tapwarden.sources.tables import to_struct_type, empty_table

# Minimum and maximum number of documents per write task.
_DOCUMENTS_PER_TASK = (1_000, 2_000_000)


def _select_write_per_batch(
    documents: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    writes = documents.groupBy(*WRITE_KEYS).agg(F.count("*").alias("documents"))
    selected_write = agg_fn(F.struct("detection_time", "documents")).alias("write")
    return writes.groupBy("batch_id").agg(selected_write).select("batch_id", "write.*")


def get_earliest_writes(documents: DataFrame) -> DataFrame:
    """Return the ``detection_time`` and ``documents`` count of each batch's earliest write."""
    return _select_write_per_batch(documents, F.min)


def get_latest_writes(documents: DataFrame) -> DataFrame:
    """Return the ``detection_time`` and ``documents`` count of each batch's latest write."""
    return _select_write_per_batch(documents, F.max)


class Store(Protocol):
    """A store of documents that have a ``batch_id``.

    Batch IDs reset with a new checkpoint, so a store must be used with only one checkpoint.
    """

    def replace_batch(self, documents: DataFrame, batch_id: int) -> None:
        """Replace the contents of a batch with ``documents``."""

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the documents with the given schema."""


@dataclass(frozen=True)
class ParquetStore:
    """A Parquet table with one partition per recent batch and compacted parts for older batches.

    With ``keys``, a document supersedes earlier ones with the same key, and compaction produces a
    single snapshot. Only committed batches are compacted, so a replay still overwrites its own
    partition. A store deletes only paths it wrote itself, and defers deletion by one compaction to
    protect active readers.
    """

    path: str
    keys: Sequence[str] | None = None
    compact_every: int = 64
    _written: set[str] = field(default_factory=set, init=False, compare=False)
    _retired: set[str] = field(default_factory=set, init=False, compare=False)

    def replace_batch(self, documents: DataFrame, batch_id: int) -> None:
        """Overwrite a batch's partition and periodically compact earlier batches."""
        documents = documents.drop("batch_id")
        folder = self._batch_folder(batch_id)
        documents.write.mode("overwrite").parquet(folder)
        self._written.add(folder)
        self._retired.discard(folder)
        if (
            batch_id - self._compacted(documents.sparkSession)["before"]
            >= self.compact_every
        ):
            self._compact(
                documents.sparkSession, _with_batch_id(documents.schema), batch_id
            )

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the documents with the ``schema`` columns, in order. A new store returns no rows."""
        output_schema = to_struct_type(schema)
        manifest = self._compacted(spark)
        if not manifest["parts"]:
            return read_stage(spark, self.path, output_schema).select(
                *output_schema.names
            )
        read_schema = _with_batch_id(output_schema)
        ids = self._batch_ids(spark)
        compacted = self._read_parts(spark, read_schema, manifest).where(
            ~F.col("batch_id").isin(ids)
        )
        return compacted.unionByName(
            self._read_batches(spark, read_schema, ids)
        ).select(*output_schema.names)

    def read_latest(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return the latest document for each key, applying batches as upserts."""
        read_schema = _with_batch_id(schema)
        manifest = self._compacted(spark)
        return self._since(spark, read_schema, manifest, math.inf).select(*schema.names)

    def upsert_writes(self, documents: DataFrame) -> None:
        """Upsert batches, keeping the write with the latest ``detection_time`` for each one.

        Only the partitions of batches with a newer write are overwritten.
        """
        updates = SideTable.of(
            self._newer_writes(documents), documents=F.sum("documents")
        )
        if not (count := updates.measured["documents"]):
            return
        task_count = choose_partition_count(
            documents.sparkSession, count, *_DOCUMENTS_PER_TASK
        )
        # Keep small batches together; split large ones into files of a quarter of a task's rows.
        file_count = F.ceil(F.col("documents") * (4 * task_count / count))
        salt = F.pmod(F.xxhash64(*documents.columns), file_count)
        salted = updates.attach(documents, WRITE_KEYS, "inner").repartition(
            task_count, "batch_id", salt
        )
        sorted_documents = salted.drop("documents").sortWithinPartitions("batch_id")
        replace_partitions(sorted_documents, self.path, "batch_id")

    def _newer_writes(self, documents: DataFrame) -> DataFrame:
        """Return each batch's latest incoming write, unless a stored one is at least as recent."""
        spark = documents.sparkSession
        incoming = get_latest_writes(documents)
        if not files.exists(spark, self.path):
            return incoming
        incoming, bounds = materialize_with_metrics(
            incoming, first=F.min("batch_id"), last=F.max("batch_id")
        )
        is_in_range = F.col("batch_id").between(
            F.lit(bounds["first"]), F.lit(bounds["last"])
        )
        existing = get_latest_writes(
            self.read(spark, documents.schema).where(is_in_range)
        )
        is_up_to_date = [
            existing["batch_id"] == incoming["batch_id"],
            existing["detection_time"] >= incoming["detection_time"],
        ]
        return incoming.join(existing, is_up_to_date, "anti")

    def _since(
        self, spark: SparkSession, schema: StructType, manifest: dict, end_id: float
    ) -> DataFrame:
        """Read uncompacted batches before ``end_id``. With keys, merge them with the snapshot."""
        ids = [
            batch
            for batch in self._batch_ids(spark)
            if manifest["before"] <= batch < end_id
        ]
        recent = self._read_batches(spark, schema, ids)
        if self.keys is None:
            return recent
        versions = recent.unionByName(self._read_parts(spark, schema, manifest))
        latest = F.max_by(F.struct("*"), "batch_id").alias("latest")
        return versions.groupBy(*self.keys).agg(latest).select("latest.*")

    def _compact(self, spark: SparkSession, schema: StructType, end_id: int) -> None:
        """Compact the batches before ``end_id``, which are all committed, into a new part."""
        manifest = self._compacted(spark)
        part_name = f"part-{uuid.uuid4().hex}"
        documents = self._since(spark, schema, manifest, end_id)
        parts = [*manifest["parts"], part_name] if self.keys is None else [part_name]
        documents.hint("rebalance").write.parquet(
            f"{self._compacted_folder}/{part_name}"
        )
        record = json.dumps({"before": end_id, "parts": parts})
        manifest_path = files.write_next_version(
            spark, self._compacted_folder, "parts", record
        )

        while self._retired:
            files.delete_owned_path(spark, self._retired.pop())
        batch_folders = set(map(self._batch_folder, range(manifest["before"], end_id)))
        superseded = {
            path for path in self._written if path.startswith(self._compacted_folder)
        }
        self._retired.update(self._written & batch_folders, superseded)
        self._written.difference_update(self._retired)
        self._written.add(manifest_path)
        if self.keys is not None:
            self._written.add(f"{self._compacted_folder}/{part_name}")

    def _compacted(self, spark: SparkSession) -> dict:
        record = files.read_latest_version(spark, self._compacted_folder, "parts")
        return json.loads(record) if record else {"before": 0, "parts": []}

    @property
    def _compacted_folder(self) -> str:
        return f"{self.path}/_compacted"

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _batch_ids(self, spark: SparkSession) -> list[int]:
        entries = (
            files.list_entries(spark, self.path)
            if files.exists(spark, self.path)
            else []
        )
        partition_specs = (entry.name.partition("=") for entry in entries)
        return [int(value) for key, _, value in partition_specs if key == "batch_id"]

    def _read_batches(
        self, spark: SparkSession, schema: StructType, ids: list[int]
    ) -> DataFrame:
        reader = spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*map(self._batch_folder, ids))
            if ids
            else empty_table(spark, schema)
        )

    def _read_parts(
        self, spark: SparkSession, schema: StructType, manifest: dict
    ) -> DataFrame:
        paths = [f"{self._compacted_folder}/{name}" for name in manifest["parts"]]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )


def _with_batch_id(schema: StructType) -> StructType:
    if "batch_id" in schema.names:
        return schema
    return StructType(list(schema)).add("batch_id", "long")


@dataclass(frozen=True)
class MongoStore:
    """A MongoDB collection, written by the executors through the MongoDB Spark connector."""

    uri: str
    collection: str
    database: str = "detections"

    def replace_batch(self, documents: DataFrame, batch_id: int) -> None:
        """Upsert by ``message_id``. Replays contain the same messages, so this is idempotent."""
        options = {"operationType": "replace", "upsertDocument": True, "ordered": False}
        keyed_df = documents.withColumn("_id", F.col("message_id"))
        keyed_df.write.format("mongodb").options(**self._location, **options).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the documents with the given schema."""
        return (
            spark.read.format("mongodb").options(**self._location).schema(schema).load()
        )

    @property
    def _location(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }
