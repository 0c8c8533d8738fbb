"""The traffic topic, backed by Kafka or emulated with a folder of Parquet segments.

Both are read as a stream with ``message_id``, ``sent_at`` and a string ``payload``.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.session import is_underpartitioned, count_task_slots
from tapwarden.sources import files
from tapwarden.sources.reports import read_record, write_record
from tapwarden.sources.stages import read_stage

MESSAGE_SCHEMA = "message_id bigint, sent_at timestamp, payload string"

# Producer settings: require only the leader's acknowledgement, and retry and batch sends.
_PRODUCER_OPTIONS = {"kafka.acks": "1", "kafka.retries": "3", "kafka.linger.ms": "10"}

_PARTITION_BITS = 16
_CATCH_UP_BYTES_PER_SLOT = 512 * 2**20
_CATCH_UP_MESSAGES_PER_SLOT = 1_000_000
_MIN_MESSAGES_TO_REPARTITION = 5_000


class Topic(Protocol):
    """An append-only log of messages."""

    def append(self, messages: DataFrame) -> None:
        """Publish messages, raising an error if any cannot be delivered."""

    def stream(self, spark: SparkSession, intake_limit: int | None = None) -> DataFrame:
        """Stream micro-batches capped at ``intake_limit``, or sized to the cluster by default."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless UTF-8 messages. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str = "network-traffic"
    starting_offsets: str = "latest"
    connector: str = "kafka"

    def append(self, messages: DataFrame) -> None:
        """Publish the payloads to Kafka from the executors."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
        }
        values = messages.select(F.col("payload").alias("value"))
        values.write.format(self.connector).options(**options).mode("append").save()

    def stream(self, spark: SparkSession, intake_limit: int | None = None) -> DataFrame:
        """Subscribe to the topic, deriving ``message_id`` from the Kafka offset and partition."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": intake_limit
            or _CATCH_UP_MESSAGES_PER_SLOT * count_task_slots(spark),
        }
        if intake_limit is None:
            options["minPartitions"] = count_task_slots(spark)
        records = spark.readStream.format(self.connector).options(**options).load()
        return records.select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            F.col("timestamp").alias("sent_at"),
            F.col("value").cast("string").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet table of messages with at most ``segment_messages`` rows per file.

    The first writer saves its segment size in the topic metadata, and later writers never exceed
    it. Micro-batches read whole files, so an ``intake_limit`` below the segment size is rejected.
    """

    path: str
    segment_messages: int = 2_500

    @classmethod
    def for_backlog(cls, path: str) -> "FolderTopic":
        """Create a topic with large segments for processing a backlog in bulk."""
        return cls(path, segment_messages=250_000)

    def append(self, messages: DataFrame) -> None:
        """Append messages as new segments."""
        segment_size = min(
            self.segment_messages, self._announced_segment(messages.sparkSession)
        )
        writer = messages.select("message_id", "sent_at", "payload").write.mode(
            "append"
        )
        writer.option("maxRecordsPerFile", segment_size).parquet(self.path)

    def largest_segment(self, spark: SparkSession) -> int:
        """Return the saved segment size, or the maximum rows per file if written externally."""
        if files.exists(spark, self._record):
            return read_record(spark, self._record)["segment_messages"]
        if not files.exists(spark, self.path):
            return self._announced_segment(spark)
        row_counts = self.read(spark).groupBy("_metadata.file_path").count()
        return row_counts.agg(F.max("count")).first()[0] or self.segment_messages

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return read_stage(spark, self.path, MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession, intake_limit: int | None = None) -> DataFrame:
        """Stream the segments, oldest first."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        task_slots = count_task_slots(spark)
        if intake_limit is None:
            reader.option("maxBytesPerTrigger", _CATCH_UP_BYTES_PER_SLOT * task_slots)
        elif (segment_size := self.largest_segment(spark)) > intake_limit:
            raise ValueError(
                f"segments of {segment_size} messages exceed the limit of {intake_limit}"
            )
        else:
            reader.option("maxFilesPerTrigger", intake_limit // segment_size)
        # Use a glob pattern so the path can be either a single file or a folder.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        messages = reader.parquet(f"{parent}{slash}{{{name}}}")
        if is_underpartitioned(self.read(spark), _MIN_MESSAGES_TO_REPARTITION):
            return messages.repartition(task_slots, "message_id")
        return messages

    @property
    def _record(self) -> str:
        return f"{self.path}/_topic.json"

    def _announced_segment(self, spark: SparkSession) -> int:
        if not files.exists(spark, self._record):
            existing_size = (
                self.largest_segment(spark) if files.exists(spark, self.path) else 0
            )
            segment_size = max(existing_size, self.segment_messages)
            write_record(spark, {"segment_messages": segment_size}, self._record)
        return self.largest_segment(spark)
