"""Table sinks and helpers for starting checkpointed streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapwarden.session import with_isolated_session
from tapwarden.settings import CATCH_UP_SETTINGS, StreamSettings
from tapwarden.sources.stages import read_stage
from tapwarden.sources.stores import ParquetStore


def start_query(
    writer: DataStreamWriter, checkpoint: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query with the trigger from ``settings``, resuming from any existing checkpoint."""
    if settings.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet sink under ``folder`` with exactly-once semantics."""

    rows: DataFrame
    folder: str

    def start(self, settings: StreamSettings = StreamSettings()) -> StreamingQuery:
        """Start the query that appends to the table."""
        writer = self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        return start_query(writer, f"{self.folder}/checkpoint", settings)

    def read(self) -> DataFrame:
        """Return the rows written so far."""
        return read_stage(
            self.rows.sparkSession, f"{self.folder}/table", self.rows.schema
        )


@dataclass(frozen=True)
class TotalsTable:
    """A table under ``folder`` into which each micro-batch upserts its updated aggregates.

    ``view`` is an optional transformation applied to the stored aggregates at read time.
    """

    totals: DataFrame
    keys: Sequence[str]
    folder: str
    view: Callable[[DataFrame], DataFrame] | None = None

    def start(self, settings: StreamSettings = StreamSettings()) -> StreamingQuery:
        """Start the upsert query. Aggregation state is checkpointed, so it survives a restart."""
        shuffle_conf = {"spark.sql.shuffle.partitions": settings.state_partitions}
        updates = with_isolated_session(
            self.totals, shuffle_conf
        ).writeStream.outputMode("update")
        writer = updates.foreachBatch(self._store().replace_batch)
        return start_query(writer, f"{self.folder}/checkpoint", settings)

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        latest = self._store().read_latest(self.totals.sparkSession, self.totals.schema)
        return self.view(latest) if self.view else latest

    def _store(self) -> ParquetStore:
        return ParquetStore(f"{self.folder}/table", self.keys)


def run_until_caught_up(table: AppendTable | TotalsTable) -> DataFrame:
    """Process all available input and return the table's contents."""
    table.start(CATCH_UP_SETTINGS).awaitTermination()
    return table.read()
