"""An incremental suffix index built with the logarithmic method (Bentley and Saxe, 1980).

Suffix arrays are built for each batch of documents and scanned against all existing levels. The
batch then becomes a new level, and levels with the same batch count are merged. As a result, n
batches produce at most log2(n) + 1 levels, and each entry is rewritten at most that many times.

Levels are Parquet tables bucketed by shard, so only the new batch is ever shuffled.
"""

import json
import math
import uuid
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.llm import suffix_arrays
from tapwarden.llm.suffix_arrays import ROW_SCHEMA, SPAN_COLUMNS, IndexLayout
from tapwarden.session import new_run_folder, with_isolated_session
from tapwarden.sources import files

# Spark allows at most 100,000 buckets. Beyond that, each task processes more shards sequentially.
_SHARDS_PER_BUCKET = 2
_MAX_BUCKETS = 100_000

# Delete each batch's shuffle files as soon as it finishes so they do not accumulate on disk.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# An anchor is a hot key if it has at least _CROWDED_CONTEXTS distinct contexts in a sample of one
# in _SAMPLE_ONE_IN documents. Over the full corpus, it would fill a quarter of a shard.
_SAMPLE_ONE_IN = 100
_CROWDED_CONTEXTS = 512
_MAX_HOT_ANCHORS = 2**18


def plan_layout(texts: DataFrame, layout: IndexLayout) -> IndexLayout:
    """Add hot anchors detected in a sample to the layout. They affect partitioning, not results."""
    sample_df = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_ONE_IN)) == 0)
    extract_contexts = partial(suffix_arrays.anchor_contexts, layout=layout)
    hot_anchors = (
        sample_df.mapInArrow(extract_contexts, "anchor long, context binary")
        .groupBy("anchor")
        .agg(F.count_distinct(F.xxhash64("context")).alias("contexts"))
        .where(F.col("contexts") >= _CROWDED_CONTEXTS)
        .orderBy(F.desc("contexts"), "anchor")
    )
    return replace(
        layout,
        crowded=[row.anchor for row in hot_anchors.limit(_MAX_HOT_ANCHORS).collect()],
    )


class SuffixIndex:
    """A suffix index persisted in a folder. It starts empty and can be reopened by later jobs.

    Only one writer is supported at a time. ``commit`` publishes the changes; a job that stops before
    committing leaves the index unchanged. Committed levels are never deleted, even after a merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._uncommitted: set[str] = set()
        self.layout: IndexLayout | None = None
        self.levels: list[tuple[str, int]] = []
        self.last_doc_id: int | None = None
        if (
            state_json := files.read_latest_version(spark, self._folder, "index")
        ) is not None:
            state = json.loads(state_json)
            self.layout = IndexLayout(**state["layout"])
            self.last_doc_id = state["last_doc_id"]
            self.levels = [(name, num_batches) for name, num_batches in state["levels"]]

    def scan(self, texts: DataFrame) -> DataFrame:
        """Return the spans that also occur in a document with a smaller id, in the batch or index.

        ``texts`` must have ``doc_id``, ``version`` and binary ``text`` columns. Spans may overlap.
        """
        return self._stored_spans(self._scanned(texts, merged_levels=()))

    def add(self, texts: DataFrame) -> DataFrame:
        """Return the same spans as ``scan`` and add the batch to the index in a single pass."""
        retained_levels = list(self.levels)
        num_batches = 1
        while retained_levels and retained_levels[-1][1] == num_batches:
            num_batches += retained_levels.pop()[1]
        merged_names = [name for name, _ in self.levels[len(retained_levels) :]]
        name = self._write_level(self._scanned(texts, range(len(merged_names) + 1)))
        self.levels = [*retained_levels, (name, num_batches)]
        for obsolete_name in self._uncommitted.intersection(merged_names):
            files.delete_owned_path(self._spark, f"{self._folder}/{obsolete_name}")
        return self._stored_spans(self._read_level(name))

    def commit(self, last_doc_id: int) -> None:
        """Publish the current levels and record ``last_doc_id`` as the high-water mark."""
        self.last_doc_id = last_doc_id
        state = {
            "layout": asdict(self.layout),
            "levels": self.levels,
            "last_doc_id": last_doc_id,
        }
        files.write_next_version(self._spark, self._folder, "index", json.dumps(state))
        self._uncommitted.clear()

    @property
    def _buckets(self) -> int:
        return min(math.ceil(self.layout.shards / _SHARDS_PER_BUCKET), _MAX_BUCKETS)

    def _scanned(self, texts: DataFrame, merged_levels: range | tuple) -> DataFrame:
        suffixes = texts.mapInArrow(
            partial(suffix_arrays.deal_suffixes, layout=self.layout), ROW_SCHEMA
        )
        level_dfs = [suffixes.repartition(self._buckets, "shard")]
        for name, _ in reversed(self.levels):
            level_dfs.append(self._read_level(name).where(F.col("entries").isNotNull()))
        tagged_dfs = (
            df.withColumn("level", F.lit(level)) for level, df in enumerate(level_dfs)
        )
        layout = self.layout
        return (
            with_isolated_session(
                reduce(DataFrame.union, tagged_dfs), _SHUFFLE_CLEANUP_CONF
            )
            .groupBy("shard")
            .applyInArrow(
                lambda rows: suffix_arrays.scan_shard(rows, layout, merged_levels),
                ROW_SCHEMA,
            )
        )

    def _write_level(self, rows: DataFrame) -> str:
        name = f"level_{uuid.uuid4().hex}"
        options = {
            "parquet.block.size": 2**23,
            "parquet.enable.dictionary#entries": False,
        }
        writer = rows.write.bucketBy(self._buckets, "shard").options(**options)
        writer.saveAsTable(name, "parquet", path=f"{self._folder}/{name}")
        self._spark.sql(f"DROP TABLE {name}")
        self._uncommitted.add(name)
        return name

    def _read_level(self, name: str) -> DataFrame:
        """Read a level via a short-lived table, as Spark only gets bucket specs from the catalog."""
        location = f"{self._folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} ({ROW_SCHEMA}) USING parquet"
            f" CLUSTERED BY (shard) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        level_df = self._spark.table(name)
        self._spark.sql(f"DROP TABLE {name}")
        return level_df

    def _stored_spans(self, rows: DataFrame) -> DataFrame:
        spans = rows.where(F.col("doc_id").isNotNull()).select(*SPAN_COLUMNS)
        path = new_run_folder(self._spark, "spans")
        spans.write.parquet(path)
        return self._spark.read.schema(spans.schema).parquet(path)
