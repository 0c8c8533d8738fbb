"""Restore a landing folder from an archive table with one row per file line."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwarden.session import materialize
from tapwarden.sources import files, task_files

BLOCK_LINES = 2_000
PART_BYTES = 128 * 2**20

_WRITE_RESULT_SCHEMA = "path string, size_bytes bigint"
_PATH_TRAVERSAL_PATTERN = r"\A/|(\A|/)\.\.(/|\z)"


def _safe_join_path(root: str, relative_path: Column) -> Column:
    error = F.raise_error(
        F.concat(F.lit("file path leaves the folder: "), relative_path)
    )
    path = F.concat(F.lit(f"{root}/"), relative_path)
    return F.when(relative_path.rlike(_PATH_TRAVERSAL_PATTERN), error).otherwise(path)


def restore_files(
    lines: DataFrame,
    folder: str,
    block_lines: int = BLOCK_LINES,
    part_bytes: int = PART_BYTES,
) -> str:
    """Restore each ``file_path`` into a new folder, writing ``line_text`` in ``line_no`` order.

    Lines are grouped into blocks, each offset by the total size of the preceding blocks. On a
    mounted file system, tasks write the blocks of a large file in parallel. On HDFS, tasks write
    part files of about ``part_bytes``, which are then concatenated. If the storage supports
    neither, each file is streamed by a single task. File sizes are validated after writing.
    """
    spark = lines.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    files.make_folder(spark, folder)
    root = files.qualify_path(spark, folder)

    file_path = F.col("file_path")
    text = F.col("line_text")
    by_block = lines.groupBy(
        file_path, F.floor(F.col("line_no") / block_lines).alias("block_no")
    )
    file_window = Window.partitionBy(file_path).orderBy("block_no")
    offsets = by_block.agg(F.sum(F.octet_length(text) + 1).alias("size")).select(
        file_path,
        "block_no",
        (F.sum("size").over(file_window) - F.col("size")).alias("offset"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", text)))["line_text"]
    content = F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).cast("binary")
    blocks = (
        by_block.agg(content.alias("content"))
        .join(offsets.hint("shuffle_hash"), ["file_path", "block_no"])
        .select(_safe_join_path(root, file_path).alias("path"), "offset", "content")
    )

    if task_files.takes_writes_at_offsets(root):
        _check_sizes(
            blocks.mapInArrow(task_files.write_blocks_at_offsets, _WRITE_RESULT_SCHEMA)
        )
    elif files.supports_concat(spark, root):
        _write_in_parts(blocks, part_bytes)
    else:
        _check_sizes(_write_sequentially(blocks))
    return folder


def _write_sequentially(blocks: DataFrame) -> DataFrame:
    sorted_blocks = blocks.repartition("path").sortWithinPartitions("path", "offset")
    return sorted_blocks.mapInArrow(
        task_files.write_blocks_in_order, _WRITE_RESULT_SCHEMA
    )


def _write_in_parts(blocks: DataFrame, part_bytes: int) -> None:
    spark = blocks.sparkSession
    delimiter = f".part-{uuid.uuid4().hex}-"
    part_path = F.format_string(
        f"%s{delimiter}%09d", "path", F.floor(F.col("offset") / part_bytes)
    )
    # Materialize so that recomputation after executor loss cannot rewrite a concatenated part.
    write_results = materialize(
        _write_sequentially(blocks.withColumn("path", part_path))
    )
    by_file = write_results.groupBy(F.substring_index("path", delimiter, 1))
    file_parts = by_file.agg(F.sort_array(F.collect_list("path")), F.sum("size_bytes"))
    for path, parts, expected_bytes in file_parts.toLocalIterator():
        files.join_own(spark, path, parts)
        _check_size(spark, path, expected_bytes)


def _check_sizes(write_results: DataFrame) -> None:
    for path, expected_bytes in write_results.groupBy("path").sum().toLocalIterator():
        _check_size(write_results.sparkSession, path, expected_bytes)


def _check_size(spark: SparkSession, path: str, expected_bytes: int) -> None:
    if files.size_of(spark, path) != expected_bytes:
        raise OSError(
            f"{path} lacks some of its {expected_bytes} bytes; is the folder shared?"
        )
