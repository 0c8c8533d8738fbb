"""Write files with exact names from Python tasks, which Spark's writers do not support."""

import os
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

_FILE_SCHEME = "file:"

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def takes_writes_at_offsets(path: str) -> bool:
    """Return whether a qualified path is on a mounted file system, which allows random writes.

    HDFS and object stores support only sequential writes.
    """
    return path.startswith(_FILE_SCHEME)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(_FILE_SCHEME):
        return fs.LocalFileSystem(), path.removeprefix(_FILE_SCHEME)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def write_blocks_at_offsets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each block's ``content`` to ``path`` at ``offset`` on a mounted file system.

    Multiple tasks can write to the same file concurrently, and task retries are idempotent.
    """
    for block in _iter_blocks(batches):
        _, fs_path = _locate(block["path"])
        os.makedirs(os.path.dirname(fs_path), exist_ok=True)
        with os.fdopen(os.open(fs_path, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as file:
            file.seek(block["offset"])
            file.write(block["content"])
        yield pa.record_batch(
            {"path": [block["path"]], "size_bytes": [len(block["content"])]}
        )


def write_blocks_in_order(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream blocks to their files. The input must be sorted by ``path`` and ``offset``."""
    for path, blocks in groupby(_iter_blocks(batches), itemgetter("path")):
        file_system, fs_path = _locate(path)
        file_system.create_dir(os.path.dirname(fs_path))
        with file_system.open_output_stream(fs_path, compression=None) as stream:
            size_bytes = sum(stream.write(block["content"]) for block in blocks)
        yield pa.record_batch({"path": [path], "size_bytes": [size_bytes]})
