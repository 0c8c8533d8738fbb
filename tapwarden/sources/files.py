"""File utilities for any file system that Spark can read."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or subfolder."""

    name: str
    size_bytes: int
    modified_at: int
    is_file: bool


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def viewfs_link_options(
    spark: SparkSession, view: str, name: str, path: str
) -> dict[str, str]:
    """Return the reader options that make ``viewfs://<view>/<name>`` an alias for ``path``."""
    return {
        f"fs.viewfs.mounttable.{view}.link./{name}": _locate(spark, path)[1]
        .toUri()
        .toString(),
        # The default local file system looks up a checksum file, which fails on names with colons.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def size_of(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or None if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.exists(hadoop_path)
        else None
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's direct children, including hidden ones, sorted by name."""
    file_system, hadoop_path = _locate(spark, folder)
    return sorted(
        FileEntry(
            status.getPath().getName(),
            status.getLen(),
            status.getModificationTime(),
            status.isFile(),
        )
        for status in file_system.listStatus(hadoop_path)
    )


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Use only on paths the caller named and wrote during this run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def supports_concat(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system can concatenate files, as HDFS does without copying data."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def join_own(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Concatenate part files into a new file in the same folder, then delete them.

    Use only on part files the caller wrote during this run.
    """
    file_system, hadoop_path = _locate(spark, path)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(parts))
    for index, part in enumerate(parts):
        sources[index] = path_class(part)
    file_system.create(hadoop_path, False).close()
    file_system.concat(hadoop_path, sources)
    for source in sources:
        file_system.delete(source, False)


def write_next_version(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Publish a short JSON string as ``<name>-<version>.json`` and return its path.

    The text is written to a temporary file and then renamed, so readers never see a partial write.
    """
    temp_path = f"{folder}/{name}-{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    target = _version_path(folder, name, _get_latest_version(spark, folder, name) + 1)
    file_system, hadoop_path = _locate(spark, temp_path)
    if not file_system.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"could not publish {target}")
    return target


def read_latest_version(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the latest text published by ``write_next_version``, or None if there is none."""
    version = _get_latest_version(spark, folder, name)
    return read_text(spark, _version_path(folder, name, version)) if version else None


def _version_path(folder: str, name: str, version: int) -> str:
    return f"{folder}/{name}-{version:06d}.json"


def _get_latest_version(spark: SparkSession, folder: str, name: str) -> int:
    entries = list_entries(spark, folder) if exists(spark, folder) else []
    matches = (
        re.fullmatch(rf"{re.escape(name)}-(\d+)\.json", entry.name) for entry in entries
    )
    return max((int(match[1]) for match in matches if match), default=0)
