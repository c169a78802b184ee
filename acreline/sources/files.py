"""Helpers for small files and folder listings on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

from acreline.functions.paths import ESCAPE_CODES


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any non-hidden file, or None if there is none, without listing the whole folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return f"{folder}/{name}"
    return None


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files that match a glob pattern, including hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or []
        if status.isFile()
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small text file at exactly this path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, own_path: str, target: str) -> None:
    """Move a file or folder that this application has just written to ``target``, which must not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, own_path)[1], hadoop_path
    ):
        raise OSError(f"cannot move {own_path} to {target}")


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a folder that this application has just created for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def encode_path_segment(name: str) -> str:
    """Encode a data value as one path segment, percent-encoding only what is needed to prevent path traversal."""
    return re.sub(
        rf"[/\\:\x00-\x1f]|\A\.(?=\.?\Z)|%(?={ESCAPE_CODES})",
        lambda match: f"%{ord(match[0]):02X}",
        name,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def require_disjoint_paths(spark: SparkSession, path: str, target: str) -> None:
    """Raise ValueError if the source and target paths are equal or one contains the other."""
    source_prefix, target_prefix = (
        qualify_path(spark, folder) + "/" for folder in (path, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the rewritten data needs a location apart from {path}")
