"""File and folder utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

# A folder entry: (name, size, modification time in nanoseconds, is_folder).
Entry = tuple[str, int | None, int, bool]


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, HADOOP_PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, including its scheme, in the format Spark uses for file paths."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is treated as a literal path."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", location)


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in `folder` that match a glob pattern. Return 0 if the folder does not exist."""
    filesystem, path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return len(filesystem.globStatus(path))


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths in `folder`, or an empty list if it does not exist. Intended for small folders."""
    filesystem, path = _resolve_path(spark, f"{escape_glob(folder)}/*")
    return [status.getPath().toString() for status in filesystem.globStatus(path)]


def describe_entries(spark: SparkSession, folder: str) -> list[Entry]:
    filesystem, path = _resolve_path(spark, folder)
    return [
        (
            status.getPath().getName(),
            status.getLen(),
            status.getModificationTime() * 10**6,
            status.isDirectory(),
        )
        for status in filesystem.listStatus(path)
    ]


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an anchored regex that matches names the way Spark's file sources do."""
    return rf"(?s)\A(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _resolve_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    filesystem, path = _resolve_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not filesystem.rename(temp_path, path):
        raise OSError(f"Could not create {location}")


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def ensure_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve_path(spark, location)
    filesystem.mkdirs(path)


def create_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted when the application exits."""
    filesystem, path = _create(spark, location)
    filesystem.deleteOnExit(path)


@contextmanager
def folder_until_done(spark: SparkSession, location: str) -> Iterator[str]:
    """Create a folder that is deleted if the block succeeds, and kept for recovery by a later run if it fails."""
    filesystem, path = _create(spark, location)
    yield location
    filesystem.delete(path, True)


def _create(spark: SparkSession, location: str):
    """Create a folder, raising if it already exists so that cleanup only deletes what this run created."""
    filesystem, path = _resolve_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    return filesystem, path
