"""Batch and streaming readers that load uploaded files as rows of `path`, `modified_at` and `content`.

Paths are relative to the upload folder, so tables stay valid if it is moved. Reads are recursive and exclude
empty files. Spark's file source skips names that start with `_` or `.`, so the folder is also listed
separately, and any files the source skipped are read directly by path.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from docketry.sources import filesystem
from docketry.sources.scratch import checkpoint_to_parquet

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_SCHEMA = "path string, modified_at timestamp, is_folder boolean"
LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
# Disable local file checksums, which fail on file names that contain a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
HIDDEN_PATH_PATTERN = r"(?:^|/)[_.]|\._COPYING_"
IGNORE_UNREADABLE_OPTIONS = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}


def scan_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read all files in `folder`, including hidden ones, optionally filtered by a name glob such as `*.pdf`."""
    visible_df = _load_files(spark, spark.read, folder, pattern)
    hidden_df = read_missed_files(
        list_files(spark, folder, pattern).filter(
            F.col("path").rlike(HIDDEN_PATH_PATTERN)
        ),
        visible_df,
        folder,
    )
    return visible_df if hidden_df is None else visible_df.union(hidden_df)


def scan_readable_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read files with Spark's source, skipping hidden and unreadable ones. Use `read_missed_files` for those."""
    return _load_files(
        spark, spark.read.options(**IGNORE_UNREADABLE_OPTIONS), folder, pattern
    )


def stream_readable_files(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like `scan_readable_files`, but stream the files not yet in the checkpoint. Each path is read only once."""
    return _load_files(
        spark,
        file_stream_reader(spark, files_per_batch).options(**IGNORE_UNREADABLE_OPTIONS),
        folder,
        pattern,
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that ingests files of any age, in separately committed micro-batches.

    By default Spark ignores files over a week older than the newest one, which would skip a restored backlog.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def list_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """List the `path` and `modified_at` of the files currently in `folder`, including hidden ones.

    Subfolders are listed on the executors. File systems that only Hadoop can access are listed on the driver.
    """
    root = filesystem.qualified(spark, folder)
    try:
        entries = _list_folder(_make_arrow_lister(root), "")
    except (OSError, pa.ArrowException):
        entries = pa.concat_tables(
            _walk(
                lambda prefix: filesystem.describe_entries(spark, f"{root}/{prefix}"),
                "",
            )
        )
    listing_df = spark.createDataFrame(entries, LISTING_SCHEMA)
    if any(entries["is_folder"].to_pylist()):
        subfolders_df = listing_df.filter("is_folder").repartition(
            spark.sparkContext.defaultParallelism
        )
        listing_df = checkpoint_to_parquet(
            listing_df.union(
                subfolders_df.mapInArrow(
                    partial(_walk_subfolders, root), LISTING_SCHEMA
                )
            )
        )
    matches_pattern = F.substring_index("path", "/", -1).rlike(
        filesystem.glob_to_regex(spark, pattern or "*")
    )
    return listing_df.filter(~F.col("is_folder") & matches_pattern).drop("is_folder")


def read_missed_files(
    listing_df: DataFrame, loaded_df: DataFrame, folder: str
) -> DataFrame | None:
    """Read listed files missing from `loaded_df`; return None if none are. Unreadable files get null `content`."""
    spark = listing_df.sparkSession
    missed_df = listing_df.join(loaded_df.select("path"), "path", "left_anti")
    if missed_df.isEmpty():
        return None
    repartitioned_df = checkpoint_to_parquet(missed_df).repartition(
        spark.sparkContext.defaultParallelism
    )
    read_contents = partial(_read_file_contents, filesystem.qualified(spark, folder))
    return repartitioned_df.mapInArrow(
        read_contents, "path string, modified_at timestamp, content binary"
    )


def _load_files(
    spark: SparkSession, reader, folder: str, pattern: str | None
) -> DataFrame:
    root = filesystem.qualified(spark, folder)
    reader = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, **NO_CHECKSUM_OPTIONS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(filesystem.escape_glob(root)).select(
        F.substr("path", F.lit(len(root.rstrip("/")) + 2)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def _arrow_store(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(root, safe=":/@").replace("s3a://", "s3://"))


def _make_arrow_lister(root: str) -> Callable[[str], list[filesystem.Entry]]:
    arrow_fs, base_path = _arrow_store(root)

    def list_entries(prefix: str) -> list[filesystem.Entry]:
        infos = arrow_fs.get_file_info(fs.FileSelector(f"{base_path}/{prefix}"))
        return [
            (
                info.base_name,
                info.size,
                info.mtime_ns or 0,
                info.type == fs.FileType.Directory,
            )
            for info in infos
        ]

    return list_entries


def _list_folder(
    lister: Callable[[str], list[filesystem.Entry]], prefix: str
) -> pa.Table:
    """List a folder's subfolders and non-empty files, excluding Hadoop's `.crc` sidecars for local files."""
    entries = lister(prefix)
    checksum_names = {f".{name}.crc" for name, *_ in entries}
    rows = (
        {"path": prefix + name, "modified_at": mtime_ns // 1000, "is_folder": is_folder}
        for name, size, mtime_ns, is_folder in entries
        if (size or is_folder) and name not in checksum_names
    )
    return pa.Table.from_pylist(list(rows), LISTING_ARROW_SCHEMA)


def _walk(
    lister: Callable[[str], list[filesystem.Entry]], prefix: str
) -> Iterator[pa.Table]:
    entries = _list_folder(lister, prefix)
    yield entries.filter(~entries["is_folder"].to_numpy())
    for subfolder in entries.filter(entries["is_folder"])["path"].to_pylist():
        yield from _walk(lister, f"{subfolder}/")


def _walk_subfolders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lister = _make_arrow_lister(root)
    for batch in batches:
        for subfolder in batch["path"].to_pylist():
            for files in _walk(lister, f"{subfolder}/"):
                yield from files.to_batches()


def _read_file_contents(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_arrow_store = cache(partial(_arrow_store, root))

    def read_content(path: str) -> bytes | None:
        try:
            arrow_fs, base_path = get_arrow_store()
            with arrow_fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()
        except (OSError, pa.ArrowException):
            return None

    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([read_content(path)], pa.binary())
            )
