"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docketry.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
    return sc.getCheckpointDir()


def _new_scratch_path(spark: SparkSession) -> str:
    return filesystem.qualified(
        spark, f"{_shared_folder(spark)}/docketry-{uuid.uuid4().hex}"
    )


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    location = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    scratch_dir = _new_scratch_path(spark)
    filesystem.create_temporary_folder(spark, scratch_dir)
    return scratch_dir


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet in shared storage and return a DataFrame that reads the copy.

    This truncates the lineage and survives executor loss. Unlike `DataFrame.checkpoint`, the copy is
    compressed, supports column pruning, and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(create_scratch_dir(rows.sparkSession), rows)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `checkpoint_to_parquet` whose files are deleted when the block succeeds."""
    with filesystem.folder_until_done(spark, _new_scratch_path(spark)) as scratch_dir:
        yield partial(_materialize_to_parquet, scratch_dir)
