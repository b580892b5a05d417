"""Crash-safe partition overwrites across multiple tables.

Spark clears a partition before moving the new files in. To avoid data loss, all new rows are staged first, and
a later run replays any fully staged overwrite that was not applied. New rows may be derived from the old ones.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from docketry.sources import filesystem
from docketry.sources.catalog import Database, run_concurrently


@dataclass(frozen=True)
class Overwrite:
    """An overwrite of a static `partition`, of the partitions present in `rows`, or of an unpartitioned table.

    The partitions in `emptied` are truncated as part of the same overwrite.
    """

    table: str
    rows: DataFrame
    partition: Mapping[str, int] = field(default_factory=dict)
    emptied: Sequence[Mapping[str, int]] = ()


def commit_overwrites(
    database: Database, owner: str, overwrites: Sequence[Overwrite]
) -> None:
    """Stage and apply overwrites, one per table. Once staged, `recover_overwrites` can replay them for `owner`."""
    spark = database.spark
    with (
        filesystem.folder_until_done(
            spark, f"{_pending_folder(database, owner)}/{uuid.uuid4().hex}"
        ) as pending_dir,
        filesystem.folder_until_done(spark, f"{pending_dir}/rows") as staging_dir,
    ):
        run_concurrently(
            spark,
            [
                partial(op.rows.write.parquet, f"{staging_dir}/{op.table}")
                for op in overwrites
            ],
        )
        plan = [(op.table, op.partition, op.emptied) for op in overwrites]
        filesystem.write_text(spark, f"{staging_dir}/_plan", json.dumps(plan))
        _apply_pending_overwrites(database, pending_dir)


def recover_overwrites(database: Database, owner: str) -> None:
    """Replay overwrites that an interrupted run had fully staged. Call before reading or writing its tables."""
    spark = database.spark
    for pending_dir in filesystem.list_entries(spark, _pending_folder(database, owner)):
        if filesystem.exists(
            spark, f"{pending_dir}/rows/_plan"
        ) and not filesystem.exists(spark, f"{pending_dir}/applied"):
            _apply_pending_overwrites(database, pending_dir)


def _apply_pending_overwrites(database: Database, pending_dir: str) -> None:
    spark = database.spark

    def apply_overwrite(
        table: str,
        partition: Mapping[str, int],
        partitions_to_clear: Sequence[Mapping[str, int]],
    ) -> None:
        staged_df = spark.read.parquet(
            filesystem.escape_glob(f"{pending_dir}/rows/{table}")
        )
        database.insert(table, staged_df, overwrite=True, partition=partition)
        for partition_spec in partitions_to_clear:
            database.insert(
                table, staged_df.limit(0), overwrite=True, partition=partition_spec
            )

    plan = json.loads(filesystem.read_text(spark, f"{pending_dir}/rows/_plan"))
    run_concurrently(spark, [partial(apply_overwrite, *step) for step in plan])
    filesystem.ensure_folder(spark, f"{pending_dir}/applied")


def _pending_folder(database: Database, owner: str) -> str:
    return f"{database.location}/_pending/{owner}"
