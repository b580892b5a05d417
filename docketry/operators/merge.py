"""Upserts into a Parquet table that keeps the latest version of each key.

The table is range-partitioned by key into segments, and `<table>_segments` stores the start key of every segment
except the first. A batch therefore reads only the segments that its keys fall into, regardless of table size.
New keys are appended to their segment. A segment is rewritten when a batch replaces some of its rows or its
files need compaction, and is split when it exceeds its row limit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators import ordered
from docketry.sources.catalog import Database
from docketry.sources.overwrite import Overwrite, recover_overwrites, commit_overwrites
from docketry.sources.scratch import temporary_copies

SEGMENT = "segment"
MIN_SEGMENT = 0
ROWS_PER_SEGMENT = 1_000_000
FILES_PER_SEGMENT = 16


def upsert_latest(
    database: Database,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    comment: str,
    rows_per_segment: int = ROWS_PER_SEGMENT,
    before_writing: Callable[[DataFrame, DataFrame], None] | None = None,
) -> list[int]:
    """Insert the new keys in `batch`, and replace all rows of each key for which it has a greater `version`.

    `batch` must have one version per key, in one or more rows, and no null keys. Equal and older versions are
    ignored, so the upsert is idempotent and batches may arrive in any order. If the batch changes anything,
    `before_writing` is first called with the rows to add and remove. Returns the segments that were read.
    """
    keys = list(keys)
    index_table = f"{table}_segments"
    default_segment = F.lit(MIN_SEGMENT).cast("bigint").alias(SEGMENT)
    database.declare(
        table,
        batch.select("*", default_segment).schema,
        comment,
        partitioned_by=SEGMENT,
    )
    database.declare(
        index_table,
        batch.select(*keys, default_segment).schema,
        f"The first key of each segment of {table}",
    )
    recover_overwrites(database, table)
    start_keys = database.table(index_table)

    with temporary_copies(database.spark) as materialize:
        batch = materialize(
            _assign_segments(materialize(batch), start_keys, keys)
            if start_keys.inputFiles()
            else batch.select("*", default_segment)
        )
        batch_segments = sorted(
            segment for (segment,) in batch.select(SEGMENT).distinct().collect()
        )
        existing = database.table(table).filter(F.col(SEGMENT).isin(batch_segments))
        existing_versions = (
            existing.join(batch, keys, "left_semi")
            .select(*keys, F.struct(*version).alias("_held"))
            .distinct()
        )
        changes = materialize(
            batch.join(existing_versions, keys, "left").filter(
                F.isnull("_held") | (F.struct(*version) > F.col("_held"))
            )
        )
        write_plan = _plan_segment_writes(existing, changes, rows_per_segment).collect()
        changes = changes.drop("_held")
        if write_plan and before_writing:
            before_writing(changes, existing.join(changes, keys, "left_semi"))

        needs_rewrite = F.col(SEGMENT).isin(
            [row[SEGMENT] for row in write_plan if row.rewrite]
        )
        if any(row.rewrite for row in write_plan):
            merged = (
                existing.join(changes, keys, "left_anti")
                .unionByName(changes)
                .filter(needs_rewrite)
            )
            overwrites = []
            if any(row.outgrown for row in write_plan):
                merged = materialize(merged)
                rows_to_split = merged.filter(
                    F.col(SEGMENT).isin(
                        [row[SEGMENT] for row in write_plan if row.outgrown]
                    )
                )
                start_keys = materialize(
                    start_keys.unionByName(
                        _cuts(rows_to_split, keys, -(-rows_per_segment // 2))
                    )
                )
                merged, overwrites = _assign_segments(
                    merged.drop(SEGMENT), start_keys, keys
                ), [Overwrite(index_table, start_keys)]
            commit_overwrites(
                database,
                table,
                [Overwrite(table, merged.hint("rebalance", SEGMENT)), *overwrites],
            )
        if not all(row.rewrite for row in write_plan):
            # Write one file per segment so that a key's rows become visible atomically.
            database.insert(table, changes.filter(~needs_rewrite).repartition(SEGMENT))
    return batch_segments


def _assign_segments(
    df: DataFrame, start_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Assign each row to the segment with the greatest start key less than or equal to the row's key."""
    lookup_keys = df.select(*keys).distinct().withColumn("_asked", F.lit(True))
    all_keys = lookup_keys.unionByName(
        start_keys.withColumn("_asked", F.lit(False)), allowMissingColumns=True
    )
    single_group = all_keys.withColumn("_all", F.lit(0))
    forward_filled = ordered.scan(
        single_group, ["_all"], [*keys, "_asked"], _found=ordered.latest(F.col(SEGMENT))
    )
    key_segments = forward_filled.filter("_asked").select(
        *keys, F.coalesce("_found", F.lit(MIN_SEGMENT)).alias(SEGMENT)
    )
    return df.join(key_segments, keys)


def _plan_segment_writes(
    existing: DataFrame, changes: DataFrame, rows_per_segment: int
) -> DataFrame:
    """Determine whether each changed segment will exceed its row limit (`outgrown`) and needs a `rewrite`."""
    file_row_counts = (
        existing.select(SEGMENT, F.input_file_name().alias("file"))
        .groupBy(SEGMENT, "file")
        .count()
    )
    num_inserts = F.count_if(F.isnull("_held"))
    num_updates = F.count("_held")
    change_counts = changes.groupBy(SEGMENT).agg(
        num_inserts.alias("count"), num_updates.alias("newer")
    )
    is_oversized = F.sum("count") > rows_per_segment
    needs_rewrite = (
        is_oversized | (F.sum("newer") > 0) | (F.count("file") >= FILES_PER_SEGMENT)
    )
    return (
        file_row_counts.unionByName(change_counts, allowMissingColumns=True)
        .groupBy(SEGMENT)
        .agg(
            is_oversized.alias("outgrown"),
            needs_rewrite.alias("rewrite"),
            F.count("newer").alias("changed"),
        )
        .filter("changed > 0")
    )


def _cuts(df: DataFrame, keys: list[str], rows_per_split: int) -> DataFrame:
    """Compute split points about `rows_per_split` rows apart, returning each new segment's start key and ID."""
    key_counts = df.groupBy(SEGMENT, *keys).agg(F.count("*").alias("_rows"))
    cumulative = ordered.scan(
        key_counts, [SEGMENT], keys, _reached=ordered.running_sum(F.col("_rows"))
    )
    split_index = F.floor((F.col("_reached") - F.col("_rows")) / rows_per_split)
    start_keys = (
        cumulative.filter(split_index > 0)
        .groupBy(SEGMENT, split_index)
        .agg(F.min(F.struct(*keys)).alias("_first"))
    )
    return start_keys.select(
        "_first.*", F.shiftrightunsigned(F.xxhash64("_first"), 1).alias(SEGMENT)
    )
