"""Incrementally update the document tables as files arrive, definitions change and uploads are withdrawn.

A single stream ingests new files in micro-batches. No record spans two files, so each batch of a downstream
table is derived from the same batch of its upstream table. The cost of a run depends only on the new files,
and an interrupted run resumes from the table and batch where it stopped.
"""

import hashlib
from collections.abc import Iterable
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.sizing import repartition_if_small
from docketry.plans.documents import WITHDRAWN_TABLE_COMMENT, DocumentJob, Step
from docketry.schema import BATCH_COLUMN
from docketry.sources.catalog import Database, run_concurrently
from docketry.sources.files import list_files, read_missed_files, stream_readable_files
from docketry.sources.live import LiveTable
from docketry.sources.overwrite import Overwrite, recover_overwrites, commit_overwrites
from docketry.streaming.sinks import append_to_tables, apply_batches

FILES_PER_BATCH = 100_000
BATCHES_PER_JOB = 16


def ingest_files(
    step: Step,
    source_dir: str,
    database: Database,
    pattern: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    excluded_df: DataFrame | None = None,
) -> None:
    """Apply `step` to files added since the last run and append the result, skipping any `path` in `excluded_df`.

    The step must produce a row with the `path` of each file. Files that the stream cannot discover or read are
    appended afterwards in a separate batch, with null content for the unreadable ones.
    """

    def drop_excluded(files_df: DataFrame) -> DataFrame:
        return (
            files_df
            if excluded_df is None
            else files_df.join(excluded_df, "path", "left_anti")
        )

    # List files before starting the stream, so no listed file is still waiting to be streamed when it finishes.
    listing_df = drop_excluded(list_files(database.spark, source_dir, pattern))
    stream_df = step.build(
        drop_excluded(
            stream_readable_files(database.spark, source_dir, pattern, files_per_batch)
        )
    )
    table = LiveTable(database, step.table)
    table.attach()
    if "schema" not in table.state:
        table.define(stream_df.schema, step.comment, step.definition)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.state.get("last_streamed", -1):
            table.append([batch_df], last_streamed=batch_id)

    apply_batches(database, step.table, stream_df, append_batch)
    missed_df = read_missed_files(listing_df, table.rows(), source_dir)
    if missed_df is not None:
        table.append([step.build(missed_df)])


def ingest_documents(
    job: DocumentJob,
    source_dir: str,
    database: Database,
    pattern: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Parse files added since the last run, skipping withdrawn ones, and append them to the parsed table."""
    _recover_pending_writes(job, database)
    withdrawn_df = (
        database.table(job.kind.withdrawn_table)
        if database.has(job.kind.withdrawn_table)
        else None
    )
    ingest_files(
        job.parsing, source_dir, database, pattern, files_per_batch, withdrawn_df
    )


def triggered_refresh(
    job: DocumentJob,
    source_dir: str,
    database: Database,
    pattern: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Ingest pending files and propagate them to every published table.

    If the job's boundary, schema or outputs have changed since the last run, the affected tables are rebuilt
    from their upstream table. Files are not reparsed.
    """
    ingest_documents(job, source_dir, database, pattern, files_per_batch)
    _sync_downstream_tables(job, database)


def withdraw_documents(
    job: DocumentJob, paths: DataFrame | Iterable[str], database: Database
) -> None:
    """Delete these files' rows from the tables `triggered_refresh` maintains and exclude them from future ingestion.

    `job` must match the last refresh, and `paths` may be a DataFrame with a `path` column. Only affected batches
    are rewritten, each committed across all tables together, and nothing is reparsed or re-extracted. If
    interrupted, call it again.
    """
    kind = job.kind
    if not isinstance(paths, DataFrame):
        paths = database.spark.createDataFrame(
            [(path,) for path in paths], "path string"
        )
    parsed = _sync_and_get_parsed_table(job, database)
    database.declare(
        kind.withdrawn_table, paths.select("path").schema, WITHDRAWN_TABLE_COMMENT
    )
    database.insert(
        kind.withdrawn_table,
        paths.select("path").subtract(database.table(kind.withdrawn_table)),
    )
    withdrawn_df = database.table(kind.withdrawn_table)
    *intermediate_stages, publish_steps = job.stages
    tables = [LiveTable(database, step.table) for (step,) in intermediate_stages]
    for (batch_id,) in (
        parsed.rows()
        .join(withdrawn_df, "path", "left_semi")
        .select(BATCH_COLUMN)
        .distinct()
        .collect()
    ):
        dfs = {
            table.name: table.batch(batch_id).join(withdrawn_df, "path", "left_anti")
            for table in tables
        }
        dfs |= {
            step.table: step.build(dfs[kind.payload_table]) for step in publish_steps
        }
        commit_overwrites(
            database,
            kind.prefix,
            [Overwrite(*entry, {BATCH_COLUMN: batch_id}) for entry in dfs.items()],
        )


def compact_batches(
    job: DocumentJob, database: Database, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Compact small batches into batches of up to `files_per_batch` files, leaving the data unchanged."""
    parsed = _sync_and_get_parsed_table(job, database)
    small_batches_df = (
        parsed.rows()
        .groupBy(BATCH_COLUMN)
        .count()
        .filter(F.col("count") <= files_per_batch // 2)
    )
    groups: list[list[int]] = []
    remaining_capacity = 0
    for batch_id, num_files in sorted(small_batches_df.collect()):
        if num_files > remaining_capacity:
            groups.append([])
            remaining_capacity = files_per_batch
        groups[-1].append(batch_id)
        remaining_capacity -= num_files

    tables = [LiveTable(database, step.table) for stage in job.stages for step in stage]
    for group in filter(lambda batch_ids: len(batch_ids) > 1, groups):
        target_partition, *other_partitions = (
            {BATCH_COLUMN: batch_id} for batch_id in group
        )
        dfs = {
            table.name: table.rows()
            .filter(F.col(BATCH_COLUMN).isin(group))
            .drop(BATCH_COLUMN)
            for table in tables
        }
        writes = [
            Overwrite(name, df.hint("rebalance"), target_partition, other_partitions)
            for name, df in dfs.items()
        ]
        commit_overwrites(database, job.kind.prefix, writes)


def chunk_new_documents(
    job: DocumentJob, documents_df: DataFrame, database: Database
) -> None:
    """Split a stream of already parsed documents into records and append them to the record table."""
    step = job.splitting
    append_to_tables(database, [(step.table, step.build(documents_df), step.comment)])


def _recover_pending_writes(job: DocumentJob, database: Database) -> None:
    job.attach(database)
    recover_overwrites(database, job.kind.prefix)


def _sync_and_get_parsed_table(job: DocumentJob, database: Database) -> LiveTable:
    """Sync all downstream tables and return the parsed table. Only a refresh may change a definition."""
    parsed = LiveTable(database, job.kind.parsed_table)
    if "schema" not in parsed.state:
        raise ValueError(f"{parsed.name} is not kept current by a refresh")
    for table, definition in _compute_definition_fingerprints(job).items():
        if LiveTable(database, table).state.get("definition", definition) != definition:
            raise ValueError(
                f"{table} has another definition; use the job of the last refresh, or refresh first"
            )
    _recover_pending_writes(job, database)
    _sync_downstream_tables(job, database)
    return parsed


def _compute_definition_fingerprints(job: DocumentJob) -> dict[str, str]:
    """Return a fingerprint for each table downstream of the parsed table, covering its step and all upstream steps."""
    upstream, fingerprints = "", {}
    for (source,), steps in pairwise(job.stages):
        upstream += source.definition
        for step in steps:
            fingerprints[step.table] = hashlib.sha256(
                (upstream + step.definition).encode()
            ).hexdigest()
    return fingerprints


def _sync_downstream_tables(job: DocumentJob, database: Database) -> None:
    fingerprints = _compute_definition_fingerprints(job)
    for (source,), steps in pairwise(job.stages):
        sync = partial(_sync_table, LiveTable(database, source.table))
        run_concurrently(
            database.spark,
            [partial(sync, step, fingerprints[step.table]) for step in steps],
        )


def _sync_table(source: LiveTable, step: Step, definition: str) -> None:
    table = LiveTable(source.database, step.table)

    @cache
    def build_batch(batch_id: int) -> DataFrame:
        return step.build(repartition_if_small(source.batch(batch_id)))

    if table.state.get("definition") != definition:
        table.define(build_batch(0).schema, step.comment, definition)
    while table.batches < source.batches:
        table.append(
            [
                build_batch(batch_id)
                for batch_id in range(table.batches, source.batches)[:BATCHES_PER_JOB]
            ]
        )
        build_batch.cache_clear()
