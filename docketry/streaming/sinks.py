"""Three streaming table sinks. Each resumes from the table's checkpoint, processes all available data and stops."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from docketry.sources.catalog import Database


def append_to_tables(
    database: Database, streams: Sequence[tuple[str, DataFrame, str]]
) -> None:
    """Append each `(table, stream_df, comment)` with exactly-once semantics, running the streams concurrently.

    Spark's file sink logs the files of every committed batch, so readers never see output from an interrupted
    batch, and a replayed batch is skipped.
    """
    writers = {}
    for table, stream_df, comment in streams:
        database.declare(table, stream_df.schema, comment)
        writers[table] = stream_df.writeStream.format("parquet").option(
            "path", database.folder(table)
        )
    _run_streams_to_completion(database, writers)


def replace_table(
    database: Database, table: str, agg_df: DataFrame, comment: str
) -> None:
    """Overwrite a small table of streaming aggregates after every micro-batch. Replays are idempotent."""
    database.declare(table, agg_df.schema, comment)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.repartition(1).write.insertInto(
            database.qualified(table), overwrite=True
        )

    _run_streams_to_completion(
        database,
        {table: agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)},
    )


def apply_batches(
    database: Database,
    table: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each micro-batch and its ID. It must be idempotent, as batches can be replayed."""
    _run_streams_to_completion(
        database, {table: stream_df.writeStream.foreachBatch(process_batch)}
    )


def _run_streams_to_completion(
    database: Database, writers: dict[str, DataStreamWriter]
) -> None:
    queries = []
    with _stream_defaults(database.spark):
        try:
            for table, writer in writers.items():
                triggered_writer = writer.trigger(availableNow=True)
                queries.append(
                    triggered_writer.start(
                        checkpointLocation=database.progress_folder(table)
                    )
                )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
    for table in filter(database.has, writers):
        database.refresh(table)


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that the session has not set."""
    defaults = {
        # Without a watermark, state grows with the history, so keep it on disk instead of on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Spark would otherwise launch one task per file in a batch just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
