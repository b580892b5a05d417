"""Size-based heuristics for partitioning, broadcasting and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Below this size a scan may leave cores idle, because Parquet cannot be split within a row group.
NARROW_BYTES_PER_CORE = 64 << 20
MIN_BYTES_PER_TASK = 64 << 10

# A task that deduplicates and sorts holds several copies of its rows in memory.
SHUFFLED_BYTES_PER_TASK = 64 << 20
BYTES_PER_FIELD = 16
# The ratio of in-memory size to on-disk size rarely gets this high.
HIGH_COMPRESSION = 64

# Even a tiny file has overhead: object store requests, or several executor process forks on a local disk.
INPUT_BYTES_PER_FILE = 8 << 20

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions `rows` needs to keep each one small, with a minimum of one per core.

    Compressed file size is a poor predictor of in-memory size, so all but small inputs are measured in a separate
    pass. Each field counts as a fixed size, and string and binary fields add their byte length.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(rows) * HIGH_COMPRESSION <= num_cores * SHUFFLED_BYTES_PER_TASK:
        return num_cores
    length_sums = [
        F.sum(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    sizes = rows.agg(
        F.count("*") * len(rows.columns) * BYTES_PER_FIELD, *length_sums
    ).first()
    return max(
        num_cores, -(-sum(size or 0 for size in sizes) // SHUFFLED_BYTES_PER_TASK)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    if size_bytes >= num_cores * NARROW_BYTES_PER_CORE or num_partitions <= 2 * max(
        len(rows._jdf.inputFiles()), 1
    ):
        return rows
    return rows.repartition(num_partitions)


def coalesce_for_write(rows: DataFrame, origin: DataFrame) -> DataFrame:
    """Coalesce before a write, so a small `origin` does not produce one small file per shuffle partition.

    `origin` is the stored input that `rows` is derived from. The target is at least one partition per core, and
    large inputs are left unchanged.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        -(-estimated_bytes(origin) // INPUT_BYTES_PER_FILE),
    )
    return (
        rows.coalesce(num_partitions)
        if num_partitions < shuffle_partitions(spark)
        else rows
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    With Spark's default, each task holds several copies of a 64 MiB batch in off-heap memory.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
