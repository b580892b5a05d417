"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from docketry.operators.sizing import fits_broadcast, shuffle_partitions

ROWS_PER_TASK = 50_000


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join whose left side may have hot keys.

    If `right` is small enough for Spark to broadcast, nothing is shuffled and skew is harmless. Otherwise the
    hot keys are salted. AQE skew join handling is not enough here: it skips joins with an input that is
    already partitioned by the join key, as every per-key aggregate is.
    """
    if fits_broadcast(right):
        return left.join(right, list(on), how)
    return salted_join(left, right, on, how, origin)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join by spreading each hot key's left rows across salt buckets and replicating its right rows to each.

    Only the most frequent keys are salted, at most one per shuffle partition, which bounds the broadcast size.
    Any other key holds less than one partition's share of the rows and is joined without salting.

    Keys are counted in a separate pass. If `left` is expensive to compute, pass its stored source as `origin`
    and only the key columns of that source are read. The counts never affect the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Salting supports inner and left joins, not {how!r}")
    on = list(on)
    num_partitions = shuffle_partitions(left.sparkSession)
    num_rows = F.col("count")
    hot_keys = F.broadcast(
        (left if origin is None else origin)
        .groupBy(*on)
        .count()
        .filter(num_rows > rows_per_task)
        .orderBy(num_rows.desc(), *on)
        .limit(num_partitions)
        .select(
            F.struct(*on).alias("_key"),
            F.least(F.ceil(num_rows / rows_per_task), F.lit(4 * num_partitions)).alias(
                "_ways"
            ),
        )
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        annotated = df.withColumn("_key", F.struct(*on)).join(hot_keys, "_key", "left")
        return annotated.select(*df.columns, salt.alias("_salt"))

    salted_left = with_salt(left, _assign_salt(left, num_salts))
    replicated_right = with_salt(right, _explode_salts(num_salts))
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner equi-join that tolerates hot keys on either or both sides.

    Hot keys are identified by their output row count. Each hot key's output is partitioned into a grid of
    roughly square cells: each side is salted along one dimension and replicated along the other. As in
    `salted_join`, at most one key per shuffle partition is salted.
    """
    on = list(on)
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, on)
    num_partitions = shuffle_partitions(left.sparkSession)
    left_count = F.col("_lefts").cast("double")
    right_count = F.col("_rights").cast("double")
    num_cells = F.least(
        F.ceil(left_count * right_count / rows_per_task), F.lit(4 * num_partitions)
    )
    num_left_salts = F.least(
        F.ceil(F.sqrt(num_cells * left_count / right_count)), num_cells
    )
    hot_keys = F.broadcast(
        left.groupBy(*on)
        .agg(F.count("*").alias("_lefts"))
        .join(right.groupBy(*on).agg(F.count("*").alias("_rights")), on)
        .filter(num_cells > 1)
        .orderBy((left_count * right_count).desc(), *on)
        .limit(num_partitions)
        .select(
            *on,
            num_left_salts.alias("_across"),
            F.ceil(num_cells / num_left_salts).alias("_down"),
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        annotated = df.join(hot_keys, on, "left").fillna(1, [salt_col, replica_col])
        return annotated.withColumn(
            salt_col, _assign_salt(df, F.col(salt_col))
        ).withColumn(replica_col, _explode_salts(F.col(replica_col)))

    salt_cols = ["_across", "_down"]
    return (
        salt_and_replicate(left, *salt_cols)
        .join(salt_and_replicate(right, *reversed(salt_cols)), [*on, *salt_cols])
        .drop(*salt_cols)
    )


def _assign_salt(df: DataFrame, num_salts: Column) -> Column:
    """The input partition separates identical copies of a row and, unlike a random salt, survives a retry."""
    scalar_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return F.when(
        num_salts > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), *scalar_cols), num_salts),
    ).otherwise(0)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(max_row.alias("_row")).select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`.

    Spark turns the filter into a limit on both sides of the shuffle, so a task sends at most `n` rows per key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)
