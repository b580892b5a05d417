"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators import ordered
from docketry.operators.joins import lookup_join
from docketry.sources.scratch import checkpoint_to_parquet


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `median` and count (`num_rows`) of the non-null values for each non-null key.

    For an even count, the median is the lower middle value. Spark's exact percentile collects a group's values
    in one buffer, so this uses a cumulative histogram instead. The result is checkpointed so that downstream
    joins can be planned from its actual size.
    """
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_rows").alias("num_rows"))
    cumulative = ordered.scan(
        histogram, keys, [value_col], _through=ordered.running_sum(F.col("_rows"))
    )
    cumulative_with_sizes = lookup_join(cumulative, group_sizes, keys, origin=histogram)
    median_rank = F.ceil(F.col("num_rows") / 2)
    cumulative_count = F.col("_through")
    medians = cumulative_with_sizes.filter(
        median_rank.between(cumulative_count - F.col("_rows") + 1, cumulative_count)
    )
    return checkpoint_to_parquet(
        medians.select(*keys, F.col(value_col).alias("median"), "num_rows")
    )
