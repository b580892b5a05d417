"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch counts non-negative values in geometrically growing buckets, so every quantile has a relative error of
at most `RELATIVE_ACCURACY`. Sketches merge by summing counts. Unlike a sampling sketch, the result is independent
of row order and partitioning, so a task retry cannot change a threshold.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
# Sentinel bucket for the value 0; sorts below the bucket of any positive double.
ZERO_BUCKET = -1_000_000


def build_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Build one sketch of the non-null values per key, as rows of the keys, `bucket` and `count`.

    Each row counts once, or is weighted by the integer column `weight_col` if given.
    """
    bucket = F.coalesce(
        F.ceil(F.log(value_col) / math.log(BUCKET_GROWTH_FACTOR)), F.lit(ZERO_BUCKET)
    )
    count = (F.sum(weight_col) if weight_col else F.count("*")).alias("count")
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count)
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys`, for example to combine several crawls or roll up finer groups."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `count` and estimated quantiles per key. `quantiles` maps output column names to probabilities."""

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            next_acc = F.struct(
                item["bucket"].alias("bucket"),
                (acc["count"] + item["count"]).alias("count"),
            )
            return F.when(
                acc["count"] < probability * F.col("count"), next_acc
            ).otherwise(acc)

        remaining_buckets = F.slice("buckets", 2, F.array_size("buckets"))
        return (
            2
            * F.pow(
                F.lit(BUCKET_GROWTH_FACTOR),
                F.aggregate(remaining_buckets, F.get("buckets", 0), accumulate)[
                    "bucket"
                ],
            )
            / (BUCKET_GROWTH_FACTOR + 1)
        )

    buckets = F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets")
    histograms = (
        merge(sketches, keys).groupBy(*keys).agg(buckets, F.sum("count").alias("count"))
    )
    return histograms.select(
        *keys,
        "count",
        *(
            estimate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
