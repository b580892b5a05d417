"""Subtotals at every level of a hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_subtotals(
    df: DataFrame, hierarchy: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Roll up `df` over `hierarchy`, adding a `level` column with the number of active grouping columns.

    `level` distinguishes subtotal rows from null values in the data.
    Unlike `DataFrame.rollup`, this returns a grand total even for empty input.
    """
    grouping_sets = [list(hierarchy[:depth]) for depth in range(1, len(hierarchy) + 1)]
    level = sum(1 - F.grouping(name) for name in hierarchy).cast("int")
    subtotals = df.groupingSets(grouping_sets, *hierarchy).agg(
        level.alias("level"), *aggregations
    )
    grand_total = df.agg(F.lit(0).alias("level"), *aggregations)
    combined = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return combined.select("level", *hierarchy, *grand_total.columns[1:])
