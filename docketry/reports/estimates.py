"""Approximate dashboard metrics over the full history, computed with mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import or_zero
from docketry.functions.text import normalize_identifier
from docketry.reports.levels import with_subtotals

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_orders_by_operation(
    lines: DataFrame, standard_error: float = 0.02
) -> DataFrame:
    """Count lines and estimate distinct orders per pay type and operation. Duplicates do not affect the estimate."""
    return lines.groupBy("pay_type", "op_code").agg(
        F.count("*").alias("num_lines"),
        F.approx_count_distinct("ro_number", standard_error).alias("approx_ros"),
    )


def approx_line_value_percentiles(
    lines: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate line value percentiles per pay type, with a relative rank error of at most 1 / `accuracy`."""
    percentiles = F.percentile_approx(
        "line_subtotal", list(PERCENTILES.values()), accuracy
    )
    return (
        lines.filter(F.isnotnull("line_subtotal"))
        .groupBy("pay_type")
        .agg(
            F.count("*").alias("num_lines"),
            F.min("line_subtotal").alias("min_value"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("line_subtotal").alias("max_value"),
        )
    )


def approx_frequent_parts(
    parts: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find part numbers that appear in at least `min_share` of the rows, using a single-pass frequent-items sketch.

    The count error is less than half of `error` times the row count. The threshold is lowered from `min_share`
    by that margin, so no frequent part is missed and none below `min_share - error` is reported.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    threshold = min_share - error / 2
    sketch = F.expr(
        f"approx_top_k(part_number, {math.ceil(1 / (min_share - error))}, {math.ceil(8 / error)})"
    )
    return (
        parts.filter(F.isnotnull("part_number"))
        .agg(sketch.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("part_number", "approx_uses"), "total_rows")
        .filter(F.col("approx_uses") >= threshold * F.col("total_rows"))
    )


def vehicle_summaries(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count orders with a VIN and build a HyperLogLog sketch of those VINs per make and model."""
    return (
        orders.select("make", "model", normalize_identifier("vin").alias("vin"))
        .filter(F.isnotnull("vin"))
        .groupBy("make", "model")
        .agg(
            F.count("*").alias("num_orders"),
            F.hll_sketch_agg("vin", lg_config_k).alias("vehicles"),
        )
    )


def approx_vehicle_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per model, per make and overall from any union of `vehicle_summaries` outputs."""
    return with_subtotals(
        summaries,
        ["make", "model"],
        or_zero(F.sum("num_orders")).alias("num_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("approx_vehicles"),
    )
