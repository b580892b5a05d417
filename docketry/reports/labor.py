"""Reports on technician productivity, labor margins and labor hour outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import exact_sum, ratio
from docketry.operators.joins import lookup_join
from docketry.operators.medians import exact_medians


def technician_productivity(lines: DataFrame) -> DataFrame:
    """Count operations and sum hours per non-null technician, sorted by hours descending."""
    return (
        lines.filter(F.isnotnull("technician"))
        .groupBy("technician")
        .agg(
            F.count("*").alias("num_operations"),
            exact_sum("labor_hours").rounded(1).alias("total_hours"),
        )
        .orderBy(F.desc("total_hours"), "technician")
    )


def labor_margin_by_operation(lines: DataFrame) -> DataFrame:
    """Compute labor revenue net of discounts, margin and effective hourly rate per operation and pay type."""
    total_hours = exact_sum("labor_hours")
    net_labor = exact_sum("labor_subtotal") - exact_sum("labor_discount").or_zero()
    return (
        lines.filter(
            F.isnotnull("labor_hours")
            & F.isnotnull("labor_subtotal")
            & F.isnotnull("labor_cost")
        )
        .groupBy("op_code", "pay_type")
        .agg(
            F.count("*").alias("num_lines"),
            total_hours.double().alias("total_hours"),
            net_labor.double().alias("net_labor"),
            (net_labor - exact_sum("labor_cost")).double().alias("margin"),
            ratio(net_labor, total_hours).alias("effective_rate"),
        )
    )


def labor_hours_outliers(
    lines: DataFrame, factor: float = 4, min_group_size: int = 10
) -> DataFrame:
    """Return lines whose labor hours exceed `factor` times the median for their operation.

    Only lines with positive hours are considered, and an operation needs at least `min_group_size` of them.
    """
    labor_lines = lines.filter(
        (F.col("labor_hours") > 0) & (F.col("op_code") != "")
    ).select("ro_number", "line_number", "op_code", "technician", "labor_hours")
    operation_medians = (
        exact_medians(labor_lines, ["op_code"], "labor_hours")
        .withColumnsRenamed({"median": "median_hours", "num_rows": "num_peers"})
        .filter(F.col("num_peers") >= min_group_size)
    )
    return (
        lookup_join(labor_lines, operation_medians, ["op_code"])
        .filter(F.col("labor_hours") > factor * F.col("median_hours"))
        .select(*labor_lines.columns, "median_hours", "num_peers")
    )
