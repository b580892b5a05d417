"""Order and service line listings, and the denormalized tables built from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import Amount, exact_sum, or_zero
from docketry.operators.joins import skew_join, max_row_per_key, lookup_join
from docketry.presets.repair_orders import CUSTOMER


def deduplicate_order_headers(orders: DataFrame, *columns: str) -> DataFrame:
    """Keep the header with the greatest `source_file` per order, returning `ro_number` and `columns`."""
    projected = orders.select("ro_number", "source_file", *columns)
    return max_row_per_key(projected, ["ro_number"], ["source_file"]).drop(
        "source_file"
    )


def all_orders(orders: DataFrame) -> DataFrame:
    """Return all orders, sorted lexicographically by order number.

    `source_file` breaks ties, which lets the sort split a hot key across partitions.
    """
    return orders.orderBy("ro_number", "source_file")


def order_summary(orders: DataFrame) -> DataFrame:
    """Return each order's vehicle, advisor and totals, sorted lexicographically by order number."""
    return all_orders(orders).select(
        "ro_number",
        "vehicle_year",
        "make",
        "model",
        "service_advisor",
        "total_charges",
        "total_due",
    )


def lines_by_pay_type(lines: DataFrame, pay_type: str = CUSTOMER) -> DataFrame:
    """Return the service lines that match `pay_type` exactly."""
    return lines.filter(F.col("pay_type") == pay_type)


def join_orders_lines(
    orders: DataFrame, lines: DataFrame, on: tuple[str, ...] = ("ro_number",)
) -> DataFrame:
    """Join each service line to every header of its order. Include `source_file` in `on` if the lines have it."""
    if "source_file" not in on:
        lines = lines.drop("source_file")
    line_columns = [name for name in lines.columns if name not in on]
    return skew_join(lines, orders, on).select(*orders.columns, *line_columns)


def service_line_facts(
    orders: DataFrame, lines: DataFrame, parts: DataFrame
) -> DataFrame:
    """Return one row per distinct service line, with its vehicle, advisor and totals over deduplicated parts."""
    line_keys = ["ro_number", "line_number"]
    line_columns = [
        *line_keys,
        "pay_type",
        "op_code",
        "technician",
        "labor_hours",
        "line_subtotal",
    ]
    header_columns = ["vehicle_year", "make", "model", "service_advisor"]
    part_totals = (
        parts.filter(F.isnotnull("line_number"))
        .distinct()
        .groupBy(*line_keys)
        .agg(
            F.count("*").alias("parts"),
            exact_sum("part_cost").alias("cost"),
            exact_sum("part_sale").alias("sale"),
        )
    )
    lines_with_parts = lookup_join(
        lines.distinct().select(*line_columns),
        part_totals,
        line_keys,
        "left",
        origin=lines,
    )
    facts = lookup_join(
        lines_with_parts,
        deduplicate_order_headers(orders, *header_columns),
        ["ro_number"],
        "left",
        origin=lines,
    )
    return facts.select(
        *line_columns,
        *header_columns,
        or_zero("parts").alias("num_parts"),
        Amount.stored("cost").or_zero().double().alias("parts_cost"),
        Amount.stored("sale").or_zero().double().alias("parts_sale"),
    )
