"""Parts usage and margin reports. Cost and sale amounts are row totals, not unit prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import exact_sum, ratio
from docketry.operators.joins import lookup_join, top_n_per_key
from docketry.reports.orders import deduplicate_order_headers


def identified_parts(parts: DataFrame) -> DataFrame:
    """Return parts with a non-null part number. Blank part numbers are kept."""
    return parts.filter(F.isnotnull("part_number"))


def top_parts(parts: DataFrame, count: int = 20) -> DataFrame:
    """Return the top parts by quantity with their sales, breaking ties by ascending part number and description."""
    return (
        identified_parts(parts)
        .groupBy("part_number", "part_description")
        .agg(
            F.sum("quantity").alias("total_qty"),
            exact_sum("part_sale").rounded().alias("total_sale"),
        )
        .orderBy(F.desc("total_qty"), "part_number", "part_description")
        .limit(count)
    )


def parts_margin(parts: DataFrame) -> DataFrame:
    """Compute cost, sales, margin and the number of below-cost sales per part number."""
    cost = F.col("part_cost")
    sale = F.col("part_sale")
    margin = exact_sum(sale) - exact_sum(cost)
    return (
        parts.filter((F.col("part_number") != "") & cost.isNotNull() & sale.isNotNull())
        .groupBy("part_number")
        .agg(
            F.count("*").alias("num_uses"),
            exact_sum(cost).double().alias("total_cost"),
            exact_sum(sale).double().alias("total_sale"),
            margin.double().alias("margin"),
            ratio(margin, exact_sum(sale)).alias("margin_rate"),
            F.count_if((cost > 0) & (sale < cost)).alias("num_below_cost"),
        )
    )


def top_parts_per_model(
    orders: DataFrame, parts: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top parts by quantity for each vehicle model, for inventory planning."""
    order_quantities = (
        parts.filter((F.col("part_number") != "") & F.isnotnull("quantity"))
        .groupBy("ro_number", "part_number")
        .agg(F.sum("quantity").alias("quantity"))
    )
    usage_by_model = (
        lookup_join(
            order_quantities,
            deduplicate_order_headers(orders, "make", "model"),
            ["ro_number"],
            origin=parts,
        )
        .groupBy("make", "model", "part_number")
        .agg(F.sum("quantity").alias("total_qty"), F.count("*").alias("num_ros"))
    )
    ranked = top_n_per_key(
        usage_by_model,
        ["make", "model"],
        [F.desc("total_qty"), "part_number"],
        count,
        "part_rank",
    )
    return ranked.select(
        "make", "model", "part_rank", "part_number", "total_qty", "num_ros"
    )
