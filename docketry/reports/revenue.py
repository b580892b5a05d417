"""Revenue reports by advisor, vehicle and pay type.

Lines are pre-aggregated to one row per order before joining to the headers, so an order with very many lines
does not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import Amount, exact_sum, or_zero, ratio
from docketry.presets.repair_orders import CUSTOMER, INTERNAL, PAY_TYPES, WARRANTY
from docketry.reports.levels import with_subtotals
from docketry.reports.orders import lines_by_pay_type, deduplicate_order_headers

VEHICLE_COLUMNS = ["make", "model", "vehicle_year"]


def revenue_by_advisor(
    orders: DataFrame, lines: DataFrame, pay_type: str = CUSTOMER
) -> DataFrame:
    """Compute order count and revenue per advisor for one pay type, sorted by revenue descending.

    Headers are not deduplicated, so a line's revenue is counted once per matching header.
    """
    order_totals = (
        lines_by_pay_type(lines, pay_type)
        .groupBy("ro_number")
        .agg(exact_sum("line_subtotal").alias("value"))
    )
    header_counts = orders.groupBy("ro_number", "service_advisor").agg(
        F.count("*").alias("num_headers")
    )
    return (
        header_counts.join(order_totals, "ro_number")
        .groupBy("service_advisor")
        .agg(
            F.count("*").alias("num_ros"),
            (Amount.stored("value") * F.col("num_headers"))
            .sum()
            .rounded()
            .alias("customer_revenue"),
        )
        .orderBy(F.desc("customer_revenue"), "service_advisor")
    )


def work_mix_by_pay_type(lines: DataFrame) -> DataFrame:
    """Compute line count, order count and total value per pay type, sorted by value descending.

    Null and unrecognized pay types form their own groups.
    """
    return (
        lines.groupBy("pay_type")
        .agg(
            F.count("*").alias("num_lines"),
            F.count_distinct("ro_number").alias("num_ros"),
            exact_sum("line_subtotal").rounded().alias("total_value"),
        )
        .orderBy(F.desc("total_value"), "pay_type")
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up order counts, charges and amounts due from make, model and year (level 3) to a grand total (level 0)."""
    amount_columns = ["total_charges", "total_due"]
    model_year_totals = (
        deduplicate_order_headers(orders, *VEHICLE_COLUMNS, *amount_columns)
        .groupBy(*VEHICLE_COLUMNS)
        .agg(
            F.count("*").alias("num_ros"),
            *(exact_sum(name).alias(name) for name in amount_columns),
        )
    )
    return with_subtotals(
        model_year_totals,
        VEHICLE_COLUMNS,
        or_zero(F.sum("num_ros")).alias("num_ros"),
        *(Amount.stored(name).sum().double().alias(name) for name in amount_columns),
    )


def warranty_share_by_model(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pivot deduplicated line values by pay type and compute the warranty share per model and year."""
    pay_type = F.col("pay_type")
    pay_type_by_column = {
        "customer_value": CUSTOMER,
        "internal_value": INTERNAL,
        "warranty_value": WARRANTY,
    }
    order_totals = (
        lines.filter(pay_type.isin(*PAY_TYPES))
        .distinct()
        .groupBy("ro_number")
        .agg(
            *(
                _sum_subtotals_where(pay_type == code).alias(name)
                for name, code in pay_type_by_column.items()
            )
        )
    )
    customer_total, internal_total, warranty_total = (
        Amount.stored(name).sum() for name in pay_type_by_column
    )
    return (
        order_totals.join(
            deduplicate_order_headers(orders, *VEHICLE_COLUMNS), "ro_number"
        )
        .groupBy(*VEHICLE_COLUMNS)
        .agg(
            F.count("*").alias("num_ros"),
            *(
                Amount.stored(name).sum().double().alias(name)
                for name in pay_type_by_column
            ),
            ratio(
                warranty_total, customer_total + internal_total + warranty_total
            ).alias("warranty_share"),
        )
    )


def zero_due_work_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the value of work on orders with a zero amount due, which is normal for warranty and internal orders."""
    pay_type = F.col("pay_type")
    aggregations = {
        "warranty_value": _sum_subtotals_where(pay_type == WARRANTY),
        "internal_value": _sum_subtotals_where(pay_type == INTERNAL),
        "other_value": _sum_subtotals_where(
            pay_type.isNull() | ~pay_type.isin(WARRANTY, INTERNAL)
        ),
        "work_value": _sum_subtotals_where(F.lit(True)),
    }
    order_totals = (
        lines.distinct()
        .groupBy("ro_number")
        .agg(
            F.count("*").alias("num_lines"),
            *(amount.double().alias(name) for name, amount in aggregations.items()),
        )
    )
    headers = deduplicate_order_headers(orders, "service_advisor", "total_due")
    return (
        headers.filter(F.col("total_due") == 0)
        .drop("total_due")
        .join(order_totals, "ro_number")
    )


def _sum_subtotals_where(condition: Column) -> Amount:
    return exact_sum(F.when(condition, F.col("line_subtotal"))).or_zero()
