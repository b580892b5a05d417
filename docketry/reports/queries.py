"""Entry points that run each report against a directory of workshop datasets."""

from pyspark.sql import DataFrame, SparkSession

from docketry.reports import estimates, labor, orders, parts, revenue, vehicles
from docketry.sources.catalog import Database
from docketry.sources.datasets import read_dataset, read_datasets


def all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, sorted by order number."""
    return orders.all_orders(read_dataset(spark, data_dir, "ro_headers"))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's vehicle, advisor and totals, sorted by order number."""
    return orders.order_summary(read_dataset(spark, data_dir, "ro_headers"))


def lines_by_pay_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-pay service lines."""
    return orders.lines_by_pay_type(read_dataset(spark, data_dir, "ro_lines"))


def join_orders_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each service line to its order's vehicle, advisor and totals."""
    return orders.join_orders_lines(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )


def service_line_facts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Materialize a denormalized table of lines, orders and parts for dashboards, without double counting."""
    facts = orders.service_line_facts(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines", "ro_parts")
    )
    comment = "Each distinct service line with its vehicle, advisor and part totals"
    return (database or Database.scratch(spark)).materialize(
        "service_line_facts", facts, comment
    )


def revenue_by_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-pay revenue and order counts per service advisor."""
    return revenue.revenue_by_advisor(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )


def work_mix_by_pay_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, order count and total value per pay type."""
    return revenue.work_mix_by_pay_type(read_dataset(spark, data_dir, "ro_lines"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order counts, charges and amounts due by make, model and year, with subtotals."""
    return revenue.revenue_rollup(read_dataset(spark, data_dir, "ro_headers"))


def warranty_share_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warranty share of line value per model and year."""
    return revenue.warranty_share_by_model(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )


def zero_due_work_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of work on orders with a zero amount due."""
    return revenue.zero_due_work_value(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )


def technician_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations and sum labor hours per technician."""
    return labor.technician_productivity(read_dataset(spark, data_dir, "ro_lines"))


def labor_margin_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labor revenue, margin and hourly rate per operation and pay type."""
    return labor.labor_margin_by_operation(read_dataset(spark, data_dir, "ro_lines"))


def labor_hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose labor hours far exceed the median for their operation."""
    return labor.labor_hours_outliers(read_dataset(spark, data_dir, "ro_lines"))


def identified_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parts with a non-null part number."""
    return parts.identified_parts(read_dataset(spark, data_dir, "ro_parts"))


def top_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 parts by quantity, with their sales."""
    return parts.top_parts(read_dataset(spark, data_dir, "ro_parts"))


def parts_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost, sales and margin per part number."""
    return parts.parts_margin(read_dataset(spark, data_dir, "ro_parts"))


def top_parts_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five parts by quantity for each vehicle model."""
    return parts.top_parts_per_model(
        *read_datasets(spark, data_dir, "ro_headers", "ro_parts")
    )


def vehicle_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each vehicle's visits in odometer order, with miles between visits and cumulative amount due."""
    return vehicles.vehicle_service_history(read_dataset(spark, data_dir, "ro_headers"))


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations repeated on the same vehicle within 1,000 miles."""
    return vehicles.repeat_repairs(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )


def approx_orders_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per pay type and operation."""
    return estimates.approx_orders_by_operation(
        read_dataset(spark, data_dir, "ro_lines")
    )


def approx_line_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line value percentiles per pay type."""
    return estimates.approx_line_value_percentiles(
        read_dataset(spark, data_dir, "ro_lines")
    )


def approx_frequent_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent part numbers with estimated counts."""
    return estimates.approx_frequent_parts(read_dataset(spark, data_dir, "ro_parts"))


def approx_vehicle_counts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Materialize a VIN sketch per model, then merge the sketches to estimate distinct vehicles per rollup level."""
    summaries = estimates.vehicle_summaries(read_dataset(spark, data_dir, "ro_headers"))
    comment = "Order count and a sketch of the distinct VINs per make and model"
    materialized = (database or Database.scratch(spark)).materialize(
        "vehicle_summaries", summaries, comment
    )
    return estimates.approx_vehicle_counts(materialized)
