"""Summaries of the repair order tables. Every table in the database must have a source file column."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import exact_sum, or_zero
from docketry.quality.expectations import (
    FAILED_EXPECTATIONS_COLUMN,
    quarantine_table_name,
    review_table_name,
)
from docketry.sources.catalog import Database

RECORD_KEYS = ["source_file", "ro_number"]


def summarize_published_orders(database: Database) -> DataFrame:
    """Return the published orders with their line and part counts."""
    orders = summary = database.table("repair_orders")
    count_tables = {"num_lines": "service_lines", "num_parts": "parts_detail"}
    for name, table in count_tables.items():
        summary = summary.join(
            database.table(table).groupBy(*RECORD_KEYS).agg(F.count("*").alias(name)),
            RECORD_KEYS,
            "left",
        )
    return summary.select(
        *orders.columns, *(or_zero(name).alias(name) for name in count_tables)
    )


def read_scheduled_lines(database: Database) -> DataFrame:
    """Return each `SCHEDULED_ORDERS` line with its order's fields, plus one row per order without lines."""
    orders = summarize_published_orders(database).select(
        *RECORD_KEYS, "vin", "total_due", "opened", "tag", "num_parts"
    )
    line_columns = [
        "line_position",
        "line_number",
        "op_code",
        "technician",
        "line_subtotal",
        "bay",
    ]
    return orders.join(
        database.table("service_lines").select(*RECORD_KEYS, *line_columns),
        RECORD_KEYS,
        "left",
    )


def read_expectation_outcomes(database: Database) -> DataFrame:
    """Return published and quarantined `CHECKED_ORDERS` orders and lines with failed expectations and review flags."""

    def read_outcomes(
        table: str, amount_column: str, *position_columns: str
    ) -> DataFrame:
        df = database.table(table).unionByName(
            database.table(quarantine_table_name(table)), allowMissingColumns=True
        )
        return df.select(
            F.lit(table).alias("table_name"),
            *RECORD_KEYS,
            *position_columns,
            F.col(amount_column).alias("amount"),
            F.concat_ws(",", F.sort_array(FAILED_EXPECTATIONS_COLUMN)).alias("broken"),
            F.isnotnull(FAILED_EXPECTATIONS_COLUMN).alias("quarantined"),
        )

    review_flags = database.table(review_table_name("repair_orders")).select(
        *RECORD_KEYS, F.lit(True).alias("needs_review")
    )
    orders = read_outcomes("repair_orders", "total_charges").join(
        review_flags, RECORD_KEYS, "left"
    )
    lines = read_outcomes("service_lines", "line_subtotal", "line_position")
    return lines.unionByName(orders, allowMissingColumns=True).fillna(
        False, "needs_review"
    )


def count_rows_per_file(database: Database) -> DataFrame:
    """Return per-table row counts and the sum of line subtotals for each `path` in any of the six tables."""
    tables = {
        "num_parsed": ("ro_documents_parsed", "path"),
        "num_records": ("ro_elements_chunked", "path"),
        "num_payloads": ("ro_extracted", "path"),
        "num_orders": ("repair_orders", "source_file"),
        "num_lines": ("service_lines", "source_file", "line_subtotal"),
        "num_parts": ("parts_detail", "source_file"),
    }
    tagged_dfs = (
        database.table(table).select(
            F.col(path_column).alias("path"),
            F.lit(True).alias(count_column),
            *extra_columns,
        )
        for count_column, (table, path_column, *extra_columns) in tables.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    total = exact_sum("line_subtotal").double().alias("sum_line_subtotal")
    return combined.groupBy("path").agg(
        *(F.count(count_column).alias(count_column) for count_column in tables), total
    )
