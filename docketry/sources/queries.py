"""Queries that materialize catalog tables from a folder of workshop datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.money import exact_sum
from docketry.sources.catalog import Database
from docketry.sources.datasets import read_dataset

CUSTOMER_PAY_SUMMARY_SQL = """
    SELECT op_code, count(*) AS num_lines, sum(line_subtotal) AS total_value
    FROM {lines} WHERE pay_type = 'CUST' GROUP BY op_code"""


def materialize_table(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Create a customer-pay summary in SQL, overwrite it from Python to cover all lines, and read it back."""
    database = database or Database.scratch(spark)
    table = "operation_totals"
    lines_df = read_dataset(spark, data_dir, "ro_lines")

    def summarize_all_lines() -> DataFrame:
        total_value = exact_sum("line_subtotal").double()
        return lines_df.groupBy("op_code").agg(
            F.count("*").alias("num_lines"), total_value.alias("total_value")
        )

    database.materialize(
        table,
        database.sql(CUSTOMER_PAY_SUMMARY_SQL, lines=lines_df),
        "One row per operation code",
    )
    database.materialize(table, summarize_all_lines)
    return database.table(table).withColumn(
        "table_comment", F.lit(database.comment(table))
    )


def scan_table(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Save the repair order history as a table and query it with SQL by its unqualified name."""
    database = database or Database.scratch(spark)
    database.materialize(
        "repair_orders",
        read_dataset(spark, data_dir, "ro_headers"),
        "Orders published earlier",
    )
    return database.sql("SELECT * FROM repair_orders")
