"""Train and apply the models on a directory of repair shop datasets, holding out 20% of the labels."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.learning import elements, headers, lines
from docketry.operators.sizing import repartition_if_small
from docketry.plans.documents import DocumentJob
from docketry.presets import REPAIR_ORDERS
from docketry.sources.catalog import Database
from docketry.sources.datasets import read_dataset, read_datasets

LABELED_FIELDS = (
    "vin",
    "miles_in",
    "service_advisor",
    "total_charges",
    "sales_tax",
    "total_due",
)
CUE_TABLE = (
    "ro_learned_cues",
    "How reliably each cue marks a field in the layouts that were keyed by hand",
)


def learn_header_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract six header fields from every order's text, regardless of layout."""
    records, ground_truth = read_datasets(
        spark, data_dir, "record_texts", "keyed_values"
    )
    return headers.learn_header_extraction(
        repartition_if_small(records),
        ground_truth,
        REPAIR_ORDERS,
        LABELED_FIELDS,
        _is_held_out_order(),
    )


def mixed_layouts_to_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish orders from all layouts, falling back to learned cues where the declared labels fail.

    Cues are learned only if the cue table does not exist yet. Returns every record with its published
    values and the `by_rules`, `published` and `held_out` flags.
    """
    database, (table, comment) = database or Database.scratch(spark), CUE_TABLE
    records = read_dataset(spark, data_dir, "record_texts")
    database.attach([CUE_TABLE])
    if not database.has(table):
        ground_truth = read_dataset(spark, data_dir, "keyed_values").filter(
            ~_is_held_out_order()
        )
        database.materialize(
            table,
            headers.learn_cues(
                repartition_if_small(records), ground_truth, REPAIR_ORDERS
            ),
            comment,
        )
    extract = partial(
        headers.extract_with_cues,
        cues=database.table(table),
        field_names=LABELED_FIELDS,
    )
    DocumentJob(REPAIR_ORDERS, extract=extract).extract_and_publish(records, database)

    record_key = ["source_file", "ro_number"]
    extracted = database.table(REPAIR_ORDERS.payload_table).withColumnRenamed(
        "path", "source_file"
    )
    orders = database.table("repair_orders")
    return extracted.join(
        orders.withColumn("published", F.lit(True)), record_key, "left"
    ).select(
        *record_key,
        *orders.drop(*record_key).columns,
        "by_rules",
        F.isnotnull("published").alias("published"),
        _is_held_out_order().alias("held_out"),
    )


def learn_element_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every layout element."""
    return elements.learn_element_types(
        read_dataset(spark, data_dir, "layout_elements"), F.col("element_id") % 5 == 0
    )


def learn_operation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an operation code for every service line."""
    return lines.learn_operation_codes(
        repartition_if_small(read_dataset(spark, data_dir, "ro_lines")),
        _is_held_out_order(),
    )


def learn_pay_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a pay type for every service line."""
    orders, service_lines = read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    return lines.learn_pay_types(
        orders, repartition_if_small(service_lines), _is_held_out_order()
    )


def learn_labor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the labor hours for every service line."""
    return lines.learn_labor_hours(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines"), _is_held_out_order()
    )


def _is_held_out_order() -> Column:
    return F.right("ro_number", F.lit(1)).isin("0", "5")
