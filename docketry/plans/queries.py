"""Batch jobs that run on a directory of workshop datasets.

Functions that accept a `database` write their tables to it, defaulting to a new scratch database, and return
results read back from those tables.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import payloads
from docketry.functions.arrays import count_items
from docketry.functions.money import exact_sum, or_zero
from docketry.operators import backends
from docketry.operators.example_backends import page_parser, skimming_extractor
from docketry.operators.parsing import parse_text
from docketry.operators.sizing import repartition_if_small
from docketry.plans.documents import DocumentJob, Step
from docketry.plans.publishing import route_extractions
from docketry.presets import INVOICES, REPAIR_ORDERS, SCANNED_ORDERS, SCHEDULING
from docketry.reports.revenue import revenue_by_advisor
from docketry.schema import Field
from docketry.sources.catalog import Database
from docketry.sources.datasets import read_dataset

JOB = DocumentJob(REPAIR_ORDERS)
TRACEABLE_JOB = DocumentJob(REPAIR_ORDERS.with_source_files())
SCANNED_JOB = DocumentJob(SCANNED_ORDERS.with_source_files())

# Options passed to the example parser.
PARSER_OPTIONS = {"version": "2.0", "descriptionElementTypes": "*"}


def parsed_documents_to_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Rebuild the tables from stored parser output and return each order with its line count and line total."""
    database = database or Database.scratch(spark)
    SCANNED_JOB.rebuild(read_dataset(spark, data_dir, "parsed_documents"), database)
    record_keys = ["source_file", "ro_number"]
    orders = database.table("repair_orders")
    line_totals = (
        database.table("service_lines")
        .groupBy(*record_keys)
        .agg(
            F.count("*").alias("lines"),
            exact_sum("line_subtotal").double().alias("sum_line_subtotal"),
        )
    )
    return orders.join(line_totals, record_keys, "left").select(
        *orders.columns, or_zero("lines").alias("num_lines"), "sum_line_subtotal"
    )


def parsed_documents_to_parts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Rebuild the tables from stored parser output and return the parts from both tabular and text layouts."""
    database = database or Database.scratch(spark)
    SCANNED_JOB.rebuild(read_dataset(spark, data_dir, "parsed_documents"), database)
    parts = database.table("parts_detail")
    return parts.select("source_file", *parts.drop("source_file").columns)


def advisor_revenue_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-pay revenue per advisor directly from the source files, without publishing any tables."""
    tables = JOB.read(read_dataset(spark, data_dir, "source_files"))
    return revenue_by_advisor(tables["repair_orders"], tables["service_lines"])


def invoices_to_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Run the document job on invoice files and return one row per item, plus one per invoice without items."""
    database = database or Database.scratch(spark)
    DocumentJob(INVOICES, parse=parse_text).load(
        read_dataset(spark, data_dir, "invoice_files"), database
    )
    invoices = database.table("invoices")
    items = database.table("invoice_items")
    joined = invoices.join(
        items, ["source_file", "invoice_number"], "left"
    ).withColumnRenamed("source_file", "path")
    key_columns = ["path", "invoice_number", "item_position"]
    return joined.select(*key_columns, *joined.drop(*key_columns).columns)


def chunk_records(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Split the parsed documents into orders and store the full text of each."""
    documents = read_dataset(spark, data_dir, "parsed_documents").select(
        "path", "parsed"
    )
    return JOB.splitting.store(documents, database or Database.scratch(spark))


def extract_records(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Store one nested payload per order text and return each as JSON with its line and part counts."""
    stored = _run_step(JOB.extraction, "record_texts", spark, data_dir, database)
    lines = F.col("extracted.response.service_lines")
    return stored.select(
        "path",
        "ro_number",
        F.isnotnull("extracted.error_message").alias("failed"),
        count_items(lines).alias("num_lines"),
        count_items(F.flatten(lines["parts"])).alias("num_parts"),
        F.to_json("extracted", {"ignoreNullFields": "false"}).alias("extracted"),
    )


def change_extraction_schema(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Extract the order texts using the scheduling schema, which determines the payload and table structure."""
    database = database or Database.scratch(spark)
    job = DocumentJob(SCHEDULING)
    extracted = job.extraction.store(
        read_dataset(spark, data_dir, "record_texts"), database
    )
    bookings = job.publishing("bay_bookings").store(extracted, database)
    return bookings.select(F.col("source_file").alias("path"), "*").drop("source_file")


def parse_with_backend(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Run the example parser on each source file, store the output and return a summary."""
    return _parse_by_pages(PARSER_OPTIONS, spark, data_dir, database)


def parse_with_file_options(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Like `parse_with_backend`, but use a newer parser version for `.txt` files."""
    version = F.when(F.col("path").endswith(".txt"), "2.1").otherwise("2.0")
    return _parse_by_pages(
        F.create_map(F.lit("version"), version), spark, data_dir, database
    )


def extract_with_backend(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Run the example extractor on each order text, store the output and return a summary."""
    return _extract_and_summarize(
        backends.extract_with_backend, spark, data_dir, database
    )


def extract_with_fallback(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Like `extract_with_backend`, but call the backend only when rule-based extraction fails."""
    return _extract_and_summarize(
        backends.extract_with_fallback, spark, data_dir, database
    )


def drop_failed_extractions(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Route extractor output to an accepted table and a quarantine table, and return each call's status."""
    calls = repartition_if_small(read_dataset(spark, data_dir, "extraction_results"))
    accepted, quarantined = route_extractions(
        calls, database or Database.scratch(spark), "extractions"
    )
    return accepted.unionByName(quarantined).select(
        "call_id", "path", "ro_number", "status", "error_message"
    )


def repair_orders(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish one typed row of vehicle data and totals per extraction that did not fail."""
    return _run_step(
        JOB.publishing("repair_orders"), "extraction_results", spark, data_dir, database
    )


def service_lines(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish one typed row per service operation of each successful extraction."""
    return _run_step(
        JOB.publishing("service_lines"), "extraction_results", spark, data_dir, database
    )


def parts_detail(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish one typed row per part used, with its order, line, operation and technician."""
    return _run_step(
        JOB.publishing("parts_detail"), "extraction_results", spark, data_dir, database
    )


def _run_step(
    step: Step,
    source: str,
    spark: SparkSession,
    data_dir: str,
    database: Database | None,
) -> DataFrame:
    return step.store(
        read_dataset(spark, data_dir, source), database or Database.scratch(spark)
    )


def _parse_by_pages(
    options: Mapping[str, str] | Column,
    spark: SparkSession,
    data_dir: str,
    database: Database | None,
) -> DataFrame:
    job = replace(
        JOB,
        parse=partial(backends.parse_with_backend, parser=page_parser, options=options),
    )
    contents = F.col("parsed.document.elements.content")
    return _run_step(job.parsing, "source_files", spark, data_dir, database).select(
        "path",
        "parsed.error_message",
        count_items(contents).alias("num_elements"),
        or_zero(F.length(F.array_join(contents, ""))).cast("bigint").alias("num_chars"),
        F.col("parsed.metadata")["version"].alias("version"),
    )


def _extract_and_summarize(
    extract_fn: Callable, spark: SparkSession, data_dir: str, database: Database | None
) -> DataFrame:
    job = replace(JOB, extract=partial(extract_fn, extractor=skimming_extractor))
    stored = _run_step(job.extraction, "record_texts", spark, data_dir, database)
    response = payloads.response("extracted")
    return stored.select(
        *stored.drop("extracted").columns,
        payloads.error_message("extracted").alias("error_message"),
        F.array_size(response.items("service_lines")).cast("bigint").alias("num_lines"),
        response.value(Field("total_due", "number")).alias("total_due"),
    )
