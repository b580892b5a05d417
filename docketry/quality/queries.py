"""Entry points that run the quality checks on a directory of workshop datasets."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.parsing import parse_documents, parse_text
from docketry.operators.sizing import repartition_if_small
from docketry.plans.documents import DocumentJob
from docketry.presets.checked_orders import LINE_EXPECTATIONS, ORDER_EXPECTATIONS
from docketry.presets.invoices import INVOICE_COPIES
from docketry.presets.repair_orders import LENIENT_HEADING_PATTERN, REPAIR_ORDERS
from docketry.quality import (
    calls,
    completeness,
    expectations,
    invoices,
    reconciliation,
    scans,
)
from docketry.sources.catalog import Database
from docketry.sources.datasets import read_dataset, read_datasets

BOUNDARY = REPAIR_ORDERS.boundary


def order_expectations(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Split orders into clean and quarantine tables and return the outcome counts per expectation."""
    orders = read_dataset(spark, data_dir, "ro_headers")
    return expectations.quarantine(
        orders, ORDER_EXPECTATIONS, database or Database.scratch(spark), "repair_orders"
    )


def line_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per service line and failed expectation."""
    lines = read_dataset(spark, data_dir, "ro_lines")
    return expectations.find_violations(
        lines, LINE_EXPECTATIONS, "ro_number", "line_number", "op_code"
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header charges differ from the sum of their lines by more than a dollar."""
    return reconciliation.reconcile_totals(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )


def reconcile_line_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose parts total differs from the sum of their parts by more than a dollar."""
    return reconciliation.reconcile_line_parts(
        *read_datasets(spark, data_dir, "ro_lines", "ro_parts")
    )


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers that violate the one-to-many relationships between orders, lines and parts."""
    return reconciliation.relationship_audit(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines", "ro_parts")
    )


def carried_over_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose totals were carried over from the previous order in the same file."""
    return reconciliation.carried_over_totals(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that fail to parse, with the error message."""
    files = repartition_if_small(read_dataset(spark, data_dir, "source_files"))
    return completeness.unreadable_uploads(parse_documents(files))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were re-uploaded under a different name."""
    return completeness.duplicate_uploads(read_dataset(spark, data_dir, "source_files"))


def duplicate_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders published from more than one file and count their distinct versions."""
    return completeness.duplicate_order_numbers(
        read_dataset(spark, data_dir, "ro_headers")
    )


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of order numbers missing from the order table."""
    return completeness.order_number_gaps(read_dataset(spark, data_dir, "ro_headers"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to five orders per advisor."""
    return completeness.review_sample(read_dataset(spark, data_dir, "ro_headers"))


def low_confidence_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-confidence archive pages that should be rescanned."""
    return scans.low_confidence_pages(read_dataset(spark, data_dir, "layout_elements"))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the archive where the scanner skipped pages."""
    return scans.missing_pages(read_dataset(spark, data_dir, "layout_elements"))


def missed_record_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed headings in the archive and the orders their content was merged into."""
    return scans.missed_record_markers(
        read_dataset(spark, data_dir, "layout_elements"),
        BOUNDARY,
        LENIENT_HEADING_PATTERN,
    )


def dropped_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements dropped from each file when it is split into orders."""
    return scans.dropped_content_audit(
        repartition_if_small(read_dataset(spark, data_dir, "parsed_documents")),
        BOUNDARY,
    )


def record_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of order text lengths in power-of-two buckets."""
    return scans.record_size_check(
        read_dataset(spark, data_dir, "record_texts"), BOUNDARY
    )


def undeclared_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels in the order texts that are not declared in the schema."""
    return scans.undeclared_labels(
        repartition_if_small(read_dataset(spark, data_dir, "record_texts")),
        REPAIR_ORDERS,
    )


def extraction_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose extraction should be retried."""
    return calls.build_retry_queue(
        _read_extraction_results(spark, data_dir), REPAIR_ORDERS
    )


def marker_number_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extractions whose order number differs from the number in the record's heading."""
    return calls.marker_number_mismatches(
        _read_extraction_results(spark, data_dir), REPAIR_ORDERS
    )


def extraction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-field disagreement rate across repeated extractions of the same record."""
    return calls.extraction_agreement(
        _read_extraction_results(spark, data_dir), REPAIR_ORDERS
    )


def consensus_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent value of each field on which repeated extractions disagree."""
    return calls.consensus_readings(
        _read_extraction_results(spark, data_dir), REPAIR_ORDERS
    )


def validate_payload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted values that are invalid for their declared numeric type."""
    return calls.validate_payload_types(
        _read_extraction_results(spark, data_dir), REPAIR_ORDERS
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields the extractor returns: how often each is empty and when it was first seen."""
    levels = {"service_lines": "line", "parts": "part"}
    return calls.payload_field_profile(
        _read_extraction_results(spark, data_dir), REPAIR_ORDERS, levels
    )


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier invoices whose total does not match the sum of their items."""
    return invoices.reconcile_invoices(*_read_invoice_tables(spark, data_dir).values())


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier invoices that were sent more than once."""
    return invoices.duplicate_invoices(
        _read_invoice_tables(spark, data_dir)["invoice_copies"]
    )


def _read_invoice_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return DocumentJob(INVOICE_COPIES, parse=parse_text).read(
        read_dataset(spark, data_dir, "invoice_files")
    )


def _read_extraction_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_dataset(spark, data_dir, "extraction_results"))
