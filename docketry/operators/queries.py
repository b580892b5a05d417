"""Queries that apply the operators to a directory of workshop datasets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import (
    archive,
    chunking,
    elements,
    extraction,
    html_tables,
    normalize,
    parsing,
)
from docketry.operators.sizing import repartition_if_small
from docketry.presets.repair_orders import LENIENT_HEADING_PATTERN, REPAIR_ORDERS
from docketry.sources.datasets import read_dataset

BOUNDARY = REPAIR_ORDERS.boundary


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all source files into layout elements, with one `failed` row for each unreadable file."""
    files = repartition_if_small(read_dataset(spark, data_dir, "source_files"))
    return elements.explode_elements(
        parsing.parse_documents(files), keep_unreadable=True
    )


def parse_text_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text exports into layout elements, with one `failed` row for each unreadable file."""
    files = repartition_if_small(
        read_dataset(spark, data_dir, "source_files").filter(~parsing.is_pdf())
    )
    return elements.explode_elements(parsing.parse_text(files), keep_unreadable=True)


def parse_pdf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse PDF text layers into layout elements, with one `failed` row for each scanned or corrupt file."""
    files = repartition_if_small(
        read_dataset(spark, data_dir, "source_files").filter(parsing.is_pdf())
    )
    return elements.explode_elements(
        parsing.parse_documents(files), keep_unreadable=True
    )


def explode_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored parser output into one row per element."""
    return elements.explode_elements(
        repartition_if_small(read_dataset(spark, data_dir, "parsed_documents"))
    )


def change_record_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that would be added or changed by accepting malformed headings."""
    documents = repartition_if_small(read_dataset(spark, data_dir, "parsed_documents"))
    return chunking.compare_boundaries(
        documents, BOUNDARY, replace(BOUNDARY, pattern=LENIENT_HEADING_PATTERN)
    )


def extract_carried_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parts listed in table elements, each with its order and service line."""
    documents = repartition_if_small(read_dataset(spark, data_dir, "parsed_documents"))
    return html_tables.extract_table_rows(
        documents, REPAIR_ORDERS, ["service_lines", "parts"]
    )


def detect_record_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of where each order in the archive starts or continues."""
    return archive.index_markers(
        read_dataset(spark, data_dir, "layout_elements"), BOUNDARY
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the most recent order heading onto each element in the archive."""
    marked_df = archive.mark_elements(
        read_dataset(spark, data_dir, "layout_elements"), BOUNDARY
    )
    return archive.forward_fill(
        marked_df.select("path", "element_id", "element_type", "marker"), BOUNDARY
    )


def drop_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the archive elements that precede each file's first heading."""
    return archive.drop_preamble(forward_fill(spark, data_dir), BOUNDARY)


def drop_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop footers and untyped elements from the archive rows."""
    return archive.drop_footers(
        read_dataset(spark, data_dir, "layout_elements"), BOUNDARY
    ).drop("coord")


def assemble_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the text and page range of each order in the archive."""
    return archive.assemble_records(
        read_dataset(spark, data_dir, "layout_elements"), BOUNDARY
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vehicle, advisor and totals from each order's text."""
    return extraction.extract_fields(
        repartition_if_small(read_dataset(spark, data_dir, "record_texts")),
        REPAIR_ORDERS,
    )


def extract_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbered service lines from each order's text."""
    records = repartition_if_small(read_dataset(spark, data_dir, "record_texts"))
    return extraction.extract_items(records, REPAIR_ORDERS, ["service_lines"])


def extract_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parts listed under each service line of each order."""
    records = repartition_if_small(read_dataset(spark, data_dir, "record_texts"))
    return extraction.extract_items(
        records, REPAIR_ORDERS, ["service_lines", "parts"], carry=["line_number"]
    )


def extract_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten service lines and parts from one nested extraction. Orders and lines without children keep a row."""
    records = repartition_if_small(read_dataset(spark, data_dir, "record_texts"))
    return normalize.flatten_typed(
        extraction.extract_records(records, REPAIR_ORDERS),
        ["path", "ro_number"],
        REPAIR_ORDERS.schema,
        ["service_lines", "parts"],
        carry=["line_number", "op_code", "line_subtotal"],
        keep_empty=True,
    )
