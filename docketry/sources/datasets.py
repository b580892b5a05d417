"""Readers for the workshop datasets, stored as `<folder>/<name>.parquet` and read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.files import file_stream_reader

UPLOAD_SCHEMA = "path string, modified_at timestamp, content binary"

SCHEMAS = {
    "source_files": UPLOAD_SCHEMA,
    "invoice_files": UPLOAD_SCHEMA,
    "parsed_documents": "path string, parsed_at timestamp, parsed string",
    "layout_elements": (
        "path string, element_id bigint, element_type string, element_content string, page_id bigint, "
        "confidence double, coord array<bigint>"
    ),
    "record_texts": "path string, ro_number string, ro_content string",
    "keyed_values": "path string, ro_number string, field_name string, keyed_value string",
    "extraction_results": (
        "call_id bigint, path string, ro_number string, extracted_at timestamp, extracted string"
    ),
    "ro_headers": (
        "ro_number string, vin string, vehicle_year int, make string, model string, color string, "
        "license_plate string, miles_in int, miles_out int, service_advisor string, total_labor double, "
        "total_parts double, total_misc double, total_charges double, total_discounts double, "
        "sales_tax double, total_due double, source_file string"
    ),
    "ro_lines": (
        "ro_number string, line_number int, pay_type string, op_code string, operation_description string, "
        "complaint string, cause string, correction string, technician string, labor_hours double, "
        "labor_subtotal double, labor_cost double, parts_total double, labor_discount double, "
        "misc_charges double, line_subtotal double"
    ),
    "ro_parts": (
        "ro_number string, line_number int, op_code string, technician string, part_number string, "
        "part_description string, quantity int, part_cost double, part_sale double"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from `data_dir`. It may be a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def stream_dataset(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the dataset `name` from Parquet files as they arrive in `folder`."""
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(folder)
    )
