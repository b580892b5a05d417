"""Common ad hoc queries over a directory of workshop datasets, using built-in Spark functions.

They also serve as templates for custom queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.money import exact, exact_sum, or_zero
from docketry.operators.parsing import PAGE_FOOTER
from docketry.presets.repair_orders import CUSTOMER, INTERNAL, WARRANTY
from docketry.sources.datasets import read_dataset

# 17 digits or uppercase letters, excluding the easily confused I, O and Q.
VALID_VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}\z"
# File names begin with the workshop's code, as in "history/s07_20240213_000000126.pdf".
WORKSHOP_CODE_PATTERN = r"(?:^|/)(s[0-9]+)_"


def value_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the billed value per operation and pay type."""
    lines = read_dataset(spark, data_dir, "ro_lines")
    return lines.groupBy("op_code", "pay_type").agg(
        exact_sum("line_subtotal").rounded().alias("total_value")
    )


def orders_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per source file."""
    return (
        read_dataset(spark, data_dir, "ro_headers")
        .groupBy("source_file")
        .agg(F.count("*").alias("num_ros"))
    )


def orders_per_technician(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and distinct orders per technician."""
    return (
        read_dataset(spark, data_dir, "ro_lines")
        .groupBy("technician")
        .agg(
            F.count("*").alias("num_lines"),
            F.count_distinct("ro_number").alias("num_ros"),
        )
    )


def orders_over_a_working_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with more than eight total labor hours."""
    return (
        read_dataset(spark, data_dir, "ro_lines")
        .groupBy("ro_number")
        .agg(exact_sum("labor_hours").double().alias("total_hours"))
        .filter(F.col("total_hours") > 8)
    )


def orders_by_amount_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders sorted by amount due descending."""
    orders = read_dataset(spark, data_dir, "ro_headers").select(
        "ro_number", "source_file", "total_due"
    )
    return orders.orderBy(F.desc("total_due"), "ro_number", "source_file")


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 orders by amount due."""
    return orders_by_amount_due(spark, data_dir).limit(20)


def malformed_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-empty VIN that fails format validation."""
    orders = read_dataset(spark, data_dir, "ro_headers").select(
        "ro_number", "source_file", "vin"
    )
    return orders.filter((orders.vin != "") & ~orders.vin.rlike(VALID_VIN_PATTERN))


def orders_per_workshop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per workshop. File names without a workshop code are grouped under ''."""
    workshop = F.regexp_extract("source_file", WORKSHOP_CODE_PATTERN, 1).alias(
        "workshop"
    )
    return (
        read_dataset(spark, data_dir, "ro_headers")
        .groupBy(workshop)
        .agg(F.count("*").alias("num_ros"))
    )


def line_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each line's complaint, cause and correction into one string."""
    story = F.concat_ws(" / ", "complaint", "cause", "correction").alias("story")
    return read_dataset(spark, data_dir, "ro_lines").select(
        "ro_number", "line_number", story
    )


def line_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line to a human-readable payer label."""
    lines = read_dataset(spark, data_dir, "ro_lines")
    payer = (
        F.when((lines.pay_type == CUSTOMER) & (lines.line_subtotal == 0), "nobody")
        .when(lines.pay_type == CUSTOMER, "customer")
        .when(lines.pay_type == WARRANTY, "manufacturer")
        .when(lines.pay_type == INTERNAL, "workshop")
        .otherwise("unknown")
    )
    return lines.select("ro_number", "line_number", payer.alias("payer"))


def totals_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's totals for ledger export, replacing null amounts with 0."""
    amounts = [
        or_zero(name).alias(name)
        for name in ("total_charges", "total_discounts", "sales_tax", "total_due")
    ]
    return read_dataset(spark, data_dir, "ro_headers").select(
        "ro_number", "source_file", *amounts
    )


def amounts_in_whole_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each order's amount due to the nearest dollar."""
    dollars_due = exact("total_due").rounded(0).alias("dollars_due")
    return read_dataset(spark, data_dir, "ro_headers").select(
        "ro_number", "source_file", "total_due", dollars_due
    )


def odometer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between the drop-off and pick-up odometer readings."""
    mileage_diff = F.abs(F.col("miles_out").cast("bigint") - F.col("miles_in")).alias(
        "miles_apart"
    )
    return read_dataset(spark, data_dir, "ro_headers").select(
        "ro_number", "source_file", mileage_diff
    )


def vehicles_as_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle reported by each extractor call, parsing the payload as a VARIANT."""
    payload = F.try_parse_json("extracted")
    vehicle_columns = [
        F.try_variant_get(payload, f"$.response.{name}.value", "string").alias(name)
        for name in ("vin", "make", "model")
    ]
    return read_dataset(spark, data_dir, "extraction_results").select(
        "call_id", *vehicle_columns
    )


def first_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first operation reported by each extractor call, using a JSON path on the raw payload."""
    first_op_code = F.get_json_object(
        "extracted", "$.response.service_lines[0].op_code.value"
    )
    calls = read_dataset(spark, data_dir, "extraction_results")
    return calls.select("call_id", "ro_number", first_op_code.alias("first_op_code"))


def element_types_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed elements per file and element type."""
    payload = F.from_json(
        "parsed", "document struct<elements: array<struct<type: string>>>"
    )
    return (
        read_dataset(spark, data_dir, "parsed_documents")
        .select(
            "path",
            F.explode(payload["document"]["elements"]["type"]).alias("element_type"),
        )
        .groupBy("path", "element_type")
        .agg(F.count("*").alias("num_elements"))
    )


def printed_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest page number printed in the footers of each archived file."""
    elements = read_dataset(spark, data_dir, "layout_elements")
    footers = elements.filter(
        (elements.element_type == "page_footer")
        & elements.element_content.rlike(PAGE_FOOTER)
    )
    page_number = F.substring_index("element_content", " ", -1).try_cast("int")
    return footers.groupBy("path").agg(F.max(page_number).alias("last_printed_page"))


def element_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum bounding box width and height per element type."""
    left, top, right, bottom = (F.get("coord", index) for index in range(4))
    return (
        read_dataset(spark, data_dir, "layout_elements")
        .groupBy("element_type")
        .agg(
            F.max(right - left).alias("max_width"),
            F.max(bottom - top).alias("max_height"),
        )
    )
