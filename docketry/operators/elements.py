"""Read the layout elements of parsed documents and identify record markers and content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from docketry.functions.arrays import count_items, once
from docketry.functions.json_text import parse_fields
from docketry.functions.text import first_match
from docketry.schema import RecordBoundary

# The element fields needed to split records. Other keys are skipped on read.
ELEMENTS_SCHEMA = "array<struct<id: bigint, type: string, content: string, bbox: array<struct<page_id: bigint>>>>"


def document_elements(documents: DataFrame) -> Column:
    """Return each document's array of (`id`, `position`, `type`, `content`, `page_id`), or null if unreadable.

    The `parsed` column may hold JSON text, a VARIANT or the struct produced by this package's parsers. An
    element's page comes from its first bounding box. Sorting the array puts it into reading order.
    """
    parsed_type = documents.schema["parsed"].dataType
    if isinstance(parsed_type, StringType):
        payload = parse_fields(
            F.col("parsed"), f"document: struct<elements: {ELEMENTS_SCHEMA}>"
        )
        elements = payload["document"]["elements"]
    elif isinstance(parsed_type, VariantType):
        elements = F.try_variant_get("parsed", "$.document.elements", ELEMENTS_SCHEMA)
    else:
        elements = F.col("parsed.document.elements")
    return F.transform(
        elements,
        lambda element, position: F.struct(
            element["id"].alias("id"),
            position.alias("position"),
            element["type"].alias("type"),
            element["content"].alias("content"),
            F.get(element["bbox"], 0)["page_id"].alias("page_id"),
        ),
    )


def explode_elements(documents: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Return one row per element. With `keep_unreadable`, a file with no elements yields one `failed` row."""
    explode_fn = F.explode_outer if keep_unreadable else F.explode
    exploded = documents.select(
        "path", explode_fn(document_elements(documents)).alias("element")
    )
    return exploded.select(
        "path",
        F.col("element.id").alias("element_id"),
        F.col("element.type").alias("element_type"),
        F.col("element.content").alias("element_content"),
        "element.page_id",
        *([F.isnull("element").alias("failed")] if keep_unreadable else []),
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Count the non-empty pages and the elements of each file, flagging files with no elements as `failed`."""
    pages = documents.select(
        "path", once(document_elements(documents)["page_id"]).alias("page_ids")
    )
    num_elements = count_items(F.col("page_ids"))
    return pages.select(
        "path",
        (num_elements == 0).alias("failed"),
        count_items(F.array_compact(F.array_distinct("page_ids"))).alias("num_pages"),
        num_elements.alias("num_elements"),
    )


def extract_marker(
    element_type: Column, content: Column, boundary: RecordBoundary
) -> Column:
    """Extract the record number from a marker element. Return null for any other element."""
    return F.when(
        element_type == boundary.marker_type, first_match(content, boundary.pattern)
    )


def is_content_element(element_type: Column, boundary: RecordBoundary) -> Column:
    """Check whether elements of this type are included in a record's text."""
    return element_type.isNotNull() & ~element_type.isin(list(boundary.dropped_types))
