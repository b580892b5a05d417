"""Split an archive with one row per layout element into records. A single file may be arbitrarily long.

Rows have `path`, `element_id`, `element_type`, `element_content` and `page_id`. They may arrive in any order,
and duplicate rows are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators import ordered
from docketry.operators.elements import is_content_element, extract_marker
from docketry.schema import RecordBoundary
from docketry.sources.scratch import checkpoint_to_parquet


def mark_elements(elements: DataFrame, boundary: RecordBoundary) -> DataFrame:
    """Add a `marker` column with the record number extracted from the element, or null."""
    return elements.withColumn(
        "marker",
        extract_marker(F.col("element_type"), F.col("element_content"), boundary),
    )


def index_markers(elements: DataFrame, boundary: RecordBoundary) -> DataFrame:
    """Return one row per marker. `occurrence` is 1 where a record starts in its file and higher where it continues."""
    markers = checkpoint_to_parquet(
        mark_elements(elements, boundary)
        .filter(F.isnotnull("marker"))
        .select("path", "element_id", "page_id", F.col("marker").alias(boundary.key))
        .distinct()
    )
    return ordered.scan(
        markers,
        ["path", boundary.key],
        ["element_id"],
        occurrence=ordered.running_count(),
    )


def forward_fill(
    marked_elements: DataFrame, boundary: RecordBoundary, keep_blocks: bool = False
) -> DataFrame:
    """Forward-fill the record number from the latest marker at or before each element in its file.

    Deduplication compares all columns, so select only the required ones beforehand.
    """
    aggregates = {boundary.key: ordered.latest(F.col("marker"))}
    return ordered.scan(
        marked_elements,
        ["path"],
        ["element_id"],
        distinct=True,
        keep_blocks=keep_blocks,
        **aggregates
    )


def drop_preamble(filled_elements: DataFrame, boundary: RecordBoundary) -> DataFrame:
    """Remove the elements before each file's first marker."""
    return filled_elements.filter(F.isnotnull(boundary.key))


def drop_footers(elements: DataFrame, boundary: RecordBoundary) -> DataFrame:
    """Remove elements whose type is null or one of the boundary's dropped types."""
    return elements.filter(is_content_element(F.col("element_type"), boundary))


def assemble_records(elements: DataFrame, boundary: RecordBoundary) -> DataFrame:
    """Return one row per file and record number, with its text, element count and page range.

    The text is shuffled twice. The first shuffle partitions each file into blocks for deduplication, forward-filling
    and concatenation. The second sends only these partial aggregates to the task that builds the final record.
    """
    projected = elements.select(
        "path", "element_id", "element_type", "element_content", "page_id"
    )
    is_content_or_marker = is_content_element(F.col("element_type"), boundary) | (
        F.col("element_type") == boundary.marker_type
    )
    filled_elements = forward_fill(
        mark_elements(projected.filter(is_content_or_marker), boundary),
        boundary,
        keep_blocks=True,
    )
    content_elements = drop_footers(drop_preamble(filled_elements, boundary), boundary)

    def concat_in_order(sort_column: str, text_column: str):
        texts = F.sort_array(F.collect_list(F.struct(sort_column, text_column)))[
            text_column
        ]
        return F.when(F.count(text_column) > 0, F.array_join(texts, "\n"))

    partial_records = content_elements.groupBy("path", boundary.key, "_block").agg(
        concat_in_order("element_id", "element_content").alias("text"),
        F.count("*").alias("num_elements"),
        F.min("page_id").alias("first_page"),
        F.max("page_id").alias("last_page"),
    )
    return partial_records.groupBy("path", boundary.key).agg(
        concat_in_order("_block", "text").alias(boundary.content),
        F.sum("num_elements").alias("num_elements"),
        F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
    )
