"""Quality checks for scanning and record splitting: bad pages, missed headings and dropped content."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.arrays import count_items, count_where, let, split_before
from docketry.functions.text import first_match
from docketry.operators import archive, ordered
from docketry.operators.elements import (
    document_elements,
    is_content_element,
    extract_marker,
)
from docketry.schema import RecordBoundary, DocumentKind
from docketry.sources.scratch import checkpoint_to_parquet

PAGE_NUMBER_PATTERN = r"^Page ([0-9]{1,18})\z"
# Capture everything before a line's first colon, matching how the extractor parses labels.
LABEL_PATTERN = r"(?md)^([^:\n]++):"


def low_confidence_pages(elements: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pages where more than half of the scored elements have a parser confidence below `threshold`."""
    scored_elements = elements.filter(
        F.isnotnull("page_id") & F.isnotnull("confidence")
    )
    page_stats = (
        scored_elements.select("path", "page_id", "element_id", "confidence")
        .distinct()
        .groupBy("path", "page_id")
        .agg(
            F.count("*").alias("num_scored"),
            F.count_if(F.col("confidence") < threshold).alias("num_low"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    return page_stats.filter(page_stats.num_low * 2 > page_stats.num_scored)


def missing_pages(elements: DataFrame) -> DataFrame:
    """Find footers whose printed page number increases by more than `page_id`, meaning the scanner skipped pages."""
    page_number = first_match("element_content", PAGE_NUMBER_PATTERN).cast("bigint")
    footers = checkpoint_to_parquet(
        elements.filter(
            (F.col("element_type") == "page_footer") & F.isnotnull("page_id")
        )
        .select("path", "element_id", "page_id", page_number.alias("printed"))
        .filter(F.isnotnull("printed"))
        .distinct()
    )
    with_previous = ordered.scan(
        footers,
        ["path"],
        ["element_id"],
        before=ordered.lag_columns("printed", "page_id"),
    )
    num_missing = (F.col("printed") - F.col("before.printed")) - (
        F.col("page_id") - F.col("before.page_id")
    )
    return with_previous.filter(num_missing > 0).select(
        "path",
        "element_id",
        "page_id",
        F.col("before.printed").alias("printed_before"),
        F.col("printed").alias("printed_after"),
        num_missing.alias("num_missing"),
    )


def missed_record_markers(
    elements: DataFrame, boundary: RecordBoundary, lenient_pattern: str
) -> DataFrame:
    """Find elements with a heading that only `lenient_pattern` matches, and the record each was merged into.

    Elements that are neither markers nor suspected headings are filtered out before the shuffle.
    """
    suspected_number = F.col("suspected_number")
    lenient_match = first_match("element_content", f"(?md){lenient_pattern}")
    headings = checkpoint_to_parquet(
        archive.mark_elements(elements, boundary)
        .select(
            "path",
            "element_id",
            "element_type",
            "marker",
            lenient_match.alias("suspected_number"),
        )
        .filter(F.isnotnull("marker") | suspected_number.isNotNull())
    )
    record_key = F.col(boundary.key)
    return (
        archive.forward_fill(headings, boundary)
        .filter(F.isnull("marker") & ~suspected_number.eqNullSafe(record_key))
        .select(
            "path",
            "element_id",
            "element_type",
            suspected_number,
            record_key.alias("absorbed_by"),
        )
    )


def dropped_content_audit(documents: DataFrame, boundary: RecordBoundary) -> DataFrame:
    """Count, per file, the elements that record splitting keeps and those it drops as preamble, untyped or footers."""

    def get_marker(element: Column) -> Column:
        return extract_marker(element["type"], element["content"], boundary)

    def build_summary(elements: Column, segments: Column) -> Column:
        types = F.flatten(F.transform(segments, lambda segment: segment["type"]))
        record_keys = F.array_distinct(
            F.transform(segments, lambda segment: get_marker(F.get(segment, 0)))
        )
        status = F.when(count_items(elements) == 0, "no_elements").when(
            count_items(segments) == 0, "no_marker"
        )
        return F.struct(
            status.otherwise("ok").alias("status"),
            count_items(elements).alias("num_elements"),
            count_items(record_keys).alias("num_records"),
            (count_items(elements) - count_items(types)).alias("num_preamble"),
            count_where(types, F.isnull).alias("num_untyped"),
            count_where(
                types, lambda type_name: type_name.isin(list(boundary.dropped_types))
            ).alias("num_footers"),
            count_where(
                types, lambda type_name: is_content_element(type_name, boundary)
            ).alias("num_kept"),
        )

    def audit(elements: Column) -> Column:
        segments = split_before(
            elements, lambda element, _: get_marker(element).isNotNull()
        )
        return let(
            segments, lambda bound_segments: build_summary(elements, bound_segments)
        )

    return documents.select(
        "path",
        F.inline(F.array(let(F.sort_array(document_elements(documents)), audit))),
    )


def record_size_check(
    records: DataFrame, boundary: RecordBoundary, min_limit: int = 256
) -> DataFrame:
    """Count records by text length in power-of-two buckets, to help choose an extractor's input limit."""
    size = F.length(boundary.content).cast("bigint")
    exponent = F.length(F.bin(F.greatest(size, F.lit(min_limit)) - 1))
    buckets = records.groupBy(
        F.pow(F.lit(2), exponent).cast("bigint").alias("size_limit")
    ).agg(
        F.count("*").alias("num_records"),
        F.sum(size).alias("total_chars"),
        F.max(size).alias("max_chars"),
    )
    # There is one row per power of two, so these unpartitioned windows process at most 32 rows.
    running_window = Window.orderBy("size_limit")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets.withColumn(
        "share_within",
        F.sum("num_records").over(running_window)
        / F.sum("num_records").over(full_window),
    )


def undeclared_labels(records: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return labels in the record texts that the schema does not declare, with a record count for each.

    These are candidates for a schema change. `resembles` holds the declared label that differs only in case or
    surrounding spaces, if any, which indicates that a declared field's value is being lost.
    """
    sections = [kind.schema, *kind.schema.descendants()]
    declared_labels = sorted(
        {field.label for section in sections for field in section.fields if field.label}
    )
    labels = F.array_distinct(
        F.regexp_extract_all(kind.boundary.content, F.lit(LABEL_PATTERN))
    )
    declared_array = F.lit(declared_labels).cast("array<string>")
    return (
        records.select(F.explode(labels).alias("label"))
        .filter(~F.col("label").isin(declared_labels))
        .groupBy("label")
        .agg(F.count("*").alias("num_records"))
        .withColumn(
            "resembles",
            F.get(
                F.filter(
                    declared_array,
                    lambda name: F.lower(name) == F.lower(F.trim("label")),
                ),
                0,
            ),
        )
    )
