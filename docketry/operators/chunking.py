"""Split parsed documents into records.

Each element is assigned to the latest marker at or before it in its file. Splitting before extraction keeps
every extractor input small and stops one record's totals from leaking into the next.

A parsed document already holds all of its elements in one row, so these steps need no shuffle and no state,
and run on streams unchanged. For elements stored one per row, see `docketry.operators.archive`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.arrays import (
    count_items,
    group_by_field,
    let,
    run_spans,
    slice_span,
)
from docketry.operators.elements import (
    document_elements,
    is_content_element,
    extract_marker,
)
from docketry.schema import RecordBoundary


def group_into_records(
    elements: Column, boundary: RecordBoundary, field: str | None = None
) -> Column:
    """Group one file's elements into an array of records, each with its `number` and content `elements`.

    If a record number reappears later in the file, as on a misplaced continuation sheet, its elements are
    appended to the same record. Pass `field` to project one field of each element and avoid copying the rest.
    """

    def get_marker(element: Column) -> Column:
        return extract_marker(element["type"], element["content"], boundary)

    def build_records(sorted_elements: Column) -> Column:
        def with_record_number(span: Column) -> Column:
            return F.struct(
                get_marker(F.get(sorted_elements, span["start"] - 1)).alias("number"),
                span.alias("span"),
            )

        def get_content_elements(run: Column) -> Column:
            filtered = F.filter(
                slice_span(sorted_elements, run["span"]),
                lambda element: is_content_element(element["type"], boundary),
            )
            return filtered[field] if field else filtered

        def merge_runs(runs: Column) -> Column:
            number = F.get(runs, 0)["number"]
            return F.struct(
                number.alias("number"),
                F.flatten(F.transform(runs, get_content_elements)).alias("elements"),
            )

        spans = run_spans(
            sorted_elements, lambda element, _: get_marker(element).isNotNull()
        )
        return F.transform(
            group_by_field(F.transform(spans, with_record_number), "number"), merge_runs
        )

    return let(F.sort_array(elements), build_records)


def split_records(
    documents: DataFrame, boundary: RecordBoundary, field: str | None = None
) -> DataFrame:
    """Return one row per file and record number, with its `elements` (or one `field` of each) in reading order.

    Columns of `documents` other than `parsed` are repeated on each record.
    """
    passthrough_cols = [
        name for name in documents.columns if name not in ("path", "parsed")
    ]
    records = group_into_records(document_elements(documents), boundary, field)
    exploded = documents.select(
        "path", *passthrough_cols, F.inline(records).alias(boundary.key, "elements")
    )
    return exploded.select("path", boundary.key, *passthrough_cols, "elements")


def chunk_records(documents: DataFrame, boundary: RecordBoundary) -> DataFrame:
    """Return one row per file and record number, with its non-null element contents joined by newlines."""
    records = split_records(documents, boundary, "content")
    return records.withColumn(boundary.content, F.array_join("elements", "\n")).drop(
        "elements"
    )


def compare_boundaries(
    documents: DataFrame, old_boundary: RecordBoundary, new_boundary: RecordBoundary
) -> DataFrame:
    """Compare the records produced by two boundary rules.

    `status` is added, removed, changed or unchanged. The documents are read once, and only the positions of
    their elements are shuffled.
    """

    def build_tagged_records(
        elements: Column, boundary: RecordBoundary, side: str
    ) -> Column:
        return F.transform(
            group_into_records(elements, boundary, "position"),
            lambda record: F.struct(
                record["number"].alias(old_boundary.key),
                F.lit(side).alias("side"),
                record["elements"].alias("positions"),
            ),
        )

    def get_positions(side: str) -> Column:
        return F.first(
            F.when(F.col("side") == side, F.col("positions")), ignorenulls=True
        )

    tagged_records = let(
        document_elements(documents),
        lambda elements: F.concat(
            build_tagged_records(elements, old_boundary, "old"),
            build_tagged_records(elements, new_boundary, "new"),
        ),
    )
    old_positions = get_positions("old")
    new_positions = get_positions("new")
    return (
        documents.select("path", F.inline(tagged_records))
        .groupBy("path", old_boundary.key)
        .agg(
            count_items(old_positions).alias("old_elements"),
            count_items(new_positions).alias("new_elements"),
            F.when(old_positions.isNull(), "added")
            .when(new_positions.isNull(), "removed")
            .when(old_positions == new_positions, "unchanged")
            .otherwise("changed")
            .alias("status"),
        )
    )
