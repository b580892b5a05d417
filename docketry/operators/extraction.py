"""Rule-based extraction of `Label: value` forms, generated from a declared schema.

A record's text is split into labelled lines once. Each item of a repeating section is a contiguous range of
those lines. A field's value is read from the first line in its own range that starts with its label, so values
never leak from a neighbouring item. Missing fields are null and blank fields are ''. Extraction runs entirely
in the JVM, without a shuffle.
"""

from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.arrays import let, once, split_before
from docketry.functions.text import first_match, parse_printed_value
from docketry.operators.html_tables import parse_table_items
from docketry.operators.normalize import unnest
from docketry.schema import DocumentKind, Field, Section

NO_FIELDS_FOUND_ERROR = "no declared field was found"


def extract_fields(records: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return one row per record with its top-level fields, flagged `failed` if it has no extractable content."""
    key, lines = kind.boundary.key, F.col("_node")
    fields = [field for field in kind.schema.fields if field.name != key]
    labels = lines["label"]
    return records.select(
        "path", key, once(_parse_labelled_lines(kind.boundary.content)).alias("_node")
    ).select(
        "path",
        key,
        *(
            _extract_field_value(lines, labels, field, F.col(key)).alias(field.name)
            for field in fields
        ),
        (~_has_extractable_content(lines, kind.schema)).alias("failed"),
    )


def extract_items(
    records: DataFrame,
    kind: DocumentKind,
    section_path: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item of the repeating section at `section_path`, with its positions and `carry` fields."""
    key = kind.boundary.key

    def extract_value(lines: Column, section: Section, field: Field) -> Column:
        heading = (
            F.col(key) if section is kind.schema else _extract_heading(lines, section)
        )
        return _extract_field_value(lines, lines["label"], field, heading)

    nodes = records.select(
        "path", key, _parse_labelled_lines(kind.boundary.content).alias("_node")
    )
    return unnest(
        nodes,
        kind.schema,
        section_path,
        carry,
        lambda lines, _, child: _split_items(lines, child),
        extract_value,
    )


def extract_records(records: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return one row per record, with the full nested payload as a typed struct in `extracted`."""
    return records.select(
        "path", kind.boundary.key, build_rule_payload(kind).alias("extracted")
    )


def build_rule_payload(kind: DocumentKind) -> Column:
    """Build the expression that extracts a record's payload using the declared rules."""
    return _build_cached_rule_payload(
        kind.schema, kind.boundary.key, kind.boundary.content
    )


@lru_cache
def _build_cached_rule_payload(schema: Section, key: str, content: str) -> Column:
    """Build the payload expression.

    Cached because it takes thousands of calls to build and a refresh needs it for every batch.
    """

    def build_payload(lines: Column) -> Column:
        return let(
            _has_extractable_content(lines, schema),
            lambda is_extractable: F.struct(
                F.when(~is_extractable, NO_FIELDS_FOUND_ERROR).alias("error_message"),
                F.when(is_extractable, _wrapped(lines, schema, F.col(key))).alias(
                    "response"
                ),
            ),
        )

    return let(_parse_labelled_lines(content), build_payload)


def _parse_labelled_lines(content: str) -> Column:
    """Split `content` into lines, each with its `text` and `label` (up to and including the first colon)."""
    return F.transform(
        F.split(content, "\n"),
        lambda line: F.struct(
            line.alias("text"), F.left(line, F.instr(line, ":")).alias("label")
        ),
    )


def _is_item_start(line: Column, section: Section) -> Column:
    return (
        line["text"].rlike(section.item_start) if section.item_start else F.lit(False)
    )


def _split_items(lines: Column, section: Section) -> Column:
    return split_before(lines, lambda line, _: _is_item_start(line, section))


def _extract_heading(lines: Column, section: Section) -> Column:
    return first_match(F.get(lines, 0)["text"], section.item_start)


def _extract_field_value(
    lines: Column, labels: Column, field: Field, heading: Column
) -> Column:
    if field.from_heading:
        text = heading
    elif field.label:
        line = F.get(lines, F.array_position(labels, f"{field.label}:") - 1)["text"]
        text = F.trim(F.substr(line, F.lit(len(field.label) + 2)))
    elif field.pattern:
        matching_lines = F.filter(lines["text"], lambda line: line.rlike(field.pattern))
        text = F.trim(first_match(F.get(matching_lines, 0), field.pattern))
    else:
        text = F.lit(None).cast("string")
    return parse_printed_value(text, field.type)


def _has_extractable_content(lines: Column, schema: Section) -> Column:
    """Check whether any line contains a top-level field or starts an item. The heading alone does not count."""
    labels = [f"{field.label}:" for field in schema.fields if field.label]

    def matches_schema(line: Column) -> Column:
        pattern_matches = [
            line["text"].rlike(field.pattern)
            for field in schema.fields
            if field.pattern
        ]
        item_start_matches = [
            _is_item_start(line, section) for section in schema.sections
        ]
        return reduce(
            or_, [line["label"].isin(labels), *pattern_matches, *item_start_matches]
        )

    return F.exists(lines, matches_schema)


def _wrapped(lines: Column, section: Section, heading: Column) -> Column:
    """Build the payload for one section item: a `value` struct per scalar and an array per nested section."""

    def extract_child_items(child: Section) -> Column:
        items = F.transform(
            _split_items(lines, child),
            lambda item: _wrapped(item, child, _extract_heading(item, child)),
        )
        return (
            F.concat(items, parse_table_items(F.concat_ws("\n", lines["text"]), child))
            if child.in_tables
            else items
        )

    def build_item(labels: Column) -> Column:
        scalars = [
            F.struct(
                _extract_field_value(lines, labels, field, heading).alias("value")
            ).alias(field.name)
            for field in section.fields
        ]
        return F.struct(
            *scalars,
            *(
                extract_child_items(child).alias(child.name)
                for child in section.sections
            ),
        )

    return let(lines["label"], build_item)
