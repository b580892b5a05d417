"""Normalize nested payloads into flat, typed tables.

Input rows contain `path`, the record key and `extracted`, a payload stored as JSON text, VARIANT or the struct
produced by rule-based extraction. No step shuffles, so all of them also work on streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from docketry.functions import payloads
from docketry.functions.arrays import once
from docketry.functions.json_text import parse_payload
from docketry.schema import DocumentKind, Field, OutputTable, Section

KEPT, ERROR, INVALID = "kept", "error", "invalid"


def with_payload(extractions: DataFrame) -> DataFrame:
    """Add a `payload` column with `extracted` parsed once as a VARIANT, or null if it is not valid JSON."""
    extracted_type = extractions.schema["extracted"].dataType
    if isinstance(extracted_type, StringType):
        return extractions.withColumn(
            "payload", once(parse_payload(extractions.sparkSession, F.col("extracted")))
        )
    if isinstance(extracted_type, StructType):
        return extractions.withColumn("payload", once(F.to_variant_object("extracted")))
    return extractions.withColumn("payload", F.col("extracted"))


def with_status(extractions: DataFrame) -> DataFrame:
    """Add `payload`, its `error_message`, and a `status` of kept, error or invalid.

    Any non-null message counts as an error, even an empty string alongside a complete response. A missing payload
    has no error and is kept, so its record is published with null fields instead of being dropped.
    """
    message = payloads.error_message("payload")
    status = (
        F.when(F.isnull("payload") & F.isnotnull("extracted"), INVALID)
        .when(message.isNotNull(), ERROR)
        .otherwise(KEPT)
    )
    return with_payload(extractions).withColumns(
        {"status": status, "error_message": message}
    )


def is_successful() -> Column:
    """Return whether `payload` is a successful extraction: non-null, valid and without an error."""
    return F.isnotnull("payload") & payloads.error_message("payload").isNull()


def filter_successful(extractions: DataFrame) -> DataFrame:
    """Return the successfully extracted rows, with a `payload` column added."""
    return with_payload(extractions).filter(is_successful())


def unnest(
    rows: DataFrame,
    schema: Section,
    path: Sequence[str],
    carry: Sequence[str],
    items_of: Callable[[Column, Section, Section], Column],
    value_of: Callable[[Column, Section, Field], Column],
    keep_empty: bool = False,
) -> DataFrame:
    """Explode the record in the `_node` column into one row per item of the section at `path`.

    `items_of` and `value_of` access a node's child items and field values. The output columns are, in order: the
    other columns of `rows`, the position at each level, the `carry` fields of the ancestor sections and the
    section's own fields. With `keep_empty`, a parent without items produces one row of nulls.
    """
    node = F.col("_node")
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    leading_cols = [name for name in rows.columns if name != "_node"]
    inherited_cols: list[str] = []

    def build_field_columns(section: Section, fields: Sequence[Field]) -> list[Column]:
        return [
            value_of(node, section, field).alias(field.column_name) for field in fields
        ]

    section = schema
    for child in schema.descend(path):
        fields = [field for field in section.fields if field.name in carry]
        parents_df = rows.select(
            *leading_cols,
            *inherited_cols,
            *build_field_columns(section, fields),
            "_node"
        )
        inherited_cols += [field.column_name for field in fields]
        items_df = parents_df.select(
            *leading_cols,
            *inherited_cols,
            explode_fn(items_of(node, section, child)).alias("_index", "_node")
        )
        rows = items_df.withColumn(child.position_column, F.col("_index") + 1)
        leading_cols.append(child.position_column)
        section = child
    section_fields = [
        field for field in section.fields if field.column_name not in leading_cols
    ]
    return rows.select(
        *leading_cols, *inherited_cols, *build_field_columns(section, section_fields)
    )


def flatten(
    readings: DataFrame,
    keep: Sequence[Column | str],
    schema: Section,
    path: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Flatten the `payload` column (see `unnest`). A `keep` column takes precedence over a field of the same name."""
    record = payloads.response("payload").cast(
        payloads.struct_type(schema, path, carry)
    )
    return unnest(
        readings.select(*keep, once(record).alias("_node")),
        schema,
        path,
        carry,
        items_of=lambda node, _, child: node[child.name],
        value_of=lambda node, _, field: payloads.cast_field(
            node[field.name]["value"], field
        ),
    )


def flatten_typed(
    extractions: DataFrame,
    keep: Sequence[Column | str],
    schema: Section,
    path: Sequence[str] = (),
    carry: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Flatten an `extracted` struct. Its values already have their declared types and need no validation."""
    return unnest(
        extractions.select(*keep, F.col("extracted.response").alias("_node")),
        schema,
        path,
        carry,
        items_of=lambda node, _, child: node[child.name],
        value_of=lambda node, _, field: node[field.name]["value"],
        keep_empty=keep_empty,
    )


def build_output_rows(
    extractions: DataFrame, kind: DocumentKind, output: OutputTable
) -> DataFrame:
    """Build the rows of one output table. The record key always comes from the heading, never from the payload."""
    if isinstance(extractions.schema["extracted"].dataType, StructType):
        source_df = extractions
        payload_col = "extracted"
        flatten_fn = flatten_typed
        is_valid = F.isnull("extracted.error_message")
    else:
        source_df = with_status(extractions)
        payload_col = "payload"
        flatten_fn = flatten
        is_valid = F.col("status") == KEPT
    validated_df = (
        source_df.withColumn(payload_col, F.when(is_valid, F.col(payload_col)))
        if output.keep_failed
        else source_df.filter(is_valid)
    )
    output_df = flatten_fn(
        validated_df,
        ["path", kind.boundary.key],
        kind.schema,
        output.section,
        output.carry,
    )
    if not output.positions:
        output_df = output_df.drop(
            *(
                section.position_column
                for section in kind.schema.descend(output.section)
            )
        )
    if output.source_file:
        output_df = output_df.withColumn("source_file", F.col("path"))
    return output_df.drop("path")
