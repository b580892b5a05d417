"""Data quality checks and metrics for extractor calls.

Calls have `call_id`, `path`, the record key, `extracted_at` and `extracted`. Rows that share a
`call_id` are duplicates of one call. Each call is projected to a few values before deduplication,
so payloads are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import payloads
from docketry.functions.arrays import let
from docketry.operators import normalize
from docketry.schema import DocumentKind, Field, Section
from docketry.sources.scratch import checkpoint_to_parquet

# Field states, keyed by the one-letter code used in an object's shape (its keys and their states).
FIELD_STATES = {"u": "unwrapped", "n": "null", "b": "blank", "f": "filled"}
MEMBERS_SCHEMA = "map<string, struct<value: string>>"


def build_retry_queue(calls: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the records that have no successful call, with their attempt count and last error."""
    record_keys = ["path", kind.boundary.key]
    outcomes = normalize.with_payload(calls).select(
        *record_keys,
        "call_id",
        "extracted_at",
        normalize.is_successful().alias("succeeded"),
        payloads.error_message("payload").alias("error"),
    )
    return (
        outcomes.distinct()
        .groupBy(*record_keys)
        .agg(
            F.bool_or("succeeded").alias("is_done"),
            F.count("*").alias("attempts"),
            F.min("extracted_at").alias("first_attempt_at"),
            F.max("extracted_at").alias("last_attempt_at"),
            F.max_by("error", F.struct("extracted_at", "call_id")).alias("last_error"),
        )
        .filter(~F.col("is_done"))
        .drop("is_done")
    )


def marker_number_mismatches(calls: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return successful calls whose extracted record number differs from the one in the record's heading.

    The output `kind` column is `missing`, `format` (same digits, different formatting) or `different`.
    """
    key = kind.boundary.key
    extracted_number = F.col("extracted_number")

    def normalize_digits(number: Column | str) -> Column:
        return F.regexp_replace(F.regexp_replace(number, "[^0-9]", ""), "^0+", "")

    mismatch_type = (
        F.when(extracted_number.isNull() | ~extracted_number.rlike("[0-9]"), "missing")
        .when(normalize_digits(extracted_number) == normalize_digits(key), "format")
        .otherwise("different")
    )
    payload_number = payloads.response("payload").text(key)
    return (
        normalize.filter_successful(calls)
        .select("call_id", "path", key, payload_number.alias("extracted_number"))
        .filter(~extracted_number.eqNullSafe(F.col(key)))
        .distinct()
        .withColumn("kind", mismatch_type)
    )


def extraction_agreement(calls: DataFrame, kind: DocumentKind) -> DataFrame:
    """Compute the disagreement rate of each top-level field across records with multiple successful calls.

    Values disagree if and only if their min and max differ or only some are null. This avoids collecting
    each record's values and makes deduplicating redelivered calls unnecessary.
    """
    record_keys = ["path", kind.boundary.key]
    fields = [field for field in kind.schema.fields if field.name not in record_keys]
    response = payloads.response("payload")

    def extract_value(field: Field) -> Column:
        if field.type == "string":
            return response.text(field.name).alias(field.name)
        return response.number_text(field.name).try_cast("double").alias(field.name)

    def values_differ(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    def count_disagreements(field: Field) -> Column:
        return F.struct(
            F.lit(field.name).alias("field_name"),
            F.count("*").alias("num_records"),
            F.count_if(field.name).alias("num_disagreeing"),
        )

    return (
        normalize.filter_successful(calls)
        .select(*record_keys, "call_id", *map(extract_value, fields))
        .groupBy(*record_keys)
        .agg(
            values_differ("call_id").alias("is_repeated"),
            *(values_differ(field.name).alias(field.name) for field in fields),
        )
        .filter("is_repeated")
        .agg(F.array(*map(count_disagreements, fields)).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("disagreement_rate", F.try_divide("num_disagreeing", "num_records"))
    )


def consensus_readings(calls: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the most frequent value of each top-level field on which a record's calls disagree.

    Calls without a usable value are not counted. Ties go to the most recently extracted value.
    """
    group_keys = ["path", kind.boundary.key, "field_name"]
    response = payloads.response("payload")

    def extract_value(field: Field) -> Column:
        is_text = field.type == "string"
        value = response.value(field)
        return F.struct(
            F.lit(field.name).alias("field_name"),
            (F.nullif(value, F.lit("")) if is_text else F.lit(None))
            .cast("string")
            .alias("text_value"),
            (F.lit(None) if is_text else value).cast("double").alias("number_value"),
        )

    field_values = F.array(
        *(
            extract_value(field)
            for field in kind.schema.fields
            if field.name not in group_keys
        )
    )
    most_frequent = F.max_by(
        F.struct("text_value", "number_value", "num_votes"),
        F.struct("num_votes", "latest"),
    )
    return (
        normalize.filter_successful(calls)
        .select(
            "path",
            kind.boundary.key,
            "extracted_at",
            "call_id",
            field_values.alias("ballot"),
        )
        .distinct()
        .select("*", F.inline("ballot"))
        .filter(F.isnotnull("text_value") | F.isnotnull("number_value"))
        .groupBy(*group_keys, "text_value", "number_value")
        .agg(
            F.count("*").alias("num_votes"),
            F.max(F.struct("extracted_at", "call_id")).alias("latest"),
        )
        .groupBy(*group_keys)
        .agg(most_frequent.alias("winner"), F.sum("num_votes").alias("num_readings"))
        .select(*group_keys, "winner.*", "num_readings")
        .filter(F.col("num_votes") < F.col("num_readings"))
    )


def validate_payload_types(calls: DataFrame, kind: DocumentKind) -> DataFrame:
    """Report values that are invalid for their declared numeric type and would be published as null, with the reason."""

    def validate_field(node: payloads.VariantNode, field: Field) -> Column:
        is_present = node.text(field.name).isNotNull()
        reason = F.when(
            node.number_text(field.name).isNull(), F.when(is_present, "not_a_number")
        )
        if field.type == "integer":
            integer_value = node.whole_number(field.name)
            reason = reason.when(integer_value.isNull(), "fraction").when(
                integer_value.try_cast("int").isNull(), "overflow"
            )
        return F.struct(F.lit(field.name).alias("field_name"), reason.alias("reason"))

    def find_type_errors(node: payloads.VariantNode, section: Section) -> Column:
        results = F.array(
            *(
                validate_field(node, field)
                for field in section.fields
                if field.type != "string"
            )
        )
        typed_results = results.cast(
            "array<struct<field_name: string, reason: string>>"
        )
        return F.filter(typed_results, lambda result: result["reason"].isNotNull())

    objects = _explode_payload_objects(
        normalize.filter_successful(calls), ["call_id"], kind.schema, find_type_errors
    )
    return objects.select(
        *objects.drop("section", "found").columns, F.inline("found")
    ).distinct()


def payload_field_profile(
    calls: DataFrame, kind: DocumentKind, level_names: Mapping[str, str]
) -> DataFrame:
    """Count absent, unwrapped, null, blank and filled values per level and key, including undeclared keys.

    `first_seen` shows when schema drift began, and blanks indicate redaction. `level_names` maps sections to
    display names. Most objects share a few shapes, so they are aggregated by shape before their keys are exploded.
    """

    def encode_state(wrapper: Column) -> Column:
        value = wrapper["value"]
        return (
            F.when(wrapper.isNull(), "u")
            .when(value.isNull(), "n")
            .when(value == "", "b")
            .otherwise("f")
        )

    def encode_shape(members: Column) -> Column:
        states = F.array_join(F.transform(F.map_values(members), encode_state), "")
        return F.struct(
            F.to_json(F.map_keys(members)).alias("keys"), states.alias("states")
        )

    def get_shape(node: payloads.VariantNode, _: Section) -> Column:
        return let(node.cast(MEMBERS_SCHEMA), encode_shape)

    objects = _explode_payload_objects(
        normalize.filter_successful(calls),
        ["call_id", "extracted_at"],
        kind.schema,
        get_shape,
    )
    shapes = (
        objects.distinct()
        .groupBy(F.col("section").alias("level"), "found")
        .agg(F.count("*").alias("copies"), F.min("extracted_at").alias("first_seen"))
    )

    def count_objects_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    # Each shape explodes to exactly one row with a 0 or null index; use that row to count its objects once.
    keys = F.posexplode_outer(F.from_json("found.keys", "array<string>")).alias(
        "index", "field_name"
    )
    state = F.substr("found.states", F.col("index") + 1, F.lit(1))
    counts = checkpoint_to_parquet(
        shapes.select("*", keys)
        .groupBy("level", "field_name")
        .agg(
            count_objects_if(F.coalesce("index", F.lit(0)) == 0).alias("objects"),
            F.sum("copies").alias("present"),
            *(
                count_objects_if(state == code).alias(f"num_{name}")
                for code, name in FIELD_STATES.items()
            ),
            F.min("first_seen").alias("first_seen"),
        )
    )
    # Small enough to broadcast: one row per schema level.
    totals = F.broadcast(counts.groupBy("level").agg(F.sum("objects").alias("total")))
    array_fields = [section.name for section in kind.schema.descendants()]
    return (
        counts.join(totals, "level")
        .filter(F.isnotnull("field_name") & ~F.col("field_name").isin(array_fields))
        .withColumn("num_absent", F.col("total") - F.col("present"))
        .replace(dict(level_names), subset=["level"])
        .select(
            "level",
            "field_name",
            "num_absent",
            *(f"num_{name}" for name in FIELD_STATES.values()),
            "first_seen",
        )
    )


def _explode_payload_objects(
    extractions: DataFrame,
    passthrough_columns: Sequence[str],
    schema: Section,
    inspect_fn: Callable[[payloads.VariantNode, Section], Column],
) -> DataFrame:
    """Return one row per payload object at any depth, with its `section`, positions and `inspect_fn` result (`found`)."""
    position_columns = [section.position_column for section in schema.descendants()]

    def visit_node(
        node: payloads.VariantNode, section: Section, positions: dict[str, Column]
    ) -> Column:
        position_exprs = [
            positions.get(name, F.lit(None).cast("int")).alias(name)
            for name in position_columns
        ]
        current = F.struct(
            F.lit(section.name).alias("section"),
            *position_exprs,
            inspect_fn(node, section).alias("found"),
        )
        descendants = [
            visit_children(node, child, positions) for child in section.sections
        ]
        return F.flatten(F.array_compact(F.array(F.array(current), *descendants)))

    def visit_children(
        node: payloads.VariantNode, child: Section, positions: dict[str, Column]
    ) -> Column:
        def visit_item(item: Column, index: Column) -> Column:
            return visit_node(
                payloads.VariantNode(item),
                child,
                {**positions, child.position_column: index + 1},
            )

        return F.flatten(F.transform(node.items(child.name), visit_item))

    root = payloads.response("payload")
    is_object = root.cast("struct<value: string>").isNotNull()
    return extractions.select(
        *passthrough_columns, F.inline(F.when(is_object, visit_node(root, schema, {})))
    )
