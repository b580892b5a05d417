"""Learn to extract header fields from layouts that the declared labels do not cover.

Text is split into cells on punctuation and wide gaps. Each cell is a candidate value, labeled by the cell to its
left. A candidate's features (cues) are its label, the label's single-character deletions, which match misspellings,
and the shape of its value. Manually labeled records show how often each cue identifies each field. A field is then
extracted from the candidate with the most reliable cue, as in a decision list (Yarowsky, ACL 1994).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.arrays import let, once
from docketry.functions.text import parse_printed_value
from docketry.operators.extraction import build_rule_payload
from docketry.operators.joins import lookup_join
from docketry.schema import DocumentKind
from docketry.sources.scratch import checkpoint_to_parquet

CELL_DELIMITER_PATTERN = r"[:=|;\t]|\.{2,}| {2,}| [^\p{L}\p{N} ]+ "
# The columns that fully determine a candidate's cues: its label and its value's kind and length.
SIGNATURE_COLUMNS = ["label", "kind", "shape"]

# A cue must be right more often than not: one match in one occurrence passes, one match in two does not.
MIN_RELIABILITY = 0.45


def learn_header_extraction(
    records: DataFrame,
    ground_truth: DataFrame,
    kind: DocumentKind,
    field_names: Sequence[str],
    held_out: Column,
) -> DataFrame:
    """Return one row per record and field, with the raw text as `predicted_value`, or null if none is found."""
    record_key = ["path", kind.boundary.key]
    cues = checkpoint_to_parquet(
        learn_cues(records, ground_truth.filter(~held_out), kind)
    )
    field_name = F.explode(F.lit(list(field_names))).alias("field_name")
    record_fields = records.select(*record_key, field_name, held_out.alias("held_out"))
    return record_fields.join(
        _extract_by_cues(records, kind, cues, field_names),
        [*record_key, "field_name"],
        "left",
    )


def learn_cues(
    records: DataFrame, ground_truth: DataFrame, kind: DocumentKind
) -> DataFrame:
    """Compute the smoothed fraction of candidates that match the ground truth, per `cue` and `field_name`.

    `ground_truth` contains the record key, `field_name` and `keyed_value`. Typos and conflicting entries only lower
    a cue's `reliability`.
    """
    record_key = ["path", kind.boundary.key]
    field_key = [*record_key, "field_name"]
    true_values = ground_truth.select(
        *field_key, F.col("keyed_value").alias("value"), F.lit(True).alias("is_hit")
    ).distinct()
    return (
        _extract_candidates(records.join(ground_truth, record_key, "left_semi"), kind)
        .withColumn("cues", once(_cue_hashes()))
        .join(true_values.select(*field_key).distinct(), record_key)
        .join(true_values, [*field_key, "value"], "left")
        .select("field_name", "is_hit", F.explode("cues").alias("cue"))
        .groupBy("cue", "field_name")
        .agg((F.count("is_hit") / (F.count("*") + 1)).alias("reliability"))
        .filter(F.col("reliability") >= MIN_RELIABILITY)
    )


def extract_with_cues(
    records: DataFrame, kind: DocumentKind, cues: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Extract payloads for a `DocumentJob` using the declared rules, falling back to the learned `cues`.

    A fallback payload populates only `field_names`, has no items, and remains a failure if none of those fields
    has a value. The `by_rules` column distinguishes rule-based payloads from fallback payloads.
    """
    key_col = kind.boundary.key
    content_col = kind.boundary.content
    by_rules = F.isnull("extracted.error_message")
    rule_results = records.select(
        "path", key_col, content_col, once(build_rule_payload(kind)).alias("extracted")
    )
    rule_results = checkpoint_to_parquet(
        rule_results.withColumn(content_col, F.when(~by_rules, F.col(content_col)))
    )
    raw_values = F.map_from_entries(
        F.collect_list(F.struct("field_name", "predicted_value"))
    ).alias("printed")
    cue_results = (
        _extract_by_cues(rule_results.filter(~by_rules), kind, cues, field_names)
        .groupBy("path", key_col)
        .agg(raw_values)
    )

    values = {
        field.name: parse_printed_value(F.col("printed")[field.name], field.type)
        for field in kind.schema.fields
    }
    has_value = F.coalesce(
        *(values[name].cast("string") for name in field_names)
    ).isNotNull()
    values |= {
        field.name: parse_printed_value(F.col(key_col), field.type)
        for field in kind.schema.fields
        if field.from_heading
    }
    response = F.struct(
        *(F.struct(value.alias("value")).alias(name) for name, value in values.items()),
        *(F.array().alias(section.name) for section in kind.schema.sections),
    )
    payload = F.struct(F.lit(None).alias("error_message"), response.alias("response"))
    extracted = F.when(
        has_value, payload.cast(rule_results.schema["extracted"].dataType)
    ).otherwise(F.col("extracted"))
    return rule_results.join(cue_results, ["path", key_col], "left").select(
        "path", key_col, extracted.alias("extracted"), by_rules.alias("by_rules")
    )


def _extract_by_cues(
    records: DataFrame, kind: DocumentKind, cues: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return the `predicted_value` for each record and `field_name` with a match. Declared labels get reliability 1."""
    record_key = ["path", kind.boundary.key]
    candidates = checkpoint_to_parquet(_extract_candidates(records, kind))
    field_cues = cues.filter(F.col("field_name").isin(list(field_names)))
    signatures = candidates.select(*SIGNATURE_COLUMNS).distinct()
    cue_matches = lookup_join(
        signatures.withColumn("cue", F.explode(_cue_hashes())), field_cues, ["cue"]
    ).drop("cue")
    labels = {field.name: field.label for field in kind.schema.fields}
    matched_fields = F.array(
        *(F.when(F.col("label") == labels.get(name), name) for name in field_names)
    )
    label_matches = signatures.select(
        *SIGNATURE_COLUMNS,
        F.explode(F.array_compact(matched_fields)).alias("field_name"),
        F.lit(1.0).alias("reliability"),
    )
    max_reliability = F.max("reliability").alias("reliability")
    scores = checkpoint_to_parquet(
        cue_matches.unionByName(label_matches)
        .groupBy(*SIGNATURE_COLUMNS, "field_name")
        .agg(max_reliability)
    )

    return (
        lookup_join(candidates, scores, SIGNATURE_COLUMNS)
        .groupBy(*record_key, "field_name")
        .agg(
            F.max_by("value", F.struct("reliability", -F.col("position"))).alias(
                "predicted_value"
            )
        )
    )


def _extract_candidates(records: DataFrame, kind: DocumentKind) -> DataFrame:
    """Extract label-value pairs from adjacent cells on each line, skipping record headings."""
    record_key = ["path", kind.boundary.key]

    def pair_adjacent(cells: Column) -> Column:
        pairs = F.transform(
            cells,
            lambda cell, i: F.struct(
                F.get(cells, i - 1).alias("label"), cell.alias("value")
            ),
        )
        return F.filter(pairs, lambda _, index: index > 0)

    def extract_pairs(line: Column) -> Column:
        return let(
            F.array_remove(
                F.transform(
                    F.split(line, CELL_DELIMITER_PATTERN), lambda cell: F.trim(cell)
                ),
                "",
            ),
            pair_adjacent,
        )

    lines = F.filter(
        F.split(kind.boundary.content, "\n"),
        lambda line: ~line.rlike(kind.boundary.pattern),
    )
    pairs = F.flatten(F.transform(lines, extract_pairs))
    value = F.col("pair.value")
    value_kind = (
        F.when(~value.rlike(r"\p{L}"), "number")
        .when(value.rlike("[0-9]"), "code")
        .otherwise("words")
    )
    return records.select(
        *record_key, F.posexplode(pairs).alias("position", "pair")
    ).select(
        *record_key,
        "position",
        "pair.label",
        value,
        value_kind.alias("kind"),
        F.when(value.contains(" "), 0).otherwise(F.length(value)).alias("shape"),
    )


def _cue_hashes() -> Column:
    """Hash a candidate's cues. Each label variant is hashed as the XOR of its character bigram hashes. Deleting a
    character then takes only three more hashes, so hashing all variants is linear in the label length.
    """

    def hash_variants(chars: Column) -> Column:
        def hash_bigram(left: Column, right: Column) -> Column:
            return F.xxhash64(F.get(chars, left), F.lit(" "), F.get(chars, right))

        def with_deletions(label_hash: Column) -> Column:
            def hash_deletion(_: Column, i: Column) -> Column:
                return (
                    label_hash.bitwiseXOR(hash_bigram(i - 1, i))
                    .bitwiseXOR(hash_bigram(i, i + 1))
                    .bitwiseXOR(hash_bigram(i - 1, i + 1))
                )

            return F.array_append(F.transform(chars, hash_deletion), label_hash)

        bigram_hashes = F.transform(
            F.sequence(F.lit(0), F.array_size(chars)), lambda i: hash_bigram(i - 1, i)
        )
        return F.aggregate(
            bigram_hashes,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc.bitwiseXOR(x),
            with_deletions,
        )

    cues = F.array_append(
        F.array_distinct(let(F.split(F.lower("label"), ""), hash_variants)),
        F.xxhash64("shape"),
    )
    return F.transform(cues, lambda cue: F.xxhash64("kind", cue))
