"""Pseudonymize PII with keyed surrogates, without running Python on the executors.

Names, email and network addresses, phone, card, account and identity numbers, and secrets are replaced with
values of the same type and format. All variants of an entity map to the same surrogate across the corpus.
Surrogates are unique per entity and never collide with a real value elsewhere in the corpus. Known given names
are the exception to the last rule: they are permuted within their script and gender.

Only documents that contain PII are checkpointed and shuffled. All others, including those with null or empty text,
pass through unchanged. Every input row is returned exactly once with all its columns, regardless of its id or any
duplicates. Empty input produces empty output.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.arrays import let, once
from docketry.llm import surrogates
from docketry.llm.entities import (
    ALL_GIVEN_NAMES,
    contains_entities,
    mention_pattern,
    parse_mention,
)
from docketry.operators.joins import lookup_join
from docketry.sources.scratch import checkpoint_to_parquet


def pseudonymize(docs: DataFrame, key: bytes, report: str | None = None) -> DataFrame:
    """Replace PII in the `text` column of `docs` with surrogates.

    If `report` is set, a column of that name lists the `kind` and `surrogate` of each replacement in text order,
    overwriting any existing column. Anyone with access to `key` or the query plan can test guesses of the original
    values, and those values remain in the checkpoint directory until the application ends.
    """
    text = F.col("text").cast("string")
    has_entities = contains_entities(text)

    def split_on_mentions(pattern):
        return F.struct(
            F.split(text, pattern).alias("gaps"),
            F.regexp_extract_all(text, pattern, 0).alias("mentions"),
        )

    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    pii_docs = docs.filter(has_entities).select(
        other_columns,
        once(let(mention_pattern(text), split_on_mentions)).alias("pieces"),
    )
    pii_docs = checkpoint_to_parquet(
        pii_docs.select(
            F.monotonically_increasing_id().alias("row_id"), "row", "pieces.*"
        )
    )

    kind, value = F.col("kind"), F.col("value")
    exploded = pii_docs.select(
        "row_id", F.posexplode("mentions").alias("place", "mention")
    )
    parsed = exploded.select(
        "row_id", "place", F.inline(F.array(parse_mention(F.col("mention"))))
    )
    mentions = checkpoint_to_parquet(
        parsed.withColumn("entity", surrogates.canonicalize(kind, value))
    )
    resolved = lookup_join(
        mentions, assign_surrogates(mentions, key), ["kind", "entity"]
    )
    edit_struct = F.struct(
        "place",
        "cue",
        "kind",
        surrogates.format_surrogate(kind, value, F.col("surrogate")).alias("surrogate"),
    )
    edits = resolved.groupBy("row_id").agg(
        F.sort_array(F.collect_list(edit_struct)).alias("edits")
    )

    segments = F.zip_with(
        "gaps",
        "edits",
        lambda gap, edit: F.concat_ws("", gap, edit["cue"], edit["surrogate"]),
    )
    row = F.col("row").withField("text", F.concat_ws("", segments))
    unchanged_docs = docs.filter(~has_entities).withColumn("text", text)
    if report:
        row = row.withField(
            report, F.transform("edits", lambda edit: edit.dropFields("place", "cue"))
        )
        unchanged_docs = unchanged_docs.withColumn(report, F.array())
    return (
        pii_docs.join(edits, "row_id")
        .select(F.inline(F.array(row)))
        .union(unchanged_docs)
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a `surrogate` to each distinct pair of `kind` and canonical `entity`.

    A candidate is rejected if it collides with a real value or an already assigned surrogate. If several entities
    get the same candidate, the one that sorts first keeps it. Rejected entities retry with new candidates until
    all are assigned.
    """
    distinct_entities = checkpoint_to_parquet(
        entities.select("kind", "entity").distinct()
    )
    is_given_name = (F.col("kind") == "name") & F.col("entity").isin(ALL_GIVEN_NAMES)
    permuted_names = distinct_entities.filter(is_given_name).withColumn(
        "surrogate", surrogates.given_name_mapping(key)[F.col("entity")]
    )
    given_names = entities.sparkSession.range(1).select(
        F.lit("name"), F.explode(F.lit(ALL_GIVEN_NAMES))
    )

    pending = distinct_entities.filter(~is_given_name)
    reserved = distinct_entities.union(given_names)
    assigned = [permuted_names]
    for attempt in count():
        candidate = surrogates.generate_surrogate(
            key, F.col("kind"), F.col("entity"), attempt
        )
        reserved_rows = reserved.select(
            "kind", F.lit(None).alias("entity"), F.col("entity").alias("surrogate")
        )
        candidates = pending.withColumn("surrogate", candidate).union(reserved_rows)
        is_first = (
            F.row_number().over(
                Window.partitionBy("kind", "surrogate").orderBy(
                    F.asc_nulls_first("entity")
                )
            )
            == 1
        )
        results = checkpoint_to_parquet(
            candidates.withColumn("granted", is_first).filter(
                F.col("entity").isNotNull()
            )
        )
        assigned.append(results.filter("granted").drop("granted"))
        pending = results.filter(~F.col("granted")).select("kind", "entity")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
