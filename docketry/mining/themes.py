"""Extract recurring themes from free-text complaints.

A complaint mixes a symptom ("green puddle in the driveway") with filler that can appear in any complaint
("customer states", "after rain"). The line's operation distinguishes them: a symptom is associated with a few
operations, filler with all of them. Themes are therefore human-readable phrases, and neither a word
list nor a number of themes has to be supplied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.arrays import let
from docketry.functions.text import words
from docketry.operators.joins import lookup_join
from docketry.operators.sizing import repartition_if_small
from docketry.reports.orders import deduplicate_order_headers
from docketry.sources.scratch import checkpoint_to_parquet

NO_THEME = "(other)"
PHRASE_LENGTHS = range(2, 7)
# A candidate theme needs at least this fraction of the highest information gain among the complaint's phrases.
MIN_RELATIVE_INFORMATION = 0.6
# Prior weight, in lines, for smoothing each phrase's operation distribution toward the overall distribution.
PRIOR_LINES = 10


def complaint_themes(
    orders: DataFrame, lines: DataFrame, min_lines: int = 5
) -> DataFrame:
    """Compute the complaint count, share of the model's complaints and `lift` per theme, make and model.

    Every line with a non-blank complaint counts once. A lift well above 1 means that the theme is more common
    for this model than overall, which can indicate an emerging fault.
    """
    complaints = lines.filter(F.trim("complaint") != "").select(
        "ro_number",
        F.xxhash64("complaint").alias("text_id"),
        "complaint",
        F.coalesce("op_code", F.lit("")).alias("op"),
    )
    vehicle = F.struct("make", "model").alias("vehicle")
    with_themes = lookup_join(
        complaints.select("ro_number", "text_id"),
        _assign_themes(complaints, min_lines),
        ["text_id"],
        "left",
    )
    counts = checkpoint_to_parquet(
        lookup_join(
            with_themes,
            deduplicate_order_headers(orders, "make", "model"),
            ["ro_number"],
            "left",
            origin=lines,
        )
        .groupBy(F.coalesce("theme", F.lit(NO_THEME)).alias("theme"), vehicle)
        .agg(F.count("*").alias("num_complaints"))
    )
    report = counts
    for key in ("theme", "vehicle"):
        report = lookup_join(
            report,
            counts.groupBy(key).agg(F.sum("num_complaints").alias(f"{key}_complaints")),
            [key],
        )
    share = F.col("num_complaints") / F.col("vehicle_complaints")
    overall_share = (
        F.col("theme_complaints") / counts.agg(F.sum("num_complaints")).scalar()
    )
    return report.select(
        "theme",
        "vehicle.*",
        "num_complaints",
        "theme_complaints",
        share.alias("share_of_model"),
        (share / overall_share).alias("lift"),
    )


def _assign_themes(complaints: DataFrame, min_lines: int) -> DataFrame:
    """Assign each `text_id` a `theme`: its candidate phrase with the highest frequency * length * information gain."""
    text_counts = checkpoint_to_parquet(
        complaints.groupBy("text_id", "complaint", "op").agg(
            F.count("*").alias("lines")
        )
    )
    phrase = F.explode(_extract_phrases(F.col("complaint"))).alias("phrase")
    text_phrases = checkpoint_to_parquet(
        repartition_if_small(text_counts).select("text_id", "op", "lines", phrase)
    )
    phrase_scores = checkpoint_to_parquet(
        _compute_information_gain(text_phrases, text_counts, min_lines)
    )

    information_gain = F.col("information")
    scored = lookup_join(
        text_phrases.select("text_id", "phrase").distinct(), phrase_scores, ["phrase"]
    )
    weight = F.col("uses") * F.length("phrase") * information_gain
    # Each window partition holds only the phrases of a single text.
    return checkpoint_to_parquet(
        scored.withColumn(
            "most", F.max(information_gain).over(Window.partitionBy("text_id"))
        )
        .filter(information_gain >= MIN_RELATIVE_INFORMATION * F.col("most"))
        .groupBy("text_id")
        .agg(F.max(F.struct(weight, "phrase"))["phrase"].alias("theme"))
    )


def _compute_information_gain(
    text_phrases: DataFrame, text_counts: DataFrame, min_lines: int
) -> DataFrame:
    """Compute each frequent phrase's line count (`uses`) and its information gain about the operation, in nats.

    The estimate is leave-one-out over the phrase's lines, so rare phrases do not score well by chance.
    """
    line_count = F.col("lines")
    phrase_count = F.col("uses")
    prior = F.col("usual")
    op_priors = text_counts.groupBy("op").agg(
        (F.sum(line_count) / text_counts.agg(F.sum(line_count)).scalar()).alias("usual")
    )
    cooccurrences = text_phrases.groupBy("phrase", "op").agg(
        F.sum(line_count).alias("lines")
    )
    frequent_phrases = (
        cooccurrences.groupBy("phrase")
        .agg(F.sum(line_count).alias("uses"))
        .filter(phrase_count >= min_lines)
    )
    gain = F.log(
        (line_count - 1 + PRIOR_LINES * prior)
        / (phrase_count - 1 + PRIOR_LINES)
        / prior
    )
    return (
        lookup_join(cooccurrences.join(frequent_phrases, "phrase"), op_priors, ["op"])
        .groupBy("phrase", "uses")
        .agg(
            F.greatest(
                F.round(F.sum(line_count * gain) / phrase_count, 6), F.lit(0.0)
            ).alias("information")
        )
    )


def _extract_phrases(text: Column) -> Column:
    """Return the distinct word n-grams of a text. A single-word text yields that word as its only phrase."""

    def build_ngrams(tokens: Column) -> Column:
        def build_ngrams_at(_: Column, start: Column) -> Column:
            lookahead = [
                F.get(tokens, start + offset) for offset in range(max(PHRASE_LENGTHS))
            ]
            return F.array(
                *(
                    F.when(
                        lookahead[n - 1].isNotNull(), F.concat_ws(" ", *lookahead[:n])
                    )
                    for n in PHRASE_LENGTHS
                )
            )

        phrases = F.array_distinct(
            F.array_compact(F.flatten(F.transform(tokens, build_ngrams_at)))
        )
        return F.when(F.array_size(tokens) == 1, tokens).otherwise(phrases)

    return let(words(text), build_ngrams)
