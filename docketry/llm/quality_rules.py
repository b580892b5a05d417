"""Quality rules whose thresholds adapt to each language and source. No Python runs on the executors.

Metrics are computed once per text. Each signal is summarized in a quantile sketch per language and source, and a
rule fails when its signal is outside the Tukey fences derived from the sketch's quartiles. Unlike a percentile
cutoff, these thresholds remove nothing from a group without outliers. They are then joined back to the documents.

Null text has no words. A null language or source forms its own group. Duplicate rows are evaluated separately,
a value equal to a threshold passes, and empty input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.arrays import let, once
from docketry.llm import sketches
from docketry.llm.corpus import WORD_PATTERN, count_matches, sanitized_text, words
from docketry.operators.joins import lookup_join
from docketry.sources.scratch import checkpoint_to_parquet

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualityRule:
    """An outlier rule on the ratio of two metrics, `part / whole`.

    `least_spread` is a lower bound on the interquartile range, which can collapse when a metric is zero for most
    documents or when most documents are duplicates of one text.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        return F.try_divide(self.part, self.whole)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", 0.08),
)


def compute_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return each document's `passthrough_cols`, `lang`, `source`, metrics and `base_failed` flag.

    The base rules apply to every group: a text needs at least `MIN_WORDS` words, and at most `MAX_REPEAT_PERCENT`
    percent of them may fall in repeated windows of `WINDOW_WORDS` words.
    """
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    metrics = docs.select(
        *passthrough_cols,
        *group_cols,
        once(let(sanitized_text(), _text_metrics)).alias("measures")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return metrics.select(*metrics.columns[:-1], "measures.*").withColumn(
        "base_failed", base_failed
    )


def sketch_signals(
    metrics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `rule` from the documents that pass the base rules.

    Texts are deduplicated first, so that a heavily duplicated text cannot skew the thresholds.
    Sketches from several crawls can be unioned and passed directly to `fences`.
    """
    signals = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), rule.signal().alias("value"))
            for rule in rules
        )
    )
    metric_cols = sorted({name for rule in rules for name in (rule.part, rule.whole)})
    deduped = (
        metrics.filter(~F.col("base_failed"))
        .select("lang", "source", "text_hash", *metric_cols)
        .distinct()
    )
    return sketches.build_sketches(
        deduped.select("lang", "source", F.inline(signals)),
        ["lang", "source", "rule"],
        "value",
    )


def fences(
    signals: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    prior_docs: int = 30,
) -> DataFrame:
    """Return a `fences` map from each rule to its `low` and `high` thresholds, per `lang` and `source`.

    Thresholds lie `iqr_multiplier` interquartile ranges outside the quartiles. A source's quartiles are shrunk
    towards those of its language's merged sketches with a prior weight of `prior_docs` documents, and a language's
    towards those of the corpus, so that a small group's thresholds do not depend on its own documents alone.
    """
    signals = checkpoint_to_parquet(signals)

    def estimate_quartiles(*keys: str) -> DataFrame:
        return sketches.estimate_quantiles(
            signals, keys, {"lower": 0.25, "upper": 0.75}
        )

    min_iqr = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, rule.least_spread))
    )[F.col("rule")]

    def shrink_to_prior(
        group_quartiles: DataFrame,
        parent_quartiles: DataFrame,
        join_keys: Sequence[str],
    ) -> DataFrame:
        prior = parent_quartiles.select(
            F.struct(*join_keys).alias("key"), F.struct("lower", "upper").alias("prior")
        )
        weight = F.col("count") / (F.col("count") + prior_docs)

        # Use a geometric mean to limit the effect of a few outliers on a small group's quartiles.
        def blend(quartile: str) -> Column:
            return (
                F.pow(F.col(quartile) + min_iqr, weight)
                * F.pow(F.col("prior")[quartile] + min_iqr, 1 - weight)
                - min_iqr
            )

        joined = lookup_join(
            group_quartiles.withColumn("key", F.struct(*join_keys)),
            checkpoint_to_parquet(prior),
            ["key"],
        )
        return joined.withColumns(
            {quartile: blend(quartile) for quartile in ("lower", "upper")}
        ).select(*group_quartiles.columns)

    by_language = shrink_to_prior(
        estimate_quartiles("rule", "lang"), estimate_quartiles("rule"), ["rule"]
    )
    by_source = shrink_to_prior(
        estimate_quartiles("rule", "lang", "source"), by_language, ["rule", "lang"]
    )
    margin = iqr_multiplier * F.greatest(F.col("upper") - F.col("lower"), min_iqr)
    bounds = F.struct(
        (F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias("high")
    )
    by_rule = F.map_from_entries(F.collect_list(F.struct("rule", bounds)))
    return by_source.groupBy("lang", "source").agg(by_rule.alias("fences"))


def apply_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add each document's `broken_rules` and `kept` flag to its metrics.

    Groups missing from `thresholds` are checked against the base rules only.
    """

    def name_if_violated(rule: QualityRule) -> Column:
        bounds = F.col("fences")[rule.name]
        too_low = F.lit(rule.two_sided) & (rule.signal() < bounds["low"])
        return F.when(too_low | (rule.signal() > bounds["high"]), rule.name)

    join_key = F.struct("lang", "source").alias("group")
    joined = lookup_join(
        metrics.select("*", join_key),
        checkpoint_to_parquet(thresholds.select(join_key, "fences")),
        ["group"],
        "left",
    )
    evaluated = joined.select(
        *metrics.columns,
        F.array_compact(F.array(*map(name_if_violated, rules))).alias("broken_rules")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.array_size("broken_rules") == 0)
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the metrics and rule results for each `doc_id`, using thresholds estimated from `docs`."""
    # The metrics are much smaller than the texts, so rebalance to avoid writing a small file per input split.
    metrics = checkpoint_to_parquet(compute_metrics(docs, "doc_id").hint("rebalance"))
    return apply_thresholds(
        metrics, fences(sketch_signals(metrics, rules), rules), rules
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the full rows of `docs` that pass `evaluate_quality`. Texts are reread rather than checkpointed."""
    thresholds = fences(sketch_signals(compute_metrics(docs), rules), rules)
    return (
        apply_thresholds(
            compute_metrics(docs, F.struct("*").alias("row")), thresholds, rules
        )
        .filter("kept")
        .select("row.*")
    )


def _text_metrics(text: Column) -> Column:
    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.array_size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.array_size(lines),
            "n_capitals": count_matches(text, r"\p{Lu}"),
        }
        count_cols = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.struct(*count_cols, F.xxhash64(text).alias("text_hash"))

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Most texts have no duplicate windows, so a linear-time hash check lets them skip the sort.
    """
    n_windows = F.array_size(tokens) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, WINDOW_WORDS))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(tokens, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["words"] == F.get(ordered, i - 1)["words"]) | (
                window["words"] == F.get(ordered, i + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(n_windows < 2, 0)
        .when(F.array_size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_window)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
