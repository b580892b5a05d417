import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import quality_rules, queries, sketches
from tests.llm.support import (
    to_multiset,
    documents,
    uses_python_udf,
    fraction_true,
    words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measured_by_hand(doc) -> tuple:
    text, tokens = doc.text or "", words(doc.text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        doc.doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_computes_metrics_and_classifies_corpus(spark, data_dir, corpus):
    evaluated_df = queries.adaptive_quality_rules(spark, data_dir)
    assert to_multiset(evaluated_df.select(METRIC_COLUMNS)) == to_multiset(
        map(measured_by_hand, corpus)
    )
    rows_by_id = {row.doc_id: row for row in evaluated_df.collect()}
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    assert (
        fraction_true(
            not rows_by_id[doc.doc_id].kept for doc in corpus if doc.quality == 0
        )
        > 0.95
    )
    clean_rows = [rows_by_id[doc.doc_id] for doc in corpus if doc.quality == 1]
    assert fraction_true(row.kept for row in clean_rows if not row.base_failed) > 0.97


def test_handles_edge_case_rows(odd_docs):
    evaluated_df = quality_rules.evaluate_quality(odd_docs)
    assert to_multiset(evaluated_df.select(METRIC_COLUMNS)) == to_multiset(
        map(measured_by_hand, odd_docs.collect())
    )
    kept_ids = {row.doc_id for row in evaluated_df.collect() if row.kept}
    assert to_multiset(quality_rules.filter_by_rules(odd_docs)) == to_multiset(
        doc for doc in odd_docs.collect() if doc.doc_id in kept_ids
    )
    assert not uses_python_udf(quality_rules.compute_metrics(odd_docs))


def test_handles_empty_input(no_docs):
    assert quality_rules.evaluate_quality(no_docs).isEmpty()


def test_thresholds_are_per_source_and_robust_to_duplicates(spark):
    rng = random.Random(1)

    def generate_text(symbol_rate: float) -> str:
        return " ".join(
            f"w{rng.randrange(10**4):04}" + "#" * (rng.random() < symbol_rate)
            for _ in range(200)
        )

    texts = [(generate_text(0), "prose") for _ in range(300)] + [
        (generate_text(0.4), "code") for _ in range(300)
    ]
    symbol_heavy_text = generate_text(0.4)
    texts += [(symbol_heavy_text, "prose"), (symbol_heavy_text, "code")] * 1000
    evaluated_df = quality_rules.evaluate_quality(
        documents(
            spark, ((i, text, "en", source) for i, (text, source) in enumerate(texts))
        )
    )
    rejected = to_multiset(
        evaluated_df.filter("not kept").select(
            "doc_id", F.concat_ws(",", "broken_rules")
        )
    )
    assert rejected == to_multiset((i, "symbols") for i in range(600, 2600, 2))


def test_merged_sketches_estimate_global_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    values_df = spark.createDataFrame(
        [(i % 7, float(value)) for i, value in enumerate(values)],
        "part int, value double",
    )
    sketches_df = sketches.build_sketches(
        values_df.withColumn("all", F.lit(1)), ["all", "part"], "value"
    )
    quantiles = {"zero": 0.1, "low": 0.25, "high": 0.99}
    estimates = sketches.estimate_quantiles(sketches_df, ["all"], quantiles).first()
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            np.quantile(values, quantile, method="inverted_cdf"),
            rel=sketches.RELATIVE_ACCURACY,
        )
