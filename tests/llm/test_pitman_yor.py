import math
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import queries
from docketry.llm.pitman_yor import PitmanYor
from docketry.llm.seating import TableCountSampler
from tests.llm.support import split_lowercase_words, make_numbered_documents
from tests.support import settings

END_TOKEN = "\n"


def reference_base_scores(
    texts: list[str | None], train_mask: list[bool]
) -> list[tuple]:
    tokenized_texts = [[*split_lowercase_words(text), END_TOKEN] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_texts, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total()
    normalizer = total + 0.1 * (len(counts) + 1)

    def score(tokens: list[str]) -> float:
        return sum(math.log10((counts[token] + 0.1) / normalizer) for token in tokens)

    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(score(tokens)),
        )
        for tokens in tokenized_texts
    ]


def extract_base_scores(rows) -> list[tuple]:
    return [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in rows
    ]


@cache
def log_stirling(customers: int, discount: float) -> np.ndarray:
    """Return the log generalized Stirling numbers, indexed by table count starting at 0."""
    row = np.array([0.0])
    for n_seated in range(customers):
        with np.errstate(divide="ignore"):
            existing_table_term = row + np.log(
                n_seated - discount * np.arange(n_seated + 1)
            )
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )
    return row


@pytest.mark.parametrize(
    ("customers", "pull"),
    [(2, 0.3), (9, 1.5), (200, 8.0), (300, 0.5), (3000, 40.0), (900, 1e4)],
)
def test_table_counts_follow_their_conditional_distribution(customers, pull):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.8) + table_counts * math.log(pull)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = TableCountSampler(0.8, np.random.default_rng(0)).tables(
        np.full(20_000, customers), np.full(20_000, pull)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.06
    )


def test_predictions_converge_to_exact_posterior_mean(spark):
    text = "a a a a b a b a b b a a"
    discount = 0.6
    strength = 1.5
    bigram_counts = Counter(pairwise([END_TOKEN, *text.split(), END_TOKEN]))
    weighted_probs, evidence = Counter(), 0.0
    for seating in product(
        *(range(1, customers + 1) for customers in bigram_counts.values())
    ):
        table_counts, root_counts, context_tables, context_counts = (
            dict(zip(bigram_counts, seating)),
            Counter(),
            Counter(),
            Counter(),
        )
        for (context, word), count in table_counts.items():
            root_counts[word] += count
            context_tables[context] += count
            context_counts[context] += bigram_counts[context, word]
        log_weight = sum(
            log_stirling(bigram_counts[bigram], discount)[count]
            for bigram, count in table_counts.items()
        )
        log_weight += sum(
            math.log(strength + discount * i)
            for count in context_tables.values()
            for i in range(count)
        )
        log_weight += sum(
            math.lgamma(n - discount) for n in root_counts.values()
        ) - math.lgamma(strength + sum(seating))
        evidence += math.exp(log_weight)
        for context, word in product(root_counts, repeat=2):
            root_prob = (
                root_counts[word] - discount + (strength + 3 * discount) / 4
            ) / (strength + sum(seating))
            discounted_count = bigram_counts[
                context, word
            ] - discount * table_counts.get((context, word), 0)
            prob = (
                discounted_count
                + (strength + discount * context_tables[context]) * root_prob
            ) / (strength + context_counts[context])
            weighted_probs[context, word] += math.exp(log_weight) * prob

    model = PitmanYor(2, discount, strength, passes=1, sweeps=1500, samples=1400)
    actual = (
        model.score(
            make_numbered_documents(spark, [text, "b b a b"]), F.col("doc_id") == 0
        )
        .filter("doc_id = 1")
        .first()
    )
    expected_score = sum(
        math.log10(weighted_probs[bigram] / evidence)
        for bigram in pairwise([END_TOKEN, *"bbab", END_TOKEN])
    )
    assert actual.score == pytest.approx(expected_score, abs=0.01)


@pytest.mark.parametrize("order", [2, 3])
def test_text_probabilities_sum_to_one(spark, order):
    """The training texts are short, so texts of up to eight words cover nearly all of the probability mass."""
    train_texts = ["", "a", "b", "a b", "b a", "a a b"] * 40
    enumerated_texts = [
        " ".join(tokens)
        for length in range(9)
        for tokens in product("ab?", repeat=length)
    ]
    model = PitmanYor(order, strength=1.0, tile_bytes=30_000)
    scored_df = model.score(
        make_numbered_documents(spark, train_texts + enumerated_texts),
        F.col("doc_id") < len(train_texts),
    )
    total_prob = (
        scored_df.filter(F.col("doc_id") >= len(train_texts))
        .agg(F.sum(F.pow(F.lit(10.0), "score")))
        .first()[0]
    )
    assert 0.995 < total_prob < 1.000001


def test_corpus_scores_are_correct_and_deterministic(spark, data_dir, corpus):
    scored_df = queries.language_model_scores(spark, data_dir)
    rows = sorted(scored_df.collect())
    train_mask = [zlib.crc32(str(doc.doc_id).encode()) % 10 != 0 for doc in corpus]
    assert [not row.held_out for row in rows] == train_mask
    assert extract_base_scores(rows) == reference_base_scores(
        [doc.text for doc in corpus], train_mask
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
    assert "ReusedExchange" in scored_df._jdf.queryExecution().executedPlan().toString()

    # Without exchange reuse, every step recomputes the shuffle data, as it would after executor loss.
    with settings(spark, {"spark.sql.exchange.reuse": "false"}):
        assert sorted(queries.language_model_scores(spark, data_dir).collect()) == rows


def test_higher_order_model_learns_longer_contexts(spark):
    docs_df = make_numbered_documents(spark, ["a x b c x d " * 20] * 11)
    bigram, trigram = (
        PitmanYor(order).score(docs_df, docs_df.doc_id > 0).orderBy("doc_id").first()
        for order in (2, 3)
    )
    assert trigram.perplexity < 1.1 < bigram.perplexity


def test_handles_edge_case_rows(odd_docs):
    docs = odd_docs.orderBy("doc_id").collect()
    rows = (
        PitmanYor(tile_bytes=50_000)
        .score(odd_docs, F.col("doc_id") != 6)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows] == [doc.doc_id for doc in docs]
    assert extract_base_scores(rows) == reference_base_scores(
        [doc.text for doc in docs], [doc.doc_id not in (None, 6) for doc in docs]
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_handles_empty_training_set_and_empty_input(odd_docs, no_docs):
    rows = PitmanYor().score(odd_docs, F.lit(False)).collect()
    assert {
        (row.n_known, row.train_tokens, row.base_score, row.score) for row in rows
    } == {(0, 0, 0, 0)}
    assert PitmanYor().score(no_docs, F.lit(True)).isEmpty()
