import math
import random
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from docketry.llm import kneser_ney, queries
from docketry.llm.kneser_ney import FIRST_SHAPE, FIRST_WORD, KneserNey, Vocabulary
from tests.llm.support import (
    to_multiset,
    documents,
    make_numbered_documents,
    fraction_true,
    words,
)


def prose(rng: random.Random, length: int, vocab_size: int = 60) -> str:
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return " ".join(
        f"w{rank}" for rank in rng.choices(range(vocab_size), weights, k=length)
    )


def token_ids(vocabulary: Vocabulary, text: str) -> list[int]:
    return vocabulary.ngrams(pa.array([text]))[0][-1].tolist()


def reference_perplexities(
    vocabulary: Vocabulary, trusted_texts: list[str], texts: list[str]
) -> list[float]:
    order = vocabulary.order
    known_words = {word for text in trusted_texts for word in words(text)}
    shape_counts = Counter(
        token_ids(Vocabulary(pa.array([], pa.string()), order), word)[0]
        for word in known_words
    )

    def extract_ngrams(text: str) -> list[tuple]:
        tokens = [0] * (order - 1) + token_ids(vocabulary, text)
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    counts = {
        order: Counter(
            ngram for text in trusted_texts for ngram in extract_ngrams(text)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for n, ngram_counts in counts.items():
        counts_of_counts = Counter(ngram_counts.values())
        discounts[n] = kneser_ney.modified_discounts(
            [counts_of_counts[frequency] for frequency in (1, 2, 3, 4)]
        )
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: tuple) -> float:
        backoff_prob = (
            probability(ngram[1:])
            if ngram[1:]
            else (1 + shape_counts[ngram[0]]) / (vocabulary.size + len(known_words))
        )
        context_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        count = counts[len(ngram)][ngram]
        if not context_counts:
            return backoff_prob
        discounted_mass = sum(
            discount[min(ngram_count, 3)] for ngram_count in context_counts
        )
        return (count - discount[min(count, 3)] + discounted_mass * backoff_prob) / sum(
            context_counts
        )

    def negative_log_prob(ngram: tuple) -> float:
        return -math.log(
            probability(ngram)
            / (1 + len(known_words) if 0 < ngram[-1] < FIRST_WORD else 1)
        )

    return [
        math.exp(sum(map(negative_log_prob, ngrams)) / len(ngrams))
        for ngrams in map(extract_ngrams, texts)
    ]


# Order 9 covers n-grams whose token IDs do not fit in 63 bits.
@pytest.mark.parametrize("order", [2, 4, 9])
def test_sharded_joins_match_reference_perplexity(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "LANE_BYTES", 20_000)
    rng = random.Random(order)
    trusted_texts = [prose(rng, 80) for _ in range(60)]
    texts = [
        *trusted_texts[:5],
        *(prose(rng, 150, 90) for _ in range(90)),
        "",
        "w0 w1 " * 300,
        "NEW!! words, 42",
    ]
    model = KneserNey.fit(
        make_numbered_documents(spark, trusted_texts), order, shards=5
    )
    actual = [
        row.perplexity
        for row in model.score(make_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == pytest.approx(
        reference_perplexities(model.vocabulary, trusted_texts, texts)
    )
    assert model.unigram.sum() == pytest.approx(1)


def test_computes_discounts_from_counts_of_counts():
    assert kneser_ney.modified_discounts([100, 50, 25, 10]).tolist() == pytest.approx(
        [0, 0.5, 1.25, 2.2]
    )
    assert kneser_ney.modified_discounts([0, 0, 0, 0]).tolist() == [0, 0.5, 1, 1.5]


def test_encodes_oov_words_as_shape_tokens_and_repeats_as_run_tokens():
    vocabulary = Vocabulary(pa.array(["the"]), 2)
    ngrams, lengths = vocabulary.ngrams(pa.array(["cat dog DOG!! the the the", "the"]))
    cat_id, dog_id, uppercase_id, *remaining_ids = ngrams[-1].tolist()
    assert FIRST_SHAPE <= cat_id == dog_id != uppercase_id < FIRST_WORD
    assert remaining_ids == [
        FIRST_WORD,
        1,
        2,
        0,
        FIRST_WORD,
        0,
    ] and lengths.tolist() == [7, 2]


def test_trusted_words_are_in_vocabulary_and_more_probable_than_oov_words(spark):
    repeated_text = " ".join(f"w{i}" for i in range(25_000))
    model = KneserNey.fit(
        make_numbered_documents(spark, [repeated_text, repeated_text, "seen once only"])
    )
    assert set(model.vocabulary.words.to_pylist()) == {
        *words(repeated_text),
        "seen",
        "once",
        "only",
    }
    word_probs = model.unigram * model.vocabulary.shares()
    assert word_probs[FIRST_SHAPE:FIRST_WORD].max() < word_probs[FIRST_WORD:].min()


def test_rejects_random_sequences_of_rare_words_or_letters(spark, corpus):
    rng = random.Random(0)
    clean_docs = [doc for doc in corpus if doc.quality == 1]
    word_counts = Counter(
        word for doc in clean_docs if doc.lang == "en" for word in words(doc.text)
    )
    rare_words = [
        word
        for word, count in word_counts.items()
        if count == 1 and word.isalpha() and word.islower()
    ]
    # Generate synthetic junk text.
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(2000)
    ]
    junk_texts = [
        " ".join(rng.sample(pool, length))
        for pool in (rare_words, random_words)
        for length in (30, 100, 500)
    ]
    docs_df = documents(
        spark,
        [doc[:4] for doc in corpus]
        + [(-i, text, "en", "a") for i, text in enumerate(junk_texts, 1)],
    )
    trusted_df = spark.createDataFrame([doc[:1] for doc in clean_docs], "doc_id bigint")
    classified_df = kneser_ney.classify(
        docs_df, kneser_ney.fit_on_trusted(docs_df, trusted_df)
    )
    assert [row.kept for row in classified_df.filter("doc_id < 0").collect()] == [
        False
    ] * len(junk_texts)


def test_threshold_is_computed_per_language(spark):
    rng = random.Random(0)
    easy_texts = [
        " ".join(rng.choices(["a b c d e f", "g h i j k l"], k=20))
        + f" {i} end" * (i > 39)
        for i in range(80)
    ]
    hard_texts = [prose(rng, 120, 2000) for _ in range(81)]
    rows = [(text, "easy") for text in [*easy_texts[40:], hard_texts[-1]]] + [
        (text, "hard") for text in hard_texts[40:]
    ]
    docs_df = documents(
        spark, ((i, text, lang, "a") for i, (text, lang) in enumerate(rows))
    )
    classified_df = kneser_ney.classify(
        docs_df,
        KneserNey.fit(
            make_numbered_documents(spark, easy_texts[:40] + hard_texts[:40])
        ),
    )
    assert [row.doc_id for row in classified_df.filter("not kept").collect()] == [40]


def test_rejects_junk_and_keeps_clean_documents(spark, data_dir, corpus):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.perplexity_verdicts(spark, data_dir).collect()
    }
    assert (
        fraction_true(kept_by_id[doc.doc_id] for doc in corpus if doc.quality == 0)
        < 0.05
    )
    assert (
        fraction_true(kept_by_id[doc.doc_id] for doc in corpus if doc.quality == 1)
        > 0.98
    )


def test_keeps_held_out_clean_documents(spark, corpus):
    docs_df = documents(spark, (doc[:4] for doc in corpus))
    trusted_df = spark.createDataFrame(
        [doc[:1] for doc in corpus[::2] if doc.quality == 1], "doc_id bigint"
    )
    kept_ids = {
        row.doc_id
        for row in kneser_ney.filter_by_perplexity(
            docs_df, kneser_ney.fit_on_trusted(docs_df, trusted_df)
        ).collect()
    }
    assert (
        fraction_true(
            doc.doc_id in kept_ids for doc in corpus[1::2] if doc.quality == 1
        )
        > 0.97
    )


@pytest.mark.parametrize("quality", [0, 1])
def test_duplicates_do_not_skew_threshold(spark, corpus, quality):
    labelled_docs = [
        doc for doc in corpus if doc.quality is not None and doc.lang == "en"
    ]
    original = next(
        doc for doc in labelled_docs if doc.quality == quality and len(doc.text) > 1000
    )
    duplicates = [
        (-i, original.text + quality * f" {i}", "en", "a", 0, quality)
        for i in range(1, 2 * len(labelled_docs))
    ]
    docs_df = documents(spark, (doc[:4] for doc in labelled_docs + duplicates))
    trusted_df = spark.createDataFrame(
        [doc[:1] for doc in labelled_docs + duplicates if doc[5]], "doc_id bigint"
    )
    kept_ids = {
        row.doc_id
        for row in kneser_ney.filter_by_perplexity(
            docs_df, kneser_ney.fit_on_trusted(docs_df, trusted_df)
        ).collect()
    }
    assert (
        fraction_true((doc.doc_id in kept_ids) == doc.quality for doc in labelled_docs)
        > 0.96
    )


def test_shared_passage_does_not_lower_threshold(spark, corpus):
    clean_texts = [doc.text for doc in corpus if doc.quality == 1 and doc.lang == "en"]
    passage = max(clean_texts, key=len)
    docs_df = make_numbered_documents(
        spark,
        (
            text + i % 2 * f" {passage[: len(text)]}"
            for i, text in enumerate(clean_texts)
        ),
    )
    assert (
        fraction_true(
            row.kept
            for row in kneser_ney.classify(
                docs_df, kneser_ney.fit_on_trusted(docs_df, docs_df)
            ).collect()
        )
        > 0.97
    )


def test_handles_edge_case_rows(odd_docs):
    classified_df = kneser_ney.classify(
        odd_docs, kneser_ney.fit_on_trusted(odd_docs, odd_docs.filter("doc_id < 9"))
    )
    valid_df = classified_df.filter("perplexity >= 1 and kept is not null")
    assert to_multiset(valid_df.select("doc_id")) == to_multiset(
        odd_docs.select("doc_id")
    )


def test_keeps_all_documents_when_trusted_set_is_empty(odd_docs, no_docs):
    model = kneser_ney.fit_on_trusted(no_docs, no_docs)
    assert to_multiset(kneser_ney.filter_by_perplexity(odd_docs, model)) == to_multiset(
        odd_docs
    )
    assert kneser_ney.classify(no_docs, model).isEmpty()
