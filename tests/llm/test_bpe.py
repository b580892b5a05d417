import hashlib
import os
from itertools import product
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import bpe, queries
from docketry.llm.token_automaton import TokenAutomaton
from tests.llm.support import to_multiset


def load(name: str) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    return load(request.param)


def round_trip_with_library(
    reference: tokenizers.Tokenizer, text: str | None
) -> tuple[tuple[int, ...], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return tuple(ids), reference.decode(ids, skip_special_tokens=False)


def reference_bpe_merge(
    tokens: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        index = 0
        while index < len(tokens):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
            index += 1
    return tokens


@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12))
@settings(deadline=None)
def test_automaton_matches_reference_bpe(raw_pairs):
    merges = [
        (left % token, right % token, token)
        for token, (left, right) in enumerate(raw_pairs, 2)
    ]
    vocab = [[0], [1]]
    for left, right, _ in merges:
        vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile({0: 0, 1: 1}, merges)
    for word in product([0, 1], repeat=7):
        assert automaton.encode(word) == reference_bpe_merge(list(word), merges)
    for pair in product(range(len(vocab)), repeat=2):
        assert automaton.accepts(pair) == (
            reference_bpe_merge(vocab[pair[0]] + vocab[pair[1]], merges) == list(pair)
        )


def test_corpus_token_digests_match_reference(spark, data_dir, corpus):
    _, reference = load(queries.TOKENIZER_FILE)

    def compute_digests(doc) -> tuple:
        ids, decoded = round_trip_with_library(reference, doc.text)
        texts = " ".join(map(str, ids)), decoded
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert to_multiset(queries.token_digests(spark, data_dir)) == to_multiset(
        map(compute_digests, corpus)
    )


def test_unicode_encoding_matches_reference(both):
    tokenizer, reference = both
    texts = [
        f"a{chr(code)}b {chr(code)}̣́!"
        for code in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text
        for text, a, b in zip(texts, tokenizer.encoder()(texts).to_pylist(), expected)
        if a != b
    ] == []


def test_edge_case_rows_match_reference(both, odd_docs):
    tokenizer, reference = both
    expected = [
        (doc.doc_id, *round_trip_with_library(reference, doc.text))
        for doc in odd_docs.collect()
    ]
    actual = bpe.round_trip(odd_docs, tokenizer).collect()
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in actual
    ) == to_multiset(expected)
    assert to_multiset(
        bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer)
    ) == to_multiset((i, text) for i, _, text in expected)


def test_decode_skips_invalid_token_ids(spark, both):
    tokenizer, reference = both
    df = spark.createDataFrame(
        [(1, None), (2, [500, None, -1, 10**6, 127])],
        "doc_id int, token_ids array<bigint>",
    )
    assert to_multiset(bpe.decode(df, tokenizer)) == to_multiset(
        [(1, ""), (2, reference.decode([500, 127]))]
    )


def test_empty_table(both, no_docs):
    assert bpe.round_trip(no_docs, both[0]).isEmpty()
