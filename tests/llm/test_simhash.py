import random

import numpy as np
import pytest
import xxhash

from docketry.llm import queries, simhash
from tests.llm.support import to_multiset, split_lowercase_words


def reference_fingerprint(text: str | None) -> int:
    tokens = split_lowercase_words(text)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    groups = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in groups else [root_id]
        groups.setdefault(root_id, root_id)
        for doc_id in queue:
            neighbours = [
                i
                for i in fingerprints
                if i not in groups
                and (fingerprints[i] ^ fingerprints[doc_id]).bit_count() <= max_distance
            ]
            groups |= dict.fromkeys(neighbours, root_id)
            queue += neighbours
    return groups


def test_corpus_groups_match_reference(spark, data_dir, corpus):
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in corpus}
    expected = (
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in reference_groups(fingerprints).items()
    )
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "crowd"),
    [(2, 10**6), (2, 1), (2, 4), (0, 4), (1, 4), (3, 4), (5, 10**6)],
)
def test_groups_match_brute_force_connected_components(spark, distance, crowd):
    rng = random.Random(distance)
    fingerprints = {i: rng.getrandbits(64) for i in range(30)}
    for i in range(30, 700):
        parent = fingerprints[rng.choice([0, i - 1, rng.randrange(i)])]
        fingerprints[i] = parent ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randrange(distance + 3))
        )
    signed_rows = [
        (i, value - (value >> 63 << 64)) for i, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id bigint, fingerprint bigint"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, distance, crowd)
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        reference_groups(fingerprints, distance).items()
    )


def test_handles_edge_case_rows(odd_docs):
    docs = odd_docs.collect()
    groups = reference_groups(
        {
            doc.doc_id: reference_fingerprint(doc.text)
            for doc in docs
            if doc.doc_id is not None
        }
    )
    actual = simhash.near_duplicate_groups(odd_docs).collect()
    expected = (
        (doc.doc_id, reference_fingerprint(doc.text), groups.get(doc.doc_id))
        for doc in docs
    )
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(expected)
    assert to_multiset(simhash.drop_near_duplicates(odd_docs)) == to_multiset(
        {doc for doc in docs if doc.doc_id not in (1, 2)}
    )


def test_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
