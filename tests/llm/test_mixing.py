import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pytest

from docketry.llm import mixing, queries
from docketry.llm.queries import TRAINING_MIX
from tests.llm.support import to_multiset, documents, words


def reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        remaining_budget = 1.5 * source_sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 2 * source_sizes[source]
            for source in weights
            if allocations[source] > 2 * source_sizes[source]
        }
        targets |= capped_targets or allocations
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(rows: list, docs: list) -> None:
    expected_sizes = to_multiset(
        (doc.doc_id, doc.source, len(words(doc.text))) for doc in docs
    )
    assert (
        to_multiset((row.doc_id, row.source, row.size) for row in rows)
        == expected_sizes
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def test_corpus_mix_meets_source_targets(spark, data_dir, corpus):
    mix_df = queries.source_mix(spark, data_dir)
    assert_meets_targets(mix_df.collect(), corpus)
    for _, target, sampled_size in (
        mix_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.005)


def test_mix_is_balanced_and_deterministic_with_skewed_sources(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["Z", "a", "hot", "é", "😀", "￮", None], [1, 3, 20, 1, 4, 2, 3], k=3000
    )
    docs_df = documents(
        spark,
        (
            (i, "w " * rng.randrange(40), "en", source)
            for i, source in enumerate(sources)
        ),
    )
    mixture = replace(TRAINING_MIX, block_words=64, min_shards=10)
    rows = mixture.account(docs_df).collect()
    assert_meets_targets(rows, docs_df.collect())
    assert sorted(mixture.account(docs_df.repartition(3)).collect()) == sorted(rows)

    shard_sizes = Counter()
    for row in rows:
        shard_sizes.update(
            {shard: row.size * row.shards.count(shard) for shard in row.shards}
        )
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 1.1 * min(
        shard_sizes.values()
    )

    mixed_rows = mixture.mix(docs_df).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {row.doc_id: len(row.shards) for row in rows}
    )
    assert 0.4 < np.mean([a.doc_id < b.doc_id for a, b in pairwise(mixed_rows)]) < 0.6


def test_split_quotas_is_exact_and_matches_random_shuffle_variance(spark):
    quotas = {0: 60_000, 1: 30_000, 2: 7}
    sources_df = spark.createDataFrame(
        list(quotas.items()), "source_id int, quota bigint"
    )
    allocations = mixing.split_quotas(sources_df, 300).collect()
    shard_sizes = Counter()
    draw_ranges = defaultdict(list)
    for row in allocations:
        shard_sizes[row.shard] += row.draws
        draw_ranges[row.source_id].append((row.first_draw, row.draws))
    assert len(shard_sizes) == 300 and set(shard_sizes.values()) == {300, 301}
    for source, quota in quotas.items():
        offsets, lengths = zip(*sorted(draw_ranges[source]))
        assert [*offsets, quota] == [0, *accumulate(lengths)]
    assert np.var([draws for _, draws in draw_ranges[1]]) == pytest.approx(
        300 * 1 / 3 * 2 / 3, rel=0.25
    )


def test_named_weights(spark):
    docs_df = documents(
        spark, ((i, "one word more", "en", "abc"[i % 3]) for i in range(300))
    )
    mixed_df = mixing.Mixture(mixing.named_weights({"a": 4, "b": 1}), volume=0.25).mix(
        docs_df
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 60, "b": 15}


def test_handles_edge_case_rows(odd_docs):
    rows = TRAINING_MIX.account(odd_docs).collect()
    assert_meets_targets(rows, odd_docs.collect())
    mixed_df = TRAINING_MIX.mix(odd_docs)
    assert to_multiset(mixed_df).keys() <= to_multiset(odd_docs).keys()
    assert mixed_df.count() == sum(len(row.shards) for row in rows)


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert (
        TRAINING_MIX.account(no_docs).isEmpty() and TRAINING_MIX.mix(no_docs).isEmpty()
    )
    null_text_df = TRAINING_MIX.account(documents(spark, [(1, None, None, None)]))
    assert to_multiset(
        null_text_df.select("doc_id", "size", "source_size", "target", "taken")
    ) == to_multiset([(1, 0, 0, 0.0, 0)])
