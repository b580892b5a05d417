"""Quality classifier based on perplexity under an interpolated modified Kneser-Ney model trained on trusted text.

Smoothing follows Chen and Goodman (1998), with three discounts per order. N-gram counts are sharded by the last
word of their context, so all counts above the unigram level that a token needs are colocated in one shard, where
every token of every text is joined with them. A document is rejected if its perplexity is far above a perplexity
quantile for its language.

The vocabulary contains every word of the trusted text, and each task holds a full copy. An out-of-vocabulary word
is encoded as its word shape: case, digits, length and surrounding punctuation. A word that repeats the previous
word is encoded as the run length, because a word model would give "the the the" a lower perplexity than prose.
Both get only one word's share of the probability of their shape or run length, so an unseen word is less likely
than any known word.

Null or blank text is a single end token. A null language is treated as its own language. Every row is scored,
including duplicates, and a perplexity equal to the limit passes. Without trusted text, all documents get the same
score and are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm import ngram_join, sketches
from docketry.llm.batches import (
    map_batches,
    positions_within,
    run_starts,
    runs,
    split_words,
    text_blocks,
)
from docketry.llm.corpus import (
    select_ids_and_texts,
    count_text_bytes,
    exclude_doc_ids,
    words,
)
from docketry.llm.ngram_join import MESSAGE_SCHEMA, NgramBlock, Packed, pack, unpack
from docketry.operators.joins import lookup_join
from docketry.sources.scratch import checkpoint_to_parquet

# Regex features that define a word shape.
TRAITS = (
    r"^\p{Lu}",
    r"\p{Ll}",
    r"\p{N}",
    r"^[^\p{L}\p{N}]",
    r"[.?!]$",
    r"[,;:]$",
    r"[^\p{L}\p{M}\p{N}]{2}",
    r"^.{25}",
)
LONGEST_RUN = 8
# Token id layout: the text boundary, then run lengths, then word shapes, then the vocabulary.
BOUNDARY = 0
FIRST_SHAPE = 1 + LONGEST_RUN
FIRST_WORD = FIRST_SHAPE + 2 ** len(TRAITS)

# Quantile weight of a document whose n-grams are all unseen, relative to a memorized document.
WEIGHT_OF_NOVEL = 1000
DOCS_PER_SHARD = 500
# Bytes of text per salt value (`lane`). Each shard is replicated per salt, which bounds task size even for hot shards.
LANE_BYTES = 256 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Encodes texts as n-grams, stored as columns of token ids: the context (nearest first), then the token."""

    words: pa.Array
    order: int

    @property
    def size(self) -> int:
        return FIRST_WORD + len(self.words)

    def ngrams(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-gram ending at each token and the token count of each text."""
        flat_words, lengths = split_words(texts)
        encoded = flat_words.dictionary_encode()
        distinct_words = encoded.dictionary
        word_indices = encoded.indices.to_numpy()
        ids = (
            FIRST_WORD
            + pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy()
        )
        ids[ids < FIRST_WORD] = _word_shape_ids(distinct_words.filter(ids < FIRST_WORD))

        run_offsets = np.flatnonzero(
            run_starts(word_indices) | (positions_within(lengths) == 0)
        )
        run_pos = positions_within(np.diff(run_offsets, append=len(word_indices)))
        tokens = np.where(
            run_pos > 0,
            np.minimum(run_pos, LONGEST_RUN).astype(ids.dtype),
            ids[word_indices],
        )
        tokens, *context = ngram_join.build_ngram_columns(
            tokens, lengths, self.order, BOUNDARY
        )
        return [*context, tokens], lengths + 1

    def prior(self) -> np.ndarray:
        """Return the prior that unigrams back off to. Each id counts once; a shape counts again per matching word."""
        weights = 1 + np.bincount(_word_shape_ids(self.words), minlength=self.size)
        return weights / weights.sum()

    def shares(self) -> np.ndarray:
        """Return one word's share of each id's probability.

        A shape or run length represents as many words as the vocabulary contains.
        """
        shares = np.ones(self.size)
        shares[BOUNDARY + 1 : FIRST_WORD] = 1 / (1 + len(self.words))
        return shares


@dataclass(frozen=True)
class KneserNey:
    """Language model with sharded higher-order `counts`, `unigram` probabilities and per-order `discounts`."""

    vocabulary: Vocabulary
    unigram: np.ndarray
    discounts: dict[int, np.ndarray]
    counts: DataFrame
    shards: int

    @classmethod
    def fit(
        cls, trusted_docs: DataFrame, order: int = 3, shards: int = 16
    ) -> KneserNey:
        """Fit a model by counting every word and n-gram in the `text` column of `trusted_docs`."""
        if order < 2:
            raise ValueError("The order must be at least 2")
        texts = select_ids_and_texts(trusted_docs)
        word_counts = (
            texts.select(F.explode(words(F.col("text"))).alias("word"))
            .groupBy("word")
            .count()
        )
        # Give frequent words the smallest ids, which compress best.
        ranked = word_counts.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        vocabulary = Vocabulary(ranked["word"].combine_chunks(), order)
        base = vocabulary.size

        by_shard = map_batches(
            texts, partial(_count_ngrams, vocabulary, shards), MESSAGE_SCHEMA
        ).groupBy("address")
        counts = checkpoint_to_parquet(
            by_shard.applyInArrow(
                lambda messages: _merge_counts(messages, base), MESSAGE_SCHEMA
            )
        )
        higher_order_counts = counts.filter("sender > 1")
        unigram_counts = (
            _unpack_counts(counts.filter("sender = 1"))
            .groupBy("order", "token")
            .agg(F.sum("count").alias("count"))
        )
        unigram_counts = checkpoint_to_parquet(unigram_counts)

        count_stats = (
            _unpack_counts(higher_order_counts).union(unigram_counts).groupBy("order")
        )
        count_stats = count_stats.agg(
            *(F.count_if(F.col("count") == frequency) for frequency in range(1, 5))
        )
        counts_of_counts = {row[0]: row[1:] for row in count_stats.collect()}
        discounts = {
            n: modified_discounts(counts_of_counts.get(n, (0, 0, 0, 0)))
            for n in range(1, order + 1)
        }
        tokens, token_counts = (
            column.to_numpy()
            for column in unigram_counts.drop("order")
            .toArrow()
            .sort_by("token")
            .columns
        )
        unigram_table = _OrderCounts(
            np.zeros_like(tokens), tokens, token_counts, discounts[1], base
        )
        context_indices = unigram_table.find(np.zeros(base, np.int64))
        unigram, _ = unigram_table.interpolate(
            context_indices, np.arange(base), vocabulary.prior()
        )
        return cls(vocabulary, unigram, discounts, higher_order_counts, shards)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens`, `perplexity` and `novelty` (fraction of unseen n-grams)."""
        vocabulary = self.vocabulary
        unigram = self.unigram
        discounts = self.discounts
        shards = self.shards
        base = vocabulary.size
        shares = vocabulary.shares()

        def extract_ngrams(batch: pa.RecordBatch) -> NgramBlock:
            ngrams, lengths = vocabulary.ngrams(batch["text"])
            keys = _ngram_sort_keys(ngrams, base)
            count_mask = np.zeros(lengths.sum(), bool)
            return NgramBlock(
                lengths,
                keys,
                ngrams[0] % shards,
                count_mask,
                lambda at, _: _pack_grams(ngrams, at),
            )

        def score_shard(requests: pa.Table, counts: pa.Table) -> pa.Table:
            order_tables: list[_OrderCounts] = []
            for n, (packed_counts, *payload) in ngram_join.opened(counts):
                *context, tokens = _unpack_grams(payload)
                context_keys = context[0]
                for lower_table, context_tokens in zip(order_tables, context[1:]):
                    context_keys = (
                        lower_table.find(context_keys) * base + context_tokens
                    )
                order_tables.append(
                    _OrderCounts(
                        context_keys, tokens, unpack(packed_counts), discounts[n], base
                    )
                )

            def score_ngrams(payload: list[Packed]) -> list[np.ndarray]:
                *context, tokens = _unpack_grams(payload)
                probability = unigram[tokens]
                is_unseen = np.ones(len(tokens), bool)
                context_indices = 0
                for table, context_tokens in zip(order_tables, context):
                    context_indices = table.find(
                        context_indices * base + context_tokens
                    )
                    probability, is_unseen = table.interpolate(
                        context_indices, tokens, probability
                    )
                return [-np.log(probability * shares[tokens]), is_unseen]

            return ngram_join.answer(
                requests, map(score_ngrams, ngram_join.iter_request_payloads(requests))
            )

        num_salts = 1 + count_text_bytes(docs) // LANE_BYTES
        requests = ngram_join.build_shard_requests(
            select_ids_and_texts(docs), extract_ngrams
        ).withColumn("lane", F.col("sender") % num_salts)
        replicated_counts = self.counts.withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_salts - 1)))
        )
        cogrouped = requests.groupBy("address", "lane").cogroup(
            replicated_counts.groupBy("address", "lane")
        )
        sums = ngram_join.sum_responses(
            cogrouped.applyInArrow(score_shard, MESSAGE_SCHEMA), ["surprise", "unseen"]
        )
        mean_surprisal, novelty = (
            F.col(name) / F.col("n_tokens") for name in ("surprise", "unseen")
        )
        return sums.select(
            "doc_id",
            "n_tokens",
            F.exp(mean_surprisal).alias("perplexity"),
            novelty.alias("novelty"),
        )


def fit_on_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted_docs: int = 8000
) -> KneserNey:
    """Fit a model on a sample of the documents whose `doc_id` is in `trusted_ids`.

    `max_trusted_docs` caps the hash-based training sample; it does not limit which documents are scored.
    At least half of the trusted documents (rounded down) are held out, so the corpus contains good text that the
    model has not seen.
    """
    matched_ids = checkpoint_to_parquet(
        trusted_ids.select("doc_id").intersect(docs.select("doc_id"))
    )
    sample_size = min(max_trusted_docs, -(-matched_ids.count() // 2))
    sample_ids = F.broadcast(
        matched_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    trusted_docs = checkpoint_to_parquet(
        select_ids_and_texts(docs).join(sample_ids, "doc_id", "left_semi")
    )
    return KneserNey.fit(trusted_docs, shards=-(-max_trusted_docs // DOCS_PER_SHARD))


def classify(
    docs: DataFrame, model: KneserNey, quantile: float = 0.25, margin: float = 4.0
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `n_tokens`, `perplexity`, perplexity `limit` and `kept` flag.

    The limit is `margin` times the perplexity `quantile` over all documents in the language, so nothing is dropped
    from a clean corpus. It is higher for short texts, scaling with the standard error of their mean surprisal.

    The quantile is weighted by novelty, because the model has nearly memorized the trusted documents and their
    near-duplicates. Exact duplicates count once. Memorized passages lower a document's mean surprisal, so if its
    novelty is below the upper quartile for its language, it contributes with its surprisal scaled up to that
    novelty. Rows that share an id use their minimum `lang`.
    """
    languages = docs.groupBy(F.col("doc_id").cast("bigint")).agg(
        F.min(F.col("lang").cast("string")).alias("lang")
    )
    scored = checkpoint_to_parquet(
        lookup_join(
            checkpoint_to_parquet(model.score(docs)), languages, ["doc_id"], "left"
        )
    )
    scored = scored.withColumn("group", F.struct("lang"))
    weight = (
        (1 + F.round(WEIGHT_OF_NOVEL * F.col("novelty"))).cast("bigint").alias("weight")
    )
    samples = scored.select(
        "group", "n_tokens", F.round("perplexity", 5).alias("value"), weight
    ).distinct()
    weight_sketches = sketches.build_sketches(
        samples.filter("weight > 1"), ["group"], "weight"
    )
    upper_quartiles = sketches.estimate_quantiles(
        weight_sketches, ["group"], {"novel": 0.75}
    )
    adjusted_perplexity = F.pow(
        "value", F.greatest(F.col("novel") / F.col("weight"), F.lit(1.0))
    )
    samples = lookup_join(
        samples, checkpoint_to_parquet(upper_quartiles), ["group"], "left"
    )
    samples = samples.withColumn(
        "value", F.least(adjusted_perplexity, F.lit(sys.float_info.max))
    )
    baselines = sketches.estimate_quantiles(
        sketches.build_sketches(samples, ["group"], "value", "weight"),
        ["group"],
        {"usual": quantile},
    )
    surprisals = -np.log(model.unigram * model.vocabulary.shares())
    surprisal_std = float(np.sqrt(np.cov(surprisals, aweights=model.unigram)))
    limit = margin * F.col("usual") * F.exp(surprisal_std / F.sqrt("n_tokens"))
    return lookup_join(scored, checkpoint_to_parquet(baselines), ["group"]).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        limit.alias("limit"),
        (F.col("perplexity") <= limit).alias("kept"),
    )


def filter_by_perplexity(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Drop the rows of `docs` whose id is rejected by `classify`, preserving all columns."""
    return exclude_doc_ids(
        docs,
        checkpoint_to_parquet(
            classify(docs, model).filter(~F.col("kept")).select("doc_id")
        ),
    )


def modified_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen one to four times.

    Falls back to half the count when there are too few n-grams for a valid estimate.
    """
    n1, n2 = counts_of_counts[:2]
    discounts = [0.0]
    for count in (1, 2, 3):
        has_data = n1 and counts_of_counts[count - 1]
        estimate = (
            has_data
            and count
            - (count + 1)
            * n1
            / (n1 + 2 * n2)
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
        )
        discounts.append(estimate if 0 < estimate < count else count / 2)
    return np.array(discounts)


class _OrderCounts:
    """Lookup table for one n-gram order. Counts must be complete per context and sorted by context and token.

    A context key is `index * base + token`, from the context's index in the next lower order and its furthest token.
    """

    def __init__(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        base: int,
    ) -> None:
        self.contexts, context_indices = np.unique(contexts, return_inverse=True)
        self.keys = context_indices * base + tokens
        self.base = base
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.bincount(context_indices, counts)
        # The trailing entries (index -1) are the defaults for unseen n-grams and contexts.
        self.kept = np.append((counts - ngram_discounts) / totals[context_indices], 0.0)
        self.passed_down = np.append(
            np.bincount(context_indices, ngram_discounts) / totals, 1.0
        )

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """Return the index of each context, or -1 if it is unseen."""
        return _find_indices(self.contexts, contexts)

    def interpolate(
        self, context_indices: np.ndarray, tokens: np.ndarray, lower: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram probabilities interpolated with the `lower`-order ones, and a mask of unseen n-grams."""
        ngram_indices = _find_indices(self.keys, context_indices * self.base + tokens)
        return (
            self.kept[ngram_indices] + self.passed_down[context_indices] * lower,
            ngram_indices < 0,
        )


def _find_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def _word_shape_ids(word_array: pa.Array) -> np.ndarray:
    features = (
        pc.match_substring_regex(word_array, pattern).to_numpy(zero_copy_only=False)
        for pattern in TRAITS
    )
    return FIRST_SHAPE + sum(
        has_feature * (1 << bit) for bit, has_feature in enumerate(features)
    )


def _ngram_sort_keys(ngrams: Sequence[np.ndarray], base: int) -> np.ndarray:
    """Encode n-grams as order-preserving integers. Leading columns are replaced by their rank on int64 overflow."""
    keys = ngrams[0].astype(np.int64)
    for column in ngrams[1:]:
        if (int(keys.max(initial=0)) + 1) * base > 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def _sum_ngram_counts(
    ngrams: Sequence[np.ndarray], base: int, counts: np.ndarray | int = 1
) -> tuple[list, np.ndarray]:
    """Return the distinct n-grams in sorted order and the total count of each."""
    keys = _ngram_sort_keys(ngrams, base)
    sort_indices = np.argsort(keys)
    group_starts = np.flatnonzero(run_starts(keys[sort_indices]))
    totals = np.add.reduceat(
        np.broadcast_to(counts, len(keys))[sort_indices], group_starts
    )
    return [column[sort_indices[group_starts]] for column in ngrams], totals


def _count_ngrams(
    vocabulary: Vocabulary, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams in each block and emit one message per shard."""
    for batch in text_blocks(batches, ngram_join.BLOCK_BYTES):
        ngrams, counts = _sum_ngram_counts(
            vocabulary.ngrams(batch["text"])[0], vocabulary.size
        )
        shard_ids = ngrams[0] % shards
        sort_indices = np.argsort(shard_ids, kind="stable")
        by_shard = (sort_indices[span] for span in runs(shard_ids[sort_indices]))
        rows = (
            (
                int(shard_ids[idx[0]]),
                len(ngrams),
                [pack(counts[idx]), *_pack_grams(ngrams, idx)],
            )
            for idx in by_shard
        )
        yield from ngram_join.to_message_table(rows).to_batches()


def _merge_counts(messages: pa.Table, base: int) -> pa.Table:
    """Merge a shard's partial counts into one message per order. Unigram counts must still be summed across shards."""
    parts = (
        [unpack(packed_counts), *_unpack_grams(payload)]
        for _, (packed_counts, *payload) in ngram_join.opened(messages)
    )
    counts, *ngrams = map(np.concatenate, zip(*parts))
    rows = []
    for n in range(len(ngrams), 0, -1):
        ngrams, counts = _sum_ngram_counts(ngrams, base, counts)
        rows.append(
            (
                messages["address"][0].as_py(),
                n,
                [pack(counts), *_pack_grams(ngrams, slice(None))],
            )
        )
        # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
        ngrams, counts = [*ngrams[:-2], ngrams[-1]], 1
    return ngram_join.to_message_table(rows)


def _unpack_counts(counts: DataFrame) -> DataFrame:
    """Decode count messages into one row per n-gram, with its `order`, last `token` and `count`."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, (packed_counts, *payload) in ngram_join.opened(pa.table(batch)):
                tokens = _unpack_grams(payload)[-1]
                yield pa.record_batch(
                    {
                        "order": np.full(len(tokens), n),
                        "token": tokens,
                        "count": unpack(packed_counts),
                    }
                )

    return map_batches(
        counts, unpack_batches, "order bigint, token bigint, count bigint"
    )


def _pack_grams(ngrams: Sequence[np.ndarray], at: np.ndarray | slice) -> list[Packed]:
    """Pack the n-grams selected by `at`. Each column is delta-encoded while the preceding columns are unchanged."""
    parts, prefix_changed = [], False
    for column in (column[at] for column in ngrams):
        parts.append(pack(np.where(prefix_changed, column, np.diff(column, prepend=0))))
        prefix_changed = prefix_changed | run_starts(column)
    return parts


def _unpack_grams(parts: Sequence[Packed]) -> list[np.ndarray]:
    ngrams, prefix_changed = [], False
    for deltas in map(unpack, parts):
        sums = np.cumsum(deltas)
        starts = np.maximum.accumulate(
            np.where(prefix_changed, np.arange(len(deltas)), 0)
        )
        ngrams.append(sums - (sums - deltas)[starts])
        prefix_changed = prefix_changed | run_starts(ngrams[-1])
    return ngrams
