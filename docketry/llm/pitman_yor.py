"""Score texts under a hierarchical Pitman-Yor language model (Teh, ACL 2006) trained on the whole corpus.

The model uses the Chinese restaurant franchise representation: each context is a restaurant, and each word that
follows it is a dish with customer and table counts. Each table adds a customer to the parent context, which is
the context without its oldest word. The root has an open vocabulary, so it has one table per word and spreads
the remaining probability mass uniformly over the known words and one unknown token.

N-grams are hash-partitioned into tiles by their last two words. This spreads even the most frequent context over
all tiles, and co-locates an n-gram with its ancestors below the root. Each tile resamples its table counts with
blocked Gibbs sweeps. Counts for shared contexts are aggregated between passes, so within a pass each tile uses
stale counts from the others (as in Newman et al., JMLR 2009). Predictive probabilities are averaged over the last
samples. All steps form one query plan, in which the n-grams are shuffled once and reread by every step. Sampling
is seeded by tile and pass, so lost partitions are recomputed deterministically.

Tokens are the ASCII-lowercased words followed by one end token. Null text is treated as empty. Duplicate rows are
counted and scored separately. Without training text, every token is unknown and has probability 1. Words and
contexts are matched across tiles by 64-bit hashes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm import ngram_join
from docketry.llm.batches import hash_strings, runs, split_words
from docketry.llm.corpus import select_ids_and_texts, count_text_bytes
from docketry.llm.ngram_join import (
    MESSAGE_SCHEMA,
    NgramBlock,
    Packed,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from docketry.llm.seating import TableCountSampler

# Sentinels that cannot collide with a word: the padding and end-of-text token, and the key for corpus totals.
BOUNDARY_TOKEN = "\n"
CORPUS_TOKEN = "\t"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fixed-point scale for a tile's share of a word's occurrences. Summing all shares gives the vocabulary size.
WHOLE_WORD = 1 << 24
BASE_SMOOTHING = 0.1
SMALLEST_TILE_BYTES = 1 << 19


@dataclass(frozen=True)
class PitmanYor:
    """An n-gram model of `order`, sampled in `passes` of `sweeps` each and averaged over the last `samples`.

    A tile holds the n-grams of about `tile_bytes` of text, or less if that would give fewer than `min_tiles`. Each
    input block of half that size sends a request to every tile, and small requests compress poorly. For a large
    corpus, raise `tile_bytes` to about 100 times the square root of the corpus size in bytes. A Python worker
    needs about 25 times `tile_bytes` of memory.
    """

    order: int = 2
    discount: float = 0.85
    strength: float = 1.0
    passes: int = 2
    sweeps: int = 4
    samples: int = 3
    seed: int = 0
    tile_bytes: int = 16 << 20
    min_tiles: int = 64

    def __post_init__(self) -> None:
        if self.order < 2 or self.passes < 1 or not 1 <= self.samples <= self.sweeps:
            raise ValueError(
                "The order must be at least 2, with at least one pass and a sweep for each sample"
            )
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def score(self, docs: DataFrame, learn_from: Column) -> DataFrame:
        """Train on the rows where `learn_from` is true, and score all rows.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
        probability under an additively smoothed unigram model), `score` (log10 probability under this model), and
        `perplexity`.
        """
        total_bytes = count_text_bytes(docs)
        n_tiles = 1 + max(
            total_bytes // self.tile_bytes,
            min(total_bytes // SMALLEST_TILE_BYTES, self.min_tiles - 1),
        )
        texts = select_ids_and_texts(
            docs, F.coalesce(learn_from, F.lit(False)).alias("learn")
        )
        requests = ngram_join.build_shard_requests(
            texts, partial(self._cut, n_tiles), self.tile_bytes // 2
        )

        def run_step(messages: DataFrame, step: int) -> DataFrame:
            def process_tile(
                key: tuple[pa.Scalar], tile_requests: pa.Table, tile_messages: pa.Table
            ) -> pa.Table:
                return self._step(
                    step, key[0].as_py(), n_tiles, tile_requests, tile_messages
                )

            return (
                requests.groupBy("address")
                .cogroup(messages.groupBy("address"))
                .applyInArrow(process_tile, MESSAGE_SCHEMA)
            )

        messages = docs.sparkSession.createDataFrame(
            ngram_join.to_message_table([]), MESSAGE_SCHEMA
        )
        for step in range(self.passes + 1):
            messages = (
                run_step(messages, step)
                .groupBy("address")
                .applyInArrow(_aggregate_reports, MESSAGE_SCHEMA)
            )
        sums = ngram_join.sum_responses(
            run_step(messages, self.passes + 1),
            ["known", "base", "model", "low", "high"],
        )
        return sums.select(
            "doc_id",
            "n_tokens",
            F.col("known").cast("bigint").alias("n_known"),
            (
                F.col("high").cast("bigint") * WHOLE_WORD + F.col("low").cast("bigint")
            ).alias("train_tokens"),
            (0 - F.col("base")).alias("base_score"),
            (0 - F.col("model")).alias("score"),
            F.pow(F.lit(10.0), F.col("model") / F.col("n_tokens")).alias("perplexity"),
        )

    def _cut(self, n_tiles: int, batch: pa.RecordBatch) -> NgramBlock:
        flat_words, lengths = split_words(pc.ascii_lower(batch["text"]))
        encoded = pa.concat_arrays(
            [pa.array([BOUNDARY_TOKEN], flat_words.type), flat_words]
        ).dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        vocab = encoded.dictionary.take(sort_order)
        ids = np.argsort(sort_order).astype(np.int32)[encoded.indices.to_numpy()]
        columns = ngram_join.build_ngram_columns(ids[1:], lengths, self.order, ids[0])
        hashes = hash_strings(vocab)
        tile_ids = (
            _extend_context_hash(hashes[columns[1]], hashes[columns[0]]) >> 16
        ) % n_tiles

        keys = columns[-1].astype(np.int64) * len(vocab) + columns[-2]
        for column in columns[-3::-1]:
            keys = np.unique(keys, return_inverse=True)[1] * len(vocab) + column

        def serialize_ngrams(positions: np.ndarray, counts: np.ndarray) -> list[Packed]:
            used_ids, local_ids = np.unique(
                [column[positions] for column in columns], return_inverse=True
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(
                    [0, len(used_ids)], vocab.take(used_ids).cast(pa.string())
                ),
                " ",
            )
            compressed = zstandard.compress(joined[0].as_buffer().to_pybytes(), 1)
            return [
                [compressed],
                pack(counts),
                *map(pack, local_ids[:-1]),
                pack_sorted(local_ids[-1]),
            ]

        train_mask = np.repeat(
            batch["learn"].to_numpy(zero_copy_only=False), lengths + 1
        )
        return NgramBlock(lengths + 1, keys, tile_ids, train_mask, serialize_ngrams)

    def _step(
        self,
        step: int,
        tile_id: int,
        n_tiles: int,
        requests: pa.Table,
        messages: pa.Table,
    ) -> pa.Table:
        """Run one step: step 0 reports initial counts, later steps sample a pass, and the last scores the requests."""
        tile = _Tile(self, requests, np.random.default_rng([self.seed, tile_id, step]))
        exchange = _CountExchange(tile_id, tile.keys, -(-n_tiles // 2))
        if step == 0:
            return exchange.report([tile.uses, *tile.tallies()], tile.seating())
        (word_counts, *counts), table_counts = exchange.hear(messages)
        if step > self.passes:
            return ngram_join.answer(
                requests, tile.predictions(word_counts, counts, table_counts)
            )

        tile.restore(table_counts)
        local_counts = tile.tallies()
        samples = deque(maxlen=self.samples)
        remote_counts = np.stack(counts) - local_counts
        for _ in range(self.sweeps):
            tile.sweep(remote_counts + local_counts)
            local_counts = tile.tallies()
            samples.append((local_counts, tile.seating()))
        if step < self.passes:
            return exchange.report([tile.uses, *local_counts], tile.seating())
        counts, table_counts = zip(*samples)
        deltas = np.diff(counts, axis=0, prepend=0)
        return exchange.report(
            [tile.uses, tile.claims(word_counts), *chain(*deltas)],
            list(chain(*table_counts)),
        )


@dataclass
class _ContextLevel:
    """A tile's n-grams for one context length, with their customer and table counts."""

    parent: np.ndarray
    restaurant: np.ndarray
    customers: np.ndarray | None = None
    tables: np.ndarray | None = None


class _Tile:
    """One partition of the model state.

    `keys` identify the counts shared with other tiles: the corpus total, then words, then longer contexts. For each
    key, `tallies` returns its customer count at the root, and its customer and table counts as a context.
    """

    def __init__(
        self, model: PitmanYor, requests: pa.Table, rng: np.random.Generator
    ) -> None:
        self.discount = model.discount
        self.strength = model.strength
        self.random = rng
        self.seater = TableCountSampler(model.discount, rng)
        hashes, self.end, columns, counts, self.letter_ends = _unpack_requests(
            requests, model.order
        )
        self.keys = hashes
        self.words = columns[0]
        self.floors = []
        ngram_ids, context_ids = columns[0], columns[1]
        for context_length, column in enumerate(columns[1:], 1):
            if context_length > 1:
                keys, context_ids = np.unique(
                    _extend_context_hash(self.keys[context_ids], hashes[column]),
                    return_inverse=True,
                )
                context_ids = context_ids + len(self.keys)
                self.keys = np.concatenate([self.keys, keys])
            pairs, ngram_ids = np.unique(
                ngram_ids.astype(np.int64) * len(hashes) + column, return_inverse=True
            )
            level = _ContextLevel(pairs // len(hashes), np.empty(len(pairs), np.int64))
            level.restaurant[ngram_ids] = context_ids
            self.floors.append(level)
        self.dishes = ngram_ids
        self.uses = self._by_key(self.words, counts)

        customers = _sum_by_group(ngram_ids, counts, len(level.parent))
        for level in reversed(self.floors):
            level.customers, level.tables = customers, np.rint(
                customers**self.discount
            ).astype(np.int64)
            customers = self._sent_below(level)

    def seating(self) -> list[np.ndarray]:
        return [level.tables for level in self.floors]

    def restore(self, table_counts: list[np.ndarray]) -> None:
        for level, tables in zip(self.floors, table_counts):
            level.tables = tables
        for level, child_level in zip(self.floors, self.floors[1:]):
            level.customers = self._sent_below(child_level)

    def tallies(self) -> np.ndarray:
        root_counts = self._by_key(self.floors[0].parent, self.floors[0].tables)
        customers = sum(
            self._by_key(level.restaurant, level.customers) for level in self.floors
        )
        tables = sum(
            self._by_key(level.restaurant, level.tables) for level in self.floors
        )
        return np.stack([root_counts, customers, tables])

    def claims(self, word_counts: np.ndarray) -> np.ndarray:
        vocab_share = np.zeros(len(self.keys), np.int64)
        vocab_share[0] = round(
            (self.uses[1:] / np.maximum(word_counts[1:], 1)).sum() * WHOLE_WORD
        )
        return vocab_share

    def sweep(self, totals: np.ndarray) -> None:
        """Resample every n-gram's table count, given the counts summed over all tiles.

        Starting at the root, sample each context's new-table weight and each n-gram's parent probability, given the
        current table counts. The n-grams of a level are then conditionally independent and are resampled together.
        """
        discount = self.discount
        strength = self.strength
        gamma = self.random.standard_gamma
        root_counts, customers, tables = totals
        context_weights = discount * gamma(strength / discount + tables)
        probability = gamma(np.maximum(root_counts - discount, 0)) / gamma(
            strength + root_counts[0]
        )
        table_weights = []
        for level in self.floors:
            table_weights.append(
                context_weights[level.restaurant] * probability[level.parent]
            )
            if level is not self.floors[-1]:
                # The empty tables' mass is tempered stable; approximate it with a gamma of equal mean and variance.
                empty_mass = (1 - discount) * gamma(table_weights[-1] / (1 - discount))
                mass = gamma(level.customers - discount * level.tables) + empty_mass
                probability = mass / gamma(strength + customers)[level.restaurant]

        level_customers = self.floors[-1].customers
        for level, table_weight in zip(reversed(self.floors), reversed(table_weights)):
            to_resample = np.flatnonzero(level_customers > 1)
            level.customers, level.tables = level_customers, level_customers.copy()
            level.tables[to_resample] = self.seater.tables(
                level_customers[to_resample], table_weight[to_resample]
            )
            level_customers = self._sent_below(level)

    def predictions(
        self, word_counts: np.ndarray, totals: list, table_counts: list
    ) -> Iterator[list[np.ndarray]]:
        """Yield the per-n-gram results for each request.

        These are an in-vocabulary flag, the unigram and model surprisals, and, on end tokens only, the training
        token count split into low and high digits in base `WHOLE_WORD`.
        """
        discount = self.discount
        strength = self.strength
        depth = len(self.floors)
        vocab_size = round(totals[0][0] / WHOLE_WORD)
        samples = np.cumsum(np.reshape(totals[1:], (-1, 3, len(self.keys))), axis=0)
        mean_probability = 0.0
        for sample, (root_counts, customers, tables) in enumerate(samples):
            self.restore(table_counts[sample * depth : (sample + 1) * depth])
            uniform_mass = (strength + discount * vocab_size) / (vocab_size + 1)
            probability = (np.maximum(root_counts - discount, 0) + uniform_mass) / (
                strength + root_counts[0]
            )
            for level in self.floors:
                backoff_mass = (
                    strength + discount * tables[level.restaurant]
                ) * probability[level.parent]
                discounted_counts = level.customers - discount * level.tables
                probability = (discounted_counts + backoff_mass) / (
                    strength + customers[level.restaurant]
                )
            mean_probability += probability / len(samples)

        surprisal = -np.log10(mean_probability)
        base_surprisal = -np.log10(
            (word_counts + BASE_SMOOTHING)
            / (word_counts[0] + BASE_SMOOTHING * (vocab_size + 1))
        )
        high, low = divmod(word_counts[0], WHOLE_WORD)
        for word_ids, ngram_ids in zip(
            np.split(self.words, self.letter_ends),
            np.split(self.dishes, self.letter_ends),
        ):
            is_end = word_ids == self.end
            yield [
                word_counts[word_ids] > 0,
                base_surprisal[word_ids],
                surprisal[ngram_ids],
                is_end * low,
                is_end * high,
            ]

    def _sent_below(self, level: _ContextLevel) -> np.ndarray | None:
        """Sum a level's table counts into its parent's customer counts, or return None if the parent is the root."""
        if level is self.floors[0]:
            return None
        return _sum_by_group(
            level.parent, level.tables, level.parent.max(initial=-1) + 1
        )

    def _by_key(self, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = _sum_by_group(keys, values, len(self.keys))
        sums[0] = values.sum()
        return sums


class _CountExchange:
    """One tile's side of an all-reduce that sums count columns by key.

    Only the first report contains the full keys. The reply assigns each a compact id, which later reports use.
    """

    def __init__(self, tile_id: int, keys: np.ndarray, shards: int) -> None:
        self.tile, self.route = tile_id, tile_id % shards
        shard_ids = (keys % shards).astype(np.min_scalar_type(shards))
        order = np.argsort(keys.view(np.int64))
        order = order[np.argsort(shard_ids[order], kind="stable")]
        self.members = {
            int(shard_ids[order[span.start]]): order[span]
            for span in runs(shard_ids[order])
        }
        self.names = {
            shard: keys[indices].view(np.int64)
            for shard, indices in self.members.items()
        }
        self.order = order

    def report(self, columns: list[np.ndarray], state: list[np.ndarray]) -> pa.Table:
        """Build the messages that submit `columns` for aggregation and forward `state` to the tile's next step."""
        reports = [
            (
                shard,
                self.tile,
                [
                    pack_sorted(self.names[shard]),
                    *(pack(column[indices]) for column in columns),
                ],
            )
            for shard, indices in self.members.items()
        ]
        return ngram_join.to_message_table(
            [*reports, ngram_join.route_via(self.route, self.tile, [*map(pack, state)])]
        )

    def hear(self, messages: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the global totals of the last reported columns, and the state forwarded with them."""
        replies = []
        for shard, (key_ids, *columns) in ngram_join.opened(messages):
            self.names[shard] = unpack_sorted(key_ids)
            replies.append(np.stack([unpack(column) for column in columns]))
        totals = np.empty((len(replies[0]), len(self.order)), np.int64)
        totals[:, self.order] = np.concatenate(replies, axis=1)
        ((_, state),) = ngram_join.opened(messages, in_transit=True)
        return totals, [*map(unpack, state)]


def _aggregate_reports(reports: pa.Table) -> pa.Table:
    """Sum counts by key across reports, and reply to each report with the ids and totals of its keys."""
    shard = reports["address"][0].as_py()
    replies = ngram_join.forward_messages(reports)
    received = list(ngram_join.opened(reports))
    if received:
        report_keys = [unpack_sorted(parts[0]) for _, parts in received]
        offsets = np.cumsum([len(keys) for keys in report_keys])[:-1]
        unique_keys, key_ids = np.unique(
            np.concatenate(report_keys), return_inverse=True
        )
        columns = [[*map(pack_sorted, np.split(key_ids, offsets))]]
        for packed in zip(*(parts[1:] for _, parts in received)):
            totals = _sum_by_group(
                key_ids, np.concatenate([*map(unpack, packed)]), len(unique_keys)
            )
            columns.append([*map(pack, np.split(totals[key_ids], offsets))])
        replies += [
            (tile_id, shard, parts)
            for (tile_id, _), parts in zip(received, zip(*columns))
        ]
    return ngram_join.to_message_table(replies)


def _unpack_requests(
    requests: pa.Table, order: int
) -> tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's word hashes, end token id, n-gram columns, n-gram counts and request end offsets."""
    vocab_chunks = [f"{CORPUS_TOKEN} {BOUNDARY_TOKEN}".encode()]
    word_offset = 2
    ngrams = [np.zeros((order, 0), np.int64)]
    counts = [np.zeros(0, np.int64)]
    for (
        (compressed_vocab,),
        request_counts,
        *columns,
    ) in ngram_join.iter_request_payloads(requests):
        ngrams.append(
            np.stack([*map(unpack, columns[:-1]), unpack_sorted(columns[-1])])
            + word_offset
        )
        counts.append(unpack(request_counts))
        vocab_chunks.append(zstandard.decompress(compressed_vocab))
        word_offset += vocab_chunks[-1].count(b" ") + 1
    encoded = (
        pc.split_pattern(pa.array(vocab_chunks, pa.large_binary()), " ")
        .flatten()
        .dictionary_encode()
    )
    ids = encoded.indices.to_numpy()
    request_ends = np.cumsum(
        [len(request_counts) for request_counts in counts[1:]], dtype=np.int64
    )
    return (
        hash_strings(encoded.dictionary),
        ids[1],
        ids[np.hstack(ngrams)],
        np.concatenate(counts),
        request_ends,
    )


def _extend_context_hash(context_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Combine a context hash with the hash of one more word."""
    return (context_hash ^ context_hash >> 29) * HASH_MULTIPLIER + word_hash


def _sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, groups, values)
    return sums
