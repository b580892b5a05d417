"""Join every n-gram in a corpus with sharded counts, shuffling only a few bytes per token.

One row per token would shuffle many times the size of the corpus. Instead, each block of documents sends each
shard one packed request containing the block's distinct n-grams for that shard and a posting list of documents
for each. The shard looks them up and responds with one sum per document, and `sum_responses` aggregates these
by block.

To limit skew, an n-gram that is frequent in a block gets a single posting to a dedicated slot, and its result is
expanded to the documents only when responses are aggregated. A shard therefore receives only a few entries per
block, even for a hot n-gram.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from docketry.llm.batches import (
    map_batches,
    positions_within,
    run_starts,
    runs,
    text_blocks,
)

Packed = list[bytes]

MESSAGE_SCHEMA = "address bigint, sender bigint, parts array<array<binary>>"
# Sentinel sender for a message that its recipient only forwards.
IN_TRANSIT = -1
BLOCK_BYTES = 8 << 20
FREQUENT_THRESHOLD = 32
# Partial sums are shuffled as fixed-point integers, so totals do not depend on summation order.
FIXED_POINT_SCALE = 1 << 30


@dataclass(frozen=True)
class NgramBlock:
    """The n-grams of a block of documents, one per token.

    `keys` identifies the n-grams. `describe(tokens, counts)` builds the request payload for those ending at the
    given token positions. Only tokens selected by the `counted` mask contribute to `counts`.
    """

    lengths: np.ndarray
    keys: np.ndarray
    shards: np.ndarray
    counted: np.ndarray
    describe: Callable[[np.ndarray, np.ndarray], list[Packed]]


def pack(values: np.ndarray) -> Packed:
    """Zigzag-encode integers and compress each byte plane. Values near zero take the least space."""
    values = values.astype(np.int64, copy=False)
    zigzag = (values << 1 ^ values >> 63).view(np.uint64)
    bits = max(1, int(zigzag.max(initial=0)).bit_length())
    return [
        zstandard.compress((zigzag >> shift).astype(np.uint8), 1)
        for shift in range(0, bits, 8)
    ]


def unpack(packed: Packed) -> np.ndarray:
    highest_plane, *lower_planes = (
        np.frombuffer(zstandard.decompress(plane), np.uint8)
        for plane in reversed(packed)
    )
    zigzag = highest_plane.astype(np.uint64)
    for plane in lower_planes:
        zigzag <<= 8
        zigzag |= plane
    return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)


def pack_sorted(values: np.ndarray) -> Packed:
    return pack(np.diff(values.astype(np.int64, copy=False), prepend=0))


def unpack_sorted(packed: Packed) -> np.ndarray:
    return np.cumsum(unpack(packed))


def to_message_table(rows: Iterable[tuple[int, int, Sequence[Packed]]]) -> pa.Table:
    """Convert rows to an Arrow table matching `MESSAGE_SCHEMA`."""
    schema = pa.schema(
        {
            "address": pa.int64(),
            "sender": pa.int64(),
            "parts": pa.list_(pa.list_(pa.binary())),
        }
    )
    return pa.table(
        [list(column) for column in zip(*rows)] or [[], [], []], schema=schema
    )


def opened(
    messages: pa.Table, in_transit: bool = False
) -> Iterator[tuple[int, list[Packed]]]:
    """Yield `(sender, parts)` in sender order for direct messages, or for in-transit ones if `in_transit` is set."""
    senders = messages["sender"].to_numpy()
    for row in np.argsort(senders).tolist():
        if (senders[row] == IN_TRANSIT) == in_transit:
            yield int(senders[row]), messages["parts"][row].as_py()


def route_via(
    address: int, destination: int, parts: Sequence[Packed]
) -> tuple[int, int, list[Packed]]:
    """Build a message that is routed to `destination` via `address`."""
    return address, IN_TRANSIT, [pack(np.array([destination])), *parts]


def forward_messages(messages: pa.Table) -> list[tuple[int, int, list[Packed]]]:
    """Return the in-transit messages, readdressed to their destinations."""
    return [
        (int(unpack(parts[0])[0]), IN_TRANSIT, parts[1:])
        for _, parts in opened(messages, in_transit=True)
    ]


def build_ngram_columns(
    word_ids: np.ndarray, lengths: np.ndarray, order: int, boundary: int
) -> list[np.ndarray]:
    """Return token columns at lags 0 to `order - 1`, with each text terminated and left-padded by `boundary`."""
    tokens = np.insert(word_ids, np.cumsum(lengths), boundary)
    positions = positions_within(lengths + 1)
    return [
        np.where(positions < lag, boundary, np.roll(tokens, lag))
        for lag in range(order)
    ]


def build_shard_requests(
    docs: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], NgramBlock],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build one request per block and shard from `docs`, which must have `doc_id` and `text` columns.

    Rows are sorted within partitions so that a retried task produces the same blocks with the same ids.
    If `docs` is nondeterministic, the ids differ and `sum_responses` fails instead of mixing two attempts.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_number, batch in enumerate(text_blocks(batches, block_bytes)):
            block_key = f"{TaskContext.get().partitionId()} {block_number} {batch['doc_id'].to_pylist()}"
            block_id = xxhash.xxh64_intdigest(block_key.encode()) >> 1
            yield from to_message_table(
                _build_block_requests(block_id, batch["doc_id"], extract_ngrams(batch))
            ).to_batches()

    return map_batches(
        docs.sortWithinPartitions("doc_id", "text"), build_requests, MESSAGE_SCHEMA
    )


def iter_request_payloads(requests: pa.Table) -> Iterator[list[Packed]]:
    """Yield the payload that `NgramBlock.describe` built for each of a shard's requests."""
    return (parts[2:] for _, parts in opened(requests))


def answer(requests: pa.Table, values: Iterable[Sequence[np.ndarray]]) -> pa.Table:
    """Build a shard's responses.

    For each payload from `iter_request_payloads`, `values` provides columns with one number per n-gram.
    """

    def sum_by_slot(parts: list[Packed], columns: Sequence[np.ndarray]) -> list[Packed]:
        posting_counts = unpack(parts[0])
        slots = unpack(parts[1])
        used_slots = np.flatnonzero(np.bincount(slots))
        totals = (
            np.bincount(slots, np.repeat(column, posting_counts))[used_slots]
            for column in columns
        )
        return [
            pack_sorted(used_slots),
            *(pack(np.rint(total * FIXED_POINT_SCALE)) for total in totals),
        ]

    responses = [
        (block_id, 0, sum_by_slot(parts, columns))
        for (block_id, parts), columns in zip(opened(requests), values)
    ]
    return to_message_table(responses + forward_messages(requests))


def sum_responses(responses: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens` and the sum of each value column over its tokens."""

    def aggregate_block(messages: pa.Table) -> pa.Table:
        block_indexes = [parts for _, parts in opened(messages, in_transit=True)]
        if (
            len(block_indexes) != 1
            or unpack(block_indexes[0][-1])[0] != len(messages) - 1
        ):
            raise RuntimeError(
                "A retried task got other documents than before; store the input first"
            )
        (block_index,) = block_indexes
        doc_ids, null_mask, lengths, frequencies = map(unpack, block_index[:4])
        doc_indices = unpack_sorted(block_index[4])
        num_docs = len(lengths)
        totals = np.zeros((len(value_cols), num_docs + len(frequencies)), np.int64)
        for _, (used_slots, *columns) in opened(messages):
            totals[:, unpack_sorted(used_slots)] += np.stack(
                [unpack(column) for column in columns]
            )
        sums = [
            row[:num_docs]
            + np.bincount(doc_indices, np.repeat(row[num_docs:], frequencies), num_docs)
            for row in totals / FIXED_POINT_SCALE
        ]
        return pa.table(
            [pa.array(doc_ids, mask=null_mask > 0), lengths, *sums],
            ["doc_id", "n_tokens", *value_cols],
        )

    schema = ", ".join(
        ["doc_id bigint", "n_tokens bigint", *(f"{name} double" for name in value_cols)]
    )
    return responses.groupBy("address").applyInArrow(aggregate_block, schema)


def _build_block_requests(
    block_id: int, doc_ids: pa.Array, block: NgramBlock
) -> Iterator[tuple[int, int, list[Packed]]]:
    num_docs = len(doc_ids)
    sort_indices = np.argsort(block.keys)
    shards = block.shards.astype(np.min_scalar_type(block.shards.max()))
    sort_indices = sort_indices[np.argsort(shards[sort_indices], kind="stable")]
    keys = block.keys[sort_indices]
    count_mask = block.counted[sort_indices]
    doc_indices = np.repeat(np.arange(num_docs, dtype=np.int32), block.lengths)[
        sort_indices
    ]

    frequent_postings, next_slot = [], num_docs
    for span in runs(shards[sort_indices]):
        is_first = run_starts(keys[span])
        group_starts = np.flatnonzero(is_first)
        frequencies = np.diff(group_starts, append=len(is_first))
        is_frequent = frequencies > FREQUENT_THRESHOLD
        frequent_token_mask = np.repeat(is_frequent, frequencies)
        dedicated_slots = np.repeat(next_slot + np.cumsum(is_frequent) - 1, frequencies)
        next_slot += int(is_frequent.sum())
        frequent_postings.append(
            (dedicated_slots * num_docs + doc_indices[span])[frequent_token_mask]
        )

        slots = np.where(frequent_token_mask, dedicated_slots, doc_indices[span])[
            is_first | ~frequent_token_mask
        ]
        payload = block.describe(
            sort_indices[span][group_starts],
            np.add.reduceat(count_mask[span], group_starts, dtype=np.int64),
        )
        yield int(shards[sort_indices[span.start]]), block_id, [
            pack(np.where(is_frequent, 1, frequencies)),
            pack(slots),
            *payload,
        ]

    slots, doc_indices = np.divmod(np.sort(np.concatenate(frequent_postings)), num_docs)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    block_index = [
        doc_ids.fill_null(0).to_numpy(),
        null_mask,
        block.lengths,
        np.bincount(slots - num_docs),
    ]
    request_count = np.array([len(frequent_postings)])
    yield route_via(
        int(shards[block_id % len(shards)]),
        block_id,
        [*map(pack, block_index), pack_sorted(doc_indices), pack(request_count)],
    )
