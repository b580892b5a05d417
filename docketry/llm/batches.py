"""Helpers for processing Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from docketry.operators.sizing import limit_arrow_batches

STRINGS_AT_ONCE = 1 << 14
MEMO_BYTES = 64 << 20
BYTES_PER_ENTRY = 160


class WordCache(dict):
    """Per-word memoization cache, cleared whenever its estimated size exceeds `MEMO_BYTES`."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self.compute, self.room = compute, MEMO_BYTES

    def __missing__(self, word: str) -> bytes:
        if self.room < 0:
            self.clear()
            self.room = MEMO_BYTES
        result = self[word] = self.compute(word)
        self.room -= BYTES_PER_ENTRY + len(word) + len(result)
        return result


def map_batches(
    rows: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a small batch size, unless the session already configures a limit."""
    limit_arrow_batches(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def text_slices(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries into slices of at most `size` bytes of `text`, plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        if len(end_offsets):
            num_slices = -(-end_offsets[-1] // size)
            for row_slice in runs((end_offsets - 1) * num_slices // end_offsets[-1]):
                yield batch[row_slice]
                # Arrow would otherwise retain the slice's working memory, even once the worker is idle.
                pa.default_memory_pool().release_unused()


def text_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into batches of about `size` bytes, regardless of the input batch sizes."""
    buffer, buffered_bytes = [], 0
    for chunk in text_slices(batches, size // 8 + 1):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return tokens.filter(is_word), np.diff(offsets - num_empty_before)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    binary = strings.cast(pa.large_binary())
    chunks = (
        binary.slice(start, STRINGS_AT_ONCE)
        for start in range(0, len(binary), STRINGS_AT_ONCE)
    )
    values = chain.from_iterable(
        chunk.to_numpy(zero_copy_only=False) for chunk in chunks
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(binary)
    )
