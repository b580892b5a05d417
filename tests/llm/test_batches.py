import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from docketry.llm import batches, ngram_join
from tests.llm.support import words

TEXTS = st.lists(st.text("ab é\t\n\x0b\x0c\r\x1f\xa0"))


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_integer_packing_round_trips(values):
    numbers = np.array(values, np.int64)
    assert ngram_join.unpack(ngram_join.pack(numbers)).tolist() == values
    assert ngram_join.unpack_sorted(ngram_join.pack_sorted(numbers)).tolist() == values


@given(
    TEXTS,
    st.integers(1, 30),
    st.sampled_from([batches.text_slices, batches.text_blocks]),
)
def test_rebatching_preserves_text_boundaries_and_words(texts, size, rebatch):
    actual = []
    for batch in rebatch(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size
    ):
        flat, lengths = batches.split_words(batch["text"])
        actual += [
            part.tolist()
            for part in np.split(
                flat.to_numpy(zero_copy_only=False), np.cumsum(lengths)[:-1]
            )
        ]
    assert actual == [words(text) for text in texts]


def test_word_cache_respects_memory_limit(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 10_000)
    cache = batches.WordCache(str.encode)
    assert all(
        cache[str(number) * 500] == str(number).encode() * 500 for number in range(100)
    )
    assert len(cache) < 10
