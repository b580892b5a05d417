"""Byte-pair encoding (BPE) and decoding of whole texts with a compiled `TokenAutomaton`.

The automaton is compiled once and shipped with the job; its size depends only on the vocabulary. No shuffle is
required. Null text is treated as an empty string, each input row produces one output row (including duplicates),
and columns other than `doc_id` and the input column are ignored.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import WordCache, map_batches, text_slices
from docketry.llm.corpus import select_ids_and_texts
from docketry.llm.token_automaton import WORD_END, TokenAutomaton

SLICE_BYTES = 1 << 20

# Default pre-tokenization pattern for byte-level tokenizers, unless the tokenizer file overrides it.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that byte-level vocabularies map to their own code point. All others map to U+0100 and above.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Tokenizer:
    """Byte-level BPE tokenizer loaded from the `tokenizers` JSON format, with an optional end-of-word suffix."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        decoder_type = (spec["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(options)
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        self.special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self.normalizers = [
            _build_normalizer(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ]
        self.word_pattern = _word_pattern(
            _get_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        self.unsettled = _unstable_unicode_pattern()
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self.splitter_spec = json.dumps(
            spec | {"added_tokens": [], "model": empty_model}
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        byte_decoder = _build_byte_decoder()
        self.word_end = WORD_END if suffix else 0
        base_tokens = {byte: vocab[char] for char, byte in byte_decoder.items()}
        base_tokens |= {
            byte + WORD_END: vocab[char + suffix]
            for char, byte in byte_decoder.items()
            if suffix
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.automaton = TokenAutomaton.compile(base_tokens, merges)

        to_bytes = (
            (lambda token: bytes(byte_decoder[char] for char in token))
            if decoder_type
            else str.encode
        )
        labels = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in self.special
        }
        labels |= {token_id: token.encode() for token, token_id in self.special.items()}
        self.labels = pa.array(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
            pa.binary(),
        )
        self.separator = b"" if decoder_type else b" "

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encoder(self) -> Callable[[Iterable[str]], pa.ListArray]:
        """Return a function that encodes texts as token IDs, caching recently seen words."""
        splitter = tokenizers.Tokenizer.from_str(self.splitter_spec)
        byte_decoder = _build_byte_decoder()

        def pre_tokenize(segment: str) -> list[str]:
            if self.unsettled.search(segment):
                # These characters' classes vary by Unicode version, so fall back to the slower `tokenizers` splitter.
                normalized = (
                    splitter.normalizer.normalize_str(segment)
                    if splitter.normalizer
                    else segment
                )
                pre_tokens = splitter.pre_tokenizer.pre_tokenize_str(normalized)
                return [
                    bytes(map(byte_decoder.get, word)).decode()
                    for word, _ in pre_tokens
                ]
            for normalize in self.normalizers:
                segment = normalize(segment)
            return self.word_pattern.findall(segment, concurrent=False)

        @WordCache
        def encoded_words(word: str) -> bytes:
            symbols = list(word.encode())
            symbols[-1] += self.word_end
            return array("i", self.automaton.encode(symbols)).tobytes()

        def encode_segment(segment: str) -> bytes:
            if segment in self.special:
                return array("i", [self.special[segment]]).tobytes()
            return b"".join(map(encoded_words.__getitem__, pre_tokenize(segment)))

        def encode_texts(texts: Iterable[str]) -> pa.ListArray:
            encoded = [
                b"".join(map(encode_segment, self.special_pattern.split(text)))
                for text in texts
            ]
            return pa.array(
                [np.frombuffer(ids, np.int32) for ids in encoded], pa.list_(pa.int32())
            )

        return encode_texts

    def emit_labels(self, token_ids: pa.ListArray) -> pa.Array:
        """Look up the bytes (arc label) of each token ID and join each list with the decoder's separator."""
        offsets = pc.subtract(token_ids.offsets, token_ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.labels.take(token_ids.flatten())),
            self.separator,
        )


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each document as `token_ids`. Special tokens in the text are recognized, but none are added."""
    return map_batches(
        select_ids_and_texts(docs_df),
        partial(_encode_batches, tokenizer),
        "doc_id bigint, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each document's `token_ids` into a `decoded` text column.

    Null and unknown IDs are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    valid_ids = F.filter(
        F.coalesce("token_ids", F.array()),
        lambda token: token.between(0, len(tokenizer.labels) - 1),
    )
    tokens_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), valid_ids.cast("array<int>").alias("token_ids")
    )
    return _with_decoded(tokens_df, tokenizer, iter).drop("token_ids")


def round_trip(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode each document in a single pass, returning both `token_ids` and `decoded`."""
    return _with_decoded(
        select_ids_and_texts(docs_df), tokenizer, partial(_encode_batches, tokenizer)
    )


def _encode_batches(
    tokenizer: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_texts = tokenizer.encoder()
    for batch in text_slices(batches, SLICE_BYTES):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": encode_texts(batch["text"].to_pylist()),
            }
        )


def _with_decoded(
    df: DataFrame, tokenizer: Tokenizer, to_ids: Callable[..., Iterator[pa.RecordBatch]]
) -> DataFrame:
    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in to_ids(batches):
            yield batch.append_column(
                "decoded", tokenizer.emit_labels(batch["token_ids"])
            )

    decoded_df = map_batches(
        df, decode_batches, "doc_id bigint, token_ids array<int>, decoded binary"
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _build_byte_decoder() -> dict[str, int]:
    unprintable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _unstable_unicode_pattern() -> re.Pattern:
    """Build a regex for characters added after Unicode 3.2, except emoji, which no version splits or folds."""

    def is_stable(code: int) -> bool:
        return (
            0x1F300 <= code < 0x1FB00
            or code < 0x10000
            and unicodedata.ucd_3_2_0.category(chr(code)) != "Cn"
        )

    stable_ranges = (
        list(codes) for stable, codes in groupby(range(0x20000), is_stable) if stable
    )
    return re.compile(
        "[^"
        + "".join(f"\\U{codes[0]:08x}-\\U{codes[-1]:08x}" for codes in stable_ranges)
        + "]"
    )


def _get_steps(spec: dict | None, steps_key: str) -> list[dict]:
    return spec.get(steps_key, [spec]) if spec else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # `tokenizers` lowercases each character independently, so sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that avoids matching single spaces, which need no replacement.
            return partial(regex.compile(r"\s(?:\s+|(?<! ))").sub, " ")
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_SPLIT_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
