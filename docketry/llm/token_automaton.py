"""A deterministic finite automaton that accepts exactly the token sequences produced by byte-pair encoding (BPE).

The construction follows Berglund, Martens and van der Merwe (CIAA 2024). It starts from one state with a
self-loop for every base symbol and applies the merges in rank order. The merge (u, v) adds an arc uv alongside
every path u, v, and redirects the arcs u to a new copy of their target state that has no arc v.

A dense transition table would have billions of entries. However, all arcs with the same label lead to the same
state, and a state that loses the arc v also lacks the arc of every token that later extends v. Columns are
numbered so that those arcs are contiguous, and each row is stored as the sorted boundaries of its gaps (the
column ranges with no transition).
"""

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Symbols are bytes, plus this offset for the last byte of a word if the vocabulary marks word ends.
WORD_END = 256
NUM_SYMBOLS = 2 * WORD_END


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables indexed by token id, plus a trie for matching tokens against the next symbols of a word."""

    column: list[int]
    gaps_after: list[array]
    length: list[int]
    next_shorter: list[int]
    trie: dict[int, int]
    longest_at: dict[int, int]

    @classmethod
    def compile(
        cls, base_vocab: Mapping[int, int], merges: Sequence[tuple[int, int, int]]
    ) -> "TokenAutomaton":
        """Build the automaton from a symbol-to-token `base_vocab` and (left, right, merged) `merges` in rank order."""
        vocab_size = (
            max([*base_vocab.values(), *(merged for _, _, merged in merges)]) + 1
        )
        subtree_size = [1] * vocab_size
        for left, _, merged in reversed(merges):
            subtree_size[left] += subtree_size[merged]

        # The columns between a token's own and its `range_end` are reserved for tokens that later extend it.
        column = [0] * vocab_size
        range_end = [0] * vocab_size
        next_column = 0
        for token in base_vocab.values():
            column[token], next_column = next_column, next_column + subtree_size[token]
            range_end[token] = next_column

        gaps_after = [array("i")] * vocab_size
        token_symbols = {token: (symbol,) for symbol, token in base_vocab.items()}
        for left, right, merged in merges:
            if range_end[merged] or not (range_end[left] and range_end[right]):
                raise ValueError(
                    "Every merge must make a new token out of two earlier ones"
                )
            gap = array("i", (column[right], range_end[right]))
            range_end[merged] = range_end[left]
            range_end[left] = column[merged] = range_end[left] - subtree_size[merged]
            row = gaps_after[left]
            insert_at = bisect_right(row, column[right])
            if insert_at % 2 == 0 and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                gaps_after[merged] = gaps_after[right]
                gaps_after[left] = row[:insert_at] + gap + row[insert_at:]
        return cls(column, gaps_after, *_build_trie_tables(token_symbols, vocab_size))

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether `tokens` is the canonical BPE encoding of its word."""
        rows = [(), *(self.gaps_after[token] for token in tokens)]
        return all(
            self.length[token] and bisect_right(row, self.column[token]) % 2 == 0
            for row, token in zip(rows, tokens)
        )

    def encode(self, symbols: Sequence[int]) -> list[int]:
        """Encode `symbols` as the tokens on their unique accepting path.

        Tries the longest match first and backtracks. Each prefix has exactly one path, so a failed position is
        never revisited and the running time is linear in the word length.
        """
        column = self.column
        gaps_after = self.gaps_after
        length = self.length
        next_shorter = self.next_shorter
        trie = self.trie
        path: list[int] = []
        row: Sequence[int] = ()
        position, end = 0, len(symbols)
        while position < end:
            node, lookahead = 0, position
            while lookahead < end and (child := trie.get(node + symbols[lookahead])):
                node = child
                lookahead += 1
            token = self.longest_at[node]
            while token < 0 or bisect_right(row, column[token]) & 1:
                if token < 0:
                    token = path.pop()
                    position -= length[token]
                    row = gaps_after[path[-1]] if path else ()
                token = next_shorter[token]
            path.append(token)
            position += length[token]
            row = gaps_after[token]
        return path


def _build_trie_tables(
    token_symbols: Mapping[int, tuple[int, ...]], vocab_size: int
) -> tuple[list, list, dict, dict]:
    """Return each token's length and longest proper prefix token, the trie, and each node's longest match."""
    length = [0] * vocab_size
    next_shorter = [-1] * vocab_size
    trie: dict[int, int] = {}
    longest_at = {0: -1}
    for token, symbols in sorted(token_symbols.items(), key=lambda item: len(item[1])):
        node = 0
        for symbol in symbols:
            child = trie.setdefault(node + symbol, len(longest_at) * NUM_SYMBOLS)
            longest_at.setdefault(child, longest_at[node])
            node = child
        length[token], next_shorter[token], longest_at[node] = (
            len(symbols),
            longest_at[node],
            token,
        )
    return length, next_shorter, trie, longest_at
