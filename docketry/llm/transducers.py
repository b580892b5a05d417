"""Deterministic weighted finite-state transducers and their composition.

Arcs store weight names rather than values, and a path's weight is the sum of its named weights. A compiled
transducer can therefore be reused with any values fitted later.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: int
    weights: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state and input symbol. Both are 0-indexed; 0 is the start state."""

    arcs: Sequence[Sequence[Arc]]

    @classmethod
    def explore(
        cls,
        start: Hashable,
        num_symbols: int,
        transition: Callable[[Hashable, int], Arc],
    ) -> Transducer:
        """Build a transducer by evaluating `transition` on every state reachable from `start`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            row = [transition(state, symbol) for symbol in range(num_symbols)]
            for arc in row:
                if state_ids.setdefault(arc.target, len(states)) == len(states):
                    states.append(arc.target)
            arcs.append([arc._replace(target=state_ids[arc.target]) for arc in row])
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies `other` to this one's output and combines the weights of both."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[state[0]][symbol]
            second = other.arcs[state[1]][first.output]
            return Arc(
                (first.target, second.target),
                second.output,
                first.weights + second.weights,
            )

        return Transducer.explore((0, 0), len(self.arcs[0]), transition)

    def path(self, symbols: Iterable[int]) -> Iterator[Arc]:
        """Yield the arcs traversed while reading `symbols`."""
        arc, arcs = Arc(0, 0), self.arcs
        for symbol in symbols:
            arc = arcs[arc.target][symbol]
            yield arc
