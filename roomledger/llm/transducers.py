"""Deterministic weighted transducers that emit one output symbol per input symbol. Weights are summed along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

# Transition function: (state, input symbol) -> (output symbol, weight, next state).
Rule = Callable[[Hashable, str], tuple[str, float, Hashable]]


class Transducer:
    """A transition table of all states reachable from ``start`` under a rule. State 0 is the start state."""

    def __init__(self, alphabet: Sequence[str], rule: Rule, start: Hashable = None):
        self.alphabet = alphabet
        self.arcs: list[dict[str, tuple[str, float, int]]] = []
        states, state_ids = [start], {start: 0}
        for state in states:
            self.arcs.append({})
            for symbol in alphabet:
                output, weight, next_state = rule(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self.arcs[-1][symbol] = output, weight, state_ids[next_state]

    def compose(self, other: Transducer) -> Transducer:
        """Return the composed transducer that feeds this one's output into ``other``."""

        def composed_rule(
            states: tuple[int, int], symbol: str
        ) -> tuple[str, float, tuple[int, int]]:
            intermediate, first_weight, first_state = self.arcs[states[0]][symbol]
            output, second_weight, second_state = other.arcs[states[1]][intermediate]
            return output, first_weight + second_weight, (first_state, second_state)

        return Transducer(self.alphabet, composed_rule, (0, 0))

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            output, weight, state = self.arcs[state][symbol]
            yield output, weight
