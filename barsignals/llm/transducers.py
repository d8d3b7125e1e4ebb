"""Deterministic weighted finite-state transducers. Weights are summed along a path."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

ANY_SYMBOL = "*"
COPY_SYMBOL = "="


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arcs`` map (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arcs: dict[tuple[Hashable, str], tuple[Hashable, str, float]]

    @classmethod
    def from_rules(
        cls, symbols: Iterable[str], rules: Sequence[tuple[str, str, str, str, float]]
    ) -> "Transducer":
        """Build a transducer from (states, inputs, next state, output, weight) rules.

        The initial state is ``start``. States and inputs are space-separated names or ``ANY_SYMBOL``.
        Use ``COPY_SYMBOL`` as the next state or output to keep the current state or input symbol.
        The first matching rule applies; if none matches, the symbol passes through unchanged.
        """
        rules = [*rules, (ANY_SYMBOL, ANY_SYMBOL, COPY_SYMBOL, COPY_SYMBOL, 0.0)]
        states = {"start", *(target for _, _, target, _, _ in rules)} - {COPY_SYMBOL}

        def resolve_arc(state: str, symbol: str) -> tuple[str, str, float]:
            target, output, weight = next(
                transition
                for sources, inputs, *transition in rules
                if {state, ANY_SYMBOL} & {*sources.split()}
                and {symbol, ANY_SYMBOL} & {*inputs.split()}
            )
            return (
                state if target == COPY_SYMBOL else target,
                symbol if output == COPY_SYMBOL else output,
                weight,
            )

        return cls(
            "start",
            {
                (state, symbol): resolve_arc(state, symbol)
                for symbol in symbols
                for state in states
            },
        )

    @property
    def inputs(self) -> set[str]:
        return {symbol for _, symbol in self.arcs}

    @property
    def outputs(self) -> set[str]:
        return {output for _, output, _ in self.arcs.values()}

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output to ``other``, with reachable states only."""
        inputs = sorted(self.inputs)
        state_pairs = [(self.start, other.start)]
        arcs = {}
        for state_id, (left_state, right_state) in enumerate(state_pairs):
            for symbol in inputs:
                next_left, intermediate, left_weight = self.arcs[left_state, symbol]
                next_right, output, right_weight = other.arcs[right_state, intermediate]
                if (next_left, next_right) not in state_pairs:
                    state_pairs.append((next_left, next_right))
                arcs[state_id, symbol] = (
                    state_pairs.index((next_left, next_right)),
                    output,
                    left_weight + right_weight,
                )
        return Transducer(0, arcs)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = self.start
        for symbol in symbols:
            state, output, weight = self.arcs[state, symbol]
            yield output, weight
