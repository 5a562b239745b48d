"""A weighted finite-state grammar of abusive clauses.

Five small transducers read a clause as a sequence of word classes. Each rewrites and weights the
classes, and their composition applies all five in one transition per word. Weights multiply.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

WORD, ABUSE, INTENSIFIER, HARM, INTENT, ADDRESSEE, NEGATION, REPORT, QUOTE = range(9)
INSULT, THREAT = MATCHES = (9, 10)
SYMBOLS = range(11)
# Number of words in scope after an intent or negation word.
SCOPE = 4

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A transducer starting in state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[list[Arc]]
    final_weights: list[float]

    def score(self, clause: Iterable[tuple[int, float]]) -> float:
        """Return the weighted sum of the matched words' strengths, times the final weight."""
        state, total = 0, 0.0
        for symbol, strength in clause:
            state, output, weight = self.arcs[state][symbol]
            if output in MATCHES:
                total += strength * weight
        return total * self.final_weights[state]


def build_transducer(
    start: Hashable,
    transition: Callable[[Hashable, int], Arc],
    final_weight: Callable[[Hashable], float] = lambda state: 1.0,
) -> Transducer:
    """Build a transducer over all states reachable from ``start`` via ``transition``."""
    states, state_ids, arcs = [start], {start: 0}, []
    for state in states:
        row = [transition(state, symbol) for symbol in SYMBOLS]
        for target, _, _ in row:
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
        arcs.append(
            [(state_ids[target], output, weight) for target, output, weight in row]
        )
    return Transducer(arcs, [final_weight(state) for state in states])


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second``."""

    def transition(states: tuple[int, int], symbol: int) -> Arc:
        first_state, intermediate, first_weight = first.arcs[states[0]][symbol]
        second_state, output, second_weight = second.arcs[states[1]][intermediate]
        return (first_state, second_state), output, first_weight * second_weight

    def final_weight(states: tuple[int, int]) -> float:
        return first.final_weights[states[0]] * second.final_weights[states[1]]

    return build_transducer((0, 0), transition, final_weight)


def insults() -> Transducer:
    """Tag abusive words as insults, upweighted directly after another insult or an intensifier."""

    def transition(intensified: bool, symbol: int) -> Arc:
        if symbol == ABUSE:
            return True, INSULT, 1.5 if intensified else 1.0
        return symbol == INTENSIFIER, symbol, 1.0

    return build_transducer(False, transition)


def threats() -> Transducer:
    """Tag harm verbs as threats when in an intent word's scope or clause-initial (imperative)."""

    def transition(scope_left: int, symbol: int) -> Arc:
        if symbol == HARM and scope_left:
            return 0, THREAT, 1.5
        return SCOPE if symbol == INTENT else max(scope_left - 1, 0), symbol, 1.0

    return build_transducer(1, transition)


def targets() -> Transducer:
    """Double the score of clauses with an addressee; zero those with no addressee and no insult."""

    def transition(state: tuple[bool, bool], symbol: int) -> Arc:
        has_addressee, has_insult = state
        return (
            (has_addressee or symbol == ADDRESSEE, has_insult or symbol == INSULT),
            symbol,
            1.0,
        )

    return build_transducer(
        (False, False), transition, lambda state: 2.0 if state[0] else float(state[1])
    )


def negations() -> Transducer:
    """Downweight matches within the scope of a negation."""

    def transition(scope_left: int, symbol: int) -> Arc:
        weight = 0.1 if scope_left and symbol in MATCHES else 1.0
        return SCOPE if symbol == NEGATION else max(scope_left - 1, 0), symbol, weight

    return build_transducer(0, transition)


def reported_speech() -> Transducer:
    """Downweight matches in quotes or after a reporting verb, as they are someone else's words."""

    def transition(state: tuple[bool, bool], symbol: int) -> Arc:
        quoted, reported = state
        weight = 0.15 if (quoted or reported) and symbol in MATCHES else 1.0
        return (
            (quoted != (symbol == QUOTE), reported or symbol == REPORT),
            symbol,
            weight,
        )

    return build_transducer((False, False), transition)


CASCADE = (insults, threats, targets, negations, reported_speech)


def build_clause_grammar() -> Transducer:
    """Compose all five transducers into one."""
    return reduce(compose, (build() for build in CASCADE))
