"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each rewrite a stream of word roles. The first two tag insults and threats
as attacks, the next two mark attacks that are negated or in reported speech, and the last detects
their target and emits one match at the end of the clause. They are composed into one transducer
that processes a text in a single pass.

An attack is represented as the set of weighted arcs it traversed, and its weight is their product.
Arcs have labels instead of numeric weights so that the weights can be learned later.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce
from itertools import accumulate, product

import numpy as np


class Role(IntEnum):
    """The role of a word or punctuation mark in the grammar."""

    WORD = 0
    INSULT = 1
    HARM = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORTING = 6
    QUOTE = 7
    CLAUSE_END = 8
    SENTENCE_END = 9
    LINE_END = 10


Attack = frozenset[str]
Symbol = Role | Attack

# Arc weights used unless others are learned from labelled data.
DEFAULT_ARC_WEIGHTS = {
    "insult": 1.0,
    "threat": 0.3,
    "aimed insult": 3.0,
    "aimed threat": 15.0,
    "negated": 0.1,
    "reported": 0.15,
}

# Every attack that the grammar can emit.
PATTERNS: list[Attack] = [
    frozenset(filter(None, (kind, *modifiers)))
    for kind in ("insult", "threat")
    for modifiers in product(("", f"aimed {kind}"), ("", "negated"), ("", "reported"))
]

# Number of following words in the scope of an intent or a negation.
_SCOPE_LENGTH = 4
_BOUNDARY_ROLES = (Role.CLAUSE_END, Role.SENTENCE_END, Role.LINE_END)


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer whose `step` returns the next state and the output symbols."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, list[Symbol]]]

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def step(states: tuple, symbol: Symbol) -> tuple[tuple, list[Symbol]]:
            self_state, intermediate_symbols = self.step(states[0], symbol)
            other_state, output = states[1], []
            for intermediate in intermediate_symbols:
                other_state, emitted = other.step(other_state, intermediate)
                output += emitted
            return (self_state, other_state), output

        return Transducer((self.start, other.start), step)


def _tag_insult(state: None, symbol: Symbol) -> tuple[None, list[Symbol]]:
    return state, [frozenset({"insult"}) if symbol == Role.INSULT else symbol]


def _tag_threat(reach: int, symbol: Symbol) -> tuple[int, list[Symbol]]:
    """Tag harm as a threat in the scope of an intent ("will hurt") or as a clause-initial command."""
    if symbol in _BOUNDARY_ROLES or symbol == Role.QUOTE:
        return 1, [symbol]
    if symbol == Role.INTENT:
        return _SCOPE_LENGTH, [symbol]
    is_threat = symbol == Role.HARM and reach > 0
    return max(reach - 1, 0), [frozenset({"threat"}) if is_threat else symbol]


def _tag_negation(reach: int, symbol: Symbol) -> tuple[int, list[Symbol]]:
    if symbol == Role.NEGATION:
        return _SCOPE_LENGTH, [symbol]
    return 0 if symbol in _BOUNDARY_ROLES else max(reach - 1, 0), [
        _add_arc(symbol, "negated", reach > 0)
    ]


def _tag_reported_speech(
    state: tuple[bool, bool], symbol: Symbol
) -> tuple[tuple, list[Symbol]]:
    """Tag attacks after a reporting verb (until sentence end) or in quotes (at most one line)."""
    in_report, in_quote = state
    if symbol == Role.LINE_END:
        return (False, False), [symbol]
    in_report = symbol == Role.REPORTING or (in_report and symbol != Role.SENTENCE_END)
    in_quote ^= symbol == Role.QUOTE
    return (in_report, in_quote), [_add_arc(symbol, "reported", in_report or in_quote)]


def _tag_target(
    state: tuple[Attack, bool], symbol: Symbol
) -> tuple[tuple, list[Symbol]]:
    """Buffer the most severe attack until the clause ends, as its target may precede or follow."""
    attack, has_target = state
    if symbol in _BOUNDARY_ROLES:
        kind = "threat" if "threat" in attack else "insult"
        return (frozenset(), False), (
            [_add_arc(attack, f"aimed {kind}", has_target)] if attack else []
        )
    if isinstance(symbol, frozenset):
        attack = min(
            attack or symbol, symbol, key=lambda arcs: (len(arcs), "insult" in arcs)
        )
    return (attack, has_target or symbol == Role.TARGET), []


def _add_arc(symbol: Symbol, arc: str, condition: bool) -> Symbol:
    return symbol | {arc} if condition and isinstance(symbol, frozenset) else symbol


_CASCADE = (
    Transducer(None, _tag_insult),
    Transducer(1, _tag_threat),
    Transducer(0, _tag_negation),
    Transducer((False, False), _tag_reported_speech),
    Transducer((frozenset(), False), _tag_target),
)


def match_clauses(roles: np.ndarray) -> np.ndarray:
    """For each role, return the `PATTERNS` index of the clause it ends, or -1 if there is no match.

    `LINE_END` resets to the start state, so lines from different texts can be concatenated.
    """
    transitions, outputs = _composed_tables()
    states = accumulate(
        roles.tolist(), lambda state, role: transitions[state][role], initial=0
    )
    return outputs[np.fromiter(states, np.intp, len(roles)), roles]


@cache
def _composed_tables() -> tuple[list[list[int]], np.ndarray]:
    """Build the transition and output tables, indexed by reachable state and input role."""
    transducer = reduce(Transducer.then, _CASCADE)
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    transitions, outputs = [], []
    while len(transitions) < len(states):
        arcs = [transducer.step(states[len(transitions)], role) for role in Role]
        for next_state, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        transitions.append([state_ids[next_state] for next_state, _ in arcs])
        outputs.append(
            [PATTERNS.index(emitted[0]) if emitted else -1 for _, emitted in arcs]
        )
    return transitions, np.array(outputs)
