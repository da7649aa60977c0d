r"""Vectorized pre-tokenization for byte-level BPE, without a regular expression.

The splits match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A ten-state automaton tracks the match in progress. Each character maps to a state transition
function. Function composition is associative, so a prefix scan computes the state after every
character in a batch with a logarithmic number of array operations and no per-character loop. The
previous, current and next states determine whether a character starts a pre-token.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa

from ticketloom.llm import text


class _CharClass(IntEnum):
    """The character classes that the pattern distinguishes."""

    OTHER = text.CharCategory.OTHER
    LETTER = text.CharCategory.LETTER
    NUMBER = text.CharCategory.NUMBER
    WHITE_SPACE = text.CharCategory.WHITE_SPACE
    SPACE = 4
    APOSTROPHE = 5
    S_T_M_D = 6
    R_V = 7
    E = 8
    L = 9


class _State(IntEnum):
    """The automaton state after reading a character. `EDGE` marks the start and end of a text."""

    EDGE = 0
    LETTERS = 1
    NUMBERS = 2
    SYMBOLS = 3
    SPACE = 4
    WHITE_SPACE = 5
    APOSTROPHE = 6
    AWAITING_E = 7
    AWAITING_L = 8
    CONTRACTION = 9


_SPECIAL_CHAR_CLASSES = {
    " ": _CharClass.SPACE,
    "'": _CharClass.APOSTROPHE,
    "stmd": _CharClass.S_T_M_D,
    "rv": _CharClass.R_V,
    "e": _CharClass.E,
    "l": _CharClass.L,
}
_DEFAULT_TRANSITIONS = {
    _CharClass.OTHER: _State.SYMBOLS,
    _CharClass.NUMBER: _State.NUMBERS,
    _CharClass.WHITE_SPACE: _State.WHITE_SPACE,
    _CharClass.SPACE: _State.SPACE,
    _CharClass.APOSTROPHE: _State.APOSTROPHE,
}
_TRANSITION_OVERRIDES = {
    (_State.SPACE, _CharClass.APOSTROPHE): _State.SYMBOLS,
    (_State.SYMBOLS, _CharClass.APOSTROPHE): _State.SYMBOLS,
    (_State.APOSTROPHE, _CharClass.APOSTROPHE): _State.SYMBOLS,
    (_State.APOSTROPHE, _CharClass.S_T_M_D): _State.CONTRACTION,
    (_State.APOSTROPHE, _CharClass.R_V): _State.AWAITING_E,
    (_State.APOSTROPHE, _CharClass.L): _State.AWAITING_L,
    (_State.AWAITING_E, _CharClass.E): _State.CONTRACTION,
    (_State.AWAITING_L, _CharClass.L): _State.CONTRACTION,
}
_WHITESPACE_STATES = (_State.SPACE, _State.WHITE_SPACE)
_PARTIAL_CONTRACTION_STATES = (_State.AWAITING_E, _State.AWAITING_L)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as byte slices, and the offsets that delimit each text's pre-tokens."""
    data, byte_offsets = text.flatten_bytes(texts)
    code_points, char_offsets = text.code_points(texts)
    text_starts = char_offsets[:-1][np.diff(char_offsets) > 0]
    machine = _build_state_machine()

    steps = machine.step_of_point.take(code_points)
    steps[text_starts] = machine.composition[machine.reset, steps[text_starts]]
    states = machine.outcome.take(machine.scan(steps))
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    prev_states[text_starts] = next_states[text_starts - 1] = _State.EDGE
    is_start = machine.starts.take(
        (prev_states * len(_State) + states) * len(_State) + next_states
    )

    token_offsets = np.append(text.character_offsets(data)[is_start], len(data))
    return text.unflatten_bytes(data, token_offsets), np.searchsorted(
        token_offsets, byte_offsets
    )


def _next_state(state: _State, char_class: _CharClass) -> _State:
    return _TRANSITION_OVERRIDES.get(
        (state, char_class), _DEFAULT_TRANSITIONS.get(char_class, _State.LETTERS)
    )


def _starts_pretoken(prev_state: _State, state: _State, next_state: _State) -> bool:
    if prev_state in (_State.EDGE, _State.CONTRACTION):
        return True
    if state in _WHITESPACE_STATES:
        # The last character of a whitespace run starts a new pre-token, unless it ends the text.
        return prev_state not in _WHITESPACE_STATES or next_state not in (
            *_WHITESPACE_STATES,
            _State.EDGE,
        )
    if prev_state == _State.SPACE or state == _State.CONTRACTION:
        return False
    if state in _PARTIAL_CONTRACTION_STATES:
        return next_state != _State.CONTRACTION
    if prev_state in _PARTIAL_CONTRACTION_STATES:
        return state != _State.LETTERS
    if prev_state == _State.APOSTROPHE:
        return state != _State.SYMBOLS
    return state != prev_state


@dataclass(frozen=True)
class _StateMachine:
    """The automaton's transition functions, indexed so that composition is a table lookup.

    Attributes:
        step_of_point: The transition function for each code point.
        reset: The function that maps every state to `EDGE`.
        composition: A table whose entry `[f, g]` is the function that applies `f` and then `g`.
        outcome: The state reached by applying each function to `EDGE`.
        starts: Precomputed `_starts_pretoken` results for all state triples.
    """

    step_of_point: np.ndarray
    reset: int
    composition: np.ndarray
    outcome: np.ndarray
    starts: np.ndarray

    def scan(self, steps: np.ndarray) -> np.ndarray:
        """Compose every prefix: recursively scan adjacent pairs, then fill in the even indices."""
        if len(steps) < 2:
            return steps
        prefixes = steps.copy()
        prefixes[1::2] = self.scan(self._compose(steps[:-1:2], steps[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], steps[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composition.take(first * len(self.composition) + second)


@cache
def _build_state_machine() -> _StateMachine:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = [
        tuple(_next_state(state, char_class) for state in _State)
        for char_class in _CharClass
    ]
    reset = (_State.EDGE,) * len(_State)
    closure = {*transitions, reset}
    while (
        new_functions := {compose(*pair) for pair in product(closure, repeat=2)}
        - closure
    ):
        closure |= new_functions
    function_ids = {function: index for index, function in enumerate(sorted(closure))}

    char_classes = text.categories().copy()
    for characters, char_class in _SPECIAL_CHAR_CLASSES.items():
        char_classes[list(map(ord, characters))] = char_class
    return _StateMachine(
        step_of_point=np.array(
            [function_ids[function] for function in transitions], np.uint16
        )[char_classes],
        reset=function_ids[reset],
        composition=np.array(
            [[function_ids[compose(f, g)] for g in function_ids] for f in function_ids],
            np.uint16,
        ),
        outcome=np.array(
            [function[_State.EDGE] for function in function_ids], np.uint16
        ),
        starts=np.array(
            [_starts_pretoken(*triple) for triple in product(_State, repeat=3)]
        ),
    )
