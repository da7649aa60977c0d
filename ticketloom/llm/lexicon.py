"""Lexicon, tokenizer and term lookup for the toxicity grammar.

A term is a lowercase word, or a stem followed by `*` that matches any word with that prefix.
The built-in lexicon is small; `lexicon_learning` extends it from labelled examples.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm import text
from ticketloom.llm.grammar import Role


class LexiconEntry(NamedTuple):
    """A term's role and, for insult and harm terms, the confidence (0 to 1) that it is toxic."""

    role: Role
    strength: float = 0.0


Lexicon = Mapping[str, LexiconEntry]

# Common English, German, French and Spanish terms. Low-strength insults also have benign meanings.
_BUILT_IN_TERMS = {
    LexiconEntry(Role.INSULT, 1.0): """
        idiot* moron* imbecil* cretin* loser losers scum scumbag* bastard* bitch* asshole* dumbass*
        arschloch dummkopf trottel abschaum connard* imbécile* crétin* salaud* abruti*
        imbécil gilipollas cabrón pendej*""",
    LexiconEntry(
        Role.INSULT, 0.4
    ): """
        stupid* dumb pathetic worthless useless disgusting trash garbage clown clowns fool fools
        jerk ugly dumm* blöd* widerlich* débile* ordure* estúpid* basura payaso* inútil""",
    LexiconEntry(Role.HARM, 1.0): """
        kill murder hurt stab shoot strangle punch rape torture
        töten umbringen erschießen tuer frapper égorger matar golpear apuñalar""",
    LexiconEntry(Role.INTENT): """
        will i'll we'll gonna going shall should want wanna
        werde werden vais allons veux voy vamos quiero""",
    LexiconEntry(Role.TARGET): """
        you you're your yourself yourselves he's she's they're him her them
        du dich dir euch tu toi te vous tú eres usted""",
    LexiconEntry(Role.NEGATION): """
        not no never nobody isn't aren't wasn't don't won't wouldn't
        nicht kein* nie pas jamais nunca""",
    LexiconEntry(Role.REPORTING): """
        said says told wrote called claimed shouted reported
        sagte nannte schrieb dit écrit dijo llamó escribió""",
}
_PUNCTUATION = {
    Role.QUOTE: '"“”„«»',
    Role.CLAUSE_END: ",;:—",
    Role.SENTENCE_END: ".!?…。",
    Role.LINE_END: "\n",
}
BUILT_IN_LEXICON: Lexicon = {
    **{
        term: entry
        for entry, terms in _BUILT_IN_TERMS.items()
        for term in terms.split()
    },
    **{
        mark: LexiconEntry(role)
        for role, marks in _PUNCTUATION.items()
        for mark in marks
    },
}

_SKIPPED, _IN_WORD, _ALONE = range(3)


@dataclass(frozen=True)
class Tokens:
    """Lowercase word and punctuation tokens of a batch of texts. Each text ends in a newline token.

    Attributes:
        distinct: The vocabulary of distinct tokens.
        numbers: Each token's index in `distinct`.
        owners: The index of the text that each token belongs to.
    """

    distinct: pa.Array
    numbers: np.ndarray
    owners: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words (runs of letters with any inner apostrophes) and punctuation marks."""
    normalized = pc.replace_substring(pc.utf8_lower(texts.cast(pa.string())), "’", "'")
    terminated = pc.binary_join_element_wise(normalized, "\n", "")
    code_points, offsets = text.code_points(terminated)
    char_classes = _build_char_class_table().take(code_points)
    apostrophes = np.flatnonzero(code_points == ord("'"))
    within_word = (char_classes[apostrophes - 1] == _IN_WORD) & (
        char_classes[apostrophes + 1] == _IN_WORD
    )
    char_classes[apostrophes[within_word]] = _IN_WORD

    starts = np.flatnonzero(
        (char_classes != np.roll(char_classes, 1)) | (char_classes == _ALONE)
    )
    data = text.flatten_bytes(terminated)[0]
    runs = text.unflatten_bytes(
        data, np.append(text.character_offsets(data)[starts], len(data))
    )
    is_token = char_classes[starts] != _SKIPPED
    tokens = runs.filter(is_token).dictionary_encode()
    text_idx = text.owners(np.searchsorted(starts[is_token], offsets))
    return Tokens(
        tokens.dictionary.cast(pa.string()), np.asarray(tokens.indices), text_idx
    )


def look_up(words: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's role and strength by exact match, falling back to the longest stem."""
    terms = pa.array(lexicon, pa.string())
    entries = [*lexicon.values(), LexiconEntry(Role.WORD)]
    stem_lengths = sorted(
        {len(term) - 1 for term in lexicon if term.endswith("*")}, reverse=True
    )
    term_idx = text.lookup_indices(words, terms)
    for length in stem_lengths:
        term_idx = np.where(
            term_idx < 0,
            text.lookup_indices(prefix_stems(words, length), terms),
            term_idx,
        )
    roles, strengths = zip(*entries, strict=True)
    return np.array(roles, np.uint8)[term_idx], np.array(strengths)[term_idx]


def prefix_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first `length` characters followed by `*`, or null for shorter words."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = np.where(
        text.categories() == text.CharCategory.LETTER, _IN_WORD, _SKIPPED
    ).astype(np.uint8)
    char_classes[[ord(mark) for marks in _PUNCTUATION.values() for mark in marks]] = (
        _ALONE
    )
    return char_classes
