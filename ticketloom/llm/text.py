"""Convert batches of texts to flat arrays of bytes, code points or words."""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]

_SEARCH_WINDOW_BYTES = 2**12


class CharCategory(IntEnum):
    """Coarse Unicode character categories."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE_SPACE = 3


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


@cache
def categories() -> np.ndarray:
    """Return a lookup table from code point to `CharCategory`.

    Arrow's Unicode tables are used because they are as new as those of the tokenizer libraries;
    Python's own lag behind, which would split recently encoded letters differently.
    """
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = unflatten_bytes(
        data, np.append(character_offsets(data), len(data))
    ).cast(pa.large_string())
    table = np.full(len(points), CharCategory.OTHER, np.uint8)
    table[np.asarray(pc.utf8_is_alpha(characters))] = CharCategory.LETTER
    table[np.asarray(pc.utf8_is_numeric(characters))] = CharCategory.NUMBER
    table[_WHITE_SPACE] = CharCategory.WHITE_SPACE
    return table


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text."""
    binary = texts.cast(pa.large_binary())
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive chunks of about `chunk_bytes`, each with the index of its first text.

    A text can span multiple chunks, but is only ever split before a space or a line feed.
    """
    data, offsets = flatten_bytes(texts)
    start = first_row = 0
    while first_row < len(texts):
        stop_row = min(int(np.searchsorted(offsets, start + chunk_bytes)), len(texts))
        end = _find_next_whitespace(data[: offsets[stop_row]], start + chunk_bytes)
        yield first_row, unflatten_bytes(
            data, offsets[first_row : stop_row + 1].clip(start, end)
        ).cast("large_string")
        start = end
        first_row = stop_row if end == offsets[stop_row] else stop_row - 1


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets delimiting each text."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts)
    )


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Return the offsets delimiting consecutive segments of the given lengths."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return np.asarray(pc.index_in(values, value_set.cast(values.type)).fill_null(-1))


def split_words_with_terminator(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, split on ASCII whitespace and end each text's words with an empty string."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _find_next_whitespace(data: np.ndarray, start: int) -> int:
    """Return the offset of the first space or line feed at or after `start`, or else `len(data)`."""
    for window_start in range(start, len(data), _SEARCH_WINDOW_BYTES):
        is_whitespace = np.isin(
            data[window_start : window_start + _SEARCH_WINDOW_BYTES], list(b" \n")
        )
        if is_whitespace.any():
            return window_start + int(is_whitespace.argmax())
    return len(data)
