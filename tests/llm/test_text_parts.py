"""Processing long texts in chunks does not change the results."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketloom.llm.language import _text_profiles
from ticketloom.llm.text import iter_chunks

BATCHES = st.lists(st.text("abÉİ日😀1. \n", max_size=40), max_size=6)


@settings(deadline=None)
@given(BATCHES, st.integers(1, 30))
def test_chunks_preserve_text_and_word_boundaries(texts, chunk_bytes):
    pieces_by_text = [[] for _ in texts]
    for start_index, chunk in iter_chunks(
        pa.array(["skipped", *texts])[1:], chunk_bytes
    ):
        for index, piece in enumerate(chunk.to_pylist(), start_index):
            pieces_by_text[index].append(piece)
    assert (
        all(pieces_by_text) and ["".join(pieces) for pieces in pieces_by_text] == texts
    )
    assert [" ".join(pieces).split() for pieces in pieces_by_text] == [
        text.split() for text in texts
    ]


def test_long_text_is_split_into_small_chunks():
    sizes = [
        len(chunk[0].as_py())
        for _, chunk in iter_chunks(pa.array(["word " * 1_000]), 100)
    ]
    assert sum(sizes) == 5_000 and max(sizes) < 105


@settings(deadline=None)
@given(BATCHES, st.integers(1, 30))
def test_profiles_do_not_depend_on_chunk_size(texts, chunk_bytes):
    chunked, unchunked = (
        _text_profiles(pa.array(texts, pa.string()), 300, n)
        for n in (chunk_bytes, 10**6)
    )
    assert list(map(list, chunked)) == list(map(list, unchunked)) and len(
        chunked
    ) == len(texts)
