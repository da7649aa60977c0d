"""Encoding, decoding and token counting match the reference tokenizer libraries."""

import hashlib
import os
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import documents, invalid_utf8, edge_case_rows, plan_nodes
from ticketloom.llm import bpe, codec, queries
from ticketloom.llm.pretokenize import pretokenize
from ticketloom.llm.token_counts import TokenCountCache, count_tokens

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_vocabulary(queries.ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def merges():
    return queries.load_vocabulary(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def true_ids(ranks):
    encoding = tiktoken.Encoding(
        "t", pat_str=PATTERN, mergeable_ranks=ranks.ids, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.COUNTING_VOCABULARY}"
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text("''  \n stmdrvellSxé1²!😀", max_size=14), max_size=5))
def test_pretokenize_matches_reference_regex(texts):
    pretokens, offsets = pretokenize(pa.array(["unused", *texts], pa.string())[1:])
    actual = [
        [pretoken.decode() for pretoken in pretokens[a:b].to_pylist()]
        for a, b in pairwise(offsets)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_code_point_classification_matches_tiktoken(ranks, true_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    pretokens, _ = pretokenize(pa.array([text]))
    assert codec.Codec(ranks).encode(pretokens).values.to_pylist() == true_ids(text)


def test_encodes_short_and_long_pretokens_with_a_small_cache(
    ranks, true_ids, monkeypatch
):
    monkeypatch.setattr(codec, "_CACHED_PRETOKENS", 5)
    encoder = codec.Codec(ranks)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text("aaathe日", min_size=1, max_size=90), max_size=8))
    def check(words):
        encoded = encoder.encode(pa.array(words, pa.large_binary()))
        assert encoded.to_pylist() == [true_ids(word) for word in words]

    check()


def test_edge_case_texts_round_trip_with_offsets(spark, ranks, true_ids):
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, edge_case_rows()), ranks), ranks
    )
    assert "Exchange" not in plan_nodes(round_trip_df)
    token_lengths = {token_id: len(token) for token, token_id in ranks.ids.items()}
    rows = round_trip_df.collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row.token_ids == true_ids(row.text)
        assert row.token_ends == list(accumulate(map(token_lengths.get, row.token_ids)))
        assert row.decoded == (row.text or "").encode()
        assert row.score == {"a": 1}


def test_replaces_invalid_utf8_and_skips_unknown_ids(spark, ranks, true_ids):
    assert bpe.encode(invalid_utf8(spark), ranks).first().token_ids == true_ids("a�b")
    rows = [(None,), ([],), ([-1, None, *true_ids("kept"), 10**6],)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), ranks
    )
    assert [row.decoded for row in decoded.collect()] == [b"", b"", b"kept"]


def test_token_count_cache_has_no_false_hits():
    seen = [b"a", b"a\0", b"12345678", b"123456789012345", b"1234567890123456"]
    unseen = [b"a\0\0", b"1234567", b"123456789012344", b"1234567890123457"]
    cache = TokenCountCache(pa.array(seen), np.arange(1, 6), bits=12)
    assert cache.look_up(pa.array(seen + unseen)).tolist() == [
        1,
        2,
        3,
        4,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("table", [{}, {"table_bits": 2}, {"surveyed_documents": 0}])
def test_counts_do_not_depend_on_cache_settings(spark, merges, true_count, table):
    counts_df = count_tokens(documents(spark, edge_case_rows()), merges, **table)
    assert "Exchange" not in plan_nodes(counts_df)
    expected = [
        (key, len((text or "").encode()), true_count(text))
        for key, text in edge_case_rows()
    ]
    assert_same_rows(
        rows_of(counts_df.select("doc_id", "n_bytes", "n_tokens")), expected
    )


def test_empty_input_returns_no_rows(spark, ranks, merges):
    assert bpe.encode(documents(spark, []), ranks, round_trip=True).collect() == []
    assert count_tokens(documents(spark, []), merges).collect() == []


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        queries.load_vocabulary("word_bpe_49k.json")


def test_stored_documents_match_reference_tokenizers(
    spark, data_dir, true_ids, true_count
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    folder = f"{data_dir}/sf0.001"
    digests = []
    counts = []
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        key, text = row["doc_id"], row["text"]
        ids, count = true_ids(text), true_count(text)
        digests.append((key, len(ids), digest(",".join(map(str, ids))), digest(text)))
        counts.append((key, len(text.encode()), count, count > 1024))
    assert_same_rows(rows_of(queries.bpe_round_trip(spark, folder)), digests)
    assert_same_rows(rows_of(queries.token_counts(spark, folder)), counts)
