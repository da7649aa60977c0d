"""Byte-level BPE encoding and decoding as map-only transformations (no shuffle).

Each batch of texts is split into pre-tokens with vectorized operations (`pretokenize`). Distinct
pre-tokens are looked up in the worker's cache, and cache misses are encoded by applying the BPE
merges (`codec`). Only the vocabulary is broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.codec import Codec
from ticketloom.llm.pretokenize import pretokenize
from ticketloom.llm.vocabulary import Vocabulary
from ticketloom.llm.workers import with_arrow_columns


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and `token_ends`, the end offset of each token in the UTF-8 text.

    The offsets map any token span back to its bytes without the vocabulary. With `round_trip`,
    the same task also decodes the ids into the binary column `decoded`, so they can be verified
    without a second transfer to Python.

    Texts are never truncated, and special tokens are encoded as ordinary text. A null or empty text
    has no tokens. All rows are preserved, including duplicates. Existing columns with the output
    names are overwritten.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        codec = broadcast_codec.value
        pretokens, pretoken_offsets = pretokenize(texts)
        ids_by_pretoken = codec.encode(pretokens)
        ids = np.asarray(ids_by_pretoken.values)
        offsets = np.asarray(ids_by_pretoken.offsets)[pretoken_offsets]
        byte_offsets = text.lengths_to_offsets(codec.token_bytes.take(ids))
        token_ends = byte_offsets[1:] - np.repeat(
            byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        columns = {
            "token_ids": id_lists,
            "token_ends": pa.ListArray.from_arrays(
                offsets, token_ends.astype(np.int32)
            ),
        }
        return columns | {"decoded": codec.decode(id_lists)} if round_trip else columns

    schema = "token_ids array<int>, token_ends array<int>"
    if round_trip:
        schema += ", decoded binary"
    return with_arrow_columns(
        documents, encode_batch, schema, text.sanitize_text(text_column)
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, overwriting any existing column of that name.

    The column is binary because a token sequence can end in the middle of a character. A null list
    decodes to empty bytes, and null or out-of-vocabulary ids are skipped.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def decode_batch(id_lists: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": broadcast_codec.value.decode(id_lists)}

    return with_arrow_columns(df, decode_batch, "decoded binary", F.col(ids_column))
