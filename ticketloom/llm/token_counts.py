"""Exact token counts from a two-tier map-side lookup.

The hundred thousand most frequent pre-tokens cover most of a corpus. Their token counts are
broadcast in a fixed-size hash table, which a task probes for a whole batch at once. Misses are
encoded through the worker's cache. No pre-token is ever shuffled.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.codec import Codec
from ticketloom.llm.pretokenize import pretokenize
from ticketloom.llm.vocabulary import Vocabulary
from ticketloom.llm.workers import Batches, with_arrow_columns, map_batches

_SAMPLE_TASKS = 4
_SEED = 1

# A key is two 64-bit words: up to 15 bytes of a pre-token, and its length.
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    table_bits: int = 18,
    surveyed_documents: int = 8_000,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, the full length of each text in UTF-8 bytes and in tokens.

    The cache has `2**table_bits` slots of 17 bytes, populated from a random sample of about
    `surveyed_documents` documents. Its contents affect only performance, never the counts.

    Each of the vocabulary's special strings counts as one token, and no special tokens are added.
    Null or empty texts have a count of 0. All rows are preserved, including duplicates; existing
    columns with the output names are replaced.
    """
    context = documents.sparkSession.sparkContext
    codec = context.broadcast(Codec(vocabulary))
    fraction = min(1.0, surveyed_documents / max(documents.count(), 1))
    sample = (
        documents.select(text_column)
        .sample(fraction, _SEED)
        .select(text.sanitize_text(text_column))
    )
    count_cache = context.broadcast(_build_count_cache(sample, codec, table_bits))

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        segments, segment_offsets = _split_on_separators(
            texts, codec.value.vocabulary.special_strings
        )
        pretokens, pretoken_offsets = pretokenize(segments)
        token_counts = count_cache.value.look_up(pretokens)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = pc.list_value_length(
            codec.value.encode(pretokens.take(misses))
        )
        non_special_counts = np.diff(
            text.lengths_to_offsets(token_counts)[pretoken_offsets[segment_offsets]]
        )
        return {
            "n_tokens": non_special_counts + np.diff(segment_offsets) - 1,
            "n_bytes": _byte_lengths(texts),
        }

    schema = "n_bytes long, n_tokens long"
    return with_arrow_columns(
        documents, count_batch, schema, text.sanitize_text(text_column)
    )


class TokenCountCache:
    """A fixed-size hash table of token counts for frequent pre-tokens.

    Each slot stores the pre-token itself rather than its hash, so there are no false positives.
    On a collision, the first pre-token in the input keeps the slot.
    """

    def __init__(
        self, pretokens: pa.Array, token_counts: np.ndarray, bits: int
    ) -> None:
        self._shift = np.uint64(64 - bits)
        self._heads, self._tails = np.zeros((2, 2**bits), np.uint64)
        self._lengths = np.zeros(2**bits, np.uint8)
        cacheable = np.flatnonzero(
            np.asarray(pc.binary_length(pretokens)) <= _KEY_BYTES
        )
        heads, tails, slots = self._locate(pretokens.take(cacheable))
        slots, first_indices = np.unique(slots, return_index=True)
        self._heads[slots], self._tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        self._lengths[slots] = token_counts[cacheable[first_indices]]

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a cache miss."""
        heads, tails, slots = self._locate(pretokens)
        is_hit = (self._heads.take(slots) == heads) & (self._tails.take(slots) == tails)
        return (self._lengths.take(slots) * is_hit).astype(np.int64)

    def _locate(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text.flatten_bytes(pretokens)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
        padded = np.append(data, np.zeros(16, np.uint8))
        uint64_view = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
        heads = uint64_view[starts] & _LOW_BYTE_MASKS.take(np.minimum(sizes, 8))
        tails = uint64_view[starts + 8] & _LOW_BYTE_MASKS.take(np.clip(sizes - 8, 0, 7))
        tails |= sizes.astype(np.uint64) << np.uint64(56)
        slots = ((heads ^ tails * _HASH_MULTIPLIER) * _HASH_MULTIPLIER) >> self._shift
        return heads, tails, slots.astype(np.intp)


def _build_count_cache(
    sample: DataFrame, codec: Broadcast, bits: int
) -> TokenCountCache:
    """Build the cache using a few tasks, each emitting at most one pre-token per two slots."""

    def rank_by_frequency(counts: pa.Table, keys: list[str]) -> pa.Table:
        totals = counts.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return totals.rename_columns({"n_sum": "n"}).sort_by([("n", "descending")])

    def find_top_pretokens(batches: Batches) -> Batches:
        top_pretokens = pa.schema(
            {"pretoken": pa.binary(), "n": pa.int64()}
        ).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                pc.value_counts(pretokenize(batch[0])[0]).flatten(), ["pretoken", "n"]
            )
            combined = pa.concat_tables(
                [top_pretokens, batch_counts.cast(top_pretokens.schema)]
            )
            top_pretokens = rank_by_frequency(combined, ["pretoken"]).slice(
                0, 2**bits // 2
            )
        for batch in top_pretokens.to_batches():
            token_counts = pc.list_value_length(codec.value.encode(batch["pretoken"]))
            yield batch.append_column("length", token_counts)

    schema = "pretoken binary, n long, length long"
    partial_counts = map_batches(
        sample.repartition(_SAMPLE_TASKS), find_top_pretokens, schema
    ).where(F.col("n") > 1)
    ranked = rank_by_frequency(partial_counts.toArrow(), ["pretoken", "length"])
    return TokenCountCache(
        ranked["pretoken"].combine_chunks(), ranked["length"].to_numpy(), bits
    )


def _split_on_separators(
    texts: pa.Array, separators: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split on separators, longest match first, and return the segments and per-text offsets."""
    if not separators:
        return texts, np.arange(len(texts) + 1)
    pattern = "|".join(map(re.escape, sorted(separators, key=len, reverse=True)))
    segments = pc.split_pattern_regex(texts, pattern)
    return segments.flatten(), text.lengths_to_offsets(pc.list_value_length(segments))


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts), np.int64)
