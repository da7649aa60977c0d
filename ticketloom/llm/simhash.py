"""Near-duplicate text detection using SimHash with a pigeonring filter (Qin and Xiao, 2018).

Each 64-bit fingerprint is split into `m` segments that form a ring. If two fingerprints differ in
at most `d` bits, there is a starting segment from which every chain of `l` consecutive segments
differs in at most `l * d / m` bits. The chain that allows no differing bits is the join key, longer
chains prune the candidate pairs, and the full Hamming distance verifies each match.

Texts are read once and never shuffled. Identical fingerprints are deduplicated into one node up
front, skewed keys are split into tiles, and candidate pairs are enumerated only inside the join.
The output is a graph of distinct fingerprints with bounded degree: at most 2,080 for two bits.
"""

from functools import reduce
from itertools import repeat
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.linking import assign_duplicate_components, tile_buckets
from ticketloom.llm.rows import distinct_rows, row_key
from ticketloom.llm.workers import with_arrow_columns
from ticketloom.operators.skew import skew_join
from ticketloom.sources.scratch import Scratch, materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42


def add_fingerprint(
    documents: DataFrame, text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a SimHash `fingerprint` column: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words`
    is treated as a single shingle. Null texts and texts without words get the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"fingerprint": _majority_bits(*_shingle_hashes(texts, shingle_words))}

    return with_arrow_columns(
        documents,
        fingerprint_batch,
        "fingerprint long",
        text.sanitize_text(text_column),
    )


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_rows: int = 2_000,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts without
    words are duplicates of each other. Duplicate input rows are preserved. Rows with null ids are
    matched normally, and `component_id` is null only if every id in the component is null. Other
    columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    indexed = texts.withColumn("row", F.monotonically_increasing_id())
    fingerprints = materialize(
        add_fingerprint(indexed, "text", shingle_words).drop("text")
    )
    with Scratch(documents.sparkSession, "simhash") as scratch:
        grouped = fingerprints.groupBy(F.col("fingerprint").alias("node"))
        nodes = scratch.keep(
            grouped.agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        )
        edges = find_hamming_pairs(nodes, max_distance, tile_rows, scratch)
        components = assign_duplicate_components(nodes, edges, scratch)
        components = materialize(
            components.selectExpr("node AS fingerprint", "component_id")
        )
    return skew_join(fingerprints, components, ["fingerprint"], ["row"]).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component from `find_near_duplicates`.

    The row with the minimum id (nulls last) is kept, and only once even if it has exact duplicates.
    """
    keyed_texts = documents.select(row_key(documents, id_column), text_column).toDF(
        "key", "text"
    )
    components = find_near_duplicates(
        keyed_texts, "key", "text", shingle_words, max_distance
    )
    canonical_keys = components.select(F.col("component_id").alias("key")).distinct()
    return (
        distinct_rows(documents, id_column).join(canonical_keys, "key").select("row.*")
    )


def find_hamming_pairs(
    nodes: DataFrame, max_distance: int, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Find all pairs `(a, b)` of distinct 64-bit `node` values within `max_distance` bits.

    A pair is emitted once for each starting segment whose chains all meet their distance limits.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}")
    # With this many segments, a chain of two allows no differing bits and can be an equi-join key.
    num_segments = 2 * max_distance + 1
    chain_lengths = range(min(2, num_segments), num_segments + 1)
    masks = {
        n: F.lit(
            [_segment_mask(start, n, num_segments) for start in range(num_segments)]
        )
        for n in chain_lengths
    }
    start = F.col("start")

    entries = nodes.select(
        "node", F.explode(F.lit(list(range(num_segments)))).alias("start")
    )
    entries = entries.withColumn(
        "opening", F.col("node").bitwiseAND(masks[chain_lengths[0]][start])
    )
    join_keys = ["start", "opening", "low", "high"]
    tiled = tile_buckets(entries, join_keys[:2], tile_rows, scratch)
    left = tiled.where("part = low").select(*join_keys, F.col("node").alias("a"))
    right = tiled.where("part = high").select(*join_keys, F.col("node").alias("b"))

    differing_bits = F.col("a").bitwiseXOR(F.col("b"))
    # The last chain covers the whole ring, so it checks the full Hamming distance.
    chain_filters = [
        F.bit_count(differing_bits.bitwiseAND(masks[n][start]))
        <= n * max_distance // num_segments
        for n in chain_lengths[1:]
    ]
    condition = reduce(and_, chain_filters, F.expr("low < high OR a < b"))
    return left.join(right, join_keys).where(condition).select("a", "b")


def _segment_mask(start: int, length: int, num_segments: int) -> np.int64:
    """Return the bitmask for `length` consecutive ring segments, beginning at segment `start`."""
    in_chain = [
        (bit * num_segments // _FINGERPRINT_BITS - start) % num_segments < length
        for bit in range(_FINGERPRINT_BITS)
    ]
    return np.packbits(in_chain, bitorder="little").view("<i8")[0]


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, and the offsets that delimit each text's hashes."""
    words = text.split_words_with_terminator(texts.cast(pa.string()))
    # Each word is followed by exactly one space, so a shingle is a contiguous slice of these bytes.
    joined_bytes = text.flatten_bytes(pc.binary_join(words, " "))[0]
    word_starts = np.append(0, np.flatnonzero(joined_bytes == ord(" ")) + 1)
    word_counts = np.asarray(pc.list_value_length(words)) - 1
    widths = np.minimum(word_counts, shingle_words)
    offsets = text.lengths_to_offsets(
        np.where(word_counts > 0, word_counts - widths + 1, 0)
    )

    text_indices = text.owners(offsets)
    first_words = (
        np.arange(offsets[-1])
        + (text.lengths_to_offsets(word_counts) - offsets)[text_indices]
    )
    starts = word_starts[first_words]
    ends = word_starts[first_words + widths[text_indices]] - 1
    data = joined_bytes.tobytes()
    shingles = (
        data[start:end] for start, end in zip(starts.data, ends.data, strict=True)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of the hashes in each group delimited by `offsets`."""
    counts = np.diff(offsets)
    non_empty = np.flatnonzero(counts)
    votes = np.zeros((len(counts), 8, 8), np.int64)
    for byte, values in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        bits = values >> np.arange(8, dtype=np.uint8)[:, None] & 1
        votes[non_empty, byte] = np.add.reduceat(
            bits, offsets[non_empty], 1, np.uint32
        ).T
    return np.packbits(2 * votes > counts[:, None, None], bitorder="little").view("<i8")
