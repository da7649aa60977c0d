"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or a text. The out-of-place
distance between a text and a language is the sum of the rank differences of the text's n-grams.

Training counts the n-grams of all input texts, pre-aggregating in each task before one small
shuffle. Prediction is a map-only step with the profiles broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.workers import (
    Batches,
    with_arrow_columns,
    preaggregate_counts,
    map_batches,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_WORD_BOUNDARY = 1
_NO_NGRAM = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A language's n-grams are first ranked in this many buckets, so no single task ranks them all.
_SHORTLISTS = 16

# N-grams take about 50 times the memory of their text, so they are generated in chunks.
_CHUNK_BYTES = 2**18

# Distinct n-gram hashes in ascending order, and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned n-gram profiles, one per language.

    Attributes:
        languages: Sorted language names.
        grams: 32-bit hashes of the n-grams that appear in any profile.
        ranks: Each n-gram's rank in each language, or -1. The last row is for unknown n-grams.
        size: Maximum number of n-grams per profile, and the penalty for a missing n-gram.
    """

    languages: list[str]
    grams: pd.Index
    ranks: np.ndarray
    size: int


def learn_profiles(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    profile_size: int = 1_000,
    max_languages: int = 300,
) -> LanguageProfiles:
    """Learn a profile for each language from the full text of all its documents.

    Rows with no language or no letters are ignored, and duplicate rows count each time. Frequency
    ties are broken by n-gram hash. More than `max_languages` languages raises `ValueError`, which
    bounds the broadcast size.
    """

    def count_ngrams_by_language(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                chunks = text.iter_chunks(texts, _CHUNK_BYTES)
                ngrams, counts = reduce(
                    _merge_counts,
                    (_count_ngrams(_hash_ngrams(chunk)[0]) for _, chunk in chunks),
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.table(columns, ["language", "gram", "n"])

    labelled = documents.select(
        F.col(language_column).cast("string").alias("language"),
        text.sanitize_text(text_column).alias("text"),
    ).where(F.col("language").isNotNull())
    counts = map_batches(
        labelled,
        lambda batches: preaggregate_counts(
            count_ngrams_by_language(batches), ["language", "gram"]
        ),
        "language string, gram long, n long",
    )
    totals = counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    top_per_bucket = _top_ngrams(
        totals, profile_size, "language", F.col("gram") % _SHORTLISTS
    )
    profiles = (
        _top_ngrams(top_per_bucket, profile_size, "language")
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"].alias(
                "grams"
            )
        )
        .orderBy("language")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")

    ngrams = pd.Index(
        sorted({ngram for row in profiles for ngram in row.grams}), dtype=np.uint32
    )
    ranks = np.full(
        (len(ngrams) + 1, len(profiles)), -1, np.min_scalar_type(-2 * profile_size)
    )
    for language_idx, row in enumerate(profiles):
        ranks[ngrams.get_indexer(row.grams), language_idx] = np.arange(len(row.grams))
    return LanguageProfiles(
        [row.language for row in profiles], ngrams, ranks, profile_size
    )


def identify_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    text_profile_size: int = 300,
) -> DataFrame:
    """Add `lang_pred`, the most similar language, and `lang_score`, its similarity from 0 to 1.

    A text's profile holds the `text_profile_size` most frequent n-grams of the full text. The
    score is 1 if they all have the same rank in the language, and 0 if none is in its profile.
    Ties go to the first language by name. A text that is null or has no letters gets `und` with
    score 0, as does every text if no language was learned. All rows are kept, including
    duplicates. Existing columns with the output names are overwritten.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def identify_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        language_profiles = broadcast_profiles.value
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        text_profiles = _text_profiles(texts, text_profile_size)
        nonempty_rows = [
            row for row, profile in enumerate(text_profiles) if len(profile)
        ]
        if language_profiles.languages and nonempty_rows:
            similarity = _profile_similarity(
                [text_profiles[row] for row in nonempty_rows], language_profiles
            )
            predictions[nonempty_rows] = np.array(language_profiles.languages, object)[
                similarity.argmax(axis=0)
            ]
            scores[nonempty_rows] = similarity.max(axis=0)
        return {"lang_pred": pa.array(predictions, pa.string()), "lang_score": scores}

    schema = "lang_pred string, lang_score double"
    return with_arrow_columns(
        documents, identify_batch, schema, text.sanitize_text(text_column)
    )


def is_recognised(min_score: float = 0.2) -> Column:
    """Return whether `identify_language` predicted a language with at least `min_score`."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)


def _top_ngrams(totals: DataFrame, size: int, *partition_by: str | Column) -> DataFrame:
    """Return the `size` most frequent n-grams in each group, with a 1-based `rank`."""
    rank = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(F.desc("n"), "gram")
    )
    return totals.withColumn("rank", rank).where(F.col("rank") <= size)


def _profile_similarity(
    text_profiles: list[np.ndarray], language_profiles: LanguageProfiles
) -> np.ndarray:
    """Return a language-by-text matrix of one minus the normalized out-of-place distance."""
    sizes = np.array([len(profile) for profile in text_profiles])
    starts = text.lengths_to_offsets(sizes)[:-1]
    ngram_idx = language_profiles.grams.get_indexer(np.concatenate(text_profiles))
    text_ranks = np.arange(len(ngram_idx)) - np.repeat(starts, sizes)
    distances = []
    for language_ranks in language_profiles.ranks.T:
        ranks = language_ranks[ngram_idx]
        rank_diffs = np.minimum(np.abs(ranks - text_ranks), language_profiles.size)
        distances.append(
            np.add.reduceat(
                np.where(ranks < 0, language_profiles.size, rank_diffs), starts
            )
        )
    return 1 - np.array(distances) / (sizes * language_profiles.size)


def _text_profiles(
    texts: pa.Array, size: int, chunk_bytes: int = _CHUNK_BYTES
) -> list[np.ndarray]:
    """Return the `size` most frequent n-grams of each full text, in rank order."""

    def iter_chunk_counts() -> Iterator[tuple[int, _NgramCounts]]:
        for first_row, chunk in text.iter_chunks(texts, chunk_bytes):
            ngrams, offsets = _hash_ngrams(chunk)
            yield from enumerate(
                (_count_ngrams(ngrams[a:b]) for a, b in pairwise(offsets.tolist())),
                first_row,
            )

    by_text = groupby(iter_chunk_counts(), itemgetter(0))
    return [
        _most_frequent(reduce(_merge_counts, map(itemgetter(1), group)), size)
        for _, group in by_text
    ]


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams starting at each character, and each text's row offsets.

    Words are lowercased runs of letters. An n-gram stays within one word and its boundary markers.
    """
    code_points, offsets = text.code_points(pc.utf8_lower(texts))
    letters = np.where(
        text.categories().take(code_points) == text.CharCategory.LETTER,
        code_points,
        _WORD_BOUNDARY,
    )
    pad_positions = np.append(
        offsets[:-1], np.full(_MAX_NGRAM_LENGTH, len(code_points))
    )
    symbols = np.insert(letters, pad_positions, _WORD_BOUNDARY)
    is_letter = symbols != _WORD_BOUNDARY

    num_rows = len(symbols) - _MAX_NGRAM_LENGTH
    ngrams = np.empty((num_rows, _MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros(num_rows, np.uint32)
    within_word = is_letter[:num_rows]
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ hashes >> np.uint32(15) ^ symbols[shift : shift + num_rows]
        ) * _HASH_MULTIPLIER
        if shift == 1:
            within_word = within_word | is_letter[1 : 1 + num_rows]
        elif shift > 1:
            within_word = within_word & is_letter[shift - 1 : shift - 1 + num_rows]
        ngrams[:, shift] = hashes * within_word
    return ngrams, offsets + np.arange(len(offsets))


def _count_ngrams(ngrams: np.ndarray) -> _NgramCounts:
    sorted_ngrams = np.append(np.uint32(_NO_NGRAM), ngrams)
    sorted_ngrams.sort()
    starts = np.flatnonzero(sorted_ngrams[1:] != sorted_ngrams[:-1]) + 1
    return (
        sorted_ngrams[starts],
        np.append(starts[1:], len(sorted_ngrams))[: len(starts)] - starts,
    )


def _merge_counts(one: _NgramCounts, other: _NgramCounts) -> _NgramCounts:
    ngrams, inverse = np.unique(np.append(one[0], other[0]), return_inverse=True)
    return ngrams, np.bincount(inverse, np.append(one[1], other[1])).astype(np.int64)


def _most_frequent(ngram_counts: _NgramCounts, size: int) -> np.ndarray:
    ngrams, counts = ngram_counts
    # Pack the negated count above the 32-bit hash so that the most frequent n-grams sort first.
    return np.sort(-counts << 32 | ngrams)[:size].astype(np.uint32)
