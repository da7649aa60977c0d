"""Text scoring with a Brown class-based bigram model.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Transition
probabilities are interpolated with the class priors (Witten-Bell). Emission probabilities use
add-one smoothing, with one unknown word per class.

Exchange clustering (`word_classes`) first fits the classes on the most frequent words, with all
other words grouped into suffix buckets. A further exchange step then reassigns each bucketed word
based on its own neighbours, regardless of rank. Only singletons keep their bucket's class: one
occurrence is too little evidence, and they serve as a proxy for unknown words, which are also
classified by suffix.

Every word has an exact count and a class. The vocabulary grows with the corpus, so it stays in a
DataFrame: a bounded head of frequent words is broadcast, and only tail words require a join.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.word_classes import BOUNDARY, MIN_GAIN, Clustering, cluster
from ticketloom.llm.workers import (
    Batches,
    with_arrow_columns,
    preaggregate_counts,
    map_batches,
)
from ticketloom.operators.skew import skew_join
from ticketloom.sources.scratch import Scratch, materialize

_END_TOKEN = ""
_SUFFIX_LENGTH = 3
_SUFFIX_BUCKETS = 2_048

_COMPACTION_THRESHOLD_TOKENS = 1_500_000
_MOVE_BATCH_ROWS = 1_024

# A word's neighbour counts are serialized as these records for the shuffle. There is one cell per
# following class and one for the word following itself, then the same for the preceding token.
_CELL_DTYPE = np.dtype([("cell", "<u2"), ("n", "<u4")])


@dataclass(frozen=True)
class Head:
    """The end token followed by the most frequent words, in descending order of frequency.

    The clustering units are these words followed by the suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Head":
        return cls(table["word"].combine_chunks(), table["n"].to_numpy())

    def read(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Tokenize texts and return the tokens, their head indices (-1 if absent) and unit ids."""
        tokens = text.split_words_with_terminator(texts)
        head_indices = text.lookup_indices(tokens.values, self.words)
        units = head_indices.astype(np.int64)
        is_tail = head_indices < 0
        units[is_tail] = len(self.words) + _suffix_buckets(
            tokens.values.filter(is_tail)
        )
        return tokens, head_indices, units


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    Attributes:
        vocabulary: Materialized `(word, n, class)` for each distinct token. The end token is the
            empty string.
        head: The most frequent words in the vocabulary.
        classes: The class of each unit of the head. Unknown words use their suffix bucket's class.
        steps: The log10 probability of an unseen word, indexed by previous and current class.
            A word seen `n` times is `n + 1` times as likely.
        tokens: The number of training tokens.
        distinct: The number of distinct training tokens.
    """

    vocabulary: DataFrame
    head: Head
    classes: np.ndarray
    steps: np.ndarray
    tokens: int
    distinct: int


def train_class_model(
    documents: DataFrame,
    text_column: str = "text",
    classes: int = 64,
    clustered_words: int = 8_192,
    passes: int = 8,
    broadcast_words: int = 2**18,
) -> ClassModel:
    """Count all words and bigrams in the documents, and cluster the words into `classes` classes.

    The classes are fitted on up to `clustered_words` words over `passes` passes, each updating half
    of them. Every remaining word seen more than once then gets its own exchange step. Up to
    `max(broadcast_words, clustered_words)` words are broadcast and scored without a join, which
    does not affect the scores. A null or empty text contains only the end token, and duplicate rows
    are each counted.
    """
    texts = documents.select(text.sanitize_text(text_column).alias("text"))
    with Scratch(documents.sparkSession, "words") as scratch:
        top_words = Head.of(
            _most_frequent(scratch.keep(_count_words(texts)), clustered_words)
        )
    initial = cluster(
        _count_bigrams(texts, top_words),
        len(top_words.words) + _SUFFIX_BUCKETS,
        classes,
        passes,
    )
    moves = materialize(_propose_moves(texts, top_words, initial))

    for vocabulary in _backtrack_moves(moves):
        head_table = _most_frequent(vocabulary, max(broadcast_words, clustered_words))
        head = Head.of(head_table)
        unit_classes = np.append(
            head_table["class"].to_numpy(), initial.classes[-_SUFFIX_BUCKETS:]
        )
        unit_classes = unit_classes.astype(np.min_scalar_type(classes))
        transitions = _count_class_bigrams(
            texts, vocabulary, head, unit_classes, classes + 1
        )
        if (
            Clustering(unit_classes, transitions).log_likelihood
            > initial.log_likelihood
        ):
            break

    words_per_class = np.zeros(classes + 1)
    for class_id, count in vocabulary.groupBy("class").count().collect():
        words_per_class[class_id] = count
    return ClassModel(
        vocabulary=vocabulary,
        head=head,
        classes=unit_classes,
        steps=_transition_log_probs(transitions, words_per_class),
        tokens=int(transitions.sum()),
        distinct=int(words_per_class.sum()),
    )


def score_texts(
    documents: DataFrame,
    model: ClassModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the whole text. `base_score` is the equivalent under an
    add-one unigram model with the same counts. A null or empty text contains only the end token. A
    model trained on an empty corpus treats every token as unknown. Rows with null or duplicate ids
    are scored independently, and other columns are ignored.
    """
    log_probs = model.steps
    class_dtype = model.classes.dtype

    def score_transitions(
        default_classes: pa.Array, overrides: pa.Array
    ) -> dict[str, np.ndarray]:
        classes, offsets = _token_classes(default_classes, overrides, class_dtype)
        # The previous text's end token doubles as the start token of the next text.
        return {
            "stepped": np.add.reduceat(
                log_probs[np.roll(classes, 1), classes], offsets[:-1]
            )
        }

    texts = documents.select(id_column, text.sanitize_text(text_column)).toDF(
        "id", "text"
    )
    scratch = Scratch(documents.sparkSession, "scores")
    tokens = _look_up_tokens(
        texts, model.vocabulary, model.head, model.classes, scratch
    )
    n_tokens = F.col("n_tokens")
    log_count_sum = F.col("counted")
    score = log_count_sum + F.col("stepped")
    return with_arrow_columns(
        tokens, score_transitions, "stepped double", F.col("guessed"), F.col("found")
    ).select(
        F.col("id").alias(id_column),
        n_tokens,
        F.col("known").alias("n_known"),
        (
            log_count_sum - n_tokens * math.log10(model.tokens + model.distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _look_up_tokens(
    texts: DataFrame,
    vocabulary: DataFrame,
    head: Head,
    classes: np.ndarray,
    scratch: Scratch,
) -> DataFrame:
    """Look up each text's tokens in the vocabulary and replace `text` with the results.

    `n_tokens` is the token count, `known` the in-vocabulary token count, and `counted` the sum of
    log10(n + 1) over the tokens. `guessed` holds each token's default class, from the head or its
    suffix bucket. `found` holds the overrides: the position and actual class of each known tail
    word. See `_token_classes`.
    """
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast((head, classes))

    def look_up_batch(batch: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        head, classes = broadcast_lookup.value
        tokens, head_indices, units = head.read(batch)
        offsets = np.asarray(tokens.offsets, np.int64)
        is_tail = head_indices < 0
        counts = np.where(is_tail, 0, head.counts[head_indices])
        tail_offsets = text.lengths_to_offsets(is_tail)[offsets]
        tail_positions = np.flatnonzero(is_tail) - offsets[text.owners(tail_offsets)]
        default_classes = text.unflatten_bytes(
            classes[units].view(np.uint8), offsets * classes.itemsize
        )
        return {
            "n_tokens": np.diff(offsets),
            "known": np.add.reduceat(counts > 0, offsets[:-1]),
            "counted": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            "guessed": default_classes.cast(pa.binary()),
            "position": pa.ListArray.from_arrays(
                tail_offsets, tail_positions.astype(np.int32)
            ),
            "word": pa.ListArray.from_arrays(
                tail_offsets, tokens.values.filter(is_tail)
            ),
        }

    schema = (
        "n_tokens long, known long, counted double, guessed binary,"
        " position array<int>, word array<string>"
    )
    with_row_ids = texts.withColumn("row", F.monotonically_increasing_id())
    head_stats = scratch.keep(
        with_arrow_columns(with_row_ids, look_up_batch, schema, F.col("text")).drop(
            "text"
        )
    )

    tail_words = head_stats.select("row", F.inline(F.arrays_zip("position", "word")))
    matched = skew_join(
        tail_words,
        vocabulary,
        ["word"],
        ["row", "position"],
        "inner",
        shaped_like=tail_words,
    )
    tail_stats = matched.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("more_counted"),
        F.collect_list(F.expr("shiftleft(bigint(position), 32) + class")).alias(
            "found"
        ),
    )
    totals = {
        "known": F.col("known") + F.coalesce("more_known", F.lit(0)),
        "counted": F.col("counted") + F.coalesce("more_counted", F.lit(0.0)),
    }
    return (
        head_stats.drop("position", "word")
        .join(tail_stats, "row", "left")
        .withColumns(totals)
    )


def _token_classes(
    default_classes: pa.Array, overrides: pa.Array, class_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the overrides and return the flattened token classes with per-text offsets."""
    data, offsets = text.flatten_bytes(default_classes)
    classes = data.view(class_dtype).astype(np.int64)
    offsets = offsets // class_dtype.itemsize
    positions, actual_classes = np.divmod(np.asarray(overrides.flatten()), 2**32)
    starts = np.repeat(
        offsets[:-1], np.asarray(pc.list_value_length(overrides).fill_null(0))
    )
    classes[starts + positions] = actual_classes
    return classes, offsets


def _count_words(texts: DataFrame) -> DataFrame:
    """Return `(word, n)` for each distinct token."""

    def count_partition(batches: Batches) -> Batches:
        batch_counts = (
            pc.value_counts(text.split_words_with_terminator(batch[0]).values)
            for batch in batches
        )
        return preaggregate_counts(
            (pa.table(partial.flatten(), ["word", "n"]) for partial in batch_counts),
            ["word"],
        )

    counts = map_batches(texts, count_partition, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _count_bigrams(texts: DataFrame, head: Head) -> DataFrame:
    """Return `(first, second, n)` for each unit bigram, with a boundary token before each text."""
    broadcast_head = texts.sparkSession.sparkContext.broadcast(head)

    def count_pairs(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            _, _, units = broadcast_head.value.read(batch[0])
            pair_counts = np.unique(np.roll(units, 1) << 32 | units, return_counts=True)
            yield pa.table(pair_counts, ["pair", "n"])

    schema = "pair long, n long"
    counts = map_batches(
        texts,
        lambda batches: preaggregate_counts(count_pairs(batches), ["pair"]),
        schema,
    )
    totals = counts.groupBy("pair").agg(F.sum("n").alias("n"))
    return totals.selectExpr(
        "int(pair >> 32) AS first", f"int(pair % {2**32}) AS second", "n"
    )


def _count_class_bigrams(
    texts: DataFrame,
    vocabulary: DataFrame,
    head: Head,
    classes: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Return the class transition count matrix, using each word's class from the vocabulary."""
    class_dtype = classes.dtype

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_classes * n_classes, np.int64)
        for batch in batches:
            class_ids, _ = _token_classes(batch["guessed"], batch["found"], class_dtype)
            counts += np.bincount(
                np.roll(class_ids, 1) * n_classes + class_ids,
                minlength=n_classes * n_classes,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    with Scratch(texts.sparkSession, "classes") as scratch:
        tokens = _look_up_tokens(texts, vocabulary, head, classes, scratch)
        partial_counts = map_batches(
            tokens.select("guessed", "found"), count_partition, "cell long, n long"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    transitions = np.zeros((n_classes, n_classes))
    transitions.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return transitions


def _count_neighbours(
    texts: DataFrame, head: Head, clustering: Clustering
) -> DataFrame:
    """Return partial neighbour counts `(word, cells)` for tail words; a word may span many rows."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (head, clustering.classes)
    )
    n_classes = len(clustering.transitions)
    n_cells = 2 * (n_classes + 1)

    def extract_neighbours(batch: pa.Array) -> pa.Table:
        head, classes = broadcast_lookup.value
        tokens, head_indices, units = head.read(batch)
        positions = np.flatnonzero(head_indices < 0)
        words = tokens.values.take(positions)
        equals_next = np.asarray(pc.equal(words, tokens.values.take(positions + 1)))
        after = np.where(equals_next, n_classes, classes[units[positions + 1]])
        before = (
            n_classes
            + 1
            + np.where(
                np.roll(equals_next, 1), n_classes, classes[units[positions - 1]]
            )
        )
        return pa.table(
            {"word": words, "after": np.uint16(after), "before": np.uint16(before)}
        )

    def pack_counts(buffer: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(buffer)
        words = table["word"].combine_chunks().dictionary_encode()
        base_keys = np.asarray(words.indices).astype(np.int64) * n_cells
        keys = np.concatenate(
            [base_keys + table[side].to_numpy() for side in ("after", "before")]
        )
        keys, counts = np.unique(keys, return_counts=True)
        records = np.rec.fromarrays([keys % n_cells, counts], _CELL_DTYPE)
        offsets = np.searchsorted(keys, np.arange(len(words.dictionary) + 1) * n_cells)
        packed = text.unflatten_bytes(
            np.frombuffer(records.tobytes(), np.uint8), offsets * _CELL_DTYPE.itemsize
        )
        return pa.record_batch(
            {"word": words.dictionary, "cells": packed.cast(pa.binary())}
        )

    def count_partition(batches: Batches) -> Batches:
        buffer: list[pa.Table] = []
        for batch in batches:
            buffer.append(extract_neighbours(batch[0]))
            if sum(map(len, buffer)) > _COMPACTION_THRESHOLD_TOKENS:
                yield pack_counts(buffer)
                buffer = []
        if any(map(len, buffer)):
            yield pack_counts(buffer)

    return map_batches(texts, count_partition, "word string, cells binary")


def _sum_neighbours(
    batches: Batches, n_cells: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of words with their total neighbour counts. Input must be sorted by word."""
    last_word = pa.array([], pa.string())
    last_counts = np.zeros((1, n_cells))
    for batch in batches:
        for start in range(0, len(batch), _MOVE_BATCH_ROWS):
            chunk = batch.slice(start, _MOVE_BATCH_ROWS)
            encoded = pa.concat_arrays(
                [last_word, chunk["word"].cast(last_word.type)]
            ).dictionary_encode()
            words = encoded.dictionary
            word_indices = np.asarray(encoded.indices)[len(last_word) :]
            data, offsets = text.flatten_bytes(chunk["cells"])
            records = data.view(_CELL_DTYPE)
            cells = (
                np.repeat(word_indices, np.diff(offsets) // _CELL_DTYPE.itemsize)
                * n_cells
                + records["cell"]
            )
            counts = np.bincount(cells, records["n"], len(words) * n_cells).reshape(
                -1, n_cells
            )
            counts[:1] += last_counts
            # Carry over the last word, since its rows may continue in the next chunk.
            last_word, last_counts = words[-1:], counts[-1:]
            if len(words) > 1:
                yield words[:-1], counts[:-1]
    if len(last_word):
        yield last_word, last_counts


def _propose_moves(texts: DataFrame, head: Head, clustering: Clustering) -> DataFrame:
    """Return each distinct `word` with its count `n`, current (`own`) and `best` class and `gain`."""
    n_classes = len(clustering.transitions)
    suffix_classes = clustering.classes[-_SUFFIX_BUCKETS:]
    columns = ["word", "n", "own", "best", "gain"]
    schema = "word string, n long, own long, best long, gain double"

    def find_best_moves(batches: Batches) -> Batches:
        for words, counts in _sum_neighbours(batches, 2 * (n_classes + 1)):
            n = counts[:, : n_classes + 1].sum(axis=1)
            current = suffix_classes[_suffix_buckets(words)]
            best = current.copy()
            gain = np.zeros(len(current))
            eligible = n > 1
            contexts = (
                counts[eligible, :n_classes],
                counts[eligible, n_classes + 1 : -1],
                counts[eligible, n_classes],
            )
            best[eligible], gain[eligible] = clustering.best_moves(
                current[eligible], *contexts
            )
            yield pa.record_batch(
                [words, n.astype(np.int64), current, best, gain], columns
            )

    head_classes = clustering.classes[: len(head.words)]
    head_rows = pa.table(
        [
            head.words,
            head.counts,
            head_classes,
            head_classes,
            np.zeros(len(head_classes)),
        ],
        columns,
    )
    neighbours = _count_neighbours(texts, head, clustering).repartition("word")
    tail_moves = map_batches(
        neighbours.sortWithinPartitions("word"), find_best_moves, schema
    )
    return tail_moves.union(
        texts.sparkSession.createDataFrame(head_rows).where("n > 0").coalesce(1)
    )


def _backtrack_moves(moves: DataFrame) -> Iterator[DataFrame]:
    """Yield the vocabulary with all moves applied, then the top half by gain, and so on to none.

    Simultaneous moves can cancel out each other's gains, so the caller may need to retry with fewer.
    """
    gain_bin = F.when(F.col("gain") > MIN_GAIN, F.floor(16 * F.log2("gain")))

    def apply_moves(min_bin: float) -> DataFrame:
        new_class = F.when(gain_bin >= min_bin, F.col("best")).otherwise(F.col("own"))
        return moves.select("word", "n", new_class.alias("class"))

    bins = moves.select(gain_bin.alias("level")).dropna()
    histogram = sorted(bins.groupBy("level").count().collect())
    max_moves = remaining = sum(count for _, count in histogram)
    for min_bin, count in histogram:
        if remaining <= max_moves:
            yield apply_moves(min_bin)
            max_moves = remaining // 2
        remaining -= count
    yield apply_moves(math.inf)


def _most_frequent(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Collect the most frequent words, cutting off at a frequency bin to avoid a global sort."""
    frequency_bin = F.when(F.col("word") == _END_TOKEN, float("inf")).otherwise(
        F.floor(16 * F.log2("n"))
    )
    binned = vocabulary.withColumn("level", frequency_bin)
    histogram = sorted(binned.groupBy("level").count().collect(), reverse=True)
    if not histogram:
        return pa.table({"word": [_END_TOKEN], "n": [0], "class": [BOUNDARY]})
    bins = [row[0] for row in histogram]
    cumulative_words = np.cumsum([row[1] for row in histogram])
    cutoff = np.searchsorted(cumulative_words - 1, max_words, "right") - 1
    head = binned.where(F.col("level") >= bins[cutoff]).toArrow()
    return head.sort_by(
        [("level", "descending"), ("n", "descending"), ("word", "ascending")]
    )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    suffix_bytes = suffixes.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = np.array(
        [zlib.crc32(suffix) % _SUFFIX_BUCKETS for suffix in suffix_bytes], np.int32
    )
    return buckets[np.asarray(suffixes.indices)]


def _transition_log_probs(
    counts: np.ndarray, words_per_class: np.ndarray
) -> np.ndarray:
    class_totals = counts.sum(axis=1)
    priors = (class_totals + 1) / (class_totals + 1).sum()
    n_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    transitions = (counts + n_successors * priors) / (
        class_totals[:, None] + n_successors
    )
    emission_totals = class_totals + words_per_class + 1
    # The boundary class has no unknown word: it always emits the end token.
    emission_totals[BOUNDARY] = class_totals[BOUNDARY] + 1
    return np.log10(transitions / emission_totals)
