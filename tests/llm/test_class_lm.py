"""Tests for the class-based language model: exact counts, normalization and clustering quality."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import documents, edge_case_rows, run_concurrently, split_words
from ticketloom.llm import queries
from ticketloom.llm.class_lm import score_texts, train_class_model
from ticketloom.llm.word_classes import Clustering

WORD_CLASSES = ["the a this that", "cat dog bird fish mouse", "sees likes bites finds"]


def make_sentence(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORD_CLASSES[class_id].split()) for class_id in (0, 1, 2, 0, 1)
    )


GRAMMATICAL_DOCS = [(100 + seed, make_sentence(seed)) for seed in range(300)]

# A noun and a verb that share a suffix, both less frequent than all other words.
SAME_SUFFIX_DOCS = [(500, "the king sees a king"), (501, "a dog chasing the cat")] * 6


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    def make_job(rows, **options):
        return lambda: train_class_model(documents(spark, rows), **options)

    small_options = {"classes": 4, "clustered_words": 5, "passes": 2}
    frequent_word_options = {"classes": 6, "clustered_words": 13, "broadcast_words": 13}
    return run_concurrently(
        spark,
        grammar=make_job(GRAMMATICAL_DOCS, classes=6),
        same_ending=make_job(
            GRAMMATICAL_DOCS + SAME_SUFFIX_DOCS, **frequent_word_options
        ),
        joined=make_job(
            edge_case_rows() + GRAMMATICAL_DOCS, broadcast_words=8, **small_options
        ),
        broadcast=make_job(edge_case_rows() + GRAMMATICAL_DOCS, **small_options),
        empty=make_job([], passes=1),
        stored=lambda: queries.language_model_scores(
            spark, f"{data_dir}/sf0.01"
        ).toPandas(),
    )


def test_best_move_maximizes_log_likelihood():
    rng = np.random.default_rng(1)
    tokens = rng.zipf(1.5, 3_000) % 12
    classes = np.append(0, rng.integers(1, 4, 11))
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def reassign(unit, target):
        new_classes = np.where(np.arange(12) == unit, target, classes)
        return Clustering(
            new_classes, np.eye(4)[new_classes].T @ bigrams @ np.eye(4)[new_classes]
        )

    for unit in range(1, 12):
        membership = np.eye(4)[classes] * (np.arange(12) != unit)[:, None]
        unit_counts = (
            bigrams[unit] @ membership,
            bigrams[:, unit] @ membership,
            bigrams[unit, unit],
        )
        best_class = max(
            (1, 2, 3), key=lambda target: reassign(unit, target).log_likelihood
        )
        current = reassign(unit, classes[unit])
        gain = reassign(unit, best_class).log_likelihood - current.log_likelihood
        assert current.best_move(unit, *unit_counts) == (
            best_class,
            pytest.approx(gain),
        )


def test_clustering_separates_parts_of_speech_and_captures_word_order(spark, trained):
    model = trained["grammar"]
    class_ids = [
        set(model.classes[model.head.read(pa.array([words]))[2][:-1]])
        for words in WORD_CLASSES
    ]
    assert sum(map(len, class_ids)) == len(set().union(*class_ids))
    docs = documents(spark, [(0, "The cat sees a dog"), (1, "cat the a dog sees")])
    grammatical, scrambled = score_texts(docs, model).orderBy("doc_id").collect()
    assert grammatical.base_score == pytest.approx(scrambled.base_score)
    assert grammatical.perplexity < 6 and scrambled.perplexity > 100


def test_tail_words_are_classified_by_context(spark, trained):
    model = trained["same_ending"]
    assert not {"king", "chasing"} & set(model.head.words.to_pylist())
    docs = documents(
        spark, [(0, "the king chasing a dog"), (1, "the chasing king a dog")]
    )
    grammatical, scrambled = score_texts(docs, model).orderBy("doc_id").collect()
    assert scrambled.perplexity > 10 * grammatical.perplexity


def test_scores_match_reference_class_bigram_model(spark, trained):
    model = trained["joined"]
    rows = edge_case_rows() + GRAMMATICAL_DOCS
    vocab = {word: (n, class_id) for word, n, class_id in model.vocabulary.collect()}
    encoded = [
        np.array([vocab[word] for word in [*split_words(text), ""]]).T
        for _, text in rows
    ]
    bigrams = np.zeros((5, 5))
    for _, classes in encoded:
        np.add.at(bigrams, (np.roll(classes, 1), classes), 1)
    totals = bigrams.sum(axis=1)
    successors = np.maximum((bigrams > 0).sum(axis=1), 1)[:, None]
    transitions = (bigrams + successors * (totals + 1) / (totals + 1).sum()) / (
        totals[:, None] + successors
    )
    class_sizes = np.bincount([class_id for _, class_id in vocab.values()], minlength=5)
    denominators = totals + class_sizes + [0, 1, 1, 1, 1]
    expected = [
        np.log10(transitions[np.roll(c, 1), c] * (n + 1) / denominators[c]).sum()
        for n, c in encoded
    ]
    scores = [row.score for row in score_texts(documents(spark, rows), model).collect()]
    assert sorted(scores) == pytest.approx(sorted(expected))


def test_counts_and_baseline_are_exact_with_join_or_broadcast(
    spark, trained, as_if_huge
):
    counts = Counter(
        w
        for _, text in edge_case_rows() + GRAMMATICAL_DOCS
        for w in [*split_words(text), ""]
    )
    denominator = counts.total() + len(counts) + 1
    rows = [*edge_case_rows(), (50, "unseen " * 200 + "the CAT")]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[word] for word in [*split_words(text), ""]]
        base_score = math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )

    joined = rows_of(score_texts(documents(spark, rows), trained["joined"]))
    assert (trained["joined"].tokens, trained["joined"].distinct) == (
        counts.total(),
        len(counts),
    )
    assert len(trained["joined"].head.words) <= 9
    assert_same_rows([row[:4] for row in joined], expected)
    assert_same_rows(
        joined, rows_of(score_texts(documents(spark, rows), trained["broadcast"]))
    )


def test_next_token_probabilities_sum_to_one(trained):
    model = trained["joined"]
    _, counts, classes = zip(*model.vocabulary.collect(), strict=True)
    in_vocab_mass = 10 ** model.steps[:, classes] @ (np.array(counts) + 1)
    assert in_vocab_mass + (10 ** model.steps[:, 1:]).sum(axis=1) == pytest.approx(1)


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark, trained):
    [row] = score_texts(documents(spark, [(1, "a b")]), trained["empty"]).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -10 < row.score < 0
    assert score_texts(documents(spark, []), trained["empty"]).collect() == []


def test_model_outperforms_baseline_on_held_out_documents(trained):
    held_out = trained["stored"].query("held_out")
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2
