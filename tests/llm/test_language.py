"""Tests for rank-order language identification, using a Python reference and held-out documents."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import documents, edge_case_rows, plan_nodes, random_text
from ticketloom.llm import language, queries

SYLLABLES = {"aa": "ka to mi ra nu", "bb": "sch ung ber ei tz", "cc": "да не ли ко то"}
TRAINING = [
    (n, random_text(n, 60, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 5)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (None, None, "dd"),
        (90, "123", "ee"),
        (91, "unlabelled words", None),
    ]
    return language.learn_profiles(
        documents(spark, TRAINING + invalid_rows), profile_size=120
    )


def reference_profile(texts, size):
    """Return the most frequent n-grams as strings, breaking ties with the implementation's hash."""

    def hash_ngram(ngram):
        value = 0
        for character in ngram:
            value = (value ^ value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        return value

    words = [
        f"\1{word}\1"
        for text in texts
        for word in re.findall(r"[^\W\d]+", text.lower())
    ]
    counts = Counter(
        w[i : i + n + 1] for w in words for n in range(4) for i in range(len(w) - n)
    )
    del counts["\1"]
    return sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))[:size]


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        random_text(50, 40, SYLLABLES["bb"]).upper(),
        "Да, не ли? 12 kato",
        "mira",
        "xyz",
    ]
    lang_profiles = {
        lang: reference_profile([t for _, t, label in TRAINING if label == lang], 120)
        for lang in SYLLABLES
    }
    result_df = language.identify_language(
        documents(spark, enumerate(texts)), profiles, "text", 50
    )
    assert "Exchange" not in plan_nodes(result_df)
    for row in result_df.collect():
        doc_profile = reference_profile([row.text], 50)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(g) - n) if g in ngrams else 120
                    for n, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in lang_profiles.items()
        )
        assert row.lang_pred == lang
        assert row.lang_score == pytest.approx(1 - distance / 120 / len(doc_profile))


def test_uses_full_text_and_rejects_unknown_languages(spark, profiles):
    texts = [
        random_text(1, 3_000) + " " + random_text(2, 30_000, SYLLABLES["cc"]),
        "日本語のテキスト",
        "42",
    ]
    result_df = language.identify_language(documents(spark, enumerate(texts)), profiles)
    assert [
        row.lang_pred for row in result_df.where(language.is_recognised()).collect()
    ] == ["cc"]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = language.identify_language(
        documents(spark, edge_case_rows()), profiles
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.lang_score <= has_letter


def test_ngram_hashes_are_independent_of_other_texts_in_batch():
    expected, _ = language._hash_ngrams(pa.array(["ab"]))
    hashes, offsets = language._hash_ngrams(pa.array(["xy", "", "ab", "z"]))
    assert (hashes[offsets[2] : offsets[3]] == expected).all()


def test_empty_profiles_predict_undetermined(spark):
    empty_profiles = language.learn_profiles(documents(spark, []))
    assert (
        language.identify_language(documents(spark, []), empty_profiles).collect() == []
    )
    [row] = language.identify_language(
        documents(spark, [(1, "a")]), empty_profiles
    ).collect()
    assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.learn_profiles(documents(spark, TRAINING), max_languages=2)


def test_accuracy_on_held_out_documents(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.01"
    labels_df = queries.read_table(spark, sf_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_predictions(spark, sf_dir).join(labels_df, "doc_id").toPandas()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.99
