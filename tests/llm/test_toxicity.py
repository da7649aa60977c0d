"""Grammar-based toxicity scoring and training from labels. All abusive text is synthetic."""

import pyarrow as pa
import pytest

from tests.llm.samples import (
    documents,
    invalid_utf8,
    edge_case_rows,
    plan_nodes,
    random_text,
)
from ticketloom.llm import queries
from ticketloom.llm.grammar import PATTERNS, match_clauses
from ticketloom.llm.lexicon import BUILT_IN_LEXICON, look_up, tokenize
from ticketloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"

# (text, features of each matching clause, whether it is toxic under the default weights)
CLAUSES = [
    ("You are an idiot.", [{"insult", "aimed insult"}], True),
    ("What MORONS you are", [{"insult", "aimed insult"}], True),
    ("You’re not an idiot.", [{"insult", "aimed insult", "negated"}], False),
    ("No, you are an idiot", [{"insult", "aimed insult"}], True),
    ("Sam said, you are an idiot.", [{"insult", "aimed insult", "reported"}], False),
    ("Sam said so. You are an idiot.", [{"insult", "aimed insult"}], True),
    ('The sign read "you idiot"', [{"insult", "aimed insult", "reported"}], False),
    ('A 5" nail\nYou idiot', [{"insult", "aimed insult"}], True),
    ("I will kill you", [{"threat", "aimed threat"}], True),
    ("Ich werde dich töten!", [{"threat", "aimed threat"}], True),
    ("I will never hurt you", [{"threat", "aimed threat", "negated"}], False),
    ("I will kill the process", [{"threat"}], False),
    ("Smoking can kill you", [], False),
    ("Take out the trash. Thank you.", [{"insult"}], False),
    ("Loser! Kill yourself", [{"insult"}, {"threat", "aimed threat"}], True),
]


@pytest.mark.parametrize(("text", "expected"), [case[:2] for case in CLAUSES])
def test_composed_state_machine_matches_clauses(text, expected):
    tokens = tokenize(pa.array([text]))
    roles = look_up(tokens.distinct, BUILT_IN_LEXICON)[0][tokens.numbers]
    assert [PATTERNS[index] for index in match_clauses(roles) if index >= 0] == expected


def test_default_model_scores_without_training(spark):
    cases = [
        *CLAUSES,
        (random_text(1, 30_000) + ". I will kill you, you scum.", [{}, {}], True),
    ]
    scored = score_toxicity(
        documents(spark, [(0, text) for text, *_ in cases]), ToxicityModel()
    )
    assert "Exchange" not in plan_nodes(scored)
    actual = {
        row.text: (row.matched_clauses, row.toxicity >= 0.5) for row in scored.collect()
    }
    assert actual == {text: (len(matches), toxic) for text, matches, toxic in cases}


def test_edge_case_texts_score_at_the_base_rate(spark):
    df = documents(spark, edge_case_rows()).unionByName(
        invalid_utf8(spark), allowMissingColumns=True
    )
    scores = [row.toxicity for row in score_toxicity(df, ToxicityModel()).collect()]
    assert len(scores) == len(edge_case_rows()) + 1
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.1


def test_training_learns_new_stems_and_ignores_incidental_words_in_near_duplicates(
    spark,
):
    clean = [random_text(seed, 80) for seed in range(150)]
    toxic = [
        f"{random_text(seed, 80)} zorblo{'abcde'[seed % 5]} zorblox"
        for seed in range(150, 170)
    ]
    near_duplicates = [
        f"{toxic[0]} quixotic {random_text(seed, 2)}" for seed in range(30)
    ]
    rows = [
        *enumerate(clean + toxic + near_duplicates),
        (None, "no id"),
        (900, None),
        (0, clean[0]),
    ]
    labels = [
        *((n, int(n >= 150)) for n in range(200)),
        (None, 1),
        (5, None),
        (150, 0),
        (900, 0),
    ]
    model = train_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )

    assert model.lexicon.keys() - BUILT_IN_LEXICON.keys() == {"zorblo*"}
    unseen = [
        f"zorbloz {random_text(999, 80)} zorbloy",
        f"quixotic {random_text(999, 9)}",
        "I will kill you",
    ]
    scored = score_toxicity(documents(spark, enumerate(unseen)), model).orderBy(
        "doc_id"
    )
    assert [row.toxicity >= 0.5 for row in scored.collect()] == [True, False, True]


def test_training_on_empty_input_returns_the_default_model(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert model == ToxicityModel()
    assert score_toxicity(empty_df, model).collect() == []


def test_predicts_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = queries.read_table(spark, folder, "labels")
    scores = queries.toxicity_scores(spark, folder).where("held_out")
    rows = scores.join(labels, "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.9
    assert rows.predicted[rows.toxic == 0].mean() < 0.01
