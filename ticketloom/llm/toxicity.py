"""Score toxicity by matching clauses against a weighted finite-state grammar.

The `lexicon` assigns each word a role, and the `grammar` matches the roles clause by clause. The
weight of a matched clause is the strength of its abusive words times the weights of the arcs on its
path: high for "you are an idiot", low for "you are not an idiot" and "she called him an idiot". A
text's score is a logistic function of the total weight and its density.

Scoring is map-only with a broadcast model. Training reads a bounded number of labelled texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.grammar import DEFAULT_ARC_WEIGHTS, PATTERNS, Role, match_clauses
from ticketloom.llm.lexicon import BUILT_IN_LEXICON, Lexicon, look_up, tokenize
from ticketloom.llm.lexicon_learning import learn_lexicon
from ticketloom.llm.workers import with_arrow_columns
from ticketloom.sources.scratch import Scratch

TOXICITY_THRESHOLD = 0.5

# Indicator matrix of the weighted arcs that each pattern traverses.
_PATTERN_ARC_MATRIX = np.array(
    [[arc in pattern for arc in DEFAULT_ARC_WEIGHTS] for pattern in PATTERNS], float
)

# Added to a text's length so that very short texts do not get an inflated density.
_LENGTH_SMOOTHING_TOKENS = 40
_MAX_FIT_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon and weights used to score toxicity. The defaults work without training.

    Attributes:
        lexicon: The role and strength of each cue.
        arc_weights: The weight of each of the grammar's named arcs.
        coefficients: The intercept of the log-odds, and the slopes for weight and density.
    """

    lexicon: Lexicon = field(default_factory=lambda: BUILT_IN_LEXICON)
    arc_weights: Mapping[str, float] = field(
        default_factory=lambda: DEFAULT_ARC_WEIGHTS
    )
    coefficients: tuple[float, float, float] = (-3.0, 2.0, 1.5)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_candidates: int = 20_000,
) -> ToxicityModel:
    """Learn cues and weights from at most `max_examples` labelled documents, sampled by hash.

    The lexicon grows by at most `max_candidates` cues. Null ids and labels are ignored, an id with
    several labels is toxic if any is true, and exact duplicates count once. Returns the default
    model unless there are both toxic and non-toxic examples.
    """
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"),
            F.col(label_column).cast("boolean").alias("is"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("is").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id").select(
        text.sanitize_text("text"), "toxic"
    )
    with Scratch(documents.sparkSession, "toxicity") as scratch:
        deduplicated = labelled.toDF("text", "toxic").distinct()
        examples, metrics = scratch.keep_measured(
            deduplicated, toxic=F.count_if("toxic")
        )
        if not 0 < metrics["toxic"] < metrics["rows"]:
            return ToxicityModel()
        lexicon = learn_lexicon(examples, BUILT_IN_LEXICON, max_candidates)

        def extract_features(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            strengths, _, lengths = _extract_clause_features(texts, lexicon)
            return {"strengths": pa.array(strengths.tolist()), "length": lengths}

        schema = "strengths array<double>, length long"
        features = with_arrow_columns(examples, extract_features, schema, F.col("text"))
        table = features.drop("text").limit(max_examples).toArrow()
    strengths = np.array(table["strengths"].to_pylist())
    return _fit(
        lexicon, strengths, table["length"].to_numpy(), table["toxic"].to_numpy()
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the number of `matched_clauses` in the whole text.

    A text is toxic if it scores at least `TOXICITY_THRESHOLD`. Texts with no matches, including
    null and empty ones, get the model's base rate. All rows are preserved, including duplicates;
    existing columns with the output names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        strengths, clause_counts, lengths = _extract_clause_features(
            texts, broadcast_model.value.lexicon
        )
        log_odds, _ = _log_odds(
            _parameter_vector(broadcast_model.value), strengths, lengths
        )
        return {"toxicity": _sigmoid(log_odds), "matched_clauses": clause_counts}

    schema = "toxicity double, matched_clauses long"
    return with_arrow_columns(
        documents, score_batch, schema, text.sanitize_text(text_column)
    )


def _extract_clause_features(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's total word strength per pattern, matched clause count and token count."""
    tokens = tokenize(texts)
    role_lookup, strength_lookup = look_up(tokens.distinct, lexicon)
    roles = role_lookup.take(tokens.numbers)
    strengths = strength_lookup.take(tokens.numbers)

    # A line without an abusive word cannot match, so drop it before running the state machine.
    line_starts = np.flatnonzero(np.roll(roles == Role.LINE_END, 1))
    has_abusive_word = np.add.reduceat(strengths, line_starts) > 0
    token_mask = np.repeat(has_abusive_word, np.diff(line_starts, append=len(roles)))
    roles = roles[token_mask]
    strengths = strengths[token_mask]
    text_indices = tokens.owners[token_mask]

    is_clause_end = roles >= Role.CLAUSE_END
    clause_strengths = np.add.reduceat(
        strengths, np.flatnonzero(np.roll(is_clause_end, 1))
    )
    patterns = match_clauses(roles)[is_clause_end]
    text_indices = text_indices[is_clause_end]
    matched = patterns >= 0
    pattern_strengths = np.zeros((len(texts), len(PATTERNS)))
    np.add.at(
        pattern_strengths,
        (text_indices[matched], patterns[matched]),
        clause_strengths[matched],
    )
    clause_counts = np.bincount(text_indices[matched], minlength=len(texts))
    return (
        pattern_strengths,
        clause_counts,
        np.bincount(tokens.owners, minlength=len(texts)),
    )


def _parameter_vector(model: ToxicityModel) -> np.ndarray:
    """Return the three coefficients followed by the logarithms of the arc weights."""
    arc_weights = [model.arc_weights[arc] for arc in DEFAULT_ARC_WEIGHTS]
    return np.concatenate([model.coefficients, np.log(arc_weights)])


def _log_odds(
    parameters: np.ndarray, strengths: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-odds of being toxic and the Jacobian with respect to `parameters`."""
    pattern_weights = strengths * np.exp(_PATTERN_ARC_MATRIX @ parameters[3:])
    weight = pattern_weights.sum(axis=1)
    density_scale = 100 / (lengths + _LENGTH_SMOOTHING_TOKENS)
    terms = np.column_stack(
        [np.ones(len(weight)), *np.log1p([weight, weight * density_scale])]
    )
    slope = parameters[1] / (1 + weight) + parameters[2] * density_scale / (
        1 + weight * density_scale
    )
    jacobian = np.hstack(
        [terms, slope[:, None] * (pattern_weights @ _PATTERN_ARC_MATRIX)]
    )
    return (terms * parameters[:3]).sum(axis=1), jacobian


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit(
    lexicon: Lexicon, strengths: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Maximise the likelihood by Fisher scoring, with a normal prior centred on the default model.

    The prior keeps arcs that never occur in the training data at their default weights.
    """
    prior = parameters = _parameter_vector(ToxicityModel())
    precision = np.where(np.arange(len(prior)) < 3, 0.2, 1.0)

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds, _ = _log_odds(candidate, strengths, lengths)
        log_loss = np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()
        return log_loss + precision @ (candidate - prior) ** 2 / 2

    for _ in range(_MAX_FIT_ITERATIONS):
        log_odds, jacobian = _log_odds(parameters, strengths, lengths)
        probs = _sigmoid(log_odds)
        gradient = (probs - labels) @ jacobian + precision * (parameters - prior)
        fisher_information = (jacobian.T * probs * (1 - probs)) @ jacobian + np.diag(
            precision
        )
        step = np.linalg.solve(fisher_information, gradient)
        step /= max(1.0, np.abs(step).max())
        current_loss = compute_loss(parameters)
        while (
            np.abs(step).max() > 1e-4 and compute_loss(parameters - step) > current_loss
        ):
            step /= 2
        if np.abs(step).max() <= 1e-4:
            break
        parameters = parameters - step
    # Round away floating-point differences from summation order so that reruns are reproducible.
    parameters = parameters.round(4)
    arc_weights = dict(
        zip(DEFAULT_ARC_WEIGHTS, np.exp(parameters[3:]).tolist(), strict=True)
    )
    return ToxicityModel(lexicon, arc_weights, tuple(parameters[:3].tolist()))
