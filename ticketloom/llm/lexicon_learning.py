"""Learn corpus-specific insult terms from a bounded set of labelled texts."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.grammar import Role
from ticketloom.llm.lexicon import LexiconEntry, Lexicon, Tokens, prefix_stems, tokenize
from ticketloom.llm.workers import Batches, preaggregate_counts, map_batches
from ticketloom.sources.scratch import Scratch

_STEM_LENGTHS = range(4, 9)

# An occurrence is a distinct (text, word form) pair, so a repeated line counts once. A term's lift
# is its share of occurrences in toxic texts divided by its share of those in clean texts.
_MIN_LIFT = 15
_HALF_STRENGTH_LIFT = 30
_MIN_TOXIC_OCCURRENCES = 3
# A built-in strength acts as a prior with the weight of this many labelled occurrences.
_PRIOR_OCCURRENCES = 5

# A term needs support from two uncovered texts, or from six that other terms already cover.
_MIN_SUPPORT = 1.5
_COVERED_TEXT_SUPPORT = 0.25

# Texts that share any MinHash value are treated as near-duplicates.
_NUM_MINHASHES = 4
_SHINGLE_TOKENS = 5


def learn_lexicon(
    examples: DataFrame, seed_lexicon: Lexicon, max_candidates: int
) -> Lexicon:
    """Fit the strengths in `seed_lexicon` to `(text, toxic)` examples and add missing insults.

    Candidates are words and stems that are far more common in toxic texts. Many are spurious, such
    as the rare words of one heavily duplicated text. Terms are therefore selected greedily while
    enough distinct toxic texts support them, with uncovered texts weighted most.
    """
    seed_terms = [term for term, entry in seed_lexicon.items() if entry.strength]
    candidates = _find_candidate_terms(examples, seed_terms, max_candidates)
    terms = candidates["cue"].to_pylist()
    lift = candidates["lift"].to_numpy()
    strength = lift / (lift + _HALF_STRENGTH_LIFT)
    coverage = _CoverageTracker(
        _extract_toxic_text_features(examples, terms), len(terms)
    )
    lexicon = dict(seed_lexicon)

    for term_idx, term in enumerate(terms):
        if term in seed_terms:
            weights = [_PRIOR_OCCURRENCES, candidates["uses"][term_idx].as_py()]
            smoothed_strength = float(
                np.average(
                    [seed_lexicon[term].strength, strength[term_idx]], weights=weights
                )
            )
            lexicon[term] = LexiconEntry(seed_lexicon[term].role, smoothed_strength)
            coverage.adopt(term_idx, smoothed_strength)
    while (evidence := coverage.evidence()).any():
        best_idx = int((evidence * np.log1p(lift)).round(6).argmax())
        lexicon.setdefault(
            terms[best_idx], LexiconEntry(Role.INSULT, float(strength[best_idx]))
        )
        coverage.adopt(best_idx, lexicon[terms[best_idx]].strength)
    return lexicon


class _CoverageTracker:
    """Track how well the selected terms cover each toxic text, and which occurrences remain."""

    def __init__(self, features: pa.Table, num_terms: int) -> None:
        width = 1 + len(_STEM_LENGTHS)
        self._cues = num_terms
        self._texts = pc.list_parent_indices(features["matches"]).to_numpy()[::width]
        self._matches = (
            pc.list_flatten(features["matches"]).to_numpy().reshape(-1, width)
        )
        self._unexplained = np.ones(len(features))
        minhashes = pc.list_flatten(features["sketch"]).to_numpy()
        _, inverse, counts = np.unique(
            minhashes, return_inverse=True, return_counts=True
        )
        self._copies = counts[inverse].reshape(-1, _NUM_MINHASHES).max(axis=1)

    def adopt(self, term_idx: int, strength: float) -> None:
        """Remove a term's occurrences. At full strength, each halves its text's uncovered weight."""
        is_covered = (self._matches == term_idx).any(axis=1)
        np.multiply.at(self._unexplained, self._texts[is_covered], 1 - strength / 2)
        self._keep_uses(~is_covered)

    def evidence(self) -> np.ndarray:
        """Return each term's support, weighted by its number of word forms per text.

        A term scores 0 permanently once its support drops below `_MIN_SUPPORT`.
        """
        occurrence_idx, variant_idx = np.nonzero(self._matches >= 0)
        pairs = (
            self._texts[occurrence_idx] << 32
            | self._matches[occurrence_idx, variant_idx]
        )
        pairs, form_counts = np.unique(pairs, return_counts=True)
        text_weights = (
            np.maximum(self._unexplained, _COVERED_TEXT_SUPPORT) / self._copies
        )
        term_idx = pairs & 0xFFFFFFFF
        support = text_weights[pairs >> 32]
        is_supported = (
            np.bincount(term_idx, support, self._cues + 1).round(6) >= _MIN_SUPPORT
        )
        self._keep_uses(is_supported[self._matches].any(axis=1))
        return (
            np.bincount(term_idx, support * np.log1p(form_counts), self._cues)
            * is_supported[:-1]
        )

    def _keep_uses(self, mask: np.ndarray) -> None:
        self._texts, self._matches = self._texts[mask], self._matches[mask]


def _find_candidate_terms(
    examples: DataFrame, seed_terms: list[str], max_candidates: int
) -> pa.Table:
    """Return `(cue, uses, lift)` for observed seed terms and the most discriminative new terms."""

    def count_occurrences(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            for label in batch["toxic"].unique():
                tokens = tokenize(batch["text"].filter(pc.equal(batch["toxic"], label)))
                occurrences = np.bincount(_distinct_text_token_pairs(tokens)[1])
                columns = [
                    tokens.distinct,
                    pa.repeat(label, len(occurrences)),
                    occurrences,
                ]
                yield pa.table(columns, ["word", "toxic", "n"])

    counts = map_batches(
        examples,
        lambda batches: preaggregate_counts(
            count_occurrences(batches), ["word", "toxic"]
        ),
        "word string, toxic boolean, n long",
    )
    word = F.col("word")
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    stems = [
        F.expr(f"if(length(word) < {n}, NULL, left(word, {n}) || '*')")
        for n in _STEM_LENGTHS
    ]
    # The bare `*` wildcard matches every word, so its row holds the totals.
    term_counts = (
        counts.withColumn("cue", F.explode(F.array(word, *stems, F.lit("*"))))
        .where(F.col("cue").isNotNull())
        .groupBy("cue")
        .agg(
            F.expr("sum(if(toxic, n, 0)) AS in_toxic"),
            F.expr("sum(if(toxic, 0, n)) AS in_clean"),
        )
        .where(
            (toxic_count >= _MIN_TOXIC_OCCURRENCES)
            | F.col("cue").isin("*", *seed_terms)
        )
    )
    with Scratch(examples.sparkSession, "cues") as scratch:
        term_counts, totals = scratch.keep_measured(
            term_counts, toxic=F.max(toxic_count), clean=F.max(clean_count)
        )
        has_both_labels = bool(totals["toxic"] and totals["clean"])
        lift = (
            toxic_count
            / (clean_count + 1)
            * (totals["clean"] / totals["toxic"] if has_both_labels else 0.0)
        )
        is_seed_term = F.col("cue").isin(seed_terms)
        score = toxic_count * F.log1p(lift)
        return (
            term_counts.where(
                F.lit(has_both_labels) & (is_seed_term | (lift >= _MIN_LIFT))
            )
            .orderBy(
                F.desc(is_seed_term), F.desc(score), F.desc(F.length("cue")), "cue"
            )
            .limit(max_candidates)
            .select(
                "cue", (toxic_count + clean_count).alias("uses"), lift.alias("lift")
            )
            .toArrow()
        )


def _extract_toxic_text_features(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Return each toxic text's MinHash signature (`sketch`) and term `matches`.

    For each occurrence, `matches` holds the indices in `terms` of the word and its stems.
    """

    def extract_features(batches: Batches) -> Batches:
        term_array = pa.array(terms, pa.string())
        for batch in batches:
            tokens = tokenize(batch["text"])
            text_idx, token_idx = _distinct_text_token_pairs(tokens)
            variants = [
                tokens.distinct,
                *(prefix_stems(tokens.distinct, n) for n in _STEM_LENGTHS),
            ]
            term_idx = np.stack(
                [
                    text.lookup_indices(variant, term_array)[token_idx]
                    for variant in variants
                ],
                axis=1,
            )
            has_match = (term_idx >= 0).any(axis=1)
            list_lengths = np.bincount(text_idx[has_match], minlength=len(batch)) * len(
                variants
            )
            matches = pa.ListArray.from_arrays(
                text.lengths_to_offsets(list_lengths), term_idx[has_match].ravel()
            )
            yield pa.record_batch(
                {"matches": matches, "sketch": _minhash_signatures(tokens).tolist()}
            )

    schema = "matches array<int>, sketch array<long>"
    return map_batches(examples.where("toxic"), extract_features, schema).toArrow()


def _minhash_signatures(tokens: Tokens) -> np.ndarray:
    """Return each text's MinHash signature over its token shingles."""
    token_hashes = pd.util.hash_array(tokens.distinct.to_numpy(zero_copy_only=False))[
        tokens.numbers
    ]
    starts = np.flatnonzero(np.diff(tokens.owners, prepend=-1))
    position = np.arange(len(token_hashes)) - starts[tokens.owners]
    shingles = sum(
        np.roll(token_hashes, n) * (position >= n) * 31**n
        for n in range(_SHINGLE_TOKENS)
    )
    shingle_hashes = (
        pd.util.hash_array(shingles + seed) for seed in range(_NUM_MINHASHES)
    )
    return np.stack(
        [np.minimum.reduceat(hashes, starts) for hashes in shingle_hashes], 1
    ).view(np.int64)


def _distinct_text_token_pairs(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, token index) pairs, sorted by text."""
    pairs = np.sort(tokens.owners << 32 | tokens.numbers)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
