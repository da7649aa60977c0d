"""Both near-duplicate operators match a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import (
    documents,
    edge_case_rows,
    random_text,
    run_concurrently,
    with_clashing_columns,
    split_words,
)
from ticketloom.llm import simhash
from ticketloom.llm.embedding_dedup import near_duplicate_vectors
from ticketloom.llm.linking import tile_buckets
from ticketloom.sources.scratch import Scratch

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def min_component_ids(ids, edges):
    """Return the minimum non-null id in each position's connected component."""
    groups = [{position} for position in range(len(ids))]
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            for position in merged:
                groups[position] = merged
    return [
        min((ids[n] for n in group if ids[n] is not None), default=None)
        for group in groups
    ]


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_skewed_bucket_is_split_into_small_tiles(spark):
    entries = spark.range(3_000).selectExpr(
        "id AS node", "if(id % 3 = 0, -1, id) AS bucket"
    )
    with Scratch(spark, "test") as scratch:
        tiles = tile_buckets(entries, ["bucket"], 100, scratch).groupBy(
            "bucket", "low", "high"
        )
        sizes = [row["count"] for row in tiles.count().collect()]
    assert len(sizes) == 2_000 + 55 and max(sizes) < 260


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_hamming_pairs_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    masks = [sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(150)]
    values = sorted({(centre ^ mask) - 2**63 for centre in centres for mask in masks})
    nodes = spark.createDataFrame([(value,) for value in values], "node long").coalesce(
        1
    )
    with Scratch(spark, "test") as scratch:
        edges = rows_of(
            simhash.find_hamming_pairs(scratch.keep(nodes), max_distance, 16, scratch)
        )
    expected = {
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert {tuple(sorted(edge)) for edge in edges} == expected


def test_simhash_groups_and_deduplicates_with_hot_keys_split(spark, as_if_huge):
    words = random_text(1, 900).split()
    chain = [(100 + n, " ".join(words[n : n + 800])) for n in range(40)]
    rows = [
        *edge_case_rows(),
        *chain,
        *((n, "Copied   many times over") for n in range(200, 260)),
    ]
    rows += [(None, "copied many times over"), (None, "no id at all")]
    ids = [key for key, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = min_component_ids(ids, edges)
    chain_indices = [ids.index(key) for key, _ in chain]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[ids.index(components[n])]) > 2
        for n in chain_indices
    )

    results = run_concurrently(
        spark,
        groups=lambda: rows_of(
            simhash.find_near_duplicates(documents(spark, rows), tile_rows=4)
        ),
        kept=lambda: simhash.drop_near_duplicates(documents(spark, rows)).collect(),
        empty=lambda: simhash.drop_near_duplicates(documents(spark, [])).collect(),
    )
    assert_same_rows(results["groups"], zip(ids, fingerprints, components, strict=True))
    canonical_ids = dict(
        zip(min_component_ids(range(len(rows)), edges), components, strict=True)
    )
    assert_same_rows([row[:1] for row in results["kept"]], zip(canonical_ids.values()))
    assert all(row[:2] in rows and row.key == {"a": 1} for row in results["kept"])
    assert results["empty"] == []


def clustered_vectors():
    """Build clusters straddling the cosine threshold, a chain, duplicates and edge cases."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 32))
    vectors = [
        centre + 0.14 * rng.normal(size=32) for centre in centres for _ in range(50)
    ]
    vectors += [[np.cos(angle), np.sin(angle), 0] for angle in np.arange(0, 2, 0.15)]
    vectors += [vectors[0]] * 40 + [vectors[0] * 1e200, -vectors[0]]
    rows = [
        (n, list(map(float, vector)), int(n % 7 == 6))
        for n, vector in enumerate(vectors)
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(500 + n, vector, 0) for n, vector in enumerate(invalid * 2)]
    return [
        *rows,
        rows[3],
        (600, rows[0][1], None),
        (601, rows[0][1], None),
        (None, rows[1][1], 0),
    ]


def reference_vector_groups(rows, threshold):
    def normalize(vector):
        values = np.array(vector or [0], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            return values / np.linalg.norm(values)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    block_keys = [
        None if u is None or r[2] is None else (r[2], len(u))
        for r, u in zip(rows, unit_vectors)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if block_keys[a]
        and block_keys[a] == block_keys[b]
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    groups = zip(ids, degrees, min_component_ids(ids, edges), strict=True)
    return [
        (key, degree, component, key == component) for key, degree, component in groups
    ]


def test_vector_groups_are_exact_regardless_of_tiling(spark, as_if_huge):
    def make_job(rows, **options):
        vectors = with_clashing_columns(
            spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)
        )
        return lambda: rows_of(near_duplicate_vectors(vectors, **options))

    rows = clustered_vectors()
    results = run_concurrently(
        spark,
        whole=make_job(rows),
        cut=make_job(rows, tile_rows=24),
        loose=make_job(rows, threshold=0.3, blocks=3, tile_rows=100),
        empty=make_job([]),
    )
    assert_same_rows(results["whole"], reference_vector_groups(rows, 0.98))
    assert_same_rows(results["cut"], results["whole"])
    assert_same_rows(results["loose"], reference_vector_groups(rows, 0.3))
    assert results["empty"] == []
