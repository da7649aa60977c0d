"""Tests that the pruned top-k inner product search matches brute force."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import run_concurrently, with_clashing_columns
from ticketloom.llm import queries
from ticketloom.llm.inner_products import quantize, top_inner_products


def make_vectors_df(spark, rows, element_type="long"):
    schema = f"vec_id long, embedding array<{element_type}>"
    return with_clashing_columns(spark.createDataFrame(rows, schema).coalesce(2))


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        others = (row for row in candidates if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v, strict=False)), n) for n, v in others
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], 1)
        )


def test_results_match_brute_force(spark):
    rng = np.random.default_rng(3)
    scales = rng.lognormal(size=(900, 1))
    scaled_vectors = rng.normal(size=(900, 12)) * np.geomspace(40, 1, 12) * scales
    vectors = [
        *scaled_vectors.astype(int).tolist(),
        *rng.integers(-1, 2, (200, 12)).tolist(),
    ]
    rows = [*enumerate(vectors + [[90] * 12] * 400), (2_000, [0] * 12)]
    rows += [(2_025, []), (2_050, [7, -3]), rows[25], (50, rows[7][1])]
    invalid_rows = [(None, [900] * 12), (3_000, None), (3_025, [900, None])]
    query_rows = [row for row in rows if row[0] % 25 == 0]
    large_norm_rows = [(n, [2 * 10**9, n % 3 - 1]) for n in range(8)]
    opposing_rows = [(1, [5, 0]), (2, [-5, 0]), (3, [-400, 1])]

    def make_job(left, right, k, **options):
        input_dfs = make_vectors_df(spark, left), make_vectors_df(spark, right)
        return lambda: rows_of(top_inner_products(*input_dfs, k, **options))

    results = run_concurrently(
        spark,
        one_shard=make_job(query_rows + invalid_rows, rows + invalid_rows, 5),
        many_shards=make_job(query_rows, rows, 5, block_rows=40),
        beyond_doubles=make_job(large_norm_rows, large_norm_rows, 3),
        fewer_than_k=make_job(opposing_rows, opposing_rows, 5, block_rows=1),
        no_candidates=make_job(opposing_rows, [], 5),
        no_queries=make_job([], opposing_rows, 5),
    )
    assert_same_rows(results["one_shard"], brute_force_top_k(query_rows, rows, 5))
    assert_same_rows(results["many_shards"], results["one_shard"])
    assert_same_rows(
        results["beyond_doubles"],
        brute_force_top_k(large_norm_rows, large_norm_rows, 3),
    )
    assert_same_rows(
        results["fewer_than_k"], brute_force_top_k(opposing_rows, opposing_rows, 5)
    )
    assert results["no_candidates"] == results["no_queries"] == []


def test_large_norm_vectors_are_scored_exactly(spark):
    small_norm_rows = [(1, [1, 0]), (2, [0, 1]), (3, [-1, 1]), (4, [1, -1])]
    rows_with_outlier = [*small_norm_rows, (3_050, [2**62, 1])]
    # The first vector's products cancel out; the second scores far below the minimum long value.
    overflow_rows = [
        (5, [2**62, 1 - 2**62]),
        (6, [-(2**63), -(2**63)]),
        *small_norm_rows,
    ]
    boundary_rows = [(1, [-(2**63), -1]), (2, [-(2**63), 0]), (3, [2**63 - 1, 0])]
    cases = {
        "outlier": (rows_with_outlier, rows_with_outlier, 3),
        "wide": ([(0, [2**40, 2**40])], overflow_rows, 5),
        "extremes": ([(0, [1, 1])], boundary_rows, 2),
    }

    def make_job(left, right, k):
        input_dfs = make_vectors_df(spark, left), make_vectors_df(spark, right)
        return lambda: rows_of(top_inner_products(*input_dfs, k, block_rows=2))

    results = run_concurrently(
        spark, **{name: make_job(*case) for name, case in cases.items()}
    )
    for name, case in cases.items():
        assert_same_rows(results[name], brute_force_top_k(*case))


def test_long_overflow_raises(spark):
    candidates_df = make_vectors_df(spark, [(1, [2**63 - 1, 0]), (2, [2**63 - 1, 1])])
    with pytest.raises(Exception, match="score does not fit a long"):
        top_inner_products(make_vectors_df(spark, [(0, [1, 1])]), candidates_df, 1)
    with pytest.raises(Exception, match="component does not fit a long"):
        make_vectors_df(spark, [(0, [1e30])], "double").select(
            quantize(F.col("embedding"), 256)
        ).collect()


def test_quantize_nulls_non_finite_vectors_and_search_requires_integers(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = make_vectors_df(spark, list(enumerate(vectors)), "double")
    assert rows_of(df.select(quantize(F.col("embedding"), 256))) == [
        ([128, -1],),
        *[(None,)] * 4,
    ]
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(df, df, 1)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.inner_product_neighbours, queries.INNER_PRODUCT_NEIGHBOURS_SQL),
        (queries.embedding_duplicates, queries.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["neighbours", "duplicates"],
)
def test_embedding_queries_match_reference_sql(spark, data_dir, query, statement):
    sf_dir = f"{data_dir}/sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sf_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            rows_of(query(spark, sf_dir)), connection.sql(statement).fetchall()
        )
