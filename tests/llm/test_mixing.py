"""Tests that source mixing meets its targets and that usage, passages and blocks are consistent."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import LARGE_DATA_CONF, assert_same_rows, rows_of, settings
from tests.llm.samples import documents, plan_nodes, run_concurrently
from ticketloom.llm.mixing import mix_sources, permute, assign_cyclic_weights

BLOCK_WORDS, SHARD_BLOCKS = 16, 20

# Weights are 5, 2, 1, 5, 2, 1 by code point, nulls last. Two sources are exhausted in succession.
DOCUMENTS_PER_SOURCE = {"Z": 2, "a": 150, "b": 30, "c": 36, "é": 0, None: 25}


def make_corpus():
    """Build a corpus whose words encode document id and position, to trace them through the mix."""
    sources = [
        name for name, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (
            key,
            "\n ".join(f"{key}.{n}" for n in range(700 if key == 9 else key % 30)),
            "en",
            source,
        )
        for key, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, None, "é"),
        (901, " \t", None, "é"),
        (None, "no id", None, "Z"),
    ]
    return [*rows, *edge_cases, rows[1], (1, "same id", None, "Z")]


def reference_targets(sizes, weights):
    capped = {}
    while True:
        active = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        level = (sum(sizes.values()) - sum(capped.values())) / sum(active.values())
        over_cap = {
            name: 3.0 * sizes[name]
            for name in active
            if level * active[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: level * weight for name, weight in active.items()}
        capped |= over_cap


def plan_mix(docs, weights=None, **options):
    weights = weights or assign_cyclic_weights(docs, [5, 2, 1])
    return mix_sources(
        docs, weights, block_words=BLOCK_WORDS, shard_blocks=SHARD_BLOCKS, **options
    )


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def mixes(spark):
    docs = documents(spark, make_corpus())
    weights_df = spark.createDataFrame(
        [("a", 3), (None, 1), ("b", 0)], "source string, weight int"
    )
    return run_concurrently(
        spark,
        usual=lambda: plan_mix(docs),
        partial=lambda: plan_mix(docs, weights_df, budget=0.1, seed=1),
        empty=lambda: plan_mix(documents(spark, [])),
        wordless=lambda: plan_mix(documents(spark, [(1, None), (2, "")])),
    )


@pytest.fixture(scope="module")
def views(spark, mixes):
    view_dfs = {
        name: getattr(mixes["usual"], name)()
        for name in ("usage", "passages", "blocks")
    }
    return run_concurrently(
        spark, **{name: df.collect for name, df in view_dfs.items()}
    )


def test_permutations_are_bijections_that_differ_by_key(spark):
    cases_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS at"
    )
    permuted = [
        permute(F.col("at"), F.col("size"), F.lit(key)).alias(f"by{key}")
        for key in (1, 2)
    ]
    result = cases_df.select("*", *permuted).toPandas()
    assert all(
        sorted(group.by1) == list(range(size)) for size, group in result.groupby("size")
    )
    assert (result.by1 == result.by2).mean() < 0.06 and (
        result.by1 == result["at"]
    ).mean() < 0.06


def test_each_source_meets_its_water_filling_target(views):
    sizes, output_sizes = Counter(), Counter()
    for _, text, _, source in make_corpus():
        sizes[source] += len(words(text))
    targets = reference_targets(
        sizes, dict(zip(DOCUMENTS_PER_SOURCE, [5, 2, 1] * 2, strict=True))
    )
    assert {name for name in targets if targets[name] == 3 * sizes[name]} == {
        "Z",
        "c",
        "é",
    }
    expected = [
        (key, len(words(text)), sizes[src], targets[src])
        for key, text, _, src in make_corpus()
    ]
    assert_same_rows([row[:4] for row in views["usage"]], expected)
    for block in views["blocks"]:
        output_sizes[block.source] += len(block.tokens)
    assert all(
        abs(output_sizes[name] - target) <= 0.5 for name, target in targets.items()
    )
    assert all(0 <= row.taken <= 3 * row.size for row in views["usage"])


def test_usage_passages_and_blocks_are_consistent(views):
    word_counts = Counter(
        token.encode() for block in views["blocks"] for token in block.tokens
    )
    assert (
        Counter(word for row in views["passages"] for word in words(row.text))
        == word_counts
    )
    usage_by_doc = Counter()
    for row in views["usage"]:
        usage_by_doc[row.doc_id] += row.taken
    assert (
        Counter(row.doc_id for row in views["passages"] for _ in words(row.text))
        == usage_by_doc
    )
    full_docs = [
        row[:4]
        for row in views["passages"]
        if row.source == "Z" and row.spans == {"a": 1}
    ]
    assert_same_rows(
        full_docs, [row for row in make_corpus() if row[3] == "Z" and row[1]] * 3
    )


def test_words_repeat_only_after_a_full_epoch_of_their_source(views):
    word_counts = Counter(
        token.encode() for block in views["blocks"] for token in block.tokens
    )
    for source in ("a", "b", "c", None):
        counts = {
            word_counts[w]
            for _, text, _, src in make_corpus()
            if src == source
            for w in words(text)
        }
        assert max(counts) - min(counts) <= 1


def test_shards_are_full_and_contain_multiple_sources(views):
    shards = defaultdict(dict)
    for block in views["blocks"]:
        shards[block.shard][block.slot] = block.source
    assert sorted(shards) == list(range(len(shards)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    source_counts = [
        Counter(shards[shard_id].values()) for shard_id in range(len(shards) - 1)
    ]
    assert all(
        counts.total() == SHARD_BLOCKS and len(counts) > 1 for counts in source_counts
    )
    assert len({counts["a"] for counts in source_counts}) > 2
    assert sum(len(block.tokens) != BLOCK_WORDS for block in views["blocks"]) <= 3 * 5


def test_mix_is_independent_of_partitioning_and_row_order(spark, views):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        rerun = plan_mix(documents(spark, make_corpus()[::-1]))
        assert_same_rows(rows_of(rerun.blocks()), views["blocks"])


def test_sources_without_a_positive_weight_are_not_sampled(mixes):
    usage = mixes["partial"].usage().toPandas()
    share = usage["size"].sum() * 0.1 / 4
    assert sorted(set(usage.target)) == pytest.approx([0, share, 3 * share])
    assert usage.groupby("target").taken.sum().tolist() == [
        0,
        round(share),
        round(3 * share),
    ]


def test_handles_empty_corpus_and_empty_documents(mixes):
    assert (
        mixes["empty"].usage().collect() == mixes["wordless"].passages().collect() == []
    )
    assert_same_rows(
        rows_of(mixes["wordless"].usage()), [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    )


def test_plan_has_no_python_udfs_or_cartesian_products(mixes):
    nodes = " ".join(plan_nodes(mixes["usual"].usage()))
    assert not any(
        node_type in nodes for node_type in ("Python", "Arrow", "Pandas", "Cartesian")
    )
