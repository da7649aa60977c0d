"""Each pipeline stage's output feeds the next stage. All abusive text is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, edge_case_rows, random_text, run_concurrently
from ticketloom.sources.scratch import materialize

CLEAN_DOCS = [(100 + n, random_text(n, 200), "aa", "ab"[n % 4 == 0]) for n in range(40)]
DIRTY_DOCS = [
    (200, "123 456", "aa", "a"),
    (201, None, None, None),
    (202, "日本語のテキスト", None, "a"),
    (203, random_text(90, 20) + ". You are an idiot, and I will kill you.", "aa", "a"),
    (204, CLEAN_DOCS[0][1].upper(), "aa", "a"),
    (None, CLEAN_DOCS[1][1], "aa", "a"),
    CLEAN_DOCS[2],
]


def store(spark, folder, rows):
    df = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    stages_dir, edge_case_dir, empty_dir = (
        tmp_path_factory.mktemp("corpus") for _ in range(3)
    )

    def run_stages():
        folder = store(spark, stages_dir, CLEAN_DOCS + DIRTY_DOCS)
        results = [spark.read.parquet(f"{folder}/documents.parquet")]
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], folder)))
        return [(result.dtypes, result.collect()) for result in results]

    def make_job(folder, rows):
        return lambda: corpus_pipeline.run(spark, store(spark, folder, rows)).collect()

    edge_case_job = make_job(edge_case_dir, [(*row, "aa") for row in edge_case_rows()])
    return run_concurrently(
        spark, stages=run_stages, odd=edge_case_job, empty=make_job(empty_dir, [])
    )


def test_all_but_the_last_stage_preserve_the_schema(runs):
    input_schema, *intermediate_schemas, _ = [dtypes for dtypes, _ in runs["stages"]]
    assert intermediate_schemas == [input_schema] * 4


def test_each_filter_drops_only_the_expected_rows(runs):
    input_ids, known_language_ids, non_toxic_ids, deduplicated_ids = (
        Counter(row.doc_id for row in rows) for _, rows in runs["stages"][:4]
    )
    assert input_ids - known_language_ids == Counter([200, 201, 202])
    assert known_language_ids - non_toxic_ids == Counter([203])
    assert deduplicated_ids == Counter(row[0] for row in CLEAN_DOCS)


def test_encoding_stage_consumes_the_mixed_corpus(runs):
    (_, mixed), (_, encoded) = runs["stages"][4:]
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert word_counts == {"a": round(8_000 * 5 / 7), "b": round(8_000 * 2 / 7)}
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_handles_edge_case_and_empty_corpora(runs):
    assert runs["odd"] and all(row.round_trips for row in runs["odd"])
    assert runs["empty"] == []


def test_resumes_after_interruption_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch, capsys
):
    folder = store(spark, tmp_path, CLEAN_DOCS)
    root = str(tmp_path / "store")
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if calls == [100, 101]:
                raise InterruptedError
            return docs.where(F.col("doc_id") != doc_id)

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_drop_stage(100)), ("b", make_drop_stage(101))],
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_restartable(spark, folder, root)
    resumed = corpus_pipeline.run_restartable(spark, folder, root)
    assert {row.doc_id for row in resumed.read("b").collect()} == set(range(102, 140))

    corpus_pipeline.main(["--data", folder, "--store", root])
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [["a", "39"], ["b", "38"]] and calls == [100, 101, 101]

    resumed.read("a").write.mode("append").parquet(f"{folder}/documents.parquet")
    restarted = corpus_pipeline.run_restartable(spark, folder, root)
    assert restarted.notes["rows"] == {"a": 78, "b": 76} and calls[3:] == [100, 101]
