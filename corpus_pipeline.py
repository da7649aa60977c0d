"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the input data directory.
Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm import bpe, language, queries, simhash, toxicity
from ticketloom.session import build_session
from ticketloom.sources.scratch import IterationCheckpointer
from ticketloom.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's languages."""
    identified_df = queries.with_language(_pack_row(docs, "doc_id", "text", "lang"))
    return identified_df.where(language.is_recognised()).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    labels_df = queries.read_table(spark, sf_dir, "labels")
    scored_df = queries.with_toxicity(_pack_row(docs, "doc_id", "text"), labels_df)
    return scored_df.where(F.col("toxicity") < toxicity.TOXICITY_THRESHOLD).select(
        "row.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_DIFFERING_BITS,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source meets its target word count."""
    return (
        queries.build_mix_plan(docs)
        .passages()
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ids and flag whether they decode to the original text."""
    vocabulary = queries.load_vocabulary(queries.ENCODING_VOCABULARY)
    return bpe.encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage. It is deleted once the next stage's output has been written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def run_restartable(spark: SparkSession, sf_dir: str, root: str) -> Store:
    """Like `run`, but commit each stage's output under its stage name to the store at `root`.

    An interrupted run resumes after the last completed stage. If any `documents` or `labels` file
    has changed since then, all stages are rerun. The store's `rows` note maps each stage completed
    for the current input to its row count.
    """
    store, docs = Store(spark, root), queries.read_table(spark, sf_dir, "documents")
    digests = [
        _files_digest(df) for df in (docs, queries.read_table(spark, sf_dir, "labels"))
    ]
    completed = (
        dict(store.notes["rows"]) if store.notes.get("inputs") == digests else {}
    )
    for name, stage in STAGES:
        if name not in completed:
            with store.commit() as txn:
                completed[name] = txn.replace(name, stage(spark, docs, sf_dir)).count()
                txn.notes.update(inputs=digests, rows=dict(completed))
        docs = store.read(name)
    return store


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--store", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    store = run_restartable(build_session(), args.data, args.store)
    for name, row_count in store.notes["rows"].items():
        print(name, row_count, *store.folders(name), sep="\t")


def _files_digest(df: DataFrame) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading data columns."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes_df = df.select(F.xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes_df.agg(F.bit_xor("file")).first()[0]


def _pack_row(docs: DataFrame, *inputs: str) -> DataFrame:
    """Select `inputs` plus a `row` struct of all columns, so an operator cannot overwrite them."""
    return docs.select(*inputs, F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
