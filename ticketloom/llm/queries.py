"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains `documents`, `labels`, `embeddings` and `pages`. Models are trained only on rows
that are not `held_out`, so they can be evaluated on the holdout set. Vocabulary files are read from
`tokenizer_folder`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm import bpe, class_lm, language, mixing, simhash, toxicity
from ticketloom.llm.embedding_dedup import near_duplicate_vectors
from ticketloom.llm.inner_products import quantize, top_inner_products
from ticketloom.llm.site_templates import extract_main_text
from ticketloom.llm.token_counts import count_tokens
from ticketloom.llm.vocabulary import Vocabulary, read_vocabulary

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(ENCODING_VOCABULARY, tokenizer_folder)
    encoded = bpe.encode(
        read_table(spark, folder, "documents"), vocabulary, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    vocabulary = load_vocabulary(COUNTING_VOCABULARY, tokenizer_folder)
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return with_toxicity(documents, labels).select(
        "doc_id",
        _is_held_out(),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        "matched_clauses",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and match score."""
    predictions = with_language(read_table(spark, folder, "documents"))
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", F.col("lang_score").alias("score")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine >= 0.98."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = simhash.find_near_duplicates(
        read_table(spark, folder, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_DIFFERING_BITS,
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the class model and the unigram baseline."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=7, fold=2)
    model = class_lm.train_class_model(documents.where(~held_out))
    return class_lm.score_texts(documents, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def inner_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th vector, quantized to 1/256 steps."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding"), 256))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


INNER_PRODUCT_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return build_mix_plan(read_table(spark, folder, "documents")).usage()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its character count."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def with_language(documents: DataFrame) -> DataFrame:
    """Predict every document's language using profiles learned from the training split."""
    profiles = language.learn_profiles(documents.where(~_is_held_out()))
    return language.identify_language(documents, profiles)


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's toxicity using a model fitted on the training split's labels."""
    model = toxicity.train_toxicity(documents, labels.where(~_is_held_out()))
    return toxicity.score_toxicity(documents, model)


def build_mix_plan(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix the same size as the corpus, with at most three epochs per source."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.mix_sources(documents, weights, budget=1.0, max_epochs=3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_vocabulary(name: str, tokenizer_folder: str | None = None) -> Vocabulary:
    """Load a vocabulary file from `tokenizer_folder`, which defaults to TOKENIZER_DIR."""
    return read_vocabulary(Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], name))


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag holdout rows using a hash-based split that stays stable as the corpus grows.

    Rows with a null id belong to neither the training set nor the holdout set.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")
