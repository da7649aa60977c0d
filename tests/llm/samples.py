"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from ticketloom.session import concurrently

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "It's what they'll say: we've 'quoted' 3.14 and ²½!\n\n  Indented and spaced  ",
    "ÉCOLE İstanbul straße 日本語のテキスト 😀😀 \x00 \x1c \U00013460",
    "before<|endoftext|> between <|endoftext|><|endoftext|>",
    "12345 !!! ...",
    "a" * 5_000,
    " ".join(f"word{i % 977}" for i in range(60_000)),
]

# Column names that the operators use for intermediate or output columns.
CLASHING_NAMES = """id row key node n word size offset score count host group vector length level
    tokens spans fingerprint component_id n_tokens toxicity lang_pred token_ids _salt""".split()


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows, optionally followed by `lang` and `source`."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(padded, DOCUMENT_SCHEMA).coalesce(2)
    )


def edge_case_rows():
    """Return one row per edge case text, plus a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "Two  Words"),
        (3, "another text"),
        (None, "no id at all"),
    ]


def with_clashing_columns(df):
    """Add map columns, which cannot be hashed or sorted, under the names the operators use."""
    return df.selectExpr("*", *(f"map('a', 1) AS `{name}`" for name in CLASHING_NAMES))


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def random_text(seed, num_words, syllables="ka to mi ra nu se lo pe"):
    """Generate a text of random words with one to three syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def run_concurrently(spark, **jobs):
    """Run small jobs concurrently, as each leaves most cores idle, and return results by name."""
    return dict(zip(jobs, concurrently(spark, jobs.values()), strict=True))


def plan_nodes(df):
    """Return the set of words, including node names, in a DataFrame's physical plan."""
    return set(
        re.findall(r"[A-Za-z]+", df._jdf.queryExecution().executedPlan().toString())
    )


def invalid_utf8(spark):
    """Create one document with a deliberately invalid UTF-8 byte, which decodes as U+FFFD."""
    return spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF62') AS text")
    )
