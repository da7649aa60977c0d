"""Deduplication compares all columns of rows that share an id."""

from ticketloom.llm.rows import distinct_rows

SIMILAR_ROWS = [
    (1, None, "a", None),
    (1, "null", "a", None),
    (1, "a", None, None),
    (1, "a, b", "c", None),
    (1, "a", "b, c", None),
    (None, "a", "b", ["x, y"]),
    (None, "a", "b", ["x", "y"]),
    (None, "a", "b", ["x", None, "y"]),
]


def test_removes_only_exact_duplicates(spark):
    schema = "doc_id long, text string, source string, tags array<string>"
    df = spark.createDataFrame(SIMILAR_ROWS * 2, schema).coalesce(2)
    actual = distinct_rows(df.toDF("doc_id", "text", "a.b", "c`d"), "doc_id").collect()
    assert sorted((tuple(row) for _, row in actual), key=repr) == sorted(
        SIMILAR_ROWS, key=repr
    )
