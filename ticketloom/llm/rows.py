"""Row keys and deduplication for data with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType


def row_key(documents: DataFrame, id_column: str) -> Column:
    """Build a non-null key that only identical rows share. Keys sort by id, nulls last."""
    identifier = F.col(id_column)
    values = list(map(_serialize_field, documents.schema))
    # xxhash64 skips nulls, so include null flags to capture their positions.
    content_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.struct(
        identifier.isNull().alias("lacks_id"),
        identifier.alias("id"),
        content_hash.alias("content"),
    )


def distinct_rows(documents: DataFrame, id_column: str) -> DataFrame:
    """Return `(key, row)` for each distinct row. The `row` struct avoids column name collisions."""
    keyed_rows = documents.select(row_key(documents, id_column), F.struct("*")).toDF(
        "key", "row"
    )
    return keyed_rows.dropDuplicates(["key"])


def _serialize_field(field: StructField) -> Column:
    """Serialize any column to a string, using JSON to keep nested values unambiguous."""
    value = F.col("`" + field.name.replace("`", "``") + "`")
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return F.to_json(value) if is_nested else value.cast("string")
