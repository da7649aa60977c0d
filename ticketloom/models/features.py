"""Feature extraction that represents tickets as sets of tokens, such as `channel=chat`.

Tokens are hashed into a fixed number of features, so model size is independent of data volume,
and null or unseen values need no special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.custom_fields import custom_field_pairs

# Request attributes supplied by the customer.
REQUEST_COLUMNS = ("tags", "custom_fields", "channel", "priority", "ticket_type")


def categorical_tokens(*columns: str) -> Column:
    """Build one `column=value` token per column; a null value yields just the column name."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in columns)
    )


def magnitude(column: str) -> Column:
    """Encode a numeric column as cumulative log2 bucket tokens, so similar values share tokens."""
    value = F.col(column)
    buckets = F.sequence(F.lit(0), F.log2(value + 1.0).cast("int"))
    tokens = F.transform(buckets, lambda bucket: F.concat(F.lit(f"{column}>"), bucket))
    return F.when((value >= 0) & (value < float("inf")), tokens).otherwise(F.array())


def request_tokens() -> Column:
    """Tokenize `REQUEST_COLUMNS`: one token per tag, custom field and categorical column."""
    fields = F.transform(
        custom_field_pairs(F.col("custom_fields")),
        lambda pair: F.concat_ws("=", pair["field_id"], pair["field_value"]),
    )
    return F.concat(
        _prefix_tokens("tag=", F.col("tags")),
        _prefix_tokens("field", fields),
        categorical_tokens("channel", "priority", "ticket_type"),
    )


def _prefix_tokens(prefix: str, values: Column) -> Column:
    tokens = F.transform(
        values, lambda v: F.concat_ws("", F.lit(prefix), F.lower(F.trim(v)))
    )
    return F.coalesce(tokens, F.array().cast("array<string>"))
