"""Ticket fact exports: a typed snapshot for replays and CSV for external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ticketloom.sources.files import HadoopFileSystem, OwnFolder
from ticketloom.sources.store import Store

SNAPSHOT_TABLE = "facts"
CSV_TABLE = "facts_csv"

_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Use RFC 4180 quoting and preserve whitespace, line breaks and microsecond precision.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    **_TIME_FORMATS,
}

# CSV folders created by the current run, keyed by path.
_own_exports: dict[str, OwnFolder] = {}


def snapshot_facts(facts_df: DataFrame, path: str) -> DataFrame:
    """Write the facts as Parquet, replacing any previous snapshot, and return the stored rows."""
    with Store(facts_df.sparkSession, path).commit() as txn:
        return txn.replace(SNAPSHOT_TABLE, facts_df)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written by `snapshot_facts`."""
    return Store(spark, path).read(SNAPSHOT_TABLE)


def write_facts_csv(facts_df: DataFrame, path: str) -> str:
    """Write the facts as CSV with nested columns as JSON, replacing any previous export.

    Returns the folder of plain CSV files for use by external tools. The previous export is
    deleted only if the current run wrote it. An export from an earlier run is only listed as
    unused, like any other pre-existing file under a caller-supplied path.
    """
    json_cols = {
        name: F.to_json(name, _TIME_FORMATS)
        for name in _get_nested_columns(facts_df.schema)
    }
    store = Store(facts_df.sparkSession, path)
    previous_folders = store.folders(CSV_TABLE) if CSV_TABLE in store else []
    with store.commit() as txn:
        folder = txn.new_folder(CSV_TABLE, facts_df.schema)
        _own_exports[folder] = HadoopFileSystem(store.spark, folder).new_folder(folder)
        facts_df.withColumns(json_cols).write.mode("append").options(**CSV_OPTIONS).csv(
            folder
        )
    for stale_folder in _own_exports.keys() & previous_folders:
        _own_exports.pop(stale_folder).remove()
    return folder


def read_facts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export with its original schema. CSV cannot tell empty strings from nulls."""
    store = Store(spark, path)
    schema = store.schema(CSV_TABLE)
    nested_cols = _get_nested_columns(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_cols else f.dataType)
            for f in schema
        ]
    )
    csv_df = (
        spark.read.schema(csv_schema)
        .options(**CSV_OPTIONS)
        .csv(store.folders(CSV_TABLE))
    )
    return csv_df.withColumns(
        {
            name: F.from_json(name, data_type, _TIME_FORMATS)
            for name, data_type in nested_cols.items()
        }
    )


def _get_nested_columns(schema: StructType) -> dict[str, DataType]:
    nested_types = (ArrayType, MapType, StructType)
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, nested_types)
    }
