"""A table store with atomic multi-table commits.

Spark writes every result to a new subfolder. A small numbered commit file then lists the
subfolders that make up each table, and readers use the latest commit. A job that fails midway
therefore leaves the previous result intact, a rerun cannot duplicate rows, and replacing a
table never deletes a file. A store supports only one writer at a time.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.session import configure_session
from ticketloom.sources.files import HadoopFileSystem


class Store:
    """A snapshot of the tables under `root`, as of the latest commit when the store is opened.

    Attributes:
        version: The commit number, or 0 if the store has no commits.
        notes: Metadata that jobs commit with their tables, such as completed loads.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        manifest = {"version": 0, "notes": {}, "tables": {}}
        if latest_version := self._count_commits():
            manifest = json.loads(
                self._files.read_text(self._commit_file(latest_version))
            )
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return [f"{self.root}/{folder}" for folder in self._entry(table)["folders"]]

    def sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of the table's `folders`."""
        return [self._files.size(folder) for folder in self.folders(table)]

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._entry(table)["schema"])

    def read(self, table: str, folder_slice: slice = slice(None)) -> DataFrame:
        """Read a Parquet table, optionally limited to a slice of its `folders`."""
        schema = self.schema(table)
        entry = self._entry(table)
        if "appends" in entry:
            read_schema = StructType(
                [*schema, *StructType.fromDDL("_append long, _attempt string")]
            )
            df = self.spark.read.schema(read_schema).parquet(f"{self.root}/{table}")
            is_abandoned = F.col("_attempt").isin(
                [*map(_parse_partition_value, entry["abandoned"])]
            )
            committed_df = df.where(
                (F.col("_append") <= entry["appends"]) & ~is_abandoned
            )
            return committed_df.drop("_append", "_attempt")
        folders_by_base_path = defaultdict(list)
        for folder in self.folders(table)[folder_slice]:
            parent, _, name = folder.rpartition("/")
            folders_by_base_path[parent if "=" in name else None].append(folder)
        if not folders_by_base_path:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        scans = [
            self.spark.read.schema(schema)
            .options(**({"basePath": base_path} if base_path else {}))
            .parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        ]
        return reduce(DataFrame.unionByName, scans).select(*schema.names)

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted folders, to be vacuumed while no writer is active."""
        unused = []
        for table, entry in self._tables.items():
            used = set(entry["folders"])
            base_paths = {folder.rpartition("/")[0] for folder in used} - {table}
            candidates = [
                *entry.get("abandoned", []),
                *self._inside(table, "v[0-9]*-*"),
            ]
            if "appends" in entry:
                candidates += self._inside(
                    f"{table}/_append={entry['appends'] + 1}", "*=*"
                )
            for folder in sorted(base_paths):
                candidates += self._inside(folder, "*=*")
            unused += [
                f"{self.root}/{name}"
                for name in candidates
                if name not in used | base_paths
            ]
        return unused

    @contextmanager
    def commit(self) -> Iterator["Draft"]:
        """Stage changes in a draft and commit them atomically if the block succeeds."""
        draft = Draft(self)
        yield draft
        manifest = {
            "version": draft.version,
            "notes": draft.notes,
            "tables": draft._tables,
        }
        self._files.create_text(
            self._commit_file(draft.version),
            json.dumps(manifest),
            draft=f"{self.root}/_commits/{uuid.uuid4().hex}.draft",
        )
        self.version, self.notes, self._tables = (
            draft.version,
            draft.notes,
            draft._tables,
        )

    def _inside(self, folder: str, pattern: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.names(f"{self.root}/{folder}/{pattern}")
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _count_commits(self) -> int:
        """Count commits by binary search. Versions are contiguous, so no file listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            raise FileNotFoundError(
                f"no table {table!r} has been committed to {self.root}"
            )
        return self._tables[table]


class Draft(Store):
    """An open transaction on a store. Uncommitted changes are visible only to its own reads."""

    def __init__(self, store: Store) -> None:
        self.spark = store.spark
        self.root = store.root
        self._files = store._files
        self.version = store.version + 1
        self.notes = copy.deepcopy(store.notes)
        self._tables = copy.deepcopy(store._tables)

    def new_folder(self, table: str, schema: StructType, keep: int = 0) -> str:
        """Register and return a new path that replaces all but the `keep` oldest table folders."""
        folder = self._unique_folder(table)
        self._set(table, schema, [*self._listed(table)[:keep], folder])
        return f"{self.root}/{folder}"

    def replace(self, table: str, df: DataFrame, keep: int = 0) -> DataFrame:
        """Replace all but the `keep` oldest folders with `df` and return the written rows."""
        return self._write(df, self.new_folder(table, df.schema, keep))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` and return the written rows. New columns are null for existing rows."""
        schema = (
            _merge_schemas(self.schema(table), df.schema)
            if table in self
            else df.schema
        )
        return self._write(
            df, self.new_folder(table, schema, keep=len(self._listed(table)))
        )

    def journal(self, table: str, df: DataFrame) -> None:
        """Write `df` to an append-only table without growing the commit file.

        Each append is a numbered partition, so a commit records only the append count and the
        attempts that failed before committing. New columns are null for existing rows.
        """
        entry = self._tables.get(table, {"folders": [], "appends": 0, "abandoned": []})
        schema = (
            _merge_schemas(self.schema(table), df.schema)
            if table in self
            else df.schema
        )
        append_id = entry["appends"] + 1
        abandoned = entry["abandoned"] + self._inside(
            f"{table}/_append={append_id}", "*=*"
        )
        df.write.parquet(
            f"{self.root}/{table}/_append={append_id}/_attempt={uuid.uuid4().hex}"
        )
        changes = {
            "schema": schema.jsonValue(),
            "appends": append_id,
            "abandoned": abandoned,
        }
        self._tables[table] = entry | changes

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Iterable[str]
    ) -> None:
        """Overwrite the `column` partitions in `df`, plus any in `values` that `df` leaves empty."""
        folder = self._unique_folder(table)
        df.write.partitionBy(column).parquet(f"{self.root}/{folder}")
        new_partitions = self._files.names(f"{self.root}/{folder}/{column}=*")
        replaced = {*values, *map(_parse_partition_value, new_partitions)}
        retained = [
            path
            for path in self._listed(table)
            if _parse_partition_value(path) not in replaced
        ]
        self._set(
            table, df.schema, retained + [f"{folder}/{name}" for name in new_partitions]
        )

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _unique_folder(self, table: str) -> str:
        return f"{table}/v{self.version:06d}-{uuid.uuid4().hex[:12]}"

    def _listed(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if table in self else []

    def _set(self, table: str, schema: StructType, folders: list[str]) -> None:
        self._tables[table] = {"schema": schema.jsonValue(), "folders": folders}


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if existing_types.get(field.name, incoming_type) != incoming_type:
            raise TypeError(
                f"{field.name} is stored as {existing_types[field.name]}, not {incoming_type}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing_types)]
    )
