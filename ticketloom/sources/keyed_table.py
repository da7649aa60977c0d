"""Merge-on-read tables with incremental upserts and file pruning on reads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.versions import latest_per_key
from ticketloom.sources.store import Draft, Store

MAX_FOLDERS = 8
_VERSION, _REMOVED = "_version", "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. An upsert appends only the incoming rows.

    Attributes:
        name: The table's name in its store.
        key: The primary key columns; null is treated as a regular key value.
        precedence: The ordering columns for deduplication. The row with the greatest values is
            kept; by default, this is the most recently upserted row.
    """

    name: str
    key: tuple[str, ...]
    precedence: tuple[str, ...] = (_VERSION,)

    def read(self, store: Store) -> DataFrame:
        """Return all current rows."""
        if self.precedence != (_VERSION,) or len(store.folders(self.name)) == 1:
            return self._resolve(store, store.read(self.name))
        # Most rows are in the base (oldest) folder. Excluding them from the window allows predicate
        # pushdown, so only rows matching the query are anti-joined against the changed keys.
        base_df = store.read(self.name, slice(1))
        delta_df = store.read(self.name, slice(1, None))
        changed_keys_df = delta_df.select(F.struct(*self.key).alias("_changed"))
        unchanged_df = base_df.join(
            changed_keys_df, F.struct(*self.key) == F.col("_changed"), "left_anti"
        )
        return _drop_tombstones(
            unchanged_df.unionByName(
                latest_per_key(delta_df, self.key, self.precedence)
            )
        )

    def read_where(self, store: Store, key_filter: Column) -> DataFrame:
        """Return the current rows matching a key predicate, which is pushed down to the scan."""
        return self._resolve(store, store.read(self.name).where(key_filter))

    def find(
        self, store: Store, keys_df: DataFrame, scan_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows matching `keys_df`, which contains some or all key columns.

        `scan_filter` is applied to the stored files before deduplication. It must never keep
        an outdated row while filtering out the row that superseded it.
        """
        df = (
            store.read(self.name)
            if scan_filter is None
            else store.read(self.name).where(scan_filter)
        )
        return self._resolve(store, df.join(keys_df, keys_df.columns, "left_semi"))

    def upsert(
        self, txn: Draft, updates_df: DataFrame, remove: str | None = None
    ) -> DataFrame:
        """Upsert `updates_df`, which must have one row per key, and return the rows as stored.

        `remove` names a boolean column that marks the keys to delete instead.
        """
        changes_df = (
            updates_df.withColumnRenamed(remove, _REMOVED) if remove else updates_df
        )
        metadata_cols: dict[str, Column] = {
            _REMOVED: F.col(_REMOVED) if remove else F.lit(False),
            _VERSION: F.lit(txn.version).cast("bigint"),
        }
        stored_df = txn.append(self.name, changes_df.withColumns(metadata_cols))
        if len(txn.folders(self.name)) > MAX_FOLDERS:
            self._merge_newest(txn)
        return _drop_tombstones(stored_df)

    def _resolve(self, store: Store, df: DataFrame) -> DataFrame:
        if len(store.folders(self.name)) > 1:
            df = latest_per_key(df, self.key, self.precedence)
        return _drop_tombstones(df)

    def _merge_newest(self, txn: Draft) -> None:
        """Compact the newest folders to limit read amplification.

        Compaction starts at the oldest folder that is no larger than all newer folders combined,
        and always includes the two newest folders.
        """
        sizes = txn.sizes(self.name)
        candidate_indices = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        start_index = next(candidate_indices, len(sizes) - 2)
        merged_df = latest_per_key(
            txn.read(self.name, slice(start_index, None)), self.key, self.precedence
        )
        txn.replace(
            self.name,
            merged_df if start_index else merged_df.where(~F.col(_REMOVED)),
            start_index,
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~F.col(_REMOVED)).drop(_VERSION, _REMOVED)
