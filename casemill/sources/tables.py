"""Parquet tables that remain readable during writes.

A plain overwrite clears the folder first, so a job that fails midway loses the table. These tables
write to a folder that no reader is using and then mark it as committed. Folders are reused in
rotation, so storage stays bounded. Each table supports only one writer at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.errors import SourceError
from casemill.plans.broadcasts import materialize_with_size
from casemill.sources import files

_COMMIT_MARKER = "_commit.json"
# Sentinel version for a truncated folder. It sorts before every real version.
_EMPTIED = -1

Writer = Callable[[DataFrame, str], None]
Filter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Commit:
    folder: str
    version: int
    schema: str
    note: dict[str, Any]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder)


def _write_parquet(rows: DataFrame, folder: str) -> None:
    files.safe_overwrite_writer(rows, folder).parquet(folder)


def _commit(
    rows: DataFrame,
    folder: str,
    version: int,
    note: dict[str, Any],
    write: Writer = _write_parquet,
) -> None:
    write(rows, folder)
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
    content = {"version": version, "schema": schema, "note": note}
    files.write_marker(rows.sparkSession, f"{folder}/{_COMMIT_MARKER}", content)


def _list_commits(spark: SparkSession, parent: str) -> list[_Commit]:
    """List the commits under `parent`, oldest first."""
    folders = [f"{parent}/{name}" for name in files.list_names(spark, parent)]
    markers = {
        folder: files.read_marker(spark, f"{folder}/{_COMMIT_MARKER}")
        for folder in folders
    }
    commits = [
        _Commit(folder, **marker) for folder, marker in markers.items() if marker
    ]
    return sorted(commits, key=lambda commit: commit.version)


class Table:
    """A table that is fully replaced on each write, alternating between folders `0` and `1`."""

    COPIES = 2

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _current(self) -> _Commit | None:
        commits = _list_commits(self.spark, self.path)
        return commits[-1] if commits else None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current() is not None

    def note(self) -> dict[str, Any]:
        """Return the metadata stored with the current commit."""
        current = self._current()
        return current.note if current else {}

    def version(self) -> int | None:
        """Return the version, which increases with each write, or None before the first write."""
        current = self._current()
        return current.version if current else None

    def _written(self) -> _Commit:
        current = self._current()
        if current is None:
            raise SourceError(f"No table has been written at {self.path}")
        return current

    def folder(self) -> str:
        """Return the folder containing the current version."""
        return self._written().folder

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid only through the next `replace`."""
        return self._written().read(self.spark)

    def replace(
        self, rows: DataFrame, write: Writer = _write_parquet, **note: Any
    ) -> None:
        """Atomically commit `rows`, which may derive from `read()`, with `note` as metadata.

        If `write` uses a format other than Parquet, readers must load from `folder()` directly.
        """
        current = self._current()
        version = current.version + 1 if current else 0
        _commit(rows, f"{self.path}/{version % self.COPIES}", version, note, write)

    def forget_previous(self) -> None:
        """Truncate the inactive folder to purge deleted rows from storage."""
        current = self._written()
        inactive_folder = f"{self.path}/{(current.version + 1) % self.COPIES}"
        _commit(current.read(self.spark).limit(0), inactive_folder, _EMPTIED, {})


class StagedRewrite:
    """Rewrites a plain output folder in place through a sibling staging table.

    Other tools read the folder at a fixed path, so it cannot alternate folders like a `Table`. The
    new rows are staged first, so an interrupted rewrite can resume from them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path.rstrip("/")
        self._table = Table(spark, f"{self._path}_draft")

    def unfinished(self) -> Table | None:
        """Return the staging table if an interrupted rewrite left the folder partially written."""
        is_complete = files.exists(self._table.spark, f"{self._path}/_SUCCESS")
        return (
            self._table
            if self._table.note().get("pending") and not is_complete
            else None
        )

    def rewrite(self, rows: DataFrame, write: Writer, **note: Any) -> None:
        """Overwrite the folder with `rows`, which may derive from it or from `unfinished()`."""
        self._table.replace(rows, **note | {"pending": True})
        write(self._table.read(), self._path)
        self._table.replace(self._table.read().limit(0))
        self._table.forget_previous()


class UpsertTable:
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Each numbered batch of changes is written separately and merged with the base table on read.
    Every `fold_every` batches, the changes are compacted into the base table.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: list[str], fold_every: int = 16
    ):
        self.spark = spark
        self.key = key
        self.fold_every = fold_every
        self._base = Table(spark, f"{path}/base")
        self._changes = f"{path}/changes"

    def _folded_batch(self) -> int:
        return self._base.note().get("folded_batch", -1)

    def _pending(self) -> list[_Commit]:
        last_compacted = self._folded_batch()
        return [
            commit
            for commit in _list_commits(self.spark, self._changes)
            if commit.version > last_compacted
        ]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._base.exists()

    def note(self) -> dict[str, Any]:
        """Return the metadata stored with the latest batch."""
        pending = self._pending()
        return pending[-1].note if pending else self._base.note().get("folded_note", {})

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been written."""
        pending = self._pending()
        return pending[-1].version if pending else self._folded_batch()

    def _awaits_first_rows(self) -> bool:
        return self.last_batch() < 0 and self._base.read().isEmpty()

    def create(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not already exist."""
        if not self.exists():
            self._base.replace(rows)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to `keys`."""

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows if keys is None else rows.join(keys, self.key, "left_semi")

        base = filter_by_keys(self._base.read())
        batches = [
            filter_by_keys(commit.read(self.spark)).withColumn(
                "_batch", F.lit(commit.version)
            )
            for commit in self._pending()
        ]
        if not batches:
            return base
        changes = reduce(DataFrame.unionByName, batches)
        if len(batches) > 1:
            latest_values = (
                F.max_by(c, "_batch").alias(c)
                for c in base.columns
                if c not in self.key
            )
            changes = changes.groupBy(*self.key).agg(*latest_values)
        return changes.select(*base.columns).unionByName(
            base.join(changes, self.key, "left_anti")
        )

    def beside_stored(self, rows: DataFrame) -> DataFrame:
        """Left join `rows` to the table, adding the existing row as struct `stored` (null if new).

        A small key set is used to filter the scan, which avoids shuffling the rest of the table.
        """
        if self._awaits_first_rows():
            return rows.withColumn("stored", F.lit(None).cast(self._base.read().schema))
        incoming = materialize_with_size(
            rows, left_out=set(rows.columns) - set(self.key)
        )
        existing = self.read(incoming.narrowed(*self.key)).selectExpr(
            *self.key, "struct(*) AS stored"
        )
        return incoming.rows.join(existing, self.key, "left")

    def upsert(self, rows: DataFrame, batch: int, **note: Any) -> None:
        """Insert or replace `rows` by key. Batch IDs must increase, but the latest may be retried.

        The initial load is written directly to the base table, so readers can skip the merge.
        """
        if not self.exists() or self._awaits_first_rows():
            self._base.replace(rows, folded_batch=batch, folded_note=note)
            return
        in_use = {
            commit.folder for commit in self._pending() if commit.version != batch
        }
        folders = (f"{self._changes}/{index}" for index in count())
        _commit(
            rows,
            next(folder for folder in folders if folder not in in_use),
            batch,
            note,
        )
        if len(self._pending()) >= self.fold_every:
            self._base.replace(self.read(), folded_batch=batch, folded_note=note)

    def retain(self, filter_fn: Filter) -> None:
        """Keep only the rows that `filter_fn` returns and purge the rest from storage."""
        if not self.exists():
            return
        metadata = {"folded_batch": self.last_batch(), "folded_note": self.note()}
        self._base.replace(filter_fn(self.read()), **metadata)
        self._base.forget_previous()
        for name in files.list_names(self.spark, self._changes):
            _commit(self._base.read().limit(0), f"{self._changes}/{name}", _EMPTIED, {})
