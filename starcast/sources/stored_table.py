"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory and becomes visible only on commit, so a failed job leaves the
table unchanged. Each commit lists all directories in its snapshot, and compaction keeps that list
short, so the cost of opening a table is roughly independent of its history.

A keyed table consists of hash partitions plus pending upserts, which are merged on read. Compaction
rewrites only the partitions with enough changes; the others are shared between versions.

A write may carry a *label*, such as a delivery or micro-batch id, as an idempotency key: the write
is skipped if its label is already committed. Data is never deleted. Concurrent writers are not
supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcast import storage
from starcast.operators.keyed import get_latest_per_key
from starcast.sources import key_partitions
from starcast.sources.commit_log import CommitLog
from starcast.sources.key_partitions import (
    PARTITION,
    compute_num_partitions,
    count_rows_by_partition,
)

# Number of pending upserts, or appended parts at one level, that triggers compaction. Appended parts
# merge into one part at the next level, which keeps their write amplification logarithmic.
MAX_PENDING = 16
# A partition is rewritten once it has at least one pending change per this many rows.
ROWS_PER_CHANGE = 64


class _Commit(NamedTuple):
    """A commit log entry: the write's ``label`` and ``folder``, plus the snapshot's manifest.

    Attributes:
        parts: the directory and compaction level of each appended part or pending upsert.
        partitions: the directory of each partition of a keyed table, or None if it is empty.
        n_rows: an upper bound on the total row count of ``partitions``.
    """

    label: str | None = None
    folder: str = ""
    parts: Sequence[tuple[str, int]] = ()
    partitions: Sequence[str | None] = ()
    n_rows: int = 0


class StoredTable:
    """A versioned table at ``path``. Rows are upserted if it has a ``key``, otherwise appended."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._log = CommitLog(spark, f"{path}/commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.has(0)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._find(label) is not None

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one labelled ``as_of``, isolated from later writes."""
        snapshot = self._version(as_of)
        return self._rows(snapshot, snapshot.partitions)

    def read_around(self, lookup_keys: DataFrame) -> DataFrame:
        """Read a superset of the current rows matching ``lookup_keys``, using partition pruning."""
        snapshot = self._version(None)
        folders = snapshot.partitions
        if len(folders) > 1:
            matched_folders = [
                folders[partition_id]
                for partition_id in count_rows_by_partition(
                    lookup_keys, self.key, len(folders)
                )
            ]
            folders = (
                matched_folders
                if any(matched_folders)
                else [next(filter(None, folders))]
            )
        return self._rows(snapshot, folders)

    def read_labelled(self, label: str) -> DataFrame:
        """Read only the rows written under ``label``."""
        return self._scan([self._version(label).folder])

    def replace(self, rows: DataFrame, label: str | None = None) -> bool:
        """Overwrite the table with ``rows`` and return whether they were written."""
        return self._commit(rows, label, None)

    def add(
        self, rows: DataFrame, label: str | None = None, base_label: str | None = None
    ) -> bool:
        """Append ``rows``, or upsert them if the table has a key. Keys must be unique in ``rows``.

        The write applies to the latest snapshot, or the one labelled ``base_label``. Existing data
        is rewritten only by compaction. Returns whether the rows were written.
        """
        return self._commit(
            rows,
            label,
            self._version(base_label) if base_label or self.exists() else None,
        )

    def compact(self) -> None:
        """Rewrite the full table so that nothing has to be merged on read."""
        self.replace(self.read())

    def _commit(
        self, rows: DataFrame, label: str | None, base_commit: _Commit | None
    ) -> bool:
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if label is not None and self.has(label):
            return False
        version = self._log.count()
        if self.key and base_commit is None:
            commit = self._dealt(rows, version)
        else:
            folder = self._write(rows, version)
            base_commit = base_commit or _Commit()
            commit = base_commit._replace(parts=[*base_commit.parts, (folder, 0)])
            compact_parts = (
                self._upserts_compacted if self.key else self._appends_compacted
            )
            commit = compact_parts(commit, version)._replace(folder=folder)
        if label is not None:
            storage.create_file(
                self.spark, f"{self.path}/labels/{label}/{commit.folder}"
            )
        self._log.write(version, commit._replace(label=label))
        return True

    def _appends_compacted(self, commit: _Commit, version: int) -> _Commit:
        parts = commit.parts
        while len(parts) >= MAX_PENDING and parts[-MAX_PENDING][1] == parts[-1][1]:
            rows = self._scan(folder for folder, _ in parts[-MAX_PENDING:]).hint(
                "rebalance"
            )
            parts = [
                *parts[:-MAX_PENDING],
                (self._write(rows, version), parts[-1][1] + 1),
            ]
        return commit._replace(parts=parts)

    def _upserts_compacted(self, commit: _Commit, version: int) -> _Commit:
        """Merge pending upserts into partitions with enough changes; combine the rest in one part."""
        if len(commit.parts) < MAX_PENDING:
            return commit
        changes = self._changes(commit)
        folders = list(commit.partitions)
        change_counts = count_rows_by_partition(changes, self.key, max(1, len(folders)))
        if compute_num_partitions(
            commit.n_rows + sum(change_counts.values())
        ) >= 2 * len(folders):
            return self._dealt(self._overlaid(changes, folders), version)
        min_changes = commit.n_rows / len(folders) / ROWS_PER_CHANGE
        rewrite_ids = [
            partition_id
            for partition_id, count in change_counts.items()
            if count >= min_changes
        ]
        needs_rewrite = key_partitions.build_in_predicate(PARTITION, rewrite_ids)
        parts = []
        partitioned = key_partitions.with_partition_id(changes, self.key, len(folders))
        if len(rewrite_ids) < len(change_counts):
            parts.append(
                (
                    self._write(
                        partitioned.filter(f"NOT {needs_rewrite}").drop(PARTITION),
                        version,
                    ),
                    0,
                )
            )
        if rewrite_ids:
            rows = self._overlaid(
                partitioned.filter(needs_rewrite).drop(PARTITION),
                [folders[n] for n in rewrite_ids],
            )
            for partition_id, folder in self._write_partitions(
                rows, _generate_folder_name(version), len(folders)
            ):
                folders[partition_id] = folder
        n_rows = commit.n_rows + sum(
            change_counts[partition_id] for partition_id in rewrite_ids
        )
        return commit._replace(parts=parts, partitions=folders, n_rows=n_rows)

    def _dealt(self, rows: DataFrame, version: int) -> _Commit:
        """Write a full snapshot. Rows are materialized once, then counted to size the partitions."""
        name = _generate_folder_name(version)
        with storage.folder_beside(self.spark, self._data(name)) as staging_dir:
            rows.write.parquet(f"{staging_dir}/rows")
            rows = self.spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")
            n_rows = rows.count()
            n_partitions = compute_num_partitions(n_rows)
            if n_partitions == 1:
                storage.move(self.spark, f"{staging_dir}/rows", self._data(name))
                return _Commit(None, name, [], [name], n_rows)
            partition_folders = dict(self._write_partitions(rows, name, n_partitions))
            return _Commit(
                None,
                name,
                [],
                list(map(partition_folders.get, range(n_partitions))),
                n_rows,
            )

    def _rows(self, snapshot: _Commit, partitions: Sequence[str | None]) -> DataFrame:
        if self.key and snapshot.parts:
            return self._overlaid(self._changes(snapshot), partitions)
        return self._scan([*partitions, *(folder for folder, _ in snapshot.parts)])

    def _changes(self, snapshot: _Commit) -> DataFrame:
        """Return the latest pending upsert for each key. File paths sort in commit order."""
        pending = self._scan(folder for folder, _ in snapshot.parts)
        versioned = pending.selectExpr("*", "_metadata.file_path AS _version")
        return get_latest_per_key(versioned, self.key, "_version").select(
            pending.columns
        )

    def _overlaid(
        self, changes: DataFrame, partitions: Sequence[str | None]
    ) -> DataFrame:
        if not any(partitions):
            return changes
        return changes.unionByName(
            self._scan(partitions).join(changes, self.key, "left_anti")
        )

    def _version(self, label: str | None) -> _Commit:
        commit = self._find(label) if label else self._load(self._log.count() - 1)
        if commit is None:
            raise FileNotFoundError(
                f"No {label or 'table'} has been committed at {self.path}"
            )
        return commit

    def _find(self, label: str) -> _Commit | None:
        """Find the commit for ``label`` from its write attempts, of which at most one committed."""
        for folder in storage.list_names(self.spark, f"{self.path}/labels/{label}"):
            commit = self._load(int(folder.partition("-")[0]))
            if commit and commit.folder == folder:
                return commit
        return None

    def _load(self, version: int) -> _Commit | None:
        entry = self._log.read(version)
        return entry and _Commit(*entry)

    def _write(self, rows: DataFrame, version: int) -> str:
        name = _generate_folder_name(version)
        rows.write.parquet(self._data(name))
        return name

    def _write_partitions(
        self, rows: DataFrame, name: str, n_partitions: int
    ) -> list[tuple[int, str]]:
        """Write ``rows`` and return the id and directory of each non-empty partition."""
        key_partitions.write_partitions(rows, self._data(name), self.key, n_partitions)
        partition_folders = (
            entry
            for entry in storage.list_names(self.spark, self._data(name))
            if "=" in entry
        )
        return [
            (int(folder.partition("=")[2]), f"{name}/{folder}")
            for folder in partition_folders
        ]

    def _scan(self, folders: Iterable[str | None]) -> DataFrame:
        return self.spark.read.parquet(*map(self._data, filter(None, folders))).drop(
            PARTITION
        )

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"


def _generate_folder_name(version: int) -> str:
    return f"{version:010d}-{uuid.uuid4().hex}"


def compute_content_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent hash of ``rows``, used to detect duplicate deliveries."""
    digest = f"sum(cast(xxhash64({', '.join(rows.columns)}) AS decimal(38, 0)))"
    return rows.selectExpr(
        f"md5(concat_ws('-', string(count(*)), string({digest})))"
    ).first()[0]
