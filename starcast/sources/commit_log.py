"""A commit log of small, numbered JSON entries. Data is visible only once an entry refers to it."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from starcast import storage


class CommitLog:
    """An append-only log in ``folder``. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def has(self, version: int) -> bool:
        """Return whether an entry exists for ``version``. Versions start at 0."""
        return storage.exists(self.spark, self._path(version))

    def count(self) -> int:
        """Count the entries by exponential search, which relies on versions being contiguous."""
        bound = 1
        while self.has(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1), True, bound // 2, key=lambda n: not self.has(n)
        )

    def read(self, version: int) -> Any:
        """Return the entry for ``version``, or None if it does not exist."""
        if not self.has(version):
            return None
        return json.loads(storage.read_file(self.spark, self._path(version)))

    def write(self, version: int, entry: Any) -> None:
        """Append the next entry. Fails if a concurrent writer has already committed ``version``."""
        storage.create_file(self.spark, self._path(version), json.dumps(entry))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
