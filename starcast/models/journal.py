"""Checkpoints of each training pass, so that a new process can resume after a crash.

Each pass writes one small record of the splits and leaves it found. Residuals can be recomputed
from those, so nothing that grows with the data is stored. Training is deterministic: a restart
replays the existing records and computes only the missing passes.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections import defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from starcast import storage

Arrays = tuple[np.ndarray, ...]


class Journal:
    """Checkpoint records under ``folder``, shared by runs with the same ``fingerprint``.

    Each file name includes a digest of the content, so partially written or corrupt records are
    detected and skipped. Runs with other fingerprints use other subfolders, which are never read.
    """

    def __init__(self, spark: SparkSession, folder: str, fingerprint: tuple) -> None:
        self.spark = spark
        self.folder = f"{folder}/{_compute_digest(repr(fingerprint).encode())}"
        self.replayed: set[str] = set()
        self._files = defaultdict(list)
        for filename in storage.list_names(spark, self.folder):
            self._files[filename.partition(".")[0]].append(filename)

    def get(self, name: str, compute: Callable[[], Arrays]) -> Arrays:
        """Return the arrays saved as ``name``, or compute and save them if none are valid."""
        for filename in self._files[name]:
            content = storage.read_bytes(self.spark, f"{self.folder}/{filename}")
            if filename.endswith(_compute_digest(content)):
                self.replayed.add(name)
                return tuple(np.load(io.BytesIO(content)).values())
        arrays, buffer = compute(), io.BytesIO()
        np.savez(buffer, *arrays)
        filename = f"{name}.{uuid.uuid4().hex[:8]}.{_compute_digest(buffer.getvalue())}"
        storage.write_bytes(self.spark, f"{self.folder}/{filename}", buffer.getvalue())
        return arrays


class NoOpJournal:
    """A journal that stores nothing, for runs that do not need crash recovery."""

    replayed: frozenset[str] = frozenset()

    def get(self, name: str, compute: Callable[[], Arrays]) -> Arrays:
        """Compute and return the arrays without saving them."""
        return compute()


def _compute_digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()[:32]
