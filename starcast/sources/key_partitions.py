"""Hash-partitioned Parquet storage that lets key lookups avoid a full table scan.

Both partition count and partition size grow with the square root of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join

PARTITION, KEY_HASH = "key_partition", "key_hash"

MIN_PARTITION_ROWS, MAX_PARTITIONS = 2048, 1 << 16
ROW_GROUPS_PER_PARTITION = 32
# Maximum number of key hashes to collect and push down to the scan for row group skipping.
MAX_LISTED_KEYS = 10_000


def compute_num_partitions(n_rows: int) -> int:
    """Return the partition count for a table with ``n_rows`` rows."""
    return max(
        1, min(math.isqrt(n_rows) // 8, n_rows // MIN_PARTITION_ROWS, MAX_PARTITIONS)
    )


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns as strings, so the result does not depend on their type width."""
    return F.xxhash64(*(F.col(name).cast("string") for name in key))


def with_partition_id(
    rows: DataFrame, key: Sequence[str], n_partitions: int
) -> DataFrame:
    """Add a column with each row's hash partition id."""
    return rows.withColumn(
        PARTITION, F.pmod(key_hash(key), F.lit(n_partitions)).cast("int")
    )


def count_rows_by_partition(
    rows: DataFrame, key: Sequence[str], n_partitions: int
) -> dict[int, int]:
    """Return the row count of each non-empty partition."""
    return dict(
        with_partition_id(rows, key, n_partitions).groupBy(PARTITION).count().collect()
    )


def build_in_predicate(column: str, numbers: Iterable[int]) -> str:
    """Build an IN predicate as a SQL string, which parses quickly even for long lists."""
    in_list = ", ".join(map(str, numbers))
    return f"{column} IN ({in_list})" if in_list else "false"


def write_partitions(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    n_partitions: int,
    options: Mapping[str, object] | None = None,
) -> None:
    """Write one subdirectory per non-empty partition, with each file sorted by key.

    Adaptive query execution splits a skewed partition across several tasks.
    """
    partitioned = with_partition_id(rows, key, n_partitions).hint(
        "rebalance", F.col(PARTITION)
    )
    writer = partitioned.sortWithinPartitions(PARTITION, *key).write.options(
        **options or {}
    )
    writer.partitionBy(PARTITION).parquet(path)


@dataclass(frozen=True)
class KeyPartitionedTable:
    """A hash-partitioned table optimized for lookups by ``key``.

    Lookups use partition pruning to skip directories and Bloom filters to skip row groups.
    """

    stored: DataFrame
    key: str
    n_partitions: int

    @staticmethod
    def write(rows: DataFrame, path: str, key: str) -> dict:
        """Write ``rows`` and return the arguments for ``open``. The input is evaluated twice."""
        n_rows = rows.count()
        n_partitions = compute_num_partitions(n_rows)
        rows_per_group = (
            max(MIN_PARTITION_ROWS, n_rows // n_partitions) // ROW_GROUPS_PER_PARTITION
        )
        options = {
            "parquet.block.row.count.limit": rows_per_group,
            f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
            f"parquet.bloom.filter.expected.ndv#{KEY_HASH}": rows_per_group,
            # Every lookup key probes every row group, so the false positive rate must be very low.
            f"parquet.bloom.filter.fpp#{KEY_HASH}": 1e-9,
        }
        hashed = rows.withColumn(KEY_HASH, key_hash([key]))
        write_partitions(hashed, path, [key], n_partitions, options)
        return {"key": key, "n_partitions": n_partitions, "schema": rows.schema.toDDL()}

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, key: str, n_partitions: int, schema: str
    ) -> KeyPartitionedTable:
        """Open the table at ``path``, listing its files without reading them."""
        reader = spark.read.schema(f"{schema}, {KEY_HASH} bigint, {PARTITION} int")
        return cls(reader.parquet(path), key, n_partitions)

    def all_rows(self) -> DataFrame:
        """Return all rows, without the internal hash and partition columns."""
        return self.stored.drop(KEY_HASH, PARTITION)

    def rows_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``, which is evaluated several times."""
        keys = lookup_keys.select(self.key).distinct()
        hashes = [
            row[0]
            for row in keys.select(key_hash([self.key])).take(MAX_LISTED_KEYS + 1)
        ]
        if len(hashes) <= MAX_LISTED_KEYS:
            partitions = {value % self.n_partitions for value in hashes}
            scan = self.stored.filter(build_in_predicate(KEY_HASH, hashes))
        else:
            partitions = count_rows_by_partition(keys, [self.key], self.n_partitions)
            scan = self.stored
        scan = scan.filter(build_in_predicate(PARTITION, partitions)).drop(
            KEY_HASH, PARTITION
        )
        return lookup_join(scan, keys, self.key, "semi")
