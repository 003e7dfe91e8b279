"""Helpers for reading a corpus and applying Python functions to it in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.tables import table_path
from starcast.storage import total_bytes

Item = TypeVar("Item")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate bytes of text that a task converts to Python objects at a time.
SLICE_BYTES = 1 << 20
BATCH_ROWS = 1024
# A Parquet file up to this size usually has a single row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 1 << 27
# This codec makes intermediate tables that hold full texts a third smaller.
TEXT_COMPRESSION = "zstd"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning it if the scan would use at most half the cores."""
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    files = df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if (
        2 * len(files) <= n_cores
        and total_bytes(spark, path) < len(files) * ROW_GROUP_BYTES
    ):
        return df.repartition(n_cores)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """Return a 16-byte hash of ``text`` for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def with_replaced_text(df: DataFrame) -> DataFrame:
    """Unpack the ``row`` struct with the new ``text``, updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return df.select(row.alias("row")).select("row.*")


def batch_by_weight(
    items: Iterable[Item], get_weight: Callable[[Item], int], max_weight: int
) -> Iterator[list[Item]]:
    """Batch consecutive items up to ``max_weight``; an oversized item gets its own batch."""
    batch, total = [], 0
    for item in items:
        weight = get_weight(item)
        if batch and total + weight > max_weight:
            yield batch
            batch, total = [], 0
        batch.append(item)
        total += weight
    if batch:
        yield batch


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(*pair) for pair in zip(columns, schema.types)], schema=schema
    )


def to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield tuples from Arrow batches, converting ``BATCH_ROWS`` rows at a time."""
    for batch in batches:
        for offset in range(0, len(batch), BATCH_ROWS):
            columns = batch.slice(offset, BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def map_texts(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Iterable[Sequence]],
    schema: str,
    keep_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` followed by the columns computed by ``func``, without a shuffle.

    ``func`` receives one list per string or binary column in ``input_cols`` and returns one tuple
    matching ``schema`` per row.
    """
    keep_schema = df.select(*keep_cols).schema
    result_schema = arrow_schema(schema)
    n_keep_cols = len(keep_schema)
    output_names = keep_schema.names + result_schema.names

    def process_batches(batches):
        for batch in batches:
            sizes = pc.binary_length(batch.column(n_keep_cols)).fill_null(0).to_pylist()
            for indices in batch_by_weight(
                range(len(batch)), sizes.__getitem__, SLICE_BYTES
            ):
                columns = batch.slice(indices[0], len(indices)).columns
                results = func(
                    *(column.to_pylist() for column in columns[n_keep_cols:])
                )
                yield pa.record_batch(
                    columns[:n_keep_cols] + to_batch(results, result_schema).columns,
                    output_names,
                )

    aliased_cols = (column.alias(f"_input{i}") for i, column in enumerate(input_cols))
    output_schema = StructType(keep_schema.fields + StructType.fromDDL(schema).fields)
    return df.select(*keep_cols, *aliased_cols).mapInArrow(
        process_batches, output_schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as tuples, through ``func``."""
    result_schema = arrow_schema(schema)

    def process_batches(batches):
        for results in batched(func(to_rows(batches)), BATCH_ROWS):
            yield to_batch(results, result_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, func: Callable[[list[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Group by the first column and apply ``func`` to each group, which must fit in memory."""

    def process_groups(sorted_rows):
        for _, group in groupby(sorted_rows, itemgetter(0)):
            yield from func(list(group))

    return map_rows(repartition_by_key(df, df.columns[0]), process_groups, schema)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort by ``key``, fixing the partition count so small data still uses all cores."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


class BoundedCache(dict):
    """Memoises ``compute`` by key. A cache miss clears all entries once there are ``limit``."""

    def __init__(self, compute: Callable, limit: int):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        result = self[key] = self.compute(key)
        return result
