"""Pair each document with the next one without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.texts import text_or_empty
from starcast.storage import materialize


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with the ``next`` text in id order, wrapping at the end.

    Null texts are treated as empty and null ids sort first. Ties on id are broken by text hash, so
    duplicate rows are adjacent. Empty input returns no rows.

    Rows are range-partitioned, and the first row of each range is copied to the previous range, so
    no window spans more than one range. Only each range's lower bound is collected to the driver.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = docs.select("doc_id", text_or_empty().alias("text")).selectExpr(
        "*", "struct(bigint(doc_id) AS id, xxhash64(text) AS hash) AS place"
    )
    lower_bounds = (
        materialize(keyed_df.select("place"))
        .repartitionByRange(n_partitions, "place")
        .groupBy(F.spark_partition_id())
        .agg(F.min("place").alias("place"))
        .agg(F.sort_array(F.collect_list("place")))
        .first()[0]
    )
    literals = (
        f"({'NULL' if doc_id is None else f'{doc_id}L'}, {text_hash}L)"
        for doc_id, text_hash in lower_bounds
    )
    bounds_col = F.expr(
        f"cast(array({', '.join(literals)}) AS array<struct<id: bigint, hash: bigint>>)"
    )
    search_steps = [
        1 << power for power in range(len(lower_bounds).bit_length(), -1, -1)
    ]
    range_id = F.aggregate(
        F.lit(search_steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds_col, index + step) <= F.col("place"), index + step
        ).otherwise(index),
    )
    ranged_df = keyed_df.select(
        range_id.alias("range"), F.lit(False).alias("visiting"), "*"
    )
    boundary_df = (
        ranged_df.filter(F.get(bounds_col, F.col("range")) == F.col("place"))
        .dropDuplicates(["range"])
        .withColumns(
            {
                "range": F.pmod(F.col("range") - 1, max(1, len(lower_bounds))),
                "visiting": F.lit(True),
            }
        )
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("visiting", "place")
    )
    return (
        ranged_df.unionByName(boundary_df)
        .repartitionById(n_partitions, "range")
        .withColumn("next", next_text)
        .filter("NOT visiting")
        .select("doc_id", "text", "next")
    )
