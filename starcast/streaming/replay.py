"""Replay stored tables through a streaming job, for backfills or restart testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast import storage
from starcast.session import map_concurrently


class StreamReplay:
    """Hash-partitions each table into ``waves`` batches and replays them through a file source.

    Every row is delivered exactly once, in an order unrelated to its ``seq`` or date.
    """

    def __init__(self, *tables: DataFrame, waves: int = 2) -> None:
        self.spark = tables[0].sparkSession
        self.waves = waves
        self._folders = map_concurrently(self.spark, self._deal, tables)
        self.streams = [
            self.spark.readStream.schema(table.schema).parquet(f"{folder}/arrived/*")
            for table, folder in zip(tables, self._folders)
        ]

    def deliver(self, wave: int) -> None:
        """Move the given ``wave`` partition of each table into its stream's source directory."""
        for folder in self._folders:
            staging_path = f"{folder}/waiting/wave={wave}"
            if storage.exists(self.spark, staging_path):
                storage.move(self.spark, staging_path, f"{folder}/arrived/{wave}")

    def run(self, start_query: Callable[..., StreamingQuery]) -> None:
        """Deliver each partition in turn, restarting the query and waiting for it to finish."""
        for wave in range(self.waves):
            self.deliver(wave)
            start_query(*self.streams).awaitTermination()

    def _deal(self, table: DataFrame) -> str:
        folder = storage.new_scratch_path(self.spark)
        partition_expr = (
            f"pmod(hash(monotonically_increasing_id()), {self.waves}) AS wave"
        )
        table.selectExpr("*", partition_expr).write.partitionBy("wave").parquet(
            f"{folder}/waiting"
        )
        if not storage.exists(self.spark, f"{folder}/waiting/wave=0"):
            # An empty file still triggers a micro-batch, so the job creates its output.
            table.limit(0).write.parquet(f"{folder}/waiting/wave=0")
        return folder
