"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.models.trees import BoostingSettings
from starcast.schema import SCHEMAS
from starcast.session import create_small_df
from starcast.sources.tables import table_path

# A small model for pipeline tests. Accuracy tests use the default settings.
SMALL_BOOSTING_SETTINGS = BoostingSettings(rounds=24, depth=3, learning_rate=0.15)
ID_COLUMNS = ["user_id", "business_id"]


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Ratings or pairs from ``(user, business, stars)``, numbered in the order given."""
    return create_small_df(
        spark, [(seq, *row) for seq, row in enumerate(rows)], SCHEMAS["ratings"]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all ten tables, empty unless provided. Missing fields are null; ``seq`` is added."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        rows = [{"seq": 3 * i + 1, **row} for i, row in enumerate(tables.get(name, []))]
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        # Write rows in reverse to catch code that depends on the on-disk order.
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), table_path(str(folder), name)
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def run_sql_to_pandas(sql: str, folder: str) -> pd.DataFrame:
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    columns, rows = run_sql(sql, folder)
    return pd.DataFrame(rows, columns=columns)


def read_part_files(folder: Path) -> list[list[str]]:
    """Return the lines of each part file in ``folder``, ordered by file name."""
    return [path.read_text().splitlines() for path in sorted(folder.glob("part-*"))]


def compute_relative_rmse(predictions: pd.DataFrame, folder: str) -> float:
    """Return held-out RMSE relative to a baseline that predicts the mean training rating."""
    labelled = run_sql_to_pandas("FROM score_pairs WHERE stars IS NOT NULL", folder)
    scored = labelled.merge(predictions.drop_duplicates(ID_COLUMNS), on=ID_COLUMNS)
    mean = run_sql("SELECT avg(stars) FROM ratings", folder)[1][0][0]
    return np.linalg.norm(scored.stars - scored.prediction) / np.linalg.norm(
        scored.stars - mean
    )


def assert_valid_predictions(predictions: pd.DataFrame, folder: str) -> None:
    """Assert that each pair has one finite prediction and duplicate pairs get the same value."""
    keys = [name for name in ("seq", *ID_COLUMNS) if name in predictions]
    pairs = run_sql_to_pandas("FROM score_pairs", folder)
    assert_same_rows(*(df[keys].itertuples(index=False) for df in (predictions, pairs)))
    assert np.isfinite(predictions.prediction).all()
    assert predictions.groupby(ID_COLUMNS).prediction.nunique().max() == 1


def assert_hybrid_rows(
    predictions: pd.DataFrame, filtering_sql: str, folder: str
) -> None:
    """Assert that predictions are valid and blend the query's CF scores with the model scores."""
    assert_valid_predictions(predictions, folder)
    expected = run_sql_to_pandas(filtering_sql, folder)[[*ID_COLUMNS, "prediction"]]
    actual = predictions[[*ID_COLUMNS, "cf_prediction"]]
    assert_same_rows(actual.itertuples(index=False), expected.itertuples(index=False))
    blended = 0.06 * predictions.cf_prediction + 0.94 * predictions.model_prediction
    assert (predictions.prediction - blended).abs().max() < 1e-12


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to nine decimal places."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-12, abs_tol=1.1e-9)
        return type(a) is type(b) and a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, folder)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), rows)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its file scans."""

    def sum_scan_rows(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


def get_exchange_metrics(df: DataFrame, *metrics: str) -> list[int]:
    """Execute ``df`` and return the given metrics for each shuffle or broadcast reporting them."""

    def iter_metrics(node) -> Iterator[int]:
        name = node.getClass().getSimpleName()
        if name in ("ShuffleExchangeExec", "BroadcastExchangeExec"):
            node_metrics = node.metrics()
            yield from (
                node_metrics.apply(metric).value()
                for metric in metrics
                if node_metrics.contains(metric)
            )
        if name == "AdaptiveSparkPlanExec":
            yield from iter_metrics(node.executedPlan())
        if name.endswith("QueryStageExec"):
            yield from iter_metrics(node.plan())
        for i in range(node.children().size()):
            yield from iter_metrics(node.children().apply(i))

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(iter_metrics(execution.executedPlan()))
