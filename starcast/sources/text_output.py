"""Text outputs published by jobs: predictions as CSV and the training curve as TSV.

An output is a directory of part files written in parallel. Each file has a header, and reading the
files in name order preserves row order. Predictions can also be written as a single file.

New output is fully staged before it replaces the previous output, which is archived. Swapping a
directory takes two renames. If the job is killed between them, readers fall back to the backup of
the previous output, and the next writer restores it.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import storage

# Unlike the data rows, the predictions header has a space after each comma.
PREDICTIONS_HEADER = "user_id, business_id, prediction"

# Part file numbers are padded to five digits, so only this many sort correctly by name.
MAX_ORDERED_FILES = 100_000

# Spark and Hadoop skip names that start with an underscore when they read a directory.
PREVIOUS_OUTPUTS_DIR = "_earlier"
# Sibling path templates: the backup used during a swap, and the archive for single-file outputs.
SET_ASIDE = "{}.starcast-replaced"
EARLIER_FILES = "_earlier-{}"
TRAINING_CURVE, TRAINING_LOG = "_curve", "_log"
OUTPUT_NAME_PREFIXES = ("part-", "_SUCCESS", "_temporary", TRAINING_CURVE, TRAINING_LOG)

LOG_SCHEMA = (
    "iter int, n_train bigint, n_labelled bigint, train_rmse double, heldout_rmse double, "
    "output_rmse double"
)


def sort_for_output(df: DataFrame, column: str) -> DataFrame:
    """Sort ``df`` globally, capping the partition count so part files sort correctly by name."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ORDERED_FILES
    ):
        return df.orderBy(column)
    return df.repartitionByRange(MAX_ORDERED_FILES, column).sortWithinPartitions(column)


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write delimited text with a header to a new directory, without quoting or trimming."""
    # With the default comment character, the writer would quote a line that starts with "#".
    df.write.options(maxRecordsPerFile=0, comment="\0").csv(
        path,
        sep=separator,
        header=True,
        quote="",
        escapeQuotes=False,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_predictions(
    predictions: DataFrame, path: str, log: DataFrame | None = None
) -> None:
    """Publish the ids and unrounded ``prediction`` of each row, in ``seq`` order.

    If given, the training ``log`` and its curve are published to subdirectories in the same swap.
    """
    with replacing(predictions.sparkSession, path) as staging_dir:
        _write_prediction_lines(sort_for_output(predictions, "seq"), staging_dir)
        if log is not None:
            _write_log(log, staging_dir)


def write_predictions_file(
    predictions: DataFrame, path: str, log: DataFrame | None = None
) -> None:
    """Atomically publish predictions as a single CSV file.

    A single task writes the file, so this suits outputs small enough to read on one machine. If
    given, the training ``log`` is written to the directory ``path`` + ``.log``.
    """
    spark = predictions.sparkSession
    recover_interrupted_swap(spark, path)
    is_dir = storage.exists(spark, path) and not storage.is_file(spark, path)
    if is_dir:
        _check_no_unexpected_files(spark, path, OUTPUT_NAME_PREFIXES)
    with storage.folder_beside(spark, path) as staging_dir:
        _write_prediction_lines(
            predictions.repartition(1).sortWithinPartitions("seq"), staging_dir
        )
        (part_file,) = (
            name
            for name in storage.list_names(spark, staging_dir)
            if name.startswith("part-")
        )
        if is_dir:
            storage.move(spark, path, storage.beside(spark, path, SET_ASIDE))
        archive_path = f"{storage.beside(spark, path, EARLIER_FILES)}/{time.time_ns()}"
        try:
            storage.replace_file(
                spark, f"{staging_dir}/{part_file}", path, archive_path
            )
        finally:
            recover_interrupted_swap(spark, path)
    if log is not None:
        with replacing(spark, f"{path}.log") as log_dir:
            _write_log(log, log_dir)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions, dropping all header lines, including repeats in concatenated files."""
    schema = "user_id string, business_id string, prediction string"
    raw_rows = spark.read.csv(
        resolve_output_path(spark, path), schema, quote="", mode="FAILFAST"
    )
    rows = raw_rows.filter(F.concat_ws(",", *raw_rows.columns) != PREDICTIONS_HEADER)
    return rows.withColumn("prediction", F.col("prediction").cast("double")).fillna("")


def write_curve(curve: DataFrame, path: str) -> None:
    """Publish a learning curve as tab-separated ``iter`` and ``RMSE``."""
    with replacing(curve.sparkSession, path) as staging_dir:
        write_delimited(
            sort_for_output(curve, "iter").selectExpr("iter", "rmse AS RMSE"),
            staging_dir,
            "\t",
        )


def read_training_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the training log published with the predictions at ``path``."""
    path_glob = f"{resolve_output_path(spark, path)}/{TRAINING_LOG}/part-*"
    return spark.read.csv(path_glob, LOG_SCHEMA, sep="\t", header=True, mode="FAILFAST")


@contextmanager
def replacing(
    spark: SparkSession, path: str, names: tuple[str, ...] = OUTPUT_NAME_PREFIXES
) -> Iterator[str]:
    """Yield a staging directory, then swap it with the existing output at ``path``.

    If the block fails, the existing output is unchanged. Otherwise it is archived in a subdirectory
    that readers ignore. A path with entries that match none of the prefixes in ``names`` is
    rejected, as it is probably mistyped.
    """
    recover_interrupted_swap(spark, path)
    _check_no_unexpected_files(spark, path, names)
    with storage.folder_beside(spark, path) as staging_dir:
        yield staging_dir
        if storage.exists(spark, path):
            storage.move(spark, path, storage.beside(spark, path, SET_ASIDE))
        try:
            storage.move(spark, staging_dir, path)
        finally:
            recover_interrupted_swap(spark, path)


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Locate the latest complete output: ``path``, or its backup if a swap was interrupted."""
    if storage.exists(spark, path):
        return path
    backup_path = storage.beside(spark, path, SET_ASIDE)
    return backup_path if storage.exists(spark, backup_path) else path


def recover_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Resolve a pending swap at ``path``: restore the backup, or archive it if new output exists.

    This is safe to interrupt at any point and retry.
    """
    backup_path = storage.beside(spark, path, SET_ASIDE)
    if not storage.exists(spark, backup_path):
        return
    if not storage.exists(spark, path):
        storage.move(spark, backup_path, path)
        return
    archive_dir = f"{path}/{PREVIOUS_OUTPUTS_DIR}"
    if storage.is_file(spark, path):
        archive_dir = storage.beside(spark, path, EARLIER_FILES)
    elif storage.exists(spark, f"{backup_path}/{PREVIOUS_OUTPUTS_DIR}"):
        storage.move(spark, f"{backup_path}/{PREVIOUS_OUTPUTS_DIR}", archive_dir)
    storage.move(spark, backup_path, f"{archive_dir}/{time.time_ns()}")


def _check_no_unexpected_files(
    spark: SparkSession, path: str, names: tuple[str, ...]
) -> None:
    for name in storage.list_names(spark, path):
        if not name.startswith((*names, PREVIOUS_OUTPUTS_DIR)):
            raise FileExistsError(
                f"{path} holds {name}, which is no earlier output of this job"
            )


def _write_prediction_lines(sorted_predictions: DataFrame, output_dir: str) -> None:
    rows = sorted_predictions.select("user_id", "business_id", "prediction")
    write_delimited(rows.toDF(*PREDICTIONS_HEADER.split(",")), output_dir)


def _write_log(log: DataFrame, output_dir: str) -> None:
    write_curve(
        log.selectExpr("iter", "train_rmse AS rmse"), f"{output_dir}/{TRAINING_CURVE}"
    )
    write_delimited(sort_for_output(log, "iter"), f"{output_dir}/{TRAINING_LOG}", "\t")
