"""Filesystem helpers and intermediate tables in the cluster's shared directory.

Results that a job reads more than once are written as Parquet under ``spark.checkpoint.dir``.
This truncates their lineage, lets them survive executor loss, and gives the optimizer an actual
size to compare with its broadcast threshold.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starcast.session import is_local, with_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_application_scratch_dirs: dict[tuple[str, str], str] = {}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Like ``_get_fs_and_path``, but bypass Hadoop's checksum files on a local filesystem."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getRawFileSystem() if _is_disk(fs) else fs, hadoop_path


def _is_disk(fs) -> bool:
    return fs.getClass().getSimpleName() in ("LocalFileSystem", "ProxyLocalFileSystem")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding dotfiles, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith("."))


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small file containing ``text``. The path must not already exist."""
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/.{name}-{uuid.uuid4().hex}" if text else path
    write_bytes(spark, staging_path, text.encode())
    if text:
        move(spark, staging_path, path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    return read_bytes(spark, path).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file. The path must not already exist."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def beside(spark: SparkSession, path: str, pattern: str) -> str:
    """Return a sibling of ``path``, named by formatting ``pattern`` with its base name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    return f"{parent}/{pattern.format(name)}"


@contextmanager
def folder_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``path``, and delete it recursively on exit."""
    staging_dir = beside(spark, path, f"_starcast-staged-{uuid.uuid4().hex}")
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    _, source_path = _get_fs_and_path(spark, source)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str, kept_as: str) -> None:
    """Atomically move ``source`` to ``target``, backing up any existing file to ``kept_as``."""
    fs, target_path = _get_raw_fs_and_path(spark, target)
    (_, source_path), (_, backup_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, kept_as)
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if fs.exists(target_path):
        hadoop.FileUtil.copy(fs, target_path, fs, backup_path, False, hadoop_conf)
    if _is_disk(_get_fs_and_path(spark, target)[0]):
        os.replace(
            *(fs.pathToFile(path).getPath() for path in (source_path, target_path))
        )
    elif fs.exists(target_path):
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), hadoop_conf)
        file_context.rename(source_path, target_path, rename_options)
    else:
        move(spark, source, target)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_root(spark)}/starcast-{purpose}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared directory, unless it is already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the application or current scratch scope ends."""
    scratch_dir = _scoped_scratch_dir.get()
    if scratch_dir is None:
        cache_key = (spark.sparkContext.applicationId, get_shared_root(spark))
        if cache_key not in _application_scratch_dirs:
            new_dir = new_shared_path(spark, "scratch")
            fs, hadoop_path = _get_fs_and_path(spark, new_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_scratch_dirs[cache_key] = new_dir
        scratch_dir = _application_scratch_dirs[cache_key]
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Long-running applications wrap each unit of work in a scope so scratch data does not accumulate.
    """
    scratch_dir = new_scratch_path(spark)
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch path and return a DataFrame that reads them back."""
    return _written(rows, new_scratch_path(rows.sparkSession), compression)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its scratch tables and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_scope(spark), with_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return _written(compute(), path)


def _written(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    # Dictionary encoding could make millions of rows look small enough to broadcast.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, compression: str | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return (
        materialize(rows.observe(observation, *metrics), compression),
        observation.get,
    )
