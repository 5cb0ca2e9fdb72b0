"""Directory and small-file utilities for any Hadoop-compatible file system."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from foldfit.session import with_default_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a table is written, but by default Spark keeps them until
# the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise if any path exists, so that a job fails up front instead of at write time."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists; choose a new output folder")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_unique_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named folder and return its path and a callback that deletes it."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder, lambda: file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_if_absent(
    rows: DataFrame, folder: str, write_fn: Callable[[DataFrame, str], None]
) -> None:
    """Write to a staging path, then rename it to ``folder``. No-op if ``folder`` exists."""
    spark = rows.sparkSession
    if exists(spark, folder):
        return
    parent, _, name = folder.rpartition("/")
    staging_path = f"{parent}/_{name}-{uuid.uuid4().hex}"
    write_fn(rows, staging_path)
    rename(spark, staging_path, folder)


def _shared_folder(spark: SparkSession) -> str:
    if temp_folder := _temporary_folder.get():
        return temp_folder
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="foldfit-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(f"file:{folder}")
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared folder."""
    return f"{_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder under the cluster's shared folder and delete it on exit."""
    folder, cleanup = make_unique_folder(spark, _shared_folder(spark), "scratch")
    try:
        yield folder
    finally:
        cleanup()


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Redirect shared-folder writes to a scratch folder that is deleted on exit."""
    with scratch_folder(spark) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder so that it survives executor loss."""
    return write_table(rows, new_work_path(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""

    def store(rows: DataFrame) -> DataFrame:
        with with_default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return write_table(rows, f"{folder}/{uuid.uuid4().hex}")

    with scratch_folder(spark) as folder:
        yield store
