"""Shared folders for checkpoints, stream state and job output.

Iterative jobs cut their lineage with reliable ``checkpoint()`` and streaming
jobs keep their state under a checkpoint location; both must live on storage
every executor can reach. The folder is the one the session names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: File with notes about a folder; readers of tables skip such names.
NOTES = "_notes"

# Folders that write_batch_once wrote in this process.
_written: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext.

    Raises on a cluster where none is configured, because a machine-local
    folder would not survive the loss of an executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage (HDFS, object store)"
            )
        configured = tempfile.mkdtemp(prefix="repolens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint
    root. Each run gets its own, so runs never see each other's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/repolens/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_entries(spark: SparkSession, path: str, ignore_hidden: bool = False) -> bool:
    """Whether ``path`` is a folder holding at least one entry. With
    ``ignore_hidden``, names starting with '_' or '.' are not counted."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if ignore_hidden and name[:1] in ("_", "."):
            continue
        return True
    return False


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def file_sizes(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and size in bytes of every file in folder ``path``, empty ones included."""
    fs, p = _fs_path(spark, path)
    return [(s.getPath().getName(), s.getLen()) for s in fs.listStatus(p) if s.isFile()]


def move_into(spark: SparkSession, source: str, names: Iterable[str], folder: str) -> None:
    """Moves the files ``names`` of folder ``source`` into ``folder`` on the same
    file system, keeping their names. Existing files are never replaced."""
    fs, target = _fs_path(spark, folder)
    fs.mkdirs(target)
    taken = set(list_names(spark, folder))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in names:
        if name in taken or not fs.rename(path(f"{source}/{name}"), target):
            raise RuntimeError(f"{source}/{name} could not be moved to {folder}")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_once(df: DataFrame, path: str) -> DataFrame:
    """The rows of ``df`` as a table under ``path``, written unless an earlier
    call finished it. Each attempt has its own folder, so what a stopped one
    left behind is never read."""
    spark = df.sparkSession
    done = [n for n in sorted(list_names(spark, path)) if path_exists(spark, f"{path}/{n}/_SUCCESS")] if path_exists(spark, path) else []
    if not done:
        done = [uuid.uuid4().hex]
        df.write.parquet(f"{path}/{done[0]}")
    return spark.read.parquet(f"{path}/{done[0]}")


def write_batch_once(
    df: DataFrame, path: str, notes: Callable[[DataFrame], str] | None = None, options: dict | None = None
) -> bool:
    """Writes the rows of ``df`` as folder ``path``, unless it is there already.

    The rows go to a hidden folder beside it, which then takes its final name in
    one step. So ``path`` is complete whenever it exists, and a call repeated
    after a crash adds nothing twice. (Object stores without such a step need a
    file system client that provides it.) ``notes`` may return a text about the
    written rows, to be kept with them; see :func:`read_notes`. Returns whether
    this call wrote the folder."""
    spark, path = df.sparkSession, path.rstrip("/")
    if path_exists(spark, path):
        return False
    attempt = f"{path.rsplit('/', 1)[0]}/_attempt-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(attempt)
    fs, source = _fs_path(spark, attempt)
    if notes:
        out = fs.create(_fs_path(spark, f"{attempt}/{NOTES}")[1])
        out.write(bytearray(notes(spark.read.schema(df.schema).parquet(attempt)).encode()))
        out.close()
    if not fs.rename(source, _fs_path(spark, path)[1]):
        raise RuntimeError(f"{attempt} could not be renamed to {path}")
    _written.add(path)
    return True


def read_notes(spark: SparkSession, path: str) -> str | None:
    """The notes kept with a folder that :func:`write_batch_once` wrote."""
    notes = f"{path.rstrip('/')}/{NOTES}"
    if not path_exists(spark, notes):
        return None
    fs, source = _fs_path(spark, notes)
    opened = fs.open(source)
    try:
        return bytes(opened.readAllBytes()).decode()
    finally:
        opened.close()


def remove_written(spark: SparkSession, path: str) -> bool:
    """Deletes a folder that this process wrote with :func:`write_batch_once`.
    Anything else is left alone: then the result is false."""
    path = path.rstrip("/")
    if path not in _written:
        return False
    fs, target = _fs_path(spark, path)
    _written.discard(path)
    return bool(fs.delete(target, True))
