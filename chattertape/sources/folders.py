"""Shared file system helpers for working directories, scratch tables and journals.

Intermediate results are always written to shared storage rather than kept on executors, so
they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chattertape.session import is_local

# Marker file for a completed journal attempt.
_FINISHED = "_FINISHED"


def _get_hadoop_fs(spark: SparkSession, path: str):
    """Return the Hadoop file system that Spark would use for ``path``, and the ``Path`` class."""
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return path_cls(path).getFileSystem(spark._jsc.hadoopConfiguration()), path_cls


def filter_existing_paths(
    spark: SparkSession, paths: Sequence[str], holding: str = ""
) -> list[str]:
    """Return the ``paths`` (on one file system) that exist and contain a match for ``holding``."""
    if not paths:
        return []
    fs, path_cls = _get_hadoop_fs(spark, paths[0])
    return [path for path in paths if fs.globStatus(path_cls(f"{path}/{holding}"))]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filter_existing_paths(spark, [path]))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path_cls = _get_hadoop_fs(spark, pattern)
    return [
        status.getPath().toString() for status in fs.globStatus(path_cls(pattern)) or ()
    ]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    fs, path_cls = _get_hadoop_fs(spark, pattern)
    statuses = fs.globStatus(path_cls(pattern))
    return statuses[-1].getPath().toString() if statuses else None


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, path_cls = _get_hadoop_fs(spark, path)
    with closing(fs.open(path_cls(path))) as stream:
        return bytes(stream.readAllBytes())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a hidden temporary file and renaming it."""
    fs, path_cls = _get_hadoop_fs(spark, path)
    if fs.exists(path_cls(path)):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with closing(fs.create(path_cls(temp_path))) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path_cls = _get_hadoop_fs(spark, path)
    if not fs.mkdirs(path_cls(path)):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path_cls = _get_hadoop_fs(spark, source)
    if not fs.rename(path_cls(source), path_cls(target)):
        raise OSError(f"cannot move {source} to {target}")


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="chattertape-")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or _local_root()).rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for one job run."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits."""
    scratch_dir = new_work_dir(spark, "scratch")
    make_dirs(spark, scratch_dir)
    try:
        yield scratch_dir
    finally:
        fs, path_cls = _get_hadoop_fs(spark, scratch_dir)
        fs.delete(path_cls(scratch_dir), True)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stash(df: DataFrame, parent_dir: str) -> DataFrame:
    """Materialize ``df`` as a new table under ``parent_dir`` and read it back.

    This truncates lineage like a checkpoint. It also enables column pruning and gives the
    optimizer accurate size statistics for broadcast join decisions.
    """
    return _write_and_read_back(df, f"{parent_dir}/{uuid.uuid4().hex}")


def new_run_partition(table_path: str) -> str:
    """Return a new ``run`` partition path under ``table_path``. Run values sort chronologically."""
    return (
        f"{table_path}/run={datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    )


def record_run(report_df: DataFrame, log_path: str) -> DataFrame:
    """Append this run's report to the table at ``log_path`` and read the report back."""
    return _write_and_read_back(report_df, new_run_partition(log_path))


def journal_path(root: str, job: str, run_id: str | int) -> str:
    """Return the journal path for a job run."""
    if not re.fullmatch(r"[\w-]+", str(run_id)):
        raise ValueError(
            f"a run id takes letters, digits, '_' and '-' only, not {run_id!r}"
        )
    return f"{root}/journal/{job}-{run_id}"


def get_or_create_completed_attempt(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> str:
    """Return a completed attempt directory under ``path``, calling ``write`` if none exists."""
    marker_path = find_last_glob_match(spark, f"{path}/*/{_FINISHED}")
    if marker_path:
        return marker_path.rpartition("/")[0]
    attempt_dir = f"{path}/{uuid.uuid4().hex}"
    write(attempt_dir)
    create_file(spark, f"{attempt_dir}/{_FINISHED}", b"")
    return attempt_dir


def read_or_compute_journal(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the journal at ``path``, computing it first if no earlier attempt completed.

    A job that modifies its own input uses this as a write-ahead log. A retry with the same
    path replays the recorded result instead of recomputing it from partially modified data.
    """
    attempt_dir = get_or_create_completed_attempt(
        spark, path, lambda output_dir: compute().write.parquet(output_dir)
    )
    return spark.read.parquet(attempt_dir)
