"""Shared storage for checkpoints and intermediate tables, so that they survive executor loss."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.sql import identifier

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHARED_MOUNTS_SETTING = "spark.signalyard.sharedMounts"
SORT_BYTES_SETTING = "spark.signalyard.sortBytesPerTask"

_DEFAULT_SORT_BYTES = 128 * 1024 * 1024
_WORKING_FOLDER_PROPERTY = "signalyard.workingFolder"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="signalyard-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def check_shared(spark: SparkSession, uri: str) -> None:
    """Raise ``ValueError`` for a ``file:`` URI that would resolve to node-local storage on a cluster.

    Such a path counts as shared only under ``spark.checkpoint.dir``, or under one of the comma-separated mount points
    in ``spark.signalyard.sharedMounts``.
    """
    if not uri.startswith("file:") or spark.sparkContext.master.startswith("local"):
        return
    shared_uris = [
        spark.conf.get(SHARED_FOLDER_SETTING, ""),
        *spark.conf.get(SHARED_MOUNTS_SETTING, "").split(","),
    ]
    mounts = [
        parsed.path
        for parsed in map(urlsplit, shared_uris)
        if parsed.path and parsed.scheme in ("", "file")
    ]
    if not any(map(PurePosixPath(urlsplit(uri).path).is_relative_to, mounts)):
        raise ValueError(
            f"{uri} is local to each machine; use a shared store, or list it in {SHARED_MOUNTS_SETTING}"
        )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    parent = spark.sparkContext.getLocalProperty(
        _WORKING_FOLDER_PROPERTY
    ) or get_shared_root(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Store the intermediate tables this thread creates within the block in a new folder, and delete it on exit.

    Results are read from those tables, so write them elsewhere before the block ends. Spark removes checkpoints itself
    if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = spark.sparkContext
    folder = new_folder(spark, "job")
    previous_folder = context.getLocalProperty(_WORKING_FOLDER_PROPERTY)
    context.setLocalProperty(_WORKING_FOLDER_PROPERTY, folder)
    try:
        yield folder
    finally:
        context.setLocalProperty(_WORKING_FOLDER_PROPERTY, previous_folder)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def compute_task_count(rows: DataFrame, size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``size_per_task``, with at least one task per core."""
    return max(
        math.ceil(size / size_per_task),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def compute_balanced_task_count(rows: DataFrame, size: int, size_per_task: int) -> int:
    """Round :func:`compute_task_count` up to a multiple of the core count, so no core idles in the last task wave."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        math.ceil(compute_task_count(rows, size, size_per_task) / num_cores) * num_cores
    )


def estimate_row_bytes(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's byte size in a sort, excluding the contents of nested values."""
    variable_length_columns = (
        identifier(name) for name, type_ in rows.dtypes if type_ in ("string", "binary")
    )
    size_exprs = [
        f"{64 + 12 * len(rows.columns)}L",
        *(f"nvl(octet_length({column}), 0)" for column in variable_length_columns),
    ]
    return f"({' + '.join(size_exprs)})"


def compute_sort_task_count(rows: DataFrame, size: int | None) -> int | None:
    """Return the number of tasks for sorting ``size`` bytes, or None if one is enough or the size is unknown."""
    bytes_per_task = int(
        rows.sparkSession.conf.get(SORT_BYTES_SETTING, str(_DEFAULT_SORT_BYTES))
    )
    return (
        compute_balanced_task_count(rows, size, bytes_per_task)
        if size and size > bytes_per_task
        else None
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table, by default in the shared folder, and return that table.

    Use this instead of a checkpoint for iterative self-joins. A checkpoint preserves the planner's size estimate,
    which each iteration squares until computing the estimate takes longer than the job itself.
    """
    path = path or new_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_and_measure(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Like :func:`checkpoint`, also computing ``aggregates`` over the rows in the same pass."""
    return _materialize_and_measure(checkpoint, rows, aggregates)


def write_and_measure(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Like :func:`write_table`, also computing ``aggregates`` over the rows in the same pass."""
    return _materialize_and_measure(write_table, rows, aggregates)


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, stats = checkpoint_and_measure(rows, size="count(*)")
    return checkpointed, stats.size


def _materialize_and_measure(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, aggregates: dict
) -> tuple[DataFrame, Row]:
    observation = Observation()
    materialized = keep(
        rows.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return materialized, Row(**observation.get)
