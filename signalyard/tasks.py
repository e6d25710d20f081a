"""Helpers for running a Python generator over each partition, used by steps that call an external service."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 2_000
_BATCH_BYTES = 16 * 1024 * 1024


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches of bounded size, filling missing columns with null."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row.values() if isinstance(value, str | bytes)
        )
        if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_partitions(
    rows: DataFrame, task: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``task`` to each partition as an iterator of dicts. Intended for inputs with one row per request."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(
            task(row for batch in batches for row in batch.to_pylist()), arrow_schema
        )

    return rows.mapInArrow(process_partition, spark_schema)


def run_indexed_tasks(
    spark: SparkSession,
    num_tasks: int,
    task: Callable[[int], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Return the rows produced by ``task(0)`` through ``task(num_tasks - 1)``, each run in its own Spark task.

    The planner estimates the result as tiny regardless of its actual size, and would broadcast it in any join.
    Materialize it with :func:`signalyard.workspace.write_table` first, which also avoids recomputing the tasks.
    """
    task_ids = spark.range(0, num_tasks, 1, max(num_tasks, 1))
    return map_partitions(
        task_ids,
        lambda rows: (result for row in rows for result in task(row["id"])),
        schema,
    )
