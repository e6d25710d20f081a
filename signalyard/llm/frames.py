"""Helpers for adding columns to a document DataFrame without altering its other columns or shuffling its text."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from signalyard.functions.sql import identifier
from signalyard.llm.arrays import SLICE_BYTES, slice_by_text_bytes
from signalyard.workspace import write_and_measure

BROADCAST_SETTING = "spark.signalyard.maxBroadcastLookupBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Columns = Sequence[np.ndarray | pa.Array | list]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> dict[str, Column]:
    """Return the key for joining results to documents. The hash distinguishes rows with duplicate or null ids."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the :func:`document_key` columns and the text."""
    return docs.select(
        *(column.alias(name) for name, column in document_key().items()),
        text_or_empty().alias("text"),
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def deterministic_uniform(*values: Column | str, seed: int) -> Column:
    """Hash ``values`` and ``seed`` to a pseudorandom number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)


def temp_column_name() -> str:
    """Return a unique column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on about ``slice_bytes`` of text at a time."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def annotations(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(compute(texts[rows]), arrow_schema)
            for rows in slice_by_text_bytes(texts, slice_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and evaluate it twice.
    struct_col = temp_column_name()
    return _unpack_struct(
        docs.withColumn(struct_col, annotations.asNondeterministic()(text_or_empty())),
        struct_col,
        spark_schema.names,
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a ``func`` that yields plain columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Python workers are reused, and Arrow's pool would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_partition, spark_schema)


def with_arrow_batch_bytes(rows: DataFrame, batch_bytes: int) -> DataFrame:
    """Return ``rows`` in a cloned session with Arrow batches of about ``batch_bytes``. Larger rows are not split.

    A batch is held off-heap several times over: in the JVM's growing buffer, and in the Python worker alongside the
    previous batch. With Spark's default limit, that adds up to hundreds of megabytes per core. The setting is
    session-wide, so cloning the session keeps it from affecting other jobs.
    """
    spark = rows.sparkSession
    view_name = temp_column_name()
    isolated_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    isolated_session.conf.set(BATCH_BYTES_SETTING, batch_bytes)
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for a join, adding a broadcast hint if the measured size is within the limit."""
    size_exprs = [
        (
            "8"
            if isinstance(field.dataType, NumericType | BooleanType)
            else f"16 + coalesce(2 * octet_length(CAST({identifier(field.name)} AS STRING)), 0)"
        )
        for field in rows.schema
    ]
    materialized_df, metrics = write_and_measure(
        rows, size=f"coalesce(sum(16L + {' + '.join(size_exprs)}), 0)"
    )
    return broadcast_if_small(materialized_df, metrics.size)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a lookup table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    return (
        F.broadcast(rows) if size_bytes <= broadcast_limit(rows.sparkSession) else rows
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, /, **keys: Column) -> DataFrame:
    """Add the non-key columns of ``lookup`` with a null-safe left join on ``keys``, which must be unique in it."""
    struct_col = temp_column_name()
    join_conditions = [
        column.eqNullSafe(F.col(struct_col)[name]) for name, column in keys.items()
    ]
    joined_df = rows.join(
        lookup.select(F.struct("*").alias(struct_col)), join_conditions, "left"
    )
    return _unpack_struct(
        joined_df, struct_col, [name for name in lookup.columns if name not in keys]
    )


def _unpack_struct(rows: DataFrame, struct_col: str, names: Sequence[str]) -> DataFrame:
    return (
        rows.drop(*names)
        .withColumns({name: F.col(struct_col)[name] for name in names})
        .drop(struct_col)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
