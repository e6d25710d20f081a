"""Helpers for streaming incoming files and replaying stored rows through a file source."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from signalyard import schemas
from signalyard.storage import StoredTable

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_arrivals(
    spark: SparkSession, input_path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files that land in ``input_path``, using the declared schema of the given archive table.

    A backlog is processed in micro-batches sized to the cluster's parallelism.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schemas.ARCHIVE[table])).format(
        file_format
    )
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).load(input_path)


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch with a load name that is stable across replays."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"batch-{batch_id:010d}")
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def get_output_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the output table of the streaming job in ``folder``."""
    return StoredTable(spark, f"{folder}/table")


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a job from its checkpoint until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    loads: Iterable[DataFrame],
    table: str,
    input_path: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Backfill a streaming job from stored rows: write each load to ``input_path``, then run the job to catch up."""
    writer = None
    for load in loads:
        load.write.mode("append").parquet(input_path)
        writer = writer or build_writer(
            read_arrivals(load.sparkSession, input_path, table)
        )
        run_available_now(writer)
