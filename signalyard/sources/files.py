"""Read raw telemetry from Parquet archives, JSON Lines files and binary graph snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from signalyard import schemas
from signalyard.functions.sql import quote, select
from signalyard.storage import Folder, StoredTable

# Input below this size per core is repartitioned across the cores; larger input already has enough splits.
_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024

# Minimum compressed input size that justifies the overhead of a task.
_BYTES_PER_TASK = 48 * 1024


@dataclass(frozen=True)
class Archive:
    """A folder with one Parquet table ``<name>.parquet`` for each kind of raw telemetry in ``schemas.ARCHIVE``.

    ``logs`` and ``points`` are tables into which the raw entries and series have been ingested. If provided, SQL
    reads them instead, which avoids parsing and prunes the days, files and pages outside the query's time bounds.
    """

    spark: SparkSession
    folder: str
    logs: StoredTable | None = None
    points: StoredTable | None = None

    def stored(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(schemas.to_ddl(schemas.ARCHIVE[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read a table, repartitioning small inputs for parallel parsing.

        JSON compresses so well that a file too small to be split can still take many seconds to parse on one core,
        so small tables are repartitioned across the cores first. Large tables are not shuffled.
        """
        df = self.stored(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        size = Folder(self.spark, self.folder).size(f"{name}.parquet")
        num_partitions = min(num_cores, size // _BYTES_PER_TASK)
        return (
            df.repartition(num_partitions)
            if num_partitions > 1 and size < num_cores * _SMALL_BYTES_PER_CORE
            else df
        )


def read_json_lines(
    spark: SparkSession, path: str, column: str, **constants: str
) -> DataFrame:
    """Read JSON Lines files as raw text into ``column``, adding ``source_file`` and the given constant columns.

    No schema is inferred and no line is dropped, so malformed records can be quarantined with their original text.
    """
    lines = spark.read.schema("value STRING").text(path, lineSep="\n")
    literal_cols = {name: quote(value) for name, value in constants.items()}
    return select(
        lines, source_file="_metadata.file_path", **literal_cols, **{column: "value"}
    )


def read_snapshot_files(spark: SparkSession, path: str, project: str) -> DataFrame:
    """Read a project's binary graph snapshots, one per file, using the modification time as the snapshot time."""
    files = spark.read.format("binaryFile").load(path)
    return select(
        files,
        "content",
        snapshot_id="xxhash64(path)",
        project=quote(project),
        taken_at="modificationTime",
    )
