"""Line-delimited files that tasks write directly to the shared folder, so the data survives task failure.

Spark commits a task's output only if the task succeeds, but a request sent to a service must be recorded even if
the executor crashes immediately afterwards.
"""

import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.storage import arrow_location

# File systems on which a flushed line is visible before its file is closed. Object stores get a file per line.
_FLUSHABLE_FILESYSTEMS = ("local", "hdfs")


class LineFiles:
    """A folder of text files, identified by its full URI, in which each writer appends to its own files."""

    def __init__(self, uri: str):
        self._files, self._path = arrow_location(uri)
        self._stream = None

    def read(self) -> Iterator[bytes]:
        """Yield all complete lines, skipping any that a failed writer left truncated."""
        for file in self._files.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        ):
            with self._files.open_input_stream(file.path) as stream:
                partial_line = b""
                while chunk := stream.read(1 << 20):
                    *lines, partial_line = (partial_line + chunk).split(b"\n")
                    yield from lines

    def append(self, line: bytes) -> None:
        if self._stream is None:
            self._files.create_dir(self._path)
            self._stream = self._files.open_output_stream(
                f"{self._path}/{uuid.uuid4().hex}.txt"
            )
        self._stream.write(line + b"\n")
        if self._files.type_name in _FLUSHABLE_FILESYSTEMS:
            self._stream.flush()
        else:
            self.close()

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._stream = None


def read_json_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read a folder of JSON lines with Spark, skipping truncated or malformed lines."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    valid_df = lines_df.where("try_parse_json(value) IS NOT NULL")
    return valid_df.select(F.from_json("value", schema).alias("line")).select("line.*")
