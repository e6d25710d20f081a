"""Parquet tables with exactly-once loads.

Plain Parquet has no MERGE and no atomic append. Here each load is written to its own folder and then
published by one small commit file, which lists the folders that make up every partition. A job that fails
midway publishes nothing, and a load whose name is already committed is skipped. Files are never overwritten or
deleted, so concurrent readers are unaffected.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyarrow import ArrowException, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.functions.sql import aggregate, extend, identifier, select, struct
from signalyard.operators.sieve import TIME, Sieve
from signalyard.workspace import (
    check_shared,
    estimate_row_bytes,
    compute_sort_task_count,
    write_and_measure,
)

# This many folders of one tier are compacted into one folder of the next. Write amplification and commit size therefore
# grow only logarithmically with the number of loads.
FOLDERS_PER_TIER = 8

# Each row group gets the smallest Bloom filter that is still selective when a thousand values are looked up in it.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 * 1024 * 1024),
    "parquet.bloom.filter.enabled#{column}": "true",
    "parquet.bloom.filter.candidates.number#{column}": "10",
    "parquet.bloom.filter.fpp#{column}": "0.00001",
}

# Maps each partition to its (folder, compaction tier) pairs, oldest first.
_PartitionFolders = Mapping[str, Sequence[tuple[str, int]]]


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from :meth:`Folder.create`."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """Basic file operations on any Hadoop file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(location).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(subfolder)
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def create(self, subfolder: str) -> str:
        """Create a subfolder if needed and return its URI, resolved through any mount table, for tasks to write to."""
        check_shared(self._spark, self.uri)
        self._files.mkdirs(self._path(subfolder))
        return self._files.resolvePath(self._path(subfolder)).toString()

    def is_open_to_python(self, subfolder: str) -> bool:
        """Check whether PyArrow can access a subfolder. It lacks some of Spark's file systems and all its settings."""
        uri = self.create(subfolder)
        try:
            filesystem, path = arrow_location(uri)
            return filesystem.get_file_info(path).type == fs.FileType.Directory
        except (ArrowException, OSError):
            return False

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer published {self.uri}/{name} first")


@dataclass
class _Commit:
    """The table snapshot after load ``number``: the folders in ``partitions``, excluding the ``retired`` files."""

    number: int = 0
    load: str | None = None
    partitions: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    schema: dict | None = None
    key: Sequence[str] = ()
    retired: Sequence[str] = ()

    def folders(self, partition_names: Collection[str]) -> _PartitionFolders:
        return {
            name: self.partitions[name]
            for name in sorted(self.partitions.keys() & set(partition_names))
        }


def _commit_file(number: int) -> str:
    return f"commits/{number:010d}.json"


def _load_file(load: str) -> str:
    return f"loads/{hashlib.sha256(load.encode()).hexdigest()}"


class StoredTable:
    """A partitioned Parquet table that supports one writer at a time.

    A ``partition`` is a low-cardinality SQL expression, such as a day, whose values contain only letters, digits and
    dashes. A table is maintained either by :meth:`append` and :meth:`merge`, or by :meth:`upsert`. Rows with the same
    key must belong to the same partition.

    Files are sorted by the first column of the upsert key, or else by ``time_unix_nano``, and have Bloom filters on
    that column. This lets a load skip most of the data when looking up existing rows with matching keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def loads(self) -> list[str]:
        """Return the committed load names, oldest first. This reads every commit; :meth:`has_load` does not."""
        return [
            self._commit(number + 1).load for number in range(self._latest().number)
        ]

    def has_load(self, load: str) -> bool:
        return self._is_taken(self._latest(), load)

    def last_load(self, prefix: str) -> str | None:
        """Return the latest load name that starts with ``prefix``, or None if there is none."""
        load_names = (
            self._commit(number).load for number in range(self._latest().number, 0, -1)
        )
        return next((name for name in load_names if name.startswith(prefix)), None)

    def partitions(self) -> list[str]:
        return sorted(self._latest().partitions)

    def read(
        self, only: Collection[str] | None = None, without: Collection[str] = ()
    ) -> DataFrame:
        """Read the latest snapshot, optionally including or excluding specific partitions."""
        return self.read_partitioned(only, without).drop("part")

    def read_partitioned(
        self, only: Collection[str] | None = None, without: Collection[str] = ()
    ) -> DataFrame:
        """Like :meth:`read`, but include the partition column ``part``. Filters on it enable partition pruning."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"{self.folder.uri} holds no table")
        partition_names = set(commit.partitions if only is None else only) - set(
            without
        )
        return self._rows(commit, commit.folders(partition_names)).drop("_load")

    def append(self, rows: DataFrame, load: str, partition: str = "'all'") -> None:
        """Append ``rows``, unless a load with this name is already committed."""
        commit = self._latest()
        if not self._is_taken(commit, load):
            self._publish(commit, _with_partition_column(rows, partition), load)

    def merge(
        self,
        rows: DataFrame,
        load: str,
        partition: str,
        key: Sequence[str],
        rank: Sequence[str],
        greatest: bool = False,
    ) -> None:
        """Merge ``rows``, which must be unique by ``key``. On a key conflict, keep the row with the lowest ``rank``.

        Key and rank are SQL expressions. With ``greatest`` the highest rank is kept; ties keep the existing row. Only
        the key and rank columns are read to resolve conflicts. The merge is copy-on-write: it writes the accepted new
        rows, plus the remaining rows of each file that has a row replaced. Files cover narrow ranges of the first key
        column, so few are rewritten. For a large load, join and sort parallelism scales with its measured byte size.
        """
        commit = self._latest()
        if self._is_taken(commit, load):
            return
        rows, size, folders, key_filter = self._staged(commit, rows, partition, key)
        join_condition = F.expr(f"_key = {_null_safe_key(key)}")
        retired = []
        if key_filter:
            rows = _repartition_by_key(rows, key, size)
            existing = key_filter(
                self._scan(commit, _list_folder_paths(folders), with_file=True)
            )
            matched = select(
                existing, "_file", _key=_null_safe_key(key), _rank=_null_safe_key(rank)
            ).join(rows, join_condition)
            conflicts = select(
                matched,
                "_file",
                "_key",
                _is_ousted=f"{_null_safe_key(rank)} {'>' if greatest else '<'} _rank",
            )
            conflicts, stats = write_and_measure(
                conflicts, files="collect_set(IF(_is_ousted, _file, NULL))"
            )
            rows = rows.join(
                conflicts.where("NOT _is_ousted"), join_condition, "left_anti"
            )
            if retired := sorted(stats.files):
                old_rows = self._scan(commit, retired)
                old_size = (
                    aggregate(old_rows, [], size=f"sum({estimate_row_bytes(old_rows)})")
                    .first()
                    .size
                )
                unchanged = _repartition_by_key(old_rows, key, old_size).join(
                    conflicts.where("_is_ousted"), join_condition, "left_anti"
                )
                rows = rows.unionByName(unchanged, allowMissingColumns=True)
                size = size + old_size
        self._publish(
            commit, _repartition_by_range(rows, key[0], size), load, retired=retired
        )

    def upsert(
        self,
        rows: DataFrame,
        load: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        partition: str = "'all'",
    ) -> None:
        """Upsert each ``key`` in ``rows`` by applying ``combine`` to its existing and new rows.

        ``combine`` must return at least one row per key. Only its result is written; at read time, a key's rows from
        the latest load supersede earlier ones (merge-on-read). No other rows are shuffled or rewritten, regardless of
        the key distribution.
        """
        commit = self._latest()
        if self._is_taken(commit, load):
            return
        if commit.partitions:
            rows, _, folders, key_filter = self._staged(commit, rows, partition, key)
            if key_filter:
                incoming_keys = select(rows, _key=_null_safe_key(key)).distinct()
                existing = self._rows(commit, folders, key_filter).join(
                    incoming_keys, F.expr(f"{_null_safe_key(key)} = _key"), "left_semi"
                )
                rows = rows.unionByName(
                    existing.drop("_load"), allowMissingColumns=True
                )
        combined = extend(combine(rows.drop("part")), _load=f"{commit.number + 1}L")
        self._publish(
            commit, _with_partition_column(combined, partition), load, key=key
        )

    def _staged(
        self, commit: _Commit, rows: DataFrame, partition: str, key: Sequence[str]
    ) -> tuple[DataFrame, int, _PartitionFolders, Sieve | None]:
        """Stage a load and return its rows, byte size, affected folders, and a key filter if any are affected."""
        aggregates = {
            "size": "count(*)",
            "bytes": f"sum({estimate_row_bytes(rows)})",
            "parts": "collect_set(part)",
        }
        rows, stats = write_and_measure(
            _with_partition_column(rows, partition), **aggregates
        )
        folders = commit.folders(list(stats.parts))
        key_filter = (
            Sieve.of(rows, key, stats.size, len(stats.parts)) if folders else None
        )
        return rows, stats.bytes or 0, folders, key_filter

    def _is_taken(self, commit: _Commit, load: str) -> bool:
        return load == commit.load or self.folder.has(_load_file(load))

    def _commit(self, number: int) -> _Commit:
        return (
            _Commit(**json.loads(self.folder.read_text(_commit_file(number))))
            if number
            else _Commit()
        )

    def _latest(self) -> _Commit:
        """Find the latest commit by binary search. Commit numbers have no gaps, so the log need not be listed."""
        upper_bound = 1
        while self.folder.has(_commit_file(upper_bound)):
            upper_bound *= 2
        return self._commit(
            bisect_left(
                range(1, upper_bound),
                True,
                key=lambda number: not self.folder.has(_commit_file(number)),
            )
        )

    def _scan(
        self, commit: _Commit, paths: Sequence[str], with_file: bool = False
    ) -> DataFrame:
        """Read folders or files, skipping retired files. Optionally add the table-relative path as ``_file``."""
        retired, expanded_paths = set(commit.retired), []
        folders_with_retired_files = {_parent_folder(file) for file in retired}
        for path in paths:
            expanded_paths += (
                [f"{path}/{name}" for name in self.folder.names(path)]
                if path in folders_with_retired_files
                else [path]
            )
        reader = self.spark.read.schema(
            StructType.fromJson(commit.schema)
            .add("write", "string")
            .add("part", "string")
        )
        uris = (
            f"{self.folder.uri}/{path}"
            for path in expanded_paths
            if path not in retired
        )
        rows = reader.option("basePath", f"{self.folder.uri}/data").parquet(*uris)
        file_column = (
            {
                "_file": "concat('data/write=', write, '/part=', part, '/', _metadata.file_name)"
            }
            if with_file
            else {}
        )
        return extend(rows, **file_column).drop("write")

    def _rows(
        self,
        commit: _Commit,
        folders: _PartitionFolders,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the rows not superseded by a later load. ``key_filter`` runs first and may drop entire keys."""
        rows = key_filter(self._scan(commit, _list_folder_paths(folders)))
        # Skip each partition's oldest folder, which is the large one and cannot supersede any rows.
        if commit.key and (
            newer_paths := _list_folder_paths(
                {name: entries[1:] for name, entries in folders.items()}
            )
        ):
            newer_rows = extend(
                key_filter(self._scan(commit, newer_paths)),
                _key=_null_safe_key(commit.key),
            )
            is_superseded = F.expr(
                f"{_null_safe_key(commit.key)} = _key AND _load < _latest"
            )
            rows = rows.join(
                aggregate(newer_rows, ["_key"], _latest="max(_load)"),
                is_superseded,
                "left_anti",
            )
        return rows

    def _write(self, rows: DataFrame, sort_column: str | None) -> dict[str, str]:
        """Write rows partitioned by ``part`` and return each partition's new folder."""
        data_path = f"data/write={uuid.uuid4().hex}"
        writer = rows.write
        if sort_column:
            options = {
                name.format(column=sort_column): value
                for name, value in _BLOOM_FILTER_OPTIONS.items()
            }
            writer = rows.sortWithinPartitions("part", sort_column).write.options(
                **options
            )
        writer.partitionBy("part").parquet(f"{self.folder.uri}/{data_path}")
        return {
            subfolder.removeprefix("part="): f"{data_path}/{subfolder}"
            for subfolder in self.folder.names(data_path)
        }

    def _publish(
        self,
        before: _Commit,
        rows: DataFrame,
        load: str,
        retired: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        if before.number and list(key) != before.key:
            raise ValueError(
                f"{self.folder.uri} is kept by the key {before.key}, not {list(key)}"
            )
        schema = rows.drop("part").schema
        retired = [*before.retired, *retired]
        commit = _Commit(
            before.number + 1, load, before.partitions, schema.jsonValue(), key, retired
        )
        sort_column = next(
            (name for name in (*key, TIME) if name in schema.names), None
        )
        for name, folder in self._write(rows, sort_column).items():
            commit.partitions.setdefault(name, []).append((folder, 0))
        self._compact(commit, sort_column)
        # A commit records only its own load name, so write the previous load's marker file first.
        if before.number and not self.folder.has(_load_file(before.load)):
            self.folder.publish_text(_load_file(before.load), before.load)
        self.folder.publish_text(
            _commit_file(commit.number), json.dumps(asdict(commit))
        )

    def _compact(self, commit: _Commit, sort_column: str | None) -> None:
        tier = 0
        while folders_to_compact := {
            name: folders[-FOLDERS_PER_TIER:]
            for name, folders in commit.partitions.items()
            if sum(folder_tier == tier for _, folder_tier in folders)
            == FOLDERS_PER_TIER
        }:
            tier += 1
            rows = self._rows(commit, folders_to_compact)
            compacted = self._write(
                _repartition_by_range(rows, sort_column) if sort_column else rows,
                sort_column,
            )
            for name in folders_to_compact:
                commit.partitions[name][-FOLDERS_PER_TIER:] = (
                    [(compacted[name], tier)] if name in compacted else []
                )
        active_folders = set(_list_folder_paths(commit.partitions))
        commit.retired = [
            file for file in commit.retired if _parent_folder(file) in active_folders
        ]


def _list_folder_paths(folders: _PartitionFolders) -> list[str]:
    return [path for entries in folders.values() for path, _ in entries]


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _with_partition_column(rows: DataFrame, partition: str) -> DataFrame:
    return extend(rows, part=f"CAST({partition} AS STRING)")


def _repartition_by_key(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Hash-partition rows on the join ``key`` if their ``size`` in bytes is too large for one task."""
    num_tasks = compute_sort_task_count(rows, size)
    return (
        rows.repartition(num_tasks, F.expr(_null_safe_key(key))) if num_tasks else rows
    )


def _repartition_by_range(
    rows: DataFrame, column: str, size: int | None = None
) -> DataFrame:
    """Range-partition rows so that each output file covers a range of ``column``. A row hash splits skewed values."""
    hashable_columns = [name for name, type_ in rows.dtypes if "map<" not in type_]
    range_keys = (
        "part",
        F.expr(column),
        F.xxhash64(*map(identifier, hashable_columns)),
    )
    num_tasks = compute_sort_task_count(rows, size)
    return (
        rows.repartitionByRange(num_tasks, *range_keys)
        if num_tasks
        else rows.repartitionByRange(*range_keys)
    )


def _null_safe_key(key: Sequence[str]) -> str:
    """Wrap the key expressions in a struct so that nulls compare as equal."""
    return struct({f"_{index}": expression for index, expression in enumerate(key)})
