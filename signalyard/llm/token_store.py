"""A compressed store of token ids with random access to individual documents.

Each document is one zstandard frame. Small frames compress poorly on their own, so they share a dictionary trained on
token id arrays. A store has this directory layout::

    dictionary.zstd   the shared dictionary; empty if fewer than eight documents fit in the sample
    shards/NAME.bin   MAGIC, the dictionary's SHA-256, then the frames; ids are little-endian unsigned integers
    shards/NAME.idx   Parquet, one row per frame: doc_id, byte offset, byte length, n_tokens
    manifest/         Parquet, one row per shard: name, doc_id range and starting token offset
    store.json        the id dtype and the dictionary and tokenizer hashes; written last

Shard names sort in document order. Each task attempt appends a unique suffix, and the manifest lists only the attempts
that Spark committed, so orphaned files from a lost executor are never read.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.sql import extend
from signalyard.llm.arrays import counts_to_offsets, slice_by_size
from signalyard.llm.frames import (
    Columns,
    with_arrow_batch_bytes,
    select_keyed_texts,
    map_batches,
    deterministic_uniform,
)
from signalyard.llm.tokenizing import Encoder
from signalyard.operators.ordered import sum_before, with_running_aggregates
from signalyard.storage import Folder, arrow_location
from signalyard.workspace import compute_task_count, write_and_measure

MAGIC = b"TOKZSTD1"

# Per-document overhead added to the text size, so that a sample of empty documents is also bounded.
_BYTES_PER_SAMPLE = 32

# Minimums required by the zstandard trainer, and the target ratio of sample size to dictionary size.
_MIN_SAMPLES = 8
_MIN_DICTIONARY_BYTES = 256
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 8

_TEXT_BYTES_PER_BATCH = 5 * 1024 * 1024
_TOKENS_PER_READ = 1 << 20
_SHARDS_PER_READER = 4

_SHARD_SCHEMA = "shard STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT"


class CorruptStoreError(ValueError):
    """Raised when a store's files are inconsistent with each other."""


@dataclass(frozen=True)
class StoreFormat:
    id_type: str
    end_id: int
    dictionary_sha256: str
    tokenizer_sha256: str


@dataclass(frozen=True)
class _ShardIO:
    """Shard file reader and writer for use in Spark tasks."""

    uri: str
    format: StoreFormat
    dictionary: bytes

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def write(
        self,
        batches: Iterator[pa.RecordBatch],
        new_encoder: Callable[[], Encoder],
        level: int,
    ) -> Iterator[Columns]:
        """Write a partition's documents as a single shard and yield its manifest row."""
        if (batch := next(batches, None)) is None:
            return
        fs, folder = arrow_location(self.uri)
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
        encoder = new_encoder()
        compressor = zstandard.ZstdCompressor(
            level, self._zstd_dictionary(), write_checksum=True, write_dict_id=False
        )
        doc_ids, lengths, n_tokens = [], [], []
        with fs.open_output_stream(
            f"{folder}/{shard_name}.bin", buffer_size=1 << 20
        ) as shard:
            shard.write(self.header)
            while batch is not None:
                doc_ids += batch["doc_id"].to_pylist()
                for ids in encoder.encode(batch["text"]):
                    packed = _pack_token_ids(
                        ids, self.format.end_id, self.format.id_type
                    )
                    lengths.append(shard.write(compressor.compress(packed)))
                    n_tokens.append(len(ids) + 1)
                pa.default_memory_pool().release_unused()
                batch = next(batches, None)
        offsets = len(self.header) + counts_to_offsets(np.array(lengths))[:-1]
        index = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "offset": offsets,
            "length": lengths,
            "n_tokens": n_tokens,
        }
        pq.write_table(
            pa.table(index),
            f"{folder}/{shard_name}.idx",
            filesystem=fs,
            compression="zstd",
        )
        yield [shard_name], doc_ids[:1], [pc.max(index["doc_id"]).as_py()], [
            sum(n_tokens)
        ]

    def read(
        self, shard_name: str, start: int, doc_id: int | None = None
    ) -> Iterator[tuple[Columns, list[np.ndarray]]]:
        """Yield batches of ``((doc_id, start, n_tokens), ids)`` from a shard, optionally filtered by ``doc_id``."""
        fs, folder = arrow_location(self.uri)
        with fs.open_input_file(f"{folder}/{shard_name}.idx") as source:
            index = pq.ParquetFile(source).read(use_threads=False)
        index = index.append_column(
            "start", [start + counts_to_offsets(index["n_tokens"].to_numpy())[:-1]]
        )
        if doc_id is not None:
            index = index.filter(pc.equal(index["doc_id"], doc_id))
        decompressor = zstandard.ZstdDecompressor(self._zstd_dictionary())
        with fs.open_input_file(f"{folder}/{shard_name}.bin") as shard:
            if shard.read(len(self.header)) != self.header:
                raise CorruptStoreError(
                    f"shard {shard_name} was not written with this store's dictionary"
                )
            for rows in slice_by_size(index["n_tokens"].to_numpy(), _TOKENS_PER_READ):
                entries = index[rows]
                bounds = counts_to_offsets(entries["length"].to_numpy())
                frames = np.frombuffer(
                    shard.read_at(int(bounds[-1]), entries["offset"][0].as_py()),
                    np.uint8,
                )
                decompressed = map(
                    decompressor.decompress, np.split(frames, bounds[1:-1])
                )
                ids = [
                    np.frombuffer(packed, self.format.id_type)
                    for packed in decompressed
                ]
                if (n_tokens := list(map(len, ids))) != entries["n_tokens"].to_pylist():
                    raise CorruptStoreError(
                        f"shard {shard_name} does not match its index"
                    )
                yield (
                    entries["doc_id"].combine_chunks(),
                    entries["start"].to_numpy(),
                    n_tokens,
                ), ids

    def _zstd_dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


class TokenStore:
    """Reader for a store written by :func:`write_token_store`."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.format = StoreFormat(**json.loads(folder.read_text("store.json")))
        fs, root = arrow_location(uri := folder.create("."))
        with fs.open_input_file(f"{root}/dictionary.zstd") as source:
            self._shards = _ShardIO(f"{uri}/shards", self.format, source.read())
        if (
            hashlib.sha256(self._shards.dictionary).hexdigest()
            != self.format.dictionary_sha256
        ):
            raise CorruptStoreError(
                f"the dictionary of {path} is not the one it was written with"
            )
        self.manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start BIGINT").parquet(
            f"{folder.uri}/manifest"
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

        def to_list_array(ids: list[np.ndarray]) -> pa.Array:
            return pa.ListArray.from_arrays(
                counts_to_offsets(list(map(len, ids))).astype(np.int32),
                np.concatenate(ids),
            )

        return self._scan(to_list_array, "ids ARRAY<INT>")

    def checksums(self) -> DataFrame:
        """Like :meth:`read`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
        return self._scan(
            lambda id_arrays: [zlib.crc32(ids.astype("<u4")) for ids in id_arrays],
            "ids_crc32 BIGINT",
        )

    def fetch(self, doc_id: int) -> Iterator[np.ndarray]:
        """Yield the token ids of each document with ``doc_id``, using one index read and one range read."""
        matching_shards = self.manifest.where(
            F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        )
        for entry in sorted(matching_shards.collect(), key=lambda entry: entry.start):
            for _, ids in self._shards.read(entry.shard, entry.start, doc_id):
                yield from ids

    def _scan(
        self,
        build_column: Callable[[list[np.ndarray]], pa.Array | list],
        column_ddl: str,
    ) -> DataFrame:
        shard_io = self._shards

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                for metadata, ids in shard_io.read(entry["shard"], entry["start"]):
                    yield *metadata, build_column(ids)

        n_tasks = compute_task_count(
            self.manifest, self.manifest.count(), _SHARDS_PER_READER
        )
        return map_batches(
            self.manifest.repartition(n_tasks),
            read_shards,
            f"{_DOCUMENT_SCHEMA}, {column_ddl}",
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    shard_text_bytes: int = 96 * 1024 * 1024,
    dictionary_bytes: int = 64 * 1024,
    sample_bytes: int = 2 * 1024 * 1024,
    level: int = 3,
    by_stem: bool = False,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write the documents to the new folder ``path``, sorted by id.

    A null or empty text is stored as just the end id. Duplicate rows are preserved, rows with the same id are ordered
    by text hash, and null ids sort last. Other columns are ignored. Empty input produces a store with no shards. Each
    shard holds the tokens for about ``shard_text_bytes`` of text.

    The dictionary is trained on the full token id arrays of a random sample totalling at most ``sample_bytes`` of text.
    Its size scales with the sample, up to ``dictionary_bytes``. For ``by_stem``, see
    :class:`signalyard.llm.tokenizing.Encoder`.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    folder = Folder(spark, path)
    if folder.has("."):
        raise FileExistsError(f"{path} exists already")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    new_encoder = partial(Encoder, tokenizer_json, by_stem)
    encoder = new_encoder()
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )

    texts_with_size = extend(texts, size=f"octet_length(text) + {_BYTES_PER_SAMPLE}L")
    total_bytes = texts_with_size.agg(F.sum("size")).first()[0] or 0
    samples = [
        _pack_token_ids(ids, end_id, id_type)
        for ids in encoder.encode(
            _sample_texts(texts_with_size, total_bytes, sample_bytes)
        )
    ]
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    digests = (
        hashlib.sha256(content).hexdigest()
        for content in (dictionary, tokenizer_json.encode())
    )
    shard_io = _ShardIO(
        folder.create("shards"), StoreFormat(id_type, end_id, *digests), dictionary
    )

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    partitioned = texts.repartitionByRange(
        compute_task_count(docs, total_bytes, shard_text_bytes), *sort_keys
    )
    write_shard = partial(shard_io.write, new_encoder=new_encoder, level=level)
    sorted_texts = with_arrow_batch_bytes(
        partitioned.sortWithinPartitions(*sort_keys), _TEXT_BYTES_PER_BATCH
    )
    shards, metrics = write_and_measure(
        map_batches(sorted_texts, write_shard, _SHARD_SCHEMA), shards="count(*)"
    )
    manifest = with_running_aggregates(
        shards, [], ["shard"], stored_rows=metrics.shards, start=sum_before("n_tokens")
    )
    extend(manifest, start="nvl(start, 0)").write.parquet(f"{folder.uri}/manifest")

    fs, root = arrow_location(folder.create("."))
    with fs.open_output_stream(f"{root}/dictionary.zstd", compression=None) as sink:
        sink.write(dictionary)
    folder.publish_text("store.json", json.dumps(asdict(shard_io.format)))
    return TokenStore(spark, path)


def _pack_token_ids(ids: np.ndarray, end_id: int, id_type: str) -> bytes:
    return ids.astype(id_type).tobytes() + np.array(end_id, id_type).tobytes()


def _sample_texts(
    texts_with_size: DataFrame, total_bytes: int, sample_bytes: int
) -> pa.Array:
    """Sample full texts in a deterministic random order, up to ``sample_bytes`` in total.

    Texts large enough to dominate the sample are skipped. A map-side filter first keeps about twice the target size, so
    only those candidates need sorting.
    """
    randomized = texts_with_size.withColumn(
        "draw", deterministic_uniform("doc_id", "text_hash", seed=0)
    )
    candidates = randomized.where(
        f"draw * {total_bytes} < {2 * sample_bytes} AND size * {_MIN_SAMPLES} <= {sample_bytes}"
    )
    with_cumulative_size = extend(
        candidates.distinct(), filled="sum(size) OVER (ORDER BY draw)"
    )
    sample = (
        with_cumulative_size.where(f"filled <= {sample_bytes}")
        .select("draw", "text")
        .toArrow()
    )
    return sample.sort_by("draw")["text"].combine_chunks()


def _train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    if len(samples) < _MIN_SAMPLES:
        return b""
    size = max(
        min(sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE, max_bytes),
        _MIN_DICTIONARY_BYTES,
    )
    return zstandard.train_dictionary(
        size, samples, k=_MIN_DICTIONARY_BYTES, d=6, level=level
    ).as_bytes()
