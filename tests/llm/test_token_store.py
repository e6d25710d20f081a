"""Test that IDs read back from a token store match the tokenizer's full-text encoding."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from signalyard.llm import tokenizing
from signalyard.llm.jobs import TOKENIZER_FILE, tokenizer_path
from signalyard.llm.token_store import CorruptStoreError, TokenStore, write_token_store
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's ΟΔΟΣ İ e\u0301 \u0301e",
    "a\xa0b\x1fc\x7f \x7f",
    "x<|endoftext|>y 東京😀 1234",
    "z" * 3000,
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def write(docs_df, folder, **options) -> TokenStore:
    return write_token_store(
        docs_df, str(folder), tokenizer_path(TOKENIZER_FILE), **{"end_id": 2} | options
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_per_word_encoding_is_enabled_only_when_it_matches_full_text_encoding(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "_LOOKUP_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_WORDS", 150)
    encoder = tokenizing.Encoder(
        tokenizer_path(name).read_text(encoding="utf-8"), by_stem=True
    )
    texts = [*EDGE_CASE_TEXTS, "Ab. aB, AB., a.b"] + [
        prose(random.Random(seed), 40) for seed in range(20)
    ]
    texts += [f"{char} A{char}, {char}{char}b." for char in map(chr, range(0x180))]
    assert encoder.by_word == encoder.by_stem == by_word
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, encode):
    rows = [
        (-5, None),
        *enumerate(EDGE_CASE_TEXTS),
        (7, "twice"),
        (7, "twice"),
        (8, prose(random.Random(1), 60_000)),
    ]
    rows.append((None, "no id"))
    store = write(
        with_conflicting_columns(
            make_documents_df(spark, rows[::-1]), "text_hash", "start", "shard"
        ),
        tmp_path / "a store",
    )

    stored_rows = sorted(collect_dicts(store.read()), key=lambda row: row["start"])
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == [
        (doc_id, encode(text)) for doc_id, text in rows
    ]
    assert [row["start"] for row in stored_rows] == np.cumsum(
        [0] + [row["n_tokens"] for row in stored_rows[:-1]]
    ).tolist()
    assert collect_sorted_tuples(store.checksums(), "start", "ids_crc32") == [
        (row["start"], zlib.crc32(np.array(row["ids"], "<u4"))) for row in stored_rows
    ]
    assert [ids.tolist() for ids in store.fetch(7)] == [encode("twice")] * 2
    assert list(store.fetch(6)) == [] and store.manifest.count() > 1


def test_dictionary_improves_short_document_compression_and_mismatch_raises(
    spark, tmp_path, encode
):
    rng = random.Random(2)
    rows = [(doc_id, prose(rng, 60)) for doc_id in range(600)]
    store = write(
        make_documents_df(spark, rows), tmp_path / "store", dictionary_bytes=16_384
    )
    shards = list(tmp_path.glob("store/shards/*.bin"))
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(encode(text), "<u2").tobytes()))
        for _, text in rows
    )
    assert sum(shard.stat().st_size for shard in shards) < 0.9 * size_without_dictionary

    # Simulate an orphan file from a failed task attempt, then a corrupt shard and dictionary.
    shutil.copy(shards[0], shards[0].with_name("lost-attempt.bin"))
    assert store.read().count() == 600
    shards[0].write_bytes(b"TOKZSTD1" + bytes(32) + shards[0].read_bytes()[40:])
    with pytest.raises(
        PythonException, match="not written with this store's dictionary"
    ):
        store.read().count()
    (tmp_path / "store/dictionary.zstd").write_bytes(b"another")
    with pytest.raises(CorruptStoreError):
        TokenStore(spark, str(tmp_path / "store"))


def test_dictionary_size_scales_with_number_of_single_line_documents(
    spark, tmp_path, encode
):
    for n_docs, expected_size_range in [
        (20, range(1, 257)),
        (50_000, range(4096, 65_537)),
    ]:
        docs_df = spark.range(n_docs).selectExpr(
            "id AS doc_id", "concat('order ', id, ' has been shipped today') AS text"
        )
        store = write(docs_df, tmp_path / str(n_docs))
        assert (
            tmp_path / f"{n_docs}/dictionary.zstd"
        ).stat().st_size in expected_size_range
        assert [ids.tolist() for ids in store.fetch(7)] == [
            encode("order 7 has been shipped today")
        ]


@pytest.mark.parametrize("text", ["", "same", "a " * 200])
def test_dictionary_training_handles_identical_documents(spark, tmp_path, encode, text):
    store = write(
        make_documents_df(spark, [(doc_id, text) for doc_id in range(8)]),
        tmp_path / "store",
    )
    assert collect_sorted_tuples(store.read(), "ids") == [(encode(text),)] * 8


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            write(make_documents_df(spark, []), tmp_path / "store").checksums()
        )
        == []
    )
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, [(1, "a")]), tmp_path / "store")


def test_store_supports_token_ids_wider_than_16_bits(spark, tmp_path):
    assert collect_sorted_tuples(
        write(
            make_documents_df(spark, [(1, "")]), tmp_path / "store", end_id=70_000
        ).read(),
        "ids",
    ) == [([70_000],)]
