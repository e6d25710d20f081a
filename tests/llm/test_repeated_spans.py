"""Test the suffix merge against ``sorted`` and span removal against brute-force sliding-window counts."""

import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalyard.llm import repeated_spans, suffix_runs
from signalyard.llm.repeated_spans import remove_repeated_spans
from signalyard.llm.suffix_runs import decode_run, encode_run, merge_runs
from signalyard.workspace import write_table
from tests.compare import collect_dicts
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns


def make_sorted_run(strings: list[bytes]) -> list[tuple]:
    sorted_strings = sorted(strings)
    return [
        (string, len(os.path.commonprefix([previous, string])), string[::-1], b"at")
        for previous, string in zip([b"", *sorted_strings], sorted_strings)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([b"\0", b"\xff", b"aaaaa"])).map(b"".join),
            min_size=1,
        ),
        max_size=9,
    )
)
def test_merging_front_coded_runs_yields_sorted_entries_with_common_prefix_lengths(
    runs,
):
    merged = merge_runs([decode_run(encode_run(make_sorted_run(run))) for run in runs])
    assert list(merged) == make_sorted_run([string for run in runs for string in run])


def test_merge_skips_comparing_known_common_prefixes(monkeypatch):
    bytes_compared = []
    original_common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        bytes_compared.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    rng = random.Random(1)
    runs = [
        make_sorted_run([b"x" * 500 + rng.randbytes(2) for _ in range(100)])
        for _ in range(8)
    ]
    merged = list(merge_runs([iter(run) for run in runs]))
    assert sum(bytes_compared) == sum(entry[1] for entry in merged) - sum(
        entry[1] for run in runs for entry in run
    )


def assert_spans_match_brute_force(
    docs_df, rows: list[tuple], min_bytes: int = 200, **options
) -> None:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + min_bytes]
        for data in encoded_texts
        for start in range(len(data) - min_bytes + 1)
    )
    actual = collect_dicts(
        remove_repeated_spans(docs_df, min_bytes=min_bytes, **options)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        data = (row["text"] or "").encode()
        repeated_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if window_counts[data[start : start + min_bytes]] > 1:
                repeated_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [(span["start"], span["end"]) for span in row["repeated_spans"]]
        assert spans == [match.span() for match in re.finditer(b"x+", repeated_mask)]
        assert row["kept_bytes"] == bytes(
            byte
            for byte, is_repeated in zip(data, repeated_mask, strict=True)
            if not is_repeated
        )


def test_spans_match_brute_force_at_min_length_and_on_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [None, "", "short", "short", "a" * 200, "b" * 201, "é" * 150, "ab\0" * 300]
    for length in (198, 199, 200, 201, 202, 400) * 4:
        passage = prose(rng, 120)[:length]
        texts += [
            f"{prose(rng, 30)}é{passage}é{prose(rng, 9)}",
            f"{rng.choice(['', 'ĩ', '#'])}{passage}è",
        ]
    split_passage = prose(rng, 80)[:300]
    repeated_passage = prose(rng, 60)
    texts += [
        split_passage[:150],
        split_passage[150:],
        split_passage,
        f"{repeated_passage} {prose(rng, 60_000)} {repeated_passage}",
    ]
    duplicate_text = prose(rng, 50)
    rows = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, prose(rng, 50)),
        (None, f"+{duplicate_text}"),
        (None, "x"),
    ]
    assert_spans_match_brute_force(
        with_conflicting_columns(
            make_documents_df(spark, rows),
            "repeated_spans",
            "kept_bytes",
            "text_hash",
            "start",
        ),
        rows,
    )


@pytest.mark.parametrize("min_bytes", [2, 13])
def test_multi_stage_shuffle_matches_brute_force_on_small_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_spans_match_brute_force(
        make_documents_df(spark, rows),
        rows,
        min_bytes,
        bucket_text_bytes=300,
        fan_out=2,
    )


def test_reanchoring_skewed_buckets_preserves_results(spark, monkeypatch):
    plans = []
    original_planner = repeated_spans._avoid_overfull_buckets
    monkeypatch.setattr(repeated_spans, "_SAMPLE_SHARE", 1)
    monkeypatch.setattr(repeated_spans, "_OVERFULL_FACTOR", 1.2)
    monkeypatch.setattr(
        repeated_spans,
        "_avoid_overfull_buckets",
        lambda *args: plans.append(original_planner(*args)) or plans[0],
    )
    rng = random.Random(3)
    boilerplate = prose(rng, 9)
    rows = [
        (doc_id, f"{prose(rng, 3)} {boilerplate} {prose(rng, 3)}")
        for doc_id in range(300)
    ]
    assert_spans_match_brute_force(
        make_documents_df(spark, rows), rows, 60, bucket_text_bytes=4000
    )
    assert {bucket // plans[0].n_buckets for bucket in plans[0].overfull} == {0, 1}


@pytest.mark.parametrize("fan_out", [8192, 3])
def test_reducers_tolerate_shuffle_blocks_from_different_task_attempts(
    spark, monkeypatch, set_conf, fan_out
):
    original_send = repeated_spans._sent

    def send_with_mixed_attempts(df, order, task):
        attempt_dfs = []
        for attempt, batch_size in enumerate([2, 7]):
            set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size))
            reordered_df = df.sortWithinPartitions(F.rand(attempt)).checkpoint()
            attempt_dfs.append(
                write_table(original_send(reordered_df, order, task)).where(
                    f"destination % 2 = {attempt}"
                )
            )
        return attempt_dfs[0].union(attempt_dfs[1])

    monkeypatch.setattr(repeated_spans, "_sent", send_with_mixed_attempts)
    monkeypatch.setattr(repeated_spans, "_RUN_TEXT_BYTES", 400)
    rng = random.Random(4)
    lines = [prose(rng, 6) for _ in range(12)]
    rows = [
        (doc_id, f"{prose(rng, 2)} {rng.choice(lines)} {prose(rng, 2)}")
        for doc_id in range(60)
    ]
    assert_spans_match_brute_force(
        make_documents_df(spark, rows).checkpoint(),
        rows,
        20,
        bucket_text_bytes=500,
        fan_out=fan_out,
    )


def test_empty_input_returns_no_rows(spark):
    assert_spans_match_brute_force(make_documents_df(spark, []), [])
