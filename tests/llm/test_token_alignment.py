"""Test token alignment on synthetic texts against a Python reference that encodes each text in full."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from signalyard.llm import jobs
from signalyard.llm.frames import BROADCAST_SETTING
from signalyard.llm.spelling import TokenizerFile, tokenize_texts
from signalyard.llm.token_alignment import align_tokens, group_labels
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\n",
        "x",
        "ends with a blank ",
        " starts with one",
        "two  blanks   and three ",
    ),
    *(
        "tabs\t and\r\n lines \n\n end\n",
        "it's I'll 'd 12345 3.14",
        "<|endoftext|> <s> </s> <unk> <0x41>",
    ),
    *(
        "a mark ▁ for a blank",
        "▁",
        "no  break 　 wide  line\x85 next",
        "東京 タワー 🙂🙂 é é",
        "nul\0 \0",
    ),
]


class ReferenceEncodings:
    """Reference full-text encodings computed directly with Hugging Face Tokenizers (A) and SentencePiece (B)."""

    def __init__(self):
        self.files = [
            jobs.tokenizer_path(name)
            for name in (jobs.BYTE_TOKENIZER_FILE, jobs.PIECE_MODEL_FILE)
        ]
        self.a, self.b = Tokenizer.from_file(
            str(self.files[0])
        ), SentencePieceProcessor(model_file=str(self.files[1]))
        self.a.encode_special_tokens = True

    def spans(self, text: str | None) -> list[list[tuple[int, int, int]]]:
        """Return each token's ID and start and end byte offsets, for tokenizers A and B."""
        a_encoding = self.a.encode(f" {text or ''}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        pieces = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(
                b_ids, map(self.b.id_to_piece, b_ids), strict=True
            )
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [[], []]
        return [
            [
                (token_id, *span)
                for token_id, span in zip(
                    ids, pairwise([0, *accumulate(map(len, tokens))]), strict=True
                )
            ]
            for ids, tokens in ((a_encoding.ids, a_encoding.tokens), (b_ids, pieces))
        ]

    def expected(self, rows: list[tuple]) -> list[dict]:
        spans = [self.spans(text) for _, text in rows]
        pairs_by_doc = [
            _find_overlapping_token_pairs(a_spans, b_spans)
            for a_spans, b_spans in spans
        ]
        pair_counts = Counter(
            pair for doc_pairs in pairs_by_doc for pair in set(doc_pairs)
        )
        max_counts = defaultdict(int)
        for (a_id, _), count in pair_counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        results = []
        for (doc_id, _), (a_spans, b_spans), doc_pairs in zip(
            rows, spans, pairs_by_doc, strict=True
        ):
            groups = _build_alignment_groups(a_spans, b_spans)
            serialized = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in groups.values()
            )
            results.append(
                {
                    "doc_id": doc_id,
                    "n_a": len(a_spans),
                    "n_b": len(b_spans),
                    "n_groups": len(groups),
                    "n_links": len(doc_pairs),
                    "n_best": sum(
                        pair_counts[pair] == max_counts[pair[0]] for pair in doc_pairs
                    ),
                    "count_sum": sum(pair_counts[pair] for pair in doc_pairs),
                    "groups_sha256": (
                        hashlib.sha256(serialized.encode()).hexdigest()
                        if a_spans
                        else ""
                    ),
                }
            )
        return results


def _find_overlapping_token_pairs(
    a_spans: list[tuple], b_spans: list[tuple]
) -> list[tuple[int, int]]:
    tokens_by_byte = (
        [token for token in spans for _ in range(*token[1:])]
        for spans in (a_spans, b_spans)
    )
    return [
        (a_token[0], b_token[0])
        for a_token, b_token in set(zip(*tokens_by_byte, strict=True))
    ]


def _build_alignment_groups(
    a_spans: list[tuple], b_spans: list[tuple]
) -> dict[int, tuple[list, list]]:
    """Return the A and B token IDs of each alignment group, keyed by the group's end offset."""
    groups = {
        end: ([], [])
        for end in sorted({end for *_, end in a_spans} & {end for *_, end in b_spans})
    }
    for side, spans in enumerate((a_spans, b_spans)):
        pending_ids = []
        for token_id, _, end in spans:
            pending_ids.append(token_id)
            if end in groups:
                groups[end][side].extend(pending_ids)
                pending_ids.clear()
    return groups


@pytest.fixture(scope="module")
def whole():
    return ReferenceEncodings()


def summary(docs_df, tokenizer_paths) -> list[dict]:
    alignment = align_tokens(docs_df, *tokenizer_paths)
    joined_df = alignment.checksums().join(
        alignment.link_support().drop("doc_id"), "row_id"
    )
    return collect_dicts(
        joined_df.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
    )


@given(st.sets(st.integers(1, 199)), st.sets(st.integers(1, 199)))
def test_tokens_are_labelled_with_next_shared_boundary(a_boundaries, b_boundaries):
    a_ends = sorted(a_boundaries | {200})
    b_ends = sorted(b_boundaries | {200})
    for ends, labels in zip(
        (a_ends, b_ends), group_labels(np.array(a_ends), np.array(b_ends)), strict=True
    ):
        assert [a_ends[label] for label in labels] == [
            min(
                boundary
                for boundary in a_boundaries & b_boundaries | {200}
                if boundary >= end
            )
            for end in ends
        ]


def test_long_chain_of_overlapping_tokens_forms_one_group():
    a_ends = np.arange(2, 10**6 + 1, 2)
    b_ends = np.append(np.arange(1, 10**6, 2), 10**6)
    assert set(np.concatenate(group_labels(a_ends, b_ends))) == {len(a_ends) - 1}


def test_segmented_encoding_matches_full_text_encoding(whole):
    encoders = [TokenizerFile.read(path).load() for path in whole.files]
    assert all(encoder.words_apart for encoder in encoders)
    fragments = st.sampled_from(
        [*"   \n\t\r\x1c\x85\xa0   　▁'s.1é東🙂\0", "the", "'ll", "<|endoftext|>"]
    )

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(fragments, max_size=12).map("".join) | st.text(max_size=8),
            min_size=1,
            max_size=12,
        )
    )
    def assert_ids_match_reference(texts):
        ((_, encodings),) = tokenize_texts(
            encoders, pa.array([text and f" {text}" for text in texts])
        )
        for side, tokens in enumerate(encodings):
            actual = [
                ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])
            ]
            assert actual == [
                [token[0] for token in whole.spans(text)[side]] for text in texts
            ]

    assert_ids_match_reference()


def test_tokenizer_without_word_splitting_encodes_full_texts(whole):
    tokenizer = Tokenizer.from_file(str(whole.files[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    encoder = TokenizerFile(tokenizer.to_str().encode(), is_json=True).load()
    texts = [" a\n\nb  it's", "", " c d"]
    ((_, (tokens,)),) = tokenize_texts([encoder], pa.array(texts))
    assert not encoder.words_apart
    assert tokens.ids.tolist() == [
        token_id for text in texts for token_id in tokenizer.encode(text).ids
    ]


@pytest.mark.parametrize(
    "limit", [None, "3000", "0"], ids=["all pairs broadcast", "some", "none"]
)
def test_counts_match_reference_on_edge_case_rows(spark, whole, set_conf, limit):
    if limit:
        set_conf(BROADCAST_SETTING, limit)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            prose(rng, 40, language)
            for language in ("north", "south", "east")
            for _ in range(8)
        ),
    ]
    rows = [
        *enumerate(texts),
        (30, texts[30]),
        (30, "another text"),
        (None, texts[20]),
        (None, texts[20]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row_id", "a_ids", "pair", "documents"
    )
    assert_same_rows(summary(docs_df, whole.files), whole.expected(rows))


def test_long_texts_are_aligned_without_truncation(spark, whole):
    rows = [(1, prose(random.Random(2), 90_000)), (2, "ab" * 150_000), (3, " " * 5_000)]
    assert_same_rows(
        summary(make_documents_df(spark, rows), whole.files), whole.expected(rows)
    )


def test_groups_contain_token_ids_and_end_offsets_in_original_text(spark, whole):
    alignment = align_tokens(
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), *whole.files
    )
    for row in collect_dicts(alignment.groups()):
        expected = _build_alignment_groups(*whole.spans(EDGE_CASE_TEXTS[row["doc_id"]]))
        assert row["groups"] == [
            {"a_ids": a_ids, "b_ids": b_ids, "end": end - 1}
            for end, (a_ids, b_ids) in expected.items()
        ]


def test_pairs_are_counted_once_per_document_and_all_ties_are_marked_best(spark, whole):
    alignment = align_tokens(
        make_documents_df(spark, [(1, "12 12 12"), (2, "12")]), *whole.files
    )
    (a_id,), b_ids = whole.a.encode(" 12").ids, whole.b.encode("12")
    assert collect_sorted_tuples(alignment.pair_counts()) == sorted(
        (a_id, b_id, 2, True) for b_id in b_ids
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_alignment_handles_empty_input(spark, whole, rows):
    assert_same_rows(
        summary(make_documents_df(spark, rows), whole.files), whole.expected(rows)
    )


def test_job_matches_reference_on_smallest_corpus(spark, sample, whole):
    corpus_dir = sample.parent / "sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    ]
    assert_same_rows(
        collect_dicts(jobs.tokenizer_agreement(spark, str(corpus_dir))),
        whole.expected(rows),
    )
