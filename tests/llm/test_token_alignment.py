import os
import random
from collections import Counter
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rosterlake.llm import queries, token_links, token_streams
from rosterlake.llm.token_alignment import Groups, align_tokens
from rosterlake.operators.execution import materialize
from tests.builders import make_df, values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    get_preserved_columns,
    with_clashing_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
BYTE_LEVEL_TOKENIZER.encode_special_tokens = True
SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_file=str(TOKENIZER_DIR / "piece_bpe_32k.model")
)
TEXT_FRAGMENTS = [
    *"aeT é.!-'\n\t\r7ß×文🙂\xa0\x85\x00 �",
    "  ",
    "the",
    "'s",
    "tion",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def encoders():
    return token_streams.load_byte_level(), token_streams.load_sentencepiece()


def piece_bytes(number: int) -> bytes:
    piece = SENTENCEPIECE_TOKENIZER.id_to_piece(number)
    return (
        bytes([int(piece[1:-1], 16)])
        if SENTENCEPIECE_TOKENIZER.is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def align_with_two_pointers(text: str | None) -> list[tuple[list[int], list[int]]]:
    piece_ids = SENTENCEPIECE_TOKENIZER.encode(text or "")
    if not text or b"".join(map(piece_bytes, piece_ids)) != f" {text}".encode():
        return []
    encoded = BYTE_LEVEL_TOKENIZER.encode(f" {text}", add_special_tokens=False)
    piece_iter = iter(piece_ids)
    groups = []
    offset_diff = 0
    for token_id, token in zip(encoded.ids, encoded.tokens):
        groups += [] if offset_diff else [([], [])]
        groups[-1][0].append(token_id)
        offset_diff += len(token)
        while offset_diff > 0:
            groups[-1][1].append(next(piece_iter))
            offset_diff -= len(piece_bytes(groups[-1][1][-1]))
    return groups


def compute_reference_link_scores(rows: list[tuple]) -> Counter:
    aligned = [align_with_two_pointers(text) for _, text in rows]
    links = [
        [pair for group in groups for pair in product(*group)] for groups in aligned
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    scored = Counter()
    for (doc_id, _), groups, doc_links in zip(rows, aligned, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(ids_a) for ids_a, _ in groups),
            sum(len(ids_b) for _, ids_b in groups),
            len(groups),
            len(doc_links),
        )
        link_stats = sum(
            counts[pair] == max_counts[pair[0]] for pair in doc_links
        ), sum(counts[pair] for pair in doc_links)
        scored[
            doc_id,
            *sizes,
            *link_stats,
            serialized and sha256(serialized.encode()).hexdigest(),
        ] += 1
    return scored


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_chunked_encoding_matches_library_tokenizers(encoders, texts):
    prefixed_texts = pa.array(f" {text}" for text in texts)
    ids_a, ids_b = (
        [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(prefixed_texts).to_pylist()
        ]
        for encoder in encoders
    )
    assert ids_a == [
        BYTE_LEVEL_TOKENIZER.encode(f" {text}", add_special_tokens=False).ids
        for text in texts
    ]
    assert ids_b == SENTENCEPIECE_TOKENIZER.encode(texts)


def test_edge_case_scores_match_reference_for_any_broadcast_limit(spark, encoders):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id))) for doc_id in range(80)
    ] + make_edge_case_rows()
    rows += [
        (100, "a ▁ that only looks like a space"),
        (101, " "),
        (102, "a" * 3000),
        (103, "ab" * 700 + " " * 99),
    ]
    aligned = materialize(
        align_tokens(with_clashing_columns(documents(spark, rows)), *encoders)
    )
    assert get_preserved_columns(aligned) == set(CLASHING_COLUMNS) - {"ids_a"}
    counts = token_links.count_links(aligned)
    expected = compute_reference_link_scores(rows)
    assert expected[100, 0, 0, 0, 0, 0, 0, ""] == 1
    for broadcast_pairs in (0, 50, 2**20):
        assert (
            Counter(
                values(
                    token_links.score_links(
                        aligned, counts, broadcast_pairs=broadcast_pairs
                    )
                )
            )
            == expected
        )


def test_counts_large_group_links_without_enumerating_pairs():
    ids = np.full(100_000, 7, "<u4").tobytes()
    group_end_flags = bytes(99_999) + b"\x01"
    groups = Groups.of(
        pa.record_batch(
            {
                "ids_a": [ids],
                "ids_b": [ids],
                "closes_a": [group_end_flags],
                "closes_b": [group_end_flags],
            }
        )
    )
    assert groups.links().to_pylist() == [
        {"kind": 0, "id_a": 7, "id_b": 7, "times": 10**10}
    ]


def test_broadcast_threshold_respects_pair_limit(spark):
    counts = make_df(spark, "documents long", [(1,)] * 5 + [(2,), (3,), (8,)])
    assert [
        token_links._find_broadcast_threshold(counts, max_pairs)
        for max_pairs in (0, 2, 3, 8)
    ] == [16, 4, 2, 1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, encoders, rows):
    aligned = materialize(align_tokens(documents(spark, rows), *encoders))
    scored = token_links.score_links(aligned, token_links.count_links(aligned))
    assert values(scored) == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]


def test_tokenizer_agreement_query_matches_reference(spark, sample_dir, sample):
    report = queries.tokenizer_agreement(spark, sample_dir)
    assert (
        report.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert Counter(values(report)) == compute_reference_link_scores(
        list(sample.items())
    )
