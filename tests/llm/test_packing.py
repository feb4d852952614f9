import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import packing, queries
from tests.builders import values
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)


def assert_contiguous(pieces: list, capacity: int) -> dict[int, int]:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the lengths by ID."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def compute_expected_pieces(tokenizer, rows, capacity: int) -> Counter:
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    return Counter(
        (
            doc_id,
            start,
            len(ids),
            np.array(ids[start : start + capacity], "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 7, 16, 100]))
def test_segment_tree_best_fit_matches_linear_search(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    sequence_ids, _ = packing.best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(sequence_ids, lengths)) == sorted(loads)


def test_handles_edge_case_rows_and_pool_of_duplicates(spark, vocabulary, tokenizer):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 63),
        (2, "a " * 64),
        *[(3, "the same row again")] * 100,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    pieces = packing.pack_documents(
        docs, vocabulary, capacity=64, end_id=1, documents_per_pool=10
    ).collect()
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces
    ) == compute_expected_pieces(tokenizer, rows, 64)
    assert_contiguous(pieces, 64)
    assert (
        packing.pack_documents(
            documents(spark, []), vocabulary, capacity=64, end_id=1
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="capacity"):
        packing.pack_documents(docs, vocabulary, capacity=0, end_id=1)


def test_result_is_independent_of_input_partitioning(spark, vocabulary):
    docs = documents(
        spark,
        [(doc_id, make_random_text(doc_id, doc_id % 40)) for doc_id in range(300)],
    )
    options = {"capacity": 100, "end_id": 1, "documents_per_pool": 64}
    single_partition, multi_partition = (
        values(packing.pack_documents(docs.repartition(n), vocabulary, **options))
        for n in (1, 7)
    )
    assert single_partition == multi_partition


def test_training_sequences_concatenate_pieces_and_right_pad(
    spark, vocabulary, tokenizer
):
    pieces = packing.pack_documents(
        documents(spark, [(1, "a a a a a a"), (2, "b")]),
        vocabulary,
        capacity=5,
        end_id=1,
    )
    sequences = values(
        packing.training_sequences(pieces, capacity=5, pad_id=7), "ids", "piece_lengths"
    )
    a, b = tokenizer.encode("a b").ids
    assert sorted(
        (np.frombuffer(ids, "<u4").tolist(), lengths) for ids, lengths in sequences
    ) == [
        ([a, 1, b, 1, 7], [2, 2]),
        ([a] * 5, [5]),
    ]


def test_report_covers_all_tokens_with_little_padding(
    spark, sample_dir, sample, tokenizer
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = compute_expected_pieces(tokenizer, sample.items(), 2048)
    assert sorted(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    sequence_lengths = assert_contiguous(pieces, 2048)
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)
