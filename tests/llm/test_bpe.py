import json
import os
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import bpe, queries
from rosterlake.llm.pair_index import GAP, MergeRules
from tests.builders import make_df, values
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    make_edge_case_rows,
    with_clashing_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"aAeéÉßİΣς1²'!.< \n\t\x1c\x85\xa0 　́🙂",
    "'s",
    "'LL",
    "aaa",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def both(name: str) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.Vocabulary.load(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


def round_trip_with_library(
    tokenizer: Tokenizer, text: str | None
) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def assert_matches_library(name: str, texts: list[str]) -> None:
    vocabulary, tokenizer = both(name)
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist()))
    assert actual == [round_trip_with_library(tokenizer, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_round_trip_matches_library_for_arbitrary_text(name, texts):
    assert_matches_library(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_library_for_unicode_ranges_and_long_words(name):
    texts = [
        f"a{chr(code)}b {chr(code)}  X{chr(code)}."
        for code in [*range(0x600), *range(0x2000, 0x2070)]
    ]
    assert_matches_library(
        name, [*texts, "a" * 20_001, "ha" * 5_000 + "!" * 777, "文" * 3_000]
    )


def test_repeated_symbols_merge_left_to_right():
    symbols = np.array([GAP, 0, 0, 0, 0, 0, GAP, 0, 0, 0, GAP], np.int32)
    MergeRules(np.array([[0, 0, 1], [1, 0, 2]])).apply(symbols)
    assert symbols[symbols != GAP].tolist() == [1, 2, 2]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="ranked before"):
        MergeRules(np.array([[1, 0, 2], [0, 0, 1]]))
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]).read_text()
    )
    with pytest.raises(ValueError, match="not a supported"):
        bpe.Vocabulary({**tokenizer_config, "normalizer": {"type": "NFKC"}})


def test_handles_edge_case_rows(spark, vocabulary, tokenizer):
    rows = make_edge_case_rows()
    result_df = bpe.encode_and_decode(
        with_clashing_columns(documents(spark, rows)), vocabulary
    )
    expected = [
        (doc_id, *round_trip_with_library(tokenizer, text), "extra")
        for doc_id, text in rows
    ]
    assert Counter(values(result_df, "doc_id", "ids", "decoded", "`a.b`")) == Counter(
        expected
    )
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).count() == 0


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary, _ = both("byte_bpe_50k.json")
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(documents(spark, make_edge_case_rows()), vocabulary),
        vocabulary,
    )
    assert all(
        (text or "") == decoded
        for text, decoded in values(decoded_df, "text", "decoded")
    )


def test_decode_ignores_null_and_unknown_ids(spark, vocabulary):
    encoded_df = make_df(
        spark, "ids binary", [(None,), (np.array([2**32 - 1, 0], "<u4").tobytes(),)]
    )
    assert values(bpe.decode_documents(encoded_df, vocabulary), "decoded") == [
        ("",),
        ("!",),
    ]


def test_round_trip_report_hashes_match_library(spark, sample_dir, sample, tokenizer):
    expected = {
        doc_id: round_trip_with_library(tokenizer, text)
        for doc_id, text in sample.items()
    }
    report_df = queries.token_round_trip(spark, sample_dir)
    assert values(report_df) == sorted(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (ids, text) in expected.items()
    )
    plan = get_executed_plan(report_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
