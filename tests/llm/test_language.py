import random
from base64 import b64encode
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import language, queries
from tests.builders import make_df, values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    get_executed_plan,
    make_edge_case_rows,
    make_random_text,
    get_preserved_columns,
    with_clashing_columns,
)

# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "abcdeéf", "bb": "defghöi"}
TRAINING_ROWS = [
    (lang, make_random_text(seed, 60, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in range(12)
]


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows).repartition(2)


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        make_labelled_df(
            spark, [*TRAINING_ROWS, (None, "xyz"), ("cc", None), ("cc", "")]
        )
    )


def compute_reference_bits(
    training_texts: list[str], text: str, order: int = 3
) -> float:
    def iter_byte_contexts(text: str):
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            yield data[pos], [
                data[pos - length : pos] for length in range(order, -1, -1)
            ]

    counts_by_context = defaultdict(Counter)
    for byte, contexts in (
        pair for example in training_texts for pair in iter_byte_contexts(example)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: count
                for symbol, count in counts_by_context[context].items()
                if symbol not in excluded
            }
            if candidates:
                bits += log2(
                    (sum(candidates.values()) + len(candidates))
                    / candidates.get(byte, len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


def test_code_lengths_match_byte_by_byte_reference(model, monkeypatch):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 100)
    texts = [
        make_random_text(50, 40, ALPHABETS["aa"]),
        "",
        "d",
        "unseen 文字",
        make_random_text(51, 70, ALPHABETS["bb"]),
    ]
    expected = [
        [
            compute_reference_bits(
                [t for label, t in TRAINING_ROWS if label == lang], text
            )
            for text in texts
        ]
        for lang in ALPHABETS
    ]
    assert np.allclose(model.code_lengths(pa.array(texts)), expected)


def test_large_alphabet_is_not_pruned(spark):
    # A synthetic language of 3,000 Chinese characters, with several hundred thousand n-grams.
    text = make_random_text(1, 40_000, "".join(map(chr, range(0x4E00, 0x4E00 + 3000))))
    model = language.train_language_model(make_labelled_df(spark, [("aa", text)]))
    assert len(model.trees["aa"].rows("aa")) > 200_000
    assert np.allclose(
        model.code_lengths(pa.array([text[:200]])),
        compute_reference_bits([text], text[:200]),
    )


def test_pruned_tree_fits_budget_and_probabilities_sum_to_one(spark):
    tree = language.train_language_model(
        make_labelled_df(spark, TRAINING_ROWS), grams_per_language=300
    ).trees["aa"]
    assert 100 < len(tree._grams) <= 300
    for context in (b"abc", b" ab", b"\xff\xff\xff", b"zzz"):
        ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(255)
        assert np.exp2(-tree.code_lengths(ngrams, 3)).sum() == pytest.approx(
            1, abs=1e-3
        )


def test_languages_share_total_ngram_budget(spark):
    rows = [(f"l{i}", text) for i, (_, text) in enumerate(TRAINING_ROWS)]
    trees = language.train_language_model(
        make_labelled_df(spark, rows), grams_in_all=1200
    ).trees
    assert len(trees) == len(rows)
    assert 600 < sum(len(tree.rows(lang)) for lang, tree in trees.items()) <= 1200


def test_save_and_load_preserves_code_lengths(spark, model, tmp_path):
    texts = pa.array([make_random_text(52, 40, ALPHABETS["aa"]), "", "unseen 文字"])
    for name, saved in {
        "trained": model,
        "empty": language.LanguageModel({}, 3),
    }.items():
        language.save_language_model(spark, saved, f"{tmp_path}/{name}")
        loaded = language.load_language_model(spark, f"{tmp_path}/{name}")
        assert list(loaded.trees) == list(saved.trees)
        assert np.array_equal(loaded.code_lengths(texts), saved.code_lengths(texts))


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3!"),
        (2, make_random_text(60, 9, ALPHABETS["bb"])),
    ]
    predictions = language.identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    )
    actual = values(
        predictions, "doc_id", "text", "lang_pred", "score", "bits_per_byte"
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for doc_id, text, lang, score, bits in actual:
        if any(map(str.isalpha, text or "")):
            assert (
                lang in ({"bb"} if doc_id == 2 else ALPHABETS)
                and 0.5 <= score <= 1
                and bits > 0
            )
        else:
            assert (lang, score, bits) == ("und", 0, None)
    assert get_preserved_columns(predictions) == set(CLASHING_COLUMNS) - {
        "lang_pred",
        "score",
    }
    assert language.identify_languages(documents(spark, []), model).count() == 0


def test_handles_tied_scores_and_empty_model(spark):
    docs = documents(spark, [(1, "abc")])
    tied_model = language.train_language_model(
        make_labelled_df(spark, [("zz", "abc"), ("yy", "abc")])
    )
    assert values(
        language.identify_languages(docs, tied_model), "lang_pred", "score"
    ) == [("yy", 0.5)]
    empty_model = language.train_language_model(make_labelled_df(spark, []))
    assert values(
        language.identify_languages(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0)]
    assert values(
        language.drop_unidentified(
            documents(spark, [(1, "abc"), (2, "12")]), empty_model
        )
    ) == [(1, "abc")]


def test_drops_only_unidentified_texts(spark, model):
    docs = documents(
        spark,
        [
            (1, make_random_text(70, 30, ALPHABETS["aa"])),
            (2, "全然違う文字"),
            (3, "123"),
            (4, None),
        ],
    )
    filtered = language.drop_unidentified(docs, model)
    assert values(filtered) == values(docs.filter("doc_id = 1"))
    assert get_executed_plan(filtered).count("ArrowEvalPython") == 1


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = queries.predicted_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out = values(predictions.filter("held_out"), "lang", "lang_pred")
    assert 200 < len(held_out) < 300
    assert np.mean([lang == predicted for lang, predicted in held_out]) > 0.97


def test_training_sample_is_deduplicated_and_capped_per_language(spark):
    rows = [("aa", make_random_text(seed % 200, 5)) for seed in range(600)] + [
        ("bb", "one"),
        ("bb", "one"),
        ("bb", "two"),
    ]
    assert Counter(
        lang
        for lang, _ in values(
            language._sample_training_examples(make_labelled_df(spark, rows), 10)
        )
    ) == {"aa": 10, "bb": 2}


def test_relabelling_drops_noise_corrects_wrong_labels_and_keeps_clean_texts(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    clean = values(docs.filter("length(text) > 200 AND text NOT RLIKE '!!|###'"))
    german_texts = [text[100:] for _, text, lang in clean if lang == "de"][:20]
    # Synthetic noise: base64-encoded random bytes.
    noise = [
        (-100 - n, b64encode(random.Random(n).randbytes(600)).decode()[n:], "en")
        for n in range(20)
    ]
    mislabelled = [
        (-1 - n, text, None if n % 2 else "en") for n, text in enumerate(german_texts)
    ]
    injected_docs = make_df(
        spark, "doc_id long, text string, lang string", noise + mislabelled
    )
    lang_by_id = dict(
        values(language.relabel_languages(docs.union(injected_docs)), "doc_id", "lang")
    )
    assert not lang_by_id.keys() & {doc_id for doc_id, *_ in noise}
    assert [lang_by_id.get(doc_id) for doc_id, *_ in mislabelled] == ["de"] * 20
    assert lang_by_id.keys() >= {doc_id for doc_id, *_ in clean}
    assert np.mean([lang_by_id[doc_id] == lang for doc_id, _, lang in clean]) > 0.99
