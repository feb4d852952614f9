import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import queries, toxicity
from rosterlake.llm.toxicity_features import (
    NUM_FOLDS,
    INSULTS,
    SECOND_PERSON_PRONOUNS,
    STRENGTH_THRESHOLDS,
    Lexicon,
    compute_dense_features,
)
from tests.builders import make_df, values
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int) -> str:
    """Generate random text with synthetic insults that share one stem and have random suffixes."""
    rng = random.Random(seed)
    words = make_random_text(seed, 40).split() + [
        f"grolp{suffix}" for suffix in make_random_text(-seed - 1, 3).split()
    ]
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    lengths = [43, 43, 43, 5, 400, 43, 20_000]
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else make_random_text(n, lengths[n % 7]))
        for n in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    edge_case_labels = [
        (None, 1),
        (-1, 0),
        (-2, None),
        (-4, 0),
        (-4, 0),
        (5, 0),
        (10**9, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + make_edge_case_rows(long_words=10))
    )
    return toxicity.train_toxicity(
        docs,
        make_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
        rows_per_class=300,
    )


def test_dense_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = [
        "You are an 1d10t!",
        "",
        "STOP that grolpish talk now please , moron",
        "your turn",
    ]
    strengths = np.array([[0.0]] + [[6.0]] * NUM_FOLDS, np.float32)
    lexicon = Lexicon(pa.array(["grolp"]), strengths)
    actual = compute_dense_features(pa.array(texts), lexicon, np.full(4, NUM_FOLDS))
    expected = {
        "insults": [1, 0, 1, 0],
        "offensive_density": [1 / 4, 0, 2 / 8, 0],
        "directed": [1, 0, 0, 0],
        "disguised_offensive": [1, 0, 0, 0],
        "strongest": [0, 0, 6, 0],
        "second_person_rate": [1 / 4, 0, 0, 1 / 2],
        "capitals_rate": [0, 0, 1 / 8, 0],
        "exclamation_rate": [1 / 4, 0, 0, 0],
        "punctuation_rate": [1 / 4, 0, 1 / 8, 0],
        "disguise_rate": [1 / 4, 0, 0, 0],
    }
    assert {name: actual[name].tolist() for name in expected} == expected
    assert not compute_dense_features(pa.array(texts), lexicon, np.zeros(4, int))[
        "strongest"
    ].any()


def compute_reference_features(
    text: str, strengths: dict[str, float]
) -> dict[str, float]:
    raw_words = text.split()
    stripped_words = [word.lower().strip("!,.?") for word in raw_words]
    obfuscated_mask = [
        bool(re.search(r"[a-z][013457@$!*._-]+[a-z]", word)) for word in stripped_words
    ]
    deobfuscation_table = str.maketrans("01!34@5$7", "oiieaasst", "*._-")
    normalized_words = [
        word.translate(deobfuscation_table) if is_obfuscated else word
        for word, is_obfuscated in zip(stripped_words, obfuscated_mask)
    ]
    word_strengths = [
        max(
            (s for term, s in strengths.items() if f"{word} ".startswith(term)),
            default=0,
        )
        for word in normalized_words
    ]
    offensive_indices = [
        i
        for i, word in enumerate(normalized_words)
        if word in INSULTS or word_strengths[i] >= STRENGTH_THRESHOLDS[2]
    ]
    counts = {
        "insults": sum(word in INSULTS for word in normalized_words),
        **{
            f"learned_from_{threshold}": sum(
                strength >= threshold for strength in word_strengths
            )
            for threshold in STRENGTH_THRESHOLDS
        },
        "offensive": len(offensive_indices),
        "directed": sum(
            any(
                word in SECOND_PERSON_PRONOUNS
                for word in normalized_words[max(i - 4, 0) : i + 5]
            )
            for i in offensive_indices
        ),
        "disguised_offensive": sum(obfuscated_mask[i] for i in offensive_indices),
    }
    rate_numerators = {f"{name}_density": count for name, count in counts.items()} | {
        "second_person_rate": sum(
            word in SECOND_PERSON_PRONOUNS for word in normalized_words
        ),
        "capitals_rate": sum(
            word.isupper() and len(normalized) > 1
            for word, normalized in zip(raw_words, normalized_words)
        ),
        "exclamation_rate": sum("!" in word for word in raw_words),
        "punctuation_rate": sum(not word.isalnum() for word in raw_words),
        "disguise_rate": sum(obfuscated_mask),
    }
    rates = {
        name: count / max(len(raw_words), 1) for name, count in rate_numerators.items()
    }
    return counts | rates | {"strongest": max(word_strengths, default=0)}


def test_dense_features_match_per_word_reference():
    # The insults are synthetic test data.
    words = "You your du, I OK! idiot id10t m.o.r.o.n GROLP grolpish gr0lp? blap blaps zim the of a ... 42".split()
    strengths = {"grolp": 6.0, "blap ": 4.5, "zim": 2.0}
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(words) + rng.choice([" ", "\n", "  "]) for _ in range(n))
        for n in range(90)
    ]
    lexicon = Lexicon(
        pa.array(list(strengths)),
        np.tile(np.float32(list(strengths.values())), (NUM_FOLDS + 1, 1)),
    )
    actual = compute_dense_features(
        pa.array(texts), lexicon, np.full(len(texts), NUM_FOLDS)
    )
    for i, text in enumerate(texts):
        assert {
            name: column[i] for name, column in actual.items()
        } == compute_reference_features(text, strengths)


def test_calibrates_model_trained_on_few_labels(spark):
    docs = documents(
        spark,
        [
            (0, make_toxic_text(0)),
            *((doc_id, make_random_text(doc_id, 43)) for doc_id in (1, 2, 3)),
        ],
    )
    model = toxicity.train_toxicity(
        docs, make_df(spark, LABEL_SCHEMA, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert model.calibration is not None
    assert all(
        0 <= score <= 1
        for (score,) in values(toxicity.score_toxicity(docs, model), "score")
    )


def test_detects_unseen_variants_of_learned_stem(spark, model):
    rows = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id % 2 else make_random_text(doc_id, 43),
        )
        for doc_id in range(1000, 1100)
    ]
    scores = values(
        toxicity.score_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert np.mean([abs(score - doc_id % 2) for doc_id, score in scores]) < 0.05
    assert model.calibration is not None


def test_model_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    docs = documents(
        spark, [(1, make_toxic_text(2000)), (2, make_random_text(2001, 43)), (3, None)]
    )
    for name, saved in {
        "trained": model,
        "constant": toxicity.ToxicityModel(only_label=1.0),
    }.items():
        toxicity.save_toxicity_model(spark, saved, f"{tmp_path}/{name}")
        loaded = toxicity.load_toxicity_model(spark, f"{tmp_path}/{name}")
        assert values(toxicity.score_toxicity(docs, loaded)) == values(
            toxicity.score_toxicity(docs, saved)
        )


def test_scores_edge_case_rows(spark, model):
    scored = toxicity.score_toxicity(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model
    )
    actual = values(scored, "doc_id", "text", "score")
    assert Counter(row[:2] for row in actual) == Counter(make_edge_case_rows())
    assert all(0 <= score < 0.5 for *_, score in actual)
    assert len({score for _, text, score in actual if not text}) == 1
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = toxicity.train_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert values(toxicity.score_toxicity(docs, model), "score") == [(score,), (score,)]


def test_label_sampling_caps_and_reweights_each_class(spark):
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 30)) for doc_id in range(2030)]
    )
    assert Counter(values(toxicity._sample_labels(labels, 100), "label", "weight")) == {
        (0, 20.0): 100,
        (1, 1.0): 30,
    }


def test_holdout_meets_auc_f1_and_calibration_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    toxic, score, predicted = np.array(
        values(scored.filter("held_out"), "toxic", "score", "predicted")
    ).T
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.97
    assert 2 * (toxic * predicted).sum() / (toxic + predicted).sum() > 0.9
    assert abs(score.mean() - toxic.mean()) < 0.02
