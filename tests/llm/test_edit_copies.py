import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.edit_copies import (
    EditBudget,
    bounded_edit_distance,
    cluster_by_edit_distance,
    verify_candidates,
)
from rosterlake.llm.edit_embedding import EditEmbedding
from tests.builders import make_df, values
from tests.llm.corpora import (
    documents,
    get_min_id_by_group,
    find_connected_components,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

EMBEDDING = EditEmbedding()


def add_typos(text: str, num_edits: int, seed: int) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def compute_fingerprints(
    texts: list[str], embedding: EditEmbedding = EMBEDDING
) -> np.ndarray:
    return embedding.sample_walks(pa.array(texts)).reshape(
        len(texts), -1, embedding.band_width
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.text("ab🙂", max_size=12), st.text("ab🙂", max_size=12), st.integers(0, 12))
def test_bounded_edit_distance_matches_full_dp_table(left, right, limit):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    assert bounded_edit_distance(left, right, limit) == (
        row[-1] if row[-1] <= limit else None
    )


def test_edit_distance_of_long_texts_is_exact_up_to_limit():
    for seed in range(60):
        left = make_random_text(seed, 20 + 2 * seed, "ab🙂")
        right = add_typos(left[seed % 3 * 9 :], seed, seed) + make_random_text(
            seed, seed % 4, "ab"
        )
        row = positions = np.arange(len(right) + 1)
        right_chars = np.array(list(right))
        for left_char in left:
            row = np.append(
                row[0] + 1,
                np.minimum(row[:-1] + (right_chars != left_char), row[1:] + 1),
            )
            row = np.minimum.accumulate(row - positions) + positions
        distance = int(row[-1])
        actual = [
            bounded_edit_distance(left, right, distance + margin)
            for margin in (-1, 0, 1, 300)
        ]
        assert actual == [None, distance, distance, distance]


def test_edit_budget_scales_with_text_length(spark):
    # Synthetic texts with injected edits. The first has a budget of 100 edits.
    text = make_random_text(1, 400)[:2000]
    long_text = make_random_text(2, 17_000)
    texts = [
        text,
        add_typos(text, 15, 1),
        text[:-100] + "#" * 100,
        text[:-101] + "%" * 101,
    ]
    actual = cluster_by_edit_distance(
        documents(spark, enumerate([*texts, long_text, add_typos(long_text, 40, 2)]))
    )
    assert values(actual, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_sample_walks_matches_step_by_step_reference():
    texts = [
        make_random_text(1, 300),
        "",
        "x",
        make_random_text(2, 20),
        "文字🙂",
        "a" * 128,
        make_random_text(3, 6000),
    ]
    randomness = EMBEDDING.randomness()
    random_bits = randomness.coins.tolist()
    phases = randomness.phases.tolist()
    for text, actual in zip(texts, EMBEDDING.sample_walks(pa.array(texts))):
        outputs = [[] for _ in range(EMBEDDING.walks)]
        for walk, output in enumerate(outputs):
            pos = 0
            while pos < len(text):
                char_code = ord(text[pos]) % 255
                pos += random_bits[
                    (len(output) + phases[char_code][walk]) % len(random_bits)
                ]
                output.append(char_code)
        expected = np.zeros_like(actual)
        for step, walk, sample, salt, _ in randomness.replacements:
            if step < len(outputs[walk]):
                expected[walk, sample] = outputs[walk][step] ^ salt
        assert (actual == expected).all()


def test_similarity_tracks_shared_fraction_of_text(spark):
    text = make_random_text(1, 2000)
    other = make_random_text(2, 2500)
    ratios = [0.0, 0.5, 0.9, 1.0]
    rows = [
        (
            ratio,
            text,
            text[: int(ratio * len(text))] + other[: int((1 - ratio) * len(text))],
        )
        for ratio in ratios
    ]
    pairs = make_df(
        spark,
        "share double, text string, other_text string",
        [*rows, (2.0, text, text[:-3])],
    )
    compared = EMBEDDING.compare(
        EMBEDDING.with_fingerprint(EMBEDDING.with_fingerprint(pairs), "other_"), "other"
    )
    _, similarities, distances = zip(
        *values(
            verify_candidates(compared, "other"), "share", "near_other", "other_edits"
        )
    )
    assert (
        np.allclose(similarities[:4], ratios, atol=0.12)
        and similarities[2] < similarities[3] == 1
    )
    assert distances == (None, None, None, 0, 3)


def test_lsh_bands_recall_texts_within_eight_edits_without_false_positives():
    texts = [make_random_text(seed, 100 + 2 * seed) for seed in range(400)]
    originals = compute_fingerprints(texts)
    near_duplicates = compute_fingerprints(
        [
            add_typos(text, 1 + seed % EditBudget().least, seed)
            for seed, text in enumerate(texts)
        ]
    )
    assert (originals == near_duplicates).all(axis=2).any(axis=1).mean() >= 0.95
    assert not (originals[1:] == originals[:-1]).all(axis=2).any()


@pytest.mark.parametrize("budget", [EditBudget(share=0), EditBudget()])
def test_clusters_match_brute_force_verification_of_lsh_candidates(spark, budget):
    # Narrow bands produce large buckets whose first member is dissimilar to most of the others.
    embedding = EditEmbedding(walks=2, samples=4, band_width=2)
    variants = [
        add_typos(make_random_text(base_seed, 60), 12, base_seed + 10 * i)
        for base_seed in range(3)
        for i in range(5)
    ]
    near_duplicates = [
        add_typos(text, seed % 7, seed) for text in variants for seed in range(8)
    ]
    rows = [
        *make_edge_case_rows(long_words=5_000),
        *enumerate(near_duplicates + near_duplicates[:20]),
    ]
    texts = sorted({text or "" for _, text in rows})
    bands = dict(zip(texts, compute_fingerprints(texts, embedding)))
    candidates = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (bands[a] == bands[b]).all(axis=1).any()
    ]
    components = find_connected_components(
        texts, [pair for pair in candidates if budget.distance(*pair)]
    )
    min_ids = get_min_id_by_group(
        [(doc_id, components[text or ""]) for doc_id, text in rows]
    )

    actual = cluster_by_edit_distance(
        with_clashing_columns(documents(spark, rows)),
        budget=budget,
        embedding=embedding,
        block_size=8,
    )
    assert Counter(values(actual)) == Counter(
        (doc_id, bands[text or ""].tobytes(), min_ids[components[text or ""]])
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_edit_distance(documents(spark, [])).count() == 0
