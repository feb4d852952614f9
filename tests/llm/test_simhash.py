import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rosterlake.llm import queries, simhash
from rosterlake.llm.components import EDGE_SCHEMA, connected_components
from rosterlake.llm.hamming_trie import build_hamming_edges
from tests.builders import make_df, values
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    get_min_id_by_group,
    find_connected_components,
    make_edge_case_rows,
    make_random_text,
    settings,
    with_clashing_columns,
)

BASE_TEXT = make_random_text(1, 600)
ROWS = [
    *make_edge_case_rows(long_words=70_000),
    *(
        (doc_id, f"{BASE_TEXT} {make_random_text(doc_id, doc_id % 4)}")
        for doc_id in range(40)
    ),
    *enumerate(
        [
            "one",
            "One  TWO",
            "one\x0btwo\n",
            "one\xa0two",
            "a b c",
            "a b c d",
            "a b c d e",
            "É a",
            "é a",
        ],
        100,
    ),
]


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def cluster_brute_force(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    bits = np.array(list(fingerprints), np.uint64)
    nodes = bits.view(np.int64)
    pairs = np.argwhere(np.bitwise_count(bits ^ bits[:, None]) <= max_distance)
    return find_connected_components(nodes.tolist(), nodes[pairs].tolist())


def compute_expected_rows(rows) -> list[tuple]:
    """Return (doc_id, fingerprint, minimum doc_id in the group, group ID) for each row."""
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = cluster_brute_force({bits for _, bits in hashed}, 4)
    min_id_by_group = get_min_id_by_group(
        [(doc_id, groups[signed(bits)]) for doc_id, bits in hashed]
    )
    return [
        (doc_id, bits, min_id_by_group[groups[signed(bits)]], groups[signed(bits)])
        for doc_id, bits in hashed
    ]


@pytest.mark.parametrize(
    ("max_distance", "tile_size"),
    [(0, 100), (3, 10_000), (4, 10_000), (4, 40), (7, 200)],
)
def test_hamming_trie_components_match_brute_force(spark, max_distance, tile_size):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, num_flips: int, positions) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, num_flips))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    boundary_cases = {
        flip_random_bits(bits, max_distance + extra, range(64))
        for bits in centres
        for extra in (0, 1)
    }
    dense_cluster = {
        flip_random_bits(centres[2], rng.randint(3, 9), range(0, 48, 2))
        for _ in range(400)
    }
    fingerprints = {*centres, *boundary_cases, *dense_cluster}
    fingerprints_df = make_df(
        spark, "fingerprint long", [(signed(bits),) for bits in fingerprints]
    )
    edges = values(build_hamming_edges(fingerprints_df, max_distance, tile_size))
    assert find_connected_components(
        map(signed, fingerprints), edges
    ) == cluster_brute_force(fingerprints, max_distance)


def test_connected_components_merge_across_small_tasks(spark):
    chain = random.Random(0).sample(range(1000, 2000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 500) for leaf in range(100, 300)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, EDGE_SCHEMA, edges), links_per_task=30)
    assert values(actual) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_find_near_duplicates_handles_edge_case_rows(spark):
    actual = simhash.find_near_duplicates(with_clashing_columns(documents(spark, ROWS)))
    expected = [
        (doc_id, signed(bits), min_id)
        for doc_id, bits, min_id, _ in compute_expected_rows(ROWS)
    ]
    assert Counter(values(actual)) == Counter(expected)
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = dict(zip(ROWS, compute_expected_rows(ROWS)))
    assert Counter(
        (row[0], expected[row][3]) for row in values(deduplicated, "doc_id", "text")
    ) == Counter({(min_id, group) for _, _, min_id, group in expected.values()})


def test_large_duplicate_group_triggers_skew_join(spark):
    rows = [
        (n * 7919, make_random_text(n, 4) if n % 2 else f"{BASE_TEXT[:2000]} {n % 10}")
        for n in range(3000)
    ]
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            simhash.find_near_duplicates(documents(spark, rows))
        )


def test_simhash_groups_query_matches_brute_force(spark, sample_dir, sample):
    expected = [
        (doc_id, f"{bits:016x}", min_id)
        for doc_id, bits, min_id, _ in compute_expected_rows(sample.items())
    ]
    assert values(queries.simhash_groups(spark, sample_dir)) == sorted(expected)
