import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rosterlake.llm import collocations, queries, stripes
from rosterlake.llm.ordering import top_n_per_group
from tests.builders import make_df, values
from tests.llm.corpora import make_edge_case_rows, settings, with_clashing_columns

DOCS_SCHEMA = "lang string, text string"


def rank_collocations_brute_force(
    rows: list[tuple], min_count: int = 30, first: int = 2000
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            for size in range(1, 5):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(size)))
                )
    ranked = []
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for longer in candidates
            for size in range(2, len(longer))
            for subphrase in zip(*(longer[i:] for i in range(size)))
            if 100 * counts[longer] >= 80 * counts[subphrase]
        }
        scored = []
        for p in candidates - subsumed:
            score, split = min(
                (2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (-score, -counts[p], b" ".join(p), counts[p[:split]], counts[p[split:]])
            )
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:first], start=1
        ):
            ranked.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left,
                    right,
                    total_words,
                    -score,
                )
            )
    return sorted(ranked)


def make_repetitive_text(seed: int) -> str:
    """Generate text from a small vocabulary so that long phrases repeat, overlap and tie."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "～",
        "🙂",
        "x\xa0y",
        "New York",
        "of New York City",
        "ad hoc",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\x0b", " ?! "]
    return "".join(
        rng.choice(words) + rng.choice(separators) for _ in range(rng.randint(0, 120))
    )[: -1 - seed % 2]


@pytest.mark.parametrize("filter_bytes", [1, 2**24])
def test_collocations_match_brute_force_for_any_filter_size(spark, filter_bytes):
    rows = [
        (["en", "de", None, "und", ""][seed % 5], make_repetitive_text(seed))
        for seed in range(200)
    ]
    rows += (
        [("en", text) for _, text in make_edge_case_rows()]
        + [("xx", "la " * 40)] * 2
        + [("yy", "one")]
    )
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows).repartition(3))
    actual = collocations.strongest(
        collocations.mine_collocations(docs, min_count=4, filter_bytes=filter_bytes),
        150,
    )
    assert values(actual) == rank_collocations_brute_force(rows, min_count=4, first=150)


def test_drops_subsumed_phrases_at_80_percent_threshold(spark):
    texts = ["the big apple"] * 32 + ["big apple"] * 8 + ["the big"] * 9
    actual = collocations.mine_collocations(
        make_df(spark, DOCS_SCHEMA, [("en", text) for text in texts])
    )
    assert values(actual, "phrase", "a", "l", "r", "n", "score") == [
        ("the big", 41, 41, 49, 130, 911_111),
        ("the big apple", 32, 41, 40, 130, 790_123),
    ]


def test_score_is_exact_when_scaled_counts_exceed_64_bits(spark):
    huge = 2**62 + 1
    rows = [
        ("en", "", 0, huge + 7, {}),
        ("en", "x", 1, huge, {"y": huge - 1}),
        ("en", "y", 1, huge + 2, {}),
    ]
    stripes_df = make_df(
        spark,
        "lang string, prefix string, words int, total long, counter map<string, long>",
        rows,
    )
    scored = collocations._with_min_split_score(
        collocations._drop_subsumed_phrases(stripes_df, 80), stripes_df
    )
    assert (
        values(scored, "score")
        == [(2_000_000 * (huge - 1) // (2 * huge + 2),)]
        == [(999_999,)]
    )


def test_hot_prefix_stripe_is_merged_across_many_shards(spark):
    text = " ".join(f"the w{i % 500}" for i in range(2000))
    merged = stripes.build_phrase_stripes(
        make_df(spark, DOCS_SCHEMA, [("en", text)] * 3), longest=2, min_count=2
    )
    shards = values(
        merged.filter("prefix = 'the'").selectExpr("total", "size(counter)")
    )
    assert [sum(column) for column in zip(*shards)] == [6000, 500]
    assert max(total for total, _ in shards) < 6000 / 8


def test_factorize_rows_avoids_overflow_collisions():
    columns = [np.array([0, 4, 0, 4]), *[np.array([0, 0, 0, 2**31 - 1])] * 3]
    assert stripes._factorize_rows(columns).tolist() == [0, 1, 0, 2]


def test_top_n_ranks_large_group_over_multiple_rounds(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2990, 'large', NULL) AS kind")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        actual = values(top_n_per_group(df, "kind", ["id"], 3, "id"), "id", "rank")
    assert actual == [(0, 1), (1, 2), (2, 3), (2990, 1), (2991, 2), (2992, 3)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .\n")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        values(
            collocations.strongest(
                collocations.mine_collocations(make_df(spark, DOCS_SCHEMA, rows)), 5
            )
        )
        == []
    )


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = rank_collocations_brute_force(
        list(zip(table["lang"].to_pylist(), table["text"].to_pylist()))
    )
    report = queries.strongest_collocations(spark, sample_dir)
    assert report.dtypes == [
        (name, "string" if name in ("lang", "phrase") else "bigint")
        for name in report.columns
    ]
    assert (
        values(report, *"lang rank phrase a l r n score".split()) == expected
        and len(expected) > 100
    )
