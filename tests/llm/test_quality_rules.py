import random
import re
from collections import Counter

import numpy as np
import pytest

from rosterlake.llm import quality_rules, queries
from rosterlake.llm.quality_measures import MEASURES, RULES
from rosterlake.llm.quality_rules import (
    RuleCascade,
    CascadeStep,
    apply_quality_rules,
    plan_cascade,
)
from tests.builders import values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    get_executed_plan,
    make_edge_case_rows,
    make_random_text,
    get_preserved_columns,
    with_clashing_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": "only a few words",
    "repeated_passages": f"{make_random_text(1, 10)} {make_random_text(2, 30)} {make_random_text(1, 10)}",
    "odd_word_length": " ".join(
        make_random_text(seed, 6).replace(" ", "") for seed in range(20)
    ),
    "many_symbols": make_random_text(3, 40).replace(" ", "### "),
    "few_real_words": " ".join(
        f"{i} {word}" for i, word in enumerate(make_random_text(4, 40).split())
    ),
    "shouting": make_random_text(5, 40).upper(),
    "repeated_lines": "\n".join(
        f"{make_random_text(seed, 12)}\nread on" for seed in range(6)
    ),
    "only_bullets": "\n".join(f" - {make_random_text(seed, 12)}" for seed in range(6)),
    "cut_off_lines": "\n".join(
        f"{make_random_text(seed, 12)}...\r" for seed in range(6)
    ),
    "filler_text": f"{make_random_text(6, 20)} Lorem ipsum dolor",
}


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = list(zip(*(words[i:] for i in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_ordered_cascade(
    rules: dict[str, str], measures: dict[str, str] = MEASURES
) -> RuleCascade:
    return RuleCascade(
        [CascadeStep(rule, condition, 0, 1) for rule, condition in rules.items()],
        measures,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = (
        ["a", "b", "A", "🙂", "#", "a\xa0b"]
        + [" "] * 6
        + ["\n", "\r\n", "\t", "\x0b", "\x85", "\x00"]
    )
    rows = [
        (n, "".join(rng.choices(fragments[: rng.randint(7, 18)], k=n)))
        for n in range(300)
    ]
    rows += [(300 + n, " ".join(rng.choices("ab", k=n))) for n in range(40)] + [
        (400, "la " * 50_000),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = apply_quality_rules(docs, plan_cascade(docs), report=COUNT_COLUMNS)
    assert Counter(values(result, "doc_id", *COUNT_COLUMNS)) == Counter(
        (n, *compute_reference_counts(text)) for n, text in rows
    )
    assert get_preserved_columns(result) == set(CLASHING_COLUMNS) - {"kept"}


def test_each_rule_rejects_its_example_regardless_of_rule_order(spark):
    docs = documents(
        spark,
        enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                make_random_text(7, 40),
                "\n".join(make_random_text(n, 30) for n in range(2000)),
            ]
        ),
    )
    for rules in (RULES, dict(reversed(RULES.items()))):
        result = apply_quality_rules(docs, make_ordered_cascade(rules))
        assert values(result, "doc_id", "rejected_by", "kept") == [
            (doc_id, rule, rule is None)
            for doc_id, rule in enumerate([*LOW_QUALITY_TEXTS, None, None])
        ]
    assert LOW_QUALITY_TEXTS.keys() == RULES.keys()


def test_cascade_short_circuits_after_first_rejection(spark):
    measures = {
        "size_of": "length(content)",
        "costly": "if(size_of < 3, raise_error('too far'), size_of)",
    }
    cascade = make_ordered_cascade(
        {"short": "size_of < 3", "unknown": "boolean(NULL)", "long": "costly > 4"},
        measures,
    )
    docs = with_clashing_columns(
        documents(spark, [(1, "a"), (2, "abc"), (3, "abcde"), (4, None)])
    )
    filtered = quality_rules.drop_low_quality(docs, cascade)
    assert values(filtered) == values(docs.where("doc_id = 2"))
    assert get_executed_plan(filtered).count("raise_error") == 1


def test_rules_are_ordered_by_marginal_rejection_rate_and_cost():
    measures = {"cheap": "1", "dear": "2"}
    rules = {
        "idle": "true",
        "dear_one": "dear > 1",
        "dear_two": "dear > 2",
        "quick": "cheap > 0",
        "echo": "cheap > 1",
    }
    outcome_counts = {
        frozenset({"quick", "echo"}): 19,
        frozenset({"quick"}): 1,
        frozenset({"dear_one"}): 40,
        frozenset({"dear_two"}): 1,
        frozenset(): 39,
    }
    steps = quality_rules.order_rules(
        rules,
        measures,
        outcome_counts,
        {"cheap": 9, "dear": 99},
        dict.fromkeys(rules, 1),
    )
    assert [(step.rule, step.rejected_share, step.nanoseconds) for step in steps] == [
        ("quick", 0.2, 10),
        ("dear_one", 0.5, 100),
        ("dear_two", 0.025, 1),
        ("idle", 0, 1),
        ("echo", 0, 1),
    ]


@pytest.mark.parametrize(
    "dear", ["n_repeat_words > 0", "size(sort_array(split(content, ''))) > 9000"]
)
def test_profiling_prefers_cheaper_rule_when_rejections_are_equal(spark, dear):
    docs = documents(
        spark, [(n, f"{make_random_text(n, 1000)} " * (1 + n % 2)) for n in range(200)]
    )
    rules = {"dear": dear, "cheap": "octet_length(content) > 9000"}
    first, second = plan_cascade(docs, rules, sample_rows=100).steps
    assert (first.rule, second.rejected_share) == ("cheap", 0)
    assert (
        0.3 < first.rejected_share < 0.7 and second.nanoseconds > 3 * first.nanoseconds
    )


def test_accepts_empty_input_and_rejects_empty_rule_set(spark):
    docs = documents(spark, [])
    cascade = plan_cascade(docs)
    assert {
        step.rule for step in cascade.steps
    } == RULES.keys() and apply_quality_rules(docs, cascade).count() == 0
    with pytest.raises(ValueError, match="at least one rule"):
        plan_cascade(docs, {})


def test_report_classifies_document_quality_without_python_udfs_or_shuffle(
    spark, sample_dir, sample
):
    report = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(report))
    for doc_id, *counts, base_failed, kept in values(report):
        assert tuple(counts) == compute_reference_counts(sample[doc_id])
        assert base_failed == (
            counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        ) and not (base_failed and kept)
    labelled = report.join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
    is_good, base_failed, kept = np.array(
        values(labelled, "quality", "base_failed", "kept"), bool
    ).T
    assert kept[is_good & ~base_failed].mean() > 0.99 and kept[~is_good].mean() < 0.05
