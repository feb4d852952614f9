import random
import re
import textwrap
from collections import Counter
from math import hypot, log, sqrt

import pytest
from pyspark.sql import functions as F

from rosterlake.llm import licenses
from rosterlake.llm.license_templates import TEMPLATES
from rosterlake.llm.licenses import scan_licenses
from tests.builders import make_df, values
from tests.llm.corpora import (
    get_executed_plan,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
# The copyright holders and projects here are fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2031 Made Up Works. All rights reserved."
SAMPLE_CODE = "\n\ndef add(one, other):\n    return one + other\n"


def format_as_comment(text: str) -> str:
    return textwrap.fill(
        " ".join(text.split()), 70, initial_indent="# ", subsequent_indent="# "
    )


APACHE_HEADER = (
    f"# {COPYRIGHT_NOTICE}\n#\n{format_as_comment(TEMPLATES['Apache-2.0'][-1])}"
)
# Input (repository, path, text) followed by expected (license, basis, license_path).
FILES = [
    (
        "app",
        "LICENSE",
        f"{COPYRIGHT_NOTICE}\n\n{TEMPLATES['MIT'][-1]}",
        "MIT",
        "license_file",
        "LICENSE",
    ),
    ("app", "main.py", SAMPLE_CODE, "MIT", "inherited", "LICENSE"),
    ("app", "a/b/c/deep.py", SAMPLE_CODE, "MIT", "inherited", "LICENSE"),
    (
        "app",
        "a/license.py",
        "check the driving license of each user",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    (
        "app",
        "a/own.py",
        APACHE_HEADER + SAMPLE_CODE,
        "Apache-2.0",
        "notice",
        "a/own.py",
    ),
    (
        "app",
        "vendor/COPYING.txt",
        TEMPLATES["GPL-2.0"][-1],
        "GPL-2.0",
        "license_file",
        "vendor/COPYING.txt",
    ),
    ("app", "/vendor//lib/x.c", None, "GPL-2.0", "inherited", "vendor/COPYING.txt"),
    ("app", "vendored/y.c", "", "MIT", "inherited", "LICENSE"),
    (
        "app",
        "vendor/odd/Licence",
        "Ask first.",
        "NOASSERTION",
        "license_file",
        "vendor/odd/Licence",
    ),
    (
        "app",
        "vendor/odd/z.c",
        SAMPLE_CODE,
        "NOASSERTION",
        "inherited",
        "vendor/odd/Licence",
    ),
    ("app", None, SAMPLE_CODE, "MIT", "inherited", "LICENSE"),
    ("other", "main.py", SAMPLE_CODE, None, "none", None),
    (
        "other",
        "two.c",
        format_as_comment(TEMPLATES["BSD-2-Clause"][-1]),
        "BSD-2-Clause",
        "notice",
        "two.c",
    ),
    (
        "other",
        "three.c",
        format_as_comment(TEMPLATES["BSD-3-Clause"][-1]),
        "BSD-3-Clause",
        "notice",
        "three.c",
    ),
    (
        "other",
        "tag.c",
        f"// SPDX-License-Identifier: LGPL-2.1{SAMPLE_CODE}",
        "LGPL-2.1",
        "notice",
        "tag.c",
    ),
    (
        "other",
        "end.txt",
        f"{make_random_text(1, 60_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "notice",
        "end.txt",
    ),
    (
        "other",
        "closed.c",
        COPYRIGHT_NOTICE,
        "LicenseRef-All-Rights-Reserved",
        "notice",
        "closed.c",
    ),
    (None, "LICENSE.md", "ISC License", "ISC", "license_file", "LICENSE.md"),
    (None, "src/lost.py", SAMPLE_CODE, "ISC", "inherited", "LICENSE.md"),
]


def test_files_use_own_license_or_inherit_from_nearest_directory(spark):
    rows = [(i, *file[:3]) for i, file in enumerate(FILES)]
    edge_cases = [
        (doc_id, "app", "odd.txt", text)
        for doc_id, text in make_edge_case_rows(long_words=10)
    ]
    scanned = scan_licenses(
        with_clashing_columns(
            make_df(spark, FILES_SCHEMA, rows + edge_cases).repartition(3)
        )
    )
    assert Counter(
        values(
            scanned, "doc_id", "repository", "path", "license", "basis", "license_path"
        )
    ) == Counter(
        [(i, *file[:2], *file[3:]) for i, file in enumerate(FILES)]
        + [(*row[:3], "MIT", "inherited", "LICENSE") for row in edge_cases]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scanned)
    )


def test_cosine_matches_reference_and_ties_pick_last_license_name(spark):
    templates = {
        "A": ["free license for all for ever"],
        "B": ["paid license for one"],
        "C": ["paid license for one"],
    }
    texts = ["a free license for all", "paid paid license for one"]

    def count_ngrams(text: str) -> Counter:
        words = text.split()
        return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])

    license_count_by_term = Counter(
        term for (text,) in templates.values() for term in count_ngrams(text)
    )

    def to_unit_vector(text: str) -> dict[str, float]:
        weights = {
            t: (1 + log(n)) * (1 + log(3 / license_count_by_term.get(t, 3)))
            for t, n in count_ngrams(text).items()
        }
        return {
            term: weight / sqrt(sum(w * w for w in weights.values()))
            for term, weight in weights.items()
        }

    def compute_cosine(text: str, name: str) -> float:
        return sum(
            weight * to_unit_vector(*templates[name]).get(term, 0)
            for term, weight in to_unit_vector(text).items()
        )

    files = make_df(
        spark,
        FILES_SCHEMA,
        [(doc_id, "app", "x", text) for doc_id, text in enumerate(texts)],
    )
    assert values(scan_licenses(files, templates=templates), "license", "cosine") == [
        (name, pytest.approx(compute_cosine(text, name)))
        for name, text in zip("AC", texts)
    ]


def test_detects_notices_without_the_word_license(spark):
    rows = [
        (0, "app", "LICENSE", "MIT License"),
        (1, "app", "data/LICENSE", "CC-BY-NC-4.0"),
        (2, "app", "tag.py", f"# CC-BY-NC-4.0{SAMPLE_CODE}"),
        (3, "app", "notes.txt", "Creative Commons Attribution 4.0 International"),
    ]
    assert values(
        scan_licenses(make_df(spark, FILES_SCHEMA, rows)), "doc_id", "license", "basis"
    ) == [
        (0, "MIT", "license_file"),
        (1, "CC-BY-NC-4.0", "license_file"),
        (2, "CC-BY-NC-4.0", "notice"),
        (3, "CC-BY-4.0", "notice"),
    ]


@pytest.mark.parametrize("min_cosine", [0.3, 0.6])
def test_prefilter_does_not_change_matches(spark, monkeypatch, min_cosine):
    template_words = [
        re.split(r"[-\s]+", text) for texts in TEMPLATES.values() for text in texts
    ]
    texts = {
        " ".join(words[i : i + size])
        for words in template_words
        for i in range(len(words))
        for size in (1, 3, 20)
    }
    files = make_df(
        spark,
        FILES_SCHEMA,
        [(doc_id, "app", "x", text) for doc_id, text in enumerate(sorted(texts))],
    )
    actual = values(scan_licenses(files, min_cosine=min_cosine), "doc_id", "license")
    monkeypatch.setattr(licenses, "_passages", lambda text, *_: F.array(text))
    assert actual == values(
        scan_licenses(files, min_cosine=min_cosine), "doc_id", "license"
    )


def test_isolated_license_word_or_version_is_not_a_notice(spark):
    texts = [
        "Komm mit",
        "Mit.",
        "Version 2.0",
        "divided by 4.0",
        "apache",
        "all rights",
        "License: MIT",
    ]
    rows = [
        (-1, "app", "COPYING", TEMPLATES["GPL-3.0"][-1]),
        *((n, "app", "x", text) for n, text in enumerate(texts)),
    ]
    actual = values(
        scan_licenses(make_df(spark, FILES_SCHEMA, rows)).where("doc_id >= 0"),
        "doc_id",
        "license",
        "basis",
    )
    assert actual == [
        *((doc_id, "GPL-3.0", "inherited") for doc_id in range(6)),
        (6, "MIT", "notice"),
    ]


def count_terms(text: str) -> Counter:
    words = [
        match[0]
        for match in re.finditer(
            r"[a-z]+|\d+(\.\d+)?", text.lower().replace("licenc", "licens")
        )
    ]
    return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])


TEMPLATE_TERM_COUNTS = [
    (name, count_terms(text)) for name, texts in TEMPLATES.items() for text in texts
]
LICENSE_COUNT_BY_TERM = Counter(
    term
    for _, term in {
        (name, term) for name, terms in TEMPLATE_TERM_COUNTS for term in terms
    }
)


def compute_tfidf_weights(term_counts: Counter) -> dict[str, float]:
    num_licenses = len(TEMPLATES)
    return {
        t: (1 + log(n))
        * (1 + log(num_licenses / LICENSE_COUNT_BY_TERM.get(t, num_licenses)))
        for t, n in term_counts.items()
    }


def match_license_brute_force(text: str, is_license_file: bool) -> tuple:
    matches = []
    for passage in {*text.split("\n"), *text.split("\n\n"), *[text] * is_license_file}:
        passage_weights, scored = compute_tfidf_weights(count_terms(passage)), []
        for name, terms in TEMPLATE_TERM_COUNTS:
            anchors = [term for term in terms if " " in term] or terms
            if 2 * sum(term in passage_weights for term in anchors) > len(anchors):
                template_weights = compute_tfidf_weights(terms)
                projection = sum(
                    weight * passage_weights.get(term, 0)
                    for term, weight in template_weights.items()
                ) / hypot(*passage_weights.values())
                scored.append(
                    (
                        round(projection / hypot(*template_weights.values()), 9),
                        name,
                        round(projection, 6),
                    )
                )
        matches += [
            (projection, name)
            for cosine, name, projection in sorted(scored)[-1:]
            if cosine >= 0.6
        ]
    return max(matches, default=())


def test_licenses_match_brute_force_on_random_directory_tree(spark):
    rng = random.Random(0)
    template_texts = [
        " ".join(text.split()) for texts in TEMPLATES.values() for text in texts
    ]
    rows, file_info, match_by_directory = [], {}, {}
    for doc_id in range(300):
        words = rng.choice(template_texts).split()[rng.choice([0, 0, 1, 2, 99]) :]
        text = rng.choice(["\n", "\n\n", " "]).join(
            [make_random_text(doc_id, rng.choice([1, 30])), " ".join(words)]
        )
        directory = (rng.choice("rs"), *rng.choices("abc", k=rng.randint(0, 4)))
        is_license_file = doc_id % 12 == 0
        rows.append(
            (
                doc_id,
                directory[0],
                "/".join(
                    [*directory[1:], f"LICENSE-{doc_id}" if is_license_file else "x"]
                ),
                text,
            )
        )
        file_info[doc_id] = (
            directory,
            is_license_file,
            match_license_brute_force(text, is_license_file),
        )
        if is_license_file:
            match_by_directory[directory] = max(
                match_by_directory.get(directory, ()), file_info[doc_id][-1]
            )
    expected = []
    for doc_id, (directory, is_license_file, match) in file_info.items():
        inherited = [
            match_by_directory[directory[:depth]]
            for depth in range(len(directory), 0, -1)
            if directory[:depth] in match_by_directory
        ]
        candidates = [match] if match or is_license_file else inherited
        expected.append(
            (doc_id, (candidates[0] or ["NOASSERTION"])[-1] if candidates else None)
        )
    assert (
        values(scan_licenses(make_df(spark, FILES_SCHEMA, rows)), "doc_id", "license")
        == expected
    )


def test_prefilter_rejects_ordinary_prose(spark):
    anchors = licenses._select_prefilter_anchors(
        licenses._build_template_index(spark, TEMPLATES)
    )
    text = "this is not the one that was with your friends, and it is free.\n\nyou may see some of the work in 2.0"
    assert spark.range(1).select(
        licenses._passages(F.lit(text), F.lit(False), anchors)
    ).first() == ([],)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).count() == 0
