import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from rosterlake.llm import exact_dedup, queries
from rosterlake.llm.plain_sql import EXACT_DEDUP_SQL
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

COMMON_PREFIX = "The same opening, longer than any splitter, in many texts. "
ROWS = [
    *make_edge_case_rows(),
    *(
        (doc_id, "Copied Often" if doc_id % 2 else "copied often")
        for doc_id in range(0, 1000)
    ),
    *(
        (doc_id, COMMON_PREFIX + make_random_text(doc_id // 3, 4))
        for doc_id in range(1000, 2000)
    ),
    *((doc_id, make_random_text(doc_id, 3)) for doc_id in range(2000, 2900)),
    *enumerate(["École", "ÉCOLE", "école", "K", "k", "K", "k "], 3000),
]


def group_ids_by_text() -> dict[bytes, list]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append(doc_id)
    return groups


def pick_retained_id(ids: list, pick) -> int | None:
    return pick((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(documents(spark, ROWS))


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_assigns_every_row_to_its_duplicate_group(docs, keep, pick):
    expected = [
        (
            doc_id,
            retained_id,
            len(ids),
            i == ids.index(retained_id),
            sha256(content).hexdigest(),
        )
        for content, ids in group_ids_by_text().items()
        for retained_id in [pick_retained_id(ids, pick)]
        for i, doc_id in enumerate(ids)
    ]
    assert Counter(values(exact_dedup.exact_copies(docs, keep=keep))) == Counter(
        expected
    )


def test_keeps_one_unchanged_row_per_group(docs):
    deduplicated = exact_dedup.drop_exact_copies(docs)
    assert deduplicated.columns == docs.columns
    rows = values(deduplicated, "doc_id", "text")
    assert set(rows) <= set(ROWS)
    assert Counter(
        (doc_id, (text or "").encode().lower()) for doc_id, text in rows
    ) == Counter(
        (pick_retained_id(ids, min), content)
        for content, ids in group_ids_by_text().items()
    )


def test_large_group_and_common_prefix_do_not_skew_ranges(docs):
    runs = exact_dedup._sort_into_duplicate_runs(
        docs, exact_dedup.lower_ascii, [F.asc("doc_id")]
    )
    assert (
        max(size for _, size in runs.groupBy("range").count().collect())
        < len(ROWS) / 15
    )


@pytest.mark.parametrize(
    "operator", [exact_dedup.exact_copies, exact_dedup.drop_exact_copies]
)
def test_plan_shuffles_texts_once_without_python_udfs(spark, sample_dir, operator):
    plan = get_executed_plan(
        operator(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert len(re.findall(r"- Exchange hashpartitioning\(range", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)
    assert operator(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{sample_dir}/documents.parquet')"
    )
    assert_same_rows(
        queries.exact_copy_groups(spark, sample_dir),
        conn.sql(EXACT_DEDUP_SQL).to_arrow_table(),
    )
