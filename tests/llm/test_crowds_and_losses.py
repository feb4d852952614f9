"""Tests for data skew (one row makes up half the corpus) and recovery from executor loss."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm import (
    collocations,
    exact_dedup,
    licenses,
    packing,
    secret_scan,
    sharding,
    simhash,
    token_links,
)
from rosterlake.llm.token_alignment import align_tokens
from rosterlake.llm.token_streams import load_byte_level, load_sentencepiece
from rosterlake.operators.execution import materialize
from tests.builders import make_df, values
from tests.llm.corpora import make_random_text, settings

ROWS, SPLITS = 1200, 24
# The credential is fake test data.
REPEATED_TEXT = "token=Zq81mmPw02xk\nReleased under the MIT License."


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Run one task per file and per shuffle partition to mimic a large dataset."""
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "128m",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


def make_skewed_docs(spark, repeated_id: int | None) -> DataFrame:
    rows = [
        (i, make_random_text(i, 12)) if i % 2 else (repeated_id, REPEATED_TEXT)
        for i in range(ROWS)
    ]
    return materialize(
        make_df(spark, "doc_id long, text string", rows).repartition(SPLITS)
    )


def collect_with_partition_ids(df: DataFrame) -> list:
    return df.withColumn("task", F.spark_partition_id()).collect()


def assert_spread_across_tasks(rows: list, repeated_id: int | None) -> None:
    counts_by_task = Counter(row.task for row in rows if row.doc_id == repeated_id)
    assert (
        counts_by_task.total() == ROWS // 2
        and max(counts_by_task.values()) < counts_by_task.total() / 2
    )


@pytest.mark.parametrize("repeated_id", [0, None])
def test_exact_dedup_spreads_duplicates_across_tasks_and_keeps_one(spark, repeated_id):
    docs = make_skewed_docs(spark, repeated_id)
    actual = collect_with_partition_ids(exact_dedup.exact_copies(docs))
    assert_spread_across_tasks(actual, repeated_id)
    assert Counter(
        (row.keep_id, row.group_size, row.kept)
        for row in actual
        if row.doc_id == repeated_id
    ) == {
        (repeated_id, ROWS // 2, True): 1,
        (repeated_id, ROWS // 2, False): ROWS // 2 - 1,
    }
    assert values(exact_dedup.drop_exact_copies(docs)) == values(docs.distinct())


@pytest.mark.parametrize("repeated_id", [0, None])
def test_sharding_spreads_duplicates_across_tasks_within_one_shard(spark, repeated_id):
    actual = collect_with_partition_ids(
        sharding.shard_documents(make_skewed_docs(spark, repeated_id), 4)
    )
    assert_spread_across_tasks(actual, repeated_id)
    assert len({row.shard for row in actual if row.doc_id == repeated_id}) == 1
    assert len({(row.shard, row.slot) for row in actual}) == ROWS


@pytest.mark.parametrize("repeated_id", [0, None])
def test_packing_spreads_duplicates_across_tasks_and_packs_all(
    spark, vocabulary, repeated_id
):
    docs = make_skewed_docs(spark, repeated_id)
    actual = collect_with_partition_ids(
        packing.pack_documents(
            docs, vocabulary, capacity=256, end_id=1, documents_per_pool=150
        )
    )
    assert_spread_across_tasks(actual, repeated_id)
    assert len({(row.sequence_id, row.offset) for row in actual}) == ROWS


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached partitions."""
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def score_token_links(docs: DataFrame) -> DataFrame:
    aligned = materialize(
        align_tokens(docs, load_byte_level(), load_sentencepiece()).coalesce(2)
    )
    return token_links.score_links(
        aligned, token_links.count_links(aligned), broadcast_pairs=100
    )


OPERATORS = {
    "collocations": lambda docs, _: collocations.mine_collocations(
        docs.withColumn("lang", F.lit("xx"))
    ),
    "token links": lambda docs, _: score_token_links(docs),
    "exact copies": lambda docs, _: exact_dedup.exact_copies(docs),
    "near copies": lambda docs, _: simhash.drop_near_duplicates(docs),
    "secrets": lambda docs, _: secret_scan.redact_secrets(
        docs, owner="doc_id", repository="doc_id"
    ),
    "licenses": lambda docs, _: licenses.scan_licenses(
        docs.selectExpr("*", "'r' AS repository", "'f' AS path")
    ),
    "packing": lambda docs, vocabulary: packing.pack_documents(
        docs, vocabulary, capacity=256, end_id=1, documents_per_pool=300
    ),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_result_is_recomputed_identically_after_executor_loss(
    spark, vocabulary, operator
):
    result = OPERATORS[operator](make_skewed_docs(spark, None), vocabulary)
    before = values(result)
    simulate_executor_loss(spark)
    assert before and values(result) == before
