import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.llm import queries, sharding
from tests.builders import make_df, values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    make_random_text,
    get_preserved_columns,
    with_clashing_columns,
)


def min_max_shard_size_brute_force(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest contiguous shard, trying every split point."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def check_and_get_shard_sizes(rows: list, group_column: str) -> dict[int, int]:
    """Assert that slots are contiguous and no group spans shards, then return each shard's size."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    assert len({(row[group_column], row.shard) for row in rows}) == len(
        {row[group_column] for row in rows}
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


@pytest.mark.parametrize(("seed", "shards"), [(0, 1), (1, 3), (2, 8), (3, 20)])
def test_contiguous_sharding_minimizes_max_shard_size(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "_TOTALS_PER_PASS", 64)
    rng = random.Random(seed)
    keys = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(400))]
    rows = [
        (doc_id, rng.choice(keys), int(rng.paretovariate(1.5) * 50))
        for doc_id in range(900)
    ]
    docs = make_df(
        spark, "doc_id long, repository long, weight long", rows
    ).repartition(3)
    actual = sharding.shard_documents(
        docs, shards, group=F.col("repository"), size=F.col("weight")
    ).collect()
    group_sizes = Counter()
    for _, key, size in sorted(rows, key=lambda row: row[1]):
        group_sizes[key] += size
    shard_sizes = check_and_get_shard_sizes(actual, "repository")
    assert max(shard_sizes.values()) == min_max_shard_size_brute_force(
        list(group_sizes.values()), shards
    )
    assert set(shard_sizes) <= set(range(shards))
    sorted_rows = sorted(actual, key=lambda row: (row.shard, row.slot))
    assert [(row.repository, row.doc_id) for row in sorted_rows] == sorted(
        (key, doc_id) for doc_id, key, _ in rows
    )


def test_skewed_group_gets_own_shard_and_other_shards_are_balanced(spark):
    rows = [
        (doc_id, make_random_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(1500)
    ]
    sharded = sharding.shard_documents(documents(spark, rows), 8)
    *other_sizes, max_size = sorted(
        check_and_get_shard_sizes(sharded.collect(), "text").values()
    )
    assert max_size == 500 * (len(make_random_text(0, 20)) + 1)
    assert len(other_sizes) == 7 and max(other_sizes) < 1.05 * sum(other_sizes) / 6


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    sharded = sharding.shard_documents(
        with_clashing_columns(documents(spark, make_edge_case_rows())), 4
    )
    check_and_get_shard_sizes(sharded.collect(), "text")
    assert Counter(values(sharded, "doc_id", "text", "size")) == Counter(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in make_edge_case_rows()
    )
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    columns = ["shard", "slot", "doc_id", "text"]
    assert values(spark.read.parquet(str(tmp_path / "shards")), *columns) == values(
        sharded, *columns
    )


def test_overwrites_only_output_columns(spark):
    sharded = sharding.shard_documents(
        with_clashing_columns(documents(spark, [(1, "one"), (2, "two")])), 2
    )
    assert get_preserved_columns(sharded) == set(CLASHING_COLUMNS) - {
        "size",
        "shard",
        "slot",
    }


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.shard_documents(documents(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        sharding.shard_documents(documents(spark, []), 0)


def test_shard_assignment_query_balances_eight_shards(spark, sample_dir, sample):
    actual = queries.shard_assignment(spark, sample_dir).collect()
    assert {
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in actual
    } == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample.items()
    }
    shard_sizes = check_and_get_shard_sizes(actual, "text_crc32")
    assert (
        set(shard_sizes) == set(range(8))
        and max(shard_sizes.values()) < 1.15 * sum(shard_sizes.values()) / 8
    )
