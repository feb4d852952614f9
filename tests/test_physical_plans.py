"""Test that physical plans stay scalable: pruned scans, few shuffles, and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.history.as_known import build_bitemporal_history
from rosterlake.models.catalog import Models
from rosterlake.operators.execution import materialize
from rosterlake.sources import layouts
from rosterlake.sources.layouts import Bucketing
from tests.builders import make_application, make_employee, make_raw_tables, values

# Make adaptive query execution plan a few kilobytes of data as it would plan gigabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_skewed_buckets_are_read_as_unbucketed_files(spark, store, monkeypatch):
    monkeypatch.setattr(layouts, "_SKEWED_BYTES", 1000)
    with store.transaction() as txn:
        for name, key_expr in {"even": "id", "hot": "if(id % 3 = 0, 0, id)"}.items():
            df = spark.range(30_000).selectExpr(
                f"{key_expr} AS key", "md5(string(id)) AS filler"
            )
            assert (
                txn.replace_bucketed(name, df, Bucketing("key", 32)).count() == 30_000
            )
    assert (txn.bucketing("even"), txn.bucketing("hot")) == (("key", 32), None)


def test_skewed_requisition_is_aggregated_without_join_explosion(spark):
    headcount = 3000
    hire_fields = {
        "outcome": "Hired",
        "candidate_offer_accept_date": "5/1/2025",
        "candidate_start_date": "6/1/2025",
    }
    raw = make_raw_tables(
        spark,
        raw_employees=[
            make_employee(str(n), requisition_id="R", sub_department=str(n % 3))
            for n in range(headcount)
        ],
        raw_offers_hires=[
            make_application(str(n), "R", recruiter=str(n % 500), **hire_fields)
            for n in range(headcount)
        ],
    )
    # Each recruiter has three listed and three filled sub-departments, regardless of application count.
    assert values(
        Models(raw).recruiting_activity.agg(F.count("*"), F.sum("hires"))
    ) == [(500 * 2 * 3, 3 * headcount**2)]
