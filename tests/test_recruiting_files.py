"""Test that segments are clustered by hiring manager, limiting names repeated across files as the mart grows."""

from pyspark.sql import functions as F

from rosterlake.models import recruiting
from rosterlake.models.catalog import PARTITIONING, Models
from rosterlake.periods import DEFAULT_CALENDAR
from tests.builders import make_application, make_raw_tables


def test_month_partition_files_are_clustered_by_hiring_manager(
    spark, store, monkeypatch
):
    monkeypatch.setattr(recruiting, "_TASK_ROWS", 50)
    applications = [
        make_application(
            str(n), f"R{n}", hiring_manager=str(n % 20), recruiter=str(n // 20)
        )
        for n in range(200)
    ]
    mart_df = Models(
        make_raw_tables(spark, raw_offers_hires=applications), DEFAULT_CALENDAR.last(1)
    ).recruiting_mart
    stored_df = store.publish(
        "recruiting_mart", mart_df, PARTITIONING["recruiting_mart"]
    )
    num_manager_file_pairs = (
        stored_df.select("candidate_hiring_manager", F.input_file_name())
        .distinct()
        .count()
    )
    assert (
        stored_df.count() == 200
        and len(stored_df.inputFiles()) == 4
        and num_manager_file_pairs < 20 + 4
    )
