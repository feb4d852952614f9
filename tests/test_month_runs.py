"""Test that a month-partitioned grid is generated by balanced tasks that each cover only a few months."""

from pyspark.sql import functions as F

from rosterlake.operators.execution import compute_task_count
from rosterlake.operators.scaffold import (
    fill_missing_months,
    fill_missing_months_for_write,
)
from rosterlake.periods import DEFAULT_CALENDAR
from tests.builders import values
from tests.comparison import assert_same_rows


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    task_counts = [
        compute_task_count(spark, row_count, 100)
        for row_count in (0, 19, 100 * cores, 100 * cores + 1, 5000 * cores)
    ]
    assert task_counts == [1, 1, cores, 2 * cores, 50 * cores]


def test_fill_for_write_returns_same_rows_in_balanced_partitions_with_few_months(spark):
    # Include cells with a null month and cells before or after the calendar range.
    month_expr = (
        "add_months(DATE '2020-10-01', int(nullif(id % 71, 0))) AS report_month"
    )
    cells_df = spark.range(900).selectExpr(
        month_expr, "string(nullif(id % 300, 0)) AS team", "id AS hires"
    )
    grid_df = fill_missing_months_for_write(
        cells_df, ["team"], DEFAULT_CALENDAR, tasks=9
    )
    assert_same_rows(grid_df, fill_missing_months(cells_df, ["team"], DEFAULT_CALENDAR))
    by_task = grid_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    task_stats = values(by_task.agg(F.count("*"), F.count_distinct("report_month")))
    assert len(task_stats) == 9
    assert all(
        row_count < 1.25 * 300 * 63 / 9 and month_count <= 24
        for _, row_count, month_count in task_stats
    )
