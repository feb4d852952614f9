"""Live table queries: process all available input in a raw data directory and return the stored table.

Reusing an ``output`` resumes from its checkpoint, so only new files are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.periods import get_session_calendar
from rosterlake.sources.store import TableStore
from rosterlake.streaming import live_tables
from rosterlake.streaming.runner import drain


def _drain_and_read(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    store = TableStore(spark, output)
    drain(
        live_tables.build_live_table_writer(
            table, data_dir, store, get_session_calendar(spark)
        )
    )
    return store.read(table)


def stream_employee_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new HR exports and return the current employee table."""
    return _drain_and_read(spark, data_dir, output, live_tables.CURRENT_EMPLOYEES).drop(
        "loaded_at"
    )


def stream_attrition_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return attrition by department, restated for late terminations and transfers."""
    return _drain_and_read(spark, data_dir, output, live_tables.ATTRITION_TREND)


def stream_survey_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return live theme scores, using only each respondent's latest answer to each question."""
    return _drain_and_read(spark, data_dir, output, live_tables.THEME_SCORES)


def stream_candidate_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply new ATS change files and return funnel counts per requisition."""
    return _drain_and_read(spark, data_dir, output, live_tables.CANDIDATE_FUNNEL)


def stream_job_change_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated job event counts by effective month, including backdated events."""
    return _drain_and_read(spark, data_dir, output, live_tables.JOB_CHANGE_COUNTS)
