"""Query entry points that build each model from a directory of raw Parquet tables.

Functions that accept ``output`` materialize their model: they overwrite the table of the same name
in the store at that location (scratch space by default) and return the stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.models import employees
from rosterlake.models.catalog import PARTITIONING, Models
from rosterlake.operators.execution import scratch_scope
from rosterlake.sources.store import TableStore


def _publish_model(
    spark: SparkSession, data_dir: str, output: str | None, model_name: str
) -> DataFrame:
    store = TableStore(spark, output)
    with scratch_scope(spark):
        return store.publish(
            model_name,
            getattr(Models.open(spark, data_dir), model_name),
            PARTITIONING.get(model_name),
        )


def stage_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage HR snapshots with warehouse column names and parsed dates; malformed dates become null."""
    return Models.open(spark, data_dir).stage_employees


def stage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage official manager ratings, converted to a scale where 5 is best."""
    return Models.open(spark, data_dir).stage_performance


def stage_recruiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed applications linked to hired employees, with time to fill and time to hire."""
    return Models.open(spark, data_dir).stage_recruiting


def stage_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage anonymous survey responses with warehouse column names and a parsed submission date."""
    return Models.open(spark, data_dir).stage_engagement


def stage_comp_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage pay bands with currency strings parsed as numbers."""
    return Models.open(spark, data_dir).stage_comp_bands


def stage_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage job change events with a parsed effective date."""
    return Models.open(spark, data_dir).stage_job_history


def band_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pay band per title, with zone B derived from zone A alongside the listed midpoint."""
    return employees.build_band_catalog(Models.open(spark, data_dir).stage_comp_bands)


def calendar_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the daily date spine, flagging the last month closed before the latest HR load."""
    return _publish_model(spark, data_dir, output, "calendar_days")


def latest_employee_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest HR snapshot for each employee, including terminated employees."""
    return Models.open(spark, data_dir).latest_employee_snapshot


def employee_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's tenure, promotion count and promotions per year."""
    return Models.open(spark, data_dir).employee_tenure


def employee_current_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's latest salary with the pay band for their title and zone."""
    return Models.open(spark, data_dir).employee_current_pay


def employee_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and top performer flag for each reviewed employee."""
    return Models.open(spark, data_dir).employee_latest_rating


def employee_hire_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application that led to each employee's most recent hire."""
    return Models.open(spark, data_dir).employee_hire_source


def employee_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee and month employed, with terminations classified by type."""
    return Models.open(spark, data_dir).employee_months


def monthly_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core employee-month fact table with all dimensions, pay, rating and hire source."""
    return Models.open(spark, data_dir).monthly_roster


def roster_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the roster as a drill-through table for terminations and out-of-band pay."""
    return _publish_model(spark, data_dir, output, "roster_mart")


def workforce_detail_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the roster with workforce, pay and attrition benchmarks on every row."""
    return _publish_model(spark, data_dir, output, "workforce_detail_wide")


def performance_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all official ratings with each employee's current org attributes."""
    return _publish_model(spark, data_dir, output, "performance_mart")


def attrition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month for each attrition segment that has ever had an employee."""
    return Models.open(spark, data_dir).attrition_grid


def attrition_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly full-time headcount and terminations by type for each attrition segment."""
    return Models.open(spark, data_dir).attrition_cell_counts


def attrition_company_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide trailing 12-month and annualized trailing 3-month attrition."""
    return Models.open(spark, data_dir).attrition_company_trend


def attrition_department_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 12-month and annualized trailing 3-month attrition by department."""
    return Models.open(spark, data_dir).attrition_department_trend


def attrition_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish attrition counts and rates by segment and month, with department and company benchmarks."""
    return _publish_model(spark, data_dir, output, "attrition_mart")


def workforce_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month for each workforce segment that has ever had an employee."""
    return Models.open(spark, data_dir).workforce_grid


def workforce_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish headcount, hires, terminations, representation, span of control and tenure by segment and month."""
    return _publish_model(spark, data_dir, output, "workforce_mart")


def compensation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month for each compensation segment that has ever had an employee."""
    return Models.open(spark, data_dir).compensation_grid


def compensation_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish salary, compa-ratio and band position by segment and month, with benchmarks."""
    return _publish_model(spark, data_dir, output, "compensation_mart")


def candidate_org_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each application to a department, sub-department, level and month."""
    return Models.open(spark, data_dir).candidate_org_attribution


def recruiting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month for each recruiting segment found among employees or candidates."""
    return Models.open(spark, data_dir).recruiting_grid


def recruiting_company_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide offer acceptance rate and time to fill over the trailing windows."""
    return Models.open(spark, data_dir).recruiting_company_trend


def recruiting_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish hires, offers, acceptance rate and time to fill by segment and month, with benchmarks."""
    return _publish_model(spark, data_dir, output, "recruiting_mart")


def requisition_funnel_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish funnel stage counts, conversion rates, time to fill and top source per requisition."""
    return _publish_model(spark, data_dir, output, "requisition_funnel_mart")


def engagement_theme_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement scores by cycle, department and theme, with eNPS and deltas from the previous cycle."""
    return Models.open(spark, data_dir).engagement_theme_rollup


def engagement_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish engagement scores by cycle, department and theme, with company benchmarks."""
    return _publish_model(spark, data_dir, output, "engagement_mart")
