"""Staging models: map raw exports to warehouse column names and types.

Staging does no data cleansing: duplicates are kept, strings retain their case and whitespace, and
unparseable values become null. Sources that receive corrections keep ``loaded_at`` to order them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import map_lookup_sql, alias_columns, build_select_sql
from rosterlake.functions.labels import RATING_LABELS
from rosterlake.functions.parsing import (
    parse_date_sql,
    parse_money_sql,
    parse_rating_sql,
)
from rosterlake.operators.relational import skewed_join
from rosterlake.sources.schemas import RAW_SCHEMAS

SNAPSHOT_COLUMNS = (
    """employee_id work_email position_id requisition_id manager_id manager_name
    report_date employment_status full_name first_name last_name hire_date termination_date
    work_country work_city work_state employee_zone gender race department sub_department team
    job_title job_level employment_type salary termination_reason termination_regrettable
    termination_voluntary no_direct_reports no_indirect_reports manager_status tenure_bucket
    critical_talent hire_origin hire_recruiter loaded_at""".split()
)

RATING_COLUMNS = """employee_id reviewee_name cycle_name reviewer_name reviewer_email
    overall_rating_numeric overall_rating response_text loaded_at""".split()

APPLICATION_COLUMNS = (
    """candidate_id requisition_id requisition_fill_start_date outcome job_title
    job_status recruiter hiring_manager origin application_channel current_interview_stage
    furthest_stage_reached archive_reason offer_decline_category application_date
    stage_1_interview_date stage_2_interview_date offer_extended_date offer_accept_date start_date
    offer_accepted""".split()
)

ANSWER_COLUMNS = (
    """anonymized_user_id ees_cycle ees_submission_date ees_theme_name ees_question
    enps enps_category response_likert department sub_department team tenure_bucket job_level
    is_a_manager is_top_performer""".split()
)

BAND_AMOUNT_COLUMNS = [
    f"zone_{zone}_{point}_salary" for zone in "ab" for point in ("min", "mid", "max")
]

# Only the manager's response to this review question counts as the official rating.
IS_OFFICIAL_RATING = "response_type = 'manager' AND question = 'Performance Category'"

# Select expressions for each staged source, shared by the jobs and the catalog views.
SNAPSHOT_FIELDS = build_select_sql(
    SNAPSHOT_COLUMNS,
    employee_id="work_email",
    manager_id="manager_email",
    manager_name="manage_name",
    employee_zone="pay_zone",
    report_date=parse_date_sql("report_date"),
    hire_date=parse_date_sql("hire_date"),
    termination_date=parse_date_sql("termination_date"),
)
RATING_FIELDS = build_select_sql(
    RATING_COLUMNS,
    employee_id="reviewee_email",
    overall_rating_numeric=parse_rating_sql("score"),
    overall_rating=map_lookup_sql("score_description", RATING_LABELS),
)
APPLICATION_FIELDS = build_select_sql(
    APPLICATION_COLUMNS,
    job_title="job",
    application_channel="source_name",
    requisition_fill_start_date=parse_date_sql("requisition_fill_start_date"),
    application_date=parse_date_sql("candidate_application_date"),
    stage_1_interview_date=parse_date_sql("candidate_stage_1_interview_date"),
    stage_2_interview_date=parse_date_sql("candidate_stage_2_interview_date"),
    offer_extended_date=parse_date_sql("candidate_offer_stage_entered_date"),
    offer_accept_date=parse_date_sql("candidate_offer_accept_date"),
    start_date=parse_date_sql("candidate_start_date"),
    offer_accepted="candidate_offer_accept_date IS NOT NULL AND outcome = 'Hired'",
)
DURATION_FIELDS = [
    "bigint(datediff(start_date, requisition_fill_start_date)) AS time_to_fill_days",
    "bigint(datediff(start_date, application_date)) AS time_to_hire_days",
]
ANSWER_FIELDS = build_select_sql(
    ANSWER_COLUMNS,
    job_level="radford_level",
    ees_submission_date=parse_date_sql("ees_submission_date"),
)
BAND_FIELDS = build_select_sql(
    [
        "job_title",
        "department",
        "job_family",
        "job_code",
        "job_level",
        *BAND_AMOUNT_COLUMNS,
    ],
    job_title="title",
    **{name: parse_money_sql(name) for name in BAND_AMOUNT_COLUMNS},
)
JOB_EVENT_FIELDS = build_select_sql(
    RAW_SCHEMAS["raw_job_history"].names,
    effective_date=parse_date_sql("effective_date"),
)


def snapshots(raw_employees: DataFrame) -> DataFrame:
    """Stage month-end HR snapshots, one per raw row."""
    return raw_employees.selectExpr(SNAPSHOT_FIELDS)


def ratings(raw_performance: DataFrame) -> DataFrame:
    """Stage official manager ratings on a scale where 5 is best."""
    return raw_performance.filter(IS_OFFICIAL_RATING).selectExpr(RATING_FIELDS)


def applications(raw_offers_hires: DataFrame) -> DataFrame:
    """Stage typed applications with time to fill and time to hire, without linking them to employees."""
    return raw_offers_hires.selectExpr(APPLICATION_FIELDS).selectExpr(
        "*", *DURATION_FIELDS
    )


def requisition_holders(raw_employees: DataFrame) -> DataFrame:
    """Return the distinct (requisition, hired employee) pairs across all snapshots."""
    return (
        raw_employees.select("requisition_id", *alias_columns(employee_id="work_email"))
        .filter("requisition_id IS NOT NULL AND employee_id IS NOT NULL")
        .distinct()
    )


def link_employees(typed_applications: DataFrame, holders: DataFrame) -> DataFrame:
    """Add ``employee_id`` to hired applications using ``requisition_id``, the only available join key.

    If several employees were hired on a requisition, its applications fan out to one row per
    employee. The uniqueness test on ``candidate_id`` is intended to surface these duplicates.
    """
    return skewed_join(typed_applications, holders, "requisition_id").select(
        "candidate_id",
        "requisition_id",
        F.expr("if(outcome = 'Hired', employee_id, NULL) AS employee_id"),
        *typed_applications.drop("candidate_id", "requisition_id").columns,
    )


def stage_survey_answers(raw_ees_responses: DataFrame) -> DataFrame:
    """Stage anonymous engagement survey responses."""
    return raw_ees_responses.selectExpr(ANSWER_FIELDS)


def bands(raw_comp_bands: DataFrame) -> DataFrame:
    """Stage pay bands with salary amounts parsed as numbers."""
    return raw_comp_bands.selectExpr(BAND_FIELDS)


def job_events(raw_job_history: DataFrame) -> DataFrame:
    """Stage job change events, each with its old and new values."""
    return raw_job_history.selectExpr(JOB_EVENT_FIELDS)
