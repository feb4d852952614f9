"""Raw table schemas. Dates and monetary amounts arrive as strings and are parsed in staging."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatchError(ValueError):
    """Raised when a raw table or export does not match its declared schema."""


def _schema(columns: str, **types: DataType) -> StructType:
    """Build a schema of string columns, with overrides from ``types``; ``loaded_at`` is the ingestion timestamp."""
    types = {"loaded_at": TimestampNTZType(), **types}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns.split()]
    )


RAW_SCHEMAS = {
    "raw_employees": _schema(
        """work_email requisition_id position_id report_date employment_status full_name first_name
        last_name hire_date work_country work_city work_state pay_zone gender race manager_email
        manage_name department sub_department team job_title job_level employment_type
        termination_date termination_reason termination_regrettable termination_voluntary
        no_direct_reports no_indirect_reports manager_status tenure_bucket critical_talent
        hire_origin hire_recruiter salary loaded_at""",
        termination_voluntary=BooleanType(),
        no_direct_reports=LongType(),
        no_indirect_reports=LongType(),
        manager_status=BooleanType(),
        critical_talent=BooleanType(),
        salary=LongType(),
    ),
    "raw_job_history": _schema(
        """employee_id effective_date change_type old_department new_department old_sub_department
        new_sub_department old_job_level new_job_level old_job_title new_job_title old_manager_id
        new_manager_id loaded_at"""
    ),
    "raw_performance": _schema(
        """question_id reviewee_email cycle_name reviewer_name reviewer_email reviewee_name question
        score score_description calibrated_score calibrated_score_description response_text
        response_type loaded_at"""
    ),
    "raw_offers_hires": _schema(
        """candidate_id requisition_id requisition_fill_start_date outcome job job_status recruiter
        hiring_manager origin source_name current_interview_stage furthest_stage_reached
        archive_reason offer_decline_category candidate_application_date
        candidate_stage_1_interview_date candidate_stage_2_interview_date
        candidate_offer_stage_entered_date candidate_offer_accept_date candidate_start_date
        loaded_at"""
    ),
    "raw_ees_responses": _schema(
        """anonymized_user_id ees_cycle ees_submission_date ees_theme_name ees_question enps
        enps_category response_likert department sub_department tenure_bucket team radford_level
        is_a_manager is_top_performer loaded_at""",
        enps=LongType(),
        response_likert=LongType(),
        is_a_manager=BooleanType(),
        is_top_performer=BooleanType(),
    ),
    "raw_comp_bands": _schema(
        """title department job_family job_code job_level zone_a_min_salary zone_a_mid_salary
        zone_a_max_salary zone_b_min_salary zone_b_mid_salary zone_b_max_salary"""
    ),
    "raw_ats_lines": _schema(
        "line_id file_name line_no line_text loaded_at",
        line_id=LongType(),
        line_no=LongType(),
    ),
    "quality_rules": _schema(
        "rule_id layer_name model_name tested_column test_kind accepted_values",
        rule_id=LongType(),
        accepted_values=ArrayType(StringType()),
    ),
}

# Exports used to build the warehouse, one per source system.
SOURCE_TABLES = (
    "raw_employees",
    "raw_job_history",
    "raw_performance",
    "raw_offers_hires",
    "raw_ees_responses",
    "raw_comp_bands",
)


def validate_schema(table: str, df: DataFrame) -> None:
    """Raise ``SchemaMismatchError`` unless ``df`` has every declared column with the expected type."""
    # Some writers and sessions make the load timestamp time zone-aware; it is still read as timestamp_ntz.
    actual_types = {
        name.lower(): "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in df.dtypes
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in RAW_SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
