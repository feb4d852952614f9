"""Default data quality rules, used when a warehouse defines no custom rules."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.labels import (
    LEVEL_GROUPS,
    LONGEST_TENURE_BUCKET,
    RATING_LABELS,
    TENURE_BUCKETS,
)
from rosterlake.models.catalog import INTERMEDIATE, MARTS, STAGING
from rosterlake.models.staging import BAND_AMOUNT_COLUMNS
from rosterlake.sources.schemas import RAW_SCHEMAS

_RATINGS = ["1", "2", "3", "4", "5"]

# Accepted values for each categorical column.
_ACCEPTED_VALUES = {
    "band_position_label": ["Below Band", "Within Band", "Above Band"],
    "employment_status": ["Active", "Terminated"],
    "employment_type": ["Full Time", "Part Time", "Contractor"],
    "gender": ["Men", "Women", "Non-Binary", "Not Specified"],
    "is_top_performer": ["Y", "N"],
    "latest_perf_rating_numeric": _RATINGS,
    "level_group": list(LEVEL_GROUPS),
    "new_hire_flag": ["New Hire", "Tenured"],
    "origin": ["sourced", "applied", "referred", "agency", "internal"],
    "outcome": ["Hired", "Archived"],
    "overall_rating": list(RATING_LABELS.values()),
    "overall_rating_numeric": _RATINGS,
    "tenure_bucket": [*TENURE_BUCKETS.values(), LONGEST_TENURE_BUCKET],
    "top_performer_flag": ["Y", "N"],
}

# Primary key of each model; must be unique and non-null.
_UNIQUE_KEYS = {
    "stage_recruiting": "candidate_id",
    "stage_comp_bands": "job_title",
    "calendar_days": "calendar_date",
    "employee_tenure": "employee_id",
    "employee_current_pay": "employee_id",
    "employee_latest_rating": "employee_id",
    "requisition_funnel_mart": "requisition_id",
}

_MART_CELL_COLUMNS = "report_month department"
_EMPLOYEE_MONTH_COLUMNS = (
    f"{_MART_CELL_COLUMNS} employee_id employment_status level_group hire_date"
)
_THEME_COLUMNS = "survey_cycle department theme response_count"

# Additional columns that must be non-null.
_NOT_NULL_COLUMNS = {
    "stage_employees": """employee_id report_date employment_status hire_date department job_level
        employment_type""",
    "stage_performance": "employee_id cycle_name overall_rating_numeric overall_rating",
    "stage_recruiting": "requisition_id",
    "stage_engagement": "anonymized_user_id ees_cycle ees_question ees_theme_name department",
    "stage_comp_bands": " ".join(["job_level", *BAND_AMOUNT_COLUMNS]),
    "stage_job_history": "employee_id effective_date change_type",
    "calendar_days": "report_month report_year",
    "employee_tenure": "hire_date tenure_months",
    "employee_current_pay": "salary",
    "employee_latest_rating": "top_performer_flag",
    "monthly_roster": f"{_EMPLOYEE_MONTH_COLUMNS} tenure_bucket new_hire_flag top_performer_flag gender",
    **{name: _MART_CELL_COLUMNS for name in INTERMEDIATE if name.endswith("_grid")},
    "engagement_theme_rollup": _THEME_COLUMNS,
    "roster_mart": _EMPLOYEE_MONTH_COLUMNS,
    "attrition_mart": f"{_MART_CELL_COLUMNS} end_month_headcount",
    "workforce_mart": f"{_MART_CELL_COLUMNS} headcount",
    "compensation_mart": f"{_MART_CELL_COLUMNS} employee_count",
    "recruiting_mart": _MART_CELL_COLUMNS,
    "requisition_funnel_mart": "total_applicants",
    "engagement_mart": _THEME_COLUMNS,
    "performance_mart": "employee_id review_cycle overall_rating_numeric level_group is_top_performer",
}

# Columns validated against their accepted values.
_ACCEPTED_VALUE_COLUMNS = {
    "stage_employees": "employment_status employment_type gender",
    "stage_performance": "overall_rating_numeric overall_rating",
    "stage_recruiting": "outcome origin",
    "employee_latest_rating": "top_performer_flag latest_perf_rating_numeric",
    "monthly_roster": "employment_status level_group tenure_bucket new_hire_flag top_performer_flag",
    "roster_mart": "employment_status level_group band_position_label",
    "attrition_mart": "level_group tenure_bucket top_performer_flag",
    "workforce_mart": "level_group",
    "compensation_mart": "level_group",
    "performance_mart": "overall_rating_numeric level_group is_top_performer",
}


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Return the default rules as a DataFrame with the ``quality_rules`` schema."""
    layers = {"staging": STAGING, "intermediate": INTERMEDIATE, "marts": MARTS}
    rule_specs = [
        ("unique", _UNIQUE_KEYS),
        ("not_null", _UNIQUE_KEYS),
        ("not_null", _NOT_NULL_COLUMNS),
        ("accepted_values", _ACCEPTED_VALUE_COLUMNS),
    ]
    rules = [
        (
            layer,
            model,
            column,
            test_kind,
            (
                _ACCEPTED_VALUES[column]
                if columns_by_model is _ACCEPTED_VALUE_COLUMNS
                else None
            ),
        )
        for layer, models in layers.items()
        for model in models
        for test_kind, columns_by_model in rule_specs
        for column in columns_by_model.get(model, "").split()
    ]
    rules_with_ids = [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)]
    return spark.createDataFrame(rules_with_ids, RAW_SCHEMAS["quality_rules"])
