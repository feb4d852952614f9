"""Source integrity checks: grain uniqueness, referential integrity and control totals."""

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, sum_columns
from rosterlake.functions.labels import LAYOFF_REASON
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import union_all
from rosterlake.sources.raw import RawTables

# The columns that should uniquely identify a row in each staged source.
GRAINS = {
    "stage_employees": ("employee_id", "report_date"),
    "stage_performance": ("employee_id", "cycle_name"),
    "stage_recruiting": ("candidate_id",),
    "stage_engagement": ("anonymized_user_id", "ees_cycle", "ees_question"),
    "stage_comp_bands": ("job_title",),
    "stage_job_history": ("employee_id", "effective_date", "change_type"),
}
_KEY_PART_COLUMNS = ("key_1", "key_2", "key_3")


def find_duplicate_keys(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each staged source, ignoring keys that contain a null."""

    def find_duplicates(name: str) -> DataFrame:
        keys = GRAINS[name]
        parts = [
            f"string({key}) AS {part}"
            for part, key in zip_longest(_KEY_PART_COLUMNS, keys, fillvalue="NULL")
        ]
        return (
            staged[name]
            .groupBy(*keys)
            .count()
            .filter("count > 1")
            .dropna()
            .selectExpr(f"'{name}' AS model_name", *parts, "count AS row_count")
        )

    return union_all(map(find_duplicates, staged))


def find_orphan_references(raw: RawTables, latest_snapshots: DataFrame) -> DataFrame:
    """Return foreign key values with no matching employee, requisition or pay band."""
    latest = materialize(
        latest_snapshots.select(
            "employee_id", "manager_id", "requisition_id", "job_title"
        )
    )
    employees = latest.select("employee_id")
    checks = {
        "manager": (latest.select("manager_id"), employees),
        "requisition": (
            latest.select("requisition_id"),
            raw["raw_offers_hires"].select("requisition_id").distinct(),
        ),
        "job_title": (
            latest.select("job_title"),
            raw["raw_comp_bands"].select("title").distinct(),
        ),
        "reviewee": (raw["raw_performance"].select("reviewee_email"), employees),
        "job_event": (raw["raw_job_history"].select("employee_id"), employees),
    }
    return union_all(
        source_keys.toDF("missing_value")
        .filter("missing_value IS NOT NULL")
        .groupBy("missing_value")
        .count()
        .join(target_keys.toDF("missing_value"), "missing_value", "left_anti")
        .selectExpr(
            f"'{name}' AS check_name", "missing_value", "count AS referring_rows"
        )
        for name, (source_keys, target_keys) in checks.items()
    )


def find_band_violations(current_pay: DataFrame) -> DataFrame:
    """Return employees whose salary is outside their pay band, or whose salary or band is missing."""
    problem_expr = """CASE WHEN salary IS NULL THEN 'no_salary'
                      WHEN comp_band_min IS NULL OR comp_band_max IS NULL THEN 'no_band'
                      WHEN salary < comp_band_min THEN 'below_min'
                      WHEN salary > comp_band_max THEN 'above_max' END"""
    distance_expr = """CASE problem WHEN 'below_min' THEN comp_band_min - salary
                               WHEN 'above_max' THEN salary - comp_band_max END"""
    return (
        current_pay.drop("comp_band_mid", "compa_ratio")
        .withColumn("problem", F.expr(problem_expr))
        .filter("problem IS NOT NULL")
        .withColumn("distance", F.expr(distance_expr))
    )


def summarize_census(latest_snapshots: DataFrame) -> DataFrame:
    """Return employee counts by status, with layoff and unknown-manager counts, per department and in total."""
    latest = materialize(
        latest_snapshots.select(
            "employee_id",
            "manager_id",
            "department",
            "employment_status",
            "termination_reason",
        )
    )
    manager_lookup = latest.selectExpr(
        "employee_id AS manager_id", "true AS manager_is_known"
    )
    counts = {
        "employees": "count(*)",
        "active": "count_if(employment_status = 'Active')",
        "terminated": "count_if(employment_status = 'Terminated')",
        "other_status": "count_if((employment_status IN ('Active', 'Terminated')) IS NOT TRUE)",
        "laid_off": f"count_if(employment_status = 'Terminated' AND termination_reason = '{LAYOFF_REASON}')",
    }
    unknown_manager_count = (
        "sum(if(manager_id IS NOT NULL AND manager_is_known IS NULL, employees, 0))"
    )
    departments = (
        # Aggregate before the join to avoid skew: most employees may report to one manager.
        latest.groupBy("department", "manager_id")
        .agg(*alias_columns(**counts))
        .join(manager_lookup, "manager_id", "left")
        .groupBy(F.lit(False).alias("is_total"), "department")
        .agg(
            *sum_columns(counts), *alias_columns(unknown_manager=unknown_manager_count)
        )
    )
    totals = {
        name: f"coalesce(sum({name}), 0)" for name in [*counts, "unknown_manager"]
    }
    return union_all(
        [departments, departments.agg(*alias_columns(is_total="true", **totals))]
    )
