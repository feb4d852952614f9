"""Current state of each employee: latest record, tenure, pay, rating and hiring source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.dates import month_boundaries
from rosterlake.functions.labels import top_performer_flag
from rosterlake.functions.parsing import parse_date
from rosterlake.functions.pay import compa_ratio
from rosterlake.models import staging
from rosterlake.operators.relational import latest_per_key, skewed_join
from rosterlake.operators.screen import KeyBloomFilter

# Sort keys for selecting an employee's latest staged row. Cycle names sort chronologically.
SNAPSHOT_ORDER = ("report_date", "loaded_at")
RATING_ORDER = ("cycle_name", "loaded_at", "overall_rating_numeric", "overall_rating")
HIRE_ORDER = ("start_date", "candidate_id")

BAND_POINTS = ("min", "mid", "max")
ZONE_B_PERCENT = 95

# Maps each hire source column in the roster to its application column.
HIRE_SOURCE_COLUMNS = {
    "candidate_source": "application_channel",
    "candidate_origin": "origin",
    "candidate_recruiter": "recruiter",
    "candidate_hiring_manager": "hiring_manager",
}


def prefilter_latest_records(raw_employees: DataFrame) -> DataFrame:
    """Prefilter raw rows to each employee's latest report date using a Bloom filter.

    A few false positives may remain, but the result of ``latest_snapshots`` is unchanged. Finding the
    date needs only two columns, which avoids sorting or shuffling the full rows of earlier exports.
    """
    valid_records = raw_employees.filter("work_email IS NOT NULL")
    report_date = parse_date("report_date")
    latest_dates = valid_records.groupBy("work_email").agg(
        F.max(report_date).alias("day")
    )
    return KeyBloomFilter(latest_dates).passed(valid_records, "work_email", report_date)


def latest_snapshots(raw_employees: DataFrame) -> DataFrame:
    """Return the latest staged HR record for each employee, including terminated employees.

    Deduplication runs before staging, so the other date columns are parsed only for the selected rows.
    """
    valid_records = raw_employees.filter("work_email IS NOT NULL")
    latest = latest_per_key(
        valid_records, ["work_email"], [parse_date("report_date"), "loaded_at"]
    )
    return staging.snapshots(latest)


def compute_tenure(raw_employees: DataFrame, raw_job_history: DataFrame) -> DataFrame:
    """Compute months from original hire to termination (or the latest report date), and promotions per year."""
    # Dates mostly repeat across snapshots, so deduplicate the strings before parsing them.
    latest_report_date = (
        raw_employees.select("report_date")
        .distinct()
        .agg(F.max(parse_date("report_date")))
        .scalar()
    )
    employment_dates = (
        raw_employees.selectExpr(
            "work_email AS employee_id", "hire_date", "termination_date"
        )
        .filter("employee_id IS NOT NULL")
        .distinct()
        .groupBy("employee_id")
        .agg(
            F.min(parse_date("hire_date")).alias("hire_date"),
            F.max(parse_date("termination_date")).alias("termination_date"),
        )
    )
    promotions = (
        raw_job_history.filter("change_type = 'Promotion'")
        .groupBy("employee_id")
        .count()
    )
    return (
        employment_dates.join(promotions, "employee_id", "left")
        .select(
            *employment_dates.columns,
            *alias_columns(
                tenure_months=month_boundaries(
                    "hire_date", F.coalesce("termination_date", latest_report_date)
                ),
                total_promotions="coalesce(count, 0)",
            ),
        )
        .withColumn(
            "career_velocity_per_year",
            F.expr("round(try_divide(12 * total_promotions, tenure_months), 2)"),
        )
    )


def title_bands(bands: DataFrame) -> DataFrame:
    """Deduplicate bands by job title, keeping the first one entered (the lowest job code)."""
    fields = ["job_code", "department", "job_level", *staging.BAND_AMOUNT_COLUMNS]
    return (
        bands.filter("job_title IS NOT NULL")
        .groupBy("job_title")
        .agg(F.min_by(F.struct(*fields), "job_code").alias("band"))
    )


def build_band_catalog(bands: DataFrame) -> DataFrame:
    """Return each title's band, with policy-derived zone B amounts alongside the listed zone B midpoint."""
    dropped_code_counts = bands.groupBy("job_title").agg(
        *alias_columns(dropped_codes="count(DISTINCT job_code) - 1")
    )
    return (
        title_bands(bands)
        .join(dropped_code_counts, "job_title")
        .selectExpr(
            "job_title",
            "band.job_code",
            "band.department",
            "band.job_level",
            *(f"band.zone_a_{point}_salary" for point in BAND_POINTS),
            *(
                f"bround(band.zone_a_{point}_salary * {ZONE_B_PERCENT} / 100) AS derived_b_{point}"
                for point in BAND_POINTS
            ),
            "band.zone_b_mid_salary AS listed_b_mid",
            "dropped_codes",
        )
    )


def with_pay_band(employees: DataFrame, bands_by_title: DataFrame) -> DataFrame:
    """Add the pay band for each row's job title and zone, and the resulting compa-ratio."""
    band_columns = {
        f"comp_band_{point}": F.expr(
            f"""CASE employee_zone WHEN 'ZONE A' THEN band.zone_a_{point}_salary
                                   WHEN 'ZONE B' THEN band.zone_b_{point}_salary END"""
        )
        for point in BAND_POINTS
    }
    return employees.join(bands_by_title, "job_title", "left").select(
        *employees.columns,
        *alias_columns(
            **band_columns,
            compa_ratio=compa_ratio("salary", band_columns["comp_band_mid"]),
        ),
    )


def compute_current_pay(
    latest_records: DataFrame, bands_by_title: DataFrame
) -> DataFrame:
    """Compare each employee's latest salary with the pay band for their job title and zone."""
    return with_pay_band(
        latest_records.select("employee_id", "job_title", "employee_zone", "salary"),
        bands_by_title,
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each reviewed employee, even if it could not be parsed."""
    latest = latest_per_key(
        ratings.filter("employee_id IS NOT NULL"), ["employee_id"], RATING_ORDER
    )
    return latest.select(
        "employee_id",
        *alias_columns(
            latest_review_cycle="cycle_name",
            latest_perf_rating="overall_rating",
            latest_perf_rating_numeric="overall_rating_numeric",
            top_performer_flag=top_performer_flag("overall_rating_numeric"),
        ),
    )


def get_latest_hires(applications: DataFrame) -> DataFrame:
    """Return the latest hired application for each requisition that has one."""
    hires = applications.filter("outcome = 'Hired' AND requisition_id IS NOT NULL")
    columns = ["requisition_id", *HIRE_ORDER, *HIRE_SOURCE_COLUMNS.values()]
    return latest_per_key(hires.select(columns), ["requisition_id"], HIRE_ORDER)


def hire_sources(hires: DataFrame, requisition_holders: DataFrame) -> DataFrame:
    """Return each employee's latest hired application, so a rehire has a single source.

    Only rows from ``get_latest_hires`` can be selected, and using them as input keeps the join one-to-many.
    """
    employee_hires = skewed_join(requisition_holders, hires, "requisition_id", "inner")
    return latest_per_key(employee_hires, ["employee_id"], HIRE_ORDER).select(
        "employee_id",
        "candidate_id",
        "requisition_id",
        "start_date",
        *alias_columns(**HIRE_SOURCE_COLUMNS),
    )
