"""Spark SQL definitions of the staging and intermediate models, for persistent, non-materialized views.

A catalog stores only SQL text, and a view can't materialize a reused result as the jobs do. The models
are therefore redefined here from the jobs' select lists and label constants; tests verify that both forms
return the same rows. ``$name`` is a placeholder for a source table, ``calendar_days`` or an earlier view.
Months come from the calendar table, so the views reflect each build without being recreated.
"""

from collections.abc import Mapping
from string import Template

from pyspark.sql import DataFrame

from rosterlake.functions.columns import map_lookup_sql, build_select_sql
from rosterlake.functions.labels import (
    EXCLUDED_REASONS,
    LEVEL_TO_GROUP,
    HIGH_RATING,
    LAYOFF_REASON,
    LONGEST_TENURE_BUCKET,
    NEW_HIRE_MONTHS,
    TENURE_BUCKETS,
)
from rosterlake.functions.parsing import parse_date_sql
from rosterlake.models import (
    attrition,
    compensation,
    employees,
    engagement,
    recruiting,
    roster,
    staging,
    workforce,
)


def _select_sql(fields: list[str], source: str) -> str:
    return f"SELECT {', '.join(fields)} FROM {source}"


def _latest_per_key_sql(source: str, key: str, *order: str) -> str:
    order_by = ", ".join(f"{expr} DESC" for expr in order)
    return f"""(SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS {key}_recency
        FROM {source} WHERE {key} IS NOT NULL) WHERE {key}_recency = 1)"""


def _months_between_sql(start: str, end: str) -> str:
    return f"bigint((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


_QUARTER = "concat(year(report_month), ' Q', quarter(report_month))"

_OFFICIAL_RATINGS = f"$raw_performance WHERE {staging.IS_OFFICIAL_RATING}"
_APPLICATIONS = f"({_select_sql(staging.APPLICATION_FIELDS, '$raw_offers_hires')})"
_HIRES = f"(SELECT * FROM {_APPLICATIONS} WHERE outcome = 'Hired')"
_REQUISITION_HOLDERS = """(SELECT DISTINCT requisition_id, work_email AS employee_id FROM $raw_employees
    WHERE requisition_id IS NOT NULL AND work_email IS NOT NULL)"""
_LATEST_RAW_ROWS = _latest_per_key_sql(
    "$raw_employees", "work_email", parse_date_sql("report_date"), "loaded_at"
)
_TITLE_BANDS = f"""(SELECT job_title,
    min_by(struct(department, job_level, {", ".join(staging.BAND_AMOUNT_COLUMNS)}), job_code) AS band
    FROM $stage_comp_bands WHERE job_title IS NOT NULL GROUP BY job_title)"""

_BAND_EXPRESSIONS = {
    f"comp_band_{point}": f"""CASE employee_zone WHEN 'ZONE A' THEN band.zone_a_{point}_salary
        WHEN 'ZONE B' THEN band.zone_b_{point}_salary END"""
    for point in employees.BAND_POINTS
}
_EXACT_MIDPOINT = "try_cast(comp_band_mid AS decimal(16, 4))"
_SNAPSHOTS_WITH_BANDS = f"({_select_sql(staging.SNAPSHOT_FIELDS, _LATEST_RAW_ROWS)}) LEFT JOIN {_TITLE_BANDS} USING (job_title)"
_SNAPSHOTS_WITH_PAY = f"""(SELECT *,
    if({_EXACT_MIDPOINT} = comp_band_mid, double(round(try_divide(salary, {_EXACT_MIDPOINT}), 2)),
        round(try_divide(salary, comp_band_mid), 2)) AS compa_ratio
    FROM ({_select_sql(build_select_sql(["*", *_BAND_EXPRESSIONS], **_BAND_EXPRESSIONS), _SNAPSHOTS_WITH_BANDS)}))"""

_STAGE_RECRUITING = f"""
SELECT candidate_id, requisition_id, if(outcome = 'Hired', employee_id, NULL) AS employee_id,
    {", ".join([*staging.APPLICATION_COLUMNS[2:], *staging.DURATION_FIELDS])}
FROM {_APPLICATIONS} LEFT JOIN {_REQUISITION_HOLDERS} USING (requisition_id)"""

_EMPLOYEE_TENURE = f"""
WITH service AS (
    SELECT employee_id, min(hire_date) AS hire_date, max(termination_date) AS termination_date
    FROM $stage_employees WHERE employee_id IS NOT NULL GROUP BY employee_id
), promotions AS (
    SELECT employee_id, count(*) AS promoted FROM $stage_job_history WHERE change_type = 'Promotion' GROUP BY ALL
), careers AS (
    SELECT *, coalesce(termination_date, (SELECT max(report_date) FROM $stage_employees)) AS last_date
    FROM service LEFT JOIN promotions USING (employee_id)
)
SELECT employee_id, hire_date, termination_date, {_months_between_sql("hire_date", "last_date")} AS tenure_months,
    coalesce(promoted, 0) AS total_promotions,
    round(try_divide(12 * total_promotions, tenure_months), 2) AS career_velocity_per_year
FROM careers"""

_EMPLOYEE_LATEST_RATING = f"""
SELECT employee_id, cycle_name AS latest_review_cycle, overall_rating AS latest_perf_rating,
    overall_rating_numeric AS latest_perf_rating_numeric,
    if(overall_rating_numeric >= {HIGH_RATING}, 'Y', 'N') AS top_performer_flag
FROM {_latest_per_key_sql(f"({_select_sql(staging.RATING_FIELDS, _OFFICIAL_RATINGS)})", "employee_id", *employees.RATING_ORDER)}"""

_TENURE_MONTHS = _months_between_sql("hire_date", "report_month")
_TENURE_CASES = " ".join(
    f"WHEN {_TENURE_MONTHS} <= {months} THEN '{label}'"
    for months, label in TENURE_BUCKETS.items()
)
_IS_TERMINATION_MONTH = "report_month <=> trunc(termination_date, 'month')"
_IS_EXCLUDED = f"(termination_reason IN {EXCLUDED_REASONS}) IS TRUE"
_ROSTER_FIELDS = build_select_sql(
    roster.ROSTER_COLUMNS,
    report_quarter=_QUARTER,
    email="work_email",
    level_group=map_lookup_sql("job_level", LEVEL_TO_GROUP),
    termination_type="CASE termination_voluntary WHEN true THEN 'Voluntary' WHEN false THEN 'Involuntary' END",
    is_regrettable_termination="termination_regrettable",
    employment_status=f"if({_IS_TERMINATION_MONTH}, 'Terminated', 'Active')",
    tenure_months=_TENURE_MONTHS,
    tenure_bucket=f"CASE {_TENURE_CASES} ELSE '{LONGEST_TENURE_BUCKET}' END",
    new_hire_flag=f"if({_TENURE_MONTHS} <= {NEW_HIRE_MONTHS}, 'New Hire', 'Tenured')",
    race_ethnicity="race",
    location_state="work_state",
    location_country="work_country",
    is_critical_talent="critical_talent",
    top_performer_flag="if(top_performer_flag = 'Y' OR critical_talent, 'Y', 'N')",
    flag_latest_report="if(report_month = (SELECT max(last_month) FROM spells), 'X', NULL)",
    is_terminated_this_month=_IS_TERMINATION_MONTH,
    is_excluded_termination=_IS_EXCLUDED,
    is_attrition_eligible_term=f"{_IS_TERMINATION_MONTH} AND NOT {_IS_EXCLUDED}",
    is_rif_termination=f"{_IS_TERMINATION_MONTH} AND termination_reason = '{LAYOFF_REASON}'",
)
_HOLDERS_WITH_HIRES = f"{_REQUISITION_HOLDERS} JOIN {_latest_per_key_sql(_HIRES, 'requisition_id', *employees.HIRE_ORDER)} USING (requisition_id)"
_SOURCE_FIELDS = build_select_sql(
    employees.HIRE_SOURCE_COLUMNS, **employees.HIRE_SOURCE_COLUMNS
)

# As in the jobs, all joins run before the rows are exploded into months.
_MONTHLY_ROSTER = f"""
WITH spells AS (
    SELECT * FROM (
        SELECT *, greatest(trunc(hire_date, 'month'), (SELECT min(report_month) FROM $calendar_days)) AS first_month,
            least(trunc(termination_date, 'month'), (SELECT max(report_month) FROM $calendar_days)) AS last_month
        FROM {_SNAPSHOTS_WITH_PAY} WHERE hire_date IS NOT NULL)
    WHERE first_month <= last_month
), sources AS (
    {_select_sql(["employee_id", *_SOURCE_FIELDS], _latest_per_key_sql(_HOLDERS_WITH_HIRES, "employee_id", *employees.HIRE_ORDER))}
), months AS (
    SELECT *, explode(if(first_month <= last_month, sequence(first_month, last_month, INTERVAL 1 MONTH), NULL))
        AS report_month
    FROM spells LEFT JOIN $employee_latest_rating USING (employee_id) LEFT JOIN sources USING (employee_id)
)
{_select_sql(_ROSTER_FIELDS, "months")}"""

_OPENING_SEGMENTS = f"""
SELECT band.department, sub_department, band.job_level, {", ".join(_SOURCE_FIELDS)}
FROM {_APPLICATIONS}
LEFT JOIN (
    SELECT DISTINCT requisition_id, sub_department
    FROM {_REQUISITION_HOLDERS} JOIN (SELECT DISTINCT employee_id, sub_department FROM $monthly_roster) USING (employee_id)
    LEFT SEMI JOIN {_HIRES} USING (requisition_id)) USING (requisition_id)
LEFT JOIN {_TITLE_BANDS} USING (job_title)"""

_ENGAGEMENT_THEME_ROLLUP = f"""
WITH totals AS (
    SELECT ees_cycle AS survey_cycle, department, ees_theme_name AS theme,
        {", ".join(build_select_sql(engagement.LIKERT_AGGREGATES, **engagement.LIKERT_AGGREGATES))}
    FROM $stage_engagement WHERE response_likert IS NOT NULL GROUP BY ALL
), themes AS (
    SELECT survey_cycle, department, theme, score_sum / response_count AS theme_avg_score, response_count,
        favorable / response_count AS favorable_pct
    FROM totals
), promoters AS (
    SELECT ees_cycle AS survey_cycle, department,
        100 * (count_if(enps_category = 'Promoter') - count_if(enps_category = 'Detractor')) / count(*) AS enps_score
    FROM $stage_engagement WHERE enps IS NOT NULL GROUP BY ALL
)
SELECT *,
    lag(theme_avg_score) OVER series AS prior_cycle_theme_avg_score,
    theme_avg_score - lag(theme_avg_score) OVER series AS theme_avg_score_delta,
    lag(favorable_pct) OVER series AS prior_cycle_favorable_pct,
    favorable_pct - lag(favorable_pct) OVER series AS favorable_pct_delta
FROM themes LEFT JOIN promoters USING (survey_cycle, department)
WINDOW series AS (PARTITION BY department, theme ORDER BY survey_cycle)"""


def _grid(dimensions: list[str], *extra_segment_queries: str) -> str:
    segments_sql = " UNION ALL ".join(
        [_select_sql(dimensions, "$monthly_roster"), *extra_segment_queries]
    )
    return f"""
SELECT report_month, {_QUARTER} AS report_quarter, {", ".join(dimensions)}
FROM (SELECT *, (SELECT collect_set(report_month) FROM $calendar_days) AS months
      FROM (SELECT DISTINCT * FROM ({segments_sql})))
LATERAL VIEW explode(months) AS report_month"""


def _staging_sql(fields: list[str], source: str) -> str:
    return _select_sql([field for field in fields if field != "loaded_at"], source)


VIEWS = {
    "stage_employees": _staging_sql(staging.SNAPSHOT_FIELDS, "$raw_employees"),
    "stage_performance": _staging_sql(staging.RATING_FIELDS, _OFFICIAL_RATINGS),
    "stage_recruiting": _STAGE_RECRUITING,
    "stage_engagement": _staging_sql(staging.ANSWER_FIELDS, "$raw_ees_responses"),
    "stage_comp_bands": _staging_sql(staging.BAND_FIELDS, "$raw_comp_bands"),
    "stage_job_history": _staging_sql(staging.JOB_EVENT_FIELDS, "$raw_job_history"),
    "employee_tenure": _EMPLOYEE_TENURE,
    "employee_current_pay": _select_sql(
        [
            "employee_id",
            "job_title",
            "employee_zone",
            "salary",
            *_BAND_EXPRESSIONS,
            "compa_ratio",
        ],
        _SNAPSHOTS_WITH_PAY,
    ),
    "employee_latest_rating": _EMPLOYEE_LATEST_RATING,
    "monthly_roster": _MONTHLY_ROSTER,
    "attrition_grid": _grid(attrition.DIMENSIONS),
    "workforce_grid": _grid(workforce.DIMENSIONS),
    "compensation_grid": _grid(compensation.DIMENSIONS),
    "recruiting_grid": _grid(recruiting.DIMENSIONS, _OPENING_SEGMENTS),
    "engagement_theme_rollup": _ENGAGEMENT_THEME_ROLLUP,
}


def render_view_sql(view: str, table_names: Mapping[str, str]) -> str:
    """Return the view's SQL with its placeholders substituted from ``table_names``."""
    return Template(VIEWS[view]).safe_substitute(table_names)


def load_views(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each view as a lazy DataFrame over the source tables and ``calendar_days``, without using a catalog."""
    dfs = dict(tables)
    spark = tables["calendar_days"].sparkSession
    for view, query in VIEWS.items():
        template = Template(query.replace("{", "{{").replace("}", "}}"))
        inputs = {name: dfs[name] for name in template.get_identifiers()}
        dfs[view] = spark.sql(
            template.safe_substitute({name: f"{{{name}}}" for name in inputs}), **inputs
        )
    return {view: dfs[view] for view in VIEWS}
