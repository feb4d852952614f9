"""Catalog of warehouse models and their dependencies."""

from collections.abc import Callable
from functools import wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rosterlake.models import (
    attrition,
    compensation,
    days,
    detail,
    employees,
    engagement,
    funnel,
    performance,
    recruiting,
    roster,
    staging,
    workforce,
)
from rosterlake.operators.execution import (
    map_concurrently,
    materialize,
    run_concurrently,
)
from rosterlake.operators.scaffold import build_month_grid
from rosterlake.periods import DEFAULT_CALENDAR, ReportingCalendar, get_session_calendar
from rosterlake.sources.layouts import BY_MONTH, BY_MONTH_IN_PLACE
from rosterlake.sources.raw import RawTables

# Each layer's published models and their upstream dependencies, in topological order.
STAGING = {
    "stage_employees": ("raw_employees",),
    "stage_performance": ("raw_performance",),
    "stage_recruiting": ("raw_offers_hires", "raw_employees"),
    "stage_engagement": ("raw_ees_responses",),
    "stage_comp_bands": ("raw_comp_bands",),
    "stage_job_history": ("raw_job_history",),
}
INTERMEDIATE = {
    "calendar_days": ("raw_employees",),
    "employee_tenure": ("stage_employees", "stage_job_history"),
    "employee_current_pay": ("stage_employees", "stage_comp_bands"),
    "employee_latest_rating": ("stage_performance",),
    "monthly_roster": (
        "employee_current_pay",
        "employee_latest_rating",
        "stage_recruiting",
    ),
    "attrition_grid": ("monthly_roster",),
    "workforce_grid": ("monthly_roster",),
    "compensation_grid": ("monthly_roster",),
    "recruiting_grid": ("monthly_roster",),
    "engagement_theme_rollup": ("stage_engagement",),
}
MARTS = {
    "roster_mart": ("monthly_roster",),
    "attrition_mart": ("attrition_grid",),
    "workforce_mart": ("workforce_grid",),
    "compensation_mart": ("compensation_grid",),
    "recruiting_mart": ("recruiting_grid",),
    "requisition_funnel_mart": ("stage_recruiting",),
    "engagement_mart": ("engagement_theme_rollup",),
    "performance_mart": ("stage_performance", "stage_employees"),
}

# Each employee appears once per roster month, so these columns are too high-cardinality for dictionary encoding.
_PII_COLUMNS = "employee_id full_name email team manager_id hire_date termination_date salary candidate_hiring_manager"

# Models with rows for every month are partitioned by month, regardless of size or which job writes them.
PARTITIONING = {
    **dict.fromkeys(
        ["attrition_mart", "workforce_mart", "compensation_mart"], BY_MONTH
    ),
    "recruiting_mart": BY_MONTH_IN_PLACE,
    **dict.fromkeys(
        ["roster_mart", "workforce_detail_wide"],
        BY_MONTH_IN_PLACE._replace(plain=_PII_COLUMNS),
    ),
}


def get_downstream_models(source: str) -> list[str]:
    """Return the published models downstream of a raw table or another model."""
    reachable = [source]
    for name, dependencies in {**STAGING, **INTERMEDIATE, **MARTS}.items():
        if not set(dependencies).isdisjoint(reachable):
            reachable.append(name)
    return reachable[1:]


def _model(declare: Callable[["Models"], Any]) -> property:
    """Create a thread-safe cached property that is evaluated once per instance."""

    @wraps(declare)
    def getter(models: "Models") -> Any:
        with models._locks.setdefault(declare, Lock()):
            if declare not in models._declared:
                models._declared[declare] = declare(models)
            return models._declared[declare]

    return property(getter)


class Models:
    """Warehouse models for one set of raw tables, exposed as attributes.

    Each model reads only the sources it needs. Intermediate results reused within a model are
    materialized to scratch space on first access. With ``shared``, reductions of the raw tables are
    also materialized, which is faster when many models are needed, as in a full build.
    """

    def __init__(
        self,
        raw: RawTables,
        calendar: ReportingCalendar = DEFAULT_CALENDAR,
        shared: bool = False,
    ) -> None:
        self.raw = raw
        self.calendar = calendar
        self.shared = shared
        self._declared: dict[Callable, Any] = {}
        self._locks: dict[Callable, Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, shared: bool = False) -> "Models":
        """Create the catalog from the raw Parquet tables in ``data_dir``, using the session's calendar."""
        return cls(
            RawTables.from_parquet(spark, data_dir), get_session_calendar(spark), shared
        )

    def get(self, *names: str) -> dict[str, DataFrame]:
        """Resolve the given models concurrently and return them by name."""
        return dict(
            zip(
                names,
                map_concurrently(
                    self.raw.spark, lambda name: getattr(self, name), names
                ),
            )
        )

    def _share(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.shared else df

    # Staged sources

    @_model
    def snapshots(self) -> DataFrame:
        return staging.snapshots(self.raw["raw_employees"])

    @_model
    def ratings(self) -> DataFrame:
        return staging.ratings(self.raw["raw_performance"])

    @_model
    def job_events(self) -> DataFrame:
        return staging.job_events(self.raw["raw_job_history"])

    @_model
    def applications(self) -> DataFrame:
        return staging.applications(self.raw["raw_offers_hires"])

    @_model
    def requisition_holders(self) -> DataFrame:
        return self._share(staging.requisition_holders(self.raw["raw_employees"]))

    @_model
    def stage_employees(self) -> DataFrame:
        return self.snapshots.drop("loaded_at")

    @_model
    def stage_performance(self) -> DataFrame:
        return self.ratings.drop("loaded_at")

    @_model
    def stage_job_history(self) -> DataFrame:
        return self.job_events.drop("loaded_at")

    @_model
    def stage_recruiting(self) -> DataFrame:
        return staging.link_employees(self.applications, self.requisition_holders)

    @_model
    def stage_engagement(self) -> DataFrame:
        return staging.stage_survey_answers(self.raw["raw_ees_responses"])

    @_model
    def stage_comp_bands(self) -> DataFrame:
        return staging.bands(self.raw["raw_comp_bands"])

    @_model
    def calendar_days(self) -> DataFrame:
        run_date = days.last_load_date(self.raw["raw_employees"])
        return days.calendar_days(self.raw.spark, self.calendar, run_date)

    # One row per employee

    @_model
    def latest_employee_snapshot(self) -> DataFrame:
        if self.shared:
            return self.rated_snapshots.drop(*roster.RATING_COLUMNS)
        return employees.latest_snapshots(self.raw["raw_employees"]).drop("loaded_at")

    @_model
    def rated_snapshots(self) -> DataFrame:
        records = self.raw["raw_employees"]
        if "raw_employees" not in self.raw.bucketed:
            records = employees.prefilter_latest_records(records)
        # Join before materializing, while both sides are still partitioned by employee.
        latest = employees.latest_snapshots(records).drop("loaded_at")
        return self._share(
            roster.with_rating(latest, self.employee_latest_rating, "critical_talent")
        )

    @_model
    def title_bands(self) -> DataFrame:
        return employees.title_bands(self.stage_comp_bands)

    @_model
    def employee_tenure(self) -> DataFrame:
        return employees.compute_tenure(
            self.raw["raw_employees"], self.raw["raw_job_history"]
        )

    @_model
    def employee_current_pay(self) -> DataFrame:
        return employees.compute_current_pay(
            self.latest_employee_snapshot, self.title_bands
        )

    @_model
    def employee_latest_rating(self) -> DataFrame:
        return employees.get_latest_ratings(self.ratings)

    @_model
    def employee_hire_source(self) -> DataFrame:
        return employees.hire_sources(
            employees.get_latest_hires(self.applications), self.requisition_holders
        )

    @_model
    def spells(self) -> DataFrame:
        return roster.build_employment_spells(
            self.latest_employee_snapshot, self.calendar.first_month
        )

    @_model
    def people(self) -> DataFrame:
        return roster.on_roster(self.spells, self.calendar)

    @_model
    def rated_people(self) -> DataFrame:
        spells = roster.build_employment_spells(
            self.rated_snapshots, self.calendar.first_month, keep=roster.RATING_COLUMNS
        )
        return roster.on_roster(spells, self.calendar)

    @_model
    def current_staff(self) -> DataFrame:
        return roster.current_staff(self.people, self.calendar)

    @_model
    def profiles(self) -> DataFrame:
        rated_spells, hire_sources = self.get(
            "rated_people", "employee_hire_source"
        ).values()
        return materialize(
            roster.profiles(rated_spells, hire_sources, self.title_bands)
        )

    # Roster

    @_model
    def employee_months(self) -> DataFrame:
        return roster.employee_months(self.people, self.calendar).select(
            roster.EMPLOYEE_MONTH_COLUMNS
        )

    @_model
    def monthly_roster(self) -> DataFrame:
        latest_month = roster.latest_month(self.profiles, self.calendar).scalar()
        return roster.monthly_roster(self.profiles, self.calendar, latest_month)

    @_model
    def roster_mart(self) -> DataFrame:
        return roster.mart(self.monthly_roster)

    @_model
    def workforce_detail_wide(self) -> DataFrame:
        benchmarks = materialize(detail.benchmarks(self.profiles, self.calendar))
        return detail.build_wide_roster(self.roster_mart, benchmarks)

    # Attrition

    @_model
    def attrition_segments(self) -> DataFrame:
        return attrition.segments(self.rated_people, self.calendar)

    @_model
    def attrition_grid(self) -> DataFrame:
        return build_month_grid(self.attrition_segments, self.calendar)

    @_model
    def attrition_moves(self) -> DataFrame:
        return attrition.compute_segment_deltas(self.rated_people).filter(
            self.calendar.covers()
        )

    @_model
    def attrition_cell_counts(self) -> DataFrame:
        return attrition.compute_grid_counts(self.attrition_moves, self.calendar)

    @_model
    def attrition_company_trend(self) -> DataFrame:
        deltas = attrition.compute_company_deltas(self.people)
        return attrition.compute_company_trend(
            attrition.compute_monthly_counts(deltas, [], self.calendar)
        )

    @_model
    def attrition_department_trend(self) -> DataFrame:
        deltas = attrition.compute_department_deltas(self.people)
        return attrition.compute_department_trend(
            attrition.compute_monthly_counts(deltas, ["department"], self.calendar)
        )

    @_model
    def attrition_mart(self) -> DataFrame:
        deltas = materialize(self.attrition_moves)
        benchmarks = materialize(attrition.compute_benchmarks(deltas, self.calendar))
        return attrition.mart(
            attrition.compute_segment_metrics(deltas, self.calendar),
            benchmarks,
            self.calendar,
        )

    # Workforce

    @_model
    def workforce_segments(self) -> DataFrame:
        return self.people.select(workforce.DIMENSIONS).distinct()

    @_model
    def workforce_grid(self) -> DataFrame:
        return build_month_grid(self.workforce_segments, self.calendar)

    @_model
    def workforce_mart(self) -> DataFrame:
        return workforce.mart_of(self.people, self.calendar)

    # Compensation

    @_model
    def compensation_segments(self) -> DataFrame:
        return self.rated_people.select(compensation.DIMENSIONS).distinct()

    @_model
    def compensation_grid(self) -> DataFrame:
        return build_month_grid(self.compensation_segments, self.calendar)

    @_model
    def compensation_mart(self) -> DataFrame:
        return compensation.build_mart(
            employees.with_pay_band(self.rated_people, self.title_bands), self.calendar
        )

    # Recruiting

    @_model
    def staffing(self) -> recruiting.StaffingTables:
        return recruiting.StaffingTables(
            *run_concurrently(
                self.raw.spark,
                lambda: materialize(employees.get_latest_hires(self.applications)),
                lambda: (
                    self.requisition_holders
                    if self.shared
                    else materialize(self.requisition_holders)
                ),
                lambda: materialize(
                    self.people.select("employee_id", *recruiting.ORG_DIMENSIONS)
                ),
            )
        )

    @_model
    def candidate_org_attribution(self) -> DataFrame:
        return recruiting.attribute_applications(
            self.applications, self.staffing, self.title_bands
        )

    @_model
    def recruiting_activity(self) -> DataFrame:
        return recruiting.compute_activity(
            self.applications, self.staffing, self.title_bands
        )

    @_model
    def recruiting_cells(self) -> DataFrame:
        hires, requisition_holders, employee_orgs = self.staffing
        employees_with_source = roster.with_hire_source(
            employee_orgs, employees.hire_sources(hires, requisition_holders)
        )
        return materialize(
            recruiting.cells(
                self.applications,
                self.staffing,
                self.title_bands,
                employees_with_source,
            )
        )

    @_model
    def recruiting_segments(self) -> DataFrame:
        return recruiting.segments(self.recruiting_cells)

    @_model
    def recruiting_grid(self) -> DataFrame:
        return build_month_grid(self.recruiting_segments, self.calendar)

    @_model
    def recruiting_company_trend(self) -> DataFrame:
        return recruiting.company_trend(self.recruiting_activity)

    @_model
    def recruiting_mart(self) -> DataFrame:
        segment_metrics = recruiting.segment_figures(
            self.recruiting_cells, self.calendar
        )
        benchmarks = recruiting.benchmarks(self.recruiting_cells, self.calendar)
        return recruiting.mart(segment_metrics, benchmarks, self.calendar)

    @_model
    def requisition_funnel_mart(self) -> DataFrame:
        return funnel.mart(self.applications, self.requisition_holders)

    # Engagement and performance

    @_model
    def engagement_cells(self) -> DataFrame:
        return materialize(engagement.cells(self.stage_engagement))

    @_model
    def engagement_theme_rollup(self) -> DataFrame:
        return engagement.build_theme_rollup(self.engagement_cells)

    @_model
    def engagement_mart(self) -> DataFrame:
        return engagement.mart(self.engagement_cells)

    @_model
    def performance_mart(self) -> DataFrame:
        return performance.mart(self.stage_performance, self.latest_employee_snapshot)
