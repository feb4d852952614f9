"""Live table definitions. Each function takes a raw stream and returns a writer that is ready to start."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rosterlake.functions.columns import alias_columns
from rosterlake.incremental.candidate_merge import STATE_ORDER, exported_states
from rosterlake.incremental.state import merge_latest, merge_totals, merge_versions
from rosterlake.models import attrition, employees, engagement, funnel, roster, staging
from rosterlake.periods import DEFAULT_CALENDAR, ReportingCalendar
from rosterlake.sources import change_files
from rosterlake.sources.layouts import Partitioning
from rosterlake.sources.raw import RawTables
from rosterlake.sources.store import TableStore, Transaction
from rosterlake.streaming.runner import (
    FILES_PER_BATCH,
    build_transactional_writer,
    build_totals_writer,
    read_stream,
)
from rosterlake.streaming.sightings import flag_first_occurrences

CURRENT_EMPLOYEES = "live_employees"
ATTRITION_TREND = "live_attrition_trend"
THEME_SCORES = "live_theme_scores"
CANDIDATE_FUNNEL = "live_candidate_funnel"
JOB_CHANGE_COUNTS = "live_job_change_counts"

# The raw source table for each live table.
SOURCES = {
    CURRENT_EMPLOYEES: "raw_employees",
    ATTRITION_TREND: "raw_employees",
    THEME_SCORES: "raw_ees_responses",
    CANDIDATE_FUNNEL: "raw_ats_lines",
    JOB_CHANGE_COUNTS: "raw_job_history",
}

# An event is backdated if it was first loaded more than this many days after its effective date.
BACKDATED_DAYS = 30

# Partition by the year and half-year prefix of the survey cycle name, e.g. 20241.
_BY_CYCLE = Partitioning(
    "period", "try_cast(replace(left(survey_cycle, 7), ' H') AS int)", gathers=True
)
_BY_EFFECTIVE_YEAR = Partitioning("period", "year(effective_month)", gathers=True)

_TREND_SPELL_COLUMNS = """employee_id department first_month last_month is_full_time
    is_excluded_termination""".split()


def current_employees(raw_employees: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each employee's latest HR record. Late and duplicate rows never overwrite newer ones."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        latest_df = employees.latest_snapshots(batch_df)
        merge_latest(
            txn, CURRENT_EMPLOYEES, ["employee_id"], employees.SNAPSHOT_ORDER, latest_df
        )

    return build_transactional_writer(
        raw_employees, store, CURRENT_EMPLOYEES, process_batch
    )


def build_attrition_trend_writer(
    raw_employees: DataFrame,
    store: TableStore,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
) -> DataStreamWriter:
    """Maintain attrition by department, restating past months for late terminations and transfers.

    On restart, the calendar's end may be extended, but its first month must not change.
    """
    order_cols = employees.SNAPSHOT_ORDER
    start_month = calendar.first_month
    snapshots = staging.snapshots(raw_employees).filter("employee_id IS NOT NULL")
    spells = roster.build_employment_spells(
        snapshots, start_month, keep=order_cols
    ).select(*_TREND_SPELL_COLUMNS, *order_cols)

    def compute_deltas(df: DataFrame) -> DataFrame:
        return attrition.compute_department_deltas(df.filter("first_month IS NOT NULL"))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if txn.notes.setdefault(ATTRITION_TREND, str(start_month)) != str(start_month):
            raise ValueError(
                f"{ATTRITION_TREND} starts in {txn.notes[ATTRITION_TREND]}, not in {start_month}"
            )
        changes = merge_versions(
            txn, f"{ATTRITION_TREND}__spells", ["employee_id"], order_cols, batch_df
        )
        deltas_table = f"{ATTRITION_TREND}__moves"
        merge_totals(
            txn, deltas_table, ["report_month", "department"], compute_deltas, *changes
        )
        counts = attrition.compute_monthly_counts(
            txn.read(deltas_table), ["department"], calendar
        )
        txn.replace(ATTRITION_TREND, attrition.compute_department_trend(counts))

    return build_transactional_writer(spells, store, ATTRITION_TREND, process_batch)


def theme_scores(raw_ees_responses: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain theme scores, using only each respondent's latest answer to each question."""
    key_cols = ["anonymized_user_id", "survey_cycle", "ees_question"]
    order_cols = ["loaded_at", "response_likert", "department", "theme"]
    group_cols = ["survey_cycle", "department", "theme"]
    answers = (
        raw_ees_responses.withColumnsRenamed(
            {"ees_cycle": "survey_cycle", "ees_theme_name": "theme"}
        )
        .select(*key_cols, *order_cols)
        .dropna(subset=[*key_cols, "response_likert"])
    )

    def compute_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *alias_columns(**engagement.LIKERT_AGGREGATES)
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        changes = merge_versions(
            txn, f"{THEME_SCORES}__answers", key_cols, order_cols, batch_df, _BY_CYCLE
        )
        totals_table = f"{THEME_SCORES}__totals"
        merge_totals(txn, totals_table, group_cols, compute_totals, *changes)
        scores = engagement.compute_theme_scores(txn.read(totals_table), group_cols)
        output_cols = [
            *group_cols,
            "response_count",
            "theme_avg_score",
            "favorable_pct",
        ]
        txn.replace(THEME_SCORES, scores.select(output_cols))

    return build_transactional_writer(answers, store, THEME_SCORES, process_batch)


def build_candidate_funnel_writer(
    raw_ats_lines: DataFrame, store: TableStore, raw_offers_hires: DataFrame
) -> DataStreamWriter:
    """Maintain each requisition's funnel, bootstrapped from a full export. Invalid lines are quarantined."""
    state_cols = [
        "candidate_id",
        "requisition_id",
        "furthest_stage_reached",
        "outcome",
        *STATE_ORDER,
    ]

    def compute_totals(df: DataFrame) -> DataFrame:
        agg_exprs = alias_columns(
            **funnel.stage_count_aggregates(),
            total_undecided="count_if(outcome IS NULL)",
        )
        return df.groupBy("requisition_id").agg(*agg_exprs)

    def update_funnel(txn: Transaction, states: DataFrame) -> None:
        states_table = f"{CANDIDATE_FUNNEL}__states"
        changes = merge_versions(
            txn, states_table, ["candidate_id"], STATE_ORDER, states.select(state_cols)
        )
        merge_totals(
            txn, CANDIDATE_FUNNEL, ["requisition_id"], compute_totals, *changes
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        update_funnel(txn, change_files.change_records(batch_df))
        change_files.quarantine(txn, batch_df)

    if CANDIDATE_FUNNEL not in store.current():
        with store.transaction() as txn:
            update_funnel(txn, exported_states(raw_offers_hires))
    return build_transactional_writer(
        raw_ats_lines, store, CANDIDATE_FUNNEL, process_batch
    )


def job_change_counts(
    raw_job_history: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Count deduplicated job events by effective month, including late arrivals."""
    required_cols = ["employee_id", "effective_date", "change_type"]
    events = flag_first_occurrences(
        staging.job_events(raw_job_history).dropna(subset=required_cols),
        [*required_cols, "new_department"],
        is_new="true",
        proves_timely=f"datediff(date(loaded_at), effective_date) <= {BACKDATED_DAYS}",
    )
    # An event counts as backdated until a copy with an on-time load date arrives.
    deltas = events.selectExpr(
        "trunc(effective_date, 'month') AS effective_month",
        "change_type",
        "new_department AS department",
        "bigint(is_new) AS event_count",
        "bigint(is_new) - bigint(proves_timely) AS backdated_count",
    )
    group_cols = ["effective_month", "change_type", "department"]
    return build_totals_writer(
        deltas, store, JOB_CHANGE_COUNTS, group_cols, _BY_EFFECTIVE_YEAR
    )


def build_live_table_writer(
    table: str,
    data_dir: str,
    store: TableStore,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Build the writer for the live table ``table``, reading the raw Parquet files in ``data_dir``."""
    stream_df = read_stream(store.spark, data_dir, SOURCES[table], files_per_batch)
    if table == ATTRITION_TREND:
        return build_attrition_trend_writer(stream_df, store, calendar)
    if table == CANDIDATE_FUNNEL:
        export_df = RawTables.from_parquet(store.spark, data_dir)["raw_offers_hires"]
        return build_candidate_funnel_writer(stream_df, store, export_df)
    writer_builders = {
        CURRENT_EMPLOYEES: current_employees,
        THEME_SCORES: theme_scores,
        JOB_CHANGE_COUNTS: job_change_counts,
    }
    return writer_builders[table](stream_df, store)
