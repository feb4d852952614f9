"""Build-to-build checks: row count assertions and row-level diffs."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, sum_columns
from rosterlake.models import attrition, compensation, recruiting, workforce
from rosterlake.models.catalog import MARTS
from rosterlake.operators.execution import prevent_filter_pushdown, session_settings
from rosterlake.operators.relational import union_all, pad_missing_values
from rosterlake.operators.scaffold import fill_missing_months
from rosterlake.periods import ReportingCalendar
from rosterlake.plans.build import built_calendar, row_counts
from rosterlake.sources.keyed import upsert_partitions
from rosterlake.sources.layouts import Partitioning
from rosterlake.sources.store import StoreSnapshot, TableStore

ROW_COUNT_ASSERTIONS = "mart_row_count_assertions"
RESTATED_ROWS = "restated_rows"

# The monthly marts and the key columns that identify a row within a month.
COMPARED_MARTS = {
    "roster_mart": ["employee_id"],
    "attrition_mart": attrition.DIMENSIONS,
    "workforce_mart": workforce.DIMENSIONS,
    "compensation_mart": [*compensation.DIMENSIONS, "employment_status"],
    "recruiting_mart": recruiting.DIMENSIONS,
}
# The flags change with every new month, and the median is only guaranteed to be approximate.
_DIFF_EXCLUDED_COLUMNS = (
    "flag_latest_report",
    "flag_end_of_quarter",
    "median_compa_ratio",
)
_TOLERANCE = 1e-9

# Target number of rows shuffled per core in one diff pass, counting both builds.
_PASS_ROWS_PER_CORE = 2_000_000
_DIFF_PASS_CONF = {
    # Delete each pass's shuffle files once its result is written, instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Mart rows expand to ten times their shuffle size when sorted.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def assert_row_counts(store: TableStore, allowed_change: float = 0.05) -> DataFrame:
    """Compare each stored mart's row count with its count in the last checked build.

    The status is ``empty`` if the mart has no rows, ``grew`` or ``shrank`` if the relative change exceeds
    ``allowed_change``, and otherwise ``pass``, including on the first build. Results for all builds are
    stored by ``build_no``, and rechecking a build overwrites its results.
    """
    with store.transaction() as tables:
        state = tables.notes.setdefault(
            ROW_COUNT_ASSERTIONS, {"build_no": 0, "versions": None}
        )
        versions = [tables.version(name) for name in MARTS]
        if state["versions"] != versions:
            state.update(build_no=state["build_no"] + 1, versions=versions)
        counts = row_counts(tables, MARTS).selectExpr(
            "table_name", "row_count AS current_rows"
        )
        is_first = ROW_COUNT_ASSERTIONS not in tables
        previous = (
            counts.limit(0)
            if is_first
            else tables.read(ROW_COUNT_ASSERTIONS, [str(state["build_no"] - 1)])
        )
        # Use decimal arithmetic so rounding can't fail a change exactly at the threshold.
        threshold = f"previous_rows * {allowed_change}BD"
        results = counts.join(
            previous.selectExpr("table_name", "current_rows AS previous_rows"),
            "table_name",
            "left",
        )
        results = results.selectExpr(
            f"{state['build_no']}L AS build_no",
            "table_name",
            "previous_rows",
            "current_rows",
            "current_rows - previous_rows AS row_change",
            "try_divide(row_change, previous_rows) AS change_ratio",
            f"""CASE WHEN current_rows = 0 THEN 'empty' WHEN row_change > {threshold} THEN 'grew'
                     WHEN -row_change > {threshold} THEN 'shrank' ELSE 'pass' END AS status""",
        )
        by_build = Partitioning("build_no", "build_no", gathers=True)
        return upsert_partitions(
            tables, ROW_COUNT_ASSERTIONS, ["build_no"], results, by_build
        ).drop("build_no")


def _diff_mart_rows(name: str, previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the key of each added, removed or changed row, with the ``columns`` that differ."""
    keys = ["report_month", *COMPARED_MARTS[name]]
    value_types = {
        column: dtype
        for column, dtype in current.dtypes
        if column not in (*keys, *_DIFF_EXCLUDED_COLUMNS)
    }

    def build_diff_expr(column: str) -> str:
        old, new = f"old.{column}", f"new.{column}"
        is_close = (
            f"abs({new} - {old}) <= {_TOLERANCE} * greatest(1, abs({old}), abs({new}))"
        )
        is_equal = f"{old} <=> {new}" + (
            f" OR {is_close}" if value_types[column] == "double" else ""
        )
        return f"if({is_equal}, NULL, '{column}')"

    old, new = (
        df.select(
            F.struct(*keys).alias(f"{side}_key"), F.struct(*value_types).alias(side)
        )
        for df, side in ((previous, "old"), (current, "new"))
    )
    changed_columns = f"concat_ws(',', {', '.join(map(build_diff_expr, value_types))})"
    # Put the hash first so the join sorts on one number instead of several strings.
    join_condition = F.expr(
        "xxhash64(old_key) = xxhash64(new_key) AND old_key = new_key"
    )
    joined = old.join(new, join_condition, "full").select(
        *alias_columns(
            key="coalesce(old_key, new_key)",
            change="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END",
            names=f"if(old IS NULL OR new IS NULL, NULL, {changed_columns})",
        )
    )
    return (
        prevent_filter_pushdown(joined, "names")
        .filter("names IS DISTINCT FROM ''")
        .select(
            *alias_columns(
                table_name=F.lit(name),
                report_month="key.report_month",
                row_key=F.to_json("key", {"ignoreNullFields": "false"}),
                change="change",
                columns="coalesce(split(names, ','), array())",
            )
        )
    )


def _publish_restated_rows(
    previous: StoreSnapshot, current: StoreSnapshot, output: TableStore
) -> DataFrame:
    """Write the row-level diff of all marts. Rows only match within a month, so large builds are batched by month."""
    total_rows = union_all(
        tables.read(name).select()
        for tables in (previous, current)
        for name in COMPARED_MARTS
    ).count()
    num_passes = ceil(
        total_rows
        / (_PASS_ROWS_PER_CORE * output.spark.sparkContext.defaultParallelism)
    )
    num_passes = max(1, min(num_passes, len(built_calendar(current).months)))
    by_pass = Partitioning(
        "pass_no",
        f"coalesce(pmod(year(report_month) * 12 + month(report_month), {num_passes}), 0)",
    )

    def compute_diff(pass_no: int) -> DataFrame:
        pass_filter = f"{by_pass.value} = {pass_no}"
        return union_all(
            _diff_mart_rows(
                name,
                previous.read(name).filter(pass_filter),
                current.read(name).filter(pass_filter),
            )
            for name in COMPARED_MARTS
        )

    with session_settings(
        output.spark, _DIFF_PASS_CONF
    ), output.transaction() as tables:
        tables.replace(RESTATED_ROWS, compute_diff(0), by_pass)
        for pass_no in range(1, num_passes):
            tables.replace_partitions(
                RESTATED_ROWS, [str(pass_no)], compute_diff(pass_no)
            )
    return tables.read(RESTATED_ROWS)


def compare_builds(
    published: TableStore, candidate: TableStore, output: TableStore
) -> DataFrame:
    """Count the added, removed, changed and unchanged rows in ``candidate`` for each monthly mart and month.

    The row-level diff is written to ``output``. Neither build is modified.
    """
    previous = published.current()
    current = candidate.current()
    restated = _publish_restated_rows(previous, current, output)
    current_rows = union_all(
        current.read(name).select(
            "report_month", *alias_columns(table_name=F.lit(name), present="1")
        )
        for name in COMPARED_MARTS
    )
    keys = ["table_name", "report_month"]
    change_types = ["added", "removed", "changed"]
    counts = union_all(
        [
            restated.select(
                *keys,
                *alias_columns(
                    **{change: f"int(change = '{change}')" for change in change_types}
                ),
            ),
            current_rows,
            restated.select(*keys, F.explode("columns").alias("column"))
            .groupBy(*keys, "column")
            .agg(*alias_columns(most_often_first="struct(-count(*), column)")),
        ]
    )
    totals = counts.groupBy(*keys).agg(
        *sum_columns([*change_types, "present"]),
        *alias_columns(most_changed_column="min(most_often_first).column"),
    )
    months = [
        month
        for tables in (previous, current)
        for month in built_calendar(tables).months
    ]
    calendar = ReportingCalendar(min(months), max(months))
    return (
        fill_missing_months(
            pad_missing_values(totals, "table_name", COMPARED_MARTS),
            ["table_name"],
            calendar,
        )
        .fillna(0)
        .selectExpr(
            *keys,
            *change_types,
            "present - added - changed AS unchanged",
            "most_changed_column",
        )
    )
