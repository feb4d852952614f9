"""Source feed monitoring: freshness, drift and unparseable values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.functions.parsing import parse_date, parse_money, parse_rating
from rosterlake.models.staging import BAND_AMOUNT_COLUMNS, IS_OFFICIAL_RATING
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import union_all, pad_missing_values
from rosterlake.operators.windows import previous_value
from rosterlake.sources.raw import RawTables
from rosterlake.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES

FEEDS = [name for name, schema in RAW_SCHEMAS.items() if "loaded_at" in schema.names]


def check_freshness(raw: RawTables, max_age_days: int) -> DataFrame:
    """Report each feed's row count, load dates and staleness. Age is relative to the latest load of any feed."""
    loads = [
        raw[name].selectExpr(f"'{name}' AS table_name", "date(loaded_at) AS day")
        for name in FEEDS
    ]
    feed_stats = (
        pad_missing_values(union_all(loads), "table_name", FEEDS)
        .groupBy("table_name", "day")
        .agg(F.count("day").alias("rows"))
        .withColumn(
            "gap", F.datediff("day", previous_value("day", ["table_name"], "day"))
        )
        .groupBy("table_name")
        .agg(
            *alias_columns(
                row_count="sum(rows)",
                first_load_date="min(day)",
                last_load_date="max(day)",
                load_days="count(day)",
                longest_gap_days="bigint(max(gap))",
            )
        )
    )
    return feed_stats.selectExpr(
        "*", "bigint(datediff(max(last_load_date) OVER (), last_load_date)) AS age_days"
    ).withColumn("is_stale", F.isnull("age_days") | (F.col("age_days") > max_age_days))


def compute_snapshot_drift(snapshots: DataFrame) -> DataFrame:
    """Compare consecutive HR snapshots: size, added employees, missing active employees and department mix.

    ``snapshots`` has one row per employee and report date. Each row is compared with that employee's
    previous row and then aggregated, so snapshots are never joined at row level.
    """
    employee_window = (["employee_id"], "report_date")
    counts = materialize(
        snapshots.withColumn("is_active", F.expr("employment_status <=> 'Active'"))
        .withColumns(
            {
                "last_seen": previous_value("report_date", *employee_window),
                "was_active": previous_value("is_active", *employee_window),
            }
        )
        .groupBy("report_date", "department", "is_active", "last_seen", "was_active")
        .count()
    )
    totals = counts.groupBy("report_date").agg(
        *alias_columns(people="sum(count)", active="sum(if(is_active, count, 0))")
    )
    prior_columns = {
        f"prior_{name}": previous_value(name, [], "report_date")
        for name in totals.columns
    }
    snapshot_sizes = totals.withColumns(prior_columns)
    is_retained = "last_seen = prior_report_date"
    departments = (
        counts.join(snapshot_sizes, "report_date")
        .groupBy(*snapshot_sizes.columns, "department")
        .agg(
            *alias_columns(
                share="sum(count) / people",
                stayed=f"sum(if({is_retained}, count, 0))",
                stayed_active=f"sum(if({is_retained} AND was_active, count, 0))",
            )
        )
    )
    in_prior_snapshot = previous_value(
        "report_date", ["department"], "report_date"
    ) == F.col("prior_report_date")
    prior_share = F.when(
        in_prior_snapshot, previous_value("share", ["department"], "report_date")
    ).otherwise(0)
    return (
        # Total variation distance: shares sum to one, so the gains sum to half of the absolute differences.
        departments.withColumn(
            "gain", F.greatest(F.col("share") - prior_share, F.lit(0))
        )
        .groupBy(*snapshot_sizes.columns)
        .agg(
            *alias_columns(
                stayed="sum(stayed)",
                stayed_active="sum(stayed_active)",
                gain="sum(gain)",
            )
        )
        .selectExpr(
            "report_date",
            "people",
            "(people - prior_people) / prior_people AS size_change",
            "if(prior_people IS NULL, NULL, people - stayed) AS appeared",
            "prior_active - stayed_active AS vanished",
            "if(prior_people IS NULL, NULL, least(gain, 1)) AS department_shift",
        )
    )


def _count_values(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value, cast to string, in each of ``columns``."""
    entries = [
        {"column_name": f"'{name}'", "raw_value": f"string({name})"} for name in columns
    ]
    return (
        df.select(explode_rows(*entries))
        .groupBy(F.lit(table).alias("table_name"), "column_name", "raw_value")
        .agg(*alias_columns(row_count="count(*)"))
    )


def find_unparseable_values(raw: RawTables) -> DataFrame:
    """Return the dates, amounts and scores that staging parses to null, so source owners can fix them."""
    checks = [
        (table, raw[table], date_columns, parse_date)
        for table in SOURCE_TABLES
        if (
            date_columns := [
                name for name in RAW_SCHEMAS[table].names if name.endswith("_date")
            ]
        )
    ]
    checks += [
        ("raw_comp_bands", raw["raw_comp_bands"], BAND_AMOUNT_COLUMNS, parse_money),
        (
            "raw_performance",
            raw["raw_performance"].filter(IS_OFFICIAL_RATING),
            ["score"],
            parse_rating,
        ),
    ]
    value_counts = materialize(
        union_all(
            _count_values(table, df, columns).withColumn(
                "is_readable", parse("raw_value").isNotNull()
            )
            for table, df, columns, parse in checks
        ).filter("raw_value IS NOT NULL")
    )
    keys = ["table_name", "column_name"]
    totals = value_counts.groupBy(*keys).agg(
        *alias_columns(checked_rows="sum(row_count)")
    )
    return (
        value_counts.filter("NOT is_readable")
        .join(totals, keys)
        .selectExpr(
            *keys, "raw_value", "row_count", "row_count / checked_rows AS share"
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and character counts per column, to verify that a load lost no data."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        is_string = F.col("column_name").isin(
            [name for name, dtype in df.dtypes if dtype == "string"]
        )
        return (
            pad_missing_values(
                _count_values(table, df, df.columns), "column_name", df.columns
            )
            .groupBy(F.lit(table).alias("table_name"), "column_name")
            .agg(
                *alias_columns(
                    row_count="coalesce(sum(row_count), 0)",
                    null_count="coalesce(sum(row_count) FILTER (WHERE raw_value IS NULL), 0)",
                    distinct_count="count(raw_value)",
                    total_chars=F.when(
                        is_string,
                        F.expr("coalesce(sum(length(raw_value) * row_count), 0)"),
                    ),
                )
            )
        )

    return union_all(profile_table(table, df) for table, df in tables.items())
