"""Plain-language summaries for department heads, generated from the marts.

Reports use fixed templates, so the text is deterministic and every metric can be traced to a mart
row. They contain only aggregates and never name an individual.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.operators.relational import latest_per_key, union_all
from rosterlake.periods import ReportingCalendar, shift_month
from rosterlake.sources.keyed import upsert_partitions
from rosterlake.sources.layouts import BY_MONTH
from rosterlake.sources.store import TableStore

TABLE = "narrative_insight_reports"
SOURCE_MARTS = ("attrition_mart", "engagement_mart", "compensation_mart")

# Thresholds above which a topic is flagged: attrition as a multiple of the company rate, the drop in
# a theme's score in points, and the share of employees paid below band.
ATTRITION_ALERT_RATIO = 1.25
ENGAGEMENT_ALERT_GAP = 0.2
BELOW_BAND_ALERT_SHARE = 0.25


def _format_sentence(template: str, *sql_exprs: str) -> Column:
    """Format ``template`` with ``sql_exprs``. If any is null, return null so that the sentence is omitted."""
    all_not_null = " AND ".join(f"({sql_expr}) IS NOT NULL" for sql_expr in sql_exprs)
    return F.when(
        F.expr(all_not_null), F.format_string(template, *map(F.expr, sql_exprs))
    )


def _comparison_word_sql(value: str, baseline: str, words: tuple[str, str, str]) -> str:
    """Return SQL that selects from ``words`` by whether ``value`` is below, equal to or above ``baseline``."""
    return f"element_at(array{words}, int(sign({value} - {baseline})) + 2)"


def _build_topic_report(
    metrics: DataFrame, topic: str, alert_condition: str, *sentences: Column
) -> DataFrame:
    return metrics.select(
        "department",
        *alias_columns(
            topic=F.lit(topic),
            needs_attention=f"({alert_condition}) IS TRUE",
            summary=F.concat_ws(" ", *sentences),
        ),
    )


def _build_attrition_report(
    attrition_mart: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    prior_year_month = shift_month(calendar.last_month, -12)
    current_filter, prior_year_filter = (
        f"FILTER (WHERE report_month = DATE '{month}')"
        for month in (calendar.last_month, prior_year_month)
    )
    metrics = (
        attrition_mart.filter(
            F.col("report_month").isin(prior_year_month, calendar.last_month)
        )
        .groupBy("department")
        .agg(
            *alias_columns(
                headcount=f"sum(end_month_headcount) {current_filter}",
                leavers=f"sum(ttm_total_terminations) {current_filter}",
                resigned=f"sum(ttm_voluntary_terminations) {current_filter}",
                top_leavers=f"sum(ttm_top_performer_terminations) {current_filter}",
                rate=f"round(100 * max(dept_ttm_overall_attrition_rate) {current_filter}, 1)",
                prior_rate=f"round(100 * max(dept_ttm_overall_attrition_rate) {prior_year_filter}, 1)",
                recent_rate=f"round(100 * max(dept_r3m_overall_attrition_rate_annualized) {current_filter}, 1)",
                company_rate=f"round(100 * max(orgwide_ttm_overall_attrition_rate) {current_filter}, 1)",
            )
        )
    )
    return _build_topic_report(
        metrics,
        "attrition",
        f"rate > {ATTRITION_ALERT_RATIO} * company_rate",
        _format_sentence("Full-time headcount is %,d.", "headcount"),
        _format_sentence(
            "Attrition over the last twelve months is %.1f%%, %s the company's %.1f%%.",
            "rate",
            _comparison_word_sql(
                "rate", "company_rate", ("below", "level with", "above")
            ),
            "company_rate",
        ),
        _format_sentence(
            "That is %s %.1f%% a year earlier.",
            _comparison_word_sql(
                "rate", "prior_rate", ("down from", "unchanged from", "up from")
            ),
            "prior_rate",
        ),
        _format_sentence("The last three months ran at %.1f%% a year.", "recent_rate"),
        _format_sentence(
            "Leavers in the year: %,d, of whom voluntary: %,d, top performers: %,d.",
            "nullif(leavers, 0)",
            "resigned",
            "top_leavers",
        ),
    )


def _build_engagement_report(
    engagement_mart: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Summarize each department's latest survey cycle whose half-year was complete by the report month's end."""
    cutoff_month = shift_month(calendar.last_month, -5)
    half_year = F.regexp_substr("survey_cycle", F.lit("^[0-9]{4} H[12]"))

    def theme_agg_sql(agg_func: str, column: str, condition: str) -> str:
        return f"{agg_func}(struct({column} AS value, theme)) FILTER (WHERE theme IS NOT NULL AND {condition})"

    cycle_metrics = (
        engagement_mart.filter(
            half_year <= f"{cutoff_month.year} H{1 if cutoff_month.month <= 6 else 2}"
        )
        .withColumn("delta", F.round("theme_avg_score_delta", 2))
        .groupBy("department", "survey_cycle")
        .agg(
            *alias_columns(
                score="sum(round(theme_avg_score * response_count)) / sum(response_count)",
                enps="max(enps_score)",
                company_enps="max(orgwide_enps_score)",
                weakest=theme_agg_sql("min", "theme_avg_score", "true"),
                fall=theme_agg_sql("min", "delta", "delta < 0"),
                rise=theme_agg_sql("max", "delta", "delta > 0"),
            )
        )
    )
    return _build_topic_report(
        latest_per_key(cycle_metrics, ["department"], ["survey_cycle"]),
        "engagement",
        f"-fall.value > {ENGAGEMENT_ALERT_GAP}",
        _format_sentence(
            "The mean answer in the %s was %.2f out of 5.", "survey_cycle", "score"
        ),
        _format_sentence(
            "eNPS is %+.0f against the company's %+.0f.", "enps", "company_enps"
        ),
        _format_sentence(
            "The weakest theme is %s, at %.2f.", "weakest.theme", "weakest.value"
        ),
        _format_sentence("%s fell most, by %.2f.", "fall.theme", "-fall.value"),
        _format_sentence("%s rose most, by %.2f.", "rise.theme", "rise.value"),
    )


def _build_pay_report(
    compensation_mart: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    metrics = (
        compensation_mart.filter(f"report_month = DATE '{calendar.last_month}'")
        .filter("employment_status = 'Active'")
        .groupBy("department", "level_group")
        .agg(
            *alias_columns(
                staff="sum(employee_count)",
                below="sum(count_below_band)",
                above="sum(count_above_band)",
                ratio="max(dept_avg_compa_ratio)",
                company_ratio="max(orgwide_avg_compa_ratio)",
            )
        )
        .groupBy("department")
        .agg(
            *alias_columns(
                staff="sum(staff)",
                below="sum(below)",
                above="sum(above)",
                ratio="round(max(ratio), 2)",
                company_ratio="round(max(company_ratio), 2)",
                most="max(struct(below, level_group)) FILTER (WHERE below > 0)",
            )
        )
    )
    return _build_topic_report(
        metrics,
        "pay",
        f"below > {BELOW_BAND_ALERT_SHARE} * staff",
        _format_sentence(
            "The mean compa-ratio is %.2f, %s the company's %.2f.",
            "ratio",
            _comparison_word_sql(
                "ratio", "company_ratio", ("below", "level with", "above")
            ),
            "company_ratio",
        ),
        _format_sentence(
            "Pay lies below band for %,d and above it for %,d of %,d.",
            "below",
            "above",
            "staff",
        ),
        _format_sentence(
            "The level group with the most below band is %s (%,d).",
            "most.level_group",
            "most.below",
        ),
    )


def build_department_reports(
    marts: Mapping[str, DataFrame], calendar: ReportingCalendar
) -> DataFrame:
    """Build one summary per department and topic for the calendar's last month, with a ``needs_attention`` flag."""
    reports = union_all(
        [
            _build_attrition_report(marts["attrition_mart"], calendar),
            _build_engagement_report(marts["engagement_mart"], calendar),
            _build_pay_report(marts["compensation_mart"], calendar),
        ]
    )
    return reports.select(F.lit(calendar.last_month).alias("report_month"), "*")


def publish_reports(
    marts: Mapping[str, DataFrame], store: TableStore, calendar: ReportingCalendar
) -> DataFrame:
    """Write and return the month's reports. A rerun overwrites only that month's partition."""
    with store.transaction() as tables:
        upsert_partitions(
            tables,
            TABLE,
            ["report_month"],
            build_department_reports(marts, calendar),
            BY_MONTH,
        )
    return tables.read(TABLE, [str(calendar.last_month)])
