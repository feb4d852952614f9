"""Declarative integrity rules: composite unique keys and foreign keys between models.

Rules are data, so adding one needs no new code. Rows are pre-aggregated by the rule's columns before any
shuffle or join, so skewed values add no extra cost. The monthly models have many wide keys, nearly all of
them distinct, so only their hashes are shuffled to find candidate duplicates.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.filesystem import FileSystem
from rosterlake.functions.columns import alias_columns
from rosterlake.models import attrition, compensation, recruiting, workforce
from rosterlake.models.catalog import INTERMEDIATE, MARTS, STAGING
from rosterlake.operators.execution import map_concurrently, materialize
from rosterlake.operators.relational import union_all
from rosterlake.quality.integrity import GRAINS

_RULE_ID_COLUMNS = ("rule_name", "test_kind", "model_name")
_COUNT_COLUMNS = ("checked_rows", "failures", "failing_rows")


class IntegrityRule(NamedTuple):
    """A constraint checked against a model's full output.

    A ``key`` rule requires ``columns`` to be unique, treating nulls as equal. A ``reference`` rule requires each
    row's ``columns`` to match the ``target_columns`` of a row in ``target_model``, unless any of them is null.
    """

    rule_name: str
    test_kind: str
    model_name: str
    columns: Sequence[str]
    target_model: str | None = None
    target_columns: Sequence[str] | None = None

    @property
    def models(self) -> set[str]:
        """The models that the rule reads."""
        return (
            {self.model_name, self.target_model}
            if self.test_kind == "reference"
            else {self.model_name}
        )


_EMPLOYEE_MONTH_KEY = ("employee_id", "report_month")
_UNIQUE_KEYS = GRAINS | {
    "monthly_roster": _EMPLOYEE_MONTH_KEY,
    "roster_mart": _EMPLOYEE_MONTH_KEY,
    "attrition_mart": ("report_month", *attrition.DIMENSIONS),
    "workforce_mart": ("report_month", *workforce.DIMENSIONS),
    "compensation_mart": ("report_month", *compensation.DIMENSIONS),
    "recruiting_mart": ("report_month", *recruiting.DIMENSIONS),
    "requisition_funnel_mart": ("requisition_id",),
    "engagement_mart": ("survey_cycle", "department", "theme"),
    "performance_mart": ("employee_id", "review_cycle"),
}
_FOREIGN_KEYS = {
    "manager": ("monthly_roster", ["manager_id"], "stage_employees", ["employee_id"]),
    "manager_month": (
        "roster_mart",
        ["manager_id", "report_month"],
        "roster_mart",
        _EMPLOYEE_MONTH_KEY,
    ),
    "requisition": (
        "stage_employees",
        ["requisition_id"],
        "stage_recruiting",
        ["requisition_id"],
    ),
    "job_title": ("stage_employees", ["job_title"], "stage_comp_bands", ["job_title"]),
    "reviewee": (
        "stage_performance",
        ["employee_id"],
        "stage_employees",
        ["employee_id"],
    ),
}
STANDARD_RULES = (
    *(
        IntegrityRule(model, "key", model, columns)
        for model, columns in _UNIQUE_KEYS.items()
    ),
    *(
        IntegrityRule(name, "reference", *foreign_key)
        for name, foreign_key in _FOREIGN_KEYS.items()
    ),
)


def read_rules(spark: SparkSession, path: str) -> list[IntegrityRule]:
    """Read rules from a JSON Lines file. Missing fields default to None, which may make a rule invalid."""
    records = [
        json.loads(line)
        for line in FileSystem(spark, path).read_text(path).splitlines()
        if line.strip()
    ]
    return [
        IntegrityRule(*map(record.get, IntegrityRule._fields)) for record in records
    ]


def _select_key_parts(
    model: DataFrame | None, columns: Sequence[str] | None
) -> DataFrame | None:
    """Select ``columns`` as ``part_0``, ``part_1`` and so on, or return None if the model or any column is missing."""
    if model is None or not columns or not set(columns) <= set(model.columns):
        return None
    return model.selectExpr(
        *(f"{name} AS part_{index}" for index, name in enumerate(columns))
    )


def _check_uniqueness_by_hash(keys: DataFrame) -> DataFrame:
    """Count rows per key where the hash is duplicated. All other keys pass and collapse into one null-key row."""
    hashed = keys.withColumn("hash", F.xxhash64(*keys.columns))
    hash_counts = (
        hashed.groupBy("hash")
        .count()
        .selectExpr("if(count > 1, hash, NULL) AS hash", "count")
    )
    hash_totals = materialize(
        hash_counts.groupBy("hash").agg(*alias_columns(row_count="sum(count)"))
    )
    key_counts = (
        hashed.join(hash_totals, "hash", "left_semi")
        .groupBy(*keys.columns)
        .agg(*alias_columns(row_count="count(*)"))
    )
    unique_total = hash_totals.filter("hash IS NULL").selectExpr(
        "row_count", "false AS fails"
    )
    return union_all(
        [key_counts.withColumn("fails", F.col("row_count") > 1), unique_total]
    )


def _evaluate_rule(
    rule: IntegrityRule, models: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Return the rule's key values with their ``row_count`` and ``fails`` flag, or None if the rule is invalid."""
    source_keys = _select_key_parts(models.get(rule.model_name), rule.columns)
    if source_keys is None:
        return None
    if rule.test_kind == "key" and "report_month" in rule.columns:
        return _check_uniqueness_by_hash(source_keys)
    key_counts = source_keys.groupBy(*source_keys.columns).agg(
        *alias_columns(row_count="count(*)")
    )
    if rule.test_kind == "key":
        return key_counts.withColumn("fails", F.col("row_count") > 1)
    target_keys = _select_key_parts(models.get(rule.target_model), rule.target_columns)
    if (
        rule.test_kind != "reference"
        or target_keys is None
        or target_keys.dtypes != source_keys.dtypes
    ):
        return None
    is_orphan = " AND ".join(
        ["is_known IS NULL", *(f"{part} IS NOT NULL" for part in source_keys.columns)]
    )
    joined = key_counts.join(
        target_keys.distinct().withColumn("is_known", F.lit(True)),
        source_keys.columns,
        "left",
    )
    return joined.select(*key_counts.columns, *alias_columns(fails=is_orphan))


def _evaluate_rules(
    spark: SparkSession,
    rules: Collection[IntegrityRule],
    load_model: Callable[[str], DataFrame],
) -> list[tuple[list, DataFrame | None]]:
    model_names = [
        name
        for name in (*STAGING, *INTERMEDIATE, *MARTS)
        if any(name in rule.models for rule in rules)
    ]
    models = dict(zip(model_names, map_concurrently(spark, load_model, model_names)))
    return [
        (
            [
                F.lit(getattr(rule, name)).cast("string").alias(name)
                for name in _RULE_ID_COLUMNS
            ],
            result,
        )
        for rule, result in zip(
            rules,
            map_concurrently(spark, lambda rule: _evaluate_rule(rule, models), rules),
        )
    ]


def run_integrity_rules(
    spark: SparkSession,
    rules: Collection[IntegrityRule],
    load_model: Callable[[str], DataFrame],
) -> DataFrame:
    """Run one or more rules and return ``status``, ``checked_rows``, ``failures`` and ``failing_rows`` for each.

    ``failures`` counts distinct duplicate keys or distinct orphan references. A rule gets the status 'error'
    and null counts if its kind, a model or a column is unknown, or if its source and target columns differ
    in number or type. The remaining rules still run.
    """
    aggregations = {
        "status": "if(count_if(fails) > 0, 'fail', 'pass')",
        "checked_rows": "coalesce(sum(row_count), 0)",
        "failures": "count_if(fails)",
        "failing_rows": "coalesce(sum(row_count) FILTER (WHERE fails), 0)",
    }
    error_columns = alias_columns(
        status="'error'", **dict.fromkeys(_COUNT_COLUMNS, "bigint(NULL)")
    )
    one_row = spark.range(1, numPartitions=1)
    return union_all(
        (
            one_row.select(*id_columns, *error_columns)
            if result is None
            else result.agg(*id_columns, *alias_columns(**aggregations))
        )
        for id_columns, result in _evaluate_rules(spark, rules, load_model)
    )


def find_rule_violations(
    spark: SparkSession,
    rules: Collection[IntegrityRule],
    load_model: Callable[[str], DataFrame],
) -> DataFrame:
    """Return each duplicate key and orphan reference as a string array ``value``, with its ``row_count``.

    An invalid rule produces one row with both columns null.
    """

    def select_violations(result: DataFrame | None) -> DataFrame:
        if result is None:
            return spark.range(1, numPartitions=1).select(
                *alias_columns(value="NULL::array<string>", row_count="NULL::long")
            )
        parts = [
            F.col(part).cast("string")
            for part in result.drop("row_count", "fails").columns
        ]
        return result.filter("fails").select(
            F.array(*parts).alias("value"), "row_count"
        )

    return union_all(
        select_violations(result).select(*id_columns, "*")
        for id_columns, result in _evaluate_rules(spark, rules, load_model)
    )
