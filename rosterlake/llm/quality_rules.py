"""Filter texts with a cascade of quality rules that short-circuits on the first rejection.

A sample is profiled to find the cost of each measure and which rules reject which texts. Rules are then
ordered greedily by their rejection rate on the remaining texts per nanosecond of marginal cost. Measures
already computed for an earlier rule add no cost. The order affects performance, never which texts are kept.

A cascade is a chain of projections in which each measure is computed at most once, and only for texts that
reach a rule that depends on it. It uses only native Spark expressions and never shuffles the texts.
"""

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import unique_column_name, with_struct_fields
from rosterlake.llm.quality_measures import MEASURES, RULES

_CONTENT_SQL = "coalesce(text, '') AS content"
_NANO_TIME_SQL = "bigint(java_method('java.lang.System', 'nanoTime'))"


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its rejection rate among the texts that reach it and its marginal cost per text."""

    rule: str
    condition: str
    rejected_share: float
    nanoseconds: float


class RuleCascade(NamedTuple):
    """Rules in evaluation order, and the measures they may reference."""

    steps: list[CascadeStep]
    measures: Mapping[str, str]


def _resolve_required_measures(
    sql: str, measures: Mapping[str, str], computed: Collection[str] = ()
) -> list[str]:
    """Return the measures that ``sql`` transitively depends on, in dependency order, excluding ``computed``."""
    referenced = set(re.findall(r"\w+", sql))
    for name in reversed(list(measures)):
        if name in referenced:
            referenced.update(re.findall(r"\w+", measures[name]))
    return [name for name in measures if name in referenced and name not in computed]


def _profile_rules(
    sample: DataFrame, rules: Mapping[str, str], measures: Mapping[str, str]
) -> tuple[Counter, dict, dict]:
    """Return text counts per set of rejecting rules, and the mean cost in nanoseconds of each measure and rule."""
    rule_exprs = {
        f"_rejects_{index}": f"({condition}) IS TRUE"
        for index, condition in enumerate(rules.values())
    }
    timed_exprs = {
        name: measures[name]
        for name in _resolve_required_measures(" ".join(rules.values()), measures)
    } | rule_exprs
    profiled = sample.selectExpr(_CONTENT_SQL)
    for name, sql in timed_exprs.items():
        profiled = profiled.selectExpr(
            "*",
            f"{_NANO_TIME_SQL} AS _before_{name}",
            f"{sql} AS {name}",
            f"{_NANO_TIME_SQL} AS _after_{name}",
        )
    cost_aggs = alias_columns(
        **{
            f"_cost_{name}": f"sum(_after_{name} - _before_{name})"
            for name in timed_exprs
        }
    )
    groups = (
        profiled.groupBy(*rule_exprs)
        .agg(F.count("*").alias("_texts"), *cost_aggs)
        .collect()
    )
    outcome_counts = Counter(
        {frozenset(compress(rules, row)): row["_texts"] for row in groups}
    )
    costs = {
        name: max(
            sum(row[f"_cost_{name}"] for row in groups)
            / max(outcome_counts.total(), 1),
            1.0,
        )
        for name in timed_exprs
    }
    return (
        outcome_counts,
        costs,
        {rule: costs[name] for rule, name in zip(rules, rule_exprs)},
    )


def order_rules(
    rules: Mapping[str, str],
    measures: Mapping[str, str],
    outcome_counts: Mapping[frozenset, int],
    measure_costs: Mapping[str, float],
    rule_costs: Mapping[str, float],
) -> list[CascadeStep]:
    """Order rules greedily by rejection rate per unit cost, breaking ties by lower cost and then input order.

    ``outcome_counts`` maps each set of rules to the number of sampled texts rejected by exactly that set.
    """
    steps = []
    computed = set()
    remaining_rules = dict(rules)
    while remaining_rules:
        num_remaining_texts = max(sum(outcome_counts.values()), 1)
        candidates = [
            CascadeStep(
                rule,
                condition,
                sum(
                    count
                    for failed_rules, count in outcome_counts.items()
                    if rule in failed_rules
                )
                / num_remaining_texts,
                rule_costs[rule]
                + sum(
                    measure_costs[name]
                    for name in _resolve_required_measures(
                        condition, measures, computed
                    )
                ),
            )
            for rule, condition in remaining_rules.items()
        ]
        steps.append(
            best := min(
                candidates,
                key=lambda step: (
                    -step.rejected_share / step.nanoseconds,
                    step.nanoseconds,
                ),
            )
        )
        computed.update(
            _resolve_required_measures(remaining_rules.pop(best.rule), measures)
        )
        outcome_counts = {
            failed_rules: count
            for failed_rules, count in outcome_counts.items()
            if best.rule not in failed_rules
        }
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    measures: Mapping[str, str] = MEASURES,
    *,
    sample_rows: int = 4000,
) -> RuleCascade:
    """Profile ``rules`` on a random sample of about ``sample_rows`` untruncated texts and order them.

    A rule is a SQL rejection predicate over ``measures`` and ``content``; a null result does not reject.
    If ``docs`` is empty, the rules that depend on the fewest measures come first.
    """
    if not rules:
        raise ValueError("a cascade needs at least one rule")
    texts = docs.select("text")
    sample = texts.sample(min(sample_rows / max(texts.count(), 1), 1.0), seed=0)
    return RuleCascade(
        order_rules(rules, measures, *_profile_rules(sample, rules, measures)), measures
    )


def apply_quality_rules(
    docs: DataFrame, cascade: RuleCascade, report: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the cascade on each full text, adding ``kept``, ``rejected_by`` and the measures in ``report``.

    ``rejected_by`` is the first rule in the cascade that rejects the text. Reported measures are computed
    for every row. Null text is treated as empty. Only ``text`` is evaluated, so identical texts get the
    same result, and duplicate rows and nulls in other columns are allowed. Existing columns with the
    output names are replaced and all others are preserved. Empty input produces empty output.
    """
    measures = cascade.measures
    output_columns = [*report, "kept", "rejected_by"]
    evaluated = docs.selectExpr(
        "struct(*) AS _row", _CONTENT_SQL, "string(NULL) AS rejected_by"
    )
    for name in _resolve_required_measures(" ".join(report), measures):
        evaluated = evaluated.withColumn(name, F.expr(measures[name]))
    for step in cascade.steps:
        for name in _resolve_required_measures(
            step.condition, measures, evaluated.columns
        ):
            evaluated = evaluated.withColumn(
                name, F.when(F.isnull("rejected_by"), F.expr(measures[name]))
            )
        evaluated = evaluated.withColumn(
            "rejected_by",
            F.coalesce("rejected_by", F.when(F.expr(step.condition), step.rule)),
        )
    struct_name = unique_column_name(docs, "_verdict")
    result = evaluated.withColumn("kept", F.isnull("rejected_by")).select(
        "_row.*", F.struct(*output_columns).alias(struct_name)
    )
    return with_struct_fields(result, F.col(struct_name), output_columns).drop(
        struct_name
    )


def drop_low_quality(docs: DataFrame, cascade: RuleCascade) -> DataFrame:
    """Return the documents that pass every rule, with all columns unchanged."""
    return (
        apply_quality_rules(docs.select("text", F.struct("*").alias("row")), cascade)
        .filter("kept")
        .select("row.*")
    )
