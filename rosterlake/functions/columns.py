"""Helpers for building column expressions and select lists."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression or column name to a Column; return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each Column or SQL expression with its keyword argument name."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def build_select_exprs(names: Iterable[str], **derived: Expression) -> list[Expression]:
    """Build a select list in ``names`` order, computing the columns in ``derived`` and passing the rest through."""
    derived_columns = dict(zip(derived, alias_columns(**derived)))
    return [derived_columns.get(name, name) for name in names]


def build_select_sql(names: Iterable[str], **derived: str) -> list[str]:
    """Build the same select list as ``build_select_exprs``, as SQL strings."""
    return [f"{derived[name]} AS {name}" if name in derived else name for name in names]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return alias_columns(**{name: f"sum({name})" for name in names})


def _map_sql(mapping: Mapping[str, str | int]) -> str:
    entries = ", ".join(f"{key!r}, {value!r}" for key, value in mapping.items())
    return f"map({entries})"


def map_lookup(key: Expression, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``key`` in a literal ``mapping``, returning null if it is not found."""
    return F.try_element_at(F.expr(_map_sql(mapping)), as_column(key))


def map_lookup_sql(key: str, mapping: Mapping[str, str | int]) -> str:
    """Return the SQL expression for ``map_lookup``."""
    return f"try_element_at({_map_sql(mapping)}, {key})"


def bucket(
    value: Expression, upper_bounds: Mapping[int, str], overflow_label: str
) -> Column:
    """Label ``value`` by the first inclusive upper bound it falls within, else ``overflow_label``; null stays null."""
    value = as_column(value)
    label = F.when(value > max(upper_bounds), overflow_label)
    for bound, name in upper_bounds.items():
        label = label.when(value <= bound, name)
    return label


def explode_rows(*rows: Mapping[str, str]) -> Column:
    """Explode each input row into ``rows``, which must map the same field names, in the same order, to SQL."""
    structs = (
        f"struct({', '.join(f'{sql} AS `{name}`' for name, sql in row.items())})"
        for row in rows
    )
    return F.expr(f"inline(array({', '.join(structs)}))")
