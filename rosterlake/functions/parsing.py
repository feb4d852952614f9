"""Parsers for string fields in source system exports. Malformed input returns null instead of raising.

Each parser is defined as a SQL expression, so catalog views and jobs share the same parsing logic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate the format first: Spark's built-in parsers also accept signed years, 'NaN', '1d' and similar.
_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SCORE_PATTERN = r"^\+?0*[1-5]\z"


def parse_date_sql(text: str) -> str:
    """Return the SQL expression for ``parse_date``."""
    return f"CASE WHEN trim({text}) RLIKE r'{_DATE_PATTERN}' THEN try_to_date(trim({text}), 'M/d/yyyy') END"


def parse_money_sql(text: str) -> str:
    """Return the SQL expression for ``parse_money``."""
    cleaned = f"trim(translate({text}, '$,', ''))"
    amount = f"try_cast({cleaned} AS double)"
    return f"CASE WHEN {cleaned} RLIKE r'{_NUMBER_PATTERN}' AND abs({amount}) < double('inf') THEN {amount} END"


def parse_rating_sql(score: str) -> str:
    """Return the SQL expression for ``parse_rating``."""
    return f"CASE WHEN trim({score}) RLIKE r'{_SCORE_PATTERN}' THEN 6 - try_cast(trim({score}) AS bigint) END"


def parse_date(text: str) -> Column:
    """Parse an ``M/d/yyyy`` date, with or without zero padding, ignoring surrounding spaces."""
    return F.expr(parse_date_sql(text))


def parse_money(text: str) -> Column:
    """Parse an amount such as ``$91,500.00`` as a finite double."""
    return F.expr(parse_money_sql(text))


def parse_rating(score: str) -> Column:
    """Parse the review tool's score (1 is best) and invert it to a rating from 1 to 5 (5 is best)."""
    return F.expr(parse_rating_sql(score))
