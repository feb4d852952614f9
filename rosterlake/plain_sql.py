"""DuckDB reference SQL for each query, used by the tests to validate the Spark jobs.

The statements are stored in each package's ``sql`` directory. They favour clarity over scalability
and reference one another by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# SQL macros that take a single column, such as ``read_date(hire_date)``.
_MACROS = {
    "read_date": """CASE WHEN regexp_full_match($1, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
        AND $1 NOT LIKE '%/0000%' THEN try_strptime(trim($1), '%m/%d/%Y')::DATE END""",
    "read_money": """CASE WHEN regexp_full_match(translate($1, '$,', ''),
        ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(translate($1, '$,', '') AS DOUBLE))
        THEN try_cast(translate($1, '$,', '') AS DOUBLE) END""",
    "read_rating": "CASE WHEN regexp_full_match($1, ' *[+]?0*[1-5] *') THEN 6 - $1::BIGINT END",
    "month_of": "date_trunc('month', $1)::DATE",
    "quarter_of": "(year($1) || ' Q' || quarter($1))",
    "level_group_of": """CASE WHEN $1 SIMILAR TO 'P[1-3]' THEN 'Junior IC'
        WHEN $1 SIMILAR TO 'P[4-6]' THEN 'Senior IC' WHEN $1 SIMILAR TO 'M[12]' THEN 'Manager'
        WHEN $1 SIMILAR TO 'M[34]' THEN 'Director'
        WHEN $1 SIMILAR TO 'E[1-6]' THEN 'Senior Leadership' END""",
    "stage_rank_of": """list_position(['Applied', 'Recruiter Screen', 'Phone Screen', 'Technical',
        'Onsite', 'Offer', 'Hired'], $1)""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def parts(name: str) -> dict[str, str]:
    """Return the statement ``name`` and its dependencies in topological order, with macros expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    resolved: dict[str, str] = {}
    for table in _TABLE_REFERENCE_PATTERN.findall(sql):
        if table in _SQL_FILES and table not in resolved:
            resolved |= parts(table)
    resolved[name] = _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].replace("$1", match[2]), sql
    )
    return resolved


def statement(name: str) -> str:
    """Build the statement ``name`` as a single query over the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in parts(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
