"""Reference implementations of the queries in DuckDB SQL, used by tests to compute expected results.

Each query's SQL is in a ``.sql`` file of the same name next to its module. It can use the tables in ``shared.sql``
and the macros below. An optional first line ``-- open: a, b`` lists columns that SQL can't reproduce, such as
surrogate keys and estimates; the statement omits those columns.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

# DuckDB divides decimals as doubles, so exact quotients use integer arithmetic on values scaled by one million.
_RATIO_SQL = (
    "((sign({0}) * sign({1}) * ((200 * millionths({0}) + millionths({1})) // nullif(2 * millionths({1}), 0)))"
    "::DECIMAL(24,0) * 0.01)::DECIMAL(24,2)"
)

# Expanded in this order. Arguments can't contain top-level commas or parentheses nested more than three deep.
_SQL_MACROS = {
    "growth": "pct({0} - {1}, {1})",
    "pct": "ratio(100 * ({0}), {1})",
    "ratio": _RATIO_SQL,
    "millionths": "(abs({0})::DECIMAL(38,6) * 1000000)::HUGEINT",
    "total": "round(sum({0}), 2)::DECIMAL(24,2)",
    "half_even": "(CASE WHEN abs({0} * 1000) % 20 = 5 THEN trunc({0}, 2) ELSE round({0}, 2) END)::DECIMAL(12,2)",
    "iso_day": r"(CASE WHEN regexp_full_match({0}, '(19|20)\d\d-\d\d-\d\d') THEN try_cast({0} AS DATE) END)",
    "tidy": "nullif(trim({0}, ' '), '')",
}
_MACRO_ARG_PATTERN = r"((?:[^(),]|\((?:[^()]|\((?:[^()]|\([^()]*\))*\))*\))+)"


class Spec(NamedTuple):
    sql: str
    open_columns: list[str]


def _expand_macros(sql: str) -> str:
    for name, template in _SQL_MACROS.items():
        call_pattern = rf"\b{name}\({_MACRO_ARG_PATTERN}(?:,\s*{_MACRO_ARG_PATTERN})?\)"
        sql = re.sub(
            call_pattern,
            lambda match, template=template: template.format(*match.groups()),
            sql,
        )
    return sql


def get_spec(query: Callable) -> Spec | None:
    """Return a query's reference SQL as a single statement over the input tables, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    query_sql = path.read_text()
    shared_sql = Path(__file__).with_name("shared.sql").read_text()
    open_match = re.match(r"-- open: (.*)", query_sql)
    return Spec(
        _expand_macros(f"{shared_sql}SELECT * FROM (\n{query_sql})"),
        open_match[1].split(", ") if open_match else [],
    )
