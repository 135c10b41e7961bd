"""What each query must return, stated a second time in DuckDB SQL. The tests compare the two.

A statement reads views that are named like the tables, and may use the shared terms in
``definitions.sql``. ``result_of(name)`` stands for another statement. Columns that a query leaves
open, such as new ids, are not stated.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read(name: str) -> str:
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"result_of\((\w+)\)", lambda other: f"(\n{_read(other[1])})", text)


def with_definitions(select: str) -> str:
    """A complete statement from a ``SELECT`` that uses the shared terms."""
    return f"{_read('definitions')}\nSELECT * FROM (\n{select}\n)"


def expected_sql(query: str) -> str:
    """The complete statement for the query of this name."""
    return with_definitions(_read(query))
