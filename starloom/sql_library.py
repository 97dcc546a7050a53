"""DuckDB reference queries that define the expected output of the Spark jobs in tests.

Each query is stored in the ``sql`` folder next to its job and reads data folder tables by name. The
queries are handwritten and share nothing with the Spark code, not even the table definitions.
``{{name}}`` includes another file containing common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{statement(match[1])}", sql)
