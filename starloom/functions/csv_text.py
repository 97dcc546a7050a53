"""Expressions that split CSV text into records and cells.

A quote opens a quoted section only at the start of a cell; inside it, quotes are escaped by doubling.
Quotes anywhere else are literal characters, and backslashes are always literal.
"""

from __future__ import annotations

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_BODY}"?)?+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_CELL}(?:,{_CELL})*+"


def split_records_sql(text: str) -> str:
    """Build SQL that splits complete, LF-terminated lines into records, skipping blank ones."""
    return rf"regexp_extract_all({text}, r'{_RECORD}', 0)"


def has_unclosed_quote_sql(record: str) -> str:
    """Build SQL that detects an unclosed quote, which makes the record include the final newline."""
    return rf"coalesce(endswith({record}, '\n'), false)"


def split_cells_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted cells. Empty cells remain empty strings."""
    quoted = rf"""replace(regexp_extract(cell, r'^"({_QUOTED_BODY})', 1), '""', '"')"""
    trailing = rf"""regexp_replace(cell, r'^"{_QUOTED_BODY}"?', '')"""
    unquoted = f"""IF(startswith(cell, '"'), {quoted} || {trailing}, cell)"""
    cells = f"regexp_extract_all(',' || {record}, r',({_CELL})', 1)"
    return f"""IF(contains({record}, '"'), transform({cells}, cell -> {unquoted}), split({record}, ','))"""
