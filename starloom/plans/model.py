"""Schema definitions for mapping records of string fields to keyed tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A raw string field, with its name and data type after casting."""

    name: str
    typed_name: str
    data_type: str = "string"
    empty_is_invalid: bool = False

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"


@dataclass(frozen=True)
class TableColumn:
    """A table column, with its source field and optional maximum length in code points."""

    name: str
    field: Field
    max_length: int | None = None

    @property
    def data_type(self) -> str:
        return self.field.data_type


@dataclass(frozen=True)
class Table:
    """A table with one row per key. Each input record produces one candidate row for it."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[TableColumn, ...]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key_columns(self) -> list[TableColumn]:
        return [column for column in self.columns if column.name in self.keys]

    @property
    def attributes(self) -> list[str]:
        """Names of the non-key columns, in schema order."""
        return [name for name in self.column_names if name not in self.keys]

    @property
    def fields(self) -> list[Field]:
        return [column.field for column in self.columns]

    def schema(self, *names: str) -> str:
        """Return the Spark DDL schema for the given columns, or for all columns by default."""
        types = {column.name: column.data_type for column in self.columns}
        return ", ".join(f"{name} {types[name]}" for name in names or types)
