"""The warehouse interface used to load the star schema, and its Parquet implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Generic, TypeVar
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.plans.model import Table
from starloom.plans.sales import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, STAR_TABLES
from starloom.runtime import run_concurrently
from starloom.storage.folder import Folder, Token
from starloom.storage.keyed_table import KeyedTable, Snapshot, UpsertResult

# A load flushes as soon as it has this many rows.
FLUSH_ROWS = 500

SALES_JOIN_TABLES = (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT)

# The implementation-specific result type of an upsert.
Receipt = TypeVar("Receipt")


class Warehouse(ABC, Generic[Receipt]):
    """Six keyed tables that accept last-write-wins upserts."""

    spark: SparkSession
    # Whether upserts must be applied in arrival order because the tables do not store positions.
    needs_order = False
    position_type = "bigint"

    @abstractmethod
    def create(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""

    @abstractmethod
    def reset(self, cascade: bool = False) -> None:
        """Drop the six tables if they exist and recreate them empty. Stop running loads first.

        In a database, dependent views block the reset unless ``cascade`` is set to drop them too.
        """

    def expect_positions(self, data_type: str) -> None:
        """Prepare for upserts with the given position type, or raise if it is unsupported."""
        if data_type != "bigint":
            raise ValueError(
                f"this warehouse orders rows by one whole number, not by {data_type}"
            )

    @abstractmethod
    def restore(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Recreate the named tables from the given rows, which any later upsert can overwrite."""

    @abstractmethod
    def forget_positions(self) -> None:
        """Keep all rows but clear their positions, so any later upsert wins. Stop running loads first.

        Positions are only comparable within a topic, so call this before switching topics.
        """

    @abstractmethod
    def generation(self) -> str:
        """Return an ID that changes whenever a table is created or its positions are cleared.

        Loads store their checkpoints under this ID, so after a reset they start from the earliest message.
        """

    @abstractmethod
    def upsert(self, table: Table, rows: DataFrame) -> Receipt:
        """Upsert rows with unique keys and a position. Existing rows with a later position take precedence."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the current rows of a table."""

    def count_rows(self) -> dict[str, int]:
        """Return the row count of each table."""
        table_dfs = self.read_star()
        return dict(
            zip(
                table_dfs,
                run_concurrently(self.spark, [df.count for df in table_dfs.values()]),
            )
        )

    def read_star(self) -> dict[str, DataFrame]:
        """Return all six tables by name. Facts are written last and read first, so are never ahead of dimensions."""
        table_dfs = {table.name: self.read(table) for table in reversed(STAR_TABLES)}
        return {table.name: table_dfs[table.name] for table in STAR_TABLES}

    def read_first_sales(self, count: int) -> list[DataFrame]:
        """Return facts, customers and products covering at least the ``count`` joined sales with the lowest IDs."""
        return [self.read(table) for table in SALES_JOIN_TABLES]


def _build_annotated_schema(table: Table) -> StructType:
    """Build the table schema with key flags and length limits as column metadata, which Parquet preserves."""
    schema = StructType.fromDDL(table.schema())
    for field, column in zip(schema, table.columns):
        length_metadata = {"max_length": column.max_length} if column.max_length else {}
        field.metadata = {"is_key": column.name in table.keys, **length_metadata}
    return schema


class ParquetWarehouse(Warehouse[UpsertResult]):
    """A Parquet-backed warehouse with one subfolder per table."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self._folder = folder
        self._generation = Token(folder / "_generation")
        self._position_types = folder / "_position_type"
        self._open_tables()

    def _open_tables(self) -> None:
        type_markers = self._position_types.names()
        self.position_type = (
            unquote(type_markers[-1].partition("-")[2]) if type_markers else "bigint"
        )
        self.tables = {
            t.name: KeyedTable(
                self._folder / t.name,
                _build_annotated_schema(t),
                t.keys,
                position_type=self.position_type,
            )
            for t in STAR_TABLES
        }

    def expect_positions(self, data_type: str) -> None:
        """Accept any orderable position type and persist it in a marker folder name for readers."""
        if data_type != self.position_type:
            if any(table.has_positions() for table in self.tables.values()):
                raise ValueError(
                    f"the rows are ordered by {self.position_type}, not by {data_type}; rebase them first"
                )
            (
                self._position_types
                / f"{len(self._position_types.names()):06d}-{quote(data_type)}"
            ).make()
            self._open_tables()

    def create(self) -> None:
        missing_tables = [
            table
            for table in STAR_TABLES
            if not self.tables[table.name].versions.current()
        ]
        if missing_tables:
            self._recreate(missing_tables)

    def reset(self, cascade: bool = False) -> None:
        self._recreate(STAR_TABLES)

    def unused_folders(self) -> list[Folder]:
        """Return folders superseded by resets and compactions. They can be deleted once no reader needs them."""
        return [
            folder
            for table in self.tables.values()
            for folder in table.versions.unused()
        ]

    def _recreate(self, tables: Sequence[Table]) -> None:
        # Renew the generation first, so a crash between these steps causes reprocessing rather than data loss.
        self._generation.renew()
        run_concurrently(
            self.spark, [self.tables[table.name].clear for table in tables]
        )

    def restore(self, table_dfs: Mapping[str, DataFrame]) -> None:
        self._generation.renew()
        restore_tasks = [
            partial(self.tables[name].replace, df) for name, df in table_dfs.items()
        ]
        run_concurrently(self.spark, restore_tasks)

    def forget_positions(self) -> None:
        self.restore(self.read_star())

    def generation(self) -> str:
        return self._generation.current()

    def upsert(self, table: Table, rows: DataFrame) -> UpsertResult:
        return self.tables[table.name].upsert(rows)

    def _snapshot(self, table: Table) -> Snapshot:
        snapshot = self.tables[table.name].snapshot()
        if not snapshot.versions:
            raise FileNotFoundError(
                f"there is no table at {snapshot.table.folder.path}"
            )
        return snapshot

    def read(self, table: Table) -> DataFrame:
        return self._snapshot(table).read()

    def stored_schema(self, table: Table) -> StructType:
        """Return the schema stored in the table's files, including key and length metadata."""
        oldest_version = self._snapshot(table).versions[0]
        return (
            self.spark.read.parquet(oldest_version.folder.path)
            .select(table.column_names)
            .schema
        )
