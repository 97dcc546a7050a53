"""Reports for auditing a folder of CSV files before publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starloom.operators.ordered import SortedRows, sum_before
from starloom.operators.rows import skew_aware_join
from starloom.plans.sales import CSV_FIELDS
from starloom.runtime import checkpoint_dataframe
from starloom.sources.csv_folder import CsvFolder


def file_record_counts(folder: CsvFolder) -> DataFrame:
    """Return each file's position in publishing order, its record count and the running total."""
    files = SortedRows.by(folder.files().select("file_name", "records"), "file_name")
    files = files.scan(
        files_before=sum_before("1"), records_before=sum_before("records")
    )
    return files.rows.selectExpr(
        "file_name",
        "files_before + 1 AS file_no",
        "records",
        "records_before + records AS running_total",
    )


def audit_layout(folder: CsvFolder, expected: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Audit each file for header drift, ragged records and duplicate content.

    ``copy_of`` is the first file in publishing order with the same content, or null for that first file.
    """
    ragged_counts = (
        folder.records()
        .groupBy("file_name")
        .agg(
            expr("count_if(surplus_cells < 0) AS short_records"),
            expr("count_if(surplus_cells > 0) AS long_records"),
        )
    )
    files = checkpoint_dataframe(
        folder.files()
        .join(folder.fingerprints(), "file_name", "left")
        .join(ragged_counts, "file_name", "left")
    )
    originals = files.groupBy("fingerprint").agg(F.min("file_name").alias("original"))
    joined = skew_aware_join(files, originals, ["fingerprint"]).withColumns(
        {"header": expr("coalesce(header, array())"), "expected": lit(list(expected))}
    )
    field_positions = (
        "array_remove(transform(header, name -> array_position(expected, name)), 0L)"
    )
    return joined.selectExpr(
        "file_name",
        "array_join(sort_array(array_except(expected, header)), ',') AS missing_fields",
        "array_join(sort_array(array_except(header, expected)), ',') AS unknown_fields",
        f"{field_positions} <> sort_array({field_positions}) AS reordered",
        "coalesce(short_records, 0) AS short_records",
        "coalesce(long_records, 0) AS long_records",
        "nullif(original, file_name) AS copy_of",
    )
