"""Running sums, lag and lead over groups of any size, up to a whole table.

A standard window sorts each group in a single task. Here rows are range-partitioned into slices on
the full sort key, so a large group spans many slices. Windows run within each slice, and only
groups on a slice boundary propagate a partial aggregate to the other slices.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from starloom.runtime import checkpoint_dataframe

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated per slice, defined by window, partial aggregate and combine SQL templates."""

    value: str
    window: str
    summary: str
    combine: str


def sum_before(value: str) -> SlicedWindowFunction:
    """Sum ``value`` over the preceding rows of the group, returning 0 for the first row."""
    return SlicedWindowFunction(
        value,
        window=f"sum({{value}}) OVER ({{rows}} {_PRECEDING_ROWS_FRAME})",
        summary="sum({value})",
        combine="coalesce({near}, 0) + coalesce({far}, 0)",
    )


def max_before(value: str) -> SlicedWindowFunction:
    """Get the maximum ``value`` over the preceding rows of the group."""
    return SlicedWindowFunction(
        value,
        window=f"max({{value}}) OVER ({{rows}} {_PRECEDING_ROWS_FRAME})",
        summary="max({value})",
        combine="greatest({near}, {far})",
    )


def previous(value: str) -> SlicedWindowFunction:
    """Get the last non-null ``value`` in the preceding rows of the group."""
    return SlicedWindowFunction(
        value,
        window=f"last({{value}}, true) OVER ({{rows}} {_PRECEDING_ROWS_FRAME})",
        summary="max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)",
        combine="coalesce({near}, {far})",
    )


def earliest(value: str) -> SlicedWindowFunction:
    """Get the first non-null ``value`` in the preceding rows of the group."""
    return SlicedWindowFunction(
        value,
        window=f"first({{value}}, true) OVER ({{rows}} {_PRECEDING_ROWS_FRAME})",
        summary="min_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)",
        combine="coalesce({far}, {near})",
    )


def following(value: str) -> SlicedWindowFunction:
    """Get the first non-null ``value`` in the following rows of the group."""
    return SlicedWindowFunction(
        value,
        window="lead({value}) IGNORE NULLS OVER ({rows})",
        summary="min_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)",
        combine="coalesce({near}, {far})",
    )


@dataclass(frozen=True)
class SortedRows:
    """Rows range-partitioned into consecutive slices by an ascending sort key. Construct with ``by``."""

    sliced: DataFrame
    order: tuple[str, ...]
    slices: int

    @classmethod
    def by(cls, df: DataFrame, *order: str) -> SortedRows:
        """Range-partition ``df`` by the ``order`` columns, which together must uniquely identify a row."""
        partitioned_df = df.repartitionByRange(*order).withColumn(
            "_slice", spark_partition_id()
        )
        # Range bounds are sampled, so checkpoint to give all later passes the same partitioning.
        sliced_df = checkpoint_dataframe(partitioned_df)
        return cls(sliced_df, order, sliced_df.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> SortedRows:
        return replace(self, sliced=self.sliced.where(condition))

    def select(self, *expressions: str) -> SortedRows:
        """Select the sort columns and the given SQL expressions."""
        return replace(
            self, sliced=self.sliced.selectExpr("_slice", *self.order, *expressions)
        )

    def settled(self) -> SortedRows:
        """Checkpoint a multi-slice result, which the next scan would otherwise compute three times."""
        return (
            replace(self, sliced=checkpoint_dataframe(self.sliced))
            if self.slices > 1
            else self
        )

    def scan(self, *group_cols: str, **measures: SlicedWindowFunction) -> SortedRows:
        """Add one column per measure, partitioned by ``group_cols``, which must be a prefix of the sort key."""
        if self.order[: len(group_cols)] != group_cols:
            raise ValueError(f"{group_cols} is not a prefix of the order {self.order}")
        order_by = ", ".join(self.order[len(group_cols) :])
        window_spec = (
            f"PARTITION BY {', '.join(('_slice', *group_cols))} ORDER BY {order_by}"
        )
        df = (
            self._with_other_slices(group_cols, measures)
            if self.slices > 1
            else self.sliced
        )
        measure_exprs = []
        for name, measure in measures.items():
            local_sql = measure.window.format(value=measure.value, rows=window_spec)
            cross_slice_sql = f"_far_{name}" if self.slices > 1 else "NULL"
            measure_exprs.append(
                f"{measure.combine.format(near=local_sql, far=cross_slice_sql)} AS {name}"
            )
        return replace(self, sliced=df.selectExpr(*self.sliced.columns, *measure_exprs))

    def _with_other_slices(
        self, group_cols: tuple[str, ...], measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Add ``_far_<name>``, the aggregate contributed by the same group's rows in other slices.

        Both broadcast tables have at most two rows per slice, regardless of input size.
        """
        df = self.sliced.withColumn(
            "_group", expr(f"struct({', '.join(('0', *group_cols))})")
        )
        bounds_df = df.groupBy("_slice").agg(
            expr("array(min(_group), max(_group)) AS _edges")
        )
        boundary_rows_df = df.join(broadcast(bounds_df), "_slice").where(
            "array_contains(_edges, _group)"
        )
        sort_key = f"struct({', '.join(self.order)})"
        window_spec = "PARTITION BY _group ORDER BY _slice"
        partial_aggs, cross_slice_exprs = [], []
        for name, measure in measures.items():
            partial_sql = measure.summary.format(value=measure.value, order=sort_key)
            partial_aggs.append(expr(f"{partial_sql} AS _own_{name}"))
            cross_slice_sql = measure.window.format(
                value=f"_own_{name}", rows=window_spec
            )
            cross_slice_exprs.append(f"{cross_slice_sql} AS _far_{name}")
        aggregates_df = boundary_rows_df.groupBy("_slice", "_group").agg(*partial_aggs)
        aggregates_df = aggregates_df.selectExpr("_slice", "_group", *cross_slice_exprs)
        return df.join(broadcast(aggregates_df), ["_slice", "_group"], "left")


def with_rank(
    df: DataFrame, rank_col: str, score_col: str, unique_col: str, *group_cols: str
) -> DataFrame:
    """Add ``rank_col``, the rank by descending ``score_col`` within each group, with gaps after ties.

    ``unique_col`` must be unique within a group so that large ties can also be split across slices.
    """
    ordered = SortedRows.by(
        df.withColumn("_falling", -col(score_col)), *group_cols, "_falling", unique_col
    )
    running_counts = ordered.scan(*group_cols, _ahead=sum_before("1"))
    running_counts = running_counts.scan(*group_cols, "_falling", _tied=sum_before("1"))
    return running_counts.rows.selectExpr(
        *df.columns, f"_ahead - _tied + 1 AS {rank_col}"
    )
