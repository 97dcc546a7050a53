"""Customer sessionization that handles arbitrarily late records.

Spark's session windows either need a watermark, which drops late records, or re-emit every
session in every batch. Instead, each batch is merged into the stored sessions that belong to
the same customers and overlap the same dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from starloom.operators.lookup import KeyStats
from starloom.operators.typed import POSITION_COLUMN, cast_feed
from starloom.plans.sales import fields
from starloom.storage.folder import Folder
from starloom.storage.keyed_table import KeyedTable
from starloom.streaming.views import ViewJob

SESSION_GAP_MINUTES = 30


class CustomerSessions(ViewJob):
    """Groups each customer's records into sessions, starting a new one when inactivity exceeds the gap."""

    keys = ("customer_id", "session_start")
    schema = (
        "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "records bigint, first_arrival_no bigint, first_day date, last_day date"
    )
    is_live = "records > 0"
    sorted_by = ("first_day", "customer_id")
    source_fields = fields("sale_customer_id")

    def __init__(self, state: Folder, gap_minutes: int = SESSION_GAP_MINUTES):
        super().__init__(state)
        self._gap = f"INTERVAL {gap_minutes} MINUTES"
        self._seen = KeyedTable(
            state / "seen",
            "arrival_no bigint, customer_id bigint, sent_at timestamp_ntz",
            ["arrival_no"],
        )
        self.tables.append(self._seen)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        typed_df = cast_feed(
            source_df, self.source_fields, keep=("arrival_no", "sent_at")
        )
        return typed_df.select(
            "arrival_no", "customer_id", "sent_at", POSITION_COLUMN
        ).dropna()

    def _spans(self, records_df: DataFrame) -> DataFrame:
        """Pre-aggregate records into one span per customer and gap-sized time bucket.

        Records in the same bucket always share a session. This limits skew: the downstream window
        functions see at most one new row per bucket, however many records a customer has.
        """
        time_bucket = expr(
            f"(sent_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {self._gap} AS slot"
        )
        spans_df = records_df.groupBy("customer_id", time_bucket).agg(
            expr("min(sent_at) AS session_start"),
            expr("max(sent_at) AS session_end"),
            expr("count(*) AS records"),
            expr("min(arrival_no) AS first_arrival_no"),
        )
        return spans_df.drop("slot")

    def _assigned(self, spans_df: DataFrame) -> DataFrame:
        """Add ``opens`` (whether the span starts a session) and ``opened_at`` (its session's start time)."""
        window = Window.partitionBy("customer_id").orderBy("session_start", "is_stored")
        previous_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = col("session_start") > previous_max_end + expr(self._gap)
        spans_df = spans_df.withColumn("opens", coalesce(exceeds_gap, lit(True)))
        return spans_df.withColumn(
            "opened_at", expr("max(IF(opens, session_start, NULL))").over(window)
        )

    def _merged(
        self, new_spans_df: DataFrame, stored_sessions_df: DataFrame
    ) -> DataFrame:
        """Return the sessions created or extended by new spans, plus tombstones for those merged into others.

        The first span of a session carries the aggregates for the whole session. A stored session
        that is merged into an earlier one is written with zero records, which marks it as deleted.
        """
        spans_df = stored_sessions_df.unionByName(
            new_spans_df, allowMissingColumns=True
        )
        spans_df = self._assigned(
            spans_df.selectExpr("*", f"{POSITION_COLUMN} IS NOT NULL AS is_stored")
        )
        over_session = "OVER (PARTITION BY customer_id, opened_at)"
        merged_df = spans_df.selectExpr(
            "customer_id",
            "session_start",
            f"max(session_end) {over_session} AS session_end",
            f"IF(opens, sum(records) {over_session}, 0) AS records",
            f"min(first_arrival_no) {over_session} AS first_arrival_no",
            f"opens AND bool_or(NOT is_stored) {over_session} AS has_grown",
            "is_stored AND session_start > opened_at AS is_absorbed",
        )
        return merged_df.where("has_grown OR is_absorbed").drop(
            "has_grown", "is_absorbed"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_result = self._seen.upsert(batch_df.distinct(), batch_id)
        duplicates_df = upsert_result.before.lookup(
            upsert_result.rows.select("arrival_no")
        )
        new_spans_df = self._spans(
            upsert_result.rows.join(duplicates_df, "arrival_no", "anti")
        )
        merged_df = self._merged(new_spans_df, self._sessions_near(upsert_result.rows))
        updates_df = merged_df.selectExpr(
            "*", "date(session_start) AS first_day", "date(session_end) AS last_day"
        )
        self._update(updates_df, batch_id)

    def _sessions_near(self, records_df: DataFrame) -> DataFrame:
        """Return the stored sessions these records could extend. A session's date range never shrinks."""
        days_expr = f"explode(sequence(date(sent_at - {self._gap}), date(sent_at + {self._gap}))) AS day"
        overlaps_days = KeyStats.of(records_df.selectExpr(days_expr)).overlaps(
            "first_day", "last_day"
        )
        return self._view.snapshot().lookup(
            records_df.select("customer_id"), overlaps_days
        )

    def read(self) -> DataFrame:
        return super().read().drop("first_day", "last_day")
