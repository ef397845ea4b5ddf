"""Streaming jobs for customer changes, invoices and payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.frames import collect_distinct_dates
from meterlake.operators.receivables import LAST_PAYMENT_DAY, timely_payments
from meterlake.plans.customer_history import merge_changes, store_history
from meterlake.plans.suppression import drop_suppressed
from meterlake.session import materialize
from meterlake.sources.lakehouse import TableChange, Lakehouse
from meterlake.sources.tables import (
    CUSTOMERS,
    DIM_CUSTOMER,
    LIVE_INVOICES,
    LIVE_MATCHES,
    LIVE_PAYMENTS,
    Table,
)
from meterlake.streaming.batches import plan_append, get_or_read_table, start_stream


def track_customer_history(
    lake: Lakehouse,
    changes_df: DataFrame,
    customers_df: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of changes into the customer dimension, with no limit on backdating."""

    def merge_batch(batch_df: DataFrame, _: int) -> list[TableChange]:
        """Merge the batch and return no pending changes, since the merge is idempotent and commits itself."""
        merge_changes(
            lake,
            get_or_read_table(lake, CUSTOMERS, customers_df),
            materialize(batch_df, "batch"),
        )
        return []

    if not lake.exists(DIM_CUSTOMER):
        store_history(lake, get_or_read_table(lake, CUSTOMERS, customers_df))
    return start_stream(
        lake, "track_customer_history", changes_df, merge_batch, interval
    )


def match_payments(
    lake: Lakehouse,
    invoices_df: DataFrame,
    payments_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Match invoices to payments made within the payment terms, regardless of arrival order.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state. Both sides
    are stored in tables instead, and each batch reads only the partitions within the payment window of its dates.
    """
    invoice_events_df = invoices_df.selectExpr(
        "invoice_id", "account_id", "amount_pence", "issued_date"
    )
    payment_events_df = payments_df.selectExpr(
        "payment_id", "invoice_id", "account_id", "amount_pence", "paid_date"
    )
    events = invoice_events_df.unionByName(
        payment_events_df, allowMissingColumns=True
    ).filter("invoice_id IS NOT NULL")
    return start_stream(
        lake, "match_payments", events, partial(_plan_payment_matches, lake), interval
    )


def _plan_payment_matches(
    lake: Lakehouse, events: DataFrame, batch_id: int
) -> list[TableChange]:
    batch_df = materialize(
        drop_suppressed(lake, LIVE_PAYMENTS, events.distinct()), "batch"
    )
    dates_df = batch_df.select("issued_date", "paid_date").distinct()

    def read_candidate_partitions(
        table: Table, other_date_col: str, offset_days: int
    ) -> DataFrame:
        """Read partitions in the payment window of the other side's dates, plus this side's dates for deduplication."""
        partition_col = table.partition_by
        dates_expr = f"explode(coalesce(sequence({other_date_col}, {other_date_col} + {offset_days}), array({partition_col}))) AS date"
        return lake.read_or_empty(
            table,
            collect_distinct_dates(
                dates_df.selectExpr(dates_expr).filter("year(date) BETWEEN 1 AND 9999")
            ),
        )

    existing_invoices_df = read_candidate_partitions(
        LIVE_INVOICES, "paid_date", -LAST_PAYMENT_DAY
    )
    existing_payments_df = read_candidate_partitions(
        LIVE_PAYMENTS, "issued_date", LAST_PAYMENT_DAY
    )
    new_invoices_df = batch_df.filter("issued_date IS NOT NULL").join(
        existing_invoices_df, "invoice_id", "anti"
    )
    new_payments_df = batch_df.filter("paid_date IS NOT NULL").join(
        existing_payments_df, "payment_id", "anti"
    )
    all_invoices_df = existing_invoices_df.unionByName(
        new_invoices_df, allowMissingColumns=True
    )
    matches_df = timely_payments(all_invoices_df, new_payments_df).union(
        timely_payments(new_invoices_df, existing_payments_df)
    )

    outputs = {
        LIVE_INVOICES: new_invoices_df,
        LIVE_PAYMENTS: new_payments_df,
        LIVE_MATCHES: matches_df,
    }
    return [plan_append(lake, table, df, batch_id) for table, df in outputs.items()]
