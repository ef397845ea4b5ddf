"""Connect each streaming job to its source files and the reference tables of a loaded lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import conform
from meterlake.plans.redelivery import exclude_loaded_files
from meterlake.sources import feeds
from meterlake.sources.deliveries import stream_feed
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.tables import LOADED_FILES_BY_FEED
from meterlake.streaming import accounts, readings


def _read_main_stream(lake: Lakehouse, source: str) -> DataFrame:
    return conform.conform_schema(
        stream_feed(lake.spark, source, feeds.READINGS), conform.MAIN_FORMAT
    )


def _read_combined_stream(lake: Lakehouse, source: str) -> DataFrame:
    main_df, drift_df = (
        stream_feed(lake.spark, source, feed)
        for feed in (feeds.READINGS, feeds.READINGS_DRIFT)
    )
    return conform.conform_readings(main_df, drift_df)


def _start_ingestion(
    lake: Lakehouse, source: str, interval: str | None
) -> StreamingQuery:
    return readings.ingest_readings(
        lake, stream_feed(lake.spark, source, feeds.READINGS), interval
    )


def _start_deduplication(
    lake: Lakehouse, source: str, interval: str | None
) -> StreamingQuery:
    return readings.deduplicate_readings(
        lake, _read_main_stream(lake, source), interval
    )


def _start_validation(
    lake: Lakehouse, source: str, interval: str | None
) -> StreamingQuery:
    return readings.validate_arrivals(
        lake, _read_combined_stream(lake, source), interval=interval
    )


def _start_daily_consumption(
    lake: Lakehouse, source: str, interval: str | None
) -> StreamingQuery:
    """Start the daily consumption stream, skipping only the files already merged by batch loads."""
    lake.recover(*LOADED_FILES_BY_FEED.values())
    main_df, drift_df = (
        exclude_loaded_files(lake, feed, stream_feed(lake.spark, source, feed))
        for feed in LOADED_FILES_BY_FEED
    )
    return readings.track_daily_consumption(
        lake, conform.conform_readings(main_df, drift_df), interval=interval
    )


def _start_meter_status(
    lake: Lakehouse, source: str, interval: str | None
) -> StreamingQuery:
    return readings.track_meter_status(
        lake, _read_combined_stream(lake, source), interval=interval
    )


def _start_customer_history(
    lake: Lakehouse, source: str, interval: str | None
) -> StreamingQuery:
    changes_df = stream_feed(lake.spark, source, feeds.CUSTOMER_CHANGES)
    return accounts.track_customer_history(lake, changes_df, interval=interval)


def _start_payment_matching(
    lake: Lakehouse, source: str, interval: str | None
) -> StreamingQuery:
    invoices_df = conform.standardise_invoices(
        stream_feed(lake.spark, source, feeds.INVOICES)
    )
    payments_df = conform.standardise_payments(
        stream_feed(lake.spark, source, feeds.PAYMENTS)
    )
    return accounts.match_payments(lake, invoices_df, payments_df, interval)


STREAMS = {
    "ingest": _start_ingestion,
    "deduplicate": _start_deduplication,
    "validate": _start_validation,
    "daily-consumption": _start_daily_consumption,
    "meter-status": _start_meter_status,
    "customer-history": _start_customer_history,
    "payment-matching": _start_payment_matching,
}
