"""Small test feeds covering edge cases. All names, addresses and corrupted values are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import UTC, date, datetime, timedelta
from itertools import groupby
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.sources import feeds
from meterlake.sources.feeds import Feed

Feeds = dict[Feed, list[tuple]]

HOT_ACCOUNT = "ACC-0"
HOT_METER = "MTR-0"
DAYS = [date(2024, 10, 30), date(2024, 10, 31), date(2024, 11, 1)]

ACCOUNTS = [f"ACC-{number}" for number in range(12)]
METERS = [f"MTR-{number}" for number in range(14)]
NAMES = [
    "Ann",
    " Bo ",
    'Cy "Q" Lee',
    "Dee, Ltd",
    "back\\slash\\",
    "Éa𝒳",
    "two\nlines",
    "#first",
    None,
]
EMAILS = [
    " Ab@X.test ",
    "a@x.test",
    "noat",
    "@x.test",
    "@a@b",
    "a@b@c",
    "𝒳y@x.test",
    "  ",
    None,
]
POSTCODES = ["Q1 2ZZ", "Q12ZZ", " Q1 2ZZ", "Q1  2ZZ ", None]
REGIONS = [
    "North Vale",
    " NORTH VALE",
    "north vale  ",
    "ASH-ON-DRELL",
    "éskerry  isles",
    "\tWest",
    None,
]
TARIFF_IDS = ["T-FIX", "T-FIX", "T-VAR", "T-TBC", "t-fix", None]
SEGMENTS = ["residential", "small_business", None]
INVALID_DATES = [
    "2024-02-30",
    "2024-1-05",
    " 2024-10-05",
    "05/10/2024",
    "2024-10-05 00:00:00",
    None,
]
INVALID_NUMBERS = [
    "NaN",
    "inf",
    "0,5",
    "1e999",
    "1.5d",
    "0x1p3",
    "\t1",
    'E\nRR,"' * 200,
    "-0.2",
    None,
]
EDGE_NUMBERS = [
    "0",
    "-0",
    " +.5 ",
    "5.",
    "5.0",
    "5.0001",
    "49.9999",
    "50",
    "1e-4",
    "0.00005",
    "1.23455",
]
INVALID_TIMESTAMPS = [
    "2024-10-32 08:30:00",
    "2024-10-30T08:30:00",
    "2024-10-30 24:00:00",
    "31/11/2024 09:00",
    None,
]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(columns: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(columns, rows))


def generate_edge_case_feeds(seed: int = 1) -> Feeds:
    """Generate all feeds with nulls, duplicates, key collisions, malformed values and skewed meter and account keys."""
    rng = Random(seed)
    choice = rng.choice

    def maybe_replace(default, *alternatives):
        return choice(alternatives) if rng.random() < 0.15 else default

    def sample_account_id():
        return maybe_replace(
            choice([HOT_ACCOUNT, choice(ACCOUNTS), choice(ACCOUNTS)]),
            None,
            "ACC-99",
            "acc-1",
        )

    def sample_date(start_date: date, num_days: int) -> str | None:
        return maybe_replace(
            str(start_date + timedelta(rng.randrange(num_days))), *INVALID_DATES
        )

    customers = [
        (
            account_id,
            choice(NAMES),
            choice(NAMES),
            EMAILS[n % len(EMAILS)],
            choice(POSTCODES),
            REGIONS[n % len(REGIONS)],
        )
        + (
            TARIFF_IDS[n % len(TARIFF_IDS)],
            choice(SEGMENTS),
            sample_date(date(2020, 1, 1), 900),
        )
        for n, account_id in enumerate(ACCOUNTS)
    ]
    meter_accounts = [
        HOT_ACCOUNT,
        "ACC-3",
        "ACC-1",
        "ACC-1",
        None,
        "ACC-99",
        *(sample_account_id() for _ in METERS[6:]),
    ]
    meters = [
        (
            meter_id,
            account_id,
            maybe_replace("electricity", "gas", None),
            "00123456789",
            sample_date(date(2024, 9, 20), 20),
        )
        + (maybe_replace("0.4", *INVALID_NUMBERS),)
        for meter_id, account_id in zip(METERS, meter_accounts, strict=True)
    ]
    invoices = [
        (
            f"INV-{n}",
            sample_account_id(),
            sample_date(date(2024, 9, 25), 40),
            sample_date(date(2024, 8, 25), 90),
        )
        + (
            maybe_replace(n * 1.25, None, -3.5, float("nan"), float("inf")),
            maybe_replace(choice([500, 900]), None, 0, -200),
        )
        + (
            sample_date(date(2024, 9, 20), 110),
            maybe_replace(choice(["paid", "overdue"]), " PAID ", "Disputed", None),
        )
        for n in range(60)
    ]
    payments = [
        (
            f"PAY-{n}",
            maybe_replace(
                choice(["INV-0", choice(invoices)[0], choice(invoices)[0]]),
                None,
                "INV-X",
            ),
            sample_account_id(),
        )
        + (
            maybe_replace(
                choice(["500", "400"]), " +900 ", "-500", "5.00", "£5", "9" * 19, None
            ),
        )
        + (sample_date(date(2024, 10, 1), 110), maybe_replace("card", " CARD", None))
        for n in range(120)
    ]
    changes = [
        (
            n,
            sample_account_id(),
            choice(
                [
                    sample_date(date(2024, 10, 29), 5),
                    sample_date(date(2024, 8, 30), 5),
                    sample_date(DAYS[0], 70),
                ]
            ),
        )
        + (
            choice([None, choice(REGIONS)]),
            choice([None, choice(TARIFF_IDS)]),
            choice([None, choice(SEGMENTS)]),
        )
        + (utc("2024-10-25") + timedelta(hours=rng.randrange(300)),)
        for n in rng.sample(range(1000), 70)
    ]

    def generate_reading(timestamp_format: str) -> tuple:
        meter_id = maybe_replace(
            choice([HOT_METER, HOT_METER, "MTR-1", "MTR-1", choice(METERS[:-1])]),
            None,
            "mtr-2",
            "MTR-2",
        )
        seconds = (
            rng.randrange(86_400)
            if meter_id in METERS[:2]
            else rng.randrange(48) * 1800
        )
        usage_date = choice(DAYS)
        event_date = date(2024, 8, 29) if rng.random() < 0.01 else usage_date
        timestamp = (utc(str(event_date)) + timedelta(seconds=seconds)).strftime(
            timestamp_format
        )
        kwh = maybe_replace(
            f"{rng.expovariate(3):.4f}", *INVALID_NUMBERS, *EDGE_NUMBERS
        )
        reading_type = maybe_replace("A", "E", "E", "a", "A ", None)
        batch_date = maybe_replace(usage_date, *DAYS, date(2024, 11, 3))
        return (
            f"RD-{rng.randrange(3000):04}",
            meter_id,
            choice([timestamp, maybe_replace(timestamp, *INVALID_TIMESTAMPS)]),
            kwh,
            reading_type,
            batch_date,
        )

    readings = [generate_reading("%Y-%m-%d %H:%M:%S") for _ in range(2600)]
    resent_readings = [
        (
            *row[:3],
            choice([row[3], "0.1", None]),
            choice([row[4], "E", None]),
            choice(DAYS),
        )
        for row in readings[:150]
    ]
    drift_readings = [
        (*row[:5], "sender", row[5])
        for row in (generate_reading("%d/%m/%Y %H:%M") for _ in range(200))
    ]

    defects = {
        "orphan_readings": {
            "count": 7,
            "rule": "unknown meter",
            "sample_ids": ["RD-1", "RD-2"],
        },
        "null_consumption": {"rule": "no count"},
        "Made Up.name": {"count": 0, "sample_ids": []},
        "misshapen": 5,
        "schema_drift_batch": {"file": "a.csv", "rule": "renamed"},
    }
    manifest = {"total_clean_readings": 100, "defects": defects}
    manifest_bodies = [
        json.dumps(manifest),
        json.dumps({"defects": defects}, indent=2),
        json.dumps(manifest)[:-1],
    ]
    manifest_bodies += [
        json.dumps(manifest) + " tail",
        json.dumps([manifest]),
        "{'defects': {'a': {}}}",
        "{}",
        "no",
        None,
    ]

    return {
        feeds.READINGS: readings + resent_readings + readings[:100] + readings[:1] * 50,
        feeds.READINGS_DRIFT: drift_readings + drift_readings[:10],
        feeds.CUSTOMERS: customers,
        feeds.METERS: meters,
        feeds.TARIFFS: [
            ("T-FIX", 'The "Fix", Plan', "fixed", " 24.5005 ", "5.3e1"),
            ("T-VAR", None, "variable", "26.2", "0"),
            ("T-TBC", "Pilot", "green", "tbc", None),
        ],
        feeds.INVOICES: invoices,
        feeds.PAYMENTS: payments + payments[:15],
        feeds.CUSTOMER_CHANGES: changes + changes[:10],
        feeds.ERASURE_REQUESTS: [
            (number, account_id, utc("2024-12-09") - timedelta(hours=number))
            for number, account_id in enumerate(
                ["ACC-1", "ACC-1", "ACC-11", "ACC-99", "ACC-77", "acc-0", None]
            )
        ],
        feeds.ACCESS_GRANTS: [
            ("privacy_officer", "group", "pii_readers"),
            ("privacy_officer", "group", "pii_readers"),
            ("analyst_01", "group", "PII_READERS"),
            ("analyst_01", "region", "pii_readers"),
            ("analyst_01", "region", " north VALE"),
            ("analyst_01", "region", "North Vale"),
            ("analyst_02", "region", "ash-on-drell"),
            ("analyst_02", "Region", "North Vale"),
            ("analyst_03", "region", None),
        ],
        feeds.DQ_MANIFESTS: list(enumerate(manifest_bodies)),
        feeds.FAULT_LABELS: [
            (f"RD-{number:04}", number % 5 == 0) for number in range(0, 3000, 37)
        ],
        feeds.FIELD_READINGS: [
            (number // 2, *row[1:5])
            for number, row in enumerate(readings[:900] + resent_readings)
        ],
        feeds.METER_VERDICTS: [
            (
                number,
                meter_id,
                utc("2024-12-01"),
                ["sound", "stuck", "tampered", "inconclusive", None][number % 5],
            )
            for number, meter_id in enumerate([*METERS[:9], "MTR-1", "MTR-99", None])
        ],
    }


def write_parquet(rows_by_feed: Feeds, output_dir: Path) -> str:
    """Write each feed as one Parquet file with up to 500 rows per row group."""
    for feed, rows in rows_by_feed.items():
        pq.write_table(
            table(feed.columns, rows),
            output_dir / f"{feed.name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def write_source_files(rows_by_feed: Feeds, source_dir: Path) -> str:
    """Simulate an upstream delivery by writing the rows to new files in the source directory, without Spark."""
    for feed, rows in rows_by_feed.items():
        feed_dir = source_dir / feed.name
        feed_dir.mkdir(parents=True, exist_ok=True)
        header = StructType.fromDDL(feed.file_columns).names
        if feed == feeds.DQ_MANIFESTS:
            for manifest_id, body in rows:
                (feed_dir / f"{manifest_id}.json").write_text(
                    body or "", encoding="utf-8"
                )
        elif feed.file_format == "json":
            records = [dict(zip(header, row, strict=True)) for row in rows]
            (feed_dir / f"{uuid4().hex}.json").write_text(
                json.dumps(records, indent=2), encoding="utf-8"
            )
        elif feed.daily:
            for day, batch_rows in groupby(
                sorted(rows, key=lambda row: row[-1]), key=lambda row: row[-1]
            ):
                write_csv(
                    feed_dir / f"batch_date={day}" / f"{uuid4().hex}.csv",
                    header,
                    [row[:-1] for row in batch_rows],
                )
        else:
            write_csv(feed_dir / f"{uuid4().hex}.csv", header, rows)
    return str(source_dir)


def write_csv(path: Path, header: list[str], rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])
