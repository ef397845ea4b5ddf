"""Tests that file ingestion and export preserve every value."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from meterlake.plans import bronze
from meterlake.sources import feeds, tables
from meterlake.sources.deliveries import scan_feed
from meterlake.sources.exports import EXPORT_FORMATS, export_table, scan_export
from meterlake.sources.manifests import parse_manifest_entries
from tests import made_up
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples

HEADER = ["reading_id", "meter_id", "read_timestamp", "consumption_kwh", "read_type"]
ROW = ("R1", "M1", "2024-10-01 00:00:00", "0.5", "A")


@pytest.mark.parametrize(
    "feed", feeds.CORE_FEEDS + feeds.SIDE_FEEDS, ids=lambda feed: feed.name
)
def test_landed_rows_match_source_files(shared_lake, odd_dir, odd_source, feed):
    landed_df = shared_lake.read(tables.landing_table(feed))
    assert_same_rows(
        landed_df.drop("_source_file", "_ingested_at"),
        run_sql(f"FROM {feed.name}", odd_dir),
    )
    lineage = to_sorted_tuples(
        landed_df.select("_source_file", "_ingested_at").distinct()
    )
    source_files = Path(odd_source, feed.name).rglob(f"*.{feed.file_format}")
    assert {Path(file).name for file, _ in lineage} == {
        file.name for file in source_files
    }
    assert len({ingested_at for _, ingested_at in lineage} - {None}) == 1


@pytest.mark.parametrize(
    ("header", "row"),
    [
        ([HEADER[1], HEADER[0], *HEADER[2:]], ROW),
        (HEADER[:4], ROW[:4]),
        (HEADER, (*ROW, "surplus")),
    ],
    ids=["swapped columns", "missing column", "surplus value"],
)
def test_malformed_file_fails_load_and_leaves_table_unchanged(
    lake, tmp_path, header, row
):
    made_up.write_csv(
        tmp_path / "readings/batch_date=2024-10-01/good.csv", HEADER, [ROW]
    )
    bronze.land_feed(lake, str(tmp_path), feeds.READINGS)
    made_up.write_csv(
        tmp_path / "readings/batch_date=2024-10-02/bad.csv", header, [row]
    )
    with pytest.raises(Exception, match="bad.csv"):
        bronze.land_feed(lake, str(tmp_path), feeds.READINGS)
    assert lake.read(tables.BRONZE_READINGS).count() == 1


def test_ingests_single_file_feeds_and_parses_dates_from_file_names(
    spark, lake, tmp_path
):
    source_dir = str(tmp_path)
    for day in ("20241001", "20241002"):
        made_up.write_csv(tmp_path / f"readings/readings_{day}.csv", HEADER, [ROW])
    (tmp_path / "invoices.json").write_text(
        json.dumps([{"invoice_id": "I1", "total_kwh": 2}], indent=2)
    )
    (tmp_path / "_dq_manifest.json").write_text(
        json.dumps({"defects": {"late_arrivals": {"count": 3}}}, indent=2)
    )

    for _ in range(2):
        bronze.ingest_feeds(
            lake, source_dir, [feeds.READINGS, feeds.READINGS_DRIFT, feeds.INVOICES]
        )
    bronze.ingest_side_feeds(lake, source_dir)
    assert to_sorted_tuples(bronze.reconcile_ingestion(lake, source_dir)) == [
        ("invoices", 1, 0, 1),
        ("readings", 2, 0, 2),
    ]
    assert lake.read(tables.BRONZE_READINGS_DRIFT).isEmpty()

    batch_dates = [date(2024, 10, 1), date(2024, 10, 2)]
    assert lake.read(tables.BRONZE_READINGS, batch_dates[1:]).count() == 1
    assert to_sorted_tuples(lake.read(tables.BRONZE_READINGS), "batch_date") == [
        (day,) for day in batch_dates
    ]
    assert to_sorted_tuples(
        lake.read(tables.BRONZE_INVOICES), "total_kwh", "status"
    ) == [(2.0, None)]
    entries_df = parse_manifest_entries(lake.read(tables.DQ_MANIFESTS))
    assert to_sorted_tuples(entries_df, "defect", "declared_count") == [
        ("late_arrivals", 3)
    ]


@pytest.fixture
def read_at(spark, tmp_path):
    """Return a function that reads a two-column feed at a given split size.

    The function returns the rows and the number of non-empty partitions, or (None, 0) if the read fails.
    """

    def read_feed(max_partition_bytes, multiline):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        feed = replace(
            feeds.METERS, file_columns="id string, text string", multiline=multiline
        )
        try:
            rows = to_sorted_tuples(
                scan_feed(session, str(tmp_path), feed),
                "id",
                "text",
                "spark_partition_id()",
            )
        except Exception as error:
            assert "meters.csv" in str(error)
            return None, 0
        return [row[:2] for row in rows], len({row[2] for row in rows})

    return read_feed


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    ("ending", "last_lines"),
    [
        ("\n", "x,A\r\ny,\r\n"),
        ("\r\n", "x,A\ny,A\n"),
        ("\n", "\n   \nx,A\n"),
        ("\n", 'x,"two\nlines"\n'),
    ],
    ids=["LF then CRLF", "CRLF then LF", "blank lines", "quoted line break"],
)
def test_csv_parsing_is_independent_of_split_size(
    read_at, tmp_path, ending, last_lines, multiline
):
    lines = ["id,text", *(f"{i:04},A" for i in range(1_000)), last_lines]
    (tmp_path / "meters.csv").write_bytes(ending.join(lines).encode())
    (unsplit_rows, _), (split_rows, num_partitions) = read_at(
        "128m", multiline
    ), read_at("2k", multiline)
    assert unsplit_rows == split_rows
    assert split_rows is None or (num_partitions > 1) != multiline
    if last_lines.endswith("\r\n"):
        assert split_rows[-2:] == [("x", "A"), ("y", None)]
    if multiline and "two" in last_lines:
        assert split_rows[-1] == ("x", "two\nlines")


def test_ingests_non_hidden_files_regardless_of_name_or_depth(lake, tmp_path):
    file_names = [
        "readings_20241001.csv",
        "r_20241002.CSV",
        "resend/[1]+ 20241003.txt",
        "batch_date=2024-10-04/late/part",
    ]
    for name in [*file_names, "_draft_20241005.csv", ".tmp/r_20241006.csv"]:
        made_up.write_csv(tmp_path / "readings" / name, HEADER, [ROW])
    bronze.land_feed(lake, str(tmp_path), feeds.READINGS)
    assert to_sorted_tuples(lake.read(tables.BRONZE_READINGS), "day(batch_date)") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert to_sorted_tuples(lake.read(tables.LOADED_READING_FILES), "file_name") == [
        (name,) for name in sorted(file_names)
    ]


def test_daily_file_without_batch_date_raises(lake, tmp_path):
    made_up.write_csv(tmp_path / "readings/latest.csv", HEADER, [ROW])
    with pytest.raises(Exception, match="No delivery day.*latest.csv"):
        bronze.land_feed(lake, str(tmp_path), feeds.READINGS)


def test_missing_feed_raises(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="customers"):
        bronze.land_feed(lake, str(tmp_path), feeds.CUSTOMERS)


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trips_edge_case_strings(spark, frame, tmp_path, file_format):
    values = [
        *made_up.NAMES,
        '"',
        '""',
        '" ',
        ' "a',
        "\\",
        '\\"',
        "a\rb",
        "a\r\nb",
        "\t",
        " ",
        "null",
        "x" * 100_000,
    ]
    df = frame("first string, last string", [(value, value) for value in values])
    export_table(df, str(tmp_path / "export"), file_format)
    assert_same_rows(
        scan_export(spark, str(tmp_path / "export"), file_format, df.schema), df
    )
