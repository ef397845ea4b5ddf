"""Tests for WARC round trips and input splits at arbitrary byte offsets."""

import gzip
import io
from random import Random

import pytest
from pyspark.errors import PythonException

from meterlake.llm import queries, sql
from meterlake.llm.__main__ import main
from meterlake.llm.warc import read_warc, write_warc
from meterlake.llm.warc_records import (
    GZIP_MAGIC,
    DamagedArchiveError,
    encode_record,
    records_in_range,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.made_up import (
    generate_text,
    run_sql,
    with_conflicting_columns,
    write_table,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# The URLs and pages are synthetic test data.
EDGE_CASE_PAGES = [
    (7, "https://a.test/é x\r\nWARC-Type: forged", "<p>é\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, None, "<p>é\r\n\r\nWARC/1.1\r\n\r\n"),
    (4, "https://b.test/", None),
    (5, "https://b.test/", ""),
    (6, "https://c.test/", generate_text(1, 300_000)),
    *(
        (page_id, f"https://d.test/{page_id}", generate_text(page_id % 40, 200))
        for page_id in range(10, 100)
    ),
]


def encode_gzip_member(block: bytes, level: int = 6) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    file, size = io.BytesIO(archive), len(archive)
    ranges = (
        records_in_range(file, size, start, start + split_bytes)
        for start in range(0, size, split_bytes)
    )
    return [record.block for records in ranges for record in records]


@pytest.mark.parametrize("split", [1, 2, 97, 10**6])
def test_reads_each_record_once_despite_embedded_gzip_headers(split):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"other"),
        encode_gzip_member(b"inner") * 3,
        Random(0).randbytes(20_000),
        b"last",
    ]
    assert (
        read_in_ranges(
            b"".join(encode_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


def test_reads_large_nested_archive_as_one_record():
    inner = b"".join(
        encode_gzip_member(Random(seed).randbytes(3000)) for seed in range(80)
    )
    assert read_in_ranges(
        encode_gzip_member(inner, level=0) + encode_gzip_member(b"next"), 5000
    ) == [inner, b"next"]


@pytest.mark.parametrize("split", [50, 400, 10**6])
def test_corrupt_member_always_raises(split):
    # The archive is corrupted on purpose.
    members = [encode_gzip_member(Random(seed).randbytes(200)) for seed in range(6)]
    for index in range(len(members)):
        for corrupt_member in (members[index][:-9], b"\0" + members[index][1:]):
            with pytest.raises(DamagedArchiveError):
                read_in_ranges(
                    b"".join([*members[:index], corrupt_member, *members[index + 1 :]]),
                    split,
                )


def test_pages_round_trip_regardless_of_split_size(spark, frame, tmp_path):
    rows = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[1], (None, "https://e.test/", "")]
    output_dir = tmp_path / "odd name 100%"
    assert write_warc(
        with_conflicting_columns(frame(PAGE_SCHEMA, rows)), str(output_dir)
    ) == len(rows)
    records = read_warc(spark, str(output_dir), split_bytes=1500).collect()
    assert sorted(row[:2] for row in records) == to_sorted_tuples(
        read_warc(spark, str(output_dir)), "file", "offset"
    )

    payloads = {
        row.record_id: row.payload for row in records if row.record_type == "response"
    }
    actual = [
        (
            row.headers.get("warc-page-id"),
            payloads[row.headers.get("warc-refers-to", row[3])],
        )
        for row in records
    ]
    assert sorted((str(n), data) for n, data in actual) == sorted(
        (str(n), (html or "").encode()) for n, _, html in rows
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(frame(PAGE_SCHEMA, rows), str(output_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, frame, tmp_path):
    pages_df = frame(
        PAGE_SCHEMA, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert to_sorted_tuples(revisits_df, "headers['warc-page-id']") == [("4",)]


def test_corrupt_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(encode_gzip_member(b"text")[:-3])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_archived_pages_matches_reference_sql(harsh_spark, tmp_path, rows):
    data_dir = write_table(tmp_path, "pages", PAGE_SCHEMA, rows)
    assert_same_rows(
        queries.archived_pages(harsh_spark, data_dir),
        run_sql(sql.ARCHIVED_PAGES_SQL, data_dir, "pages"),
    )


def test_archive_command_writes_archives_and_index(spark, small_dir, tmp_path):
    main(["archive", small_dir, str(tmp_path)])
    index_df = spark.read.parquet(str(tmp_path / "archive.parquet"))
    assert_same_rows(index_df, run_sql(sql.ARCHIVED_PAGES_SQL, small_dir, "pages"))
    assert read_warc(spark, str(tmp_path / "archives")).count() == index_df.count()
