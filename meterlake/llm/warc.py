"""Write pages to compressed WARC archives and read archives of any size in parallel.

Spark lists the files. Tasks open them through Arrow, which supports local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.batches import CHUNK_BYTES, ROW_BYTES, iter_text_chunks
from meterlake.llm.warc_records import (
    DamagedArchiveError,
    Record,
    encode_record,
    payload_digest,
    records_in_range,
)
from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import lookup_join
from meterlake.session import materialize
from meterlake.sizes import get_max_partition_bytes
from meterlake.sources.folders import HadoopFileSystem

SUFFIX = ".warc.gz"
BUFFER_BYTES = 1 << 20
RANGES_PER_CORE = 4
MIN_RANGE_BYTES = 128 << 10
# The WARC standard's profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one WARC record per row to a folder with no existing archives and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest ID becomes
    a response record and the rest become revisits that refer to it. The ID is stored in the `WARC-Page-ID` header.

    Payloads are never truncated, and null payloads are written as empty. A null ID sorts last and its header
    is omitted; a null URL becomes `about:blank`. Duplicate rows produce identical records, extra columns are
    ignored, and empty input produces no archives.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    if fs.names(folder, f"*{SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives.")
    df = pages.select(
        pages[id_column].cast("long"), pages[url_column], pages[html_column]
    ).toDF("id", "url", "html")
    df = df.selectExpr(
        "struct(id IS NULL AS unnumbered, id, coalesce(url, 'about:blank') AS url) AS page",
        "coalesce(html, '') AS text",
        "unhex(sha1(coalesce(html, ''))) AS digest",
    )
    candidates = df.where(octet_length("text") >= min_revisit_bytes)
    originals = aggregate_by(
        candidates, ["digest"], original="min(page)", copies="count(*)"
    ).where("copies > 1")
    records = lookup_join(
        df, materialize(originals.drop("copies"), "originals"), "digest", spread="page"
    ).selectExpr(
        "page",
        "digest",
        "if(page > original, original, NULL) AS original",
        "if(page > original, '', text) AS text",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    partition_counts = records.mapInArrow(
        partial(_write_partition, fs.qualified(folder), date), "records long"
    )
    record_count = partition_counts.agg(F.sum("records")).first()[0] or 0
    fs.write_text(f"{folder}/_SUCCESS", "")
    return record_count


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int | None = None
) -> DataFrame:
    """Read an archive, or all archives under a folder, into one `RECORD_SCHEMA` row per record.

    Files are split into byte ranges of `split_bytes`. By default there are a few ranges per core, capped at
    `spark.sql.files.maxPartitionBytes`. Each task scans its range for a gzip member that decodes to a
    record, then reads the records that start in that range.

    `payload_digest` is computed from the payload. Revisit records have no payload, so their declared digest
    is used. A corrupt archive fails the job with an error that includes the file path and offset.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_cores = spark.sparkContext.defaultParallelism
    task_bytes = min(
        max(total_bytes // (RANGES_PER_CORE * num_cores), MIN_RANGE_BYTES),
        get_max_partition_bytes(spark),
    )
    size = split_bytes or task_bytes
    num_partitions = total_bytes // task_bytes + 1
    ranges = files.where("length > 0").selectExpr(
        "*", f"explode(sequence(0L, length - 1, {size}L)) AS start"
    )
    return ranges.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, size), from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temp file and rename it, so task failures and retries leave one complete archive."""
    rows = (row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    fs, folder = _resolve_filesystem(folder)
    fs.create_dir(folder)
    task_context = TaskContext.get()
    temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        for row in chain([first_row], rows):
            file.write(_encode_page_record(date, **row))
            record_count += 1
    fs.move(temp_path, f"{folder}/part-{task_context.partitionId():05d}{SUFFIX}")
    yield pa.record_batch({"records": [record_count]})


def _encode_page_record(
    date: str, page: dict, digest: bytes, original: dict | None, text: str
) -> bytes:
    def build_record_id(target_page: dict) -> str:
        name = f"{target_page['url']} {target_page['id']} {digest.hex()} {date}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_PUNCTUATION),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    payload = text.encode()
    length_header = "" if original else f"Content-Length: {len(payload)}\r\n"
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{length_header}\r\n"
    return encode_record(headers, http_headers.encode() + payload)


def _read_ranges(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for record in _read_range(
            split["path"], split["length"], split["start"], split["start"] + size
        ):
            rows.append(_record_to_row(split["path"], record))
            buffered_bytes += len(record.block) + ROW_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_range(path: str, file_size: int, start: int, end: int) -> Iterator[Record]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), BUFFER_BYTES) as file:
        try:
            yield from records_in_range(file, file_size, start, end)
        except DamagedArchiveError as error:
            raise DamagedArchiveError(f"In {path}, {error}.") from error


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    payload = None if headers.get("warc-type") == "revisit" else record.payload()
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return {
        "file": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload_digest": (
            declared_digest if payload is None else payload_digest(payload)
        ),
        "payload": payload,
    }
