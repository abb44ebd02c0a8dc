"""Write pages as WARC records and read WARC archives, reassembling segmented records.

The segments of a large record may span several files. The reader groups them by origin record ID,
sorts them by segment number, validates the total length and then decodes the chunked transfer encoding.
Unsegmented records are decoded in the task that reads them and are never shuffled.
"""

import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stakewatch.llm import warc_format
from stakewatch.llm.runtime import (
    column,
    to_python_rows,
    to_record_batches,
    ship_package,
)
from stakewatch.operators.relational import skew_safe_join
from stakewatch.sources.folders import materialize

_HEADER_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("refers_to_record", pa.string()),
]
_RECORD_SCHEMA = pa.schema(
    [
        *_HEADER_FIELDS,
        ("status", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
    + [("payload", pa.binary())]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
        ("block", pa.binary()),
    ]
    + [("content_type", pa.string()), ("stated_digest", pa.string()), *_HEADER_FIELDS]
)
_GZIP_MEMBER_SCHEMA = pa.schema([("value", pa.binary())])

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_FIELD = "WARC-Page-ID"
_NO_URL = "about:blank"
# A gzip member ends with its uncompressed size as four little-endian bytes, so below 16 MiB its last byte is zero.
_GZIP_MEMBER_BYTES = 1 << 23


def _make_record_id(page_id: int | None, content_hash: bytes) -> str:
    id_hash = hashlib.md5(b"%a %b" % (page_id, content_hash), usedforsecurity=False)
    return f"<{uuid.UUID(bytes=id_hash.digest(), version=3).urn}>"


@dataclass(frozen=True)
class _WarcWriter:
    date: str
    content_type: str
    segment_bytes: int
    chunk_bytes: int

    def records(
        self, page_id, url, payload, content_hash, original_page_id
    ) -> Iterator[bytes]:
        is_revisit = original_page_id is not None and original_page_id != page_id
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _make_record_id(page_id, content_hash),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc_format.escape_uri(url or _NO_URL),
            "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page_id is not None:
            fields[_PAGE_FIELD] = str(page_id)
        if is_revisit:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(original_page_id, content_hash),
            }
        block = warc_format.build_http_response(
            None if is_revisit else payload, self.content_type, self.chunk_bytes
        )
        return warc_format.segments(fields, block, self.segment_bytes)

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gzip each record and strip the trailing zero byte, which the text writer restores as the line separator."""
        members = (
            (
                zlib.compress(record[start : start + _GZIP_MEMBER_BYTES], 1, wbits=31)[
                    :-1
                ],
            )
            for page in to_python_rows(batches)
            for record in self.records(*page)
            for start in range(0, len(record), _GZIP_MEMBER_BYTES)
        )
        return to_record_batches(members, _GZIP_MEMBER_SCHEMA)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    records_per_file: int = 4_000,
) -> None:
    """Write one individually gzipped WARC record per page to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    written as a response and the others as revisits of it. Payloads use chunked transfer encoding, and a
    block longer than ``segment_bytes`` is split into continuation records, which bounds the file size.
    Spark's text writer commits the files, so any Spark file system works and a failed task leaves no
    partial output. The files are named ``part-*.txt`` but contain ``.warc.gz`` data.

    Text is stored as UTF-8, and a null payload is written as empty. A null or empty URL is written as
    ``about:blank``, and whitespace in a URL is escaped. A null ID is omitted from its record. Duplicate
    rows produce duplicate records, other columns are ignored, and empty input produces an empty archive.
    """
    if not (0 < segment_bytes <= _GZIP_MEMBER_BYTES // 2 and chunk_bytes > 0):
        raise ValueError(
            f"segment_bytes must be from 1 to {_GZIP_MEMBER_BYTES // 2} and chunk_bytes positive"
        )
    ship_package(pages.sparkSession)
    hashed_pages = pages.select(
        column(id_column).cast("long").alias("id"),
        F.make_valid_utf8(column(url_column)).alias("url"),
        F.coalesce(column(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    # Materialize so that Spark knows this table's size and shuffles the payloads only if it is too large to broadcast.
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    warc_writer = _WarcWriter(warc_date, content_type, segment_bytes, chunk_bytes)
    members = skew_safe_join(hashed_pages, originals, ["content"], "left").mapInArrow(
        warc_writer.members, from_arrow_schema(_GZIP_MEMBER_SCHEMA)
    )
    df_writer = members.select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    df_writer.text(path, compression="none", lineSep="\0")


def _parse_int64(text: str | None) -> int | None:
    try:
        return number if -(2**63) <= (number := int(text)) < 2**63 else None
    except (TypeError, ValueError):
        return None


def _parse_header(fields: warc_format.HeaderFields) -> tuple:
    """Return the content type, declared digest and ``_HEADER_FIELDS`` values needed to decode a record."""
    get = fields.get
    header_values = (
        get("warc-record-id"),
        get("warc-type"),
        _parse_int64(get(_PAGE_FIELD.lower())),
        get("warc-target-uri"),
    )
    return (
        get("content-type"),
        get("warc-payload-digest"),
        *header_values,
        get("warc-refers-to"),
    )


def _failed(header_values: tuple, status: str) -> tuple:
    return *header_values, status, None, None, None


def _decode_record(
    block: bytes, content_type: str | None, declared_digest: str | None, *header_values
) -> tuple:
    algorithm, _, expected_digest = (declared_digest or "").partition(":")
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    if header_values[1] == "revisit":
        return *header_values, "ok", None, expected_digest, None
    payload = (
        warc_format.extract_http_payload(block)
        if (content_type or "").startswith("application/http")
        else block
    )
    if payload is None:
        return _failed(header_values, "broken_framing")
    digest = warc_format.payload_digest(payload)
    return (
        *header_values,
        "ok" if expected_digest in (None, digest) else "wrong_digest",
        len(payload),
        digest,
        payload,
    )


def _read_unsegmented_records(files: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path, content in to_python_rows(files, 1):
        try:
            for fields, block in warc_format.parse_records(content):
                if "warc-segment-number" not in fields:
                    yield _decode_record(block, *_parse_header(fields))
        except warc_format.CorruptArchiveError:
            yield _failed((None, None, None, path, None), "damaged_archive")


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for _, content in to_python_rows(files, 1):
        try:
            for fields, block in warc_format.parse_records(content):
                if (segment_number := fields.get("warc-segment-number")) is not None:
                    origin_id = fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    )
                    total_length = _parse_int64(fields.get("warc-segment-total-length"))
                    yield origin_id, _parse_int64(
                        segment_number
                    ), total_length, block, *_parse_header(fields)
        except warc_format.CorruptArchiveError:
            # _read_unsegmented_records already reports the corrupt file.
            continue


def _reassemble_segments(segments: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Reassemble records from segments sorted by origin and number, deduplicating continuation segments."""
    for origin_id, group in itertools.groupby(
        to_python_rows(segments), lambda segment: segment[0]
    ):
        blocks, header_counts, total_length = {}, {}, None
        for _, segment_number, declared_length, block, *header in group:
            blocks.setdefault(segment_number, block)
            total_length = total_length if declared_length is None else declared_length
            if segment_number == 1:
                header_counts[tuple(header)] = header_counts.get(tuple(header), 0) + 1
        is_complete = total_length is not None and list(blocks) == list(
            range(1, len(blocks) + 1)
        )
        block = b"".join(blocks.values())
        for header, count in (
            header_counts
            or {(None, None, origin_id, "continuation", None, None, None): 1}
        ).items():
            error = (
                "missing_segment"
                if not is_complete
                else "wrong_length" if len(block) != total_length else None
            )
            yield from itertools.repeat(
                _failed(header[2:], error) if error else _decode_record(block, *header),
                count,
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC archives at ``path``, returning one row per reassembled record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``,
    ``status``, ``payload_bytes``, ``payload_digest`` and ``payload``. A revisit has only its declared digest;
    ``resolve_revisits`` fills in the other payload columns. Each task holds one compressed file at a time.

    Corrupt data never fails the job and is always reported. ``status`` is ``ok``, ``missing_segment``,
    ``wrong_length``, ``broken_framing`` (these three errors have no payload) or ``wrong_digest``. A truncated
    or corrupt file yields the records before the error, plus one ``damaged_archive`` row with its path as ``url``.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def apply_reader(df: DataFrame, reader, schema: pa.Schema) -> DataFrame:
        return df.mapInArrow(
            lambda batches: to_record_batches(reader(batches), schema),
            from_arrow_schema(schema),
        )

    segments = (
        apply_reader(files, _read_segments, _SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    return apply_reader(files, _read_unsegmented_records, _RECORD_SCHEMA).union(
        apply_reader(segments, _reassemble_segments, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced response, adding its page ID as ``refers_to``.

    The records are materialized once, so drop ``payload`` first if only its size and digest are needed.
    A revisit with no matching response gets the status ``missing_original``. If several responses share a record
    ID, the one with the highest page ID is used. Other columns are preserved, except that an existing ``refers_to``
    is overwritten. Empty input returns no rows.
    """
    records, temp_column = materialize(records.drop("refers_to")), "_" * (
        max(map(len, records.columns)) + 1
    )
    copied_columns = [
        name
        for name in ("status", "payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit & F.col("record_id").isNotNull())
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.max(F.struct("page_id", *copied_columns)).alias(temp_column))
    )
    original = F.col(temp_column)
    updates = {name: F.coalesce(original[name], F.col(name)) for name in copied_columns}
    updates |= {
        "status": F.coalesce(original["status"], F.lit("missing_original")),
        "refers_to": original["page_id"],
    }
    revisits = skew_safe_join(
        records.where(is_revisit), originals, ["refers_to_record"], "left"
    ).withColumns(updates)
    return records.where(~is_revisit).unionByName(
        revisits.drop(temp_column), allowMissingColumns=True
    )
