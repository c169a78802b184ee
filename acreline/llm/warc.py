"""Read and write WARC archives, with support for revisit records, segmented records and chunked responses."""

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline import defaults
from acreline.llm.documents import text_or_empty
from acreline.llm.tasks import SLICE_BYTES, Batches, Columns, map_batches, slice_batches
from acreline.llm.warc_format import (
    HTTP_HEAD,
    chunked,
    format_record,
    extract_http_payload,
    split_records,
)
from acreline.operators.joins import prepare_for_skew_join
from acreline.sources import files
from acreline.sources.scratch import materialize

# Standard WARC profile URI for a revisit record whose payload is identical to the original's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, refers_to_record string, "
    "stated_digest string, problem string, payload binary"
)
_SEGMENT_SCHEMA = (
    "origin_id string, number string, fields map<string, string>, block binary"
)


@dataclass(frozen=True)
class WarcLayout:
    """Record framing and file size settings. A file holds at most ``records_per_file`` blocks of ``segment_bytes``."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 4096
    min_revisit_bytes: int = 100
    gzip_level: int = 3


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = defaults.RUN_TIME,
    layout: WarcLayout = WarcLayout(),
) -> None:
    """Write one record per (page_id, url, html) row to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 html, wrapped in a chunked HTTP response. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id is written as the response and the rest as revisits of it. Large responses
    are split into continuation records, which may span files. Each record is a separate gzip member.

    Null html is treated as empty, a null url becomes ``about:blank``, and characters not allowed in a URI are
    percent-encoded. Null ids sort last. Duplicate rows produce duplicate records, empty input produces none, and other
    columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    payloads = payloads.withColumn(
        "key", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    original_key = F.min(F.struct(F.isnull("page_id"), "page_id", "key"))["key"]
    originals = (
        payloads.filter(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(original_key.alias("original_key"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .drop("n_copies")
    )
    with_original_keys = payloads.join(materialize(originals), "digest", "left")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = map_batches(
        with_original_keys, partial(_write_members, layout, date), "member binary"
    )
    # The text writer commits files safely on any file system, but appends a separator to each row. Use a zero byte as
    # the separator, which restores the trailing zero byte stripped from each gzip member.
    members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", layout.records_per_file
    ).text(output_dir, compression="none", lineSep="\0")
    for name in files.list_names(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            files.move(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _write_members(layout: WarcLayout, date: str, batches: Batches) -> Columns:
    for batch in slice_batches(batches, "payload"):
        records = (
            record
            for page in batch.to_pylist()
            for record in _page_records(page, layout, date)
        )
        yield (
            [
                gzip.compress(record, layout.gzip_level, mtime=0).removesuffix(b"\0")
                for record in records
            ],
        )


def _page_records(page: dict, layout: WarcLayout, date: str) -> Iterator[bytes]:
    record_id = uuid.UUID(page["key"], version=3)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original_key"] not in (None, page["key"]):
        original_id = f"<{uuid.UUID(page['original_key'], version=3).urn}>"
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield format_record(fields | revisit_fields, HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[start : start + segment_bytes])


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files in a directory into one row per logical record.

    Only segments are shuffled: they are grouped by origin id, sorted, and validated against the declared total length.
    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, the ``payload`` with transfer
    encoding removed, ``payload_bytes`` and the SHA-256 ``payload_digest``. Revisit records have a null payload.

    Corrupt records do not fail the job. They are flagged in the ``problem`` column as 'missing segment',
    'wrong total length', 'broken framing' or 'wrong digest'. The unreadable remainder of a file is flagged as
    'damaged archive', with the file path as its url. Duplicate records produce duplicate rows. Each file must fit in
    task memory at its on-disk size.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    archives = reader.load(input_dir).select("path", "content")
    segments = map_batches(archives, _read_segments, _SEGMENT_SCHEMA).withColumn(
        "number", F.col("number").try_cast("bigint")
    )
    sorted_segments = segments.repartition("origin_id").sortWithinPartitions(
        "origin_id", "number"
    )
    records = map_batches(
        archives, _read_unsegmented_records, _RECORD_SCHEMA
    ).unionByName(map_batches(sorted_segments, _reassemble_segments, _RECORD_SCHEMA))
    expected_digest = F.nullif(
        F.regexp_extract(F.lower("stated_digest"), "^sha256:([0-9a-f]{64})$", 1),
        F.lit(""),
    )
    return (
        records.withColumn("payload_bytes", F.length("payload").cast("bigint"))
        .withColumn("payload_digest", F.sha2("payload", 256))
        .withColumn(
            "problem",
            F.coalesce(
                "problem",
                F.when(expected_digest != F.col("payload_digest"), "wrong digest"),
            ),
        )
        .withColumn("page_id", F.col("page_id").try_cast("bigint"))
        .drop("stated_digest")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their original response to fill in the payload columns and its page id as ``refers_to``.

    These columns are null if the original is missing. If only the length and digest are needed, drop ``payload`` first
    to avoid materializing and shuffling it.
    """
    records = materialize(records)
    payload_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    distinct_originals = prepare_for_skew_join(
        originals.dropDuplicates(["refers_to_record"])
    )
    revisits = (
        records.filter(is_revisit)
        .drop(*payload_columns)
        .join(distinct_originals, "refers_to_record", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _iter_raw_records(
    batches: Batches,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield (fields, block) for every record. The unreadable remainder of a file is one record with a None block."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                yield from split_records(content.as_py())
            except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error):
                yield {"warc-target-uri": path.as_py()}, None


def _read_unsegmented_records(batches: Batches) -> Columns:
    unsegmented = (
        (fields, block)
        for fields, block in _iter_raw_records(batches)
        if "warc-segment-number" not in fields
    )
    return _batch_rows(
        _record_to_row(fields, block, "damaged archive" if block is None else None)
        for fields, block in unsegmented
    )


def _read_segments(batches: Batches) -> Columns:
    return _batch_rows(
        (
            fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
            segment_number,
            fields,
            block,
        )
        for fields, block in _iter_raw_records(batches)
        if (segment_number := fields.get("warc-segment-number")) is not None
    )


def _reassemble_segments(batches: Batches) -> Columns:
    segments = (
        segment
        for batch in slice_batches(batches, "block")
        for segment in batch.to_pylist()
    )
    return _batch_rows(
        row
        for _, group in groupby(segments, itemgetter("origin_id"))
        for row in _join_segments(group)
    )


def _join_segments(segments: Iterable[dict]) -> Iterator[tuple]:
    """Reassemble sorted segments into a record, emitted once per copy of its first segment (at least once)."""
    segments_by_number, n_copies = {}, 0
    for segment in segments:
        segments_by_number.setdefault(segment["number"], segment)
        n_copies += segment["number"] == 1
    parts = list(segments_by_number.values())
    block = b"".join(part["block"] for part in parts)
    total_length = dict(parts[-1]["fields"]).get("warc-segment-total-length")
    if total_length is None or list(segments_by_number) != list(
        range(1, len(parts) + 1)
    ):
        problem = "missing segment"
    else:
        problem = (
            None
            if total_length.isdecimal() and int(total_length) == len(block)
            else "wrong total length"
        )
    row = _record_to_row(
        dict(parts[0]["fields"]) | {"warc-record-id": parts[0]["origin_id"]},
        block,
        problem,
    )
    return (row for _ in range(max(n_copies, 1)))


def _record_to_row(
    fields: dict[str, str], block: bytes | None, problem: str | None
) -> tuple:
    payload = None
    if not problem and fields.get("warc-type") != "revisit":
        try:
            payload = (
                extract_http_payload(block)
                if fields.get("content-type", "").startswith("application/http")
                else block
            )
        except ValueError:
            problem = "broken framing"
    field_names = (
        "record-id",
        "type",
        "page-id",
        "target-uri",
        "refers-to",
        "payload-digest",
    )
    return *(fields.get(f"warc-{name}") for name in field_names), problem, payload


def _batch_rows(rows: Iterable[tuple]) -> Columns:
    """Group rows into columnar batches of bounded size, estimating row size from the last (binary) field."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + 512
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))
