"""Read and write WARC archives, deduplicating payloads with ``revisit`` records.

Both reads and writes shuffle only headers by payload digest. File I/O goes through Spark, so any
storage backend works and retried tasks leave no partial output.

A *capture* is a row of ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.llm.corpus import filter_by_keys
from ownergraph.llm.tasks import CHUNK_BYTES, Batches, Columns, iter_chunks, map_batches
from ownergraph.llm.warc_records import as_uri, format_record, parse_records
from ownergraph.operators.joins import skew_join
from ownergraph.sources import files
from ownergraph.sources.scratch import materialize, save, scratch_scope

CAPTURE_COLUMNS = ["page_id", "url", "date", "http_head", "payload"]
_RECORD_SCHEMA = (
    "page_id long, url string, date string, http_head binary, payload binary, record_id string, "
    "record_type string, payload_digest string, payload_bytes long"
)
# The standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 3


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures. Null HTML gives an empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_payload_bytes: int = 1000,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write one record per capture to a new directory of ``.warc.gz`` files.

    Identical payloads of at least ``min_payload_bytes`` are deduplicated: the capture with the
    highest ``page_id`` becomes the response and the rest become revisits. Ties produce exactly one
    response, even among duplicate rows, and null IDs sort lowest. Smaller payloads, including empty
    and null ones, are always responses, and large payloads are never truncated. A null URL is
    written as ``about:blank``. Empty input produces a directory with no records, and extra columns
    are ignored. Every record gets a newly generated ID, digest and length. Each archive holds about
    ``archive_bytes`` before compression.
    """
    spark = captures.sparkSession
    payload = F.coalesce("payload", F.lit(b""))
    enriched = captures.select(CAPTURE_COLUMNS).withColumns(
        {
            "payload": payload,
            "digest": F.unhex(F.sha1(payload)),
            "size": F.length(payload),
            "serial": F.monotonically_increasing_id(),
        }
    )
    with scratch_scope():
        # Serial numbers distinguish duplicate rows, so they must be stable across task retries.
        staged = save(enriched, mean_size=F.avg("size"))
        revisits = materialize(
            _build_revisit_headers(
                staged.rows.filter(F.col("size") >= min_payload_bytes)
            )
        )
        revisit_keys = save(revisits.select("serial"))
        responses = filter_by_keys(
            staged.rows, F.col("serial"), revisit_keys, "left_anti"
        )
        members = _to_gzip_members(
            responses.unionByName(revisits, allowMissingColumns=True)
        )
        records_per_file = max(
            int(archive_bytes / ((staged.metrics["mean_size"] or 0) + 512)), 1
        )
        members.write.option("maxRecordsPerFile", records_per_file).text(
            path, lineSep="\0"
        )
    for name in files.list_names(spark, path):
        if name.endswith(".txt"):
            files.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from ``path``. Each archive is read by a single task.

    The result has the capture columns plus ``record_id``, ``record_type``, ``payload_digest``
    (hex SHA-1) and ``payload_bytes``. Payload and size are null for revisits. Raises an error if a
    response's payload does not match its declared digest.
    """

    def parse_partition(batches: Batches) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for archive in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            for fields, block in parse_records(archive):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block))
                    buffered_bytes += len(block) + 512
                if buffered_bytes >= CHUNK_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    archives = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(archives, parse_partition, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers, enriching each revisit with its response's size and ``page_id``.

    The ID is stored in ``refers_to``, which is null for responses. If several responses share a
    digest, the highest ID is used. Unmatched revisits are kept, with nulls in both columns.
    """
    headers = materialize(records.drop("payload", "http_head"))
    responses = headers.filter("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = headers.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved = skew_join(revisits, originals, "payload_digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def restore_captures(records: DataFrame) -> DataFrame:
    """Reconstruct captures from ``records``. Revisits with no matching response get a null payload."""
    responses = records.filter("record_type = 'response'")
    revisits = materialize(records.filter("record_type = 'revisit'").drop("payload"))
    revisit_digests = save(revisits.select("payload_digest").distinct())
    payloads = filter_by_keys(
        responses, F.col("payload_digest"), revisit_digests, "left_semi"
    )
    payloads = payloads.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    restored = skew_join(revisits, payloads, "payload_digest", "left")
    return responses.select(CAPTURE_COLUMNS).unionByName(
        restored.select(CAPTURE_COLUMNS)
    )


def _build_revisit_headers(captures: DataFrame) -> DataFrame:
    """Return the headers of all captures except the ``original`` for each digest."""
    headers = captures.drop("payload")
    original = F.max(F.struct("page_id", "url", "date", "serial")).alias("original")
    groups = headers.groupBy("digest").agg(original, F.count("*").alias("copies"))
    originals = groups.filter("copies > 1").drop("copies")
    return skew_join(headers, originals, "digest").filter("serial != original.serial")


def _to_gzip_members(records: DataFrame) -> DataFrame:
    """Compress each record into its own gzip member, omitting the final byte.

    Spark's text writer passes bytes through unchanged but appends a separator to each row. A gzip
    member ends with the high byte of its uncompressed size, so a NUL separator completes it. For
    records of 16 MiB or more, where that byte is nonzero, an empty member is appended first.
    """
    run_id = uuid.uuid4()

    def compress(record: dict) -> bytes:
        member = gzip.compress(_format(record, run_id), _COMPRESSION_LEVEL, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "payload"):
            yield [[compress(record) for record in chunk.to_pylist()]]

    return map_batches(records, compress_partition, "member binary").select(
        F.col("member").cast("string")
    )


def _format(record: dict, run_id: uuid.UUID) -> bytes:
    def build_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(run_id, str(row['serial'])).urn}>"

    original = record["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(record),
        "WARC-Date": record["date"],
        "WARC-Target-URI": as_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": as_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    http_head = (record["http_head"] or b"HTTP/1.1 200 OK").rstrip(
        b"\r\n"
    ) + b"\r\n\r\n"
    return format_record(fields, http_head + (record["payload"] or b""))


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    http_head, separator, payload = block.partition(b"\r\n\r\n")
    digest = _parse_payload_digest(fields)
    if fields["warc-type"] == "revisit":
        payload = None
    elif digest in (None, actual_digest := hashlib.sha1(payload).hexdigest()):
        digest = actual_digest
    else:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get("warc-page-id", "")
    return (
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        http_head + separator,
        payload,
        fields["warc-record-id"],
        fields["warc-type"],
        digest,
        None if payload is None else len(payload),
    )


def _parse_payload_digest(fields: dict[str, str]) -> str | None:
    """Return the SHA-1 payload digest as hex, if present. Writers may encode it as Base32 or hex."""
    algorithm, _, encoded = fields.get("warc-payload-digest", "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return encoded if len(encoded) == 40 else base64.b32decode(encoded.upper()).hex()
