"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each archive is processed by the task that reads it, so no shuffle is needed. Record IDs are
derived deterministically from the response, so task retries write byte-identical output.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockpulse.llm import html_text, warc_format
from dockpulse.llm.batches import arrow_schema
from dockpulse.llm.warc_format import MalformedInputError, Message

_DERIVED_SCHEMA = (
    "archive string, position int, warc_type string, record_id string, refers_to string, "
    "concurrent_to string, target_uri string, warc_date string, http_status int, "
    "source_digest string, source_intact boolean, block_digest string, fault string, record string"
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_OUTPUT_BATCH_CHARACTERS = 1 << 21


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` as ``archive`` and ``content``.

    A task holds one file in memory, still compressed. Spark limits each file to 2 GB.
    """
    reader = spark.read.options(pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True)
    return (
        reader.format("binaryFile")
        .load(path)
        .select(col("path").alias("archive"), "content")
    )


def derive_records(archives: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record per response, plus a ``conversion`` record for HTML and text.

    ``archives`` must have ``archive`` (a name) and ``content`` (the bytes of any number of
    records); other columns are ignored. Both derived records reference the response in
    ``WARC-Refers-To`` and copy its target URI and date. The metadata record contains all WARC and
    HTTP headers, the digests, and the page's title, meta tags and links. It references the
    conversion record in ``WARC-Concurrent-To``.

    Returns one row per derived ``record``, with its main fields as columns and the response's
    ``position`` among the records of its archive. ``source_digest`` is the declared payload digest,
    or a computed one if absent; ``source_intact`` indicates whether the declared digests match. An
    unparseable response yields only a metadata record, with the error in ``fault``. Corrupt data
    between records yields a row with a ``fault`` and no record. Null or empty content and empty
    input yield no rows, long pages are not truncated, and duplicate responses yield duplicate
    records with the same IDs.
    """
    input_df = archives.select(
        col("archive").cast("string"), col("content").cast("binary")
    )
    return input_df.mapInArrow(
        partial(_derive_batches, schema=arrow_schema(_DERIVED_SCHEMA)), _DERIVED_SCHEMA
    )


def write_derivatives(derived: DataFrame, path: str) -> None:
    """Write gzipped WARC files to ``warc_type=metadata`` and ``warc_type=conversion``."""
    records = derived.filter(col("record").isNotNull()).select("warc_type", "record")
    records.write.partitionBy("warc_type").text(
        path, "gzip", lineSep=warc_format.RECORD_END
    )


def _derive_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_chars = [], 0
    for batch in batches:
        for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
            for row in _derive_archive(content.as_py() or b""):
                rows.append({"archive": name, **row})
                buffered_chars += len(row.get("record") or row["fault"])
                if buffered_chars >= _OUTPUT_BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _derive_archive(content: bytes) -> Iterator[dict]:
    for position, record in enumerate(warc_format.read_records(content)):
        if isinstance(record, MalformedInputError):
            yield {"position": position, "fault": str(record)}
        elif record.get("WARC-Type") == "response":
            yield from (
                {"position": position, **row} for row in _derive_response(record)
            )


def _derive_response(record: Message) -> Iterator[dict]:
    status = None
    response = Message([], record.body)
    page = None
    error_message = None
    try:
        status, response = warc_format.parse_http_response(record.body)
        page = _read_payload(response)
    except MalformedInputError as exc:
        error_message = str(exc)

    declared_block_digest = record.get("WARC-Block-Digest")
    declared_payload_digest = record.get("WARC-Payload-Digest")
    digest_checks = {
        warc_format.digest_matches(declared_block_digest, record.body),
        warc_format.digest_matches(declared_payload_digest, response.body),
    } - {None}
    source = {
        "refers_to": record.get("WARC-Record-ID"),
        "target_uri": record.get("WARC-Target-URI"),
        "warc_date": record.get("WARC-Date"),
        "http_status": status,
        "source_digest": declared_payload_digest or warc_format.digest(response.body),
        "source_intact": all(digest_checks) if digest_checks else None,
        "fault": error_message,
    }
    response_metadata = {
        "Status": status,
        "Headers": response.headers,
        "Entity-Length": len(response.body),
        "Entity-Digest": source["source_digest"],
    }
    conversion_id = None
    if page:
        conversion = _build_derived_row(
            source, "conversion", "text/plain; charset=utf-8", page.text
        )
        conversion_id = conversion["record_id"]
        response_metadata["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
        yield conversion
    envelope = {
        "WARC-Header-Metadata": record.headers,
        "Block-Digest": declared_block_digest or warc_format.digest(record.body),
        "HTTP-Response-Metadata": response_metadata,
    }
    block = json.dumps({"Envelope": envelope})
    yield _build_derived_row(
        source, "metadata", "application/json", block, conversion_id
    )


def _read_payload(response: Message) -> html_text.Page | None:
    """Parse the response body as a page, or return None if it is neither HTML nor plain text."""
    content_type = response.get("Content-Type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = html_text.decode(warc_format.decode_body(response), content_type)
    if media_type in _HTML_TYPES:
        return html_text.parse_page(text)
    return html_text.Page(text, None, [], [])


def _build_derived_row(
    source: dict,
    warc_type: str,
    content_type: str,
    block: str,
    concurrent_to: str | None = None,
) -> dict:
    source_key = [
        source[name]
        for name in ("refers_to", "target_uri", "warc_date", "source_digest")
    ]
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([warc_type, *source_key])).urn}>"
    )
    block_digest = warc_format.digest(block.encode())
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source["warc_date"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": source["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    return {
        **source,
        "warc_type": warc_type,
        "record_id": record_id,
        "concurrent_to": concurrent_to,
        "block_digest": block_digest,
        "record": warc_format.write_record(headers, block),
    }
