"""Derive a metadata record and a plain-text record from each WARC response.

These correspond to the WAT and WET files of public crawls and take a single pass with no shuffle.
Record ids are derived deterministically from the source, so task retries produce identical bytes.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.functions.names import column
from daybook.llm.warc import records
from daybook.llm.warc.markup import Page, parse_html
from daybook.llm.warc.records import Message
from daybook.llm.words import batch_texts

_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "digests_match": pa.bool_(),
        "error": pa.string(),
        "record": pa.binary(),
    }
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(
    archive: DataFrame,
    record_column: str = "record",
    max_decompressed_bytes: int = 2**26,
) -> DataFrame:
    """Return a `metadata` record per response, plus a `conversion` record for HTML or plain text.

    Both reference the response in `WARC-Refers-To`. The metadata record references the conversion
    record in `WARC-Concurrent-To`. Its body is JSON with all of the source's WARC and HTTP headers
    in their original order, its digests, and the page's title and links. Each row has the `record`,
    its `warc_type`, `record_id`, `refers_to` and `target_uri`, the source's `payload_digest`, and
    `digests_match`, the result of verifying the source's declared digests.

    A response that cannot be parsed, or whose decompressed payload exceeds
    `max_decompressed_bytes`, produces only a metadata record with `error` set. Null rows and other
    record types are skipped. Duplicate responses produce duplicate records, and a response without
    an id gets one from its content hash. Other columns are ignored, and empty input returns no rows.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sources in (batch[0].drop_null() for batch in batches):
            for batch_slice in batch_texts(sources):
                rows = [
                    row
                    for source in sources[batch_slice].to_pylist()
                    for row in build_derived_rows(source, max_decompressed_bytes)
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return archive.select(column(record_column)).mapInArrow(
        derive_batches, from_arrow_schema(_SCHEMA)
    )


def build_derived_rows(
    source: bytes, max_decompressed_bytes: int
) -> list[dict[str, Any]]:
    """Build the `derive_records` output rows for a single WARC record."""
    fields, metadata, page = {}, {}, None
    try:
        record = Message.parse(source, "WARC")
        fields = record.fields()
        if fields.get("warc-type") != "response":
            return []
        metadata["warc_headers"] = record.headers
        page = _parse_response(record.body, fields, metadata, max_decompressed_bytes)
    except (ValueError, zlib.error) as error:
        metadata["error"] = str(error)

    blocks = {"metadata": ("application/json", json.dumps(metadata).encode())}
    if page:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            page.text.encode(errors="replace"),
        )
    source_id = fields.get("warc-record-id") or _record_id(
        hashlib.sha256(source).hexdigest()
    )
    record_ids = {
        warc_type: _record_id(f"{warc_type} {source_id}") for warc_type in blocks
    }
    rows = []
    for warc_type, (content_type, block) in blocks.items():
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": fields.get("warc-date"),
            "WARC-Target-URI": fields.get("warc-target-uri"),
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if warc_type == "metadata" else None
            ),
            "Content-Type": content_type,
        }
        rows.append(
            {
                "warc_type": warc_type,
                "record_id": record_ids[warc_type],
                "refers_to": source_id,
                "target_uri": fields.get("warc-target-uri"),
                "record": records.build_record(headers, block),
                **{
                    name: metadata.get(name)
                    for name in ("payload_digest", "digests_match", "error")
                },
            }
        )
    return rows


def _parse_response(
    body: bytes, fields: dict[str, str], metadata: dict, max_decompressed_bytes: int
) -> Page | None:
    """Parse a response, updating `metadata` in place so partial results are preserved on error."""
    if len(body) < (length := records.content_length(fields)):
        raise ValueError("the record is shorter than its Content-Length")
    block = body[:length]
    response = Message.parse(block, "HTTP")
    metadata.update(status_line=response.first_line, http_headers=response.headers)

    payload = records.extract_payload(response)
    declared_digest = fields.get("warc-payload-digest")
    digest_checks = {
        records.digest_matches(fields.get("warc-block-digest"), block),
        # Crawlers differ on whether the digest includes chunked transfer encoding framing.
        records.digest_matches(declared_digest, payload)
        or records.digest_matches(declared_digest, response.body),
    } - {None}
    metadata.update(
        payload_length=len(payload),
        payload_digest=declared_digest or records.digest(payload),
        digests_match=all(digest_checks) if digest_checks else None,
    )

    http_fields = response.fields()
    media_type = http_fields.get("content-type", "").partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    content = records.decode_payload(payload, http_fields, max_decompressed_bytes)
    page = parse_html(content) if media_type in _HTML_TYPES else Page(None, content, [])
    metadata.update(title=page.title, links=page.links)
    return page


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
