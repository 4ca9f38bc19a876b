"""Parse and build WARC records, and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# The HTML standard requires the encoding declaration to appear within this many bytes.
_DECLARATION_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Maps declared encodings to the supersets that browsers use to decode them.
_ENCODING_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
# Matches a body that starts with markup or gzip data instead of a chunk size.
_UNCHUNKED_BODY_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?\s*+<|\x1f\x8b")


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> "Message":
        """Parse a message. Raise ValueError unless it starts with a complete `protocol` header."""
        header_end = _HEADER_END_PATTERN.search(data)
        if not header_end or not data.startswith(f"{protocol}/".encode()):
            raise ValueError(f"no {protocol} header")
        first_line, *lines = (
            data[: header_end.start()].decode(errors="replace").split("\n")
        )
        headers = []
        for line in lines:
            if line[:1] in " \t" and headers:
                headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                headers.append((name.strip(), value.strip()))
        return cls(first_line.strip(), headers, data[header_end.end() :])

    def fields(self) -> dict[str, str]:
        """Return headers keyed by lowercase name, keeping the last value of any duplicate."""
        return {name.lower(): value for name, value in self.headers}


def content_length(headers: Mapping[str, str]) -> int:
    """Return the declared length of a record's content block."""
    if not (length := headers.get("content-length", "")).isdecimal():
        raise ValueError("no readable Content-Length")
    return int(length)


def build_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null headers and adding the block length and digest."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split an archive into records by Content-Length. Raise ValueError if it is malformed."""
    while line := stream.readline():
        if not line.strip():
            continue
        header_lines = [line]
        while header_lines[0].startswith(b"WARC/") and header_lines[-1].strip():
            header_lines.append(stream.readline())
        length = content_length(Message.parse(b"".join(header_lines), "WARC").fields())
        if len(block := stream.read(length)) < length:
            raise ValueError("the archive ends within a record")
        yield b"".join([*header_lines, block, BLANK_LINE])


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the response body with any chunked transfer encoding removed.

    Some crawlers store the body already dechunked but keep the Transfer-Encoding header.
    """
    is_chunked = "chunked" in response.fields().get("transfer-encoding", "").lower()
    if not is_chunked or _UNCHUNKED_BODY_PATTERN.match(response.body):
        return response.body
    body, chunks, offset = response.body, [], 0
    while True:
        line_end = body.index(b"\r\n", offset)
        if (chunk_size := int(body[offset:line_end].partition(b";")[0], 16)) <= 0:
            return b"".join(chunks)
        chunks.append(body[line_end + 2 : line_end + 2 + chunk_size])
        offset = line_end + chunk_size + 4


def decode_payload(payload: bytes, headers: Mapping[str, str], max_bytes: int) -> str:
    """Decompress a payload and decode it to text.

    Charset precedence is byte order mark, Content-Type header, in-page declaration, then UTF-8.
    """
    compression = headers.get("content-encoding", "").lower()
    if compression in ("gzip", "x-gzip", "deflate"):
        has_header = compression != "deflate" or payload[:1] == b"\x78"
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        payload = decompressor.decompress(payload, max_bytes + 1)
        if len(payload) > max_bytes:
            raise ValueError(f"the payload unpacks to over {max_bytes} bytes")
    elif compression not in ("", "identity"):
        raise ValueError(f"unknown content encoding {compression}")
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return payload.decode(encoding, "replace")
    prefix = payload[:_DECLARATION_BYTES]
    for source in (headers.get("content-type", "").encode(), prefix):
        if charset_match := _CHARSET_PATTERN.search(source):
            try:
                encoding = codecs.lookup(charset_match[1].decode()).name
                # A page whose declaration is readable as ASCII cannot be UTF-16.
                if not (source is prefix and encoding.startswith("utf-16")):
                    return payload.decode(
                        _ENCODING_OVERRIDES.get(encoding, encoding), "replace"
                    )
            except (LookupError, UnicodeError):
                continue
    return payload.decode(errors="replace")
