"""All pages and records in these tests are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.warc.derivatives import build_derived_rows, derive_records
from daybook.llm.warc.files import read_warc, write_warc
from daybook.llm.warc.markup import parse_html
from daybook.llm.warc.records import Message, build_record
from daybook.settings import session_setting
from tests.helpers import to_multiset, get_physical_plan, collect_multiset

PAGE = (
    '<!DOCTYPE html><title>A &amp; B</title><script>var t = "</p>";</script><!-- <p>no -->'
    '<h1>Head</h1><p>1 < 2,\n <b>caf&eacute;<br><a title="a>b" href="/x?a=1&amp;b=2">next</a>'
).encode()
HTML_CONTENT_TYPE = "Content-Type: text/html"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, *http_headers, **warc_headers):
    http_head = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode()
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:uuid:1>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/é",
    }
    return build_record(default_headers | warc_headers, http_head + body)


def derive_and_parse_records(source, max_bytes=10_000):
    rows = build_derived_rows(source, max_bytes)
    return rows, [Message.parse(row["record"][:-4], "WARC") for row in rows]


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    cookies = ["Set-Cookie: a=1", "Set-Cookie: b=2;", "  Secure"]
    source = response(
        PAGE, HTML_CONTENT_TYPE, *cookies, **{"WARC-Payload-Digest": sha1(PAGE)}
    )
    rows, (metadata, conversion) = derive_and_parse_records(source)
    for row, record in zip(rows, (metadata, conversion)):
        fields = record.fields()
        assert fields["warc-refers-to"] == row["refers_to"] == "<urn:uuid:1>"
        assert fields["warc-target-uri"] == "https://example.org/é"
        assert fields["warc-date"] == "2024-01-02T03:04:05Z"
        assert fields["warc-block-digest"] == sha1(record.body)
        assert int(fields["content-length"]) == len(record.body)
        assert (row["payload_digest"], row["digests_match"]) == (sha1(PAGE), True)
    assert (
        metadata.fields()["warc-concurrent-to"] == conversion.fields()["warc-record-id"]
    )
    assert conversion.body.decode() == "Head\n1 < 2, café\nnext"

    parsed_metadata = json.loads(metadata.body)
    assert (
        list(map(tuple, parsed_metadata["warc_headers"]))
        == Message.parse(source, "WARC").headers
    )
    assert parsed_metadata["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; Secure"],
    ]
    assert (parsed_metadata["title"], parsed_metadata["links"]) == (
        "A & B",
        ["/x?a=1&b=2"],
    )
    assert (
        derive_and_parse_records(source.replace(b"Head", b"Heat"))[0][0][
            "digests_match"
        ]
        is False
    )


@pytest.mark.parametrize(
    "body, headers",
    [
        (
            b"2\r\nca\r\n3;x\r\nf\xc3\xa9\r\n0\r\n\r\n",
            [HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"],
        ),
        (
            gzip.compress("café".encode(), mtime=0),
            [HTML_CONTENT_TYPE, "Content-Encoding: gzip"],
        ),
        (b"caf\xe9", ["Content-Type: text/plain; charset=ISO-8859-1"]),
        (b'<meta charset="latin1">caf\xe9', [f"{HTML_CONTENT_TYPE}; charset=nonsense"]),
        ("<p>café".encode(), [HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"]),
        ("café".encode("utf-16"), [HTML_CONTENT_TYPE]),
        ("café".encode("utf-8-sig"), [f"{HTML_CONTENT_TYPE}; charset=latin1"]),
        ('<meta charset="utf-16">café'.encode(), [HTML_CONTENT_TYPE]),
    ],
)
def test_decodes_response_body(body, headers):
    assert (
        derive_and_parse_records(response(body, *headers))[1][1].body.decode() == "café"
    )


@pytest.mark.parametrize(
    "text, named, written", [("“5 €”", "ISO-8859-1", "cp1252"), ("體", "gb2312", "gbk")]
)
def test_declared_charset_follows_browser_aliases(text, named, written):
    source = response(text.encode(written), f"{HTML_CONTENT_TYPE}; charset={named}")
    assert derive_and_parse_records(source)[1][1].body.decode() == text


@pytest.mark.parametrize(
    "element",
    ["<title-bar></title-bar>", '<script src="a.js"/>', "<svg><style/></svg>"],
)
def test_extracts_text_after_custom_and_self_closing_elements(element):
    assert parse_html(f"<p>one</p>{element}<p>two</p>") == (None, "one\ntwo", [])


@pytest.mark.parametrize(
    "source",
    [
        b"",
        response(PAGE, HTML_CONTENT_TYPE)[:-30],
        response(b"zz\r\n", HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"),
        response(b"not packed", HTML_CONTENT_TYPE, "Content-Encoding: gzip"),
        response(
            gzip.compress(b"x" * 20_000), HTML_CONTENT_TYPE, "Content-Encoding: gzip"
        ),
    ],
    ids=["empty", "cut off", "bad chunk", "bad packing", "too large"],
)
def test_invalid_response_yields_metadata_record_with_error(source):
    (row,), _ = derive_and_parse_records(source)
    assert row["warc_type"] == "metadata" and row["error"] and row["refers_to"]


@settings(max_examples=300)
@given(st.integers(0, 500), st.integers(0, 20), st.binary(max_size=8))
def test_corrupted_records_do_not_raise(start, length, noise):
    source = response(PAGE, HTML_CONTENT_TYPE)
    derive_and_parse_records(source[:start] + noise + source[start + length :])


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a x="', "<", "<title", "<style/"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_html("shown " + opening * 200_000).text.startswith("shown")


def test_derive_records_handles_edge_case_rows(frame):
    large_response = response(b"<p>word</p>" * 200_000, HTML_CONTENT_TYPE)
    image_response = response(
        b"\x89PNG", "Content-Type: image/png", **{"WARC-Record-ID": None}
    )
    sources = [
        None,
        response(b"", **{"WARC-Type": "request"}),
        image_response,
        large_response,
        large_response,
    ]
    archive_df = frame("record binary, error int", [(source, 1) for source in sources])
    result_df = derive_records(archive_df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_multiset(result_df, "warc_type", "error") == {
        ("metadata", None): 3,
        ("conversion", None): 2,
    }
    assert len(collect_multiset(result_df, "record_id")) == 3
    assert derive_records(archive_df.limit(0)).collect() == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_files_round_trip_arbitrary_bytes(spark, frame, tmp_path, compression):
    nested_response = response(
        bytes(range(256)) + b"\r\n\r\n" + response(PAGE, HTML_CONTENT_TYPE)
    )
    rows = [
        (nested_response,),
        (response(b""),),
        (response(PAGE * 20_000, HTML_CONTENT_TYPE),),
    ]
    write_warc(frame("record binary", [*rows, (None,)]), f"{tmp_path}/out", compression)
    assert collect_multiset(
        read_warc(spark, f"{tmp_path}/out"), "record"
    ) == to_multiset(rows)


def test_reads_multi_member_gzip_and_rejects_truncated_file(spark, tmp_path):
    source = response(PAGE, HTML_CONTENT_TYPE)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(source) * 3)
    (tmp_path / "cut.warc").write_bytes(source + source[:-40])
    assert collect_multiset(
        read_warc(spark, f"{tmp_path}/whole.warc.gz"), "record"
    ) == {(source,): 3}
    with pytest.raises(Exception, match="cut.warc is broken"):
        read_warc(spark, f"{tmp_path}/cut.warc").collect()


def test_reads_mixed_gzip_and_uncompressed_files_across_arrow_batches(spark, tmp_path):
    rng = random.Random(0)
    line_endings = [b"", b"\r", b"\r\r", b"\r\n", b"\r\n\r\n"]
    filenames = ["a.warc.gz", "b.warc.gz", "c.warc.gz", "d.warc", "e.warc"]
    expected = []
    for filename in filenames:
        rng.shuffle(line_endings)
        records = [response(rng.randbytes(30_000) + ending) for ending in line_endings]
        chunks = map(gzip.compress, records) if filename.endswith(".gz") else records
        (tmp_path / filename).write_bytes(b"".join(chunks))
        expected += [(filename, record) for record in records]
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    for max_partition_bytes in ("10k", "1g"):
        with (
            session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
            session_setting(spark, "spark.sql.files.minPartitionNum", "1"),
            session_setting(
                spark, "spark.sql.files.maxPartitionBytes", max_partition_bytes
            ),
        ):
            actual = read_warc(spark, str(tmp_path)).collect()
        assert to_multiset(
            (path.split("/")[-1], record) for path, record in actual
        ) == to_multiset(expected)


def test_gzip_file_is_streamed_and_rejected_if_truncated(spark, tmp_path):
    source = response(PAGE, HTML_CONTENT_TYPE)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(source))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(source[:-5]))
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "10"):
        assert read_warc(spark, f"{tmp_path}/whole.warc.gz").first().record == source
    with pytest.raises(Exception, match="cut.warc.gz is broken"):
        read_warc(spark, f"{tmp_path}/cut.warc.gz").collect()
