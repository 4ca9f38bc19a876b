"""Tests for the LLM data CLI. All documents, turns, pages and credentials are synthetic."""

from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest

from daybook.llm.cli import main
from daybook.llm.decision_lists import DecisionList
from daybook.llm.warc.files import read_warc
from tests.llm.helpers import generate_text
from tests.llm.test_secret_scan import FINDINGS_SCHEMA, finding, random_token
from tests.llm.test_token_trees import EDITS_SCHEMA
from tests.llm.test_warc import HTML_CONTENT_TYPE, response

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
FILES_SCHEMA = "doc_id bigint, path string, text string"


@pytest.fixture
def folders(tmp_path):
    return (f"{tmp_path}/{index}" for index in count())


@pytest.fixture
def stored(frame, folders):
    """Return a function that writes rows to a new Parquet directory and returns its path."""

    def write_parquet(schema, rows):
        frame(schema, rows).coalesce(1).write.parquet(path := next(folders))
        return path

    return write_parquet


@pytest.fixture
def run(spark, folders):
    """Return a function that runs a command with a new output directory and returns its rows."""

    def run_command(command, inputs, *options):
        assert main([command, *inputs, output_dir := next(folders), *options]) == 0
        return pq.read_table(output_dir).to_pylist()

    return run_command


@pytest.fixture
def documents(stored):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        "too short",
    ]
    return stored(
        DOCUMENTS_SCHEMA,
        [(n, ["web", "books"][n // 2], text) for n, text in enumerate(texts)],
    )


def sorted_doc_ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_quality_rules_are_printed_and_applied(run, stored, documents, capsys):
    inputs = [documents, stored("doc_id bigint, quality int", [(0, 1)])]
    assert sorted_doc_ids(run("filter-quality", inputs)) == [0, 1, 2]
    assert DecisionList.from_json(capsys.readouterr().out) == DecisionList()
    assert sorted_doc_ids(
        row for row in run("filter-quality", inputs, "--report") if not row["kept"]
    ) == [3]


def test_removes_duplicate_and_contaminated_documents(run, stored, documents):
    assert sorted_doc_ids(run("deduplicate", [documents], "--threshold", "0.9")) == [
        0,
        2,
        3,
    ]
    inputs = [
        documents,
        stored("item_id bigint, text string", [(1, generate_text(2, 20))]),
    ]
    assert sorted_doc_ids(run("decontaminate", inputs)) == [0, 1, 3]
    assert sorted_doc_ids(run("decontaminate", inputs, "--report")) == [2]


def test_mixing_and_sharding(run, documents):
    assert sorted_doc_ids(run("mix", [documents], "web=1", "--budget", "240")) == [
        0,
        0,
        1,
        1,
    ]
    shard_source_counts = Counter(
        (row["shard"], row["source"]) for row in run("shard", [documents], "2")
    )
    assert shard_source_counts == {
        (shard, source): 1 for shard in (0, 1) for source in ("web", "books")
    }


def test_does_not_overwrite_existing_directory(documents):
    assert main(["shard", documents, documents, "2"]) == 1
    assert pq.read_table(documents).num_rows == 4


def test_formats_chats_and_counts_tokens(run, stored):
    turns_path = stored(
        "conv_id int, turn int, role string, text string", [(1, 0, "user", "hi")]
    )
    assert (
        run("format-chats", [turns_path])[0]["text"]
        == "<|im_start|>user<|im_sep|>hi<|im_end|>"
    )
    inputs = [stored(DOCUMENTS_SCHEMA, [(1, None, "one two")]), "byte_bpe_50k.tiktoken"]
    assert run("count-tokens", inputs)[0]["n_tokens"] == 2
    (edited_row,) = run(
        "count-tokens",
        inputs,
        "--edits",
        stored(EDITS_SCHEMA, [(1, 1, 7, 7, " three")]),
    )
    assert (edited_row["text"], edited_row["n_tokens"]) == ("one two three", 3)


def test_scans_licenses_and_secrets(run, stored):
    header = "# SPDX-License-Identifier: MIT\n"
    files_path = stored(
        FILES_SCHEMA, [(1, "app/config.py", f'{header}api_key = "{random_token(0)}"')]
    )
    assert run("scan-licenses", [files_path])[0]["license"] == "MIT"
    inputs = [files_path, stored(FINDINGS_SCHEMA, map(finding, range(300)))]
    assert sorted_doc_ids(run("scan-secrets", inputs)) == [1]
    assert (
        run("scan-secrets", inputs, "--redact")[0]["text"]
        == f'{header}api_key = "[REDACTED]"'
    )


def test_extracts_text_from_warc(spark, tmp_path):
    (tmp_path / "in.warc").write_bytes(response(b"<p>Hello</p>", HTML_CONTENT_TYPE))
    output_dir = f"{tmp_path}/out"
    assert (
        main(["derive-warc", f"{tmp_path}/in.warc", output_dir, "--only", "conversion"])
        == 0
    )
    (row,) = read_warc(spark, output_dir).collect()
    assert row.record.endswith(b"\r\n\r\nHello\r\n\r\n")
