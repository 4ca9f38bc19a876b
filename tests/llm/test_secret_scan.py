"""All credentials in these tests are synthetic and come from a seeded generator."""

import random
import string

import pytest
from pyspark.sql.functions import col

from daybook.llm.forests import Forest
from daybook.llm.secret_candidates import (
    DICTIONARY,
    build_candidate_features,
    find_candidates,
)
from daybook.llm.secret_scan import redact_secrets, scan_secrets, train_secret_filter
from daybook.sources.literals import create_literal_df
from tests.helpers import to_multiset, collect_multiset
from tests.llm.helpers import generate_text, uses_python_udf

FINDINGS_SCHEMA = (
    "candidate string, path string, before string, after string, is_secret boolean"
)
DOCUMENTS_SCHEMA = "doc_id bigint, path string, text string"


def random_token(seed, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=32))


def finding(seed):
    """Build a labeled finding. Each negative differs from a positive only in value, context or path."""
    phrase = "_".join(random.Random(seed).sample(DICTIONARY, 5))
    token = random_token(
        seed, [string.hexdigits, string.ascii_letters + string.digits][seed % 2]
    )
    return [
        (token, "app/config.py", 'api_key = "', '"', True),
        (token, None, "Authorization: Bearer ", None, True),
        (phrase, "app/config.py", 'api_key = "', '"', False),
        (token, "app/config.py", 'checksum = "', '"', False),
        (token, "tests/keys.py", 'api_key = "', '"', False),
    ][seed % 5]


@pytest.fixture(scope="module")
def secret_filter(spark):
    rows = [
        *map(finding, range(600)),
        (None, None, None, None, False),
        ("x", "p", "", "", None),
    ]
    return train_secret_filter(
        create_literal_df(spark, rows, FINDINGS_SCHEMA), max_examples=500, trees=20
    )


def test_forest_classifies_held_out_findings(frame, secret_filter):
    holdout_df = frame(FINDINGS_SCHEMA, map(finding, range(1000, 1500)))
    holdout_df = holdout_df.withColumn("truth", col("is_secret"))
    confusion_matrix = collect_multiset(
        secret_filter.judge(holdout_df), "truth", "is_secret"
    )
    assert confusion_matrix[True, True] >= 196 and confusion_matrix[False, False] >= 294


def test_forest_expression_averages_leaf_probabilities(frame):
    def make_node(low, high, probability=0.0, feature=0, threshold=0.0):
        return dict(
            feature=feature,
            threshold=threshold,
            low=low,
            high=high,
            probability=probability,
        )

    stump = [
        make_node(1, 2, feature=1, threshold=5.0),
        make_node(1, 1, 0.25),
        make_node(2, 2, 0.75),
    ]
    forest = Forest([stump, [make_node(0, 0, 0.5)]], depth=3)
    df = frame("features array<double>", [([9.0, 5.0],), ([0.0, 5.5],)])
    assert df.select(forest.probability(col("features"))).collect() == [
        (0.375,),
        (0.625,),
    ]


def test_computes_candidate_features(frame):
    features = build_candidate_features(["user", "name"])
    df = frame(
        FINDINGS_SCHEMA, [("UserName7x", "docs/a.md", "token\nthe commit ", "", None)]
    )
    values = df.select(*[expr.alias(name) for name, expr in features.items()]).first()
    assert values.length == 10 and values.dictionary_coverage == 0.8
    assert (values.letter_digit_transitions, values.case_transitions) == (0.2, 0.3)
    assert (values.credential_before, values.identifier_before) == (0, 1)
    assert values.illustration_path == 1


def test_candidates_have_exact_spans(frame):
    expected = ["p@ss-w0rd!", "hunter22", "s3cr3t", "-----BEGIN RSA PRIVATE KEY-----"]
    expected += ["a1" * 8] * 2
    text = '😀 x = "{}"\npassword: {} db://me:{}@host\n{}\n{} {} short1 internationalize'.format(
        *expected
    )
    candidates = find_candidates(
        frame("key int, path string, text string", [(1, None, text)])
    ).collect()
    assert [row.candidate for row in candidates] == expected
    assert [text[row.start : row.end] for row in candidates] == expected


def test_private_keys_and_jwts_are_matched_in_full(frame):
    def build_private_key(label, separator, num_lines=3):
        body = [random_token(n) * 2 for n in range(num_lines)]
        return separator.join(
            [f"-----BEGIN {label}-----", *body, "Ab==", f"-----END {label}-----"]
        )

    truncated_key = build_private_key("EC PRIVATE KEY", "\n").partition("\nAb==")[0]
    cases = [
        ("secret: ", build_private_key("RSA PRIVATE KEY", "\r\n  "), "\nport: 1"),
        ('{"private_key": "', build_private_key("PRIVATE KEY", "\\n"), '\\n"}'),
        (
            "",
            build_private_key("PGP PRIVATE KEY BLOCK", "\nA-b: c\n", num_lines=20_000),
            "",
        ),
        ("", truncated_key, "\nand so on"),
        ("Bearer ", "eyJ" + ".".join(map(random_token, range(3))), ". Next"),
    ]
    rows = [(n, None, "".join(case)) for n, case in enumerate(cases)]
    candidates_df = find_candidates(frame("key int, path string, text string", rows))
    expected_spans = [
        (n, len(prefix), len(prefix + value))
        for n, (prefix, value, _) in enumerate(cases)
    ]
    assert collect_multiset(candidates_df, "key", "start", "end") == to_multiset(
        expected_spans
    )


def test_scan_and_redact_handle_edge_case_rows(frame, secret_filter):
    padding = generate_text(1, 150_000)
    template = '{}\napi_key = "{}"\nchecksum = "{}"\napi_key = "{}"'
    text_with_secrets = template.format(padding, *map(random_token, range(3)))
    clean_rows = [
        (1, "app/config.py", None, 1),
        (2, None, "", None),
        (3, None, "plain words", 2),
    ]
    docs_df = frame(
        f"{DOCUMENTS_SCHEMA}, start int",
        [(None, "app/config.py", text_with_secrets, 0)] * 2 + clean_rows,
    )

    report_df = scan_secrets(docs_df, secret_filter)
    assert not uses_python_udf(report_df)
    expected_findings = [(f"{random_token(n)[:4]}...", n != 1) for n in range(3)]
    assert collect_multiset(report_df, "preview", "is_secret") == to_multiset(
        expected_findings * 2
    )

    redacted_row = (
        None,
        "app/config.py",
        template.format(padding, "#", random_token(1), "#"),
        0,
    )
    assert collect_multiset(redact_secrets(docs_df, secret_filter, "#")) == to_multiset(
        [redacted_row] * 2 + clean_rows
    )
    assert scan_secrets(docs_df.limit(0), secret_filter).collect() == []


@pytest.mark.parametrize("rows", [[], [finding(0)]])
def test_training_requires_both_classes(frame, rows):
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(frame(FINDINGS_SCHEMA, rows))
