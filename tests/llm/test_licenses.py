"""Tests for license detection. All files and copyright holders are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest

from daybook.llm.license_templates import FULL_TEXTS
from daybook.llm.licenses import UNRECOGNISED, scan_licenses
from tests.helpers import to_multiset, collect_multiset
from tests.llm.helpers import generate_text, uses_python_udf

SCHEMA = "doc_id bigint, path string, text string"


def test_detects_license_headers_regardless_of_position_and_format(frame):
    def format_as_comment(text):
        lines = ["Copyright (c) 2021 Jo Example", "", *textwrap.wrap(text, 70)]
        return "".join(f"# {line}\n" for line in lines) + "import os\n"

    cases = [
        (format_as_comment(text), license_id) for license_id, text in FULL_TEXTS.items()
    ]
    cases += [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("Licenced under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
        ("Creative Commons Attribution-NonCommercial-NoDerivs 2.0", "CC-BY-NC-ND-2.0"),
        ("See http://creativecommons.org/licenses/by-nc-sa/3.0/", "CC-BY-NC-SA-3.0"),
        (
            "Copyright 2020 Acme. All rights reserved.\nLicensed under the MIT License.",
            "MIT",
        ),
        (f"{generate_text(1, 200_000)}. Released under the MIT License. Bye.", "MIT"),
        (
            "# Copyright (c) Example Corporation. All rights reserved.\n# Licensed under the MIT"
            " License. See License.txt in the project root for license information.",
            "MIT",
        ),
        ("This work is licensed under the Example License", None),
        ("SPDX-License-Identifier: Example", None),
        ("The pub lost its licence after a warrant was served last week.", None),
        ("We have released version 2 of the game.", None),
        ("", None),
        (None, None),
    ]
    result_df = scan_licenses(
        frame(SCHEMA, [(n, None, text) for n, (text, _) in enumerate(cases)])
    )
    assert not uses_python_udf(result_df)
    assert [row.license for row in sorted(result_df.collect())] == [
        license_id for _, license_id in cases
    ]


def test_identifies_long_license_files_by_heading(frame):
    body = f"\n\n{generate_text(1, 3000)}"
    cases = [
        ("\n  Apache License\r\n  Version 2.0, January 2004", "Apache-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-2.0"),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "LGPL-2.0"),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0-1.0"),
        ("MOZILLA PUBLIC LICENSE\nVersion 1.1", "MPL-1.1"),
        (
            f"Our terms{body} license\n\nMozilla Public License Version 2.0\n=====",
            "MPL-2.0",
        ),
        ("Example Evaluation Terms\nSecond edition", UNRECOGNISED),
    ]
    files = [
        (n, f"{n}/LICENSE", f"{heading}{body} license")
        for n, (heading, _) in enumerate(cases)
    ]
    actual = sorted(
        scan_licenses(frame(SCHEMA, [*files, (9, "LICENSE", None)])).collect()
    )
    assert [row.license for row in actual] == [
        *(license_id for _, license_id in cases),
        UNRECOGNISED,
    ]


def test_files_inherit_from_nearest_license_file(frame, without_broadcasts):
    cases = [
        ("LICENSE", FULL_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        (
            "a/COPYING.txt",
            FULL_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "a/COPYING.txt",
        ),
        ("a/b/c/deep.py", None, "GPL-3.0", "inherited", "a/COPYING.txt"),
        ("./a//odd.py", "", "GPL-3.0", "inherited", "a/COPYING.txt"),
        ("a/own.py", "SPDX-License-Identifier: ISC", "ISC", "header", "a/own.py"),
        ("ab/license_check.py", "x", "MIT", "inherited", "LICENSE"),
        (
            "closed/LICENSE",
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "closed/LICENSE",
        ),
        ("closed/x.py", "x", UNRECOGNISED, "inherited", "closed/LICENSE"),
        (
            "dual/LICENSE-MIT",
            FULL_TEXTS["MIT"],
            "MIT",
            "license_file",
            "dual/LICENSE-MIT",
        ),
        (
            "dual/LICENSE-ISC",
            FULL_TEXTS["ISC"],
            "ISC",
            "license_file",
            "dual/LICENSE-ISC",
        ),
        ("dual/x.py", "x", "ISC", "inherited", "dual/LICENSE-ISC"),
        (
            "gem/ISC-LICENSE",
            FULL_TEXTS["ISC"],
            "ISC",
            "license_file",
            "gem/ISC-LICENSE",
        ),
        ("gem/lib/x.rb", "x", "ISC", "inherited", "gem/ISC-LICENSE"),
        (
            "c/LICENSE.isc.txt",
            FULL_TEXTS["ISC"],
            "ISC",
            "license_file",
            "c/LICENSE.isc.txt",
        ),
        ("c/license.py", "x", "ISC", "inherited", "c/LICENSE.isc.txt"),
        (None, "x", None, None, None),
        *[("hot/same.py", "x", "MIT", "inherited", "LICENSE")] * 30,
    ]
    files_df = frame(
        f"{SCHEMA}, license string", [(None, *case[:2], "stale") for case in cases]
    )
    actual = collect_multiset(
        scan_licenses(files_df), "path", "license", "origin", "license_path"
    )
    assert actual == to_multiset((case[0], *case[2:]) for case in cases)


def test_cosine_similarity_matches_reference_implementation(frame):
    templates = {"A": "open license for all for ever", "B": "closed license for none"}
    notice = "an open license for all for now"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(term_freq)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, term_freq in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = sum(
        w * compute_tfidf(templates["A"]).get(term, 0)
        for term, w in compute_tfidf(notice).items()
    )
    templates_df = frame(
        "license string, text string", [*templates.items(), ("C", None)]
    )
    (row,) = scan_licenses(frame(SCHEMA, [(1, "x", notice)]), templates_df).collect()
    assert (row.license, row.cosine) == ("A", pytest.approx(expected, abs=1e-6))
    assert scan_licenses(frame(SCHEMA, []), templates_df.limit(0)).collect() == []
