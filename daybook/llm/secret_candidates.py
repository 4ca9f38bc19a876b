"""Extract candidate secrets from text and build the features used to classify them."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Match a private key through its END line or, if it is truncated, the base64 lines that follow.
_KEY_BODY_PATTERN = rf"(?:[\w\s+/=:,.()\\]++|-(?!----))*+-----END {_KEY_LABEL_PATTERN}"
_KEY_LINES_PATTERN = r"(?:(?:\s|\\[rn])++[\w+/=]{40,}+)*+"
# A candidate is a private key, a quoted value in an assignment, an unquoted password, a password
# in a URL, a JSON Web Token, or a long token (at least 20 characters, or 16 with a digit).
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9_])(?:{})".format(
    "|".join(
        [
            f"-----BEGIN {_KEY_LABEL_PATTERN}(?:{_KEY_BODY_PATTERN}|{_KEY_LINES_PATTERN})",
            r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])""",
            r"""(?<=[=:] ?)(?<=(?i:password|passwd|secret) ?[=:] ?)[^\s"',;]{6,}+""",
            r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s@/]{4,}+(?=@)",
            r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++",
            r"(?=[\w+/-]{16})(?=[\w+/-]{20}|[A-Za-z_+/-]*+\d)[\w+/-]++={0,2}",
        ]
    )
)
_CONTEXT_CHARS = 48

# Common English and programming words. Strings made up of these are rarely credentials.
DICTIONARY = """
    about abstract access account admin after all and api application array auth back base before
    buffer build button cache call change check class client close code column config connect
    content context control count create current data date default delete document down dummy
    element end error event example exception factory fake field file filter find first for form
    from function get group handle header here host image index info input insert instance
    interface item key last length line link list load local log main manage map max message method
    model module name new node not number object open option order output page param pass path
    place holder point process product provider query read record replace request resource response
    result sample search secret select server service session set size source start state status
    store stream string system table task test text the this time token type update user util valid
    value version view window with word work write your
""".split()

# Surrounding text that indicates a credential, identifier, placeholder, URL password or URL path.
_CONTEXT_PATTERNS = {
    "credential": "token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer",
    "identifier": r"commit|sha\d|md5|hash|checksum|digest|uuid|etag|revision|trace|(\b|_)id\b",
    "stand_in": "example|sample|dummy|placeholder|fake|mock",
    "url_login": r"://[^\s/]+:$",
    "url_path": r"://[^\s:?]*$",
}
# File path categories: configuration, tests and documentation, and generated files.
_PATH_PATTERNS = {
    "settings": r"\.env|secret|credential|config|settings|deploy|\.(ya?ml|ini|toml|pem|tfvars)$",
    "illustration": r"test|fixture|example|sample|readme|(^|/)docs?/|\.(md|rst)$",
    "generated": r"lock|\.sum$|\.min\.js$|vendor/|changelog|\.log$",
}


def find_candidates(texts: DataFrame) -> DataFrame:
    """Extract each `candidate` and its context from rows with a unique `key`, `path` and `text`.

    `start` (inclusive) and `end` (exclusive) are zero-based code point offsets. `before` and
    `after` hold the surrounding text and never extend into an adjacent candidate.
    """
    matches = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    # Use a generator so that Spark does not evaluate the regex a second time for the filter.
    nonempty_matches = explode(
        F.filter(array(matches), lambda candidates: size(candidates) > 0)
    )
    gaps = transform(
        split("text", _CANDIDATE_PATTERN),
        lambda gap: struct(
            F.length(gap).alias("length"),
            left(gap, lit(_CONTEXT_CHARS)).alias("head"),
            right(gap, lit(_CONTEXT_CHARS)).alias("tail"),
        ),
    )
    with_context = transform(
        "found",
        lambda candidate, index: struct(
            index.alias("number"),
            candidate.alias("candidate"),
            (col("gaps")[index]["length"] + F.length(candidate)).alias("advance"),
            col("gaps")[index]["tail"].alias("before"),
            col("gaps")[index + 1]["head"].alias("after"),
        ),
    )
    return (
        texts.select("key", "path", "text", nonempty_matches.alias("found"))
        .select("key", "path", "found", gaps.alias("gaps"))
        .select("key", "path", inline(with_context))
        .withColumn(
            "end", F.sum("advance").over(Window.partitionBy("key").orderBy("number"))
        )
        .withColumn("start", col("end") - F.length("candidate"))
        .drop("number", "advance")
    )


def replace_candidates(text: Column, mask: Column, replacement: str) -> Column:
    """Replace all flagged candidates at once. `mask` holds one boolean per candidate, in order."""
    matches = regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)
    redacted = zip_with(
        matches, mask, lambda value, redact: when(redact, replacement).otherwise(value)
    )
    parts = zip_with(
        split(text, _CANDIDATE_PATTERN),
        redacted,
        lambda gap, value: concat_ws("", gap, value),
    )
    return array_join(parts, "")


def build_candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build numeric features from `candidate`, `path`, `before` and `after`, treating null as empty."""
    candidate, path, before, after = (
        coalesce(name, lit("")) for name in ("candidate", "path", "before", "after")
    )
    length = greatest(F.length(candidate), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    longest_first = sorted(dictionary, key=len, reverse=True)
    unmatched_text = regexp_replace(
        candidate, "(?i)" + "|".join(map(re.escape, longest_first)), ""
    )
    line_prefix = substring_index(before, "\n", -1)
    words_before = lower(substring_index(line_prefix, " ", -4))
    words_after = lower(substring_index(substring_index(after, "\n", 1), " ", 4))
    features = {
        "length": length,
        "digits": match_rate(r"\d"),
        "capitals": match_rate("[A-Z]"),
        "signs": match_rate("[^A-Za-z0-9]"),
        "blanks": match_rate(r"\s"),
        "dots": match_rate(r"\."),
        "letter_digit_transitions": match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": match_rate(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repeated_characters": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - F.length(unmatched_text) / length,
        "assigned": line_prefix.rlike(r"""[=:]\s*["']?$"""),
        **{
            f"{kind}_before": words_before.rlike(pattern)
            for kind, pattern in _CONTEXT_PATTERNS.items()
        },
        **{
            f"{kind}_after": words_after.rlike(pattern)
            for kind, pattern in _CONTEXT_PATTERNS.items()
        },
        **{
            f"{kind}_path": lower(path).rlike(pattern)
            for kind, pattern in _PATH_PATTERNS.items()
        },
    }
    return {name: value.cast("double") for name, value in features.items()}
