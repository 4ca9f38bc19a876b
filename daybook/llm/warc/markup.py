"""Extract visible text, title and links from HTML, tolerating malformed markup."""

import html
import re
from typing import NamedTuple

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption dd div dl dt figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul""".split()
)
# Matches a comment, non-rendered element, tag or declaration. Unclosed constructs consume the rest
# of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|template|noscript)(?![\w:-])[^>]*+(?<!/)>?(.*?)(?:</\1\s*>|\Z)
        |/?([a-z][\w:-]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
        |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.IGNORECASE
)


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[str]


def parse_html(markup: str) -> Page:
    """Parse HTML into a Page with one line per block, entities decoded and whitespace collapsed."""
    tokens = _MARKUP_PATTERN.split(markup.replace("\n", " "))
    title, links, text_parts = None, [], [tokens[0]]
    for hidden_tag, content, tag, attributes, text in zip(
        *(tokens[n::5] for n in range(1, 6))
    ):
        tag_name = (tag or hidden_tag or "").lower()
        if tag_name in _BLOCK_TAGS:
            text_parts.append("\n")
        elif tag_name == "a" and (href_match := _HREF_PATTERN.search(attributes)):
            links.append(html.unescape(href_match[href_match.lastindex]))
        elif hidden_tag and tag_name == "title" and title is None:
            title = _normalize_text(content)
        text_parts.append(text)
    lines = (_normalize_text(line) for line in "".join(text_parts).split("\n") if line)
    return Page(title, "\n".join(filter(None, lines)), links)


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
