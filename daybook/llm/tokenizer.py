"""A byte-level BPE tokenizer that can split text into segments without changing its tokens."""

import base64
import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import SparkSession

# Pre-tokenization pattern used by the vocabularies. Tokens never cross a pre-token boundary.
_PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
# Characters guaranteed to start a pre-token, based only on the preceding character.
_SEGMENT_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z0-9\u4e00-\u9fa5])[,.;，。]"
)
# tiktoken's pre-tokenizer overflows its stack on about a million spaces followed by a word.
_MAX_PLAIN_TEXT_CHARS = 100_000
_MAX_FILE_BYTES = 2**25


class Tokenizer:
    """Count tokens using a `.tiktoken` rank file. Special tokens are treated as ordinary text."""

    def __init__(self, spark: SparkSession, path: str | Path):
        """Load the vocabulary on the driver and broadcast it, so executors do not need the file.

        A bare file name is resolved against the `TOKENIZER_DIR` environment variable.
        """
        if not os.path.dirname(path):
            path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
        if os.path.getsize(path) > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        content = Path(path).read_bytes()
        self._checksum = zlib.crc32(content)
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = spark.sparkContext.broadcast(
            tiktoken.Encoding(
                "own",
                pat_str=_PRE_TOKEN_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        )

    def checksum(self, text: str) -> int:
        """Return a CRC-32 of the vocabulary and text, used to detect stale token counts."""
        return zlib.crc32(text.encode(), self._checksum)

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        chunks = (
            [text]
            if len(text) <= _MAX_PLAIN_TEXT_CHARS
            else regex.findall(_PRE_TOKEN_PATTERN, text)
        )
        return sum(len(self._encoding.value.encode_ordinary(chunk)) for chunk in chunks)

    def segments(self, text: str, min_chars: int) -> Iterator[tuple[int, int]]:
        """Split text between pre-tokens and yield each segment's code point and token counts.

        Each segment ends at the first safe boundary after `min_chars`, so token counts sum exactly.
        """
        start = 0
        while start < len(text):
            boundary = _SEGMENT_BOUNDARY_PATTERN.search(text, start + min_chars)
            end = boundary.start() if boundary else len(text)
            yield end - start, self.count(text[start:end])
            start = end
