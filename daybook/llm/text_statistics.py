"""Compute word, line and character statistics in a single pass over the text's bytes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from daybook.llm import words
from daybook.llm.words import Ragged

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_stutters",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_SHORT_WORD_BYTES = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    - `n_words`: words delimited by ASCII whitespace. `word_chars`: code points in those words.
    - `n_symbols`: the characters `#*$%&|<>`.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a repeated trigram, including its first occurrence.
    - `n_short_words`: words of at most three bytes. `n_stutters`: words equal to the previous word.
    - `n_capitals`, `n_digits`, `n_exclamations`: the characters `A-Z`, `0-9` and `!`.
    """
    return words.map_text_batches(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    encoded = words.encode_utf8_lines(texts)
    data = encoded.values
    whitespace_mask = words.is_whitespace(data)
    starts, ends = words.find_nonblank_spans(whitespace_mask)
    word_hashes = words.hash_spans(encoded, starts, ends)
    line_hashes = _hash_nonblank_lines(encoded, starts)
    word_bytes = np.diff(words.sizes_to_offsets(ends - starts)[word_hashes.offsets])
    repeats_previous = (word_hashes.values == np.roll(word_hashes.values, 1)) & (
        word_hashes.places > 0
    )
    counts = {
        "n_words": word_hashes.sizes,
        "word_chars": word_bytes - encoded.count(words.in_range(data, 0x80, 0xBF)),
        "n_symbols": encoded.count(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": np.bincount(
            line_hashes.owners[_find_duplicate_pairs(line_hashes)[1]],
            minlength=len(encoded),
        ),
        "n_repeat_words": word_hashes.count(_repeated_ngram_mask(word_hashes)),
        "n_lines": line_hashes.sizes,
        "n_short_words": word_hashes.count(ends - starts <= _SHORT_WORD_BYTES),
        "n_stutters": word_hashes.count(repeats_previous),
        "n_capitals": encoded.count(words.in_range(data, ord("A"), ord("Z"))),
        "n_digits": encoded.count(words.in_range(data, ord("0"), ord("9"))),
        "n_exclamations": encoded.count(data == ord("!")),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _hash_nonblank_lines(encoded: Ragged, word_starts: np.ndarray) -> Ragged:
    starts, ends = words.find_nonblank_spans(encoded.values == ord("\n"))
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    return words.hash_spans(encoded, starts[has_word], ends[has_word])


def _repeated_ngram_mask(word_hashes: Ragged) -> np.ndarray:
    duplicate_indices = np.concatenate(
        _find_duplicate_pairs(words.hash_ngrams(word_hashes, _WINDOW_WORDS))
    )
    ngram_starts = words.find_ngram_starts(word_hashes, _WINDOW_WORDS)[
        duplicate_indices
    ]
    mask = np.zeros(len(word_hashes.values), bool)
    for offset in range(_WINDOW_WORDS):
        mask[ngram_starts + offset] = True
    return mask


def _find_duplicate_pairs(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking duplicates within each list; k equal values yield k - 1 pairs."""
    salts = words.splitmix64(np.arange(len(hashes), dtype=np.uint64))
    salted = hashes.values + np.repeat(salts, hashes.sizes)
    order = np.argsort(salted)
    ties = np.flatnonzero(np.diff(salted[order]) == 0)
    return order[ties], order[ties + 1]
