"""Batched local alignment of word sequences (Smith and Waterman 1981)."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybook.llm import words
from daybook.llm.words import Ragged

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs the alignment's start word index into these low bits and its score above them.
_START_BITS = 32
_CELLS_PER_ROW = 2**15
# Code point ranges of scripts written without spaces: Thai and Lao, kana, Han.
_UNSPACED_SCRIPT_RANGES = ((0x0E00, 0x0EFF), (0x3040, 0x30FF), (0x3400, 0x9FFF))
# Characters skipped without ending a word: the soft hyphen, combining accents, zero-width marks.
_IGNORED_CHAR_RANGES = (
    (0x00AD, 0x00AD),
    (0x0300, 0x036F),
    (0x200B, 0x200F),
    (0x2060, 0x2060),
    (0xFEFF, 0xFEFF),
)
# Sentinel values that non-alphanumeric characters are normalized to.
_BREAK, _SKIP = 0, 1


class TokenizedTexts(NamedTuple):
    """Word hashes for a batch of texts, with each word's code point offsets in its text."""

    hashes: Ragged
    starts: Ragged
    ends: Ragged


class WordTokenizer:
    """Word tokenizer that ignores case, accents, punctuation, spacing and invisible characters.

    A word is a run of letters and digits in the Basic Multilingual Plane, or a single character of
    a script that is written without spaces.
    """

    def __init__(self) -> None:
        self._folded = np.array(
            [_normalize_char(chr(code)) for code in range(0x10000)], np.uint16
        )

    def read(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a batch of texts, treating nulls as empty."""
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
        normalized = self._folded.take(code_points, mode="clip")
        all_chars = Ragged(
            normalized, words.sizes_to_offsets([len(text) + 1 for text in strings])
        )
        keep_mask = normalized != _SKIP
        chars = all_chars if keep_mask.all() else all_chars.where(keep_mask)
        is_unspaced = np.logical_or.reduce(
            [
                words.in_range(chars.values, *script)
                for script in _UNSPACED_SCRIPT_RANGES
            ]
        )
        starts, ends = words.find_nonblank_spans((chars.values == _BREAK) | is_unspaced)
        if len(unspaced_indices := np.flatnonzero(is_unspaced)):
            starts, ends = np.union1d(starts, unspaced_indices), np.union1d(
                ends, unspaced_indices + 1
            )
        hashes = words.hash_spans(chars, starts, ends)
        if chars is not all_chars:
            starts, ends = np.flatnonzero(keep_mask)[np.stack([starts, ends])]
        base_offsets = np.repeat(all_chars.offsets[:-1], hashes.sizes)
        return TokenizedTexts(
            hashes,
            *(
                Ragged(positions - base_offsets, hashes.offsets)
                for positions in (starts, ends)
            ),
        )


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row per pair: the best local alignment's score, start and end in the passage."""
    results = np.zeros((len(items), 3), np.int64)
    lengths = np.array([len(passage) for passage in passages])
    order = np.argsort(lengths)
    for batch in words.batch_by_size(lengths[order], _CELLS_PER_ROW):
        results[order[batch]] = _align_padded(
            _pad_sequences([items[index] for index in order[batch]], filler=0),
            _pad_sequences([passages[index] for index in order[batch]], filler=1),
        )
    return results


def compute_score_bounds(items: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Return an upper bound on each item's score, assuming optimal word order in the passage."""
    word_scores = np.where(np.isin(items, passage), MATCH, max(MISMATCH, GAP))
    prefix_sums = word_scores.cumsum(axis=1)
    return (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
    ).max(axis=1)


def _align_padded(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Fill all pairs' scoring matrices row by row, using a running maximum for consecutive gaps."""
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(passages.shape[1] + 1)
    row = np.tile(initial_row, (len(items), 1))
    best = row.copy()
    for word in items.T:
        diagonal = row[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + gap), initial_row[1:])
        row = np.maximum.accumulate(row - gap * initial_row, axis=1) + gap * initial_row
        np.maximum(best, row, out=best)
    ends = (best >> _START_BITS).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(items)), ends], 1 << _START_BITS)
    return np.stack([scores, starts, ends], axis=1)


def _pad_sequences(sequences: Sequence[np.ndarray], filler: int) -> np.ndarray:
    padded = np.full((len(sequences), max(map(len, sequences))), filler, np.int64)
    for row, sequence in zip(padded, sequences):
        row[: len(sequence)] = sequence.view(np.int64)
    return padded


def _normalize_char(character: str) -> int:
    if not character.isalnum():
        return (
            _SKIP
            if any(low <= ord(character) <= high for low, high in _IGNORED_CHAR_RANGES)
            else _BREAK
        )
    base, *accents = unicodedata.normalize("NFKD", character.lower())
    use_base = (
        all(map(unicodedata.combining, accents))
        and base.isalnum()
        and base < "\U00010000"
    )
    return ord(base if use_base else character)
