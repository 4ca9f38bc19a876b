"""Vectorized word tokenization and hashing for batches of texts within a Spark task.

Words, lines and n-grams are compared by 64-bit hashes. The collision probability for a given pair
is about 2**-64; the hashes are not cryptographically secure.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in batches of about this size to bound the memory used by intermediate arrays.
_BATCH_BYTES = 2**19
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one list per text. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each value within its list."""
        return positions_within_segments(self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each list for which `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_arrow(self) -> pa.ListArray:
        """Convert lists of hashes to an Arrow array matching Spark's `array<bigint>`."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def batch_by_size(sizes: np.ndarray, max_size: int = _BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `max_size`. Oversized items are batched alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, int(end))
        start = int(end)


def batch_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices that batch texts by byte size without splitting any text."""
    return batch_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to size-limited batches in an Arrow UDF, returning one value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_texts(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)(text)


def encode_utf8_lines(texts: pa.Array, ascii_lower: bool = False) -> Ragged:
    """Encode each text as newline-terminated UTF-8 bytes, treating null as empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b"\n".join([*parts, b""])
    data = np.frombuffer(joined.lower() if ascii_lower else joined, np.uint8)
    return Ragged(data, sizes_to_offsets([len(part) + 1 for part in parts]))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | in_range(data, 0x09, 0x0D)


def in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of values between `low` and `high`, inclusive."""
    return (data >= low) & (data <= high)


def find_nonblank_spans(is_blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of non-blank spans. The last element must be blank."""
    boundaries = np.flatnonzero(np.diff(is_blank, prepend=True))
    return boundaries[0::2], boundaries[1::2]


def hash_spans(data: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Hash the spans of each text. Spans must be sorted and non-empty."""
    itemsize = data.values.itemsize
    padded = np.concatenate([data.values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(
        start: np.ndarray, length: np.ndarray, offset: np.ndarray | int
    ) -> np.ndarray:
        chunk_sizes = np.minimum(length - offset, 8)
        chunks = uint64_windows[start + offset] & _LOW_BYTES[chunk_sizes]
        return splitmix64(
            chunks + (chunk_sizes + offset).astype(np.uint64) * _ODD_MULTIPLIER
        )

    byte_starts = starts * itemsize
    byte_lengths = (ends - starts) * itemsize
    hashes = hash_chunks(byte_starts, byte_lengths, 0)
    if len(long_spans := np.flatnonzero(byte_lengths > 8)):
        tail_counts = (byte_lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        tail_hashes = hash_chunks(
            byte_starts[span_ids],
            byte_lengths[span_ids],
            8 * positions_within_segments(tail_counts) + 8,
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
    return Ragged(hashes, np.searchsorted(starts, data.offsets))


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash the word n-grams of each text, preserving their order."""
    num_windows = max(len(words.values) - n + 1, 0)
    hashes = words.values[:num_windows]
    for shift in range(1, n):
        hashes = hashes * _ODD_MULTIPLIER + words.values[shift : shift + num_windows]
    return Ragged(
        hashes[find_ngram_starts(words, n)],
        sizes_to_offsets(np.maximum(words.sizes - n + 1, 0)),
    )


def find_ngram_starts(words: Ragged, n: int) -> np.ndarray:
    """Return the start indices of word n-grams that do not cross a text boundary."""
    is_valid_start = np.ones(len(words.values), bool)
    for offset_from_end in range(1, n):
        is_valid_start[
            (words.offsets[1:] - offset_from_end)[words.sizes >= offset_from_end]
        ] = False
    return np.flatnonzero(is_valid_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
