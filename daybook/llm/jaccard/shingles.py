"""Word shingling and the Jaccard similarity threshold that links two shingle sets."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from daybook.llm import words
from daybook.llm.words import Ragged

# Floating-point tolerance for distances. It only widens windows; links use integer arithmetic.
EPSILON = 1e-9


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links two texts if their shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words yields one shingle of all its words. One without words has an empty set.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "needs at least one word per shingle and a threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.threshold

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether pairs with these intersection and union sizes meet the threshold."""
        return (
            intersection_sizes * self.ratio.denominator
            >= union_sizes * self.ratio.numerator
        )

    def shingles(self, text: Column, prefix_fraction: Fraction = Fraction(1)) -> Column:
        """Return the first `prefix_fraction` (rounded up) of the sorted distinct shingle hashes."""

        def compute_prefixes(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            scaled_limits = np.repeat(
                sets.sizes * prefix_fraction.numerator, sets.sizes
            )
            return sets.where(
                sets.places * prefix_fraction.denominator < scaled_limits
            ).to_arrow()

        return words.map_text_batches(compute_prefixes, "array<bigint>", text)

    def fingerprint(self, text: Column) -> Column:
        """Return a struct with the shingle set's 128-bit `digest` and its `size`."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            digests = [
                hashlib.blake2b(sets[i], digest_size=16).digest()
                for i in range(len(sets))
            ]
            return pa.StructArray.from_arrays([digests, sets.sizes], ["digest", "size"])

        return words.map_text_batches(
            compute_fingerprints, "digest binary, size bigint", text
        )

    def _sets(self, texts: pa.Array) -> Ragged:
        encoded = words.encode_utf8_lines(texts, ascii_lower=True)
        word_hashes = words.hash_spans(
            encoded, *words.find_nonblank_spans(words.is_whitespace(encoded.values))
        )
        pad_counts = np.where(
            word_hashes.sizes > 0,
            np.maximum(self.shingle_words - word_hashes.sizes, 0),
            0,
        )
        padded_hashes = Ragged(
            np.insert(
                word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_counts), 0
            ),
            words.sizes_to_offsets(word_hashes.sizes + pad_counts),
        )
        shingles = words.hash_ngrams(padded_hashes, self.shingle_words)
        for index in range(len(shingles)):
            shingles[index].sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.offsets[:-1][shingles.sizes > 0]] = True
        return shingles.where(is_first_occurrence)
