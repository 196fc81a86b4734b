"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric lists stored in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one integer or boolean per value) within each list."""
        return np.diff(lengths_to_offsets(weights)[self.bounds])

    def expanded(self, replacements: RaggedArray) -> RaggedArray:
        """Flat-map each value ``v`` to the elements of ``replacements[v]``."""
        spans = ranges(
            replacements.bounds[self.values], replacements.lengths[self.values]
        )
        return RaggedArray(replacements.values[spans.values], spans.bounds[self.bounds])

    @cached_property
    def names(self) -> np.ndarray:
        """An integer ID for each value, shared only by equal values in the same list."""
        return pd.factorize(self.owners * len(self.values) + self.values)[0]

    @cached_property
    def tallies(self) -> RaggedArray:
        """The frequency of each distinct value within each list."""
        # IDs are assigned in order of first appearance, so each list's IDs are contiguous.
        id_offsets = np.maximum.accumulate(np.append(0, self.names + 1))
        return RaggedArray(np.bincount(self.names), id_offsets[self.bounds])

    def in_repeats(self, width: int) -> np.ndarray:
        """Return a mask of values covered by an n-gram of length ``width`` that repeats within its list.

        N-grams get exact IDs by prefix doubling: a longer n-gram can repeat only if both of its halves do.
        """
        size = len(self.values)
        starts = np.arange(size)
        ngram_ids = self.names
        current_width = 1
        while True:
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
            if current_width == width:
                break
            step = min(current_width, width - current_width)
            id_by_position = np.full(size + step, -1)
            id_by_position[starts] = ngram_ids
            right_ids = id_by_position[starts + step]
            both_repeat = right_ids >= 0
            starts = starts[both_repeat]
            ngram_ids = pd.factorize(
                ngram_ids[both_repeat] * size + right_ids[both_repeat]
            )[0]
            current_width += step
        covered = np.zeros(size, bool)
        for offset in range(width):
            covered[starts + offset] = True
        return covered


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts into words and return their vocabulary indices and the vocabulary. Null texts have no words."""
    return encode_lists(pc.ascii_split_whitespace(texts.fill_null("")))


def encode_lists(string_lists: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Dictionary-encode lists of strings, dropping empty and whitespace-only strings."""
    flat = string_lists.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(flat), 0), pc.ascii_is_space(flat)
    )
    encoded = flat.filter(is_non_blank).dictionary_encode()
    offsets = lengths_to_offsets(is_non_blank.to_numpy(zero_copy_only=False))[
        lengths_to_offsets(string_lists.value_lengths().to_numpy())
    ]
    return (
        RaggedArray(encoded.indices.to_numpy().astype(np.int64), offsets),
        encoded.dictionary,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return a list of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return 64-bit word hashes that are stable across processes."""
    encoded = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
