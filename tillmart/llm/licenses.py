"""License detection: MinHash LSH over sliding windows finds candidate templates, and exact containment verifies them.

A notice is a tiny fraction of a long document, so signatures are computed over windows about as long as the notice.
Templates are grouped by length. A group whose templates have up to ``s`` shingles uses windows of ``2s`` shingles
with stride ``s``, so any template-length passage is fully contained in some window. This gives a lower bound on the
Jaccard similarity of a match, which determines the number of bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from tillmart.llm.license_templates import TEMPLATES, LicenseTemplate
from tillmart.llm.tasks import apply_text_udf
from tillmart.llm.words import (
    RaggedArray,
    encode_lists,
    ranges,
    splitmix64_hash,
    split_words,
    word_hashes,
)

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "first_word": pa.int64(),
            "last_word": pa.int64(),
        }
    )
)
# Compute window signatures in batches small enough to fit in the CPU cache.
_SHINGLES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and LSH parameters. A passage matches if it contains at least the ``containment`` fraction of a
    template's shingles. LSH misses such a match with probability at most ``miss_probability``. Raising
    ``rows_per_band`` reduces false positives but needs many more bands, since window-template similarity is low.
    """

    shingle_words: int = 5
    containment: float = 0.8
    miss_probability: float = 1e-4
    rows_per_band: int = 1

    def lowest_similarity(self, template_shingles: int, window_shingles: int) -> float:
        min_overlap = math.ceil(self.containment * template_shingles - 1e-9)
        return min_overlap / (window_shingles + template_shingles - min_overlap)

    def bands(self, similarity: float) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(similarity**self.rows_per_band))
        )


def with_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a ``matches`` column with the best match for each license found in ``text``, sorted by license name.

    Each match has the ``license``, the template's ``containment`` score, and the passage's zero-based ``first_word``
    and ``last_word``. Words are lowercased runs of letters and digits, so line wrapping, comment markers and
    punctuation are ignored. A template shorter than a shingle must appear in full, and one with no words never
    matches. Related licenses differ by only a word or two, so a match is suppressed if higher-scoring matches cover
    its entire passage.

    Each text is scanned independently and in full, regardless of length, without a shuffle. Null or empty texts have
    no matches. Ties go to the earliest match. All rows (including duplicates) and columns are preserved, except that
    an existing ``matches`` column is replaced. Empty input returns an empty DataFrame.
    """
    words, vocabulary = _normalise_words(
        pa.array([template.text for template in templates], pa.string())
    )
    template_groups = defaultdict(list)
    for row in np.flatnonzero(words.lengths):
        template_words = vocabulary.take(words[row])
        width = min(settings.shingle_words, len(template_words))
        template_groups[
            width, max(4, 1 << (len(template_words) - width).bit_length())
        ].append((templates[row].license, template_words))
    indexes = [
        _TemplateIndex(width, stride, group, settings)
        for (width, stride), group in template_groups.items()
    ]
    return_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    return documents.withColumn(
        "matches",
        apply_text_udf(
            lambda texts: _scan_texts(texts, indexes), return_type, col("text")
        ),
    )


class _TemplateIndex:
    """LSH index of templates that share a shingle width and window size."""

    def __init__(
        self,
        width: int,
        stride: int,
        templates: list[tuple[str, pa.Array]],
        settings: ScanSettings,
    ) -> None:
        self._width = width
        self._stride = stride
        self._containment = settings.containment
        self._templates = [
            (name, set(self._shingles(words))) for name, words in templates
        ]
        min_similarity = min(
            settings.lowest_similarity(len(shingles), 2 * stride)
            for _, shingles in self._templates
        )
        seeds = np.arange(
            settings.bands(min_similarity) * settings.rows_per_band
        ).reshape(-1, settings.rows_per_band)
        # Multiplying by an odd number permutes the 32-bit hashes.
        self._permutations = splitmix64_hash(seeds + 1).astype(np.uint32) | 1
        signatures = (
            self._band_keys(self._shingle_hashes(word_hashes(words))[:, None])
            for _, words in templates
        )
        self._keys = np.hstack([np.array(list(signature)) for signature in signatures])

    def matches(
        self, words: RaggedArray, vocabulary: pa.Array, hashes: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield a (text index, match) pair for each verified match."""
        shingle_counts = np.maximum(words.lengths - self._width + 1, 0)
        window_counts = np.maximum(
            (shingle_counts - 1) // self._stride, shingle_counts > 0
        )
        windows = ranges(np.zeros_like(window_counts), window_counts)
        starts = words.bounds[windows.owners] + windows.values * self._stride
        ends = np.minimum(
            starts + 2 * self._stride - 1,
            words.bounds[windows.owners + 1] - self._width,
        )

        for window_idx, template_idx in self._candidates(
            self._shingle_hashes(hashes), starts, ends
        ):
            name, template_shingles = self._templates[template_idx]
            window_shingles = self._shingles(
                vocabulary.take(
                    words.values[starts[window_idx] : ends[window_idx] + self._width]
                )
            )
            containment = len(template_shingles.intersection(window_shingles)) / len(
                template_shingles
            )
            if containment >= self._containment:
                positions = [
                    pos
                    for pos, shingle in enumerate(
                        window_shingles, windows.values[window_idx] * self._stride
                    )
                    if shingle in template_shingles
                ]
                yield windows.owners[window_idx], (
                    name,
                    containment,
                    positions[0],
                    positions[-1] + self._width - 1,
                )

    def _candidates(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (window, template) index pairs that collide in at least one band. ``ends`` are inclusive."""
        pairs = set()
        batch_size = max(_SHINGLES_PER_BATCH // (2 * self._stride), 1)
        key_prefilter = np.zeros(1 << 16, bool)
        key_prefilter[self._keys.astype(np.uint16)] = True
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            # A text's last window is padded with its last shingle, which doesn't affect the MinHash values.
            window_hashes = hashes[
                np.minimum(
                    starts[batch] + np.arange(2 * self._stride)[:, None], ends[batch]
                )
            ]
            for window_keys, template_keys in zip(
                self._band_keys(window_hashes), self._keys
            ):
                candidates = np.flatnonzero(
                    key_prefilter.take(window_keys.astype(np.uint16))
                )
                candidate_idx, template_idx = np.nonzero(
                    window_keys[candidates, None] == template_keys
                )
                pairs.update(
                    zip(
                        (batch_start + candidates[candidate_idx]).tolist(),
                        template_idx.tolist(),
                    )
                )
        return pairs

    def _band_keys(self, hash_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per band, with a key for each column of shingle hashes."""
        for band in self._permutations:
            yield sum((hash_matrix * multiplier).min(axis=0) for multiplier in band)

    def _shingle_hashes(self, hashes: np.ndarray) -> np.ndarray:
        combined = np.zeros(max(len(hashes) - self._width + 1, 0), np.uint64)
        for offset in range(self._width):
            combined += hashes[offset : offset + len(combined)]
            combined *= 0x9E3779B97F4A7C15
        return (combined >> 32).astype(np.uint32)

    def _shingles(self, words: pa.Array) -> list[tuple[str, ...]]:
        word_list = words.to_pylist()
        return list(zip(*(word_list[offset:] for offset in range(self._width))))


def _scan_texts(texts: pa.Array, indexes: list[_TemplateIndex]) -> pa.Array:
    words, vocabulary = _normalise_words(texts)
    hashes = word_hashes(vocabulary)[words.values]
    best_matches: list[dict[str, tuple]] = [{} for _ in range(len(texts))]
    all_matches = (
        match for index in indexes for match in index.matches(words, vocabulary, hashes)
    )
    best_score_per_word = RaggedArray(np.zeros(len(hashes)), words.bounds)
    for text_idx, match in sorted(
        all_matches, key=lambda pair: (-pair[1][1], pair[1][2:])
    ):
        name, containment, first_word, last_word = match
        passage_scores = best_score_per_word[text_idx][first_word : last_word + 1]
        if passage_scores.min() <= containment:
            np.maximum(passage_scores, containment, out=passage_scores)
            best_matches[text_idx].setdefault(name, match)
    return pa.array(
        [sorted(matches.values()) for matches in best_matches], _MATCHES_TYPE
    )


def _normalise_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    words, vocabulary = split_words(texts)
    word_parts, normalised_vocabulary = encode_lists(
        pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pN]+")
    )
    return words.expanded(word_parts), normalised_vocabulary
