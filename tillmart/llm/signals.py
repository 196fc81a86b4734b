"""Document-level text statistics used by the quality rules and heuristic labellers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from tillmart.llm.tasks import apply_text_udf
from tillmart.llm.words import (
    RaggedArray,
    lengths_to_offsets,
    encode_lists,
    split_words,
)

REPEAT_WINDOW, ECHO_WINDOW = 8, 3

_CHARACTER_TESTS = {
    "letters": str.isalpha,
    "capitals": str.isupper,
    "digits": str.isdigit,
    "symbols": "#*$%&|<>".__contains__,
    "punctuation": r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""".__contains__,
}

_COUNT_FIELDS = [
    "n_words",
    "word_chars",
    *(f"n_{char_class}" for char_class in _CHARACTER_TESTS),
    "n_letterless_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_repeat_words",
    "n_echo_words",
    "n_lines",
    "n_dup_lines",
]


def compute_signals(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words``, ``n_letterless_words`` and ``n_top_word`` (count of the most frequent word).
    - ``word_chars``: code points in words, with per-class counts in ``n_letters``, ``n_capitals``, ``n_digits``,
      ``n_punctuation`` (ASCII) and ``n_symbols`` (``#*$%&|<>``).
    - ``n_stutters``: words equal to the previous word.
    - ``n_repeat_words``: words covered by 8-grams that occur more than once, including the first occurrence.
      ``n_echo_words``: the same for 3-grams.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    """
    return apply_text_udf(
        _count, ", ".join(f"{name} long" for name in _COUNT_FIELDS), text
    )


def ratio(signals: Column, numerator: str, denominator: str) -> Column:
    """Return the ratio of two ``signals`` fields, clamping the denominator to at least 1 so that 0/0 gives 0."""
    return signals[numerator] / greatest(signals[denominator], lit(1))


def character_counts(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Return each word's length and its counts of letters, capitals, digits, symbols and punctuation marks."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64),
        lengths_to_offsets(lengths),
    )
    frequencies = np.bincount(code_points.values)
    distinct_codes = np.flatnonzero(frequencies)
    counts = {"length": lengths}
    for char_class, predicate in _CHARACTER_TESTS.items():
        in_class = np.zeros(len(frequencies), bool)
        in_class[distinct_codes] = [predicate(chr(code)) for code in distinct_codes]
        counts[char_class] = code_points.sums(in_class[code_points.values])
    return counts


def repeats_at_distance(words: RaggedArray, distance: int = 1) -> np.ndarray:
    """Return a mask of words that equal the word ``distance`` positions earlier in the same text."""
    is_repeat = np.zeros(len(words.values), bool)
    is_repeat[distance:] = words.names[distance:] == words.names[:-distance]
    return is_repeat


def _count(texts: pa.Array) -> pa.Array:
    words, vocabulary = split_words(texts)
    lines, _ = encode_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    char_counts = character_counts(vocabulary)
    top_word_counts = np.zeros(len(words), np.int64)
    np.maximum.at(top_word_counts, words.tallies.owners, words.tallies.values)
    counts = {
        "n_words": words.lengths,
        "word_chars": words.sums(char_counts["length"][words.values]),
        **{
            f"n_{char_class}": words.sums(char_counts[char_class][words.values])
            for char_class in _CHARACTER_TESTS
        },
        "n_letterless_words": words.sums((char_counts["letters"] == 0)[words.values]),
        "n_distinct_words": words.tallies.lengths,
        "n_top_word": top_word_counts,
        "n_stutters": words.sums(repeats_at_distance(words)),
        "n_repeat_words": words.sums(words.in_repeats(REPEAT_WINDOW)),
        "n_echo_words": words.sums(words.in_repeats(ECHO_WINDOW)),
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - lines.tallies.lengths,
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in _COUNT_FIELDS], _COUNT_FIELDS
    )
