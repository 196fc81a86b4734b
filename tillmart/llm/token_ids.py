"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillmart.llm.words import RaggedArray, lengths_to_offsets, split_words

ID_TYPE = np.dtype("<u4")

_MOST_KNOWN_WORDS = 650_000
_WORDS_PER_CALL = 256
_NON_LATIN_PATTERN = re.compile(r"[^\0-\u02ff]")


class Encoder:
    """Text encoder built from tokenizer JSON. It never adds special tokens or truncates; null text yields no ids."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray(np.empty(0, ID_TYPE), lengths_to_offsets([]))

    def whole(self, texts: pa.Array) -> RaggedArray:
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )

    def by_word(self, texts: pa.Array) -> RaggedArray:
        """Encode texts word by word, caching token ids so that previously seen words need only a lookup.

        Matches ``whole`` for word-based tokenizers that drop whitespace and split a period or comma from the
        preceding letter.
        """
        words, vocabulary = split_words(texts)
        parts, vocabulary = split_words(
            pc.replace_substring_regex(vocabulary, "([a-z])([.,])$", r"\1 \2")
        )
        # Build the hash table from the block's vocabulary, which is smaller than the cache.
        vocab_indices = (
            pc.index_in(self._words, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )
        cache_indices = np.full(len(vocabulary) + 1, -1)
        cache_indices[vocab_indices] = np.arange(len(vocab_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(vocab_indices) + np.arange(len(cache_misses))
        self._learn(vocabulary.take(cache_misses))
        ids = words.expanded(
            RaggedArray(cache_indices[parts.values], parts.bounds).expanded(self._ids)
        )
        if len(self._words) > _MOST_KNOWN_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words = self._words[: _MOST_KNOWN_WORDS * 2 // 3]
            offsets = self._ids.bounds[: len(self._words) + 1]
            self._ids = RaggedArray(self._ids.values[: offsets[-1]], offsets)
        return ids

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids.values]
        lengths = [self._ids.lengths]
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            encoded = self._apart(word_list[start : start + _WORDS_PER_CALL])
            ids.append(encoded.values)
            lengths.append(encoded.lengths)
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])
        self._ids = RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def _apart(self, words: list[str]) -> RaggedArray:
        line = " ".join(words)
        if _NON_LATIN_PATTERN.search(line):
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_positions = encoding.word_ids
            word_starts = np.arange(len(words) + 1)
        else:
            # Encoding one string is a third faster. Without combining marks, no normaliser moves a token out of its word.
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            token_positions = [start for start, _ in encoding.offsets]
            word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        return RaggedArray(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(token_positions, word_starts),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a per-process encoder so that tasks share its word cache."""
    return Encoder(definition)
