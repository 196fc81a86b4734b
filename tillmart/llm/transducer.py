"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The pre-tokenizer regex splits text into pre-tokens, and the transducer reads each one byte by byte. A state holds
the pending bytes whose tokenization is not yet final, and each transition outputs the number of tokens it finalizes.
"""

from __future__ import annotations

import json
import math
import re
from functools import cache, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

from tillmart.errors import ConfigurationError

# Sentinel bytes that never occur in UTF-8: END terminates a pre-token or separates texts; _SPECIAL marks a special token.
END, _SPECIAL = b"\xff", b"\xfe"

_LETTER, _NUMBER, _OTHER, _SPACE, _EDGE = range(5)
_CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]
# Pre-tokenization looks four characters behind and two ahead, and a window's first character may be truncated.
_SPLIT_CONTEXT_BYTES = 6 * 4
_MAX_TRANSITIONS = 1_000_000


class CountingTransducer:
    """Token-counting transducer built from a byte-level BPE tokenizer's JSON. State 0 has no pending bytes.

    The full state machine is too large to enumerate, so transitions are compiled lazily from the merge rules on
    first use, like a regex engine's lazy DFA.
    """

    def __init__(self, definition: str) -> None:
        merges, special_tokens = _parse_tokenizer(definition)
        # Bytes of context needed on each side to detect a pre-token boundary.
        self.context_bytes = _SPLIT_CONTEXT_BYTES + max(
            map(len, special_tokens), default=0
        )
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = (left + right for left, right in merges)
        self._unfinished = {
            b"",
            *(token[:size] for token in tokens for size in range(len(token))),
        }
        self._token_ends = lru_cache(maxsize=100_000)(self._merge)
        self._clear()

    def trim(self) -> None:
        """Clear the transition cache if it exceeds its size limit. Clearing invalidates existing state IDs."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._clear()

    def symbols(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the input bytes and pre-token start offsets for UTF-8 texts joined by ``END``."""
        masked = self._special.sub(
            lambda match: _SPECIAL.ljust(len(match[0]), END), text
        )
        data = np.frombuffer(masked + 3 * END, np.uint8)
        return data, _piece_starts(data)

    def run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray | int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan a batch of spans of ``data``, each within one pre-token, and return their states and token counts."""
        states = np.full(len(starts), states, np.int64)
        token_counts = np.zeros(len(starts), np.int64)
        active, positions = np.arange(len(starts)), starts
        while len(active := active[has_input := positions < ends[active]]):
            positions = positions[has_input]
            states[active], emitted = self._step(states[active], data[positions])
            token_counts[active] += emitted
            positions = positions + 1
        return states, token_counts

    def closing_tokens(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens each state emits when its pre-token ends."""
        return self._step(states, END[0])[1]

    def pending_bytes(self, states: np.ndarray) -> np.ndarray:
        """Return each state's pending byte count, which identifies it across processes at a given text offset."""
        return np.array(
            [len(self._pending[state]) for state in states.tolist()], np.int32
        )

    def _clear(self) -> None:
        self._pending, self._states, self._transitions = [b""], {b"": 0}, {}

    def _step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        codes, keys = pd.factorize(states << 8 | symbols)
        cached = self._transitions
        transitions = np.array(
            [
                cached[key] if key in cached else self._compile(key)
                for key in keys.tolist()
            ],
            np.int64,
        )
        return np.divmod(transitions[codes], 1 << 24)

    def _compile(self, key: int) -> int:
        pending = self._pending[key >> 8]
        symbol = bytes([key & 0xFF])
        if symbol == END:
            boundary_mask = self._token_ends(pending)
        else:
            # Any continuation tokenizes as some prefix of the pending bytes, followed by a token that starts with
            # the remaining suffix. A token is therefore final only if all such prefixes share it.
            pending, boundary_mask = pending + symbol, -1
            for split in range(len(pending) + 1):
                if boundary_mask and pending[split:] in self._unfinished:
                    boundary_mask &= self._token_ends(pending[:split])
        remaining = pending[boundary_mask.bit_length() :]
        state = self._states.setdefault(remaining, len(self._pending))
        if state == len(self._pending):
            self._pending.append(remaining)
        self._transitions[key] = transition = state << 24 | boundary_mask.bit_count()
        return transition

    def _merge(self, text: bytes) -> int:
        """Apply the BPE merges to ``text`` and return a bitmask marking the last byte of each token."""
        tokens = [text[i : i + 1] for i in range(len(text))]
        ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(tokens)]
        while (min_rank := min(ranks, default=math.inf)) != math.inf:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            window = slice(max(i - 1, 0), i + 2)
            ranks[window] = [
                self._ranks.get(pair, math.inf) for pair in pairwise(tokens[window])
            ]
        return sum(1 << end - 1 for end in accumulate(map(len, tokens)))


@lru_cache(maxsize=1)
def transducer_for(definition: str) -> CountingTransducer:
    """Return a transducer cached per process so that tasks share its compiled transitions."""
    return CountingTransducer(definition)


def _parse_tokenizer(definition: str) -> tuple[list[tuple[bytes, ...]], list[bytes]]:
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), tokenizer["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(
            map(
                model.get,
                [
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            )
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ConfigurationError(
            "Only a plain byte-level BPE tokenizer can be compiled into a transducer"
        )
    # The tokenizer JSON encodes printable bytes as themselves and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(0x100) if byte not in printable), 0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return merges, [token["content"].encode() for token in added_tokens]


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Return the pre-token start offsets. Boundaries depend only on nearby characters, so the scan is vectorized."""
    positions = np.flatnonzero(data & 0xC0 != 0x80)
    lead_bytes = data[positions]
    char_class = _classify_chars(data, positions)
    prev_class = np.roll(char_class, 1)
    next_class = np.roll(char_class, -1)
    # A pre-token is a run of one character class plus any leading space. Whitespace runs split off their last character.
    is_start = np.where(
        char_class == _SPACE,
        (prev_class != _SPACE) | (next_class < _SPACE),
        (char_class != prev_class) | (char_class == _EDGE),
    )
    is_start &= (char_class >= _SPACE) | (np.roll(lead_bytes, 1) != ord(" "))
    apostrophes = np.flatnonzero(is_start & (lead_bytes == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction):
            matches = matches[lead_bytes[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return positions[is_start]


def _classify_chars(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    lead_bytes = data[positions]
    classes = np.array(
        [_classify_char(bytes([byte])) for byte in range(0xFE)] + [_EDGE, _EDGE],
        np.uint8,
    )[lead_bytes]
    multibyte = np.flatnonzero((lead_bytes >= 0xC0) & (lead_bytes < 0xFE))
    widths = 2 + (lead_bytes[multibyte] >= 0xE0) + (lead_bytes[multibyte] >= 0xF0)
    padded = data[positions[multibyte, None] + np.arange(4)] * (
        np.arange(4) < widths[:, None]
    )
    codes, unique_chars = pd.factorize(padded.view(np.uint32).ravel())
    classes[multibyte] = np.array(
        [_classify_char(char.tobytes()) for char in unique_chars], np.uint8
    )[codes]
    return classes


@cache
def _classify_char(encoded: bytes) -> int:
    """Classify a character using the tokenizer library, whose Unicode version may differ from Python's."""
    char = encoded.decode(errors="replace")[0]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return _SPACE
