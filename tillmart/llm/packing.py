"""Vector bin packing of examples into training sequences.

Each sequence has three limits: total tokens, segments, and tokens that contribute to the loss. It is filled using the
dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011): among the
examples that fit, pick the one whose demand has the largest weighted dot product with the remaining capacity.

Each partition is packed independently using a bounded pool of candidates, so no shuffle is needed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, substring, transform
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.llm.tasks import blocks, ship_library
from tillmart.llm.token_ids import ID_TYPE, encoder_for
from tillmart.llm.words import RaggedArray

_SEGMENT_FIELDS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "offset",
    "loss_tokens",
    "example_id",
]
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "segments": pa.list_(pa.struct(dict.fromkeys(_SEGMENT_FIELDS, pa.int64()))),
    }
)
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class Segment(NamedTuple):
    """A contiguous span of one example's tokens. The first ``context`` tokens are masked from the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    context: int
    ids: np.ndarray
    example_id: int = 0

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.context

    def cut(self, capacity: np.ndarray) -> tuple[Segment, Segment]:
        """Split into the longest prefix that fits within ``capacity`` and the remainder."""
        size = int(min(len(self.ids), capacity[0], self.context + capacity[2]))
        context = min(self.context, size)
        head = self._replace(context=context, ids=self.ids[:size].copy())
        return head, self._replace(
            start=self.start + size, context=self.context - context, ids=self.ids[size:]
        )


def pack_sequences(
    examples: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    largest_gap: int | None = None,
    by_word: bool = False,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` and pack them into training sequences, one row per sequence.

    An example consists of the tokens of the ``prompt`` column (masked from the loss), the tokens of ``text``, and
    ``end_id``. It is split only if it exceeds a limit by itself, or to fill a gap of more than ``largest_gap`` tokens
    that no whole example fits. If the tokenizer encodes words independently, set ``by_word`` to encode each word once.

    Returns ``sequence_id``, ``n_tokens``, ``token_ids`` (little-endian 32-bit) and ``segments``. Each segment has its
    ``doc_id``, ``start`` within the example, ``length``, the example's ``doc_tokens``, ``offset`` within the sequence,
    ``loss_tokens`` (the number of trailing tokens that contribute to the loss), and an ``example_id`` unique to its
    input row. Token ids are padded to the token limit, unless ``pad_powers_of_two`` is false and the token count is a
    power of two.

    A null text or prompt is treated as empty, so the row still produces ``end_id``. Rows with null or duplicate ids
    are kept, but are added to a sequence that already has their id only if nothing else fits, since a model would
    learn to copy one from the other. Other columns are ignored, and empty input produces no sequences.
    """
    ship_library()
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        first_id = TaskContext.get().partitionId() << 33
        encoded = _encode_examples(
            batches, encoder.by_word if by_word else encoder.whole, end_id, first_id
        )
        sequences = enumerate(
            bin_pack_examples(encoded, limits, largest_gap, pool_size), first_id
        )
        rows = (
            _build_sequence_row(
                sequence_id, segments, limits.tokens, pad_id, pad_powers_of_two
            )
            for sequence_id, segments in sequences
        )
        while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _SEQUENCES_SCHEMA)

    inputs = examples.select(
        "doc_id", (col(prompt) if prompt else lit("")).alias("prompt"), "text"
    )
    # Sort for determinism, so a retried task produces the same sequences as the failed attempt.
    return inputs.sortWithinPartitions(*inputs.columns).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its ``sequence_id`` and its slice of ``token_ids``."""

    def with_token_ids(segment: Column) -> Column:
        start, length = (
            (segment[name] * ID_TYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return segment.withField("token_ids", substring("token_ids", start + 1, length))

    return sequences.select(
        "sequence_id", inline(transform("segments", with_token_ids))
    )


def bin_pack_examples(
    examples: Iterable[Segment],
    limits: SequenceLimits,
    largest_gap: int | None,
    pool_size: int,
) -> Iterator[list[Segment]]:
    """Yield the segments of each sequence, packing one sequence at a time and refilling the pool in between."""
    capacity = np.array(astuple(limits))
    pending = _split_to_capacity(examples, capacity)
    pool = _SegmentPool(capacity, pool_size)
    while True:
        for segment in islice(pending, pool_size - len(pool)):
            pool.add(segment)
        if not pool:
            return
        packed, remaining_capacity = [], capacity.copy()
        pool.start_sequence()
        while pool and remaining_capacity[0] and remaining_capacity[1]:
            segment = pool.take_best(remaining_capacity, whole=True)
            if segment is None:
                if (
                    largest_gap is None
                    or min(remaining_capacity[0], remaining_capacity[2]) <= largest_gap
                ):
                    break
                segment, remainder = pool.take_best(
                    remaining_capacity, whole=False
                ).cut(remaining_capacity)
                pool.add(remainder)
            packed.append(segment)
            pool.hold_back(segment.doc_id)
            remaining_capacity -= segment.demand
        yield packed


class _SegmentPool:
    def __init__(self, capacity: np.ndarray, size: int) -> None:
        self._capacity = capacity.astype(float)
        self._pieces: list[Segment] = []
        self._demands = np.zeros((len(capacity), size))
        self._documents = np.zeros(size, np.int64)
        self._held_back = np.zeros(size, bool)

    def __len__(self) -> int:
        return len(self._pieces)

    def add(self, segment: Segment) -> None:
        self._demands[:, len(self)] = segment.demand
        self._documents[len(self)] = hash(segment.doc_id)
        self._pieces.append(segment)

    def start_sequence(self) -> None:
        self._held_back[:] = False

    def hold_back(self, doc_id: int | None) -> None:
        """Deprioritise this document's segments for the rest of the current sequence."""
        self._held_back |= self._documents == hash(doc_id)

    def take_best(self, remaining_capacity: np.ndarray, whole: bool) -> Segment | None:
        """Pop the highest-scoring eligible segment, if any. Demand and remaining capacity are normalised by the
        limits, and each dimension is weighted by the pool's total demand for it."""
        demands = self._demands[:, : len(self)]
        last_idx = len(self) - 1
        scores = (
            demands.sum(axis=1) * remaining_capacity / self._capacity**3
        ) @ demands
        if whole:
            scores *= (demands[0] <= remaining_capacity[0]) & (
                demands[2] <= remaining_capacity[2]
            )
        preferred_scores = np.where(self._held_back[: len(self)], 0, scores)
        best_idx = (preferred_scores if preferred_scores.any() else scores).argmax()
        if not scores[best_idx]:
            return None
        segment = self._pieces[best_idx]
        for values in (self._pieces, demands.T, self._documents, self._held_back):
            values[best_idx] = values[last_idx]
        self._pieces.pop()
        return segment


def _split_to_capacity(
    examples: Iterable[Segment], capacity: np.ndarray
) -> Iterator[Segment]:
    for remainder in examples:
        while len(remainder.ids):
            head, remainder = remainder.cut(capacity)
            yield head


def _encode_examples(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], RaggedArray],
    end_id: int,
    first_id: int,
) -> Iterator[Segment]:
    end_token = np.array([end_id], ID_TYPE)
    example_ids = count(first_id)
    for block in (batch[rows] for batch in batches for rows in blocks(batch["text"])):
        prompt_tokens = encode(block["prompt"])
        text_tokens = encode(block["text"])
        for row, doc_id in enumerate(block["doc_id"].to_pylist()):
            token_ids = np.concatenate(
                [prompt_tokens[row], text_tokens[row], end_token]
            )
            yield Segment(
                doc_id,
                len(token_ids),
                0,
                len(prompt_tokens[row]),
                token_ids,
                next(example_ids),
            )


def _build_sequence_row(
    sequence_id: int,
    segments: list[Segment],
    size: int,
    pad_id: int,
    pad_powers_of_two: bool,
) -> dict:
    token_ids = np.full(size, pad_id, ID_TYPE)
    segment_metadata = []
    offset = 0
    for segment in segments:
        length, _, loss_tokens = segment.demand
        token_ids[offset : offset + length] = segment.ids
        segment_metadata.append(
            (
                segment.doc_id,
                segment.start,
                length,
                segment.doc_tokens,
                offset,
                loss_tokens,
                segment.example_id,
            )
        )
        offset += length
    if offset.bit_count() == 1 and not pad_powers_of_two:
        token_ids = token_ids[:offset]
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "token_ids": token_ids.tobytes(),
        "segments": segment_metadata,
    }
