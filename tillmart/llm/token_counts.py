"""Exact token counting with a finite-state transducer, without materialising the tokens.

Texts are split into chunks at fixed byte offsets, possibly mid-word or mid-character. Any task can compute
a chunk's *state map*, which maps each possible entry state to the exit state and the number of tokens
emitted. Composing these maps is associative, so they are combined with a parallel prefix scan
(Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    length,
    lit,
    md5,
    sequence,
    struct,
    substring,
    transform_values,
    try_element_at,
)

from tillmart.llm.tasks import apply_text_udf
from tillmart.llm.transducer import END, CountingTransducer, transducer_for
from tillmart.llm.words import lengths_to_offsets, ranges
from tillmart.scratch import ScratchDirectory

_STATE_MAP_TYPE = "map<int, struct<state: int, tokens: long>>"
_TEXT_KEY = ["doc_id", "digest", "n_bytes"]


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    chunk_bytes: int = 32_768,
    lookback: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row of ``doc_id`` and ``text``.

    Counts match the ``tokenizers`` library for a byte-level BPE file with no special tokens added; a special token
    in the text counts as one. Null and empty texts count as 0. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output. ``chunk_bytes`` and ``lookback`` affect only
    performance: single-chunk texts need no shuffle, while chunks of longer texts are distributed across the cluster.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    counter = _TokenCounter(
        documents.sparkSession.sparkContext.broadcast(tokenizer_json),
        chunk_bytes,
        lookback,
    )
    texts_df = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("bytes")
    )
    texts_df = texts_df.withColumn("n_bytes", length("bytes").cast("long"))
    is_short = col("n_bytes") <= chunk_bytes
    state_map = counter.state_map(col("bytes"), lit(0), col("n_bytes"))
    short_counts_df = texts_df.filter(is_short).select(
        "doc_id", "n_bytes", state_map[0]["tokens"].alias("n_tokens")
    )
    return short_counts_df.union(counter.in_chunks(texts_df.filter(~is_short)))


@dataclass(frozen=True)
class _TokenCounter:
    definition: Broadcast
    chunk_bytes: int
    # Maximum number of pending bytes in the entry states that a chunk's state map covers.
    lookback: int

    def state_map(self, window: Column, offset: Column, size: Column) -> Column:
        """Compute the state map for ``size`` bytes of ``window`` starting at ``offset``, using the rest as context."""

        def compute_state_maps(
            windows: pa.Array, offsets: pa.Array, sizes: pa.Array
        ) -> pa.Array:
            transducer = transducer_for(self.definition.value)
            return _state_maps(
                transducer, windows, offsets.to_numpy(), sizes.to_numpy(), self.lookback
            )

        return apply_text_udf(compute_state_maps, _STATE_MAP_TYPE, window, offset, size)

    def in_chunks(self, texts_df: DataFrame) -> DataFrame:
        scratch = ScratchDirectory(texts_df.sparkSession, "token-counts")
        texts_df = texts_df.withColumn("digest", md5("bytes"))
        state_map = self.state_map(col("window"), col("skip"), col("size"))
        maps_df = scratch.keep(
            self._chunks(texts_df).select(
                *_TEXT_KEY, "copies", "start", state_map.alias("map")
            )
        )

        last_chunks_df = _prefix_scan(maps_df, self.chunk_bytes).filter(
            col("start") + self.chunk_bytes >= col("n_bytes")
        )
        totals_df = last_chunks_df.select(
            *_TEXT_KEY, "copies", col("map")[0]["tokens"].alias("n_tokens")
        )
        is_unresolved = col("n_tokens").isNull()
        totals_df, n_unresolved = scratch.keep_counting(totals_df, is_unresolved)
        exploded_df = totals_df.filter(~is_unresolved).withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        counts_df = exploded_df.select("doc_id", "n_bytes", "n_tokens")
        if not n_unresolved:
            return counts_df
        # Retry with a larger lookback: these texts had more bytes pending at a boundary than the next map covered.
        retry_df = texts_df.join(totals_df.filter(is_unresolved), "digest", "left_semi")
        return counts_df.union(
            replace(self, lookback=8 * self.lookback + 8).in_chunks(retry_df)
        )

    def _chunks(self, texts_df: DataFrame) -> DataFrame:
        context_bytes = transducer_for(self.definition.value).context_bytes
        starts_df = texts_df.withColumn(
            "start", explode(expr(f"sequence(0, n_bytes - 1, {self.chunk_bytes})"))
        )
        start = col("start")
        offset = least(start, lit(self.lookback + context_bytes))
        size = least(col("n_bytes") - start, lit(self.chunk_bytes))
        window = substring(
            "bytes",
            (start - offset + 1).cast("int"),
            (offset + size + context_bytes).cast("int"),
        )
        chunks_df = starts_df.select(
            *_TEXT_KEY,
            start,
            offset.alias("skip"),
            size.alias("size"),
            window.alias("window"),
        )
        # The shuffle that deduplicates chunks of repeated rows also distributes a long text across tasks.
        return chunks_df.groupBy(*chunks_df.columns).agg(count("*").alias("copies"))


def _prefix_scan(maps_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Compose each chunk's state map with those of all preceding chunks, doubling the covered range at each step."""
    max_chunk_index = (maps_df.agg(F.max("start")).first()[0] or 0) // chunk_bytes
    current_map = col("map")
    previous_map = col("earlier")

    def compose_transition(_: Column, transition: Column) -> Column:
        next_transition = try_element_at(current_map, transition["state"])
        return struct(
            next_transition["state"].alias("state"),
            (transition["tokens"] + next_transition["tokens"]).alias("tokens"),
        )

    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    for step in range(max_chunk_index.bit_length()):
        maps_df = maps_df.withColumn(
            "earlier", lag(current_map, 1 << step).over(window_spec)
        )
        maps_df = maps_df.withColumn(
            "map",
            coalesce(transform_values(previous_map, compose_transition), current_map),
        )
    return maps_df


def _state_maps(
    transducer: CountingTransducer,
    windows: pa.Array,
    offsets: np.ndarray,
    sizes: np.ndarray,
    lookback: int,
) -> pa.Array:
    """Compute the state map of each chunk.

    The transducer resets at the start of each piece, so only the bytes before the first reset depend on the entry state.
    """
    transducer.trim()
    symbols, piece_offsets = transducer.symbols(END.join(windows.to_pylist()))
    starts = lengths_to_offsets(pc.binary_length(windows).to_numpy() + 1)[:-1] + offsets
    ends = starts + sizes
    first_piece = np.searchsorted(piece_offsets, starts)
    last_piece = np.searchsorted(piece_offsets, ends, "right") - 1
    has_reset = first_piece <= last_piece

    chunk_ids, entry_states = _entry_states(
        transducer, symbols, piece_offsets, starts, np.minimum(offsets, lookback)
    )
    exit_states, token_counts = transducer.run(
        symbols,
        starts[chunk_ids],
        np.minimum(piece_offsets[first_piece], ends)[chunk_ids],
        entry_states,
    )

    full_pieces = ranges(first_piece, np.maximum(last_piece - first_piece, 0))
    full_piece_tokens = full_pieces.sums(
        _count_piece_tokens(transducer, symbols, piece_offsets, full_pieces.values)
    )
    tail_states, tail_tokens = transducer.run(
        symbols, np.where(has_reset, piece_offsets[last_piece], ends), ends
    )
    token_counts += has_reset[chunk_ids] * (
        transducer.closing_tokens(exit_states)
        + (full_piece_tokens + tail_tokens)[chunk_ids]
    )
    exit_states = np.where(has_reset[chunk_ids], tail_states[chunk_ids], exit_states)

    transitions = pa.StructArray.from_arrays(
        [transducer.pending_bytes(exit_states), token_counts], ["state", "tokens"]
    )
    map_offsets = lengths_to_offsets(np.bincount(chunk_ids, minlength=len(windows)))
    return pa.MapArray.from_arrays(
        map_offsets.astype(np.int32),
        transducer.pending_bytes(entry_states),
        transitions,
    )


def _entry_states(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    piece_offsets: np.ndarray,
    starts: np.ndarray,
    lookbacks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return possible (chunk, entry state) pairs. A chunk has just one if its first piece starts within the lookback."""
    piece_starts = np.append(-1, piece_offsets)[
        np.searchsorted(piece_offsets, starts, "right")
    ]
    in_lookback = piece_starts >= starts - lookbacks
    candidate_starts = ranges(
        np.where(in_lookback, piece_starts, starts - lookbacks),
        np.where(in_lookback, 1, lookbacks + 1),
    )
    states, _ = transducer.run(
        symbols, candidate_starts.values, starts[candidate_starts.owners]
    )
    return np.divmod(np.unique(candidate_starts.owners << 32 | states), 1 << 32)


def _count_piece_tokens(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    piece_offsets: np.ndarray,
    piece_indices: np.ndarray,
) -> np.ndarray:
    """Return the token counts of the selected pieces, processing each distinct piece once."""
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(symbols)]
    encoded_pieces = pa.Array.from_buffers(
        pa.large_binary(), len(piece_offsets) - 1, buffers
    ).dictionary_encode()
    codes = encoded_pieces.indices.to_numpy()[piece_indices]
    starts, ends = np.zeros((2, len(encoded_pieces.dictionary)), np.int64)
    starts[codes], ends[codes] = (
        piece_offsets[piece_indices],
        piece_offsets[piece_indices + 1],
    )
    states, token_counts = transducer.run(symbols, starts, ends)
    return (token_counts + transducer.closing_tokens(states))[codes]
