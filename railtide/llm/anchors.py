"""Cheap detection of candidate duplicate windows in a corpus, using each window's minimum hash (winnowing).

A window's *anchor* (minimizer) is the smallest hash among its shorter sub-windows. Equal windows have the same anchor
at the same position, and adjacent windows usually share one. A text therefore reduces to a few *spans* of window start
positions, one per anchor. A span whose anchor is unique in the corpus cannot contain a duplicate window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railtide.llm.hashing import hash_spans
from railtide.llm.ragged import Ragged, group_offsets
from railtide.llm.workspace import join_aggregate
from railtide.relational import aggregate

# ``lead`` is the anchor's offset from the span's first window.
ANCHOR_SPANS_SCHEMA = "array<struct<start: int, stop: int, anchor: bigint, lead: int>>"

# Very long texts are processed in chunks of this many windows.
_CHUNK_SIZE = 1 << 18


def count_anchor_positions(window_size: int) -> int:
    """Count a window's candidate anchor positions. More positions give fewer spans but shorter, more common anchors."""
    return max(1, window_size * 5 // 8)


def find_anchor_spans(
    sequences: Ragged,
    window_size: int,
    chunk_size: int = _CHUNK_SIZE,
    n_places: int | None = None,
) -> pa.Array:
    """Return each row's anchor spans, which cover every window start exactly once. See ``count_anchor_positions``."""
    chunk_starts = range(0, len(sequences.values) + 1, chunk_size)
    chunk_spans = (
        _find_chunk_anchor_spans(
            sequences,
            window_size,
            n_places or count_anchor_positions(window_size),
            start,
            chunk_size,
        )
        for start in chunk_starts
    )
    starts, stops, positions, anchors = (
        np.concatenate(column) for column in zip(*chunk_spans)
    )
    bounds = group_offsets(positions)
    first_indices = bounds[:-1]
    last_indices = bounds[1:] - 1
    spans = sequences.spans(starts[first_indices], stops[last_indices])
    return sequences.write_spans(
        spans,
        anchor=anchors[first_indices].view(np.int64),
        lead=(positions - starts)[first_indices],
    )


def find_shared_anchor_spans(texts: DataFrame) -> DataFrame:
    """Collect spans with a non-unique anchor into ``stretches`` per ``text_id``, with each anchor's ``frequency``."""
    spans = texts.selectExpr("text_id", "inline(summary.stretches)")
    shared_anchors = aggregate(spans, ["anchor"], frequency="count(*)").where(
        "frequency > 1"
    )
    collect_expr = "collect_list(struct(start, stop, anchor, lead, frequency))"
    return aggregate(
        join_aggregate(spans, shared_anchors, ["anchor"]),
        ["text_id"],
        stretches=collect_expr,
    )


def _find_chunk_anchor_spans(
    sequences: Ragged,
    window_size: int,
    n_positions: int,
    chunk_start: int,
    chunk_size: int,
) -> tuple[np.ndarray, ...]:
    """Return span starts, stops, anchor positions and anchor hashes for the windows that start in one chunk."""
    chunk_end = chunk_start + chunk_size + window_size - 1
    chunk = Ragged(
        sequences.values[chunk_start:chunk_end],
        sequences.offsets.clip(chunk_start, chunk_end) - chunk_start,
    )
    subwindows = chunk.windows(window_size - n_positions + 1)
    hashes = hash_spans(chunk, subwindows)
    window_starts = hashes.windows(n_positions).starts
    min_indices = _leftmost_minima(hashes.values, n_positions)[window_starts]
    bounds = group_offsets(min_indices)
    starts = chunk_start + subwindows.starts[window_starts[bounds[:-1]]]
    anchor_indices = min_indices[bounds[:-1]]
    return (
        starts,
        starts + np.diff(bounds),
        chunk_start + subwindows.starts[anchor_indices],
        hashes.values[anchor_indices],
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing their low 32 bits."""
    keys = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys.astype(np.uint32)
