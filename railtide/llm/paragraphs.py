"""Exact and near-duplicate paragraph removal that keeps the first occurrence in the corpus.

Texts are split into two kinds of deduplication *units*. Every non-blank line is a unit, regardless of length. Line
matching misses passages that were embedded in a longer line or re-wrapped, so the words are also split into overlapping
*segments*. Segments start at the minimum hash of a sliding window (winnowing), so they align across copies of a passage.

Both kinds share one pipeline: deduplicate identical units, generate candidates from LSH band collisions, verify them
with exact Jaccard similarity, and keep only the earliest unit of each connected component.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.anchors import find_anchor_spans
from railtide.llm.batches import Columns, make_text_udf, encode_utf8, with_struct_fields
from railtide.llm.distinct import TEXT_ORDER, DistinctTexts
from railtide.llm.hashing import (
    hash_bytes,
    hash_spans,
    lower_ascii,
    hash_shingles,
    split_words,
)
from railtide.llm.minhash import MinHash
from railtide.llm.ragged import Ragged, Spans, lengths_to_offsets, build_struct_lists
from railtide.llm.similarity import (
    TILE_BYTES,
    build_candidate_pools,
    find_similar_groups,
)
from railtide.llm.workspace import Workspace, coalesce_like_source, join_aggregate
from railtide.relational import aggregate, with_columns, select
from railtide.storage.scratch import materialize

# 13 bands of 3 hashes: the false negative rate is 0.1% at the threshold and negligible at a similarity of 0.85.
PARAGRAPH_MINHASH = MinHash.tuned(threshold=0.75, max_hashes=40, miss_rate=1e-3)

# In each window of 25 positions, the 23-gram with the minimum hash starts a 26-word segment, so any 50-word passage
# contains a full segment. Two segments only need to share those first 23 words to reach a similarity of 0.75.
PASSAGE_WORDS = 50
_SEGMENT_WORDS = 26
_BAND_WORDS = 23
_MARGIN_WORDS = PASSAGE_WORDS - _SEGMENT_WORDS

# start and stop are word offsets.
_SUMMARY_SCHEMA = """
    lines array<struct<start: int, stop: int, content: bigint, buckets: array<bigint>>>,
    segments array<struct<start: int, content: bigint, band: bigint>>
"""
_EXTRACTED_UNITS_SCHEMA = "found array<struct<start: int, stop: int, node: long, text: binary, setting: binary>>"
_REMOVAL_SCHEMA = "kept_text string, removed_spans array<struct<start: int, stop: int>>, n_removed_words long"

# The exact deduplication key is two 64-bit hashes: the unit's content hash and its first LSH band.
_UNIT_KEY = ("content", "band")
_UNIT_POSITION = f"struct({TEXT_ORDER}, start, stop)"


def remove_repeated_paragraphs(
    docs: DataFrame,
    minhash: MinHash = PARAGRAPH_MINHASH,
    *,
    min_words: int = 15,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Deduplicate paragraphs, adding ``kept_text``, ``removed_spans`` (input UTF-8 byte offsets) and ``n_removed_words``.

    A line is removed entirely if its duplicate cluster has an earlier member. A duplicate segment is removed only as
    far as its words and surrounding context match the first occurrence. A repeated passage of at least
    ``PASSAGE_WORDS`` words is therefore detected at any position and removed at its exact boundaries.

    Lines of any length are compared, but only runs of at least ``min_words`` consecutive duplicate words are removed.
    This drops a menu of one-word lines but keeps a heading or licence notice in otherwise unique text. Set
    ``min_words=1`` to remove all duplicates.

    - Occurrences are ordered by id (nulls last), then by position in the text. Among duplicate rows, or rows with the
      same id, one is treated as the first occurrence.
    - Word comparison ignores ASCII case and whitespace differences. Long texts are not truncated.
    - Null texts and texts with fewer than ``min_words`` words are unchanged. Empty input produces empty output.
    - ``tile_bytes`` limits the text held in memory per comparison step and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    with Workspace(docs.sparkSession) as space:
        texts = DistinctTexts(
            docs,
            make_text_udf(partial(_fingerprint_units, minhash), _SUMMARY_SCHEMA)(
                encode_utf8()
            ),
            space,
        )
        units_df = _build_dedup_units(texts.table, space)
        earliest_df = space.save(
            _find_first_occurrences(units_df, texts, minhash, space, tile_bytes),
            "earliest-units",
        )
        duplicates_df = select(
            units_df.join(earliest_df, list(_UNIT_KEY)).where("place != first"),
            "place.*",
            "setting",
        )
        duplicates_df = aggregate(
            duplicates_df,
            ["text_id"],
            later="collect_list(struct(start, stop, setting))",
        )
        results_df = texts.addressed(duplicates_df).drop(
            "summary", "text_id", "n_copies"
        )
        joined_df, result_col_name = texts.attach(
            materialize(results_df, "repeated-paragraphs")
        )

    result = F.col(result_col_name)
    affected_text = encode_utf8(
        F.when(~result["is_first"] | result["later"].isNotNull(), F.col("text"))
    )
    removal_col = make_text_udf(
        partial(_remove_duplicate_spans, min_words), _REMOVAL_SCHEMA
    )(affected_text, result["is_first"], result["later"])
    return with_columns(
        with_struct_fields(joined_df, removal_col).drop(result_col_name),
        kept_text="if(n_removed_words > 0, kept_text, text)",
    )


def _build_dedup_units(texts_df: DataFrame, space: Workspace) -> DataFrame:
    """Return one row per unit with its deduplication key, ``place``, ``buckets`` and ``is_segment``.

    A segment's only band is its anchor hash. Segments with a unique band cannot have a match and are filtered out.
    """
    lines_df = texts_df.selectExpr("text_id", "doc_id", "inline(summary.lines)")
    lines_df = with_columns(lines_df, band="buckets[0]", is_segment="false")
    segments_df = texts_df.selectExpr("text_id", "doc_id", "inline(summary.segments)")
    shared_bands_df = aggregate(segments_df, ["band"], size="count(*)").where(
        "size > 1"
    )
    segments_df = space.save(
        join_aggregate(segments_df, shared_bands_df, ["band"], "left_semi"), "segments"
    )
    segments_df = with_columns(
        segments_df,
        stop=f"start + {_SEGMENT_WORDS}",
        buckets="array(band)",
        is_segment="true",
    )
    return select(
        lines_df.unionByName(segments_df),
        *_UNIT_KEY,
        "buckets",
        "is_segment",
        place=_UNIT_POSITION,
    )


def _find_first_occurrences(
    units_df: DataFrame,
    texts: DistinctTexts,
    minhash: MinHash,
    space: Workspace,
    tile_bytes: int,
) -> DataFrame:
    """Map each exact or near-duplicate unit key to its component's ``first`` position and the context (``setting``) there."""
    agg_exprs = {
        "place": "min(place)",
        "is_repeated": "count(*) > 1",
        "buckets": "first(buckets)",
    }
    nodes_df = coalesce_like_source(
        aggregate(units_df, [*_UNIT_KEY, "is_segment"], **agg_exprs), texts.table
    )
    nodes_df = space.save(
        with_columns(nodes_df, node="monotonically_increasing_id()"), "units"
    )
    pools_df = build_candidate_pools(nodes_df, space)

    nodes_df = nodes_df.drop("buckets").join(
        select(pools_df, "node", is_pooled="true").distinct(), "node", "left"
    )
    nodes_df = space.save(
        with_columns(
            nodes_df.where("is_repeated OR is_pooled"), is_pooled="is_pooled IS TRUE"
        ),
        "suspects",
    )
    units_expr = "collect_list(struct(start, stop, node, is_pooled, is_segment))"
    requested_df = aggregate(
        nodes_df.where("is_pooled OR is_segment").select("*", "place.*"),
        ["text_id"],
        units=units_expr,
    )
    extracted_units = F.inline_outer(
        make_text_udf(_extract_units, _EXTRACTED_UNITS_SCHEMA)("text", "units")["found"]
    )
    contents_df = texts.fetch(requested_df).select("doc_id", "text_id", extracted_units)
    contents_df = space.save(
        select(contents_df, "node", "text", "setting", rank=_UNIT_POSITION),
        "unit-texts",
    )

    groups_df = find_similar_groups(
        pools_df, contents_df.where("text != X''"), minhash, space, tile_bytes
    )
    earliest_df = select(
        nodes_df.join(groups_df, "node", "left"),
        *_UNIT_KEY,
        first="coalesce(first, place)",
    )
    contexts_df = select(contents_df.where("setting != X''"), "setting", first="rank")
    return with_columns(
        earliest_df.join(contexts_df, "first", "left"), setting="coalesce(setting, X'')"
    )


def _split_and_hash_words(column: pa.Array) -> tuple[Ragged, Spans, Ragged]:
    """Return the text bytes, word spans and ASCII case-insensitive word hashes."""
    texts = Ragged.of_bytes(column)
    word_spans = split_words(texts)
    return texts, word_spans, hash_bytes(lower_ascii(texts), word_spans)


def _fingerprint_units(minhash: MinHash, column: pa.Array) -> Columns:
    texts, word_spans, words = _split_and_hash_words(column)
    line_byte_spans = texts.runs(texts.values != ord("\n"))
    starts, stops = np.searchsorted(
        word_spans.starts, (line_byte_spans.starts, line_byte_spans.stops)
    )
    lines = words.spans(starts[starts < stops], stops[starts < stops])
    buckets = minhash.buckets(
        hash_shingles(words.cut(lines.starts, lines.stops), minhash.shingle_words)
    )

    anchor_spans = find_anchor_spans(
        words, _MARGIN_WORDS + _BAND_WORDS, n_places=_MARGIN_WORDS + 1
    )
    windows = words.read_spans(anchor_spans)
    anchors = anchor_spans.flatten()
    starts = windows.starts + anchors.field("lead").to_numpy()
    in_bounds = starts + _SEGMENT_WORDS <= words.offsets[windows.rows + 1]
    segments = words.spans(starts[in_bounds], starts[in_bounds] + _SEGMENT_WORDS)

    line_hashes, segment_hashes = (
        hash_spans(words, units).values.view(np.int64) for units in (lines, segments)
    )
    relative_starts = segments.starts - words.offsets[segments.rows]
    bands = anchors.field("anchor").filter(in_bounds)
    return {
        "lines": words.write_spans(
            lines, content=line_hashes, buckets=buckets.to_lists()
        ),
        "segments": build_struct_lists(
            segments.offsets, start=relative_starts, content=segment_hashes, band=bands
        ),
    }


def _extract_units(column: pa.Array, wanted: pa.Array) -> Columns:
    """Extract the ``text`` of candidate units and the context hashes (``setting``) of segments."""
    texts, word_spans, words = _split_and_hash_words(column)
    units = words.read_spans(wanted)
    fields = wanted.flatten()
    is_pooled, is_segment = (
        fields.field(name).to_numpy(zero_copy_only=False)
        for name in ("is_pooled", "is_segment")
    )
    starts = word_spans.starts[units.starts]
    content = texts.cut(
        starts, np.where(is_pooled, word_spans.stops[units.stops - 1], starts)
    ).to_binary()
    context_hashes = _settings(words, units.starts[is_segment], units.rows[is_segment])
    contexts = Ragged(
        context_hashes.ravel().view(np.uint8),
        lengths_to_offsets(
            is_segment * context_hashes.shape[1] * context_hashes.itemsize
        ),
    )
    return {
        "found": words.write_spans(
            units, node=fields.field("node"), text=content, setting=contexts.to_binary()
        )
    }


def _settings(words: Ragged, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return an odd 32-bit hash for each word in a segment and its margins, with 0 for positions outside the text."""
    positions = starts[:, None] + np.arange(-_MARGIN_WORDS, PASSAGE_WORDS)
    in_bounds = (positions >= words.offsets[rows, None]) & (
        positions < words.offsets[rows + 1, None]
    )
    return (words.values.take(positions, mode="clip").astype(np.uint32) | 1) * in_bounds


def _remove_duplicate_spans(
    min_words: int, column: pa.Array, is_first: pa.Array, later: pa.Array
) -> Columns:
    texts, word_spans, words = _split_and_hash_words(column)
    units = words.read_spans(later)
    first_contexts = Ragged.of_bytes(later.flatten().field("setting"))

    is_segment = first_contexts.lengths > 0
    starts = units.starts[is_segment]
    context_hashes = _settings(words, starts, units.rows[is_segment])
    matches = (context_hashes != 0) & (
        context_hashes
        == first_contexts.values.view(np.uint32).reshape(context_hashes.shape)
    )
    sides = (matches[:, _MARGIN_WORDS - 1 :: -1], matches[:, _MARGIN_WORDS:])
    n_before, n_after = (side.cumprod(axis=1).sum(axis=1) for side in sides)

    is_duplicate = np.repeat(~is_first.to_numpy(zero_copy_only=False), words.lengths)
    is_duplicate |= words.covered(units.starts[~is_segment], units.stops[~is_segment])
    runs = words.runs(is_duplicate | words.covered(starts - n_before, starts + n_after))
    meets_min_words = runs.stops - runs.starts >= min_words
    removed_runs = words.spans(
        runs.starts[meets_min_words], runs.stops[meets_min_words]
    )

    byte_spans = _extend_spans_over_whitespace(texts, word_spans, removed_runs)
    return {
        "kept_text": texts.where(~texts.covered(byte_spans.starts, byte_spans.stops))
        .to_binary()
        .view(pa.large_string()),
        "removed_spans": texts.write_spans(byte_spans),
        "n_removed_words": words.sums(
            words.covered(removed_runs.starts, removed_runs.stops)
        ),
    }


def _extend_spans_over_whitespace(
    texts: Ragged, word_spans: Spans, runs: Spans
) -> Spans:
    """Convert word runs to byte spans that include the trailing whitespace.

    Leading whitespace is used instead when needed to preserve a line break. At the end of a text, both are included.
    """
    rows = runs.rows
    starts = word_spans.starts[runs.starts]
    stops = word_spans.stops[runs.stops - 1]
    starts_text = runs.starts == word_spans.offsets[rows]
    ends_text = runs.stops == word_spans.offsets[rows + 1]
    prev_stops = np.where(
        starts_text, texts.offsets[rows], word_spans.stops[runs.starts - 1]
    )
    next_starts = np.where(
        ends_text,
        texts.offsets[rows + 1],
        word_spans.starts.take(runs.stops, mode="clip"),
    )
    line_numbers = np.searchsorted(
        np.flatnonzero(texts.values == ord("\n")),
        (prev_stops, starts, stops, next_starts),
    )
    ends_line = (
        ~starts_text
        & ~ends_text
        & (line_numbers[0] == line_numbers[1])
        & (line_numbers[2] < line_numbers[3])
    )
    return Spans(
        np.where(ends_line | ends_text, prev_stops, starts),
        np.where(ends_line, stops, next_starts),
        runs.offsets,
    )
