"""Remove every long byte substring that occurs more than once in the corpus, using a partitioned suffix array.

Suffixes that share their first ``min_bytes`` bytes have the same anchor. Anchors therefore partition the suffix array
into independently sorted buckets, and a suffix with a unique anchor needs no sorting. Adjacent suffixes are shuffled
together as a single text segment, called a *piece*.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.anchors import (
    ANCHOR_SPANS_SCHEMA,
    count_anchor_positions,
    find_anchor_spans,
    find_shared_anchor_spans,
)
from railtide.llm.batches import (
    Columns,
    arrow_schema,
    map_groups,
    slice_by_bytes,
    make_text_udf,
    to_batch,
    encode_utf8,
    with_struct_fields,
)
from railtide.llm.distinct import DistinctTexts
from railtide.llm.ragged import Ragged
from railtide.llm.suffix_sort import KEY_BYTES, sort_suffixes
from railtide.llm.workspace import Workspace, join_aggregate
from railtide.relational import aggregate, with_columns, select, union_all
from railtide.storage.scratch import materialize

_PIECES_SCHEMA = "bucket long, piece binary, lead int, copies long, text_id long, start int, crowded boolean"
_RUNS_SCHEMA = "text_id long, start int, stop int"
_REMOVAL_SCHEMA = "kept_bytes binary, removed_spans array<struct<start: int, stop: int>>, n_removed long"
_SPLIT_FANOUT = 5

# Computing anchors takes several 8-byte values per byte of text; this slice size keeps them in the CPU cache.
_ANCHOR_SLICE_BYTES = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 200, bucket_pieces: int = 1024
) -> DataFrame:
    """Add ``kept_bytes``, ``removed_spans`` (maximal spans, as byte offsets into the input) and ``n_removed``.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position,
    in the same document or a different one. All occurrences are removed, so no tie-breaking is needed, and matches
    never cross document boundaries. A removal may split a multibyte character, so the result is binary. Buckets with
    more than ``bucket_pieces`` pieces are split until they fit, which bounds task memory without changing the result.

    - Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged, and long texts are not truncated.
    - Duplicate rows are treated like any other duplicate text. IDs are ignored and may be null.
    - Empty input produces empty output.
    """
    if min_bytes < KEY_BYTES or bucket_pieces < 1:
        raise ValueError(
            f"min_bytes must be at least {KEY_BYTES}, and bucket_pieces positive"
        )
    anchor_spans_udf = make_text_udf(
        partial(_compute_anchor_spans, min_bytes),
        f"stretches {ANCHOR_SPANS_SCHEMA}",
        _ANCHOR_SLICE_BYTES,
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = DistinctTexts(docs, anchor_spans_udf(encode_utf8()), workspace)
        shared_spans = workspace.save(
            find_shared_anchor_spans(texts.table), "shared-stretches"
        )
        pieces = workspace.save(
            _pieces(texts.fetch(shared_spans), min_bytes, bucket_pieces), "pieces"
        )
        pieces = _split_oversized_buckets(
            pieces, min_bytes, bucket_pieces, workspace
        ).drop("lead", "crowded")
        runs = map_groups(
            pieces,
            "bucket",
            "piece",
            partial(_find_unique_runs, min_bytes),
            _RUNS_SCHEMA,
        )
        unique_spans = aggregate(
            runs, ["text_id"], unique="collect_list(struct(start, stop))"
        )
        candidate_spans = select(
            shared_spans,
            "text_id",
            candidates="transform(stretches, each -> struct(each.start, each.stop))",
        )
        results_df = texts.addressed(
            candidate_spans.join(unique_spans, "text_id", "left")
        ).drop("summary", "text_id")
        joined_df, result_col = texts.attach(
            materialize(results_df, "repeated-substrings")
        )

    result = F.col(result_col)
    is_duplicate = result["n_copies"] > 1
    candidate_bytes = encode_utf8(
        F.when(is_duplicate | result["candidates"].isNotNull(), F.col("text"))
    )
    removal_struct = make_text_udf(
        partial(_remove_duplicate_spans, min_bytes), _REMOVAL_SCHEMA
    )(candidate_bytes, is_duplicate, result["candidates"], result["unique"])
    kept_bytes = F.when(F.col("n_removed") > 0, F.col("kept_bytes")).otherwise(
        encode_utf8()
    )
    return (
        with_struct_fields(joined_df, removal_struct)
        .drop(result_col)
        .withColumn("kept_bytes", kept_bytes)
    )


def _pieces(candidates_df: DataFrame, min_bytes: int, bucket_pieces: int) -> DataFrame:
    """Extract the text segment needed to sort the suffixes of each anchor span."""
    schema = arrow_schema(_PIECES_SCHEMA)

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Ragged.of_bytes(batch["text"])
            anchor_spans = batch["stretches"].flatten()
            spans = texts.read_spans(batch["stretches"])
            stops = spans.stops + min_bytes - 1
            text_ids = batch["text_id"].to_numpy()[spans.rows]
            for chunk in slice_by_bytes(stops - spans.starts):
                pieces = {
                    "bucket": anchor_spans.field("anchor")[chunk],
                    "piece": texts.cut(spans.starts[chunk], stops[chunk]).to_binary(),
                    "lead": anchor_spans.field("lead")[chunk],
                    "copies": np.ones_like(text_ids[chunk]),
                    "text_id": text_ids[chunk],
                    "start": anchor_spans.field("start")[chunk],
                    "crowded": anchor_spans.field("frequency")[chunk].to_numpy()
                    > bucket_pieces,
                }
                yield to_batch(pieces, schema)

    return candidates_df.select("text_id", "text", "stretches").mapInArrow(
        extract_pieces, _PIECES_SCHEMA
    )


def _split_oversized_buckets(
    pieces: DataFrame, min_bytes: int, bucket_pieces: int, workspace: Workspace
) -> DataFrame:
    """Iteratively split oversized buckets. At the finest level, a bucket holds one string and its occurrence count."""
    levels = [pieces]
    width = count_anchor_positions(min_bytes)
    pending = _merge_duplicate_pieces(pieces.where("crowded"))
    while not levels[-1].where("crowded").isEmpty():
        width = max(1, width // _SPLIT_FANOUT)
        rebucketed = _merge_duplicate_pieces(
            _rebucket_by_anchor_distance(pending, min_bytes, width)
        )
        oversized_buckets = aggregate(
            rebucketed,
            ["bucket"],
            crowded=f"count(*) > {bucket_pieces:d} AND {width} > 1",
        ).where("crowded")
        levels.append(
            workspace.save(
                join_aggregate(
                    rebucketed, oversized_buckets, ["bucket"], "left"
                ).fillna(False),
                "pieces",
            )
        )
        pending = levels[-1].where("crowded")
    return union_all(level.where("NOT crowded") for level in levels)


def _merge_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces and sum their ``copies``. The source location is only meaningful when ``copies`` is 1."""
    location_aggs = {"text_id": "min(text_id)", "start": "min(start)"}
    return aggregate(
        pieces, ["bucket", "piece", "lead"], copies="sum(copies)", **location_aggs
    )


def _rebucket_by_anchor_distance(
    pieces: DataFrame, min_bytes: int, width: int
) -> DataFrame:
    """Regroup suffixes by their distance to the anchor, in bands of ``width``.

    All suffixes in a band cover a window of ``min_bytes - width + 1`` bytes at a fixed offset from the anchor. Equal
    suffixes have the same band and window contents, so that pair is a finer bucket key that still co-locates them.
    """
    bands = with_columns(pieces, nearest=f"lead - length(piece) + {min_bytes}")
    bands = select(
        bands,
        "*",
        band=f"explode(sequence(nearest - nearest % {width}, lead, {width}))",
    )
    bands = with_columns(
        bands, far=f"least(lead, band + {width - 1})", near="greatest(nearest, band)"
    )
    return select(
        bands,
        *("copies", "text_id", "far"),
        bucket=f"xxhash64(band, substring(piece, lead - band + 1, {min_bytes - width + 1}))",
        piece=f"substring(piece, lead - far + 1, far - near + {min_bytes})",
        start="start + lead - far",
    ).withColumnRenamed("far", "lead")


def _compute_anchor_spans(min_bytes: int, texts: pa.Array) -> Columns:
    return {"stretches": find_anchor_spans(Ragged.of_bytes(texts), min_bytes)}


def _find_unique_runs(
    min_bytes: int, batch: pa.RecordBatch, buckets: np.ndarray
) -> Columns:
    """Return the runs of suffixes whose first ``min_bytes`` bytes match neither neighbour in the suffix array.

    Returning unique runs rather than duplicates avoids mapping a merged piece back to every text that contains it.
    """
    piece_ids = batch["piece"].dictionary_encode().indices.to_numpy()
    first_indices = np.unique(piece_ids, return_index=True)[1]
    occurs_once = np.bincount(piece_ids, batch["copies"].to_numpy()) == 1
    batch = batch.take(first_indices)
    pieces = Ragged.of_bytes(batch["piece"])
    suffixes = pieces.windows(min_bytes)

    buckets = np.unique(suffixes.offsets[np.searchsorted(first_indices, buckets)])
    suffix_array, matches_prev = sort_suffixes(
        pieces.values, suffixes.starts, buckets, min_bytes
    )
    is_unique = np.zeros(len(pieces.values), bool)
    is_unique[suffix_array] = ~(matches_prev | np.roll(matches_prev, -1))
    runs = pieces.runs(is_unique & np.repeat(occurs_once, pieces.lengths))
    shifts = (batch["start"].to_numpy() - pieces.offsets[:-1])[runs.rows]
    return {
        "text_id": batch["text_id"].take(runs.rows),
        "start": runs.starts + shifts,
        "stop": runs.stops + shifts,
    }


def _remove_duplicate_spans(
    min_bytes: int,
    column: pa.Array,
    copied: pa.Array,
    candidates: pa.Array,
    unique: pa.Array,
) -> Columns:
    texts = Ragged.of_bytes(column)
    candidate_spans = texts.read_spans(candidates)
    unique_spans = texts.read_spans(unique)
    duplicate_spans = texts.runs(
        texts.covered(candidate_spans.starts, candidate_spans.stops)
        & ~texts.covered(unique_spans.starts, unique_spans.stops)
    )
    removal_mask = texts.covered(
        duplicate_spans.starts, duplicate_spans.stops + min_bytes - 1
    )
    removal_mask |= np.repeat(
        copied.to_numpy(zero_copy_only=False) & (texts.lengths >= min_bytes),
        texts.lengths,
    )
    deduplicated = texts.where(~removal_mask)
    return {
        "kept_bytes": deduplicated.to_binary(),
        "removed_spans": texts.write_spans(texts.runs(removal_mask)),
        "n_removed": texts.lengths - deduplicated.lengths,
    }
