"""Quality filtering for training documents: two heuristic rules followed by a classifier threshold."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railtide.llm.batches import Columns, make_text_udf, encode_utf8, with_struct_fields
from railtide.llm.hashing import (
    to_sorted_sets,
    hash_bytes,
    hash_spans,
    is_space,
    split_words,
)
from railtide.llm.quality_model import QualityModel
from railtide.llm.ragged import Ragged, Spans
from railtide.relational import with_columns

SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_REPEAT_NGRAM_SIZE = 3


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics computed over each full text, plus ``quality_probability``, ``base_failed`` and ``kept``.

    ``n_words`` counts words split on ASCII whitespace, ``word_chars`` their characters and ``n_symbols`` the characters
    in ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by a repeated trigram. The base rules reject texts that are too short or too repetitive. The rest
    are kept if the model scores them at least ``min_probability``. Values exactly at a threshold pass.

    A null text is treated as empty, so its metrics are 0 and it fails the length rule. Rows are evaluated
    independently, so duplicate rows, null ids and empty input need no special handling.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> Columns:
        return {
            **_compute_quality_metrics(texts),
            "quality_probability": QualityModel(
                broadcast_weights.value, intercept
            ).probabilities(texts),
        }

    schema = ", ".join(
        [*(f"{name} long" for name in QUALITY_METRICS), "quality_probability double"]
    )
    scored_df = with_struct_fields(
        docs, make_text_udf(score_batch, schema)(encode_utf8())
    )
    base_failed_expr = f"n_words < {min_words:d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    kept_expr = (
        f"NOT ({base_failed_expr}) AND quality_probability >= {float(min_probability)}D"
    )
    return with_columns(scored_df, base_failed=base_failed_expr, kept=kept_expr)


def _compute_quality_metrics(column: pa.Array) -> Columns:
    texts = Ragged.of_bytes(column)
    word_spans = split_words(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    is_char_start = (texts.values & 0xC0) != 0x80
    return {
        "n_words": word_spans.counts,
        "word_chars": texts.sums(is_char_start & ~is_space(texts.values)),
        "n_symbols": texts.sums(is_symbol[texts.values]),
        "n_dup_lines": _count_duplicate_lines(texts, word_spans),
        "n_repeat_words": _count_repeated_words(hash_bytes(texts, word_spans)),
    }


def _count_duplicate_lines(texts: Ragged, word_spans: Spans) -> np.ndarray:
    lines = texts.runs(texts.values != ord("\n"))
    has_word = np.searchsorted(word_spans.starts, lines.starts) < np.searchsorted(
        word_spans.starts, lines.stops
    )
    hashes = hash_bytes(texts, lines).where(has_word)
    return hashes.lengths - to_sorted_sets(hashes).lengths


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngrams = words.windows(_REPEAT_NGRAM_SIZE)
    row_salted_hashes = hash_spans(words, ngrams).values + ngrams.rows.view(np.uint64)
    order = np.argsort(row_salted_hashes)
    duplicate_indices = np.flatnonzero(np.diff(row_salted_hashes[order]) == 0)
    starts = ngrams.starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    return words.sums(words.covered(starts, starts + _REPEAT_NGRAM_SIZE))
