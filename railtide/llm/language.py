"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.batches import (
    Columns,
    byte_sizes,
    decode_utf8,
    slice_by_bytes,
    make_text_udf,
    encode_utf8,
    with_struct_fields,
)
from railtide.llm.ngrams import count_ngrams
from railtide.llm.ragged import Ragged
from railtide.relational import aggregate

UNDETERMINED = "und"

# Caps the broadcast model at 128 MB, at four bytes per (language, bucket) cell.
MAX_MODEL_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of n-gram bucket log probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    orders: tuple[int, ...]
    bits: int


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    orders: tuple[int, ...] = (1, 2, 3, 4),
    bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model from n-gram counts of ``text`` by ``lang``, without sampling. Only aggregates reach the driver.

    Rows with a null language or text are ignored, and duplicate rows are each counted. Empty input yields a model with
    no languages. Raises ``ValueError`` if the model would exceed ``MAX_MODEL_CELLS``; reduce ``bits`` in that case.
    """
    if not orders or min(orders) < 1 or not 1 <= bits <= 24 or smoothing <= 0:
        raise ValueError("orders and smoothing must be positive, and bits from 1 to 24")
    labelled_docs = labelled_docs.where("lang IS NOT NULL AND text IS NOT NULL")
    max_languages = MAX_MODEL_CELLS >> bits
    doc_counts = dict(
        aggregate(labelled_docs, ["lang"], n="count(*)")
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model with {bits} bits holds at most {max_languages} languages"
        )

    counts = np.zeros((len(doc_counts), 1 << bits), np.float32)
    if doc_counts:
        language_index = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        bucket_counts = _count_by_language(
            labelled_docs.select(
                language_index.alias("language"), encode_utf8().alias("text")
            ),
            orders,
            bits,
        )
        counts[
            bucket_counts["language"].to_numpy(), bucket_counts["bucket"].to_numpy()
        ] = bucket_counts["n"].to_numpy()
    smoothed = counts + np.float32(smoothing)
    # Ignore n-grams unseen in every language; with smoothing alone they would favour the rarest language.
    log_probabilities = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    ) * counts.any(axis=0)
    log_priors = np.log([n / sum(doc_counts.values()) for n in doc_counts.values()])
    return LanguageModel(
        tuple(doc_counts), log_priors, log_probabilities, tuple(orders), bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior probability ``score``, using only the full ``text``.

    Text is lowercased and only letters are used. Null text, text without letters, and any text scored by a model with
    no languages get ``und`` with a score of 0. Ties go to the language that sorts first. Rows are scored independently,
    so duplicate rows, null ids and empty input need no special handling.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    orders, bits = model.orders, model.bits

    def classify(texts: pa.Array) -> Columns:
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if len(log_priors):
            letters = _normalize_letters(texts)
            counts = count_ngrams(letters, orders, bits)
            has_letters = letters.lengths > 1
            log_likelihoods = (
                np.stack([counts.dot(row) for row in broadcast_log_probs.value], axis=1)
                + log_priors
            )[has_letters]
            predictions[has_letters] = log_likelihoods.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": labels[predictions], "score": scores}

    return with_struct_fields(
        docs, make_text_udf(classify, "lang_pred string, score double")(encode_utf8())
    )


def _count_by_language(df: DataFrame, orders: tuple[int, ...], bits: int) -> pa.Table:
    """Return n-gram counts per (language, bucket). Each task pre-aggregates its partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in batches:
            for row_slice in slice_by_bytes(byte_sizes(batch["text"])):
                counts = count_ngrams(
                    _normalize_letters(batch["text"][row_slice]), orders, bits
                )
                languages = batch["language"][row_slice].to_numpy()
                for language in np.unique(languages).tolist():
                    language_mask = np.repeat(
                        languages == language, counts.columns.lengths
                    )
                    np.add.at(
                        totals[language],
                        counts.columns.values[language_mask],
                        counts.values[language_mask],
                    )
        for language, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "language": np.full_like(buckets, language),
                    "bucket": buckets,
                    "n": total[buckets],
                }
            )

    partial_counts = df.mapInArrow(
        count_partition, "language long, bucket long, n long"
    )
    return aggregate(partial_counts, ["language", "bucket"], n="sum(n)").toArrow()


def _normalize_letters(texts: pa.Array) -> Ragged:
    """Lowercase each text and keep only its runs of letters, separated and surrounded by single spaces."""
    characters = Ragged.of_code_points(
        [f" {text.lower()} " for text in decode_utf8(texts)]
    )
    letter_lookup = np.zeros(sys.maxunicode + 1, bool)
    unique_codes = np.flatnonzero(np.bincount(characters.values))
    letter_lookup[unique_codes] = [
        chr(code).isalpha() for code in unique_codes.tolist()
    ]
    is_letter = letter_lookup[characters.values]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[characters.offsets[:-1]] = True
    return Ragged(
        np.where(is_letter, characters.values, ord(" ")), characters.offsets
    ).where(keep_mask)
