"""Text quality classifier: a calibrated logistic regression over hashed word and character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from railtide.llm.batches import (
    byte_sizes,
    decode_utf8,
    slice_by_bytes,
    to_batch,
    encode_utf8,
)
from railtide.llm.hashing import hash_bytes, split_words
from railtide.llm.ngrams import SparseRows, count_ngrams
from railtide.llm.ragged import Ragged
from railtide.llm.workspace import Workspace, coalesce_aggregate
from railtide.relational import aggregate, with_columns

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (1, 2, 3)

_HASH_BITS = 16
_CALIBRATION_FOLDS = 4
_ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log odds of high quality, with one row of weights each for word and character n-grams."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text in a binary column is high quality."""
        return _sigmoid(
            self.intercept
            + sum(
                features.dot(weights)
                for features, weights in zip(
                    _compute_ngram_features(texts), self.weights
                )
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 8000,
    penalty: float = 1e-4,
) -> QualityModel:
    """Fit the model on the full text of at most ``max_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and the ``label`` column: 1 for high quality, 0 for low. A quarter of the sample is held
    out for calibration (Platt scaling). The split is by text hash, so duplicates end up in the same fold.

    Other label values, null ids, labels without a document and ids with conflicting labels are ignored. Documents are
    deduplicated by id using ``max(text)``. If either class is missing from training, the model always predicts 0.5.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    valid_labels_df = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).where("label IN (0, 1)")
    consistent_labels_df = aggregate(
        valid_labels_df, ["doc_id"], label="avg(label)"
    ).where("label IN (0, 1)")
    sampled_labels_df = (
        consistent_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", encode_utf8().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = coalesce_aggregate(
        aggregate(texts_df, ["doc_id", "label"], text="max(text)")
    ).drop("doc_id")

    with Workspace(docs.sparkSession) as space:
        sample_df = space.save(
            with_columns(
                texts_df, calibrates=f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0"
            ),
            "labelled",
        )
        n_rows, n_classes = (
            sample_df.where("NOT calibrates")
            .selectExpr("count(*)", "count(DISTINCT label)")
            .first()
        )
        if n_classes < 2:
            return QualityModel(np.zeros((2, 1 << _HASH_BITS)), 0.0)
        features_df = space.save(
            _with_feature_vectors(sample_df.repartition(1 + n_rows // _ROWS_PER_TASK)),
            "examples",
        )
        features_df = features_df.coalesce(1 + n_rows // _ROWS_PER_TASK)
        # Standardisation would give an n-gram seen in one document as much weight as one shared by all negative examples.
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, maxIter=25, tol=1e-4
        )
        model = estimator.fit(features_df.where("NOT calibrates"))
        predictions_df = model.transform(features_df.where("calibrates"))
        held_out = predictions_df.select(
            vector_to_array(F.col("rawPrediction"))[1].alias("margin"), "label"
        ).toArrow()
    slope, bias = _fit_platt_scaling(
        held_out["margin"].to_numpy(), held_out["label"].to_numpy() == 1
    )
    return QualityModel(
        slope * model.coefficients.toArray().reshape(2, -1),
        slope * model.intercept + bias,
    )


def _compute_ngram_features(column: pa.Array) -> list[SparseRows]:
    """Return L2-normalised word and character features: the square root of each hash bucket's relative frequency."""
    texts = Ragged.of_bytes(column)
    ngram_counts = (
        count_ngrams(hash_bytes(texts, split_words(texts)), WORD_ORDERS, _HASH_BITS),
        count_ngrams(
            Ragged.of_code_points(decode_utf8(column)), CHARACTER_ORDERS, _HASH_BITS
        ),
    )
    totals = (
        np.repeat(counts.columns.sums(counts.values), counts.columns.lengths)
        for counts in ngram_counts
    )
    return [
        SparseRows(counts.columns, np.sqrt(counts.values / total))
        for counts, total in zip(ngram_counts, totals)
    ]


def _with_feature_vectors(sample_df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``features``, a Spark ML sparse vector represented as a struct in Arrow."""
    schema = sample_df.select("label", "calibrates").schema.add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in slice_by_bytes(byte_sizes(batch["text"]))
            ):
                word_features, char_features = _compute_ngram_features(chunk["text"])
                row_order = np.argsort(
                    np.concatenate(
                        (word_features.columns.rows, char_features.columns.rows)
                    ),
                    kind="stable",
                )
                offsets = word_features.columns.offsets + char_features.columns.offsets
                indices = np.concatenate(
                    (
                        word_features.columns.values,
                        char_features.columns.values + (1 << _HASH_BITS),
                    )
                )
                vectors = {
                    "type": np.zeros(len(chunk), np.int8),
                    "size": np.full(len(chunk), 2 << _HASH_BITS),
                    "indices": Ragged(indices[row_order], offsets).to_lists(),
                    "values": Ragged(
                        np.concatenate((word_features.values, char_features.values))[
                            row_order
                        ],
                        offsets,
                    ).to_lists(),
                }
                yield to_batch(
                    chunk.append_column(
                        "features", pa.record_batch(vectors).to_struct_array()
                    ),
                    arrow_schema,
                )

    return sample_df.mapInArrow(vectorize, schema)


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log odds, using Newton's method on Platt's smoothed targets.

    Fall back to the identity transform unless both classes are present and positives have the higher mean margin.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if (
        not n_positive
        or not n_negative
        or margins[is_positive].mean() <= margins[~is_positive].mean()
    ):
        return 1.0, 0.0
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.stack((margins, np.ones_like(margins)), axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = (design_matrix.T * predicted * (1 - predicted)) @ design_matrix
        coefficients += np.linalg.lstsq(
            hessian, design_matrix.T @ (targets - predicted)
        )[0]
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
