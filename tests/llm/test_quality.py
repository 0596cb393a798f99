import numpy as np
import pyarrow as pa
import pytest

from railtide.llm.quality import QUALITY_METRICS, evaluate_quality
from railtide.llm.quality_model import fit_quality_model
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
    prose,
)

LABELS_SCHEMA = "doc_id long, quality int"
NUMBERED_WORDS = [f"w{number}" for number in range(100)]


def junk(count, seed):
    """Generate low-quality text by inserting symbols between words."""
    return prose(count, seed).replace(" ", ("### ", " | ")[seed % 2])


def test_metrics_and_base_rules_match_brute_force(spark):
    rows = [
        (1, " ".join(NUMBERED_WORDS[:49])),
        (2, " ".join(NUMBERED_WORDS[:50])),
        (3, " ".join(NUMBERED_WORDS[:75] + NUMBERED_WORDS[:25])),
        (4, " ".join(NUMBERED_WORDS[:74] + NUMBERED_WORDS[:25])),
        (5, "a b\n\n \n \na b\na b\r\nA b\n<a> & #b *$%|\na b"),
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    positive_labels_df = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    scored_df = evaluate_quality(docs, fit_quality_model(docs, positive_labels_df))
    actual = collect_and_validate_rows(
        scored_df,
        rows,
        [*QUALITY_METRICS, "quality_probability", "base_failed", "kept"],
    )
    for row in actual:
        assert {
            name: row[name] for name in QUALITY_METRICS
        } == brute_force.compute_quality_metrics(row["text"])
        assert (row["quality_probability"], row["kept"]) == (
            0.5,
            not row["base_failed"],
        )
    assert {
        row["doc_id"] for row in actual if row["doc_id"] in (1, 2, 3, 4) and row["kept"]
    } == {2, 3}


def test_model_rejects_unseen_low_quality_text_that_passes_base_rules(spark):
    rows = [
        (seed, junk(80, seed) if seed % 5 == 0 else prose(80, seed))
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 5 != 0)) for seed in range(200)]
    invalid_labels = [
        (None, 0),
        (201, None),
        (202, 7),
        (203, 0),
        (203, 1),
        (9999, 0),
        *labels[:20],
    ]
    docs = make_documents_df(spark, [*rows, (1, None)], clashing=True)
    scored_df = evaluate_quality(
        docs,
        fit_quality_model(
            docs, spark.createDataFrame(labels + invalid_labels, LABELS_SCHEMA)
        ),
    )
    assert dict(
        scored_df.where("doc_id >= 200").select("doc_id", "kept").collect()
    ) == {seed: seed % 5 != 0 for seed in range(200, 400)}


def test_probabilities_are_calibrated(spark):
    rng = np.random.default_rng(1)
    rows = [
        (seed, junk(60, seed) if seed % 3 == 0 else prose(60, seed))
        for seed in range(3000)
    ]
    labels = [
        (seed, int(rng.random() < (0.2 if seed % 3 == 0 else 0.9)))
        for seed in range(3000)
    ]
    model = fit_quality_model(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_rows=2400,
    )
    for make_text, positive_rate in ((junk, 0.2), (prose, 0.9)):
        unseen_texts = pa.array(
            [make_text(60, seed).encode() for seed in range(5000, 5200)]
        )
        assert model.probabilities(unseen_texts).mean() == pytest.approx(
            positive_rate, abs=0.07
        )
