"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from railtide.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    replace_words,
    prose,
)

PASSAGE = prose(60, "passage")
QUESTION = prose(20, "question")
CLEAN_TEXTS = {doc_id: prose(100, doc_id) for doc_id in range(100)}
LOW_QUALITY_TEXTS = {
    doc_id: prose(100, doc_id).replace(" ", "$$$ ") for doc_id in range(100, 130)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: replace_words(CLEAN_TEXTS[2], 1, 1),
    202: f"{prose(90, 202)} {PASSAGE} {prose(9, 'a')}",
    203: f"{prose(90, 203)} {PASSAGE} {prose(9, 'b')}",
    204: PASSAGE,
    205: f"{prose(90, 205)} {QUESTION.upper().replace('É', 'é').replace('Ü', 'ü')}?",
}


def write_tables(folder, rows):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(["web"] * len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
        **{name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMNS},
    }
    labelled_ids = [*list(CLEAN_TEXTS)[::2], *list(LOW_QUALITY_TEXTS)[::2]]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(doc_id in CLEAN_TEXTS) for doc_id in labelled_ids],
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path, monkeypatch):
    rows = [
        *(CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(),
        *make_edge_case_rows(),
    ]
    stage_inputs = []

    def with_input_capture(stage):
        def record_input(spark, docs, sf_dir):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, sf_dir)

        return record_input

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    plan = corpus_pipeline.run(spark, write_tables(tmp_path, rows)).collect()

    assert all(
        tuple(table.column_names) == corpus_pipeline.DOCUMENT_COLUMNS
        for table in stage_inputs[1:]
    )
    id_counts = [Counter(table["doc_id"].to_pylist()) for table in stage_inputs]
    assert [before - after for before, after in zip(id_counts, id_counts[1:])] == [
        Counter([*LOW_QUALITY_TEXTS, *range(1000, 1009), -5, None]),
        Counter([200, 201, 1010, None]),
        Counter([204]),
        Counter([205]),
    ]
    retained_rows = stage_inputs[-1].to_pylist()
    assert [
        row["doc_id"]
        for row in retained_rows
        if (row["doc_id"], row["text"]) not in rows
    ] == [203]
    assert [row["doc_id"] for row in retained_rows if PASSAGE in row["text"]] == [202]
    assert all(
        (row["lang"], row["source"], row["n_chars"]) == (None, "web", len(row["text"]))
        for row in retained_rows
    )

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    assert sum(chunk.n_tokens for chunk in plan) == sum(
        len(tokenizer.encode(row["text"])) for row in retained_rows
    )


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []


def test_downstream_stages_preserve_null_and_blank_texts(spark, tmp_path):
    rows = [(1, None), (2, None), (3, ""), (3, ""), (None, " \n")]
    data_dir = write_tables(tmp_path, rows)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        output_df = stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )
        assert Counter(
            (row.doc_id, row.text) for row in output_df.collect()
        ) == Counter(rows)
    plan = corpus_pipeline.plan_sequences(spark, output_df, data_dir).collect()
    assert Counter(
        (chunk.doc_id, chunk.sequence_id is None) for chunk in plan
    ) == Counter((doc_id, not text) for doc_id, text in rows)
