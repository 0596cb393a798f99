"""Query tests against sample datasets and empty tables."""

import base64
import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railtide.llm import queries, sql
from tests.llm import brute_force
from tests.support import collect_sorted_rows

TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES = [
    queries.quality_verdicts,
    queries.repeated_paragraphs,
    queries.document_languages,
    queries.token_counts,
    queries.shard_manifest,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.page_texts,
    queries.benchmark_search,
]


@pytest.fixture(scope="module")
def texts(small_data):
    table = pq.read_table(f"{small_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_result(spark, small_data, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_contamination", "benchmark_search"]
)
def test_query_matches_reference_sql(spark, small_data, name):
    query = getattr(queries, name)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        sql_result = connection.sql(sql.get_query_sql(name))
        columns = sql_result.columns
        expected = sorted(sql_result.fetchall())
    result_df = query(spark, small_data)
    assert len({row[-1] for row in expected} - {None}) > 1
    assert (result_df.columns, collect_sorted_rows(result_df)) == (columns, expected)


def test_substring_digests_match_brute_force(spark, small_data, texts):
    expected = brute_force.find_repeated_byte_spans(list(texts.values()), 200)
    for doc_id, *digests in collect_sorted_rows(
        queries.repeated_substrings(spark, small_data)
    ):
        (spans, kept_bytes), size = expected[texts[doc_id]], len(texts[doc_id].encode())
        assert digests == [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]


def test_shard_manifest_lists_document_sizes_and_checksums(spark, small_data, texts):
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            queries.shard_manifest(spark, small_data), "doc_id", "size", "text_crc32"
        )
        == expected
    )
    shard_counts_df = (
        queries.shard_manifest(spark, small_data)
        .groupBy("law", "grown_shard", "shard")
        .count()
    )
    assert collect_sorted_rows(shard_counts_df) == [
        ("rows", None, shard, len(texts) // 40) for shard in range(40)
    ]


def test_removed_words_are_within_brute_force_bounds(spark, small_data, texts):
    ordered_texts = [text for _, text in sorted(texts.items())]
    actual = sorted(queries.repeated_paragraphs(spark, small_data).collect())
    for row, text, required, allowed in zip(
        actual,
        ordered_texts,
        *(brute_force.find_repeated_words(ordered_texts, size) for size in (50, 16)),
    ):
        removed = {
            index
            for span in row.removed_spans
            for index in range(
                *(len(text.encode()[:offset].split()) for offset in span)
            )
        }
        assert required <= removed <= allowed
        assert (row.n_removed_words, row.has_repeats) == (
            len(removed),
            row.kept_text != text,
        )
    assert {row.has_repeats for row in actual} == {True, False}


def test_token_limit_is_inclusive(spark, tmp_path):
    columns = {"doc_id": [1, 2, 3], "text": [" the" * 1024, " the" * 1025, None]}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    expected = [(1, 4096, 1024, False), (2, 4100, 1025, True), (3, 0, 0, False)]
    assert collect_sorted_rows(queries.token_counts(spark, str(tmp_path))) == expected
    plan = collect_sorted_rows(
        queries.packed_sequences(spark, str(tmp_path)),
        "doc_id",
        "sequence_length",
        "sequence_offset",
    )
    # A sequence length of 2,048 has the lowest cost per token, but the two texts together exceed it by one token.
    assert plan == [(1, 1024, 0), (2, 2048, 0), (3, None, None)]


def test_revisit_records_reference_max_page_id_with_same_payload(spark, tmp_path):
    columns = {
        "page_id": [1, 2, 3, 4, 5],
        "url": ["u"] * 5,
        "html": ["é", None, "other", "é", ""],
    }
    pq.write_table(pa.table(columns), tmp_path / "pages.parquet")
    payloads = [(html or "").encode() for html in columns["html"]]
    types_and_refs = [("revisit", 4), ("revisit", 5), *[("response", None)] * 3]
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )
        for page_id, payload, type_and_ref in zip(
            columns["page_id"], payloads, types_and_refs
        )
    ]


def test_language_detection_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = queries.document_languages(spark, medium_data).toPandas()
    predictions = predictions.merge(
        pq.read_table(f"{medium_data}/documents.parquet").to_pandas()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_quality_verdicts_are_accurate_on_held_out_labels(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_data}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    pq.write_table(labels[: len(labels) * 2 // 3], tmp_path / "labels.parquet")
    predictions = (
        queries.quality_verdicts(spark, str(tmp_path))
        .where("NOT base_failed")
        .toPandas()
    )
    held_out = predictions.merge(labels[len(labels) * 2 // 3 :].to_pandas())
    assert held_out.kept[held_out.quality == 1].all()
    assert held_out.kept[held_out.quality == 0].mean() < 0.1
