"""Queries that run each corpus operator on a full table from a data directory and return row-level results."""

from pyspark.sql import DataFrame, SparkSession

from railtide.llm.batches import encode_utf8
from railtide.llm.decontamination import find_contamination
from railtide.llm.extraction import extract_main_text, fit_block_model
from railtide.llm.language import fit_language_model, identify_languages
from railtide.llm.near_duplicates import group_near_duplicates
from railtide.llm.packing import pack_sequences
from railtide.llm.paragraphs import remove_repeated_paragraphs
from railtide.llm.quality import QUALITY_METRICS, evaluate_quality
from railtide.llm.quality_model import fit_quality_model
from railtide.llm.search import search_documents
from railtide.llm.sharding import assign_shards
from railtide.llm.substrings import remove_repeated_substrings
from railtide.llm.tokens import count_tokens
from railtide.llm.warc import read_archives, resolve_revisits, write_archives
from railtide.relational import with_columns, select
from railtide.storage.scratch import materialize, create_scratch_folder

_N_BYTES = "bigint(coalesce(octet_length(text), 0))"

# Storage overhead per document in bytes: an id and a length field.
_RECORD_OVERHEAD = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and a model fitted on ``labels``."""
    docs = _read_texts(spark, data_dir)
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "quality_probability"
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and embedded passages across the corpus, keeping the first occurrence."""
    deduped_df = remove_repeated_paragraphs(_read_texts(spark, data_dir))
    deduped_df = with_columns(
        deduped_df,
        has_repeats="n_removed_words > 0",
        n_spans="bigint(size(removed_spans))",
    )
    return deduped_df.select(
        "doc_id",
        "has_repeats",
        "n_removed_words",
        "n_spans",
        "removed_spans",
        "kept_text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    docs = select(
        docs, "doc_id", "text", "lang", held_out="crc32(string(doc_id)) % 3 <=> 1"
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        with_columns(_read_texts(spark, data_dir), n_bytes=_N_BYTES), tokenizer
    )
    return select(
        counts_df, "doc_id", "n_bytes", "n_tokens", over_limit=f"n_tokens > {limit:d}"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, stored size and text checksum.

    ``law`` records the balancing strategy, which is by row count. Shard assignment therefore depends on the whole
    dataset, so ``grown_shard`` (the key-based assignment after adding one shard) is null.
    """
    docs = _read_texts(spark, data_dir).select("doc_id", encode_utf8().alias("text"))
    manifest_df = select(
        docs,
        "doc_id",
        size=f"{_N_BYTES} + {_RECORD_OVERHEAD}",
        text_crc32="crc32(text)",
        law="'rows'",
    )
    return with_columns(assign_shards(manifest_df, n_shards), grown_shard="int(NULL)")


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to deduplicated WARC archives in ``output_dir`` and read back the record metadata."""
    path = output_dir or f"{create_scratch_folder(spark, 'archives').path}/archives"
    write_archives(read_table(spark, data_dir, "pages"), path)
    headers_df = materialize(
        read_archives(spark, path).drop("payload", "url", "original_record_id"),
        "record-headers",
    )
    return resolve_revisits(headers_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    deduped_df = with_columns(
        remove_repeated_substrings(_read_texts(spark, data_dir)), n_bytes=_N_BYTES
    )
    summary_exprs = {
        "n_spans": "bigint(size(removed_spans))",
        "kept_sha256": "sha2(kept_bytes, 256)",
    }
    return select(deduped_df, "doc_id", "n_bytes", "n_removed", **summary_exprs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ``benchmark`` 10-grams, and add a digest of the matched item ids."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_expr = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    contamination_df = with_columns(
        contamination_df,
        n_items="bigint(size(item_ids))",
        items_sha256=f"sha2({item_ids_expr}, 256)",
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Return the placement of each document's tokens in packed training sequences of 512 to 8,192 tokens."""
    return pack_sequences(count_tokens(_read_texts(spark, data_dir), tokenizer))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from ``pages``, removing boilerplate such as menus, adverts and comments."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages_df, fit_block_model(pages_df))
    return select(
        extracted_df, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def benchmark_search(
    spark: SparkSession, data_dir: str, *, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` documents for each ``benchmark`` item, ranked by BM25."""
    return search_documents(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        top_k=top_k,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
