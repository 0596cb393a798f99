"""BM25 ranking of all documents for a set of queries, using full scans instead of an inverted index.

An Aho-Corasick automaton of the query terms is broadcast and used in two passes: one to collect corpus statistics and
one to score documents. Tasks emit only per-term counts and their local top-k documents per query.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.batches import (
    arrow_schema,
    byte_sizes,
    slice_by_bytes,
    make_text_udf,
    to_batch,
    encode_utf8,
)
from railtide.llm.ragged import group_offsets, lengths_to_offsets, concat_ranges
from railtide.llm.workspace import Workspace, coalesce_aggregate
from railtide.relational import (
    aggregate,
    with_columns,
    select,
    create_small_df,
    top_n_per_key,
    union_all,
)
from railtide.storage.scratch import materialize

# Replace non-alphanumeric ASCII characters with spaces and lowercase ASCII letters.
_TERM_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _TERM_SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_TERM_SEPARATORS) + string.ascii_lowercase.encode(),
)

_TERM_COUNTS_SCHEMA = "term int, total long"
_HITS_SCHEMA = "item long, doc_id long, score long"
_RANK_ORDER = "score DESC, doc_id NULLS LAST"

# The last two slots of the counts array hold corpus totals: documents with at least one term, and term occurrences.
_ALL_DOCUMENTS, _ALL_TERMS = -2, -1

# Limits on (query term, document) pairs per scoring step and on the number of upstream tasks whose hits one task merges.
_STEP_CELLS = 1 << 20
_MERGED_TASKS = 1 << 10


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties are deterministic across machines and summation orders."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent lies between 0 and 100"
            )

    def weight(self, holders: int, n_documents: int) -> int:
        """Return the inverse document frequency, in thousandths, of a term that occurs in ``holders`` documents."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))

    def length_norm(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the length normalisation factor as a percentage, where a document of average length gets 100."""
        return 100 - self.b_percent + self.b_percent * length * n_documents // n_terms

    def saturation(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factors, in millionths."""
        return (
            1_000_000_000 * frequencies // (1000 * frequencies + self.k1_tenths * norms)
        )


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    top_k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return each query's ``top_k`` hits with a positive score: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` holds the queries as ``item_id`` and ``text``. Text is tokenised on ASCII punctuation and whitespace,
    ASCII letters are lowercased, and query terms are deduplicated. Queries are processed in blocks of about
    ``block_bytes`` of terms, or a single query if it is larger. This limits the broadcast size and does not affect
    the result.

    - Null texts have no terms. Such documents are excluded from the statistics, and such queries return no rows.
      Long texts are not truncated.
    - Ties are broken by ascending id, nulls last. Duplicate rows count as separate documents.
    - Rows of ``items`` with the same id, including null, are merged into one query with the union of their terms.
    - Other columns are ignored. If either input is empty, the result is empty.
    """
    if min(top_k, block_bytes) < 1:
        raise ValueError("top_k and block_bytes must be positive")
    texts_df = docs.select(F.col("doc_id").cast("long"), encode_utf8().alias("text"))
    with Workspace(docs.sparkSession) as space:
        queries_df = space.save(_extract_item_terms(items), "search-items")
        hit_dfs = [create_small_df(docs.sparkSession, [], f"{_HITS_SCHEMA}, rank int")]
        for first, last in _plan_item_blocks(queries_df, block_bytes):
            block = (
                queries_df.where(f"item BETWEEN {first} AND {last}")
                .select("item", "terms")
                .toArrow()
            )
            matcher = _TermMatcher.of(
                block["item"].to_pylist(), block["terms"].to_pylist()
            )
            hit_dfs.append(_search_block(texts_df, matcher, bm25, top_k, space))
        results_df = union_all(hit_dfs).join(
            queries_df.select("item", "item_id"), "item"
        )
        return materialize(
            results_df.select("item_id", "rank", "doc_id", "score"), "search-results"
        )


@dataclass(frozen=True)
class _TermMatcher:
    """An automaton that emits term ids for a block of queries, with postings that map terms to their queries."""

    automaton: ahocorasick.Automaton
    items: np.ndarray
    posting_items: np.ndarray
    posting_terms: np.ndarray

    @classmethod
    def of(cls, items: Sequence[int], terms: Sequence[Sequence[bytes]]) -> _TermMatcher:
        """Build a matcher, padding each term with spaces so that it cannot match inside a longer term."""
        vocabulary: dict[bytes, int] = {}
        posting_terms = [
            vocabulary.setdefault(term, len(vocabulary))
            for item_terms in terms
            for term in item_terms
        ]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, term_id in vocabulary.items():
            automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        automaton.make_automaton()
        posting_items = np.repeat(
            np.arange(len(items)), [len(item_terms) for item_terms in terms]
        )
        return cls(automaton, np.array(items), posting_items, np.array(posting_terms))

    def scan(
        self, texts: pa.Array
    ) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's length in terms, and the row index, term id and frequency of each matched term."""
        lengths, matches = [], []
        for row, text in enumerate(texts.to_pylist()):
            padded = b" %b " % text.translate(_NORMALIZATION_TABLE)
            in_term = np.frombuffer(padded, np.uint8) != ord(" ")
            lengths.append(int(np.count_nonzero(in_term[1:] > in_term[:-1])))
            term_ids = map(itemgetter(1), self.automaton.iter(padded.decode("latin-1")))
            matches.append(np.fromiter(term_ids, np.int64) + row * len(self.automaton))
        pairs, frequencies = np.unique(np.concatenate(matches), return_counts=True)
        return lengths, *np.divmod(pairs, len(self.automaton)), frequencies

    def sum_per_item(
        self, rows: np.ndarray, terms: np.ndarray, term_scores: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Sum the scores of matched terms into a query-by-document score matrix."""
        matched_terms, term_indices = np.unique(terms, return_inverse=True)
        scores_by_term = np.zeros((len(matched_terms), n_rows), np.int64)
        scores_by_term[term_indices, rows] = term_scores
        term_to_index = np.full(len(self.automaton), -1)
        term_to_index[matched_terms] = np.arange(len(matched_terms))
        postings = np.flatnonzero(term_to_index[self.posting_terms] >= 0)
        item_indices = self.posting_items[postings]
        starts = group_offsets(item_indices)[:-1]
        scores = np.zeros((len(self.items), n_rows), np.int64)
        scores[item_indices[starts]] = np.add.reduceat(
            scores_by_term[term_to_index[self.posting_terms[postings]]], starts
        )
        return scores


class _TopKCollector:
    """Tracks the top-k documents per query within a single task."""

    def __init__(self, n_items: int, top_k: int) -> None:
        self._top_k = top_k
        self._needed = np.ones(n_items, np.int64)
        # One column per hit. Rows are the sort keys, least significant first: id, null-id flag, negated score, item.
        self._hits = np.empty((4, 0), np.int64)

    def offer(self, scores: np.ndarray, ids: pa.Array) -> None:
        """Merge a query-by-document score matrix into the running top-k."""
        item_indices, rows = np.nonzero(scores >= self._needed[:, None])
        if len(item_indices):
            id_keys = (
                ids.fill_null(0).to_numpy()[rows],
                ids.is_null().to_numpy(zero_copy_only=False)[rows],
            )
            hits = np.hstack(
                (self._hits, [*id_keys, -scores[item_indices, rows], item_indices])
            )
            hits = hits[:, np.lexsort(hits)]
            offsets = group_offsets(hits[3])
            hit_counts = np.minimum(np.diff(offsets), self._top_k)
            self._hits = hits[:, concat_ranges(offsets[:-1], hit_counts)]
            kth_hits = self._hits[
                :, lengths_to_offsets(hit_counts)[1:][hit_counts == self._top_k] - 1
            ]
            self._needed[kth_hits[3]] = -kth_hits[2]

    def to_batch(self, items: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
        """Return the hits as a record batch, mapping query indices to their surrogate keys in ``items``."""
        ids, is_null_id, negated_scores, item_indices = self._hits
        return to_batch(
            {
                "item": items[item_indices],
                "doc_id": pa.array(ids, mask=is_null_id > 0),
                "score": -negated_scores,
            },
            schema,
        )


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return each non-empty query's surrogate key ``item``, ``item_id``, distinct ``terms`` and their byte ``size``."""

    def tokenize(texts: pa.Array) -> dict:
        return {
            "terms": [
                list(set(text.translate(_NORMALIZATION_TABLE).split()))
                for text in texts.to_pylist()
            ]
        }

    tokenized_col = make_text_udf(tokenize, "terms array<binary>")(encode_utf8())
    terms_df = items.select(
        "item_id", F.explode_outer(tokenized_col["terms"]).alias("term")
    ).dropna(subset="term")
    queries_df = coalesce_aggregate(
        aggregate(terms_df, ["item_id"], terms="collect_set(term)")
    )
    size_expr = "aggregate(terms, 0L, (size, term) -> size + length(term) + 1)"
    return with_columns(
        queries_df, item="monotonically_increasing_id()", size=size_expr
    )


def _plan_item_blocks(queries_df: DataFrame, block_bytes: int) -> list[tuple[int, int]]:
    """Return each block's inclusive ``item`` range, splitting each partition by size and merging small adjacent chunks."""
    offset_expr = "sum(size) OVER (PARTITION BY task ORDER BY item) - size"
    assigned_df = with_columns(
        select(queries_df, "item", "size", task="shiftright(item, 33)"),
        piece=f"({offset_expr}) div {block_bytes:d}",
    )
    chunks_df = aggregate(
        assigned_df,
        ["task", "piece"],
        first="min(item)",
        last="max(item)",
        size="sum(size)",
    )
    blocks, current_bytes = [], block_bytes
    for first, last, size in sorted(
        coalesce_aggregate(chunks_df).select("first", "last", "size").collect()
    ):
        fits = current_bytes + size <= block_bytes
        blocks.append((blocks.pop()[0] if fits else first, last))
        current_bytes = current_bytes + size if fits else size
    return blocks


def _search_block(
    texts: DataFrame, matcher: _TermMatcher, bm25: Bm25, top_k: int, space: Workspace
) -> DataFrame:
    """Compute the top-k hits for one block of queries and materialise them in the workspace."""
    sc = texts.sparkSession.sparkContext
    counts_schema = arrow_schema(_TERM_COUNTS_SCHEMA)
    hits_schema = arrow_schema(_HITS_SCHEMA)
    broadcast_matcher = sc.broadcast(matcher)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(broadcast_matcher.value.automaton) + 2, np.int64)
        for column in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(byte_sizes(batch["text"]))
        ):
            lengths, _, terms, _ = broadcast_matcher.value.scan(column)
            np.add.at(totals, terms, 1)
            totals[[_ALL_DOCUMENTS, _ALL_TERMS]] += np.count_nonzero(lengths), sum(
                lengths
            )
        yield to_batch(
            {"term": np.flatnonzero(totals), "total": totals[totals > 0]}, counts_schema
        )

    term_counts = aggregate(
        texts.select("text").mapInArrow(count_terms, _TERM_COUNTS_SCHEMA),
        ["term"],
        total="sum(total)",
    )
    term_counts = coalesce_aggregate(term_counts).toArrow()
    totals = np.zeros(len(matcher.automaton) + 2, np.int64)
    totals[term_counts["term"].to_numpy()] = term_counts["total"].to_numpy()
    *doc_freqs, n_documents, n_terms = totals.tolist()
    broadcast_idf = sc.broadcast(
        np.array([bm25.weight(doc_freq, n_documents) for doc_freq in doc_freqs])
    )
    step_rows = max(1, _STEP_CELLS // len(matcher.posting_terms))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collector = _TopKCollector(len(broadcast_matcher.value.items), top_k)
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(byte_sizes(batch["text"]))
        )
        for chunk in (
            sub_batch[start : start + step_rows]
            for sub_batch in sub_batches
            for start in range(0, len(sub_batch), step_rows)
        ):
            lengths, rows, terms, frequencies = broadcast_matcher.value.scan(
                chunk["text"]
            )
            if len(terms):
                norms = np.array(
                    [
                        bm25.length_norm(length, n_documents, n_terms)
                        for length in lengths
                    ]
                )
                term_scores = broadcast_idf.value[terms] * bm25.saturation(
                    frequencies, norms[rows]
                )
                collector.offer(
                    broadcast_matcher.value.sum_per_item(
                        rows, terms, term_scores, len(chunk)
                    ),
                    chunk["doc_id"],
                )
        yield collector.to_batch(broadcast_matcher.value.items, hits_schema)

    hits_df = with_columns(
        texts.mapInArrow(score_partition, _HITS_SCHEMA),
        tasks=f"spark_partition_id() div {_MERGED_TASKS}",
    )
    hits_df = coalesce_aggregate(
        top_n_per_key(hits_df, ["item", "tasks"], _RANK_ORDER, top_k).drop("tasks")
    )
    ranked_df = with_columns(
        hits_df, rank=f"row_number() OVER (PARTITION BY item ORDER BY {_RANK_ORDER})"
    )
    top_hits_df = space.save(
        coalesce_aggregate(ranked_df.where(f"rank <= {top_k:d}")), "search-hits"
    )
    broadcast_matcher.destroy()
    broadcast_idf.destroy()
    return top_hits_df
