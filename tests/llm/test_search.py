from collections import Counter

import pytest

from railtide.llm import search
from railtide.llm.search import Bm25, search_documents
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows, make_documents_df, prose
from tests.support import collect_sorted_rows

ROWS = [
    *((number, prose(5 + 7 * number, number)) for number in range(40)),
    *((100 + number, "tied copies of one text") for number in range(15)),
    (None, "tied copies of one text"),
    (200, "cat concatenate cats bobcat cat_cat CAT,cat"),
    (201, "concatenate scatter"),
    *make_edge_case_rows(),
]
# Synthetic search queries.
BENCHMARK_ITEMS = [
    *((number, prose(12, f"item {number}")) for number in range(6)),
    (10, "Cat cat CAT"),
    (11, "tied copies"),
    (12, "ÉTÉ Été 日本語 😀"),
    (13, "one"),
    (13, "la 12"),
    (13, "one"),
    (14, None),
    (15, " ?! "),
    (16, "nowhere"),
    (None, "ab" * 700),
]


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "'mine' AS item", "1 AS terms"
    )


@pytest.mark.parametrize(("top_k", "block_bytes"), [(10, 1 << 20), (16, 700)])
def test_rankings_match_brute_force(spark, top_k, block_bytes):
    docs = make_documents_df(spark, ROWS, clashing=True)
    result_df = search_documents(
        docs,
        make_items_df(spark, BENCHMARK_ITEMS),
        top_k=top_k,
        block_bytes=block_bytes,
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        brute_force.rank_documents(ROWS, BENCHMARK_ITEMS, top_k)
    )
    assert collect_sorted_rows(result_df.where("item_id = 10"), "doc_id") == [200]


def test_task_retains_top_k_across_batches(spark, monkeypatch):
    monkeypatch.setattr(search, "_STEP_CELLS", 1)
    result_df = search_documents(
        make_documents_df(spark, ROWS[::-1], partitions=1),
        make_items_df(spark, BENCHMARK_ITEMS),
        top_k=3,
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        brute_force.rank_documents(ROWS, BENCHMARK_ITEMS, 3)
    )


def test_block_bytes_controls_automaton_size(spark, monkeypatch):
    sizes = []
    original_search_block = search._search_block

    def record_automaton_size(texts, matcher, *args):
        sizes.append(sum(len(term) - 1 for term in matcher.automaton))
        return original_search_block(texts, matcher, *args)

    monkeypatch.setattr(search, "_search_block", record_automaton_size)
    items = [(item_id, f"term{item_id:05d}") for item_id in range(30)]
    search_documents(
        make_documents_df(spark, ROWS[:3]), make_items_df(spark, items), block_bytes=100
    )
    assert sizes == [100, 100, 100]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (ROWS[:3], []), ([(1, None), (2, "?")], BENCHMARK_ITEMS)],
)
def test_returns_no_rows_without_queries_or_searchable_text(spark, rows, items):
    assert (
        search_documents(
            make_documents_df(spark, rows), make_items_df(spark, items)
        ).collect()
        == []
    )


def test_rejects_invalid_bm25_parameters():
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
