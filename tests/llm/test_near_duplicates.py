import random
from collections import Counter

import pytest

from railtide.llm import similarity
from railtide.llm.components import connected_components
from railtide.llm.near_duplicates import group_near_duplicates
from railtide.llm.similarity import TILE_BYTES
from railtide.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
    replace_words,
    prose,
)


def make_corpus():
    words = [f"w{i}" for i in range(500)]
    base_text = prose(150, "family")
    boilerplate = prose(70, "notice")
    texts = [
        # 30 of 40 shingles are shared, which is right at the threshold; 29 of 39 is just below it.
        " ".join(words[:44]),
        " ".join(words[:34]).upper(),
        " ".join(words[50:93]),
        "\n".join(words[50:83]),
        # A chain in which only adjacent texts are similar.
        *(" ".join(words[start : start + 100]) for start in range(100, 300, 10)),
        # Variants of one text on both sides of the threshold, and unrelated texts that share only boilerplate.
        *(replace_words(base_text, 1 + seed % 6, seed) for seed in range(90)),
        *(f"{boilerplate} {prose(20, seed)}" for seed in range(40)),
        *[prose(60, "copied")] * 80,
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 60_000])
def test_clusters_match_all_pairs_comparison(spark, tile_bytes):
    rows = sorted(make_corpus(), key=lambda row: (row[0] is None, row[0]))
    expected = []
    for idx, first_idx in brute_force.find_cluster_representatives(
        [text for _, text in rows]
    ).items():
        doc_id, text = rows[idx]
        expected.append(
            (
                doc_id,
                text,
                len(brute_force.shingle_set(text)),
                rows[first_idx][0],
                idx == first_idx,
            )
        )

    added_columns = ["n_shingles", "component_id", "kept"]
    result_df = group_near_duplicates(
        make_documents_df(spark, rows, clashing=True), tile_bytes=tile_bytes
    )
    result_rows = collect_and_validate_rows(result_df, rows, added_columns)
    assert Counter(
        tuple(row[name] for name in ("doc_id", "text", *added_columns))
        for row in result_rows
    ) == Counter(expected)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = prose(160, "template")
    pages = [f"{template} {prose(40, seed)}" for seed in range(400)]
    # Any two pages have a Jaccard similarity of about 2/3, and every fourth page has a near-duplicate.
    texts = [*pages, *(f"{page} again" for page in pages[::4])]
    tile_row_counts = []
    original_confirmed_links = similarity._confirmed_links

    def spy_confirmed_links(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_confirmed_links(tiles_df, *args)

    monkeypatch.setattr(similarity, "_confirmed_links", spy_confirmed_links)
    result_df = group_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), tile_bytes=100_000
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == dict(
        enumerate([*range(400), *range(0, 400, 4)])
    )
    assert len(tile_row_counts) == 2 and tile_row_counts[1] < len(texts)


def test_finds_pair_at_exact_threshold_in_large_candidate_pool(spark):
    template = [f"t{i}" for i in range(64)]

    def make_page(page_id, n_unique_words):
        return " ".join(template + [f"{page_id}x{i}" for i in range(n_unique_words)])

    # All pages share 60 shingles, so two pages match if they have at most 20 unique words combined.
    texts = [
        make_page(page_id, n_unique_words)
        for page_id, n_unique_words in enumerate([10, 10, *[11] * 60])
    ]
    result_df = group_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), tile_bytes=10_000
    )
    assert [
        tuple(row)
        for row in result_df.where("NOT kept")
        .select("doc_id", "component_id")
        .collect()
    ] == [(1, 0)]


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(500, 999)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)),
    ]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    class CountingWorkspace(Workspace):
        tables = 0

        def save(self, df, purpose):
            self.tables += 1
            return super().save(df, purpose)

    with CountingWorkspace(spark) as workspace:
        edges_df = spark.createDataFrame(
            [*edges, *edges[:9], (5, 5), (7, None), (None, None)],
            "one long, other long",
        )
        result_rows = connected_components(edges_df, workspace).collect()
    assert sorted(map(tuple, result_rows)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert workspace.tables <= 10
