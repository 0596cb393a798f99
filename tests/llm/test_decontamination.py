import pytest

from railtide.llm.decontamination import find_contamination, remove_contaminated_words
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
    prose,
)
from tests.support import measured

# Synthetic benchmark questions.
QUESTION = "Which of the twelve rivers in the valley flows north, and why is it so?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Guess: which of the twelve rivers in the valley flows north"),
    (3, "Éclair au café"),
    (4, "la la"),
    (5, None),
    (6, " ?! "),
    (None, "nameless item"),
    (7, " ".join(prose(60_000, "long").split(" ")[-12:])),
]
TEXTS = {
    1: f"(Quiz) {QUESTION} Answer below.",
    2: "WHICH_of\tthe-twelve RIVERS in...the valley\nflows north!",
    3: "which of the twelve rivers in the valley flows south",
    4: "an ÉCLAIR AU café, but no éclair au café and no Éclair au",
    5: "a nameless item",
}


@pytest.mark.parametrize("filter_words", [1 << 21, 1])
def test_contamination_matches_brute_force(spark, capsys, filter_words):
    rows = [*TEXTS.items(), *make_edge_case_rows()]
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    rows += [(1, "clean, though its id is not"), (None, QUESTION), (5, TEXTS[5])]
    result_df = find_contamination(
        make_documents_df(spark, rows, clashing=True),
        benchmark_df,
        filter_words=filter_words,
    )
    for row in collect_and_validate_rows(
        result_df, rows, ["n_words", "hit_words", "n_hit", "item_ids", "contaminated"]
    ):
        assert (
            row["n_words"],
            row["hit_words"],
            row["item_ids"],
        ) == brute_force.measure_contamination(row["text"], BENCHMARK_ITEMS)
        assert (row["n_hit"], row["contaminated"]) == (
            len(row["hit_words"]),
            bool(row["hit_words"]),
        )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_shuffles_only_matches_once_per_ngram(spark, tmp_path):
    """Repeating an instruction shared by 2,000 items 100 times in longer texts must not shuffle more rows."""
    instruction = "answer the following question with one of the given letters"
    benchmark_df = spark.range(2000).selectExpr(
        "id AS item_id", f"concat('{instruction} ', id) AS text"
    )
    shuffle_counts = []
    for repeats in (1, 100):
        rows = [
            (doc_id, f"{instruction} {prose(30, doc_id)} " * repeats)
            for doc_id in range(10)
        ]
        make_documents_df(spark, rows, partitions=1).write.parquet(
            str(tmp_path / str(repeats))
        )
        with measured(spark) as metrics:
            result_rows = find_contamination(
                spark.read.parquet(str(tmp_path / str(repeats))), benchmark_df
            ).collect()
        assert {(row.n_hit, len(row.item_ids)) for row in result_rows} == {
            (10 * repeats, 2000)
        }
        shuffle_counts.append(metrics.rows_shuffled)
    assert shuffle_counts[0] == shuffle_counts[1]


def test_removes_contaminated_words(spark):
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    cleaned_df = remove_contaminated_words(
        find_contamination(
            make_documents_df(spark, [*TEXTS.items(), (6, None)]), benchmark_df
        )
    )
    assert dict(cleaned_df.select("doc_id", "kept_text").collect()) == {
        1: "(Quiz) Answer below.",
        2: "",
        3: TEXTS[3],
        4: "an but no éclair au café and no Éclair au",
        5: "a ",
        6: None,
    }


def test_empty_benchmark_flags_no_documents(spark):
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    result_df = find_contamination(
        make_documents_df(spark, [*TEXTS.items()]), benchmark_df
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(TEXTS)
