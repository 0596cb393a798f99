import pytest

from railtide.llm.substrings import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
    replace_words,
    prose,
)

DIGITS = "".join(str(number) for number in range(1000, 1200))
TEXTS = [
    # The first pair shares exactly 200 bytes; the second shares 199.
    f"a{DIGITS[:200]}b",
    f"c{DIGITS[:200]}d",
    f"a{DIGITS[200:399]}b",
    f"c{DIGITS[200:399]}d",
    # The third text concatenates the first two, so a match would have to cross a document boundary.
    DIGITS[400:550],
    DIGITS[550:700],
    DIGITS[400:700],
    # A repeat within a single document, where the match ends inside a two-byte character.
    f"{prose(50, 'inner')}é and {prose(50, 'inner')}è",
    "y" * 200,
    "x" * 201,
    *["too short to go"] * 2,
    *(replace_words(prose(150, "family"), 2, seed) for seed in range(50)),
    *(
        f"{prose(40, seed)} {prose(30 + seed % 20, 'hot')} {prose(40, -seed)}"
        for seed in range(1, 80)
    ),
]


@pytest.mark.parametrize(
    ("min_bytes", "bucket_pieces"), [(200, 1024), (200, 3), (21, 1024)]
)
def test_removed_spans_match_brute_force(spark, min_bytes, bucket_pieces):
    rows = [*enumerate(TEXTS), *make_edge_case_rows()]
    expected = brute_force.find_repeated_byte_spans(
        [text for _, text in rows], min_bytes
    )
    docs = make_documents_df(spark, rows, clashing=True)
    result_df = remove_repeated_substrings(
        docs, min_bytes=min_bytes, bucket_pieces=bucket_pieces
    )
    for row in collect_and_validate_rows(
        result_df, rows, ["kept_bytes", "removed_spans", "n_removed"]
    ):
        spans, kept_bytes = expected[row["text"]]
        assert [(span["start"], span["stop"]) for span in row["removed_spans"]] == spans
        assert (row["kept_bytes"], row["n_removed"]) == (
            kept_bytes,
            sum(stop - start for start, stop in spans),
        )


def test_rejects_min_bytes_below_sort_key_length(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(make_documents_df(spark, []), min_bytes=7)
