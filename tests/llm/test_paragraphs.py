from collections import Counter

import pytest

from railtide.llm import similarity
from railtide.llm.paragraphs import remove_repeated_paragraphs
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
    replace_words,
    prose,
)
from tests.support import collect_sorted_rows

PARAGRAPH = prose(120, "paragraph")
PASSAGE = prose(50, "passage")
SHORT = prose(15, "short")
MENU = "\n".join(f"Entry{i}" for i in range(15))


def edit_every_fortieth_word(text, replacement, offset):
    """Replace every 40th word, which changes every 50-word window but preserves most shingles."""
    return " ".join(
        replacement if pos % 40 == offset else word
        for pos, word in enumerate(text.split(" "))
    )


TEXTS = {
    1: f"Title\n{PARAGRAPH}\nEnd",
    2: f"Heading\n{edit_every_fortieth_word(PARAGRAPH, 'changed', 39)}\nFooter",
    3: f"{prose(40, 'before')} {PASSAGE} after1",
    4: f"{prose(40, 'other')} {PASSAGE.replace('a', 'A')} after2",
    5: f"before3 {PASSAGE}\nnext line",
    6: f"{PASSAGE.replace(' ', chr(10))}\n\nafter4",
    7: f"first line\n{PASSAGE}\n",
    8: f"{prose(40, 'left')} x {SHORT} right1",
    9: f"{prose(40, 'more')} y {SHORT} right2",
    10: f"{prose(55, 'twice')}\nbetween\n{prose(55, 'twice')}",
    11: SHORT,
    12: SHORT,
    13: f"Intro\n{SHORT}\nYes.\nOutro",
    14: f"Yes.\nOpening\n{SHORT} indeed\nClosing",
    15: f"{MENU}\nfirst page",
    16: f"{MENU}\nsecond page",
}
ROWS = [
    *TEXTS.items(),
    *(
        (
            100 + seed,
            f"{prose(30, seed)}\n{replace_words(prose(200, 'family'), 2, seed)}",
        )
        for seed in range(40)
    ),
    *(
        (seed, f"{prose(40, seed)} a{seed} {prose(64, 'hot')} b{seed} {prose(9, 0)}")
        for seed in range(201, 260)
    ),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def found(spark):
    result_df = remove_repeated_paragraphs(
        make_documents_df(spark, ROWS, clashing=True)
    )
    return collect_and_validate_rows(
        result_df, ROWS, ["kept_text", "removed_spans", "n_removed_words"]
    )


def test_retained_words_match_brute_force(found):
    rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    expected = Counter(
        (
            doc_id,
            *(
                word
                for pos, word in enumerate(brute_force.words_of(text))
                if pos not in removed
            ),
        )
        for (doc_id, text), removed in zip(
            rows, brute_force.find_repeated_words([text for _, text in rows], 50)
        )
    )
    assert (
        Counter(
            (row["doc_id"], *brute_force.words_of(row["kept_text"])) for row in found
        )
        == expected
    )


def test_keeps_first_occurrence_and_preserves_surrounding_layout(found):
    assert {
        row["doc_id"]: row["kept_text"] for row in found if row["doc_id"] in TEXTS
    } == TEXTS | {
        2: "Heading\nFooter",
        4: f"{prose(40, 'other')} after2",
        5: "before3\nnext line",
        6: "after4",
        7: "first line",
        10: f"{prose(55, 'twice')}\nbetween",
        12: "",
        13: "Intro\nYes.\nOutro",
        14: "Yes.\nOpening\nClosing",
        16: "second page",
    }


def test_duplicate_passages_are_never_partially_removed(spark):
    """Duplicate passages of 50 or more words are always removed, and those under 23 words never are.

    In between, removal depends on the segment boundaries.
    """
    sizes = range(10, 130)
    rows = [
        (size, f"{prose(size, 2000 + size)} a {prose(size, size)} b") for size in sizes
    ]
    rows += [
        (1000 + size, f"{prose(99, 1000 + size)} c {prose(size, size)} d {prose(9, 0)}")
        for size in sizes
    ]
    removed = dict(
        remove_repeated_paragraphs(make_documents_df(spark, rows))
        .select("doc_id", "n_removed_words")
        .collect()
    )
    assert all(
        removed[size] == 0 and removed[1000 + size] in (0, size) for size in sizes
    )
    assert (
        set(range(50, 130))
        < {size for size in sizes if removed[1000 + size]}
        <= set(range(23, 130))
    )


def test_removes_only_exact_duplicates_without_confirmed_links(spark, monkeypatch):
    monkeypatch.setattr(
        similarity, "_link_tiles", lambda *_: {"node": [], "component": []}
    )
    result_df = remove_repeated_paragraphs(
        make_documents_df(spark, [*TEXTS.items()]), min_words=1
    )
    removed = collect_sorted_rows(
        result_df.where("doc_id IN (12, 13, 14)"), "doc_id", "n_removed_words"
    )
    assert removed == [(12, 15), (13, 15), (14, 1)]


def test_spans_and_counts_account_for_all_removed_text(found):
    for row in found:
        data = bytearray((row["text"] or "").encode())
        for span in reversed(row["removed_spans"]):
            del data[span["start"] : span["stop"]]
        assert row["kept_text"] == (None if row["text"] is None else data.decode())
        before, after = (
            len(brute_force.words_of(row[name])) for name in ("text", "kept_text")
        )
        assert row["n_removed_words"] == before - after
