from collections import Counter

import pytest

from railtide.llm.merkle import build_manifest, verify_rows
from railtide.relational import with_columns
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows
from tests.support import collect_sorted_rows

SOURCE_SIZES = {
    "hot": 83,
    "full": 27,
    "one over": 10,
    "Zed": 9,
    "": 2,
    None: 3,
    "\uffff": 1,
    "😀": 4,
    "é": 1,
    "a": 1,
}
ROWS = [
    *(
        (3 * n - 40, source, "en", n, f"Text {n}")
        for source, size in SOURCE_SIZES.items()
        for n in range(size)
    ),
    *((doc_id, "awkward", None, None, text) for doc_id, text in make_edge_case_rows()),
    (2**62 + 1, "awkward", "-", -1, "-"),
]


def table(spark, rows):
    docs_df = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string"
    )
    return with_columns(
        docs_df.repartition(3),
        **dict.fromkeys(("leaf", "tree", "block", "row_no", "copy", "node"), "'mine'"),
    )


def count_manifest_entries(manifest_df):
    rows = manifest_df.select("doc_id", "leaf", "subroot", "root", "siblings").collect()
    return Counter((*row[:-1], tuple(row.siblings)) for row in rows)


@pytest.mark.parametrize(("arity", "superblock_levels"), [(16, 3), (3, 1), (3, 2)])
def test_manifest_matches_brute_force(spark, arity, superblock_levels):
    manifest_df = build_manifest(
        table(spark, ROWS), arity=arity, superblock_levels=superblock_levels
    )
    assert count_manifest_entries(manifest_df) == Counter(
        brute_force.manifest(ROWS, arity)
    )
    assert set(collect_sorted_rows(manifest_df, "verified")) == {True}


@pytest.mark.parametrize("size", [0, 1, 17])
def test_single_source_manifest_matches_brute_force(spark, size):
    manifest_df = build_manifest(table(spark, ROWS[:size]), superblock_levels=1)
    assert count_manifest_entries(manifest_df) == Counter(
        brute_force.manifest(ROWS[:size]) if size else []
    )


def test_only_modified_rows_fail_audit_and_standalone_verification(spark):
    rows = [
        (doc_id, f"source {doc_id % 3}", "en", 1, f"Text {doc_id}")
        for doc_id in range(60)
    ]
    docs_df = with_columns(
        table(spark, rows),
        copied="CASE doc_id WHEN 7 THEN 'other' WHEN 8 THEN NULL ELSE text END",
    )
    audit_df = build_manifest(
        docs_df, received={"text": "copied"}, arity=4, superblock_levels=1
    )
    assert count_manifest_entries(audit_df) == Counter(brute_force.manifest(rows, 4))
    assert collect_sorted_rows(audit_df.where("NOT verified"), "doc_id") == [7, 8]

    proofs_df = audit_df.where("doc_id != 9").select(
        "doc_id", "siblings", "places", "root"
    )
    standalone_df = verify_rows(
        with_columns(docs_df, text="copied").join(proofs_df, "doc_id", "left")
    )
    assert collect_sorted_rows(standalone_df.where("NOT verified"), "doc_id") == [
        7,
        8,
        9,
    ]
    assert set(collect_sorted_rows(standalone_df, "doc_id", "folded_root")) - set(
        collect_sorted_rows(audit_df, "doc_id", "folded_root")
    ) == {(9, None)}


def test_rejects_invalid_parameters(spark):
    for invalid_kwargs in (
        {"arity": 1},
        {"superblock_levels": 0},
        {"received": {"title": "text"}},
    ):
        with pytest.raises(ValueError):
            build_manifest(table(spark, []), **invalid_kwargs)
