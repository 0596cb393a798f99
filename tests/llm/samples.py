"""Synthetic test documents: randomly generated text and edge-case rows."""

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "té",
    "vo",
    "zü",
    "pa",
    "do",
    "Fi",
    "an",
    "el",
)

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "digest salt _salt first result node tile found document words start arc place leg summary lot block row_no "
    "kept Score n_words n_tokens n_removed kept_text component_id shard size payload original label features a.b"
).split()


def generate_words(count, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count, seed, syllables=SYLLABLES):
    return " ".join(generate_words(count, seed, syllables))


def replace_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with tokens that occur nowhere else."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows that cover edge cases.

    Includes null IDs and texts; blank, tiny, periodic and long texts; and duplicate rows and IDs.
    """
    duplicate_text = prose(90, "repeated")
    return [
        (1000, None),
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c"),
        (1004, "one"),
        (1005, "ONE"),
        (1006, "Été été İß 😀 \x00 日本語"),
        (1007, "ab" * 700),
        (1008, "la " * 400),
        (1009, prose(60_000, "long")),
        (1010, duplicate_text),
        (1010, duplicate_text),
        (1011, prose(70, "same id")),
        (1011, prose(70, "same id, other text")),
        (None, prose(80, "no id")),
        (None, duplicate_text),
        (None, None),
        (-5, "12 34 ## ||"),
    ]


def make_documents_df(spark, rows, clashing=False, partitions=3):
    """Create a ``(doc_id, text)`` DataFrame, adding ``CONFLICTING_COLUMNS`` as string columns if ``clashing``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
            if clashing
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_and_validate_rows(result_df, input_rows, added_columns):
    """Collect the result as dicts, asserting that it has the added columns and preserves all rows and other columns."""
    overwritten = {name.lower() for name in added_columns}
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", *passthrough_columns, *added_columns]
    )
    result_rows = result_df.toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(
        input_rows
    )
    assert all(
        row[name] == "mine" for row in result_rows for name in passthrough_columns
    )
    return result_rows
