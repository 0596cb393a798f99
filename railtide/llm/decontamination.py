"""Detect benchmark contamination in training documents using only built-in Spark SQL.

The benchmark's word windows are hashed into a bounded-size Bloom filter, which is broadcast. Each document window is
checked against the filter during the scan, and only the candidate matches are verified by exact comparison.
"""

import string

from pyspark.sql import DataFrame

from railtide.functions import Sql
from railtide.llm.distinct import unused_column_name
from railtide.llm.workspace import coalesce_like_source
from railtide.pruning import BLOOM_FILTER_WORDS, KeyBloomFilter
from railtide.relational import (
    aggregate,
    with_columns,
    evaluate_once,
    hint_sort_merge_join,
    select,
)
from railtide.storage.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator. Java matches an explicit list much faster than ranges.
_WORD_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_AND_SEPARATOR_PATTERN = f"r'[^{_WORD_SEPARATORS}]+[{_WORD_SEPARATORS}]*'"
_LEADING_SEPARATOR_PATTERN = f"r'^[{_WORD_SEPARATORS}]*'"
_LOWERCASE_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

# Filtering on a short prefix prunes most positions before the full window is built.
_PREFIX_WORDS = 3

# Join key that distinguishes different texts sharing an id. Unlike the id alone, it is null-safe.
_DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions), ``n_hit``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the whole
    item if it is shorter. A document word is a hit if it falls within any occurrence of a window. A-Z are lowercased,
    and ASCII punctuation and whitespace act only as separators. The broadcast Bloom filter has at most
    ``filter_words * 64`` bits, regardless of benchmark size. Allow about ten bits per window: a smaller filter gives
    the same result but requires more comparisons.

    - Null document or item text has no words. Long texts are not truncated.
    - An item with a null id still matches but is omitted from ``item_ids``. Duplicate items are listed once.
    - Duplicate rows get identical results, and ``doc_id`` may be null. An empty benchmark matches nothing, and an
      empty ``docs`` returns an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = materialize(
        coalesce_like_source(
            _build_benchmark_windows(benchmark, window_words), benchmark
        ),
        "benchmark-windows",
    )
    candidates = aggregate(
        _find_candidate_matches(docs, windows, filter_words),
        ["document", "phrase"],
        starts="collect_set(start)",
    )

    # Join each (document, phrase) pair once, however often it occurs. Only one row per phrase contributes positions.
    phrases = select(windows, "phrase", has_places="true").distinct()
    phrase_items = select(windows, "phrase", "item_id", has_places="false")
    verified = aggregate(
        candidates.join(
            hint_sort_merge_join(
                phrase_items.unionByName(phrases, allowMissingColumns=True)
            ),
            "phrase",
        ),
        ["document"],
        found="collect_list(struct(starts, size(phrase) AS size)) FILTER (WHERE has_places)",
        item_ids="sort_array(collect_set(item_id))",
    )
    spans = "transform(found, each -> flatten(transform(each.starts, start -> sequence(start, start + each.size - 1))))"
    positions = f"sort_array(array_distinct(flatten({spans})))"
    key_col = unused_column_name(docs, "document")
    match_col = unused_column_name(docs, "found")
    results = select(
        verified,
        **{key_col: "document", match_col: f"struct({positions} AS places, item_ids)"},
    )
    empty_item_ids = (
        f"cast(array() AS {verified.schema['item_ids'].dataType.simpleString()})"
    )
    docs_with_counts = with_columns(
        docs,
        **{key_col: _DOCUMENT_KEY},
        n_words=f"bigint(coalesce(array_size({_words('text')}), 0))",
    )
    return with_columns(
        docs_with_counts.join(results, key_col, "left"),
        hit_words=f"coalesce({match_col}.places, cast(array() AS array<int>))",
        n_hit=f"bigint(coalesce(array_size({match_col}.places), 0))",
        item_ids=f"coalesce({match_col}.item_ids, {empty_item_ids})",
        contaminated=f"{match_col} IS NOT NULL",
    ).drop(key_col, match_col)


def remove_contaminated_words(annotated_docs: DataFrame) -> DataFrame:
    """Add ``kept_text`` to the output of ``find_contamination``, removing matched spans instead of whole documents.

    Each matched word is removed with its trailing punctuation and whitespace. Other text and nulls are unchanged.
    """
    return with_columns(
        annotated_docs,
        kept_text=f"if(contaminated, {_remove_words_at('text', 'hit_words')}, text)",
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``size`` and ``phrase`` (an array of words)."""
    items = evaluate_once(
        benchmark.select("item_id", "text"), words=_words(_LOWERCASE_TEXT)
    ).where("array_size(words) > 0")
    items = with_columns(items, size=f"least(array_size(words), {window_words:d})")
    starts = select(
        items,
        "item_id",
        "words",
        "size",
        start="explode(sequence(0, array_size(words) - size))",
    )
    return select(
        starts, "item_id", "size", phrase="slice(words, start + 1, size)"
    ).distinct()


def _find_candidate_matches(
    docs: DataFrame, windows: DataFrame, filter_words: int
) -> DataFrame:
    """Return ``document``, ``start`` and ``phrase`` for each document window that passes the Bloom filters."""
    sizes = sorted(size for (size,) in windows.select("size").distinct().collect()) or [
        1
    ]
    prefix_offsets = range(min(sizes[0], _PREFIX_WORDS))
    prefix_filter = KeyBloomFilter(
        windows, [_hash_words("phrase", "0", prefix_offsets)], filter_words
    )

    words = select(docs, document=_DOCUMENT_KEY, words=_words(_LOWERCASE_TEXT))
    words = words.selectExpr("*", "posexplode_outer(words) AS (start, word)")
    lookahead = f"slice(words, start + 1, {sizes[-1]})"
    words = select(
        words,
        "document",
        "start",
        opening=_hash_words("words", "start", prefix_offsets),
        ahead=lookahead,
    )
    candidates = with_columns(
        prefix_filter.admit(words, ["opening"]),
        size=f"explode(array({', '.join(map(str, sizes))}))",
    )
    candidates = select(candidates, "document", "start", phrase="slice(ahead, 1, size)")
    return KeyBloomFilter(windows, ["phrase"], filter_words).admit(candidates)


def _words(text: Sql) -> Sql:
    return f"array_remove(split({text}, r'[{_WORD_SEPARATORS}]+'), '')"


def _hash_words(words: Sql, start: Sql, offsets: range) -> Sql:
    return f"xxhash64({', '.join(f'get({words}, {start} + {offset})' for offset in offsets)})"


def _remove_words_at(text: Sql, positions: Sql) -> Sql:
    """Build SQL that removes the words at ``positions``.

    The outer single-element ``transform`` binds the word array, so it is evaluated once rather than per word.
    """
    remaining_words = f"transform(array_except(sequence(0, array_size(parts) - 1), {positions}), place -> parts[place])"
    joined = f"transform(array(regexp_extract_all({text}, {_WORD_AND_SEPARATOR_PATTERN}, 0)), parts -> array_join({remaining_words}, ''))[0]"
    return f"concat(regexp_extract({text}, {_LEADING_SEPARATOR_PATTERN}, 0), {joined})"
