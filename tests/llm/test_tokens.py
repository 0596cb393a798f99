import os
import random
import string
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtide.llm.byte_pairs import BpeVocabulary, load_bpe_vocabulary
from railtide.llm.tokens import DEFAULT_TOKENIZER, count_tokens, encode_tokens
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
)

TEXT_FRAGMENTS = [
    *"'''  \n\t\r\x1c\x85 　stmdaS1²é日😀!.<|>",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "endoftext",
    "the",
    "aaa",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(folder):
    return Tokenizer.from_file(str(folder / DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def pairs(folder):
    return load_bpe_vocabulary(str(folder / DEFAULT_TOKENIZER))


def assert_same_tokens(vocabulary, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.encode(texts).to_lists().to_pylist() == expected
    assert vocabulary.count(texts).tolist() == [len(ids) for ids in expected]


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=8
    )
)
def test_whitespace_contractions_and_special_tokens_match_reference_tokenizer(
    pairs, library, texts
):
    assert_same_tokens(pairs, library, texts)


def test_unicode_and_long_runs_match_reference_tokenizer(pairs, library):
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code <= 0xDFFF
    ]
    runs = [
        unit * length
        for unit in ("a", "ab", "=", " ", "\n", "0")
        for length in (*range(1, 20), 5001)
    ]
    assert_same_tokens(
        pairs, library, ["a1".join(characters), " ".join(characters), *runs]
    )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, [chr(code) for code in range(0x4E00, 0x9000)]]
)
def test_long_text_without_spaces_needs_few_rank_lookups(
    pairs, library, monkeypatch, alphabet
):
    calls, original_ranks = [], BpeVocabulary._ranks

    def record_call(*args):
        calls.append(1)
        return original_ranks(*args)

    text = "".join(random.Random(1).choices(alphabet, k=100_000))
    assert_same_tokens(pairs, library, [text])
    monkeypatch.setattr(BpeVocabulary, "_ranks", record_call)
    pairs.count([text])
    assert len(calls) < 60


def test_document_tokens_match_reference_tokenizer(spark, library):
    rows = [*make_edge_case_rows(), (1, "It's over.<|endoftext|> We'll see")]
    result_df = encode_tokens(
        count_tokens(make_documents_df(spark, rows, clashing=True))
    )
    for row in collect_and_validate_rows(result_df, rows, ["n_tokens", "token_ids"]):
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["token_ids"]) == (len(expected), expected)


def test_rejects_unsupported_tokenizer(folder):
    with pytest.raises(ValueError):
        load_bpe_vocabulary(str(folder / "word_bpe_49k.json"))
