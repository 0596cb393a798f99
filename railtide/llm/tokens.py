"""Compute token counts and token IDs for documents using a byte-level BPE vocabulary."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from railtide.llm.batches import (
    Columns,
    decode_utf8,
    make_text_udf,
    encode_utf8,
    with_struct_fields,
)
from railtide.llm.byte_pairs import BpeVocabulary, load_bpe_vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# BPE merges run once per distinct pre-token in a slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 1 << 21


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for the full text with no tokens added.

    ``tokenizer`` is the path to a ``tokenizer.json`` on the driver and defaults to ``DEFAULT_TOKENIZER`` under
    ``TOKENIZER_DIR``. A special token appearing in the text counts as one token. Null or empty text has zero tokens.
    Rows are counted independently, so duplicate rows, null IDs and empty tables need no special handling.
    """
    return _apply_tokenizer(
        docs,
        tokenizer,
        "n_tokens long",
        lambda vocab, texts: {"n_tokens": vocab.count(texts)},
    )


def encode_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``token_ids``, using the same tokenization as ``count_tokens``."""
    schema = "token_ids array<int>"
    return _apply_tokenizer(
        docs,
        tokenizer,
        schema,
        lambda vocab, texts: {"token_ids": vocab.encode(texts).to_lists()},
    )


def _apply_tokenizer(
    docs: DataFrame,
    tokenizer: str | None,
    schema: str,
    batch_fn: Callable[[BpeVocabulary, list[str]], Columns],
) -> DataFrame:
    path = tokenizer or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vars(load_bpe_vocabulary(path))
    )

    def tokenize(texts: pa.Array) -> Columns:
        return batch_fn(BpeVocabulary(**broadcast_vocab.value), decode_utf8(texts))

    return with_struct_fields(
        docs, make_text_udf(tokenize, schema, _SLICE_BYTES)(encode_utf8())
    )
