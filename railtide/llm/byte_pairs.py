"""Vectorized byte-level BPE tokenization for batches of texts.

A batch's distinct pre-tokens are stored in one ragged array. Each iteration merges the lowest-ranked pair in every
pre-token, so the iteration count depends on the longest pre-token, not on the amount of text. Pre-tokens are first split
between bytes that no merge joins. This leaves the output unchanged and reduces iterations on long runs without spaces.
"""

import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers import Regex, normalizers

from railtide.llm.ragged import Ragged, group_offsets, lengths_to_offsets

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class BpeVocabulary:
    """Array-backed BPE vocabulary. ``pairs[rank]``, packed as ``left << 32 | right``, merges into ``merged[rank]``.

    ``joinable[a, b]`` is true if any merge joins a symbol ending in byte ``a`` to one starting with byte ``b``.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joinable: np.ndarray
    special_ids: dict[str, int]
    character_classes: np.ndarray

    def count(self, texts: list[str]) -> np.ndarray:
        """Count the tokens in each text by summing the lengths of its pre-tokens after merging."""
        occurrences, symbols = self._tokenize(texts)
        return occurrences.sums(symbols.lengths[occurrences.values])

    def encode(self, texts: list[str]) -> Ragged:
        """Encode each text as token ids."""
        occurrences, symbols = self._tokenize(texts)
        tokens = symbols.cut(
            symbols.offsets[occurrences.values], symbols.offsets[occurrences.values + 1]
        )
        return Ragged(tokens.values, tokens.offsets[occurrences.offsets])

    def _tokenize(self, texts: list[str]) -> tuple[Ragged, Ragged]:
        """Return each text's dictionary-encoded pre-tokens and the token ids of each distinct pre-token."""
        characters = Ragged.of_code_points(texts)
        starts = np.flatnonzero(self._pre_token_starts(texts, characters))
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        byte_starts = np.flatnonzero((data & 0xC0) != 0x80)[starts]
        encoded = (
            Ragged(data, np.append(byte_starts, len(data)))
            .to_binary()
            .dictionary_encode()
        )

        distinct = Ragged.of_bytes(encoded.dictionary)
        symbols = self.byte_ids[distinct.values]
        keep_mask = np.ones(len(distinct.values), bool)
        for content, special_id in self.special_ids.items():
            if (row := encoded.dictionary.index(content.encode()).as_py()) >= 0:
                symbols[distinct.offsets[row]] = special_id
                keep_mask[distinct.offsets[row] + 1 : distinct.offsets[row + 1]] = False
        occurrences = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, characters.offsets)
        )
        split_offsets = self._seams(distinct)
        segments = self._merge(Ragged(symbols, split_offsets).where(keep_mask))
        return occurrences, Ragged(
            segments.values,
            segments.offsets[np.searchsorted(split_offsets, distinct.offsets)],
        )

    def _seams(self, pre_tokens: Ragged) -> np.ndarray:
        """Return the byte offsets that no merge can cross."""
        is_boundary = np.zeros(len(pre_tokens.values) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[
            pre_tokens.values[:-1], pre_tokens.values[1:]
        ]
        is_boundary[pre_tokens.offsets] = True
        return np.flatnonzero(is_boundary)

    def _pre_token_starts(self, texts: list[str], characters: Ragged) -> np.ndarray:
        """Return a mask of characters that start a pre-token: a special token, contraction or run of one class.

        The last whitespace character before a word is split from its run, and attached to the word if it is a space.
        """
        code_points = characters.values
        special_spans = self._special_spans(texts, characters.offsets)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[characters.offsets] = is_boundary[special_spans.ravel()] = True

        classes = self.character_classes[code_points]
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        before_word = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[:-2] |= before_word
        is_start[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True

        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        return is_start[:-1]

    def _special_spans(self, texts: list[str], offsets: np.ndarray) -> np.ndarray:
        """Return the start and stop offsets of every special token, using leftmost-longest matching."""
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        texts_with_offsets = zip(texts, offsets) if self.special_ids else ()
        spans = [
            offset + match.span()
            for text, offset in texts_with_offsets
            for match in pattern.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge(self, sequences: Ragged) -> Ragged:
        """Apply merges until none remain, skipping finished rows and re-ranking only pairs adjacent to a merge."""
        symbols, rows = sequences.values.copy(), sequences.rows
        ranks = self._ranks(symbols, rows, np.arange(len(symbols)))
        done_symbols = [symbols[:0]]
        done_rows = [rows[:0]]
        while len(symbols):
            bounds = group_offsets(rows)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            done_symbols.append(symbols[~is_active])
            done_rows.append(rows[~is_active])

            left_indices = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_indices], is_active[left_indices + 1] = (
                self.merged[ranks[left_indices]],
                False,
            )
            changed = np.zeros(len(symbols), bool)
            changed[left_indices] = True
            active_indices = np.flatnonzero(is_active)
            symbols, rows, ranks, changed = (
                column[active_indices] for column in (symbols, rows, ranks, changed)
            )
            stale_indices = np.flatnonzero(changed | np.roll(changed, -1))
            ranks[stale_indices] = self._ranks(symbols, rows, stale_indices)
        rows = np.concatenate(done_rows)
        lengths = np.bincount(rows, minlength=len(sequences))
        return Ragged(
            np.concatenate(done_symbols)[np.argsort(rows, kind="stable")],
            lengths_to_offsets(lengths),
        )

    def _ranks(
        self, symbols: np.ndarray, rows: np.ndarray, left_indices: np.ndarray
    ) -> np.ndarray:
        right_indices = np.minimum(left_indices + 1, len(symbols) - 1)
        ranks = self.pairs.get_indexer(
            symbols[left_indices] << 32 | symbols[right_indices]
        )
        is_mergeable = (
            (ranks >= 0)
            & (right_indices > left_indices)
            & (rows[left_indices] == rows[right_indices])
        )
        return np.where(is_mergeable, ranks, _NO_MERGE).astype(np.uint32)


def load_bpe_vocabulary(path: str) -> BpeVocabulary:
    """Load a vocabulary from ``tokenizer.json``, rejecting unsupported settings that would change tokenization."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    return BpeVocabulary(
        byte_ids=np.array([vocab[character] for character in _bytes_to_unicode()]),
        pairs=pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        ),
        merged=np.array([vocab[left + right] for left, right in merges], np.int64),
        joinable=_joinable_bytes(merges),
        special_ids={token["content"]: token["id"] for token in config["added_tokens"]},
        character_classes=_character_classes(),
    )


def _drop_overlapping_merges(left_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as ``aaaaa``, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_indices, prepend=-2) > 1, left_indices, 0)
    )
    return left_indices[((left_indices - run_starts) & 1) == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _joinable_bytes(merges: list[list[str]]) -> np.ndarray:
    char_to_byte = {
        character: byte for byte, character in enumerate(_bytes_to_unicode())
    }
    joinable = np.zeros((256, 256), bool)
    for left, right in merges:
        joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return joinable


def _character_classes() -> np.ndarray:
    """Classify each code point using the Unicode version of ``tokenizers``, which defines the file format."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[Ragged.of_code_points([matching_chars]).values] = char_class
    return classes


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_settings = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_settings)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
