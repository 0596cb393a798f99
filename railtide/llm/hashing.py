"""64-bit hashing of the words, lines and windows in a batch of texts. Hashes depend only on content."""

import numpy as np

from railtide.llm.ragged import Ragged, Spans, lengths_to_offsets, concat_ranges

# The 64-bit golden ratio constant. It is odd, so it is invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def pack_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each offset into a big-endian uint64, preserving sort order. The end is zero-padded."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: Ragged) -> Spans:
    """Return the byte span of each whitespace-delimited word."""
    return texts.runs(~is_space(texts.values))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(
        texts.values | (is_upper.view(np.uint8) * np.uint8(0x20)), texts.offsets
    )


def hash_bytes(texts: Ragged, spans: Spans) -> Ragged:
    """Hash the byte spans of each text. Spans must be non-empty."""
    lengths = spans.stops - spans.starts
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = pack_uint64_windows(texts.values)[
        np.repeat(spans.starts, chunk_counts) + chunk_offsets
    ]
    chunks = chunks >> (8 * (8 - np.minimum(remaining, 8)))
    return Ragged(
        np.add.reduceat(
            mix64(mix64(chunks) + remaining * _BASE),
            lengths_to_offsets(chunk_counts)[:-1],
        ),
        spans.offsets,
    )


def hash_spans(sequences: Ragged, spans: Spans) -> Ragged:
    """Compute a polynomial rolling hash of each span in each row. The cost is independent of span length."""
    size = len(sequences.values)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(
        sequences.values * np.cumprod(np.full(size, _BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
    return Ragged(
        mix64(
            (prefix_sums[spans.stops] - prefix_sums[spans.starts])
            * inverse_powers[spans.starts]
        ),
        spans.offsets,
    )


def hash_lowercase_words(texts: Ragged) -> Ragged:
    """Hash the words of each text after lowercasing A-Z."""
    return hash_bytes(lower_ascii(texts), split_words(texts))


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each row's shingles of ``width`` consecutive words. A shorter non-empty row yields a single shingle."""
    widths = np.minimum(words.lengths, width)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return hash_spans(
        words,
        Spans(starts, starts + np.repeat(widths, counts), lengths_to_offsets(counts)),
    )


def to_sorted_sets(hashes: Ragged) -> Ragged:
    """Sort and deduplicate the values in each row."""
    sorted_hashes = Ragged(hashes.values.copy(), hashes.offsets)
    for row in range(len(sorted_hashes)):
        sorted_hashes[row].sort()
    is_first = np.ones(len(sorted_hashes.values) + 1, bool)
    is_first[1:-1] = sorted_hashes.values[1:] != sorted_hashes.values[:-1]
    is_first[sorted_hashes.offsets] = True
    return sorted_hashes.where(is_first[:-1])
