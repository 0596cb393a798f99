"""Brute-force reference implementations that compute each operator's expected output."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def runs(positions):
    """Return the sorted ``(start, stop)`` ranges of the maximal runs of consecutive integers in a set."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def compute_quality_metrics(text):
    words = tuple(words_of(text))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def shingle_set(text):
    words = tuple(words_of(lower(text)))
    return set(windows(words, min(5, len(words)))) if words else set()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_cluster_representatives(texts):
    """Cluster texts transitively at Jaccard similarity >= 0.75 and map each index to the first in its cluster."""
    sets = [shingle_set(text) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, common in overlaps
        if common and 4 * common >= 3 * (len(sets[a]) + len(sets[b]) - common)
    ]
    return find_connected_components(range(len(texts)), edges)


def find_repeated_words(texts, window_words, min_words=15):
    """Return each text's word positions that fall in near-duplicate lines or exact-duplicate windows.

    First occurrences and runs shorter than ``min_words`` are excluded.
    """
    lines = []
    removed = [set() for _ in texts]
    seen = set()
    for text_idx, text in enumerate(texts):
        start = 0
        for line in filter(words_of, (text or "").split("\n")):
            lines.append((line, text_idx, range(start, start + len(words_of(line)))))
            start += len(words_of(line))
        for start, window in enumerate(
            windows(tuple(words_of(lower(text))), window_words)
        ):
            if window in seen:
                removed[text_idx].update(range(start, start + window_words))
            seen.add(window)
    for line_idx, representative_idx in find_cluster_representatives(
        [line for line, _, _ in lines]
    ).items():
        if line_idx != representative_idx:
            removed[lines[line_idx][1]].update(lines[line_idx][2])
    long_runs = (
        [range(*run) for run in runs(positions) if run[1] - run[0] >= min_words]
        for positions in removed
    )
    return [set().union(*spans) for spans in long_runs]


def find_repeated_byte_spans(texts, min_bytes):
    """Map each distinct text to the byte spans of its repeated substrings and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(window for data in encoded for window in windows(data, min_bytes))
    results = {}
    for text, data in zip(texts, encoded):
        starts = {
            pos
            for pos, window in enumerate(windows(data, min_bytes))
            if counts[window] > 1
        }
        removed = {
            pos
            for start, stop in runs(starts)
            for pos in range(start, stop + min_bytes - 1)
        }
        results[text] = runs(removed), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
    return results


def measure_contamination(text, items, width=10):
    """Return the word count, the contaminated word positions and the IDs of the matching benchmark items."""

    def tokenize(content):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(content)))

    words = tokenize(text)
    positions = set()
    item_ids = set()
    for item_id, item in items:
        if size := min(width, len(tokenize(item))):
            ngrams = set(windows(tokenize(item), size))
            starts = [
                pos
                for pos, window in enumerate(windows(words, size))
                if window in ngrams
            ]
            positions.update(pos + k for pos in starts for k in range(size))
            item_ids.update([item_id] if starts and item_id is not None else [])
    return len(words), sorted(positions), sorted(item_ids)


def rank_documents(rows, items, top_k=10):
    """Return ``(item_id, rank, doc_id, score)`` for each item's top-k documents by BM25 score."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def compute_bm25(query_terms, tf):
        norm = 10 + 90 * tf.total() * n_docs // total_length
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 8 * norm))
            for term in query_terms
        )

    ranked = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize(text)
        }
        scores = [(compute_bm25(query_terms, tf), doc_id) for doc_id, tf in term_freqs]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[
            :top_k
        ]
        ranked += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
            if score > 0
        ]
    return ranked


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each input node's inclusion proof (its sibling digests at every level)."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % arity
            proof.append("".join(nodes[start:pos] + nodes[pos + 1 : start + arity]))
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def manifest(rows, arity=16):
    """Return ``(doc_id, leaf, subroot, root, siblings)`` for each row. Rows must start with their ID and source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], leaf(row)) for row in rows if row[1] == name
        )
        for name in sources
    ]
    trees = [
        build_merkle_tree([node for *_, node in leaves], arity) for leaves in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (doc_id, node, subroot, root, tuple(proof + subroot_proof))
        for leaves, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for (_, doc_id, node), proof in zip(leaves, proofs)
    ]
