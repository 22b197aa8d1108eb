"""Brute-force reference implementations of the operators. Documents are ``(doc_id, text)`` pairs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

# Maps each base secret kind to its regex, the capture group holding the secret, and that group's minimum length.
BASE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def find_base_secret_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def quality_counts(text):
    words = tokenize(text)
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, width):
    words = [word.encode().lower() for word in tokenize(text)]
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_components(docs, width, threshold):
    hashes = {doc_id: set(map(hash, shingles(text, width))) for doc_id, text in docs}
    min_jaccard = Fraction(str(threshold))

    def is_near_duplicate(a, b):
        overlap = (
            len(a & b)
            if min(len(a), len(b)) >= 0.99 * threshold * max(len(a), len(b))
            else 0
        )
        return overlap and Fraction(overlap, len(a) + len(b) - overlap) >= min_jaccard

    return components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if is_near_duplicate(hashes[a], hashes[b])
        ],
    )


def remove_duplicate_windows(docs, width):
    """Return each document's words, in input order, excluding windows that also occur under a smaller ``doc_id``."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in sliding_windows(tokenize(text), width):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    deduplicated = []
    for doc_id, text in docs:
        words = tokenize(text)
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def nearest_by_inner_product(vectors, query_id, k):
    """Return ``(vec_id, score)`` for the ``k`` nearest neighbours, given a mapping from ids to vectors."""
    scores = [
        (-float(np.dot(vector, vectors[query_id])), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]
