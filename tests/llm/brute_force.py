"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def simhash(text):
    words = split_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def simhash_groups(rows):
    """Return each row's ID, unsigned SimHash fingerprint and the minimum ID in its connected component."""
    hashed_docs = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in hashed_docs}
    clusters = components(fingerprints, hamming_pairs(fingerprints, 4))
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in hashed_docs
                    if other_fp in clusters[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in hashed_docs
    ]


def find_repeated_spans(rows, window_size):
    """Map each distinct row to the merged byte spans covered by previously seen substrings of `window_size` bytes."""

    def sort_key(row):
        return (
            row[0] is None,
            row[0],
            xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63,
        )

    seen, spans = set(), {}
    for row in sorted(set(rows), key=sort_key):
        text_bytes, spans[row] = (row[1] or "").encode(), []
        for start in range(len(text_bytes) - window_size + 1):
            if text_bytes[start : start + window_size] in seen:
                extends_previous = spans[row] and spans[row][-1][1] >= start
                spans[row].append(
                    (
                        spans[row].pop()[0] if extends_previous else start,
                        start + window_size,
                    )
                )
            seen.add(text_bytes[start : start + window_size])
    return spans


def remove_spans(text_bytes, spans):
    bounds = [0, *(bound for span in spans for bound in span), len(text_bytes)]
    return b"".join(
        text_bytes[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


def vector_groups(rows, threshold):
    """Cluster vectors into connected components, linking pairs with cosine similarity of at least `threshold`.

    Return each row's ID, its degree, the minimum ID in its component and whether the row has that minimum ID.
    """
    valid_indices = [
        i
        for i, (_, v) in enumerate(rows)
        if v and None not in v and np.isfinite(v).all() and any(v)
    ]
    edges = []
    for dimension in {len(rows[i][1]) for i in valid_indices}:
        indices = np.array([i for i in valid_indices if len(rows[i][1]) == dimension])
        vectors = np.array([rows[i][1] for i in indices], float)
        norms = np.linalg.norm(vectors, axis=1)
        edges += indices[
            np.argwhere(
                np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
            )
        ].tolist()
    clusters = components(range(len(rows)), edges)
    degrees = Counter(i for edge in edges for i in edge)
    min_ids = [
        min((rows[j][0] for j in clusters[i] if rows[j][0] is not None), default=None)
        for i in range(len(rows))
    ]
    return [
        (vec_id, degrees[i], min_ids[i], vec_id == min_ids[i])
        for i, (vec_id, _) in enumerate(rows)
    ]


def identifier_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
        )

    pii_rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and luhn_checksum(value) == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_unique_words(text, other_texts):
    """Mask words absent from `other_texts` with `*`, keeping a three-character prefix if a longer word there shares it."""
    vocabulary = {
        word for other in other_texts for word in re.findall(r"\w+", other.lower())
    }
    prefixes = {word[:3] for word in vocabulary if len(word) > 3}

    def mask_word(match):
        word = match[0].lower()
        return (
            match[0]
            if word in vocabulary
            else f"{word[:3]}*" if len(word) > 3 and word[:3] in prefixes else "*"
        )

    return re.sub(r"\w+", mask_word, text)


def unigram_scores(texts, training_texts):
    """Return (token count, in-vocabulary token count, training token count, log10 probability) for each text."""
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for tokens in ([*split_words(text), None] for text in texts)
    ]
