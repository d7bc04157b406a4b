"""Brute-force reference implementations of the corpus operators."""

import re
import string
from itertools import combinations

import numpy as np
import xxhash

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def label_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text, shingle_words=3):
    words = split_words((text or "").translate(LOWER_ASCII))
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def simhash_groups(docs, max_distance=2):
    fingerprints = {doc_id: simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in label_components(fingerprints, edges).items()
    ]


def embedding_groups(vectors, min_cosine=0.95):
    valid_vectors = {
        key: values
        for key, values in vectors
        if values and None not in values and np.isfinite(values).all()
    }
    keys = [key for key, values in valid_vectors.items() if any(values)]
    unit_vectors = np.array([valid_vectors[key] for key in keys], np.float32).astype(
        np.float64
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(keys), dtype=bool
    )
    degrees = dict(zip(keys, adjacency.sum(axis=1).tolist()))
    group_ids = label_components(
        dict(vectors), [(keys[a], keys[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (key, degrees.get(key, 0), group_id, key == group_id)
        for key, group_id in group_ids.items()
    ]


def remove_duplicate_substrings(docs, window=20):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return retained_words


def line_similarity(left, right, shingle_size=8):
    a, b = (
        {
            line[i : i + shingle_size]
            for i in range(max(1, len(line) - shingle_size + 1))
        }
        for line in (left, right)
    )
    return len(a & b) / len(a | b)


def remove_similar_lines(docs, threshold=0.8):
    lines = {
        (doc_id, line_number): line
        for doc_id, text in docs
        for line_number, line in enumerate(text.split("\n"))
    }
    nonblank_keys = [key for key, line in lines.items() if split_words(line)]
    edges = [
        (a, b)
        for a, b in combinations(nonblank_keys, 2)
        if line_similarity(lines[a], lines[b]) >= threshold
    ]
    retained_keys = sorted(set(label_components(lines, edges).values()))
    return {
        doc_id: "\n".join(lines[key] for key in retained_keys if key[0] == doc_id)
        for doc_id, _ in docs
    }


def best_fit_remaining_capacities(lengths, window):
    capacities = []
    for length in lengths:
        if candidates := [capacity for capacity in capacities if capacity >= length]:
            capacities.remove(min(candidates))
        capacities.append(min(candidates, default=window) - length)
    return sorted(capacities)


def match_url_rule(url, rules):
    """Return the URL's host and path, plus the name and verdict of the longest matching rule."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(LOWER_ASCII)
    matches = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def personalized_pagerank(hosts, links, seeds, damping=0.85):
    transition_matrix = np.array(
        [[(source, target) in links for source in hosts] for target in hosts], float
    )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    teleport = (1 - damping) * np.array([host in seeds for host in hosts])
    return dict(
        zip(
            hosts,
            np.linalg.solve(
                np.eye(len(hosts)) - damping * transition_matrix, teleport
            ).tolist(),
        )
    )
