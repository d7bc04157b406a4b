"""Brute-force reference implementations used to verify the distributed computations."""

import struct
import zlib
from collections import Counter, defaultdict, deque

import numpy as np


def find_neighbors(queries, corpus, k, by_label=False, metric="euclidean"):
    """Return ``(query_id, rank, neighbor_id, neighbor_label, dist)`` for rows of ``(vec_id, label, embedding)``."""
    neighbors = []
    for query_id, _, query in queries:
        ranked = sorted(
            (compute_distance(query, candidate, metric), i, label)
            for i, label, candidate in corpus
            if i != query_id
        )
        nearest_by_key = {}
        for dist, vec_id, label in ranked:
            nearest_by_key.setdefault(
                label if by_label else vec_id, (vec_id, label, dist)
            )
        neighbors += [
            (query_id, rank, *match)
            for rank, match in enumerate(list(nearest_by_key.values())[:k], start=1)
        ]
    return neighbors


def compute_distance(a, b, metric="euclidean"):
    a, b = np.asarray(a, float), np.asarray(b, float)
    if metric == "euclidean":
        return float(np.sqrt(((a - b) ** 2).sum()))
    if not (a.any() and b.any()):
        return 1.0
    return float(1 - (a / np.sqrt((a * a).sum()) * (b / np.sqrt((b * b).sum()))).sum())


def hits(vectors, k):
    labels = {vec_id: label for vec_id, label, _ in vectors}
    return sum(
        labels[query_id] == label
        for query_id, _, _, label, _ in find_neighbors(
            vectors, vectors, k, by_label=True
        )
    )


def shortest_path_lengths(start, edges):
    """Return the shortest path length from ``start`` to each reachable node, using breadth-first search."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node].difference(distances):
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def find_components(edges):
    unvisited = {node for edge in edges for node in edge}
    components = []
    while unvisited:
        components.append(frozenset(shortest_path_lengths(unvisited.pop(), edges)))
        unvisited -= components[-1]
    return set(components)


def influence(memberships, iterations):
    edges = set(memberships)
    degree = Counter(member for member, _ in edges)
    group_size = Counter(group for _, group in edges)
    score = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(iterations):
        group_score, contributions = Counter(), Counter()
        for member, group in edges:
            group_score[group] += score[member] / degree[member]
        for member, group in edges:
            contributions[member] += group_score[group] / group_size[group]
        score = {
            member: 0.15 / len(degree) + 0.85 * contributions[member]
            for member in degree
        }
    return [(member, degree[member], score[member]) for member in degree]


def ridge(x, y, penalty=1.0):
    """Return the ridge intercept and weights, fitted by least squares on centred data augmented with L2 penalty rows."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    design = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        design, np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    )[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def predict_ridge(train_df, test_df, features, target, penalty=1.0):
    intercept, weights = ridge(train_df[list(features)], train_df[target], penalty)
    return intercept + test_df[list(features)].to_numpy(float) @ weights


def compute_error_metrics(predictions, views):
    """Return the total, scored and missing prediction counts, followed by MAE, MSE, RMSE, MAPE and RMSPE.

    ``predictions`` holds log-scale predictions and ``views`` holds actual view counts, both keyed by ID.
    """
    scored_ids = [
        key for key in predictions if views.get(key) is not None and views[key] >= 0
    ]
    targets = np.log([views[key] + 101 for key in scored_ids])
    errors = targets - [predictions[key] for key in scored_ids]
    mse = np.mean(errors**2)
    pct_errors = 100 * errors / targets
    metrics = (
        np.abs(errors).mean(),
        mse,
        np.sqrt(mse),
        np.abs(pct_errors).mean(),
        np.sqrt(np.mean(pct_errors**2)),
    )
    return (
        len(predictions),
        len(scored_ids),
        len(views.keys() - predictions.keys()),
        *metrics,
    )


def to_bgr_tensor(pixels):
    """Convert ``[row, column, channel]`` bytes to a channels-first BGR tensor scaled to [0, 1]."""
    return np.stack(
        [
            pixels[:, :, channel if pixels.shape[2] >= 3 else 0] / 255
            for channel in (2, 1, 0)
        ]
    )


def grid_means(pixels):
    cells = defaultdict(list)
    for (channel, y, x), value in np.ndenumerate(to_bgr_tensor(pixels)):
        cells[channel, 4 * y // pixels.shape[0], 4 * x // pixels.shape[1]].append(value)
    return [float(np.mean(cells.get(cell, 0.0))) for cell in np.ndindex(3, 4, 4)]


def encode_png(pixels, first_filter=0, chunk_size=40):
    """Encode a PNG, cycling scanlines through all five filter types and splitting the data across IDAT chunks."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), [(1, 0), (1, 0), (0, 0)])
    raw = bytearray()
    for y in range(height):
        filter_type = (first_filter + y) % 5
        raw.append(filter_type)
        for x, channel in np.ndindex(width, channels):
            left, above, upper_left = (
                padded[y + 1, x, channel],
                padded[y, x + 1, channel],
                padded[y, x, channel],
            )
            paeth = min(
                (left, above, upper_left),
                key=lambda value: abs(left + above - upper_left - value),
            )
            raw.append(
                (
                    padded[y + 1, x + 1, channel]
                    - [0, left, above, (left + above) // 2, paeth][filter_type]
                )
                % 256
            )
    data = zlib.compress(raw)
    chunks = [
        (
            b"IHDR",
            struct.pack(
                ">II5B", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
            ),
        ),
        *(
            (b"IDAT", data[start : start + chunk_size])
            for start in range(0, len(data), chunk_size)
        ),
        (b"IEND", b""),
    ]
    encoded_chunks = (
        struct.pack(">I", len(body))
        + tag
        + body
        + struct.pack(">I", zlib.crc32(tag + body))
        for tag, body in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)
