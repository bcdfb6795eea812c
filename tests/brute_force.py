"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np
import pandas as pd


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cluster labels and a core-point mask. Clusters are numbered in order of their first core point."""
    adjacency = distances(points, points) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            members = np.arange(len(points)) == start
            while (
                expanded := adjacency[members & is_core].any(axis=0)
            ).sum() > members.sum():
                members = expanded
            labels[members & (labels < 0)] = labels.max() + 1
    return labels, is_core


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for row, label in zip(distances(points, points), labels):
        same_cluster = labels == label
        intra_dist = row[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if same_cluster.sum() > 1
            else 0
        )
    return float(np.mean(scores))


def auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def f1_macro(labels, predictions) -> float:
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    class_masks = [
        (labels == value, predictions == value) for value in {*labels, *predictions}
    ]
    return np.mean(
        [
            2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())
            for actual, predicted in class_masks
        ]
    )
