"""Brute-force connected components from a dense adjacency matrix."""

import numpy as np


def min_connected_ids(adjacency: np.ndarray, ids: list[int | None]) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component, including the row itself."""
    labels = np.array([np.inf if node_id is None else node_id for node_id in ids])
    while not np.array_equal(
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, np.inf).min(axis=1)
        ),
        labels,
    ):
        labels = new_labels
    return [None if np.isinf(label) else int(label) for label in labels]
