"""Reducing the links found inside a task before they leave it."""

from __future__ import annotations

import numpy as np


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same connected components: each node to the smallest of its component.

    A group of m mutually linked nodes has m²/2 links but needs only m - 1 to stay connected.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while len(u):
        np.minimum.at(label, label[u], label[v])
        np.minimum.at(label, label[v], label[u])
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
        apart = label[u] != label[v]
        u, v = u[apart], v[apart]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]
