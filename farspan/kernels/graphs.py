"""Connected components of a single task's edges, computed by pointer jumping."""

import numpy as np
import pyarrow as pa


def to_star_edges(links: pa.Table) -> pa.Table:
    """Rewrite edges ``a, b`` so each non-root node points to the smallest node in its component."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (a, b), root = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    is_non_root = nodes != nodes[root]
    return pa.table({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})
