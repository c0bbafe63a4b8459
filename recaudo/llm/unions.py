"""Sets of linked items inside one task."""

from __future__ import annotations

import numpy as np


def merge_links(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of ``i`` and ``j`` in ``root``, which names the least member of each."""
    while len(i):
        i, j = root[i], root[j]
        apart = i != j
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(up := root[root], root):
            root[:] = up
