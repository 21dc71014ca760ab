"""Groups of linked items within one task, so that a dense group leaves few links."""

from __future__ import annotations

import numpy as np


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 and links (left[i], right[i]): the smallest item each one can reach."""
    label = np.arange(n)
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            nearer = label[label]
            if (nearer == label).all():
                break
            label = nearer
    return label
