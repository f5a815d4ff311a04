"""Votes of many hashes on each of their bits."""

from __future__ import annotations

import numpy as np

# +1 where a bit of a byte is set and -1 where it isn't, for all bytes.
SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") - 1


def bit_votes(hashes: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Sum over the rows of ``hashes`` (unsigned 64-bit) of the weight, 1 if None, of those that set
    a bit minus that of those that don't, for each bit from the lowest up.

    Weights are first added up per value of each byte, which takes a step per byte, not per bit.
    """
    octets = np.ascontiguousarray(hashes).view(np.uint8)
    width = octets.shape[1]
    at = (octets + np.arange(0, 256 * width, 256)).ravel()
    each = None if weights is None else np.repeat(weights, width)
    sums = np.bincount(at, each, 256 * width).reshape(width, 256)
    return (sums @ SIGNS).ravel()
