"""Iterative quantisation: rotations that turn unit vectors into balanced binary codes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORD = 64
BITS = 2 * WORD
ITERATIONS = 40
RECALL = 0.97


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, also where their squares would overflow or vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Quantiser(NamedTuple):
    """Bit i of a code is the side of ``planes`` column i on which a vector, less ``mean``, lies."""

    mean: np.ndarray
    planes: np.ndarray

    def bits(self, rows: np.ndarray) -> np.ndarray:
        return (unit(rows) - self.mean) @ self.planes > 0

    def words(self, rows: np.ndarray) -> np.ndarray:
        """Two 64-bit words a row."""
        return np.packbits(self.bits(rows), axis=1).view(np.int64)


def fit_quantiser(sample: np.ndarray) -> Quantiser:
    """Principal directions of the sample, rotated until its points lie close to the corners of a cube.

    Vectors with fewer entries than a code has bits get several rotations, each from its own start.
    """
    rows = unit(sample)
    mean = rows.mean(axis=0)
    rows = rows - mean
    _, directions = np.linalg.eigh(rows.T @ rows)
    directions = directions[:, ::-1][:, :BITS]
    rows, width, rng, planes = rows @ directions, directions.shape[1], np.random.default_rng(12), []
    for _ in range(-(-BITS // width)):
        rotation, _ = np.linalg.qr(rng.standard_normal((width, width)))
        for _ in range(ITERATIONS):
            corners = np.where(rows @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(rows.T @ corners)
            rotation = left @ right
        planes.append(directions @ rotation)
    return Quantiser(mean, np.concatenate(planes, axis=1)[:, :BITS])


class Tables(NamedTuple):
    """Hamming tables: ``masks`` pick the bits of a code's first word that form a key; ``radius`` bounds both words."""

    masks: list[int]
    radius: int


def choose_tables(quantiser: Quantiser, sample: np.ndarray, cosine: float, rows: int) -> Tables:
    """Enough tables to find 97 percent of the pairs that lie exactly at ``cosine``; closer ones are found more often.

    A key has about as many values as an eighth of the rows. Whether a pair shares one
    is measured on partners made for the sample at just that cosine, since it depends
    on how the vectors are spread.
    """
    rng = np.random.default_rng(34)
    rows_, turn = unit(sample), rng.standard_normal(sample.shape)
    turn -= np.einsum("ij,ij->i", turn, rows_)[:, None] * rows_
    length = np.linalg.norm(turn, axis=1, keepdims=True)
    partners = cosine * rows_ + np.sqrt(1 - cosine ** 2) * turn / np.where(length > 0, length, 1)
    differ = quantiser.bits(rows_) != quantiser.bits(partners)
    radius = int(np.ceil(np.quantile(differ.sum(axis=1), 0.999)))
    differ = differ[:, :WORD]
    for size in range(int(np.clip(np.log2(max(rows, 1) / 8), 4, WORD // 2)), 0, -1):
        masks, found = [], np.zeros(len(differ), dtype=bool)
        while len(masks) < 8 * WORD and found.mean() < RECALL:
            order = rng.permutation(WORD)
            for at in range(0, WORD - size + 1, size):
                chosen = order[at:at + size]
                found |= ~differ[:, chosen].any(axis=1)
                picked = np.zeros(WORD, dtype=bool)
                picked[chosen] = True
                masks.append(int(np.packbits(picked).view(np.int64)[0]))
                if found.mean() >= RECALL:
                    break
        if found.mean() >= RECALL:
            break
    return Tables(masks, radius)
