"""Product quantization: encode a vector as one codeword per subspace using small codebooks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 8
_POINTS_PER_CODEWORD = 64
_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Product quantizer with ``codebooks`` of shape (subspaces, codewords, dimensions per subspace)."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, subspaces: int, codewords: int
    ) -> ProductQuantizer:
        """Run k-means in each subspace of a pre-shuffled sample, using its first rows as the initial centroids."""
        sample = sample[: _POINTS_PER_CODEWORD * codewords]
        subvectors = _split_into_subspaces(sample, subspaces)
        quantizer = cls(subvectors[:, :codewords].copy())
        for _ in range(_ITERATIONS):
            for codebook, points, codes in zip(
                quantizer.codebooks, subvectors, quantizer.encode(sample).T
            ):
                sums = np.zeros_like(codebook)
                counts = np.bincount(codes, minlength=len(codebook))
                np.add.at(sums, codes, points)
                np.divide(
                    sums, counts[:, None], out=codebook, where=counts[:, None] > 0
                )
        return quantizer

    def tables(self, vectors: np.ndarray) -> np.ndarray:
        """Build squared-distance lookup tables (subspaces, codewords, vectors), omitting each vector's squared norm."""
        tables = self.codebooks @ (
            -2 * _split_into_subspaces(vectors, len(self.codebooks))
        ).transpose(0, 2, 1)
        tables += np.square(self.codebooks).sum(axis=2, keepdims=True)
        return tables

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of the nearest codewords, with shape (vectors, subspaces)."""
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        return np.vstack(
            [
                self.tables(vectors[i : i + _VECTOR_BATCH_SIZE]).argmin(axis=1).T
                for i in starts
            ]
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )

    def squared_distances(self, codes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute asymmetric squared distances from exact to encoded vectors by table lookup, as (codes, vectors)."""
        distances = np.tile(np.square(vectors).sum(axis=1), (len(codes), 1))
        for table, subspace_codes in zip(self.tables(vectors), codes.T):
            distances += table[subspace_codes]
        return distances


def _split_into_subspaces(vectors: np.ndarray, subspaces: int) -> np.ndarray:
    return vectors.reshape(len(vectors), subspaces, -1).transpose(1, 0, 2)
