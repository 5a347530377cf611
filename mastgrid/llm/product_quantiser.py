"""Inverted lists with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011), for unit vectors."""

from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_DIMENSIONS_PER_CODE = 8
_ROWS_PER_CODE = 32
_KMEANS_ITERATIONS = 8
_ROWS_PER_MATMUL = 1024
_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class ProductQuantiser:
    """The centroid of each inverted list and the residual codebook of each subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_lists: int, rng: np.random.Generator
    ) -> "ProductQuantiser":
        """Train up to ``max_lists`` centroids and the codebooks with k-means."""
        sample = rng.permutation(sample.astype(np.float32))
        centroids = _fit_k_means(sample, max_lists)
        codebook_sample = sample[: _CODEBOOK_SIZE * _ROWS_PER_CODE]
        residuals = (
            codebook_sample
            - centroids[_assign_nearest_centroids(codebook_sample, centroids)]
        )
        return cls(
            centroids,
            [
                _fit_k_means(subvectors, _CODEBOOK_SIZE)
                for subvectors in _split_subspaces(residuals)
            ],
        )

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ids of the ``count`` lists whose centroids are nearest to each vector, nearest first."""
        return _distance_terms(vectors, self.centroids).argsort(axis=1, kind="stable")[
            :, :count
        ]

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the minimum number of probes that achieves ``recall`` for pairs with this cosine similarity.

        A pair is found if either vector probes the other's list. Calibration pairs are generated by rotating sample
        vectors in random directions.
        """
        vectors = rng.choice(sample, _CALIBRATION_PAIRS)
        orthogonal = rng.standard_normal(vectors.shape)
        orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
        left_lists, right_lists = (
            self.nearest_lists(side.astype(np.float32), len(self.centroids))
            for side in (vectors, rotated)
        )
        probes_needed = (
            np.minimum(
                (left_lists == right_lists[:, :1]).argmax(axis=1),
                (right_lists == left_lists[:, :1]).argmax(axis=1),
            )
            + 1
        )
        return int(np.quantile(probes_needed, recall, method="higher"))

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes relative to its list's centroid, and its reconstruction error."""
        subspaces = _split_subspaces(vectors - self.centroids[list_ids])
        codes = [
            _assign_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(subspaces, self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(subspaces) - decoded, axis=1
        )

    def asymmetric_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances between one list's encoded vectors and unquantised queries, using lookup tables."""
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(axis=1)[
                :, None
            ] - 2 * codebook @ subvectors.T
            distances += lookup_table[code]
        return distances


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, -(-vectors.shape[1] // _DIMENSIONS_PER_CODE), axis=1)


def _distance_terms(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, -(-len(points) // _ROWS_PER_MATMUL))
    return np.concatenate(
        [_distance_terms(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_k_means(shuffled_points: np.ndarray, cluster_count: int) -> np.ndarray:
    centroids = shuffled_points[:cluster_count].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_centroids(shuffled_points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(assignments, values, len(centroids))
                for values in shuffled_points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
