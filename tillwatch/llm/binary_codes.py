"""Binary vector codes learned by iterative quantisation (ITQ; Gong and Lazebnik, 2011), split into hash table keys."""

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64
_MAX_COMPONENTS = 128
_MAX_TABLES = 256
_ITERATIONS = 30
_POINTS_PER_COMPONENT = 32
_VALIDATION_PAIRS = 8192

# Centring balances the bits, but a centre inside a cluster would make similar vectors point in all directions.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class CodeIndex:
    """Maps vectors to binary codes and codes to hash keys, for multi-index hashing (Norouzi et al., 2012).

    Each of the ``tables`` hash tables is keyed by a disjoint slice of ``key_bits`` bits of the code. Two vectors are
    a candidate pair if they share a key and the Hamming distance between their full codes is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors as binary codes, packed into rows of 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self.projection > 0, axis=1
        ).view(np.uint64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash key of each code (row) in each table (column)."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.tables * self.key_bits
        ]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. All-zero rows are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.25)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that reduces quantisation error by alternating binarisation and orthogonal Procrustes steps."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray, key_bits: int, min_cosine: float, recall: float, seed: int
) -> CodeIndex:
    """Fit an index on a sample of unit vectors, adding hash tables until the target ``recall`` is reached.

    Half of the sample is used for training. Recall is measured on the held-out half, using worst-case pairs with a
    cosine similarity of exactly ``min_cosine``. The code is extended with independently initialised rotations until it
    has enough bits for the tables. The Hamming radius covers all validation pairs from both halves.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    components = np.linalg.svd(sample[::2] - centre, full_matrices=False)[2][
        :_MAX_COMPONENTS
    ].T
    points = (sample[::2] - centre) @ components
    anchors, neighbours = (
        vectors - centre for vectors in _make_validation_pairs(sample, min_cosine, rng)
    )

    projection = np.empty((len(centre), 0))
    bit_mismatches = np.empty((_VALIDATION_PAIRS, 0), bool)
    table_count = 0
    has_collision = np.zeros(_VALIDATION_PAIRS, bool)
    while not table_count or has_collision[1::2].mean() < recall:
        if table_count == _MAX_TABLES:
            key_bits = key_bits - 1
            table_count = 0
            has_collision = np.zeros_like(has_collision)
        table_count += 1
        code_bits = max(-(-table_count * key_bits // WORD_BITS), 1) * WORD_BITS
        while projection.shape[1] < code_bits:
            sampled_points = rng.permutation(points)[
                : _POINTS_PER_COMPONENT * points.shape[1]
            ]
            projection_block = components @ learn_rotation(sampled_points, rng)
            projection = np.hstack([projection, projection_block])
            bit_mismatches = np.hstack(
                [
                    bit_mismatches,
                    (anchors @ projection_block > 0)
                    != (neighbours @ projection_block > 0),
                ]
            )
        has_collision |= ~bit_mismatches[
            :, (table_count - 1) * key_bits : table_count * key_bits
        ].any(axis=1)

    distances = bit_mismatches[:, :code_bits].sum(axis=1)
    return CodeIndex(
        centre,
        projection[:, :code_bits],
        key_bits,
        table_count,
        int(distances.max() + distances.std()),
    )


def _make_validation_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with the given cosine similarity by rotating sample vectors towards other sample vectors."""
    anchors = sample[np.arange(_VALIDATION_PAIRS) % len(sample)]
    targets = rng.permutation(anchors) + 1e-6 * rng.standard_normal(anchors.shape)
    orthogonal = normalize_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
