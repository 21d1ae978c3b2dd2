"""Locality-sensitive hashing on the E8 lattice.

Each hash table randomly projects a unit vector onto several 8-dimensional blocks and quantizes
each block to the nearest point of E8, whose cells are more spherical than those of any other known
lattice (Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and
Codes", 1982). Those points identify the vector's *home* cell. The nearest neighbouring cells are
also probed (multi-probe LSH). Two vectors collide if, in any table, the home cell of one is a home
or probed cell of the other.
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

from viewlake.llm.words import generate_hash_multipliers

# How many unrelated vectors may share a vector's home cell on average.
_RANDOM_COLLISIONS_PER_CELL = 2
_MAX_BLOCKS = 6
_SIMULATED_PAIRS = 2000
_SKETCH_BITS = 128


def _shortest_vectors() -> np.ndarray:
    """Return the 240 root vectors of E8, the offsets from a lattice point to its neighbours."""
    axes = np.eye(8)
    integer_roots = [
        sign_i * axes[i] + sign_j * axes[j]
        for i, j in combinations(range(8), 2)
        for sign_i, sign_j in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


E8_ROOTS = _shortest_vectors()


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest point of E8 (the union of D8 and D8 + 1/2) along the last axis."""
    d8 = _nearest_d8_point(points)
    coset = _nearest_d8_point(points - 0.5) + 0.5
    errors = [
        np.square(points - nearest).sum(axis=-1, keepdims=True)
        for nearest in (d8, coset)
    ]
    return np.where(errors[0] <= errors[1], d8, coset)


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Round to D8. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, error
    )


@dataclass(frozen=True)
class LatticeHasher:
    """LSH tables for finding vectors with a cosine similarity of at least ``threshold``."""

    threshold: float
    blocks: int
    cell_width: float
    tables: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> "LatticeHasher":
        """Build a hasher with small cells and the fewest tables needed for a pair at the threshold
        to collide with probability ``recall``. More similar pairs have higher recall.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        random_collision_rate = min(
            _RANDOM_COLLISIONS_PER_CELL / max(num_vectors, 1), 0.1
        )
        # Unrelated vectors collide in a block with probability <= cell_width ** 8 / (4 * pi) ** 4.
        widths = {
            blocks: math.sqrt(4 * math.pi) * random_collision_rate ** (1 / (8 * blocks))
            for blocks in range(1, _MAX_BLOCKS + 1)
        }
        candidates = [
            cls(threshold, *params, tables=_SIMULATED_PAIRS)
            for params in widths.items()
        ]
        best = max(candidates, key=cls._meeting_chance)
        if (table_recall := best._meeting_chance()) <= 0:
            raise ValueError(
                f"a threshold of {threshold} is too low to search {num_vectors} vectors"
            )
        return replace(
            best, tables=math.ceil(math.log(1 - recall) / math.log(1 - table_recall))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return non-negative cell ids indexed by (vector, table, slot); slot 0 is the home cell."""
        count, dimensions = unit_vectors.shape
        shape = self.tables, self.blocks, 8
        rng = np.random.default_rng([self.seed, dimensions])
        projection = (
            rng.standard_normal((dimensions, math.prod(shape))) / self.cell_width
        )
        points = (unit_vectors @ projection).reshape(count, *shape) + rng.uniform(
            0, 2, shape
        )
        home = nearest_e8_point(points)
        # The larger the residual's projection onto a root, the closer that neighbouring cell is.
        scores = ((points - home).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            count, self.tables, -1
        )
        nearest = np.argpartition(-scores, self.probes, axis=2)[:, :, : self.probes]

        # Cell ids are linear in the coordinates, so each neighbour's id is a constant offset away.
        weights = generate_hash_multipliers(8 * self.blocks, self.seed).view(np.int64)
        offsets = (weights.reshape(-1, 8) @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
        cell_ids = (2 * home).astype(np.int64).reshape(count, self.tables, -1) @ weights
        cell_ids = (
            cell_ids
            + generate_hash_multipliers(self.tables, 1 + dimensions).view(np.int64)
        )[:, :, None]
        return np.concatenate([cell_ids, cell_ids + offsets[nearest]], axis=2) % (
            1 << 62
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 128-bit random-hyperplane sketch (SimHash) as two longs."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (unit_vectors.shape[1], _SKETCH_BITS)
        )
        return np.packbits(unit_vectors @ planes > 0, axis=1).view(np.int64)

    def max_sketch_distance(self) -> int:
        """Return the expected Hamming distance at the threshold plus six standard deviations."""
        p_diff = math.acos(self.threshold) / math.pi
        return math.ceil(
            _SKETCH_BITS * p_diff + 6 * math.sqrt(_SKETCH_BITS * p_diff * (1 - p_diff))
        )

    def _meeting_chance(self) -> float:
        """Conservatively estimate the per-table collision probability of a pair at the threshold."""
        pair = np.array([[1, 0], [self.threshold, math.sqrt(1 - self.threshold**2)]])
        collisions = cells_collide(*self.cells(pair)).sum()
        return (collisions - math.sqrt(collisions)) / self.tables


def cells_collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether two vectors collide, given their cell ids with slots along the last axis."""
    return ((left == right[..., :1]) | (right == left[..., :1])).any(axis=-1)
