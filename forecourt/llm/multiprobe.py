"""LSH tables based on p-stable projections (Datar et al., 2004), with multi-probe search (Lv et al., 2007).

Each hash function quantizes a random Gaussian projection into slots, and a bucket combines one slot from each of
a table's functions. A neighbour outside the query's bucket most likely lies across the slot boundaries nearest to
the query, so buckets are probed in order of the sum of squared distances to the boundaries crossed.

Maximum inner product search is reduced to nearest neighbour search by adding a coordinate that lifts all vectors
onto a sphere. Queries lie on the same sphere with that coordinate set to 0 (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from forecourt.llm.batches import group_offsets, ranges

# Fewer hash functions per table give larger buckets. With none, a table has one bucket and the search is exact.
_PROJECTION_COUNTS = (20, 16, 14, 12, 10, 8, 6, 4, 2)
_SLOT_WIDTH_FACTOR = 3
_QUERIES_PER_BATCH = 64


def lift_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map indexed vectors onto the unit sphere by scaling them and appending a coordinate."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(queries: np.ndarray) -> np.ndarray:
    """Map queries onto the unit sphere, where the nearest lifted vectors have the largest inner products."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.zeros(len(queries))]
    )


@dataclass(frozen=True)
class HashTables:
    """A set of LSH ``tables``, each with ``functions`` projections, a slot ``width`` and ``probes`` probed buckets."""

    dimensions: int
    tables: int = 1
    functions: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        target_recall: float,
        limits: HashTables,
    ) -> HashTables:
        """Return the most selective tables within ``limits`` that reach ``target_recall``, with the fewest probes.

        Row i of ``neighbours`` is a ground-truth neighbour of row i of ``queries``. Both must already be lifted.
        """
        distance = np.quantile(
            np.linalg.norm(queries - neighbours, axis=1), target_recall
        )
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        for num_functions in _PROJECTION_COUNTS:
            trial = replace(
                limits,
                functions=num_functions,
                width=max(_SLOT_WIDTH_FACTOR * distance, 1e-3),
            )
            is_hit = (
                trial.probe_sequences(unique_queries)[query_indices]
                == trial.buckets(neighbours)[:, :, None]
            ).any(axis=1)
            meets_recall = (
                np.logical_or.accumulate(is_hit, axis=1).mean(axis=0) >= target_recall
            )
            if meets_recall.any():
                return replace(trial, probes=int(meets_recall.argmax()) + 1)
        return cls(limits.dimensions)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket ID in each table. Bucket IDs are not shared between tables."""
        *_, slot_multipliers, table_salts = self._random_parts
        return (
            np.floor(self._project(points)).astype(np.int64) * slot_multipliers
        ).sum(axis=2) + table_salts

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return the ``probes`` lowest-cost buckets for each point and table, in ascending order of cost.

        Costs are additive across hash functions, so the best perturbations over all functions extend the best
        ones over a prefix of them. This allows the sequence to be built one function at a time.
        """
        *_, slot_multipliers, _ = self._random_parts
        slot_positions = self._project(points) % 1
        buckets = self.buckets(points)[:, :, None]
        costs = np.zeros(buckets.shape)
        for function_index in range(self.functions):
            position = slot_positions[:, :, function_index, None]
            multiplier = slot_multipliers[:, function_index, None]
            buckets = np.concatenate(
                [buckets, buckets - multiplier, buckets + multiplier], axis=2
            )
            costs = np.concatenate(
                [costs, costs + position**2, costs + (1 - position) ** 2], axis=2
            )
            top_indices = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
            buckets = np.take_along_axis(buckets, top_indices, axis=2)
            costs = np.take_along_axis(costs, top_indices, axis=2)
        return buckets

    def candidates(
        self, points: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index ``points``, then yield the sorted row indices found in each query's probed buckets."""
        chunks = np.array_split(points, len(points) // 4096 + 1)
        bucket_ids = np.concatenate([self.buckets(chunk) for chunk in chunks]).ravel()
        order = np.argsort(bucket_ids)
        offsets = group_offsets(bucket_ids[order])
        unique_buckets = bucket_ids[order[offsets[:-1]]]
        bucket_sizes = np.diff(offsets)
        point_indices = order // self.tables
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            for probed_buckets in self.probe_sequences(
                queries[start : start + _QUERIES_PER_BATCH]
            ):
                positions = np.minimum(
                    np.searchsorted(unique_buckets, probed_buckets),
                    len(unique_buckets) - 1,
                )
                positions = positions[unique_buckets[positions] == probed_buckets]
                is_candidate = np.zeros(len(points), bool)
                is_candidate[
                    point_indices[ranges(offsets[positions], bucket_sizes[positions])]
                ] = True
                yield np.flatnonzero(is_candidate)

    def _project(self, points: np.ndarray) -> np.ndarray:
        directions, shifts, *_ = self._random_parts
        return (points @ directions / self.width + shifts).reshape(
            len(points), self.tables, self.functions
        )

    @cached_property
    def _random_parts(self) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(self.seed)
        num_projections = self.tables * self.functions
        coefficients = rng.integers(-(2**63), 2**63, (self.tables, self.functions + 1))
        return (
            rng.normal(size=(self.dimensions, num_projections)),
            rng.random(num_projections),
            coefficients[:, 1:],
            coefficients[:, 0],
        )
