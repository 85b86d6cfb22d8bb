"""Assigns a block of points to centres during a k-means pass."""

from collections.abc import Iterator, Sequence

import numpy as np

# Relative tolerance within which distances from the matrix product are treated as possible ties.
_TIE_TOLERANCE = 1e-12

# A distance below this fraction of the point's squared offset from the origin suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6

# A centre is pruned for a block only if it is farther than another by this fraction of the squared distances involved.
_PRUNING_MARGIN = 1e-9


def partition_points(x: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Partition ``x`` into groups of up to ``max_size`` nearby points and return each group's indices.

    Groups are split at the mean of their highest-variance dimension, adjusted if one side would be too small.
    """
    pending, groups = [np.arange(x.shape[1])], []
    while pending:
        group = pending.pop()
        if len(group) <= max_size:
            groups.append(group)
            continue
        group_points = x.take(group, axis=1)
        min_size = max(1, max_size // 3, len(group) // 16)
        with np.errstate(all="ignore"):
            coords = group_points[group_points.var(axis=1).argmax()]
            split_index = np.clip(
                np.count_nonzero(coords < coords.mean()),
                min_size,
                len(group) - min_size,
            )
        pending += np.split(group[coords.argpartition(split_index)], [split_index])
    return groups


class PointBlock:
    """A block of points ``x`` with shape (dimensions, points), and ``keys`` holding 64 random bits per point."""

    def __init__(self, x: np.ndarray, keys: np.ndarray):
        self.x, self.keys = x, keys.view(np.uint64)

    @classmethod
    def parts(
        cls, x: np.ndarray, keys: np.ndarray, part: np.ndarray | None = None
    ) -> Iterator["PointBlock"]:
        """Split the points into one block per run of equal ids in ``part``, or a single block if it is omitted."""
        boundaries = [] if part is None else np.flatnonzero(np.diff(part)) + 1
        return map(
            cls,
            map(np.ascontiguousarray, np.split(x, boundaries, axis=1)),
            np.split(keys, boundaries),
        )

    def distances(
        self, models: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each model's squared distance matrix (one row per centre), per-point minimum and rounding margin.

        Uses one matrix product, with the origin at the median of the centres. Falls back to direct subtraction where
        cancellation occurs, so results are accurate to nine digits for any origin. Each matrix overwrites the last.
        """
        all_centres = np.vstack(models)
        origin = np.sort(all_centres, axis=0)[len(all_centres) // 2]
        points = self.x - origin[:, None]
        shifted = all_centres - origin
        augmented = np.vstack(
            [points, np.ones(len(self.keys)), np.einsum("ij,ij->j", points, points)]
        )
        weights = np.column_stack(
            [-2 * shifted, (shifted**2).sum(axis=1), np.ones(len(shifted))]
        )
        threshold = _CANCELLATION_THRESHOLD * augmented[-1]
        margin = _TIE_TOLERANCE * augmented[-1]
        buffer = np.empty((max(map(len, models)), len(self.keys)))
        start = 0
        for centres in models:
            dists = np.matmul(
                weights[start : start + len(centres)],
                augmented,
                out=buffer[: len(centres)],
            )
            min_dists = dists.min(axis=0)
            start = start + len(centres)
            if len(imprecise := np.flatnonzero(~(min_dists > threshold))):
                dists[:, imprecise] = exact_dists = self._subtracted(centres, imprecise)
                min_dists[imprecise] = exact_dists.min(axis=0)
            yield dists, min_dists, margin

    def _subtracted(self, centres: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return sum(
            (coords - column[:, None]) ** 2
            for coords, column in zip(self.x[:, indices], centres.T)
        )

    def nearest(
        self, models: Sequence[np.ndarray], exact: bool = True
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each model's one-hot assignment matrix and each point's squared distance to its nearest centre.

        Near ties are resolved by direct subtraction and true ties go to the first centre, so assignments are
        always exact. Distances are exact too, unless ``exact`` is disabled for speed.
        """
        for centres, (matrix, min_dists, margin) in zip(models, self.distances(models)):
            is_nearest = matrix <= min_dists * (1 + _TIE_TOLERANCE) + margin
            if np.count_nonzero(is_nearest) != len(min_dists):
                tied = np.flatnonzero(is_nearest.sum(axis=0) != 1)
                is_nearest[:, tied] = np.arange(len(centres))[
                    :, None
                ] == self._subtracted(centres, tied).argmin(axis=0)
            matrix[:] = is_nearest.view(np.uint8)
            if exact:
                residuals = self.x - centres.T @ matrix
                min_dists = np.einsum("ij,ij->j", residuals, residuals)
            yield matrix, min_dists

    def cluster_sums(self, models: Sequence[np.ndarray], exact: bool) -> np.ndarray:
        """Return the coordinate sums, point count and cost of every cluster, one row per centre across all models."""
        point_stats = np.ones((len(self.keys), len(self.x) + 2))
        point_stats[:, :-2] = self.x.T
        all_centres = np.vstack(models)
        candidates = self.contenders(models)
        sums = np.zeros((len(all_centres), point_stats.shape[1]))
        ambiguous = [ids for ids in candidates if len(ids) > 1]
        if resolved := [ids[0] for ids in candidates if len(ids) == 1]:
            sums[resolved, :-1], sums[resolved, -1] = point_stats[:, :-1].sum(
                axis=0
            ), self._whole_costs(all_centres[resolved])
        for ids, (one_hot, min_dists) in zip(
            ambiguous, self.nearest([all_centres[ids] for ids in ambiguous], exact)
        ):
            point_stats[:, -1] = min_dists
            sums[ids] = one_hot @ point_stats
        return sums

    def contenders(self, models: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each model's candidate nearest centres, as indices into the stacked centres of all models.

        A centre is pruned if the one nearest to the bounding box's midpoint is closer everywhere in the box
        (Kanungo et al., 2002) by more than the rounding error. Pruning isn't worth its cost for a single model.
        """
        if len(models) == 1:
            return [np.arange(len(models[0]))]
        all_centres = np.vstack(models)
        sizes = np.array([len(centres) for centres in models])
        box_min = self.x.min(axis=1)
        starts = sizes.cumsum() - sizes
        half_widths = (self.x.max(axis=1) - box_min) / 2
        midpoint_dists = ((all_centres - box_min - half_widths) ** 2).sum(axis=1)
        is_closest = midpoint_dists == np.minimum.reduceat(
            midpoint_dists, starts
        ).repeat(sizes)
        indices = np.where(
            is_closest, np.arange(len(all_centres)), starts.repeat(sizes)
        )
        closest = np.maximum.reduceat(indices, starts).repeat(sizes)
        min_excess = (
            midpoint_dists
            - midpoint_dists[closest]
            - 2 * np.abs(all_centres - all_centres[closest]) @ half_widths
        )
        candidates = np.flatnonzero(
            ~(
                min_excess
                > _PRUNING_MARGIN * (midpoint_dists + half_widths @ half_widths)
            )
        )
        return np.split(candidates, np.searchsorted(candidates, starts[1:]))

    def _whole_costs(self, centres: np.ndarray) -> np.ndarray:
        """Compute each centre's cost if all points were assigned to it, using their scatter around the mean."""
        offsets = self.x - self.x[:, :1]
        mean = offsets.mean(axis=1)
        scatter = ((offsets - mean[:, None]) ** 2).sum()
        return scatter + len(self.keys) * ((centres - self.x[:, 0] - mean) ** 2).sum(
            axis=1
        )

    def costs_and_moves(self, history: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per iteration with its cost and the number of points reassigned since the previous one."""
        stats, prev_labels = [], None
        for one_hot, min_dists in self.nearest(history):
            labels = np.arange(len(one_hot), dtype=float) @ one_hot
            stats.append(
                (
                    min_dists.sum(),
                    (
                        0
                        if prev_labels is None
                        else np.count_nonzero(labels != prev_labels)
                    ),
                )
            )
            prev_labels = labels
        return np.array(stats)

    def silhouette_sums(
        self,
        models: Sequence[np.ndarray],
        sizes: Sequence[np.ndarray],
        means: Sequence[np.ndarray],
        variances: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Sum the points' silhouette scores for each model, given its cluster statistics."""
        sums, indices = [], np.arange(len(self.keys))
        for labels, (dists, *_), size, variance in zip(
            self._clusters(models), self.distances(means), sizes, variances
        ):
            dists += np.where(size > 0, variance, np.inf)[:, None]
            intra_dists = (
                np.maximum(dists[labels, indices], 0) * (size / (size - 1.0))[labels]
            )
            dists[labels, indices] = np.inf
            inter_dists = np.maximum(dists.min(axis=0), 0)
            # A point in a singleton cluster, or with no other cluster, gives NaN here and counts as 0.
            sums.append(
                np.nansum(
                    (inter_dists - intra_dists) / np.maximum(intra_dists, inter_dists)
                )
            )
        return np.array(sums)

    def _clusters(self, models: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the index of each point's nearest centre, one array per model."""
        all_centres = np.vstack(models)
        candidates = self.contenders(models)
        assignments = self.nearest(
            [all_centres[ids] for ids in candidates if len(ids) > 1], exact=False
        )
        for ids, start in zip(candidates, np.cumsum([0.0, *map(len, models)])):
            one_hot = (
                next(assignments)[0] if len(ids) > 1 else np.ones((1, len(self.keys)))
            )
            yield np.dot(ids - start, one_hot).astype(int)

    def waiting_times(self, centres: np.ndarray, draw_index: int) -> np.ndarray:
        """Return exponential keys whose smallest give a sample without replacement, weighted by squared distance.

        Distances are to the nearest of ``centres``; with none, sampling is uniform. Keys differ per ``draw_index``.
        """
        bits = self.keys * np.uint64(pow(0x9E3779B97F4A7C15, draw_index, 2**64))
        sampling_keys = -np.log(((bits >> np.uint64(12)) + 0.5) / 2**52)
        return (
            sampling_keys / next(self.nearest([centres]))[1]
            if len(centres)
            else sampling_keys
        )
