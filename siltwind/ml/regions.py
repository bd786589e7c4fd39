"""A k-d partition of feature space, used to route rows to tasks and prune each task's search."""

import math
from collections.abc import Iterator

import numpy as np

BLOCK_POINTS = 64
QUERY_BATCH_SIZE = 20_000


class Regions:
    """Partitions space into ``count`` regions with roughly equal numbers of the given points.

    The splits form a complete binary tree in which node k has the children 2k and 2k + 1.
    """

    def __init__(self, points: np.ndarray, min_regions: float):
        self.depth = math.ceil(math.log2(max(min_regions, 1)))
        self.count = 2**self.depth
        self.axis, self.cut = np.zeros(self.count, np.int64), np.zeros(self.count)
        points_by_node = {1: points}
        for node in range(1, self.count):
            node_points = points_by_node.pop(node)
            if len(node_points) > 1:
                self.axis[node] = node_points.var(axis=0).argmax()
                values = np.sort(node_points[:, self.axis[node]])
                median = values[(len(values) - 1) // 2]
                self.cut[node] = (
                    median if median < values[-1] else np.nextafter(median, -np.inf)
                )
            goes_right = node_points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~goes_right],
                node_points[goes_right],
            )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the region that contains each point."""
        row_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[row_idx, self.axis[node]] > self.cut[node])
        return node - self.count


class BoundingBoxes:
    """Bounding boxes of the points in each region and under each internal k-d tree node."""

    def __init__(
        self,
        regions: Regions,
        region_ids: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ):
        self.regions = regions
        self.low = np.full((2 * regions.count, low.shape[1]), np.inf)
        self.high = -self.low
        np.minimum.at(self.low, region_ids + regions.count, low)
        np.maximum.at(self.high, region_ids + regions.count, high)
        for level in reversed(range(regions.depth)):
            node = np.arange(2**level, 2 ** (level + 1))
            self.low[node] = np.minimum(self.low[2 * node], self.low[2 * node + 1])
            self.high[node] = np.maximum(self.high[2 * node], self.high[2 * node + 1])

    def others_within(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, region) pairs within the squared radius, excluding own regions."""
        row_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(self.regions.depth):
            row_idx = np.tile(row_idx, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
            low = self.low[node]
            high = self.high[node]
            coords = points[row_idx]
            sq_dist = squared_distance(
                coords, np.minimum(np.maximum(coords, low), high)
            )
            in_range = (sq_dist <= sq_radius[row_idx]) & (low[:, 0] <= high[:, 0])
            row_idx, node = row_idx[in_range], node[in_range]
        region_ids = node - self.regions.count
        is_other_region = region_ids != self.regions.locate(points)[row_idx]
        return row_idx[is_other_region], region_ids[is_other_region]


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance, summed in a fixed axis order so ties are exact."""
    return sum((a[..., axis] - b[..., axis]) ** 2 for axis in range(a.shape[-1]))


def nearest_points(
    queries: np.ndarray, points: np.ndarray, known_sq_dist: np.ndarray, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance and index of each query's nearest point (lowest index on ties).

    Points that cannot improve on ``known_sq_dist`` by a factor of ``slack`` in distance may be
    skipped. A query with no match gets infinity and the index ``len(points)``.
    """
    blocks = Regions(points, len(points) / BLOCK_POINTS)
    point_blocks = blocks.locate(points)
    boxes = BoundingBoxes(blocks, point_blocks, points, points)
    members = dict(_split_by_group(np.arange(len(points)), point_blocks))
    best_sq_dist = np.full(len(queries), np.inf)
    best_idx = np.full(len(queries), len(points))

    def search_blocks(query_idx: np.ndarray, block_ids: np.ndarray) -> None:
        for block, rows in _split_by_group(query_idx, block_ids):
            if block in members:
                sq_dist = squared_distance(queries[rows, None], points[members[block]])
                min_sq_dist = sq_dist.min(axis=1)
                min_idx = members[block][sq_dist.argmin(axis=1)]
                is_better = (min_sq_dist < best_sq_dist[rows]) | (
                    (min_sq_dist == best_sq_dist[rows]) & (min_idx < best_idx[rows])
                )
                best_sq_dist[rows[is_better]], best_idx[rows[is_better]] = (
                    min_sq_dist[is_better],
                    min_idx[is_better],
                )

    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries)))
        search_blocks(batch, blocks.locate(queries[batch]))
        sq_radius = np.minimum(best_sq_dist[batch], known_sq_dist[batch]) / slack**2
        row_idx, nearby_blocks = boxes.others_within(queries[batch], sq_radius)
        search_blocks(batch[row_idx], nearby_blocks)
    return best_sq_dist, best_idx


def _split_by_group(
    values: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = groups.argsort(kind="stable")
    keys, starts = np.unique(groups[order], return_index=True)
    return zip(keys.tolist(), np.split(values[order], starts[1:]))
