"""R-trees of whole-number vectors, packed by sort-tile-recursive order and searched for high inner products."""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

_FAN = 16


def tile_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Row order in which every ``leaf`` consecutive rows lie close together.

    The rows are sorted by their widest coordinate and cut into slabs, each slab by the next
    widest one, and so on, until a slab fits a leaf.
    """
    spread = np.argsort(-(points.max(0) - points.min(0)), kind="stable") if len(points) else np.zeros(0, np.int64)

    def tiled(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1 or depth == len(spread):
            return [rows]
        slabs = max(2, round(pages ** (1 / (len(spread) - depth))))
        size = leaf * -(-pages // slabs)
        ordered = rows[np.argsort(points[rows, spread[depth]], kind="stable")]
        return [part for at in range(0, len(rows), size) for part in tiled(ordered[at : at + size], depth + 1)]

    return np.concatenate(tiled(np.arange(len(points)), 0))


def _boxes(low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, len(low), size)
    return np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)


class Tree(NamedTuple):
    """Vectors with an id and a group each, in tile order, and the boxes of every level, leaves first."""

    points: np.ndarray
    ids: np.ndarray
    groups: np.ndarray
    leaf: int
    boxes: list[tuple[np.ndarray, np.ndarray]]


def packed_tree(points: np.ndarray, ids: np.ndarray, groups: np.ndarray, leaf: int = 64) -> Tree:
    """The tree of ``points``, packed group by group. The group is one more coordinate of the boxes."""
    own = (np.flatnonzero(groups == g) for g in np.unique(groups))
    order = np.concatenate([rows[tile_order(points[rows], leaf)] for rows in own])
    points, ids, groups = points[order], ids[order], groups[order]
    whole = np.column_stack([points, groups])
    boxes = [_boxes(whole, whole, leaf)]
    while len(boxes[-1][0]) > _FAN:
        boxes.append(_boxes(*boxes[-1], _FAN))
    return Tree(points, ids, groups, leaf, boxes)


def best_in_windows(
    tree: Tree, query: np.ndarray, group: int, same: bool, own: int | None, low: np.ndarray, high: np.ndarray, k: int
) -> list[list[tuple[int, int]]]:
    """For every window of scores ``[low, high]``, the ``k`` best vectors as (score, id); ties to the smaller id.

    A score is the inner product with ``query``. Only vectors of its ``group`` count if ``same``,
    else only those of others; the one with the id ``own`` never does. Boxes are taken by their
    highest possible score. One is passed over if its interval of scores misses all windows,
    or lies strictly below the ``k``-th best of those it meets.
    """
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    found: list[list[tuple[int, int]]] = [[] for _ in low]
    floor = low.copy()
    queue: list[tuple[int, int, int, int]] = []

    def push(level: int, first: int, last: int) -> None:
        least, most = (x[first:last] for x in tree.boxes[level])
        highest = most[:, :-1] @ up + least[:, :-1] @ down
        lowest = least[:, :-1] @ up + most[:, :-1] @ down
        held = (least[:, -1] <= group) & (most[:, -1] >= group) if same else (least[:, -1] != group) | (most[:, -1] != group)
        meets = ((highest[:, None] >= floor) & (lowest[:, None] <= high)).any(1)
        for i in np.flatnonzero(held & meets).tolist():
            heappush(queue, (-int(highest[i]), level, first + i, int(lowest[i])))

    push(len(tree.boxes) - 1, 0, len(tree.boxes[-1][0]))
    while queue:
        highest, level, node, lowest = heappop(queue)
        if -highest < floor.min():
            break
        if not ((-highest >= floor) & (lowest <= high)).any():
            continue
        if level:
            push(level - 1, node * _FAN, (node + 1) * _FAN)
            continue
        rows = slice(node * tree.leaf, (node + 1) * tree.leaf)
        scores = tree.points[rows] @ query
        counts = (tree.groups[rows] == group) == same
        if own is not None:
            counts &= tree.ids[rows] != own
        for w in range(len(low)):
            hits = np.flatnonzero(counts & (scores >= floor[w]) & (scores <= high[w]))
            if len(hits):
                more = zip(scores[hits].tolist(), tree.ids[rows][hits].tolist(), strict=True)
                found[w] = sorted([*found[w], *more], key=lambda x: (-x[0], x[1]))[:k]
                if len(found[w]) == k:
                    floor[w] = max(floor[w], found[w][-1][0])
    return found
