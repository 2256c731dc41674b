"""Metric trees built from the middle out, and nearest codebook entries found by descending them.

Some sqrt(n) anchors first divide the points among them; a new anchor takes over only points of those it
is near enough to.  Each anchor's points are divided further in the same way, while the anchors themselves
are merged pair by pair into the balls above them.  Every ball keeps the number and the sum of its points.

A descent starts with all entries as candidates.  A ball drops the entries that are farther from all of its
points than its best one and hands the rest down.  A ball left with one entry belongs to it as a
whole, and its sum and number are used without looking at its points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .arrow_text import ragged_take

LEAF_POINTS = 24


@dataclass
class Ball:
    total: np.ndarray
    count: int
    radius: float
    points: np.ndarray | None = None
    halves: tuple[Ball, Ball] | None = None

    @property
    def centre(self) -> np.ndarray:
        return self.total / self.count


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(-1))


def _leaf(x: np.ndarray, points: np.ndarray) -> Ball:
    total = x[points].sum(0)
    return Ball(total, len(points), float(_length(x[points] - total / len(points)).max()), points)


def _merged(a: Ball, b: Ball) -> Ball:
    ball = Ball(a.total + b.total, a.count + b.count, 0.0, halves=(a, b))
    ball.radius = max(float(_length(half.centre - ball.centre)) + half.radius for half in (a, b))
    return ball


def _owners(x: np.ndarray, anchors: int) -> np.ndarray:
    """The anchor nearest to each point; the point farthest from its anchor becomes the next one."""
    owner, distance, chosen = np.zeros(len(x), np.int64), _length(x - x[0]), [0]
    while len(chosen) < anchors:
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        # A point nearer to its anchor than half the way to the new one can't change hands.
        half_way = _length(x[chosen] - x[far]) / 2
        near = np.flatnonzero(distance > half_way[owner])
        new = _length(x[near] - x[far])
        won = new < distance[near]
        owner[near[won]], distance[near[won]] = len(chosen), new[won]
        chosen.append(far)
    return owner


def _build(x: np.ndarray, points: np.ndarray) -> Ball:
    if len(points) <= LEAF_POINTS:
        return _leaf(x, points)
    owner = _owners(x[points], int(np.ceil(np.sqrt(len(points)))))
    order = np.argsort(owner, kind="stable")
    parts = np.split(points[order], np.flatnonzero(np.diff(owner[order])) + 1)
    if len(parts) == 1:
        return _leaf(x, points)
    balls = [_build(x, part) for part in parts]
    # Merge the two balls that fit into the smallest one together, until one is left.
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    size = _length(centres[:, None] - centres) + radii[:, None] + radii
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = np.unravel_index(int(size.argmin()), size.shape)
        balls[a] = _merged(balls[a], balls[b])
        centres[a], radii[a], radii[b] = balls[a].centre, balls[a].radius, np.inf
        size[a] = size[:, a] = _length(centres - centres[a]) + radii + radii[a]
        size[b] = size[:, b] = size[a, a] = np.inf
    return balls[a]


@dataclass
class Tree:
    """A tree as arrays: ball i holds the points ``order[start[i]:end[i]]``; leaves have no halves (-1)."""

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    halves: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def build_tree(x: np.ndarray) -> Tree:
    """The tree of the rows of ``x``, whole numbers as floats."""
    balls, order = [], []

    def place(ball: Ball, start: int) -> int:
        at = len(balls)
        balls.append(None)
        halves = (-1, -1)
        if ball.halves is None:
            order.append(ball.points)
        else:
            a, b = ball.halves
            halves = place(a, start), place(b, start + a.count)
        balls[at] = (start, start + ball.count, halves, ball.radius, ball.total)
        return at

    place(_build(x, np.arange(len(x))), 0)
    start, end, halves, radius, total = (np.array(column) for column in zip(*balls))
    positions = np.concatenate(order)
    return Tree(positions, x[positions], start, end, halves, radius, total)


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, sums, counts): each point's nearest entry, the smallest on ties, and the points' sums by entry.

    Codes are in the order of the points given to ``build_tree``.
    """
    k = len(entries)
    codes = np.zeros(len(tree.order), np.int64)
    sums, counts = np.zeros(entries.shape), np.zeros(k, np.int64)
    apart = _length(entries[:, None] - entries)
    # Of equal entries only the first can ever be chosen.
    first = ~np.tril(apart == 0, -1).any(1)
    balls, candidates = np.zeros(1, np.int64), first[None]
    while len(balls):
        centre = tree.total[balls] / (tree.end - tree.start)[balls, None]
        squares = ((centre[:, None] - entries) ** 2).sum(-1)
        best = np.where(candidates, squares, np.inf).argmin(1)
        ahead = squares - squares[np.arange(len(balls)), best][:, None]
        # How much of that lead the ball's farthest point can lose, with room for rounding.
        loss = 2 * tree.radius[balls, None] * apart[best]
        candidates = candidates & ~(ahead > loss + 1e-9 * (squares + loss) + 1e-6)
        owned = candidates.sum(1) == 1
        if owned.any():
            mine, entry = balls[owned], best[owned]
            size = tree.end[mine] - tree.start[mine]
            np.add.at(sums, entry, tree.total[mine])
            np.add.at(counts, entry, size)
            codes[tree.order[ragged_take(tree.start[mine], size)]] = np.repeat(entry, size)
        leaf = ~owned & (tree.halves[balls, 0] < 0)
        if leaf.any():
            size = tree.end[balls[leaf]] - tree.start[balls[leaf]]
            at = ragged_take(tree.start[balls[leaf]], size)
            x = tree.points[at]
            # The point's own square is the same for all entries.
            squares = (entries**2).sum(1) - 2 * (x @ entries.T)
            entry = np.where(np.repeat(candidates[leaf], size, axis=0), squares, np.inf).argmin(1)
            np.add.at(sums, entry, x)
            np.add.at(counts, entry, 1)
            codes[tree.order[at]] = entry
        inner = ~owned & ~leaf
        balls, candidates = tree.halves[balls[inner]].ravel(), np.repeat(candidates[inner], 2, axis=0)
    return codes, sums, counts
