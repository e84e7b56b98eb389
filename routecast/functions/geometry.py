"""Planar geometry helpers used inside grouped pandas tasks."""

from __future__ import annotations

import numpy as np


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Vertices of the convex hull of 2-D points (monotone chain), counter-clockwise."""
    pts = np.unique(np.asarray(points, dtype=float).reshape(-1, 2), axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def diameter(points: np.ndarray) -> float | None:
    """Greatest distance between two of the points, or None for fewer than two."""
    pts = np.asarray(points, dtype=float).reshape(-1, 2)
    if len(pts) < 2:
        return None
    hull = convex_hull(pts)
    if len(hull) < 2:
        return 0.0
    best = 0.0
    for i in range(len(hull)):
        d = hull[i + 1:] - hull[i]
        if len(d):
            best = max(best, float(np.sqrt((d * d).sum(axis=1)).max()))
    return best
