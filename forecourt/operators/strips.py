"""Radius aggregation between two blocks of sites, without computing every pairwise distance."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np

AXES = ("x", "y", "z")
SITES_PER_PATCH = 16

# Maps each integer aggregate's name to its NumPy ufunc and identity element.
COMBINERS = {"sum": (np.add, 0), "min": (np.minimum, np.iinfo(np.int64).max)}

SiteArrays = Mapping[str, np.ndarray]


def aggregate_neighbours(
    queries: SiteArrays,
    candidates: SiteArrays,
    radius: float,
    aggregations: Mapping[str, str],
) -> SiteArrays:
    """Aggregate the ``candidates`` within ``radius`` of each query site, excluding the site itself.

    Candidates are sorted into strips, which are split into small patches. A patch fully inside the
    radius contributes its aggregate, and only patches on the boundary are scanned site by site.
    Query sites with no neighbours are omitted.
    """
    patches = _build_patches(candidates)
    is_valid = patches >= 0
    min_dist_sq = max_dist_sq = 0.0
    for axis in AXES:
        below = (
            candidates[axis][patches].min(axis=1, where=is_valid, initial=np.inf)
            - queries[axis][:, None]
        )
        above = queries[axis][:, None] - candidates[axis][patches].max(
            axis=1, where=is_valid, initial=-np.inf
        )
        min_dist_sq = min_dist_sq + np.maximum(below, above).clip(min=0) ** 2
        max_dist_sq = max_dist_sq + np.minimum(below, above) ** 2
    # A patch whose bounding box contains the query site may include that site, so scan it too.
    fully_in_range = (max_dist_sq <= radius**2) & (min_dist_sq > 0)
    query_idx, patch_idx = np.nonzero((min_dist_sq <= radius**2) & ~fully_in_range)

    dist_sq = sum(
        (candidates[axis][patches][patch_idx] - queries[axis][query_idx, None]) ** 2
        for axis in AXES
    )
    is_neighbour = (dist_sq <= radius**2) & is_valid[patch_idx]
    is_neighbour &= (
        candidates["site"][patches][patch_idx] != queries["site"][query_idx, None]
    )
    has_neighbours = fully_in_range.any(axis=1)
    has_neighbours[query_idx[is_neighbour.any(axis=1)]] = True

    result = {"site": queries["site"]}
    for name, func_name in aggregations.items():
        ufunc, identity = COMBINERS[func_name]
        values = np.where(
            is_valid, candidates[name][patches].astype(np.int64), identity
        )
        result[name] = ufunc.reduce(
            np.where(fully_in_range, ufunc.reduce(values, 1), identity), 1
        )
        boundary_aggs = ufunc.reduce(
            np.where(is_neighbour, values[patch_idx], identity), 1
        )
        ufunc.at(result[name], query_idx, boundary_aggs)
    return {name: values[has_neighbours] for name, values in result.items()}


def _build_patches(sites: SiteArrays) -> np.ndarray:
    """Return one row of neighbouring sites' indices per patch, padding the last row with -1."""
    primary_coords, secondary_coords = sorted(
        (sites[axis] for axis in AXES), key=np.ptp, reverse=True
    )[:2]
    strip_size = SITES_PER_PATCH * math.ceil(
        math.sqrt(len(primary_coords) / SITES_PER_PATCH)
    )
    order = np.lexsort(
        (secondary_coords, np.argsort(np.argsort(primary_coords)) // strip_size)
    )
    return np.append(order, np.full(-len(order) % SITES_PER_PATCH, -1)).reshape(
        -1, SITES_PER_PATCH
    )
