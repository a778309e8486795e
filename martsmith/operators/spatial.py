"""Nearest-neighbour and within-distance joins on the sphere. Both are exact and avoid a cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from martsmith.functions.sphere import (
    EARTH_RADIUS_KM,
    haversine_km,
    is_valid_coordinate,
    unit_vector,
)
from martsmith.operators.columns import with_columns, with_column_once, aggregate_by
from martsmith.operators.skew import fan_out_join, lookup_join, with_group_aggregates
from martsmith.sources.scratch import materialize

# Maximum number of places inlined into the plan as literals. More would exceed the JVM's compilation size limit.
MAX_INLINE_PLACES = 40

# Rounding error can't reverse the order of two distances whose cosines differ by more than this.
COSINE_TOLERANCE = 1e-14

# The coarsest grid has cells of 45 degrees; each refinement splits a cell into 4 by 4, down to about 75 m.
COARSEST_CELL_DEGREES = 45.0
REFINEMENT_FACTOR = 4
FINEST_LEVEL = 8
CANDIDATE_THRESHOLD = 16

# Cell edge length for the within-distance join, in multiples of the search radius.
CELL_RADII = 3


class NearestPlaceFinder:
    """Finds the nearest of ``places`` (``id``, ``lat``, ``lon``). Ties are broken by the lowest id.

    Small and large sets of places use different candidate pruning, but share the expression that selects the nearest.
    """

    def __init__(self, places: DataFrame, max_inline: int = MAX_INLINE_PLACES):
        self._places = places.select("id", "lat", "lon")
        head = self._places.limit(max_inline + 1).collect()
        self._inline = sorted(head) if len(head) <= max_inline else None

    def assign(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add the nearest place's id as ``output_col``, or null where ``lat`` and ``lon`` are not valid coordinates."""
        if self._inline is None:
            return _nearest_by_grid(points, self._places, output_col)
        if not self._inline:
            return with_columns(points, **{output_col: "cast(NULL AS bigint)"})
        return _nearest_inline(points, self._inline, output_col)


def find_pairs_within_radius(
    points: DataFrame, key: str, radius_km: float, sharing: Sequence[str] = ()
) -> DataFrame:
    """Find the pairs of points at most ``radius_km`` apart that match on the ``sharing`` columns.

    Returns those columns, ``left_id < right_id`` (from ``key``) and ``distance_km``. Points are binned into a
    3D grid over the unit sphere, and each is compared only with points in the cells within its search radius.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM + 1e-12
    cell_size = CELL_RADII * angular_radius
    vector = dict(zip(("_x", "_y", "_z"), unit_vector()))
    left = points.selectExpr(*sharing, f"{key} AS left_id", "lat", "lon")
    for axis, expr in vector.items():
        min_cell, max_cell = (
            f"floor(({expr} {sign} {angular_radius!r}D) / {cell_size!r}D)"
            for sign in "-+"
        )
        left = with_columns(
            left, **{axis: f"explode(sequence({min_cell}, {max_cell}))"}
        )
    right = points.selectExpr(
        *sharing,
        f"{key} AS right_id",
        "lat AS _lat",
        "lon AS _lon",
        *(f"floor({expr} / {cell_size!r}D) AS {axis}" for axis, expr in vector.items()),
    )
    candidate_pairs = fan_out_join(left, right, [*sharing, *vector]).where(
        "left_id < right_id"
    )
    distance = haversine_km("lat", "lon", "_lat", "_lon")
    pairs = candidate_pairs.selectExpr(
        *sharing, "left_id", "right_id", f"{distance} AS distance_km"
    )
    return pairs.where(f"distance_km <= {float(radius_km)!r}D")


def _nearest_inline(
    points: DataFrame, places: Sequence[Row], output_col: str
) -> DataFrame:
    """Find the nearest place without a join or shuffle, from a bitmask of the near-maximal cosines (usually one)."""
    cosines = {}
    for place in places:
        lat, lon = math.radians(place.lat), math.radians(place.lon)
        x = math.cos(lat) * math.cos(lon)
        y = math.cos(lat) * math.sin(lon)
        z = math.sin(lat)
        cosines[place.id] = f"_x * {x!r}D + _y * {y!r}D + _z * {z!r}D"
    # Non-nullable values keep the generated code small enough for the JVM to compile.
    vector = {
        axis: f"coalesce({expr}, 0D)"
        for axis, expr in zip(("_x", "_y", "_z"), unit_vector())
    }
    scored_df = with_columns(
        with_columns(points, **vector),
        _best=f"greatest(-1D, {', '.join(cosines.values())}) - {COSINE_TOLERANCE}D",
    )
    bitmask = " | ".join(
        f"if({cosine} >= _best, {1 << bit}L, 0L)"
        for bit, cosine in enumerate(cosines.values())
    )
    points_with_candidates = with_column_once(
        scored_df, "_shortlist", f"if({is_valid_coordinate()}, {bitmask}, 0L)"
    )
    place_literals = ", ".join(
        f"struct({place_id}L AS id, {lat!r}D AS lat, {lon!r}D AS lon)"
        for place_id, lat, lon in places
    )
    nearest_expr = f"""CASE bit_count(_shortlist) WHEN 0 THEN NULL
        WHEN 1 THEN array({place_literals}).id[bit_count(_shortlist - 1)]
        ELSE {_nearest_place_id(f"filter(array({place_literals}), (_any, _bit) -> getbit(_shortlist, _bit) = 1)")} END"""
    return with_columns(points_with_candidates, **{output_col: nearest_expr}).drop(
        *vector, "_best", "_shortlist"
    )


def _nearest_place_id(candidates: str) -> str:
    return f"array_min(transform({candidates}, _place -> {_distance_sort_key('_place')})).id"


def _distance_sort_key(place: str) -> str:
    distance = haversine_km("lat", "lon", f"{place}.lat", f"{place}.lon")
    return f"struct({distance} AS km, {place}.id AS id)"


def _grid_cell(level: int) -> dict[str, str]:
    degrees = COARSEST_CELL_DEGREES / REFINEMENT_FACTOR**level
    return {
        "_row": f"floor((lat + 90) / {degrees!r}D)",
        "_column": f"floor((lon + 180) / {degrees!r}D)",
    }


def _nearest_by_grid(
    points: DataFrame, places: DataFrame, output_col: str
) -> DataFrame:
    """Prune each occupied cell's candidates on successively finer grids, then select the nearest for each point.

    A place can be nearest to a point in a cell only if it is at most one cell diameter further from the
    cell's centre than the centre's own nearest place. Candidate arrays never exceed `CANDIDATE_THRESHOLD`: if
    a cell still has more candidates at the finest level, its points are joined to them instead.
    """
    cell_keys = ["_row", "_column"]
    finest_cells = (
        with_columns(points.where(is_valid_coordinate()), **_grid_cell(FINEST_LEVEL))
        .select(*cell_keys)
        .distinct()
    )
    occupied_cells = materialize(finest_cells, "cells")
    # Each place starts as a candidate for all of the 5 by 9 coarsest cells.
    distinct_places = aggregate_by(places, ["lat", "lon"], id="min(id)")
    candidates = with_columns(
        distinct_places,
        _row=f"explode(sequence(0L, {int(180 / COARSEST_CELL_DEGREES)}L))",
    )
    candidates = with_columns(
        candidates,
        _column=f"explode(sequence(0L, {int(360 / COARSEST_CELL_DEGREES)}L))",
    )
    for level in range(FINEST_LEVEL + 1):
        if level:
            for axis in cell_keys:
                child_indices = f"sequence({axis} * {REFINEMENT_FACTOR}, ({axis} + 1) * {REFINEMENT_FACTOR} - 1)"
                candidates = with_columns(
                    candidates, **{axis: f"explode({child_indices})"}
                )
        degrees = COARSEST_CELL_DEGREES / REFINEMENT_FACTOR**level
        diameter_km = 2 * math.radians(degrees) * EARTH_RADIUS_KM
        level_cells = occupied_cells.selectExpr(
            *(
                f"{axis} DIV {REFINEMENT_FACTOR ** (FINEST_LEVEL - level)} AS {axis}"
                for axis in cell_keys
            )
        )
        centre = (
            f"((_row + 0.5D) * {degrees!r}D - 90)",
            f"((_column + 0.5D) * {degrees!r}D - 180)",
        )
        distances_df = with_columns(
            lookup_join(candidates, level_cells.distinct(), cell_keys, "left_semi"),
            _km=haversine_km(f"least(90D, {centre[0]})", centre[1], "lat", "lon"),
        )
        distances_df = with_group_aggregates(distances_df, cell_keys, _least="min(_km)")
        pruned_df = distances_df.where(f"_km <= _least + {diameter_km!r}D").drop(
            "_km", "_least"
        )
        candidates = materialize(pruned_df, "candidates")
        dense_cells = (
            aggregate_by(candidates, cell_keys, _places="count(*)")
            .where(f"_places > {CANDIDATE_THRESHOLD}")
            .select(*cell_keys)
        )
        if all_within_threshold := dense_cells.isEmpty():
            break
    binned_points = with_columns(
        points,
        **{
            axis: f"if({is_valid_coordinate()}, {expr}, NULL)"
            for axis, expr in _grid_cell(level).items()
        },
    )
    nearest_expr = _nearest_place_id("_candidates")
    if not all_within_threshold:
        dense_cell_matches = _nearest_by_join(
            binned_points,
            lookup_join(candidates, dense_cells, cell_keys, "left_semi"),
            cell_keys,
        )
        binned_points = lookup_join(
            binned_points, dense_cell_matches, ["lat", "lon"], "left"
        )
        nearest_expr = f"coalesce(_winner, {nearest_expr})"
        candidates = lookup_join(candidates, dense_cells, cell_keys, "left_anti")
    candidates_by_cell = aggregate_by(
        candidates, cell_keys, _candidates="collect_list(struct(id, lat, lon))"
    )
    return with_column_once(
        lookup_join(binned_points, candidates_by_cell, cell_keys, "left"),
        output_col,
        nearest_expr,
    ).select(*points.columns, output_col)


def _nearest_by_join(
    points: DataFrame, candidates: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Return each distinct position's nearest candidate for its cell as ``_winner``, using a skew-aware join."""
    positions = points.select(*cell_keys, "lat", "lon").distinct()
    pairs = fan_out_join(
        positions,
        candidates.selectExpr(*cell_keys, "struct(id, lat, lon) AS _place"),
        cell_keys,
    )
    return materialize(
        aggregate_by(
            pairs, ["lat", "lon"], _winner=f"min({_distance_sort_key('_place')}).id"
        ),
        "winners",
    )
