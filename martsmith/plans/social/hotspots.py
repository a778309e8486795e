"""Hotspot detection: contiguous areas of high event density."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.functions.sphere import is_valid_coordinate
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.graph import connected_components
from martsmith.operators.skew import with_group_aggregates
from martsmith.sources.scratch import materialize


def find_hotspots(
    events: DataFrame, min_events: int = 20, cells_per_degree: int = 100
) -> DataFrame:
    """Return the grid cells with at least ``min_events`` events, each labelled with its hotspot.

    A hotspot is a connected component of dense cells that share an edge or corner, including across the
    antimeridian and the prime meridian. It is identified by the cell with the lowest id.
    """
    grid_width = 360 * cells_per_degree
    y_offset = 90 * cells_per_degree

    def encode_cell_id(y: str, x: str) -> str:
        return f"({y} + {y_offset}L) * {grid_width} + pmod({x}, {grid_width})"

    def decode_cell_id(cell_id: str, prefix: str) -> tuple[str, str]:
        return (
            f"cast({cell_id} DIV {grid_width} - {y_offset} AS int) AS {prefix}_y",
            f"cast({cell_id} % {grid_width} AS int) AS {prefix}_x",
        )

    cell_id_expr = encode_cell_id(
        f"floor(lat * {cells_per_degree})", f"floor(lon * {cells_per_degree})"
    )
    counts = aggregate_by(
        with_columns(events.where(is_valid_coordinate()), node=cell_id_expr),
        ["node"],
        cell_events="count(*)",
    )
    dense_cells = materialize(
        counts.where(f"cell_events >= {min_events}"), "dense-cells"
    )

    # Edges are undirected, so four of the eight directions cover every adjacent pair.
    directions = ((0, 1), (1, -1), (1, 0), (1, 1))
    neighbour_ids = ", ".join(
        encode_cell_id(f"cell_y + {dy}", f"cell_x + {dx}") for dy, dx in directions
    )
    candidate_edges = dense_cells.selectExpr(
        "node AS a", *decode_cell_id("node", "cell")
    )
    candidate_edges = candidate_edges.selectExpr(
        "a", f"explode(array({neighbour_ids})) AS b"
    )
    edges = candidate_edges.join(dense_cells.selectExpr("node AS b"), "b", "left_semi")

    cells = with_columns(
        dense_cells.join(connected_components(edges), "node", "left"),
        hotspot="coalesce(component, node)",
    )
    cells = with_group_aggregates(
        cells, ["hotspot"], hotspot_cells="count(*)", hotspot_events="sum(cell_events)"
    )
    return cells.selectExpr(
        *decode_cell_id("node", "cell"),
        "cell_events",
        *decode_cell_id("hotspot", "hotspot"),
        "hotspot_cells",
        "hotspot_events",
    )
