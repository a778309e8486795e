"""Build validity periods from record versions and query them with as-of and range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.ordered import OrderedGroups
from martsmith.operators.skew import fan_out_join

# Time bins are 2**12 seconds (68 minutes) wide, or 16, 256, ... times that for longer periods.
FINEST_CELL_BITS = 12
BITS_PER_LEVEL = 4


def with_active_to(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``active_to``: the ``active_from`` of the key's next version, or null for the latest version."""
    groups = OrderedGroups.of(versions, keys, ["active_from"])
    return groups.with_neighbours(following={"active_to": "active_from"}).rows


def merge_adjacent_periods(
    periods: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's contiguous periods that have the same values in ``tracked_cols``.

    Periods run from ``active_from`` to ``active_to``, which is null while they are open.
    """
    state = f"struct({', '.join(tracked_cols)})"
    runs = (
        OrderedGroups.of(periods, keys, ["active_from"])
        .with_neighbours(previous={"_state_before": state, "_ended": "active_to"})
        .with_sums(
            running={
                "_run": f"if(_ended <=> active_from AND _state_before <=> {state}, 0, 1)"
            }
        )
    )
    merged_df = aggregate_by(
        runs.rows,
        [*keys, *tracked_cols, "_run"],
        active_from="min(active_from)",
        active_to="if(every(active_to IS NOT NULL), max(active_to), NULL)",
    )
    return merged_df.drop("_run")


def with_value_as_of(
    df: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    timestamp_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the period containing each row's ``timestamp_col``, or null if there is none.

    This as-of join is implemented as a union: rows and periods are sorted into one timeline per key, and each
    period is forward-filled to the rows that follow it. A key's periods must not overlap.
    """
    period_starts = periods.selectExpr(
        *on, "active_from AS _at", f"struct(active_to, {value_col}) AS _period"
    )
    # The hash sorts a row after a period starting at the same timestamp, and distributes rows with equal timestamps.
    probe_df = df.selectExpr("*", f"{timestamp_col} AS _at", "xxhash64(*) AS _row")
    timeline = OrderedGroups.of(
        probe_df.unionByName(period_starts, allowMissingColumns=True),
        on,
        ["_at", "_row"],
    )
    filled_df = timeline.with_last_known("_latest", "_period").rows.where(
        "_row IS NOT NULL"
    )
    return filled_df.selectExpr(
        *df.columns,
        f"if(_latest.active_to <= _at, NULL, _latest.{value_col}) AS {value_col}",
    )


def join_covering_periods(
    points: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    point_second: str,
    start_second: str,
    end_second: str,
) -> DataFrame:
    """Range-join each point to the periods of its key with ``start_second <= point_second <= end_second``.

    A join on the key alone would compare every point of a key with all its periods. Instead, each period is
    exploded into the time bins it overlaps, using a bin size that yields at most 17, and each point probes one
    bin per size in use. Every match is found exactly once.
    """
    duration = f"cast({end_second} AS double) - {start_second} + 1"
    level = f"greatest(0, ceil((log2({duration}) - {FINEST_CELL_BITS}) / {BITS_PER_LEVEL}) - 1)"
    periods = with_columns(
        periods.where(f"{start_second} <= {end_second}"),
        _bits=f"cast({FINEST_CELL_BITS} + {BITS_PER_LEVEL} * {level} AS int)",
    )
    bin_size_bits, min_start, max_end = periods.selectExpr(
        "sort_array(collect_set(_bits))", f"min({start_second})", f"max({end_second})"
    ).first()
    if not bin_size_bits:
        return points.limit(0).join(periods.drop("_bits"), list(on))
    binned_periods = with_columns(
        periods,
        _cell=f"explode(sequence(shiftright({start_second}, _bits), shiftright({end_second}, _bits)))",
    )
    points_in_range = points.where(
        f"{point_second} >= {min_start}L AND {point_second} <= {max_end}L"
    )
    binned_points = with_columns(
        points_in_range, _bits=f"explode(array({', '.join(map(str, bin_size_bits))}))"
    )
    binned_points = with_columns(
        binned_points, _cell=f"shiftright({point_second}, _bits)"
    )
    joined_df = fan_out_join(binned_points, binned_periods, [*on, "_bits", "_cell"])
    return joined_df.where(
        f"{point_second} >= {start_second} AND {point_second} <= {end_second}"
    ).drop("_bits", "_cell")
