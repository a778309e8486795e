import math
import random
from itertools import combinations

import pytest

from martsmith.operators.spatial import (
    MAX_INLINE_PLACES,
    NearestPlaceFinder,
    find_pairs_within_radius,
)
from tests.building import row_multiset, make_df, get_physical_plan

POINTS_SCHEMA = "id bigint, lat double, lon double"


def reference_haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = a[1:3], b[1:3]
    hav_lat, hav_lon = (
        math.sin(math.radians(delta) / 2) ** 2
        for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    return 12742 * math.asin(
        math.sqrt(
            hav_lat
            + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * hav_lon
        )
    )


def generate_points(
    seed: int, count: int, centres, jitter_degrees: float
) -> list[tuple]:
    rng, points = random.Random(seed), []
    for point_id in range(count):
        lat, lon = (
            value + rng.uniform(-jitter_degrees, jitter_degrees)
            for value in rng.choice(centres)
        )
        points.append((point_id, max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180))
    return points


@pytest.mark.parametrize("place_count", [1, 30, 400])
def test_nearest_place_matches_brute_force(spark, place_count):
    places = generate_points(
        1, place_count, [(50, 10), (-17, 179.9), (84, 0), (0, -60)], 4
    )
    points = generate_points(
        2, 300, [(50, 10), (-17, -179.9), (90, 90), (-80, 0), (10, 100)], 6
    )
    invalid_points = [
        (-1, None, 1.0),
        (-2, 999.0, 999.0),
        (-3, math.nan, 0.0),
        (-4, 1.0, math.inf),
    ]
    assigned_df = NearestPlaceFinder(make_df(spark, POINTS_SCHEMA, places)).assign(
        make_df(spark, POINTS_SCHEMA, points * 2 + invalid_points), "place"
    )
    expected = [
        (
            point[0],
            min((reference_haversine_km(point, place), place[0]) for place in places)[
                1
            ],
        )
        for point in points
    ]
    assert row_multiset(assigned_df, "id", "place") == row_multiset(
        expected * 2 + [(point[0], None) for point in invalid_points]
    )


@pytest.mark.parametrize("max_inline", [0, 10])
def test_breaks_distance_ties_by_lowest_id(spark, max_inline):
    places_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(9, 52.5, 10.0), (4, 52.5, 12.0), (2, -31.0, 77.0), (3, -33.0, 77.0)],
    )
    points_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(n, 50 + n / 7, 11.0) for n in range(20)] + [(20, -32.0, 77.0)],
    )
    assert row_multiset(
        NearestPlaceFinder(places_df, max_inline).assign(points_df, "place"), "place"
    ) == {(4,): 20, (2,): 1}


def test_near_ties_resolve_consistently_across_inline_threshold(spark):
    near_ties = [(1, 10.0, 0.1), (2, 10.0, 0.3), (3, 20.0, 5.000002), (4, 20.0, 5.0)]
    points = [(1, 10.0, 0.2), (2, 20.0, 5.0)]
    expected = [
        (
            point[0],
            min(
                (reference_haversine_km(point, place), place[0]) for place in near_ties
            )[1],
        )
        for point in points
    ]
    assert expected[1] == (2, 4)
    for count in (MAX_INLINE_PLACES, MAX_INLINE_PLACES + 1):
        places_df = make_df(
            spark,
            POINTS_SCHEMA,
            near_ties + [(n, -60.0, float(n)) for n in range(5, count + 1)],
        )
        assert row_multiset(
            NearestPlaceFinder(places_df).assign(
                make_df(spark, POINTS_SCHEMA, points), "place"
            ),
            "id",
            "place",
        ) == row_multiset(expected)


def test_compares_all_places_in_dense_cell_at_max_resolution(spark):
    places = generate_points(4, 90, [(50, 10)], 0.0002) + [(90, -30.0, 140.0)]
    places += [(100 + place_id, lat, lon) for place_id, lat, lon in places[:40]]
    points = generate_points(5, 80, [(50, 10), (-31, 141)], 0.0004)
    points_df = make_df(spark, POINTS_SCHEMA, [*points * 2, (-1, None, 10.0)])
    expected = [
        (
            point[0],
            min((reference_haversine_km(point, place), place[0]) for place in places)[
                1
            ],
        )
        for point in points
    ]
    assigned_df = NearestPlaceFinder(make_df(spark, POINTS_SCHEMA, places)).assign(
        points_df, "place"
    )
    assert assigned_df.columns == [*points_df.columns, "place"]
    assert row_multiset(assigned_df, "id", "place") == row_multiset(
        [*expected * 2, (-1, None)]
    )


def test_small_place_list_avoids_join_and_shuffle(spark):
    points_df = spark.range(9).selectExpr("double(id) AS lat", "0D AS lon")
    plan = get_physical_plan(
        NearestPlaceFinder(
            make_df(spark, POINTS_SCHEMA, [(1, 0.0, 0.0), (2, 9.0, 0.0)])
        ).assign(points_df, "place")
    )
    assert "Join" not in plan and "Exchange" not in plan
    assert row_multiset(
        NearestPlaceFinder(make_df(spark, POINTS_SCHEMA, [])).assign(
            points_df, "place"
        ),
        "place",
    ) == {(None,): 9}


def test_pairs_within_radius_match_brute_force_at_antimeridian_and_pole(
    spark, either_plan
):
    places = generate_points(
        3, 240, [(0, 180), (89.99, 0), (89.99, 170), (0, 0), (78, 16)], 0.012
    )
    points = [(*place, place[0] % 2) for place in places]
    pairs_df = find_pairs_within_radius(
        make_df(spark, f"{POINTS_SCHEMA}, club int", points),
        "id",
        1.0,
        sharing=["club"],
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[3] == b[3] and reference_haversine_km(a, b) <= 1
    ]
    assert row_multiset(pairs_df, "left_id", "right_id") == row_multiset(expected)
    assert "Cartesian" not in get_physical_plan(
        pairs_df
    ) and "NestedLoop" not in get_physical_plan(pairs_df)
