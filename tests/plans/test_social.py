import random
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from martsmith.operators.audit import ConstraintError
from martsmith.plans.social import jobs, sql, travel, zones
from martsmith.plans.social.city_files import read_city_files
from martsmith.plans.social.events import Cities, materialize_events_with_zone
from martsmith.plans.social.friend_ranking import build_training_set
from martsmith.plans.social.friends import build_friend_recommendations
from martsmith.plans.social.marts import EVENT_FIELDS
from martsmith.sources.raw import read_raw
from tests.building import (
    ts,
    row_multiset,
    force_last_batch_replay,
    split_round_robin,
    get_physical_plan,
    capture_write_plans,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

CITIES = [
    (1, "Alm", 50.0, 10.0, "Europe/Berlin"),
    (2, "Bay", -17.0, 179.99, "Pacific/Fiji"),
]
ALM, BAY = (50.0, 10.0), (-17.0, -179.99)


def make_message(sender, day: str, coords=ALM, **fields) -> dict:
    event = {
        "message_from": sender,
        "message_ts": ts(day),
        "datetime": f"{day} 00:00:00",
        **fields,
    }
    return {
        "event": event,
        "event_type": "message",
        "lat": coords[0],
        "lon": coords[1],
        "date": date.fromisoformat(day),
    }


def make_subscription(user, channel) -> dict:
    event = {"user": user, "subscription_channel": channel}
    return {"event": event, "event_type": "subscription", "date": date(2022, 1, 1)}


@pytest.fixture
def lake(sources):
    sources.add("geo_cities", CITIES)
    return sources


def read_events_and_cities(spark, lake):
    return read_raw(spark, lake.dir, "geo_events"), Cities(
        read_raw(spark, lake.dir, "geo_cities")
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.geo_nearest_city, sql.GEO_NEAREST_CITY),
        (jobs.geo_user_stays, sql.GEO_USER_STAYS),
        (jobs.geo_travel_flows, sql.GEO_TRAVEL_FLOWS),
        (jobs.geo_user_mart, sql.GEO_USER_MART),
        (jobs.geo_zone_mart, sql.GEO_ZONE_MART),
        (jobs.geo_friend_recommendations, sql.GEO_FRIEND_RECOMMENDATIONS),
        (jobs.geo_daily_run, sql.GEO_DAILY_RUN),
        (jobs.geo_contact_edges, sql.GEO_CONTACT_EDGES),
        (jobs.geo_contact_circles, sql.GEO_CONTACT_CIRCLES),
        (jobs.geo_activity_hotspots, sql.GEO_ACTIVITY_HOTSPOTS),
        (jobs.geo_events_ods, sql.GEO_EVENTS_ODS),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_user_mart_matches_sql_when_senders_are_split_across_tasks(
    spark, data_dir, tiny_tasks
):
    assert_matches_sql(jobs.geo_user_mart(spark, data_dir), data_dir, sql.GEO_USER_MART)


def test_stays_push_down_message_filter_and_prune_text_column(spark, data_dir):
    stays_df = jobs.geo_user_stays(spark, data_dir)
    assert "EqualTo(event_type,message)" in get_physical_plan(
        stays_df
    ) and "message:string" not in get_physical_plan(stays_df)
    assert get_physical_plan(stays_df).count("Exchange") == 1


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.geo_zone_activity_stream, sql.GEO_ZONE_ACTIVITY),
        (jobs.geo_user_location_stream, sql.GEO_USER_LOCATIONS),
    ],
)
def test_stream_handles_out_of_order_events_restart_and_replay(
    spark, data_dir, sources, warehouse, job, statement
):
    sources.copy(data_dir, "geo_cities")
    for batch in split_round_robin(data_dir, "geo_events", 2):
        sources.add("geo_events", batch)
        result_df = job(spark, sources.dir, warehouse.root)
        force_last_batch_replay(warehouse)
    assert_matches_sql(result_df, data_dir, statement)


def test_events_ods_is_partitioned_by_type_and_date_and_overwritten_on_rerun(
    spark, lake, warehouse
):
    lake.add(
        "geo_events",
        [
            make_message(1, "2022-01-01"),
            make_message(1, "2022-01-01"),
            {"date": date(2022, 1, 2)},
        ],
    )
    for _ in range(2):
        assert_matches_sql(
            jobs.geo_events_ods(spark, lake.dir, warehouse.root),
            lake.dir,
            sql.GEO_EVENTS_ODS,
        )
    assert Path(
        warehouse.path("social/events/event_type=message/date=2022-01-01")
    ).is_dir()


def test_home_city_is_latest_completed_stay_over_27_days(spark, lake):
    lake.add(
        "geo_events",
        [
            *(
                make_message(1, day, coords)
                for day, coords in [
                    ("2022-01-01", ALM),
                    ("2022-01-29", BAY),
                    ("2022-02-25", ALM),
                ]
            ),
            make_message(1, "2022-04-01", (999.0, 999.0)),
            make_message(2, "2022-01-01"),
            make_message(2, "2022-05-01", datetime="n/a"),
        ],
    )
    assert sorted(map(tuple, jobs.geo_user_mart(spark, lake.dir).collect())) == [
        (1, "Alm", "Alm", 3, ["Alm", "Bay", "Alm"], ts("2022-02-25 01:00")),
        (2, "Alm", None, 1, ["Alm"], None),
    ]
    as_of_june_df = travel.build_user_mart(
        *read_events_and_cities(spark, lake), open_until=date(2022, 6, 1)
    )
    assert row_multiset(as_of_june_df, "home_city") == {("Alm",): 2}


def test_week_spanning_two_months_has_full_count_in_both_rows(spark, lake):
    lake.add(
        "geo_events",
        [
            make_message(1, "2022-01-31"),
            make_message(1, "2022-02-01"),
            make_message(1, "2022-02-01"),
        ],
    )
    columns = ("month(month)", "week_message", "month_message", "week_user")
    assert row_multiset(jobs.geo_zone_mart(spark, lake.dir), *columns) == row_multiset(
        [(1, 3, 1, 1), (2, 3, 2, None)]
    )
    zero_filled_df = zones.build_zone_mart(
        *read_events_and_cities(spark, lake), no_registrations=0
    )
    assert row_multiset(zero_filled_df, "week_user") == row_multiset([(1,), (0,)])


def test_recommendations_require_shared_channel_proximity_and_no_prior_contact(
    spark, lake
):
    west = (-17.0, 179.998)
    east = (-17.0, -179.998)
    far = (-17.0, -179.98)
    coords_by_user = {1: west, 2: east, 3: east, 4: east, 5: far}
    events = [
        make_message(user, "2022-01-05", coords)
        for user, coords in coords_by_user.items()
    ]
    events += [
        make_subscription(user, channel)
        for user in (1, 2, 3, 5)
        for channel in (7, 7, 8)
    ] + [make_subscription(4, 9)]
    events += [
        make_message(3, "2022-01-09", (None, None), message_to=2),
        make_message(5, "2022-01-01", east),
    ]
    lake.add("geo_events", events)
    recommendations_df = jobs.geo_friend_recommendations(spark, lake.dir)
    assert row_multiset(
        recommendations_df, "user_left", "user_right", "city"
    ) == row_multiset([(1, 2, "Bay"), (1, 3, "Bay")])


def test_candidate_pairs_are_computed_once_and_subscription_filter_is_pushed_down(
    spark, lake, tiny_tasks
):
    # The events with null and duplicate values are synthetic.
    events = [make_message(user, "2022-01-05") for user in (1, 1, 2, 3, 4, 5, None)]
    events += [
        make_subscription(user, channel)
        for user, channel in [(1, 7), (1, 7), (2, 7), (None, 7), (None, None)]
    ]
    events += [
        {**make_subscription(3, 7), "event_type": None},
        make_subscription(4, None),
        make_subscription(5, None),
    ]
    lake.add("geo_events", [*events, {"date": date(2022, 1, 2)}])
    with capture_write_plans(spark) as plans:
        recommendations_df = build_friend_recommendations(
            *read_events_and_cities(spark, lake), ts("2022-06-01")
        )

    assert row_multiset(
        recommendations_df, "user_left", "user_right", "city"
    ) == row_multiset([(1, 2, "Alm"), (1, 3, "Alm"), (2, 3, "Alm")])
    assert (
        "/followers-" not in get_physical_plan(recommendations_df)
        and sum("user_right" in plan for plan in plans) == 1
    )
    assert any("IsNotNull(event.subscription_channel)" in plan for plan in plans)


def test_no_recommendations_without_subscriptions(spark, lake, either_plan):
    lake.add("geo_events", [make_message(user, "2022-01-05") for user in (1, 2)])
    assert jobs.geo_friend_recommendations(spark, lake.dir).isEmpty()


def test_daily_run_is_idempotent_and_preserves_other_dates(spark, lake, warehouse):
    lake.add("geo_events", [make_message(1, "2022-01-01")])
    jobs.geo_user_mart(spark, lake.dir, warehouse.root, date(2022, 1, 1))
    lake.add("geo_events", [make_message(2, "2022-01-02")])
    jobs.geo_user_mart(spark, lake.dir, warehouse.root, date(2022, 1, 2))
    report_df = jobs.geo_daily_run(spark, lake.dir, warehouse.root, date(2022, 1, 2))
    assert row_multiset(report_df, "mart", "row_count") == row_multiset(
        [("users", 2), ("zones", 1), ("friends", 0)]
    )
    assert row_multiset(warehouse.read("social/users"), "day(date)") == {
        (1,): 1,
        (2,): 2,
    }


def test_materialized_events_yield_same_marts_without_repeating_zone_lookup_or_scan(
    spark, any_data_dir
):
    events_df = read_raw(spark, any_data_dir, "geo_events")
    cities = Cities(read_raw(spark, any_data_dir, "geo_cities"))
    zoned_df = materialize_events_with_zone(events_df, cities, EVENT_FIELDS)
    for build_mart in (travel.build_user_mart, zones.build_zone_mart):
        assert "geo_events" not in get_physical_plan(
            build_mart(zoned_df, cities)
        ) and "_shortlist" not in get_physical_plan(build_mart(zoned_df, cities))
    for build_mart in (
        travel.build_user_mart,
        zones.build_zone_mart,
        partial(build_friend_recommendations, processed_at=ts("2022-06-01")),
    ):
        assert_same_rows(
            *(
                build_mart(source_df, cities).toArrow().to_pylist()
                for source_df in (zoned_df, events_df)
            )
        )


def test_audience_estimates_are_within_tolerance_of_exact_counts(spark, any_data_dir):
    def index_by_period_and_zone(table) -> dict:
        return {
            (row["period_name"], row["period_start"], row["zone_id"]): row
            for row in table.to_pylist()
        }

    estimated = index_by_period_and_zone(
        jobs.geo_zone_audience_approx(spark, any_data_dir).toArrow()
    )
    exact = index_by_period_and_zone(run_sql(any_data_dir, sql.EXACT_ZONE_AUDIENCE))
    assert estimated.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimated[key]["event_count"] == expected["event_count"]
        assert estimated[key]["active_users"] == pytest.approx(
            expected["active_users"], rel=0.05, abs=2
        )


def test_heavy_senders_include_frequent_and_exclude_infrequent_senders(
    spark, any_data_dir
):
    heavy_senders = {
        (row.week, row.user_id): row
        for row in jobs.geo_heavy_senders_approx(spark, any_data_dir).collect()
    }
    for expected in run_sql(any_data_dir, sql.EXACT_WEEKLY_SENDERS).to_pylist():
        actual = heavy_senders.get((expected["week"], expected["user_id"]))
        weekly_total = expected["week_messages"]
        if actual is None:
            assert expected["messages"] < 0.01 * weekly_total
        else:
            assert (
                expected["messages"] >= 0.005 * weekly_total
                and actual.week_messages == weekly_total
            )
            assert (
                abs(actual.estimated_messages - expected["messages"])
                <= 0.005 * weekly_total
            )


def test_heavy_senders_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    events_df = spark.range(300_000).selectExpr(
        f"struct({sender_expr} AS message_from) AS event",
        "'message' AS event_type",
        "DATE '2022-01-03' AS date",
    )
    (heavy_sender,) = zones.find_heavy_senders(events_df).collect()
    assert (heavy_sender.user_id, heavy_sender.estimated_messages) == (
        -1,
        pytest.approx(3_000, abs=300),
    )


def test_ranking_lists_each_pair_in_both_directions_by_descending_score(
    spark, data_dir
):
    ranked_rows = sorted(jobs.friend_candidate_ranking(spark, data_dir).collect())
    recommendations = run_sql(data_dir, sql.GEO_FRIEND_RECOMMENDATIONS).to_pylist()
    pairs = [(row["user_left"], row["user_right"]) for row in recommendations]
    assert row_multiset(
        [(row.user_id, row.candidate_id) for row in ranked_rows]
    ) == row_multiset(pairs + [pair[::-1] for pair in pairs])
    for prev_row, row in zip(ranked_rows, ranked_rows[1:]):
        is_same_user = row.user_id == prev_row.user_id
        assert row.place == (
            prev_row.place + 1 if is_same_user else 1
        ) and 0 <= row.score <= (prev_row.score if is_same_user else 1)


def test_ranking_learns_that_mutual_contacts_predict_messaging(spark, lake):
    """In each geographic cluster, a user has two candidates. Only the one with a mutual contact is ever messaged."""
    rng, events = random.Random(5), []
    for cluster in range(60):
        (
            user,
            friend_of_friend,
            unrelated_candidate,
            mutual_contact,
            unrelated_contact,
        ) = range(5 * cluster, 5 * cluster + 5)
        for sender, receiver in (
            (user, mutual_contact),
            (friend_of_friend, mutual_contact),
            (unrelated_candidate, unrelated_contact),
        ):
            coords = (cluster + rng.uniform(0, 0.005), 10.0)
            events += [
                make_message(sender, "2022-01-01", coords, message_to=receiver),
                make_subscription(sender, 1),
            ]
        if cluster < 40:
            events.append(
                make_message(
                    user, "2022-03-01", (None, None), message_to=friend_of_friend
                )
            )
    lake.add("geo_events", events)
    ranked_df = jobs.friend_candidate_ranking(spark, lake.dir, cut_off=date(2022, 2, 1))
    holdout_df = ranked_df.where("user_id >= 200 AND user_id % 5 = 0")
    assert row_multiset(
        holdout_df, "place", "candidate_id - user_id", "score > 0.5"
    ) == {(1, 1, True): 20, (2, 2, False): 20}


def test_training_set_draws_both_labels_from_nearby_non_contacts_regardless_of_channels(
    spark, lake
):
    """Each user pair is far from all others. Users in the first four pairs are nearby and have no prior contact."""
    events, null_coords = [], (None, None)
    for pair in range(6):
        lat_offset = 0.1 if pair == 4 else 0.001
        events += [
            make_message(
                2 * pair + side, "2022-01-01", (pair + side * lat_offset, 10.0)
            )
            for side in (0, 1)
        ]
    events += [make_subscription(user, 1) for user in (0, 1, 2, 3)] + [
        make_message(10, "2022-01-02", null_coords, message_to=11)
    ]
    events += [
        make_message(user, "2022-03-01", null_coords, message_to=user + 1)
        for user in (0, 4, 8, 10)
    ]
    lake.add("geo_events", events)
    training_df = build_training_set(
        *read_events_and_cities(spark, lake), cut_off=date(2022, 2, 1)
    )
    assert row_multiset(
        training_df, "user_left", "shared_channels", "wrote"
    ) == row_multiset([(0, 1, 1), (2, 1, 0), (4, 0, 1), (6, 0, 0)])


def test_read_city_files_parses_both_formats_and_raises_on_malformed_line(
    spark, tmp_path
):
    paths = {"point": tmp_path / "point.csv", "comma": tmp_path / "comma.csv"}
    paths["point"].write_bytes(
        "id;city;lat;lng;timezone\n1; Orr's Ж;-33.5;151;Asia/Tokyo\n".encode()
    )
    paths["comma"].write_bytes(b"id;city;lat;lng\r2;Bay;-17,25;179,5")
    city_files = {name: str(path) for name, path in paths.items()}
    assert row_multiset(read_city_files(spark, city_files)) == row_multiset(
        [
            ("point", 1, " Orr's Ж", -33.5, 151.0, "Asia/Tokyo"),
            ("comma", 2, "Bay", -17.25, 179.5, None),
        ]
    )
    paths["comma"].write_bytes(b"id;city;lat;lng\r2;Bay;south;179,5")
    with pytest.raises(ConstraintError):
        read_city_files(spark, city_files)


def test_lake_pipeline_runs_from_raw_directory_and_city_file(spark, sources, tmp_path):
    messages = [
        make_message(1, "2022-01-01"),
        make_message(1, "2022-01-20"),
        make_message(1, "2022-03-01", BAY),
    ]
    sources.add(
        "geo_events",
        [
            *messages,
            make_message(2, "2022-03-01", BAY),
            make_subscription(1, 7),
            make_subscription(2, 7),
        ],
    )
    read_raw(spark, sources.dir, "geo_events").write.partitionBy("date").parquet(
        str(tmp_path / "raw")
    )
    lines = [
        ";".join(map(str, city)) for city in (*CITIES, (3, "Far", -80.0, 0.0, "UTC"))
    ]
    (tmp_path / "cities.csv").write_text("\n".join(["header", *lines]))
    report_df = jobs.geo_lake_run(
        spark, str(tmp_path / "raw"), str(tmp_path / "cities.csv")
    ).drop("zone_id", "timezone")
    assert row_multiset(report_df) == row_multiset(
        [("Alm", 2, 0, 0, 1, 0, 1, 0), ("Bay", 2, 0, 0, 1, 2, 0, 1), ("Far", *[0] * 7)]
    )


def test_trip_is_attributed_to_arrival_month(spark, lake):
    itinerary = [
        ("2022-01-31", ALM),
        ("2022-02-01", BAY),
        ("2022-02-01", BAY),
        ("2022-02-02", ALM),
        ("2022-02-03", BAY),
    ]
    lake.add(
        "geo_events",
        [
            *(make_message(1, *stop) for stop in itinerary),
            *(make_message(2, *stop) for stop in itinerary[:2]),
        ],
    )
    february = date(2022, 2, 1)
    assert row_multiset(jobs.geo_travel_flows(spark, lake.dir)) == row_multiset(
        [(february, 1, 2, 3, 2), (february, 2, 1, 1, 1)]
    )


def test_contact_edges_are_symmetric_and_exclude_self_loops(spark, lake):
    messages = [(1, 2, 1), (1, 2, 1), (2, 1, 5), (1, 3, 2), (1, 1, 9), (1, None, 9)]
    lake.add(
        "geo_events",
        [
            make_message(sender, f"2022-01-0{day}", message_to=receiver)
            for sender, receiver, day in messages
        ],
    )
    edges = row_multiset(
        jobs.geo_contact_edges(spark, lake.dir),
        "user_id",
        "contact_id",
        "sent",
        "received",
        "day(last_date)",
    )
    assert edges == row_multiset(
        [(1, 2, 2, 1, 5), (2, 1, 1, 2, 5), (1, 3, 1, 0, 2), (3, 1, 0, 1, 2)]
    )


def test_hotspot_spans_antimeridian_but_not_sparse_cells(spark, lake):
    counts_by_coords = {
        (0.005, -0.005): 20,
        (0.015, 0.005): 21,
        (0.015, 0.015): 19,
        (0.015, 0.025): 20,
    }
    counts_by_coords |= {(5.005, 179.995): 20, (5.005, -179.995): 20}
    lake.add(
        "geo_events",
        [
            make_message(1, "2022-01-01", coords)
            for coords, count in counts_by_coords.items()
            for _ in range(count)
        ],
    )
    assert row_multiset(jobs.geo_activity_hotspots(spark, lake.dir)) == row_multiset(
        [
            (0, 35_999, 20, 0, 35_999, 2, 41),
            (1, 0, 21, 0, 35_999, 2, 41),
            (1, 2, 20, 1, 2, 1, 20),
            (500, 17_999, 20, 500, 17_999, 2, 40),
            (500, 18_000, 20, 500, 17_999, 2, 40),
        ]
    )
