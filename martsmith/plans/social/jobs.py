"""Job entry points for the social data lake. They read ``geo_events`` and ``geo_cities`` from ``data_dir``."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans import DEFAULT_RUN_DATE
from martsmith.plans.social import contacts, friends, streams, travel, zones
from martsmith.plans.social.city_files import read_city_files
from martsmith.plans.social.events import Cities, flatten_events, with_nearest_city
from martsmith.plans.social.friend_ranking import rank_friend_candidates
from martsmith.plans.social.hotspots import find_hotspots
from martsmith.plans.social.marts import build_city_report, publish_marts
from martsmith.sources.layout import TableLayout
from martsmith.sources.raw import SCHEMAS, read_raw, stream_raw
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.runner import StreamOptions


def geo_events_ods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite all raw events partitioned by type and date, so that downstream jobs can prune partitions."""
    return flatten_events(
        _repartition_events(
            _read_events(spark, data_dir), Warehouse(spark, warehouse_dir)
        )
    )


def geo_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its nearest city, that city's time zone and the distance in kilometres."""
    return with_nearest_city(_read_events(spark, data_dir), _cities(spark, data_dir))


def geo_user_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's successive city stays and their durations."""
    return travel.compute_stays(_read_events(spark, data_dir), _cities(spark, data_dir))


def geo_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips by origin and destination city."""
    return travel.compute_travel_flows(
        _read_events(spark, data_dir), _cities(spark, data_dir)
    )


def geo_user_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish each sender's current city, home city, travel history and local time for the run date."""
    mart = travel.build_user_mart(
        _read_events(spark, data_dir), _cities(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).publish("social/users", run_date, mart)


def geo_zone_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish each city's weekly and monthly activity and registrations for the run date."""
    mart = zones.build_zone_mart(
        _read_events(spark, data_dir), _cities(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).publish("social/zones", run_date, mart)


def geo_friend_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Publish friend recommendations for the run date. ``processed_at`` defaults to the start of that day."""
    processed_at = processed_at or datetime.combine(run_date, time.min)
    mart = friends.build_friend_recommendations(
        _read_events(spark, data_dir), _cities(spark, data_dir), processed_at
    )
    return Warehouse(spark, warehouse_dir).publish("social/friends", run_date, mart)


def geo_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the user, zone and friend marts for a run date, and return their row and distinct id counts.

    Each mart overwrites its own directory, so an interrupted run can safely be rerun.
    """
    marts = publish_marts(
        _read_events(spark, data_dir),
        _cities(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        run_date,
    )
    mart_counts = (
        marts[name].selectExpr(
            f"'{name}' AS mart",
            f"DATE '{run_date}' AS run_date",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_ids",
        )
        for name, key in (
            ("users", "user_id"),
            ("zones", "zone_id"),
            ("friends", "user_left"),
        )
    )
    return reduce(DataFrame.unionByName, mart_counts)


def geo_lake_run(
    spark: SparkSession,
    data_dir: str,
    city_file: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Repartition raw events from the ``date=`` partitions of ``data_dir``, publish marts, and return a city report.

    ``city_file`` is semicolon-delimited, uses a point as the decimal separator, and includes time zones.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cities = read_city_files(spark, {"point": city_file})
    ods_events = _repartition_events(
        spark.read.schema(SCHEMAS["geo_events"]).parquet(data_dir), warehouse
    )
    return build_city_report(
        cities, publish_marts(ods_events, Cities(cities), warehouse, run_date)
    )


def friend_candidate_ranking(
    spark: SparkSession, data_dir: str, cut_off: date | None = None
) -> DataFrame:
    """Rank each user's friend candidates, most likely first, using a model trained on outcomes since ``cut_off``."""
    return rank_friend_candidates(
        _read_events(spark, data_dir), _cities(spark, data_dir), cut_off
    )


def geo_contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an edge in each direction for every pair of users who have exchanged messages."""
    return contacts.build_contact_edges(_read_events(spark, data_dir))


def geo_contact_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph of reciprocal contacts."""
    return contacts.find_contact_components(_read_events(spark, data_dir))


def geo_activity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense grid cells, grouped into contiguous hotspots."""
    return find_hotspots(_read_events(spark, data_dir))


def geo_zone_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users per city, by week and by month."""
    return zones.estimate_zone_audience(
        _read_events(spark, data_dir), _cities(spark, data_dir)
    )


def geo_heavy_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders who account for roughly 1% or more of a week's messages."""
    return zones.find_heavy_senders(_read_events(spark, data_dir))


def geo_zone_activity_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Incrementally update the weekly event counts per city from new event files."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = stream_raw(spark, data_dir, "geo_events", batch_bytes)
    streams.stream_zone_activity(events, _cities(spark, data_dir), warehouse)
    return warehouse.read(streams.ZONE_ACTIVITY)


def geo_user_location_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Incrementally update each user's latest position and city from new event files."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = stream_raw(spark, data_dir, "geo_events", batch_bytes)
    streams.stream_user_locations(events, _cities(spark, data_dir), warehouse)
    return warehouse.read(streams.USER_LOCATIONS)


def _repartition_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.refresh(
        "social/events",
        events,
        TableLayout(partition_by=["event_type", "date"]).fitted_to(events),
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "geo_events")


def _cities(spark: SparkSession, data_dir: str) -> Cities:
    return Cities(read_raw(spark, data_dir, "geo_cities"))
