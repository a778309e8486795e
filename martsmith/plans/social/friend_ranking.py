"""Rank each user's friend candidates by how likely the pair is to start messaging.

The model is trained on a historical snapshot. Training examples are pairs of users who, as of a cutoff date, were
near each other and had never exchanged a message, labelled by whether they did so later. All features are computed
from events before the cutoff.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.sphere import EARTH_RADIUS_KM, haversine_km
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.learning import LogisticModel
from martsmith.operators.ordered import OrderedGroups
from martsmith.operators.skew import fan_out_join, lookup_join
from martsmith.operators.spatial import find_pairs_within_radius
from martsmith.parallel import run_concurrently
from martsmith.plans.social.contacts import (
    USER_PAIR_KEYS,
    build_contact_edges,
    count_pair_messages,
)
from martsmith.plans.social.events import Cities
from martsmith.plans.social.friends import (
    DEFAULT_RADIUS_KM,
    get_latest_positions,
    find_friend_candidates,
)
from martsmith.sources.scratch import materialize

MAX_NEGATIVE_SAMPLES = 10_000_000

FEATURES = {
    "zone": "string(least(left_zone_id, right_zone_id))",
    "shared_channels": "log1p(shared_channels)",
    "distance": "distance_km",
    "common_contacts": "log1p(common_contacts)",
    "fewer_contacts": "log1p(least(left_contacts, right_contacts))",
    "more_contacts": "log1p(greatest(left_contacts, right_contacts))",
    "fewer_messages": "log1p(least(left_sent, right_sent))",
    "more_messages": "log1p(greatest(left_sent, right_sent))",
}


class _NetworkSnapshot:
    """User positions and the contact graph derived from a set of events."""

    def __init__(self, events: DataFrame, cities: Cities):
        self.edges = materialize(
            build_contact_edges(events).select("user_id", "contact_id", "sent"),
            "contacts",
        )
        activity = aggregate_by(
            self.edges, ["user_id"], contacts="count(*)", sent="sum(sent)"
        )
        users = cities.with_zone(get_latest_positions(events).drop("datetime")).join(
            activity, "user_id", "left"
        )
        self.users = materialize(users.fillna(0, ["contacts", "sent"]), "users")

    def with_users(self, pairs: DataFrame) -> DataFrame:
        """Add both users' positions and activity, and the distance between them."""
        for side in ("left", "right"):
            user_cols = (
                f"{name} AS {side}_{name}"
                for name in ("lat", "lon", "zone_id", "contacts", "sent")
            )
            pairs = lookup_join(
                pairs,
                self.users.selectExpr(f"user_id AS user_{side}", *user_cols),
                [f"user_{side}"],
            )
        return with_columns(
            pairs,
            distance_km=haversine_km("left_lat", "left_lon", "right_lat", "right_lon"),
        )

    def with_common_contacts(self, pairs: DataFrame) -> DataFrame:
        """Count common contacts, expanding only the shorter contact list to limit fan-out from high-degree users."""
        pairs = materialize(pairs, "pairs")
        left_has_fewer = "left_contacts <= right_contacts"
        oriented_pairs = pairs.selectExpr(
            *USER_PAIR_KEYS,
            f"if({left_has_fewer}, user_left, user_right) AS user_id",
            f"if({left_has_fewer}, user_right, user_left) AS other",
        )
        expanded = fan_out_join(
            oriented_pairs, self.edges.select("user_id", "contact_id"), ["user_id"]
        )
        common = lookup_join(
            expanded,
            self.edges.selectExpr("user_id AS other", "contact_id"),
            ["other", "contact_id"],
        )
        counts = aggregate_by(common, USER_PAIR_KEYS, common_contacts="count(*)")
        return pairs.join(counts, USER_PAIR_KEYS, "left").fillna(0, ["common_contacts"])


def rank_friend_candidates(
    events: DataFrame,
    cities: Cities,
    cut_off: date | None = None,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Return each candidate pair in both directions, with a ``score`` from 0 to 1 and a 1-based rank (``place``).

    ``cut_off`` defaults to a third of the way through the events' date range. Ties in score, such as when the
    training set is empty, are broken by common contacts, shared channels and distance.
    """

    def build_candidate_features() -> DataFrame:
        network = _NetworkSnapshot(events, cities)
        return network.with_common_contacts(
            network.with_users(find_friend_candidates(events, network.users, radius_km))
        )

    def train_model() -> LogisticModel:
        training_set = build_training_set(
            events, cities, cut_off or _get_default_cutoff(events), radius_km
        )
        return LogisticModel.fit(training_set, "wrote", FEATURES)

    model, candidates = run_concurrently(
        events.sparkSession, train_model, build_candidate_features
    )
    feature_cols = ["distance_km", "shared_channels", "common_contacts"]
    directed_pairs = model.with_probability(candidates, "score").selectExpr(
        "stack(2, user_left, user_right, user_right, user_left) AS (user_id, candidate_id)",
        "score",
        *feature_cols,
        "struct(-score, -common_contacts, -shared_channels, distance_km) AS preference",
    )
    ranked = OrderedGroups.of(
        directed_pairs, ["user_id"], ["preference", "candidate_id"]
    ).with_sums(running={"place": "1"})
    return ranked.rows.selectExpr(
        "user_id", "cast(place AS int) AS place", "candidate_id", "score", *feature_cols
    )


def build_training_set(
    events: DataFrame,
    cities: Cities,
    cut_off: date,
    radius_km: float = DEFAULT_RADIUS_KM,
    max_negatives: int = MAX_NEGATIVE_SAMPLES,
) -> DataFrame:
    """Return nearby pairs with no contact before ``cut_off``, with point-in-time features and the ``wrote`` label.

    If there are more than about ``max_negatives`` pairs, negatives are downsampled by hashing users into buckets and
    pairing them only within a bucket. This shifts all scores alike and does not affect the ranking.
    """
    feature_events = events.where(f"date < DATE '{cut_off}'")
    label_events = events.where(f"date >= DATE '{cut_off}'")
    network = _NetworkSnapshot(feature_events, cities)
    cell_size_deg = 2 * math.degrees(radius_km / EARTH_RADIUS_KM)
    cell_counts = network.users.groupBy(
        F.floor(F.col("lat") / cell_size_deg), F.floor(F.col("lon") / cell_size_deg)
    ).count()
    (num_buckets,) = cell_counts.selectExpr(
        f"greatest(1, ceil(sum(pow(count, 2)) / {2 * max_negatives}))"
    ).first()
    bucketed_users = with_columns(
        network.users, lot=f"pmod(xxhash64(user_id), {num_buckets})"
    )
    nearby_pairs = find_pairs_within_radius(
        bucketed_users, "user_id", radius_km, sharing=["lot"]
    ).selectExpr("left_id", "right_id", "0")

    positive_pairs = count_pair_messages(label_events).selectExpr(
        *USER_PAIR_KEYS, "1 AS wrote"
    )
    labels = aggregate_by(
        positive_pairs.union(nearby_pairs), USER_PAIR_KEYS, wrote="max(wrote)"
    )
    unconnected_pairs = network.with_users(
        labels.join(count_pair_messages(feature_events), USER_PAIR_KEYS, "left_anti")
    )
    channel_counts = find_friend_candidates(
        feature_events, network.users, radius_km
    ).select(*USER_PAIR_KEYS, "shared_channels")
    examples = unconnected_pairs.where(f"distance_km <= {radius_km}").join(
        channel_counts, USER_PAIR_KEYS, "left"
    )
    return network.with_common_contacts(examples.fillna(0, ["shared_channels"]))


def _get_default_cutoff(events: DataFrame) -> date:
    min_date, max_date = events.selectExpr("min(date)", "max(date)").first()
    return min_date + (max_date - min_date) // 3 if min_date else date.today()
