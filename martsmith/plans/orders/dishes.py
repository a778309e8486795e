"""Top-selling products and per-user product recommendations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from martsmith.functions.times import month_start, timestamp_literal
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.ordered import OrderedGroups
from martsmith.operators.skew import lookup_join
from martsmith.parallel import run_concurrently
from martsmith.sources.scratch import materialize

# Pseudo-count for the global ranking: it carries the same weight as a restaurant the user ordered from once.
GLOBAL_POPULARITY_WEIGHT = 1


def rank_top_products(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each restaurant's most ordered products per month from enriched orders, excluding cancellations."""
    items = orders.where("status != 'CANCELLED'").selectExpr(
        "restaurant_id",
        f"{month_start('order_dt')} AS month",
        "order_id",
        "inline(products)",
    )
    product_counts = aggregate_by(
        items,
        ["restaurant_id", "month", "id", "name"],
        order_cnt="count(DISTINCT order_id)",
    )
    # For a top-N window, Spark applies the per-group limit before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY restaurant_id, month ORDER BY order_cnt DESC, id) AS place"
    ranked = product_counts.selectExpr(
        "restaurant_id",
        "month",
        rank_expr,
        "id AS product_id",
        "name AS product_name",
        "order_cnt",
    )
    return ranked.where(f"place <= {top_n}")


def recommend_products(
    orders: DataFrame, training_cutoff: datetime, top_n: int = 10
) -> DataFrame:
    """Recommend the top products each user has not yet ordered, based on raw ``orders`` before ``training_cutoff``.

    Users mostly reorder from restaurants they know. Products are ranked by popularity (the share of customers
    who ordered them), both per restaurant and globally. A product's score is its popularity in a ranking
    times the user's affinity for that ranking. Reading each ranking to a depth of ``top_n`` plus the number
    of products the user has already ordered gives the exact top N without scoring every product.
    """
    training_orders = orders.where(
        f"status != 'CANCELLED' AND order_dt < {timestamp_literal(training_cutoff)}"
    )
    items = training_orders.selectExpr(
        "user_id", "restaurant_id", "order_id", "explode(items.id) AS product_id"
    )
    items = materialize(items, "items")
    items_by_ranking = with_columns(
        items, chart="explode(array(concat('restaurant ', restaurant_id), 'overall'))"
    )
    rankings, order_counts = run_concurrently(
        orders.sparkSession,
        lambda: _rank_products_by_popularity(items_by_ranking),
        lambda: _count_user_orders(items_by_ranking),
    )

    purchased = items.select("user_id", "product_id").distinct()
    user_stats = order_counts.where("chart = 'overall'").selectExpr(
        "user_id", "orders AS all_orders"
    )
    user_stats = user_stats.join(
        aggregate_by(purchased, ["user_id"], dishes_had="count(*)"), "user_id"
    )
    ranking_stats = aggregate_by(rankings, ["chart"], dishes="count(*)")
    ranking_stats = ranking_stats.join(
        aggregate_by(order_counts, ["chart"], guests="count(*)"), "chart"
    )

    affinity_expr = f"if(chart = 'overall', {GLOBAL_POPULARITY_WEIGHT}, orders) / (all_orders + {GLOBAL_POPULARITY_WEIGHT})"
    candidate_positions = lookup_join(
        lookup_join(order_counts, user_stats, ["user_id"]),
        ranking_stats,
        ["chart"],
        counted_in=order_counts,
    ).selectExpr(
        "user_id",
        "chart",
        f"{affinity_expr} / (guests + 1) AS per_diner",
        f"explode(sequence(1L, least(dishes, dishes_had + {top_n}))) AS position",
    )
    candidates = lookup_join(candidate_positions, rankings, ["chart", "position"])
    scored = aggregate_by(
        candidates, ["user_id", "product_id"], score="max(per_diner * diners)"
    )
    unpurchased = scored.join(purchased, ["user_id", "product_id"], "left_anti")
    rank_expr = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS place"
    return unpurchased.selectExpr("user_id", rank_expr, "product_id", "score").where(
        f"place <= {top_n}"
    )


def _rank_products_by_popularity(items: DataFrame) -> DataFrame:
    """Rank products within each ``chart`` by distinct customer count (``diners``), adding a 1-based ``position``."""
    customer_counts = aggregate_by(
        items, ["chart", "product_id"], diners="count(DISTINCT user_id)"
    )
    ranking = OrderedGroups.of(
        with_columns(customer_counts, descending="-diners"),
        ["chart"],
        ["descending", "product_id"],
    )
    return materialize(
        ranking.with_sums(running={"position": "1"}).rows.drop("descending"), "charts"
    )


def _count_user_orders(items: DataFrame) -> DataFrame:
    return materialize(
        aggregate_by(items, ["chart", "user_id"], orders="count(DISTINCT order_id)"),
        "visits",
    )
