from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from martsmith.operators.audit import ConstraintError
from martsmith.plans.rfm import jobs, scores, sql
from tests.building import ts, row_multiset, make_df
from tests.comparison import assert_matches_sql


def order(order_id: int, user: int, cost: int) -> tuple:
    return order_id, ts("2022-01-01"), user, Decimal(cost), Decimal(cost), Decimal(0)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.rfm_segments_closed, sql.RFM_SEGMENTS_CLOSED),
        (jobs.customer_spend_rank, sql.CUSTOMER_SPEND_RANK),
        (jobs.shop_orders_audit, sql.SHOP_ORDERS_AUDIT),
    ],
)
def test_job_matches_sql(spark, data_dir, either_plan, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_orders_with_latest_status_are_registered_as_view(spark, data_dir):
    jobs.orders_latest_status(spark, data_dir)
    assert_matches_sql(
        spark.sql("SELECT * FROM analysis_orders"), data_dir, sql.ORDERS_LATEST_STATUS
    )


def test_segments_match_sql_and_score_tables(spark, data_dir, warehouse):
    segments = jobs.rfm_segments(spark, data_dir, warehouse.root)
    assert_matches_sql(segments, data_dir, sql.RFM_SEGMENTS)
    for name in scores.METRICS:
        assert row_multiset(warehouse.read(f"rfm/{name}")) == row_multiset(
            segments, "user_id", name
        )


def test_segment_validation_detects_duplicates_and_invalid_scores(spark):
    df = make_df(
        spark,
        "user_id int, recency int, frequency int, monetary int",
        [(1, 1, 6, 5), (1, 1, 1, None)],
    )
    with pytest.raises(ConstraintError) as exc_info:
        scores.validate_segments(df)
    assert len(exc_info.value.violations) == 3


def test_approximate_scores_are_close_to_exact_quintiles_and_preserve_ties(
    spark, any_data_dir
):
    result = jobs.rfm_scores_approx(spark, any_data_dir)
    assert_matches_sql(
        result, any_data_dir, sql.CLOSED_ORDER_TOTALS, tuple(scores.METRICS)
    )
    for score_column, metric_column in zip(
        scores.METRICS, ("last_order_ts", "order_count", "total_cost")
    ):
        values, actual_scores = zip(
            *sorted(result.select(metric_column, score_column).collect())
        )
        assert list(actual_scores) == sorted(actual_scores) and len(
            set(zip(values, actual_scores))
        ) == len(set(values))
        for value, score in zip(values, actual_scores):
            assert bisect_left(values, value) / len(values) <= score / 5 + 0.01
            assert bisect_right(values, value) / len(values) >= (score - 1) / 5 - 0.01


def test_five_clusters_explain_most_of_the_variance(spark, data_dir):
    customers = jobs.rfm_clusters(spark, data_dir).toArrow().to_pandas()
    log_spend = np.log1p(customers.total_cost.astype(float).clip(lower=0))
    features = np.column_stack(
        [customers.recency_days, np.log(customers.order_count), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[customers.cluster == cluster_id] for cluster_id in range(1, 6)]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.35 * (features**2).sum()
    )
    assert (
        all(len(cluster) for cluster in clusters)
        and log_spend.groupby(customers.cluster).mean().idxmax() == 5
    )


def test_identical_customers_share_one_cluster(spark, sources):
    sources.add("shop_orders", [order(user, user, -5) for user in range(3)])
    assert row_multiset(
        jobs.rfm_clusters(spark, sources.dir), "recency_days", "cluster"
    ) == {(151, 1): 3}


def test_revenue_share_is_null_when_total_revenue_is_zero(spark, sources):
    sources.add("shop_orders", [order(1, 8, -10), order(2, 7, 5), order(3, 6, 5)])
    ranking = row_multiset(
        jobs.customer_spend_rank(spark, sources.dir).drop("total_cost")
    )
    assert ranking == row_multiset([(6, 1, 5, None), (7, 2, 10, None), (8, 3, 0, None)])


def test_audit_reports_every_rule_violation_per_row(spark, sources):
    noon = ts("2022-01-01 12:00")
    amounts_by_order = {
        2: (Decimal(-1), None, Decimal(0)),
        3: (Decimal(5), Decimal(3), Decimal(1)),
    }
    sources.add(
        "shop_orders",
        [
            order(1, 1, 5),
            *(
                (order_id, noon, 1, *amounts)
                for order_id, amounts in amounts_by_order.items()
            ),
        ],
    )
    status_changes = [
        (1, 1, 4, noon),
        (2, 1, 4, noon),
        (3, 2, 6, None),
        (4, 2, 6, None),
        (5, None, 1, noon),
    ]
    sources.add("order_status_log", status_changes)
    assert row_multiset(
        jobs.shop_orders_audit(spark, sources.dir), "rule", "row_id"
    ) == row_multiset(
        [
            ("null_amount", 2),
            ("negative_amount", 2),
            ("cost_mismatch", 3),
            ("no_log", 3),
            ("repeated_change", 2),
        ]
        + [
            ("unknown_status", 3),
            ("null_time", 3),
            ("unknown_status", 4),
            ("null_time", 4),
            ("unknown_order", 5),
        ]
    )


def test_invalid_segments_do_not_overwrite_published_segments(
    spark, sources, warehouse, monkeypatch
):
    sources.add("shop_orders", [order(1, 1, 5)])
    sources.add("order_status_log", [(1, 1, 4, ts("2022-01-01"))])
    published = row_multiset(jobs.rfm_segments(spark, sources.dir, warehouse.root))
    out_of_range = warehouse.read("rfm/segments").selectExpr(
        "user_id", "9 AS recency", "frequency", "monetary"
    )
    monkeypatch.setattr(scores, "scores_by_status", lambda *_, **__: out_of_range)
    with pytest.raises(ConstraintError):
        jobs.rfm_segments(spark, sources.dir, warehouse.root)
    assert row_multiset(warehouse.read("rfm/segments")) == published
