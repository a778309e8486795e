import pytest

from martsmith.operators import audit
from tests.building import row_multiset, make_df


@pytest.fixture
def orders(spark):
    return make_df(
        spark,
        "id int, user int, cost int",
        [(1, 1, 5), (2, 9, -1), (2, 9, None), (3, None, -2)],
    )


def test_reports_row_for_each_violated_rule(orders):
    violations_df = audit.find_violations(
        orders,
        "id",
        {"negative": "cost < 0", "anonymous": "user IS NULL", "dear": "cost > 9"},
    )
    assert row_multiset(violations_df) == row_multiset(
        [("negative", 2), ("negative", 3), ("anonymous", 3)]
    )


def test_enforce_constraints_raises_with_violation_counts(spark, orders):
    with pytest.raises(audit.ConstraintError) as exc_info:
        audit.enforce_constraints(
            [
                audit.count_violations(
                    orders, {"negative": "cost < 0", "dear": "cost > 9"}
                ),
                audit.count_duplicate_keys("repeated", orders, ["id"]),
                audit.count_foreign_key_violations(
                    orders, {"user": make_df(spark, "user int", [(1,), (1,), (None,)])}
                ),
            ]
        )
    assert exc_info.value.violations == {
        "negative": 2,
        "repeated": 1,
        "repeated user": 1,
        "unknown user": 3,
    }


def test_empty_table_has_no_violations(orders):
    counts_df = audit.count_violations(orders.limit(0), {"negative": "cost < 0"})
    assert row_multiset(counts_df) == row_multiset([("negative", 0)])
    audit.enforce_constraints([counts_df])
