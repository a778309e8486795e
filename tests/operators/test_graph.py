import random
from itertools import pairwise
from unittest import mock

from martsmith.operators.graph import connected_components, trace_to_roots
from tests.building import row_multiset, make_df, override_conf


def test_connected_components_of_long_path_star_and_ring(spark, either_plan):
    nodes = random.Random(4).sample(range(-5000, 5000), 420)
    path = nodes[:300]
    star = nodes[300:400]
    ring = nodes[400:]
    edges = [
        *pairwise(path),
        *((leaf, max(star)) for leaf in star),
        *pairwise([*ring, ring[0]]),
        *pairwise(ring[::-1]),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (9999, 9999), (9998, None)])
    )
    assert row_multiset(components_df) == row_multiset(
        [
            (node, min(component))
            for component in (path, star, ring)
            for node in component
        ]
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).count() == 0


def test_finds_roots_at_any_depth_and_returns_null_for_cycles(spark, either_plan):
    node_ids = random.Random(5).sample(range(2**60, 2**60 + 1000), 70)
    chain = [("chain", node, parent) for parent, node in pairwise([None, *node_ids])]
    star = [("fan", node, 5 if node != 5 else None) for node in range(40)]
    ring = [
        ("ring", node, parent) for parent, node in pairwise([node_ids[30], *node_ids])
    ]
    cycles = [*ring, ("loop", 0, 0), ("loop", 1, 0)]
    traced_df = trace_to_roots(
        make_df(
            spark, "tree string, node bigint, parent bigint", chain + star + cycles
        ),
        ["tree"],
    )
    assert row_multiset(traced_df) == row_multiset(
        [("chain", node, node_ids[0], depth) for depth, node in enumerate(node_ids)]
        + [("fan", node, 5, int(node != 5)) for node in range(40)]
        + [(tree, node, None, None) for tree, node, _ in cycles]
    )


def test_handles_multiple_blocks_per_task(spark):
    nodes_df = make_df(
        spark,
        "node bigint, parent bigint",
        [(node, node - 1 if node else None) for node in range(40)],
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    with mock.patch("martsmith.operators.graph.BLOCK_ROWS", 15), override_conf(
        spark, small_batch_conf
    ):
        assert row_multiset(trace_to_roots(nodes_df)) == row_multiset(
            [(node, 0, node) for node in range(40)]
        )
        assert row_multiset(
            connected_components(nodes_df.toDF("a", "b")), "component"
        ) == {(0,): 40}
