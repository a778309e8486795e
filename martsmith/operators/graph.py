"""Connected components of graphs and root lookup in forests, in O(log depth) iterations.

Both operators first solve each task's range of nodes locally with NumPy, then combine the partial results
with joins. Every iteration is checkpointed to scratch space, so losing an executor recomputes at most part of one.
Executor-side functions are nested so that they are serialized with the task and executors don't need
this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by
from martsmith.operators.skew import lookup_join, with_group_aggregates
from martsmith.sources.scratch import IterationCheckpointer, materialize

# Approximate number of rows a task holds in memory at a time, regardless of partition size.
BLOCK_ROWS = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component. Edges are undirected, with bigints ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node with a neighbour other than itself. Large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) alternate until
    every component is a star.
    """
    links_df = (
        edges_df.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    checkpointer = IterationCheckpointer("links")
    links_df = checkpointer.materialize(
        _contract_local_components(links_df.repartitionByRange("node", "parent"))
    )
    while not _is_star_forest(links_df):
        links_df = checkpointer.materialize(
            _small_star(checkpointer.materialize(_large_star(links_df)))
        )
    roots_df = links_df.selectExpr("parent AS node", "parent").distinct()
    return links_df.unionByName(roots_df).withColumnRenamed("parent", "component")


def trace_to_roots(nodes_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Follow ``parent`` from every ``node`` (both bigints), and replace ``parent`` with ``root`` and ``depth``.

    A root has a null parent; every other parent must be a node with the same ``within`` columns. Nodes
    whose path leads into a cycle get a null root and depth. Uses pointer jumping: in each iteration an unresolved
    node takes the pointer of its furthest known ancestor. Resolved nodes are not rewritten.
    """
    passthrough_cols = [name for name in nodes_df.columns if name != "parent"]
    iterations = [
        materialize(
            _compress_local_paths(nodes_df.repartitionByRange(*within, "node"), within),
            "paths",
        )
    ]
    while True:
        resolved_count, unresolved_count = (
            iterations[-1]
            .selectExpr("count_if(finished)", "count_if(NOT finished)")
            .first()
        )
        paths_df = reduce(
            DataFrame.unionByName,
            [*(df.where("finished") for df in iterations[:-1]), iterations[-1]],
        )
        # A tree's topmost unresolved node points to a resolved one, so if none were resolved, only cycles remain.
        if not (resolved_count and unresolved_count):
            return paths_df.selectExpr(
                *passthrough_cols,
                *(
                    f"if(finished, {name}, NULL) AS {name}"
                    for name in ("root", "depth")
                ),
            )
        ancestors_df = paths_df.selectExpr(
            *within,
            "node AS root",
            "root AS _root",
            "depth AS _depth",
            "finished AS _finished",
        )
        next_paths_df = lookup_join(
            iterations[-1].where("NOT finished"), ancestors_df, [*within, "root"]
        ).selectExpr(
            *passthrough_cols,
            "_root AS root",
            "depth + _depth AS depth",
            "_finished AS finished",
        )
        iterations.append(materialize(next_paths_df, "paths"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = aggregate_by(
        links_df.selectExpr("node AS parent", "parent AS below"),
        ["parent"],
        _least="min(below)",
    )
    return lookup_join(links_df, min_neighbours_df, ["parent"], "left").selectExpr(
        "node", "coalesce(_least, parent) AS parent"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = with_group_aggregates(links_df, ["node"], _least="min(parent)")
    return joined_df.selectExpr(
        "if(parent = _least, node, parent) AS node", "_least AS parent"
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node has either one parent and no children, or children and no parent."""
    endpoints_df = links_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    non_star_df = aggregate_by(
        endpoints_df, ["node"], links="count(*)", is_child="any(is_child)"
    ).where("is_child AND links > 1")
    return non_star_df.isEmpty()


def _contract_local_components(links_df: DataFrame) -> DataFrame:
    """Contract each block of edges into stars with the same connectivity. This never increases the edge count."""

    def contract_block(block: pa.Table) -> pa.Table:
        node_ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in block.columns]),
            return_inverse=True,
        )
        src, dst = np.split(endpoints, 2)
        labels = np.arange(len(node_ids))
        while len(src):
            np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(next_labels := labels[labels], labels):
                labels = next_labels
            is_unmerged = labels[src] != labels[dst]
            src = labels[src[is_unmerged]]
            dst = labels[dst[is_unmerged]]
        is_leaf = labels != np.arange(len(node_ids))
        return pa.table(
            {"node": node_ids[is_leaf], "parent": node_ids[labels[is_leaf]]}
        )

    return _map_blocks(links_df, contract_block, "node bigint, parent bigint")


def _compress_local_paths(nodes_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Follow each node to its root, into a cycle, or to its first ancestor outside the block."""

    def compress_block(block: pa.Table) -> pa.Table:
        row_indices = np.arange(len(block))
        indexed = block.append_column("row", pa.array(row_indices))
        parents = indexed.select([*within, "node", "row"]).rename_columns(
            [*within, "parent", "parent_row"]
        )
        matched = indexed.select([*within, "parent", "row"]).join(
            parents, [*within, "parent"], join_type="inner"
        )
        ancestors = row_indices.copy()
        depths = np.zeros_like(row_indices)
        ancestors[matched["row"].to_numpy()], depths[matched["row"].to_numpy()] = (
            matched["parent_row"].to_numpy(),
            1,
        )
        is_local_root = depths == 0
        for _ in range(len(block).bit_length()):
            ancestors, depths = ancestors[ancestors], depths + depths[ancestors]

        reaches_cycle = ~is_local_root[ancestors]
        exits_block = block["parent"].is_valid().to_numpy()[ancestors]
        ancestor_ids = block["parent"].fill_null(block["node"]).to_numpy()[ancestors]
        return (
            block.drop_columns("parent")
            .append_column("root", pa.array(ancestor_ids, mask=reaches_cycle))
            .append_column("depth", pa.array(depths + exits_block, mask=reaches_cycle))
            .append_column("finished", pa.array(reaches_cycle | ~exits_block))
        )

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in nodes_df.drop("parent").dtypes
    )
    return _map_blocks(
        nodes_df,
        compress_block,
        f"{passthrough_schema}, root bigint, depth bigint, finished boolean",
    )


def _map_blocks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= BLOCK_ROWS:
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer, row_count = [], 0
        if row_count:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(process_partition, schema)
