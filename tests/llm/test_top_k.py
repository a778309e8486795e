import math
import random

import duckdb
import pytest

from martsmith.llm import jobs, sql, top_k
from tests.building import row_multiset, make_df, get_physical_plan

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(sql.NEAREST_EMBEDDINGS).fetchall()
    actual_df = jobs.nearest_embeddings(spark, data_dir)
    assert (
        actual_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert row_multiset(actual_df) == row_multiset(expected)
    assert "Cartesian" not in get_physical_plan(
        actual_df
    ) and "NestedLoop" not in get_physical_plan(actual_df)


@pytest.mark.parametrize(
    ("k", "slices", "size"), [(5, 2, 3), (1, 7, 10**8), (400, 3, 3)]
)
def test_search_matches_brute_force_with_ties_duplicates_and_negative_scores(
    spark, k, slices, size
):
    rng = random.Random(k)
    vectors = [
        [rng.randint(-size, size) for _ in range(rng.choice([2, 5, 5]))]
        for _ in range(100)
    ]
    vectors += [[size] * 5] * 50 + [[0] * 5, [], [-size] * 5] * 3
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -20))
    actual_df = top_k.top_inner_products(
        make_df(spark, VECTORS_SCHEMA, rows[::2]),
        make_df(spark, VECTORS_SCHEMA, rows),
        k,
        slices,
        200,
    )
    assert row_multiset(actual_df) == row_multiset(
        brute_force_top_k(rows[::2], rows, k)
    )


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [2.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(3, None), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [1.0, -math.inf])]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<float>", rows
    ).selectExpr("*", "0 AS score", "0 AS block")
    vectors_df = embeddings_df.withColumn("vector", top_k.quantize("embedding", 64))
    assert row_multiset(
        top_k.top_inner_products(vectors_df, vectors_df, 3)
    ) == row_multiset([(1, 1, 2, 31 * 64), (2, 1, 1, 31 * 64)])


def test_raises_on_score_overflow(spark):
    large_vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="too large"):
        top_k.top_inner_products(large_vectors_df, large_vectors_df, 1).collect()
