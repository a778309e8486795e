import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from martsmith.llm import packing
from tests.building import row_multiset, make_df

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens int"


def padded_size(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_bucket_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(20):
        histogram = {
            length: rng.choice([1, 2, 50])
            for length in rng.sample(range(1, 60), rng.randint(1, 11))
        }
        *shorter_lengths, max_length = sorted(histogram)
        candidates = combinations(
            shorter_lengths, min(buckets - 1, len(shorter_lengths))
        )
        boundaries = packing.find_bucket_boundaries(histogram, buckets)
        assert len(boundaries) <= buckets
        assert padded_size(histogram, boundaries) == min(
            padded_size(histogram, [*candidate, max_length]) for candidate in candidates
        )


def test_plan_assigns_each_token_once_and_fills_batches_within_budget(
    spark, tiny_tasks
):
    rng = random.Random(1)
    rows = (
        [(n, rng.randint(1, 150)) for n in range(200)]
        + [(7, 9)] * 100
        + [(None, 5_000), (300, 64)]
    )
    docs_df = make_df(
        spark, TOKEN_COUNTS_SCHEMA, [*rows, (301, None), (302, 0)]
    ).selectExpr("*", "0 AS bucket", "0 AS row")
    plan = packing.plan_batches(
        docs_df, max_length=64, buckets=4, token_budget=256
    ).collect()
    assert row_multiset(plan) == row_multiset(
        packing.plan_batches(
            docs_df.repartition(3), max_length=64, buckets=4, token_budget=256
        )
    )

    segments = [
        (doc_id, start // 64, start, min(64, n_tokens - start))
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens, 64)
    ]
    assert row_multiset([row[:4] for row in plan]) == row_multiset(
        [*segments, (301, 0, 0, 0), (302, 0, 0, 0)]
    )
    batches = defaultdict(list)
    histogram = Counter(length for *_, length in segments)
    for row in plan:
        batches[row.batch_id].append(row)
    assert {row.doc_id for row in batches.pop(None)} == {301, 302} and sorted(
        batches
    ) == list(range(len(batches)))
    min_padded_size = padded_size(
        histogram, packing.find_bucket_boundaries(histogram, 4)
    )
    assert (
        sum(row.n_tokens + row.padding for batch in batches.values() for row in batch)
        == min_padded_size
    )

    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {row.bucket_length for row in batch}
        assert (
            sorted(row.slot for row in batch) == list(range(len(batch)))
            and len(batch) * length <= 256
        )
        partial_batch_counts[length] += len(batch) < 256 // length
    assert max(partial_batch_counts.values()) <= 1


def test_builds_padded_batches_from_plan(spark):
    sequences = [(1, [1, 2, 3, 4]), (2, [5, 6]), (2, [5, 6]), (3, [])]
    encoded_df = make_df(spark, "doc_id bigint, token_ids array<int>", sequences)
    plan_df = packing.plan_batches(
        encoded_df.selectExpr("doc_id", "size(token_ids) AS n_tokens"),
        3,
        1,
        token_budget=6,
    )
    batches = packing.build_padded_batches(plan_df, encoded_df, pad_id=0).collect()
    assert [len(batch.token_ids) for batch in batches] == [2, 2]
    slots = sorted(
        slot
        for batch in batches
        for slot in zip(batch.doc_ids, batch.token_ids, batch.lengths)
    )
    assert slots == [
        (1, [1, 2, 3], 3),
        (1, [4, 0, 0], 1),
        (2, [5, 6, 0], 2),
        (2, [5, 6, 0], 2),
    ]


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        packing.plan_batches(
            make_df(spark, TOKEN_COUNTS_SCHEMA, []), max_length=10, token_budget=9
        )
