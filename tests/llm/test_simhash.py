import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from martsmith.llm import jobs, simhash
from tests.building import row_multiset, make_df, get_physical_plan
from tests.llm.texts import generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_near_duplicate_clusters(
    fingerprints: set[int], distance: int
) -> set[frozenset]:
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ),
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "A b\vC", "a b c d", "É É\x1c b c d e", "x y " * 40_000],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_job_matches_all_pairs_comparison(spark, data_dir, sample_documents):
    fingerprints = {
        doc_id: reference_fingerprint(doc["text"])
        for doc_id, doc in sample_documents.items()
    }
    cluster_by_fingerprint = {
        bits: cluster
        for cluster in reference_near_duplicate_clusters(set(fingerprints.values()), 4)
        for bits in cluster
    }
    min_id_by_cluster = {
        cluster_by_fingerprint[bits]: doc_id
        for doc_id, bits in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{bits:016x}", min_id_by_cluster[cluster_by_fingerprint[bits]])
        for doc_id, bits in fingerprints.items()
    ]
    assert row_multiset(jobs.simhash_classes(spark, data_dir)) == row_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "list_length", "block_size"),
    [(4, 64, 1_000), (4, 1, 16), (4, 0, 1_000), (1, 0, 16), (7, 0, 16)],
)
def test_index_preserves_connectivity_at_any_depth_or_block_size(
    spark, monkeypatch, distance, list_length, block_size
):
    rng, fingerprints = random.Random(1), set()
    centre = rng.getrandbits(64)
    for _ in range(150):
        # Generate a dense cluster around one fingerprint, plus pairs whose differing bits span as many bytes as possible.
        fingerprints.add(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(7)))
        )
        flip_mask = sum(
            1 << 8 * byte for byte in rng.sample(range(8), distance + rng.randrange(2))
        )
        fingerprints |= {(base := rng.getrandbits(64)), base ^ flip_mask}
    fingerprints = {bits - 2**63 for bits in fingerprints}
    monkeypatch.setattr(simhash, "MEAN_LIST_LENGTH", list_length)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(bits,) for bits in fingerprints]
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, distance, block_size
    ).collect()
    assert reference_components(
        fingerprints, edges
    ) == reference_near_duplicate_clusters(fingerprints, distance)


def test_edge_case_rows_are_all_clustered(odd_documents):
    actual = row_multiset(
        simhash.cluster_near_duplicates(odd_documents), "doc_id", "component_id"
    )
    assert actual == row_multiset(
        [(1, 1), (2, 1), (3, 1), (None, 1), (4, 4), *[(5, 5)] * 3, (None, None), (8, 8)]
    )


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_ids(
    spark, tiny_tasks
):
    long_text = generate_text(1, 3_000)
    other_text = generate_text(2)
    rows = [
        (9, long_text, "b"),
        (7, f"{long_text} More.", "b"),
        (None, long_text, "b"),
        (9, generate_text(3), "b"),
    ]
    rows += [(None, other_text, "a"), (None, other_text, "a"), (None, other_text, None)]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )
    assert (
        len(
            re.findall(
                r"Exchange .*\n.*\btext#|Exchange .*\n.*WindowGroupLimit",
                get_physical_plan(deduplicated_df),
            )
        )
        == 1
    )
    assert deduplicated_df.columns == ["doc_id", "text", "source"]
    assert row_multiset(deduplicated_df, "doc_id", "text") == row_multiset(
        [(7, f"{long_text} More."), (9, generate_text(3)), (None, other_text)]
    )


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_fingerprint_edges(
            spark.range(1).toDF("fingerprint"), max_distance=8
        )
