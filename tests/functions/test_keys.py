import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.functions.keys import hash_key, pair_key, uuid5
from tests.building import make_df


@settings(max_examples=5, deadline=None, database=None)
@given(namespace=st.uuids(), names=st.lists(st.text(), min_size=20))
def test_uuid5_matches_standard_library(spark, namespace, names):
    names = [*names, "", " a#$#b ", "Закуски 🍜"]
    keys_df = make_df(spark, "name string", [(name,) for name in names]).selectExpr(
        "name", uuid5(namespace, "name")
    )
    assert dict(keys_df.collect()) == {
        name: str(uuid.uuid5(namespace, name)) for name in names
    }


def test_hash_key_depends_on_order_nulls_and_namespace(spark):
    pairs_df = make_df(
        spark,
        "a bigint, b bigint",
        [(1, 2), (2, 1), (1, None), (None, 1), (None, None)],
    )
    keys = pairs_df.selectExpr(
        hash_key("pair", "a", "b"), hash_key("other", "a", "b")
    ).collect()
    assert len({key for row in keys for key in row}) == 10


def test_pair_key_is_unique_across_bit_packing_boundaries(spark):
    ids = [-(2**63), -1, 0, 1, 2**31 - 1, 2**31, 2**32 - 1, 2**32, 2**63 - 1]
    pairs_df = make_df(spark, "a bigint, b bigint", [(a, b) for a in ids for b in ids])
    assert pairs_df.selectExpr(pair_key("a", "b")).distinct().count() == len(ids) ** 2
