"""Deterministic surrogate keys that any task can compute from the input values without a lookup."""

from __future__ import annotations

from uuid import UUID

# Lookup table from each hex digit to its UUID variant digit (the two high bits set to 10).
VARIANT_DIGITS = "".join(f":{digit:x}{8 + digit % 4:x}" for digit in range(16))

# Splits a digest into UUID groups and looks up its 17th digit in the appended VARIANT_DIGITS table.
UUID_GROUPS = r"^(.{8})(.{4}).(.{3})(.)(.{3})(.{12}).*:\4(.).*"


def uuid5(namespace: UUID, text: str) -> str:
    """Return a lowercase name-based UUID (RFC 4122, version 5).

    The digest appears only once in the expression because Spark doesn't eliminate common subexpressions in lambdas.
    """
    digest = f"sha1(concat(X'{namespace.hex}', cast({text} AS binary)))"
    return f"regexp_replace(concat({digest}, '{VARIANT_DIGITS}'), r'{UUID_GROUPS}', '$1-$2-5$3-$7$5-$6')"


def hash_key(entity_type: str, *parts: str) -> str:
    """Return an order- and null-sensitive 64-bit hash key of ``parts``, namespaced by ``entity_type``.

    Single-integer keys never collide. Longer keys can, so loads check them for uniqueness.
    """
    return f"xxhash64('{entity_type}', {', '.join(f'isnull({part}), {part}' for part in parts)})"


def pair_key(first: str, second: str) -> str:
    """Return a 64-bit key for an ordered pair of bigint ids.

    Hashing billions of pairs would cause collisions, so ids that fit into 63 bits together are bit-packed.
    Only the remaining pairs are hashed, and their keys are always negative.
    """
    can_pack = (
        f"{first} >= 0 AND {first} < {2**31} AND {second} >= 0 AND {second} < {2**32}"
    )
    return f"if({can_pack}, shiftleft({first}, 32) | {second}, xxhash64({first}, {second}) | shiftleft(1L, 63))"
