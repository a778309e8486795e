"""Functions for parsing values from strings."""

from __future__ import annotations


def parse_number(text: str, data_type: str) -> str:
    """Parse ``text`` as a number of type ``data_type``, returning null if it is invalid.

    Exponents of four or more digits are rejected up front, since even ``try_cast`` can fail on them.
    """
    return (
        rf"if({text} RLIKE r'[eE][-+]?\d{{4}}', NULL, try_cast({text} AS {data_type}))"
    )


def parse_integer(text: str, data_type: str) -> str:
    """Parse ``text`` as an integer of ``data_type``, or return null. Accepts ``300.0`` and ``3E2``, not ``300.5``."""
    number = f"try_cast({text} AS double)"
    whole_number = f"if({number} % 1 = 0 AND abs({number}) < {2**53}, {number}, NULL)"
    return f"coalesce(try_cast({text} AS {data_type}), try_cast({whole_number} AS {data_type}))"


def split_colon_fields(text: str, count: int) -> str:
    """Split ``text`` on one or more colons. Return null unless there are exactly ``count`` fields, all non-empty."""
    return rf"if({text} RLIKE r'^[^:]+(:+[^:]+){{{count - 1}}}\z', split({text}, ':+'), NULL)"
