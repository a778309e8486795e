"""JSON message formats: parsing and validating messages, and serializing rows as messages."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns
from martsmith.operators.json_fields import with_parsed_json
from martsmith.parallel import run_concurrently
from martsmith.sizing import ensure_min_parallelism
from martsmith.sources.scratch import materialize
from martsmith.streaming.runner import MicroBatch
from martsmith.streaming.topics import MESSAGE_COLUMNS


@dataclass(frozen=True)
class MessageFormat:
    """A message's DDL ``schema`` and the columns to extract, each mapped to its field path.

    ``required_in_list`` names an array column that must be non-empty, and the fields required in each element.
    """

    schema: str
    required: Mapping[str, str]
    required_in_list: tuple[str, Sequence[str]] | None = None
    optional: Mapping[str, str] = field(default_factory=dict)

    def read(self, messages: DataFrame, already_spread: bool = False) -> DataFrame:
        """Parse every message into columns and add a ``reason``: ``invalid_json``, ``incomplete``, or null if valid.

        Parsing is expensive, so messages are repartitioned across cores if needed, unless ``already_spread`` is set.
        """
        paths = {
            name: f"message.{path}"
            for name, path in {**self.required, **self.optional}.items()
        }
        checks = [f"{paths[name]} IS NOT NULL" for name in self.required]
        if self.required_in_list:
            name, fields = self.required_in_list
            element_check = " AND ".join(
                f"element.{path} IS NOT NULL" for path in fields
            )
            checks += [
                f"size({paths[name]}) > 0",
                f"forall({paths[name]}, element -> {element_check})",
            ]
        reason = f"CASE WHEN message IS NULL THEN 'invalid_json' WHEN NOT ({' AND '.join(checks)}) THEN 'incomplete' END"
        repartitioned = messages if already_spread else ensure_min_parallelism(messages)
        return with_parsed_json(
            repartitioned, "msg_value", self.schema, "message"
        ).selectExpr(
            *MESSAGE_COLUMNS,
            *(f"{path} AS {name}" for name, path in paths.items()),
            f"{reason} AS reason",
        )


def load_or_quarantine(
    batch: MicroBatch,
    parsed: DataFrame,
    quarantine_table: str,
    loader: Callable[[DataFrame], None],
) -> None:
    """Pass a batch's valid messages to ``loader`` and append the rejected ones to ``quarantine_table``.

    The messages are materialized first, so they are parsed only once regardless of how many tables they feed.
    """
    parsed = materialize(
        with_columns(parsed, msg_value="if(reason IS NULL, NULL, msg_value)"),
        "checked-messages",
    )
    run_concurrently(
        batch.warehouse.spark,
        lambda: loader(get_valid_messages(parsed)),
        lambda: batch.append_once(quarantine_table, get_rejected_messages(parsed)),
    )


def get_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that have no rejection ``reason``."""
    return parsed.where("reason IS NULL").drop("reason", "msg_value")


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages, with the columns stored in a quarantine table."""
    return parsed.where("reason IS NOT NULL").select(
        "msg_offset", "reason", "msg_value"
    )


def to_messages(df: DataFrame, key: str, body: str) -> DataFrame:
    """Serialize the ``body`` struct as a JSON message, preserving the source message's offset and arrival time."""
    return df.selectExpr(
        "msg_offset",
        "received_at",
        f"cast({key} AS string) AS msg_key",
        f"to_json({body}) AS msg_value",
    )
