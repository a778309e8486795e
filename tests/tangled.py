"""Fuzzed source tables, sampled from small value sets so that ties, nulls, duplicates and orphaned keys are common.

All names and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal

from tests.building import SourceTables, ts

TIMES = [
    ts(text)
    for text in (
        "2020-12-31 23:59:59",
        "2021-12-31 12:00:00",
        "2022-01-01 00:00:00",
        "2022-01-31 10:00:00.500",
        "2022-02-01 10:00:00",
        "2022-03-01 00:00:00",
        "2022-03-13 02:30:00",
        "2022-04-01 00:00:00",
        "2022-05-25 23:59:59.999",
    )
]
EPOCH_SECONDS = [int((time - datetime(1970, 1, 1)).total_seconds()) for time in TIMES]
DAYS = [time.date() for time in TIMES] + [date(2022, 5, 31)]
NAMES = ["Ann", "ann", " Ann", "", 'Ж "🍜", \\', "a\nb"]
CITIES = [
    (9, "Twin", 52.5, -0.25, "Europe/London"),
    (3, "Twin", 52.5, 0.25, "Asia/Kathmandu"),
    (5, "Edge", -16.6, 179.99, "Pacific/Fiji"),
    (2**40, "Top", 89.0, 10.0, "America/St_Johns"),
]
COORDINATES = [
    (52.5, 0.0),
    (52.5, -0.004),
    (52.5, -0.2),
    (-16.6, 180.0),
    (-16.6, -179.999),
    (90.0, 0.0),
    (999.0, 1.0),
]


class _FuzzRandom(random.Random):
    def of(self, values, null_rate: float = 0.08):
        return None if self.random() < null_rate else self.choice(values)

    def id(self, count: int, null_rate: float = 0.08) -> int | None:
        return self.of([-3, 2**40, *range(count)], null_rate)

    def money(self) -> Decimal | None:
        return self.of([Decimal(text) for text in ("-5", "0", "0.01", "5", "4000.55")])

    def amount(self):
        return self.of([300, 300.0, 0.125, 4000.555, 0] * 6 + [-1, "much"], 0.02)

    def time_text(self) -> str | None:
        return self.of(
            [time.isoformat(" ") for time in TIMES] * 3 + ["", "2022-02-30 10:00:00"],
            0.02,
        )

    def key(self, prefix: str, count: int) -> str | None:
        return self.of([f"{prefix}{i}" for i in range(count)], 0.02)

    def several(self, factory, max_length: int) -> list | None:
        return self.of([[factory() for _ in range(self.randint(0, max_length))]], 0.03)

    def text(self, value) -> str:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, sort_keys=self.random() < 0.5
        )
        return self.of([text] * 40 + [text[:-1], text[: len(text) // 2], "", "7"], 0)


def add_fuzzed_tables(sources: SourceTables, seed: int) -> None:
    draw = _FuzzRandom(seed)
    for generate_tables in (
        _generate_social_tables,
        _generate_shop_tables,
        _generate_shipping_tables,
        _generate_order_system_tables,
        _generate_message_tables,
    ):
        for table_name, rows in generate_tables(draw).items():
            draw.shuffle(rows)
            sources.add(table_name, rows[::2])
            sources.add(table_name, rows[1::2])


def _generate_social_tables(draw: _FuzzRandom) -> dict[str, list]:
    def make_event() -> tuple:
        user_ids = {
            name: draw.id(40, 0.2)
            for name in ("message_from", "message_to", "reaction_from", "user")
        }
        fields = {
            **user_ids,
            "message_group": draw.id(12),
            "subscription_channel": draw.id(30, 0.8),
            "message_ts": draw.of(TIMES),
            "datetime": draw.of(["2022-03-13 02:30:00", "2022-01-01 00:00:00", "n/a"]),
        }
        event_type = draw.of(["message"] * 4 + ["reaction", "subscription", "Message"])
        return (
            draw.of([fields]),
            event_type,
            *(draw.of(COORDINATES) or (None, 0.0)),
            draw.choice(DAYS),
        )

    actions = ["create", "add", "add", "add", "leave", "Add"]
    return {
        "geo_cities": list(CITIES),
        "geo_events": [make_event() for _ in range(800)] * 2,
        "group_log": [
            (draw.id(12), draw.id(9), draw.id(10), draw.of(actions), draw.of(TIMES))
            for _ in range(400)
        ],
    }


def _generate_shop_tables(draw: _FuzzRandom) -> dict[str, list]:
    def make_order_line(row_id: int) -> tuple:
        city, item = ((draw.id(4), draw.of(NAMES)) for _ in range(2))
        customer = draw.id(15), draw.of(NAMES), draw.of(NAMES[:2])
        sale = (
            draw.id(3),
            draw.money(),
            draw.of(["shipped", "refunded", "Refunded"], 0.3),
        )
        return (
            row_id,
            draw.choice(DAYS),
            draw.id(25),
            draw.of(TIMES),
            *city,
            *customer,
            *item,
            *sale,
        )

    def make_order(order_id: int) -> tuple:
        return (
            order_id,
            draw.choice(TIMES),
            draw.id(30, 0),
            draw.money() or Decimal(0),
            draw.money(),
            draw.money(),
        )

    return {
        "user_order_log": [make_order_line(row_id) for row_id in range(300)],
        "shop_orders": [make_order(order_id) for order_id in range(90)],
        "order_status_log": [
            (n, draw.id(95), draw.of([1, 2, 3, 4, 4, 4, 5, 9]), draw.of(TIMES))
            for n in range(250)
        ],
    }


def _generate_shipping_tables(draw: _FuzzRandom) -> dict[str, list]:
    rates = [Decimal("0.010"), Decimal("0.025")]
    agreements = ["1:a:0.1:0.2", "1::a:0.10:0.2", "1:a:0.1:0.0255", "2:b :0:1"] * 3 + [
        "1:a:x:1",
        "1.5:a:1:1",
        ":a:1:1",
    ]

    def make_row(row_id: int) -> dict:
        return {
            "id": row_id,
            "shippingid": draw.id(60),
            "vendorid": draw.id(2),
            "payment_amount": draw.money(),
            "state_datetime": draw.of(TIMES),
            "shipping_plan_datetime": draw.of(TIMES),
            "status": draw.of(["finished", "in_progress"]),
            "state": draw.of(
                ["booked", "booked", "queued", "received", "recieved", "returned"]
            ),
            "shipping_country": draw.of(NAMES),
            "shipping_country_base_rate": draw.of(rates),
            "shipping_transfer_rate": draw.of(rates),
            "shipping_transfer_description": draw.of(
                ["1p:van", "1p::van", "3p: air"] * 3 + ["1p:", ":1p:van"]
            ),
            "vendor_agreement_description": draw.of(agreements),
        }

    return {"shipping_log": [make_row(row_id) for row_id in range(300)]}


def _generate_order_system_tables(draw: _FuzzRandom) -> dict[str, list]:
    def make_menu_item() -> dict:
        names = {"name": draw.of(NAMES[:2], 0.03), "category": draw.of(NAMES, 0.03)}
        return {"_id": draw.key("d", 3), "price": draw.of([300, 300.0, 0.125]), **names}

    def make_document_version(row_id: int) -> tuple:
        collection, key_count = draw.choice(
            [("users", 8), ("restaurants", 6), ("orders", 50), ("orders", 50)]
        )
        document = {"name": draw.of(NAMES), "login": draw.of(NAMES, 0.5)}
        if collection == "restaurants":
            document["menu"] = draw.several(make_menu_item, 12)
        if collection == "orders":
            document = _generate_order_fields(draw)
        return (
            row_id,
            collection,
            f"{collection[0]}{draw.randrange(key_count)}",
            draw.choice(TIMES),
            draw.text(document),
        )

    def make_payment() -> dict:
        amounts = {
            name: draw.amount()
            for name in ("price", "product_cost", "bonus_payment", "bonus_grant")
        }
        return {
            "product_id": draw.key("d", 4),
            "quantity": draw.of([1, 2.0]),
            **amounts,
        }

    def make_bonus_event(event_id: int) -> tuple:
        payload = {
            "user_id": draw.key("u", 9),
            "order_id": draw.key("o", 55),
            "balance": draw.amount(),
            "rank_id": 1,
        }
        event_type = draw.choice(
            ["bonus_transaction"] * 4 + ["user_balance", "user_rank"]
        )
        return (
            event_id,
            draw.of(TIMES),
            event_type,
            draw.text({**payload, "product_payments": draw.several(make_payment, 3)}),
        )

    def make_api_record() -> dict:
        ids = {
            "delivery_id": draw.key("x", 60),
            "order_id": draw.key("o", 55),
            "courier_id": draw.key("c", 4),
        }
        measures = {
            "rate": draw.of([3, 4, 5, 5], 0.3),
            "sum": draw.amount(),
            "tip_sum": draw.amount(),
        }
        return {
            "_id": draw.key("c", 3),
            "name": draw.of(NAMES),
            "delivery_ts": draw.time_text(),
            **ids,
            **measures,
        }

    endpoints = ["couriers", "deliveries", "deliveries"]
    return {
        "source_documents": [
            make_document_version(row_id) for row_id in range(-5, 200)
        ],
        "bonus_outbox": [make_bonus_event(event_id) for event_id in range(-6, 400, 3)],
        "courier_pages": [
            (n, draw.choice(endpoints), 0, draw.text(draw.several(make_api_record, 5)))
            for n in range(60)
        ],
    }


def _generate_order_fields(draw: _FuzzRandom) -> dict:
    return {
        "date": draw.time_text(),
        "cost": draw.amount(),
        "payment": draw.amount(),
        "final_status": draw.of(["CLOSED", "CLOSED", "OPEN", "CANCELLED"], 0.03),
        "user": draw.of([{"id": draw.key("u", 9)}] * 30 + ["u1"], 0.02),
        "restaurant": {"id": draw.key("r", 7)},
    }


def _generate_message_tables(draw: _FuzzRandom) -> dict[str, list]:
    def make_order_item() -> dict:
        return {
            "id": draw.key("d", draw.choice([3] * 9 + [30])),
            "price": draw.amount(),
            "quantity": 1,
        }

    def make_order() -> dict:
        payload = {
            **_generate_order_fields(draw),
            "order_items": draw.several(make_order_item, 3),
        }
        return {
            "object_id": draw.id(40, 0.02),
            "object_type": "o",
            "sent_dttm": draw.time_text(),
            "payload": payload,
        }

    def make_campaign() -> dict:
        text_fields = {
            f"adv_campaign_{name}": draw.of(NAMES, 0.02)
            for name in ("id", "content", "owner", "owner_contact")
        }
        period = {
            "adv_campaign_datetime_start": draw.choice([*EPOCH_SECONDS, -(2**63)]),
            "adv_campaign_datetime_end": draw.choice([*EPOCH_SECONDS, 2**63 - 1]),
        }
        return {
            "restaurant_id": draw.key("r", 7),
            "datetime_created": 0,
            **text_fields,
            **period,
        }

    def make_message(offset: int) -> tuple:
        topic, make_body = draw.choice(
            [("orders", make_order)] * 6
            + [("promos", make_campaign)] * 2
            + [("other", make_order)]
        )
        return (
            offset,
            topic,
            draw.choice(TIMES),
            draw.of([draw.text(make_body())], 0.01),
        )

    return {
        "broker_messages": [make_message(offset) for offset in range(-5, 700)],
        "restaurant_subscribers": [
            (n * 2**34, f"u{draw.randrange(9)}", f"r{draw.randrange(6)}")
            for n in range(30)
        ],
    }
