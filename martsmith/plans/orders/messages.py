"""Message formats for the order pipeline: raw orders, enriched orders and order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.streaming.formats import MessageFormat, to_messages

AMOUNT_TYPE = "decimal(19,5)"

RAW_ORDER_FORMAT = MessageFormat(
    schema=f"""object_id bigint, object_type string, sent_dttm timestamp_ntz,
        payload struct<
            date: timestamp_ntz, cost: {AMOUNT_TYPE}, payment: {AMOUNT_TYPE}, final_status: string,
            user: struct<id: string>, restaurant: struct<id: string>,
            order_items: array<struct<id: string, price: {AMOUNT_TYPE}, quantity: int>>>""",
    required={
        "order_id": "object_id",
        "object_type": "object_type",
        "sent_dttm": "sent_dttm",
        "order_dt": "payload.date",
        "cost": "payload.cost",
        "payment": "payload.payment",
        "status": "payload.final_status",
        "restaurant_id": "payload.restaurant.id",
        "user_id": "payload.user.id",
        "items": "payload.order_items",
    },
    required_in_list=("items", ["id", "price", "quantity"]),
)

ENRICHED_ORDER_FORMAT = MessageFormat(
    schema=f"""object_id bigint,
        payload struct<
            date: timestamp_ntz, cost: {AMOUNT_TYPE}, payment: {AMOUNT_TYPE}, status: string,
            restaurant: struct<id: string, name: string>, user: struct<id: string, name: string, login: string>,
            products: array<struct<id: string, price: {AMOUNT_TYPE}, quantity: int, name: string, category: string>>>""",
    required={
        "order_id": "object_id",
        "order_dt": "payload.date",
        "cost": "payload.cost",
        "payment": "payload.payment",
        "status": "payload.status",
        "restaurant_id": "payload.restaurant.id",
        "restaurant_name": "payload.restaurant.name",
        "user_id": "payload.user.id",
        "user_name": "payload.user.name",
        "products": "payload.products",
    },
    required_in_list=("products", ["id", "name", "category"]),
    optional={"user_login": "payload.user.login"},
)

ORDER_REPORT_FORMAT = MessageFormat(
    schema="""object_id string, object_type string, sent_dttm string,
        payload struct<
            order_dt: string, status: string, restaurant: struct<id: string, name: string>,
            user: struct<id: string, username: string>,
            products: array<struct<id: string, name: string, category: struct<id: string, name: string>>>>""",
    required={
        "object_id": "object_id",
        "object_type": "object_type",
        "sent_dttm": "sent_dttm",
        "order_dt": "payload.order_dt",
        "status": "payload.status",
        "restaurant_id": "payload.restaurant.id",
        "restaurant_name": "payload.restaurant.name",
        "user_id": "payload.user.id",
        "username": "payload.user.username",
        "products": "payload.products",
    },
    required_in_list=("products", ["id", "name", "category.id", "category.name"]),
)


def serialize_enriched_orders(orders: DataFrame) -> DataFrame:
    """Serialize enriched orders as messages in `ENRICHED_ORDER_FORMAT`."""
    body = """struct(
        order_id AS object_id, 'order' AS object_type,
        struct(
            order_id AS id, cast(order_dt AS string) AS date, cost, payment, status,
            struct(restaurant_id AS id, restaurant_name AS name) AS restaurant,
            struct(user_id AS id, user_name AS name, user_login AS login) AS user,
            products) AS payload)"""
    return to_messages(orders, key="order_id", body=body)


def serialize_order_reports(reports: DataFrame) -> DataFrame:
    """Serialize order reports as messages in `ORDER_REPORT_FORMAT`."""
    body = """struct(
        object_id, sent_dttm, object_type,
        struct(
            object_id AS id, order_dt, status,
            struct(restaurant_id AS id, restaurant_name AS name) AS restaurant,
            struct(user_id AS id, username) AS user,
            products) AS payload)"""
    return to_messages(reports, key="object_id", body=body)
