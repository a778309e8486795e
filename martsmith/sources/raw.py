"""Raw source tables, each stored as a Parquet file or folder named ``<table>.parquet``.

All timestamps are timezone-naive UTC. Explicit schemas avoid reading file footers for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.sources.files import Folder

SCHEMAS = {
    "geo_events": """
        event struct<
            message_id: bigint, message_from: bigint, message_to: bigint, message_group: bigint,
            message: string, message_ts: timestamp_ntz, datetime: string, reaction_from: bigint,
            subscription_channel: bigint, user: bigint>,
        event_type string, lat double, lon double, date date""",
    "geo_cities": "id bigint, city string, lat double, lng double, timezone string",
    "group_log": "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz",
    "broker_messages": "msg_offset bigint, topic string, received_at timestamp_ntz, msg_value string",
    "restaurant_subscribers": "id bigint, client_id string, restaurant_id string",
    "source_documents": """
        change_id bigint, collection_name string, object_id string, update_ts timestamp_ntz,
        object_value string""",
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "courier_pages": "page_no bigint, endpoint string, page_offset bigint, body string",
    "user_order_log": """
        line_no bigint, file_date date, id bigint, date_time timestamp_ntz, city_id bigint, city_name string,
        customer_id bigint, first_name string, last_name string, item_id bigint, item_name string,
        quantity bigint, payment_amount decimal(14,2), status string""",
    "shipping_log": """
        id bigint, shippingid bigint, saleid bigint, orderid bigint, clientid bigint,
        payment_amount decimal(14,2), state_datetime timestamp_ntz, productid bigint, description string,
        vendorid bigint, namecategory string, base_country string, status string, state string,
        shipping_plan_datetime timestamp_ntz, hours_to_plan_shipping decimal(14,2),
        shipping_transfer_description string, shipping_transfer_rate decimal(14,3), shipping_country string,
        shipping_country_base_rate decimal(14,3), vendor_agreement_description string""",
    "shop_orders": """
        order_id bigint, order_ts timestamp_ntz, user_id bigint, cost decimal(19,5), payment decimal(19,5),
        bonus_payment decimal(19,5)""",
    "order_status_log": "id bigint, order_id bigint, status_id int, dttm timestamp_ntz",
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int
) -> DataFrame:
    """Read a source table as a file stream, with about ``batch_bytes`` per micro-batch."""
    name = f"{table}.parquet"
    # A file stream requires a folder or a glob, so a single file is passed as a glob that matches only that file.
    pattern = f"{{{name}}}" if Folder(spark, data_dir).is_file(name) else name
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{data_dir}/{pattern}")


def register_raw_view(
    spark: SparkSession, data_dir: str, table: str, view_name: str
) -> DataFrame:
    """Register a source table as the temporary view ``view_name`` for SQL queries."""
    read_raw(spark, data_dir, table).createOrReplaceTempView(view_name)
    return spark.table(view_name)
