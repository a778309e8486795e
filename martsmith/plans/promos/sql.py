"""DuckDB reference queries for the campaign jobs, evaluated over the full topics as a single batch."""

from martsmith.plans.orders.sql import VALID_MESSAGES_CTE

PROMO_NOTIFICATIONS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT msg_offset, s.id AS subscription_id, p.* EXCLUDE (msg_offset, received_at), client_id,
    floor(epoch(received_at))::BIGINT AS trigger_datetime_created, NULL::VARCHAR AS feedback
FROM well_formed_promos p JOIN restaurant_subscribers s ON p.restaurant_id = s.restaurant_id
WHERE adv_campaign_datetime_start < trigger_datetime_created AND trigger_datetime_created < adv_campaign_datetime_end"""

PROMO_FIRST_NOTICES = f"""
SELECT adv_campaign_id, client_id, restaurant_id, msg_offset, trigger_datetime_created FROM ({PROMO_NOTIFICATIONS})
QUALIFY row_number() OVER (PARTITION BY adv_campaign_id, client_id ORDER BY msg_offset) = 1"""

PROMO_ATTRIBUTED_ORDERS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT DISTINCT adv_campaign_id, order_id, o.restaurant_id, user_id,
    EXISTS (SELECT 1 FROM restaurant_subscribers s WHERE s.restaurant_id = o.restaurant_id AND client_id = user_id)
        AS subscribed
FROM well_formed_orders o JOIN well_formed_promos p ON o.restaurant_id = p.restaurant_id
WHERE status = 'CLOSED' AND adv_campaign_datetime_start < floor(epoch(order_dt))
    AND floor(epoch(order_dt)) < adv_campaign_datetime_end"""

SUBSCRIPTIONS = "SELECT id, client_id, restaurant_id FROM restaurant_subscribers"
