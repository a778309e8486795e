"""Expected results of the shipping jobs, in DuckDB SQL. Hash keys are excluded, as their values are not fixed."""

_PARSED_LOG_CTE = """
parsed AS (
    SELECT *, regexp_split_to_array(shipping_transfer_description, ':+') AS t,
        regexp_split_to_array(vendor_agreement_description, ':+') AS a,
        t[1] AS transfer_type, t[2] AS transfer_model,
        CASE WHEN NOT contains(a[1], '.') THEN try_cast(a[1] AS BIGINT) END AS agreementid, a[2] AS agreement_number,
        try_cast(a[3] AS DECIMAL(14,3)) AS agreement_rate, try_cast(a[4] AS DECIMAL(14,3)) AS agreement_commission,
        coalesce(len(t) = 2 AND NOT list_contains(t, ''), false) AS good_transfer,
        coalesce(len(a) = 4 AND a[2] <> '' AND agreementid IS NOT NULL AND agreement_rate IS NOT NULL
            AND agreement_commission IS NOT NULL, false) AS good_agreement
    FROM shipping_log
)"""

_SHIPMENTS_CTE = f"""{_PARSED_LOG_CTE},
shipments AS (
    SELECT *, max(state_datetime) FILTER (state = 'booked') OVER (PARTITION BY shippingid) AS started,
        max(state_datetime) FILTER (state IN ('received', 'recieved')) OVER (PARTITION BY shippingid) AS ended
    FROM parsed WHERE shippingid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shippingid ORDER BY state_datetime DESC NULLS LAST, id DESC) = 1
),
usable AS (SELECT * FROM shipments WHERE shipping_country IS NOT NULL AND good_transfer AND good_agreement)"""

SHIPPING_COUNTRY_RATES = """
SELECT DISTINCT shipping_country, shipping_country_base_rate FROM shipping_log WHERE shipping_country IS NOT NULL"""

SHIPPING_TRANSFERS = f"""
WITH {_PARSED_LOG_CTE} SELECT DISTINCT transfer_type, transfer_model, shipping_transfer_rate FROM parsed WHERE good_transfer"""

SHIPPING_AGREEMENTS = f"""
WITH {_PARSED_LOG_CTE}
SELECT DISTINCT agreementid, agreement_number, agreement_rate, agreement_commission FROM parsed WHERE good_agreement"""

SHIPPING_LIVE_STATUS = f"""
WITH {_SHIPMENTS_CTE}
SELECT shippingid, id AS last_id, status, state, state_datetime, started AS shipping_start_fact_datetime,
    ended AS shipping_end_fact_datetime
FROM shipments"""

SHIPPING_STATUS = (
    f"SELECT * EXCLUDE (last_id, state_datetime) FROM ({SHIPPING_LIVE_STATUS})"
)

SHIPPING_INFO = f"""
WITH {_SHIPMENTS_CTE}
SELECT shippingid, vendorid, payment_amount, shipping_plan_datetime, agreementid, shipping_country,
    shipping_country_base_rate, transfer_type, transfer_model, shipping_transfer_rate
FROM usable"""

SHIPPING_DATAMART = f"""
WITH {_SHIPMENTS_CTE}
SELECT shippingid, vendorid, transfer_type, date_sub('day', started, ended)::INT AS full_day_at_shipping,
    coalesce(ended > shipping_plan_datetime, false)::INT AS is_delay,
    coalesce(status = 'finished', false)::INT AS is_shipping_finish,
    CASE WHEN is_delay = 1 THEN date_sub('day', shipping_plan_datetime, ended)::INT END AS delay_day_at_shipping,
    payment_amount,
    (payment_amount::DECIMAL(20,2) * (shipping_country_base_rate + agreement_rate + shipping_transfer_rate))
        ::DECIMAL(31,5) AS vat,
    (payment_amount::DECIMAL(20,2) * agreement_commission)::DECIMAL(29,5) AS profit
FROM usable"""

SHIPPING_CONSTRAINT_AUDIT = f"""
WITH {_PARSED_LOG_CTE}
SELECT 'null_shippingid' AS rule, count(*) AS violations FROM parsed WHERE shippingid IS NULL
UNION ALL SELECT 'conflicting_facts', count(shippingid) FROM (
    SELECT shippingid FROM parsed GROUP BY shippingid
    HAVING count(DISTINCT (vendorid, payment_amount, shipping_plan_datetime)) > 1)
UNION ALL SELECT 'tied_last_state', count(DISTINCT shippingid) FROM (
    SELECT shippingid FROM parsed
    QUALIFY state_datetime = max(state_datetime) OVER (PARTITION BY shippingid)
        AND count(*) OVER (PARTITION BY shippingid, state_datetime) > 1)
UNION ALL SELECT 'country_rates', count(shipping_country) FROM (
    SELECT shipping_country FROM parsed GROUP BY shipping_country HAVING count(DISTINCT shipping_country_base_rate) > 1)
UNION ALL SELECT 'bad_transfer', count(*) FROM parsed WHERE NOT good_transfer
UNION ALL SELECT 'bad_agreement', count(*) FROM parsed WHERE NOT good_agreement
UNION ALL SELECT 'agreement_terms', count(*) FROM (
    SELECT agreementid FROM parsed WHERE good_agreement GROUP BY agreementid
    HAVING count(DISTINCT (agreement_number, agreement_rate, agreement_commission)) > 1)"""

SHIPPING_VENDOR_SCORECARD = f"""
WITH {_SHIPMENTS_CTE}
SELECT vendorid, transfer_type, count(*) AS shipments, count(ended) AS delivered,
    count(*) FILTER (ended > shipping_plan_datetime) AS delayed, count(*) FILTER (state = 'returned') AS returned,
    delayed / nullif(delivered, 0) AS delay_share, sum(payment_amount)::DECIMAL(24,2) AS payment_sum,
    sum(payment_amount::DECIMAL(20,2) * agreement_commission) AS profit_sum
FROM usable GROUP BY vendorid, transfer_type"""

SHIPPING_STATE_DURATIONS = """
WITH entries AS (
    SELECT *, CASE state WHEN 'recieved' THEN 'received' ELSE state END AS to_state FROM shipping_log
    WHERE shippingid IS NOT NULL AND state IS NOT NULL AND state_datetime IS NOT NULL
    QUALIFY to_state IS DISTINCT FROM lag(to_state) OVER (PARTITION BY shippingid ORDER BY state_datetime, id)
),
moves AS (
    SELECT shipping_country, lag(to_state) OVER trail AS from_state, to_state,
        date_sub('second', lag(state_datetime) OVER trail, state_datetime) AS seconds
    FROM entries WINDOW trail AS (PARTITION BY shippingid ORDER BY state_datetime, id)
)
SELECT shipping_country, from_state, to_state, count(*) AS moves, avg(seconds) AS mean_seconds,
    max(seconds) AS max_seconds
FROM moves WHERE from_state IS NOT NULL GROUP BY ALL"""

# Ground truth for evaluating the approximate quantiles and the delay predictions.
DELIVERY_SECONDS = f"""
WITH {_SHIPMENTS_CTE}
SELECT shipping_country, date_trunc('month', started)::DATE AS month,
    list(date_sub('second', started, ended)) AS seconds
FROM shipments WHERE ended >= started GROUP BY ALL"""

DELAYS_SINCE_APRIL = """
SELECT shippingid, ((
    SELECT max(state_datetime) FROM shipping_log WHERE shippingid = b.shippingid AND state IN ('received', 'recieved')
) > shipping_plan_datetime)::INT AS is_delay
FROM shipping_log b WHERE state = 'booked' AND shippingid IS NOT NULL AND state_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shippingid ORDER BY state_datetime, id) = 1
    AND state_datetime >= '2022-04-01'"""
