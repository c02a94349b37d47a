-- All states of each order with their period of validity, from the landing table and all later runs.
WITH versions AS (
    SELECT *, NULL::DATE AS dt FROM shop_orders UNION ALL BY NAME SELECT * FROM order_updates
),
standing AS (
    SELECT * FROM versions WHERE order_id IS NOT NULL AND updated_at_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, updated_at_timestamp
        ORDER BY dt DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST) = 1
),
states AS (
    SELECT order_id, updated_at_timestamp AS valid_from,
           {'a': customer_id, 'b': order_status, 'c': order_purchase_timestamp, 'd': order_approved_at,
            'e': order_delivered_carrier_date, 'f': order_delivered_customer_date,
            'g': order_estimated_delivery_date} AS state
    FROM standing
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT order_id, state.a AS customer_id, state.b AS order_status, state.c AS order_purchase_timestamp,
       state.d AS order_approved_at, state.e AS order_delivered_carrier_date,
       state.f AS order_delivered_customer_date, state.g AS order_estimated_delivery_date, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM changes
