-- Item rows by the distance between the seller's and the customer's zip prefix, in steps of 100 km.
WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM geolocation GROUP BY 1
),
pairs AS (
    SELECT i.freight_value, o.*, 2 * 6371 * asin(sqrt(pow(sin((c.lat - s.lat) / 2), 2)
           + cos(c.lat) * cos(s.lat) * pow(sin((c.lng - s.lng) / 2), 2))) AS km
    FROM order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN customers cu ON cu.customer_id = o.customer_id
    JOIN sellers se ON se.seller_id = i.seller_id
    LEFT JOIN places c ON c.zip = cu.customer_zip_code_prefix
    LEFT JOIN places s ON s.zip = se.seller_zip_code_prefix
)
SELECT CAST(floor(km / 100) * 100 AS BIGINT) AS distance_from_km, count(*) AS items, avg(freight_value) AS avg_freight,
       avg(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))) AS avg_delivery_days,
       avg(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1.0
                WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 0.0 END) AS late_share
FROM pairs GROUP BY 1
