-- Customers with coordinates averaged over the geolocation rows of their zip prefix.
SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       c.customer_zip_code_prefix, g.lat, g.lng
FROM customers c
LEFT JOIN (
    SELECT geolocation_zip_code_prefix AS zip,
           CAST(avg(geolocation_lat) AS DOUBLE) AS lat,
           CAST(avg(geolocation_lng) AS DOUBLE) AS lng
    FROM geolocation GROUP BY 1
) g ON c.customer_zip_code_prefix = g.zip
