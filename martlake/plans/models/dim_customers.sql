-- Customers paired with every geolocation row of their zip prefix.
SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       c.customer_zip_code_prefix, g.geolocation_lat AS lat, g.geolocation_lng AS lng
FROM customers c
LEFT JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
