-- Orders source rows updated in the day before 2025-08-22.
SELECT * FROM shop_orders
WHERE updated_at_timestamp >= TIMESTAMP '2025-08-21 00:00:00'
  AND updated_at_timestamp < TIMESTAMP '2025-08-22 00:00:00'
